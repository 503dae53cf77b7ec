"""Jobs that shape how a dataset is stored: partitioning, compaction, clustering, retention.

None of them rewrites a dataset in place: each writes to a new location and returns the rows
read back from it, so a failed run never damages its input. A target that already exists is
an error, never deleted; only the partitioned-dataset writer replaces its location, so that a
rerun gives the same rows.
"""

from __future__ import annotations

import datetime as _dt
import math
import time
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from lakeloom.functions.dates import utc_date
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.operators.windows import null_safe_join


def refuse_empty_text(df: DataFrame, partition_by: Sequence[str]) -> None:
    """Raise ``ValueError`` if a partition column has empty text, which Spark stores in the same directory as NULL."""
    for field in df.select(*[F.col(f"`{c}`") for c in partition_by]).schema:
        if isinstance(field.dataType, T.StringType) and not df.where(F.col(f"`{field.name}`") == "").isEmpty():
            raise ValueError(f"{field.name} has empty text, which would be read back as NULL from a partitioned dataset")


def write_partitioned(df: DataFrame, path: str, partition_by: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` with one directory per value of ``partition_by``, replacing ``path``.

    Rows are sent to tasks by ranges of the values, so that few files are written. A hash of the row divides a
    value that has many rows over several tasks, however few files or tasks ``df`` comes from. Empty text in
    ``partition_by`` is refused before anything is replaced.
    """
    refuse_empty_text(df, partition_by)
    columns = [F.col(f"`{c}`") for c in df.columns]
    arranged = df.repartitionByRange(*[F.col(f"`{c}`") for c in partition_by], F.xxhash64(*columns))
    arranged.write.mode("overwrite").format(fmt).partitionBy(*partition_by).save(path)


def read_dataset(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Read a (partitioned) dataset; ``columns`` restores the original column order.

    Without ``schema``, Spark guesses the types of partition columns from their directories' names, and
    reads text like ``'007'`` as a number.
    """
    reader = spark.read.format(fmt)
    df = (reader.schema(schema) if schema else reader).load(path)
    return df.select(*[F.col(f"`{c}`") for c in columns]) if columns else df


def register_external_table(
    spark: SparkSession,
    name: str,
    path: str,
    schema_ddl: str,
    partition_by: Sequence[str] = (),
    fmt: str = "parquet",
) -> DataFrame:
    """Point catalog entry ``name`` at the files in ``path`` and make its partitions visible.

    An earlier external table or view of that name is dropped first, which touches no files. A managed
    table owns its files, so it is never replaced: that raises ``ValueError``. Returns the table.
    """
    if spark.catalog.tableExists(name):
        kind = spark.catalog.getTable(name).tableType
        if kind == "MANAGED":
            raise ValueError(f"{name} is a managed table; dropping it would delete its files")
        spark.sql(f"DROP {'VIEW' if kind in ('VIEW', 'TEMPORARY') else 'TABLE'} {name}")
    parts = f" PARTITIONED BY ({', '.join(f'`{c}`' for c in partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE {name} ({schema_ddl}) USING {fmt}{parts} LOCATION '{path}'")
    if partition_by:
        spark.catalog.recoverPartitions(name)
    return spark.table(name)


def lookup_rows(df: DataFrame, column: str, value: str) -> DataFrame:
    """All rows whose ``column`` equals ``value`` exactly; the filter reaches the file scan."""
    return df.where(F.col(f"`{column}`") == F.lit(value))


def lookup_rows_sql(spark: SparkSession, table: str, column: str, value: str) -> DataFrame:
    """The same lookup as :func:`lookup_rows`, as parameterised SQL over a catalog table."""
    return spark.sql(
        "SELECT * FROM IDENTIFIER(:table) WHERE IDENTIFIER(:column) = :value",
        args={"table": table, "column": column, "value": value},
    )


def number_stored_rows(src: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``src``, which is read from files, with ``name``: the number of rows of the same ``keys`` before each row.

    Rows are counted per file and input split, and the counts added up. In a dataset partitioned by ``keys``, each
    file's rows have the same keys and follow each other, so nothing is sorted; else each split is sorted by them.
    """
    part = ["_split", "_file"]

    def tagged(df: DataFrame) -> DataFrame:
        return df.withColumn("_split", F.spark_partition_id()).withColumn("_seq", F.monotonically_increasing_id())

    def spans(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, *part).agg(F.count(F.lit(1)).alias("_n"), F.min("_seq").alias("_first"), F.max("_seq").alias("_last"))

    with_file = src.select("*", F.col("_metadata.file_path").alias("_file"))
    rows = tagged(with_file)
    if not spans(rows).where("_last - _first + 1 > _n").isEmpty():
        rows = tagged(with_file.sortWithinPartitions(*keys, "_file"))
    before = Window.partitionBy(*keys).orderBy(*part).rowsBetween(Window.unboundedPreceding, -1)
    offsets = spans(rows).select(*keys, *part, (F.coalesce(F.sum("_n").over(before), F.lit(0)) - F.col("_first")).alias("_offset"))
    placed = null_safe_join(rows, broadcast_if_small(offsets), [*keys, *part])
    return placed.withColumn(name, F.col("_offset") + F.col("_seq")).drop(*part, "_seq", "_offset")


def compact_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str],
    rows_per_file: int,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Rewrite ``source`` into ``target`` with the fewest files of at most ``rows_per_file`` rows.

    Every row is numbered within its partition value, and rows are sent in groups of ``rows_per_file``
    to the writers. A value holding most of the rows is thus written by many tasks in parallel, each
    file full, instead of by one task; no task gets more than one and a half times ``rows_per_file`` rows.
    """
    src = read_dataset(spark, source, fmt=fmt, schema=schema)
    columns = src.columns
    keys = list(partition_by)
    refuse_empty_text(src, keys)
    numbered = number_stored_rows(src, keys, "_position")
    # Values stand in a row, and a writer takes the files that start within half a file's rows.
    sizes = src.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    before = Window.orderBy(*keys).rowsBetween(Window.unboundedPreceding, -1)
    first = F.floor(F.coalesce(F.sum("_n").over(before), F.lit(0)) * 2 / F.lit(rows_per_file))
    starts = sizes.select(*keys, "_n", first.alias("_writer"))
    last = starts.agg(F.max(F.col("_writer") + 2 * F.floor((F.col("_n") - 1) / F.lit(rows_per_file)))).first()[0]
    placed = null_safe_join(numbered, broadcast_if_small(starts.drop("_n")), keys)
    writer = F.col("_writer") + 2 * F.floor(F.col("_position") / F.lit(rows_per_file))
    grouped = placed.repartitionById((last or 0) + 1, writer.cast("int"))
    (
        grouped.select(*[F.col(f"`{c}`") for c in columns])
        .write.mode("errorifexists")
        .format(fmt)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*keys)
        .save(target)
    )
    return read_dataset(spark, target, columns, fmt, src.schema)


def cluster_dataset(
    spark: SparkSession,
    source: str,
    target: str,
    partition_by: Sequence[str],
    key: str,
    rows_per_file: int,
    fmt: str = "parquet",
    schema: T.StructType | str | None = None,
) -> DataFrame:
    """Rewrite ``source`` into ``target`` so each file holds a narrow range of ``key``.

    Rows are range-partitioned on (partition values, key, row hash) and sorted within each
    task, so files cover mostly disjoint ``key`` ranges and their min/max statistics let
    point lookups skip them. The row hash splits a very frequent key over several files.
    """
    src = read_dataset(spark, source, fmt=fmt, schema=schema)
    columns = src.columns
    refuse_empty_text(src, partition_by)
    n = max(1, math.ceil(src.count() / rows_per_file))
    spread = F.xxhash64(*[F.col(f"`{c}`") for c in columns])
    keys = [F.col(f"`{c}`") for c in partition_by]
    arranged = src.repartitionByRange(n, *keys, F.col(key), spread).sortWithinPartitions(*keys, F.col(key))
    (
        arranged.write.mode("errorifexists")
        .format(fmt)
        .option("maxRecordsPerFile", rows_per_file)
        .partitionBy(*partition_by)
        .save(target)
    )
    return read_dataset(spark, target, columns, fmt, src.schema)


def file_profile(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Per value of ``by``: distinct non-empty data files holding its rows, and its rows."""
    with_file = df.select(*by, F.col("_metadata.file_path").alias("_file"))
    return with_file.groupBy(*by).agg(
        F.count_distinct("_file").alias("files"), F.count(F.lit(1)).alias("rows")
    )


def retain_snapshots(
    spark: SparkSession,
    df: DataFrame,
    loaded_at: str,
    as_of: _dt.datetime,
    days: int,
    target: str,
    fmt: str = "parquet",
) -> DataFrame:
    """Keep rows loaded at or after ``as_of - days`` and every row of the newest load.

    A load is the UTC calendar date of ``loaded_at``. The kept rows are written to
    ``target`` (never over the input) and read back.
    """
    cutoff = as_of - _dt.timedelta(days=days)
    newest = df.select(F.max(utc_date(loaded_at))).scalar()
    kept = df.where((F.col(loaded_at) >= F.lit(cutoff)) | (utc_date(loaded_at) == newest))
    kept.write.mode("errorifexists").format(fmt).save(target)
    return spark.read.format(fmt).load(target).select(*df.columns)


def load_history(df: DataFrame, loaded_at: str) -> DataFrame:
    """One row per load (UTC date of ``loaded_at``): first arrival, rows, cumulative rows.

    The running sum runs over the per-load aggregate, one row per load date.
    """
    loads = df.groupBy(utc_date(loaded_at).alias("load_date")).agg(
        F.min(loaded_at).alias("loaded_at"), F.count(F.lit(1)).alias("rows")
    )
    w = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return loads.withColumn("cumulative_rows", F.sum("rows").over(w).cast("bigint"))


def partition_profile(df: DataFrame) -> DataFrame:
    """Rows held by each non-empty partition of ``df``, as it is partitioned now."""
    return df.groupBy(F.spark_partition_id().alias("partition_id")).agg(F.count(F.lit(1)).alias("rows"))


SWEEP_VARIANTS: list[tuple[str, int]] = [("repartition", n) for n in (1, 7, 8, 9, 16, 24, 96, 200, 300, 4000)] + [
    ("coalesce", n) for n in (6, 5, 4, 3, 2, 1)
]


def sweep_partition_counts(
    spark: SparkSession,
    df: DataFrame,
    job: Callable[[DataFrame], DataFrame],
    target: str,
    variants: Sequence[tuple[str, int]] = SWEEP_VARIANTS,
) -> tuple[DataFrame, list[dict]]:
    """Run ``job`` after spreading ``df`` over each partition count, by shuffle or by merging.

    Each variant is materialised on its own -- its (small) result written under ``target``
    -- so its wall-clock time is measured. Returns all results, tagged with method and n,
    and the timings.
    """
    timings = []
    for method, n in variants:
        if method == "repartition":
            spread = df.repartition(n)
        elif method == "coalesce":
            spread = df.coalesce(n)
        else:
            raise ValueError(f"unknown method {method!r}")
        start = time.perf_counter()
        job(spread).write.mode("errorifexists").parquet(f"{target}/method={method}/n={n}")
        timings.append({"method": method, "n": n, "seconds": time.perf_counter() - start})
    result = spark.read.option("basePath", target).parquet(target)
    body = [c for c in result.columns if c not in ("method", "n")]
    return result.select(F.col("method").cast("string"), F.col("n").cast("int"), *body), timings
