"""Profiles of a table: missing values, summary statistics, value frequencies."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMERIC_TYPES = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def null_counts(df: DataFrame, table_name: str) -> DataFrame:
    """One row per column: (table_name, column_name, null_count), from a single scan.

    NaN is a value, not a NULL, and is not counted.
    """
    counts = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).alias(c) for c in df.columns])
    long = counts.unpivot([], counts.columns, "column_name", "null_count")
    return long.select(F.lit(table_name).alias("table_name"), "column_name", F.col("null_count").cast("bigint"))


def null_counts_of(tables: Mapping[str, DataFrame]) -> DataFrame:
    """:func:`null_counts` for several tables, as one frame."""
    frames = [null_counts(df, name) for name, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def row_null_count(columns: Sequence[str]) -> Column:
    """Number of NULLs among ``columns`` in a row (NaN not counted)."""
    total = F.lit(0)
    for c in columns:
        total = total + F.col(f"`{c}`").isNull().cast("int")
    return total.cast("int")


def summary_stats(df: DataFrame, columns: Sequence[str] | None = None, accuracy: int = 10_000) -> DataFrame:
    """count, mean, sample stddev, min, approximate quartiles and max per numeric column.

    All statistics of all columns come from one aggregation; quartiles are values of the
    column with rank error at most 1/``accuracy`` of the count.
    """
    if columns is None:
        columns = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES)]
    aggs = []
    for i, c in enumerate(columns):
        x = F.col(f"`{c}`").cast("double")
        q = F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy)
        aggs.append(
            F.struct(
                F.lit(c).alias("column_name"),
                F.count(x).alias("count"),
                F.avg(x).alias("mean"),
                F.stddev_samp(x).alias("stddev"),
                F.min(x).alias("min"),
                q.getItem(0).alias("q25"),
                q.getItem(1).alias("q50"),
                q.getItem(2).alias("q75"),
                F.max(x).alias("max"),
            ).alias(f"s{i}")
        )
    wide = df.agg(*aggs)
    return wide.select(F.explode(F.array(*[F.col(f"s{i}") for i in range(len(columns))])).alias("s")).select("s.*")


def compare_means(df: DataFrame, a: str, b: str, labels: tuple[str, str] = ("a", "b")) -> DataFrame:
    """One row: both unweighted means and which is higher ('tie' if equal, NULL if unknown)."""
    ma, mb = f"{labels[0]}_mean", f"{labels[1]}_mean"
    means = df.agg(F.avg(F.col(a).cast("double")).alias(ma), F.avg(F.col(b).cast("double")).alias(mb))
    verdict = (
        F.when(F.col(ma) > F.col(mb), F.lit(labels[0]))
        .when(F.col(ma) < F.col(mb), F.lit(labels[1]))
        .when(F.col(ma) == F.col(mb), F.lit("tie"))
    )
    return means.select(ma, mb, verdict.alias("verdict"))


def value_frequencies(df: DataFrame, value: Column, name: str) -> DataFrame:
    """How often each value occurs (NULL is its own value), most frequent first."""
    counted = df.select(value.alias(name)).groupBy(name).count()
    return counted.orderBy(F.col("count").desc(), F.col(name).asc_nulls_first())
