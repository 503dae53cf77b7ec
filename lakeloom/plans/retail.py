"""Jobs over the online shop's invoice lines: stored layout, lookups, loads, revenue."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.operators.layout import (
    cluster_dataset,
    compact_dataset,
    file_profile,
    load_history,
    lookup_rows,
    lookup_rows_sql,
    read_dataset,
    register_external_table,
    retain_snapshots,
    write_partitioned,
)
from lakeloom.operators.windows import null_safe_join
from lakeloom.session import fresh_location, fresh_name, read_table

RETAIL_COLUMNS = [
    "InvoiceNo", "StockCode", "Description", "Quantity", "InvoiceDate", "UnitPrice", "CustomerID", "Country",
    "ingested_at",
]
RETAIL_DDL = (
    "InvoiceNo STRING, StockCode STRING, Description STRING, Quantity INT, InvoiceDate STRING, "
    "UnitPrice DOUBLE, CustomerID BIGINT, ingested_at TIMESTAMP, Country STRING"
)
# Default number of rows per file when compacting or clustering.
ROWS_PER_FILE = 5_000_000
# Stock code fetched by the lookup job when none is given.
DEFAULT_STOCK_CODE = "83414B"


def _lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "retail_lines").select(*RETAIL_COLUMNS)


def store_partitioned(spark: SparkSession, data_dir: str, location: str | None = None) -> str:
    """Write the retail lines to ``location`` with one directory per country; return it."""
    where = location or fresh_location(spark, "retail_by_country")
    write_partitioned(_lines(spark, data_dir), where, ["Country"])
    return where


def retail_partitioned_dataset(
    spark: SparkSession, data_dir: str, location: str | None = None, table: str | None = None
) -> DataFrame:
    """Retail lines stored by country, registered as an external table and read through it."""
    where = store_partitioned(spark, data_dir, location)
    name = table or fresh_name("retail_lines")
    registered = register_external_table(spark, name, where, RETAIL_DDL, ["Country"])
    return registered.select(*RETAIL_COLUMNS)


RETAIL_LINES_SQL = "SELECT * FROM retail_lines"


def retail_stockcode_lookup(
    spark: SparkSession, data_dir: str, code: str = DEFAULT_STOCK_CODE, location: str | None = None
) -> DataFrame:
    """All lines of one stock code, from the table or from a stored dataset at ``location``."""
    lines = read_dataset(spark, location, RETAIL_COLUMNS, schema=RETAIL_DDL) if location else _lines(spark, data_dir)
    return lookup_rows(lines, "StockCode", code)


def retail_stockcode_query(spark: SparkSession, data_dir: str, code: str = DEFAULT_STOCK_CODE) -> DataFrame:
    """The same lookup as a SQL query over the dataset's table in the catalog."""
    name = fresh_name("retail_lines")
    register_external_table(spark, name, store_partitioned(spark, data_dir), RETAIL_DDL, ["Country"])
    return lookup_rows_sql(spark, name, "StockCode", code).select(*RETAIL_COLUMNS)


RETAIL_STOCKCODE_LOOKUP_SQL = f"SELECT * FROM retail_lines WHERE StockCode = '{DEFAULT_STOCK_CODE}'"


def retail_compact(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """The stored dataset rewritten to a new location in the fewest files of at most
    ``rows_per_file`` rows per country."""
    src = source or store_partitioned(spark, data_dir)
    dst = target or fresh_location(spark, "retail_compacted")
    return compact_dataset(spark, src, dst, ["Country"], rows_per_file, schema=RETAIL_DDL).select(*RETAIL_COLUMNS)


def retail_cluster_stockcode(
    spark: SparkSession,
    data_dir: str,
    source: str | None = None,
    target: str | None = None,
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """The stored dataset rewritten to a new location with rows ordered by stock code within
    each country, so files cover narrow stock-code ranges."""
    src = source or store_partitioned(spark, data_dir)
    dst = target or fresh_location(spark, "retail_clustered")
    return cluster_dataset(spark, src, dst, ["Country"], "StockCode", rows_per_file, schema=RETAIL_DDL).select(*RETAIL_COLUMNS)


def retail_file_profile(
    spark: SparkSession, data_dir: str, location: str | None = None, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Per country of a compacted dataset: its non-empty data files and rows."""
    stored = read_dataset(spark, location, schema=RETAIL_DDL) if location else retail_compact(spark, data_dir, rows_per_file=rows_per_file)
    return file_profile(stored, ["Country"])


RETAIL_FILE_PROFILE_ROWS_SQL = "SELECT Country, count(*) AS rows FROM retail_lines GROUP BY 1"


def retail_retain_snapshots(
    spark: SparkSession,
    data_dir: str,
    as_of: _dt.datetime | None = None,
    days: int = 30,
    target: str | None = None,
) -> DataFrame:
    """Lines loaded within ``days`` before ``as_of`` plus the whole newest load, written to a
    new location. ``as_of`` defaults to now."""
    when = as_of or _dt.datetime.now(_dt.timezone.utc)
    if when.tzinfo is None:
        when = when.replace(tzinfo=_dt.timezone.utc)
    dst = target or fresh_location(spark, "retail_retained")
    return retain_snapshots(spark, _lines(spark, data_dir), "ingested_at", when, days, dst)


RETAIL_RETAIN_SNAPSHOTS_SQL = """
SELECT * FROM retail_lines
WHERE ingested_at >= TIMESTAMPTZ '{as_of}' - INTERVAL {days} DAY
   OR CAST(timezone('UTC', ingested_at) AS DATE) = (SELECT max(CAST(timezone('UTC', ingested_at) AS DATE)) FROM retail_lines)
"""


def retail_load_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per load (UTC date of arrival): first arrival, rows and cumulative rows."""
    return load_history(_lines(spark, data_dir), "ingested_at")


RETAIL_LOAD_HISTORY_SQL = """
SELECT load_date, loaded_at, rows, CAST(sum(rows) OVER (ORDER BY load_date) AS BIGINT) AS cumulative_rows
FROM (SELECT CAST(timezone('UTC', ingested_at) AS DATE) AS load_date, min(ingested_at) AS loaded_at, count(*) AS rows
      FROM retail_lines GROUP BY 1)
"""


def retail_dedup_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each distinct invoice line once."""
    return _lines(spark, data_dir).distinct()


RETAIL_DEDUP_LINES_SQL = "SELECT DISTINCT * FROM retail_lines"


def _revenue(lines: DataFrame) -> F.Column:
    # Money is summed exactly as decimal and turned into a double at the end, so the result
    # does not depend on the order rows are added in.
    return F.sum(F.col("Quantity").cast("decimal(12,0)") * F.col("UnitPrice").cast("decimal(20,6)")).cast("double")


def retail_customer_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Net revenue, lines and distinct invoices per known customer and country."""
    lines = _lines(spark, data_dir).where(F.col("CustomerID").isNotNull())
    return lines.groupBy("CustomerID", "Country").agg(
        _revenue(lines).alias("revenue"),
        F.count(F.lit(1)).alias("lines"),
        F.count_distinct("InvoiceNo").alias("invoices"),
    )


RETAIL_CUSTOMER_REVENUE_SQL = """
SELECT CustomerID, Country, CAST(sum(Quantity * CAST(UnitPrice AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       count(*) AS lines, count(DISTINCT InvoiceNo) AS invoices
FROM retail_lines WHERE CustomerID IS NOT NULL GROUP BY 1, 2
"""


def retail_country_monthly_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Monthly revenue per country and its running total over the country's months.

    The running window runs over the monthly aggregate: one row per (country, month).
    """
    lines = _lines(spark, data_dir)
    invoiced = F.try_to_timestamp(F.col("InvoiceDate"), F.lit("MM/dd/yyyy HH:mm"))
    dated = lines.withColumn("month", F.trunc(F.to_date(invoiced), "month")).where(F.col("month").isNotNull())
    monthly = dated.groupBy("Country", "month").agg(_revenue(dated).alias("revenue"))
    w = Window.partitionBy("Country").orderBy("month").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return monthly.withColumn("running_revenue", F.sum("revenue").over(w))


RETAIL_COUNTRY_MONTHLY_RUNNING_SQL = """
SELECT Country, month, revenue, sum(revenue) OVER (PARTITION BY Country ORDER BY month) AS running_revenue
FROM (SELECT Country, CAST(date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month,
             CAST(sum(Quantity * CAST(UnitPrice AS DECIMAL(20,6))) AS DOUBLE) AS revenue
      FROM retail_lines WHERE try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL GROUP BY 1, 2)
"""


def files_admitting(df: DataFrame, column: str, value: str, layout: str) -> DataFrame:
    """For one stored layout: its data files, the files whose ``column`` min/max range admits
    ``value`` (those a lookup cannot skip), and the rows that match."""
    per_file = df.groupBy(F.col("_metadata.file_path").alias("_file")).agg(
        F.min(column).alias("_lo"), F.max(column).alias("_hi"), F.count_if(F.col(column) == F.lit(value)).alias("_hits")
    )
    admits = (F.col("_lo") <= F.lit(value)) & (F.col("_hi") >= F.lit(value))
    return per_file.agg(
        F.count(F.lit(1)).alias("files"), F.count_if(admits).alias("files_admitting"), F.sum("_hits").alias("rows_matching")
    ).select(F.lit(layout).alias("layout"), "files", "files_admitting", F.col("rows_matching").cast("bigint"))


def retail_lookup_files_scanned(
    spark: SparkSession, data_dir: str, code: str = DEFAULT_STOCK_CODE, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Files a stock-code lookup must open under three layouts of the retail lines: as
    stored by country, compacted, and clustered by stock code."""
    stored = store_partitioned(spark, data_dir)
    compacted = fresh_location(spark, "retail_compacted")
    clustered = fresh_location(spark, "retail_clustered")
    compact_dataset(spark, stored, compacted, ["Country"], rows_per_file, schema=RETAIL_DDL)
    cluster_dataset(spark, stored, clustered, ["Country"], "StockCode", rows_per_file, schema=RETAIL_DDL)
    layouts = [("stored", stored), ("compacted", compacted), ("clustered", clustered)]
    parts = [files_admitting(spark.read.parquet(path), "StockCode", code, name) for name, path in layouts]
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def retail_compaction_report(spark: SparkSession, source: str, rows_per_file: int | None = None) -> DataFrame:
    """Compact the dataset at ``source`` into a new location, and report rows and files per country, before and after.

    ``rows_per_file`` is by default a tenth of the largest country's rows. However the rows were spread over files,
    each country ends up in the fewest files.
    """
    before = file_profile(read_dataset(spark, source, schema=RETAIL_DDL), ["Country"]).withColumnRenamed("files", "source_files")
    most = before.agg(F.max("rows")).first()[0] or 1
    target = fresh_location(spark, "retail_compacted")
    compacted = compact_dataset(spark, source, target, ["Country"], rows_per_file or -(-most // 10), schema=RETAIL_DDL)
    return null_safe_join(file_profile(compacted, ["Country"]), before.drop("rows"), ["Country"]).select("Country", "rows", "source_files", "files")


RETAIL_COMPACTION_REPORT_SQL = """
WITH c AS (SELECT Country, count(*) AS rows FROM retail_lines GROUP BY 1), p AS (SELECT ceil(max(rows) / 10) AS n FROM c)
SELECT Country, rows, CAST(ceil(rows / n) AS BIGINT) AS files FROM c, p
"""
