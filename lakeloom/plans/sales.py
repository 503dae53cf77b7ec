"""Sales analysis over the online shop's invoice lines: daily upkeep, baskets, levels of detail, returning customers."""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.functions.dates import utc_date
from lakeloom.operators.pairs import shared_groups
from lakeloom.operators.upkeep import DELIVERY, take_delivery
from lakeloom.session import fresh_location, read_table

INVOICED = "MM/dd/yyyy HH:mm"


def _day(invoice_date: str = "InvoiceDate") -> Column:
    """The day of an invoice; null if its text doesn't fit."""
    return F.to_date(F.try_to_timestamp(F.col(invoice_date), F.lit(INVOICED)))


def _amount() -> Column:
    # Summed exactly, so that the order of rows doesn't matter.
    return F.col("Quantity").cast("decimal(12,0)") * F.col("UnitPrice").cast("decimal(20,6)")


def take_sales(lines: DataFrame, month: _dt.date, store: str) -> DataFrame:
    """Bring the daily sales in ``store`` up to date with the invoice lines that came in ``month``, and return them all."""
    def total(of: Column) -> Column:
        return F.coalesce(F.sum(F.when(of, _amount())), F.lit(0)).cast("decimal(38,6)")

    dated = lines.withColumn("day", _day()).where(F.col("day").isNotNull())
    parts = dated.groupBy("Country", "day").agg(
        total(F.col("Quantity") > 0).alias("sales"), total(F.col("Quantity") < 0).alias("returns"), F.count(F.lit(1)).alias("lines")
    )

    def merge(parts: DataFrame) -> DataFrame:
        merged = parts.groupBy("Country", "day").agg(
            F.sum("sales").cast("double").alias("sales"), F.sum("returns").cast("double").alias("returns"), F.sum("lines").alias("lines"),
            F.min_by("lines", DELIVERY).alias("in_time"), F.max(DELIVERY).alias("last"),
        )
        last = F.make_date(F.floor(F.col("last") / 100).cast("int"), (F.col("last") % 100).cast("int"), F.lit(1))
        return merged.select("Country", "day", "sales", "returns", "lines", (F.col("lines") - F.col("in_time")).alias("late_lines"), last.alias("last_delivery"))

    return take_delivery(parts, month.year * 100 + month.month, store, "day", merge)


DAILY_SALES = ["Country", "day", "sales", "returns", "lines", "late_lines", "last_delivery"]


def retail_daily_sales_upkeep(spark: SparkSession, data_dir: str, store: str | None = None) -> DataFrame:
    """Sales per country and day, kept current while each month's delivery of invoice lines is taken in turn.

    Late lines change the days that they belong to, and no others. Running the job again over the same ``store`` changes nothing.
    """
    lines = read_table(spark, data_dir, "retail_lines")
    store = store or fresh_location(spark, "daily-sales")
    months = sorted(r.month for r in lines.select(F.trunc(utc_date("ingested_at"), "month").alias("month")).distinct().collect())
    if not months:
        return take_sales(lines, _dt.date(1970, 1, 1), store).select(*DAILY_SALES)
    for month in months:
        start = _dt.datetime(month.year, month.month, 1, tzinfo=_dt.timezone.utc)
        end = (start + _dt.timedelta(days=31)).replace(day=1)
        stored = take_sales(lines.where((F.col("ingested_at") >= F.lit(start)) & (F.col("ingested_at") < F.lit(end))), month, store)
    return stored.select(*DAILY_SALES)


RETAIL_DAILY_SALES_SQL = """
WITH dated AS (
  SELECT Country, CAST(try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') AS DATE) AS day, Quantity,
         Quantity * CAST(UnitPrice AS DECIMAL(20,6)) AS amount,
         CAST(date_trunc('month', timezone('UTC', ingested_at)) AS DATE) AS delivery
  FROM retail_lines WHERE try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL
), placed AS (SELECT *, min(delivery) OVER (PARTITION BY Country, day) AS first_delivery FROM dated)
SELECT Country, day, CAST(coalesce(sum(amount) FILTER (Quantity > 0), 0) AS DOUBLE) AS sales,
       CAST(coalesce(sum(amount) FILTER (Quantity < 0), 0) AS DOUBLE) AS returns, count(*) AS lines,
       count(*) FILTER (delivery > first_delivery) AS late_lines, max(delivery) AS last_delivery
FROM placed GROUP BY 1, 2
"""


def retail_basket_rules(spark: SparkSession, data_dir: str, percent: float = 1.0, **split) -> DataFrame:
    """For every two stock codes that at least ``percent`` of all baskets hold together: support, confidence and lift, both ways.

    A basket is an invoice that is no cancellation. A code in too few baskets can't be in such a pair, so it is dropped
    before any pairs are made. That leaves at most 100 / ``percent`` times as many codes as a basket has on average.
    """
    lines = read_table(spark, data_dir, "retail_lines").where(~F.col("InvoiceNo").startswith("C"))
    items = lines.select("InvoiceNo", "StockCode").distinct()
    baskets = lines.agg(F.count_distinct("InvoiceNo")).scalar()
    enough = lambda n: n * 100 >= F.lit(percent) * baskets
    codes = items.groupBy("StockCode").agg(F.count(F.lit(1)).alias("n")).where(enough(F.col("n")))
    pairs = shared_groups(items.join(codes, "StockCode", "left_semi"), "InvoiceNo", "StockCode", **split).where(enough(F.col("together")))
    way = lambda a, b: F.struct(F.col(a).alias("antecedent"), F.col(b).alias("consequent"))
    ways = F.array(way("a", "b"), way("b", "a"))
    rules = pairs.select(F.explode(ways).alias("way"), F.col("together").alias("baskets")).select("way.*", "baskets")
    rules = rules.join(codes.select(F.col("StockCode").alias("antecedent"), F.col("n").alias("n_a")), "antecedent")
    rules = rules.join(codes.select(F.col("StockCode").alias("consequent"), F.col("n").alias("n_c")), "consequent")
    confidence = F.col("baskets") / F.col("n_a")
    return rules.select(
        "antecedent", "consequent", "baskets", (F.col("baskets") / baskets).alias("support"),
        confidence.alias("confidence"), (confidence / (F.col("n_c") / baskets)).alias("lift"),
    )


RETAIL_BASKET_RULES_SQL = """
WITH items AS (SELECT DISTINCT InvoiceNo, StockCode FROM retail_lines WHERE InvoiceNo NOT LIKE 'C%'),
     n AS (SELECT count(DISTINCT InvoiceNo) AS n FROM items),
     codes AS (SELECT StockCode, count(*) AS k FROM items GROUP BY 1),
     pairs AS (SELECT a.StockCode AS antecedent, b.StockCode AS consequent, count(*) AS baskets
               FROM items a JOIN items b ON a.InvoiceNo = b.InvoiceNo AND a.StockCode <> b.StockCode GROUP BY 1, 2)
SELECT antecedent, consequent, baskets, baskets / n AS support, baskets / a.k AS confidence, (baskets / a.k) / (c.k / n) AS lift
FROM pairs, n, codes a, codes c
WHERE a.StockCode = antecedent AND c.StockCode = consequent AND 100 * baskets >= n
"""


def retail_revenue_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Revenue, quantity and lines by country, month and stock code, for every choice of these to keep; the others are NULL.

    Lines are summed once, to the finest level; the other seven levels are sums of that much smaller table.
    """
    lines = read_table(spark, data_dir, "retail_lines").withColumn("month", F.trunc(_day(), "month").cast("date")).where(F.col("month").isNotNull())
    sums = {"revenue": F.sum(_amount()), "quantity": F.sum(F.col("Quantity").cast("long")), "lines": F.count(F.lit(1))}
    finest = lines.groupBy("Country", "month", "StockCode").agg(*[v.alias(k) for k, v in sums.items()])
    levels = finest.cube("Country", "month", "StockCode").agg(*[F.sum(c).alias(c) for c in sums])
    # Over no lines at all, Spark gives a grand total of nothing.
    return levels.where(F.col("lines") > 0).withColumn("revenue", F.col("revenue").cast("double"))


RETAIL_REVENUE_CUBE_SQL = """
SELECT Country, month, StockCode, CAST(sum(Quantity * CAST(UnitPrice AS DECIMAL(20,6))) AS DOUBLE) AS revenue,
       CAST(sum(Quantity) AS BIGINT) AS quantity, count(*) AS lines
FROM (SELECT *, CAST(date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS DATE) AS month FROM retail_lines)
WHERE month IS NOT NULL GROUP BY CUBE (Country, month, StockCode)
"""


def retail_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """For customers by the month of their first purchase, the share that still buys in each month after it.

    Months in which nobody of a cohort buys are there with 0. Cancellations and lines without a customer don't count.
    """
    lines = read_table(spark, data_dir, "retail_lines").where(F.col("CustomerID").isNotNull() & ~F.col("InvoiceNo").startswith("C"))
    month = F.trunc(_day(), "month")
    active = lines.select("CustomerID", (F.year(month) * 12 + F.month(month) - 1).alias("month")).where("month IS NOT NULL").distinct()
    firsts = active.groupBy("CustomerID").agg(F.min("month").alias("cohort"))
    counts = active.join(firsts, "CustomerID").groupBy("cohort", "month").agg(F.count(F.lit(1)).alias("active"))
    # One row per two calendar months from here on.
    latest = active.agg(F.max("month")).scalar()
    sizes = counts.where("month = cohort").select("cohort", F.col("active").alias("customers"), F.explode(F.sequence("cohort", latest)).alias("month"))
    found = sizes.join(counts, ["cohort", "month"], "left").withColumn("active", F.coalesce("active", F.lit(0)))
    return found.select(
        F.make_date(F.floor(F.col("cohort") / 12).cast("int"), F.col("cohort") % 12 + 1, F.lit(1)).alias("cohort"),
        (F.col("month") - F.col("cohort")).alias("months_since"), "customers", "active", (F.col("active") / F.col("customers")).alias("retention"),
    )


RETAIL_COHORT_RETENTION_SQL = """
WITH active AS (
  SELECT DISTINCT CustomerID, date_trunc('month', try_strptime(InvoiceDate, '%m/%d/%Y %H:%M')) AS month FROM retail_lines
  WHERE CustomerID IS NOT NULL AND InvoiceNo NOT LIKE 'C%' AND try_strptime(InvoiceDate, '%m/%d/%Y %H:%M') IS NOT NULL
), firsts AS (SELECT CustomerID, min(month) AS cohort FROM active GROUP BY 1),
sizes AS (SELECT cohort, count(*) AS customers FROM firsts GROUP BY 1),
months AS (SELECT cohort, customers, unnest(generate_series(cohort, (SELECT max(month) FROM active), INTERVAL 1 MONTH)) AS month FROM sizes)
SELECT CAST(m.cohort AS DATE) AS cohort, CAST(date_diff('month', m.cohort, m.month) AS INTEGER) AS months_since, customers,
       count(a.CustomerID) AS active, count(a.CustomerID) / customers AS retention
FROM months m LEFT JOIN (SELECT * FROM active JOIN firsts USING (CustomerID)) a ON a.cohort = m.cohort AND a.month = m.month
GROUP BY m.cohort, m.month, customers
"""
