"""Window analytics over bank transactions and the salary list, and run stamps.

Transactions of an account are ordered by date; where rows must be placed one by one (ROWS
frames, lead/lag, row numbers) they are further ordered by amount with NULLs first, and rows
still tied are identical, so the order among them does not change any result. Accounts too
large for one task are split over several (see ``positional_neighbours``).
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import utc_date
from lakeloom.operators.timelines import latest_event
from lakeloom.operators.windows import global_cumulative_sums, positional_neighbours, running_range_stats
from lakeloom.session import read_table

TXN_COLUMNS = ["AccountId", "TranDate", "TranAmt"]


def _txns(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "account_txns").select(*TXN_COLUMNS)


def account_running_total(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Running total of amounts per account up to and including each date."""
    return running_range_stats(
        _txns(spark, data_dir), "AccountId", "TranDate", "TranAmt", {"sum": "RunTotalAmt"},
        sum_type="decimal(28,2)", **split,
    )


ACCOUNT_RUNNING_TOTAL_SQL = """
SELECT AccountId, TranDate, TranAmt,
       CAST(sum(TranAmt) OVER (PARTITION BY AccountId ORDER BY TranDate) AS DECIMAL(28,2)) AS RunTotalAmt
FROM account_txns
"""


def account_running_stats(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Running average, row count, minimum, maximum and total per account and date."""
    names = {"avg": "RunAvg", "count_rows": "RunQty", "min": "RunMin", "max": "RunMax", "sum": "RunTotal"}
    return running_range_stats(
        _txns(spark, data_dir), "AccountId", "TranDate", "TranAmt", names, sum_type="decimal(28,2)", **split
    )


ACCOUNT_RUNNING_STATS_SQL = """
SELECT AccountId, TranDate, TranAmt,
       CAST(sum(TranAmt) OVER w AS DOUBLE) / count(TranAmt) OVER w AS RunAvg,
       count(*) OVER w AS RunQty, min(TranAmt) OVER w AS RunMin, max(TranAmt) OVER w AS RunMax,
       CAST(sum(TranAmt) OVER w AS DECIMAL(28,2)) AS RunTotal
FROM account_txns WINDOW w AS (PARTITION BY AccountId ORDER BY TranDate)
"""


def _neighbours(spark: SparkSession, data_dir: str, split: dict, peers: str | None = None) -> DataFrame:
    return positional_neighbours(
        _txns(spark, data_dir), "AccountId", ["TranDate", "TranAmt"], "TranAmt", peers=peers, **split
    )


def account_sliding_stats(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Statistics over each transaction and the two before it in its account, plus its
    position in the account. Large accounts are split over tasks (see
    :func:`positional_neighbours`); ``split`` tunes that."""
    rows = _neighbours(spark, data_dir, split)
    frame = [F.col("TranAmt"), F.col("_prev1"), F.col("_prev2")]
    present = sum((c.isNotNull().cast("int") for c in frame), F.lit(0))
    total = F.when(present > 0, sum((F.coalesce(c, F.lit(0)) for c in frame), F.lit(0)))
    return rows.select(
        *TXN_COLUMNS,
        F.try_divide(total.cast("double"), present.cast("double")).alias("SlideAvg"),
        F.least(F.col("_pos"), F.lit(3)).cast("bigint").alias("SlideQty"),
        F.least(*frame).alias("SlideMin"),
        F.greatest(*frame).alias("SlideMax"),
        total.cast("decimal(28,2)").alias("SlideTotal"),
        F.col("_pos").cast("int").alias("RN"),
    )


ACCOUNT_SLIDING_STATS_SQL = """
SELECT AccountId, TranDate, TranAmt,
       CAST(sum(TranAmt) OVER f AS DOUBLE) / count(TranAmt) OVER f AS SlideAvg,
       count(*) OVER f AS SlideQty, min(TranAmt) OVER f AS SlideMin, max(TranAmt) OVER f AS SlideMax,
       CAST(sum(TranAmt) OVER f AS DECIMAL(28,2)) AS SlideTotal,
       CAST(row_number() OVER w AS INTEGER) AS RN
FROM account_txns
WINDOW w AS (PARTITION BY AccountId ORDER BY TranDate, TranAmt NULLS FIRST),
       f AS (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW)
"""


def account_first_last_values(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """First and last amounts under whole-account, same-date and three-row frames.

    The last amount among rows sharing a date is, in (amount, NULLs first) order, the
    largest amount of that date.
    """
    rows = _neighbours(spark, data_dir, split, peers="TranDate")
    amt = F.col("TranAmt")
    return rows.select(
        *TXN_COLUMNS,
        F.col("_first").alias("FirstRows"),
        F.col("_first").alias("FirstRange"),
        F.when(F.col("_pos") >= 3, F.col("_prev2")).otherwise(F.col("_first")).alias("First3"),
        amt.alias("LastRows"),
        F.col("_peer_max").alias("LastRange"),
        amt.alias("Last3"),
    )


ACCOUNT_FIRST_LAST_VALUES_SQL = """
SELECT AccountId, TranDate, TranAmt,
       first_value(TranAmt) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS FirstRows,
       first_value(TranAmt) OVER (PARTITION BY AccountId ORDER BY TranDate, TranAmt NULLS FIRST
                                  RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS FirstRange,
       first_value(TranAmt) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS First3,
       last_value(TranAmt) OVER (w ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS LastRows,
       last_value(TranAmt) OVER (PARTITION BY AccountId, TranDate ORDER BY TranAmt NULLS FIRST
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING) AS LastRange,
       last_value(TranAmt) OVER (w ROWS BETWEEN 2 PRECEDING AND CURRENT ROW) AS Last3
FROM account_txns WINDOW w AS (PARTITION BY AccountId ORDER BY TranDate, TranAmt NULLS FIRST)
"""


def account_lead_lag(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Amounts one and two transactions later and earlier in the account."""
    rows = _neighbours(spark, data_dir, split)
    return rows.select(
        *TXN_COLUMNS,
        F.col("_next1").alias("Lead1"),
        F.col("_next2").alias("Lead2"),
        F.col("_prev1").alias("Lag1"),
        F.col("_prev2").alias("Lag2"),
    )


ACCOUNT_LEAD_LAG_SQL = """
SELECT AccountId, TranDate, TranAmt, lead(TranAmt, 1) OVER w AS Lead1, lead(TranAmt, 2) OVER w AS Lead2,
       lag(TranAmt, 1) OVER w AS Lag1, lag(TranAmt, 2) OVER w AS Lag2
FROM account_txns WINDOW w AS (PARTITION BY AccountId ORDER BY TranDate, TranAmt NULLS FIRST)
"""


def account_row_number_dense_rank(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Position of each transaction in its account, and the rank of its date without gaps."""
    rows = _neighbours(spark, data_dir, split, peers="TranDate")
    return rows.select(*TXN_COLUMNS, F.col("_pos").cast("int").alias("RowNum"), F.col("_dense").alias("DenseRank"))


ACCOUNT_ROW_NUMBER_DENSE_RANK_SQL = """
SELECT AccountId, TranDate, TranAmt,
       CAST(row_number() OVER (PARTITION BY AccountId ORDER BY TranDate, TranAmt NULLS FIRST) AS INTEGER) AS RowNum,
       CAST(dense_rank() OVER (PARTITION BY AccountId ORDER BY TranDate) AS INTEGER) AS DenseRank
FROM account_txns
"""


def salary_cumulative_sums(spark: SparkSession, data_dir: str, blocks: int | None = None) -> DataFrame:
    """Cumulative salary totals over the whole staff list: one row at a time (ties in RowID
    order) and tied salaries together. Computed as two-level prefix sums, so the whole
    list never passes through one task."""
    staff = read_table(spark, data_dir, "staff_salaries").select("RowID", "FName", "Salary")
    sums = global_cumulative_sums(staff, "Salary", "RowID", "Salary", "SumByRows", "SumByRange", blocks)
    return sums.select(
        "RowID", "FName", "Salary", F.col("SumByRows").cast("bigint"), F.col("SumByRange").cast("bigint")
    )


SALARY_CUMULATIVE_SUMS_SQL = """
SELECT RowID, FName, Salary,
       CAST(sum(Salary) OVER (ORDER BY Salary NULLS FIRST, RowID ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS SumByRows,
       CAST(sum(Salary) OVER (ORDER BY Salary NULLS FIRST RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT) AS SumByRange
FROM staff_salaries
"""


def run_stamp(spark: SparkSession, data_dir: str, as_of: _dt.datetime | None = None) -> DataFrame:
    """Every staff row stamped with the run's UTC date, timestamp and epoch seconds.

    ``as_of`` defaults to the clock, read once when the job is built, so all rows agree.
    """
    stamp = as_of or _dt.datetime.now(_dt.timezone.utc)
    if stamp.tzinfo is None:
        stamp = stamp.replace(tzinfo=_dt.timezone.utc)
    ts = F.lit(stamp).cast("timestamp")
    staff = read_table(spark, data_dir, "staff_salaries")
    return staff.select("RowID", utc_date(ts).alias("run_date"), ts.alias("run_ts"), F.unix_seconds(ts).alias("run_epoch"))


RUN_STAMP_SQL = """
SELECT RowID, CAST(TIMESTAMP '{as_of}' AS DATE) AS run_date, TIMESTAMP '{as_of}' AS run_ts,
       CAST(floor(epoch(TIMESTAMP '{as_of}')) AS BIGINT) AS run_epoch
FROM staff_salaries
"""


def account_monthly_statements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Opening balance, credits, debits and closing balance per account and month, quiet months included.

    Transactions are summed per month first, so a window holds an account's months and never its transactions.
    """
    def total(column) -> Column:
        return F.coalesce(F.sum(column), F.lit(0)).cast("decimal(28,2)")

    amount = F.col("TranAmt")
    months = _txns(spark, data_dir).groupBy("AccountId", F.trunc("TranDate", "month").alias("first")).agg(
        total(F.when(amount > 0, amount)).alias("credits"),
        total(F.when(amount < 0, amount)).alias("debits"),
        F.count(F.lit(1)).alias("transactions"),
    )
    account = Window.partitionBy("AccountId").orderBy("first")
    balance = F.sum(F.col("credits") + F.col("debits")).over(account.rowsBetween(Window.unboundedPreceding, 0))
    last = F.coalesce(F.add_months(F.lead("first").over(account), -1), "first")
    # Each month stands for itself and for the quiet months up to the next one.
    months = months.select("*", balance.cast("decimal(28,2)").alias("closing"), last.alias("last"))
    months = months.withColumn("month", F.explode(F.expr("sequence(first, last, interval 1 month)")))
    active = F.col("month") == F.col("first")
    none = F.lit(0).cast("decimal(28,2)")
    moved = F.when(active, F.col("credits") + F.col("debits")).otherwise(none)
    return months.select(
        "AccountId", "month", (F.col("closing") - moved).cast("decimal(28,2)").alias("opening"),
        F.when(active, F.col("credits")).otherwise(none).alias("credits"),
        F.when(active, F.col("debits")).otherwise(none).alias("debits"),
        "closing", F.when(active, F.col("transactions")).otherwise(F.lit(0).cast("long")).alias("transactions"),
    )


ACCOUNT_MONTHLY_STATEMENTS_SQL = """
WITH active AS (
  SELECT AccountId, CAST(date_trunc('month', TranDate) AS DATE) AS month, sum(greatest(TranAmt, 0)) AS credits,
         sum(least(TranAmt, 0)) AS debits, count(*) AS transactions
  FROM (SELECT AccountId, TranDate, coalesce(TranAmt, 0) AS TranAmt FROM account_txns) GROUP BY 1, 2
), spans AS (
  SELECT AccountId, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month FROM active GROUP BY AccountId
), filled AS (
  SELECT AccountId, month, coalesce(credits, 0) AS credits, coalesce(debits, 0) AS debits, coalesce(transactions, 0) AS transactions
  FROM spans LEFT JOIN active USING (AccountId, month)
), balances AS (
  SELECT *, sum(credits + debits) OVER (PARTITION BY AccountId ORDER BY month) AS closing FROM filled
)
SELECT AccountId, month, CAST(closing - credits - debits AS DECIMAL(28,2)) AS opening, CAST(credits AS DECIMAL(28,2)) AS credits,
       CAST(debits AS DECIMAL(28,2)) AS debits, CAST(closing AS DECIMAL(28,2)) AS closing, transactions
FROM balances
"""


def settlement_previous_transaction(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Each settlement transaction with the account's latest one of an earlier day, and the days since.

    Of several on that day, the one with the largest amount is taken. ``split`` says when an account is too large for one task.
    """
    rows = read_table(spark, data_dir, "settlement_txns").select(*TXN_COLUMNS)
    previous = F.struct("TranDate", "TranAmt")
    found = latest_event(rows, "TranDate", rows, "TranDate", previous, "previous", ["AccountId"], **split)
    since = F.date_diff("TranDate", "previous.TranDate")
    return found.select(*TXN_COLUMNS, F.col("previous.TranDate").alias("previous_date"), F.col("previous.TranAmt").alias("previous_amount"), since.alias("days_since"))


SETTLEMENT_PREVIOUS_TRANSACTION_SQL = """
WITH days AS (SELECT AccountId, TranDate, max(TranAmt) AS top FROM settlement_txns GROUP BY 1, 2),
     before AS (SELECT AccountId, TranDate, lag(TranDate) OVER w AS previous_date, lag(top) OVER w AS previous_amount
                FROM days WINDOW w AS (PARTITION BY AccountId ORDER BY TranDate))
SELECT t.AccountId, t.TranDate, t.TranAmt, previous_date, previous_amount, CAST(t.TranDate - previous_date AS INTEGER) AS days_since
FROM settlement_txns t JOIN before b ON t.AccountId = b.AccountId AND t.TranDate = b.TranDate
"""


def settlement_running_stats(spark: SparkSession, data_dir: str, **split) -> DataFrame:
    """Running statistics per account of the settlement transactions, a third of which are of one account.

    The frames run over one row per account and day, so that account's rows are first added up where they are read.
    """
    rows = read_table(spark, data_dir, "settlement_txns").select(*TXN_COLUMNS)
    names = {"avg": "RunAvg", "count_rows": "RunQty", "min": "RunMin", "max": "RunMax", "sum": "RunTotal"}
    return running_range_stats(rows, "AccountId", "TranDate", "TranAmt", names, sum_type="decimal(28,2)", **split)


SETTLEMENT_RUNNING_STATS_SQL = ACCOUNT_RUNNING_STATS_SQL.replace("account_txns", "settlement_txns")
