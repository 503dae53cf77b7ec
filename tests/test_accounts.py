import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import accounts
from tests.support import assert_matches_sql, assert_same_rows, data_dir

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (accounts.account_running_total, accounts.ACCOUNT_RUNNING_TOTAL_SQL),
    (accounts.account_running_stats, accounts.ACCOUNT_RUNNING_STATS_SQL),
    (accounts.account_sliding_stats, accounts.ACCOUNT_SLIDING_STATS_SQL),
    (accounts.account_first_last_values, accounts.ACCOUNT_FIRST_LAST_VALUES_SQL),
    (accounts.account_lead_lag, accounts.ACCOUNT_LEAD_LAG_SQL),
    (accounts.account_row_number_dense_rank, accounts.ACCOUNT_ROW_NUMBER_DENSE_RANK_SQL),
    (accounts.salary_cumulative_sums, accounts.SALARY_CUMULATIVE_SUMS_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, rel=1e-9)


def test_salary_example(spark, tmp_path):
    rows = [(1, "a", 10), (2, "b", 20), (3, "c", 20), (4, "d", 30), (5, "e", None)]
    spark.createDataFrame(rows, "RowID bigint, FName string, Salary int").write.parquet(str(tmp_path / "staff_salaries.parquet"))
    for blocks in (1, 2, 3):
        got = accounts.salary_cumulative_sums(spark, str(tmp_path), blocks=blocks).orderBy("RowID").collect()
        assert [(r.SumByRows, r.SumByRange) for r in got] == [(10, 10), (30, 50), (50, 50), (80, 80), (None, None)]


def test_running_total_equals_direct_window(spark):
    d = data_dir("odd")
    from pyspark.sql import Window

    txns = spark.read.parquet(f"{d}/account_txns.parquet")
    direct = txns.select(
        "AccountId", "TranDate", "TranAmt", F.sum("TranAmt").over(Window.partitionBy("AccountId").orderBy("TranDate")).alias("r")
    )
    assert_same_rows(accounts.account_running_total(spark, d).collect(), direct.collect())


def test_run_stamp(spark):
    from tests.support import duck_rows

    d = data_dir()
    when = dt.datetime(2026, 5, 4, 23, 59, 58, 750000, tzinfo=dt.timezone.utc)
    got = accounts.run_stamp(spark, d, as_of=when)
    assert_same_rows(got.collect(), duck_rows(accounts.RUN_STAMP_SQL, d, as_of="2026-05-04 23:59:58.75"))
    live = accounts.run_stamp(spark, d).agg(F.countDistinct("run_ts"), F.countDistinct("run_epoch")).first()
    assert tuple(live) == (1, 1)


SPLIT_CASES = [
    (accounts.account_running_total, accounts.ACCOUNT_RUNNING_TOTAL_SQL),
    (accounts.account_running_stats, accounts.ACCOUNT_RUNNING_STATS_SQL),
    (accounts.account_sliding_stats, accounts.ACCOUNT_SLIDING_STATS_SQL),
    (accounts.account_first_last_values, accounts.ACCOUNT_FIRST_LAST_VALUES_SQL),
    (accounts.account_lead_lag, accounts.ACCOUNT_LEAD_LAG_SQL),
    (accounts.account_row_number_dense_rank, accounts.ACCOUNT_ROW_NUMBER_DENSE_RANK_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", SPLIT_CASES, ids=[c[0].__name__ for c in SPLIT_CASES])
def test_split_accounts_match_sql(spark, folder, job, sql):
    d = data_dir(folder)
    # Every account with more than 3 rows is treated as hot and cut into blocks of ~400 rows.
    assert_matches_sql(job(spark, d, hot_rows=3, block_rows=400), sql, d, rel=1e-9)


def test_hot_account_with_copies(spark, tmp_path):
    import random

    from tests.support import duck_rows

    # Made-up transactions: account 1 holds a third of the rows, many of them identical copies.
    rng = random.Random(5)
    rows = []
    for i in range(900):
        acct = 1 if i % 3 == 0 else rng.randint(2, 40)
        day = dt.date(2025, 1, 1) + dt.timedelta(days=rng.randint(0, 20))
        amt = None if rng.random() < 0.05 else Decimal(str(round(rng.uniform(-50, 50), 2)))
        rows.append((acct, day, amt))
    rows += [(1, dt.date(2025, 1, 5), Decimal("7.50"))] * 150
    spark.createDataFrame(rows, "AccountId bigint, TranDate date, TranAmt decimal(18,2)").write.parquet(
        str(tmp_path / "account_txns.parquet")
    )
    d = str(tmp_path)
    for job, sql in SPLIT_CASES:
        split = job(spark, d, hot_rows=100, block_rows=40)
        assert_same_rows(split.collect(), duck_rows(sql, d))


def test_positional_plan_for_small_keys_is_one_window(spark):
    from lakeloom.operators.windows import positional_neighbours

    df = spark.read.parquet(f"{data_dir()}/account_txns.parquet")
    plan = positional_neighbours(df, "AccountId", ["TranDate", "TranAmt"], "TranAmt")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Window") == 1 and "Union" not in plan
