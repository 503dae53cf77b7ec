import pytest
from pyspark.sql import functions as F

from lakeloom.plans import credits, shop
from tests.support import  data_dir, duck_rows

FOLDERS = ["sf0.01", "odd"]


def test_known_and_unknown_partition_credits(spark):
    d = data_dir("odd")
    known = credits.credits_known_people(spark, d)
    unknown = credits.credits_unknown_people(spark, d)
    everything = known.unionAll(unknown)
    assert everything.exceptAll(credits.credits_in_category(spark, d, "x").unionAll(
        spark.read.parquet(f"{d}/title_credits.parquet"))).count() == 0
    assert everything.count() == spark.read.parquet(f"{d}/title_credits.parquet").count()


def test_department_lookup_is_broadcast(spark):
    plan = credits.credit_departments(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan or "BroadcastExchange" in plan


def test_category_filter_reaches_scan(spark):
    plan = credits.credits_in_category(spark, data_dir())._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(category), EqualTo(category,director)]" in plan


def test_fill_checks_column_exists(spark):
    from lakeloom.operators.cleaning import fill_numeric_checked, fill_strings_checked

    df = spark.createDataFrame([(1, None)], "a int, b string")
    with pytest.raises(ValueError, match="'Weight'"):
        fill_numeric_checked(df, "Weight")
    with pytest.raises(ValueError, match="'Size'"):
        fill_strings_checked(df, ["b", "Size"])


def test_fill_weight_replaces_nan(spark):
    from lakeloom.operators.cleaning import fill_numeric_checked

    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 2.5)], "id int, Weight double")
    assert [r.Weight for r in fill_numeric_checked(df, "Weight").orderBy("id").collect()] == [0.0, 0.0, 2.5]


def test_drop_incomplete_nan_rule(spark):
    from lakeloom.operators.cleaning import drop_incomplete

    df = spark.createDataFrame([(1, float("nan")), (2, None), (3, 2.5)], "id int, w double")
    assert [r.id for r in drop_incomplete(df).collect()] == [3]
    assert sorted(r.id for r in drop_incomplete(df, nan_is_missing=False).collect()) == [1, 3]


def test_null_counts_ignore_nan(spark):
    from lakeloom.operators.profiling import null_counts

    df = spark.createDataFrame([(float("nan"), None), (None, "x")], "a double, b string")
    got = {r.column_name: r.null_count for r in null_counts(df, "t").collect()}
    assert got == {"a": 1, "b": 1}


@pytest.mark.parametrize("folder", FOLDERS)
def test_tax_freight_stats(spark, folder):
    d = data_dir(folder)
    row = shop.order_tax_freight_stats(spark, d).first()
    exact = duck_rows(
        "SELECT count(DISTINCT TaxAmt), avg(TaxAmt), max(TaxAmt), count(DISTINCT Freight), avg(Freight), max(Freight) FROM shop_orders",
        d,
    )[0]
    assert abs(row.tax_distinct - exact[0]) <= 0.15 * exact[0]
    assert abs(row.freight_distinct - exact[3]) <= 0.15 * exact[3]
    assert abs(row.tax_avg - float(exact[1])) < 1e-9 * abs(float(exact[1]))
    assert abs(row.freight_avg - float(exact[4])) < 1e-9 * abs(float(exact[4]))
    assert row.tax_max == exact[2] and row.freight_max == exact[5]


def test_time_zone_shift_examples(spark):
    import datetime as dt

    from lakeloom.functions.dates import local_to_utc, utc_to_local

    df = spark.createDataFrame(
        [(dt.datetime(2020, 1, 15, tzinfo=dt.timezone.utc),), (dt.datetime(2020, 7, 15, tzinfo=dt.timezone.utc),)], "t timestamp"
    )
    got = df.select(local_to_utc("t", "America/Los_Angeles").alias("a"), utc_to_local("t", "America/Los_Angeles").alias("b")).collect()
    assert got[0].a == dt.datetime(2020, 1, 15, 8) and got[1].a == dt.datetime(2020, 7, 15, 7)
    assert got[0].b == dt.datetime(2020, 1, 14, 16)


def test_epoch_strict_on_clean_text(spark):
    d = data_dir()
    clean = spark.read.parquet(f"{d}/page_views.parquet").where(F.col("timestamp").rlike("T"))
    from lakeloom.functions.dates import parse_utc_seconds, strict_utc_epoch_seconds

    a = clean.select(strict_utc_epoch_seconds("timestamp").alias("e"))
    b = clean.select(F.unix_seconds(parse_utc_seconds("timestamp")).alias("e"))
    assert a.exceptAll(b).count() == 0 and a.count() == b.count()


def test_parse_is_independent_of_session_zone(spark):
    from lakeloom.functions.dates import parse_utc_seconds, utc_date

    df = spark.createDataFrame([("2026-03-01T23:30:00",)], "t string")
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        row = df.select(F.unix_seconds(parse_utc_seconds("t")).alias("e"), utc_date(parse_utc_seconds("t")).alias("d")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row.e == 1772407800 and str(row.d) == "2026-03-01"
