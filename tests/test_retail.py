import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from lakeloom.plans import retail
from tests.support import assert_matches_sql, assert_same_rows, data_dir, duck_rows

FOLDERS = ["sf0.01", "odd"]

CASES = [
    (retail.retail_partitioned_dataset, retail.RETAIL_LINES_SQL),
    (retail.retail_stockcode_lookup, retail.RETAIL_STOCKCODE_LOOKUP_SQL),
    (retail.retail_compact, retail.RETAIL_LINES_SQL),
    (retail.retail_cluster_stockcode, retail.RETAIL_LINES_SQL),
    (retail.retail_load_history, retail.RETAIL_LOAD_HISTORY_SQL),
    (retail.retail_dedup_lines, retail.RETAIL_DEDUP_LINES_SQL),
    (retail.retail_customer_revenue, retail.RETAIL_CUSTOMER_REVENUE_SQL),
    (retail.retail_country_monthly_running, retail.RETAIL_COUNTRY_MONTHLY_RUNNING_SQL),
]


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_job_matches_sql(spark, folder, job, sql):
    d = data_dir(folder)
    assert_matches_sql(job(spark, d), sql, d, rel=1e-9)


def test_partitioned_dataset_types_and_rerun(spark, tmp_path):
    d = data_dir()
    where = str(tmp_path / "by_country")
    first = retail.retail_partitioned_dataset(spark, d, location=where, table="retail_rerun")
    second = retail.retail_partitioned_dataset(spark, d, location=where, table="retail_rerun")
    source = spark.read.parquet(f"{d}/retail_lines.parquet")
    assert first.schema == source.select(*retail.RETAIL_COLUMNS).schema
    assert second.count() == source.count()
    assert (tmp_path / "by_country" / "Country=United Kingdom").is_dir()


@pytest.mark.parametrize("rows_per_file", [700, 5000])
def test_compact_writes_fewest_files(spark, tmp_path, rows_per_file):
    d = data_dir()
    src = retail.store_partitioned(spark, d, str(tmp_path / "src"))
    out = retail.retail_compact(spark, d, source=src, target=str(tmp_path / "dst"), rows_per_file=rows_per_file)
    profile = {r.Country: (r.files, r.rows) for r in retail.retail_file_profile(spark, d, location=str(tmp_path / "dst")).collect()}
    expected = dict(duck_rows(retail.RETAIL_FILE_PROFILE_ROWS_SQL, d))
    assert {c: rows for c, (_, rows) in profile.items()} == expected
    for country, (files, rows) in profile.items():
        assert files == math.ceil(rows / rows_per_file), country
    per_file = out.groupBy(F.col("_metadata.file_path")).count().agg(F.max("count")).first()[0]
    assert per_file <= rows_per_file


def test_cluster_keeps_lookup_and_narrows_files(spark, tmp_path):
    d = data_dir()
    src = retail.store_partitioned(spark, d, str(tmp_path / "src"))
    retail.retail_cluster_stockcode(spark, d, source=src, target=str(tmp_path / "dst"), rows_per_file=1000)
    before = retail.retail_stockcode_lookup(spark, d, location=src)
    after = retail.retail_stockcode_lookup(spark, d, location=str(tmp_path / "dst"))
    assert_same_rows(before.collect(), after.collect())
    stored = spark.read.parquet(str(tmp_path / "dst"))
    code = retail.DEFAULT_STOCK_CODE
    spans = stored.groupBy("Country", F.col("_metadata.file_path").alias("f")).agg(
        F.min("StockCode").alias("lo"), F.max("StockCode").alias("hi"), F.count_if(F.col("StockCode") == code).alias("has")
    )
    per_country = spans.groupBy("Country").agg(
        F.count("*").alias("files"),
        F.count_if((F.col("lo") <= code) & (F.col("hi") >= code)).alias("covering"),
        F.count_if(F.col("has") > 0).alias("containing"),
    ).collect()
    big = [r for r in per_country if r.files >= 3]
    assert big, "expected some countries with several files"
    for r in big:
        assert r.covering <= r.containing + 1, r
    plan = after._jdf.queryExecution().executedPlan().toString()
    assert f"EqualTo(StockCode,{code})" in plan


def test_retain_snapshots(spark):
    d = data_dir()
    as_of = dt.datetime(2026, 11, 1, tzinfo=dt.timezone.utc)
    got = retail.retail_retain_snapshots(spark, d, as_of=as_of, days=45)
    assert_same_rows(got.collect(), duck_rows(retail.RETAIL_RETAIN_SNAPSHOTS_SQL, d, as_of="2026-11-01 00:00:00+00", days=45))
    only_newest = retail.retail_retain_snapshots(spark, d, as_of=dt.datetime(2030, 1, 1, tzinfo=dt.timezone.utc), days=1)
    newest = spark.read.parquet(f"{d}/retail_lines.parquet").agg(F.max("ingested_at")).first()[0].date()
    dates = {r[0] for r in only_newest.select(F.to_date("ingested_at")).distinct().collect()}
    assert dates == {newest}


def test_load_history_total(spark):
    d = data_dir("odd")
    rows = retail.retail_load_history(spark, d).orderBy("load_date").collect()
    assert rows[-1].cumulative_rows == spark.read.parquet(f"{d}/retail_lines.parquet").count()


def test_lookup_files_scanned(spark):
    d = data_dir()
    rows = {r.layout: r for r in retail.retail_lookup_files_scanned(spark, d, rows_per_file=700).collect()}
    assert set(rows) == {"stored", "compacted", "clustered"}
    matching = duck_rows(retail.RETAIL_STOCKCODE_LOOKUP_SQL, d)
    for r in rows.values():
        assert r.rows_matching == len(matching)
        assert 0 < r.files_admitting <= r.files
    assert rows["clustered"].files_admitting < rows["compacted"].files_admitting


def test_compact_with_countries_spread_over_many_splits(spark, tmp_path):
    from lakeloom.operators.layout import compact_dataset

    d = data_dir()
    src = str(tmp_path / "spread")
    lines = spark.read.parquet(f"{d}/retail_lines.parquet")
    lines.repartition(6).write.partitionBy("Country").parquet(src)
    assert len(spark.read.parquet(src).inputFiles()) > 40
    out = compact_dataset(spark, src, str(tmp_path / "dst"), ["Country"], 500)
    profile = retail.retail_file_profile(spark, d, location=str(tmp_path / "dst")).collect()
    expected = dict(duck_rows(retail.RETAIL_FILE_PROFILE_ROWS_SQL, d))
    assert {r.Country: r.rows for r in profile} == expected
    for r in profile:
        assert r.files == math.ceil(r.rows / 500), r
    assert_same_rows(out.select(*lines.columns).collect(), lines.collect())


def test_new_location_jobs_never_delete_an_existing_target(spark, tmp_path):
    d = data_dir()
    src = retail.store_partitioned(spark, d, str(tmp_path / "src"))
    taken = tmp_path / "taken"
    taken.mkdir()
    (taken / "keep.txt").write_text("not ours")
    with pytest.raises(Exception):
        retail.retail_compact(spark, d, source=src, target=str(taken))
    with pytest.raises(Exception):
        retail.retail_cluster_stockcode(spark, d, source=src, target=str(taken))
    assert (taken / "keep.txt").read_text() == "not ours"


@pytest.mark.parametrize("partitioned", [True, False])
def test_stored_rows_are_numbered_per_country(spark, tmp_path, partitioned):
    from lakeloom.operators.layout import number_stored_rows

    rows = spark.range(1000).select(F.when(F.col("id") % 10 > 1, "A").when(F.col("id") % 10 > 0, "B").alias("Country"), "id").repartition(5)
    (rows.write.partitionBy("Country") if partitioned else rows.write).parquet(str(tmp_path / "rows"))
    numbered = number_stored_rows(spark.read.parquet(str(tmp_path / "rows")), ["Country"], "number")
    found = {}
    for r in numbered.collect():
        found.setdefault(r.Country, []).append(r.number)
    assert {k: sorted(v) for k, v in found.items()} == {"A": list(range(800)), "B": list(range(100)), None: list(range(100))}


def test_rows_of_a_partitioned_dataset_are_numbered_without_sorting_them(spark, tmp_path):
    from lakeloom.operators.layout import number_stored_rows

    where = retail.store_partitioned(spark, data_dir(), str(tmp_path / "src"))
    numbered = number_stored_rows(spark.read.parquet(where), ["Country"], "number")
    plan = numbered._jdf.queryExecution().optimizedPlan().toString()
    assert "Sort [" not in plan


def test_rows_of_one_country_are_stored_by_several_tasks(spark, tmp_path):
    from lakeloom.operators.layout import write_partitioned

    text = F.concat(*[F.sha2(F.concat_ws("-", "id", F.lit(i)), 256) for i in range(4)])
    rows = spark.range(0, 60_000, 1, 1).select("id", text.alias("text"), F.when(F.col("id") % 100 > 0, "A").otherwise("B").alias("Country"))
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "1m")
    try:
        write_partitioned(rows, str(tmp_path / "rows"), ["Country"])
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    stored = spark.read.parquet(str(tmp_path / "rows"))
    files = stored.groupBy("Country", F.col("_metadata.file_path")).count().collect()
    assert sum(r["count"] for r in files) == 60_000
    assert max(r["count"] for r in files) < 30_000
    assert sum(r.Country == "B" for r in files) <= 2
