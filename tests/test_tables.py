import pytest
from lakeloom.plans import credits, films
from lakeloom.sources.files import read_csv, read_csv_or_empty, write_csv
from tests.support import assert_same_rows, data_dir


def test_managed_table_rerun_replaces(spark):
    d = data_dir()
    films.managed_table_save(spark, d, database="films_rerun")
    again = films.managed_table_save(spark, d, database="films_rerun")
    source = spark.read.parquet(f"{d}/film_titles.parquet")
    assert again.count() == source.count()
    assert again.schema == source.schema


def test_partitioned_table_reads_one_partition(spark):
    d = data_dir("odd")
    got = films.titles_partitioned_table(spark, d, database="films_by_language")
    want = spark.read.parquet(f"{d}/film_titles.parquet").where("language = 'Polish'")
    assert got.columns == want.columns
    assert_same_rows(got.collect(), want.collect())
    plan = got._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(language" in plan and "(language" in plan


def test_bucketed_table_groups_without_exchange(spark):
    d = data_dir()
    stored = credits.credits_bucketed(spark, d, database="credit_buckets")
    assert stored.count() == spark.read.parquet(f"{d}/title_credits.parquet").count()
    grouped = spark.table("credit_buckets.credits").groupBy("imdb_name_id").count()
    plan = grouped._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan


def test_csv_round_trip_keeps_quotes_and_nulls(spark, tmp_path):
    # Made-up rows for the test.
    rows = [(1, 'a "quoted", text', None), (2, " padded ", "x,y"), (3, None, "['Role'], \\'s")]
    schema = "id int, a string, b string"
    df = spark.createDataFrame(rows, schema)
    write_csv(df, str(tmp_path / "c"))
    back = read_csv(spark, str(tmp_path / "c"), schema=schema)
    assert_same_rows(back.collect(), rows)
    inferred = read_csv(spark, str(tmp_path / "c"), infer=True)
    assert dict(inferred.dtypes)["id"] == "int"
    assert set(dict(read_csv(spark, str(tmp_path / "c")).dtypes).values()) == {"string"}


def test_csv_if_exists(spark, tmp_path):
    schema = "RowID bigint, FName string, Salary int"
    missing = read_csv_or_empty(spark, str(tmp_path / "nope"), schema)
    assert missing.count() == 0 and missing.schema.simpleString() == "struct<RowID:bigint,FName:string,Salary:int>"
    with pytest.raises(Exception):
        read_csv_or_empty(spark, "nosuchscheme://bucket/x", schema)


def test_json_policies_on_files(spark, tmp_path):
    from lakeloom.sources.files import read_json
    from lakeloom.sources.messages import MESSAGE_SCHEMA

    # Made-up JSON lines for the test: two good, one truncated.
    (tmp_path / "j").mkdir()
    (tmp_path / "j" / "part.json").write_text('{"id": 1}\n{\'id\': 2}\n{"id": 3, "text": "cut\n')
    keep = read_json(spark, str(tmp_path / "j"), MESSAGE_SCHEMA, "keep").collect()
    assert len(keep) == 3 and sum(r._corrupt_record is not None for r in keep) == 1
    assert read_json(spark, str(tmp_path / "j"), MESSAGE_SCHEMA, "drop").count() == 2
    with pytest.raises(Exception):
        read_json(spark, str(tmp_path / "j"), MESSAGE_SCHEMA, "fail").collect()


def test_sql_lookup_equals_dataframe_lookup(spark):
    from lakeloom.operators.layout import lookup_rows, lookup_rows_sql

    d = data_dir()
    lines = spark.read.parquet(f"{d}/retail_lines.parquet")
    lines.createOrReplaceTempView("retail_view")
    a = lookup_rows_sql(spark, "retail_view", "StockCode", "83414B")
    b = lookup_rows(lines, "StockCode", "83414B")
    assert a.count() > 0
    assert_same_rows(a.collect(), b.collect())


def test_sum_numeric_and_casts(spark):
    from lakeloom.operators.aggregates import sum_numeric_by
    from lakeloom.operators.cleaning import cast_columns

    df = spark.createDataFrame([("a", 1, 2.5, "x"), ("a", 2, None, "y"), ("b", 3, 1.0, "z")], "k string, n int, v double, s string")
    got = {r.k: (r.sum_n, r.sum_v) for r in sum_numeric_by(df, ["k"]).collect()}
    assert got == {"a": (3, 2.5), "b": (3, 1.0)}
    cast = cast_columns(spark.createDataFrame([("1",), ("x",)], "t string"), {"t": "int"})
    assert [r.t for r in cast.collect()] == [1, None]


def test_broadcast_only_after_a_size_check(spark):
    from lakeloom.operators.joins import broadcast_if_small

    small = spark.range(10).withColumnRenamed("id", "k")
    big = spark.range(1000).withColumnRenamed("id", "k")
    hinted = big.join(broadcast_if_small(small, max_rows=10), "k")._jdf.queryExecution().optimizedPlan().toString()
    plain = big.join(broadcast_if_small(small, max_rows=9), "k")._jdf.queryExecution().optimizedPlan().toString()
    assert "broadcast" in hinted.lower() and "broadcast" not in plain.lower()
