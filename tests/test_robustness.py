"""Inputs that earlier broke a job: odd numbers, trailing text, digit-like names, taken table names."""

import datetime as dt
import threading

import pytest
from pyspark.errors import PySparkException

from lakeloom.functions.dates import format_epoch_millis_utc, millis_to_timestamp
from lakeloom.operators.layout import cluster_dataset, compact_dataset, register_external_table, write_partitioned
from lakeloom.session import ensure_database, fresh_name
from lakeloom.sources.files import read_csv, write_csv
from lakeloom.sources.messages import parse_messages
from lakeloom.streaming import feed


def test_times_out_of_range_are_null(spark):
    rows = spark.createDataFrame([(9223372036854775807,), (-9223372036854775808,), (1500,), (None,)], "m bigint")
    got = rows.select(millis_to_timestamp("m"), format_epoch_millis_utc("m")).collect()
    assert [r[1] for r in got] == [None, None, "01-01-1970 00:00:01", None]
    assert [r[0] is None for r in got] == [True, True, False, True]


def test_text_after_an_object_is_malformed(spark):
    # Made-up messages.
    values = ['{"id":1}', '{"id":2} junk', '{"id":3}{"id":4}', "[]", "{'id':5}"]
    df = spark.createDataFrame([(0, i, v) for i, v in enumerate(values)], "partition int, offset bigint, value string")
    kept = {r.offset: (r.id, r._corrupt_record) for r in parse_messages(df).collect()}
    assert kept == {0: (1, None), 1: (None, values[1]), 2: (None, values[2]), 3: (None, "[]"), 4: (5, None)}
    assert {r.id for r in parse_messages(df, "drop").collect()} == {1, 5}
    with pytest.raises(PySparkException):
        parse_messages(df.where("offset < 2"), "fail").collect()


def test_digit_like_partition_values_stay_text(spark, tmp_path):
    schema = "n int, country string"
    rows = [(1, "007"), (2, "12"), (3, "007")]
    write_partitioned(spark.createDataFrame(rows, schema).repartition(8), f"{tmp_path}/in", ["country"])
    assert len(list((tmp_path / "in").glob("*/part-*"))) == 2
    compacted = compact_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/a", ["country"], 10, schema=schema)
    clustered = cluster_dataset(spark, f"{tmp_path}/in", f"{tmp_path}/b", ["country"], "n", 10, schema=schema)
    assert sorted(map(tuple, compacted.collect())) == sorted(map(tuple, clustered.collect())) == sorted(rows)


def test_registering_a_table_deletes_no_files(spark, tmp_path):
    database = ensure_database(spark, fresh_name("register"))
    rows = spark.range(3)
    rows.write.parquet(f"{tmp_path}/a")
    rows.write.parquet(f"{tmp_path}/b")
    rows.write.saveAsTable(f"{database}.managed")
    rows.createOrReplaceTempView("register_source")
    spark.sql(f"CREATE VIEW {database}.seen AS SELECT 1 AS id")
    with pytest.raises(ValueError, match="managed"):
        register_external_table(spark, f"{database}.managed", f"{tmp_path}/a", "id bigint")
    assert spark.table(f"{database}.managed").count() == 3
    for name in ("seen", "own", "own"):
        assert register_external_table(spark, f"{database}.{name}", f"{tmp_path}/b", "id bigint").count() == 3
    assert spark.read.parquet(f"{tmp_path}/b").count() == 3


def test_csv_keeps_empty_text_and_null_apart(spark, tmp_path):
    rows = [("a", ""), ("b", None), ("", "x,\"y\"")]
    write_csv(spark.createDataFrame(rows, "k string, v string"), f"{tmp_path}/csv")
    for read in ({"schema": "k string, v string"}, {"infer": True}, {}):
        assert {tuple(r) for r in read_csv(spark, f"{tmp_path}/csv", **read).collect()} == set(rows)


def test_published_table_is_never_missing(spark):
    database, target = ensure_database(spark, fresh_name("live")), "counts"
    replace = feed._table_replacer(f"{database}.{target}")
    replace(spark.range(1), 0)
    faults, done = [], threading.Event()

    def read():
        while not done.is_set():
            try:
                assert spark.table(f"{database}.{target}").count() > 0
            except Exception as fault:
                faults.append(fault)

    reader = threading.Thread(target=read)
    reader.start()
    for i in range(1, 8):
        replace(spark.range(i + 1), i)
    done.set()
    reader.join()
    assert not faults
    assert feed.published_table(spark, target, database=database).count() == 8


def test_kafka_records_are_text(spark):
    raw = spark.createDataFrame([(0, 1, dt.datetime(2026, 5, 4), b"k", "é".encode(), "t")], "partition int, offset bigint, timestamp timestamp, key binary, value binary, topic string")
    assert tuple(feed.kafka_records(raw).select("key", "value").first()) == ("k", "é")


def test_text_that_looks_missing_survives_csv(spark, tmp_path):
    rows = [("\\N", 1), ("", 2), (None, 3), ('"', None), ("NULL", 5), (" ", 6), ("a,\"b\"", 7), ("\\", 8)]
    df = spark.createDataFrame(rows, "t string, n int")
    write_csv(df, f"{tmp_path}/csv")
    assert sorted(map(tuple, read_csv(spark, f"{tmp_path}/csv", df.schema).collect()), key=str) == sorted(rows, key=str)
    for options in ({}, {"infer": True}):
        found = read_csv(spark, f"{tmp_path}/csv", **options).collect()
        assert sorted(((r.t, r.n and int(r.n)) for r in found), key=str) == sorted(rows, key=str)
