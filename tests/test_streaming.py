import pytest
from pyspark.sql import functions as F

from lakeloom.operators.windows import range_block
from lakeloom.streaming import feed as streams
from tests.support import assert_same_rows, data_dir

SLICES = 6


def land(spark, folder, slices, first, last):
    feed = spark.read.parquet(f"{data_dir('sf0.01')}/post_feed.parquet")
    tagged = feed.withColumn("_s", range_block(feed, ["timestamp", "partition", "offset"], slices))
    for i in range(first, last):
        tagged.where(F.col("_s") == i).drop("_s").coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def batch_feed(spark):
    return spark.read.parquet(f"{data_dir('sf0.01')}/post_feed.parquet")


def test_parse_stream_survives_restart(spark, tmp_path, batch_feed):
    source, sink, ckpt = (str(tmp_path / p) for p in ("in", "out", "ckpt"))
    land(spark, source, SLICES, 0, 3)
    first = streams.parse_feed_to_parquet(spark, source, sink, ckpt, "parse_a", bytes_per_trigger=1)
    assert 0 < first.count() < batch_feed.count()
    land(spark, source, SLICES, 3, SLICES)
    again = streams.parse_feed_to_parquet(spark, source, sink, ckpt, "parse_b", bytes_per_trigger=1)
    assert again.columns == streams.PARSED_COLUMNS
    assert_same_rows(again.collect(), streams.parse_and_flatten(batch_feed).collect())


@pytest.mark.parametrize("sink", ["table", "memory"])
def test_top_tags_stream_equals_batch(spark, tmp_path, batch_feed, sink):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(spark, source, SLICES, 0, 2)
    streams.top_tags_table(spark, source, "live_tags", f"top_tags_{sink}", ckpt, sink=sink)
    land(spark, source, SLICES, 2, SLICES)
    got = streams.top_tags_table(spark, source, "live_tags", f"top_tags_{sink}", ckpt, sink=sink)
    want = streams.tag_counts(batch_feed).collect()
    assert_same_rows(got.collect(), want)
    assert len(want) == 30
    counts = [r["count"] for r in got.orderBy(F.desc("count"), "tag").collect()]
    assert counts == sorted(counts, reverse=True)
    assert not [q for q in spark.streams.active if q.name == f"top_tags_{sink}"]


def test_lang_counts_stream(spark, tmp_path, batch_feed):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(spark, source, SLICES, 0, 4)
    streams.lang_counts_table(spark, source, "live_langs", "langs", ckpt)
    land(spark, source, SLICES, 4, SLICES)
    got = streams.lang_counts_table(spark, source, "live_langs", "langs", ckpt)
    assert_same_rows(got.collect(), streams.lang_counts(batch_feed).collect())
    assert got.agg(F.sum("posts")).first()[0] == batch_feed.count()


def test_tags_are_case_insensitive(spark):
    # Made-up feed values for the test.
    rows = [(0, 1, '{"hashTags": ["SparkDays", "x"]}'), (0, 2, '{"hashTags": ["sparkdays"]}'), (0, 3, "broken")]
    df = spark.createDataFrame(rows, "partition int, offset bigint, value string")
    got = {r.tag: r["count"] for r in streams.tag_counts(df).collect()}
    assert got == {"sparkdays": 2, "x": 1}


def test_publish_on_a_timer_then_stop(spark, tmp_path, batch_feed):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(spark, source, SLICES, 0, SLICES)
    other = spark.readStream.format("rate").option("rowsPerSecond", 1).load().writeStream.format("noop").queryName("bystander").start()
    stream = streams.lang_counts(streams.read_feed_files(spark, source, 2))
    query = streams.publish(stream, "langs_timed", ckpt, sink="memory", available_now=False, trigger_seconds=1)
    try:
        query.processAllAvailable()
        got = streams.published_table(spark, "langs_timed", sink="memory")
        assert_same_rows(got.collect(), streams.lang_counts(batch_feed).collect())
    finally:
        query.stop()
    assert other.isActive
    other.stop()


def test_published_table_survives_a_restart_without_new_data(spark, tmp_path, batch_feed):
    source, ckpt = str(tmp_path / "in"), str(tmp_path / "ckpt")
    land(spark, source, SLICES, 0, SLICES)
    streams.top_tags_table(spark, source, "live_again", "tags_again", ckpt)
    again = streams.top_tags_table(spark, source, "live_again", "tags_again", ckpt)
    assert_same_rows(again.collect(), streams.tag_counts(batch_feed).collect())
