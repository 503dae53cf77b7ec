"""Structured Streaming jobs over the post feed.

The feed is a stream of records (partition, offset, timestamp, key, value) read a bounded
amount per trigger: from a folder of landed feed files, or from a Kafka topic. Every query
has its own checkpoint, so a stopped job restarts where it left off: stateless output is
written exactly once to a Parquet folder, and running counts keep their state.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lakeloom.functions.dates import millis_to_timestamp
from lakeloom.session import ensure_database, fresh_location
from lakeloom.sources.messages import PLACE_TYPE, parse_feed_lenient

# Results of a published table that stay on disk for readers that have begun.
KEPT_RESULTS = 5

# Bytes of feed files that a batch takes unless told otherwise.
BYTES_PER_TRIGGER = 10 << 30

FEED_SCHEMA = "partition int, offset bigint, timestamp timestamp, key string, value string"

PARSED_COLUMNS = [
    "partition", "offset", "time", "hashTags", "text", "userScreenName", "id", "retweetCount", "lang",
    "favoriteCount", "user", *[f.name for f in PLACE_TYPE.fields],
]


def read_feed_files(spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER, fmt: str = "parquet") -> DataFrame:
    """Stream the feed files landing in ``folder``, about ``bytes_per_trigger`` per batch; a larger file is a batch."""
    return spark.readStream.schema(FEED_SCHEMA).format(fmt).option("maxBytesPerTrigger", bytes_per_trigger).load(folder)


def read_feed_kafka(
    spark: SparkSession, servers: str, topic: str, offsets_per_trigger: int = 10_000_000, starting: str = "earliest"
) -> DataFrame:
    """Stream the feed from a Kafka topic, at most ``offsets_per_trigger`` records per batch.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting)
        .option("maxOffsetsPerTrigger", offsets_per_trigger)
        .load()
    )
    return kafka_records(raw)


def kafka_records(raw: DataFrame) -> DataFrame:
    """Records of a Kafka source with their binary keys and values as text."""
    return raw.select(
        "partition", "offset", "timestamp", F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )


def parse_and_flatten(feed: DataFrame) -> DataFrame:
    """Every record parsed (unparsed ones with NULL fields), event time from createdAt,
    place fields as top-level columns. Stateless: works on batches and streams alike."""
    parsed = parse_feed_lenient(feed)
    return parsed.select(
        "partition",
        "offset",
        millis_to_timestamp("createdAt").alias("time"),
        "hashTags", "text", "userScreenName", "id", "retweetCount", "lang", "favoriteCount", "user",
        *[F.col(f"place.{f.name}").alias(f.name) for f in PLACE_TYPE.fields],
    )


def tag_counts(feed: DataFrame, k: int = 30) -> DataFrame:
    """The ``k`` most used hashtags, lower-cased, over every record seen; ties by tag."""
    tags = parse_feed_lenient(feed).select(F.explode("hashTags").alias("tag")).where(F.col("tag").isNotNull())
    counts = tags.groupBy(F.lower("tag").alias("tag")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("tag").asc()).limit(k)


def lang_counts(feed: DataFrame) -> DataFrame:
    """Records per language; unparsed records and records without a language are NULL."""
    return parse_feed_lenient(feed).groupBy("lang").agg(F.count(F.lit(1)).alias("posts"))


def _finish(query: StreamingQuery) -> None:
    """Wait for as long as the data needs; a failed query raises its error."""
    query.awaitTermination()


def append_to_parquet(
    stream: DataFrame,
    sink: str,
    checkpoint: str,
    name: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Append ``stream`` to a Parquet folder with exactly-once file commits.

    With ``available_now`` the query processes what is there, in bounded batches, then stops.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("path", sink)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .queryName(name)
    )
    query = writer.trigger(availableNow=True).start() if available_now else writer.start()
    if available_now:
        _finish(query)
    return query


def _table_replacer(target: str) -> Callable[[DataFrame, int], None]:
    """Writes each result to its own folder, then points table ``target`` there.

    A read that has begun keeps its files: of the folders made by this query, the last few stay.
    """
    written: list[str] = []

    def replace(batch: DataFrame, _batch_id: int) -> None:
        spark = batch.sparkSession
        folder = fresh_location(spark, target)
        batch.write.parquet(folder)
        if spark.catalog.tableExists(target):
            spark.sql(f"ALTER TABLE {target} SET LOCATION '{folder}'")
        else:
            spark.catalog.createTable(target, path=folder, source="parquet", schema=batch.schema)
        spark.catalog.refreshTable(target)
        written.append(folder)
        if len(written) > KEPT_RESULTS:
            old = spark._jvm.org.apache.hadoop.fs.Path(written.pop(0))
            old.getFileSystem(spark._jsc.hadoopConfiguration()).delete(old, True)

    return replace


def publish(
    result: DataFrame,
    name: str,
    checkpoint: str,
    sink: str = "table",
    database: str | None = None,
    available_now: bool = True,
    trigger_seconds: int = 10,
) -> StreamingQuery:
    """Publish an aggregate stream as a named result replaced on every trigger.

    ``sink='memory'`` keeps the result in the driver, for small results looked at
    interactively; ``sink='table'`` points the table ``database.name`` at a new folder at
    every trigger, so that readers always find a whole result, which outlives the query and the driver. Only this query is stopped.
    """
    writer = result.writeStream.outputMode("complete").queryName(name).option("checkpointLocation", checkpoint)
    if sink == "memory":
        writer = writer.format("memory")
    elif sink == "table":
        if not database:
            raise ValueError("a table sink needs a database")
        ensure_database(result.sparkSession, database)
        replace = _table_replacer(f"{database}.{name}")
        writer = writer.foreachBatch(replace)
    else:
        raise ValueError(f"unknown sink {sink!r}")
    if available_now:
        query = writer.trigger(availableNow=True).start()
        _finish(query)
    else:
        query = writer.trigger(processingTime=f"{trigger_seconds} seconds").start()
    return query


def published_table(spark: SparkSession, name: str, sink: str = "table", database: str | None = None) -> DataFrame:
    """The current content of a result published by :func:`publish`."""
    if sink == "memory":
        return spark.table(name)
    target = f"{database}.{name}"
    spark.catalog.refreshTable(target)
    return spark.table(target)


def parse_feed_to_parquet(
    spark: SparkSession,
    source: str,
    sink: str,
    checkpoint: str,
    name: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Parse the landed feed files in ``source`` as a stream into the Parquet folder
    ``sink``; a rerun with the same checkpoint continues without loss or duplicates.
    Returns the folder's committed rows."""
    stream = parse_and_flatten(read_feed_files(spark, source, bytes_per_trigger))
    append_to_parquet(stream, sink, checkpoint, name)
    return spark.read.parquet(sink).select(*PARSED_COLUMNS)


def top_tags_table(
    spark: SparkSession,
    source: str,
    database: str,
    name: str,
    checkpoint: str,
    k: int = 30,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    sink: str = "table",
) -> DataFrame:
    """Live top-``k`` hashtag leaderboard over the landed feed, published as ``name``."""
    stream = tag_counts(read_feed_files(spark, source, bytes_per_trigger), k)
    publish(stream, name, checkpoint, sink=sink, database=database)
    return published_table(spark, name, sink, database)


def lang_counts_table(
    spark: SparkSession,
    source: str,
    database: str,
    name: str,
    checkpoint: str,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
    sink: str = "table",
) -> DataFrame:
    """Live count of records per language over the landed feed, published as ``name``."""
    stream = lang_counts(read_feed_files(spark, source, bytes_per_trigger))
    publish(stream, name, checkpoint, sink=sink, database=database)
    return published_table(spark, name, sink, database)
