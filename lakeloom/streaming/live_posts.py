"""Live results over posts that each count once, however often the topic delivers them.

The posts seen so far are the state of a streaming aggregate by id. Spark gives every batch one clock time, so a post is new if
all its records carry the time of this batch. New posts are added up by hour and hashtag or by user and half hour,
and these sums are taken as a delivery (see ``operators.upkeep``), numbered like the batch: a batch that is
repeated after a failure replaces its own sums.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.functions.dates import millis_to_timestamp
from lakeloom.operators.layout import register_external_table
from lakeloom.operators.upkeep import take_delivery
from lakeloom.session import ensure_database
from lakeloom.sources.messages import parse_messages
from lakeloom.streaming.feed import BYTES_PER_TRIGGER, append_to_parquet, kafka_records

# What a topic delivers: keys and values are bytes.
TOPIC_SCHEMA = "partition int, offset bigint, timestamp timestamp, key binary, value binary"
ARRIVAL = ["timestamp", "partition", "offset"]

HOUR_MS = 3_600_000
PAUSE_MS = 1_800_000
# Users are kept in so many groups; a batch rewrites the groups of its users.
USER_GROUPS = 16


def read_topic_files(spark: SparkSession, folder: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Stream the topic records landing in ``folder``, with keys and values as text."""
    raw = spark.readStream.schema(TOPIC_SCHEMA).option("maxBytesPerTrigger", bytes_per_trigger).parquet(folder)
    return kafka_records(raw)


def posts(records: DataFrame) -> DataFrame:
    """The well-formed posts among ``records`` that have an id, each with its place in the order of arrival."""
    return parse_messages(records, "drop", carry=ARRIVAL).where(F.col("id").isNotNull())


def each_once(stream: DataFrame, take: Callable[[DataFrame, int], None], name: str, checkpoint: str) -> None:
    """Give ``take`` the first record of every post in the batch in which it arrives, with the batch's number.

    Records must arrive in order. The query works through what is there and stops; with the same ``checkpoint`` it goes on
    where it stopped.
    """
    body = [c for c in stream.columns if c != "id"]
    seen = stream.withColumn("batch_time", F.current_timestamp()).groupBy("id").agg(
        F.min_by(F.struct(*body), F.struct(*ARRIVAL)).alias("first"), F.min("batch_time").alias("since"), F.max("batch_time").alias("latest")
    )

    def new_posts(batch: DataFrame, number: int) -> None:
        take(batch.where("since = latest").select("id", "first.*"), number)

    writer = seen.writeStream.outputMode("update").foreachBatch(new_posts).queryName(name)
    writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start().awaitTermination()


def tag_hours(new: DataFrame) -> DataFrame:
    """Posts per hour of ``createdAt``, in hours since 1970, and lower-cased hashtag; a tag counts once a post."""
    dated = new.where(millis_to_timestamp("createdAt").isNotNull())
    tags = F.array_distinct(F.transform("hashTags", lambda t: F.lower(t)))
    rows = dated.select(F.floor(F.col("createdAt") / HOUR_MS).cast("int").alias("hour_number"), F.explode(tags).alias("tag"))
    return rows.where(F.col("tag").isNotNull()).groupBy("hour_number", "tag").agg(F.count(F.lit(1)).alias("posts"))


def top_tags_by_hour(parts: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most used tags of each hour, ties by tag."""
    counts = parts.groupBy("hour_number", "tag").agg(F.sum("posts").alias("posts"))
    rank = F.row_number().over(Window.partitionBy("hour_number").orderBy(F.col("posts").desc(), "tag"))
    start = F.timestamp_seconds(F.col("hour_number").cast("long") * 3600)
    return counts.withColumn("rank", rank).where(F.col("rank") <= k).select("hour_number", start.alias("hour"), "rank", "tag", "posts")


def user_half_hours(new: DataFrame) -> DataFrame:
    """First and last time and number of each user's posts per half hour; posts of one half hour are always one session."""
    dated = new.where(F.col("user").isNotNull() & millis_to_timestamp("createdAt").isNotNull())
    group, slot = F.pmod(F.hash("user"), F.lit(USER_GROUPS)).alias("user_group"), F.floor(F.col("createdAt") / PAUSE_MS).alias("slot")
    return dated.groupBy(group, "user", slot).agg(F.min("createdAt").alias("first"), F.max("createdAt").alias("last"), F.count(F.lit(1)).alias("posts"))


def user_sessions(parts: DataFrame) -> DataFrame:
    """Join half hours to sessions: a new one starts when a user has paused for half an hour or more."""
    slots = parts.groupBy("user_group", "user", "slot").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts"))
    by_time = Window.partitionBy("user_group", "user").orderBy("slot")
    opens = F.coalesce(F.col("first") - F.lag("last").over(by_time) >= PAUSE_MS, F.lit(True)).cast("int")
    numbered = slots.withColumn("opens", opens).withColumn("session", F.sum("opens").over(by_time.rowsBetween(Window.unboundedPreceding, 0)))
    sessions = numbered.groupBy("user_group", "user", "session").agg(F.min("first").alias("first"), F.max("last").alias("last"), F.sum("posts").alias("posts"))
    return sessions.select("user_group", "user", F.timestamp_millis("first").alias("started"), F.timestamp_millis("last").alias("ended"), "posts")


def _publish_live(
    spark: SparkSession, records: DataFrame, store: str, table: str, checkpoint: str, group: str,
    part: Callable[[DataFrame], DataFrame], merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Keep ``merge`` of all posts' ``part`` in ``store``, readable as ``table`` after every batch."""
    database, _, name = table.partition(".")
    ensure_database(spark, database)

    def publish(result: DataFrame) -> DataFrame:
        columns = [f"`{f.name}` {f.dataType.simpleString()}" for f in result.schema.fields]
        return register_external_table(result.sparkSession, table, f"{store}/result", ", ".join(columns), [group])

    def take(new: DataFrame, number: int) -> None:
        result = take_delivery(part(new), number, store, group, merge)
        if not spark.catalog.tableExists(table):
            publish(result)
        else:
            spark.catalog.recoverPartitions(table)
            spark.catalog.refreshTable(table)

    each_once(posts(records), take, name, checkpoint)
    return spark.table(table)


def hourly_trends(spark: SparkSession, source: str, store: str, table: str, checkpoint: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """The ten most used hashtags of each hour, from the topic records in ``source``, published as ``table``."""
    records = read_topic_files(spark, source, bytes_per_trigger)
    found = _publish_live(spark, records, store, table, checkpoint, "hour_number", tag_hours, top_tags_by_hour)
    return found.select("hour", "rank", "tag", "posts")


def live_sessions(spark: SparkSession, source: str, store: str, table: str, checkpoint: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Every user's posting sessions, from the topic records in ``source``, published as ``table``."""
    records = read_topic_files(spark, source, bytes_per_trigger)
    found = _publish_live(spark, records, store, table, checkpoint, "user_group", user_half_hours, user_sessions)
    return found.select("user", "started", "ended", "posts")


def redeliveries(earlier: DataFrame, later: DataFrame) -> DataFrame:
    """Pairs of records with one id that arrive within an hour of each other; works on batches and streams alike."""
    first = earlier.select("id", *[F.col(c).alias(f"first_{c}") for c in ARRIVAL])
    again = later.select(F.col("id").alias("again_id"), *ARRIVAL)
    in_time = F.col("timestamp").between(F.col("first_timestamp"), F.col("first_timestamp") + F.expr("INTERVAL 1 HOUR"))
    order = F.struct(*ARRIVAL) > F.struct(*[F.col(f"first_{c}") for c in ARRIVAL])
    pairs = first.join(again, (F.col("id") == F.col("again_id")) & in_time & order)
    return pairs.select("id", "first_partition", "first_offset", "first_timestamp", "partition", "offset", "timestamp")


def redelivery_pairs(spark: SparkSession, source: str, sink: str, checkpoint: str, name: str, bytes_per_trigger: int = BYTES_PER_TRIGGER) -> DataFrame:
    """Store each post's redeliveries within an hour as they come; both sides keep only the last hour or so as state."""
    side = lambda: posts(read_topic_files(spark, source, bytes_per_trigger)).withWatermark("timestamp", "10 minutes")
    found = redeliveries(side(), side())
    append_to_parquet(found, sink, checkpoint, name)
    return spark.read.schema(found.schema).parquet(sink)

