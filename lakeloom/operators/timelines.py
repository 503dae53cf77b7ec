"""Joins in time: the latest earlier row of the same key, and what was valid at a moment.

Both work on one row per key and moment, so rows that share them cost nothing more. A key with very
many moments is cut into ordered blocks; each block starts from the last match of the blocks before it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.operators.windows import BLOCK_ROWS, HOT_KEY_ROWS, UNBOUNDED, global_prefix_sum, null_safe_join, ordered_blocks, running_range_stats


def _carry(moments: DataFrame, keys: Sequence[str], until: int) -> DataFrame:
    """Fill ``found`` with the last ``given`` up to each row (``until`` 0) or before it (-1), for keys that fit into one task."""
    earlier = Window.partitionBy(*keys).orderBy("at").rowsBetween(UNBOUNDED, until)
    return moments.withColumn("found", F.last("given", ignorenulls=True).over(earlier))


def _carry_blocks(moments: DataFrame, keys: Sequence[str], until: int, blocks: int) -> DataFrame:
    """The same for keys of any size."""
    blocked = ordered_blocks(moments, [*keys, "at"], blocks)
    within = _carry(blocked, ["_blk", *keys], until)
    last = blocked.groupBy("_blk", *keys).agg(F.max_by("given", F.when(F.col("given").isNotNull(), F.col("at"))).alias("last"))
    earlier = Window.partitionBy(*keys).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    last = last.withColumn("before", F.last("last", ignorenulls=True).over(earlier)).drop("last")
    # One row per block and key: no more than blocks and keys together.
    joined = null_safe_join(within, last, ["_blk", *keys])
    return joined.withColumn("found", F.coalesce("found", "before")).drop("_blk", "before")


def latest_event(
    rows: DataFrame, at: str, events: DataFrame, event_at: str, event: Column, name: str, keys: Sequence[str] = (),
    same_time: bool = False, hot_rows: int = HOT_KEY_ROWS, block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``rows`` with ``name``: the struct ``event`` of the latest row of ``events`` with the same ``keys`` and an earlier time.

    With ``same_time``, an event of the row's own time counts too. Of several events of one time, the greatest struct is
    taken. Null keys match each other. Without such an event, or without a time, ``name`` is null. Every row is kept.
    """
    given = events.where(F.col(event_at).isNotNull()).groupBy(*keys, F.col(event_at).alias("at")).agg(F.max(event).alias("given"))
    asked = rows.where(F.col(at).isNotNull()).select(*keys, F.col(at).alias("at")).distinct()
    moments = given.unionByName(asked, allowMissingColumns=True).groupBy(*keys, "at").agg(F.max("given").alias("given"))
    hot = moments.groupBy(*keys).agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > hot_rows)
    size = hot.agg(F.sum("n")).first()[0]
    until, blocks = 0 if same_time else -1, max(2, -(-(size or 0) // block_rows))
    if not size:
        found = _carry(moments, keys, until)
    elif not keys:
        found = _carry_blocks(moments, keys, until, blocks)
    else:
        # No more than one key in hot_rows moments is hot.
        marked = null_safe_join(moments, F.broadcast(hot), keys, "left")
        found = _carry(marked.where("n IS NULL").drop("n"), keys, until)
        found = found.unionByName(_carry_blocks(marked.where("n IS NOT NULL").drop("n"), keys, until, blocks))
    return null_safe_join(rows, found.select(*keys, F.col("at").alias(at), F.col("found").alias(name)), [*keys, at], "left")


def running_totals(changes: DataFrame, at: str, columns: Sequence[str], hot_rows: int = HOT_KEY_ROWS, block_rows: int = BLOCK_ROWS) -> DataFrame:
    """``changes``, one row per time ``at``, with each of the ``columns`` added up over all rows until then."""
    if changes.count() > hot_rows:
        for column in columns:
            changes = global_prefix_sum(changes, [at], column, f"_{column}", block_rows=block_rows).drop(column).withColumnRenamed(f"_{column}", column)
        return changes
    until = Window.orderBy(at).rowsBetween(UNBOUNDED, Window.currentRow)
    return changes.select(at, *[F.sum(c).over(until).alias(c) for c in columns])


def totals_over_time(intervals: DataFrame, start: str, end: str, value: str, group: str, **split: int) -> DataFrame:
    """How many intervals are open from each time ``at`` on, the sum of their ``value``, and how many values of ``group`` they have.

    An interval is open from its start to its end, both included; without an end it stays open, and one that ends before it
    starts never opens. Instead of comparing times with intervals, the changes at starts and ends are added up.
    """
    opened = intervals.where(F.col(end).isNull() | (F.col(end) >= F.col(start)))
    change = lambda time, sign: F.struct(time.alias("at"), F.lit(sign).alias("open"), (F.col(value) * sign).alias("total"))
    # Times are whole microseconds.
    closes = change(F.col(end) + F.expr("INTERVAL '0.000001' SECOND"), -1)
    steps = opened.select(F.col(group).alias("group"), F.explode(F.array(change(F.col(start), 1), closes)).alias("s")).select("group", "s.*")
    steps = steps.where(F.col("at").isNotNull()).groupBy("group", "at").agg(F.sum("open").alias("open"), F.sum("total").alias("total"))
    # A group counts from when its first interval opens until its last one has closed.
    now = running_range_stats(steps, "group", "at", "open", {"sum": "now"}, **split)
    groups = (F.col("now") > 0).cast("int") - (F.col("now") - F.col("open") > 0).cast("int")
    changes = now.groupBy("at").agg(F.sum("open").alias("open"), F.sum("total").alias("total"), F.sum(groups).alias("groups"))
    return running_totals(changes, "at", ["open", "total", "groups"], **split)
