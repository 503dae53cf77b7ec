"""Count how often two items stand in the same group: products in a basket, people on a film."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# A larger group is paired in several tasks, each with about so many of its items on one side.
SPLIT_ITEMS = 256


def _count_others(item: pa.Array, others: pa.Array) -> pa.Array:
    """Per item, how often each of the others stands in its list; the item itself is left out."""
    own, other = item.to_numpy(), others.flatten().to_numpy()
    row = np.repeat(np.arange(len(own)), others.value_lengths().to_numpy())
    kept = other != own[row]
    row, other = row[kept], other[kept]
    order = np.lexsort((other, row))
    row, other = row[order], other[order]
    heads = np.flatnonzero(np.append(True, (row[1:] != row[:-1]) | (other[1:] != other[:-1]))[: len(row)])
    counts = np.diff(np.append(heads, len(row)))
    found = pa.StructArray.from_arrays([pa.array(other[heads]), pa.array(counts)], ["b", "together"])
    return pa.ListArray.from_arrays(np.searchsorted(row[heads], np.arange(len(own) + 1)).astype(np.int32), found)


def shared_groups(members: DataFrame, group: str, item: str, split_items: int = SPLIT_ITEMS, both_ways: bool = False) -> DataFrame:
    """Return ``a``, ``b`` and ``together``, the number of groups that hold both, for all items ``a`` < ``b`` that share one.

    ``members`` must have each item of a group once. A group of n items has n * (n - 1) / 2 pairs, so leave out items that
    can't matter first. The pairs of a large group are made in several tasks and counted there before they are shuffled.

    That helps where the same pairs come again and again. Where most pairs share a single group, take ``both_ways``: each
    pair is returned under both of its items, which must be of type int. Lists of a group's items are then shuffled
    in place of pairs, and all rows of an ``a`` are in one task, so that grouping them needs no other shuffle.
    """
    members = members.select(F.col(group).alias("group"), F.col(item).alias("item"))
    sizes = members.groupBy("group").agg(F.ceil(F.count(F.lit(1)) / split_items).cast("int").alias("splits"))
    wide = sizes.where("splits > 1")
    # At most one group in split_items rows is wide.
    members = members.join(wide, "group", "left").select("group", "item", F.coalesce("splits", F.lit(1)).alias("splits"))
    left = members.select("group", F.pmod(F.xxhash64("item"), F.col("splits")).cast("int").alias("part"), F.col("item").alias("a"))
    right = members.select("group", F.explode(F.sequence(F.lit(0), F.col("splits") - 1)).alias("part"), F.col("item").alias("b"))
    if both_ways:
        lists = left.groupBy("group", "part").agg(F.collect_list("a").alias("others"))
        met = right.join(lists, ["group", "part"]).select(F.col("b").alias("a"), "others").repartition("a")
        met = met.groupBy("a").agg(F.flatten(F.collect_list("others")).alias("others"))
        counted = F.arrow_udf(_count_others, "array<struct<b:int,together:long>>")
        return met.select("a", F.explode(counted("a", "others")).alias("pair")).select("a", "pair.*")
    pairs = left.join(right, ["group", "part"]).where("a < b")
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("together"))
