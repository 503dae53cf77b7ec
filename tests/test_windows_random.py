"""The split (hot-key) paths give the same answers as plain windows on random skewed data."""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from lakeloom.operators.windows import global_prefix_sum, positional_neighbours, running_range_stats
from tests.support import assert_same_rows


def random_rows(seed: int, n: int = 1500):
    # Made-up transactions: key 0 takes about a third of the rows, amounts repeat and are
    # sometimes NULL.
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        key = 0 if rng.random() < 0.35 else rng.randint(1, 25)
        day = dt.date(2026, 1, 1) + dt.timedelta(days=rng.randint(0, 30))
        amt = None if rng.random() < 0.07 else Decimal(rng.choice(["1.00", "2.50", "-3.00", str(rng.randint(0, 99))]))
        rows.append((key, day, amt))
    return rows


@pytest.mark.parametrize("seed,block_rows", [(1, 50), (2, 137), (3, 400)])
def test_positional_split_equals_plain_windows(spark, seed, block_rows):
    df = spark.createDataFrame(random_rows(seed), "k int, d date, v decimal(18,2)")
    w = Window.partitionBy("k").orderBy("d", F.col("v").asc_nulls_first())
    plain = df.select(
        "k", "d", "v",
        F.lag("v", 1).over(w), F.lag("v", 2).over(w), F.lead("v", 1).over(w), F.lead("v", 2).over(w),
        F.first("v").over(w.rowsBetween(Window.unboundedPreceding, 0)),
        F.dense_rank().over(Window.partitionBy("k").orderBy("d")),
        F.max("v").over(Window.partitionBy("k", "d")),
    )
    split = positional_neighbours(df, "k", ["d", "v"], "v", hot_rows=40, block_rows=block_rows, peers="d")
    got = split.select("k", "d", "v", "_prev1", "_prev2", "_next1", "_next2", "_first", "_dense", "_peer_max")
    assert_same_rows(got.collect(), plain.collect())
    positions = split.groupBy("k").agg(F.count("*").alias("n"), F.max("_pos").alias("m"), F.countDistinct("_pos").alias("u"))
    assert positions.where("n != m OR n != u").count() == 0


@pytest.mark.parametrize("seed", [4, 5])
def test_running_split_equals_plain_window(spark, seed):
    df = spark.createDataFrame(random_rows(seed), "k int, d date, v decimal(18,2)")
    w = Window.partitionBy("k").orderBy("d")
    plain = df.select("k", "d", "v", F.sum("v").over(w), F.min("v").over(w), F.max("v").over(w), F.count(F.lit(1)).over(w))
    names = {"sum": "s", "min": "lo", "max": "hi", "count_rows": "n"}
    split = running_range_stats(df, "k", "d", "v", names, hot_rows=5, block_rows=7)
    assert_same_rows(split.select("k", "d", "v", "s", "lo", "hi", "n").collect(), plain.collect())


def test_prefix_sum_with_many_blocks(spark):
    rows = [(i, random.Random(i).choice([None, 1, 2, 3])) for i in range(700)]
    df = spark.createDataFrame(rows, "i int, x int")
    got = global_prefix_sum(df, ["i"], "x", "c", blocks=23).orderBy("i").collect()
    running, seen, want = 0, False, []
    for _, x in rows:
        if x is not None:
            running += x
            seen = True
        want.append(running if seen else None)
    assert [r.c for r in got] == want
