"""Keep a stored result current as its input arrives in deliveries.

A store is a folder with two datasets. ``parts`` has what each delivery adds, one directory per delivery;
``result`` has the merged result, one directory per group. Taking a delivery replaces its own part and then the
groups that it touches, which are merged anew from all parts. So taking it again, after a failure or by
mistake, changes nothing, and no group that it does not touch is read or written.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.operators.joins import broadcast_if_small

DELIVERY = "delivery"


def _replace(df: DataFrame, path: str, by: str) -> None:
    """Write ``df`` with one directory per value of ``by``, replacing only the directories that it has rows for."""
    df.hint("rebalance", by).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(path)


def _read(spark: SparkSession, path: str, like: DataFrame, by: str) -> DataFrame:
    return spark.read.schema(like.select(*[c for c in like.columns if c != by], by).schema).parquet(path)


def take_delivery(parts: DataFrame, delivery: int, store: str, group: str, merge: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """Add ``parts``, what delivery number ``delivery`` brings, to ``store`` and return the whole stored result.

    ``group`` names the column of ``parts`` by which the result is kept, of a whole-number or date type and never null.
    ``merge`` turns the parts of all deliveries (with their number in ``delivery``) into result rows, each from parts of its own
    group, and keeps the column. A delivery that is taken again must have the same rows.
    """
    spark = parts.sparkSession
    _replace(parts.withColumn(DELIVERY, F.lit(delivery).cast("long")), f"{store}/parts", DELIVERY)
    every = _read(spark, f"{store}/parts", parts.withColumn(DELIVERY, F.lit(delivery).cast("long")), DELIVERY)
    touched = every.where(F.col(DELIVERY) == delivery).select(group).distinct()
    merged = merge(every.join(broadcast_if_small(touched), group, "left_semi"))
    _replace(merged, f"{store}/result", group)
    return _read(spark, f"{store}/result", merged, group)
