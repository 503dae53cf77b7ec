"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.llm.texts import staged


def connected_components(links: DataFrame) -> DataFrame:
    """Return ``id`` and ``component``, the smallest id reachable, for every id in ``links``.

    ``links`` has two long columns, ``a`` and ``b``, in any order, with repeats. Stars are drawn in turn
    from each id's larger neighbours and from its smaller ones to the smallest of all (Kiveris et al.,
    2014), which takes a number of rounds that grows with the logarithm of the graph's size. No id's
    neighbours are ever collected; each round's links are written to the shared work folder.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    stars = staged(links.select(high.alias("a"), low.alias("b")).where("a <> b").distinct(), "links")
    while not _are_stars(stars):
        both = stars.unionByName(stars.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        stars = staged(smaller.where("a <> b").distinct(), "links")
    centres = stars.select(F.col("b").alias("id")).distinct()
    return stars.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(centres.withColumn("component", F.col("id")))


def _are_stars(links: DataFrame) -> bool:
    """Every id has either one link to a smaller id, or only links to larger ones."""
    ends = links.select(F.explode(F.array(F.struct(F.col("a").alias("id"), F.lit(1).alias("up"), F.lit(0).alias("down")), F.struct(F.col("b").alias("id"), F.lit(0).alias("up"), F.lit(1).alias("down")))).alias("e"))
    return ends.groupBy("e.id").agg(F.sum("e.up").alias("up"), F.max("e.down").alias("down")).where("up + down > 1").isEmpty()
