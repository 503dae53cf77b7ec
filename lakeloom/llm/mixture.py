"""Mix sources to target weights: how many words of each document go into a training mix.

Every source gets a target from its weight. The mix is counted in blocks of equal size, which
Sainte-Laguë apportionment deals out twice: to the sources by their targets, then to each source's
shards by their sizes. A shard thus knows its whole number of blocks and picks them by itself, spread
evenly over its documents in a seeded order. No step needs all documents of a source in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.texts import staged
from lakeloom.session import read_table

WORD = r"[^\x20\x09-\x0D]+"
# Blocks of the whole mix at least; rounding then moves a source by less than one part in 65,536 of the mix.
MIN_BLOCKS = 1 << 16
# Words in a block at most, so that a shard always has many.
MAX_BLOCK_WORDS = 4096
# Documents in a shard, on average.
SHARD_DOCUMENTS = 4096


def word_count(text: Column) -> Column:
    """Number of words divided by ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: list[float], share: float, most: float) -> DataFrame:
    """Add ``target`` to a table with one row per ``source`` and its ``source_size``.

    Sources in code-point order, null last, take the weights in turn, and share ``share`` times all
    words. No target exceeds ``most`` times its source's size; the excess goes to the others by weight.
    """
    everything = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    weighted = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), (turn % len(weights) + 1).cast("int")).cast("double"))
    # Sources reach their limit in ascending order of limit per weight. Each source's level is the words per
    # weight that are left when all before it are at their limit. Where that fits the source's own limit, no
    # later source needs its limit either, and levels only fall from there, so the highest fitting one holds.
    by_limit = Window.orderBy(F.col("source_size") / F.col("weight"), F.col("source").asc_nulls_last())
    before = by_limit.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.col("source_size") * F.lit(float(most))
    left = F.sum("source_size").over(everything) * F.lit(float(share)) - F.coalesce(F.sum(limit).over(before), F.lit(0.0))
    level = left / F.sum("weight").over(by_limit.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    leveled = weighted.withColumn("level", level).withColumn("limit", limit)
    open_level = F.max(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("level"))).over(everything)
    target = F.least("limit", F.coalesce(open_level * F.col("weight"), F.col("limit")))
    return leveled.withColumn("target", target).drop("level", "limit", "weight")


def apportion(parties: DataFrame, group: list[str], key: str, votes: str, seats: str) -> DataFrame:
    """Sainte-Laguë: within each group, give its ``seats`` to parties by the highest votes / (2k + 1).

    Adds ``quota``. A party's quota can't be further from its exact share than half a seat plus half the
    number of parties times its share of the votes, so only quotients in that range are ranked: about
    three per party, however many seats there are. Ties go to the smaller ``key``.
    """
    whole = Window.partitionBy(*group)
    share = F.coalesce(F.col(votes) / F.nullif(F.sum(votes).over(whole), F.lit(0)), F.lit(0.0))
    ranged = parties.withColumn("_share", share).withColumn("_reach", F.count(F.lit(1)).over(whole) * share / 2 + 1)
    exact = F.col("_share") * F.col(seats)
    sure = F.greatest(F.floor(exact - F.col("_reach")), F.lit(0))
    ranged = ranged.withColumn("_sure", sure).withColumn("_most", F.ceil(exact + F.col("_reach")))
    open_seats = F.col(seats) - F.sum("_sure").over(whole)
    ranged = ranged.withColumn("_open", open_seats).withColumn("_k", F.explode(F.expr("sequence(_sure, _most)")))
    best = whole.orderBy((F.col(votes) / (2 * F.col("_k") + 1)).desc(), F.col(key).asc_nulls_last())
    won = (F.row_number().over(best) <= F.col("_open")) & (F.col(votes) > 0)
    ranked = ranged.withColumn("_won", won.cast("long"))
    return ranked.groupBy(*parties.columns).agg((F.max("_sure") + F.sum("_won")).alias("quota"))


def mix_sources(
    documents: DataFrame,
    weights: list[float],
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
) -> DataFrame:
    """Return ``doc_id, source, size, source_size, target, taken`` for every document.

    ``size`` counts the text's words, and ``taken`` the words that go into the mix, repeats included.
    At most ``most`` (a whole number) copies of a document are taken; part of one where a block
    ends inside it. A null source is a source of its own, null and empty texts have size 0, and an empty
    table gives an empty result. The same rows and seed give the same mix, however they are partitioned.
    """
    docs = staged(documents.select("doc_id", "source", word_count(F.col("text")).alias("size")), "document-sizes")
    totals = docs.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("_docs"))
    whole = Window.orderBy(F.lit(0)).rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    block = F.least(F.greatest(F.floor(F.sum("target").over(whole) / MIN_BLOCKS), F.lit(1)), F.lit(MAX_BLOCK_WORDS))
    sources = (
        source_targets(totals, weights, share, most)
        .withColumn("_block", block)
        .withColumn("_blocks", F.round(F.sum("target").over(whole) / F.col("_block")).cast("long"))
        .withColumn("_all", F.lit(0))
        .withColumn("_shards", F.ceil(F.col("_docs") / SHARD_DOCUMENTS))
    )
    sources = apportion(sources, ["_all"], "source", "target", "_blocks").withColumnRenamed("quota", "_source_quota")

    # Sources are few and their table is small; Spark broadcasts it when its measured size allows.
    same = docs["source"].eqNullSafe(sources["source"])
    dealt = docs.join(sources.drop("_docs", "_all", "_blocks"), same).drop(sources["source"])
    order = F.xxhash64(F.col("doc_id"), F.lit(seed))
    dealt = dealt.withColumn("_order", order).withColumn("_shard", F.pmod(order, F.col("_shards")))
    shards = dealt.groupBy("source", "_shard", "_source_quota").agg(F.sum("size").alias("_words"))
    quotas = apportion(shards, ["source"], "_shard", "_words", "_source_quota").select(
        F.col("source").alias("_s"), F.col("_shard").alias("_n"), "_words", F.col("quota").alias("_quota")
    )
    dealt = dealt.join(quotas, dealt["source"].eqNullSafe(quotas["_s"]) & (dealt["_shard"] == quotas["_n"]))

    # The shard's documents stand in seeded order on a line of _words words, cut into blocks. All blocks are taken
    # _full times, and _extra of them once more, evenly spread from a seeded offset.
    line = Window.partitionBy("source", "_shard").orderBy("_order", "doc_id", "size")
    end = F.sum("size").over(line.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    cells = F.greatest(F.ceil(F.col("_words") / F.col("_block")), F.lit(1))
    dealt = dealt.withColumn("_end", end).withColumn("_cells", cells)
    dealt = dealt.withColumn("_full", F.least(F.floor(F.col("_quota") / F.col("_cells")), F.lit(int(most))))
    extra = F.when(F.col("_full") < int(most), F.col("_quota") - F.col("_full") * F.col("_cells")).otherwise(0)
    dealt = dealt.withColumn("_extra", extra)
    offset = F.pmod(F.xxhash64(F.col("source"), F.col("_shard"), F.lit(seed)), F.col("_cells"))

    def picked(cell: Column) -> Column:
        """Extra blocks among the first ``cell`` blocks, up to a constant."""
        return F.floor((cell * F.col("_extra") + offset) / F.col("_cells"))

    def words_before(place: Column) -> Column:
        cell = F.floor(place / F.col("_block"))
        inside = (place - cell * F.col("_block")) * (picked(cell + 1) - picked(cell))
        return picked(cell) * F.col("_block") + inside

    taken = F.col("_full") * F.col("size") + words_before(F.col("_end")) - words_before(F.col("_end") - F.col("size"))
    return dealt.select("doc_id", "source", "size", "source_size", "target", taken.cast("long").alias("taken"))


def document_mixture(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Mix all documents with source weights 3, 1 and 2 in turn, to one and a half times their words."""
    return mix_sources(read_table(spark, sf_dir, "documents"), [3.0, 1.0, 2.0])
