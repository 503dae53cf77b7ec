"""Jaccard join of documents on their word n-grams, split by set size into a light and a heavy part.

Documents with equal sets are folded into one. Two sets that are similar enough must share some of the
first few elements of each in any common order; rare elements come first here. Small (light) sets
enumerate all two-element subsets of these, of which a pair must share one. Large (heavy) sets would
have too many subsets and look up single elements in inverted lists, which also hold every light set that is large
enough to match. The boundary is the size at which the estimated cost of both parts is least.

Groups of near copies are never expanded into pairs. First, each list links its members to one of them.
After that, only members of a list that are still in different groups can bring new links.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.texts import LOWER, NOT_SPACE, bounded_batches, shingles, span_hashes, staged, text_chunks, word_spans
from lakeloom.operators.joins import broadcast_if_small
from lakeloom.session import read_table

# Shingle counts are kept in this many counters, whatever the number of documents.
COUNTERS = 1 << 20
PART = 1 << 10
# Cells whose parities are compared: at least so many for members of a list, and more for pairs of documents.
COARSE_CELLS, FINE_CELLS = 1024, 4096
# Sets are handed on for so many documents at a time.
BATCH_ROWS = 1000
# One in so many elements is looked up to learn how long inverted lists are.
LOOKED_UP = 64
# Keys that several documents have are marked in so many bits for each of them, within these limits.
BITS_PER_KEY = 16
LEAST_BITS, MOST_BITS = 1 << 20, 1 << 27


def _sets(batch: pa.RecordBatch, size: int) -> Iterator[tuple[int, np.ndarray]]:
    """Row number and distinct shingle hashes of each text."""
    for first, end, data, offsets in text_chunks(batch.column("text")):
        data = LOWER[data]
        starts, ends, at = word_spans(data, offsets, NOT_SPACE)
        words = span_hashes(data, starts, ends)
        for i in range(end - first):
            yield first + i, shingles(words[at[i] : at[i + 1]], size)


def _small_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows, at most ``BATCH_ROWS`` at a time, so that little of what is worked out from them is held at once."""
    for batch in batches:
        for first in range(0, batch.num_rows, BATCH_ROWS):
            yield batch.slice(first, BATCH_ROWS)


def _parity(elements: np.ndarray, cells: int) -> np.ndarray:
    """For each cell, whether it has an odd number of the elements, as bits of 64-bit integers."""
    odd = np.bincount((elements & np.uint64(cells - 1)).astype(np.int64), minlength=cells) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _cells(elements: int) -> int:
    """Enough cells that the parities of two unlike sets of this size differ in too many of them."""
    cells = COARSE_CELLS
    while cells < 0.45 * elements:
        cells *= 4
    return cells


def shingle_levels(documents: DataFrame, size: int) -> np.ndarray:
    """How common each shingle is: the doubled binary logarithm of its counter over the mean counter, 0 at least.

    Every document is counted. The result is a megabyte, whatever the size of the table.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, own in _sets(batch, size):
                # The shingles of one text may share a counter.
                np.add.at(total, (own >> np.uint64(44)).astype(np.int64), 1)
        parts = total.astype("<u4").reshape(-1, PART)
        yield pa.RecordBatch.from_pydict({"part": np.arange(len(parts), dtype=np.int32), "counts": [p.tobytes() for p in parts]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, counts in zip(batch.column("part").to_pylist(), batch.column("counts")):
                total[part] = total.get(part, 0) + np.frombuffer(counts.as_buffer(), "<u4").astype("<u8")
        if total:
            yield pa.RecordBatch.from_pydict({"part": pa.array(list(total), pa.int32()), "counts": [c.tobytes() for c in total.values()]})

    kind = "part int, counts binary"
    added = documents.select("text").mapInArrow(count, kind).repartition("part").mapInArrow(add, kind)
    with bounded_batches(documents.sparkSession):
        parts = added.toArrow().sort_by("part")
    counts = np.frombuffer(b"".join(parts["counts"].to_pylist()) or bytes(8 * COUNTERS), "<u8")
    return np.rint(2 * np.log2(np.maximum(counts / max(counts.mean(), 1.0), 1))).astype(np.uint8)


def _signatures(documents: DataFrame, size: int, percent: int, levels: np.ndarray) -> DataFrame:
    """Per document: the set's size, a digest of it, the parity of its elements in some cells, and its rarest elements."""
    shared = documents.sparkSession.sparkContext.broadcast(levels)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        levels = shared.value
        for batch in _small_batches(batches):
            ids, sizes, digests, parity, rare = [], [], [], [], []
            for row, own in _sets(batch, size):
                ids.append(row)
                sizes.append(len(own))
                digests.append((int(np.bitwise_xor.reduce(own)) if len(own) else 0, int(own.sum(dtype=np.uint64))))
                parity.append(_parity(own, _cells(len(own))))
                keep = len(own) - -(-percent * len(own) // 100) + 2
                order = (levels[own >> np.uint64(44)].astype(np.uint64) << np.uint64(56)) | (own >> np.uint64(8))
                rare.append(own[np.argsort(order, kind="stable")[:keep]].view(np.int64))
            digest = np.array(digests, np.uint64).reshape(-1, 2).view(np.int64)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(ids, pa.int64())),
                "n": pa.array(sizes, pa.int32()),
                "d1": digest[:, 0], "d2": digest[:, 1],
                "parity": pa.array(parity, pa.list_(pa.int64())),
                "rare": pa.array(rare, pa.list_(pa.int64())),
            })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, n int, d1 long, d2 long, parity array<long>, rare array<long>")


def light_boundary(sizes: list[tuple[int, int, float]], percent: int) -> int:
    """The largest size of a light set: where enumerating subsets and scanning lists cost least together.

    ``sizes`` has, per set size, the number of sets and the estimated total length of the lists of one of them.
    """
    def subsets(n: int) -> int:
        return math.comb(n - -(-percent * n // 100) + 2, 2)

    best, boundary = math.inf, 0
    for limit in [0, *(n for n, _, _ in sizes)]:
        cost = sum(c * subsets(n) for n, c, _ in sizes if n <= limit)
        cost += sum(c * scan for n, c, scan in sizes if 100 * n > percent * limit)
        if cost < best:
            best, boundary = cost, limit
    return boundary


def _list_lengths(single: DataFrame, keep: Column) -> list[tuple[int, int, float]]:
    """Per set size, rounded to four bits: the number of sets, and the total length of the inverted lists of one of them."""
    step = F.greatest(F.floor(F.pow(F.lit(2.0), F.floor(F.log2("n")) - 4)), F.lit(1))
    rounded = (F.ceil(F.col("n") / step) * step).cast("int").alias("n")
    entries = single.select(rounded, F.explode(F.slice("rare", F.lit(1), keep)).alias("key")).where(F.pmod("key", F.lit(LOOKED_UP)) == 0)
    entries = entries.groupBy("key", "n").agg(F.count(F.lit(1)).alias("members"))
    lists = entries.groupBy("key").agg(F.sum("members").alias("length"))
    lengths = entries.join(lists, "key").groupBy("n").agg((F.sum(F.col("members") * F.col("length")) / F.sum("members")).alias("length"))
    sets = single.groupBy(rounded).agg(F.count(F.lit(1)).alias("sets"), F.avg(keep).alias("kept"))
    # A size none of whose elements were looked up is taken to have lists of one.
    total = F.col("kept") * F.coalesce("length", F.lit(1.0))
    return [tuple(r) for r in sets.join(lengths, "n", "left").select("n", "sets", total).orderBy("n").collect()]


def _different_lists(keys: DataFrame) -> DataFrame:
    """The ``key`` of every list with several members; of lists that have the same members, only one.

    Copies share many elements, and every one of their lists would give the same pairs again.
    """
    members = [F.count(F.lit(1)).alias("members"), F.bit_xor(F.xxhash64("doc_id")).alias("h1")]
    members.append(F.sum(F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(1)), 32)).alias("h2"))
    return keys.groupBy("key").agg(*members).where("members > 1").groupBy("members", "h1", "h2").agg(F.min("key").alias("key")).select("key")


def _marked(keys: DataFrame, shared: DataFrame) -> DataFrame:
    """The rows of ``keys`` whose ``key`` may be in ``shared``: all that are, and a few others that have the bit of one.

    Most keys belong to a single document. They are left out where they are made, before a join shuffles them.
    """
    bits = min(MOST_BITS, max(LEAST_BITS, 1 << (BITS_PER_KEY * shared.count()).bit_length()))
    slot = F.shiftright("key", 6).bitwiseAND(F.lit(bits // 64 - 1)).cast("int").alias("slot")
    found = shared.groupBy(slot).agg(F.expr("bit_or(shiftleft(1L, cast(key & 63 AS int)))").alias("bits")).toArrow()
    marks = np.zeros(bits // 64, np.int64)
    marks[found["slot"].to_numpy()] = found["bits"].to_numpy()
    copied = keys.sparkSession.sparkContext.broadcast(marks)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        marks = copied.value
        for batch in batches:
            key = batch.column("key").to_numpy()
            yield batch.filter(pa.array((marks[(key >> 6) & (len(marks) - 1)] >> (key & 63)) & 1 == 1))

    return keys.mapInArrow(run, keys.schema)


def _can_match(percent: int) -> Column:
    """Sizes and parities of ``x`` and ``y`` allow the similarity; never false for a pair that has it."""
    sizes = (F.col("x.n") * 100 >= F.col("y.n") * percent) & (F.col("y.n") * 100 >= F.col("x.n") * percent)
    # Cells of different parity hold an element that only one set has. Of two sets of these sizes, one may have four times the cells.
    least = F.least(F.size("x.parity"), F.size("y.parity"))

    def folded(parity: Column) -> Column:
        part = lambda i, n: F.get(parity, i + n * least)
        joined = F.transform(F.sequence(F.lit(0), least - 1), lambda i: part(i, 0).bitwiseXOR(part(i, 1)).bitwiseXOR(part(i, 2)).bitwiseXOR(part(i, 3)))
        return F.when(F.size(parity) == least, parity).otherwise(joined)

    differ = F.zip_with(folded(F.col("x.parity")), folded(F.col("y.parity")), lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda total, cells: total + cells)
    # Most sets have the fewest cells; their parities are compared in compiled code.
    least_size = COARSE_CELLS // 64
    usual = [F.bit_count(F.get("x.parity", F.lit(i)).bitwiseXOR(F.get("y.parity", F.lit(i)))) for i in range(least_size)]
    both_usual = (F.size("x.parity") == least_size) & (F.size("y.parity") == least_size)
    apart = F.when(both_usual, sum(usual[1:], usual[0])).otherwise(apart)
    return sizes & (apart * (100 + percent) <= (F.col("x.n") + F.col("y.n")) * (100 - percent))


def _links(pairs: DataFrame, documents: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (``a``, ``b``) whose sets have the wanted Jaccard similarity, by exact intersection.

    Finer parities leave few pairs. Whole sets are made again from the texts of these documents only.
    """
    pairs = staged(pairs.distinct(), "candidate-pairs")
    sketches = staged(_parities(_members(pairs, documents), size), "set-parities")
    left = sketches.select(F.col("doc_id").alias("a"), F.struct("n", "parity").alias("x"))
    right = sketches.select(F.col("doc_id").alias("b"), F.struct("n", "parity").alias("y"))
    pairs = staged(pairs.join(left, "a").join(right, "b").where(_can_match(percent)).select("a", "b"), "likely-pairs")
    sets = staged(_elements(_members(pairs, documents), size), "shingle-sets")
    left = sets.select(F.col("doc_id").alias("a"), F.col("elements").alias("left"))
    right = sets.select(F.col("doc_id").alias("b"), F.col("elements").alias("right"))
    both = F.size(F.array_intersect("left", "right"))
    union = F.size("left") + F.size("right") - both
    return pairs.join(left, "a").join(right, "b").where(both * 100 >= union * percent).select("a", "b")


def _members(pairs: DataFrame, documents: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents in ``pairs``."""
    ids = pairs.select(F.explode(F.array("a", "b")).alias("doc_id")).distinct()
    return documents.select(F.col("doc_id").cast("long"), "text").join(broadcast_if_small(ids), "doc_id", "left_semi")


def similar_documents(documents: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id`` for every document.

    Words are divided by ASCII white space, with A-Z in lower case. A document's set has every ``size``
    consecutive words, or the whole text if it has fewer. Two documents link if their sets' Jaccard
    similarity is at least ``percent`` / 100; ``component_id`` is the smallest id reachable by links. Null and
    empty texts have no shingles and link with nothing. Rows that share an id share their component.
    """
    found = staged(_signatures(documents, size, percent, shingle_levels(documents, size)), "shingle-signatures")
    same = ["n", "d1", "d2"]
    folded = found.where("n > 0").groupBy(*same).agg(F.min("doc_id").alias("first_id"))
    folded = staged(folded, "equal-sets")
    copies = found.select("doc_id", *same).join(folded, same).where("doc_id <> first_id").select("doc_id")
    single = found.where("n > 0").join(broadcast_if_small(staged(copies, "copies")), "doc_id", "left_anti")

    keep = F.greatest(F.size("rare") - 1, F.lit(1))
    light = light_boundary(_list_lengths(single, keep), percent)

    pairs = F.flatten(F.transform("rare", lambda x, i: F.transform(F.slice("rare", i + 2, F.size("rare")), lambda y: F.xxhash64(F.least(x, y), F.greatest(x, y)))))
    none = F.array().cast("array<long>")
    subsets = F.when(F.col("n") <= light, pairs).otherwise(none)
    elements = F.when(F.col("n") * 100 > light * percent, F.slice("rare", F.lit(1), keep)).otherwise(none)
    band = F.floor(F.log(F.col("n")) / -math.log(percent / 100)).cast("int").alias("band")
    keys = single.select("doc_id", band, F.explode(F.concat(subsets, elements)).alias("key"))
    # Written apart, so that Spark can split the join where a list is long.
    shared = staged(_different_lists(keys), "shared-keys")
    # One member of each list and range of sizes stands for the others.
    lists = staged(_marked(keys, shared).join(shared, "key"), "inverted-lists")
    centre = lists.groupBy("key", "band").agg(F.min("doc_id").alias("b"), F.max("doc_id").alias("last")).where("b < last")
    first = lists.select("key", "band", F.col("doc_id").alias("a")).join(centre, ["key", "band"]).where("a > b").select("a", "b")
    links = staged(_links(first, documents, size, percent), "links")
    groups = connected_components(links)

    # In each list, members outside its largest group are compared with all that are in other groups. Two
    # members of one band have been compared.
    grouped = lists.join(broadcast_if_small(groups.withColumnRenamed("id", "doc_id")), "doc_id", "left")
    grouped = grouped.select("key", "band", "doc_id", F.coalesce("component", "doc_id").alias("g"))
    counts = grouped.groupBy("key", "g").agg(F.count(F.lit(1)).alias("members"), F.min("band").alias("low"), F.max("band").alias("high"))
    main = counts.groupBy("key").agg(
        F.max(F.struct("members", "g"))["g"].alias("main"), F.count(F.lit(1)).alias("groups"),
        F.sum("members").alias("all"), F.min("low").alias("low"), F.max("high").alias("high"),
    )
    main = staged(main.where("groups > 1 AND (all > 2 OR low < high)").select("key", "main"), "open-lists")
    open_lists = staged(grouped.join(broadcast_if_small(main), "key"), "open-members")
    # Sizes and parities are only needed here.
    mixed = open_lists.join(single.select("doc_id", "n", "parity"), "doc_id").select("key", "main", F.struct("doc_id", "n", "parity", "g").alias("x"))
    others = mixed.where(F.col("x.g") != F.col("main")).select("key", F.col("x").alias("y"))
    open_pair = (F.col("x.g") != F.col("y.g")) & ((F.col("x.g") == F.col("main")) | (F.col("x.doc_id") > F.col("y.doc_id")))
    second = mixed.join(others, "key").where(open_pair & _can_match(percent))
    second = second.select(F.col("x.doc_id").alias("a"), F.col("y.doc_id").alias("b"))
    groups = connected_components(links.unionByName(_links(second, documents, size, percent)))

    placed = folded.join(groups.select(F.col("id").alias("first_id"), "component"), "first_id", "left")
    placed = placed.select(*same, F.coalesce("component", "first_id").alias("component"))
    return found.join(placed, same, "left").select(
        "doc_id", F.col("n").cast("long").alias("n_shingles"), F.coalesce("component", "doc_id").alias("component_id")
    )


def _parities(documents: DataFrame, size: int) -> DataFrame:
    """The size of each document's set and the parity of its elements in 4096 cells."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            rows, sizes, parity = [], [], []
            for row, own in _sets(batch, size):
                rows.append(row)
                sizes.append(len(own))
                parity.append(_parity(own, FINE_CELLS))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "n": pa.array(sizes, pa.int32()),
                "parity": pa.array(parity, pa.list_(pa.int64())),
            })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, n int, parity array<long>")


def _elements(documents: DataFrame, size: int) -> DataFrame:
    """The whole set of each document."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _small_batches(batches):
            rows, sets = zip(*_sets(batch, size))
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                "elements": pa.array([own.view(np.int64) for own in sets], pa.list_(pa.int64())),
            })

    return documents.select("doc_id", "text").mapInArrow(run, "doc_id long, elements array<long>")


def document_near_copies(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents that share at least 85 of 100 sequences of four words."""
    return similar_documents(read_table(spark, sf_dir, "documents"), size=4, percent=85)
