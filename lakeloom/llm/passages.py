"""Remove passages that an earlier document already has, however they are surrounded.

Texts are cut into content-defined chunks: a chunk starts and ends at words whose gear rolling hash is the smallest
nearby, so equal text is cut alike wherever it stands, and insertions move no other cut. Every stretch of
``min_words`` words holds a whole chunk. Chunks are deduplicated by digest. Around chunks that several
documents have, whole stretches of ``min_words`` words are compared, which gives each repeat its true ends:
every word that is cut stands in a long enough stretch of one earlier document, and no such stretch is missed.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.texts import NOT_SPACE, mix, span_hasher, staged, text_chunks, word_spans
from lakeloom.session import read_table

# Repeated chunks are marked in 2^27 bits. Chunks that share a bit only add stretches to compare.
MARK_WORDS = 1 << 21

_GEAR = mix(np.arange(1, 257, dtype=np.uint64)).astype(np.uint32)


def gear_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """The 32-bit gear rolling hash at the end of each word, over the word's last 32 bytes."""
    rolling = np.zeros(len(data) + 1, np.uint32)
    rolling[1:] = _GEAR[data]
    for step in (1, 2, 4, 8, 16):
        rolling[step:] += rolling[:-step] << np.uint32(step)
    size = ends - starts
    # What the bytes before the word have left in the hash is taken out again.
    before = np.where(size < 32, rolling[starts] << np.minimum(size, 31).astype(np.uint32), np.uint32(0))
    return rolling[ends] - before


def _smallest(keys: np.ndarray, width: int) -> np.ndarray:
    """For each place, where the first smallest of ``width`` keys from there on stands."""
    keys = (keys.astype(np.uint64) << np.uint64(32)) | np.arange(len(keys), dtype=np.uint64)
    out = keys[: len(keys) - width + 1].copy()
    for later in range(1, width):
        np.minimum(out, keys[later : later + len(out)], out=out)
    return (out & np.uint64(0xFFFFFFFF)).astype(np.int64)


def text_stretches(column: pa.Array, min_words: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For runs of texts, each stretch of ``min_words`` words: its row, the digest of the first chunk in it, its own
    digest, and the number of words before it."""
    from_first, to_last = min_words // 2 + 1, max(1, min_words // 5)
    least = min_words + 2 - from_first - to_last
    for first, _, data, offsets in text_chunks(column):
        starts, ends, at = word_spans(data, offsets, NOT_SPACE)
        heads = np.arange(len(starts) - min_words + 1)
        text = np.searchsorted(at, heads, "right") - 1
        whole = heads + min_words <= at[text + 1]
        heads, text = heads[whole], text[whole]
        if not len(heads):
            continue
        gear = gear_hashes(data, starts, ends)
        head = _smallest(gear, from_first)[heads]
        tail = _smallest(gear, to_last)[head + least - 1]
        hashed = span_hasher(data)
        yield first + text, hashed(starts[head], ends[tail]), hashed(starts[heads], ends[heads + min_words - 1]), heads - at[text]


def repeated_chunks(documents: DataFrame, min_words: int) -> np.ndarray:
    """A bit for each chunk that occurs more than once, as ``MARK_WORDS`` words of 64 bits."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, chunk, _, _ in text_stretches(batch.column("text"), min_words):
                new = np.append(True, (chunk[1:] != chunk[:-1]) | (row[1:] != row[:-1]))
                yield pa.RecordBatch.from_pydict({"chunk": chunk[new].view(np.int64)})

    chunks = documents.select("text").mapInArrow(run, "chunk long").groupBy("chunk").count()
    slot = F.shiftright("chunk", 6).bitwiseAND(F.lit(MARK_WORDS - 1)).cast("int").alias("slot")
    marks = chunks.where("count > 1").groupBy(slot).agg(F.expr("bit_or(shiftleft(1L, cast(chunk & 63 AS int)))").alias("bits")).toArrow()
    out = np.zeros(MARK_WORDS, np.int64)
    out[marks["slot"].to_numpy()] = marks["bits"].to_numpy()
    return out.view(np.uint64)


def shared_stretches(documents: DataFrame, min_words: int) -> DataFrame:
    """The stretches that several documents may have: ``digest``, ``doc_id`` and ``word``, the words before it."""
    marks = repeated_chunks(documents, min_words)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id").to_numpy()
            for row, chunk, digest, word in text_stretches(batch.column("text"), min_words):
                slot = (chunk >> np.uint64(6)) & np.uint64(MARK_WORDS - 1)
                kept = np.flatnonzero((marks[slot] >> (chunk & np.uint64(63))) & np.uint64(1))
                yield pa.RecordBatch.from_pydict({"digest": digest[kept].view(np.int64), "doc_id": ids[row[kept]], "word": word[kept].astype(np.int32)})

    return documents.mapInArrow(run, "digest long, doc_id long, word int")


RANGES = "array<struct<word:int,words:int,source_id:long>>"
PASSAGES = "array<struct<start:int,end:int,words:int,source_id:long>>"
_RANGES = pa.struct([("word", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64())])
_PASSAGES = pa.struct([("start", pa.int32()), ("end", pa.int32()), ("words", pa.int32()), ("source_id", pa.int64())])


def _joined(batches: Iterator[pa.RecordBatch], min_words: int) -> Iterator[pa.RecordBatch]:
    """Join each document's stretches that overlap or adjoin."""
    for batch in batches:
        lists = batch.column("stretches")
        word, source = (lists.flatten().field(i).to_numpy() for i in range(2))
        row = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
        heads = np.flatnonzero(np.append(True, (word[1:] > word[:-1] + min_words) | (row[1:] != row[:-1])))
        tails = np.append(heads[1:], len(word)) - 1
        columns = [word[heads], word[tails] - word[heads] + np.int32(min_words), source[heads]]
        found = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RANGES))
        at = np.searchsorted(row[heads], np.arange(len(lists) + 1)).astype(np.int32)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.ListArray.from_arrays(at, found)], ["doc_id", "ranges"])


def repeated_ranges(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Per document, the ``ranges`` of words that repeat documents of smaller id.

    They hold every stretch of ``min_words`` words or more that stands in one earlier document, and nothing else;
    stretches that overlap or adjoin are one range. ``source_id`` is the first document with the range's
    first ``min_words`` words. Documents without such a range have no row.
    """
    known = documents.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), "text")
    stretches = shared_stretches(known, min_words)
    # Written apart, so that Spark can split the join where a stretch is very common.
    seen = stretches.groupBy("digest").agg(F.min("doc_id").alias("source_id"), F.max("doc_id").alias("last_id"))
    firsts = staged(seen.where("source_id < last_id").drop("last_id"), "first-stretches")
    repeats = stretches.join(firsts, "digest").where("doc_id > source_id")
    # A group is one document's stretches.
    grouped = repeats.groupBy("doc_id").agg(F.sort_array(F.collect_list(F.struct("word", "source_id"))).alias("stretches"))
    return grouped.mapInArrow(lambda batches: _joined(batches, min_words), f"doc_id long, ranges {RANGES}")


def byte_ranges(text: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text's ranges of words as ranges of bytes, with the white space that follows them."""
    parts, counts = [], []
    for first, end, data, offsets in text_chunks(text):
        starts, _, at = word_spans(data, offsets, NOT_SPACE)
        own = ranges.slice(first, end - first)
        count = own.value_lengths().fill_null(0).to_numpy()
        word, words, source = (own.flatten().field(i).to_numpy() for i in range(3))
        row = np.repeat(np.arange(end - first), count)
        head = at[row] + word
        until = np.minimum(np.append(starts, len(data))[head + words], offsets[row + 1])
        columns = [(starts[head] - offsets[row]).astype(np.int32), (until - offsets[row]).astype(np.int32), words, source]
        parts.append(pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_PASSAGES)))
        counts.append(count)
    at = np.concatenate([[0], *counts]).cumsum().astype(np.int32)
    missing = np.append(ranges.is_null().to_numpy(zero_copy_only=False), False)
    return pa.ListArray.from_arrays(pa.array(at, mask=missing), pa.concat_arrays(parts) if parts else pa.array([], _PASSAGES))


def without_ranges(text: Column, ranges: Column) -> Column:
    """``text`` without ascending byte ranges that have a ``start`` and an ``end``."""
    data = F.encode(text, "UTF-8")

    def kept(i: Column) -> Column:
        start = F.when(i == 0, 0).otherwise(F.get(ranges, i - 1)["end"])
        end = F.coalesce(F.get(ranges, i)["start"], F.octet_length(data))
        return F.decode(F.substring(data, start + 1, end - start), "UTF-8")

    return F.array_join(F.transform(F.sequence(F.lit(0), F.size(ranges)), kept), "")


def remove_repeated_passages(documents: DataFrame, min_words: int = 20) -> DataFrame:
    """Return ``document``, all columns of the input with its ``text`` shortened, and the ``passages`` taken out.

    The first document that has a passage keeps it, as do all documents whose id is null. Every document keeps its
    row, a full copy of earlier ones with an empty text. Null texts stay null. Repeats inside a document
    stay. Documents that share an id count as one.
    """
    found = repeated_ranges(documents, min_words)
    whole = documents.select(F.struct("*").alias("document"))
    joined = whole.join(found, F.col("document.doc_id") == F.col("doc_id"), "left")
    # Only texts that lose something go through Python.
    cut = F.when(F.col("ranges").isNotNull(), F.col("document.text"))
    joined = joined.select("document", F.arrow_udf(byte_ranges, PASSAGES)(cut, "ranges").alias("passages"))
    text = F.when(F.col("passages").isNull(), F.col("document.text")).otherwise(without_ranges(F.col("document.text"), F.col("passages")))
    return joined.select(F.col("document").withField("text", text).alias("document"), "passages")


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents' texts without the passages that earlier documents have, and what was taken out."""
    cleaned = remove_repeated_passages(read_table(spark, sf_dir, "documents"))
    return cleaned.select("document.doc_id", "document.text", F.coalesce("passages", F.array().cast(PASSAGES)).alias("passages"))
