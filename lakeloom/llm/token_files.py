"""Token ids of documents in a compact binary format: patched frame-of-reference blocks.

A dataset is a folder of Parquet files. Each row is a page: some whole documents, in ascending
order of id, whose token ids stand one after another in ``payload``. The ids are cut into blocks
of 1,024. A block keeps its smallest id apart and packs the differences at a bit width taken from
their percentiles; the few differences that need more bits follow as an exception list of positions
and values. ``block_start`` indexes the blocks, so that a reader can decode any one of them alone.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.texts import LOWER, SpanCache, span_hashes, text_chunks
from lakeloom.session import fresh_location, read_table

ROWS, LANES = 64, 16
BLOCK = ROWS * LANES
PERCENTILES = (50, 75, 90, 95, 98, 100)
PAGE_TOKENS = 64 * BLOCK
END_ID = 2

PAGE = """shard int, first_token long, doc_ids array<long>, doc_tokens array<int>, block_start array<int>,
 block_min array<long>, block_width array<int>, block_exceptions array<int>, payload binary"""
_PAGE_ARROW = pa.schema(
    [("shard", pa.int32()), ("first_token", pa.int64()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int32()))]
    + [("block_start", pa.list_(pa.int32())), ("block_min", pa.list_(pa.int64())), ("block_width", pa.list_(pa.int32()))]
    + [("block_exceptions", pa.list_(pa.int32())), ("payload", pa.binary())]
)


def pack(ids: np.ndarray) -> dict:
    """Encode ids (0 to 2^32 - 1) into blocks; the last block is filled up with its last id."""
    blocks = -(-len(ids) // BLOCK)
    if not blocks:
        return {"block_start": [], "block_min": [], "block_width": [], "block_exceptions": [], "payload": b""}
    values = np.full(blocks * BLOCK, ids[-1], np.uint64)
    values[: len(ids)] = ids
    values = values.reshape(blocks, BLOCK)
    low = values.min(axis=1)
    values -= low[:, None]
    ranks = [BLOCK * p // 100 - 1 for p in PERCENTILES]
    limits = np.partition(values, ranks, axis=1)[:, ranks]
    widths = np.ceil(np.log2(limits.astype(np.float64) + 1)).astype(np.int64)
    # An exception takes two bytes for its position and four for its value.
    costs = widths * (BLOCK // 8) + 6 * (BLOCK - 1 - np.array(ranks))
    width = widths[np.arange(blocks), costs.argmin(axis=1)]
    parts: list[bytes] = [b""] * blocks
    exceptions = np.zeros(blocks, np.int64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        chosen = values[own]
        packed = np.zeros((len(own), int(w), LANES), np.uint64)
        kept = (chosen & np.uint64((1 << int(w)) - 1)).reshape(len(own), ROWS, LANES)
        for row in range(ROWS if w else 0):
            word, shift = divmod(row * int(w), 64)
            packed[:, word] |= kept[:, row] << np.uint64(shift)
            if shift + w > 64:
                packed[:, word + 1] |= kept[:, row] >> np.uint64(64 - shift)
        over = chosen >> np.uint64(w) != 0
        for i, block in enumerate(own):
            at = np.flatnonzero(over[i])
            exceptions[block] = len(at)
            parts[block] = packed[i].tobytes() + at.astype("<u2").tobytes() + chosen[i, at].astype("<u4").tobytes()
    starts = np.cumsum([0, *map(len, parts[:-1])])
    return {"block_start": starts, "block_min": low.astype(np.int64), "block_width": width, "block_exceptions": exceptions, "payload": b"".join(parts)}


def unpack(payload: bytes, start: np.ndarray, low: np.ndarray, width: np.ndarray, exceptions: np.ndarray) -> np.ndarray:
    """Decode the given blocks of a page; any subset of its blocks will do."""
    out = np.zeros((len(start), BLOCK), np.uint64)
    for w in np.unique(width):
        own = np.flatnonzero(width == w)
        w = int(w)
        if w:
            words = np.stack([np.frombuffer(payload, "<u8", w * LANES, start[b]) for b in own]).reshape(len(own), w, LANES)
            values = np.zeros((len(own), ROWS, LANES), np.uint64)
            for row in range(ROWS):
                word, shift = divmod(row * w, 64)
                values[:, row] = words[:, word] >> np.uint64(shift)
                if shift + w > 64:
                    values[:, row] |= words[:, word + 1] << np.uint64(64 - shift)
            out[own] = (values & np.uint64((1 << w) - 1)).reshape(len(own), BLOCK)
        for b in own[exceptions[own] > 0]:
            at = start[b] + w * LANES * 8
            n = int(exceptions[b])
            out[b, np.frombuffer(payload, "<u2", n, at)] = np.frombuffer(payload, "<u4", n, at + 2 * n)
    return (out + low.astype(np.uint64)[:, None]).astype("<u4").ravel()


# White space 0, letters a-z 2, punctuation 3, all else 1. The tokenizer splits words at least at white
# space and between classes 2 and 3. Apostrophes start contractions; <, | and > mark special tokens.
_CLASS = np.ones(256, np.uint8)
_CLASS[[0x20, *range(0x09, 0x0E)]] = 0
_CLASS[[*range(65, 91), *range(97, 123)]] = 2
_CLASS[[ord(c) for c in '!"#$%&()*+,-./:;=?@[]^_`{}~\\']] = 3


class WordEncoder:
    """Token ids of whole texts, encoding each different word once and then reading it from a bounded cache.

    This is exact for tokenizers that split texts at white space and between letters and punctuation
    and ignore the case of A-Z.
    """

    def __init__(self, path: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.cache = SpanCache()

    def _encode_new(self, words: list[str]) -> list[list[int]]:
        plain = [w.isascii() and w.isalpha() for w in words]
        rest = iter(self.tokenizer.encode_batch_fast([w for w, p in zip(words, plain) if not p], add_special_tokens=False))
        model = self.tokenizer.model
        return [[t.id for t in model.tokenize(w.lower())] if p else next(rest).ids for w, p in zip(words, plain)]

    def encode(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, one after another, and where each text's ids start and end."""
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(len(offsets), np.int64)
        raw = data.tobytes()
        # A combining accent may join a letter, and only lower-case marks are special tokens.
        if not any(mark in raw for mark in (b"\xcc", b"\xcd", b"<|")):
            data = LOWER[data]
            raw = data.tobytes()
        kind = _CLASS[data]
        cut = np.zeros(len(data) + 1, bool)
        cut[offsets] = True
        cut[1:-1] |= (kind[1:] + kind[:-1] == 5) | (kind[1:] == 0) | (kind[:-1] == 0)
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        solid = kind[starts] != 0
        starts, ends = starts[solid], ends[solid]

        def work_out(new: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
            found = self._encode_new([raw[a:b].decode(errors="replace") for a, b in zip(starts[new].tolist(), ends[new].tolist())])
            return np.array([i for x in found for i in x], np.int32), np.array([len(x) for x in found]), np.zeros((len(new), 0))

        ids, at = self.cache.gather(self.cache.find(span_hashes(data, starts, ends), work_out))
        return ids, at[np.searchsorted(starts, offsets)]


_encoders: dict[str, WordEncoder] = {}


def _encoder(path: str) -> WordEncoder:
    if path not in _encoders:
        _encoders[path] = WordEncoder(path)
    return _encoders[path]


def _pages(batches: Iterator[pa.RecordBatch], tokenizer: str, end_id: int) -> Iterator[pa.RecordBatch]:
    encoder = _encoder(tokenizer)
    shard, first = TaskContext.get().partitionId(), 0
    docs: list = []
    sizes: list[int] = []
    parts: list[np.ndarray] = []

    def page() -> pa.RecordBatch:
        row = {"shard": shard, "first_token": first, "doc_ids": docs, "doc_tokens": sizes} | pack(np.concatenate(parts))
        return pa.RecordBatch.from_pylist([row], _PAGE_ARROW)

    held = 0
    for batch in batches:
        doc_ids = batch.column("doc_id").to_pylist()
        for begin, _, data, offsets in text_chunks(batch.column("text")):
            ids, bounds = encoder.encode(data, offsets)
            for i in range(len(offsets) - 1):
                own = np.append(ids[bounds[i] : bounds[i + 1]], end_id)
                docs.append(doc_ids[begin + i])
                sizes.append(len(own))
                parts.append(own)
                held += len(own)
                if held >= PAGE_TOKENS:
                    yield page()
                    first, held = first + held, 0
                    docs, sizes, parts = [], [], []
    if docs:
        yield page()


def write_token_files(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text with the tokenizer file and write the ids, ordered by ``doc_id``, to a new folder.

    ``documents`` needs ``doc_id`` and ``text``; other columns are ignored. Every document ends with
    ``end_id``; null and empty texts have only that id. Null ids come first; documents of equal id
    stand side by side. An empty table gives a dataset without rows. ``tokenizer`` must be readable
    at the same place on every executor.
    """
    ordered = documents.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(lambda batches: _pages(batches, tokenizer, end_id), PAGE).write.parquet(path)


def _documents(batches: Iterator[pa.RecordBatch], with_ids: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(batch.num_rows):
            get = lambda name: batch.column(name)[row]
            blocks = [get(n).values.to_numpy() for n in ("block_start", "block_min", "block_width", "block_exceptions")]
            ids = unpack(get("payload").as_py(), *blocks)
            sizes = get("doc_tokens").values.to_numpy()
            ends = np.cumsum(sizes, dtype=np.int64)
            out = {
                "doc_id": get("doc_ids").values,
                "shard": pa.array(np.full(len(sizes), get("shard").as_py(), np.int32)),
                "at": pa.array(ends - sizes + get("first_token").as_py()),
                "n_tokens": pa.array(sizes.astype(np.int64)),
            }
            if with_ids:
                out["ids"] = pa.ListArray.from_arrays(np.concatenate(([0], ends)).astype(np.int32), ids[: ends[-1]].astype(np.int64))
            else:
                out["ids_crc32"] = pa.array([zlib.crc32(ids[e - n : e]) for n, e in zip(sizes, ends)], pa.int64())
            yield pa.RecordBatch.from_pydict(out)


def read_token_files(spark: SparkSession, path: str, with_ids: bool = True) -> DataFrame:
    """Documents of a token dataset: ``doc_id``, ``start`` (ids of all documents before it), ``n_tokens``, and
    their ``ids``, or without them ``ids_crc32``, the CRC-32 of the ids as little-endian 32-bit integers."""
    pages = spark.read.schema(PAGE).parquet(path)
    last = "ids array<long>" if with_ids else "ids_crc32 long"
    docs = pages.mapInArrow(lambda batches: _documents(batches, with_ids), f"doc_id long, shard int, at long, n_tokens long, {last}")
    shards = pages.groupBy("shard").agg(F.sum(F.aggregate("doc_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("size"))
    # One row per file written, so one task holds them all.
    before = F.coalesce(F.sum("size").over(Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    placed = docs.join(F.broadcast(shards.select("shard", before.alias("before"))), "shard")
    return placed.select("doc_id", (F.col("before") + F.col("at")).alias("start"), "n_tokens", last.split()[0])


def document_token_digests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write all documents as token files, read them back, and give each document's place, length and checksum."""
    path = fresh_location(spark, "token-files")
    write_token_files(read_table(spark, sf_dir, "documents"), path, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return read_token_files(spark, path, with_ids=False)
