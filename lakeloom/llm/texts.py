"""Words, hashes and shingles of many texts at once, as numpy arrays over Arrow buffers.

Texts are handled as UTF-8 bytes: every character that separates words here is a single byte, and
those bytes never occur inside a longer character. A batch is cut into chunks of a quarter megabyte,
so that memory follows the longest text and not the batch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from lakeloom.session import fresh_location

CHUNK_BYTES = 1 << 18
# Rows go to Python in Arrow batches of about so many bytes, or of one longer row.
BATCH_BYTES = 1 << 21

# Bytes that are not white space: [^\x20\x09-\x0D].
NOT_SPACE = np.ones(256, bool)
NOT_SPACE[[0x20, *range(0x09, 0x0E)]] = False

# Maps A-Z to a-z and every other byte to itself.
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


@contextmanager
def bounded_batches(spark: SparkSession) -> Iterator[None]:
    """Within it, the jobs of ``spark`` hold ``BATCH_BYTES`` of text at a time for Python; a batch of 10,000 texts can take far more.

    Afterwards the session's own setting holds again.
    """
    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting, None)
    spark.conf.set(setting, str(BATCH_BYTES))
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(setting)
        else:
            spark.conf.set(setting, before)


def staged(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared work folder and read back.

    Later steps then neither repeat the work nor depend on the executors that did it.
    """
    path = fresh_location(df.sparkSession, label)
    with bounded_batches(df.sparkSession):
        df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def text_chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """Cut a text column into runs of rows: first row, end row, their bytes, and where each text starts and ends.

    Null texts count as empty. A run holds at most ``limit`` bytes, or a single longer text.
    """
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    rows = len(column)
    if not rows:
        return
    _, offsets, data = column.buffers()
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + rows + 1]
    data = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    first = 0
    while first < rows:
        end = max(first + 1, int(np.searchsorted(at, at[first] + limit, "right")) - 1)
        yield first, end, data[at[first] : at[end]], at[first : end + 1] - at[first]
        first = end


def word_spans(data: np.ndarray, offsets: np.ndarray, inside: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every maximal run of bytes for which the 256-entry table ``inside`` is true.

    The third array says where each text's words begin in the other two. Words never cross texts.
    """
    if not len(data):
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    flags = inside[data]
    breaks = np.zeros(len(data) + 1, bool)
    breaks[offsets] = True
    before = np.concatenate(([False], flags[:-1]))
    after = np.concatenate((flags[1:], [False]))
    starts = np.flatnonzero(flags & (~before | breaks[:-1]))
    ends = np.flatnonzero(flags & (~after | breaks[1:])) + 1
    return starts, ends, np.searchsorted(starts, offsets)


# An odd multiplier and its inverse modulo 2^64.
_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)


@lru_cache(maxsize=4)
def _powers(base: int, size: int) -> np.ndarray:
    out = np.full(size, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that every bit depends on all of them."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def span_hasher(data: np.ndarray) -> Callable[[np.ndarray, np.ndarray], np.ndarray]:
    """A function from the starts and ends of spans of ``data`` to their 64-bit hashes."""
    size = max(CHUNK_BYTES, 1 << int(len(data)).bit_length()) + 1
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _powers(_BASE, size)[: len(data)], out=sums[1:])
    inverse = _powers(_INVERSE, size)
    return lambda starts, ends: mix((sums[ends] - sums[starts]) * inverse[starts])


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """64-bit hashes of byte spans; equal spans have equal hashes wherever they stand."""
    return span_hasher(data)(starts, ends)


def hash_words(words: list[str]) -> np.ndarray:
    """The hashes that ``span_hashes`` gives to these words."""
    data = np.frombuffer("".join(words).encode(), np.uint8)
    ends = np.cumsum([len(w.encode()) for w in words])
    return span_hashes(data, np.concatenate(([0], ends[:-1])), ends)


def shingles(words: np.ndarray, size: int) -> np.ndarray:
    """Distinct hashes, ascending, of every ``size`` consecutive word hashes of one text.

    A text with fewer words has its whole sequence as its only shingle; one without words has none.
    """
    if not len(words):
        return words
    width = min(size, len(words))
    total = np.zeros(len(words) - width + 1, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + words[i : len(words) - width + 1 + i]
    return np.unique(mix(total + np.uint64(width)))


class SpanCache:
    """Ids and figures of spans that occur again and again, worked out once and kept in bounded memory.

    Each span has an entry: ``ids[at : at + count]`` and a row of ``figures``. A new span takes the slot of an
    older one; when the ids reach ``MOST_IDS``, all entries are forgotten.
    """

    SLOTS = 1 << 20
    MOST_IDS = 1 << 22

    def __init__(self, figures: int = 0):
        self.width = figures
        self._start()

    def _start(self) -> None:
        # There is room for the ids of one more chunk. It takes no memory before it is written to.
        self.room = self.MOST_IDS + CHUNK_BYTES
        self.entries = self.used = 0
        self.keys = np.zeros(self.SLOTS, np.uint64)
        self.entry = np.zeros(self.SLOTS, np.int32)
        self.ids = np.zeros(self.room, np.int32)
        self.at = np.zeros(self.room, np.int32)
        self.count = np.zeros(self.room, np.int32)
        self.figures = np.zeros((self.room, self.width))

    def _forget(self) -> None:
        if self.used > self.room:
            # A long text has made the arrays longer.
            self._start()
        self.entries = self.used = 0
        self.keys[:] = 0

    @staticmethod
    def _put(array: np.ndarray, at: int, new: np.ndarray) -> np.ndarray:
        """``array`` with ``new`` from position ``at`` on; a longer one if it has no room for that."""
        if at + len(new) > len(array):
            return np.concatenate([array[:at], new.astype(array.dtype)])
        array[at : at + len(new)] = new
        return array

    def find(self, keys: np.ndarray, work_out: Callable[[np.ndarray], tuple[np.ndarray, np.ndarray, np.ndarray]]) -> np.ndarray:
        """The entry of each hash in ``keys``. ``work_out`` gets positions in ``keys`` of new spans, and returns
        their ids one after another, the number of ids of each, and their figures."""
        if self.used > self.MOST_IDS:
            self._forget()
        keys = keys | np.uint64(1)
        slot = (keys >> np.uint64(40)).astype(np.int64) % self.SLOTS
        entry = self.entry[slot]
        missing = np.flatnonzero(self.keys[slot] != keys)
        if len(missing):
            _, first, back = np.unique(keys[missing], return_index=True, return_inverse=True)
            new = missing[first]
            ids, count, figures = work_out(new)
            number = np.arange(self.entries, self.entries + len(new), dtype=np.int32)
            self.at = self._put(self.at, self.entries, self.used + np.cumsum(count) - count)
            self.count = self._put(self.count, self.entries, count)
            self.figures = self._put(self.figures, self.entries, figures.reshape(len(new), self.width))
            self.ids = self._put(self.ids, self.used, ids)
            self.entries, self.used = self.entries + len(new), self.used + len(ids)
            self.keys[slot[new]], self.entry[slot[new]] = keys[new], number
            entry[missing] = number[back]
        return entry

    def gather(self, entry: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """All ids of the given entries in order, and where each entry's ids start, with the end of the last."""
        count = self.count[entry]
        total = np.concatenate(([0], np.cumsum(count, dtype=np.int64)))
        return self.ids[np.repeat(self.at[entry] - total[:-1], count) + np.arange(total[-1])], total
