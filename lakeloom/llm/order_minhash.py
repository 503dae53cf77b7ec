"""Fingerprints of texts that follow their edit distance: order MinHash.

A text's k-mers are all its runs of ``WIDTH`` characters, each numbered by how often it came before. For each of
64 random orders, the two smallest of these are taken, and a digest of the two, in the order in which they stand
in the text, is one part of the fingerprint. Texts that share few k-mers, or have them in another
order, agree in few parts (Marçais et al., 2019).
"""

from __future__ import annotations

import functools

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from lakeloom.llm.texts import CHUNK_BYTES, mix, span_hasher, text_chunks

WIDTH = 9
PARTS = 64
# K-mers whose places in all orders are worked out at once.
PIECE = 1 << 12

# Odd, so that each one reorders all 32-bit numbers.
_ORDERS = np.random.default_rng(13).integers(0, 1 << 31, PARTS, np.uint32) * np.uint32(2) + np.uint32(1)
_EARLIER = np.uint64(0x9E3779B97F4A7C15)
_LAST = np.uint32(2**32 - 1)


def numbered_kmers(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all occurrence-numbered k-mers, text by text in order, and where each text's ones begin.

    A text with fewer characters than ``WIDTH`` is its own only k-mer; an empty one has none.
    """
    heads = np.flatnonzero((data & 0xC0) != 0x80)
    at = np.searchsorted(heads, offsets)
    size = np.diff(at)
    width = np.minimum(size, WIDTH)
    count = np.where(size > 0, size - width + 1, 0)
    first = np.concatenate(([0], np.cumsum(count)))
    start = np.arange(first[-1]) + np.repeat(at[:-1] - first[:-1], count)
    edges = np.append(heads, len(data))
    kmers = span_hasher(data)(edges[start], edges[start + np.repeat(width, count)])

    # Equal k-mers of a text meet in the order of their places. A text has the same number of place bits wherever it stands.
    bits = np.uint64(max(CHUNK_BYTES, len(data)).bit_length())
    place = (np.uint64(1) << bits) - np.uint64(1)
    met = np.sort((kmers & ~place) | np.arange(len(kmers), dtype=np.uint64))
    where = (met & place).astype(np.int64)
    text = np.repeat(np.arange(len(count)), count)[where]
    new = np.append(True, (met[1:] >> bits != met[:-1] >> bits) | (text[1:] != text[:-1]))[: len(met)]
    again = np.flatnonzero(~new)
    earlier = again - np.maximum.accumulate(np.where(new, np.arange(len(met)), 0))[again]
    kmers[where[again]] = mix(kmers[where[again]] + earlier.astype(np.uint64) * _EARLIER)
    return kmers, first


def _two_smallest(kmers: np.ndarray) -> np.ndarray:
    """For every order, the places of the two k-mers that come first in it; an only k-mer is taken twice."""
    high, parts = (kmers >> np.uint64(32)).astype(np.uint32), np.arange(PARTS)
    found = []
    for start in range(0, len(high), PIECE):
        values = _ORDERS[:, None] * high[start : start + PIECE]
        for _ in range(2):
            best = values.argmin(axis=1)
            values[parts, best] = _LAST
            found.append(start + best)
    places = np.stack(found, axis=1)
    if len(found) == 2:
        return places
    values = _ORDERS[:, None] * high[places]
    best = places[parts, values.argmin(axis=1)]
    values[places == best[:, None]] = _LAST
    return np.stack([best, places[parts, values.argmin(axis=1)]], axis=1)


def order_minhashes(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The fingerprint of each text as a row of ``PARTS`` 16-bit numbers; all 0 for an empty text."""
    kmers, first = numbered_kmers(data, offsets)
    out = np.zeros((len(offsets) - 1, PARTS), np.uint64)
    filled = np.flatnonzero(np.diff(first))
    if len(filled):
        places = np.stack([first[t] + _two_smallest(kmers[first[t] : first[t + 1]]) for t in filled])
        out[filled] = mix(mix(kmers[places.min(axis=2)]) + kmers[places.max(axis=2)]) >> np.uint64(48)
    return out.astype(np.uint16)


def _fingerprints(texts: pa.Array) -> pa.Array:
    rows = [order_minhashes(data, offsets) for _, _, data, offsets in text_chunks(texts)]
    return pa.array([row.astype(">u2").tobytes().hex() for chunk in rows for row in chunk], pa.string())


def _agreement(a: pa.Array, b: pa.Array) -> pa.Array:
    parts = lambda column: np.frombuffer("".join(column.to_pylist()).encode(), "S4").reshape(-1, PARTS)
    return pa.array((parts(a) == parts(b)).mean(axis=1) if len(a) else [], pa.float64())


@functools.cache
def _udfs() -> dict:
    return {"fingerprint": F.arrow_udf(_fingerprints, "string"), "agreement": F.arrow_udf(_agreement, "double")}


def fingerprint(text: Column | str) -> Column:
    """A text's fingerprint: 64 parts of four hexadecimal digits. Equal texts have equal ones; null counts as empty."""
    return _udfs()["fingerprint"](text)


def likeness(a: Column | str, b: Column | str) -> Column:
    """The share of parts in which two fingerprints agree, from 0 to 1. Null fingerprints are an error."""
    return _udfs()["agreement"](a, b)
