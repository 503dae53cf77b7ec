"""A quality classifier that people can read: a generalised additive model with pairwise interactions.

Each text is described by a few shares and averages. Boosting goes round the features and adds a
shallow tree of one feature at a time to that feature's lookup table, then does the same with the
pairs of features that explain most of what is left. A score is a sum of table entries.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.samples import bounded_sample
from lakeloom.llm.texts import NOT_SPACE, span_hashes, staged, text_chunks, word_spans
from lakeloom.session import read_table

FEATURES = (
    "log_words", "word_length", "upper", "digits", "sentence_marks", "exclamations",
    "bars", "symbols", "non_ascii", "line_breaks", "repeated_words", "short_words",
)

# Kinds of bytes that are counted: other 0, upper 1, lower 2, digits 3, sentence marks 4, exclamation
# marks 5, bars 6, symbols 7, parts of non-ASCII characters 8, line breaks 9.
_KINDS = 10
_KIND = np.full(256, 7, np.uint8)
_KIND[[*range(0x00, 0x21), 0x7F]] = 0
_KIND[65:91], _KIND[97:123], _KIND[48:58], _KIND[128:] = 1, 2, 3, 8
_KIND[[ord(c) for c in ".,;:?'\"-()"]] = 4
_KIND[[ord("!"), ord("|"), 0x0A]] = 5, 6, 9


def describe(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """The features of each text, as one row each; all 0 for an empty text."""
    texts = len(offsets) - 1
    row = np.repeat(np.arange(texts, dtype=np.int32) * _KINDS, np.diff(offsets))
    kinds = np.bincount(row + _KIND[data], minlength=texts * _KINDS).reshape(texts, _KINDS).astype(float)
    starts, ends, at = word_spans(data, offsets, NOT_SPACE)
    words = np.diff(at)
    hashes = span_hashes(data, starts, ends)
    again = np.zeros(len(hashes), np.int64)
    for back in (1, 2):
        again[back:] |= hashes[back:] == hashes[:-back]
    first = at[:-1][words > 0]
    again[first] = 0
    per_text = lambda flags: np.diff(np.concatenate(([0], np.cumsum(flags)))[at])
    some, size = np.maximum(words, 1), np.maximum(np.diff(offsets), 1)
    letters = np.maximum(kinds[:, 1] + kinds[:, 2], 1)
    return np.stack([
        np.log1p(words), per_text(ends - starts) / some, kinds[:, 1] / letters, kinds[:, 3] / size,
        kinds[:, 4] / some, kinds[:, 5] / some, kinds[:, 6] / some, kinds[:, 7] / some, kinds[:, 8] / size,
        kinds[:, 9] / some, per_text(again) / some, per_text(ends - starts <= 3) / some,
    ], axis=1)


@dataclass
class AdditiveModel:
    """Bin edges and a table per feature, and a table of coarser bins per pair of features."""

    edges: list[np.ndarray]
    coarse: list[np.ndarray]
    start: float
    tables: np.ndarray
    pairs: dict[tuple[int, int], np.ndarray] = field(default_factory=dict)

    def score(self, features: np.ndarray) -> np.ndarray:
        """Probability of label 1 for each row."""
        total = np.full(len(features), self.start)
        for f, edges in enumerate(self.edges):
            total += self.tables[f][np.searchsorted(edges, features[:, f], "right")]
        for (i, j), table in self.pairs.items():
            total += table[np.searchsorted(self.coarse[i], features[:, i], "right"), np.searchsorted(self.coarse[j], features[:, j], "right")]
        return 1 / (1 + np.exp(-total))


def _worth(g: np.ndarray, h: np.ndarray) -> np.ndarray:
    return g * g / (h + 1.0)


def _tree(g: np.ndarray, h: np.ndarray, depth: int = 2) -> np.ndarray:
    """Leaf values over bins of a tree with up to ``depth`` levels of the splits that explain most."""
    if depth and len(g) > 1:
        left_g, left_h = np.cumsum(g)[:-1], np.cumsum(h)[:-1]
        gain = _worth(left_g, left_h) + _worth(g.sum() - left_g, h.sum() - left_h)
        cut = int(gain.argmax()) + 1
        if gain[cut - 1] > _worth(g.sum(), h.sum()) + 1e-9:
            return np.concatenate([_tree(g[:cut], h[:cut], depth - 1), _tree(g[cut:], h[cut:], depth - 1)])
    return np.full(len(g), g.sum() / (h.sum() + 1.0))


def _quadrants(g: np.ndarray, h: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that splits both features of a pair once: its worth and its leaf values over bins."""
    corner_g, corner_h = g.cumsum(0).cumsum(1), h.cumsum(0).cumsum(1)

    def parts(c: np.ndarray) -> np.ndarray:
        a, row, column = c[:-1, :-1], c[:-1, -1:], c[-1:, :-1]
        return np.stack([a, row - a, column - a, c[-1, -1] - row - column + a])

    if min(g.shape) < 2:
        return 0.0, np.zeros(g.shape)
    part_g, part_h = parts(corner_g), parts(corner_h)
    worth = _worth(part_g, part_h).sum(axis=0)
    i, j = np.unravel_index(worth.argmax(), worth.shape)
    leaf = part_g[:, i, j] / (part_h[:, i, j] + 1.0)
    out = np.empty(g.shape)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = leaf
    return float(worth[i, j]), out


def fit(features: np.ndarray, labels: np.ndarray, rounds: int = 150, rate: float = 0.15, bins: int = 48, pairs: int = 4) -> AdditiveModel:
    """Boost feature by feature, then pair by pair. Without labels of both kinds, every score is their mean."""
    mean = (labels.sum() + 0.5) / (len(labels) + 1)
    quantiles = lambda n: [np.unique(np.quantile(x, np.linspace(0, 1, n + 1)[1:-1])) if len(x) else np.zeros(0) for x in features.T]
    model = AdditiveModel(quantiles(bins), quantiles(8), float(np.log(mean / (1 - mean))), np.zeros((features.shape[1], bins)))
    if len(np.unique(labels)) < 2:
        return model
    fine = [np.searchsorted(e, x, "right") for e, x in zip(model.edges, features.T)]
    coarse = [np.searchsorted(e, x, "right") for e, x in zip(model.coarse, features.T)]
    total = np.full(len(labels), model.start)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        p = 1 / (1 + np.exp(-total))
        return labels - p, p * (1 - p)

    for _ in range(rounds):
        for f, own in enumerate(fine):
            g, h = slopes()
            n = len(model.edges[f]) + 1
            step = rate * _tree(np.bincount(own, g, n), np.bincount(own, h, n))
            model.tables[f][:n] += step
            total += step[own]

    def grid(i: int, j: int, v: np.ndarray) -> np.ndarray:
        rows, columns = len(model.coarse[i]) + 1, len(model.coarse[j]) + 1
        return np.bincount(coarse[i] * columns + coarse[j], v, rows * columns).reshape(rows, columns)

    g, h = slopes()
    worth = {(i, j): _quadrants(grid(i, j, g), grid(i, j, h))[0] for i, j in combinations(range(len(fine)), 2)}
    chosen = sorted(worth, key=lambda p: (-worth[p], p))[:pairs]
    model.pairs = {(i, j): np.zeros((len(model.coarse[i]) + 1, len(model.coarse[j]) + 1)) for i, j in chosen}
    for _ in range(rounds // 3):
        for (i, j), table in model.pairs.items():
            g, h = slopes()
            step = rate * _quadrants(grid(i, j, g), grid(i, j, h))[1]
            table += step
            total += step[coarse[i], coarse[j]]
    return model


def text_features(documents: DataFrame) -> DataFrame:
    """``doc_id`` and the ``features`` of each whole text. Null texts count as empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                values = describe(data, offsets)
                at = pa.array(np.arange(len(values) + 1, dtype=np.int32) * values.shape[1])
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(first, end - first), pa.ListArray.from_arrays(at, values.ravel())], ["doc_id", "features"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, features array<double>")


def fit_from(features: DataFrame, labels: DataFrame, rows: int = 20_000) -> AdditiveModel:
    """Fit on a sample of about ``rows`` labelled documents at most. ``labels`` has ``doc_id`` and ``label`` (0 or 1)."""
    known = features.join(labels.where(F.col("label").isin(0, 1)).select("doc_id", "label"), "doc_id")
    sample = bounded_sample(known, "doc_id", rows).toArrow().sort_by("doc_id")
    values = np.array(sample["features"].to_pylist(), float).reshape(-1, len(FEATURES))
    return fit(values, sample["label"].to_numpy().astype(float))


def score_quality(features: DataFrame, model: AdditiveModel) -> DataFrame:
    """Return ``doc_id``, ``score`` (0 to 1) and ``predicted`` (1 from 0.5 up) for every row of ``text_features``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column("features").flatten().to_numpy(zero_copy_only=False).reshape(-1, len(FEATURES))
            score = model.score(values)
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(score), pa.array((score >= 0.5).astype(np.int32))], ["doc_id", "score", "predicted"])

    return features.select("doc_id", "features").mapInArrow(run, "doc_id long, score double, predicted int")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document with a model that learned no label of the held-out third."""
    features = staged(text_features(read_table(spark, sf_dir, "documents")), "text-features")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    labels = read_table(spark, sf_dir, "labels").where(~held_out).select("doc_id", F.col("quality").alias("label"))
    return score_quality(features, fit_from(features, labels)).select("doc_id", held_out.alias("held_out"), "score", "predicted")
