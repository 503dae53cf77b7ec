"""Language identification with averaged hashed subword embeddings and a linear softmax.

A text is the mean embedding of its hashed byte n-grams, with case and everything but letters
ignored. As both steps are linear, scoring adds one row of class scores per n-gram. A temperature,
fitted on texts kept apart from training, turns scores into calibrated probabilities; texts
below a stated probability are rejected.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.samples import bounded_sample
from lakeloom.llm.texts import LOWER, bounded_batches, text_chunks
from lakeloom.session import read_table

UNKNOWN = "und"
SIZES = (2, 3, 4)
BUCKETS = 1 << 14
WIDTH = 8

# Letters stay, in lower case; bytes of non-ASCII characters stay; all else becomes a blank.
_LETTERS = LOWER.copy()
_LETTERS[[b for b in range(128) if not chr(b).isalpha()]] = 0x20
_ASCII_LETTER = np.array([b < 128 and chr(b).isalpha() for b in range(256)])


@dataclass(frozen=True)
class LanguageModel:
    """Class scores of each n-gram bucket, the bias, the temperature and the languages in order."""

    languages: tuple[str, ...]
    scores: np.ndarray
    bias: np.ndarray
    temperature: float


def _grams(data: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """For each n-gram size, the bucket of the n-gram that starts at each byte; bucket 0 holds blanks."""
    codes = _LETTERS[data].astype(np.uint32)
    for part, size in enumerate(SIZES):
        n = len(codes) - size + 1
        if n <= 0:
            continue
        h = np.zeros(n, np.uint32)
        for i in range(size):
            h = (h ^ codes[i : i + n]) * np.uint32(0x9E3779B1)
            h ^= h >> np.uint32(15)
        bucket = (h % np.uint32(BUCKETS - 1) + np.uint32(1 + part * BUCKETS)).astype(np.int32)
        bucket[(codes[:n] == 0x20) & (codes[1 : n + 1] == 0x20)] = 0
        yield size, bucket


def _sums(rows: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Sums of ``rows[start:end]``; nothing for empty ranges."""
    out = np.zeros((len(starts), rows.shape[1]))
    full = np.flatnonzero(ends > starts)
    if len(full):
        padded = np.concatenate([rows, np.zeros((1, rows.shape[1]), rows.dtype)])
        out[full] = np.add.reduceat(padded, np.stack([starts[full], ends[full]], 1).ravel(), axis=0, dtype=np.float64)[::2]
    return out


def _softmax(z: np.ndarray) -> np.ndarray:
    e = np.exp(z - z.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def gram_counts(text: str) -> tuple[np.ndarray, np.ndarray]:
    """The n-gram buckets of a text and how often each occurs: all that training needs of it."""
    grams = np.concatenate([np.zeros(0, np.int32), *(b for _, b in _grams(np.frombuffer(text.encode(), np.uint8)))])
    return np.unique(grams[grams > 0], return_counts=True)


def fit(texts: Iterable[tuple[np.ndarray, np.ndarray]], labels: list[str], epochs: int = 6, rate: float = 0.5, seed: int = 5) -> LanguageModel:
    """Train on four fifths of the texts, given as their n-gram counts, by stochastic gradient descent and calibrate on the rest."""
    languages = tuple(sorted(set(labels)))
    rng = np.random.default_rng(seed)
    examples = []
    for (at, count), label in zip(texts, labels):
        if len(at):
            examples.append((at, (count / count.sum()).astype(np.float32), languages.index(label)))
    if not examples:
        return LanguageModel(languages or (UNKNOWN,), np.zeros((len(SIZES) * BUCKETS + 1, max(1, len(languages)) + 1), np.float32), np.zeros(max(1, len(languages))), 1.0)
    order = rng.permutation(len(examples))
    held, train = order[: len(order) // 5], order[len(order) // 5 :]
    embeddings = rng.normal(0, 0.1, (len(SIZES) * BUCKETS + 1, WIDTH)).astype(np.float32)
    output, bias = np.zeros((WIDTH, len(languages)), np.float32), np.zeros(len(languages), np.float32)
    steps = epochs * len(train)
    for step in range(steps):
        if step % len(train) == 0:
            rng.shuffle(train)
        at, share, label = examples[train[step % len(train)]]
        now = rate * (1 - step / steps)
        mean = share @ embeddings[at]
        error = _softmax(mean @ output + bias)
        error[label] -= 1
        back = output @ error
        output -= now * np.outer(mean, error)
        bias -= now * 0.1 * error
        # Shares of a long text are tiny; scaled by their number, a step moves all texts' means alike.
        embeddings[at] -= now * np.outer(share * min(len(at), 100), back)
    scores = np.concatenate([embeddings @ output, np.ones((len(embeddings), 1), np.float32)], axis=1)
    scores[0] = 0
    sample = held if len(held) else train
    logits = np.stack([examples[i][1] @ scores[examples[i][0], :-1] + bias for i in sample])
    truth = np.array([examples[i][2] for i in sample])
    loss = lambda t: -np.log(_softmax(logits / t)[np.arange(len(truth)), truth] + 1e-12).mean()
    return LanguageModel(languages, scores, bias, float(min(np.geomspace(0.05, 20, 60), key=loss)))


def predict(model: LanguageModel, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Calibrated probabilities of each language for each text."""
    total = np.zeros((len(offsets) - 1, model.scores.shape[1]))
    for size, bucket in _grams(data):
        ends = np.minimum(offsets[1:] - size + 1, len(bucket))
        total += _sums(model.scores[bucket], np.minimum(offsets[:-1], len(bucket)), ends)
    return _softmax((total[:, :-1] / np.maximum(total[:, -1:], 1) + model.bias) / model.temperature)


def _has_letter(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    known = np.concatenate(([0], np.cumsum(_ASCII_LETTER[data], dtype=np.int64)))[offsets]
    found = known[1:] > known[:-1]
    for i in np.flatnonzero(~found & (offsets[1:] > offsets[:-1])):
        found[i] = any(map(str.isalpha, data[offsets[i] : offsets[i + 1]].tobytes().decode(errors="replace")))
    return found


def identify_languages(documents: DataFrame, model: LanguageModel, reject_below: float = 0.5) -> DataFrame:
    """Return ``doc_id, lang_pred, score, accepted`` for every document's whole text.

    Texts that are null or have no letter get ``und`` and score 0. ``accepted`` is false for them and for
    texts whose calibrated probability is below ``reject_below``.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                p = predict(model, data, offsets)
                letters = _has_letter(data, offsets)
                best = np.where(letters, p.argmax(axis=1), len(names) - 1)
                score = np.where(letters, p.max(axis=1), 0.0)
                ids = batch.column("doc_id").slice(first, end - first)
                yield pa.RecordBatch.from_arrays([ids, pa.array(names[best], pa.string()), pa.array(score), pa.array(letters & (score >= reject_below))], ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, lang_pred string, score double, accepted boolean")


def fit_from(documents: DataFrame, rows: int = 4000) -> LanguageModel:
    """Fit on a sample of about ``rows`` documents at most, the same number for each non-null ``lang``.

    The texts stay on the executors. What is collected of each is bounded by the number of n-gram buckets.
    """
    known = documents.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select(F.col("doc_id").cast("long"), "text", "lang")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                at, count = gram_counts(text.as_py())
                grams = [pa.array([at.astype(np.int32)], pa.list_(pa.int32())), pa.array([count.astype(np.int32)], pa.list_(pa.int32()))]
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(i, 1), batch.column("lang").slice(i, 1), *grams], ["doc_id", "lang", "at", "count"])

    counted = bounded_sample(known, "doc_id", rows, by="lang").mapInArrow(run, "doc_id long, lang string, at array<int>, count array<int>")
    with bounded_batches(documents.sparkSession):
        sample = counted.toArrow().sort_by("doc_id")
    grams = ((at.values.to_numpy(), count.values.to_numpy()) for at, count in zip(sample["at"], sample["count"]))
    return fit(grams, sample["lang"].to_pylist())


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language with a model that never saw the held-out quarter of them."""
    documents = read_table(spark, sf_dir, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = fit_from(documents.where(~held_out))
    return identify_languages(documents, model).select("doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")
