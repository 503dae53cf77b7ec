"""Encode texts into SentencePiece pieces with their N best segmentations, and decode them exactly.

The pieces that fit a text form a lattice, and a segmentation is a path whose score is the sum of its
pieces' log-probabilities. The forward Viterbi pass gives every place its best score from the start, which is an
exact heuristic for an A* search backwards from the end: it meets the best paths one after another.

No piece crosses certain places, such as the start of a word. They cut the lattice into units that are
scored once each. The N best paths of a text differ from its best one only in the N - 1 units that
lose least by their second-best path, so the search runs over those.
"""

from __future__ import annotations

import heapq
import os
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from lakeloom.llm.texts import SpanCache, span_hasher, span_hashes, staged, text_chunks
from lakeloom.session import read_table

ENCODED = "ids array<int>, score double, alternatives array<struct<score:double,edits:array<struct<at:int,count:int,ids:array<int>>>>>"
_EDIT = pa.struct([("at", pa.int32()), ("count", pa.int32()), ("ids", pa.list_(pa.int32()))])
_ALTERNATIVES = pa.list_(pa.struct([("score", pa.float64()), ("edits", pa.list_(_EDIT))]))
_NEVER = -1e18
# Ids that are decoded at a time, so that memory follows the longest text and not the batch.
DECODED_IDS = 1 << 16
# Bytes of new units whose paths are sought at a time. Every byte takes some hundred times its size.
SEARCHED_BYTES = 1 << 14


class PieceModel:
    """The pieces of a model file as bytes, with a space for the mark that starts words.

    Bytes that no piece covers are encoded one by one, at a score below all pieces, so every text has a path.
    """

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor

        model = SentencePieceProcessor(model_file=path)
        size = model.get_piece_size()
        self.text = [b""] * size
        self.edges: dict[bytes, tuple[int, float]] = {}
        single: dict[int, int] = {}
        for i in range(size):
            piece = model.id_to_piece(i)
            if model.is_byte(i):
                single[int(piece[3:5], 16)] = i
                self.text[i] = bytes([int(piece[3:5], 16)])
            elif not (model.is_control(i) or model.is_unknown(i) or model.is_unused(i)):
                self.text[i] = piece.replace("▁", " ").encode()
                self.edges[self.text[i]] = (i, model.get_score(i))
        scores = [s for _, s in self.edges.values()]
        if all(s == int(s) for s in scores):
            # Such a model stores the negative rank of each piece. By Zipf's law, ranks tell how likely pieces are.
            total = np.log(np.log(len(scores) + 2.0))
            self.edges = {p: (i, -float(np.log(2 - s) + total)) for p, (i, s) in self.edges.items()}
        lowest = min((s for _, s in self.edges.values()), default=0.0)
        for byte, i in single.items():
            self.edges.setdefault(bytes([byte]), (i, 2 * lowest - 1))
        if any(bytes([b]) not in self.edges for b in range(256)):
            raise ValueError("the model can't encode every byte")

        self.joined = np.zeros((256, 256), bool)
        for piece in self.edges:
            self.joined[list(piece[:-1]), list(piece[1:])] = True
        self.lengths = np.array(sorted({len(p) for p in self.edges}))
        pieces = list(self.edges)
        ends = np.cumsum([len(p) for p in pieces])
        hashes = span_hashes(np.frombuffer(b"".join(pieces), np.uint8), np.concatenate(([0], ends[:-1])), ends)
        order = np.argsort(hashes)
        self.hashes = hashes[order]
        self.ids = np.array([self.edges[pieces[i]][0] for i in order], np.int32)
        self.scores = np.array([self.edges[pieces[i]][1] for i in order])
        self.screen = np.zeros(1 << 20, bool)
        self.screen[hashes & np.uint64((1 << 20) - 1)] = True
        self.sizes = np.array([len(t) for t in self.text])
        self.flat = np.frombuffer(b"".join(self.text), np.uint8)
        self.cache = SpanCache(figures=2)
        self.alternatives = lru_cache(1 << 12)(self._alternatives)

    def best_paths(self, hashed: Callable, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Best pieces of each unit, their number, and the unit's best score with the loss of its second-best path.

        Units are searched ``SEARCHED_BYTES`` at a time, or one longer unit.
        """
        total = np.concatenate(([0], np.cumsum(ends - starts)))
        parts = []
        first = 0
        while first < len(starts):
            end = max(first + 1, int(np.searchsorted(total, total[first] + SEARCHED_BYTES, "right")) - 1)
            parts.append(self._best_paths(hashed, starts[first:end], ends[first:end]))
            first = end
        ids, counts, figures = zip(*parts)
        return np.concatenate(ids), np.concatenate(counts), np.concatenate(figures)

    def _best_paths(self, hashed: Callable, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        order = np.argsort(starts - ends, kind="stable")
        size = (ends - starts)[order]
        begin = np.concatenate(([0], np.cumsum(size + 1)))[:-1]
        total = int(begin[-1] + size[-1] + 1)
        # Place p of unit u is node begin[u] + p. Edges are stored at the node where they end.
        unit = np.repeat(np.arange(len(size)), size + 1)
        place = np.arange(total) - begin[unit]
        source = starts[order][unit] + place
        piece = np.full((total, len(self.lengths)), -1, np.int32)
        for column, length in enumerate(self.lengths):
            at = np.flatnonzero(place >= length)
            if not len(at):
                break
            h = hashed(source[at] - length, source[at])
            maybe = np.flatnonzero(self.screen[h & np.uint64((1 << 20) - 1)])
            found = np.minimum(np.searchsorted(self.hashes, h[maybe]), len(self.hashes) - 1)
            same = self.hashes[found] == h[maybe]
            piece[at[maybe[same]], column] = found[same]
        used = (piece >= 0).any(axis=0)
        piece, lengths = piece[:, used], self.lengths[used]
        score = np.where(piece >= 0, self.scores[piece], _NEVER)
        forward, backward = np.full(total, _NEVER), np.full(total, _NEVER)
        forward[begin] = backward[begin + size] = 0.0
        back = np.zeros(total, np.int64)
        active = np.searchsorted(-size, -np.arange(int(size[0]) + 2), "right")
        for p in range(1, int(size[0]) + 1):
            node = begin[: active[p]] + p
            paths = forward[np.maximum(node[:, None] - lengths, 0)] + score[node]
            back[node] = paths.argmax(axis=1)
            forward[node] = paths[np.arange(len(node)), back[node]]
        chosen = np.zeros(total, bool)
        node = begin + size
        while len(node):
            chosen[node] = True
            node = node - lengths[back[node]]
            node = node[place[node] > 0]
        for p in range(int(size[0])):
            # Units of at least p + 1 bytes have a place that far before their end.
            node = (begin + size)[: active[p + 1]] - p
            paths = backward[node][:, None] + score[node]
            for column in range(len(lengths)):
                some = np.flatnonzero(piece[node, column] >= 0)
                to = node[some] - lengths[column]
                backward[to] = np.maximum(backward[to], paths[some, column])
        through = forward[np.maximum(np.arange(total)[:, None] - lengths, 0)] + score + backward[:, None]
        through[np.flatnonzero(chosen), back[chosen]] = _NEVER
        best = forward[begin + size]
        loss = best - np.maximum.reduceat(through.max(axis=1), begin)
        ids = self.ids[piece[chosen, back[chosen]]]
        counts = np.add.reduceat(chosen.astype(np.int64), begin)
        # Back to the order in which the units were given.
        first = np.cumsum(counts) - counts
        home = np.empty(len(order), np.int64)
        home[order] = np.arange(len(order))
        wanted = counts[home]
        at = np.repeat(first[home] - (np.cumsum(wanted) - wanted), wanted) + np.arange(len(ids))
        return ids[at], wanted, np.stack([best, loss], axis=1)[home]

    def _alternatives(self, units: tuple[bytes, ...], most: int) -> list[tuple[float, list[list[int]]]]:
        """The ``most`` best joint segmentations of some units: each one's score and its ids per unit."""
        arriving: list[list[tuple[int, int, float]]] = [[]]
        for unit in units:
            base = len(arriving) - 1
            for end in range(1, len(unit) + 1):
                edges = ((base + start, self.edges.get(unit[start:end])) for start in range(max(0, end - int(self.lengths[-1])), end))
                arriving.append([(start, *edge) for start, edge in edges if edge])
        ahead = [0.0]
        for edges in arriving[1:]:
            ahead.append(max((ahead[start] + score for start, _, score in edges), default=_NEVER))
        limits = np.cumsum([0, *map(len, units)])
        # Of equally good partial paths, the one nearest to the start goes first, or long repeats would
        # open all of them. Rounding makes sums equal that differ only in their order.
        turn = count()
        heap = [(0.0, len(ahead) - 1, next(turn), 0.0, None)]
        found = []
        while heap and len(found) < most:
            _, place, _, behind, path = heapq.heappop(heap)
            if not place:
                ids: list[list[int]] = [[] for _ in units]
                while path:
                    start, piece, path = path
                    ids[int(np.searchsorted(limits, start, "right")) - 1].append(piece)
                found.append((behind, ids))
            for start, piece, score in arriving[place]:
                heapq.heappush(heap, (round(ahead[-1] - ahead[start] - behind - score, 6), start, next(turn), behind + score, (start, piece, path)))
        return found

    def encode(self, data: np.ndarray, offsets: np.ndarray, best: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, list[list[dict]]]:
        """Ids of all texts with where each text's start, their scores, and ``best`` - 1 alternatives for each text."""
        # A space stands before each text that isn't empty, as before any word.
        full = np.diff(offsets) > 0
        data = np.insert(data, offsets[:-1][full], 0x20)
        offsets = offsets + np.concatenate(([0], np.cumsum(full)))
        texts = len(offsets) - 1
        if not len(data):
            return np.zeros(0, np.int32), np.zeros(texts + 1, np.int64), np.zeros(texts), [[] for _ in range(texts)]
        cut = np.ones(len(data) + 1, bool)
        cut[1:-1] = ~self.joined[data[:-1], data[1:]]
        cut[offsets] = True
        edges = np.flatnonzero(cut)
        starts, ends = edges[:-1], edges[1:]
        hashed = span_hasher(data)
        entry = self.cache.find(hashed(starts, ends), lambda new: self.best_paths(hashed, starts[new], ends[new]))
        ids, at = self.cache.gather(entry)
        figures = self.cache.figures[entry]
        units = np.searchsorted(starts, offsets)
        score = np.diff(np.concatenate(([0.0], np.cumsum(figures[:, 0])))[units])
        others = []
        for text in range(texts):
            a, b = units[text], units[text + 1]
            loss = figures[a:b, 1]
            near = np.argpartition(loss, best - 2)[: best - 1] if 1 < best <= b - a else np.arange(b - a if best > 1 else 0)
            near = np.sort(near[loss[near] < -_NEVER / 2]) + a
            if not len(near):
                others.append([])
                continue
            found = self.alternatives(tuple(data[s:e].tobytes() for s, e in zip(starts[near], ends[near])), best)
            others.append([
                {
                    "score": score[text] + value - found[0][0],
                    "edits": [{"at": at[u] - at[a], "count": at[u + 1] - at[u], "ids": new} for u, new, old in zip(near, parts, found[0][1]) if new != old],
                }
                for value, parts in found[1:]
            ])
        return ids, at[units], score, others

    def decode(self, ids: np.ndarray, at: np.ndarray) -> list[str]:
        """The texts of id lists that stand one after another."""
        size = self.sizes[ids]
        begin = np.cumsum(self.sizes) - self.sizes
        ends = np.concatenate(([0], np.cumsum(size)))
        data = self.flat[np.repeat(begin[ids] - ends[:-1], size) + np.arange(ends[-1])].tobytes()
        return [data[a + 1 : b].decode(errors="replace") for a, b in zip(ends[at[:-1]].tolist(), ends[at[1:]].tolist())]


@lru_cache(maxsize=2)
def piece_model(path: str) -> PieceModel:
    """The model of a file, read once per process."""
    return PieceModel(path)


def encode_pieces(documents: DataFrame, model: str, best: int = 3) -> DataFrame:
    """Return ``doc_id, ids, score, alternatives`` for every document's whole text.

    ``ids`` is the segmentation of highest score. ``alternatives`` has the next ``best`` - 1, best first, as edits
    of ``ids``: from position ``at``, ``count`` ids are replaced. Null and empty texts have no ids and score 0.
    ``model`` is a SentencePiece file with byte pieces, readable at the same place on every executor.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                ids, at, score, others = pieces.encode(data, offsets, best)
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, end - first),
                    "ids": pa.ListArray.from_arrays(at.astype(np.int32), ids),
                    "score": score,
                    "alternatives": pa.array(others, _ALTERNATIVES),
                })

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, f"doc_id long, {ENCODED}")


def decode_pieces(encoded: DataFrame, model: str) -> DataFrame:
    """Return all columns of rows with ``ids``, and the ``text`` that these stand for; no ids give an empty text."""
    encoded = encoded.drop("text")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = piece_model(model)
        for batch in batches:
            total = np.concatenate(([0], np.cumsum(batch.column("ids").fill_null([]).value_lengths().to_numpy(), dtype=np.int64)))
            first = 0
            while first < batch.num_rows:
                end = max(first + 1, int(np.searchsorted(total, total[first] + DECODED_IDS, "right")) - 1)
                part = batch.slice(first, end - first)
                ids = part.column("ids").fill_null([]).flatten().to_numpy()
                text = pa.array(pieces.decode(ids, total[first : end + 1] - total[first]), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, text], [*part.schema.names, "text"])
                first = end

    return encoded.mapInArrow(run, StructType([*encoded.schema, StructField("text", StringType())]))


def encode_and_decode(documents: DataFrame, model: str) -> DataFrame:
    """What ``encode_pieces`` returns, with the ``text`` that the ids stand for.

    The ids are written in between. If one task did both steps, it would have a Python process for each, both
    with the whole model, and Spark keeps such processes for later jobs.
    """
    return decode_pieces(staged(encode_pieces(documents, model), "piece-ids"), model)


def document_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Piece ids of all documents with their two next-best segmentations, and the texts decoded from the ids."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return encode_and_decode(read_table(spark, sf_dir, "documents"), model)
