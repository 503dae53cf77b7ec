"""Find words that a text repeats in a loop, and cut each loop down to its first turn.

A run is a stretch of words that equals itself one period later, and can't be made longer on either side. Every run
holds a Lyndon word as long as its period: the longest one that starts at its place, in the
order of words or in the reverse order. So each place gives two candidates. They are extended to
both sides as far as the words agree, which suffix trees of the text and its reversal tell in constant
time (Bannai et al., 2017).

Trees are only built where they can matter. A run repeats itself at least ``min_turns`` times, so all short word
sequences in it occur again in the text; stretches without that property are left out without loss.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from lakeloom.llm.suffix_tree import Extensions, SuffixTree
from lakeloom.llm.texts import NOT_SPACE, mix, span_hashes, text_chunks, word_spans

_RUNS = pa.list_(pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())]))


def _lyndon_lengths(rank: np.ndarray) -> np.ndarray:
    """The length of the longest Lyndon word at each place but the last: the distance to the next smaller suffix."""
    out = np.empty(len(rank) - 1, np.int64)
    waiting: list[int] = []
    for place, value in enumerate(ranks := rank.tolist()):
        while waiting and ranks[waiting[-1]] > value:
            out[waiting[-1]] = place - waiting[-1]
            waiting.pop()
        waiting.append(place)
    return out


def find_runs(words: np.ndarray, min_words: int, min_turns: int) -> np.ndarray:
    """All runs of a sequence of at least two words, as rows of start, length and period, by start and then by period."""
    size = len(words)
    symbols = np.unique(words, return_inverse=True)[1] + 1
    tree = SuffixTree(symbols.tolist())
    suffixes, shared = tree.tour()
    forward = Extensions(suffixes, shared)
    falling = np.empty(size + 1, np.int64)
    falling[tree.tour(descending=True)[0]] = np.arange(size + 1)
    period = np.concatenate([_lyndon_lengths(forward.rank), _lyndon_lengths(falling)])
    at = np.tile(np.arange(size), 2)
    # The whole rest of the text may be one Lyndon word, with nothing after it.
    after = forward(at, at + period)
    del tree, forward
    backward = Extensions(*SuffixTree(symbols[::-1].tolist()).tour())
    before = backward(size - at, size - at - period)
    length = before + period + after
    found = np.stack([at - before, length, period], axis=1)[length >= np.maximum(min_words, min_turns * period)]
    return np.unique(found[:, [0, 2, 1]], axis=0)[:, [0, 2, 1]]


def _repetitive(words: np.ndarray, at: np.ndarray, width: int, min_words: int) -> Iterator[tuple[int, int]]:
    """Stretches of words, none across texts, in which every sequence of ``width`` words occurs twice in its text."""
    count = len(words) - width + 1
    if count < 1:
        return
    text = np.repeat(np.arange(len(at) - 1), np.diff(at))
    total = text[:count].astype(np.uint64)
    for i in range(width):
        total = total * np.uint64(0x9E3779B97F4A7C15) + words[i : count + i]
    order = np.argsort(mix(total))
    total = total[order]
    same = total[1:] == total[:-1]
    again = np.zeros(count + 1, bool)
    again[order[1:][same]] = again[order[:-1][same]] = True
    again[:count] &= text[:count] == text[width - 1 :]
    # A stretch ends with its text.
    other = np.concatenate(([True], text[1:count] != text[: count - 1], [True]))
    firsts = np.flatnonzero(again[:-1] & (other[:-1] | ~np.append(False, again[: count - 1])))
    ends = np.flatnonzero(again[:-1] & (other[1:] | ~again[1:])) + 1
    for first, end in zip(firsts.tolist(), ends.tolist()):
        if end - first + width - 1 >= min_words:
            yield first, end + width - 1


def cut_loops(documents: DataFrame, min_words: int = 24, min_turns: int = 3) -> DataFrame:
    """Return ``doc_id``, ``n_words``, the ``runs`` of each text, and ``text`` without their later turns.

    Words are divided by ASCII white space and compared byte for byte. ``runs`` has every run of at least ``min_words`` words
    and ``min_turns`` periods as ``start`` (words from 0), ``length`` and ``period`` (its smallest), by start and then by period.
    A word is cut if it comes after the first period of any run; the others are joined by one space. Null and empty texts
    have no runs and an empty text. Every row is treated by itself, whatever its id; an empty table gives no rows.
    """
    if min_words < 1 or min_turns < 2:
        raise ValueError("a run has at least one word and two turns")
    # In a run of n words and period p, a sequence has its copy within the run if 2 * p + width - 1 <= n.
    width = 1 + min_words * (min_turns - 2) // min_turns

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column("doc_id")
            for first, end, data, offsets in text_chunks(batch.column("text")):
                starts, ends, at = word_spans(data, offsets, NOT_SPACE)
                words = span_hashes(data, starts, ends)
                runs = [np.zeros((0, 3), np.int64)]
                for a, b in _repetitive(words, at, width, min_words):
                    runs.append(find_runs(words[a:b], min_words, min_turns) + [a, 0, 0])
                found = np.concatenate(runs)
                # Runs of one stretch are in order, and so are stretches.
                depth = np.zeros(len(words) + 1, np.int64)
                np.add.at(depth, found[:, 0] + found[:, 2], 1)
                np.add.at(depth, found[:, 0] + found[:, 1], -1)
                kept = np.flatnonzero(np.cumsum(depth)[:-1] == 0)
                text = np.searchsorted(at, found[:, 0], "right") - 1
                columns = [found[:, 0] - at[text], found[:, 1], found[:, 2]]
                listed = pa.StructArray.from_arrays([pa.array(c) for c in columns], fields=list(_RUNS.value_type))
                yield pa.RecordBatch.from_pydict({
                    "doc_id": ids.slice(first, end - first), "n_words": pa.array(np.diff(at)),
                    "runs": pa.ListArray.from_arrays(pa.array(np.searchsorted(text, np.arange(end - first + 1)), pa.int32()), listed),
                    "text": _joined(data, starts[kept], ends[kept], np.searchsorted(kept, at)),
                })

    runs = "array<struct<start:long,length:long,period:long>>"
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, runs {runs}, text string")


def _joined(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray) -> pa.Array:
    """Texts whose words stand at the given places of ``data``, with one space between them."""
    spaced = np.append(data, np.uint8(32))
    size = ends - starts + 1
    total = np.concatenate(([0], np.cumsum(size)))
    source = np.repeat(starts - total[:-1], size) + np.arange(total[-1])
    source[total[1:] - 1] = len(data)
    out = spaced[source]
    # The space after a text's last word is left out.
    last = total[at[1:][np.diff(at) > 0]] - 1
    out = np.delete(out, last)
    bounds = total[at] - np.concatenate(([0], np.cumsum(np.diff(at) > 0)))
    return pa.Array.from_buffers(pa.large_string(), len(at) - 1, [None, pa.py_buffer(bounds.astype(np.int64)), pa.py_buffer(out)]).cast(pa.string())
