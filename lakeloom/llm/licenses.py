"""Find licence notices with a positional index of their rarest words.

The index holds, for each notice, its words of highest inverse document frequency over all scanned
texts, and where they stand in it. A text is looked up by those words only. Each hit says where the
notice would start; starts on which several rare words agree are compared with the notice in full,
and its mandatory key phrase must stand in place.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.texts import LOWER, hash_words, span_hashes, text_chunks, word_spans
from lakeloom.session import read_table

# Phrases that name a licence by themselves.
PHRASES = {
    "under the mit license": "mit",
    "apache license version 2": "apache-2",
    "cc by nc": "cc-by-nc",
}


@dataclass(frozen=True)
class Notice:
    """A licence notice: its label, its words, and the phrase that must be there word for word, if not all of it."""

    label: str
    text: str
    key: str = ""


def _gnu_headers(label: str, name: str, version: str) -> tuple[Notice, ...]:
    """The usual source headers of a GNU licence, with or without the choice of later versions."""
    published = f"gnu {name} public license as published by the free software foundation"
    return Notice(label, f"{published} either version {version}"), Notice(label, f"{published} version {version}")


# Licence names as they follow "SPDX-License-Identifier:".
IDENTIFIERS = {
    "mit": "mit", "apache 2 0": "apache-2", "gpl 2 0": "gpl-2", "gpl 3 0": "gpl-3", "lgpl 2 0": "lgpl-2", "lgpl 2 1": "lgpl-2-1",
    "lgpl 3 0": "lgpl-3", "agpl 3 0": "agpl-3", "bsd 2 clause": "bsd", "bsd 3 clause": "bsd", "isc": "isc", "mpl 2 0": "mpl-2",
    "epl 2 0": "epl-2", "bsl 1 0": "boost", "zlib": "zlib", "unlicense": "unlicense", "cc0 1 0": "cc0",
}

NOTICES = (
    Notice("mit", "permission is hereby granted free of charge to any person obtaining a copy of this software and associated documentation files", "permission is hereby granted free of charge"),
    Notice("gpl-3", "this work is licensed under the gnu general public license version 3", "gnu general public license version 3"),
    Notice("gpl-2", "this program is licensed under the gnu general public license version 2", "gnu general public license version 2"),
    Notice("bsd", "redistribution and use in source and binary forms with or without modification are permitted provided that the following conditions are met", "redistribution and use in source and binary forms"),
    Notice("mpl-2", "this source code form is subject to the terms of the mozilla public license v 2 0", "mozilla public license"),
    Notice("cc-by-sa", "this work is licensed under a creative commons attribution sharealike 4 0 international license", "creative commons attribution sharealike"),
    Notice("cc-by-nc", "this work is licensed under a creative commons attribution noncommercial 4 0 international license", "creative commons attribution noncommercial"),
    Notice("all-rights-reserved", "all rights reserved", "all rights reserved"),
    *_gnu_headers("gpl-3", "general", "3"),
    *_gnu_headers("gpl-2", "general", "2"),
    *_gnu_headers("lgpl-3", "lesser general", "3"),
    *_gnu_headers("lgpl-2-1", "lesser general", "2 1"),
    *_gnu_headers("lgpl-2", "lesser general", "2 of the license"),
    *_gnu_headers("lgpl-2", "library general", "2"),
    *_gnu_headers("agpl-3", "affero general", "3"),
    Notice("lgpl-3", "gnu lesser general public license version 3"),
    Notice("lgpl-2-1", "gnu lesser general public license version 2 1"),
    Notice("lgpl-2", "gnu library general public license version 2"),
    Notice("agpl-3", "gnu affero general public license version 3"),
    Notice("isc", "permission to use copy modify and or distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice and this permission notice appear in all copies", "distribute this software for any purpose with or without fee is hereby granted provided that the above copyright notice"),
    Notice("mpl-2", "mozilla public license version 2 0"),
    Notice("epl-2", "eclipse public license 2 0"),
    Notice("epl-2", "eclipse public license v 2 0"),
    Notice("boost", "boost software license version 1 0"),
    Notice("zlib", "in no event will the authors be held liable for any damages arising from the use of this software"),
    Notice("unlicense", "this is free and unencumbered software released into the public domain"),
    Notice("cc0", "waived all copyright and related or neighboring rights"),
    Notice("cc0", "cc0 1 0 universal"),
    *(Notice("cc-by", f"creative commons attribution {version}") for version in ("4 0", "3 0", "2 5", "2 0")),
    *(Notice("cc-by", f"cc by {version}") for version in ("4 0", "3 0", "2 5", "2 0")),
    Notice("cc-by-sa", "cc by sa"),
    *(Notice(label, f"spdx license identifier {name}") for name, label in IDENTIFIERS.items()),
)

# Digits, letters and non-ASCII characters: [^\x00-\x2F\x3A-\x60\x7B-\x7F] after lower-casing.
_WORD = np.zeros(256, bool)
_WORD[48:58] = _WORD[97:123] = _WORD[128:] = True
RARE_WORDS = 4


class LicenseIndex:
    """Notices and phrases as word codes, and the rarest words of each with their places."""

    def __init__(self, phrases: dict[str, str], notices: tuple[Notice, ...], frequencies: dict[str, int] | None = None):
        texts = [*phrases, *(n.text for n in notices)]
        self.words = sorted({w for t in texts for w in t.split()})
        code = {w: i for i, w in enumerate(self.words)}
        hashes = hash_words(self.words)
        self.order = np.argsort(hashes)
        self.hashes = hashes[self.order]
        self.screen = np.zeros(1 << 16, bool)
        self.screen[hashes & np.uint64(0xFFFF)] = True
        seen = frequencies or {}

        def entry(text: str) -> tuple[np.ndarray, list[int]]:
            words = text.split()
            ranked = sorted(range(len(words)), key=lambda i: (seen.get(words[i], 0), words[i], i))
            return np.array([code[w] for w in words]), ranked

        self.phrases = [(label, *entry(text)) for text, label in phrases.items()]
        self.notices = [(n.label, *entry(n.text), *self._place(n)) for n in notices]
        self.code = code

    @staticmethod
    def _place(notice: Notice) -> tuple[int, int]:
        words, key = notice.text.split(), (notice.key or notice.text).split()
        at = next(i for i in range(len(words)) if words[i : i + len(key)] == key)
        return at, at + len(key)

    def codes(self, data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each word its code, or -1 if no notice has it; and where each text's words begin."""
        data = LOWER[data]
        starts, ends, at = word_spans(data, offsets, _WORD)
        hashes = span_hashes(data, starts, ends)
        out = np.full(len(hashes), -1, np.int32)
        maybe = np.flatnonzero(self.screen[hashes & np.uint64(0xFFFF)])
        found = np.minimum(np.searchsorted(self.hashes, hashes[maybe]), len(self.hashes) - 1)
        same = self.hashes[found] == hashes[maybe]
        out[maybe[same]] = self.order[found[same]]
        return out, at

    def scan(self, codes: np.ndarray, at: np.ndarray) -> tuple[list[tuple[str, np.ndarray]], list[tuple[str, np.ndarray, np.ndarray]]]:
        """Places of each phrase; and of each notice, with the share of its words that stand in place."""
        hits = np.flatnonzero(codes >= 0)
        kinds = codes[hits]
        places = {w: hits[kinds == w] for w in {e[1][i] for e in (*self.phrases, *self.notices) for i in e[2][:RARE_WORDS]}}
        text_end = lambda starts: at[np.searchsorted(at, starts, "right")]

        def stands(starts: np.ndarray, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
            """Which of ``words`` stand one after another from each start."""
            where = starts[:, None] + np.arange(len(words))
            return (where < ends[:, None]) & (codes[np.minimum(where, len(codes) - 1)] == words)

        phrases = []
        for label, words, ranked in self.phrases:
            starts = places[words[ranked[0]]] - ranked[0]
            starts = starts[starts >= 0]
            phrases.append((label, starts[stands(starts, words, text_end(starts)).all(axis=1)]))
        notices = []
        for label, words, ranked, low, high in self.notices:
            rare = ranked[:RARE_WORDS]
            # The key phrase's own start is used, as a text may begin in the middle of a notice.
            keys, votes = np.unique(np.concatenate([places[words[i]] - i + low for i in rare]), return_counts=True)
            keys = keys[(votes >= min(2, len(rare))) & (keys >= 0) & (keys < len(codes))]
            ends = text_end(keys)
            keep = stands(keys, words[low:high], ends).all(axis=1)
            keys, ends = keys[keep], ends[keep]
            begins = at[np.searchsorted(at, keys, "right") - 1]
            where = keys[:, None] - low + np.arange(len(words))
            inside = (where >= begins[:, None]) & (where < ends[:, None])
            notices.append((label, keys, (inside & (codes[np.clip(where, 0, max(0, len(codes) - 1))] == words)).mean(axis=1)))
        return phrases, notices


def word_frequencies(documents: DataFrame, index: LicenseIndex) -> dict[str, int]:
    """In how many texts each word of the notices occurs; one row per word reaches the driver."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(index.words), np.int64)
        for batch in batches:
            for _, _, data, offsets in text_chunks(batch.column("text")):
                codes, at = index.codes(data, offsets)
                hits = np.flatnonzero(codes >= 0)
                text = np.searchsorted(at, hits, "right")
                pairs = np.unique(text * len(index.words) + codes[hits])
                total += np.bincount(pairs % len(index.words), minlength=len(index.words))
        yield pa.RecordBatch.from_pydict({"word": index.words, "n": total})

    counts = documents.select("text").mapInArrow(run, "word string, n long").groupBy("word").agg(F.sum("n"))
    return dict(counts.collect())


def scan_licenses(documents: DataFrame, phrases: dict[str, str] = PHRASES, notices: tuple[Notice, ...] = NOTICES) -> DataFrame:
    """Licence labels of every whole text.

    Returns ``doc_id``, ``n_words``, ``n_base`` (all places of the phrases), ``first_word`` and ``last_word``
    (their smallest and largest start, null without any), ``base_labels`` (of the phrases) and ``labels``
    (of the notices too), both distinct, sorted and joined by commas, and ``score``: 1 if a phrase was
    found, else the largest share of a notice's words that stand in place. Null texts count as empty,
    and have no labels and score 0.
    """
    index = LicenseIndex(phrases, notices)
    index = LicenseIndex(phrases, notices, word_frequencies(documents, index))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, end, data, offsets in text_chunks(batch.column("text")):
                codes, at = index.codes(data, offsets)
                rows = end - first
                found, labelled = index.scan(codes, at) if len(codes) else ([], [])
                n_base = np.zeros(rows, np.int64)
                low, high, score = np.full(rows, np.iinfo(np.int64).max), np.full(rows, -1), np.zeros(rows)
                base: dict[int, set[str]] = {}
                more: dict[int, set[str]] = {}
                for label, starts in found:
                    text = np.searchsorted(at, starts, "right") - 1
                    np.add.at(n_base, text, 1)
                    np.minimum.at(low, text, starts - at[text])
                    np.maximum.at(high, text, starts - at[text])
                    score[text] = 1.0
                    for t in text.tolist():
                        base.setdefault(t, set()).add(label)
                for label, starts, shares in labelled:
                    text = np.searchsorted(at, starts, "right") - 1
                    np.maximum.at(score, text, shares)
                    for t in text.tolist():
                        more.setdefault(t, set()).add(label)
                none = n_base == 0
                yield pa.RecordBatch.from_pydict({
                    "doc_id": batch.column("doc_id").slice(first, rows),
                    "n_words": np.diff(at),
                    "n_base": n_base,
                    "first_word": pa.array(low, mask=none),
                    "last_word": pa.array(high, mask=none),
                    "base_labels": [",".join(sorted(base.get(t, ()))) for t in range(rows)],
                    "labels": [",".join(sorted(base.get(t, set()) | more.get(t, set()))) for t in range(rows)],
                    "score": score,
                })

    schema = "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, schema)


def document_licenses(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Licence labels of all documents."""
    return scan_licenses(read_table(spark, sf_dir, "documents"))
