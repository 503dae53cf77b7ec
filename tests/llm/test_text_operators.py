"""Operators on texts against plain versions of the same rules. All texts and rows are made up for the tests."""

import os
import random
import re
import tracemalloc
import zlib
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from lakeloom.llm import jaccard, language, licenses, mixture, passages, pieces, quality, token_files
from lakeloom.llm.texts import SpanCache

COLUMNS = "doc_id long, text string, lang string, source string, n_chars int, quality int, n int"
WORDS = ["the", "cat", "sat", "on", "a", "mat", "and", "dog", "ran", "far", "away", "home", "now", "red", "blue", "green"]


def prose(seed: int, words: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))


PASSAGE = prose(99, 60)
TEXTS = [
    None, "", "   ", "42 !?", "a", prose(1, 200), prose(1, 200), prose(1, 199) + " changed",
    prose(2, 80) + " " + PASSAGE + " " + prose(3, 80), prose(4, 50) + "\n" + PASSAGE + "\n" + prose(5, 70),
    "Released under the MIT License.\n" + prose(6, 30), "x" * 5000, "naïve 日本 ▁ \t\x0b é" + "é", prose(7, 5000),
    "Under the MIT license, cc by nc 4.0; apache license, version 2.0",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, None, ["b", "a", None][i % 3], None if t is None else len(t), 1, 2) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, COLUMNS).repartition(3).cache()


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], COLUMNS)


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def test_pack_round_trip():
    rng = np.random.default_rng(1)
    for ids in ([], [7], [0, 2**32 - 1], rng.integers(0, 50_000, 5000), np.where(rng.random(3000) < 0.01, 2**31, 5)):
        ids = np.array(ids, np.uint64)
        page = token_files.pack(ids)
        index = [np.array(page[k], np.int64) for k in ("block_start", "block_min", "block_width", "block_exceptions")]
        assert (token_files.unpack(page["payload"], *index)[: len(ids)] == ids).all()
        if len(index[0]) > 1:
            last = token_files.unpack(page["payload"], *(x[-1:] for x in index))
            assert last[0] == ids[(len(index[0]) - 1) * token_files.BLOCK]


def test_token_files_equal_the_tokenizer(spark, docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    token_files.write_token_files(docs, f"{tmp_path}/tokens", path)
    plain, start = Tokenizer.from_file(path), 0
    digests = {r.doc_id: r for r in token_files.read_token_files(spark, f"{tmp_path}/tokens", with_ids=False).collect()}
    for row in sorted(token_files.read_token_files(spark, f"{tmp_path}/tokens").collect()):
        want = [*plain.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids, 2]
        assert (row.start, row.n_tokens, row.ids) == (start, len(want), want)
        assert digests[row.doc_id].ids_crc32 == zlib.crc32(np.array(want, "<u4").tobytes())
        start += len(want)
    token_files.write_token_files(empty, f"{tmp_path}/none", path)
    assert token_files.read_token_files(spark, f"{tmp_path}/none").count() == 0


def test_token_ids_ignore_neighbours(spark, tmp_path):
    """Capitals next to a combining accent or the mark of a special token get the same ids as anywhere else."""
    from tokenizers import Tokenizer

    path = tokenizer_file("word_bpe_49k.json")
    rng = random.Random(4)
    marks = ["The Cat sat on London Bridge", "cafe\u0301", "CAFE\u0301", "<|", "<|EndOfText|>x", "É", "don't", "A.B", "İ", " "]
    texts = marks[:4] + ["".join(rng.choice([*marks, "Abc", "Z", " ", "\n"]) for _ in range(rng.randrange(1, 9))) for _ in range(500)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    token_files.write_token_files(df, f"{tmp_path}/mixed", path)
    found = {r.doc_id: r.ids for r in token_files.read_token_files(spark, f"{tmp_path}/mixed").collect()}
    plain = Tokenizer.from_file(path)
    assert [found[i] for i in range(len(texts))] == [[*plain.encode(t, add_special_tokens=False).ids, 2] for t in texts]


def test_near_copies_equal_brute_force(docs, empty):
    def shingle_set(text, size):
        words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        return {tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()

    sets = [shingle_set(t, 4) for t in TEXTS]
    group = list(range(len(TEXTS)))
    for a, b in combinations(range(len(TEXTS)), 2):
        if sets[a] and 100 * len(sets[a] & sets[b]) >= 85 * len(sets[a] | sets[b]):
            group = [group[a] if g == group[b] else g for g in group]
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in jaccard.similar_documents(docs, 4, 85).collect()}
    assert got == {i: (len(s), group[i]) for i, s in enumerate(sets)}
    assert jaccard.similar_documents(empty).count() == 0


def test_light_boundary_moves_with_the_cost_of_lists():
    assert jaccard.light_boundary([(10, 5, 2.0), (500, 5, 100.0)], 85) < 500
    assert jaccard.light_boundary([(10, 5, 1e6), (500, 5, 1e9)], 85) == 500


def test_mixture_meets_targets(spark, docs, empty):
    rows = [(i, prose(i, 20 + i % 90), None, f"s{i % 4}" if i % 5 else "s0", 0, 0, 0) for i in range(600)]
    mixed = mixture.mix_sources(spark.createDataFrame(rows, COLUMNS), [3.0, 1.0, 2.0]).toPandas()
    sums = mixed.groupby("source").agg({"size": "sum", "target": "first", "taken": "sum"})
    assert abs(sums["taken"] - sums["target"]).max() <= 0.01 * sums["target"].min()
    assert abs(sums["target"].sum() - 1.5 * sums["size"].sum()) < 1e-6
    assert (mixed["taken"] <= 2 * mixed["size"]).all() and (sums["target"] <= 2 * sums["size"] + 1e-6).all()
    again = mixture.mix_sources(spark.createDataFrame(rows[::-1], COLUMNS).repartition(7), [3.0, 1.0, 2.0]).toPandas()
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(mixed.doc_id, mixed.taken))
    assert mixture.mix_sources(docs, [3.0, 1.0, 2.0]).count() == len(TEXTS)
    assert mixture.mix_sources(empty, [1.0]).count() == 0


def test_language_of_held_out_texts(spark, docs, empty):
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["shr", "ent", "olk"]}
    rng = random.Random(3)
    rows = []
    for i in range(300):
        lang = rng.choice(list(syllables))
        rows.append((i, " ".join("".join(rng.choices(syllables[lang], k=3)) for _ in range(20)), lang, "s", 0, 0, 0))
    table = spark.createDataFrame(rows, COLUMNS)
    model = language.fit_from(table.where("doc_id < 200"))
    got = language.identify_languages(table, model).toPandas().set_index("doc_id")
    assert np.mean([got.lang_pred[r[0]] == r[2] for r in rows[200:]]) > 0.95
    odd = {r.doc_id: r for r in language.identify_languages(docs, model).collect()}
    assert [odd[i].lang_pred for i in range(4)] == ["und"] * 4 and not odd[3].accepted
    assert len(odd) == len(TEXTS) and all(0 <= r.score <= 1 for r in odd.values())
    assert language.identify_languages(empty, language.fit_from(empty)).count() == 0


def test_quality_of_held_out_texts(spark, docs, empty):
    good = [(i, prose(i, 60), 1) for i in range(0, 300, 2)]
    bad = [(i, prose(i, 60).replace(" ", " | "), 0) for i in range(1, 300, 2)]
    table = quality.text_features(spark.createDataFrame(good + bad, "doc_id long, text string, label int"))
    labels = spark.createDataFrame([(i, y) for i, _, y in good + bad if i < 200], "doc_id long, label int")
    model = quality.fit_from(table, labels)
    got = {r.doc_id: r.predicted for r in quality.score_quality(table, model).collect()}
    assert np.mean([got[i] == y for i, _, y in good + bad if i >= 200]) > 0.95
    assert quality.score_quality(quality.text_features(docs), model).count() == len(TEXTS)
    assert quality.score_quality(quality.text_features(empty), quality.fit_from(quality.text_features(empty), labels)).count() == 0


def test_pairs_explain_what_single_features_cannot():
    rng = np.random.default_rng(2)
    x = rng.random((2000, 2))
    y = ((x[:, 0] > 0.5) ^ (x[:, 1] > 0.5)).astype(float)
    assert ((quality.fit(x, y, rounds=60).score(x) > 0.5) == y).mean() > 0.9


def test_pieces_round_trip_and_best_paths(docs, empty):
    path = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_pieces(docs, path).cache()
    assert {r.doc_id: r.text for r in pieces.decode_pieces(encoded, path).collect()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert pieces.encode_pieces(empty, path).count() == 0
    model = pieces.piece_model(path)

    def paths(text):
        if not text:
            yield 0.0
        for n in range(1, len(text) + 1):
            if text[:n] in model.edges:
                yield from (model.edges[text[:n]][1] + rest for rest in paths(text[n:]))

    text = b"Ab, cab 7"
    _, _, score, others = model.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 6)
    assert np.allclose([score[0], *(o["score"] for o in others[0])], sorted(paths(b" " + text), reverse=True)[:6])


def test_all_documents_are_decoded_beside_their_ids(spark, docs, tmp_path, monkeypatch):
    monkeypatch.setattr(pieces, "DECODED_IDS", 500)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    got = {r.doc_id: r for r in pieces.document_pieces(spark, str(tmp_path)).collect()}
    assert {i: r.text for i, r in got.items()} == {i: t or "" for i, t in enumerate(TEXTS)}
    assert got[5].ids and len(got[5].alternatives) == 2
    assert {r.doc_id: r.text for r in corpus_pipeline.encode(spark, docs, str(tmp_path)).collect()} == {i: r.text for i, r in got.items()}


def test_a_task_has_one_python_process_with_the_piece_model(spark, docs, tmp_path):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    for decoded in (pieces.document_pieces(spark, str(tmp_path)), corpus_pipeline.encode(spark, docs, str(tmp_path))):
        assert decoded._jdf.queryExecution().executedPlan().toString().count("MapInArrow") == 1


def most_memory(work) -> int:
    """Bytes that ``work`` holds at most, beyond what there was before."""
    tracemalloc.start()
    try:
        work()
        return tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_new_words_are_split_into_pieces_in_bounded_memory():
    rng = random.Random(3)
    text = " ".join("".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(25_000)).encode()
    model = pieces.PieceModel(tokenizer_file("piece_bpe_32k.model"))
    found = []
    assert most_memory(lambda: found.append(model.encode(np.frombuffer(text, np.uint8), np.array([0, len(text)]), 1))) < 30 << 20
    assert model.decode(found[0][0], found[0][1]) == [text.decode()]


def test_kept_spans_are_not_copied_for_new_ones():
    cache = SpanCache(figures=2)

    def add(first: int, spans: int, ids: int) -> None:
        keys = np.arange(first, first + spans, dtype=np.uint64) << np.uint64(40)
        made = lambda new: (np.repeat(first + new, ids), np.full(len(new), ids), np.zeros((len(new), 2)))
        got, at = cache.gather(cache.find(keys, made))
        assert (got == np.repeat(np.arange(first, first + spans), ids)).all() and at[-1] == spans * ids

    add(1, 500_000, 4)
    assert most_memory(lambda: add(600_000, 10, 4)) < 1 << 20
    # More ids than there is room for, as a very long text has; after them, all is forgotten.
    add(700_000, 100_000, 50)
    add(1, 10, 4)
    assert cache.used == 40 and len(cache.ids) == cache.room


def test_licence_places(docs, empty):
    got = {r.doc_id: r for r in licenses.scan_licenses(docs).collect()}
    last = got[len(TEXTS) - 1]
    assert (last.n_words, last.n_base, last.first_word, last.last_word) == (14, 3, 0, 9)
    assert last.base_labels == "apache-2,cc-by-nc,mit"
    assert got[10].labels == "mit" and got[10].first_word == 1
    assert (got[0].n_words, got[0].labels, got[0].score, got[0].first_word) == (0, "", 0.0, None)
    assert licenses.scan_licenses(empty).count() == 0


def test_licence_headers_as_files_have_them(spark):
    gnu = "under the terms of the GNU {} Public License as published by\n * the Free Software Foundation{} version {} of the License, or\n * (at your option) any later version."
    headers = [
        ("gpl-3", gnu.format("General", ", either", "3")),
        ("gpl-2", gnu.format("General", "; either", "2")),
        ("gpl-2", gnu.format("General", ";", "2")),
        ("lgpl-2-1", gnu.format("Lesser General", "; either", "2.1")),
        ("lgpl-3", gnu.format("Lesser General", ", either", "3")),
        ("lgpl-2", gnu.format("Library General", "; either", "2")),
        ("agpl-3", gnu.format("Affero General", ", either", "3")),
        ("agpl-3", "GNU AFFERO GENERAL PUBLIC LICENSE\n   Version 3, 19 November 2007"),
        ("isc", "Permission to use, copy, modify, and/or distribute this software for any\npurpose with or without fee is hereby granted, provided that the above\ncopyright notice and this permission notice appear in all copies."),
        ("isc", "Permission to use, copy, modify, and distribute this software for any purpose with or without fee is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
        ("cc0", "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work."),
        ("cc-by", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
        ("cc-by-sa", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
        ("lgpl-2-1", "// SPDX-License-Identifier: LGPL-2.1-or-later"),
        ("", "The general public may license the software of this foundation."),
    ]
    table = spark.createDataFrame([(i, f"{prose(i, 20)}\n{text}\n{prose(i, 5)}") for i, (_, text) in enumerate(headers)], "doc_id long, text string")
    got = {r.doc_id: r.labels for r in licenses.scan_licenses(table).collect()}
    assert [got[i] for i in range(len(headers))] == [label for label, _ in headers]


def test_repeated_passages_are_cut_once(docs, empty):
    got = {r.document.doc_id: r.document for r in passages.remove_repeated_passages(docs).collect()}
    middle = " ".join(PASSAGE.split()[15:45])
    assert middle in got[8].text and middle not in got[9].text
    assert got[9].text.startswith(TEXTS[9][:100]) and got[9].text.endswith(TEXTS[9][-100:])
    assert got[6].text == "" and got[0].text is None
    unchanged = set(range(len(TEXTS))) - {0, 6, 7, 9}
    assert all(got[i].text == TEXTS[i] and got[i].n == 2 for i in unchanged)
    assert passages.remove_repeated_passages(empty).count() == 0


def test_phrases_of_several_documents_are_no_passage(spark):
    phrases = [prose(1000 + i, 12) for i in range(400)]
    mixed = " ".join(phrases[::-1])
    rows = [(i, p + " " + prose(2000 + i, 30)) for i, p in enumerate(phrases)] + [(1000, mixed)]
    got = {r.document.doc_id: r for r in passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got[1000].document.text == mixed and got[1000].passages is None


def test_passages_are_cut_at_their_true_ends(spark):
    rows = []
    for i in range(600):
        passage = prose(10_000 + i, 51)
        rows.append((i, f"{prose(20_000 + i, 9)} {passage} {prose(30_000 + i, 9)}"))
        rows.append((1000 + i, f"first{i} {passage} last{i}"))
    got = passages.remove_repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).where("document.doc_id >= 1000").collect()
    assert {r.document.text for r in got} == {f"first{i} last{i}" for i in range(600)}
    assert {p.words for r in got for p in r.passages} == {51} and all(len(r.passages) == 1 for r in got)


def test_repeats_equal_brute_force(spark):
    """Few different words, many insertions, words of one letter and of 40, and other white space between them."""
    rng = random.Random(8)
    vocabulary = list("abcdef") + ["long" * 10, "élan", "日本"]
    texts = []
    for i in range(120):
        words = [rng.choice(vocabulary) for _ in range(rng.randrange(60))]
        for _ in range(rng.randrange(4) if i else 0):
            other = texts[rng.randrange(i)].split()
            start = rng.randrange(len(other) + 1)
            words += other[start : start + rng.randrange(15, 40)] + [rng.choice(vocabulary)] * rng.randrange(3)
        texts.append(" ".join(words))
    for size in (1, 2, 7, 20):
        seen, want = set(), {}
        for i, text in enumerate(texts):
            words = text.split()
            own = [tuple(words[k : k + size]) for k in range(len(words) - size + 1)]
            cut = {k + j for k, stretch in enumerate(own) if stretch in seen for j in range(size)}
            want[i] = [w for k, w in enumerate(words) if k not in cut]
            seen |= set(own)
        df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
        got = {r.document.doc_id: r.document.text.split() for r in passages.remove_repeated_passages(df, size).collect()}
        assert got == want


def test_parities_never_refuse_a_match(spark):
    """Sets on both sides of a change in the number of cells, as similar as they have to be, and unlike ones."""
    rng = np.random.default_rng(7)
    rows, want = [], []
    for size in (30, 560, 2270, 2280, 2700, 9200):
        for share in (0.87, 0.93, 0.2):
            common, rest = int(size * share), size - int(size * share)
            sets = [np.unique(rng.integers(0, 2**63, common, np.uint64))]
            sets = [np.concatenate([sets[0], rng.integers(0, 2**63, k, np.uint64)]) for k in (rest // 2, rest - rest // 2)]
            x, y = ((len(s), jaccard._parity(s, jaccard._cells(len(s))).tolist()) for s in sets)
            rows.append((len(rows), x, y))
            want.append(share > 0.5)
    df = spark.createDataFrame(rows, "i int, x struct<n:int,parity:array<long>>, y struct<n:int,parity:array<long>>")
    found = [r.m for r in df.select("i", jaccard._can_match(80).alias("m")).orderBy("i").collect()]
    assert found == want


def test_boundary_follows_the_lists():
    sizes = [(n, 100, n * 0.2) for n in range(5, 60)]
    assert jaccard.light_boundary(sizes, 80) == 0
    assert jaccard.light_boundary([(n, c, 50 * scan) for n, c, scan in sizes], 80) >= 40


def test_keys_of_single_documents_are_left_out_before_the_join(spark):
    keys = spark.range(20_000).select(F.col("id").alias("doc_id"), F.xxhash64("id").alias("key"))
    shared = keys.where("doc_id % 100 = 0").select("key")
    kept = {r.doc_id for r in jaccard._marked(keys, shared).collect()}
    assert kept >= set(range(0, 20_000, 100)) and len(kept) < 400


def test_python_gets_few_long_texts_at_a_time(spark):
    from lakeloom.llm.texts import staged

    def count(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"rows": [batch.num_rows]})

    setting = "spark.sql.execution.arrow.maxBytesPerBatch"
    before = spark.conf.get(setting)
    texts = spark.range(0, 4000, 1, 1).select(F.repeat(F.lit("word "), 1000).alias("text"))
    rows = [r.rows for r in staged(texts.mapInArrow(count, "rows long"), "batches").collect()]
    assert sum(rows) == 4000 and max(rows) < 1000
    assert spark.conf.get(setting) == before
