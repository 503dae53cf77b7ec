"""Manifests, order-aware fingerprints and loops against plain versions. All texts and rows are made up for the tests."""

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from lakeloom.llm import manifest, order_minhash, periodic_runs

ROWS = "doc_id long, source string, text string, tree int, place string, path string, leaf_text string"


def sha(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def plain_tree(nodes: list[str]) -> list[list[str]]:
    levels = [nodes]
    while len(levels[-1]) > 1:
        levels.append([sha(*levels[-1][i : i + 16]) for i in range(0, len(levels[-1]), 16)])
    return levels


def plain_proofs(rows: list[tuple]) -> list[tuple]:
    """The manifest's result for rows of id, source, leaf and received leaf."""
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    members = {s: sorted((r for r in rows if r[1] == s), key=lambda r: (r[0] is not None, r[0] or 0, r[2], r[3] or r[2])) for s in sources}
    trees = {s: plain_tree([r[2] for r in members[s]]) for s in sources}
    forest, out = plain_tree([trees[s][-1][0] for s in sources]), []
    for number, source in enumerate(sources):
        for i, (doc_id, _, leaf, received) in enumerate(members[source]):
            digest, siblings = received or leaf, []
            for levels, place in ((trees[source], i), (forest, number)):
                for level in levels[:-1]:
                    first = place - place % 16
                    left, right = level[first:place], level[place + 1 : first + 16]
                    siblings += left + right
                    digest, place = sha(*left, digest, *right), place // 16
            root = forest[-1][0]
            out.append((doc_id, leaf, trees[source][-1][0], root, sha(*siblings), digest, digest == root))
    return out


@pytest.mark.parametrize("sizes", [[1], [2, 1], [17, 16, 1], [300, 257, 256, 5], [1] * 18 + [4400]], ids=str)
def test_manifest_equals_plain_tree(spark, sizes):
    names = [None, "", "a", "B", "é", *(f"s{i}" for i in range(20))]
    rows = [(i * 7 % 5000 - 3, names[s], f"t{i}") for s, n in enumerate(sizes) for i in range(n)]
    leaves = [(i, s, sha(t), sha(t, "x") if i % 5 == 0 else None) for i, s, t in rows]
    got = manifest.manifest_proofs(spark.createDataFrame(leaves, "doc_id long, source string, leaf string, received string").repartition(3))
    assert sorted(map(tuple, got.collect())) == sorted(plain_proofs(leaves))


def test_manifest_of_odd_rows(spark):
    rows = [(None, None, "a"), (None, None, "b"), (1, None, None), (1, "s", "x"), (1, "s", "x"), (1, "s", "Y"), (2, "s", "")]
    df = spark.createDataFrame([(*r, 1, "p", "q", "r") for r in rows], ROWS)
    leaf = manifest.row_digest(F.col("doc_id"), F.col("text"))
    made = df.withColumn("leaf", leaf).withColumn("received", F.lit(None).cast("string"))
    part = lambda v: "-" if v is None else f"{len(str(v).encode())}:{v}"
    want = [(i, s, sha(part(i), part(t)), None) for i, s, t in rows]
    key = lambda r: tuple(map(str, r))
    assert sorted(map(tuple, manifest.manifest_proofs(made).collect()), key=key) == sorted(plain_proofs(want), key=key)
    assert manifest.manifest_proofs(made.where("false")).count() == 0


def fingerprints(spark, texts: list) -> list[str]:
    df = spark.createDataFrame(list(enumerate(texts)), "n int, text string").repartition(3)
    return [r.f for r in df.select("n", order_minhash.fingerprint("text").alias("f")).orderBy("n").collect()]


def agreement(a: str, b: str) -> float:
    return sum(a[i : i + 4] == b[i : i + 4] for i in range(0, 256, 4)) / 64


def test_fingerprints_equal_plain_selection(spark):
    """Numbered k-mers, the two smallest per order, and their order in the text decide every part."""
    rng = random.Random(5)
    texts = ["".join(rng.choice("abé日 ") for _ in range(n)) for n in (1, 8, 9, 10, 40, 500, 9000)] + ["a" * 50]
    for text in texts:
        data = np.frombuffer(text.encode(), np.uint8)
        kmers, first = order_minhash.numbered_kmers(data, np.array([0, len(data)]))
        plain = [text[i : i + 9] for i in range(max(1, len(text) - 8))]
        numbered = [(k, plain[:i].count(k)) for i, k in enumerate(plain)]
        assert first.tolist() == [0, len(plain)] and len(set(kmers.tolist())) == len(set(numbered)) == len(plain)
        high = [int(k) >> 32 for k in kmers]
        for order, places in zip(order_minhash._ORDERS.tolist(), order_minhash._two_smallest(kmers)):
            ranked = sorted(range(len(high)), key=lambda i: (high[i] * order % 2**32, i))
            assert sorted(places.tolist()) == sorted((ranked * 2)[:2] if len(ranked) == 1 else ranked[:2])


def test_fingerprints_follow_edits_and_order(spark):
    rng = random.Random(8)
    words = ["".join(rng.choice("abcdefghij") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    text = " ".join(words)
    turned = " ".join(words[200:] + words[:200])
    near, far = text.replace(words[7], "other"), " ".join(sorted(words))
    long = " ".join(words * 200)
    found = fingerprints(spark, [text, text, near, turned, far, None, "", " ", "a", "a", long, long + "!", text + " "])
    same, edited, swapped, unlike = (agreement(found[0], found[i]) for i in (1, 2, 3, 4))
    assert same == 1 and 0.85 < edited < 1 and 0.3 < swapped < 0.8 and unlike < 0.2
    assert found[5] == found[6] == "0" * 256 != found[7] and found[8] == found[9]
    assert agreement(found[10], found[11]) > 0.95 and all(len(f) == 256 for f in found)
    df = spark.createDataFrame([(found[0], found[2])], "a string, b string")
    assert df.select(order_minhash.likeness("a", "b")).first()[0] == edited
    assert df.where("false").select(order_minhash.likeness(order_minhash.fingerprint("a"), "b")).count() == 0


def plain_runs(words: list, min_words: int, min_turns: int) -> list[tuple]:
    """Every run, from comparing all words at each distance; the smallest distance of a stretch is its period."""
    found = {}
    for period in range(1, len(words) // min_turns + 1):
        start = None
        for i in range(len(words) - period + 1):
            if i + period < len(words) and words[i] == words[i + period]:
                start = i if start is None else start
            elif start is not None:
                if i - start + period >= max(min_words, min_turns * period):
                    found.setdefault((start, i - start + period), period)
                start = None
    return sorted(((s, n, p) for (s, n), p in found.items()), key=lambda r: (r[0], r[2]))


def looping_words(rng: random.Random) -> list[int]:
    words = [rng.randrange(rng.choice([1, 2, 3, 50])) for _ in range(rng.randrange(1, 120))]
    period, start = rng.randrange(1, 12), rng.randrange(len(words))
    for i in range(start + period, rng.randrange(start, len(words)) + 1 if rng.random() < 0.8 else start):
        words[i] = words[i - period]
    return words


def test_runs_equal_plain_search():
    rng = random.Random(2)
    for _ in range(1500):
        words = looping_words(rng)
        for limits in ((2, 2), (6, 3), (24, 3)):
            if len(words) > 1:
                assert [tuple(r) for r in periodic_runs.find_runs(np.array(words, np.uint64), *limits).tolist()] == plain_runs(words, *limits)


@pytest.mark.parametrize("limits", [(24, 3), (5, 2), (1, 4)])
def test_cut_loops_equals_plain_search(spark, limits):
    rng = random.Random(3)
    texts = [None, "", " \n", "one", "é " * 30, "a b " * 3000, "  x y\tx\x0by x y " * 9 + "end"]
    texts += [" ".join(f"w{w}" for w in looping_words(rng)) for _ in range(300)]
    texts += texts[-3:] + ["no loop here " + " ".join(map(str, range(500)))]
    rows = [(i if i % 9 else None, t, "r", 1) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, runs string, n_words int")
    want = []
    for doc_id, text, *_ in rows:
        words = (text or "").split()
        runs = plain_runs(words, *limits)
        cut = {i for s, n, p in runs for i in range(s + p, s + n)}
        want.append((doc_id, len(words), runs, " ".join(w for i, w in enumerate(words) if i not in cut)))
    got = [(r.doc_id, r.n_words, [tuple(x) for x in r.runs], r.text) for r in periodic_runs.cut_loops(df.repartition(4), *limits).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)
    assert periodic_runs.cut_loops(df.where("false")).count() == 0
