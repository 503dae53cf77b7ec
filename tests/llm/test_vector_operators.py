"""Vector operators against brute force, on made-up vectors with nulls, zeros and repeats."""

import numpy as np

from lakeloom.llm import near_vectors, neighbours
from lakeloom.llm.components import connected_components

SCHEMA = "vec_id long, embedding array<float>, label int"


def table(spark):
    rng = np.random.default_rng(4)
    vectors = rng.normal(size=(600, 16))
    vectors[300:330] = vectors[300] + rng.normal(size=(30, 16)) * 0.1
    vectors[331] = vectors[332]
    rows = [(i, v.astype("f4").tolist(), None if i == 7 else i // 200) for i, v in enumerate(vectors)]
    odd = [None, [0.0] * 16, [float("nan")] * 16, [1.0, None] * 8, [float("inf")] + [1.0] * 15, []]
    rows += [(1000 + i, v, 1) for i, v in enumerate(odd)]
    return spark.createDataFrame(rows, SCHEMA), np.array([r[1] for r in rows[:600]], float)


def test_neighbours_reach_nine_tenths(spark):
    df, vectors = table(spark)
    got = neighbours.nearest_neighbours(df, df.where("vec_id % 20 = 0")).toPandas()
    hits = 0
    for q, own in got.groupby("query_id"):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        own = own.sort_values("rank")
        assert np.allclose(own.score, distance[own.vec_id]) and own.score.is_monotonic_increasing and len(own) == 10
        hits += len(set(np.argsort(distance)[:10]) & set(own.vec_id))
    assert got.query_id.nunique() == 30 and hits >= 0.9 * 300
    none = spark.createDataFrame([], SCHEMA)
    assert neighbours.nearest_neighbours(none, none).count() == 0


def test_copies_leave_room_for_other_neighbours():
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(20_000, 16))
    vectors[:1600] = np.repeat(vectors[:200], 8, axis=0)
    ids = np.arange(len(vectors))
    got = neighbours.SliceIndex(ids, vectors, 10).search(ids[:1600:8], vectors[:1600:8], 0.98).to_pandas()
    hits = []
    for q, own in got.groupby("query_id"):
        distance = np.linalg.norm(vectors - vectors[q], axis=1)
        distance[q] = np.inf
        assert len(own) == 10 and (own.score[:7] < 1e-9).all()
        hits.append(len(set(np.argsort(distance, kind="stable")[:10]) & set(own.vec_id)))
    assert len(hits) == 200 and np.mean(hits) >= 9 and min(hits) >= 8


def test_few_vectors_are_compared():
    """The wanted recall is reached without visiting every bucket, least of all where vectors form clusters."""
    rng = np.random.default_rng(9)
    centres = rng.normal(size=(200, 32))
    clustered = centres[rng.integers(0, 200, 10_000)] + rng.normal(size=(10_000, 32)) * 0.3
    for vectors, most in ((clustered, 0.15), (rng.normal(size=(10_000, 32)), 0.8)):
        index = neighbours.SliceIndex(np.arange(len(vectors)), vectors, 10)
        asked = np.arange(0, len(vectors), 100)
        hits, compared = [], []
        for q, reach in zip(asked, index._reach(vectors[asked])):
            distance = np.linalg.norm(vectors - vectors[q], axis=1)
            distance[q] = np.inf
            rows = index.candidates(vectors[q], reach, 0.99)
            hits.append(np.isin(np.argsort(distance)[:10], rows).mean())
            compared.append(len(rows) / len(vectors))
        assert np.mean(hits) >= 0.9 and np.mean(compared) <= most


def test_long_vectors_and_many_copies_need_little_memory():
    rng = np.random.default_rng(6)
    vectors = rng.normal(size=(2000, 16))
    vectors[0] = 1e30
    vectors[500:1900] = vectors[500]
    ids = np.arange(len(vectors))
    for some in (vectors, vectors[500:1900]):
        got = neighbours.SliceIndex(ids[: len(some)], some, 10).search(ids[:600:50], some[:600:50], 0.98).to_pandas()
        assert (got.groupby("query_id").size() == 10).all() and got.query_id.nunique() == 12


def test_near_vectors_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(near_vectors, "BLOCK_ROWS", 64)
    df, vectors = table(spark)
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    label = np.arange(600) // 200
    linked = (unit @ unit.T >= 0.98) & (label[:, None] == label) & ~np.eye(600, dtype=bool)
    linked[7] = linked[:, 7] = False
    group = np.arange(600)
    for a, b in zip(*np.nonzero(linked)):
        group[group == max(group[a], group[b])] = min(group[a], group[b])
    got = near_vectors.near_duplicate_vectors(df).toPandas().set_index("vec_id")
    assert len(got) == 606 and (got.n_links.loc[range(600)] == linked.sum(axis=1)).all()
    assert (got.component_id.loc[range(600)] == group).all() and (got.n_links.loc[range(1000, 1006)] == 0).all()
    assert near_vectors.near_duplicate_vectors(spark.createDataFrame([], SCHEMA)).count() == 0


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 130)] + [(5, 5), (300, 299), (299, 300)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(links, "a long, b long")).collect()))
    assert got == {i: 0 for i in range(21)} | {i: 100 for i in range(100, 130)} | {299: 299, 300: 299}
