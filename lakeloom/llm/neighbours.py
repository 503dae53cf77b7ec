"""Approximate nearest neighbours with multiprobe p-stable hashing.

The vectors are dealt by a hash of their id into slices of bounded size, so a crowded bucket is spread
over all slices. Each slice hashes its vectors into several tables: a bucket is a cell of a grid over
random Gaussian projections. A query visits the buckets of each table in the order in which they are
likely to hold a near neighbour, until that chance adds up to the wanted recall and there are enough
candidates. The candidates of all tables are then ranked by exact distance.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lakeloom.llm.vectors import is_usable, matrix
from lakeloom.session import read_table

TABLES, PROJECTIONS = 3, 8
SLICE_ROWS = 1 << 15
QUERY_ROWS = 1 << 16
SAMPLE_ROWS = 1024

_FOUND = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])


def _normal(z: np.ndarray) -> np.ndarray:
    """The normal distribution function, to about 0.0002."""
    return 0.5 * (1 + np.tanh(0.7978845608 * (z + 0.044715 * z**3)))


class SliceIndex:
    """Hash tables over the vectors of one slice."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, near: int, seed: int = 3):
        self.ids, self.vectors, self.near = ids, vectors, near
        self.single = vectors.astype(np.float32)
        self.squares = np.einsum("ij,ij->i", vectors, vectors)
        # Rows that share an id count once, so as many more are needed.
        self.spare = len(ids) - len(np.unique(ids))
        rng = np.random.default_rng(seed)
        # Copies say nothing about how far neighbours are.
        rows = np.ascontiguousarray(vectors).view(f"V{vectors.itemsize * vectors.shape[1]}").ravel()
        distinct = np.unique(rows, return_index=True)[1]
        self.sample = rng.permutation(distinct)[:SAMPLE_ROWS]
        # The vector at this rank within the sample is at least as far as the last neighbour wanted.
        self.rank = min(len(self.sample) - 1, -(-near * len(self.sample) // len(distinct)))
        self.width = max(float(np.median(self._reach(vectors[self.sample[:64]]))), 1e-12)
        self.tables = []
        for _ in range(TABLES):
            axes = rng.normal(size=(vectors.shape[1], PROJECTIONS))
            shift = rng.uniform(0, self.width, PROJECTIONS)
            cells = np.floor((vectors @ axes + shift) / self.width)
            # Only cells that hold vectors have a number: those of the first axis come first, and so on.
            used = [np.unique(column, return_inverse=True) for column in cells.T]
            sizes = np.array([len(places) for places, _ in used])
            numbers = np.stack([number for _, number in used], axis=1) + np.cumsum(sizes) - sizes
            buckets, rows = np.unique(numbers, axis=0, return_inverse=True)
            order = np.argsort(rows.ravel(), kind="stable")
            at = np.concatenate(([0], np.cumsum(np.bincount(rows.ravel()))))
            self.tables.append((axes, shift, np.concatenate([places for places, _ in used]), np.repeat(np.arange(PROJECTIONS), sizes), buckets, order, at))

    def _reach(self, queries: np.ndarray) -> np.ndarray:
        """An upper estimate of each query's distance to its last wanted neighbour, from the sample."""
        own = self.vectors[self.sample]
        squares = (queries**2).sum(axis=1)[:, None] + self.squares[self.sample] - 2 * queries @ own.T
        return np.sqrt(np.maximum(np.partition(squares, self.rank, axis=1)[:, self.rank], 0))

    def candidates(self, query: np.ndarray, reach: float, recall: float) -> np.ndarray:
        """Rows in the buckets that are visited; ``recall`` is the chance to meet a neighbour in any table.

        Besides the query itself there are at least as many as are wanted, if the slice has them.
        """
        # All tables rely on the same estimate of the reach, so they count as one table fewer.
        each = 1 - (1 - recall) ** (1 / (TABLES - 1))
        found = np.zeros(len(self.ids), bool)
        for axes, shift, cells, axis, buckets, order, at in self.tables:
            away = cells - ((query @ axes + shift) / self.width)[axis]
            scale = self.width / max(reach, 1e-12)
            inside = _normal((away + 1) * scale) - _normal(away * scale)
            chance = inside[buckets].prod(axis=1)
            visit = np.argsort(-chance, kind="stable")
            # A near neighbour is in some occupied bucket, so only their chances share the whole.
            summed = np.cumsum(chance[visit])
            likely = np.searchsorted(summed, each * summed[-1]) if summed[-1] > 0 else len(visit)
            enough = np.searchsorted(np.cumsum(np.diff(at)[visit]), self.near + 1 + self.spare)
            visit = visit[: int(max(likely, enough)) + 1]
            chosen = np.zeros(len(buckets), bool)
            chosen[visit] = True
            found[order[np.repeat(chosen, np.diff(at))]] = True
        return np.flatnonzero(found)

    def search(self, query_ids: np.ndarray, queries: np.ndarray, recall: float) -> pa.Table:
        """The nearest vectors found for each query, by exact distance, then by id."""
        out: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        for start in range(0, len(queries), 256):
            for i, reach in enumerate(self._reach(queries[start : start + 256]), start):
                rows = self.candidates(queries[i], reach, recall)
                rows = rows[self.ids[rows] != query_ids[i]]
                most = self.near + self.spare
                if len(rows) > 4 * most:
                    # Single precision leaves out only what is clearly too far.
                    product = (self.single[rows] @ queries[i].astype(np.float32)).astype(np.float64)
                    large = np.flatnonzero(~np.isfinite(product))
                    product[large] = self.vectors[rows[large]] @ queries[i]
                    rough = self.squares[rows] - 2 * product
                    limit = np.partition(rough, most - 1)[most - 1]
                    rows = rows[rough <= limit + 1e-4 * (self.squares[rows] + queries[i] @ queries[i])]
                distance = np.sqrt(((self.vectors[rows] - queries[i]) ** 2).sum(axis=1))
                best = np.lexsort((self.ids[rows], distance))
                if self.spare:
                    best = best[np.sort(np.unique(self.ids[rows[best]], return_index=True)[1])]
                best = best[: self.near]
                out.append((np.full(len(best), query_ids[i]), self.ids[rows[best]], distance[best]))
        return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*out)], schema=_FOUND) if out else _FOUND.empty_table()


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, near: int = 10, recall: float = 0.99) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` of the ``near`` nearest vectors found for each query.

    Both tables have ``vec_id`` and ``embedding``; a query's own id is never its neighbour. ``score`` is the
    Euclidean distance in double precision; ties go to the smaller id. Vectors that are null, zero or
    hold null or non-finite components take no part, and only vectors of equal length are compared.
    Rows that share an id count once, at their smallest distance. Empty tables give an empty result.
    """
    usable = lambda df: df.where(is_usable(F.col("embedding")) & F.col("vec_id").isNotNull()).select(F.col("vec_id").cast("long"), "embedding", F.size("embedding").alias("dims"))
    vectors, queries = usable(vectors), usable(queries)
    slices = max(1, -(-vectors.count() // SLICE_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    dealt = lambda n: F.pmod(F.xxhash64("vec_id"), F.lit(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    keys = ["dims", "slice", "block"]
    left = vectors.withColumn("slice", dealt(slices)).withColumn("block", every(blocks)).groupBy(*keys)
    right = queries.withColumn("block", dealt(blocks)).withColumn("slice", every(slices)).groupBy(*keys)

    def search(own: pa.Table, asked: pa.Table) -> pa.Table:
        if not own.num_rows or not asked.num_rows:
            return _FOUND.empty_table()
        index = SliceIndex(own["vec_id"].to_numpy(), matrix(own["embedding"]), near)
        return index.search(asked["vec_id"].to_numpy(), matrix(asked["embedding"]), recall)

    found = left.cogroup(right).applyInArrow(search, "query_id long, vec_id long, score double")
    found = found.groupBy("query_id", "vec_id").agg(F.min("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy("score", "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= near).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten nearest neighbours of every hundredth embedding among all of them."""
    vectors = read_table(spark, sf_dir, "embeddings")
    return nearest_neighbours(vectors, vectors.where(F.col("vec_id") % 100 == 0))
