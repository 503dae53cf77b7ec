"""Near-duplicate embeddings within a label, by int8 tile products with exact error bounds.

The vectors of a label are dealt into blocks, and every pair of blocks is a tile. A tile multiplies
unit vectors rounded to 8 bits. The rounding errors' lengths bound how far each product can be from
the true cosine. Pairs that the bound can't decide are computed again in double precision. A tile returns
counts and the groups it has joined, never its pairs.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakeloom.llm.components import connected_components
from lakeloom.llm.texts import staged
from lakeloom.llm.vectors import is_usable, matrix
from lakeloom.session import read_table

BLOCK_ROWS = 4096
STRIP_ROWS = 512
PAIRS_AT_ONCE = 1 << 16
# Covers rounding in double precision of products and bounds.
SLACK = 1e-9

_LINKED = pa.schema([("vec_id", pa.int64()), ("links", pa.int64()), ("root", pa.int64())])


class Quantised:
    """Unit vectors, their 8-bit form, and the length of what the rounding took away."""

    def __init__(self, vectors: np.ndarray):
        largest = np.abs(vectors).max(axis=1, keepdims=True)
        self.scaled = vectors / largest
        self.length = np.sqrt((self.scaled**2).sum(axis=1))
        unit = self.scaled / self.length[:, None]
        self.step = np.abs(unit).max(axis=1) / 127
        self.codes = np.rint(unit / self.step[:, None]).astype(np.int8)
        rounded = self.codes * self.step[:, None]
        self.error = np.sqrt(((unit - rounded) ** 2).sum(axis=1))
        self.rounded_length = np.sqrt((rounded**2).sum(axis=1))

    def cosines(self, rows: np.ndarray, other: Quantised, columns: np.ndarray) -> np.ndarray:
        products = np.einsum("ij,ij->i", self.scaled[rows], other.scaled[columns])
        return products / (self.length[rows] * other.length[columns])


def linked_strips(left: Quantised, right: Quantised, threshold: float):
    """For strips of rows of ``left``: the first row, and which vectors of ``right`` each row links with."""
    # Products of 8-bit codes are whole numbers, exact in this type up to the sum of 2^24 or 2^53.
    exact = np.float32 if left.codes.shape[1] * 127 * 127 < 1 << 24 else np.float64
    columns = right.codes.T.astype(exact)
    for start in range(0, len(left.codes), STRIP_ROWS):
        own = slice(start, start + STRIP_ROWS)
        cosine = (left.codes[own].astype(exact) @ columns) * left.step[own, None] * right.step
        bound = left.error[own, None] * right.rounded_length + right.error + SLACK
        linked = cosine - bound >= threshold
        rows, others = np.nonzero(~linked & (cosine + bound >= threshold))
        for i in range(0, len(rows), PAIRS_AT_ONCE):
            r, c = rows[i : i + PAIRS_AT_ONCE], others[i : i + PAIRS_AT_ONCE]
            linked[r, c] = left.cosines(start + r, right, c) >= threshold
        yield start, linked


def compare_tile(left_ids: np.ndarray, left: np.ndarray, right_ids: np.ndarray, right: np.ndarray, same: bool, threshold: float) -> pa.Table:
    """Links of a tile per vector, and the smallest id that it reaches within the tile. ``same``: both sides are one block."""
    a = Quantised(left)
    b = a if same else Quantised(right)
    group = np.arange(len(right_ids))
    left_links, right_links = np.zeros(len(left_ids), np.int64), np.zeros(len(right_ids), np.int64)
    one = np.full(len(left_ids), -1)
    for start, linked in linked_strips(a, b, threshold):
        if same:
            linked[np.arange(len(linked)), start + np.arange(len(linked))] = False
        left_links[start : start + len(linked)] = linked.sum(axis=1)
        right_links += linked.sum(axis=0)
        for row in np.flatnonzero(linked.any(axis=1)):
            others = np.flatnonzero(linked[row])
            one[start + row] = others[0]
            joined = np.unique(group[np.append(others, start + row) if same else others])
            if len(joined) > 1:
                group[np.isin(group, joined)] = joined[0]
    root = np.full(len(right_ids), np.iinfo(np.int64).max)
    some = np.flatnonzero(one >= 0)
    np.minimum.at(root, group, right_ids)
    np.minimum.at(root, group[one[some]], left_ids[some])
    parts = [(left_ids[some], left_links[some], root[group[one[some]]])]
    if not same:
        some = np.flatnonzero(right_links)
        parts.append((right_ids[some], right_links[some], root[group[some]]))
    return pa.Table.from_arrays([pa.array(np.concatenate(c)) for c in zip(*parts)], schema=_LINKED)


def near_duplicate_vectors(vectors: DataFrame, threshold: float = 0.98) -> DataFrame:
    """Return ``vec_id, n_links, component_id, kept`` for every row of ``vectors`` (``vec_id, embedding, label``).

    Two vectors link if their labels are equal and not null and their cosine, in double precision, is
    at least ``threshold``. ``component_id`` is the smallest id reachable by links, the vector's own included,
    and ``kept`` says that it is the vector's own. Vectors that are null, zero or hold null or non-finite
    components link with nothing; neither do vectors of different length. Rows that share an id are told apart when
    links are counted, but share their component.
    """
    usable = vectors.where(is_usable(F.col("embedding")) & F.col("label").isNotNull() & F.col("vec_id").isNotNull())
    usable = usable.select(F.col("vec_id").cast("long"), "embedding", "label", F.size("embedding").alias("dims"))
    blocks = usable.groupBy("label", "dims").agg(F.ceil(F.count(F.lit(1)) / BLOCK_ROWS).cast("int").alias("blocks"))
    dealt = usable.join(blocks, ["label", "dims"]).withColumn("own", F.pmod(F.xxhash64("vec_id"), F.col("blocks")).cast("int"))
    dealt = dealt.withColumn("other", F.explode(F.expr("sequence(0, blocks - 1)")))
    tiles = dealt.withColumn("i", F.least("own", "other")).withColumn("j", F.greatest("own", "other"))

    def compare(tile: pa.Table) -> pa.Table:
        same = tile["i"][0].as_py() == tile["j"][0].as_py()
        ids, values = tile["vec_id"].to_numpy(), matrix(tile["embedding"])
        left = tile["own"].to_numpy() == tile["i"][0].as_py()
        right = left if same else ~left
        return compare_tile(ids[left], values[left], ids[right], values[right], same, threshold)

    found = tiles.groupBy("label", "dims", "i", "j").applyInArrow(compare, "vec_id long, links long, root long")
    found = staged(found, "tile-links")
    links = found.groupBy("vec_id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("vec_id").alias("a"), F.col("root").alias("b")))
    groups = groups.select(F.col("id").alias("vec_id"), "component")
    own = vectors.select(F.col("vec_id").cast("long"))
    joined = own.join(links, "vec_id", "left").join(groups, "vec_id", "left")
    component = F.coalesce("component", "vec_id")
    return joined.select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"), component.alias("component_id"),
        (F.col("vec_id") == component).alias("kept"),
    )


def embedding_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Near-duplicate groups among all embeddings."""
    return near_duplicate_vectors(read_table(spark, sf_dir, "embeddings"))
