"""A Merkle manifest of a dataset: one root digest, and a proof for every row.

A row's digest is a leaf. The leaves of one source, in ascending order of id, are joined 16 at a time by
SHA-256 until one digest is left, and the sources' digests are joined likewise. A parent keeps a copy of its
hash state before each of its children. To see what root a changed row would give, only the state before
it is resumed, with the new digest and the siblings to its right.

The leaves are worked on in chunks of 256, two levels of the tree. The tops of the chunks are the
leaves of the next tier, so no task ever holds a whole source, and nothing is gathered on the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lakeloom.llm.texts import staged
from lakeloom.operators.joins import broadcast_if_small

FAN_OUT = 16
LEVELS = 2
CHUNK = FAN_OUT**LEVELS

PATH = "array<struct<left:string,right:string>>"
_PATH = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))


def row_digest(*values: Column) -> Column:
    """SHA-256, as lower-case hex, of the values in order: ``-`` for null, else the number of bytes, ``:`` and the text."""
    def part(value: Column) -> Column:
        text = value.cast("string")
        return F.coalesce(F.concat(F.octet_length(text).cast("string"), F.lit(":"), text), F.lit("-"))

    return F.sha2(F.concat(*[part(v) for v in values]), 256)


class MidstateTree:
    """The tree over some digests; every parent keeps its hash state before each child."""

    def __init__(self, digests: Sequence[bytes], levels: int):
        self.levels, self.states = [list(digests)], []
        for _ in range(levels):
            parents, states = [], []
            for first in range(0, len(self.levels[-1]), FAN_OUT):
                state = sha256()
                for child in self.levels[-1][first : first + FAN_OUT]:
                    states.append(state.copy())
                    state.update(child)
                parents.append(state.hexdigest().encode())
            self.levels.append(parents)
            self.states.append(states)

    def siblings(self, place: int) -> Iterator[tuple[bytes, bytes]]:
        """What stands left and right of a leaf and then of each parent above it, below the top."""
        for level in self.levels[:-1]:
            first = place - place % FAN_OUT
            yield b"".join(level[first:place]), b"".join(level[place + 1 : first + FAN_OUT])
            place //= FAN_OUT

    def fold(self, place: int, digest: bytes) -> bytes:
        """The top if the leaf at ``place`` were ``digest``."""
        for states, (_, right) in zip(self.states, self.siblings(place)):
            state = states[place].copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
            place //= FAN_OUT
        return digest


def _chunk_tree(own: pa.Table) -> tuple[pa.Table, MidstateTree]:
    """The rows of a chunk in order, and their tree. A tree that fits into one chunk ends where one digest is left."""
    own = own.sort_by("place")
    left, levels = own["size"][0].as_py(), 0
    while left > 1 and levels < LEVELS:
        left, levels = -(-left // FAN_OUT), levels + 1
    return own, MidstateTree([d.encode() for d in own["digest"].to_pylist()], levels)


def _chunk_top(own: pa.Table) -> pa.Table:
    own, tree = _chunk_tree(own)
    first = own.slice(0, 1)
    return pa.table({
        "tree": first["tree"], "place": pa.array([first["place"][0].as_py() // CHUNK], pa.int64()),
        "size": pa.array([-(-first["size"][0].as_py() // CHUNK)], pa.int64()), "digest": [tree.levels[-1][0].decode()],
    })


def numbered(rows: DataFrame, tree: str, order: Sequence[str]) -> DataFrame:
    """``rows`` with their ``place`` in ``tree`` by the columns ``order``, from 0, and the tree's ``size``.

    The rows are sorted in ranges, so a tree with most of the rows is spread over many tasks.
    """
    ranged = rows.repartitionByRange(tree, *order).sortWithinPartitions(tree, *order)
    marked = staged(ranged.select("*", F.spark_partition_id().alias("range"), F.monotonically_increasing_id().alias("at")), "ordered-rows")
    runs = marked.groupBy(tree, "range").agg(F.count(F.lit(1)).alias("n"), F.min("at").alias("first"))
    whole = Window.partitionBy(tree)
    before = F.coalesce(F.sum("n").over(whole.orderBy("range").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    runs = runs.select(tree, "range", (before - F.col("first")).alias("shift"), F.sum("n").over(whole).alias("size"))
    placed = marked.join(broadcast_if_small(runs), [tree, "range"])
    return placed.withColumn("place", F.col("at") + F.col("shift")).drop("range", "at", "shift")


def _chunk() -> Column:
    return F.floor(F.col("place") / CHUNK).alias("chunk")


def node_paths(nodes: DataFrame) -> DataFrame:
    """For every node (``tree``, ``place``, ``size``, ``digest``), its ``path``, the siblings on the way to the ``top`` of its tree.

    One tier of chunks is 256 times smaller than the one below it.
    """
    if nodes.where("size > 1").isEmpty():
        return nodes.select("tree", "place", F.array().cast(PATH).alias("path"), F.col("digest").alias("top"))

    def join_paths(own: pa.Table, above: pa.Table) -> pa.Table:
        own, tree = _chunk_tree(own)
        further = above["path"][0].as_py()
        paths = [[*({"left": a.decode(), "right": b.decode()} for a, b in tree.siblings(i)), *further] for i in range(len(own))]
        return pa.table({"tree": own["tree"], "place": own["place"], "path": pa.array(paths, _PATH), "top": pa.array(above["top"].to_pylist() * len(own), pa.string())})

    nodes = nodes.select("tree", "place", "size", "digest")
    above = node_paths(chunk_tops(nodes)).groupBy("tree", F.col("place").alias("chunk"))
    return staged(nodes.groupBy("tree", _chunk()).cogroup(above).applyInArrow(join_paths, f"tree string, place long, path {PATH}, top string"), "node-paths")


def chunk_tops(nodes: DataFrame) -> DataFrame:
    """The nodes of the next tier: the top digest of every chunk."""
    kind = "tree string, place long, size long, digest string"
    return staged(nodes.select("tree", "place", "size", "digest").groupBy("tree", _chunk()).applyInArrow(_chunk_top, kind), "chunk-tops")


_PROOFS = "doc_id long, leaf string, subroot string, root string, proof_sha256 string, folded_root string"


def _prove(own: pa.Table, above: pa.Table) -> pa.Table:
    own, tree = _chunk_tree(own)
    further = [(a.encode(), b.encode()) for a, b in ((p["left"], p["right"]) for p in above["path"][0].as_py())]
    resumed = [(sha256(left), right) for left, right in further]
    proofs, folded = [], []
    for place, received in enumerate(own["received"].to_pylist()):
        proof = sha256()
        for left, right in [*tree.siblings(place), *further]:
            proof.update(left + right)
        proofs.append(proof.hexdigest())
        digest = tree.fold(place, received.encode())
        for state, right in resumed:
            state = state.copy()
            state.update(digest + right)
            digest = state.hexdigest().encode()
        folded.append(digest.decode())
    repeat = lambda name: pa.array(above[name].to_pylist() * len(own), pa.string())
    return pa.table({"doc_id": own["doc_id"], "leaf": own["digest"], "subroot": repeat("subroot"), "root": repeat("root"), "proof_sha256": proofs, "folded_root": folded})


def manifest_proofs(rows: DataFrame) -> DataFrame:
    """Build the manifest of ``rows`` and check what was received against it.

    ``rows`` has ``doc_id``, ``source``, ``leaf`` (the digest of the original row) and ``received`` (that of the row
    as received; null if it is the original). Returns per row ``doc_id``, ``leaf``, ``subroot`` (of its source), ``root``
    (of all sources), ``proof_sha256`` (digest of its siblings from the leaf to the root), ``folded_root`` (the root that
    the received row gives with these siblings) and ``verified``, whether that is the root.

    Sources come in byte order, null first. Null ids come first in their source; rows that share an id are ordered by
    their digests, so equal rows are interchangeable. Each of them has a leaf. An empty table gives no rows.
    """
    # A key that is never null, in the order of the sources.
    key = F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree")
    leaves = rows.select(key, F.col("doc_id").cast("long"), F.col("leaf").alias("digest"), F.coalesce("received", "leaf").alias("received"))
    leaves = numbered(staged(leaves, "leaves"), "tree", ["doc_id", "digest", "received"])
    within = node_paths(chunk_tops(leaves))
    subroots = within.groupBy("tree").agg(F.min("top").alias("digest"))
    forest = staged(numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("source"), "digest"), "tree", ["source"]), "subroots")
    further = node_paths(forest).select("place", F.col("path").alias("further"), F.col("top").alias("root"))
    further = forest.join(further, "place").select(F.col("source").alias("tree"), "further", "root")
    above = within.join(broadcast_if_small(further), "tree")
    above = above.select("tree", F.col("place").alias("chunk"), F.concat("path", "further").alias("path"), F.col("top").alias("subroot"), "root")
    proofs = leaves.groupBy("tree", _chunk()).cogroup(above.groupBy("tree", "chunk")).applyInArrow(_prove, _PROOFS)
    return proofs.withColumn("verified", F.col("folded_root") == F.col("root"))
