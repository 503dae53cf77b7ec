"""Window analytics per key and over a whole table, written to survive hot keys.

Running aggregates over a RANGE frame (every row up to and including the current order value)
are computed on a pre-aggregated table -- one row per (key, order value) -- and joined back,
so a key that holds a large share of the rows never has to sit in one task as raw rows; a key
with very many distinct order values is further cut into ordered blocks.

Cumulative sums over a whole table (no partition key) use a two-level prefix sum: the rows are
range-partitioned into ordered blocks and checkpointed, each block is summed, the few block
totals are prefix-summed and broadcast back, and a window within each block adds the rest.

Row-by-row windows per key (positions, neighbours one and two rows away, first values) use an
ordinary window for ordinary keys; keys too large for one task are cut into such ordered
blocks and stitched together through the rows at the block edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

UNBOUNDED = Window.unboundedPreceding
# A key with more rows than this is split over several tasks by the window operators.
HOT_KEY_ROWS = 5_000_000
# Rows per ordered block when a table or a hot key is cut into blocks.
BLOCK_ROWS = 1_000_000


def null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on equal keys where NULL equals NULL; the right side's key columns are dropped."""
    r = right.select(*[F.col(f"`{c}`").alias(f"__r_{c}") if c in keys else F.col(f"`{c}`") for c in right.columns])
    cond = None
    for k in keys:
        part = left[f"`{k}`"].eqNullSafe(r[f"__r_{k}"])
        cond = part if cond is None else cond & part
    return left.join(r, cond, how).drop(*[f"__r_{k}" for k in keys])


RUNNING_PARTS = {
    "_sum": (F.sum, F.sum),
    "_n": (F.count, F.sum),
    "_rows": (None, F.sum),
    "_min": (F.min, F.min),
    "_max": (F.max, F.max),
}


def _running_plain(daily: DataFrame, key: str, order: str) -> DataFrame:
    w = Window.partitionBy(key).orderBy(F.col(order).asc_nulls_first()).rowsBetween(UNBOUNDED, Window.currentRow)
    return daily.select(key, order, *[combine(p).over(w).alias(f"_r{p}") for p, (_, combine) in RUNNING_PARTS.items()])


def _running_blocked(daily: DataFrame, key: str, order: str, blocks: int) -> DataFrame:
    blocked = ordered_blocks(daily, [key, order], blocks)
    local = Window.partitionBy("_blk", key).orderBy(F.col(order).asc_nulls_first()).rowsBetween(
        UNBOUNDED, Window.currentRow
    )
    runs = blocked.select("_blk", key, order, *[c(p).over(local).alias(f"_l{p}") for p, (_, c) in RUNNING_PARTS.items()])
    totals = blocked.groupBy("_blk", key).agg(*[c(p).alias(f"_t{p}") for p, (_, c) in RUNNING_PARTS.items()])
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    # One row per (block, key): bounded by the block count plus the keys.
    offsets = totals.select("_blk", key, *[c(f"_t{p}").over(before).alias(f"_o{p}") for p, (_, c) in RUNNING_PARTS.items()])
    joined = runs.join(F.broadcast(offsets), ["_blk", key])

    def add(p: str) -> Column:
        a, b = F.col(f"_l{p}"), F.col(f"_o{p}")
        if p == "_min":
            return F.least(a, b)
        if p == "_max":
            return F.greatest(a, b)
        return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))

    return joined.select(key, order, *[add(p).alias(f"_r{p}") for p in RUNNING_PARTS])


def running_range_stats(
    df: DataFrame,
    key: str,
    order: str,
    value: str,
    names: dict[str, str],
    sum_type: str | None = None,
    hot_rows: int | None = None,
    block_rows: int | None = None,
) -> DataFrame:
    """Running aggregates per ``key`` in ``order``, over a RANGE frame (ties share results).

    ``names`` maps any of 'avg', 'count_rows', 'min', 'max', 'sum' to output column names.
    Aggregates of ``value`` ignore NULLs and are NULL when the frame has none; 'count_rows'
    counts rows, NULL values included. ``sum_type`` casts the running sum (for example to
    keep a decimal's input precision + 10).

    The frame is computed on one row per (key, order value), combined map-side. A key with
    more than ``hot_rows`` distinct order values is cut into ordered blocks of about
    ``block_rows`` of them, so no task holds a whole hot key.
    """
    hot_rows = HOT_KEY_ROWS if hot_rows is None else hot_rows
    block_rows = BLOCK_ROWS if block_rows is None else block_rows
    v = F.col(value)
    daily = df.groupBy(key, order).agg(
        *[(F.count(F.lit(1)) if part is None else part(v)).alias(p) for p, (part, _) in RUNNING_PARTS.items()]
    )
    counts = daily.groupBy(key).agg(F.count(F.lit(1)).alias("_k"))
    hot = counts.where(F.col("_k") > hot_rows)
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("_k").alias("rows")).first()
    if not stats["keys"]:
        running = _running_plain(daily, key, order)
    else:
        # At most (distinct pairs / hot_rows) keys: a bounded broadcast.
        hot_keys = F.broadcast(hot.select(key))
        blocks = max(2, -(-int(stats["rows"]) // block_rows))
        cold = _running_plain(daily.join(hot_keys, key, "left_anti"), key, order)
        warm = _running_blocked(daily.join(hot_keys, key, "left_semi"), key, order, blocks)
        running = cold.unionByName(warm)
    run_sum = F.col("_r_sum").cast(sum_type) if sum_type else F.col("_r_sum")
    out = {
        "avg": F.try_divide(F.col("_r_sum").cast("double"), F.col("_r_n").cast("double")),
        "count_rows": F.col("_r_rows").cast("bigint"),
        "min": F.col("_r_min"),
        "max": F.col("_r_max"),
        "sum": run_sum,
    }
    unknown = set(names) - set(out)
    if unknown:
        raise ValueError(f"unknown running aggregates {sorted(unknown)}")
    result = running.select(key, order, *[out[k].alias(n) for k, n in names.items()])
    return null_safe_join(df, result, [key, order])


def _sort_key(values: tuple) -> tuple:
    return tuple((0,) if v is None else (1, v) for v in values)


def _greater(columns: Sequence[str], bound: tuple) -> Column:
    """(columns) > bound in ascending, NULLs-first lexicographic order."""
    result = None
    prefix_equal = None
    for c, v in zip(columns, bound):
        col = F.col(f"`{c}`")
        gt = col.isNotNull() if v is None else (col.isNotNull() & (col > F.lit(v)))
        term = gt if prefix_equal is None else prefix_equal & gt
        result = term if result is None else result | term
        eq = col.eqNullSafe(F.lit(v))
        prefix_equal = eq if prefix_equal is None else prefix_equal & eq
    return F.coalesce(result, F.lit(False))


def range_block(df: DataFrame, columns: Sequence[str], blocks: int, sample_per_block: int = 30, seed: int = 17) -> Column:
    """Block number 0..blocks-1 of each row in ascending, NULLs-first order of ``columns``.

    Boundaries are chosen once, from a sample of about ``sample_per_block`` keys per block
    brought to the driver, and compared as literals; every later evaluation of the column
    therefore puts a row in the same block, without materialising anything. The literals
    grow with ``blocks``, so this is meant for tens of blocks; use :func:`ordered_blocks`
    for many.
    """
    total = df.count()
    if blocks <= 1 or total == 0:
        return F.lit(0)
    fraction = min(1.0, sample_per_block * blocks / total)
    sample = sorted((tuple(r) for r in df.select(*columns).sample(fraction, seed).collect()), key=_sort_key)
    if not sample:
        return F.lit(0)
    bounds: list[tuple] = []
    for i in range(1, blocks):
        b = sample[min(len(sample) - 1, (i * len(sample)) // blocks)]
        if not bounds or _sort_key(b) > _sort_key(bounds[-1]):
            bounds.append(b)

    def tree(lo: int, hi: int) -> Column:
        # rows in blocks lo..hi; block i holds keys in (bounds[i-1], bounds[i]]
        if lo == hi:
            return F.lit(lo)
        mid = (lo + hi) // 2
        return F.when(_greater(columns, bounds[mid]), tree(mid + 1, hi)).otherwise(tree(lo, mid))

    return tree(0, len(bounds))


def ordered_blocks(df: DataFrame, order: Sequence[str], blocks: int) -> DataFrame:
    """``df`` cut into ``blocks`` contiguous ranges of ascending, NULLs-first ``order``,
    numbered in order in ``_blk``, and checkpointed.

    Spark's range partitioner picks the boundaries; the checkpoint (under the shared
    checkpoint folder) fixes every row's block once, so all later branches and task retries
    agree on it, and cuts the lineage.
    """
    from lakeloom.session import work_root

    work_root(df.sparkSession)
    sort = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    ranged = df.repartitionByRange(max(1, blocks), *sort).withColumn("_blk", F.spark_partition_id())
    return ranged.checkpoint(eager=True)


def global_prefix_sum(
    df: DataFrame,
    order: Sequence[str],
    value: str,
    name: str,
    blocks: int | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Sum of ``value`` over each row and every row before it, in ascending, NULLs-first
    order of the ``order`` columns.

    ``order`` must make rows distinct (end with a unique tie-breaker) so the ROWS frame is
    well defined. NULL values add nothing; a row whose frame has no value gets NULL. Rows
    are cut into ordered blocks of about ``block_rows`` rows (or ``blocks`` blocks), so no
    task holds more than about one block.
    """
    n = blocks or max(1, -(-df.count() // block_rows))
    v = F.col(value)
    blocked = ordered_blocks(df, order, n)
    sort = [F.col(f"`{c}`").asc_nulls_first() for c in order]
    within = Window.partitionBy("_blk").orderBy(*sort).rowsBetween(UNBOUNDED, Window.currentRow)
    local = blocked.withColumn("_ls", F.sum(v).over(within)).withColumn("_ln", F.count(v).over(within))
    totals = blocked.groupBy("_blk").agg(F.sum(v).alias("_bs"), F.count(v).alias("_bn"))
    before = Window.orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    # One row per block: the broadcast side is bounded by the block count.
    offsets = totals.select(
        "_blk", F.sum("_bs").over(before).alias("_ps"), F.coalesce(F.sum("_bn").over(before), F.lit(0)).alias("_pn")
    )
    joined = local.join(F.broadcast(offsets), "_blk")
    total = F.coalesce(F.col("_ls"), F.lit(0)) + F.coalesce(F.col("_ps"), F.lit(0))
    result = F.when(F.col("_ln") + F.col("_pn") > 0, total)
    return joined.withColumn(name, result).drop("_blk", "_ls", "_ln", "_ps", "_pn")


def global_cumulative_sums(
    df: DataFrame,
    order: str,
    tie_break: str,
    value: str,
    rows_name: str,
    range_name: str,
    blocks: int | None = None,
) -> DataFrame:
    """Whole-table cumulative sums of ``value`` in ``order`` (ascending, NULLs first).

    ``rows_name``: ties on ``order`` accumulate one at a time, in ``tie_break`` order.
    ``range_name``: tied rows share the sum over every row with an order value up to theirs,
    computed on one row per distinct order value and joined back.
    """
    by_rows = global_prefix_sum(df, [order, tie_break], value, rows_name, blocks)
    per_value = df.groupBy(order).agg(F.sum(value).alias("_vs"))
    per_value_running = global_prefix_sum(per_value, [order], "_vs", range_name, blocks).drop("_vs")
    return null_safe_join(by_rows, per_value_running, [order])




def _plain_neighbours(df: DataFrame, key: str, order: Sequence[str], value: str, peers: str | None = None) -> DataFrame:
    w = Window.partitionBy(key).orderBy(*[F.col(f"`{c}`").asc_nulls_first() for c in order])
    v = F.col(f"`{value}`")
    extra = []
    if peers:
        # Same partitioning by key: these windows add no exchange.
        by_peer = Window.partitionBy(key).orderBy(F.col(f"`{peers}`").asc_nulls_first())
        extra = [
            F.dense_rank().over(by_peer).cast("int").alias("_dense"),
            F.max(v).over(Window.partitionBy(key, peers)).alias("_peer_max"),
        ]
    return df.select(
        "*",
        F.row_number().over(w).cast("bigint").alias("_pos"),
        F.lag(v, 1).over(w).alias("_prev1"),
        F.lag(v, 2).over(w).alias("_prev2"),
        F.lead(v, 1).over(w).alias("_next1"),
        F.lead(v, 2).over(w).alias("_next2"),
        F.first(v).over(w.rowsBetween(UNBOUNDED, Window.currentRow)).alias("_first"),
        *extra,
    )


def _blocked_neighbours(df: DataFrame, key: str, order: Sequence[str], value: str, blocks: int) -> DataFrame:
    columns = df.columns
    v = F.col(f"`{value}`")
    # Row ids break ties between identical rows; the checkpoint inside ordered_blocks fixes
    # both the ids and the blocks once for all branches below.
    ordering = [*order, "_rid"]
    blocked = ordered_blocks(df.withColumn("_rid", F.monotonically_increasing_id()), [key, *ordering], blocks)
    sort = [F.col(f"`{c}`").asc_nulls_first() for c in ordering]
    local = Window.partitionBy("_blk", key).orderBy(*sort)
    L = blocked.select(
        "*",
        F.row_number().over(local).alias("_lrn"),
        F.count(F.lit(1)).over(Window.partitionBy("_blk", key)).alias("_lcnt"),
        F.lag(v, 1).over(local).alias("_l1"),
        F.lag(v, 2).over(local).alias("_l2"),
        F.lead(v, 1).over(local).alias("_n1"),
        F.lead(v, 2).over(local).alias("_n2"),
    )
    # The first two and last two rows of each (block, key): at most four per block. Their
    # neighbours across block edges are always among these rows.
    edges = L.where((F.col("_lrn") <= 2) | (F.col("_lrn") > F.col("_lcnt") - 2)).select(key, *ordering, value)
    across = Window.partitionBy(key).orderBy(*sort)
    fixes = edges.select(
        key,
        "_rid",
        F.lag(v, 1).over(across).alias("_e1p"),
        F.lag(v, 2).over(across).alias("_e2p"),
        F.lead(v, 1).over(across).alias("_e1n"),
        F.lead(v, 2).over(across).alias("_e2n"),
        F.first(v).over(across.rowsBetween(UNBOUNDED, Window.currentRow)).alias("_kfirst"),
    )
    firsts = fixes.groupBy(key).agg(F.min_by("_kfirst", "_rid").alias("_first"))
    sizes = blocked.groupBy("_blk", key).agg(F.count(F.lit(1)).alias("_c"))
    before = Window.partitionBy(key).orderBy("_blk").rowsBetween(UNBOUNDED, -1)
    offsets = sizes.select("_blk", key, F.coalesce(F.sum("_c").over(before), F.lit(0)).alias("_before"))
    # All three lookups are bounded by the number of blocks and hot keys.
    joined = (
        L.join(F.broadcast(offsets), ["_blk", key])
        .join(F.broadcast(fixes.drop(key)), "_rid", "left")
        .join(F.broadcast(firsts), key)
    )
    lrn, lcnt = F.col("_lrn"), F.col("_lcnt")
    return joined.select(
        *[F.col(f"`{c}`") for c in columns],
        (F.col("_before") + lrn).cast("bigint").alias("_pos"),
        F.when(lrn > 1, F.col("_l1")).otherwise(F.col("_e1p")).alias("_prev1"),
        F.when(lrn > 2, F.col("_l2")).otherwise(F.col("_e2p")).alias("_prev2"),
        F.when(lrn < lcnt, F.col("_n1")).otherwise(F.col("_e1n")).alias("_next1"),
        F.when(lrn < lcnt - 1, F.col("_n2")).otherwise(F.col("_e2n")).alias("_next2"),
        F.col("_first"),
    )


def positional_neighbours(
    df: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    hot_rows: int = HOT_KEY_ROWS,
    block_rows: int = BLOCK_ROWS,
    peers: str | None = None,
) -> DataFrame:
    """Each row's place among the rows of its ``key`` in ascending, NULLs-first ``order``.

    Adds ``_pos`` (1..n), ``_prev1``/``_prev2`` and ``_next1``/``_next2`` (``value`` one and
    two rows before and after; NULL past either end) and ``_first`` (``value`` of the key's
    first row). Rows tied on ``order`` must be interchangeable.

    Keys with at most ``hot_rows`` rows use an ordinary window. Larger keys are cut into
    ordered blocks of about ``block_rows`` rows, windowed block by block, and stitched
    together through the first and last two rows of each block, so no task holds a whole
    hot key. Finding the hot keys costs one aggregate over the key column.

    With ``peers`` (a column whose equal values are peers, such as a date) it also adds
    ``_dense``, the dense rank of the row's ``peers`` value within the key, and
    ``_peer_max``, the largest ``value`` among its peers.
    """
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"))
    hot = counts.where(F.col("_n") > hot_rows)
    stats = hot.agg(F.count(F.lit(1)).alias("keys"), F.sum("_n").alias("rows")).first()
    if not stats["keys"]:
        return _plain_neighbours(df, key, order, value, peers)
    # At most (rows / hot_rows) keys: a bounded broadcast.
    hot_keys = F.broadcast(hot.select(key))
    blocks = max(2, -(-int(stats["rows"]) // block_rows))
    cold = _plain_neighbours(df.join(hot_keys, key, "left_anti"), key, order, value, peers)
    hot_rows_df = df.join(hot_keys, key, "left_semi")
    warm = _blocked_neighbours(hot_rows_df, key, order, value, blocks)
    if peers:
        per_peer = keyed_order_values(hot_rows_df, key, peers, value, hot_rows=hot_rows, block_rows=block_rows)
        warm = null_safe_join(warm, per_peer.withColumnsRenamed({"_top": "_peer_max"}), [key, peers])
    return cold.unionByName(warm)


def keyed_order_values(df: DataFrame, key: str, order: str, value: str, **split) -> DataFrame:
    """One row per distinct (key, order value): its dense rank among the key's order values
    (``_dense``) and the largest ``value`` sharing it (``_top``), computed on the distinct
    pairs with :func:`positional_neighbours`."""
    distinct = df.groupBy(key, order).agg(F.max(value).alias("_top"))
    ranked = positional_neighbours(distinct, key, [order], "_top", peers=None, **split)
    return ranked.select(key, order, F.col("_pos").cast("int").alias("_dense"), "_top")
