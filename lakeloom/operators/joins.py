"""Joins whose strategy is chosen from checked sizes, never assumed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lakeloom.operators.windows import null_safe_join

# Largest row count of a side that is copied to every executor after its size is checked.
DEFAULT_BROADCAST_ROWS = 1_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = DEFAULT_BROADCAST_ROWS) -> DataFrame:
    """``df`` marked for broadcast if it has at most ``max_rows`` rows, else unchanged.

    The count is an extra, usually cheap, job; beyond the limit Spark keeps its own choice
    (a shuffled join, or adaptive conversion at run time).
    """
    return F.broadcast(df) if df.count() <= max_rows else df


def lookup_join(big: DataFrame, lookup: DataFrame, on: Sequence[str] | str, how: str = "inner") -> DataFrame:
    """Join ``big`` to a literal lookup table of fixed, small size, copied to every executor."""
    return big.join(F.broadcast(lookup), on, how)


__all__ = ["broadcast_if_small", "lookup_join", "null_safe_join"]
