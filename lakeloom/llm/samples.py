"""Bounded samples for fitting models: the same rows on every run, whatever the partitioning."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_PARTS = 1 << 30


def bounded_sample(df: DataFrame, key: str, rows: int, by: str | None = None) -> DataFrame:
    """About ``rows`` rows of ``df`` at most, chosen by a hash of ``key``; all of them if there are fewer.

    With ``by``, a column of few different values, each value gets an equal part of the rows.
    """
    counts = df.groupBy(by).count().collect() if by else [(None, df.count())]
    each = rows / max(1, len(counts))
    limit: Column = F.lit(0)
    for value, count in counts:
        part = int(_PARTS * min(1.0, each / max(1, count)))
        limit = F.when(F.col(by).eqNullSafe(F.lit(value)), part).otherwise(limit) if by else F.lit(part)
    return df.where(F.pmod(F.xxhash64(F.col(key), F.lit(7)), F.lit(_PARTS)) < limit)
