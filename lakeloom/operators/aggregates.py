"""Grouped and global aggregates expressed so Spark can combine them map-side."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AGGREGATES = {
    "avg": F.avg,
    "mean": F.avg,
    "max": F.max,
    "min": F.min,
    "sum": F.sum,
    "count": F.count,
    "stddev": F.stddev_samp,
    "skewness": F.skewness,
    "kurtosis": F.kurtosis,
    "approx_count_distinct": F.approx_count_distinct,
}


def aggregate_by(df: DataFrame, keys: Sequence[str], mapping: Mapping[str, str]) -> DataFrame:
    """Group by ``keys`` and apply one aggregate per column, named ``<fn>_<column>``.

    ``mapping`` maps a column to an aggregate name such as 'avg', 'max' or 'sum'. NULL keys
    form their own groups.
    """
    aggs = []
    for column, fn in mapping.items():
        if fn not in AGGREGATES:
            raise ValueError(f"unknown aggregate {fn!r}; choose from {sorted(AGGREGATES)}")
        aggs.append(AGGREGATES[fn](F.col(f"`{column}`")).alias(f"{fn}_{column}"))
    return df.groupBy(*keys).agg(*aggs)


def sum_numeric_by(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Sum of every numeric non-key column per key, named ``sum_<column>``."""
    from lakeloom.operators.profiling import NUMERIC_TYPES

    numeric = [f.name for f in df.schema.fields if isinstance(f.dataType, NUMERIC_TYPES) and f.name not in keys]
    return df.groupBy(*keys).agg(*[F.sum(F.col(f"`{c}`")).alias(f"sum_{c}") for c in numeric])


def sum_by(df: DataFrame, keys: Sequence[str], value: str, name: str) -> DataFrame:
    """Sum of ``value`` per key; NULLs ignored, NULL when a group has no value."""
    return df.groupBy(*keys).agg(F.sum(value).alias(name))


def distinct_mean_max(df: DataFrame, columns: Mapping[str, str], rsd: float = 0.05) -> DataFrame:
    """Approximate distinct count, exact mean (as double) and maximum per column, one scan.

    ``columns`` maps an input column to the prefix of its three output columns.
    """
    aggs = []
    for column, prefix in columns.items():
        c = F.col(column)
        aggs += [
            F.approx_count_distinct(c, rsd).alias(f"{prefix}_distinct"),
            F.try_divide(F.sum(c).cast("double"), F.count(c).cast("double")).alias(f"{prefix}_avg"),
            F.max(c).alias(f"{prefix}_max"),
        ]
    return df.agg(*aggs)
