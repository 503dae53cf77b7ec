"""Arithmetic columns: unit scaling, integer means and vote histograms."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Conversion factors from centimetres to feet used by the people jobs.
FEET_PER_CM_SHORT = 3.281
FEET_PER_CM_PRECISE = 3.2808


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def scale(value: Column | str, factor: float) -> Column:
    """``value * factor`` as a double; NULL stays NULL."""
    return _col(value).cast("double") * F.lit(float(factor))


def integer_mean(a: Column | str, b: Column | str) -> Column:
    """(a + b) divided by 2 in integers, rounded toward zero; NULL if either is NULL."""
    total = _col(a).cast("bigint") + _col(b).cast("bigint")
    truncated = F.when(total >= 0, F.floor(total / 2)).otherwise(F.ceil(total / 2))
    return truncated.cast("int")


def histogram_mean(bins: Sequence[Column | str], total: Column | str) -> Column:
    """Sum of score * count over bins scored 1..n, over ``total``; NULL bins count as 0.

    NULL when ``total`` is 0 or NULL.
    """
    weighted = sum(
        (F.lit(score) * F.coalesce(_col(b).cast("bigint"), F.lit(0)) for score, b in enumerate(bins, 1)),
        F.lit(0).cast("bigint"),
    )
    t = _col(total)
    return F.when(t != 0, weighted.cast("double") / t.cast("double"))


def histogram_median(bins: Sequence[Column | str]) -> Column:
    """Median score of the votes counted in bins scored 1..n; NULL bins count as 0.

    With N votes in all, the average of the scores at sorted positions (N+1) div 2 and
    (N+2) div 2; NULL when N is 0.
    """
    counts = [F.coalesce(_col(b).cast("bigint"), F.lit(0).cast("bigint")) for b in bins]
    cumulative = []
    running = F.lit(0).cast("bigint")
    for c in counts:
        running = running + c
        cumulative.append(running)
    n = cumulative[-1]

    def score_at(position: Column) -> Column:
        chosen = None
        for score, cum in enumerate(cumulative, 1):
            chosen = F.when(cum >= position, F.lit(score)) if chosen is None else chosen.when(
                cum >= position, F.lit(score)
            )
        return chosen

    low = score_at(F.floor((n + 1) / 2))
    high = score_at(F.floor((n + 2) / 2))
    return F.when(n > 0, (low + high).cast("double") / F.lit(2.0))


def absolute_difference(a: Column | str, b: Column | str) -> Column:
    """|a - b|."""
    return F.abs(_col(a) - _col(b))
