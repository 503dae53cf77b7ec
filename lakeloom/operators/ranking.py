"""Top-k selections that never sort or gather a whole table or group in one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, order: Sequence[Column], k: int, rank_name: str = "rank") -> DataFrame:
    """The first ``k`` rows in ``order`` with their position 1..k.

    ``orderBy`` + ``limit`` is planned as a per-partition top-k and a merge of at most k rows
    per partition; the numbering then runs over those k rows only.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank_name, F.row_number().over(Window.orderBy(*order)))


def dense_rank_top_per_group(
    df: DataFrame,
    group: str,
    score: str,
    k: int,
    rank_name: str = "rank",
    descending: bool = True,
) -> DataFrame:
    """Rows whose ``score`` is among the ``k`` best distinct scores of their ``group``.

    Equal scores share a rank, without gaps. Spark drops rows beyond rank ``k`` in every task before it
    shuffles, so a large group arrives already cut. NULL scores rank last.
    """
    order = F.col(score).desc_nulls_last() if descending else F.col(score).asc_nulls_last()
    return df.withColumn(rank_name, F.dense_rank().over(Window.partitionBy(group).orderBy(order))).where(F.col(rank_name) <= k)
