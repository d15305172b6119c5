"""Top-k with ties, per group or overall."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k_with_ties(df: DataFrame, group_cols: Sequence[str], value_col: str, k: int,
                    rank_col: str = "rank") -> DataFrame:
    """Rows whose ``rank = 1 + (rows of the group with a strictly greater value)`` is <= k.

    Ties share a rank and are all kept at the cut. ``value_col`` should be
    non-NULL. The filter on ``rank()`` lets Spark insert a partial group
    limit before the shuffle: each map task forwards at most k rows (plus
    ties) per group, so a hot group, or an ungrouped ranking, never sends
    its rows to one reducer.
    """
    w = Window.partitionBy(*group_cols).orderBy(F.desc(value_col)) if group_cols \
        else Window.orderBy(F.desc(value_col))
    ranked = df.withColumn(rank_col, F.rank().over(w).cast("int"))
    return ranked.where(F.col(rank_col) <= k)
