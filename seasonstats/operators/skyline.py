"""Rows that no other row beats in every one of several columns."""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seasonstats.operators.blocks import paired_blocks
from seasonstats.session import materialize

#: Unbeaten points compared by one task.
BLOCK = 20_000
_AT_ONCE = 1_000


def beaten(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Which points have another that is at least as high everywhere and higher somewhere."""
    out = np.zeros(len(points), dtype=bool)
    for a in range(0, len(points), _AT_ONCE):
        part = points[a:a + _AT_ONCE]
        for b in range(0, len(others), _AT_ONCE):
            rest = others[b:b + _AT_ONCE]
            as_high = np.ones((len(part), len(rest)), dtype=bool)
            higher = np.zeros_like(as_high)
            for own, other in zip(part.T, rest.T, strict=True):
                as_high &= other >= own[:, None]
                higher |= other > own[:, None]
            out[a:a + _AT_ONCE] |= (as_high & higher).any(axis=1)
    return out


def unbeaten(points: np.ndarray) -> np.ndarray:
    """The points that none of the others beats. Those with high sums come first and rule most others out."""
    points = points[np.argsort(-points.sum(axis=1), kind="stable")]
    kept = points[:0]
    for a in range(0, len(points), _AT_ONCE):
        part = points[a:a + _AT_ONCE]
        part = part[~beaten(part, kept)]
        kept = np.concatenate([kept, part[~beaten(part, part)]])
    return kept


def skyline(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """The rows of ``df`` that no row beats in ``columns``, which hold whole numbers.

    A row beats another if it is at least as high in all columns and higher in
    one; equal rows stay or go together. Rows with a null there take no part.
    Each task first keeps the unbeaten among its own distinct points. What is left
    is compared in blocks, every block with every other, so that no task holds
    more than two blocks however many rows are unbeaten.
    """
    columns = list(columns)
    schema = ", ".join(f"`{c}` long" for c in columns)

    def local(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        kept = np.zeros((0, len(columns)), dtype=np.int64)
        for batch in batches:
            kept = unbeaten(np.unique(np.concatenate([kept, batch.to_numpy(np.int64)]), axis=0))
        yield pd.DataFrame(kept, columns=columns)

    compared = df.dropna(subset=columns)
    points = compared.select(*[F.col(c).cast("long") for c in columns])
    left = materialize(points.distinct().mapInPandas(local, schema), "local_skylines")
    def judge(own: pd.DataFrame, other: pd.DataFrame) -> pd.DataFrame:
        mine = own[columns]
        return mine[beaten(mine.to_numpy(np.int64), other[columns].to_numpy(np.int64))]

    lost = paired_blocks(left, columns, left.count(), BLOCK).applyInPandas(judge, schema)
    best = left.distinct().join(lost.distinct(), columns, "left_anti")
    return compared.join(best, columns, "left_semi").select(*df.columns)
