"""Keyed-table operators: collapse to one row per key, and partial upserts.

Parquet tables have no primary key, so these operators give the keyed
semantics a key-value store would: one row per key, and writes that replace
only the supplied columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def greatest_per_key(df: DataFrame, keys: Sequence[str],
                     order: Sequence[str] | None = None) -> DataFrame:
    """Keep, for each key, the whole row that is greatest by ``order``.

    Rows compare column by column in ``order``, then by the remaining
    non-key columns in table order, all descending, with NULL lower than any
    value and text by code point. The survivor is therefore one input row,
    never assembled from several, and does not depend on row order or
    partitioning; exact repeats collapse to one.

    Implemented as ``max(struct(...))`` per key: the aggregate runs partially
    in every map task before the shuffle, so a hot key shrinks to one row per
    task instead of sending all its rows to a single reducer.
    """
    keys = list(keys)
    order = list(order or [])
    rest = [c for c in df.columns if c not in keys and c not in order]
    packed = F.struct(*[F.col(c) for c in order + rest]).alias("_row")
    out = df.groupBy(*keys).agg(F.max(packed).alias("_row"))
    return out.select(*[F.col(c) if c in keys else F.col(f"_row.{c}").alias(c)
                        for c in df.columns])


def check_unique_keys(df: DataFrame, keys: Sequence[str], what: str = "patch") -> None:
    """Raise ``ValueError`` when a key is NULL or occurs more than once.

    One aggregation pass; only two numbers reach the Spark driver.
    """
    keys = list(keys)
    null_key = F.greatest(*[F.col(k).isNull().cast("int") for k in keys]) if len(keys) > 1 \
        else F.col(keys[0]).isNull().cast("int")
    per_key = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    stats = per_key.agg(
        F.coalesce(F.max("_n"), F.lit(0)).alias("max_n"),
        F.coalesce(F.max(null_key), F.lit(0)).alias("nulls"),
    ).first()
    if stats["nulls"]:
        raise ValueError(f"{what} has a NULL key in {keys}")
    if stats["max_n"] > 1:
        raise ValueError(f"{what} repeats a key in {keys}")


def upsert(base: DataFrame, patch: DataFrame, keys: Sequence[str],
           validate: bool = True) -> DataFrame:
    """Merge ``patch`` into ``base`` by ``keys``, column-wise.

    For a key in both, the columns ``patch`` supplies take the patch values,
    NULLs included; the base keeps its other columns. A key only in the patch
    is inserted with NULL in the columns the patch does not supply. Base keys
    absent from the patch are unchanged. Applying the same patch twice equals
    applying it once. The patch may not hold NULL or repeated keys, nor a
    column the base lacks.

    A presence marker on the patch side decides each column, because
    ``coalesce(patch, base)`` would keep a stale base value where the patch
    supplies NULL. The full outer join shuffles both sides on the key; AQE
    splits skewed partitions, and both sides are keyed (one row per key), so
    no key can hold more than one row per side.
    """
    keys = list(keys)
    unknown = [c for c in patch.columns if c not in base.columns]
    if unknown:
        raise ValueError(f"patch columns not in the table: {unknown}")
    if validate:
        check_unique_keys(patch, keys)
    supplied = [c for c in patch.columns if c not in keys]
    b = base.alias("b")
    p = patch.withColumn("_in_patch", F.lit(True)).alias("p")
    joined = b.join(p, on=keys, how="full")
    present = F.col("p._in_patch").isNotNull()

    def pick(c: str) -> Column:
        if c in keys:
            return F.col(c)
        if c in supplied:
            return F.when(present, F.col(f"p.{c}")).otherwise(F.col(f"b.{c}")).alias(c)
        return F.col(f"b.{c}").alias(c)

    return joined.select(*[pick(c) for c in base.columns])
