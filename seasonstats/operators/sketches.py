"""Bounded-memory summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def heavy_hitters(df: DataFrame, column: str, report_share: float, error_share: float) -> DataFrame:
    """Values with at least ``report_share`` of the rows, with estimated counts: ``value, approx_rows``.

    One pass with Spark's frequent-items sketch. It tracks so many values that
    an estimate is off by at most ``error_share`` of the rows, whatever the
    number of distinct values. Nulls are counted as rows but not reported.
    """
    tracked = int(-(-5 // error_share))
    most = int(-(-1 // report_share))
    top = df.agg(F.expr(f"approx_top_k(`{column}`, {most + 1}, {tracked})").alias("_top"),
                 F.count(F.lit(1)).alias("_rows"))
    return top.select("_rows", F.explode("_top").alias("_t")).where(
        F.col("_t.item").isNotNull() & (F.col("_t.count") >= report_share * F.col("_rows"))).select(
        F.col("_t.item").alias("value"), F.col("_t.count").alias("approx_rows"))
