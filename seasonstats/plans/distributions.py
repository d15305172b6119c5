"""Distributions of season batting: sketches, quantiles, histograms, samples, shrinkage.

Exact per-season quantiles use Spark's ``percentile`` aggregate, whose buffer
holds one counter per distinct value: season averages are fractions of
small integers, so the buffer is bounded by that domain, not by the number
of rows, and it merges partially before the shuffle. The approximate jobs use
HyperLogLog++ and Greenwald-Khanna sketches of fixed size.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.operators.sketches import heavy_hitters
from seasonstats.plans.seasons import (
    SEASON_TOTALS_SQL, clean_stints, keyed_seasons, season_totals,
)
from seasonstats.session import materialize
from seasonstats.sources.tables import read_source

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def qualified(totals: DataFrame, min_ab: int = 100) -> DataFrame:
    return totals.where((F.col("ab") >= min_ab) & F.col("batting_avg").isNotNull())


def approx_distinct_players(batting: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Distinct players per season with HyperLogLog++ (about 1% relative error)."""
    return batting.groupBy("yearid").agg(
        F.approx_count_distinct("playerid", rsd=rsd).alias("players"))


def approx_avg_quantiles(totals: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 10th, 50th and 90th percentiles of qualified season averages per season."""
    q = qualified(totals).groupBy("yearid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("batting_avg", [0.1, 0.5, 0.9], accuracy).alias("p"))
    return q.select("yearid", "n", *[F.col("p")[i].alias(f"p{int(v * 100)}")
                                     for i, v in enumerate((0.1, 0.5, 0.9))])


def exact_avg_quartiles(totals: DataFrame) -> DataFrame:
    """Exact quartiles and median per season, interpolating at position 1 + q(n - 1)."""
    q = qualified(totals).groupBy("yearid").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile("batting_avg", [0.25, 0.5, 0.75]).alias("p"))
    return q.select("yearid", "n", F.col("p")[0].alias("q25"), F.col("p")[1].alias("median"),
                    F.col("p")[2].alias("q75"))


def avg_histogram(totals: DataFrame) -> DataFrame:
    """Qualified seasons per decade and .010 bin of batting average (floor of the exact fraction)."""
    q = qualified(totals)
    bin_low = F.floor(F.col("hits") * 100 / F.col("ab")) / 100
    return q.groupBy(
        (F.col("yearid") - F.col("yearid") % 10).cast("int").alias("decade"),
        bin_low.cast("double").alias("bin_low"),
    ).agg(F.count(F.lit(1)).alias("seasons"))


def frequent_teams(batting: DataFrame, share: float = 0.045, error: float = 0.005) -> DataFrame:
    """Team codes carrying an outsized share of stint rows, in one bounded-memory pass."""
    return heavy_hitters(batting, "teamid", share, error).select(
        F.col("value").alias("teamid"), "approx_rows")


def bernoulli_sample(df: DataFrame, fraction: float, seed: int, key_cols: list[str]) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a keyed hash.

    The draw depends only on the key and the seed, never on partitioning or
    task order, so a rerun or a recomputed partition draws the same rows.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in key_cols])
    u = F.pmod(h, F.lit(1 << 53)).cast("double") / float(1 << 53)
    return df.where(u < fraction)


# ---------------------------------------------------------------------------
# Empirical Bayes batting averages
# ---------------------------------------------------------------------------

_FIT_SCHEMA = "yearid int, rows long, pooled double, alpha double, beta double"


def _log_likelihood_terms(hist: pd.DataFrame):
    """Counts of seasons with more than i hits, misses and at-bats, for i = 0..max_ab-1."""
    n = hist["ab"].to_numpy(np.int64)
    h = hist["hits"].to_numpy(np.int64)
    c = hist["c"].to_numpy(np.float64)
    size = int(n.max())
    def above(values):
        counts = np.bincount(values, weights=c, minlength=size + 1)
        return counts[::-1].cumsum()[::-1][1:size + 1]
    return above(h), above(n - h), above(n), np.arange(size, dtype=np.float64)


def _fit_beta_binomial(hist: pd.DataFrame):
    """Maximum-likelihood (alpha, beta), or None when the likelihood has no finite maximum.

    The log-likelihood of hits given at-bats is, up to a constant,
    ``sum_i A_i log(a+i) + B_i log(b+i) - C_i log(a+b+i)`` with A, B and C the
    number of seasons with more than i hits, misses and at-bats. For a fixed
    prior size s = a + b it is concave in the prior mean, which bisection
    solves; the profile over log s is maximized by golden-section search. A
    maximum at the top of the range means the data show no spread beyond
    binomial chance.
    """
    A, B, C, i = _log_likelihood_terms(hist)

    def ll(a, b):
        return float(A @ np.log(a + i) + B @ np.log(b + i) - C @ np.log(a + b + i))

    def best_mean(s):
        # Safeguarded Newton steps on the concave profile in the mean,
        # falling back to bisection whenever a step leaves the bracket.
        lo, hi = 1e-12, 1 - 1e-12
        m = 0.5
        for _ in range(100):
            a, b = m * s, (1 - m) * s
            ia, ib = 1 / (a + i), 1 / (b + i)
            grad = float(A @ ia - B @ ib)
            if grad > 0:
                lo = m
            else:
                hi = m
            curv = -float(A @ (ia * ia) + B @ (ib * ib)) * s
            step = m - grad / curv if curv < 0 else 0.5 * (lo + hi)
            nxt = step if lo < step < hi else 0.5 * (lo + hi)
            if abs(nxt - m) < 1e-14:
                m = nxt
                break
            m = nxt
        return m, ll(m * s, (1 - m) * s)

    lo_t, hi_t = math.log(1e-3), math.log(1e9)
    g = (math.sqrt(5) - 1) / 2
    x1, x2 = hi_t - g * (hi_t - lo_t), lo_t + g * (hi_t - lo_t)
    f1, f2 = best_mean(math.exp(x1))[1], best_mean(math.exp(x2))[1]
    for _ in range(100):
        if f1 >= f2:
            hi_t, x2, f2 = x2, x1, f1
            x1 = hi_t - g * (hi_t - lo_t)
            f1 = best_mean(math.exp(x1))[1]
        else:
            lo_t, x1, f1 = x1, x2, f2
            x2 = lo_t + g * (hi_t - lo_t)
            f2 = best_mean(math.exp(x2))[1]
        if hi_t - lo_t < 1e-6:
            break
    t = 0.5 * (lo_t + hi_t)
    # A maximum at either end of the range is none: the likelihood still rises there.
    if not math.log(1e-3) + 0.5 < t < math.log(1e9) - 0.5:
        return None
    s = math.exp(t)
    m, _ = best_mean(s)
    return m * s, (1 - m) * s


def _fit_year(key: tuple, hist: pd.DataFrame) -> pd.DataFrame:
    rows = int(hist["c"].sum())
    pooled = float((hist["hits"] * hist["c"]).sum() / (hist["ab"] * hist["c"]).sum())
    fit = _fit_beta_binomial(hist) if rows >= 20 else None
    alpha, beta = fit if fit else (None, None)
    return pd.DataFrame({"yearid": [int(key[0])], "rows": [rows], "pooled": [pooled],
                         "alpha": [alpha], "beta": [beta]})


def empirical_bayes(totals: DataFrame, min_rows: int = 20) -> DataFrame:
    """Shrink each season's average toward its season's beta-binomial prior.

    Seasons first collapse to a histogram of (yearid, ab, hits) counts with
    a grouped aggregate; the fit for one season then reads only that
    histogram, whose size is bounded by the possible (ab, hits) pairs and not
    by the number of players. The fitted parameters (one row per season)
    join back to every season row.
    """
    rows = materialize(totals.select("playerid", "yearid", "hits", "ab").where(
        (F.col("ab") >= 1) & (F.col("hits") >= 0) & (F.col("hits") <= F.col("ab"))), "season_hits")
    hist = rows.groupBy("yearid", "ab", "hits").agg(F.count(F.lit(1)).alias("c"))
    fits = hist.groupBy("yearid").applyInPandas(_fit_year, _FIT_SCHEMA)
    fits = materialize(fits, "season_priors")
    j = rows.select("playerid", "yearid", "hits", "ab").join(fits, "yearid")
    shrunk = (F.when(F.col("rows") < min_rows, F.lit(None).cast("double"))
              .when(F.col("alpha").isNull(), F.col("pooled"))
              .otherwise((F.col("hits") + F.col("alpha"))
                         / (F.col("ab") + F.col("alpha") + F.col("beta"))))
    fitted = F.col("rows") >= min_rows
    return j.select("playerid", "yearid", "hits", "ab", shrunk.alias("shrunk_avg"),
                    F.when(fitted, F.col("alpha")).alias("alpha"),
                    F.when(fitted, F.col("beta")).alias("beta"))


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _totals(spark, data_dir):
    return season_totals(clean_stints(read_source(spark, data_dir, "batting")))


def run_approx_distinct_players_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_distinct_players(read_source(spark, data_dir, "batting"))


def run_approx_avg_quantiles_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_avg_quantiles(_totals(spark, data_dir))


def run_median_avg_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    return exact_avg_quartiles(_totals(spark, data_dir))


def run_avg_distribution_by_decade(spark: SparkSession, data_dir: str) -> DataFrame:
    return avg_histogram(_totals(spark, data_dir))


def run_approx_frequent_teams(spark: SparkSession, data_dir: str) -> DataFrame:
    return frequent_teams(read_source(spark, data_dir, "batting"))


def run_stratified_season_sample(spark: SparkSession, data_dir: str, fraction: float = 0.01,
                                 seed: int = 7) -> DataFrame:
    seasons = keyed_seasons(spark, data_dir)
    drawn = bernoulli_sample(seasons, fraction, seed, ["playerid", "yearid"])
    return drawn.select("playerid", "yearid", "stint", "teamid", "ab", "hits")


def run_empirical_bayes_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return empirical_bayes(_totals(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB reference SQL (exact results only)
# ---------------------------------------------------------------------------

MEDIAN_AVG_BY_YEAR_SQL = f"""
SELECT yearid, count(*) AS n, quantile_cont(batting_avg, 0.25) AS q25,
       quantile_cont(batting_avg, 0.5) AS median, quantile_cont(batting_avg, 0.75) AS q75
FROM ({SEASON_TOTALS_SQL}) WHERE ab >= 100 AND batting_avg IS NOT NULL GROUP BY yearid
"""

AVG_DISTRIBUTION_BY_DECADE_SQL = f"""
SELECT CAST(yearid - yearid % 10 AS INTEGER) AS decade,
       CAST(floor(hits * 100 / ab) / 100 AS DOUBLE) AS bin_low, count(*) AS seasons
FROM ({SEASON_TOTALS_SQL}) WHERE ab >= 100 AND batting_avg IS NOT NULL GROUP BY 1, 2
"""

