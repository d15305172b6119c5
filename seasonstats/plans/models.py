"""Career similarity, hitter types and a next-season batting average model.

Established hitters (1,000 or more career at-bats) are described by five
career rates: average, slugging, on-base, home runs per at-bat and walks per
at-bat, each standardized over the established hitters. The rates feed an
exact nearest-neighbour search, k-means clustering (Spark ML) and, together
with season history, a linear model of next season's average.
"""

from __future__ import annotations

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.operators.knn import exact_knn
from seasonstats.plans.careers import CAREER_BATTING_SQL, career_batting
from seasonstats.plans.people import keyed_people
from seasonstats.plans.seasons import clean_stints, season_totals
from seasonstats.session import materialize
from seasonstats.sources.tables import read_source

PROFILE_FEATURES = ["batting_avg", "slg", "obp", "hr_rate", "bb_rate"]

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def established_profiles(career: DataFrame, min_ab: int = 1000) -> DataFrame:
    """Career rate profile of every established hitter, raw and standardized (``z_*``).

    Means and population standard deviations come from one aggregate; only
    those ten numbers reach the Spark driver, as literals for the
    standardizing projection. The raw profiles are written once, so that
    neither the aggregate nor later passes total the careers again.
    """
    rows = materialize(career.where(
        (F.col("ab") >= min_ab) & F.col("batting_avg").isNotNull() & F.col("slg").isNotNull()
        & F.col("obp").isNotNull() & F.col("hr").isNotNull() & F.col("bb").isNotNull()
    ).select("playerid", "batting_avg", "slg", "obp",
             (F.col("hr") / F.col("ab")).alias("hr_rate"), (F.col("bb") / F.col("ab")).alias("bb_rate")), "career_profiles")
    stats = rows.agg(*[F.avg(f).alias(f"m_{f}") for f in PROFILE_FEATURES],
                     *[F.stddev_pop(f).alias(f"s_{f}") for f in PROFILE_FEATURES]).first()
    z = []
    for f in PROFILE_FEATURES:
        mean, sd = stats[f"m_{f}"] or 0.0, stats[f"s_{f}"] or 0.0
        z.append(((F.col(f) - F.lit(mean)) / F.lit(sd) if sd > 0 else F.lit(0.0)).alias(f"z_{f}"))
    return rows.select("*", *z)


def similar_players(profiles: DataFrame, k: int = 5) -> DataFrame:
    """The k most similar careers of every established hitter, by standardized distance."""
    z = [f"z_{f}" for f in PROFILE_FEATURES]
    nn = exact_knn(profiles, "playerid", z, k)
    return nn.select(F.col("id").alias("playerid"), "neighbor_rank", "neighbor", "distance")


def hitter_clusters(profiles: DataFrame, k: int = 5, seed: int = 11) -> DataFrame:
    """Assign every established hitter to one of k types by k-means on the standardized profile."""
    z = [f"z_{f}" for f in PROFILE_FEATURES]
    assembler = VectorAssembler(inputCols=z, outputCol="features")
    kmeans = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster", maxIter=50)
    model = Pipeline(stages=[assembler, kmeans]).fit(profiles)
    out = model.transform(profiles)
    return out.select("playerid", F.col("cluster").cast("int"), *PROFILE_FEATURES)


def season_history(totals: DataFrame, people: DataFrame) -> DataFrame:
    """Per player-season features of the past, and next season's average when it exists.

    Windows run per player over at most one row per season, so no window
    partition grows with the data.
    """
    w = Window.partitionBy("playerid").orderBy("yearid")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    born = people.select("playerid", "birthyear")
    rows = totals.join(born, "playerid", "left").select(
        "playerid", "yearid", "ab", "hits", "batting_avg",
        F.lag("batting_avg").over(w).alias("prev_avg"),
        F.lag("ab").over(w).alias("prev_ab"),
        M.batting_avg(F.sum("hits").over(upto), F.sum("ab").over(upto)).alias("career_avg"),
        (F.col("yearid") - F.col("birthyear")).alias("age"),
        F.lead("yearid").over(w).alias("next_year"),
        F.lead("ab").over(w).alias("next_ab"),
        F.lead("batting_avg").over(w).alias("next_avg"),
        F.max("yearid").over(Window.partitionBy("playerid")).alias("last_year"),
    )
    return rows


#: Stands in for the average of a player who has none in any season.
TYPICAL_AVG = 0.25
MODEL_FEATURES = ["current_avg_f", "prev_avg_f", "career_avg_f", "log_ab", "age_f", "age_sq"]


def with_model_features(history: DataFrame) -> DataFrame:
    return history.select(
        "*",
        F.coalesce("batting_avg", "prev_avg", "career_avg", F.lit(TYPICAL_AVG)).alias("current_avg_f"),
        F.coalesce("prev_avg", "batting_avg", "career_avg", F.lit(TYPICAL_AVG)).alias("prev_avg_f"),
        F.coalesce("career_avg", "batting_avg", "prev_avg", F.lit(TYPICAL_AVG)).alias("career_avg_f"),
        F.log1p(F.greatest(F.coalesce(F.col("ab"), F.lit(0)), F.lit(0))).alias("log_ab"),
        F.coalesce(F.col("age").cast("double"), F.lit(28.0)).alias("age_f"),
        ((F.coalesce(F.col("age").cast("double"), F.lit(28.0)) - 28.0) ** 2).alias("age_sq"),
    )


def training_pairs(history: DataFrame, min_ab: int = 100) -> DataFrame:
    """Consecutive seasons with enough at-bats in both: features now, average next season."""
    return with_model_features(history).where(
        (F.col("ab") >= min_ab) & (F.col("next_year") == F.col("yearid") + 1)
        & (F.col("next_ab") >= min_ab) & F.col("batting_avg").isNotNull()
        & F.col("next_avg").isNotNull())


def fit_next_season_model(pairs: DataFrame, reg: float = 0.01):
    assembler = VectorAssembler(inputCols=MODEL_FEATURES, outputCol="features")
    lr = LinearRegression(featuresCol="features", labelCol="next_avg", regParam=reg,
                          elasticNetParam=0.0)
    return Pipeline(stages=[assembler, lr]).fit(pairs)


def score_latest(model, history: DataFrame) -> DataFrame:
    """Predicted next-season average for every player's latest season.

    Without an average that season, the player's earlier ones stand in for it.
    """
    latest = with_model_features(history).where(F.col("yearid") == F.col("last_year"))
    return model.transform(latest).select(
        "playerid", "yearid", "ab", "batting_avg", F.col("prediction").alias("predicted_next_avg"))


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _profiles(spark, data_dir):
    return established_profiles(career_batting(clean_stints(read_source(spark, data_dir, "batting"))))


def run_similar_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return similar_players(_profiles(spark, data_dir))


def run_hitter_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    return hitter_clusters(_profiles(spark, data_dir))


def run_next_season_avg_model(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = season_totals(clean_stints(read_source(spark, data_dir, "batting")))
    history = materialize(season_history(totals, keyed_people(spark, data_dir)), "season_history")
    model = fit_next_season_model(training_pairs(history))
    return score_latest(model, history)


# ---------------------------------------------------------------------------
# DuckDB reference SQL: a brute-force comparison of every pair, for tests only
# ---------------------------------------------------------------------------

SIMILAR_PLAYERS_SQL = f"""
WITH c AS (
  SELECT playerid, batting_avg, slg, obp, hr / ab AS hr_rate, bb / ab AS bb_rate
  FROM ({CAREER_BATTING_SQL})
  WHERE ab >= 1000 AND batting_avg IS NOT NULL AND slg IS NOT NULL AND obp IS NOT NULL
    AND hr IS NOT NULL AND bb IS NOT NULL
), s AS (
  SELECT avg(batting_avg) m1, stddev_pop(batting_avg) s1, avg(slg) m2, stddev_pop(slg) s2,
         avg(obp) m3, stddev_pop(obp) s3, avg(hr_rate) m4, stddev_pop(hr_rate) s4,
         avg(bb_rate) m5, stddev_pop(bb_rate) s5 FROM c
), z AS (
  SELECT playerid, (batting_avg - m1) / s1 z1, (slg - m2) / s2 z2, (obp - m3) / s3 z3,
         (hr_rate - m4) / s4 z4, (bb_rate - m5) / s5 z5 FROM c, s
), d AS (
  SELECT a.playerid, b.playerid AS neighbor,
         sqrt((a.z1 - b.z1) ^ 2 + (a.z2 - b.z2) ^ 2 + (a.z3 - b.z3) ^ 2 + (a.z4 - b.z4) ^ 2
              + (a.z5 - b.z5) ^ 2) AS distance
  FROM z a JOIN z b ON a.playerid <> b.playerid
)
SELECT playerid, CAST(neighbor_rank AS INTEGER) AS neighbor_rank, neighbor, distance FROM (
  SELECT *, row_number() OVER (PARTITION BY playerid ORDER BY distance, neighbor) AS neighbor_rank
  FROM d
) WHERE neighbor_rank <= 5
"""
