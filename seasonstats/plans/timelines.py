"""Careers as spans of time: how many run at once, how long they last, and who played within a span.

The calendar bounds the tables that running totals go over: rows are first
summed per day, season or career length, in every map task before a shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.plans.careers import CAREER_BATTING_SQL, career_batting
from seasonstats.plans.people import CLEAN_PEOPLE_SQL, keyed_people
from seasonstats.plans.seasons import clean_stints
from seasonstats.session import materialize
from seasonstats.sources.tables import read_source

#: Base-2 logarithm of a season summary's size in bytes. Estimates are then off by 0.9 % as a rule.
SKETCH_SIZE = 13


def active_at_debut(people: DataFrame) -> DataFrame:
    """How many careers were under way on the day of each player's debut, the player's own included.

    A career runs from ``debut`` to ``finalgame``, or on if that is null and the
    player alive. Players whose last game is unknown or before their debut are
    left out. Starts and ends are summed per day; each day's total is that of the
    months before and of its own month's days so far.
    """
    careers = people.where(F.col("debut").isNotNull() & F.when(
        F.col("finalgame").isNull(), F.col("deathyear").isNull()).otherwise(F.col("finalgame") >= F.col("debut")))
    starts = careers.select(F.col("debut").alias("day"), F.lit(1).alias("change"))
    ends = careers.where(F.col("finalgame").isNotNull()).select(
        F.date_add("finalgame", 1).alias("day"), F.lit(-1).alias("change"))
    days = materialize(starts.unionByName(ends).groupBy("day").agg(F.sum("change").alias("change"))
                       .withColumn("month", F.trunc("day", "month")), "career_changes")
    months = days.groupBy("month").agg(F.sum("change").alias("change")).select("month", F.coalesce(F.sum("change").over(
        Window.orderBy("month").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("before"))
    so_far = F.sum("change").over(Window.partitionBy("month").orderBy("day"))
    active = days.withColumn("so_far", so_far).join(months, "month").select(
        F.col("day").alias("debut"), (F.col("before") + F.col("so_far")).alias("active"))
    return careers.select("playerid", "debut").join(active, "debut").select("playerid", "debut", "active")


def career_survival(career: DataFrame) -> DataFrame:
    """The chance that a career lasts longer than n seasons, for every n up to the longest (product-limit estimate).

    A career whose last season is the latest of all is still under way: it counts
    among the careers for as long as it has lasted, and never as ended.
    """
    lengths = materialize(career.groupBy((F.col("last_year") - F.col("first_year") + 1).alias("n"), "last_year").agg(
        F.count(F.lit(1)).alias("careers")), "career_lengths")
    over_all = lengths.withColumn("latest", F.max("last_year").over(Window.partitionBy()))
    known = over_all.groupBy("n").agg(
        F.sum("careers").alias("careers"),
        F.sum(F.when(F.col("last_year") < F.col("latest"), F.col("careers")).otherwise(0)).alias("ended"))
    every = lengths.agg(F.max("n").alias("n")).where("n > 0").select(F.explode(F.sequence(F.lit(1), "n")).alias("n"))
    filled = every.join(known, "n", "left").na.fill(0, ["careers", "ended"])
    at_risk = filled.withColumn("careers", F.sum("careers").over(Window.orderBy(F.desc("n"))))
    return at_risk.select("n", "careers", "ended", F.product(1 - F.col("ended") / F.col("careers")).over(
        Window.orderBy("n").rowsBetween(Window.unboundedPreceding, 0)).alias("survival"))


def season_sketches(batting: DataFrame) -> DataFrame:
    """A summary of the distinct players of each season, of bounded size: ``yearid, players``."""
    return batting.groupBy("yearid").agg(F.hll_sketch_agg("playerid", SKETCH_SIZE).alias("players"))


def players_in_spans(sketches: DataFrame) -> DataFrame:
    """The estimated distinct players of every span of seasons, from the seasons' summaries alone.

    For each first season a running union takes in one season after the other.
    """
    first = sketches.agg(F.min("yearid")).first()[0]
    if first is None:
        return sketches.sparkSession.createDataFrame([], "from_year int, to_year int, players long")
    spans = sketches.withColumn("from_year", F.explode(F.sequence(F.lit(first), "yearid"))).join(
        sketches.select(F.col("yearid").alias("from_year")), "from_year", "left_semi")
    union = F.hll_union_agg("players").over(Window.partitionBy("from_year").orderBy("yearid"))
    return spans.select("from_year", F.col("yearid").alias("to_year"), F.hll_sketch_estimate(union).alias("players"))


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def run_active_players_at_debut(spark: SparkSession, data_dir: str) -> DataFrame:
    return active_at_debut(keyed_people(spark, data_dir))


def run_career_survival(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_survival(career_batting(clean_stints(read_source(spark, data_dir, "batting"))))


def run_players_in_any_span(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store one summary per season, then answer every span from the stored ones."""
    return players_in_spans(materialize(season_sketches(read_source(spark, data_dir, "batting")), "season_players"))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

ACTIVE_PLAYERS_AT_DEBUT_SQL = f"""
WITH c AS (
  SELECT playerid, debut, finalgame FROM ({CLEAN_PEOPLE_SQL})
  WHERE debut IS NOT NULL AND CASE WHEN finalgame IS NULL THEN deathyear IS NULL ELSE finalgame >= debut END
)
SELECT a.playerid, a.debut, count(*) AS active
FROM c a JOIN c b ON b.debut <= a.debut AND coalesce(b.finalgame, DATE '9999-12-31') >= a.debut
GROUP BY ALL
"""

CAREER_SURVIVAL_SQL = f"""
WITH c AS (
  SELECT last_year - first_year + 1 AS length, last_year < max(last_year) OVER () AS over FROM ({CAREER_BATTING_SQL})
),
r AS (
  SELECT n::INT AS n, (SELECT count(*) FROM c WHERE length >= n) AS careers,
         (SELECT count(*) FROM c WHERE length = n AND over) AS ended
  FROM (SELECT unnest(range(1, max(length) + 1)) AS n FROM c)
)
SELECT *, product(1 - ended / careers) OVER (ORDER BY n) AS survival FROM r
"""
