"""Player careers, season-over-season views and leaderboards.

All views start from clean stints (one row per player, season and stint)
or from stint-summed season totals. Per-player windows are bounded by the
number of seasons a player can have (one row per season), so they never
gather an unbounded group; leaderboards use a rank filter that Spark limits
per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.functions.text import full_name
from seasonstats.operators.ranking import top_k_with_ties
from seasonstats.plans.people import keyed_people
from seasonstats.plans.seasons import (
    CLEAN_STINTS_SQL, COMPLETE_SEASON_METRICS_SQL, LATEST_BY_KEY_SQL, SEASON_TOTALS_SQL,
    clean_stints, keyed_seasons, season_totals, with_all_rates, with_rates,
)
from seasonstats.plans.people import CLEAN_PEOPLE_SQL
from seasonstats.schemas import SACRIFICE_FLY_ERA
from seasonstats.sources.tables import read_source

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def career_batting(stints: DataFrame) -> DataFrame:
    """Career totals and rates per player over clean stints.

    Sacrifice flies count only from the era they were recorded
    (``sf_modern``); a NULL ``sf_modern`` adds nothing to the on-base
    denominator. Totals are NULL only when all inputs are NULL, and every
    rate is NULL on a NULL total or a zero denominator. A player's distinct
    seasons are bounded by the calendar, so a set aggregate counts them in
    the same shuffle as the sums.
    """
    sums = ["games", "ab", "hits", "doubles", "triples", "hr", "bb", "hbp"]
    agg = stints.groupBy("playerid").agg(
        F.min("yearid").alias("first_year"),
        F.max("yearid").alias("last_year"),
        F.size(F.collect_set("yearid")).cast("bigint").alias("seasons"),
        *[M.sum_or_null(c).alias(c) for c in sums],
        M.sum_or_null(F.when(F.col("yearid") >= SACRIFICE_FLY_ERA, F.col("sf"))).alias("sf_modern"),
    )
    return agg.select(
        "playerid", "first_year", "last_year", "seasons", *sums, "sf_modern",
        M.batting_avg().alias("batting_avg"),
        M.slg().alias("slg"),
        M.obp_modern(sf=F.coalesce(F.col("sf_modern"), F.lit(0))).alias("obp"),
    )


def career_leaders(career: DataFrame, people: DataFrame, k: int = 100) -> DataFrame:
    """The k players with the most career hits, ties at the cut all kept, with names."""
    top = top_k_with_ties(career.where(F.col("hits").isNotNull()), [], "hits", k)
    names = people.select("playerid", "namefirst", "namelast")
    return top.join(names, "playerid", "left").select(
        "rank", "playerid", "hits", "ab", "batting_avg", "namefirst", "namelast")


def player_profiles(people: DataFrame, career: DataFrame) -> DataFrame:
    """One row per known player: biography plus career batting, NULL for non-batters."""
    c = career.select("playerid", "seasons", "hits", "hr", "batting_avg")
    return people.join(c, "playerid", "left").select(
        "playerid", full_name().alias("full_name"), "birthyear", "birthcountry", "bats", "throws",
        "debut", "finalgame", "seasons", "hits", "hr", "batting_avg")


def age_curve(totals: DataFrame, people: DataFrame) -> DataFrame:
    """Batting by player age (season minus birth year) across all seasons."""
    born = people.where(F.col("birthyear").isNotNull()).select("playerid", "birthyear")
    rows = totals.join(born, "playerid").withColumn(
        "age", (F.col("yearid") - F.col("birthyear")).cast("int"))
    agg = rows.groupBy("age").agg(F.count(F.lit(1)).alias("player_seasons"),
                                  F.sum("ab").alias("ab"), F.sum("hits").alias("hits"))
    return agg.select("age", "player_seasons", "ab", "hits", M.batting_avg().alias("batting_avg"))


def birth_country_summary(people: DataFrame, career: DataFrame) -> DataFrame:
    """Players and career production by trimmed birth country; NULL is its own row."""
    c = career.select("playerid", F.lit(1).alias("_batted"), "hits", "hr")
    rows = people.select("playerid", F.trim(F.col("birthcountry")).alias("birthcountry")).join(
        c, "playerid", "left")
    return rows.groupBy("birthcountry").agg(
        F.count(F.lit(1)).alias("players"), F.count("_batted").alias("batters"),
        F.sum("hits").alias("hits"), F.sum("hr").alias("hr"))


def debut_cohorts(career: DataFrame, final_season: int = 2016) -> DataFrame:
    """Cohorts by first batting season: size, mean seasons, mean span, still active."""
    return career.groupBy("first_year").agg(
        F.count(F.lit(1)).alias("players"),
        F.avg("seasons").alias("mean_seasons"),
        F.avg(F.col("last_year") - F.col("first_year") + 1).alias("mean_span"),
        F.count(F.when(F.col("last_year") == final_season, 1)).alias("still_active"),
    )


def hit_milestones(totals: DataFrame, milestones=(1000, 2000, 3000)) -> DataFrame:
    """The season each player's running hit total first reached each milestone."""
    w = Window.partitionBy("playerid").orderBy("yearid").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    running = totals.select("playerid", "yearid", F.sum(
        F.coalesce(F.col("hits"), F.lit(0))).over(w).alias("running_hits"))
    marks = running.withColumn("milestone", F.explode(F.array(*[F.lit(m) for m in milestones])))
    reached = marks.where(F.col("running_hits") >= F.col("milestone"))
    first = reached.groupBy("playerid", "milestone").agg(
        F.min(F.struct("yearid", "running_hits")).alias("f"))
    return first.select("playerid", F.col("milestone").cast("int").alias("milestone"),
                        "f.yearid", "f.running_hits")


def team_history(stints: DataFrame) -> DataFrame:
    """Each player's teams in order of play (yearid, stint), consecutive repeats dropped."""
    w = Window.partitionBy("playerid").orderBy("yearid", "stint")
    changes = stints.select("playerid", "yearid", "stint", "teamid",
                            F.lag("teamid").over(w).alias("_prev"))
    kept = changes.where(F.col("_prev").isNull() | (F.col("_prev") != F.col("teamid")))
    path = kept.groupBy("playerid").agg(
        F.sort_array(F.collect_list(F.struct("yearid", "stint", "teamid"))).alias("_p"))
    distinct = stints.groupBy("playerid").agg(F.count_distinct("teamid").alias("distinct_teams"))
    return path.select("playerid", F.col("_p.teamid").alias("teams")).join(distinct, "playerid")


def traded_players(stints: DataFrame) -> DataFrame:
    """Player-seasons with two or more distinct teams, teams in stint order."""
    agg = stints.groupBy("playerid", "yearid").agg(
        F.count_distinct("teamid").alias("n_teams"),
        F.count(F.lit(1)).alias("stints"),
        F.sort_array(F.collect_list(F.struct("stint", "teamid"))).alias("_p"),
    )
    return agg.where(F.col("n_teams") >= 2).select(
        "playerid", "yearid", "n_teams", "stints", F.col("_p.teamid").alias("team_path"))


def rolling_three_seasons(totals: DataFrame) -> DataFrame:
    """Batting average over each season and the two calendar seasons before it."""
    w = Window.partitionBy("playerid").orderBy("yearid").rangeBetween(-2, 0)
    rows = totals.select(
        "playerid", "yearid",
        F.count(F.lit(1)).over(w).alias("seasons_in_window"),
        F.sum("ab").over(w).alias("window_ab"),
        F.sum("hits").over(w).alias("window_hits"),
    )
    return rows.withColumn("rolling_avg", M.batting_avg("window_hits", "window_ab"))


def year_over_year(totals: DataFrame) -> DataFrame:
    """Change in batting average and home runs from the player's previous season played."""
    w = Window.partitionBy("playerid").orderBy("yearid")
    return totals.select(
        "playerid", "yearid",
        F.lag("yearid").over(w).alias("prev_year"),
        (F.col("batting_avg") - F.lag("batting_avg").over(w)).alias("avg_change"),
        (F.col("hr") - F.lag("hr").over(w)).alias("hr_change"),
    )


def season_leaders(totals: DataFrame, min_ab: int = 300, k: int = 10) -> DataFrame:
    """Top k batting averages of each season among hitters with ``min_ab`` at-bats."""
    q = totals.where((F.col("ab") >= min_ab) & F.col("batting_avg").isNotNull())
    return top_k_with_ties(q, ["yearid"], "batting_avg", k).select(
        "yearid", "rank", "playerid", "ab", "hits", "batting_avg")


def hr_leaders(totals: DataFrame, k: int = 5) -> DataFrame:
    """Top k home-run totals of each season, stints summed."""
    q = totals.where(F.col("hr") > 0)
    return top_k_with_ties(q, ["yearid"], "hr", k).select("yearid", "rank", "playerid", "hr", "ab")


def qualified_ops(complete: DataFrame, min_ab: int = 300) -> DataFrame:
    """Season rows with OPS whose keyed season has at least ``min_ab`` at-bats."""
    return complete.where(F.col("ops").isNotNull() & (F.col("ab") >= min_ab))


def ops_leaders(complete: DataFrame, min_ab: int = 300, k: int = 3) -> DataFrame:
    """Top k OPS seasons per season and league, with league-relative OPS."""
    q = qualified_ops(complete, min_ab).where(F.col("lgid").isNotNull())
    return top_k_with_ties(q, ["yearid", "lgid"], "ops", k).select(
        "yearid", "lgid", "rank", "playerid", "ops", "ops_plus")


def peak_ages(complete: DataFrame, people: DataFrame, min_ab: int = 300) -> DataFrame:
    """Each established hitter's best OPS season (earliest on ties) and age then."""
    q = qualified_ops(complete, min_ab)
    best = q.groupBy("playerid").agg(
        F.max(F.struct(F.col("ops"), (-F.col("yearid")).alias("neg_year"))).alias("b"))
    peak = best.select("playerid", (-F.col("b.neg_year")).cast("int").alias("peak_year"),
                       F.col("b.ops").alias("peak_ops"))
    born = people.select("playerid", "birthyear")
    return peak.join(born, "playerid", "left").select(
        "playerid", "peak_year", "peak_ops",
        (F.col("peak_year") - F.col("birthyear")).cast("int").alias("peak_age"))


def bats_hand_splits(totals: DataFrame, people: DataFrame) -> DataFrame:
    """Batting by batting hand and decade; a NULL hand is its own group."""
    rows = totals.join(people.select("playerid", "bats"), "playerid").withColumn(
        "decade", (F.col("yearid") - F.col("yearid") % 10).cast("int"))
    agg = rows.groupBy("decade", "bats").agg(
        F.count_distinct("playerid").alias("players"), F.count(F.lit(1)).alias("seasons"),
        F.sum("ab").alias("ab"), F.sum("hits").alias("hits"), F.sum("hr").alias("hr"))
    return agg.withColumn("batting_avg", M.batting_avg())


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _stints(spark, data_dir):
    return clean_stints(read_source(spark, data_dir, "batting"))


def _totals(spark, data_dir):
    return season_totals(_stints(spark, data_dir))


def _career(spark, data_dir):
    return career_batting(_stints(spark, data_dir))


def _complete(spark, data_dir):
    return with_all_rates(with_rates(keyed_seasons(spark, data_dir)))


def run_career_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return _career(spark, data_dir)


def run_career_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return career_leaders(_career(spark, data_dir), keyed_people(spark, data_dir))


def run_player_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return player_profiles(keyed_people(spark, data_dir), _career(spark, data_dir))


def run_age_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return age_curve(_totals(spark, data_dir), keyed_people(spark, data_dir))


def run_birth_country_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return birth_country_summary(keyed_people(spark, data_dir), _career(spark, data_dir))


def run_debut_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    return debut_cohorts(_career(spark, data_dir))


def run_hit_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    return hit_milestones(_totals(spark, data_dir))


def run_player_team_history(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_history(_stints(spark, data_dir))


def run_traded_players(spark: SparkSession, data_dir: str) -> DataFrame:
    return traded_players(_stints(spark, data_dir))


def run_rolling_three_season_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return rolling_three_seasons(_totals(spark, data_dir))


def run_year_over_year_change(spark: SparkSession, data_dir: str) -> DataFrame:
    return year_over_year(_totals(spark, data_dir))


def run_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_leaders(_totals(spark, data_dir))


def run_hr_leaders_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    return hr_leaders(_totals(spark, data_dir))


def run_ops_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return ops_leaders(_complete(spark, data_dir))


def run_player_peak_age(spark: SparkSession, data_dir: str) -> DataFrame:
    return peak_ages(_complete(spark, data_dir), keyed_people(spark, data_dir))


def run_bats_hand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    return bats_hand_splits(_totals(spark, data_dir), keyed_people(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

CAREER_BATTING_SQL = f"""
WITH c AS (
  SELECT playerid, min(yearid) AS first_year, max(yearid) AS last_year,
         count(DISTINCT yearid) AS seasons, sum(games) AS games, sum(ab) AS ab, sum(hits) AS hits,
         sum(doubles) AS doubles, sum(triples) AS triples, sum(hr) AS hr, sum(bb) AS bb,
         sum(hbp) AS hbp, sum(CASE WHEN yearid >= 1954 THEN sf END) AS sf_modern
  FROM ({CLEAN_STINTS_SQL}) GROUP BY playerid
)
SELECT *, hits / nullif(ab, 0) AS batting_avg,
       (hits + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS slg,
       (hits + bb + hbp) / nullif(ab + bb + hbp + coalesce(sf_modern, 0), 0) AS obp
FROM c
"""

CAREER_LEADERS_SQL = f"""
WITH c AS ({CAREER_BATTING_SQL}), p AS ({CLEAN_PEOPLE_SQL}),
r AS (SELECT *, rank() OVER (ORDER BY hits DESC) AS rank FROM c WHERE hits IS NOT NULL)
SELECT r.rank, r.playerid, r.hits, r.ab, r.batting_avg, p.namefirst, p.namelast
FROM r LEFT JOIN p USING (playerid) WHERE r.rank <= 100
"""

PLAYER_PROFILE_SQL = f"""
WITH c AS ({CAREER_BATTING_SQL}), p AS ({CLEAN_PEOPLE_SQL})
SELECT p.playerid, trim(p.namefirst) || ' ' || trim(p.namelast) AS full_name, p.birthyear,
       p.birthcountry, p.bats, p.throws, p.debut, p.finalgame, c.seasons, c.hits, c.hr,
       c.batting_avg
FROM p LEFT JOIN c USING (playerid)
"""

AGE_CURVE_SQL = f"""
WITH t AS ({SEASON_TOTALS_SQL}), p AS ({CLEAN_PEOPLE_SQL})
SELECT CAST(t.yearid - p.birthyear AS INTEGER) AS age, count(*) AS player_seasons,
       sum(t.ab) AS ab, sum(t.hits) AS hits, sum(t.hits) / nullif(sum(t.ab), 0) AS batting_avg
FROM t JOIN p USING (playerid) WHERE p.birthyear IS NOT NULL GROUP BY 1
"""

BIRTH_COUNTRY_SUMMARY_SQL = f"""
WITH c AS ({CAREER_BATTING_SQL}), p AS ({CLEAN_PEOPLE_SQL})
SELECT trim(p.birthcountry) AS birthcountry, count(*) AS players, count(c.playerid) AS batters,
       sum(c.hits) AS hits, sum(c.hr) AS hr
FROM p LEFT JOIN c USING (playerid) GROUP BY 1
"""

DEBUT_COHORTS_SQL = f"""
SELECT first_year, count(*) AS players, avg(seasons) AS mean_seasons,
       avg(last_year - first_year + 1) AS mean_span,
       count(*) FILTER (WHERE last_year = 2016) AS still_active
FROM ({CAREER_BATTING_SQL}) GROUP BY first_year
"""

HIT_MILESTONES_SQL = f"""
WITH r AS (
  SELECT playerid, yearid,
         sum(coalesce(hits, 0)) OVER (PARTITION BY playerid ORDER BY yearid) AS running_hits
  FROM ({SEASON_TOTALS_SQL})
), m AS (SELECT unnest([1000, 2000, 3000]) AS milestone)
SELECT playerid, CAST(milestone AS INTEGER) AS milestone, min(yearid) AS yearid,
       arg_min(running_hits, yearid) AS running_hits
FROM r JOIN m ON r.running_hits >= m.milestone GROUP BY playerid, milestone
"""

PLAYER_TEAM_HISTORY_SQL = f"""
WITH s AS ({CLEAN_STINTS_SQL}),
l AS (SELECT *, lag(teamid) OVER (PARTITION BY playerid ORDER BY yearid, stint) AS prev FROM s),
p AS (SELECT playerid, list(teamid ORDER BY yearid, stint) AS teams FROM l
      WHERE prev IS NULL OR prev <> teamid GROUP BY playerid),
d AS (SELECT playerid, count(DISTINCT teamid) AS distinct_teams FROM s GROUP BY playerid)
SELECT p.playerid, p.teams, d.distinct_teams FROM p JOIN d USING (playerid)
"""

TRADED_PLAYERS_SQL = f"""
SELECT playerid, yearid, count(DISTINCT teamid) AS n_teams, count(*) AS stints,
       list(teamid ORDER BY stint) AS team_path
FROM ({CLEAN_STINTS_SQL}) GROUP BY playerid, yearid HAVING count(DISTINCT teamid) >= 2
"""

ROLLING_THREE_SEASON_AVG_SQL = f"""
WITH t AS ({SEASON_TOTALS_SQL}),
w AS (
  SELECT a.playerid, a.yearid, count(*) AS seasons_in_window, sum(b.ab) AS window_ab,
         sum(b.hits) AS window_hits
  FROM t a JOIN t b ON a.playerid = b.playerid AND b.yearid BETWEEN a.yearid - 2 AND a.yearid
  GROUP BY a.playerid, a.yearid
)
SELECT *, window_hits / nullif(window_ab, 0) AS rolling_avg FROM w
"""

YEAR_OVER_YEAR_CHANGE_SQL = f"""
SELECT playerid, yearid, lag(yearid) OVER w AS prev_year,
       batting_avg - lag(batting_avg) OVER w AS avg_change, hr - lag(hr) OVER w AS hr_change
FROM ({SEASON_TOTALS_SQL}) WINDOW w AS (PARTITION BY playerid ORDER BY yearid)
"""

SEASON_LEADERS_SQL = f"""
SELECT * FROM (
  SELECT yearid, CAST(rank() OVER (PARTITION BY yearid ORDER BY batting_avg DESC) AS INTEGER) AS rank,
         playerid, ab, hits, batting_avg
  FROM ({SEASON_TOTALS_SQL}) WHERE ab >= 300 AND batting_avg IS NOT NULL
) WHERE rank <= 10
"""

HR_LEADERS_BY_SEASON_SQL = f"""
SELECT * FROM (
  SELECT yearid, CAST(rank() OVER (PARTITION BY yearid ORDER BY hr DESC) AS INTEGER) AS rank,
         playerid, hr, ab
  FROM ({SEASON_TOTALS_SQL}) WHERE hr > 0
) WHERE rank <= 5
"""

_QUALIFIED_OPS = f"""
SELECT m.*, s.ab FROM ({COMPLETE_SEASON_METRICS_SQL}) m
JOIN ({LATEST_BY_KEY_SQL}) s USING (playerid, yearid)
WHERE m.ops IS NOT NULL AND s.ab >= 300
"""

OPS_LEADERS_SQL = f"""
SELECT * FROM (
  SELECT yearid, lgid,
         CAST(rank() OVER (PARTITION BY yearid, lgid ORDER BY ops DESC) AS INTEGER) AS rank,
         playerid, ops, ops_plus
  FROM ({_QUALIFIED_OPS}) WHERE lgid IS NOT NULL
) WHERE rank <= 3
"""

PLAYER_PEAK_AGE_SQL = f"""
WITH q AS ({_QUALIFIED_OPS}),
b AS (SELECT * FROM q QUALIFY row_number() OVER (PARTITION BY playerid ORDER BY ops DESC, yearid) = 1)
SELECT b.playerid, b.yearid AS peak_year, b.ops AS peak_ops,
       CAST(b.yearid - p.birthyear AS INTEGER) AS peak_age
FROM b LEFT JOIN ({CLEAN_PEOPLE_SQL}) p USING (playerid)
"""

BATS_HAND_SPLITS_SQL = f"""
WITH t AS ({SEASON_TOTALS_SQL}), p AS ({CLEAN_PEOPLE_SQL})
SELECT CAST(t.yearid - t.yearid % 10 AS INTEGER) AS decade, p.bats,
       count(DISTINCT t.playerid) AS players, count(*) AS seasons, sum(t.ab) AS ab,
       sum(t.hits) AS hits, sum(t.hr) AS hr, sum(t.hits) / nullif(sum(t.ab), 0) AS batting_avg
FROM t JOIN p USING (playerid) GROUP BY 1, 2
"""
