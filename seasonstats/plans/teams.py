"""Team, league and franchise views of the clean stints.

Team-season groups can be very uneven (one team code carries a large share
of all rows), so every team view is a grouped aggregate that combines
partially in each map task before the shuffle; distinct counts go through
Spark's two-level distinct aggregation, which first spreads a hot team over
its players. The team-season and franchise tables are small and fixed in
size; AQE broadcasts them once their runtime size is known.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.operators.graph import connected_components
from seasonstats.operators.ranking import top_k_with_ties
from seasonstats.plans.seasons import CLEAN_STINTS_SQL, clean_stints
from seasonstats.schemas import SACRIFICE_FLY_ERA
from seasonstats.sources.tables import read_source

def _modern():
    return F.col("yearid") >= SACRIFICE_FLY_ERA


def _batting_sums(*extra):
    return [
        *extra,
        M.sum_or_null("ab").alias("ab"), M.sum_or_null("hits").alias("hits"),
        M.sum_or_null("doubles").alias("doubles"), M.sum_or_null("triples").alias("triples"),
        M.sum_or_null("hr").alias("hr"), M.sum_or_null("bb").alias("bb"),
        M.sum_or_null("hbp").alias("hbp"),
        M.sum_or_null(F.when(_modern(), F.col("sf"))).alias("sf"),
    ]


def _rates():
    return [M.batting_avg().alias("batting_avg"), M.slg().alias("slg"), M.obp().alias("obp")]


def team_season_batting(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Team batting totals and rates per (teamid, yearid), with league and name."""
    agg = stints.groupBy("teamid", "yearid").agg(*_batting_sums(
        F.count_distinct("playerid").alias("players"), F.count(F.lit(1)).alias("stints")))
    t = teams.select("teamid", "yearid", "lgid", "name")
    return agg.join(t, ["teamid", "yearid"], "left").select(
        "teamid", "yearid", "lgid", "name", "players", "stints", "ab", "hits", "doubles",
        "triples", "hr", "bb", "hbp", "sf", *_rates())


def league_season_averages(stints: DataFrame) -> DataFrame:
    """League totals and rates per (yearid, lgid): the league-relative baseline."""
    agg = stints.where(F.col("lgid").isNotNull()).groupBy("yearid", "lgid").agg(*_batting_sums(
        F.count_distinct("teamid").alias("teams"), F.count_distinct("playerid").alias("players")))
    return agg.select("yearid", "lgid", "teams", "players", "ab", "hits", "hr", "bb", *_rates())


def franchise_batting_totals(stints: DataFrame, teams: DataFrame, franchises: DataFrame) -> DataFrame:
    """All-time batting per franchise, following team codes through relocations."""
    rows = stints.join(teams.select("teamid", "yearid", "franchid"), ["teamid", "yearid"])
    agg = rows.groupBy("franchid").agg(
        F.min("yearid").alias("first_year"), F.max("yearid").alias("last_year"),
        F.count_distinct("yearid").alias("seasons"), F.count_distinct("teamid").alias("team_codes"),
        F.count_distinct("playerid").alias("players"),
        M.sum_or_null("ab").alias("ab"), M.sum_or_null("hits").alias("hits"),
        M.sum_or_null("hr").alias("hr"))
    f = franchises.select("franchid", "franchname", "active")
    return agg.join(f, "franchid", "left").select(
        "franchid", "franchname", "active", "first_year", "last_year", "seasons", "team_codes",
        "players", "ab", "hits", "hr", M.batting_avg().alias("batting_avg"))


def franchise_season_leaders(stints: DataFrame, teams: DataFrame, franchises: DataFrame) -> DataFrame:
    """Top five hitters of each franchise and season by hits, ties at the cut included.

    A franchise's hits count whichever of its team codes a stint carries.
    """
    rows = stints.join(teams.select("teamid", "yearid", "franchid"), ["teamid", "yearid"])
    sums = rows.groupBy("franchid", "yearid", "playerid").agg(
        M.sum_or_null("hits").alias("hits"), M.sum_or_null("ab").alias("ab"))
    top = top_k_with_ties(sums.where(F.col("hits") > 0), ["franchid", "yearid"], "hits", 5)
    return top.join(franchises.select("franchid", "franchname"), "franchid", "left").select(
        "franchid", "yearid", "rank", "playerid", "franchname", "hits", "ab",
        M.batting_avg().alias("batting_avg"))


def batting_subtotals(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Totals by league, franchise and decade, with every subtotal and the grand total.

    ``by_league``, ``by_franchise`` and ``by_decade`` say what a row is split by;
    a null league or franchise is a value of its own. A player counts once in each
    row. In each of the eight choices, the first of a player's parts with the same
    values is marked. The marks add up like the totals, so only a row per league,
    franchise and decade is left when the subtotals are made.
    """
    rows = stints.select("playerid", "teamid", "yearid", "lgid", "ab", "hits", "hr").join(
        teams.select("teamid", "yearid", "franchid"), ["teamid", "yearid"], "left")
    split, sums = ["lgid", "franchid", "decade"], ["ab", "hits", "hr"]
    parts = rows.withColumn("decade", (F.floor(F.col("yearid") / 10) * 10).cast("int")).groupBy(
        *split, "playerid").agg(*[M.sum_or_null(c).alias(c) for c in sums])
    # Numbered as grouping_id() does: a bit is set where the column is not split by.
    choices = [[c for bit, c in zip((4, 2, 1), split) if not number & bit] for number in range(8)]

    def values(part: Column, choice: list[str]) -> Column:
        return F.struct(F.lit(0).alias("all"), *[part[c].alias(c) for c in choice])

    def all_values(choice: list[str]) -> Column:
        return F.transform("_parts", lambda part: values(part, choice))

    def marked(part: Column, i: Column) -> Column:
        # Stints without a player count in the totals alone.
        return F.struct(*[part[c].alias(c) for c in split + sums], *[
            F.when(F.col("playerid").isNull(), 0).otherwise(
                (F.array_position(f"_values{n}", values(part, choice)) == i + 1).cast("int")).alias(f"_first{n}")
            for n, choice in enumerate(choices)])

    firsts = [f"_first{n}" for n in range(len(choices))]
    players = parts.groupBy("playerid").agg(F.collect_list(F.struct(*split, *sums)).alias("_parts")).select(
        "playerid", "_parts", *[all_values(choice).alias(f"_values{n}") for n, choice in enumerate(choices)]).select(
        F.inline(F.transform("_parts", marked)))
    totals = players.groupBy(*split).agg(*[F.sum(c).alias(c) for c in sums + firsts])
    return totals.cube(*split).agg(
        *[(F.grouping(c) == 0).alias(f"by_{name}") for c, name in zip(split, ("league", "franchise", "decade"))],
        F.grouping_id().alias("_choice"), *[F.sum(c).alias(c) for c in sums + firsts]).select(
        "by_league", "by_franchise", "by_decade", *split,
        F.element_at(F.array(*firsts), (F.col("_choice") + 1).cast("int")).alias("players"), *sums,
        M.batting_avg().alias("batting_avg"))


def talent_flow(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Franchises ranked by the hitters who move to them; a move from a sought-after franchise counts for more.

    A move between franchises weighs the hits of the stint left behind. A
    franchise passes 85 % of its score on along its moves, in proportion to their
    weight, or evenly to all if nobody left it; the rest is shared evenly. Spark
    sums the moves; what is left has a row per pair of franchises at most, and
    one task iterates over it until the scores stand still.
    """
    rows = stints.join(teams.select("teamid", "yearid", "franchid").dropna(), ["teamid", "yearid"])
    career = Window.partitionBy("playerid").orderBy("yearid", "stint")
    moves = rows.select("franchid", F.lead("franchid").over(career).alias("next"),
                        F.greatest(F.coalesce(F.col("hits").cast("long"), F.lit(0)), F.lit(0)).alias("hits"))
    # Stints with the same franchise next, or none, keep the franchise in the table.
    weights = moves.groupBy("franchid", "next").agg(F.sum("hits").alias("hits"))

    def rank(flow: pd.DataFrame) -> pd.DataFrame:
        names = sorted(set(flow["franchid"]))
        place = {name: i for i, name in enumerate(names)}
        flow = flow[flow["next"].notna() & (flow["next"] != flow["franchid"])]
        source, target = flow["franchid"].map(place).to_numpy(int), flow["next"].map(place).to_numpy(int)
        hits, n = flow["hits"].to_numpy(), len(names)
        lost = np.bincount(source, hits, n)
        share = hits / np.where(lost > 0, lost, 1)[source]
        score, before = np.full(n, 1 / n), np.zeros(n)
        for _ in range(300):  # each step leaves at most 85 % of the error
            if np.array_equal(score, before):
                break
            before = score
            score = 0.15 / n + 0.85 * (score[lost == 0].sum() / n + np.bincount(target, score[source] * share, n))
        return pd.DataFrame({"franchid": names, "hits_in": np.bincount(target, hits, n).astype(int),
                             "hits_out": lost.astype(int), "score": score})

    return weights.groupBy().applyInPandas(rank, "franchid string, hits_in long, hits_out long, score double")


def franchise_relocations(teams: DataFrame, franchises: DataFrame) -> DataFrame:
    """The team codes each franchise used, numbered by first season then code."""
    spans = teams.groupBy("franchid", "teamid").agg(
        F.min("yearid").alias("first_year"), F.max("yearid").alias("last_year"))
    w = Window.partitionBy("franchid").orderBy("first_year", "teamid")
    seq = spans.withColumn("seq", F.row_number().over(w).cast("int"))
    return seq.join(franchises.select("franchid", "franchname"), "franchid", "left").select(
        "franchid", "franchname", "seq", "teamid", "first_year", "last_year")


def roster_turnover(stints: DataFrame) -> DataFrame:
    """Per team-season, how many players were on the same team the season before."""
    rosters = stints.select("teamid", "yearid", "playerid").distinct()
    prior = rosters.select("teamid", (F.col("yearid") + 1).alias("yearid"), "playerid",
                           F.lit(1).alias("_was"))
    had_prior = rosters.select("teamid", (F.col("yearid") + 1).alias("yearid")).distinct()
    joined = rosters.join(had_prior, ["teamid", "yearid"], "left_semi").join(
        prior, ["teamid", "yearid", "playerid"], "left")
    agg = joined.groupBy("teamid", "yearid").agg(
        F.count(F.lit(1)).alias("players"), F.count("_was").alias("returning"))
    return agg.withColumn("returning_share", F.col("returning") / F.col("players"))


def win_batting_correlation(team_batting: DataFrame, teams: DataFrame) -> DataFrame:
    """Per decade, Pearson correlation of team on-base percentage and winning percentage."""
    wl = teams.where((F.col("w") + F.col("l")) > 0).select(
        "teamid", "yearid", (F.col("w") / (F.col("w") + F.col("l"))).alias("win_pct"))
    rows = team_batting.where(F.col("obp").isNotNull()).join(wl, ["teamid", "yearid"]).withColumn(
        "decade", (F.col("yearid") - F.col("yearid") % 10).cast("int"))
    agg = rows.groupBy("decade").agg(
        F.count(F.lit(1)).alias("n"), F.covar_pop("obp", "win_pct").alias("_both"),
        (F.var_pop("obp") * F.var_pop("win_pct")).alias("_own"))
    # Spark's corr fails on a constant column under ANSI mode.
    r = F.try_divide(F.col("_both"), F.sqrt("_own"))
    return agg.select("decade", "n", F.when(F.col("n") >= 3, r).alias("correlation"))


def team_league_check(stints: DataFrame, teams: DataFrame) -> DataFrame:
    """Clean stints whose team-season is unknown or whose league is missing or differs."""
    t = teams.select("teamid", "yearid", F.col("lgid").alias("team_lgid"), F.lit(1).alias("_known"))
    rows = stints.select("playerid", "yearid", "stint", "teamid", "lgid").join(
        t, ["teamid", "yearid"], "left")
    issue = (F.when(F.col("_known").isNull(), F.lit("unknown_team"))
             .when(F.col("lgid").isNull(), F.lit("league_missing"))
             .when(~F.col("lgid").eqNullSafe(F.col("team_lgid")), F.lit("league_mismatch")))
    return rows.withColumn("issue", issue).where(F.col("issue").isNotNull()).select(
        "playerid", "yearid", "stint", "teamid", "lgid", "team_lgid", "issue")


def teammate_components(stints: DataFrame) -> DataFrame:
    """Team codes grouped into components linked by players shared within a season.

    A player-season with several teams links each of them to the smallest
    one (a star, not every pair), which keeps the same components with one
    edge per extra team. Edges repeat across players and collapse to the
    distinct team pairs before the iterative component search.
    """
    per_season = stints.groupBy("playerid", "yearid").agg(F.min("teamid").alias("hub"))
    edges = stints.join(per_season, ["playerid", "yearid"]).where(
        F.col("teamid") != F.col("hub")).select(F.col("teamid").alias("src"),
                                                F.col("hub").alias("dst")).distinct()
    nodes = stints.select(F.col("teamid").alias("node")).distinct()
    cc = connected_components(nodes, edges)
    return cc.select(F.col("node").alias("teamid"), "component", "component_size")


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _stints(spark, data_dir):
    return clean_stints(read_source(spark, data_dir, "batting"))


def run_team_season_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_season_batting(_stints(spark, data_dir), read_source(spark, data_dir, "teams"))


def run_league_season_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    return league_season_averages(_stints(spark, data_dir))


def run_franchise_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return franchise_batting_totals(_stints(spark, data_dir), read_source(spark, data_dir, "teams"),
                                    read_source(spark, data_dir, "franchises"))


def run_franchise_season_leaders(spark: SparkSession, data_dir: str) -> DataFrame:
    return franchise_season_leaders(_stints(spark, data_dir), read_source(spark, data_dir, "teams"),
                                    read_source(spark, data_dir, "franchises"))


def run_batting_subtotals(spark: SparkSession, data_dir: str) -> DataFrame:
    return batting_subtotals(clean_stints(read_source(spark, data_dir, "batting")), read_source(spark, data_dir, "teams"))


def run_franchise_talent_flow(spark: SparkSession, data_dir: str) -> DataFrame:
    return talent_flow(clean_stints(read_source(spark, data_dir, "batting")), read_source(spark, data_dir, "teams"))


def run_franchise_relocations(spark: SparkSession, data_dir: str) -> DataFrame:
    return franchise_relocations(read_source(spark, data_dir, "teams"),
                                 read_source(spark, data_dir, "franchises"))


def run_team_roster_turnover(spark: SparkSession, data_dir: str) -> DataFrame:
    return roster_turnover(_stints(spark, data_dir))


def run_team_win_batting_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    teams = read_source(spark, data_dir, "teams")
    return win_batting_correlation(team_season_batting(_stints(spark, data_dir), teams), teams)


def run_team_league_check(spark: SparkSession, data_dir: str) -> DataFrame:
    return team_league_check(_stints(spark, data_dir), read_source(spark, data_dir, "teams"))


def run_teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    return teammate_components(_stints(spark, data_dir))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

_SUMS = """sum(ab) AS ab, sum(hits) AS hits, sum(doubles) AS doubles, sum(triples) AS triples,
  sum(hr) AS hr, sum(bb) AS bb, sum(hbp) AS hbp, sum(CASE WHEN yearid >= 1954 THEN sf END) AS sf"""
_RATES = """hits / nullif(ab, 0) AS batting_avg,
  (hits + doubles + 2 * triples + 3 * hr) / nullif(ab, 0) AS slg,
  CASE WHEN yearid >= 1954 THEN (hits + bb + hbp) / nullif(ab + bb + hbp + sf, 0)
       ELSE (hits + bb + hbp) / nullif(ab + bb + hbp, 0) END AS obp"""

TEAM_SEASON_BATTING_SQL = f"""
WITH a AS (
  SELECT teamid, yearid, count(DISTINCT playerid) AS players, count(*) AS stints, {_SUMS}
  FROM ({CLEAN_STINTS_SQL}) GROUP BY teamid, yearid
)
SELECT a.teamid, a.yearid, t.lgid, t.name, a.players, a.stints, a.ab, a.hits, a.doubles,
       a.triples, a.hr, a.bb, a.hbp, a.sf,
       a.hits / nullif(a.ab, 0) AS batting_avg,
       (a.hits + a.doubles + 2 * a.triples + 3 * a.hr) / nullif(a.ab, 0) AS slg,
       CASE WHEN a.yearid >= 1954 THEN (a.hits + a.bb + a.hbp) / nullif(a.ab + a.bb + a.hbp + a.sf, 0)
            ELSE (a.hits + a.bb + a.hbp) / nullif(a.ab + a.bb + a.hbp, 0) END AS obp
FROM a LEFT JOIN teams t USING (teamid, yearid)
"""

LEAGUE_SEASON_AVERAGES_SQL = f"""
WITH a AS (
  SELECT yearid, lgid, count(DISTINCT teamid) AS teams, count(DISTINCT playerid) AS players, {_SUMS}
  FROM ({CLEAN_STINTS_SQL}) WHERE lgid IS NOT NULL GROUP BY yearid, lgid
)
SELECT yearid, lgid, teams, players, ab, hits, hr, bb, {_RATES} FROM a
"""

FRANCHISE_BATTING_TOTALS_SQL = f"""
WITH a AS (
  SELECT t.franchid, min(s.yearid) AS first_year, max(s.yearid) AS last_year,
         count(DISTINCT s.yearid) AS seasons, count(DISTINCT s.teamid) AS team_codes,
         count(DISTINCT s.playerid) AS players, sum(s.ab) AS ab, sum(s.hits) AS hits, sum(s.hr) AS hr
  FROM ({CLEAN_STINTS_SQL}) s JOIN teams t USING (teamid, yearid) GROUP BY t.franchid
)
SELECT a.franchid, f.franchname, f.active, a.first_year, a.last_year, a.seasons, a.team_codes,
       a.players, a.ab, a.hits, a.hr, a.hits / nullif(a.ab, 0) AS batting_avg
FROM a LEFT JOIN franchises f USING (franchid)
"""

BATTING_SUBTOTALS_SQL = f"""
WITH s AS (
  SELECT s.playerid, s.lgid, t.franchid, s.yearid // 10 * 10 AS decade, s.ab, s.hits, s.hr
  FROM ({CLEAN_STINTS_SQL}) s LEFT JOIN teams t ON s.teamid = t.teamid AND s.yearid = t.yearid
)
SELECT grouping(lgid) = 0 AS by_league, grouping(franchid) = 0 AS by_franchise, grouping(decade) = 0 AS by_decade,
       lgid, franchid, decade, count(DISTINCT playerid) AS players, sum(ab) AS ab, sum(hits) AS hits, sum(hr) AS hr,
       sum(hits) / nullif(sum(ab), 0) AS batting_avg
FROM s GROUP BY CUBE (lgid, franchid, decade)
"""

FRANCHISE_RELOCATIONS_SQL = """
WITH s AS (SELECT franchid, teamid, min(yearid) AS first_year, max(yearid) AS last_year
           FROM teams GROUP BY franchid, teamid)
SELECT s.franchid, f.franchname,
       CAST(row_number() OVER (PARTITION BY s.franchid ORDER BY s.first_year, s.teamid) AS INTEGER) AS seq,
       s.teamid, s.first_year, s.last_year
FROM s LEFT JOIN franchises f USING (franchid)
"""

TEAM_ROSTER_TURNOVER_SQL = f"""
WITH r AS (SELECT DISTINCT teamid, yearid, playerid FROM ({CLEAN_STINTS_SQL})),
a AS (
  SELECT r.teamid, r.yearid, count(*) AS players, count(p.playerid) AS "returning"
  FROM r LEFT JOIN r p ON p.teamid = r.teamid AND p.yearid = r.yearid - 1 AND p.playerid = r.playerid
  WHERE EXISTS (SELECT 1 FROM r q WHERE q.teamid = r.teamid AND q.yearid = r.yearid - 1)
  GROUP BY r.teamid, r.yearid
)
SELECT *, "returning" / players AS returning_share FROM a
"""

TEAM_WIN_BATTING_CORRELATION_SQL = f"""
WITH b AS ({TEAM_SEASON_BATTING_SQL}),
j AS (
  SELECT CAST(b.yearid - b.yearid % 10 AS INTEGER) AS decade, b.obp, t.w / (t.w + t.l) AS win_pct
  FROM b JOIN teams t USING (teamid, yearid) WHERE b.obp IS NOT NULL AND t.w + t.l > 0
)
SELECT decade, count(*) AS n,
       CASE WHEN count(*) >= 3 AND var_pop(obp) > 0 AND var_pop(win_pct) > 0
            THEN corr(obp, win_pct) END AS correlation
FROM j GROUP BY decade
"""

TEAM_LEAGUE_CHECK_SQL = f"""
WITH j AS (
  SELECT s.playerid, s.yearid, s.stint, s.teamid, s.lgid, t.lgid AS team_lgid,
         t.teamid IS NOT NULL AS known
  FROM ({CLEAN_STINTS_SQL}) s LEFT JOIN teams t USING (teamid, yearid)
)
SELECT playerid, yearid, stint, teamid, lgid, team_lgid,
       CASE WHEN NOT known THEN 'unknown_team' WHEN lgid IS NULL THEN 'league_missing'
            ELSE 'league_mismatch' END AS issue
FROM j WHERE NOT known OR lgid IS NULL OR lgid IS DISTINCT FROM team_lgid
"""

TEAMMATE_COMPONENTS_SQL = f"""
WITH RECURSIVE s AS ({CLEAN_STINTS_SQL}),
e AS (SELECT DISTINCT a.teamid AS x, b.teamid AS y FROM s a JOIN s b USING (playerid, yearid)),
r(node, reach) AS (SELECT x, y FROM e UNION SELECT r.node, e.y FROM r JOIN e ON r.reach = e.x),
c AS (SELECT node AS teamid, min(reach) AS component FROM r GROUP BY node)
SELECT teamid, component, count(*) OVER (PARTITION BY component) AS component_size FROM c
"""

FRANCHISE_SEASON_LEADERS_SQL = f"""
WITH s AS (
  SELECT t.franchid, yearid, b.playerid, sum(b.hits) AS hits, sum(b.ab) AS ab
  FROM ({CLEAN_STINTS_SQL}) b JOIN teams t USING (teamid, yearid)
  GROUP BY ALL HAVING sum(b.hits) > 0
)
SELECT s.franchid, yearid, rank() OVER (PARTITION BY s.franchid, yearid ORDER BY hits DESC) AS rank,
       playerid, f.franchname, hits, ab, hits / nullif(ab, 0) AS batting_avg
FROM s LEFT JOIN franchises f ON f.franchid = s.franchid
QUALIFY rank <= 5
"""
