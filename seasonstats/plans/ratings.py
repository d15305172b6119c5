"""Hitters compared across parks, eras and run environments, and the season records.

Batting figures depend on where and when they were made. These jobs set them
beside the league's level and the park's effect, estimate how hard each league
and season was to hit in, and learn what each kind of hit is worth in runs.
"""

from __future__ import annotations

from fractions import Fraction

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.plans.seasons import (
    CLEAN_STINTS_SQL, LATEST_BY_KEY_SQL, SEASON_TOTALS_SQL, clean_stints, season_totals,
)
from seasonstats.plans.teams import LEAGUE_SEASON_AVERAGES_SQL, league_season_averages
from seasonstats.schemas import SEASON_KEY
from seasonstats.session import materialize, new_location
from seasonstats.sources.tables import read_source, write_table

RECORD_STATS = ["hits", "doubles", "triples", "hr", "bb"]
RUN_EVENTS = ["singles", "doubles", "triples", "hr", "bb", "outs"]

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def park_adjusted_ops_plus(stints: DataFrame, parks: DataFrame) -> DataFrame:
    """OPS+ of every player-season against its league, corrected for the parks played in.

    ``ops_plus = 100 * (obp / lg_obp + slg / lg_slg - 1) / (park_factor / 100)``.
    The park factor averages the batters' factor of the season's teams by
    at-bats. It is NULL when one of them has none. ``stints`` should be a stored
    table, since it is read three times.
    """
    batted = F.col("ab") > 0
    at_bats = F.when(batted, F.col("ab").cast("bigint"))
    where = stints.select(*SEASON_KEY, "stint", "teamid", "lgid", "ab").join(
        parks.select("teamid", "yearid", "bpf"), ["teamid", "yearid"], "left")
    surroundings = where.groupBy(*SEASON_KEY).agg(
        F.max_by("lgid", "stint").alias("lgid"),
        F.count(F.when(batted & F.col("bpf").isNull(), 1)).alias("_unknown"),
        F.try_divide(F.sum(at_bats * F.col("bpf")), F.sum(at_bats)).alias("_factor"))
    league = materialize(league_season_averages(stints).select(
        "yearid", "lgid", F.col("obp").alias("lg_obp"), F.col("slg").alias("lg_slg")), "league_levels")
    rows = season_totals(stints).select(*SEASON_KEY, "obp", "slg").join(surroundings, SEASON_KEY).join(
        league, ["yearid", "lgid"], "left").withColumn(
        "park_factor", F.when(F.col("_unknown") == 0, F.col("_factor")).cast("double"))
    relative = F.try_divide("obp", "lg_obp") + F.try_divide("slg", "lg_slg") - 1
    return rows.select(*SEASON_KEY, "lgid", "obp", "slg", "park_factor",
                       F.try_divide(100 * relative, F.col("park_factor") / 100).alias("ops_plus"))


def record_progression(totals: DataFrame) -> DataFrame:
    """Every season in which a single-season record rose, with all players who reached it.

    The best total per season is a partial aggregate, so only one row per
    season and figure goes through the window that compares it with earlier
    ones. ``totals`` should be a stored table, since it is read twice.
    """
    long = totals.unpivot(SEASON_KEY, RECORD_STATS, "stat", "record").where(F.col("record") > 0)
    earlier = Window.partitionBy("stat").orderBy("yearid").rowsBetween(Window.unboundedPreceding, -1)
    best = long.groupBy("stat", "yearid").agg(F.max("record").alias("record")).withColumn(
        "previous", F.max("record").over(earlier))
    raised = best.where(F.col("previous").isNull() | (F.col("record") > F.col("previous")))
    return long.join(materialize(raised, "raised_records"), ["stat", "yearid", "record"]).select(
        "stat", "yearid", "playerid", "record", "previous")


def _with_events(df: DataFrame) -> DataFrame:
    return df.withColumns({"singles": M.singles(), "outs": F.col("ab") - F.col("hits")})


def least_squares(products: list[list[int]], targets: list[int]) -> list[Fraction] | None:
    """Solve the normal equations exactly; None when they have more than one solution."""
    rows = [[Fraction(v) for v in [*line, target]] for line, target in zip(products, targets)]
    for i in range(len(rows)):
        pivot = next((r for r in range(i, len(rows)) if rows[r][i]), None)
        if pivot is None:
            return None
        rows[i], rows[pivot] = rows[pivot], rows[i]
        rows[i] = [v / rows[i][i] for v in rows[i]]
        for r in range(len(rows)):
            if r != i:
                rows[r] = [v - rows[r][i] * w for v, w in zip(rows[r], rows[i])]
    return [line[-1] for line in rows]


def event_run_values(stints: DataFrame) -> DataFrame:
    """Runs that each batting event is worth, fitted to the totals of all team-seasons.

    Least squares without a constant term. Spark sums the products of the event
    counts exactly; only those 27 sums reach the Spark driver, where a small
    exact solve finds the values, or finds that they aren't determined. They are
    NULL in that case. Returns ``event, value``.
    """
    columns = ["runs", "hits", "doubles", "triples", "hr", "bb", "ab"]
    teams = _with_events(stints.groupBy("teamid", "yearid").agg(
        *[M.sum_or_null(c).alias(c) for c in columns]).dropna(subset=columns))
    exact = {c: F.col(c).cast("decimal(18,0)") for c in [*RUN_EVENTS, "runs"]}
    pairs = [(a, b) for i, a in enumerate(RUN_EVENTS) for b in [*RUN_EVENTS[i:], "runs"]]
    sums = teams.agg(*[F.coalesce(F.sum(exact[a] * exact[b]), F.lit(0)).alias(f"{a}_{b}") for a, b in pairs]).first()
    total = {(a, b): int(sums[f"{a}_{b}"]) for a, b in pairs}
    values = least_squares([[total.get((a, b), total.get((b, a))) for b in RUN_EVENTS] for a in RUN_EVENTS],
                           [total[a, "runs"] for a in RUN_EVENTS]) or [None] * len(RUN_EVENTS)
    return stints.sparkSession.createDataFrame(
        [(e, None if v is None else float(v)) for e, v in zip(RUN_EVENTS, values)], "event string, value double")


def player_run_values(totals: DataFrame, event_values: DataFrame) -> DataFrame:
    """Runs that each player-season's batting was worth; NULL when a count it uses is."""
    value = {r["event"]: r["value"] for r in event_values.collect()}
    runs = sum((F.col(e) * F.lit(value[e]).cast("double") for e in RUN_EVENTS), F.lit(0.0))
    return _with_events(totals).select(*SEASON_KEY, runs.alias("run_value"))


def _connected(linked: np.ndarray) -> np.ndarray:
    """The number of each node's connected group, from a symmetric matrix of links."""
    group = np.full(len(linked), -1)
    for start in range(len(linked)):
        if group[start] < 0:
            reached = np.zeros(len(linked), bool)
            reached[start] = True
            while True:
                wider = reached | linked[reached].any(axis=0)
                if (wider == reached).all():
                    break
                reached = wider
            group[reached] = start
    return group


def league_season_levels(careers: DataFrame) -> DataFrame:
    """How much each league-season raised batting averages: ``yearid, lgid, level, league_group``.

    Averages are modelled as a player's level plus a league-season's, weighted
    by at-bats. Spark removes the players from the equations, which leaves one
    unknown per league-season. Their number is bounded by the calendar and the
    leagues, however many players there are, so that the Spark driver can solve for
    them. Within each group of linked league-seasons the weighted mean is 0.
    """
    spell = F.explode("spells")
    crossed = careers.select("spells", "ab", "hits", spell.alias("a")).select(
        "a", "ab", "hits", spell.alias("b"))
    both = F.col("a.ab") * (F.col("b.ab") / F.col("ab"))
    same = (F.col("a.yearid") == F.col("b.yearid")) & (F.col("a.lgid") == F.col("b.lgid"))
    sums = crossed.groupBy(F.col("a.yearid").alias("year_a"), F.col("a.lgid").alias("league_a"),
                           F.col("b.yearid").alias("year_b"), F.col("b.lgid").alias("league_b")).agg(
        F.sum(both).alias("shared"), F.sum(F.when(same, F.col("a.ab"))).alias("ab"),
        F.sum(F.when(same, F.col("a.hits") - F.col("a.ab") * (F.col("hits") / F.col("ab")))).alias("excess"))
    rows = sums.collect()
    seasons = sorted({(r["year_a"], r["league_a"]) for r in rows})
    at = {s: i for i, s in enumerate(seasons)}
    shared = np.zeros((len(seasons), len(seasons)))
    weight, excess = np.zeros(len(seasons)), np.zeros(len(seasons))
    for r in rows:
        i, j = at[r["year_a"], r["league_a"]], at[r["year_b"], r["league_b"]]
        shared[i, j] = r["shared"]
        if i == j:
            weight[i], excess[i] = r["ab"], r["excess"]
    group = _connected(shared > 0)
    # Adding this product fixes each group's free constant at a weighted mean of 0.
    member = (group[:, None] == group[None, :]) * np.outer(weight, weight)
    per_group = np.array([weight[group == g].sum() for g in group])
    levels = np.linalg.solve(np.diag(weight) - shared + member / per_group, excess) if seasons else []
    return careers.sparkSession.createDataFrame(
        [(y, lg, float(v), int(g)) for (y, lg), v, g in zip(seasons, levels, group)],
        "yearid int, lgid string, level double, league_group int")


def hitter_careers(stints: DataFrame) -> DataFrame:
    """Per player: at-bats, hits and their split by league-season (at most one entry for each)."""
    valid = F.col("lgid").isNotNull() & (F.col("ab") > 0) & F.col("hits").between(0, F.col("ab"))
    spells = stints.where(valid).groupBy("playerid", "yearid", "lgid").agg(
        M.sum_or_null("ab").alias("ab"), M.sum_or_null("hits").alias("hits"))
    return spells.groupBy("playerid").agg(
        F.sum("ab").alias("ab"), F.sum("hits").alias("hits"),
        F.collect_list(F.struct("yearid", "lgid", "ab", "hits")).alias("spells"))


def era_neutral_averages(careers: DataFrame, levels: DataFrame) -> DataFrame:
    """Each player's batting level with the difficulty of the league-seasons taken out.

    Only players of one group, named by its smallest playerid, are comparable:
    no player links one group's leagues with another's.
    """
    spells = careers.select("playerid", F.col("ab").alias("_ab"), F.col("hits").alias("_hits"), F.inline("spells"))
    players = spells.join(levels, ["yearid", "lgid"]).groupBy("playerid", "_ab", "_hits").agg(
        F.sum(F.col("ab") * F.col("level")).alias("_expected"), F.min("league_group").alias("league_group"))
    players = materialize(players, "player_levels")
    groups = materialize(players.groupBy("league_group").agg(F.min("playerid").alias("group_id")), "player_groups")
    return players.join(groups, "league_group").select(
        "playerid", "group_id", F.col("_ab").alias("ab"), F.col("_hits").alias("hits"),
        ((F.col("_hits") - F.col("_expected")) / F.col("_ab")).alias("neutral_avg"))


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _stored_stints(spark, data_dir):
    return materialize(clean_stints(read_source(spark, data_dir, "batting")), "clean_stints")


def run_park_adjusted_ops_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    return park_adjusted_ops_plus(_stored_stints(spark, data_dir), read_source(spark, data_dir, "park_factors"))


def run_season_record_progression(spark: SparkSession, data_dir: str) -> DataFrame:
    totals = season_totals(clean_stints(read_source(spark, data_dir, "batting")))
    return record_progression(materialize(totals.select(*SEASON_KEY, *RECORD_STATS), "season_totals"))


def run_player_run_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run values of all player-seasons; the six event values are written as a table."""
    stints = _stored_stints(spark, data_dir)
    path = write_table(event_run_values(stints), new_location(spark, "event_run_values"))
    return player_run_values(season_totals(stints), spark.read.parquet(path))


def run_era_neutral_averages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Era-neutral averages; the levels of the league-seasons are written as a table."""
    careers = materialize(hitter_careers(clean_stints(read_source(spark, data_dir, "batting"))), "hitter_careers")
    path = write_table(league_season_levels(careers), new_location(spark, "league_season_levels"))
    return era_neutral_averages(careers, spark.read.parquet(path))


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

PARK_ADJUSTED_OPS_PLUS_SQL = f"""
WITH parks AS (
  SELECT playerid, yearid, CASE WHEN count(*) = count(bpf) THEN sum(ab * bpf) / sum(ab) END AS park_factor
  FROM ({CLEAN_STINTS_SQL}) LEFT JOIN park_factors USING (teamid, yearid)
  WHERE ab > 0 GROUP BY playerid, yearid
)
SELECT t.playerid, t.yearid, l.lgid, t.obp, t.slg, p.park_factor,
       100 * (t.obp / nullif(g.obp, 0) + t.slg / nullif(g.slg, 0) - 1) / nullif(p.park_factor / 100, 0) AS ops_plus
FROM ({SEASON_TOTALS_SQL}) t
JOIN ({LATEST_BY_KEY_SQL}) l USING (playerid, yearid)
LEFT JOIN ({LEAGUE_SEASON_AVERAGES_SQL}) g ON g.yearid = t.yearid AND g.lgid = l.lgid
LEFT JOIN parks p ON p.playerid = t.playerid AND p.yearid = t.yearid
"""

SEASON_RECORD_PROGRESSION_SQL = f"""
WITH s AS (
  SELECT stat, yearid, playerid, record
  FROM (UNPIVOT (SELECT playerid, yearid, {", ".join(RECORD_STATS)} FROM ({SEASON_TOTALS_SQL}))
        ON {", ".join(RECORD_STATS)} INTO NAME stat VALUE record)
  WHERE record > 0
)
SELECT stat, yearid, playerid, record,
       (SELECT max(record) FROM s e WHERE e.stat = s.stat AND e.yearid < s.yearid) AS previous
FROM s
WHERE NOT EXISTS (SELECT 1 FROM s e WHERE e.stat = s.stat
                  AND (e.yearid < s.yearid AND e.record >= s.record OR e.yearid = s.yearid AND e.record > s.record))
"""
