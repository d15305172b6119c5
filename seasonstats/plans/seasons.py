"""The keyed season table and the rates filled into it.

Delivered stint rows collapse to one row per player and season (the highest
stint wins, as in the keyed store the data was first loaded into). The
analytics job fills batting average, slugging and era-dependent on-base
percentage in one projection over one scan; the report job computes the
three-decimal single-precision average and its text report line.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.operators.keyed import greatest_per_key
from seasonstats.schemas import (
    COUNT_COLUMNS, RATE_COLUMNS, SACRIFICE_FLY_ERA, SEASON_KEY, SEASON_SCHEMA,
    STINT_COLUMNS, STINT_KEY,
)
from seasonstats.session import materialize, new_location
from seasonstats.sources.tables import read_source, read_table, write_table

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def clean_stints(batting: DataFrame) -> DataFrame:
    """One row per (playerid, yearid, stint): repeats and conflicting re-sends removed.

    Among rows sharing a stint key the greatest by teamid, lgid and the 17
    counts (descending, NULL lowest) survives whole. Impossible values are
    kept as they are.
    """
    return greatest_per_key(batting.select(*STINT_COLUMNS), STINT_KEY,
                            ["teamid", "lgid", *COUNT_COLUMNS])


def latest_by_key(batting: DataFrame) -> DataFrame:
    """Collapse stint rows to the keyed season table, one row per (playerid, yearid).

    The row with the highest stint wins whole; remaining ties go to the
    greatest teamid, lgid and counts, descending with NULL lowest. Stints are
    not summed: a traded player's season describes the last stint.
    """
    return greatest_per_key(batting.select(*STINT_COLUMNS), SEASON_KEY,
                            ["stint", "teamid", "lgid", *COUNT_COLUMNS])


def with_rates(seasons: DataFrame) -> DataFrame:
    """Fill batting_avg, obp and slg on season rows; ops and ops_plus stay NULL.

    Every other column passes through untouched. One projection: no shuffle,
    no Python, and running it on its own output gives the same table, since
    it reads no column it writes.
    """
    return seasons.select(
        *STINT_COLUMNS,
        M.batting_avg().alias("batting_avg"),
        M.obp().alias("obp"),
        M.slg().alias("slg"),
        F.lit(None).cast("double").alias("ops"),
        F.lit(None).cast("double").alias("ops_plus"),
    )


METRICS = {
    "batting_avg": M.batting_avg,
    "slg": M.slg,
    "obp": M.obp,
    "obp_modern": M.obp_modern,
    "obp_early": M.obp_early,
    "batting_avg_rounded": M.rounded_batting_avg,
}


def metric(df: DataFrame, name: str, keys: list[str] = SEASON_KEY) -> DataFrame:
    """Project the key columns and one named rate, aliased to its name.

    Naming the result through ``alias`` keeps it stable whatever column name
    Spark would generate for the expression.
    """
    if name not in METRICS:
        raise ValueError(f"unknown metric {name!r}; choose from {sorted(METRICS)}")
    return df.select(*keys, METRICS[name]().alias(name))


def seasons_between(df: DataFrame, start: int | None = None, end: int | None = None) -> DataFrame:
    """Keep seasons with ``start <= yearid <= end``; the filter reaches the Parquet scan."""
    if start is not None:
        df = df.where(F.col("yearid") >= start)
    if end is not None:
        df = df.where(F.col("yearid") <= end)
    return df


def with_rounded_avg(seasons: DataFrame) -> DataFrame:
    """Replace batting_avg with the report's three-decimal single-precision value."""
    return seasons.select(*STINT_COLUMNS, M.rounded_batting_avg().alias("batting_avg"))


def report_lines(seasons: DataFrame) -> DataFrame:
    """The tab-separated report line of every season.

    ``\\t{playerid}\\t{yearid}\\t{h}\\t{a}\\t Hits = {h}\\t At Bats = {a}\\t{v}``
    with NULL counts written as 0 and ``v`` the rounded average with a point,
    at most 3 decimals and no trailing zeros; empty when the average is NULL.
    """
    h = F.coalesce(F.col("hits").cast("bigint"), F.lit(0)).cast("string")
    a = F.coalesce(F.col("ab").cast("bigint"), F.lit(0)).cast("string")
    v = F.coalesce(M.format_rounded(M.rounded_batting_avg()), F.lit(""))
    tab = F.lit("\t")
    line = F.concat(tab, F.col("playerid"), tab, F.col("yearid").cast("string"), tab, h, tab, a,
                    tab, F.lit(" Hits = "), h, tab, F.lit(" At Bats = "), a, tab, v)
    return seasons.select("playerid", "yearid", line.alias("line"))


def player_seasons(seasons_with_rates: DataFrame, playerid: str) -> DataFrame:
    """All keyed seasons of one player, matched exactly, with their rates."""
    return seasons_with_rates.where(F.col("playerid") == F.lit(playerid)).select(
        "playerid", "yearid", "stint", "teamid", "hits", "ab", "batting_avg", "slg", "obp")


def league_baselines(filled: DataFrame) -> DataFrame:
    """League on-base and slugging per (yearid, lgid) from seasons with both rates.

    lg_obp and lg_slg are ratios of summed numerators over summed
    denominators, so large seasons weigh more. A grouped aggregate (partial
    per map task) rather than a window: a league-season never lands whole in
    one task.
    """
    era = F.col("yearid") >= SACRIFICE_FLY_ERA
    num = M.obp_numerator()
    den = (F.col("ab").cast("bigint") + F.col("bb").cast("bigint") + F.col("hbp").cast("bigint")
           + F.when(era, F.col("sf").cast("bigint")).otherwise(F.lit(0)))
    rows = filled.where(F.col("obp").isNotNull() & F.col("slg").isNotNull())
    return rows.groupBy("yearid", "lgid").agg(
        F.try_divide(F.sum(num), F.sum(den)).cast("double").alias("lg_obp"),
        F.try_divide(F.sum(M.total_bases()), F.sum(F.col("ab").cast("bigint")))
        .cast("double").alias("lg_slg"),
    )


def with_all_rates(filled: DataFrame) -> DataFrame:
    """Fill ops and league-relative ops_plus on top of the analytics rates.

    ``ops_plus = 100 * (obp / lg_obp + slg / lg_slg - 1)``, NULL when a part is
    NULL or a league figure is 0. Both sides are written first: the seasons are
    then computed once, and the league table, with one row per season and
    league, has a known size, so Spark broadcasts it while it is small.
    """
    filled = materialize(filled, "filled_seasons")
    lg = materialize(league_baselines(filled), "league_baselines")
    joined = filled.join(lg, on=["yearid", "lgid"], how="left")
    ops_plus = 100 * (F.try_divide(F.col("obp"), F.col("lg_obp"))
                      + F.try_divide(F.col("slg"), F.col("lg_slg")) - 1)
    return joined.select(
        *STINT_COLUMNS, "batting_avg", "obp", "slg",
        M.ops().alias("ops"), ops_plus.cast("double").alias("ops_plus"),
    )


def season_totals(stints: DataFrame) -> DataFrame:
    """Sum all clean stints of each player-season and compute rates from the totals.

    Each total sums the non-NULL values and is NULL only when all are NULL;
    rates follow the analytics formulas and era rule on the totals. The
    distinct teams of a player-season are at most its stints, so a set
    aggregate counts them in the same single shuffle as the sums.
    """
    sums = ["games", "ab", "hits", "doubles", "triples", "hr", "bb", "hbp", "sf"]
    agg = stints.groupBy("playerid", "yearid").agg(
        F.count(F.lit(1)).alias("stints"),
        F.size(F.collect_set("teamid")).cast("bigint").alias("teams"),
        *[M.sum_or_null(c).alias(c) for c in sums],
    )
    return agg.select(
        "playerid", "yearid", "stints", "teams", *sums,
        M.batting_avg().alias("batting_avg"),
        M.slg().alias("slg"),
        M.obp().alias("obp"),
    )


def totals_with_ops_plus(stints: DataFrame) -> DataFrame:
    """OPS and league-relative OPS+ of every player-season from stint-summed totals.

    A traded player's figure covers the whole season instead of the last
    stint. The league of a season is the league of its highest clean stint
    (``latest_by_key``'s rule); league baselines sum the totals of the
    seasons with both rates in that league and season, as in
    ``with_all_rates``. Batting, on-base and slugging follow the analytics
    formulas on the totals.
    """
    totals = season_totals(stints)
    league = latest_by_key(stints).select("playerid", "yearid", "lgid")
    rows = materialize(totals.join(league, SEASON_KEY, "left"), "season_totals")
    era = F.col("yearid") >= SACRIFICE_FLY_ERA
    den = (F.col("ab") + F.col("bb") + F.col("hbp") + F.when(era, F.col("sf")).otherwise(F.lit(0)))
    lg = rows.where(F.col("obp").isNotNull() & F.col("slg").isNotNull()).groupBy("yearid", "lgid").agg(
        F.try_divide(F.sum(M.obp_numerator()), F.sum(den)).cast("double").alias("lg_obp"),
        F.try_divide(F.sum(M.total_bases()), F.sum("ab")).cast("double").alias("lg_slg"))
    lg = materialize(lg, "league_baselines")
    ops_plus = 100 * (F.try_divide(F.col("obp"), F.col("lg_obp"))
                      + F.try_divide(F.col("slg"), F.col("lg_slg")) - 1)
    return rows.join(lg, ["yearid", "lgid"], "left").select(
        "playerid", "yearid", "lgid", "stints", "ab", "batting_avg", "obp", "slg",
        M.ops().alias("ops"), ops_plus.cast("double").alias("ops_plus"))


# ---------------------------------------------------------------------------
# Batch jobs: read a stored table, write a new one
# ---------------------------------------------------------------------------


def yearly_analytics_job(spark: SparkSession, table_path: str, output_path: str) -> str:
    """Fill the analytics rates of a stored season table and write it to ``output_path``.

    Reads the table once, computes all three rates in one projection and
    writes once. ``output_path`` must differ from ``table_path``; writing over
    the folder being read would destroy the input.
    """
    if output_path.rstrip("/") == table_path.rstrip("/"):
        raise ValueError("the filled table must go to a new location")
    seasons = read_table(spark, table_path, SEASON_SCHEMA)
    return write_table(with_rates(seasons), output_path)


def fill_rates_job(spark: SparkSession, fmt: str, source: dict[str, str], target: dict[str, str],
                   mode: str = "append") -> None:
    """Fill the analytics rates of a season table that a data source knows by options, not by a path.

    ``source`` and ``target`` are the options of ``fmt`` that name the two tables,
    such as a keyspace and a table. They may name the same one in a store that
    replaces rows by key when they are appended. Overwriting the table that is
    being read is refused.
    """
    if source == target and mode == "overwrite":
        raise ValueError("the filled table must not overwrite the one being read")
    write_table(with_rates(read_table(spark, fmt=fmt, **source)), fmt=fmt, mode=mode, **target)


def refresh_batting_avg_job(spark: SparkSession, table_path: str, output_path: str,
                            report_path: str) -> str:
    """Overwrite batting_avg with the rounded value, write the table and the text report.

    The report is a folder of text files, one line per season, written by
    the tasks in parallel; no rows pass through the Spark driver.
    """
    if output_path.rstrip("/") == table_path.rstrip("/"):
        raise ValueError("the refreshed table must go to a new location")
    seasons = read_table(spark, table_path, SEASON_SCHEMA)
    refreshed = seasons.select(*STINT_COLUMNS, M.rounded_batting_avg().alias("batting_avg"),
                               *[c for c in RATE_COLUMNS if c != "batting_avg"])
    write_table(refreshed, output_path)
    report_lines(seasons).select("line").write.mode("errorifexists").text(report_path)
    return output_path


# ---------------------------------------------------------------------------
# Queries over the source tables: (spark, data_dir) -> DataFrame
# ---------------------------------------------------------------------------


def keyed_seasons(spark: SparkSession, data_dir: str) -> DataFrame:
    return latest_by_key(read_source(spark, data_dir, "batting"))


def run_latest_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_seasons(spark, data_dir)


def run_clean_stints(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_stints(read_source(spark, data_dir, "batting"))


def stored_season_table(spark: SparkSession, data_dir: str) -> str:
    """Write the keyed season table (rates NULL) to a new location and return it."""
    seasons = keyed_seasons(spark, data_dir).select(
        *STINT_COLUMNS, *[F.lit(None).cast("double").alias(c) for c in RATE_COLUMNS])
    return write_table(seasons, new_location(spark, "season_table"))


def run_yearly_analytics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keyed season table with analytics rates, written to and read back from a new location."""
    out = new_location(spark, "yearly_analytics")
    write_table(with_rates(keyed_seasons(spark, data_dir)), out)
    return read_table(spark, out, SEASON_SCHEMA)


def run_refresh_batting_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_location(spark, "refresh_batting_avg")
    seasons = keyed_seasons(spark, data_dir)
    write_table(with_rounded_avg(seasons), out)
    report_lines(seasons).select("line").write.text(new_location(spark, "batting_report"))
    return spark.read.parquet(out)


def run_batting_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """The report's lines, also written as a folder of text files."""
    lines = materialize(report_lines(keyed_seasons(spark, data_dir)), "batting_report_lines")
    lines.select("line").write.text(new_location(spark, "batting_report"))
    return lines


def run_batting_avg(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_seasons(spark, data_dir).select(
        "playerid", "yearid", M.batting_avg().alias("batting_avg"))


def run_slugging(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_seasons(spark, data_dir).select("playerid", "yearid", M.slg().alias("slg"))


def run_obp_modern(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = seasons_between(keyed_seasons(spark, data_dir), start=SACRIFICE_FLY_ERA)
    return rows.select("playerid", "yearid", M.obp_modern().alias("obp"))


def run_obp_early(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = seasons_between(keyed_seasons(spark, data_dir), end=SACRIFICE_FLY_ERA - 1)
    return rows.select("playerid", "yearid", M.obp_early().alias("obp"))


def run_obp_by_era(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_seasons(spark, data_dir).select("playerid", "yearid", M.obp().alias("obp"))


def run_batting_avg_rounded(spark: SparkSession, data_dir: str) -> DataFrame:
    return keyed_seasons(spark, data_dir).select(
        "playerid", "yearid", "hits", "ab", M.rounded_batting_avg().alias("batting_avg"))


def run_player_seasons(spark: SparkSession, data_dir: str, playerid: str | None = None) -> DataFrame:
    """Seasons of ``playerid``; without one, of the player with the most keyed seasons.

    The default player is found by a grouped aggregate and a semi join, so
    no id passes through the Spark driver.
    """
    filled = with_rates(keyed_seasons(spark, data_dir))
    if playerid is not None:
        return player_seasons(filled, playerid)
    counts = filled.groupBy("playerid").agg(F.count(F.lit(1)).alias("n"))
    top = counts.agg(F.max(F.struct("n", F.col("playerid"))).alias("t")).select("t.playerid")
    chosen = filled.join(top, on="playerid", how="left_semi")
    return chosen.select("playerid", "yearid", "stint", "teamid", "hits", "ab",
                         "batting_avg", "slg", "obp")


def run_complete_season_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    out = new_location(spark, "complete_season_metrics")
    write_table(with_all_rates(with_rates(keyed_seasons(spark, data_dir))), out)
    return read_table(spark, out, SEASON_SCHEMA).select(
        "playerid", "yearid", "lgid", "batting_avg", "obp", "slg", "ops", "ops_plus")


def run_season_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return season_totals(run_clean_stints(spark, data_dir))


def run_season_totals_ops_plus(spark: SparkSession, data_dir: str) -> DataFrame:
    return totals_with_ops_plus(run_clean_stints(spark, data_dir))


def run_batting_avg_disagreements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons where the exact and the rounded batting average disagree beyond rounding."""
    seasons = keyed_seasons(spark, data_dir)
    both = seasons.select("playerid", "yearid", "hits", "ab",
                          M.batting_avg().alias("exact_avg"),
                          M.rounded_batting_avg().alias("rounded_avg"))
    e, r = F.col("exact_avg"), F.col("rounded_avg")
    reason = (F.when(e.isNull() & r.isNotNull(), F.lit("exact_null"))
              .when(r.isNull() & e.isNotNull(), F.lit("rounded_null"))
              .when(F.abs(e - r) > 0.0005, F.lit("difference")))
    return both.withColumn("reason", reason).where(F.col("reason").isNotNull())


# ---------------------------------------------------------------------------
# DuckDB reference SQL over the source tables
# ---------------------------------------------------------------------------

_SEASON_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["stint", "teamid", "lgid", *COUNT_COLUMNS])
_STINT_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in ["teamid", "lgid", *COUNT_COLUMNS])

LATEST_BY_KEY_SQL = f"""
SELECT * FROM batting
QUALIFY row_number() OVER (PARTITION BY playerid, yearid ORDER BY {_SEASON_ORDER}) = 1
"""

CLEAN_STINTS_SQL = f"""
SELECT * FROM batting
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint ORDER BY {_STINT_ORDER}) = 1
"""

_BA = "CAST(hits AS BIGINT) / nullif(CAST(ab AS BIGINT), 0)"
_SLG = ("(CAST(hits AS BIGINT) + doubles + 2 * CAST(triples AS BIGINT) + 3 * CAST(hr AS BIGINT))"
        " / nullif(CAST(ab AS BIGINT), 0)")
_OBP_MODERN = ("(CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp + sf, 0)")
_OBP_EARLY = "(CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp, 0)"
_OBP = f"CASE WHEN yearid >= 1954 THEN {_OBP_MODERN} ELSE {_OBP_EARLY} END"
_ROUNDED = """CASE WHEN coalesce(hits, 0) = 0 THEN 0.0
     ELSE round_even(CAST(CAST(coalesce(hits, 0) / nullif(coalesce(ab, 0), 0) AS FLOAT) AS DOUBLE), 3)
END"""

YEARLY_ANALYTICS_SQL = f"""
WITH s AS ({LATEST_BY_KEY_SQL})
SELECT s.*, {_BA} AS batting_avg, {_OBP} AS obp, {_SLG} AS slg,
       CAST(NULL AS DOUBLE) AS ops, CAST(NULL AS DOUBLE) AS ops_plus
FROM s
"""

BATTING_AVG_SQL = f"WITH s AS ({LATEST_BY_KEY_SQL}) SELECT playerid, yearid, {_BA} AS batting_avg FROM s"
SLUGGING_SQL = f"WITH s AS ({LATEST_BY_KEY_SQL}) SELECT playerid, yearid, {_SLG} AS slg FROM s"
OBP_MODERN_SQL = (f"WITH s AS ({LATEST_BY_KEY_SQL}) SELECT playerid, yearid, {_OBP_MODERN} AS obp "
                  "FROM s WHERE yearid >= 1954")
OBP_EARLY_SQL = (f"WITH s AS ({LATEST_BY_KEY_SQL}) SELECT playerid, yearid, {_OBP_EARLY} AS obp "
                 "FROM s WHERE yearid <= 1953")
OBP_BY_ERA_SQL = f"WITH s AS ({LATEST_BY_KEY_SQL}) SELECT playerid, yearid, {_OBP} AS obp FROM s"

REFRESH_BATTING_AVG_SQL = f"""
WITH s AS ({LATEST_BY_KEY_SQL})
SELECT * EXCLUDE (r), r AS batting_avg FROM (SELECT s.*, {_ROUNDED} AS r FROM s)
"""

BATTING_AVG_ROUNDED_SQL = f"""
WITH s AS ({LATEST_BY_KEY_SQL})
SELECT playerid, yearid, hits, ab, {_ROUNDED} AS batting_avg FROM s
"""

BATTING_REPORT_SQL = f"""
WITH s AS ({LATEST_BY_KEY_SQL}),
r AS (SELECT *, coalesce(hits, 0) AS h0, coalesce(ab, 0) AS a0, {_ROUNDED} AS v FROM s)
SELECT playerid, yearid,
       concat(chr(9), playerid, chr(9), yearid, chr(9), h0, chr(9), a0,
              chr(9), ' Hits = ', h0, chr(9), ' At Bats = ', a0, chr(9),
              coalesce(rtrim(rtrim(printf('%.3f', v), '0'), '.'), '')) AS line
FROM r
"""

BATTING_AVG_DISAGREEMENTS_SQL = f"""
WITH s AS ({LATEST_BY_KEY_SQL}),
r AS (SELECT playerid, yearid, hits, ab, {_BA} AS exact_avg, {_ROUNDED} AS rounded_avg FROM s)
SELECT *, CASE WHEN exact_avg IS NULL THEN 'exact_null'
               WHEN rounded_avg IS NULL THEN 'rounded_null' ELSE 'difference' END AS reason
FROM r
WHERE (exact_avg IS NULL) <> (rounded_avg IS NULL) OR abs(exact_avg - rounded_avg) > 0.0005
"""

_SEASON_TOTALS_CORE = """
SELECT playerid, yearid, count(*) AS stints, count(DISTINCT teamid) AS teams,
       sum(games) AS games, sum(ab) AS ab, sum(hits) AS hits, sum(doubles) AS doubles,
       sum(triples) AS triples, sum(hr) AS hr, sum(bb) AS bb, sum(hbp) AS hbp, sum(sf) AS sf
FROM ({clean}) GROUP BY playerid, yearid
"""

SEASON_TOTALS_SQL = f"""
WITH t AS ({_SEASON_TOTALS_CORE.format(clean=CLEAN_STINTS_SQL)})
SELECT t.*, {_BA} AS batting_avg, {_SLG} AS slg, {_OBP} AS obp FROM t
"""

COMPLETE_SEASON_METRICS_SQL = f"""
WITH f AS ({YEARLY_ANALYTICS_SQL}),
lg AS (
  SELECT yearid, lgid,
         sum(CAST(hits AS BIGINT) + bb + hbp)
           / nullif(sum(CAST(ab AS BIGINT) + bb + hbp + CASE WHEN yearid >= 1954 THEN sf ELSE 0 END), 0)
           AS lg_obp,
         sum(CAST(hits AS BIGINT) + doubles + 2 * CAST(triples AS BIGINT) + 3 * CAST(hr AS BIGINT))
           / nullif(sum(CAST(ab AS BIGINT)), 0) AS lg_slg
  FROM f WHERE obp IS NOT NULL AND slg IS NOT NULL GROUP BY yearid, lgid
)
SELECT f.playerid, f.yearid, f.lgid, f.batting_avg, f.obp, f.slg, f.obp + f.slg AS ops,
       100 * (f.obp / nullif(lg.lg_obp, 0) + f.slg / nullif(lg.lg_slg, 0) - 1) AS ops_plus
FROM f LEFT JOIN lg ON f.yearid = lg.yearid AND f.lgid = lg.lgid
"""

PLAYER_SEASONS_SQL = f"""
WITH f AS ({YEARLY_ANALYTICS_SQL}),
top AS (SELECT playerid FROM f GROUP BY playerid ORDER BY count(*) DESC, playerid DESC LIMIT 1)
SELECT playerid, yearid, stint, teamid, hits, ab, batting_avg, slg, obp
FROM f WHERE playerid IN (SELECT playerid FROM top)
"""

SEASON_TOTALS_OPS_PLUS_SQL = f"""
WITH t AS ({SEASON_TOTALS_SQL}),
k AS (SELECT playerid, yearid, lgid FROM ({LATEST_BY_KEY_SQL})),
r AS (SELECT t.*, k.lgid FROM t LEFT JOIN k USING (playerid, yearid)),
lg AS (
  SELECT yearid, lgid,
         sum(hits + bb + hbp) / nullif(sum(ab + bb + hbp + CASE WHEN yearid >= 1954 THEN sf ELSE 0 END), 0)
           AS lg_obp,
         sum(hits + doubles + 2 * triples + 3 * hr) / nullif(sum(ab), 0) AS lg_slg
  FROM r WHERE obp IS NOT NULL AND slg IS NOT NULL GROUP BY yearid, lgid
)
SELECT r.playerid, r.yearid, r.lgid, r.stints, r.ab, r.batting_avg, r.obp, r.slg, r.obp + r.slg AS ops,
       100 * (r.obp / nullif(lg.lg_obp, 0) + r.slg / nullif(lg.lg_slg, 0) - 1) AS ops_plus
FROM r LEFT JOIN lg ON r.yearid = lg.yearid AND r.lgid = lg.lgid
"""
