"""Corrections to stint rows: applying them, merging them and reporting on them.

A correction is a full replacement stint row with a ``revision_id``, the time
the source revised it (``revised_at``) and the time it arrived
(``received_at``). Re-deliveries repeat a correction exactly. For each stint
key the correction with the latest ``revised_at``, then the highest
``revision_id``, wins, whatever the arrival order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.functions import metrics as M
from seasonstats.functions.text import full_name
from seasonstats.operators.keyed import greatest_per_key, upsert
from seasonstats.plans.people import CLEAN_PEOPLE_SQL, clean_people
from seasonstats.plans.seasons import (
    CLEAN_STINTS_SQL, LATEST_BY_KEY_SQL, YEARLY_ANALYTICS_SQL, clean_stints, latest_by_key,
    with_rates,
)
from seasonstats.schemas import (
    COUNT_COLUMNS, SEASON_KEY, SEASON_SCHEMA, STINT_COLUMNS, STINT_KEY,
)
from seasonstats.session import materialize, new_location
from seasonstats.sources.tables import read_source, read_table, write_table

DAY_SECONDS = 86400

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def distinct_revisions(revisions: DataFrame) -> DataFrame:
    """Each correction once: re-deliveries share a revision_id and are identical."""
    return revisions.dropDuplicates(["revision_id"])


def latest_corrections(revisions: DataFrame) -> DataFrame:
    """The winning correction of every stint key: latest revised_at, then highest revision_id."""
    return greatest_per_key(revisions, STINT_KEY, ["revised_at", "revision_id"])


def apply_corrections(stints: DataFrame, revisions: DataFrame) -> DataFrame:
    """Replace each corrected stint whole by its winning correction; add new stint keys.

    Base rows and corrections go through one keyed aggregate: a correction
    outranks the base row, and among corrections the latest revised_at, then
    the highest revision_id, wins. Re-deliveries are identical rows and so
    cannot change the winner; no separate dedupe pass is needed. One shuffle,
    combined partially per map task.
    """
    base = stints.select(
        F.lit(0).alias("_src"), F.lit(None).cast("timestamp").alias("revised_at"),
        F.lit(None).cast("bigint").alias("revision_id"), *STINT_COLUMNS)
    corr = revisions.select(F.lit(1).alias("_src"), "revised_at", "revision_id", *STINT_COLUMNS)
    merged = greatest_per_key(base.unionByName(corr), STINT_KEY,
                              ["_src", "revised_at", "revision_id"])
    return merged.select(*STINT_COLUMNS)


def stint_history(stints: DataFrame, revisions: DataFrame) -> DataFrame:
    """Every version of every stint, with the times from and until which it held.

    The delivered row comes first, with no start, then the corrections by
    ``revised_at``; of several with the same time the highest revision_id holds.
    The last version has no end. Arrival times play no part.
    """
    versions = greatest_per_key(
        revisions.select(*STINT_COLUMNS, "revision_id", F.col("revised_at").alias("valid_from")),
        [*STINT_KEY, "valid_from"], ["revision_id"])
    delivered = stints.select(*STINT_COLUMNS, F.lit(None).cast("bigint").alias("revision_id"),
                              F.lit(None).cast("timestamp").alias("valid_from"))
    order = Window.partitionBy(*STINT_KEY).orderBy(F.asc_nulls_first("valid_from"))
    return delivered.unionByName(versions).select(
        *STINT_KEY, F.row_number().over(order).alias("version"), "revision_id", "valid_from",
        F.lead("valid_from").over(order).alias("valid_to"),
        *[c for c in STINT_COLUMNS if c not in STINT_KEY])


def analysis_table(stints: DataFrame, people: DataFrame, teams: DataFrame, franchises: DataFrame) -> DataFrame:
    """All stints with the player's name, origin and age, the team and franchise, and rates.

    ``people`` must have one row per player. A stint without a known player,
    team or franchise stays, with those columns NULL.
    """
    who = people.select("playerid", full_name().alias("full_name"), "birthcountry", "bats", "birthyear")
    team = greatest_per_key(teams.select("teamid", "yearid", F.col("name").alias("team_name"), "franchid"),
                            ["teamid", "yearid"])
    names = franchises.select("franchid", "franchname")
    return stints.join(who, "playerid", "left").join(
        team.join(names, "franchid", "left"), ["teamid", "yearid"], "left").select(
        *STINT_COLUMNS, "full_name", "birthcountry", "bats",
        (F.col("yearid") - F.col("birthyear")).alias("age"), "team_name", "franchid", "franchname",
        M.batting_avg().alias("batting_avg"), M.slg().alias("slg"), M.obp().alias("obp"))


def season_patch(revisions: DataFrame) -> DataFrame:
    """Corrections reduced to one row per (playerid, yearid): the season-table patch.

    The winning correction of each stint key, then the highest stint of the
    season. The patch supplies stint, teamid, lgid and the 17 counts.
    """
    winners = latest_corrections(revisions).select(*STINT_COLUMNS)
    return greatest_per_key(winners, SEASON_KEY, ["stint"])


def correction_conflicts(revisions: DataFrame) -> DataFrame:
    """Stint keys corrected more than once: the winner, revision-time ties, late arrivals."""
    revs = distinct_revisions(revisions)
    per_key = revs.groupBy(*STINT_KEY).agg(
        F.count(F.lit(1)).alias("corrections"),
        F.max(F.struct("revised_at", "revision_id", "received_at")).alias("w"))
    multi = per_key.where(F.col("corrections") >= 2)
    rows = revs.select(*STINT_KEY, "revision_id", "revised_at", "received_at").join(
        multi, STINT_KEY)
    flags = rows.groupBy(*STINT_KEY, "corrections", "w").agg(
        F.count(F.when(F.col("revised_at") == F.col("w.revised_at"), 1)).alias("_same_time"),
        F.max((F.col("revised_at") < F.col("w.revised_at"))
              & (F.col("received_at") > F.col("w.received_at"))).alias("out_of_order"))
    return flags.select(*STINT_KEY, "corrections", F.col("w.revision_id").alias("winner_id"),
                        (F.col("_same_time") > 1).alias("tied"), "out_of_order")


def utc_day(ts: str | Column) -> Column:
    """Calendar day of a timestamp in UTC, whatever the session time zone."""
    c = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(c) / DAY_SECONDS).cast("int"))


def lag_seconds(later: str, earlier: str) -> Column:
    return ((F.unix_micros(F.col(later)) - F.unix_micros(F.col(earlier))) / 1e6).cast("double")


def daily_counts(revisions: DataFrame, on_time_hours: int = 48) -> DataFrame:
    """Corrections per UTC day of revision, split into on time and late arrivals."""
    revs = distinct_revisions(revisions).select(
        utc_day("revised_at").alias("day"),
        (lag_seconds("received_at", "revised_at") <= on_time_hours * 3600).alias("_on_time"))
    agg = revs.groupBy("day").agg(F.count(F.when(F.col("_on_time"), 1)).alias("on_time"),
                                  F.count(F.when(~F.col("_on_time"), 1)).alias("late"))
    return agg.withColumn("total", F.col("on_time") + F.col("late"))


def lateness_summary(revisions: DataFrame) -> DataFrame:
    """Per UTC arrival day: corrections, max and mean lag, and those over a day late."""
    revs = distinct_revisions(revisions).select(
        utc_day("received_at").alias("day"), lag_seconds("received_at", "revised_at").alias("lag_s"))
    return revs.groupBy("day").agg(
        F.count(F.lit(1)).alias("revisions"), F.max("lag_s").alias("max_lag_s"),
        F.avg("lag_s").alias("mean_lag_s"),
        F.count(F.when(F.col("lag_s") > DAY_SECONDS, 1)).alias("late"))


def season_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Change feed between two keyed season tables: inserted and updated seasons.

    ``changed_columns`` lists the differing non-key columns in table order,
    NULL equal to NULL; it is empty for inserts. Seasons missing from
    ``after`` are not reported.
    """
    value_cols = [c for c in STINT_COLUMNS if c not in SEASON_KEY]
    b = before.select(*SEASON_KEY, F.lit(True).alias("_old"),
                      *[F.col(c).alias(f"b_{c}") for c in value_cols])
    a = after.select(*SEASON_KEY, *[F.col(c).alias(f"a_{c}") for c in value_cols])
    j = a.join(b, SEASON_KEY, "left")
    diff = F.filter(F.array(*[F.when(~F.col(f"a_{c}").eqNullSafe(F.col(f"b_{c}")), F.lit(c))
                              for c in value_cols]), lambda x: x.isNotNull())
    out = j.select(
        *SEASON_KEY,
        F.when(F.col("_old").isNull(), F.lit("insert")).otherwise(F.lit("update")).alias("change"),
        F.when(F.col("_old").isNull(), F.array().cast("array<string>")).otherwise(diff)
        .alias("changed_columns"))
    return out.where((F.col("change") == "insert") | (F.size("changed_columns") > 0))


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------

DEFAULT_AS_OF = dt.datetime(2017, 7, 1, tzinfo=dt.timezone.utc)


def _revisions(spark, data_dir):
    return read_source(spark, data_dir, "batting_revisions")


def _stints(spark, data_dir):
    return clean_stints(read_source(spark, data_dir, "batting"))


def run_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Corrected stint table, written to a new location and read back."""
    out = write_table(apply_corrections(_stints(spark, data_dir), _revisions(spark, data_dir)),
                      new_location(spark, "corrected_stints"))
    return spark.read.parquet(out)


def run_stints_as_of(spark: SparkSession, data_dir: str,
                     cutoff: dt.datetime = DEFAULT_AS_OF) -> DataFrame:
    """The stint table as it stood at ``cutoff``: only corrections revised by then apply."""
    revs = _revisions(spark, data_dir).where(F.col("revised_at") <= F.lit(cutoff))
    return apply_corrections(_stints(spark, data_dir), revs)


def run_stint_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The history of all stints, written to a new location and read back."""
    return materialize(stint_history(_stints(spark, data_dir), _revisions(spark, data_dir)), "stint_history")


def run_stint_analysis_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The analysis table of all corrected stints, written to a new location and read back."""
    table = analysis_table(
        apply_corrections(_stints(spark, data_dir), _revisions(spark, data_dir)),
        clean_people(read_source(spark, data_dir, "people")), read_source(spark, data_dir, "teams"),
        read_source(spark, data_dir, "franchises"))
    return materialize(table, "stint_analysis_table")


def run_upsert_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge the correction patch into the filled season table; write and read back."""
    base = with_rates(latest_by_key(read_source(spark, data_dir, "batting")))
    merged = upsert(base, season_patch(_revisions(spark, data_dir)), SEASON_KEY)
    out = write_table(merged, new_location(spark, "upserted_seasons"))
    return read_table(spark, out, SEASON_SCHEMA)


def run_revision_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    return correction_conflicts(_revisions(spark, data_dir))


def run_daily_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return daily_counts(_revisions(spark, data_dir))


def run_revision_lateness_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return lateness_summary(_revisions(spark, data_dir))


def run_season_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seasons inserted or changed by the corrections.

    Collapsing the clean stints gives the same season rows as collapsing
    every delivered row, so both sides share one clean-stint table, written
    once to the shared folder instead of shuffling the delivered rows twice.
    """
    clean = materialize(_stints(spark, data_dir), "clean_stints")
    before = latest_by_key(clean)
    after = latest_by_key(apply_corrections(clean, _revisions(spark, data_dir)))
    return season_changes(before, after)


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

_REVS = "SELECT DISTINCT ON (revision_id) * FROM batting_revisions"
_WINNERS = f"""
SELECT * FROM ({_REVS})
QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint
                           ORDER BY revised_at DESC, revision_id DESC) = 1
"""
_STINT_LIST = ", ".join(STINT_COLUMNS)

APPLY_REVISIONS_SQL = f"""
WITH b AS ({CLEAN_STINTS_SQL}), w AS ({_WINNERS})
SELECT {_STINT_LIST} FROM w
UNION ALL
SELECT {_STINT_LIST} FROM b
WHERE NOT EXISTS (SELECT 1 FROM w WHERE w.playerid = b.playerid AND w.yearid = b.yearid
                  AND w.stint = b.stint)
"""

STINT_HISTORY_SQL = f"""
WITH v AS (
  SELECT {_STINT_LIST}, NULL::BIGINT AS revision_id, NULL::TIMESTAMPTZ AS valid_from FROM ({CLEAN_STINTS_SQL})
  UNION ALL
  SELECT {_STINT_LIST}, revision_id, revised_at FROM ({_REVS})
  QUALIFY row_number() OVER (PARTITION BY playerid, yearid, stint, revised_at ORDER BY revision_id DESC) = 1
)
SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to
FROM v WINDOW w AS (PARTITION BY playerid, yearid, stint ORDER BY valid_from NULLS FIRST)
"""

STINT_ANALYSIS_TABLE_SQL = f"""
SELECT s.*, trim(p.namefirst) || ' ' || trim(p.namelast) AS full_name, p.birthcountry, p.bats,
       s.yearid - p.birthyear AS age, t.name AS team_name, t.franchid, f.franchname,
       s.hits / nullif(s.ab, 0) AS batting_avg,
       (s.hits + s.doubles + 2 * s.triples + 3 * s.hr) / nullif(s.ab, 0) AS slg,
       (s.hits + s.bb + s.hbp)
       / nullif(s.ab + s.bb + s.hbp + CASE WHEN s.yearid >= 1954 THEN s.sf ELSE 0 END, 0) AS obp
FROM ({APPLY_REVISIONS_SQL}) s
LEFT JOIN ({CLEAN_PEOPLE_SQL}) p ON p.playerid = s.playerid
LEFT JOIN teams t ON t.teamid = s.teamid AND t.yearid = s.yearid
LEFT JOIN franchises f ON f.franchid = t.franchid
"""

STINTS_AS_OF_SQL = APPLY_REVISIONS_SQL.replace(
    "FROM batting_revisions", "FROM batting_revisions WHERE revised_at <= TIMESTAMPTZ '2017-07-01 00:00:00+00'")

_PATCH = f"""
SELECT * FROM ({_WINNERS})
QUALIFY row_number() OVER (PARTITION BY playerid, yearid ORDER BY stint DESC) = 1
"""

UPSERT_COLUMNS_SQL = f"""
WITH b AS ({YEARLY_ANALYTICS_SQL}), p AS ({_PATCH})
SELECT {", ".join(f"p.{c}" for c in STINT_COLUMNS)}, b.batting_avg, b.obp, b.slg, b.ops, b.ops_plus
FROM p LEFT JOIN b USING (playerid, yearid)
UNION ALL
SELECT b.* FROM b WHERE NOT EXISTS (SELECT 1 FROM p WHERE p.playerid = b.playerid
                                     AND p.yearid = b.yearid)
"""

REVISION_CONFLICTS_SQL = f"""
WITH r AS ({_REVS}),
w AS (SELECT *, count(*) OVER k AS corrections,
             row_number() OVER (PARTITION BY playerid, yearid, stint
                                ORDER BY revised_at DESC, revision_id DESC) AS rn
      FROM r WINDOW k AS (PARTITION BY playerid, yearid, stint))
SELECT w.playerid, w.yearid, w.stint, w.corrections, w.revision_id AS winner_id,
       (SELECT count(*) FROM r o WHERE o.playerid = w.playerid AND o.yearid = w.yearid
          AND o.stint = w.stint AND o.revised_at = w.revised_at) > 1 AS tied,
       EXISTS (SELECT 1 FROM r o WHERE o.playerid = w.playerid AND o.yearid = w.yearid
          AND o.stint = w.stint AND o.revised_at < w.revised_at
          AND o.received_at > w.received_at) AS out_of_order
FROM w WHERE rn = 1 AND corrections >= 2
"""

DAILY_REVISION_COUNTS_SQL = f"""
SELECT CAST(timezone('UTC', revised_at) AS DATE) AS day,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(revised_at) <= 172800000000) AS on_time,
       count(*) FILTER (WHERE epoch_us(received_at) - epoch_us(revised_at) > 172800000000) AS late,
       count(*) AS total
FROM ({_REVS}) GROUP BY 1
"""

REVISION_LATENESS_SUMMARY_SQL = f"""
WITH r AS (SELECT CAST(timezone('UTC', received_at) AS DATE) AS day,
                  (epoch_us(received_at) - epoch_us(revised_at)) / 1e6 AS lag_s
           FROM ({_REVS}))
SELECT day, count(*) AS revisions, max(lag_s) AS max_lag_s, avg(lag_s) AS mean_lag_s,
       count(*) FILTER (WHERE lag_s > 86400) AS late
FROM r GROUP BY day
"""

_AFTER = f"""
SELECT * FROM ({APPLY_REVISIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY playerid, yearid ORDER BY
  {", ".join(f"{c} DESC NULLS LAST" for c in ["stint", "teamid", "lgid", *COUNT_COLUMNS])}) = 1
"""

SEASON_DIFF_SQL = f"""
WITH a AS ({_AFTER}), b AS ({LATEST_BY_KEY_SQL}),
j AS (
  SELECT a.playerid, a.yearid, b.playerid IS NULL AS is_new,
         list_filter([{", ".join(f"CASE WHEN a.{c} IS DISTINCT FROM b.{c} THEN '{c}' END"
                                 for c in STINT_COLUMNS if c not in SEASON_KEY)}],
                     lambda x: x IS NOT NULL) AS diff
  FROM a LEFT JOIN b USING (playerid, yearid)
)
SELECT playerid, yearid, CASE WHEN is_new THEN 'insert' ELSE 'update' END AS change,
       CASE WHEN is_new THEN []::VARCHAR[] ELSE diff END AS changed_columns
FROM j WHERE is_new OR len(diff) > 0
"""
