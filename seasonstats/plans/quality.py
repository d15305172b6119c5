"""Data-quality reports over delivered and clean stint rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seasonstats.functions.text import issue_list
from seasonstats.plans.seasons import CLEAN_STINTS_SQL, clean_stints
from seasonstats.schemas import COUNT_COLUMNS, STINT_COLUMNS, STINT_KEY, STINT_SCHEMA
from seasonstats.session import new_location
from seasonstats.sources.tables import read_source, write_table


def stint_violations(stints: DataFrame) -> DataFrame:
    """Clean stints that break count consistency rules, naming every rule broken.

    A comparison with a NULL input is not a violation. The stint-gap rule
    looks up the previous stint number through a keyed left join, not a
    window, so a player-season never has to sit in one task.
    """
    prev = stints.select("playerid", "yearid", (F.col("stint") + 1).alias("stint"),
                         F.lit(True).alias("_has_prev")).distinct()
    rows = stints.join(prev, STINT_KEY, "left")
    c = F.col
    checks = [
        ("negative_count", F.greatest(*[c(x) < 0 for x in COUNT_COLUMNS])),
        ("hits_without_ab", (c("ab") == 0) & (c("hits") > 0)),
        ("hits_over_ab", (c("hits") > c("ab")) & (c("ab") > 0)),
        ("extra_bases_over_hits",
         (c("doubles").cast("bigint") + c("triples") + c("hr")) > c("hits")),
        ("all_counts_null", F.coalesce(*[c(x) for x in COUNT_COLUMNS if x != "games"]).isNull()),
        ("stint_gap", (c("stint") > 1) & c("_has_prev").isNull()),
    ]
    checks = [(name, F.coalesce(cond, F.lit(False))) for name, cond in checks]
    flagged = rows.select(*STINT_KEY, issue_list(checks).alias("violations"))
    return flagged.where(F.size("violations") > 0)


def duplicate_stints(batting: DataFrame) -> DataFrame:
    """Stint keys delivered more than once: copies, distinct versions, conflicting.

    Two grouped aggregates: identical rows first collapse with their count
    (NULLs compare equal in grouping), then keys count their versions. Both
    combine partially in the map tasks, so a key delivered many times costs
    one row per task.
    """
    versions = batting.groupBy(*STINT_COLUMNS).agg(F.count(F.lit(1)).alias("_n"))
    per_key = versions.groupBy(*STINT_KEY).agg(
        F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("versions"))
    return per_key.where(F.col("copies") > 1).withColumn(
        "conflicting", F.col("versions") > 1)


def column_profile(df: DataFrame) -> DataFrame:
    """Nulls, distinct values and range of every column of ``df``.

    Columns are unpivoted into (column_name, value) pairs and deduplicated
    per column before the per-column summary, so the work is one pass plus
    a shuffle of distinct values. Integer columns compare numerically, text
    by code point; both ranges are rendered as text.
    """
    int_cols = {f.name for f in df.schema.fields
                if isinstance(f.dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))}
    entries = [
        F.struct(F.lit(name).alias("column_name"),
                 (F.col(name).cast("bigint") if name in int_cols else F.lit(None).cast("bigint")).alias("ival"),
                 (F.lit(None).cast("string") if name in int_cols else F.col(name).cast("string")).alias("sval"))
        for name in df.columns
    ]
    melted = df.select(F.explode(F.array(*entries)).alias("e")).select("e.*")
    distinct = melted.groupBy("column_name", "ival", "sval").agg(F.count(F.lit(1)).alias("_n"))
    is_null = F.col("ival").isNull() & F.col("sval").isNull()
    prof = distinct.groupBy("column_name").agg(
        F.coalesce(F.sum(F.when(is_null, F.col("_n"))), F.lit(0)).cast("bigint").alias("nulls"),
        F.count(F.when(~is_null, 1)).alias("distinct_values"),
        F.min("ival").alias("_imin"), F.max("ival").alias("_imax"),
        F.min("sval").alias("_smin"), F.max("sval").alias("_smax"),
    )
    return prof.select(
        "column_name", "nulls", "distinct_values",
        F.coalesce(F.col("_imin").cast("string"), F.col("_smin")).alias("min_value"),
        F.coalesce(F.col("_imax").cast("string"), F.col("_smax")).alias("max_value"))


def run_batting_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flagged stints, written to a quarantine table and read back."""
    flagged = stint_violations(clean_stints(read_source(spark, data_dir, "batting")))
    out = write_table(flagged, new_location(spark, "batting_quarantine"))
    return spark.read.parquet(out)


def run_duplicate_stint_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return duplicate_stints(read_source(spark, data_dir, "batting"))


def run_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return column_profile(read_source(spark, data_dir, "batting").select(*STINT_SCHEMA.names))


BATTING_VALIDATION_SQL = f"""
WITH s AS ({CLEAN_STINTS_SQL}),
v AS (
  SELECT s.playerid, s.yearid, s.stint, list_filter([
    CASE WHEN least({", ".join(f"coalesce({c}, 0)" for c in COUNT_COLUMNS)}) < 0 THEN 'negative_count' END,
    CASE WHEN ab = 0 AND hits > 0 THEN 'hits_without_ab' END,
    CASE WHEN hits > ab AND ab > 0 THEN 'hits_over_ab' END,
    CASE WHEN doubles + triples + hr > hits THEN 'extra_bases_over_hits' END,
    CASE WHEN coalesce({", ".join(c for c in COUNT_COLUMNS if c != "games")}) IS NULL
         THEN 'all_counts_null' END,
    CASE WHEN s.stint > 1 AND NOT EXISTS (SELECT 1 FROM s p WHERE p.playerid = s.playerid
         AND p.yearid = s.yearid AND p.stint = s.stint - 1) THEN 'stint_gap' END
  ], lambda x: x IS NOT NULL) AS violations
  FROM s
)
SELECT * FROM v WHERE len(violations) > 0
"""

DUPLICATE_STINT_REPORT_SQL = """
WITH v AS (SELECT *, count(*) AS n FROM batting GROUP BY ALL)
SELECT playerid, yearid, stint, sum(n) AS copies, count(*) AS versions, count(*) > 1 AS conflicting
FROM v GROUP BY playerid, yearid, stint HAVING sum(n) > 1
"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct_values, "
    f"CAST(min({c}) AS VARCHAR) AS min_value, CAST(max({c}) AS VARCHAR) AS max_value FROM batting"
    for c in STINT_COLUMNS
)
