"""Writing the keyed season table out and reading it back.

Round trips through Parquet with the declared schema, a season-partitioned
export that later reads prune by folder, a delimited-text export in the
delivery layout, and the create/reset lifecycle of the catalog tables.
"""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.plans.seasons import LATEST_BY_KEY_SQL, keyed_seasons, with_rates
from seasonstats.schemas import EXPORT_HEADER, RATE_COLUMNS, STINT_COLUMNS, STINT_SCHEMA
from seasonstats.session import checkpoint_root, new_location
from seasonstats.sources.tables import create_tables, read_table, reset_tables, write_table

# ---------------------------------------------------------------------------
# DataFrame operators and jobs
# ---------------------------------------------------------------------------


def csv_field(col: Column) -> Column:
    """A text field for delimited output: empty for NULL, quoted when it holds a comma or quote."""
    needs_quotes = col.contains(",") | col.contains('"')
    quoted = F.concat(F.lit('"'), F.replace(col, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.coalesce(F.when(needs_quotes, quoted).otherwise(col), F.lit(""))


def export_lines(filled: DataFrame) -> DataFrame:
    """The delivery-layout text line of every filled season, plus BA, OBP and SLG.

    Integers are written in decimal, rates fixed-point with 6 decimals
    rounded half-up, and NULL as an empty field.
    """
    parts = []
    for f in STINT_SCHEMA.fields:
        c = F.col(f.name)
        parts.append(csv_field(c) if f.dataType.typeName() == "string"
                     else F.coalesce(c.cast("string"), F.lit("")))
    for rate in ("batting_avg", "obp", "slg"):
        r = F.col(rate)
        parts.append(F.when(r.isNotNull(), F.format_string("%.6f", r)).otherwise(F.lit("")))
    return filled.select("playerid", "yearid", F.concat_ws(",", *parts).alias("line"))


def write_delimited(lines: DataFrame, path: str, header: str = EXPORT_HEADER) -> str:
    """Write pre-formatted lines as a folder of text files, each starting with ``header``.

    The CSV writer emits the header per file. The lines are already quoted
    field by field, so the writer sees one column with a separator that never
    occurs in text, and has nothing to quote.
    """
    (lines.select(F.col("line").alias(header)).write.mode("errorifexists")
     .option("header", "true").option("sep", "\u0001").option("quote", "")
     .option("escape", "").option("ignoreLeadingWhiteSpace", "false")
     .option("ignoreTrailingWhiteSpace", "false").csv(path))
    return path


def roundtrip(spark: SparkSession, seasons: DataFrame, name: str = "season_roundtrip") -> DataFrame:
    """Write keyed season rows to a new location and read them back with the declared schema."""
    path = write_table(seasons.select(*STINT_COLUMNS), new_location(spark, name))
    return read_table(spark, path, STINT_SCHEMA)


def export_partitioned(seasons: DataFrame, path: str) -> str:
    """Write all seasons partitioned by yearid: one folder per season.

    Rows of a season are brought together, but a season too large for one
    task is split and gives several files.
    """
    seasons.select(*STINT_COLUMNS).hint("rebalance", "yearid").write.partitionBy("yearid").parquet(path)
    return path


def read_seasons(spark: SparkSession, path: str, start: int, end: int) -> DataFrame:
    """Read seasons ``start..end`` of a season-partitioned export; other folders are never listed.

    The yearid filter is a partition filter, so Spark prunes the folders.
    """
    df = read_table(spark, path, STINT_SCHEMA)
    return df.where(F.col("yearid").between(start, end)).select(*STINT_COLUMNS)


def table_lifecycle(spark: SparkSession, seasons: DataFrame, namespace: str) -> DataFrame:
    """Create the keyed tables, fill the season table, reset it and fill it again.

    Creation keeps existing rows and reset leaves both tables empty, so the
    result holds the seasons exactly once.
    """
    location = f"{checkpoint_root(spark)}/seasonstats/warehouse/{namespace}.db"
    create_tables(spark, namespace, location)
    table = f"`{namespace}`.player_batting_by_year"
    rows = seasons.select(*STINT_COLUMNS, *[F.lit(None).cast("double").alias(c) for c in RATE_COLUMNS])
    rows.write.insertInto(table)
    create_tables(spark, namespace, location)
    reset_tables(spark, namespace, location)
    rows.write.insertInto(table)
    return spark.table(table)


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def run_keyed_table_roundtrip(spark: SparkSession, data_dir: str) -> DataFrame:
    return roundtrip(spark, keyed_seasons(spark, data_dir))


def run_table_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the season table, then scan it lazily through the generic table reader."""
    return roundtrip(spark, keyed_seasons(spark, data_dir), "season_table_scan")


def run_partitioned_season_export(spark: SparkSession, data_dir: str) -> DataFrame:
    path = export_partitioned(keyed_seasons(spark, data_dir), new_location(spark, "season_export"))
    return read_seasons(spark, path, 1950, 1959)


def run_season_csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = export_lines(with_rates(keyed_seasons(spark, data_dir)))
    write_delimited(lines, new_location(spark, "season_csv"))
    return lines


def run_table_lifecycle(spark: SparkSession, data_dir: str) -> DataFrame:
    namespace = f"seasonstats_{uuid.uuid4().hex[:12]}"
    return table_lifecycle(spark, keyed_seasons(spark, data_dir), namespace)


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------

KEYED_TABLE_ROUNDTRIP_SQL = LATEST_BY_KEY_SQL
TABLE_SCAN_SQL = LATEST_BY_KEY_SQL
PARTITIONED_SEASON_EXPORT_SQL = f"SELECT * FROM ({LATEST_BY_KEY_SQL}) WHERE yearid BETWEEN 1950 AND 1959"
TABLE_LIFECYCLE_SQL = f"""
SELECT *, NULL::DOUBLE AS batting_avg, NULL::DOUBLE AS obp, NULL::DOUBLE AS slg,
       NULL::DOUBLE AS ops, NULL::DOUBLE AS ops_plus
FROM ({LATEST_BY_KEY_SQL})
"""
