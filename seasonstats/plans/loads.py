"""Loading delivered CSV files into the keyed tables.

The loaders read delivered lines (path, line number, text), bind fields by
position under a declared layout, quarantine rejected lines with their
reason, collapse accepted rows to one per key and write the keyed tables to
new locations. The nightly build adds the rates and repoints the catalog
table only after the write succeeded; the incremental loader records which
files it has loaded so that every run takes only new files.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.plans.people import CLEAN_PEOPLE_SQL, clean_people
from seasonstats.plans.seasons import latest_by_key, with_rates
from seasonstats.schemas import (
    PEOPLE_SCHEMA, RATE_COLUMNS, REJECTS_SCHEMA, SEASON_SCHEMA, STINT_COLUMNS, STINT_SCHEMA,
)
from seasonstats.session import checkpoint_root, materialize, new_location
from seasonstats.sources.delimited import (
    BATTING_LAYOUT, PEOPLE_LAYOUT, accepted_rows, data_lines, header_style, judge_lines,
    keep_where, parse_lines, read_lines, rejected_rows,
)
from seasonstats.sources.tables import (
    create_table, create_tables, read_source, read_table, register_location, write_table,
)

# ---------------------------------------------------------------------------
# DataFrame operators
# ---------------------------------------------------------------------------


def parsed_batting(lines: DataFrame) -> DataFrame:
    return parse_lines(data_lines(lines, BATTING_LAYOUT), BATTING_LAYOUT)


def parsed_people(lines: DataFrame) -> DataFrame:
    return parse_lines(data_lines(lines, PEOPLE_LAYOUT), PEOPLE_LAYOUT)


def mapped_stints(lines: DataFrame) -> DataFrame:
    """One typed stint row per accepted batting line, with its file and line number."""
    return accepted_rows(parsed_batting(lines), BATTING_LAYOUT, keep_origin=True)


def all_rejects(lines: DataFrame) -> DataFrame:
    """Every rejected data line of the batting and biography files, with its reason.

    One pass over the lines: each is judged under its file's layout.
    """
    judged = judge_lines(lines, [BATTING_LAYOUT, PEOPLE_LAYOUT])
    return keep_where(judged, F.col("kind").isNotNull() & F.col("reason").isNotNull(),
                      ["path", "line_no", "kind", "reason", F.col("text").alias("line")])


def season_table_from_rows(stints: DataFrame) -> DataFrame:
    """Collapse accepted stint rows to the keyed season table with NULL rates."""
    return latest_by_key(stints).select(
        *STINT_COLUMNS, *[F.lit(None).cast("double").alias(c) for c in RATE_COLUMNS])


def file_summary(lines: DataFrame) -> DataFrame:
    """Per delivered file: kind, header spelling, data lines, accepted and rejected.

    Files whose path names no batting folder are judged as biography files.
    One pass over the lines feeds one grouped aggregate per file; the header
    comes from line 1 in the same aggregate.
    """
    judged = judge_lines(lines, [BATTING_LAYOUT], fallback=PEOPLE_LAYOUT).select(
        "path", "line_no", "reason", F.lit(None).cast("string").alias("_header"))
    headers = lines.where(F.col("line_no") == 1).select(
        "path", "line_no", F.lit(None).cast("string").alias("reason"),
        header_style(F.col("line")).alias("_header"))
    body = F.col("line_no") != 1
    out = judged.unionByName(headers).groupBy("path").agg(
        F.max("_header").alias("header_style"),
        F.count(F.when(body, 1)).alias("data_lines"),
        F.count(F.when(body & F.col("reason").isNull(), 1)).alias("accepted"),
        F.count(F.when(body & F.col("reason").isNotNull(), 1)).alias("rejected"))
    kind = F.when(F.col("path").contains(BATTING_LAYOUT.path_marker), F.lit("batting")) \
        .otherwise(F.lit("people"))
    return out.select("path", kind.alias("kind"), "header_style", "data_lines", "accepted",
                      "rejected")


# ---------------------------------------------------------------------------
# Batch jobs
# ---------------------------------------------------------------------------


def _warehouse(spark: SparkSession, namespace: str) -> str:
    return f"{checkpoint_root(spark)}/seasonstats/warehouse/{namespace}.db"


def load_batting_job(spark: SparkSession, lines: DataFrame, namespace: str) -> tuple[str, str]:
    """Load batting files into ``namespace.player_batting_by_year``; quarantine bad lines.

    The parsed lines are written once to the shared folder, so the accepted
    rows and the quarantine come from one parse. Returns (table path,
    quarantine path).
    """
    create_tables(spark, namespace, _warehouse(spark, namespace))
    parsed = materialize(parsed_batting(lines), "parsed_batting_lines")
    quarantine = write_table(rejected_rows(parsed, BATTING_LAYOUT),
                             new_location(spark, "batting_quarantine"))
    seasons = season_table_from_rows(accepted_rows(parsed, BATTING_LAYOUT))
    table = write_table(seasons, new_location(spark, "player_batting_by_year"))
    register_location(spark, f"`{namespace}`.player_batting_by_year", table, SEASON_SCHEMA)
    return table, quarantine


def load_players_job(spark: SparkSession, lines: DataFrame, namespace: str) -> tuple[str, str]:
    """Load biography files into ``namespace.player_info``; quarantine bad lines."""
    create_tables(spark, namespace, _warehouse(spark, namespace))
    parsed = materialize(parsed_people(lines), "parsed_people_lines")
    quarantine = write_table(rejected_rows(parsed, PEOPLE_LAYOUT),
                             new_location(spark, "people_quarantine"))
    players = clean_people(accepted_rows(parsed, PEOPLE_LAYOUT))
    table = write_table(players, new_location(spark, "player_info"))
    register_location(spark, f"`{namespace}`.player_info", table, PEOPLE_SCHEMA)
    return table, quarantine


def nightly_season_build_job(spark: SparkSession, lines: DataFrame,
                             namespace: str = "seasonstats") -> tuple[str, str]:
    """Delivered batting files to the filled season table in one batch job.

    Creates the tables if absent, parses once, writes the quarantine, collapses
    accepted lines to one row per season, fills the rates, writes the table to
    a new location and only then repoints ``namespace.player_batting_by_year``.
    A failure before the repoint leaves readers on the previous table.
    """
    create_tables(spark, namespace, _warehouse(spark, namespace))
    parsed = materialize(parsed_batting(lines), "parsed_batting_lines")
    quarantine = write_table(rejected_rows(parsed, BATTING_LAYOUT),
                             new_location(spark, "batting_quarantine"))
    filled = with_rates(latest_by_key(accepted_rows(parsed, BATTING_LAYOUT)))
    table = write_table(filled, new_location(spark, "player_batting_by_year"))
    register_location(spark, f"`{namespace}`.player_batting_by_year", table, SEASON_SCHEMA)
    return table, quarantine


def build_database_job(spark: SparkSession, folder: str, namespace: str = "seasonstats",
                       seasons_table: str = "player_batting_by_year", players_table: str = "player_info",
                       rejects_table: str = "rejected_lines") -> None:
    """A folder of delivered CSV files to named tables of seasons, players and rejected lines.

    Files are told apart by their place below ``folder``: those in a folder
    ``batting`` hold stints, those in ``people`` biographies. The season table
    comes with its rates filled. All three tables are created if absent, and are
    repointed only after everything has been written. The same files
    always give the same tables.
    """
    tables = {seasons_table: SEASON_SCHEMA, players_table: PEOPLE_SCHEMA, rejects_table: REJECTS_SCHEMA}
    for table, schema in tables.items():
        create_table(spark, namespace, table, schema, _warehouse(spark, namespace))
    root = folder.rstrip("/")
    start = F.instr("path", root)
    below = F.when(start > 0, F.substr("path", start + F.lit(len(root)))).otherwise(F.col("path"))
    lines = read_lines(spark, folder).withColumn("path", below)
    batting = materialize(parsed_batting(lines), "parsed_batting_lines")
    people = materialize(parsed_people(lines), "parsed_people_lines")
    written = {
        seasons_table: with_rates(latest_by_key(accepted_rows(batting, BATTING_LAYOUT))),
        players_table: clean_people(accepted_rows(people, PEOPLE_LAYOUT)),
        rejects_table: rejected_rows(batting, BATTING_LAYOUT).unionByName(rejected_rows(people, PEOPLE_LAYOUT)),
    }
    paths = {table: write_table(rows, new_location(spark, table)) for table, rows in written.items()}
    for table, path in paths.items():
        register_location(spark, f"`{namespace}`.`{table}`", path, tables[table])


def named_seasons(seasons: DataFrame, players: DataFrame) -> DataFrame:
    """The seasons with their players' names, which are NULL for players without a biography."""
    return seasons.join(players.select("playerid", "namefirst", "namelast"), "playerid", "left").select(
        "playerid", "yearid", "stint", "teamid", "namefirst", "namelast", "hits", "ab", "batting_avg", "slg", "obp")


_MANIFEST_SCHEMA = "run_id bigint, path string, table_path string"


def _read_manifest(spark: SparkSession, state_dir: str) -> DataFrame | None:
    try:
        return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{state_dir}/manifest")
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        return None


def loaded_seasons(spark: SparkSession, state_dir: str) -> DataFrame:
    """The keyed season table that all committed runs of ``load_new_files`` have loaded."""
    manifest = _read_manifest(spark, state_dir)
    parts = [] if manifest is None else [r[0] for r in manifest.select("table_path").distinct().collect()]
    if not parts:
        return spark.createDataFrame([], STINT_SCHEMA)
    return latest_by_key(spark.read.schema(STINT_SCHEMA).parquet(*parts))


def load_new_files(spark: SparkSession, lines: DataFrame, state_dir: str) -> str | None:
    """One incremental run: load the batting files that no earlier run has loaded.

    A run writes the seasons of its own files alone, as one part of the table;
    ``loaded_seasons`` puts the parts together under the collapse rule of the full
    load. Any split of the files into runs, in any order, therefore ends with the
    same table as one full load. The manifest in ``state_dir`` records every
    loaded path with its part and is written last: a run that stops part-way
    leaves no entry, and its rerun loads the same files again. Returns the part's
    path, or None if there was no new file.
    """
    manifest = _read_manifest(spark, state_dir)
    batting_lines = lines.where(F.col("path").contains(BATTING_LAYOUT.path_marker))
    if manifest is not None:
        batting_lines = batting_lines.join(manifest.select("path").distinct(), "path", "left_anti")
    new_paths = batting_lines.select("path").distinct()
    if new_paths.limit(1).count() == 0:
        return None
    run_id = 0 if manifest is None else manifest.agg(F.coalesce(F.max("run_id") + 1, F.lit(0))).first()[0]
    part = f"{state_dir}/tables/run-{run_id}-{uuid.uuid4().hex}"
    write_table(latest_by_key(accepted_rows(parsed_batting(batting_lines), BATTING_LAYOUT)), part)
    entries = new_paths.select(F.lit(run_id).cast("bigint").alias("run_id"), "path",
                               F.lit(part).alias("table_path"))
    entries.coalesce(1).write.mode("append").parquet(f"{state_dir}/manifest")
    return part


# ---------------------------------------------------------------------------
# Queries over the source tables
# ---------------------------------------------------------------------------


def _lines(spark, data_dir):
    return read_source(spark, data_dir, "csv_lines")


def run_csv_mapped_load(spark: SparkSession, data_dir: str) -> DataFrame:
    return mapped_stints(_lines(spark, data_dir))


def run_csv_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rejected lines, written to the quarantine table and read back."""
    out = write_table(all_rejects(_lines(spark, data_dir)), new_location(spark, "csv_rejects"))
    return spark.read.parquet(out)


def run_load_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return file_summary(_lines(spark, data_dir))


def run_load_batting(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = load_batting_job(spark, _lines(spark, data_dir), "seasonstats")
    return read_table(spark, table, SEASON_SCHEMA)


def run_load_players(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = load_players_job(spark, _lines(spark, data_dir), "seasonstats")
    return read_table(spark, table, PEOPLE_SCHEMA)


def run_nightly_season_build(spark: SparkSession, data_dir: str) -> DataFrame:
    table, _ = nightly_season_build_job(spark, _lines(spark, data_dir), "seasonstats")
    return read_table(spark, table, SEASON_SCHEMA)


def run_incremental_file_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the files in three runs, each after a further part of them has been delivered."""
    state = new_location(spark, "incremental_load")
    lines = _lines(spark, data_dir)
    delivery = F.pmod(F.xxhash64("path"), F.lit(3))
    for latest in range(3):
        load_new_files(spark, lines.where(delivery <= latest), state)
    return loaded_seasons(spark, state)


# ---------------------------------------------------------------------------
# DuckDB reference SQL
# ---------------------------------------------------------------------------
# The reference parser splits with a quote-aware regular expression and
# applies the same acceptance rules as the Spark expressions above.

_SPLIT = r"""regexp_extract_all(',' || regexp_replace(line, '\r$', ''), ',((?:[^,"]|"[^"]*(?:"|$))*)', 1)"""
_UNQUOTE = ("list_transform({raw}, lambda f: CASE WHEN length(f) >= 2 AND starts_with(f, '\"') "
            "AND ends_with(f, '\"') THEN replace(f[2:length(f) - 1], '\"\"', '\"') ELSE f END)")


def _field_checks(types, keys):
    checks = []
    for i, t in enumerate(types, start=1):
        f = f"f[{i}]"
        if t == "int":
            checks.append(f"({f} = '' OR (regexp_full_match({f}, '-?[0-9]+') "
                          f"AND TRY_CAST({f} AS INTEGER) IS NOT NULL))")
        elif t == "double":
            checks.append(f"({f} = '' OR regexp_full_match({f}, '-?[0-9]+(\\.[0-9]+)?'))")
        elif t == "date":
            checks.append(f"({f} = '' OR (regexp_full_match({f}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') "
                          f"AND TRY_CAST({f} AS DATE) IS NOT NULL))")
    empty = " OR ".join(f"f[{k + 1}] = ''" for k in keys)
    return empty, " AND ".join(checks)


def _typed_sql(columns, types):
    out = []
    for i, (c, t) in enumerate(zip(columns, types), start=1):
        v = f"nullif(f[{i}], '')"
        cast = {"int": "INTEGER", "double": "DOUBLE", "date": "DATE", "string": "VARCHAR"}[t]
        out.append(f"CAST({v} AS {cast}) AS {c}")
    return ", ".join(out)


def _parsed_sql(layout):
    empty, valid = _field_checks(layout.types, layout.key_positions)
    n = len(layout.columns)
    return f"""
SELECT path, line_no, regexp_replace(line, '\\r$', '') AS text, f,
       CASE WHEN len(f) <> {n} THEN 'field_count' WHEN {empty} THEN 'empty_key'
            WHEN NOT ({valid}) THEN 'bad_value' END AS reason
FROM (SELECT *, {_UNQUOTE.format(raw=_SPLIT)} AS f FROM csv_lines
      WHERE contains(path, '{layout.path_marker}') AND line_no <> 1)
"""


_BATTING_PARSED = _parsed_sql(BATTING_LAYOUT)
_PEOPLE_PARSED = _parsed_sql(PEOPLE_LAYOUT)

CSV_MAPPED_LOAD_SQL = f"""
SELECT path, line_no, {_typed_sql(BATTING_LAYOUT.columns, BATTING_LAYOUT.types)}
FROM ({_BATTING_PARSED}) WHERE reason IS NULL
"""

CSV_REJECTS_SQL = f"""
SELECT path, line_no, 'batting' AS kind, reason, text AS line FROM ({_BATTING_PARSED})
WHERE reason IS NOT NULL
UNION ALL
SELECT path, line_no, 'people' AS kind, reason, text AS line FROM ({_PEOPLE_PARSED})
WHERE reason IS NOT NULL
"""

_SEASON_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in STINT_COLUMNS[2:])

LOAD_BATTING_SQL = f"""
SELECT * EXCLUDE (path, line_no), NULL::DOUBLE AS batting_avg, NULL::DOUBLE AS obp,
       NULL::DOUBLE AS slg, NULL::DOUBLE AS ops, NULL::DOUBLE AS ops_plus
FROM ({CSV_MAPPED_LOAD_SQL})
QUALIFY row_number() OVER (PARTITION BY playerid, yearid ORDER BY {_SEASON_ORDER}) = 1
"""

_PEOPLE_ACCEPTED = f"""
SELECT {_typed_sql(PEOPLE_LAYOUT.columns, PEOPLE_LAYOUT.types)} FROM ({_PEOPLE_PARSED})
WHERE reason IS NULL
"""

LOAD_PLAYERS_SQL = CLEAN_PEOPLE_SQL.replace("FROM people", f"FROM ({_PEOPLE_ACCEPTED})")

LOAD_SUMMARY_SQL = f"""
WITH p AS (
  SELECT path, reason FROM ({_parsed_sql(BATTING_LAYOUT)})
  UNION ALL
  SELECT path, reason FROM ({_parsed_sql(PEOPLE_LAYOUT).replace(
      "contains(path, '/people/')", "NOT contains(path, '/batting/')")})
),
c AS (SELECT path, count(*) AS data_lines, count(*) FILTER (WHERE reason IS NULL) AS accepted,
             count(*) FILTER (WHERE reason IS NOT NULL) AS rejected FROM p GROUP BY path),
h AS (SELECT path, CASE WHEN starts_with(ltrim(line, chr(65279)), 'playerID') THEN 'camel'
                        WHEN starts_with(ltrim(line, chr(65279)), 'player_id') THEN 'snake'
                        ELSE 'other' END AS header_style
      FROM csv_lines WHERE line_no = 1),
d AS (SELECT DISTINCT path FROM csv_lines)
SELECT d.path, CASE WHEN contains(d.path, '/batting/') THEN 'batting' ELSE 'people' END AS kind,
       h.header_style, coalesce(c.data_lines, 0) AS data_lines, coalesce(c.accepted, 0) AS accepted,
       coalesce(c.rejected, 0) AS rejected
FROM d LEFT JOIN h USING (path) LEFT JOIN c USING (path)
"""

_FILLED_FROM_LOAD = f"""
SELECT * EXCLUDE (batting_avg, obp, slg, ops, ops_plus),
       CAST(hits AS BIGINT) / nullif(CAST(ab AS BIGINT), 0) AS batting_avg,
       CASE WHEN yearid >= 1954 THEN (CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp + sf, 0)
            ELSE (CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp, 0) END AS obp,
       (CAST(hits AS BIGINT) + doubles + 2 * CAST(triples AS BIGINT) + 3 * CAST(hr AS BIGINT))
         / nullif(CAST(ab AS BIGINT), 0) AS slg,
       NULL::DOUBLE AS ops, NULL::DOUBLE AS ops_plus
FROM ({LOAD_BATTING_SQL})
"""

NIGHTLY_SEASON_BUILD_SQL = _FILLED_FROM_LOAD

INCREMENTAL_FILE_LOAD_SQL = f"SELECT {', '.join(STINT_COLUMNS)} FROM ({LOAD_BATTING_SQL})"
