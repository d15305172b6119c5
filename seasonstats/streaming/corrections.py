"""Structured Streaming jobs over the correction stream and delivered CSV lines.

Every job reads its source with a declared schema, keeps a checkpoint, and
can be stopped after any micro-batch and restarted: Spark replays the
unfinished batch from the checkpoint, and the sinks make that replay
harmless (the file sink's own log, or the committed table parts of
``VersionLog`` for keyed upserts). A keyed upsert writes the rows of its batch
alone; readers keep the greatest row per key of all parts, and ``compact``
joins the parts up now and then. Merges are order-independent, so batch sizes
and restarts never change the result.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from seasonstats.operators.keyed import greatest_per_key
from seasonstats.plans.revisions import APPLY_REVISIONS_SQL
from seasonstats.plans.loads import INCREMENTAL_FILE_LOAD_SQL
from seasonstats.plans.seasons import clean_stints, latest_by_key, with_rates
from seasonstats.schemas import (
    CSV_LINES_SCHEMA, REVISION_COLUMNS, REVISION_SCHEMA, SEASON_KEY, STINT_COLUMNS, STINT_KEY,
    STINT_SCHEMA,
)
from seasonstats.session import materialize, new_location
from seasonstats.sources.delimited import (
    BATTING_LAYOUT, accepted_rows, data_lines, parse_lines, rejected_rows,
)
from seasonstats.sources.tables import read_source, source_path
from seasonstats.streaming.versions import WHOLE, VersionLog

_VERSIONED = T.StructType([*STINT_SCHEMA.fields, T.StructField("revised_at", T.TimestampType()),
                           T.StructField("revision_id", T.LongType())])
RATE_TABLE_COLUMNS = ["playerid", "yearid", "stint", "batting_avg", "slg", "obp"]


def stream_source(spark: SparkSession, path: str, schema: T.StructType,
                  max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming scan of Parquet files under ``path`` (a folder, or one ``.parquet`` file)."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path.endswith(".parquet"):
        # The file source lists folders; a one-character class makes a single
        # file a pattern that matches only itself.
        path = path[:-1] + "[" + path[-1] + "]"
    return reader.parquet(path)


def _start(stream: DataFrame, checkpoint: str, available_now: bool, **foreach) -> StreamingQuery:
    writer = stream.writeStream.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer
    if "batch_fn" in foreach:
        writer = writer.foreachBatch(foreach["batch_fn"])
    return writer.start()


# ---------------------------------------------------------------------------
# Corrections applied to the stint table
# ---------------------------------------------------------------------------


def _newest_stints(rows: DataFrame) -> DataFrame:
    """Greatest row per stint key by (revised_at, revision_id); base rows have NULL there."""
    return greatest_per_key(rows, STINT_KEY, ["revised_at", "revision_id"])


def _newest_rates(rows: DataFrame) -> DataFrame:
    return greatest_per_key(rows, SEASON_KEY, ["batch_id"])


def _season_rates(stints: DataFrame, batch_id: int) -> DataFrame:
    rates = with_rates(latest_by_key(stints.select(*STINT_COLUMNS)))
    return rates.select(*RATE_TABLE_COLUMNS, F.lit(batch_id).cast("bigint").alias("batch_id"))


def start_apply_revisions(spark: SparkSession, base_stints: DataFrame, corrections: DataFrame,
                          state_dir: str, keep_rates: bool = False,
                          available_now: bool = True) -> StreamingQuery:
    """Upsert every micro-batch of corrections into the stored stint table.

    A batch adds its winning rows to the table's parts, so it writes no more
    than it brings. Each row keeps its revised_at and revision_id: a
    correction arriving after a later-revised one for the same key never
    overwrites it, and re-delivered rows change nothing. With ``keep_rates``
    the season rate table (highest stint per season, with average,
    slugging and on-base) is kept current too: the seasons touched by the
    batch are recomputed and added to its parts. Rates switched on later are
    first computed for all seasons.
    """
    log = VersionLog(spark, state_dir)
    if log.latest() is None:
        first = {"stints" + WHOLE: log.new_path("stints", -1)}
        base = base_stints.select(*STINT_COLUMNS, F.lit(None).cast("timestamp").alias("revised_at"),
                                  F.lit(None).cast("bigint").alias("revision_id"))
        base.write.parquet(first["stints" + WHOLE])
        if keep_rates:
            first["rates" + WHOLE] = log.new_path("rates", -1)
            _season_rates(base, -1).write.parquet(first["rates" + WHOLE])
        log.commit(-1, first)

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        # Micro-batches commit in order, so a replayed batch is at or below
        # the newest committed id.
        last_id, last = log.latest()
        if batch_id <= last_id:
            return
        out = {"stints": log.new_path("stints", batch_id)}
        _newest_stints(batch.select(*STINT_COLUMNS, "revised_at", "revision_id")).write.parquet(out["stints"])
        if keep_rates:
            stints = spark.read.schema(_VERSIONED).parquet(*log.parts("stints"), out["stints"])
            name = "rates" + WHOLE
            if {"rates", name} & last.keys():  # otherwise they were not kept up to this batch
                name = "rates"
                touched = spark.read.schema(_VERSIONED).parquet(out["stints"]).select(*SEASON_KEY).distinct()
                stints = stints.join(touched, SEASON_KEY, "left_semi")
            out[name] = log.new_path("rates", batch_id)
            _season_rates(_newest_stints(stints), batch_id).write.parquet(out[name])
        log.commit(batch_id, out)

    return _start(corrections.select(*REVISION_COLUMNS), f"{state_dir}/_checkpoint",
                  available_now, batch_fn=upsert_batch)


def current_stints(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = VersionLog(spark, state_dir).parts("stints")
    return _newest_stints(spark.read.schema(_VERSIONED).parquet(*parts)).select(*STINT_COLUMNS)


def current_rates(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = VersionLog(spark, state_dir).parts("rates")
    return _newest_rates(spark.read.parquet(*parts)).select(*RATE_TABLE_COLUMNS)


def compact(spark: SparkSession, state_dir: str) -> None:
    """Write each stored table of a stream as one part, which readers then use alone.

    Run it beside the stream or between runs, as often as reading many parts
    costs more than writing the table once. Earlier parts stay where they are
    for readers that still use them.
    """
    log = VersionLog(spark, state_dir)
    latest = log.latest()
    if latest is None:
        return
    batch_id, last = latest
    whole = {}
    for name, newest in (("stints", _newest_stints), ("rates", _newest_rates), ("seasons", latest_by_key)):
        # A table that the last batch left out is out of date: its next part will be a whole one.
        parts = log.parts(name) if {name, name + WHOLE} & last.keys() else []
        if len(parts) > 1:
            whole[name + WHOLE] = log.new_path(name, batch_id)
            newest(spark.read.parquet(*parts)).write.parquet(whole[name + WHOLE])
    if whole:
        log.commit(batch_id, whole)


# ---------------------------------------------------------------------------
# Delivered CSV lines into the keyed season table
# ---------------------------------------------------------------------------


def start_csv_ingest(spark: SparkSession, lines: DataFrame, state_dir: str,
                     available_now: bool = True) -> StreamingQuery:
    """Parse batting lines as they arrive; quarantine rejects; upsert accepted rows by season.

    The header is line 1 of each file, so each line is judged on its own
    and any batching gives the same split. Accepted rows join the parts of the
    stored season table, which are read under the keyed collapse rule (highest
    stint, then the greatest row), whatever their order.
    """
    log = VersionLog(spark, state_dir)

    def ingest_batch(batch: DataFrame, batch_id: int) -> None:
        latest = log.latest()
        if latest is not None and batch_id <= latest[0]:
            return
        parsed = materialize(parse_lines(data_lines(batch, BATTING_LAYOUT), BATTING_LAYOUT), "streamed_lines")
        out = {"seasons": log.new_path("seasons", batch_id),
               "quarantine": log.new_path("quarantine", batch_id)}
        latest_by_key(accepted_rows(parsed, BATTING_LAYOUT)).write.parquet(out["seasons"])
        rejected_rows(parsed, BATTING_LAYOUT).write.parquet(out["quarantine"])
        log.commit(batch_id, out)

    return _start(lines.select("path", "line_no", "line"), f"{state_dir}/_checkpoint",
                  available_now, batch_fn=ingest_batch)


def ingested_seasons(spark: SparkSession, state_dir: str) -> DataFrame:
    parts = VersionLog(spark, state_dir).parts("seasons")
    if not parts:
        return spark.createDataFrame([], STINT_SCHEMA)
    return latest_by_key(spark.read.schema(STINT_SCHEMA).parquet(*parts))


def quarantined_lines(spark: SparkSession, state_dir: str) -> DataFrame:
    paths = VersionLog(spark, state_dir).paths("quarantine")
    schema = "path string, line_no bigint, kind string, reason string, line string"
    return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)


# ---------------------------------------------------------------------------
# Deduplication and windowed counts
# ---------------------------------------------------------------------------


def start_dedupe(spark: SparkSession, corrections: DataFrame, sink: str, checkpoint: str,
                 horizon: str | None = None, available_now: bool = True) -> StreamingQuery:
    """Write each correction once to a Parquet sink, dropping re-deliveries.

    Without ``horizon`` every revision_id seen stays in the state store, so
    the result is exact whatever the arrival order. With a horizon such as
    ``"30 days"`` the state of a revision_id expires once arrivals have moved
    that far past it, which bounds the state; a re-delivery arriving later
    than that would be written again. The file sink's log makes the output
    exactly-once across restarts.
    """
    stream = corrections.select(*REVISION_COLUMNS)
    if horizon:
        stream = stream.withWatermark("received_at", horizon).dropDuplicatesWithinWatermark(
            ["revision_id"])
    else:
        stream = stream.dropDuplicates(["revision_id"])
    writer = (stream.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def start_hourly_counts(spark: SparkSession, corrections: DataFrame, sink: str, checkpoint: str,
                        delay: str = "2 hours", available_now: bool = True) -> StreamingQuery:
    """Hourly correction counts by revision time, final once the watermark passes the hour.

    The watermark trails the latest revised_at seen by ``delay``. A
    correction revised before the watermark arrives too late for its hour,
    which is already final, and is dropped. Re-deliveries count once.
    """
    stream = corrections.select("revision_id", "revised_at").withWatermark("revised_at", delay)
    once = stream.dropDuplicatesWithinWatermark(["revision_id"])
    counts = once.groupBy(F.window("revised_at", "1 hour")).agg(
        F.count(F.lit(1)).alias("corrections"))
    out = counts.select(F.col("window.start").alias("window_start"),
                        F.col("window.end").alias("window_end"), "corrections")
    writer = (out.writeStream.format("parquet").option("path", sink)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


# ---------------------------------------------------------------------------
# Queries over the source tables, each run to the end of its stream
# ---------------------------------------------------------------------------


def _revision_stream(spark, data_dir):
    return stream_source(spark, source_path(data_dir, "batting_revisions"), REVISION_SCHEMA)


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()


def run_stream_apply_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "stream_apply_revisions")
    base = clean_stints(read_source(spark, data_dir, "batting"))
    _run(start_apply_revisions(spark, base, _revision_stream(spark, data_dir), state))
    return current_stints(spark, state)


def run_stream_season_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "stream_season_rates")
    base = clean_stints(read_source(spark, data_dir, "batting"))
    _run(start_apply_revisions(spark, base, _revision_stream(spark, data_dir), state,
                               keep_rates=True))
    return current_rates(spark, state)


def run_stream_csv_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "stream_csv_ingest")
    lines = stream_source(spark, source_path(data_dir, "csv_lines"), CSV_LINES_SCHEMA)
    _run(start_csv_ingest(spark, lines, state))
    return ingested_seasons(spark, state)


def run_dedupe_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "dedupe_revisions")
    _run(start_dedupe(spark, _revision_stream(spark, data_dir), f"{state}/sink",
                      f"{state}/_checkpoint"))
    return spark.read.schema(REVISION_SCHEMA).parquet(f"{state}/sink")


def run_watermarked_revision_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "watermarked_revision_counts")
    _run(start_hourly_counts(spark, _revision_stream(spark, data_dir), f"{state}/sink",
                             f"{state}/_checkpoint"))
    return spark.read.schema("window_start timestamp, window_end timestamp, corrections bigint") \
        .parquet(f"{state}/sink")


# ---------------------------------------------------------------------------
# DuckDB reference SQL: the batch result each stream must end with
# ---------------------------------------------------------------------------

STREAM_APPLY_REVISIONS_SQL = APPLY_REVISIONS_SQL

STREAM_SEASON_RATES_SQL = f"""
SELECT playerid, yearid, stint,
       CAST(hits AS BIGINT) / nullif(CAST(ab AS BIGINT), 0) AS batting_avg,
       (CAST(hits AS BIGINT) + doubles + 2 * CAST(triples AS BIGINT) + 3 * CAST(hr AS BIGINT))
         / nullif(CAST(ab AS BIGINT), 0) AS slg,
       CASE WHEN yearid >= 1954
            THEN (CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp + sf, 0)
            ELSE (CAST(hits AS BIGINT) + bb + hbp) / nullif(CAST(ab AS BIGINT) + bb + hbp, 0) END AS obp
FROM ({APPLY_REVISIONS_SQL})
QUALIFY row_number() OVER (PARTITION BY playerid, yearid ORDER BY
  {", ".join(f"{c} DESC NULLS LAST" for c in STINT_COLUMNS[2:])}) = 1
"""

STREAM_CSV_INGEST_SQL = INCREMENTAL_FILE_LOAD_SQL

DEDUPE_REVISIONS_SQL = "SELECT DISTINCT ON (revision_id) * FROM batting_revisions"
