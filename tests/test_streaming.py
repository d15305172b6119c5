"""Streaming jobs: any batching and any restart end with the batch result."""

import datetime as dt

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seasonstats.plans import loads, revisions, seasons
from seasonstats.schemas import CSV_LINES_SCHEMA, REVISION_SCHEMA, STINT_COLUMNS, STINT_SCHEMA
from seasonstats.sources.tables import read_source
from seasonstats.streaming import corrections as C
from seasonstats.streaming.versions import VersionLog


def _rows(df, cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def _stage(df, folder, parts):
    """Split ``df`` in table order into ``parts`` folders of one file each."""
    ordered = df.withColumn("_i", F.monotonically_increasing_id())
    tagged = ordered.withColumn("_b", F.ntile(parts).over(Window.orderBy("_i")))
    for b in range(1, parts + 1):
        tagged.where(F.col("_b") == b).drop("_i", "_b").coalesce(1).write.parquet(f"{folder}/part{b:03d}")
    return [f"{folder}/part{b:03d}" for b in range(1, parts + 1)]


def _deliver(spark, staged, source):
    """Add staged files to the flat source folder; each file is one micro-batch."""
    for p in staged:
        spark.read.parquet(p).coalesce(1).write.mode("append").parquet(source)


@pytest.fixture(scope="module")
def medium_revisions(spark, medium):
    return read_source(spark, medium, "batting_revisions")


def test_corrections_in_batches_with_restart(spark, medium, medium_revisions, tmp_path):
    staged = _stage(medium_revisions, str(tmp_path / "staged"), 4)
    source = str(tmp_path / "source")
    state = str(tmp_path / "state")
    base = seasons.clean_stints(read_source(spark, medium, "batting"))
    expected = _rows(revisions.apply_corrections(base, medium_revisions), STINT_COLUMNS)

    # First run sees two files, one per micro-batch, then stops.
    _deliver(spark, staged[:2], source)
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    C.start_apply_revisions(spark, base, stream, state, keep_rates=True).awaitTermination()
    # The rest arrives; a restart from the checkpoint takes only the new files.
    _deliver(spark, staged[2:], source)
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    C.start_apply_revisions(spark, base, stream, state, keep_rates=True).awaitTermination()
    assert _rows(C.current_stints(spark, state), STINT_COLUMNS) == expected

    rates = seasons.with_rates(seasons.latest_by_key(revisions.apply_corrections(base, medium_revisions)))
    assert _rows(C.current_rates(spark, state), C.RATE_TABLE_COLUMNS) == _rows(rates, C.RATE_TABLE_COLUMNS)

    # A batch has stored its own corrections alone.
    parts = VersionLog(spark, state).parts("stints")
    assert len(parts) == 5
    for stored, delivered in zip(parts[1:], staged):
        assert spark.read.parquet(stored).count() <= spark.read.parquet(delivered).count()
    C.compact(spark, state)
    assert len(VersionLog(spark, state).parts("stints")) == len(VersionLog(spark, state).parts("rates")) == 1
    assert _rows(C.current_rates(spark, state), C.RATE_TABLE_COLUMNS) == _rows(rates, C.RATE_TABLE_COLUMNS)

    # Re-running with nothing new changes nothing.
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    C.start_apply_revisions(spark, base, stream, state).awaitTermination()
    assert _rows(C.current_stints(spark, state), STINT_COLUMNS) == expected


def test_replayed_batch_is_skipped(spark, tmp_path):
    log = VersionLog(spark, str(tmp_path / "v"))
    assert log.latest() is None
    p = log.new_path("t", 0)
    spark.range(3).write.parquet(p)
    log.commit(0, {"t": p})
    assert log.committed(0) and not log.committed(1)
    assert log.latest() == (0, {"t": p})


def test_later_revised_correction_is_not_overwritten(spark, tmp_path):
    # Two made-up corrections of one stint; the later-revised one arrives first
    # and is delivered twice.
    base = spark.createDataFrame([], STINT_SCHEMA)
    key = ["p1", 2000, 1, "AAA", "AL"]
    utc = dt.timezone.utc
    newer = (2, dt.datetime(2017, 1, 5, tzinfo=utc), dt.datetime(2017, 1, 3, tzinfo=utc), *key, *[9] * 17)
    older = (1, dt.datetime(2017, 1, 6, tzinfo=utc), dt.datetime(2017, 1, 2, tzinfo=utc), *key, *[5] * 17)
    source = str(tmp_path / "src")
    for row in (newer, older, newer):
        spark.createDataFrame([row], REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    state = str(tmp_path / "state")
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    C.start_apply_revisions(spark, base, stream, state).awaitTermination()
    (row,) = C.current_stints(spark, state).collect()
    assert row.games == 9

    # Rates switched on later cover the seasons of earlier batches too.
    other = (3, *newer[1:3], "p2", *newer[4:])
    spark.createDataFrame([other], REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(source)
    C.start_apply_revisions(spark, base, C.stream_source(spark, source, REVISION_SCHEMA), state,
                            keep_rates=True).awaitTermination()
    assert {r.playerid for r in C.current_rates(spark, state).collect()} == {"p1", "p2"}


def test_csv_ingest_in_batches_equals_batch_load(spark, medium, tmp_path):
    lines = read_source(spark, medium, "csv_lines")
    staged = _stage(lines, str(tmp_path / "staged"), 3)
    source = str(tmp_path / "source")
    _deliver(spark, staged, source)
    state = str(tmp_path / "state")
    stream = C.stream_source(spark, source, CSV_LINES_SCHEMA, max_files_per_trigger=1)
    C.start_csv_ingest(spark, stream, state).awaitTermination()
    expected = loads.season_table_from_rows(loads.mapped_stints(lines).drop("path", "line_no"))
    assert _rows(C.ingested_seasons(spark, state), STINT_COLUMNS) == _rows(expected, STINT_COLUMNS)
    quarantine = C.quarantined_lines(spark, state)
    batch_rejects = loads.all_rejects(lines).where(F.col("kind") == "batting")
    cols = ["path", "line_no", "kind", "reason", "line"]
    assert _rows(quarantine, cols) == _rows(batch_rejects, cols)


def test_dedupe_writes_each_correction_once(spark, medium, medium_revisions, tmp_path):
    staged = _stage(medium_revisions, str(tmp_path / "staged"), 3)
    source = str(tmp_path / "source")
    _deliver(spark, staged, source)
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    sink, ckpt = str(tmp_path / "sink"), str(tmp_path / "ckpt")
    C.start_dedupe(spark, stream, sink, ckpt).awaitTermination()
    C.start_dedupe(spark, C.stream_source(spark, source, REVISION_SCHEMA), sink, ckpt).awaitTermination()
    out = spark.read.parquet(sink)
    distinct = medium_revisions.select("revision_id").distinct().count()
    assert out.count() == distinct == out.select("revision_id").distinct().count()


def test_hourly_counts_are_final_and_bounded(spark, medium, medium_revisions, tmp_path):
    staged = _stage(medium_revisions, str(tmp_path / "staged"), 3)
    source = str(tmp_path / "source")
    _deliver(spark, staged, source)
    stream = C.stream_source(spark, source, REVISION_SCHEMA, max_files_per_trigger=1)
    sink = str(tmp_path / "sink")
    C.start_hourly_counts(spark, stream, sink, str(tmp_path / "ckpt")).awaitTermination()
    out = spark.read.parquet(sink)
    assert out.groupBy("window_start").count().where("count > 1").count() == 0
    total = out.agg(F.sum("corrections")).first()[0]
    assert 0 < total <= medium_revisions.select("revision_id").distinct().count()
