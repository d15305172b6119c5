"""Batch jobs: incremental file loads, writes to new locations, catalog lifecycle."""

import itertools
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from seasonstats.plans import loads, seasons, storage
from seasonstats.schemas import SEASON_SCHEMA, STINT_COLUMNS
from seasonstats.sources.tables import read_source, read_table, write_table


def _rows(df, cols=STINT_COLUMNS):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def lines(spark, small):
    return read_source(spark, small, "csv_lines").persist()


@pytest.fixture(scope="module")
def full_load(lines):
    return _rows(seasons.latest_by_key(loads.mapped_stints(lines).drop("path", "line_no")))


@pytest.fixture(scope="module")
def batting_paths(lines):
    return sorted(r.path for r in lines.where(F.col("path").contains("/batting/"))
                  .select("path").distinct().collect())


@pytest.mark.parametrize("order", [0, 1])
def test_any_split_and_order_equals_full_load(spark, lines, full_load, batting_paths, tmp_path, order):
    paths = list(itertools.permutations(batting_paths))[order * 3]
    state = str(tmp_path / "state")
    for i in range(len(paths)):
        arrived = lines.where(F.col("path").isin(list(paths[: i + 1])) | F.col("path").contains("/people/"))
        part = loads.load_new_files(spark, arrived, state)
        # Each run writes the seasons of its own new file and no others.
        new = lines.where(F.col("path") == paths[i])
        assert _rows(read_table(spark, part)) == _rows(seasons.latest_by_key(loads.mapped_stints(new).drop("path", "line_no")))
    assert _rows(loads.loaded_seasons(spark, state)) == full_load
    # Rerunning with no new file changes nothing.
    assert loads.load_new_files(spark, lines, state) is None
    assert _rows(loads.loaded_seasons(spark, state)) == full_load


def test_stopped_run_is_redone_without_doubling(spark, lines, full_load, batting_paths, tmp_path):
    state = str(tmp_path / "state")
    first = lines.where(F.col("path") == batting_paths[0])
    loads.load_new_files(spark, first, state)
    # A run that wrote its table version but stopped before committing the
    # manifest leaves an unreferenced folder; the next run loads those files again.
    orphan = f"{state}/tables/run-1-stopped"
    write_table(seasons.latest_by_key(loads.mapped_stints(lines).drop("path", "line_no")), orphan)
    assert loads.load_new_files(spark, lines, state) != orphan
    assert _rows(loads.loaded_seasons(spark, state)) == full_load


def test_yearly_analytics_job_refuses_to_overwrite_its_input(spark, small, tmp_path):
    with pytest.raises(ValueError):
        seasons.yearly_analytics_job(spark, str(tmp_path / "t"), str(tmp_path / "t"))


def test_yearly_analytics_job_reads_once_and_writes_new_table(spark, small, tmp_path):
    table = seasons.stored_season_table(spark, small)
    out = seasons.yearly_analytics_job(spark, table, str(tmp_path / "filled"))
    again = seasons.yearly_analytics_job(spark, out, str(tmp_path / "filled2"))
    filled = read_table(spark, out, SEASON_SCHEMA)
    assert _rows(filled, filled.columns) == _rows(read_table(spark, again, SEASON_SCHEMA), filled.columns)
    expected = seasons.with_rates(seasons.keyed_seasons(spark, small))
    assert _rows(filled, filled.columns) == _rows(expected, filled.columns)


def test_refresh_job_writes_table_and_report(spark, small, tmp_path):
    table = seasons.stored_season_table(spark, small)
    out = seasons.refresh_batting_avg_job(spark, table, str(tmp_path / "t"), str(tmp_path / "report"))
    report = spark.read.text(str(tmp_path / "report"))
    assert report.count() == read_table(spark, out).count()
    assert report.where(~F.col("value").startswith("\t")).count() == 0


def test_nightly_build_repoints_the_table_after_writing(spark, small):
    lines = read_source(spark, small, "csv_lines")
    first, _ = loads.nightly_season_build_job(spark, lines, "nightly_test")
    second, _ = loads.nightly_season_build_job(spark, lines, "nightly_test")
    assert first != second
    current = spark.table("nightly_test.player_batting_by_year")
    assert _rows(current, SEASON_SCHEMA.names) == _rows(read_table(spark, first, SEASON_SCHEMA), SEASON_SCHEMA.names)


def test_table_lifecycle_keeps_seasons_once(spark, small):
    out = storage.run_table_lifecycle(spark, small)
    assert out.count() == seasons.keyed_seasons(spark, small).count()


def test_partitioned_export_prunes_to_one_decade(spark, small, tmp_path):
    path = storage.export_partitioned(seasons.keyed_seasons(spark, small), str(tmp_path / "p"))
    decade = storage.read_seasons(spark, path, 1950, 1959)
    plan = decade._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(yearid" in plan
    years = {r.yearid for r in decade.select("yearid").distinct().collect()}
    assert years and all(1950 <= y <= 1959 for y in years)


def test_csv_export_round_trips_through_a_csv_reader(spark, small, tmp_path):
    filled = seasons.with_rates(seasons.keyed_seasons(spark, small))
    path = storage.write_delimited(storage.export_lines(filled), str(tmp_path / "csv"))
    back = spark.read.option("header", True).option("escape", '"').csv(path)
    assert back.columns[:3] == ["playerID", "yearID", "stint"] and back.columns[-1] == "SLG"
    got = {(r.playerID, int(r.yearID)): r for r in back.collect()}
    for r in filled.collect():
        b = got[(r.playerid, r.yearid)]
        assert (b.teamID or None) == r.teamid
        want = None if r.batting_avg is None else str(
            Decimal(repr(r.batting_avg)).quantize(Decimal("0.000001"), rounding=ROUND_HALF_UP))
        assert (b.BA or None) == want
