"""Physical plans, models judged on held-out data, and text helpers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from seasonstats.functions.text import calendar_date, normalize_name, whole_years_between
from seasonstats.plans import careers, models, seasons
from seasonstats.sources.tables import read_source, read_table


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_analytics_job_is_one_scan_without_shuffle_or_python(spark, small):
    table = seasons.stored_season_table(spark, small)
    plan = _plan(seasons.with_rates(read_table(spark, table)))
    assert plan.count("FileScan parquet") == 1
    assert "Exchange" not in plan
    assert "Python" not in plan and "ArrowEval" not in plan
    assert "*(1) Project" in plan  # the projection runs inside whole-stage code generation


def test_era_filter_and_column_pruning_reach_the_scan(spark, small):
    table = seasons.stored_season_table(spark, small)
    df = seasons.seasons_between(read_table(spark, table), start=1954).select("playerid", "yearid", "hits", "ab")
    plan = _plan(df)
    assert "PushedFilters: [IsNotNull(yearid), GreaterThanOrEqual(yearid,1954)]" in plan
    assert "ReadSchema: struct<playerid:string,yearid:int,ab:int,hits:int>" in plan


def test_keyed_collapse_combines_before_the_shuffle(spark, small):
    plan = _plan(seasons.latest_by_key(read_source(spark, small, "batting")))
    assert plan.index("partial_max") > plan.index("Exchange")  # partial aggregate sits below it


def test_leaderboards_limit_each_group_before_the_shuffle(spark, small):
    plan = _plan(careers.run_season_leaders(spark, small))
    assert "WindowGroupLimit" in plan and "Partial" in plan


def test_next_season_model_beats_naive_guesses_on_held_out_players(spark, medium):
    totals = seasons.season_totals(seasons.clean_stints(read_source(spark, medium, "batting")))
    history = models.season_history(totals, read_source(spark, medium, "people")).cache()
    pairs = models.training_pairs(history)
    held_out = F.pmod(F.xxhash64("playerid"), F.lit(5)) == 0
    model = models.fit_next_season_model(pairs.where(~held_out))
    scored = model.transform(pairs.where(held_out))
    league = pairs.where(~held_out).agg(F.avg("next_avg")).first()[0]
    err = scored.agg(
        F.sqrt(F.avg((F.col("prediction") - F.col("next_avg")) ** 2)).alias("model"),
        F.sqrt(F.avg((F.col("batting_avg") - F.col("next_avg")) ** 2)).alias("same_again"),
        F.sqrt(F.avg((F.lit(league) - F.col("next_avg")) ** 2)).alias("league_mean"),
    ).first()
    assert err.model < err.same_again and err.model < err.league_mean


def test_clusters_cover_every_established_hitter(spark, medium):
    profiles = models._profiles(spark, medium)
    clusters = models.hitter_clusters(profiles, k=5)
    assert clusters.count() == profiles.count()
    assert clusters.select("cluster").distinct().count() == 5


@pytest.mark.parametrize("raw,folded", [
    (" Muñez ", "munez"), ("MÜLLER", "muller"), ("Østergaard", "østergaard"), ("O'Neil", "o'neil"),
    ("Çaason", "caason"), (None, None),
])
def test_name_folding(spark, raw, folded):
    got = spark.createDataFrame([(raw,)], "n string").select(normalize_name("n").alias("f")).first().f
    assert got == folded


def test_dates_and_whole_years(spark):
    df = spark.createDataFrame(
        [(1987, 2, 30, None), (1988, 2, 29, dt.date(2006, 2, 28)), (1990, 6, 15, dt.date(2010, 6, 15)),
         (1990, 13, 1, None), (None, 1, 1, None)],
        "y int, m int, d int, debut date")
    rows = df.select(calendar_date("y", "m", "d").alias("b"), "debut").collect()
    assert rows[0].b is None and rows[3].b is None and rows[4].b is None
    ages = df.select(whole_years_between(calendar_date("y", "m", "d"), F.col("debut")).alias("a")).collect()
    assert ages[1].a == 17 and ages[2].a == 20


def test_bucketed_season_table_is_not_shuffled_by_an_upsert(spark, small, tmp_path):
    from seasonstats.operators.keyed import upsert
    from seasonstats.plans.revisions import season_patch
    from seasonstats.sources.tables import write_bucketed

    spark.sql("CREATE DATABASE IF NOT EXISTS bucket_test")
    filled = seasons.with_rates(seasons.keyed_seasons(spark, small))
    write_bucketed(filled, "bucket_test.seasons", ["playerid", "yearid"], 8, str(tmp_path / "b"))
    base = spark.table("bucket_test.seasons")
    patch = season_patch(read_source(spark, small, "batting_revisions"))
    merged = upsert(base, patch, ["playerid", "yearid"], validate=False)
    merged.write.format("noop").mode("overwrite").save()
    lines = _plan(merged).splitlines()
    scan = next(i for i, line in enumerate(lines) if "bucket_test.seasons" in line)
    first_exchange = next(i for i, line in enumerate(lines) if "Exchange" in line)
    # The base side is printed first; no exchange sits above its bucketed scan.
    assert scan < first_exchange
    assert merged.count() == upsert(filled, patch, ["playerid", "yearid"]).count()


def test_profiles_are_totalled_once(spark, small):
    plan = models._profiles(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan and "Exchange" not in plan
