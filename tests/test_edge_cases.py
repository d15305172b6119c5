"""Expected values by hand for cases that ordinary data hardly shows."""

import os

import pytest
from pyspark.sql import functions as F
from seasonstats.operators.graph import connected_components
from seasonstats.operators.knn import exact_knn
from seasonstats.plans import distributions, loads, people, storage, teams
from seasonstats.schemas import STINT_SCHEMA

# A made-up delivered batting line.
LINE = "abc01,1990,1,BOS,AL,150,500,80,150,30,3,20,90,5,2,60,70,3,4,1,5,10"


def test_only_one_trailing_carriage_return_is_stripped(spark):
    rows = [("x/batting/a.csv", 1, "header"), ("x/batting/a.csv", 2, LINE + "\r"),
            ("x/batting/a.csv", 3, LINE + "\r\r"), ("x/batting/a.csv", 4, LINE.replace(",500,", ",500\r,"))]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    assert [r.line_no for r in loads.mapped_stints(lines).collect()] == [2]
    assert {(r.line_no, r.reason) for r in loads.all_rejects(lines).collect()} == {(3, "bad_value"), (4, "bad_value")}


def test_height_with_a_line_end_is_no_height(spark):
    df = spark.createDataFrame([("a", "74\n", 180.0), ("b", "6-2", 180.0)], "playerid string, height string, weight double")
    assert {r.playerid: r.height_in for r in people.measures(df).collect()} == {"a": None, "b": 74.0}


def test_correlation_of_a_constant_is_null(spark):
    batting = spark.createDataFrame([(f"T{i}", 1990, 0.3) for i in range(4)], "teamid string, yearid int, obp double")
    wins = spark.createDataFrame([(f"T{i}", 1990, i, 10) for i in range(4)], "teamid string, yearid int, w int, l int")
    assert [tuple(r) for r in teams.win_batting_correlation(batting, wins).collect()] == [(1990, 4, None)]


def test_no_finite_prior_at_either_end(spark):
    # A season of hitters who always or never hit: the likelihood rises towards a spread without limit.
    rows = [(f"p{i}", 1990, 10 * (i % 2), 10) for i in range(30)] + [(f"p{i}", 1991, 0, 10) for i in range(30)]
    df = spark.createDataFrame(rows, "playerid string, yearid int, hits long, ab long")
    got = distributions.empirical_bayes(df).select("yearid", "shrunk_avg", "alpha", "beta").distinct().collect()
    assert {tuple(r) for r in got} == {(1990, 0.5, None, None), (1991, 0.0, None, None)}


def test_neighbours_of_no_points(spark):
    none = spark.createDataFrame([], "id string, x double, y double, z double")
    assert exact_knn(none, "id", ["x", "y", "z"], 5).collect() == []


def test_a_long_chain_is_one_component(spark):
    edges = spark.range(300).select(F.col("id").alias("src"), (F.col("id") + 1).alias("dst"))
    found = connected_components(spark.range(301).toDF("node"), edges).select("component", "component_size").distinct()
    assert [tuple(r) for r in found.collect()] == [(0, 301)]


def test_exported_lines_keep_outer_spaces(spark, tmp_path):
    lines = spark.createDataFrame([(" abc01,1990 ",)], "line string")
    path = storage.write_delimited(lines, str(tmp_path / "out"))
    assert " abc01,1990 " in [r.value for r in spark.read.text(path).collect()]


def test_a_large_season_is_written_in_several_files(spark, tmp_path):
    key = {"playerid": F.concat(F.lit("p"), F.sha2(F.col("id").cast("string"), 256)), "yearid": F.lit(1990)}
    rows = spark.range(0, 40000, 1, 8).select(*[
        key.get(f.name, F.lit(None)).cast(f.dataType).alias(f.name) for f in STINT_SCHEMA])
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "256k")
    try:
        path = storage.export_partitioned(rows, str(tmp_path / "seasons"))
    finally:
        spark.conf.unset("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    assert len([f for f in os.listdir(f"{path}/yearid=1990") if f.endswith(".parquet")]) > 1
    assert storage.read_seasons(spark, path, 1990, 1990).count() == 40000


def test_incremental_load_goes_on_after_a_stop_in_the_manifest_write(spark, tmp_path):
    (tmp_path / "state/manifest/_temporary").mkdir(parents=True)
    lines = spark.createDataFrame([("x/batting/a.csv", 2, LINE)], "path string, line_no bigint, line string")
    table = loads.load_new_files(spark, lines, str(tmp_path / "state"))
    assert spark.read.parquet(table).select("playerid").first()[0] == "abc01"


@pytest.mark.parametrize("name, folded", [(" Muñez ", "munez"), ("SMITH ", "smith"), ("Bø", "bø"), (None, None)])
def test_names_fold_alike_in_spark_and_python(spark, name, folded):
    from seasonstats.functions.text import normalize_name

    df = spark.createDataFrame([(name,)], "name string")
    assert df.select(normalize_name("name")).first()[0] == folded
