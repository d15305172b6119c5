"""Hand-computed rates on a few invented seasons covering the edge cases.

The players below are made up for the test: the era boundary, NULL sacrifice
flies and hit-by-pitch, zero at-bats, rounding ties and a traded player.
"""

import pytest
from pyspark.sql import functions as F

from seasonstats.plans import loads, seasons

# Invented batting lines in the delivery layout (made up for the test).
GOLDEN_CSV = """playerID,yearID,stint,teamID,lgID,G,AB,R,H,2B,3B,HR,RBI,SB,CS,BB,SO,IBB,HBP,SH,SF,GIDP
plain01,1990,1,T1,AL,150,500,80,150,30,5,20,90,10,4,60,70,3,5,2,5,9
edge01,1953,1,T1,AL,40,100,9,25,5,1,2,8,0,0,10,12,,2,1,4,2
edge01,1954,1,T1,AL,40,100,9,25,5,1,2,8,0,0,10,12,,2,1,4,2
nosf01,1940,1,T2,NL,40,100,9,25,5,1,2,8,0,,10,12,,2,1,,2
nosf01,1960,1,T2,NL,40,100,9,25,5,1,2,8,0,0,10,12,0,2,1,,2
nohbp01,1875,1,T3,NA,40,100,9,25,5,1,2,8,0,,10,12,,,,,
noab01,1970,1,T1,AL,3,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0
walk01,1970,1,T1,AL,3,0,1,0,0,0,0,0,0,0,2,0,0,0,0,0,0
blank01,1970,1,T1,AL,3,,,,,,,,,,,,,,,,
tie01,1980,1,T2,NL,9,16,0,1,0,0,0,0,0,0,0,5,0,0,0,0,0
tie02,1980,1,T2,NL,30,80,0,1,0,0,0,0,0,0,0,5,0,0,0,0,0
tie03,1980,1,T2,NL,30,80,0,7,0,0,0,0,0,0,0,5,0,0,0,0,0
bad01,1980,1,T2,NL,1,0,0,3,0,0,0,0,0,0,0,0,0,0,0,0,0
trade01,2000,2,T2,NL,30,100,8,20,4,0,1,7,0,0,5,15,0,0,0,1,2
trade01,2000,1,T1,AL,60,200,30,60,10,1,8,35,2,1,20,30,1,2,0,2,4"""

# playerid, yearid -> (batting_avg, slg, obp, rounded, report value)
EXPECTED = {
    ("plain01", 1990): (150 / 500, 250 / 500, 215 / 570, 0.3, "0.3"),
    ("edge01", 1953): (25 / 100, 38 / 100, 37 / 112, 0.25, "0.25"),
    ("edge01", 1954): (25 / 100, 38 / 100, 37 / 116, 0.25, "0.25"),
    ("nosf01", 1940): (25 / 100, 38 / 100, 37 / 112, 0.25, "0.25"),
    ("nosf01", 1960): (25 / 100, 38 / 100, None, 0.25, "0.25"),
    ("nohbp01", 1875): (25 / 100, 38 / 100, None, 0.25, "0.25"),
    ("noab01", 1970): (None, None, None, 0.0, "0"),
    ("walk01", 1970): (None, None, 2 / 2, 0.0, "0"),
    ("blank01", 1970): (None, None, None, 0.0, "0"),
    ("tie01", 1980): (1 / 16, 1 / 16, 1 / 16, 0.062, "0.062"),
    ("tie02", 1980): (1 / 80, 1 / 80, 1 / 80, 0.013, "0.013"),
    ("tie03", 1980): (7 / 80, 7 / 80, 7 / 80, 0.087, "0.087"),
    ("bad01", 1980): (None, None, None, None, ""),
    ("trade01", 2000): (20 / 100, 27 / 100, 25 / 106, 0.2, "0.2"),
}


@pytest.fixture(scope="module")
def golden(spark):
    rows = [("drop/x/batting/golden.csv", i + 1, line) for i, line in enumerate(GOLDEN_CSV.splitlines())]
    lines = spark.createDataFrame(rows, "path string, line_no bigint, line string")
    return seasons.latest_by_key(loads.mapped_stints(lines).drop("path", "line_no"))


def test_rates_match_hand_computation(golden):
    filled = seasons.with_rates(golden).collect()
    assert len(filled) == len(EXPECTED)
    for r in filled:
        avg, slg, obp, _, _ = EXPECTED[(r.playerid, r.yearid)]
        for got, want in ((r.batting_avg, avg), (r.slg, slg), (r.obp, obp)):
            assert (got is None and want is None) or got == pytest.approx(want, abs=1e-15)
        assert r.ops is None and r.ops_plus is None


def test_rounded_average_and_report(golden):
    rounded = {(r.playerid, r.yearid): r.batting_avg
               for r in seasons.with_rounded_avg(golden).collect()}
    lines = {(r.playerid, r.yearid): r.line for r in seasons.report_lines(golden).collect()}
    for key, (_, _, _, want, text) in EXPECTED.items():
        assert rounded[key] == want
        assert lines[key].endswith("\t" + text)
    assert lines[("trade01", 2000)] == "\ttrade01\t2000\t20\t100\t Hits = 20\t At Bats = 100\t0.2"
    assert lines[("blank01", 1970)] == "\tblank01\t1970\t0\t0\t Hits = 0\t At Bats = 0\t0"


def test_highest_stint_wins_not_file_order(golden):
    row = golden.where(F.col("playerid") == "trade01").first()
    assert (row.stint, row.teamid, row.hits) == (2, "T2", 20)


def test_na_is_a_league_not_null(golden):
    assert golden.where(F.col("playerid") == "nohbp01").first().lgid == "NA"


def test_yearly_analytics_is_idempotent(spark, golden):
    once = seasons.with_rates(golden)
    twice = seasons.with_rates(once)
    assert sorted(once.collect()) == sorted(twice.collect())


def test_era_filters_cover_every_season_once(golden):
    early = seasons.seasons_between(golden, end=1953).count()
    modern = seasons.seasons_between(golden, start=1954).count()
    assert early + modern == golden.count()
