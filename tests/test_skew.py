"""Hot keys: one key holding a third of all rows gives the same answers.

The rows are made up for the test: a season delivered thousands of times
(mostly exact repeats, some conflicting re-sends) and a team code that
carries a third of all stints.
"""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from seasonstats.plans import quality, seasons, teams
from seasonstats.schemas import STINT_SCHEMA


@pytest.fixture(scope="module")
def skewed(spark):
    rnd = random.Random(11)
    rows = []
    hot = ["hot01", 2001, 1, "HOT", "AL"] + [100] * 17
    for i in range(3000):
        row = list(hot)
        if i % 97 == 0:
            row[6] = 100 + i % 5  # a conflicting re-send with different at-bats
        rows.append(tuple(row))
    for i in range(6000):
        team = "HOT" if i % 2 == 0 else f"T{i % 40:02d}"
        counts = [rnd.choice([None, rnd.randint(0, 600)]) for _ in range(17)]
        rows.append((f"p{i % 900:04d}", 1950 + i % 60, 1 + i % 3, team, rnd.choice(["AL", "NL", None]), *counts))
    return rows, spark.createDataFrame(rows, STINT_SCHEMA).repartition(8)


def _key(row, order):
    return tuple((row[c] is not None, row[c] if row[c] is not None else 0) for c in order)


def test_hot_season_collapses_to_its_greatest_row(skewed):
    rows, df = skewed
    order = list(range(2, 22))
    best = {}
    for r in rows:
        k = (r[0], r[1])
        if k not in best or _key(r, order) > _key(best[k], order):
            best[k] = r
    got = {(r.playerid, r.yearid): tuple(r) for r in seasons.latest_by_key(df).collect()}
    assert got == best


def test_hot_key_duplicate_report(skewed):
    rows, df = skewed
    copies = defaultdict(int)
    versions = defaultdict(set)
    for r in rows:
        copies[r[:3]] += 1
        versions[r[:3]].add(r)
    got = {(r.playerid, r.yearid, r.stint): (r.copies, r.versions)
           for r in quality.duplicate_stints(df).collect()}
    assert got[("hot01", 2001, 1)] == (3000, len(versions[("hot01", 2001, 1)]))
    assert got == {k: (copies[k], len(versions[k])) for k in copies if copies[k] > 1}


def test_hot_team_totals(spark, skewed):
    rows, df = skewed
    clean = seasons.clean_stints(df)
    empty_teams = spark.createDataFrame([], "yearid int, lgid string, teamid string, name string")
    out = teams.team_season_batting(clean, empty_teams).where(F.col("teamid") == "HOT")
    expected = defaultdict(lambda: [set(), 0])
    for r in clean.collect():
        if r.teamid == "HOT":
            e = expected[r.yearid]
            e[0].add(r.playerid)
            e[1] += 1
    got = {r.yearid: (r.players, r.stints) for r in out.collect()}
    assert got == {y: (len(e[0]), e[1]) for y, e in expected.items()}
