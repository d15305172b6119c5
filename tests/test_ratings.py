"""Fitted ratings against dense least squares, and record seasons by hand."""

import random

import numpy as np
import pytest

from seasonstats.plans.loads import build_database_job
from seasonstats.plans.ratings import (
    era_neutral_averages, event_run_values, hitter_careers, league_season_levels, player_run_values,
    record_progression,
)

COUNTS = "hits int, doubles int, triples int, hr int, bb int, ab int, runs int"


def test_era_neutral_averages_equal_dense_least_squares(spark):
    rng = random.Random(5)
    # Players a* move between leagues of the 1900s; players z* share no league-season with them.
    spells = [(f"{kind}{n}", year, lg, ab := rng.randint(1, 600), rng.randint(0, ab))
              for kind, start in (("a", 1900), ("z", 1950)) for n in range(12)
              for year in rng.sample(range(start, start + 5), 3) for lg in rng.sample(["AL", "NL"], rng.randint(1, 2))]
    odd = [("a1", 1900, None, 10, 5), ("a1", 1901, "AL", 0, 0), ("a2", 1901, "AL", 5, 9), ("a2", 1901, "AL", None, 1)]
    stints = spark.createDataFrame(spells + odd, "playerid string, yearid int, lgid string, ab int, hits int")
    careers = hitter_careers(stints)
    got = {r["playerid"]: r for r in era_neutral_averages(careers, league_season_levels(careers)).collect()}

    players, seasons = sorted({s[0] for s in spells}), sorted({s[1:3] for s in spells})
    design, target = [], []
    for p, year, lg, ab, hits in spells:
        row = np.zeros(len(players) + len(seasons))
        row[players.index(p)] = row[len(players) + seasons.index((year, lg))] = ab ** 0.5
        design.append(row)
        target.append(hits / ab * ab ** 0.5)
    for group in "az":  # the weighted mean of each group's league-season levels is 0
        row = np.zeros(len(players) + len(seasons))
        for p, year, lg, ab, _ in spells:
            if p[0] == group:
                row[len(players) + seasons.index((year, lg))] += ab
        design.append(row)
        target.append(0)
    want = np.linalg.lstsq(np.array(design), np.array(target), rcond=None)[0]
    assert sorted(got) == players
    for i, p in enumerate(players):
        assert got[p]["neutral_avg"] == pytest.approx(want[i], abs=1e-9)
        assert got[p]["group_id"] == p[0] + "0"
        assert got[p]["ab"] == sum(s[3] for s in spells if s[0] == p)


def test_no_valid_spell_gives_no_rows(spark):
    careers = hitter_careers(spark.createDataFrame(
        [("a", 1900, None, 1, 1)], "playerid string, yearid int, lgid string, ab int, hits int"))
    assert era_neutral_averages(careers, league_season_levels(careers)).collect() == []


def _team_rows(n):
    rng = random.Random(n)
    return [(f"T{i}", 1950, rng.randint(900, 1500), rng.randint(100, 250), rng.randint(10, 60), rng.randint(0, 200),
             rng.randint(300, 700), rng.randint(4000, 5600), rng.randint(400, 900)) for i in range(n)]


def test_run_values_equal_dense_least_squares(spark):
    rows = _team_rows(40)
    # A team without any known walks is left out.
    unknown = ("TX", 1950, 1000, 100, 10, 10, None, 5000, 9999)
    values = event_run_values(spark.createDataFrame([*rows, unknown], "teamid string, yearid int, " + COUNTS))
    counts = np.array([[h - d - t - hr, d, t, hr, bb, ab - h] for _, _, h, d, t, hr, bb, ab, _ in rows], float)
    want = np.linalg.lstsq(counts, np.array([r[-1] for r in rows], float), rcond=None)[0]
    assert [r["value"] for r in values.collect()] == pytest.approx(list(want), abs=1e-9)
    totals = spark.createDataFrame([("p", 1950, 10, 2, 1, 3, 4, 30, 0), ("q", 1950, 10, 2, 1, 3, None, 30, 0)],
                                   "playerid string, yearid int, " + COUNTS)
    got = {r["playerid"]: r["run_value"] for r in player_run_values(totals, values).collect()}
    assert got["p"] == pytest.approx(float(np.dot([4, 2, 1, 3, 4, 20], want)))
    assert got["q"] is None


def test_run_values_are_null_when_not_determined(spark):
    for rows in (_team_rows(5), []):
        values = event_run_values(spark.createDataFrame(rows, "teamid string, yearid int, " + COUNTS))
        assert [r["value"] for r in values.collect()] == [None] * 6


def test_records_rise_strictly_and_ties_share_them(spark):
    rows = [("a", 1900, 0), ("b", 1901, 5), ("c", 1901, 5), ("d", 1902, 5), ("e", 1903, None), ("f", 1904, 7),
            ("g", 1904, 6)]
    totals = spark.createDataFrame([(p, y, h, None, None, None, -1) for p, y, h in rows],
                                   "playerid string, yearid int, hits long, doubles long, triples long, hr long, bb long")
    got = sorted(tuple(r) for r in record_progression(totals).collect())
    assert got == [("hits", 1901, "b", 5, None), ("hits", 1901, "c", 5, None), ("hits", 1904, "f", 7, 5)]


def test_database_build_is_repeatable_and_keeps_rejects(spark, tmp_path):
    for kind, name, text in (
            ("batting", "b.csv", "header\na1,1950,1,BOS,AL" + ",1" * 17 + "\n\na1,x,1,BOS,AL" + ",1" * 17 + "\n"),
            ("people", "p.csv", "header\na1" + "," * 13 + " Al ,Ax" + "," * 9 + "\n")):
        (tmp_path / kind).mkdir()
        (tmp_path / kind / name).write_text(text)
    seen = []
    for _ in range(2):
        build_database_job(spark, str(tmp_path), "built_twice", "seasons", "players", "rejects")
        seen.append([sorted(map(tuple, spark.table(f"built_twice.{t}").collect()), key=repr)
                     for t in ("seasons", "players", "rejects")])
    seasons, players, rejects = seen[0]
    assert seen[1] == seen[0]
    assert seasons[0][:3] == ("a1", 1950, 1) and seasons[0][22] == 1.0
    assert players[0][13:15] == (" Al ", "Ax")
    assert [(r[0], r[1], r[3]) for r in rejects] == [
        ("/batting/b.csv", 3, "field_count"), ("/batting/b.csv", 4, "bad_value")]
