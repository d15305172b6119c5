"""Careers as spans of time, name typos, subtotals and the skyline, against brute force on small made-up tables."""

import datetime as dt
import itertools
import random

import pytest

from seasonstats.operators import skyline as skyline_module
from seasonstats.operators.skyline import skyline
from seasonstats.plans.people import name_typos
from seasonstats.plans.teams import batting_subtotals, talent_flow
from seasonstats.plans.timelines import (
    active_at_debut, career_survival, players_in_spans, run_players_in_any_span, season_sketches,
)
from seasonstats.schemas import STINT_SCHEMA


def stints(spark, rows):
    """Stint rows from (playerid, yearid, stint, teamid, lgid, ab, hits, hr); all other counts are null."""
    names = ["playerid", "yearid", "stint", "teamid", "lgid", "ab", "hits", "hr"]
    return spark.createDataFrame([tuple(dict(zip(names, r)).get(f.name) for f in STINT_SCHEMA) for r in rows], STINT_SCHEMA)


def typos(name):
    letters = "abc é"
    out = {name[:i] + name[i + 1:] for i in range(len(name))}
    out |= {name[:i] + x + name[i + 1:] for i in range(len(name)) for x in letters}
    out |= {name[:i] + x + name[i:] for i in range(len(name) + 1) for x in letters}
    return out | {name[:i] + name[i + 1] + name[i] + name[i + 2:] for i in range(len(name) - 1)}


def test_name_typos(spark):
    rnd = random.Random(1)
    rows = [(f"p{i:03}", "".join(rnd.choices("abc", k=rnd.randint(0, 3))), "".join(rnd.choices("abc", k=rnd.randint(1, 3))),
             1900, 1, rnd.randint(1, 3)) for i in range(120)]
    rows += [("x1", None, "ab", 1900, 1, 1), ("x2", "a", "ab", None, 1, 1), ("x3", " Á ", "AB", 1900, 1, 1)]
    people = spark.createDataFrame(rows, "playerid string, namefirst string, namelast string, birthyear int, birthmonth int, birthday int")
    ids = {}
    for who, first, last, year, _, day in rows:
        if first is not None and year is not None:
            name = f"{first} {last}" if who != "x3" else "a ab"
            ids.setdefault((day, name), []).append(who)
    expected = {(1900, 1, d, a, b, tuple(sorted(ids[d, a])), tuple(sorted(ids[d, b])))
                for (d, a), (e, b) in itertools.product(ids, ids) if d == e and a < b and b in typos(a)}
    found = [tuple(tuple(x) if isinstance(x, list) else x for x in r) for r in name_typos(people).collect()]
    assert set(found) == expected and len(found) == len(expected) > 50
    assert name_typos(people.limit(0)).collect() == []


def test_active_players_at_debut(spark):
    rnd = random.Random(2)
    day = dt.date(1900, 1, 20)
    rows = []
    for i in range(200):
        debut = day + dt.timedelta(rnd.randint(0, 60))
        rows.append((f"p{i}", rnd.choice([debut, debut, debut, None]), rnd.choice([None, debut + dt.timedelta(rnd.randint(-2, 40))]),
                     rnd.choice([None, 1950])))
    people = spark.createDataFrame(rows, "playerid string, debut date, finalgame date, deathyear int")
    known = [r for r in rows if r[1] and (r[2] >= r[1] if r[2] else r[3] is None)]
    expected = {(p, d, sum(e <= d and (f is None or f >= d) for _, e, f, _ in known)) for p, d, _, _ in known}
    assert {tuple(r) for r in active_at_debut(people).collect()} == expected
    assert active_at_debut(people.limit(0)).collect() == []


def test_career_survival(spark):
    career = spark.createDataFrame([(1900, 1901), (1900, 1901), (1900, 1904), (1910, 1910), (1907, 1910)], "first_year int, last_year int")
    found = [tuple(r) for r in career_survival(career).orderBy("n").collect()]
    assert found == [(1, 5, 0, 1.0), (2, 4, 2, 0.5), (3, 2, 0, 0.5), (4, 2, 0, 0.5), (5, 1, 1, 0.0)]
    assert career_survival(career.limit(0)).collect() == []


def test_players_in_spans(spark, small):
    rows = spark.read.parquet(f"{small}/batting.parquet").select("playerid", "yearid").distinct().collect()
    by_year = {}
    for who, year in rows:
        by_year.setdefault(year, set()).add(who)
    found = {(a, b): n for a, b, n in run_players_in_any_span(spark, small).collect()}
    assert len(found) == len(by_year) * (len(by_year) + 1) // 2
    for first in sorted(by_year):
        seen = set()
        for last in sorted(y for y in by_year if y >= first):
            seen |= by_year[last]
            assert abs(found[first, last] - len(seen)) <= (2 if len(seen) < 40 else 0.05 * len(seen))
    nobody = spark.createDataFrame([], "playerid string, yearid int")
    assert players_in_spans(season_sketches(nobody)).collect() == []


def test_subtotals_keep_unknown_values_apart_from_subtotals(spark):
    rows = stints(spark, [("a", 1901, 1, "T", None, 4, 1, None), ("a", 1909, 1, "T", "NL", None, 2, 1), ("b", 1909, 1, "U", "NL", 6, None, 1)])
    teams = spark.createDataFrame([("T", 1901, "F"), ("T", 1909, "F")], "teamid string, yearid int, franchid string")
    found = {tuple(r[:6]): tuple(r[6:]) for r in batting_subtotals(rows, teams).collect()}
    assert found[False, False, False, None, None, None] == (2, 10, 3, 2, 0.3)
    assert found[True, False, False, None, None, None] == (1, 4, 1, None, 0.25)
    assert found[False, True, False, None, None, None] == (1, 6, None, 1, None)
    assert found[True, True, True, "NL", "F", 1900] == (1, None, 2, 1, None)
    assert len(found) == 1 + 2 + 2 + 1 + 3 + 2 + 2 + 3
    assert batting_subtotals(rows.limit(0), teams).where("by_league or by_franchise or by_decade").collect() == []


def test_subtotals_repeat_no_players(spark):
    rows = stints(spark, [("a", 1901, 1, "T", "NL", 4, 1, 0), (None, 1901, 1, "T", "NL", 6, 1, 0), ("a", 1911, 1, "T", "NL", 5, 2, 0)])
    teams = spark.createDataFrame([("T", 1901, "F"), ("T", 1911, "F")], "teamid string, yearid int, franchid string")
    found = batting_subtotals(rows, teams)
    assert {r.players for r in found.collect()} == {1} and {r.ab for r in found.where("not by_decade").collect()} == {15}
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert all("playerid" not in line for line in plan.splitlines() if "Expand" in line)


def test_talent_flow_solves_its_equations(spark):
    import numpy as np
    rnd = random.Random(3)
    rows = [(f"p{i}", 1900 + y, 1, rnd.choice("ABCDE"), "NL", 9, rnd.choice([None, -2, 0, 5, 30]), 0) for i in range(60) for y in range(4)]
    rows = [r for r in rows if r[3] != "E" or r[1] == 1903] + [("q", 1900, 1, "Z", "NL", 9, 9, 9)]  # nobody leaves E; Z is in no league table
    teams = spark.createDataFrame([(t, y, "F" + t) for t in "ABCDE" for y in range(1900, 1904)], "teamid string, yearid int, franchid string")
    names = ["F" + t for t in "ABCDE"]
    moved = np.zeros((5, 5))
    for who in {r[0] for r in rows}:
        own = sorted((r[1], r[3], r[6]) for r in rows if r[0] == who and r[3] != "Z")
        for (_, a, hits), (_, b, _) in zip(own, own[1:]):
            if a != b:
                moved["ABCDE".index(a), "ABCDE".index(b)] += max(hits or 0, 0)
    lost = moved.sum(1)
    steps = np.array([m / s if s else np.full(5, 0.2) for m, s in zip(moved, lost)])
    scores = np.linalg.solve(np.eye(5) - 0.85 * steps.T, np.full(5, 0.03))
    found = {r.franchid: r for r in talent_flow(stints(spark, rows), teams).collect()}
    assert sorted(found) == names and found["FE"].hits_out == 0
    for k, name in enumerate(names):
        assert (found[name].hits_in, found[name].hits_out) == (moved[:, k].sum(), lost[k])
        assert found[name].score == pytest.approx(scores[k], abs=1e-12)
    assert talent_flow(stints(spark, []), teams).collect() == []


@pytest.mark.parametrize("block", [20_000, 7])
def test_skyline(spark, monkeypatch, block):
    monkeypatch.setattr(skyline_module, "BLOCK", block)
    monkeypatch.setattr(skyline_module, "_AT_ONCE", 10)
    rnd = random.Random(4)
    rows = [(i, *(rnd.randint(-3, 6) for _ in range(3))) for i in range(300)] + [(900, None, 9, 9), (901, 6, 6, 6), (902, 6, 6, 6), (903, 7, 0, -9)]
    rows = [r for r in rows if r[0] < 901 or block == 20_000]
    df = spark.createDataFrame(rows, "id int, a int, b int, c int")
    full = [r for r in rows if None not in r]
    expected = {r for r in full if not any(all(x >= y for x, y in zip(s[1:], r[1:])) and s[1:] != r[1:] for s in full)}
    found = [tuple(r) for r in skyline(df, ["a", "b", "c"]).collect()]
    assert set(found) == expected and len(found) == len(expected)
    assert skyline(df.limit(0), ["a", "b", "c"]).collect() == []
