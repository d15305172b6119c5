"""Custom operators against brute-force answers on small inputs built here."""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from seasonstats.operators import knn
from seasonstats.operators.graph import connected_components
from seasonstats.operators.knn import exact_knn
from seasonstats.operators.sketches import heavy_hitters
from seasonstats.plans import distributions as D


def _distance(x, y):
    # Same operations in the same order as the job, so exact ties stay ties.
    total = 0.0
    for a, b in zip(x, y):
        total = total + (a - b) ** 2
    return math.sqrt(total)


def _brute_knn(points, k):
    out = {}
    for pid, x in points.items():
        d = sorted((_distance(x, y), qid) for qid, y in points.items() if qid != pid)
        out[pid] = [(q, dist) for dist, q in d[:k]]
    return out


@pytest.mark.parametrize("seed,n,dup", [(1, 60, False), (2, 200, True), (3, 7, False)])
def test_knn_equals_brute_force(spark, seed, n, dup):
    rnd = random.Random(seed)
    pts = {}
    for i in range(n):
        # Clustered, skewed made-up points, with exact duplicates and grid ties.
        c = rnd.choice([(0, 0, 0, 0, 0), (5, 5, 0, 0, 1), (0.1, 0.1, 0.1, 0, 0)])
        pts[f"p{i:04d}"] = tuple(round(v + rnd.gauss(0, 0.3 if i % 5 else 2.0), 1) for v in c)
    if dup:
        pts["zdup"] = pts["p0001"]
    df = spark.createDataFrame([(k, *v) for k, v in pts.items()], "id string, a double, b double, c double, d double, e double")
    got = exact_knn(df, "id", ["a", "b", "c", "d", "e"], 5).collect()
    want = _brute_knn(pts, 5)
    by_id = {}
    for r in got:
        by_id.setdefault(r.id, {})[r.neighbor_rank] = (r.neighbor, r.distance)
    assert set(by_id) == set(want)
    for pid, neigh in want.items():
        assert [by_id[pid][i + 1][0] for i in range(len(neigh))] == [q for q, _ in neigh]
        for i, (_, dist) in enumerate(neigh):
            assert by_id[pid][i + 1][1] == pytest.approx(dist, abs=1e-9)


def test_connected_components_equal_union_find(spark):
    rnd = random.Random(5)
    nodes = [f"n{i:03d}" for i in range(120)]
    edges = [(rnd.choice(nodes[:80]), rnd.choice(nodes[:80])) for _ in range(70)]
    edges += [(nodes[i], nodes[i + 1]) for i in range(90, 110)]  # a long chain
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for n in nodes:
        groups.setdefault(find(n), []).append(n)
    want = {n: (min(g), len(g)) for g in groups.values() for n in g}
    got = connected_components(spark.createDataFrame([(n,) for n in nodes], "node string"),
                               spark.createDataFrame(edges, "src string, dst string")).collect()
    assert {r.node: (r.component, r.component_size) for r in got} == want


def _beta_binomial_ll(alpha, beta, rows):
    def lbeta(x, y):
        return math.lgamma(x) + math.lgamma(y) - math.lgamma(x + y)
    return sum(lbeta(h + alpha, n - h + beta) - lbeta(alpha, beta) for n, h in rows)


def test_beta_binomial_fit_is_the_likelihood_maximum():
    rnd = np.random.default_rng(3)
    p = rnd.beta(40, 110, size=300)
    n = rnd.integers(100, 600, size=300)
    h = rnd.binomial(n, p)
    hist = pd.DataFrame({"ab": n, "hits": h, "c": 1})
    a, b = D._fit_beta_binomial(hist)
    best = _beta_binomial_ll(a, b, list(zip(n, h)))
    for fa in (0.8, 0.95, 1.05, 1.25):
        for fb in (0.8, 0.95, 1.05, 1.25):
            assert _beta_binomial_ll(a * fa, b * fb, list(zip(n, h))) <= best + 1e-6


def test_no_spread_beyond_chance_means_no_finite_maximum():
    hist = pd.DataFrame({"ab": [400] * 30, "hits": [100] * 30, "c": 1})
    assert D._fit_beta_binomial(hist) is None


def test_empirical_bayes_rows_and_pooled_fallback(spark, medium):
    out = D.run_empirical_bayes_avg(spark, medium)
    totals = D._totals(spark, medium).where("ab >= 1 and hits >= 0 and hits <= ab")
    assert out.count() == totals.count()
    fitted = out.where(F.col("alpha").isNotNull()).limit(50).collect()
    assert fitted
    for r in fitted:
        assert r.shrunk_avg == pytest.approx((r.hits + r.alpha) / (r.ab + r.alpha + r.beta))


def test_heavy_hitters_report_the_hot_value(spark):
    # A made-up column where one value carries a third of all rows.
    rows = [("HOT",)] * 3000 + [(f"T{i % 500:03d}",) for i in range(6000)] + [("MID",)] * 500
    df = spark.createDataFrame(rows, "teamid string").repartition(6)
    got = {r.value: r.approx_rows for r in heavy_hitters(df, "teamid", 0.045, 0.005).collect()}
    n = len(rows)
    assert set(got) == {"HOT", "MID"}
    assert abs(got["HOT"] - 3000) <= 0.005 * n and abs(got["MID"] - 500) <= 0.005 * n


def test_sketches_meet_their_error_bounds(spark, medium):
    batting = D.read_source(spark, medium, "batting")
    exact = {r.yearid: r.n for r in batting.groupBy("yearid").agg(
        F.count_distinct("playerid").alias("n")).collect()}
    for r in D.approx_distinct_players(batting).collect():
        e = exact[r.yearid]
        assert abs(r.players - e) <= max(0.05 * e, 2 if e < 40 else 0)
    n = batting.count()
    counts = {r.teamid: r["count"] for r in batting.groupBy("teamid").count().collect()}
    got = {r.teamid: r.approx_rows for r in D.frequent_teams(batting).collect()}
    assert {t for t, c in counts.items() if c > 0.05 * n} <= set(got)
    assert not {t for t, c in counts.items() if c < 0.04 * n} & set(got)
    assert all(abs(got[t] - counts[t]) <= 0.01 * n for t in got)


def test_sample_is_reproducible_and_near_its_fraction(spark, medium):
    seasons_df = D.keyed_seasons(spark, medium)
    a = D.bernoulli_sample(seasons_df, 0.05, 3, ["playerid", "yearid"])
    b = D.bernoulli_sample(seasons_df.repartition(7), 0.05, 3, ["playerid", "yearid"])
    assert sorted(a.collect()) == sorted(b.collect())
    n, k = seasons_df.count(), a.count()
    assert abs(k - 0.05 * n) <= 3 * math.sqrt(0.05 * n) + 1


def test_knn_of_many_points_at_one_place(spark):
    same = spark.range(30_000).selectExpr("id", "1D AS a", "2D AS b", "3D AS c")
    df = same.union(spark.createDataFrame([(40_000, 1.0, 2.0, 4.0), (40_001, 9.0, 9.0, 9.0)], same.schema))
    got = exact_knn(df, "id", ["a", "b", "c"], 2)
    assert got.count() == 60_004
    picked = {tuple(r) for r in got.where("id IN (0, 1, 2, 29999, 40000)").collect()}
    assert picked == {(0, 1, 1, 0.0), (0, 2, 2, 0.0), (1, 1, 0, 0.0), (1, 2, 2, 0.0), (2, 1, 0, 0.0), (2, 2, 1, 0.0),
                      (29999, 1, 0, 0.0), (29999, 2, 1, 0.0), (40000, 1, 0, 1.0), (40000, 2, 1, 1.0)}


def test_knn_across_many_boxes(spark, monkeypatch):
    monkeypatch.setattr(knn, "BOX", 10)
    points = np.random.default_rng(4).integers(0, 12, (400, 3)).astype(float)
    df = spark.createDataFrame([(i, *map(float, p)) for i, p in enumerate(points)], "id long, a double, b double, c double")
    far = np.sqrt(((points[:, None] - points) ** 2).sum(axis=2))
    expected = {(i, r, j, far[i, j]) for i in range(400)
                for r, j in enumerate([j for j in np.lexsort((np.arange(400), far[i])) if j != i][:4], 1)}
    assert {tuple(r) for r in exact_knn(df, "id", ["a", "b", "c"], 4).collect()} == expected
