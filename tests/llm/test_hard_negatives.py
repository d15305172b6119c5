"""Hard negatives against comparing every anchor with every row, on made-up vectors with odd rows among them."""

import math
import random

import pytest

from seasonstats.llm import hard_negatives
from seasonstats.llm.hard_negatives import mine_hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, rank string"


def made_up(n):
    rnd = random.Random(3)
    centres = [[rnd.gauss(0, 1) for _ in range(6)] for _ in range(4)]
    rows = []
    for i in range(n):
        label = rnd.randrange(4)
        # Steps of an eighth make many equal scores.
        rows.append((i, [round(8 * (c + rnd.gauss(0, 0.8))) / 8 for c in centres[label]], label, "x"))
    same = rows[5][1]
    rows += [(n + i, same, i % 2, "copy") for i in range(60)]
    return rows + [(2000, None, 1, "x"), (2001, [1.0, None], 1, "x"), (2002, [math.nan] * 6, 1, "x"), (2003, [math.inf] * 6, 1, "x"),
                   (2004, same, None, "x"), (2005, [], 2, "x"), (2006, [0.0] * 6, 2, "x"), (2007, [2.0, 1.0], 3, "x"), (None, same, 1, "x")]


def by_brute_force(rows, anchors):
    used = {i: (label, [math.floor(256 * x) for x in v]) for i, v, label, _ in rows
            if i is not None and label is not None and v is not None and all(x is not None and math.isfinite(x) for x in v)}
    out = set()
    for a in anchors & used.keys():
        label, vector = used[a]
        scores = sorted((-sum(x * y for x, y in zip(vector, v)), i) for i, (_, v) in used.items() if i != a)
        for s, p in [(s, i) for s, i in scores if used[i][0] == label][:5]:
            hard = [(t, i) for t, i in scores if used[i][0] != label and 30 * -s <= 100 * -t <= 90 * -s][:10]
            out |= {(a, p, r, i, -s, -t) for r, (t, i) in enumerate(hard, 1)}
    return out


@pytest.mark.parametrize("block", [4096, 50])
def test_mining_equals_comparing_everything(spark, monkeypatch, block):
    rows = made_up(500)
    monkeypatch.setattr(hard_negatives, "ROWS", block)
    monkeypatch.setattr(hard_negatives, "ANCHORS", 20)
    vectors = spark.createDataFrame(rows, SCHEMA)
    anchors = {i for i, *_ in rows if i is not None and (i % 12 == 0 or i > 1999)}
    found = mine_hard_negatives(vectors, vectors.where("vec_id % 12 = 0 or vec_id > 1999")).collect()
    expected = by_brute_force(rows, anchors)
    assert {tuple(r) for r in found} == expected and len(found) == len(expected) > 500


def test_repeated_ids_and_empty_tables(spark):
    rows = [(1, [1.0], 0, "x"), (1, [1.0], 0, "x"), (2, [1.0], 0, "x"), (3, [0.5], 1, "x"), (3, [9.0], 1, "x")]
    vectors = spark.createDataFrame(rows, SCHEMA)
    assert [tuple(r) for r in mine_hard_negatives(vectors, vectors.where("vec_id = 1")).collect()] == [
        (1, 2, 1, 3, 65536, 32768)]
    assert mine_hard_negatives(vectors.limit(0), vectors).collect() == []
    assert mine_hard_negatives(vectors, vectors.limit(0)).collect() == []
