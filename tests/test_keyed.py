"""Keyed collapse and column-wise upsert."""

import random

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from seasonstats.operators.keyed import greatest_per_key, upsert

BASE_SCHEMA = "k int, a int, b int"


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


@pytest.fixture(scope="module")
def base(spark):
    return spark.createDataFrame([(1, 10, 20), (2, 11, 21)], BASE_SCHEMA)


def test_patch_replaces_supplied_column(spark, base):
    patch = spark.createDataFrame([(1, 99)], "k int, a int")
    assert _rows(upsert(base, patch, ["k"])) == [(1, 99, 20), (2, 11, 21)]


def test_patch_null_overwrites(spark, base):
    patch = spark.createDataFrame([(1, None)], "k int, a int")
    assert _rows(upsert(base, patch, ["k"])) == [(1, None, 20), (2, 11, 21)]


def test_new_key_is_inserted(spark, base):
    patch = spark.createDataFrame([(3, 5)], "k int, a int")
    assert _rows(upsert(base, patch, ["k"])) == [(1, 10, 20), (2, 11, 21), (3, 5, None)]


def test_empty_patch_and_repeat(spark, base):
    empty = spark.createDataFrame([], "k int, a int")
    assert _rows(upsert(base, empty, ["k"])) == _rows(base)
    patch = spark.createDataFrame([(1, 99), (3, 5)], "k int, a int")
    once = upsert(base, patch, ["k"])
    assert _rows(upsert(once, patch, ["k"])) == _rows(once)


@pytest.mark.parametrize("rows,schema", [
    ([(None, 1)], "k int, a int"),
    ([(1, 1), (1, 2)], "k int, a int"),
    ([(1, 1)], "k int, z int"),
])
def test_bad_patch_is_rejected(spark, base, rows, schema):
    with pytest.raises(ValueError):
        upsert(base, spark.createDataFrame(rows, schema), ["k"]).collect()


def test_greatest_row_survives_whole_with_nulls_lowest(spark):
    df = spark.createDataFrame(
        [(1, 1, None, "x"), (1, 1, 5, "a"), (1, 2, None, None), (2, 1, 3, "b"), (2, 1, 3, "b")],
        "k int, s int, v int, t string")
    got = _rows(greatest_per_key(df, ["k"], ["s"]))
    assert got == [(1, 2, None, None), (2, 1, 3, "b")]


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.tuples(st.integers(0, 4), st.one_of(st.none(), st.integers(-3, 3)),
                          st.one_of(st.none(), st.sampled_from(["a", "B", "b ", "ñ"]))),
                min_size=1, max_size=40),
       st.integers(1, 7))
def test_collapse_ignores_order_and_partitioning(spark, rows, parts):
    schema = "k int, v int, t string"
    expected = {}
    for k, v, t in rows:
        key = ((v is not None, v if v is not None else 0),
               (t is not None, t.encode() if t is not None else b""))
        if k not in expected or key > expected[k][0]:
            expected[k] = (key, (k, v, t))
    shuffled = rows[:]
    random.Random(parts).shuffle(shuffled)
    df = spark.createDataFrame(shuffled, schema).repartition(parts)
    got = sorted(tuple(r) for r in greatest_per_key(df, ["k"], ["v"]).collect())
    assert got == sorted(v for _, v in expected.values())


def test_upsert_plan_has_no_python(spark, base):
    patch = spark.createDataFrame([(1, 99)], "k int, a int")
    plan = upsert(base, patch, ["k"], validate=False)._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "ArrowEval" not in plan
