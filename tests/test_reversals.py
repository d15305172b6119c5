"""Reverted corrections: the end result does not depend on how the corrections arrive."""

import datetime as dt
import random

import pytest

from seasonstats.schemas import REVISION_SCHEMA, STINT_SCHEMA
from seasonstats.streaming.corrections import stream_source
from seasonstats.streaming.reversals import current_reversals, start_reversals

DAY0 = dt.datetime(2017, 1, 1, tzinfo=dt.timezone.utc)


def correction(number, day, hits, player="a"):
    return tuple({"revision_id": number, "received_at": DAY0, "revised_at": DAY0 + dt.timedelta(day), "playerid": player,
                  "yearid": 1900, "stint": 1, "teamid": "T", "hits": hits}.get(f.name) for f in REVISION_SCHEMA)


def deliver(spark, folder, rows):
    spark.createDataFrame(rows, REVISION_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


@pytest.fixture()
def base(spark):
    row = {"playerid": "a", "yearid": 1900, "stint": 1, "teamid": "T", "hits": 5}
    return spark.createDataFrame([tuple(row.get(f.name) for f in STINT_SCHEMA)], STINT_SCHEMA)


def run(spark, base, folder, state):
    start_reversals(spark, base, stream_source(spark, folder, REVISION_SCHEMA, 1), state).awaitTermination()
    return {(r.playerid, r.stat, r.value, r.wrong_value, r.changed_by, r.reverted_by) for r in current_reversals(spark, state).collect()}


def test_a_late_arrival_withdraws_a_reversal(spark, base, scratch):
    folder, state = f"{scratch}/in", f"{scratch}/state"
    deliver(spark, folder, [correction(1, 0, 9)])
    assert run(spark, base, folder, state) == set()
    deliver(spark, folder, [correction(2, 5, 5)])
    assert run(spark, base, folder, state) == {("a", "hits", 5, 9, 1, 2)}
    deliver(spark, folder, [correction(3, 3, 7), correction(2, 5, 5)])  # revised between the two, and a repeat
    assert run(spark, base, folder, state) == set()
    deliver(spark, folder, [correction(4, 20, None), correction(5, 50, 5), correction(6, 81, None)])
    assert run(spark, base, folder, state) == {("a", "hits", 5, None, 4, 5)}  # 31 days are too many for the next


def test_any_order_of_arrival_ends_alike(spark, base, scratch):
    rnd = random.Random(1)
    rows = [correction(i, rnd.randint(0, 40), rnd.choice([5, 6, None]), rnd.choice("ab")) for i in range(1, 40)]
    deliver(spark, f"{scratch}/whole", rows)
    whole = run(spark, base, f"{scratch}/whole", f"{scratch}/s1")
    rnd.shuffle(rows)
    for part in (rows[:13], rows[10:25], rows[25:]):
        deliver(spark, f"{scratch}/parts", part)
    assert run(spark, base, f"{scratch}/parts", f"{scratch}/s2") == whole != set()


def test_nothing_arrived(spark, base, scratch):
    deliver(spark, f"{scratch}/in", [])
    assert run(spark, base, f"{scratch}/in", f"{scratch}/state") == set()
