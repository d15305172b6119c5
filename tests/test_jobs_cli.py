"""Command-line entry points and the shared work folder."""

import pytest
from seasonstats.session import checkpoint_root, materialize, new_location

QUERY_NAMES = [
    "latest_by_key", "yearly_analytics", "team_season_batting", "csv_rejects", "apply_revisions",
    "similar_players", "stream_apply_revisions", "season_totals_ops_plus",
]


def test_work_folders_are_fresh_and_under_the_checkpoint_root(spark):
    root = checkpoint_root(spark)
    a, b = new_location(spark, "x"), new_location(spark, "x")
    assert a != b and a.startswith(root) and b.startswith(root)


def test_materialize_round_trips(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "k int, v string")
    back = materialize(df, "round_trip")
    assert back.schema == df.schema and sorted(back.collect()) == sorted(df.collect())
