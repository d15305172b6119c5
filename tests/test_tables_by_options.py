"""The rates job over a store that names its tables by options: read and written without a path."""

import pytest

from seasonstats.plans.seasons import fill_rates_job
from seasonstats.schemas import SEASON_SCHEMA


@pytest.fixture()
def store(spark, tmp_path):
    """A made-up data source ``keyed_store``: each table is a file of pickled rows, found by its name alone."""
    import glob
    import pickle
    import uuid

    from pyspark.sql.datasource import DataSource, DataSourceReader, DataSourceWriter, WriterCommitMessage

    folder, ddl = str(tmp_path), ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in SEASON_SCHEMA)

    class Reader(DataSourceReader):
        def __init__(self, table):
            self.table = table

        def read(self, partition):
            for name in glob.glob(f"{folder}/{self.table}.*"):
                with open(name, "rb") as f:
                    yield from pickle.load(f)

    class Writer(DataSourceWriter):
        def __init__(self, table):
            self.table = table

        def write(self, rows):
            with open(f"{folder}/{self.table}.{uuid.uuid4().hex}", "wb") as f:
                pickle.dump([tuple(r) for r in rows], f)
            return WriterCommitMessage()

    class KeyedStore(DataSource):
        @classmethod
        def name(cls):
            return "keyed_store"

        def schema(self):
            return ddl

        def reader(self, schema):
            return Reader(self.options["table"])

        def writer(self, schema, overwrite):
            return Writer(self.options["table"])

    spark.dataSource.register(KeyedStore)
    return "keyed_store"


def test_rates_are_filled_without_a_path(spark, store):
    known = {"playerid": "a", "yearid": 1960, "stint": 1, "ab": 4, "hits": 1, "doubles": 0, "triples": 0, "hr": 1, "bb": 1, "hbp": 0, "sf": 0}
    rows = [tuple((known | more).get(f.name) for f in SEASON_SCHEMA) for more in ({}, {"playerid": "b", "ab": 0}, {"playerid": "c", "hits": None})]
    spark.createDataFrame(rows, SEASON_SCHEMA).write.format(store).option("table", "loaded").mode("append").save()
    fill_rates_job(spark, store, {"table": "loaded"}, {"table": "filled"})
    filled = spark.read.format(store).option("table", "filled").load()
    assert sorted((r.playerid, r.batting_avg, r.slg, r.obp) for r in filled.collect()) == [
        ("a", 0.25, 1.0, 0.4), ("b", None, None, 2.0), ("c", None, None, None)]


def test_the_table_being_read_is_not_overwritten(spark, store):
    with pytest.raises(ValueError):
        fill_rates_job(spark, store, {"table": "t"}, {"table": "t"}, mode="overwrite")
