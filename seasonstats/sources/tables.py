"""Readers and writers for the source tables and the keyed season tables.

Parquet folders are the storage format. A keyed table is never overwritten
in place: every write goes to a new location, and a catalog table name is
repointed to it only after the write has succeeded. Overwriting a Parquet
folder that the same plan reads from would destroy the input mid-job.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from seasonstats.schemas import PEOPLE_SCHEMA, SEASON_SCHEMA, SOURCE_SCHEMAS
from seasonstats.session import checkpoint_root


def source_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan source table ``name`` below ``data_dir`` with its declared schema.

    The scan is lazy; Catalyst prunes columns and pushes filters into the
    Parquet reader for whatever the caller selects afterwards.
    """
    reader = spark.read
    schema = SOURCE_SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(source_path(data_dir, name))


def read_table(spark: SparkSession, path: str | None = None, schema: T.StructType | None = None,
               fmt: str = "parquet", **options: str) -> DataFrame:
    """Lazily scan a stored table in any Spark data source format.

    ``path`` may be left out for sources that their options name, such as a
    database table; a catalog table is read with ``spark.table``.
    """
    reader = spark.read.format(fmt).options(**options)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.load(path)


def write_table(df: DataFrame, path: str | None = None, fmt: str = "parquet",
                partition_by: list[str] | None = None, mode: str = "errorifexists",
                **options: str) -> str | None:
    """Write ``df`` to ``path``; refuses an existing folder unless ``mode`` says so.

    Files are written in parallel by every task of the final stage; nothing
    passes through the Spark driver.
    """
    writer = df.write.format(fmt).mode(mode).options(**options)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return path


def write_bucketed(df: DataFrame, table: str, keys: list[str], buckets: int, path: str) -> str:
    """Store ``df`` as catalog table ``table`` at ``path``, bucketed and sorted by ``keys``.

    A join or aggregation on ``keys`` against a bucketed table reads the
    buckets as they lie: only the other side is shuffled, into the same
    number of buckets. For a keyed table patched with small corrections,
    that keeps the large side in place.
    """
    (df.write.format("parquet").mode("errorifexists").bucketBy(buckets, *keys).sortBy(*keys)
     .option("path", path).saveAsTable(table))
    return path


def _ddl(schema: T.StructType) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


KEYED_TABLES = {"player_batting_by_year": SEASON_SCHEMA, "player_info": PEOPLE_SCHEMA}


def _namespace_root(spark: SparkSession, namespace: str, location: str | None) -> str:
    return (location or f"{checkpoint_root(spark)}/seasonstats/warehouse/{namespace}.db").rstrip("/")


def _empty_table(spark: SparkSession, root: str, table: str, schema: T.StructType) -> str:
    path = f"{root}/{table}/{uuid.uuid4().hex}"
    spark.createDataFrame([], schema).write.parquet(path)
    return path


def create_table(spark: SparkSession, namespace: str, table: str, schema: T.StructType,
                 location: str | None = None) -> None:
    """Create the namespace and an empty table in it, each only if it is absent."""
    root = _namespace_root(spark, namespace, location)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}` LOCATION '{root}'")
    if not spark.catalog.tableExists(f"{namespace}.{table}"):
        path = _empty_table(spark, root, table, schema)
        spark.sql(f"CREATE TABLE IF NOT EXISTS `{namespace}`.`{table}` ({_ddl(schema)}) USING parquet LOCATION '{path}'")


def create_tables(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace and the two keyed tables if they are absent.

    Existing tables and their rows are kept. ``player_batting_by_year`` is the
    keyed season table (key playerid, yearid) and ``player_info`` the keyed
    biography table (key playerid). Parquet tables cannot declare a primary
    key, so the keyed operators enforce it. The tables are external: each
    points at a folder of its own, and later writes repoint it.
    """
    for table, schema in KEYED_TABLES.items():
        create_table(spark, namespace, table, schema, location)


def reset_tables(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Leave both keyed tables empty, with their declared schemas.

    Each table is repointed at a fresh empty folder; earlier folders are
    left untouched for readers that still use them.
    """
    create_tables(spark, namespace, location)
    root = _namespace_root(spark, namespace, location)
    for table, schema in KEYED_TABLES.items():
        register_location(spark, f"`{namespace}`.{table}", _empty_table(spark, root, table, schema),
                          schema)


def register_location(spark: SparkSession, table: str, path: str,
                      schema: T.StructType) -> None:
    """Point catalog table ``table`` at the Parquet folder ``path``.

    Used after a write succeeded: readers of the name switch to the new data
    in one catalog update, and a failed write leaves the old data in place.
    """
    if spark.catalog.tableExists(table.replace("`", "")):
        spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
        spark.sql(f"REFRESH TABLE {table}")
    else:
        spark.sql(f"CREATE TABLE {table} ({_ddl(schema)}) USING parquet LOCATION '{path}'")
