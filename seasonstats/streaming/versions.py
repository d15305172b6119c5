"""Committed table parts for idempotent micro-batch upserts.

Parquet folders cannot be updated in place, so a streaming upsert writes
every micro-batch's own rows to a fresh folder and then appends one row to a
small commit log. Readers combine the committed parts, back to the last one
that holds the whole table. A micro-batch that is replayed after a restart
finds its id already committed and does nothing; one that failed before
committing left only an unreferenced folder, and its replay writes a new one.
Nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import Row, SparkSession
from pyspark.sql import functions as F

LOG_SCHEMA = "batch_id bigint, name string, path string"
#: Follows a table's name in the log where the part holds the whole table.
WHOLE = ":whole"


class VersionLog:
    """Commit log of the table versions kept under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.log_path = f"{self.root}/_commits"

    def _log(self):
        try:
            return self.spark.read.schema(LOG_SCHEMA).parquet(self.log_path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None

    def latest(self) -> tuple[int, dict[str, str]] | None:
        """The newest committed batch id and its table paths by name (one small job)."""
        log = self._log()
        if log is None:
            return None
        newest = log.groupBy("batch_id").agg(F.collect_list(F.struct("name", "path")).alias("t")) \
            .orderBy(F.desc("batch_id")).limit(1).collect()
        if not newest:
            return None
        return int(newest[0]["batch_id"]), {r["name"]: r["path"] for r in newest[0]["t"]}

    def paths(self, name: str) -> list[str]:
        """Every committed path of ``name``, oldest first (for append-only tables)."""
        log = self._log()
        if log is None:
            return []
        rows = log.where(F.col("name") == name).orderBy("batch_id").select("path").collect()
        return [r["path"] for r in rows]

    def parts(self, name: str) -> list[str]:
        """The paths that together hold table ``name``: its newest whole part and all changes since."""
        log = self._log()
        if log is None:
            return []
        rows = log.where(F.col("name").isin(name, name + WHOLE)).collect()
        whole = max(((r["batch_id"], r["path"]) for r in rows if r["name"] != name), default=None)
        changes = sorted((r["batch_id"], r["path"]) for r in rows
                         if r["name"] == name and (whole is None or r["batch_id"] > whole[0]))
        return [path for _, path in ([whole] if whole else []) + changes]

    def committed(self, batch_id: int) -> bool:
        log = self._log()
        return log is not None and log.where(F.col("batch_id") == batch_id).limit(1).count() > 0

    def new_path(self, name: str, batch_id: int) -> str:
        return f"{self.root}/{name}/b{batch_id}-{uuid.uuid4().hex}"

    def commit(self, batch_id: int, paths: dict[str, str]) -> None:
        rows = [Row(batch_id=batch_id, name=n, path=p) for n, p in paths.items()]
        self.spark.createDataFrame(rows, LOG_SCHEMA).coalesce(1).write.mode("append").parquet(
            self.log_path)
