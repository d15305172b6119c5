"""Corrections that were soon taken back, reported while corrections stream in.

Each micro-batch looks again at the stints that it touches, with all corrections
that have arrived for them, and stores what it finds for each. The newest entry of
a stint holds, so a late arrival that disproves a reversal withdraws it, and
neither batch sizes nor arrival order, re-deliveries or restarts change the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from seasonstats.operators.keyed import greatest_per_key
from seasonstats.plans.revisions import STINT_HISTORY_SQL, stint_history
from seasonstats.plans.seasons import clean_stints
from seasonstats.schemas import COUNT_COLUMNS, REVISION_SCHEMA, STINT_COLUMNS, STINT_KEY, STINT_SCHEMA
from seasonstats.session import new_location
from seasonstats.sources.tables import read_source, source_path
from seasonstats.streaming.corrections import stream_source
from seasonstats.streaming.versions import WHOLE, VersionLog

_CHANGE = ("struct<stat: string, value: int, wrong_value: int, changed_by: bigint, changed_at: timestamp, "
           "reverted_by: bigint, reverted_at: timestamp>")
_FOUND = f"playerid string, yearid int, stint int, batch_id bigint, reverted array<{_CHANGE}>"


def reverted_changes(history: DataFrame, days: int = 30) -> DataFrame:
    """Changed counts that the next change of the same count set back within ``days``.

    ``history`` has every version of each stint. A null is a value like any other.
    """
    order = Window.partitionBy(*STINT_KEY, "stat").orderBy("version")
    counts = history.unpivot([*STINT_KEY, "version", "revision_id", "valid_from"], COUNT_COLUMNS, "stat", "value")
    changes = counts.withColumn("before", F.lag("value").over(order)).where(
        (F.col("version") > 1) & ~F.col("value").eqNullSafe(F.col("before")))
    then = changes.withColumn("next", F.lead(F.struct("value", "revision_id", "valid_from")).over(order))
    soon = F.unix_micros("next.valid_from") - F.unix_micros("valid_from") <= days * 86_400_000_000
    return then.where(F.col("next").isNotNull() & F.col("next.value").eqNullSafe(F.col("before")) & soon).select(
        *STINT_KEY, "stat", F.col("before").alias("value"), F.col("value").alias("wrong_value"),
        F.col("revision_id").alias("changed_by"), F.col("valid_from").alias("changed_at"),
        F.col("next.revision_id").alias("reverted_by"), F.col("next.valid_from").alias("reverted_at"))


def start_reversals(spark: SparkSession, base_stints: DataFrame, corrections: DataFrame, state_dir: str,
                    days: int = 30, available_now: bool = True) -> StreamingQuery:
    """Keep the reversals of every stint up to date in ``state_dir``; read them with ``current_reversals``."""
    log = VersionLog(spark, state_dir)
    if log.latest() is None:
        base = {"stints" + WHOLE: log.new_path("stints", -1)}
        base_stints.select(*STINT_COLUMNS).write.parquet(base["stints" + WHOLE])
        log.commit(-1, base)

    def look_again(batch: DataFrame, batch_id: int) -> None:
        if batch_id <= log.latest()[0]:  # replayed after a restart
            return
        out = {name: log.new_path(name, batch_id) for name in ("corrections", "reversals")}
        batch.select(*STINT_COLUMNS, "revision_id", "revised_at").distinct().write.parquet(out["corrections"])
        arrived = spark.read.schema(REVISION_SCHEMA).parquet(*log.parts("corrections"), out["corrections"])
        touched = spark.read.schema(REVISION_SCHEMA).parquet(out["corrections"]).select(*STINT_KEY).distinct()
        stints = spark.read.schema(STINT_SCHEMA).parquet(*log.parts("stints"))
        found = reverted_changes(stint_history(stints.join(touched, STINT_KEY, "left_semi"),
                                               arrived.join(touched, STINT_KEY, "left_semi")), days)
        packed = found.groupBy(*STINT_KEY).agg(F.collect_list(
            F.struct(*[c for c in found.columns if c not in STINT_KEY])).alias("reverted"))
        touched.join(packed, STINT_KEY, "left").withColumn("batch_id", F.lit(batch_id).cast("bigint")) \
            .write.parquet(out["reversals"])
        log.commit(batch_id, out)

    writer = corrections.writeStream.option("checkpointLocation", f"{state_dir}/_checkpoint").foreachBatch(look_again)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_reversals(spark: SparkSession, state_dir: str) -> DataFrame:
    """All reversals that the corrections so far bear out, one row per changed count."""
    parts = VersionLog(spark, state_dir).parts("reversals")
    stored = spark.read.schema(_FOUND).parquet(*parts) if parts else spark.createDataFrame([], _FOUND)
    return greatest_per_key(stored, STINT_KEY, ["batch_id"]).select(*STINT_KEY, F.inline("reverted"))


def run_reverted_corrections(spark: SparkSession, data_dir: str) -> DataFrame:
    state = new_location(spark, "reverted_corrections")
    stream = stream_source(spark, source_path(data_dir, "batting_revisions"), REVISION_SCHEMA)
    start_reversals(spark, clean_stints(read_source(spark, data_dir, "batting")), stream, state).awaitTermination()
    return current_reversals(spark, state)


REVERTED_CORRECTIONS_SQL = f"""
WITH u AS (
  SELECT playerid, yearid, stint, version, revision_id, valid_from, stat, value
  FROM ({STINT_HISTORY_SQL}) UNPIVOT INCLUDE NULLS (value FOR stat IN ({", ".join(COUNT_COLUMNS)}))
),
c AS (
  SELECT *, lag(value) OVER (PARTITION BY playerid, yearid, stint, stat ORDER BY version) AS before FROM u
  QUALIFY version > 1 AND value IS DISTINCT FROM before
)
SELECT playerid, yearid, stint, stat, before AS value, value AS wrong_value, revision_id AS changed_by,
       valid_from AS changed_at, lead(revision_id) OVER w AS reverted_by, lead(valid_from) OVER w AS reverted_at
FROM c
WINDOW w AS (PARTITION BY playerid, yearid, stint, stat ORDER BY version)
QUALIFY lead(revision_id) OVER w IS NOT NULL AND lead(value) OVER w IS NOT DISTINCT FROM before
  AND epoch_us(lead(valid_from) OVER w) - epoch_us(valid_from) <= 30 * 86400000000
"""
