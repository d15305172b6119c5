"""Writing the tables between the steps of a long job."""

from __future__ import annotations

from pyspark.sql import DataFrame

from seasonstats.session import materialize

#: Spark then deletes the shuffle files of a finished execution at once, instead of
#: whenever the driver happens to collect garbage.
_CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def save_step(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder, free what its shuffles hold, and read it back."""
    conf = df.sparkSession.conf
    before = conf.get(_CLEAN_UP)
    conf.set(_CLEAN_UP, "true")
    try:
        return materialize(df, name)
    finally:
        conf.set(_CLEAN_UP, before)
