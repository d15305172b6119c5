"""What the operators share about text: its columns, words and white space."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: The six white-space characters that separate words: space and U+0009 to U+000D.
SPACES = " \t\n\x0b\f\r"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def set_aside(docs: DataFrame, *used: str) -> DataFrame:
    """``docs`` with all columns but the ``used`` ones renamed, so that none clashes with an operator's own."""
    return docs.toDF(*[c if c in used else f"_column_{i}" for i, c in enumerate(docs.columns)])


def put_back(df: DataFrame, docs: DataFrame, *used: str) -> DataFrame:
    """The columns of ``docs`` under their names again, from a result of ``set_aside(docs, *used)``."""
    return df.select(*[F.col(c if c in used else f"_column_{i}").alias(c) for i, c in enumerate(docs.columns)])


def words(text: Column) -> Column:
    """The words of a text, in order; an empty array for null or blank text."""
    trimmed = F.btrim(text, F.lit(SPACES))
    return F.when(F.length(trimmed) > 0, F.split(trimmed, r"[ \t-\r]+")).otherwise(
        F.array().cast("array<string>"))


def without_spaces(text: Column) -> Column:
    """The text with every white-space character deleted."""
    for space in SPACES:
        text = F.replace(text, F.lit(space), F.lit(""))
    return text
