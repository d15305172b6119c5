"""From raw documents to packed training sequences, in five steps.

Each step works on all that the one before it kept. Its result is written as
Parquet to the shared folder and read again, so a lost executor costs part of
one step and the next one starts from a plain table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from seasonstats.llm.copies import drop_copies
from seasonstats.llm.documents import read_table
from seasonstats.llm.packing import pack_documents
from seasonstats.llm.quality import keep_good
from seasonstats.llm.repeats import without_repeats
from seasonstats.llm.similar import drop_near_duplicates
from seasonstats.llm.steps import save_step
from seasonstats.llm.tokens import tokenizer_file


def quality_rules(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules; the table ``labels`` sets the thresholds."""
    return keep_good(docs, read_table(spark, data_dir, "labels"))


def exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents that are equal but for white space."""
    return drop_copies(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of documents linked by similar word shingles."""
    return drop_near_duplicates(docs)


def repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Take passages of 50 words or more out of all documents but the first that has them."""
    return without_repeats(docs)


def sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Encode what is left and pack it into sequences of 2,048 tokens."""
    return pack_documents(docs, tokenizer_file("byte_bpe_50k.json"))


STAGES = [
    ("quality rules", quality_rules),
    ("exact copies", exact_copies),
    ("near duplicates", near_duplicates),
    ("repeated passages", repeated_passages),
    ("sequences", sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages over the table ``documents``; returns the packed pieces."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = save_step(stage(spark, docs, data_dir), name.replace(" ", "_"))
    return docs
