"""Exact deduplication by chunk recipes, in native Spark expressions.

Comparing long documents with each other would move them again and again.
Instead each document becomes a recipe: the ordered identifiers of its
chunks. Chunk borders depend on the text around them only, so equal passages
are cut alike wherever they stand. Every distinct chunk text is moved once, to
verify that its identifier, a 128-bit fingerprint, names no other text. Equal
recipes then mean equal documents, and only recipes are compared.

Documents are equal when they are identical after all white space (space and
U+0009 to U+000D) is deleted. Null text counts as empty, and all empty
documents are equal. Of equal documents the one with the longest original text
stays, then the one with the smallest ``doc_id``; a null ``doc_id`` comes last.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table, without_spaces
from seasonstats.session import materialize

#: 512 to 8,192 characters up to a content-defined border (a vowel before one of
#: a few rarer consonants), or 8,192 where there is none.
CHUNK = r"(?s).{512,8192}?(?:(?<=[aeiou][gkpvz])|\z)|.{1,8192}"


def _chunks(text: Column) -> Column:
    return F.regexp_extract_all(text, F.lit(CHUNK), F.lit(0))


def identifier(chunk: Column, salt: int) -> Column:
    """A 128-bit fingerprint; each salt gives other ones."""
    return F.struct(F.xxhash64(chunk, F.lit(salt)).alias("a"), F.xxhash64(F.lit(salt), chunk).alias("b"))


def identifiers_hold(chunks: DataFrame, salt: int) -> bool:
    """Whether no two different texts in column ``_chunk`` share an identifier.

    They are compared as bytes: grouping by identifier and text leaves one row
    per distinct text, combined before the shuffle, so a chunk copied millions
    of times moves once per task.
    """
    distinct = chunks.select(identifier(F.col("_chunk"), salt).alias("_id"), "_chunk").distinct()
    return distinct.groupBy("_id").count().where("count > 1").isEmpty()


def verified_salt(docs: DataFrame, text: str = "text") -> int:
    """The first salt with which every chunk identifier of the corpus names one text."""
    plain = without_spaces(F.coalesce(F.col(text), F.lit("")))
    chunks = docs.select(F.explode(_chunks(plain)).alias("_chunk"))
    salt = 0
    while not identifiers_hold(chunks, salt):
        salt += 1
    return salt


def recipe(text: Column, salt: int) -> Column:
    """The ordered chunk identifiers of a text without white space."""
    return F.transform(_chunks(text), lambda c: identifier(c, salt))


def _first_choice(text: Column, doc_id: Column) -> Column:
    return F.struct((-F.length(text)).alias("length"), doc_id.isNull().alias("unnamed"), doc_id.alias("doc_id"))


def find_copies(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, keep_id, group_size, kept, text_sha256``.

    ``keep_id`` is the document that stays of the row's group of equals. Rows
    that repeat both a ``doc_id`` and its text all count and share one verdict.
    """
    raw = F.coalesce(F.col("text"), F.lit(""))
    salt = verified_salt(docs)
    plain = docs.select("doc_id", _first_choice(raw, F.col("doc_id")).alias("_choice"),
                        without_spaces(raw).alias("_text"))
    recipes = materialize(plain.select(
        "doc_id", "_choice", recipe(F.col("_text"), salt).alias("_recipe"),
        F.sha2("_text", 256).alias("text_sha256")), "recipes")
    groups = recipes.groupBy("_recipe").agg(
        F.min("_choice").alias("_best"), F.count(F.lit(1)).alias("group_size"))
    keep_id = F.col("_best.doc_id")
    return recipes.join(groups, "_recipe").select(
        "doc_id", keep_id.alias("keep_id"), "group_size",
        F.col("doc_id").eqNullSafe(keep_id).alias("kept"), "text_sha256")


def drop_copies(docs: DataFrame) -> DataFrame:
    """One row of each group of equal documents, with its columns unchanged.

    The rows are chosen by an aggregate that combines before the shuffle: of a
    large group of copies each task sends only its best row.
    """
    raw = F.coalesce(F.col("text"), F.lit(""))
    row = F.struct(*[F.col(f"`{c}`") for c in docs.columns])
    keyed = docs.select(recipe(without_spaces(raw), verified_salt(docs)).alias("_recipe"),
                        _first_choice(raw, F.col("doc_id")).alias("_choice"), row.alias("_row"))
    return keyed.groupBy("_recipe").agg(F.min_by("_row", "_choice").alias("_row")).select("_row.*")


def run_exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every document, which of its exact copies stays; see ``find_copies``."""
    return find_copies(read_table(spark, data_dir, "documents"))
