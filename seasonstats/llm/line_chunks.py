"""Removing runs of lines that repeat across a corpus, such as headers, menus and licences.

Single lines repeat by chance, so a run has two lines or more. Blank lines do
not count towards these two, but those inside a run are part of it and must be
equal as well.

Every repeated run, however long, is made up of windows from one line with text
to the next. So a line goes exactly if a window that holds it stands at an
earlier place in the corpus (smaller ``doc_id``, then position), wherever the
run begins and ends and whatever surrounds it. The first place of each line
always stays. Before that, all distinct lines are compared as bytes to make
sure that no two share an identifier.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.copies import identifiers_hold, identifier
from seasonstats.llm.documents import SPACES, read_table
from seasonstats.llm.steps import save_step

#: A line feed before a line with text.
BORDER = r"\n(?=[ \t\x0B-\r]*+[^ \t-\r])"


def line_chunks(text: Column) -> Column:
    """Each line with text and the blank lines below it; joined by line feeds they give the text back."""
    return F.split(text, BORDER, -1)


def _line(chunk: Column) -> Column:
    return F.substring_index(chunk, "\n", 1)


def _windows(chunks: Column, salt: int) -> Column:
    """Identifiers of each chunk with the line after it; null where the chunk has no text."""
    def pairs(own: Column) -> Column:
        return F.transform(F.slice(own, 1, F.size(own) - 1), lambda chunk, i: F.when(
            F.length(F.btrim(chunk, F.lit(SPACES))) > 0,
            F.struct(identifier(chunk, salt).alias("a"), identifier(_line(F.get(own, i + 1)), salt).alias("b"))))
    # The one-element array binds the chunks to a name.
    return F.transform(F.array(chunks), pairs)[0]


def _without(chunks: Column, gone: Column) -> Column:
    """The chunks without the windows that start at ``gone``; blank lines below a window stay."""
    after = F.transform(gone, lambda i: i + 1)
    whole = F.array_except(F.sequence(F.lit(0), F.size(chunks) - 1), F.concat(gone, after))
    blank = F.filter(F.array_except(after, gone), lambda i: F.contains(F.get(chunks, i), F.lit("\n")))
    kept = F.concat(
        F.transform(whole, lambda i: F.struct(i.alias("at"), F.get(chunks, i).alias("text"))),
        F.transform(blank, lambda i: F.struct(i.alias("at"), F.substring(
            F.get(chunks, i), F.length(_line(F.get(chunks, i))) + 2, F.length(F.get(chunks, i))).alias("text"))))
    return F.transform(F.sort_array(kept), lambda k: k["text"])


def drop_repeated_lines(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_lines, n_removed, text`` (what stays).

    Null text counts as empty, which is one blank line. Rows without a
    ``doc_id`` keep all lines and are no one's first occurrence; rows that
    repeat both a ``doc_id`` and its text are taken for the same document.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    chunked = docs.select("doc_id", F.xxhash64(text).alias("_version"), line_chunks(text).alias("_chunks"))
    named = chunked.where(F.col("doc_id").isNotNull())
    chunks = named.select(F.explode("_chunks").alias("_chunk"))
    lines = chunks.select(F.explode(F.array_distinct(F.array("_chunk", _line(F.col("_chunk"))))).alias("_chunk"))
    salt = 0
    while not identifiers_hold(lines, salt):
        salt += 1
    places = save_step(
        named.select("doc_id", "_version", F.posexplode(_windows(F.col("_chunks"), salt)).alias("_at", "_window"))
        .where(F.col("_window").isNotNull())
        .select("_window", F.struct("doc_id", "_version", "_at").alias("_place")), "line_windows")
    firsts = places.groupBy("_window").agg(F.min("_place").alias("_first"), F.max("_place").alias("_last")) \
        .where(F.col("_first") != F.col("_last"))
    # A line that follows itself makes windows that overlap; these are no repeat of each other.
    overlap = F.struct("_first.doc_id", "_first._version", (F.col("_first._at") + 1).alias("_at"))
    repeats = places.join(firsts, "_window").where(F.col("_place") > overlap) \
        .groupBy("_place.doc_id", "_place._version").agg(F.collect_set("_place._at").alias("_gone"))

    def count(parts: Column) -> Column:
        return F.aggregate(parts, F.lit(0).cast("long"), lambda n, c: n + F.size(F.split(c, "\n", -1)))
    kept = F.when(F.col("_gone").isNull(), F.col("_chunks")).otherwise(_without(F.col("_chunks"), F.col("_gone")))
    return chunked.join(repeats, ["doc_id", "_version"], "left").withColumn("_kept", kept).select(
        "doc_id", count(F.col("_chunks")).alias("n_lines"),
        (count(F.col("_chunks")) - count(F.col("_kept"))).alias("n_removed"), F.array_join("_kept", "\n").alias("text"))


def run_line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents without the runs of lines that an earlier document or place has."""
    return drop_repeated_lines(read_table(spark, data_dir, "documents"))
