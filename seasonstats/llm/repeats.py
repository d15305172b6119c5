"""Removing long passages that an earlier document already has.

A passage repeats when two documents share a window of ``WINDOW`` words. All
windows of a corpus, as paths from a root, make up its suffix tree cut at that
depth. The tree is never built whole. It is split by prefixes into subtrees that
fit in memory:

1. A window belongs to the subtree of its prefix: of the runs of ``PREFIX`` words
   in it, the one with the smallest hash. Equal windows have equal prefixes.
   Neighbouring windows mostly share theirs, so they travel together as one piece
   of text. Subtrees that a single document has are dropped before that.
2. Where a prefix has more than ``SUBTREE`` windows, it is lengthened to the whole
   window. Such a subtree is a single path, known by a 128-bit digest of its
   words, and needs no text: its first document is found by summing up.
3. All other subtrees are built from their pieces. Nodes are numbered level by
   level, by comparing words and not hashes, down to the depth of a window.
   Nodes there with several documents are the repeats.

The document with the smallest ``doc_id`` keeps the passage. Elsewhere all words
of the window go; overlapping windows join up to maximal repeats.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seasonstats.llm.documents import put_back, read_table, set_aside
from seasonstats.llm.hashing import hashed_documents, sliding, window_hashes
from seasonstats.llm.steps import save_step
from seasonstats.llm.tokens import slices

WINDOW = 50
PREFIX = 8
#: The most windows of a subtree that is built in memory.
SUBTREE = 1 << 16
#: Words of the subtrees that are built at once.
_AT_ONCE = 1 << 20
#: Into how many parts the documents of one path are dealt.
_PARTS = 32


def _prefixes(words: np.ndarray, window: int) -> np.ndarray:
    """The smallest hash of a run of ``PREFIX`` words in each window."""
    return sliding(np.minimum, window_hashes(words, PREFIX), window - PREFIX + 1)


def _runs(prefixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of windows with the same prefix begins, and how many they are."""
    firsts = np.flatnonzero(np.concatenate([[True], prefixes[1:] != prefixes[:-1]]))
    return firsts, np.diff(firsts, append=len(prefixes))


def _in_parts(columns: list[str], rows: Iterator[tuple], size: int = 1 << 18) -> Iterator[pd.DataFrame]:
    """Rows of a number and arrays of equal length, as tables of about ``size`` lines."""
    held, lines = [], 0
    for doc, *arrays in rows:
        if len(arrays[0]):
            held.append((np.full(len(arrays[0]), doc, dtype=np.int64), *arrays))
            lines += len(arrays[0])
        if lines >= size:
            yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))
            held, lines = [], 0
    if held:
        yield pd.DataFrame(dict(zip(columns, map(np.concatenate, zip(*held)))))


def _pieces(text: bytes, prefixes: np.ndarray, known: np.ndarray, long: np.ndarray, window: int) -> Iterator[tuple]:
    """``start, prefix, path, piece`` of a document's windows in the subtrees ``known``.

    Consecutive windows of a subtree are one piece, with its words joined by one
    space. Under a prefix in ``long`` each window is by itself, with its digest as
    ``path`` instead of the text.
    """
    firsts, sizes = _runs(prefixes)
    found = prefixes[firsts]
    wanted = np.flatnonzero(np.isin(found, known))
    if not len(wanted):
        return
    words = text.split()
    plain = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), dtype=np.int64, count=len(words)) + 1)
    begins = np.concatenate([[0], ends[:-1]])
    for k, alone in zip(wanted.tolist(), np.isin(found[wanted], long).tolist()):
        first, last = int(firsts[k]), int(firsts[k] + sizes[k]) - 1
        if alone:
            for at in range(first, last + 1):
                digest = blake2b(plain[begins[at]:ends[at + window - 1] - 1], digest_size=16).digest()
                yield at, None, digest, None
        else:
            yield first, int(found[k].view(np.int64)), None, plain[begins[first]:ends[last + window - 1] - 1]


def first_holders(pieces: list[bytes], docs: np.ndarray, window: int) -> list[np.ndarray]:
    """For each window of each piece the smallest of ``docs`` that has it.

    Builds the suffix tree of the pieces level by level: a node at depth d is the
    number shared by all positions whose next d words are the same. Depths double,
    as two nodes one after the other name the node that spans both.
    """
    split = pc.split_pattern(pa.array(pieces, pa.large_binary()), b" ")
    lengths = pc.list_value_length(split).to_numpy(zero_copy_only=False).astype(np.int64)
    nodes = split.flatten().dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    depth = 1
    while depth < window:
        step = min(depth, window - depth)
        nodes = pd.factorize(nodes[:-step] * (nodes.max() + 1) + nodes[step:])[0]
        depth += step
    # Windows across the border of two pieces are no windows of a text.
    counts = lengths - window + 1
    ends = np.cumsum(counts)
    starts = np.arange(ends[-1]) + np.repeat(np.cumsum(lengths) - lengths - ends + counts, counts)
    leaves = nodes[starts]
    first = np.full(nodes.max() + 1, np.iinfo(np.int64).max)
    np.minimum.at(first, leaves, np.repeat(docs, counts))
    return np.split(first[leaves], ends[:-1])


def _repeats_in_subtrees(pieces: DataFrame, window: int) -> DataFrame:
    """``doc_id, version, starts`` of the windows that an earlier document has, one row per piece with any."""
    def repeated(held: pd.DataFrame) -> pd.DataFrame:
        docs = held["doc_id"].to_numpy()
        # Copies have the same pieces: each enters the tree once, for the first of its documents.
        same, pieces = pd.factorize(held["piece"])
        earliest = np.full(len(pieces), np.iinfo(np.int64).max)
        np.minimum.at(earliest, same, docs)
        first = first_holders(list(pieces), earliest, window)
        lowest = np.array([x.min() for x in first])
        later = np.flatnonzero(lowest[same] < docs)
        out = held[["doc_id", "version"]].iloc[later]
        starts = [at + np.flatnonzero(first[k] < doc) for at, k, doc in zip(
            held["start"].to_numpy()[later], same[later], docs[later])]
        # Without a type, a column of no lists would be one of numbers.
        return out.assign(starts=pd.Series(starts, index=out.index, dtype=object))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held, words = [], 0
        for batch in batches:
            held.append(batch)
            words += batch["piece"].map(len).sum() // 6
            if words >= _AT_ONCE:
                whole = pd.concat(held, ignore_index=True)
                # The last subtree may go on in the next batch.
                open_ = whole["prefix"] == whole["prefix"].iloc[-1]
                if not open_.all():
                    yield repeated(whole[~open_])
                held = [whole[open_]]
                words = held[0]["piece"].map(len).sum() // 6
        if held:
            yield repeated(pd.concat(held, ignore_index=True))

    return pieces.where(F.col("piece").isNotNull()).select("prefix", "doc_id", "version", "start", "piece") \
        .repartition("prefix").sortWithinPartitions("prefix") \
        .mapInPandas(run, "doc_id long, version long, starts array<int>")


def _repeats_on_paths(pieces: DataFrame) -> DataFrame:
    """As ``_repeats_in_subtrees``, for windows that are known by their digests."""
    alone = pieces.where(F.col("path").isNotNull()).select("path", "doc_id", "version", "start")
    shared = alone.groupBy("path").agg(F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")) \
        .where(F.col("_first") < F.col("_last")) \
        .select("path", "_first", F.explode(F.sequence(F.lit(0), F.lit(_PARTS - 1))).alias("_part"))
    dealt = alone.withColumn("_part", F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS)).cast("int"))
    return dealt.join(shared, ["path", "_part"]).where(F.col("doc_id") > F.col("_first")) \
        .groupBy("doc_id", "version").agg(F.collect_set("start").alias("starts"))


def find_repeats(docs: DataFrame, window: int = WINDOW, subtree: int = SUBTREE) -> DataFrame:
    """``doc_id, version, starts``: the windows of each document that start in an earlier one too.

    Documents without any are left out, and so are rows without a ``doc_id`` or
    with fewer words than a window. Rows that repeat a ``doc_id`` are one
    document and take nothing from each other; ``version``, a hash of the text,
    tells which of its texts the windows are in. ``subtree`` is the most windows
    that are compared in memory together.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("text").cast("string")).dropna()

    def prefixes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def counted() -> Iterator[tuple]:
            for row, words in hashed_documents(batches):
                if len(words) >= window:
                    found = _prefixes(words, window)
                    firsts, sizes = _runs(found)
                    yield row.doc_id, found[firsts].view(np.int64), sizes
        yield from _in_parts(["doc_id", "prefix", "n"], counted())

    # Hashes are recomputed on both sides of the join: cheaper than storing them.
    held = save_step(texts.mapInPandas(prefixes, "doc_id long, prefix long, n long"), "repeat_prefixes")
    shared = held.groupBy("prefix").agg(
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last"), F.sum("n").alias("_n")) \
        .where(F.col("_first") < F.col("_last")).select("prefix", (F.col("_n") > subtree).alias("_long"))
    branches = save_step(held.join(shared, "prefix").groupBy("doc_id").agg(
        F.collect_set("prefix").alias("known"),
        F.collect_set(F.when(F.col("_long"), F.col("prefix"))).alias("long")), "repeat_branches")

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        def table(rows: list[tuple]) -> pd.DataFrame:
            columns = dict(zip(["doc_id", "version", "start", "prefix", "path", "piece"], zip(*rows)))
            # Prefixes need all 64 bits, which a column with nulls has only as Int64.
            return pd.DataFrame(columns | {"prefix": pd.array(columns["prefix"], dtype="Int64")})

        rows = []
        for row, words in hashed_documents(batches):
            if len(words) < window:
                continue
            known, long = (np.asarray(x, dtype=np.int64).view(np.uint64) for x in (row.known, row.long))
            for piece in _pieces(row.text.encode(), _prefixes(words, window), known, long, window):
                rows.append((row.doc_id, row.version, *piece))
                if len(rows) == 20_000:
                    yield table(rows)
                    rows = []
        if rows:
            yield table(rows)

    pieces = save_step(texts.withColumn("version", F.xxhash64("text")).join(branches, "doc_id").mapInPandas(
        cut, "doc_id long, version long, start int, prefix long, path binary, piece binary"), "repeat_pieces")
    found = _repeats_in_subtrees(pieces, window).unionByName(_repeats_on_paths(pieces))
    return save_step(found.groupBy("doc_id", "version").agg(
        F.array_distinct(F.flatten(F.collect_list("starts"))).alias("starts")), "repeats")


def drop_repeats(docs: DataFrame, repeats: DataFrame, window: int = WINDOW, spaces: bool = False) -> DataFrame:
    """Take the windows of ``find_repeats`` out of the documents.

    Returns one row per row of ``docs``: ``doc_id, version, n_words, n_removed,
    text``, where ``version`` is the hash of the whole text and ``text`` the kept
    words joined by one space, or with the white space that followed them if
    ``spaces``. Null text has no words.
    """
    split = re.compile(rb"[^ \t-\r]+[ \t-\r]*").findall if spaces else bytes.split
    between = b"" if spaces else b" "

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for a, b in slices(batch["text"].tolist()):
                counts, removed, kept = [], [], []
                for text, starts in zip(batch["text"].iloc[a:b], batch["starts"].iloc[a:b]):
                    words = split(text.encode())
                    counts.append(len(words))
                    if starts is not None:
                        edges = np.zeros(len(words) + 1, dtype=np.int64)
                        edges[starts] += 1
                        edges[np.asarray(starts) + window] -= 1
                        words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                    removed.append(counts[-1] - len(words))
                    kept.append(between.join(words).decode())
                yield pd.DataFrame({"doc_id": batch["doc_id"].iloc[a:b].astype("Int64").array,
                                    "version": batch["version"].iloc[a:b].array, "n_words": counts, "n_removed": removed, "text": kept})

    texts = docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))
    return texts.withColumn("version", F.xxhash64("text")).join(repeats, ["doc_id", "version"], "left").mapInPandas(
        run, "doc_id long, version long, n_words long, n_removed long, text string")


def without_repeats(docs: DataFrame) -> DataFrame:
    """All documents with their columns, repeated passages taken out of ``text``.

    ``n_chars``, where there is one, follows the new text. Documents without a
    repeat are left as they are.
    """
    used = ("doc_id", "text", "n_chars")
    repeats = find_repeats(docs)
    versions = set_aside(docs, *used).withColumn("_version", F.xxhash64(F.col("text").cast("string")))
    touched = versions.join(repeats.withColumnRenamed("version", "_version"), ["doc_id", "_version"], "left_semi")
    new = drop_repeats(touched, repeats, spaces=True).groupBy("doc_id", F.col("version").alias("_version")) \
        .agg(F.first("text").alias("_new"))
    columns = {"text": F.coalesce("_new", "text")}
    if "n_chars" in docs.columns:
        size = F.length("_new").cast(docs.schema["n_chars"].dataType)
        columns["n_chars"] = F.coalesce(size, "n_chars")
    return put_back(versions.join(new, ["doc_id", "_version"], "left").withColumns(columns), docs, *used)


def run_substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """What stays of every document: ``doc_id, n_words, n_removed, kept_sha256``."""
    docs = read_table(spark, data_dir, "documents")
    return drop_repeats(docs, find_repeats(docs)).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
