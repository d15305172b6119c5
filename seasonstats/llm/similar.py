"""Near duplicates: documents whose word shingles have a Jaccard similarity of 0.75 or more.

The join is exact and treats sets by size.

*Small sets* are joined by subsets. If two sets of s and t shingles are similar
they share at least ``needed(s, t)`` of them, so they share a subset of just that
size; each set lists its subsets, and equal ones meet without any comparison.
That grows fast with s. The boundary lies where it starts to cost more than
scanning lists, by the average list length found in the corpus.

*Large sets* are joined by inverted lists, from shingle to documents. Shingles
are ordered from rare to frequent, and a set enters only the lists of its first
quarter and a sixteenth more. Similar sets must meet there, and more than once:
the sixteenth is all common lists. So a document that shares but a passage with
others is left out before any comparison. Frequent shingles, as of boilerplate,
come last and are hardly ever listed.

Only groups are asked for, so pairs inside a group are not all looked for.
Equal sets are one from the start. In a first round every document of a list is
compared with the list's heads alone, which joins large groups in linear work.
A second round compares the documents of a list that are still in different
groups, which makes the result complete. Each set has an outline of 1024 bits, in
which every shingle flips one. Two outlines differ in no more bits than the sets
differ in shingles, so most dissimilar pairs are told apart inside the join.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from math import comb

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.llm.documents import put_back, read_table, set_aside
from seasonstats.llm.hashing import hashed_documents, mix, window_hashes
from seasonstats.llm.steps import save_step
from seasonstats.operators.graph import connected_components

SHINGLE = 5
#: Most frequent shingles kept in order, 16 bytes each; every worker gets a copy.
FREQUENT = 1 << 18
#: What comparing one candidate costs, in units of writing one key.
COMPARISON_COST = 8
#: Different heads that the lists of one large group have in the first round.
HEADS = 16
#: Numbers of 64 bits that outline a set.
OUTLINE = 16
#: Of so many elements of a set, one more is listed than similar sets need to meet.
SPARE = 16
#: Numbers of 64 bits that tell which texts may be wanted; every worker gets a copy.
WANTED = 1 << 17
_COUNTED_AT_ONCE = 4_000_000
_LOCALLY_FREQUENT = 3
_COMPARED_AT_ONCE = 1000


def needed(s: int, t: int) -> int:
    """The fewest common elements of sets of s and t elements with a Jaccard similarity of 3/4."""
    return -(-3 * (s + t) // 7)


def partners(s: int) -> range:
    """The set sizes that can be similar to size s."""
    return range(-(-3 * s // 4), 4 * s // 3 + 1)


def listed(s: int) -> int:
    """In how many lists a set of s elements enters: one more than it can miss, and the spare ones."""
    return s - -(-3 * s // 4) + 1 + s // SPARE


def boundary(list_length: float) -> int:
    """The largest set size for which listing subsets is cheaper than scanning lists."""
    size = 0
    while sum(comb(size + 1, needed(size + 1, t)) for t in partners(size + 1)) <= \
            listed(size + 1) * (1 + COMPARISON_COST * list_length):
        size += 1
    return size


def shingles(words: np.ndarray) -> np.ndarray:
    """The distinct shingles of a document, as sorted hashes; fewer words than one make up one."""
    if 0 < len(words) < SHINGLE:
        return mix(window_hashes(words, len(words)) + np.uint64(len(words)))
    return np.unique(window_hashes(words, SHINGLE))


def _alike(a: np.ndarray, b: np.ndarray) -> bool:
    common = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * common >= 75 * (len(a) + len(b) - common)


def outline(found: np.ndarray) -> np.ndarray:
    """Bits that tell whether an odd number of the set's shingles fall on them, as signed numbers."""
    odd = np.bincount((mix(found) % np.uint64(64 * OUTLINE)).astype(np.int64), minlength=64 * OUTLINE) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def _texts(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text"))


def _frequent_shingles(texts: DataFrame) -> tuple[np.ndarray, float]:
    """The most frequent shingles, from rare to frequent, and the mean number of documents per shingle.

    Each task counts a few million shingles at a time and reports those that it
    saw repeatedly. A shingle that is frequent overall is so in some task.
    The order decides how long the join takes, not what it finds.
    """
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pd.DataFrame:
            found, n = np.unique(np.concatenate(held), return_counts=True)
            often = n >= _LOCALLY_FREQUENT
            # The first line, without a shingle, has all shingles and the distinct ones.
            return pd.DataFrame({
                "shingle": pd.array([None, *found[often].view(np.int64)], dtype="Int64"),
                "n": [n.sum(), *n[often]], "distinct": [len(n), *np.zeros(often.sum(), dtype=np.int64)]})
        for _, words in hashed_documents(batches, lower=True):
            held.append(shingles(words))
            size += len(held[-1])
            if size >= _COUNTED_AT_ONCE:
                yield counted()
                held, size = [], 0
        if held:
            yield counted()

    counts = save_step(texts.mapInPandas(run, "shingle long, n long, distinct long").groupBy("shingle").agg(
        F.sum("n").alias("n"), F.sum("distinct").alias("distinct")), "shingle_counts")
    total = counts.where(F.col("shingle").isNull()).toPandas()
    top = counts.where(F.col("shingle").isNotNull()).orderBy(F.desc("n"), "shingle").limit(FREQUENT).toPandas()
    mean = total["n"].sum() / max(total["distinct"].sum(), 1)
    return top["shingle"].to_numpy(dtype=np.int64)[::-1].view(np.uint64), float(mean)


def _sets(texts: DataFrame, frequent: np.ndarray, small: int) -> DataFrame:
    """One row per document with what the joins need of its set.

    ``n`` is its size, ``a`` and ``b`` fingerprint it. ``keys`` are the lists it
    enters (none for some copies), ``last`` the last of them in the order of all
    shingles, and ``often`` counts its frequent shingles. ``low`` and ``high`` are
    its subsets for partners of at least and at most its own size. ``bits`` is its
    outline.
    """
    known = np.sort(frequent)
    place = np.argsort(frequent, kind="stable")

    def ordered(found: np.ndarray) -> tuple[np.ndarray, int]:
        """Shingles as numbers in list order, others by hash, then the frequent ones; and how many these are."""
        keys = found >> np.uint64(2)
        if not len(known):
            return np.sort(keys).view(np.int64), 0
        at = np.minimum(np.searchsorted(known, found), len(known) - 1)
        often = known[at] == found
        keys[often] = np.uint64(1 << 62) + place[at[often]].astype(np.uint64)
        return np.sort(keys).view(np.int64), int(often.sum())

    def subsets(found: np.ndarray, sizes: range) -> list[int]:
        s, out = len(found), []
        for t in sizes:
            kind = np.uint64((min(s, t) << 32) + max(s, t))
            parts = np.array([*combinations(found.tolist(), needed(s, t))], dtype=np.uint64)
            out += mix(mix(parts).sum(axis=1, dtype=np.uint64) + kind).view(np.int64).tolist()
        return out

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        rows = []
        for row, words in hashed_documents(batches, lower=True):
            found = shingles(words)
            n = len(found)
            # A set takes part in the lists if it or a possible partner is large.
            keys, often = ordered(found)
            keys = keys[:listed(n) if n and 4 * n // 3 > small else 0]
            near = partners(n) if 0 < n <= small else range(0)
            rows.append((row.doc_id, n, int(mix(found).sum(dtype=np.uint64).view(np.int64)),
                         int(np.bitwise_xor.reduce(mix(found + np.uint64(1))).view(np.int64)) if n else 0,
                         int(keys[-1]) if len(keys) else 0, often, keys,
                         subsets(found, range(n, min(near.stop, small + 1))) if near else [],
                         subsets(found, range(near.start, n + 1)) if near else [], outline(found)))
            if len(rows) == 2000:
                yield table(rows)
                rows = []
        if rows:
            yield table(rows)

    def table(rows: list[tuple]) -> pd.DataFrame:
        sets = pd.DataFrame(rows, columns=["doc_id", "n", "a", "b", "last", "often", "keys", "low", "high",
                                           "bits"]).astype({"doc_id": "Int64"})
        # The first document stands for all with an equal set, so the others need no lists.
        sets.loc[sets.sort_values("doc_id").duplicated(["n", "a", "b"]).sort_index(), "keys"] = None
        return sets

    return texts.mapInPandas(run, "doc_id long, n long, a long, b long, last long, often long, "
                                  "keys array<long>, low array<long>, high array<long>, bits array<long>")


def _subset_links(sets: DataFrame) -> DataFrame:
    """``src, dst`` between small sets: each is linked to the first set across that has an equal subset."""
    low = sets.select("doc_id", F.explode("low").alias("key"))
    high = sets.select("doc_id", F.explode("high").alias("key"))

    def to_first(here: DataFrame, there: DataFrame) -> DataFrame:
        firsts = there.groupBy("key").agg(F.min("doc_id").alias("dst"))
        return here.join(firsts, "key").where(F.col("doc_id") != F.col("dst")).select(
            F.col("doc_id").alias("src"), "dst").distinct()
    return to_first(low, high).unionByName(to_first(high, low))


def _perhaps_in(texts: DataFrame, named: DataFrame) -> DataFrame:
    """The texts whose ``doc_id`` is in ``named``, and a few more: the others need not be shuffled to be dropped."""
    place = F.pmod(F.xxhash64("doc_id"), F.lit(64 * WANTED))
    bit = F.expr("shiftleft(1L, cast(_place % 64 as int))")
    wanted = named.select(place.alias("_place")).groupBy(F.expr("_place div 64").alias("_slot")).agg(
        F.bit_or(bit).alias("_bits"))
    return texts.withColumn("_place", place).withColumn("_slot", F.expr("_place div 64")) \
        .join(F.broadcast(wanted), "_slot").where(F.col("_bits").bitwiseAND(bit) != 0).select("doc_id", "text")


def _similar(texts: DataFrame, pairs: DataFrame) -> DataFrame:
    """The pairs (``src, dst``) whose whole sets are similar.

    The texts travel to the pairs, and the sets are built where they are
    compared: a set is larger than its text, and its hashes do not compress.
    """
    named = pairs.select(F.explode(F.array("src", "dst")).alias("doc_id")).distinct()
    # Both joins read the same columns under the same names, so Spark shuffles the texts once for both.
    texts = _perhaps_in(texts, named)
    both = pairs.join(texts.alias("a"), F.col("src") == F.col("a.doc_id")).select("src", "dst", F.col("a.text").alias("a")) \
        .join(texts.alias("b"), F.col("dst") == F.col("b.doc_id")).select("src", "dst", "a", F.col("b.text").alias("b"))

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for start in range(0, len(batch), _COMPARED_AT_ONCE):
                part = batch.iloc[start:start + _COMPARED_AT_ONCE]
                distinct = pd.DataFrame({"text": pd.concat([part["a"], part["b"]]).unique()})
                sets = {row.text: shingles(words) for row, words in hashed_documents(iter([distinct]), lower=True)}
                yield part.loc[[_alike(sets[a], sets[b]) for a, b in zip(part["a"], part["b"])], ["src", "dst"]]

    return both.mapInPandas(run, "src long, dst long")


def _can_reach(common: Column, n: Column, m: Column, last: Column, other_last: Column) -> Column:
    """Whether a pair with so many common lists can be similar.

    Of the set whose lists end first, every list is accounted for: it is common
    or its shingle is missing from the other set.
    """
    own = F.when(last <= other_last, n).otherwise(m)
    missed = own - F.ceil(3 * own / 4) + 1 + F.floor(own / SPARE) - common
    return own - missed >= F.ceil(3 * (n + m) / 7)


def _sizes_fit(n: Column, m: Column) -> Column:
    return (4 * n >= 3 * m) & (4 * m >= 3 * n)


def _outlines_fit(n: Column, m: Column, bits: Column, other_bits: Column) -> Column:
    """Whether the outlines allow a similarity of 3/4: similar sets differ in a seventh of their elements at most."""
    differing = sum(F.bit_count(bits[i].bitwiseXOR(other_bits[i])) for i in range(OUTLINE))
    return 7 * differing <= n + m


def find_groups(docs: DataFrame) -> DataFrame:
    """One row per row of ``docs``: ``doc_id, n_shingles, component_id``.

    ``component_id`` is the smallest ``doc_id`` that similar documents lead to,
    the document itself included. Documents without words are linked with
    nothing; rows without a ``doc_id`` are neither, and have no component.
    """
    texts = _texts(docs)
    frequent, list_length = _frequent_shingles(texts)
    all_sets = save_step(_sets(texts, frequent, boundary(list_length)), "shingle_lists")
    sets = all_sets.where((F.col("n") > 0) & F.col("doc_id").isNotNull())

    # Equal sets: the smallest doc_id stands for all of them.
    equal = save_step(sets.groupBy("n", "a", "b").agg(
        F.min("doc_id").alias("head"), F.min("last").alias("last"), F.min("often").alias("often")), "equal_sets")
    heads = sets.join(equal.select(F.col("head").alias("doc_id")), "doc_id", "left_semi")
    # Most lists have one document. To find the others, only keys and ids are shuffled.
    common = save_step(sets.select("doc_id", F.explode("keys").alias("key")).withColumn(
        "_length", F.count(F.lit(1)).over(Window.partitionBy("key"))).where("_length > 1").drop("_length"), "common_lists")
    listed_in = common.join(equal.select(F.col("head").alias("doc_id"), "n", "last", "often"), "doc_id")
    # A list has two heads. One has the most frequent shingles: in a large group of altered copies
    # that is the one nearest to the original, and to most others. The other is next to a number
    # that depends on the list (by exclusive or), so the lists of one group do not all share it.
    number = F.xxhash64(F.pmod("key", F.lit(HEADS)))
    # Both sides of the join use the same columns, so Spark deals the lists out once for both.
    listed_in = listed_in.repartition("key")
    lists = listed_in.groupBy("key").agg(
        F.min(F.col("doc_id").bitwiseXOR(number)).alias("_next"),
        F.max_by("doc_id", F.struct("often", "n", "last")).alias("_centre"),
        F.min("doc_id").alias("_first"), F.max("doc_id").alias("_last")).where(F.col("_first") < F.col("_last")) \
        .select("key", F.array("_centre", F.col("_next").bitwiseXOR(number)).alias("heads"))
    entries = save_step(listed_in.join(lists, "key"), "shingle_entries")
    # Similar sets have more lists in common than the smaller one has spare ones.
    likely = save_step(entries.groupBy("doc_id", "n").agg(F.count(F.lit(1)).alias("shared")).where(
        F.col("shared") > F.floor(F.ceil(3 * F.col("n") / 4) / SPARE)).join(heads.select("doc_id", "bits"), "doc_id"),
        "likely_similar")

    # First round: everyone against the heads of its lists. Two heads are compared once, not both ways.
    other = likely.select(F.col("doc_id").alias("head"), F.col("n").alias("m"), F.col("bits").alias("other_bits"))
    stars = entries.select("doc_id", F.explode("heads").alias("head")) \
        .where(F.col("doc_id") != F.col("head")) \
        .select(F.least("doc_id", "head").alias("doc_id"), F.greatest("doc_id", "head").alias("head")).distinct() \
        .join(likely, "doc_id").join(other, "head") \
        .where(_sizes_fit(F.col("n"), F.col("m"))
               & _outlines_fit(F.col("n"), F.col("m"), F.col("bits"), F.col("other_bits"))) \
        .select(F.col("doc_id").alias("src"), F.col("head").alias("dst"))
    links = save_step(_similar(texts, save_step(stars, "similar_candidates"))
                      .unionByName(_subset_links(heads)), "similar_links")
    groups = _components(links)

    # Second round: pairs of a list that are in different groups still.
    parts = likely.select("doc_id", "shared").join(groups, "doc_id", "left").select(
        "doc_id", "shared", F.coalesce("component", "doc_id").alias("part"))
    placed = save_step(entries.drop("heads", "often").join(parts, "doc_id"), "placed_entries")
    mixed = placed.groupBy("key").agg(F.min("part").alias("_a"), F.max("part").alias("_b")) \
        .where(F.col("_a") < F.col("_b")).select("key")
    apart = placed.join(mixed, "key").join(likely.select("doc_id", "bits"), "doc_id")
    # Both sides are the same table, so Spark shuffles it once for both.
    both = [F.col(c) for c in ("l.n", "r.n", "l.last", "r.last")]
    pairs = apart.alias("l").join(apart.alias("r"), "key").where(
        (F.col("l.part") < F.col("r.part")) & _sizes_fit(*both[:2]) & _can_reach(F.least("l.shared", "r.shared"), *both)
        & _outlines_fit(*both[:2], F.col("l.bits"), F.col("r.bits"))) \
        .groupBy(F.col("l.doc_id").alias("src"), F.col("r.doc_id").alias("dst"), *both) \
        .agg(F.count(F.lit(1)).alias("common")).where(_can_reach(F.col("common"), *both)).select("src", "dst")
    rest = save_step(_similar(texts, save_step(pairs, "similar_candidates")), "similar_links")
    groups = _components(links.unionByName(rest))

    named = equal.join(groups.withColumnRenamed("doc_id", "head"), "head", "left").select(
        "n", "a", "b", F.coalesce("component", "head").alias("component"))
    alone = F.when(F.col("doc_id").isNotNull(), F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component")))
    return all_sets.select("doc_id", "n", "a", "b").join(named, ["n", "a", "b"], "left").select(
        "doc_id", F.col("n").alias("n_shingles"), alone.alias("component_id"))


def _components(links: DataFrame) -> DataFrame:
    nodes = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    return connected_components(nodes, links).select(F.col("node").alias("doc_id"), "component")


def _one_text_per_id(docs: DataFrame) -> DataFrame:
    """``docs`` with ids under which no two different texts are found.

    Of an id's texts the one with the smallest hash keeps it. The others get a
    large number made from their hash, which comes after any usual id.
    """
    version = F.xxhash64(F.coalesce(F.col("text").cast("string"), F.lit("")))
    shared = save_step(docs.where(F.col("doc_id").isNotNull()).groupBy("doc_id").agg(
        F.min(version).alias("_first"), F.max(version).alias("_last")).where("_first < _last").drop("_last"), "shared_ids")
    own = F.lit(1 << 62).bitwiseOR(F.shiftrightunsigned(F.xxhash64("doc_id", version), 2))
    return docs.join(shared, "doc_id", "left").withColumn("_id", F.col("doc_id").cast("long")).withColumn(
        "_id", F.when(version != F.col("_first"), own).otherwise(F.col("_id"))).drop("_first")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """The documents with the smallest ``doc_id`` of their group, and rows without one; columns unchanged.

    Different texts that share a ``doc_id`` are documents of their own: a near
    copy among them goes, and the others stay.
    """
    used = ("doc_id", "text")
    named = _one_text_per_id(set_aside(docs, *used))
    # Without nulls: pandas would round large ids that share a batch with one.
    gone = find_groups(named.where(F.col("_id").isNotNull()).select(F.col("_id").alias("doc_id"), "text")).where(
        F.col("doc_id") != F.col("component_id")).select(F.col("doc_id").alias("_id"))
    return put_back(named.join(save_step(gone, "near_duplicates"), "_id", "left_anti"), docs, *used)


def run_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near duplicates that each document belongs to; see ``find_groups``."""
    return find_groups(read_table(spark, data_dir, "documents"))
