"""Ranked lexical search: the best documents for each of many query texts.

A document's score is a sum over the query's terms, each by its rarity in the
corpus and its frequency in the document (BM25 in whole numbers). Three passes:

1. Every text is read once. Of each document only the query terms are kept.
2. Spark counts documents and terms of the corpus, and documents per query term.
3. Each partition builds inverted lists of its documents in blocks and answers
   all queries over them. Spark merges the partitions' best.

A block is searched by MaxScore: lists that together cannot lift a document
above the best scores found so far are not scanned, only looked up for documents
that other lists have brought up. The usual bound of two lists is the sum of
their largest values. Term pairs that many queries share get a tighter one: the
lists' intersection gives the largest value that any document reaches with both.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seasonstats.llm.documents import read_table
from seasonstats.llm.steps import save_step

#: Queries answered by one pass; more take further passes.
QUERIES_AT_ONCE = 5_000
#: List entries of one block of documents, 16 bytes each.
BLOCK_ENTRIES = 3_000_000
#: A pair of terms gets its own bound if at least so many queries have both.
SHARED_BY = 4
#: Frequent terms of a query that may be paired.
PAIRED = 16
#: Bytes of text split into terms at once.
SLICE = 1 << 22

#: A-Z become small, other signs of ASCII that are no letters or digits a space.
_FOLD = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))


def terms(text: str | None) -> Iterator[list[bytes]]:
    """The terms of a text in order, in lists of bounded size unless a single term is longer."""
    data = (text or "").encode().translate(_FOLD)
    start = 0
    while len(data) - start > SLICE:
        cut = data.rfind(b" ", start, start + SLICE)
        if cut < 0:
            cut = data.find(b" ", start + SLICE)
        if cut < 0:
            break
        yield data[start:cut].split()
        start = cut
    yield data[start:].split()


def _known_terms(docs: DataFrame, known: dict[bytes, int]) -> DataFrame:
    """Per document its number of terms ``n``, and which known ones it has how often."""
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                n, counts = 0, Counter()
                for found in terms(text):
                    n += len(found)
                    counts.update(map(known.get, found))
                counts.pop(None, None)
                rows.append((doc_id, n, [*counts], [*counts.values()]))
            yield pd.DataFrame(rows, columns=["doc_id", "n", "terms", "counts"])

    return docs.where(F.col("doc_id").isNotNull()).select(F.col("doc_id").cast("long"), F.col("text").cast("string")) \
        .mapInPandas(run, "doc_id long, n long, terms array<int>, counts array<long>")


def pair_up(queries: list[dict[int, int]], holders: np.ndarray) -> list[list[tuple[int, ...]]]:
    """Each query's terms as units of one or two. Pairs are disjoint, and the same for many queries."""
    frequent = [sorted(q, key=lambda t: (-holders[t], t))[:PAIRED] for q in queries]
    shared = Counter(pair for own in frequent for pair in combinations(sorted(own), 2))
    units = []
    for query, own in zip(queries, frequent, strict=True):
        free, pairs = set(query), []
        for pair in sorted(combinations(sorted(own), 2), key=lambda p: (-shared[p], p)):
            if shared[pair] >= SHARED_BY and free.issuperset(pair):
                free.difference_update(pair)
                pairs.append(pair)
        units.append(pairs + [(t,) for t in sorted(free)])
    return units


class Block:
    """Inverted lists of some documents: per term the documents by position, and what the term adds to each."""

    def __init__(self, doc_ids: np.ndarray, term: np.ndarray, doc: np.ndarray, value: np.ndarray,
                 size: int, pairs: set[tuple[int, int]]):
        order = np.argsort(term, kind="stable")
        cuts = np.searchsorted(term[order], np.arange(size + 1))
        self.doc_ids = doc_ids
        self.docs = [doc[order[a:b]] for a, b in zip(cuts, cuts[1:])]
        self.values = [value[order[a:b]] for a, b in zip(cuts, cuts[1:])]
        self.most = [int(v.max()) if len(v) else 0 for v in self.values]
        self.sums = np.zeros(len(doc_ids), dtype=np.int64)
        self.joint = {pair: self._joint(*pair) for pair in pairs}

    def _joint(self, a: int, b: int) -> int:
        """The most that a document with either or both terms gets from them, from the lists' intersection."""
        self.sums[self.docs[a]] = self.values[a]
        other = self.sums[self.docs[b]]
        both = (other + self.values[b])[other > 0]
        self.sums[self.docs[a]] = 0
        return max(self.most[a], self.most[b], int(both.max()) if len(both) else 0)

    def bound(self, unit: tuple[int, ...], query: dict[int, int]) -> int:
        """The most that a document gets from a unit's terms, repeated as in the query."""
        if len(unit) == 1:
            return query[unit[0]] * self.most[unit[0]]
        a, b = unit
        common = min(query[a], query[b])
        return common * self.joint[unit] + (query[a] - common) * self.most[a] + (query[b] - common) * self.most[b]

    def search(self, query: dict[int, int], units: list[tuple[int, ...]], k: int,
               floor: int) -> tuple[np.ndarray, np.ndarray]:
        """Documents (ids and scores) that may be among the k best; none that scores ``floor`` or more is missing."""
        bounds = sorted((b, u) for u in units if (b := self.bound(u, query)))
        reach = np.cumsum([b for b, _ in bounds])
        sums, left = self.sums, len(bounds)
        while left and reach[left - 1] >= floor:
            left -= 1
            for t in bounds[left][1]:
                sums[self.docs[t]] += query[t] * self.values[t]
            if left and left % 3 == 0 and len(sums) > k:
                # Scores only grow from here, so the kth best so far is a floor for the rest.
                floor = max(floor, int(np.partition(sums, len(sums) - k)[len(sums) - k]))
        found = np.flatnonzero(sums)
        scores = sums[found]
        sums[found] = 0
        while left and len(found):
            stay = scores + reach[left - 1] >= floor
            found, scores = found[stay], scores[stay]
            left -= 1
            for t in bounds[left][1]:
                if len(self.docs[t]) and len(found):
                    at = np.minimum(np.searchsorted(self.docs[t], found), len(self.docs[t]) - 1)
                    scores = scores + np.where(self.docs[t][at] == found, query[t] * self.values[t][at], 0)
        return self.doc_ids[found], scores


def _best(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _answer(docs: DataFrame, items: list[tuple[int, Counter]], k: int) -> DataFrame:
    """The k best documents of each partition for each item, from one pass over all texts."""
    vocabulary = sorted({t for _, own in items for t in own})
    known = {t: i for i, t in enumerate(vocabulary)}
    queries = [{known[t]: n for t, n in own.items()} for _, own in items]
    kept = save_step(_known_terms(docs, known), "query_terms")
    total = kept.where("n > 0").agg(F.count(F.lit(1)).alias("docs"), F.sum("n").alias("terms")).first()
    holders = np.zeros(len(vocabulary), dtype=np.int64)
    for row in kept.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row["term"]] = row["count"]
    n_docs, n_terms = total["docs"], total["terms"] or 1
    weights = np.array([math.floor(1000 * math.log((2 * n_docs + 2) / (2 * int(h) + 1))) for h in holders],
                       dtype=np.int64)
    units = pair_up(queries, holders)
    pairs = {u for own in units for u in own if len(u) == 2}
    item_ids = [i for i, _ in items]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)) for _ in queries]

        def search(held: list[pa.RecordBatch]) -> None:
            table = pa.Table.from_batches(held)
            lists = table["terms"].combine_chunks()
            term = lists.flatten().to_numpy()
            count = table["counts"].combine_chunks().flatten().to_numpy()
            doc = np.repeat(np.arange(len(table)), lists.value_lengths().to_numpy())
            length = np.array([75 + 25 * n * n_docs // n_terms for n in table["n"].to_pylist()], dtype=np.int64)
            value = weights[term] * (1_000_000_000 * count // (1000 * count + 12 * length[doc]))
            block = Block(table["doc_id"].to_numpy(), term, doc, value, len(vocabulary), pairs)
            for q, query in enumerate(queries):
                ids, scores = best[q]
                floor = max(1, int(scores[-1])) if len(scores) == k else 1
                new_ids, new_scores = block.search(query, units[q], k, floor)
                best[q] = _best(np.concatenate([ids, new_ids]), np.concatenate([scores, new_scores]), k)

        held, size = [], 0
        for batch in batches:
            if batch.num_rows:
                held.append(batch)
                size += len(batch["terms"].flatten())
            if size >= BLOCK_ENTRIES:
                search(held)
                held, size = [], 0
        if held:
            search(held)
        for item, (ids, scores) in zip(item_ids, best, strict=True):
            yield pa.RecordBatch.from_arrays([pa.array([item] * len(ids), pa.int64()), pa.array(ids, pa.int64()),
                                              pa.array(scores, pa.int64())], ["item_id", "doc_id", "score"])

    return kept.where(F.size("terms") > 0).mapInArrow(run, "item_id long, doc_id long, score long")


def search(docs: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """``item_id, rank, doc_id, score``: the k best documents for each query text.

    ``queries`` has ``item_id, text``; equal rows count once, and rows that share
    an id but not the text are one query with the terms of all. Equal scores are
    ordered by ``doc_id``. Only scores above 0 count, so a query without terms or
    without a match has no rows. Rows without an id take no part on either side.
    Documents that share an id are documents of their own.
    """
    texts = queries.where(F.col("item_id").isNotNull()).select(
        F.col("item_id").cast("long"), F.col("text").cast("string")).distinct()
    passes = max(1, -(-texts.count() // QUERIES_AT_ONCE))
    found = None
    for part in range(passes):
        items: dict[int, Counter] = {}
        for row in texts.where(F.pmod(F.xxhash64("item_id"), F.lit(passes)) == part).toLocalIterator():
            items.setdefault(row["item_id"], Counter()).update(t for own in terms(row["text"]) for t in own)
        answers = _answer(docs, sorted(items.items()), k)
        found = answers if found is None else found.unionByName(answers)
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "item_id", "rank", "doc_id", "score")


def run_ranked_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 best documents for each text of ``benchmark``; see ``search``."""
    return search(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))
