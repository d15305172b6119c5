"""Hard negatives: for an anchor and a row like it, the most similar rows of another label.

Vectors are rounded to whole numbers and compared by inner product, so scores are
exact. The nearest rows of the anchor's own label are its positives. A negative
must score within a window set by the positive: close enough to be hard, not so
close that its label is in doubt.

Anchors and rows are dealt into blocks, and every block of anchors meets every
block of rows in a task of its own. Such a task searches by the threshold
algorithm: it keeps one sorted list of its rows per dimension and reads all
lists from the end that suits the anchor's sign. Rows are scored when they first
turn up. No row further down can score more than the lists' current values
together, so the search ends once this threshold is strictly below the last
wanted score of each window.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonstats.llm.steps import save_step

#: Rows and anchors per block. Both kinds of block fit a task many times over.
ROWS = 4096
ANCHORS = 4096
#: Sorted accesses per list before the first look at the threshold; each further look comes after 4 times as many.
FIRST_DEPTH = 16

#: Least and greatest score.
Range = tuple[int, int]


class SortedLists:
    """Rows of one block with a sorted list per dimension. Shorter vectors count as ending in zeros."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: list[np.ndarray]):
        self.ids, self.labels = ids, labels
        self.rows = np.zeros((len(ids), max(map(len, vectors), default=0)), dtype=np.int64)
        for row, vector in zip(self.rows, vectors, strict=True):
            row[:len(vector)] = vector
        self.up = np.argsort(self.rows, axis=0, kind="stable").T
        self.lists = np.concatenate([self.up, self.up[:, ::-1]])
        self.largest = int(np.abs(self.rows).max()) if self.rows.size else 0
        self.fast = self.rows.astype(np.float64)

    def _score(self, rows: np.ndarray, anchor: np.ndarray) -> np.ndarray:
        """Inner products; in floating point only where that is exact."""
        if self.largest * int(np.abs(anchor).sum()) < 1 << 53:
            point = anchor.astype(np.float64)
            # Picking most rows out costs more than multiplying them all.
            scores = (self.fast @ point)[rows] if 2 * len(rows) > len(self.fast) else self.fast[rows] @ point
            return scores.astype(np.int64)
        return self.rows[rows] @ anchor

    def search(self, anchor: np.ndarray, wanted: Callable[[np.ndarray], np.ndarray], windows: list[Range],
               k: int) -> tuple[np.ndarray, np.ndarray]:
        """Positions and scores of rows among which are the k best wanted ones of every window."""
        n, width = self.rows.shape
        anchor = np.concatenate([anchor[:width], np.zeros(max(0, width - len(anchor)), dtype=np.int64)])
        used = np.flatnonzero(anchor)
        lists = np.where(anchor[used] > 0, used + width, used)
        fresh, seen = np.ones(n, dtype=bool), np.zeros(n, dtype=bool)
        found, scores = [], []
        depth, start = min(FIRST_DEPTH, n), 0
        while True:
            seen[self.lists[lists, start:depth]] = True
            # With half of the rows seen, the others are scored sooner than the lists are read on.
            last = not len(used) or 2 * np.count_nonzero(seen) > n
            new = np.flatnonzero(fresh if last else seen & fresh)
            fresh[new] = False
            new = new[wanted(new)]
            found.append(new)
            scores.append(self._score(new, anchor))
            if last:
                break
            threshold = int(self.rows[self.lists[lists, depth - 1], used] @ anchor[used])
            so_far = np.concatenate(scores)
            if all(threshold < low or self._settled(so_far, low, high, k, threshold) for low, high in windows):
                break
            start, depth = depth, min(4 * depth, n)
        return np.concatenate(found), np.concatenate(scores)

    @staticmethod
    def _settled(scores: np.ndarray, low: int, high: int, k: int, threshold: int) -> bool:
        """Whether k scores of the window lie strictly above the threshold."""
        return np.count_nonzero((scores <= high) & (scores >= low) & (scores > threshold)) >= k


def _whole_numbers(vectors: DataFrame, scale: int) -> DataFrame:
    """``vec_id, label, vector`` of the rows that take part, one per ``vec_id``."""
    x = F.col("embedding").cast("array<double>")
    finite = F.forall(x, lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & x.isNotNull() & finite).select(
        F.col("vec_id").cast("long"), F.col("label").cast("long"),
        F.transform(x, lambda v: F.floor(v * F.lit(float(scale)))).alias("vector")) \
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("_row")).select("vec_id", "_row.*")


def _search_blocks(rows: DataFrame, n_rows: int, anchors: DataFrame, n_anchors: int,
                   search: Callable[[SortedLists, pd.Series], Iterator[tuple]], schema: str) -> DataFrame:
    """Apply ``search`` to every anchor and every block of rows. Each pair of blocks is a group of its own."""
    row_blocks, anchor_blocks = -(-n_rows // ROWS) or 1, -(-n_anchors // ANCHORS) or 1

    def dealt(df: DataFrame, own: str, n: int, other: str, m: int) -> DataFrame:
        return df.withColumn(own, F.pmod(F.xxhash64("vec_id"), F.lit(n))).withColumn(
            other, F.explode(F.sequence(F.lit(0), F.lit(m - 1)).cast("array<long>"))) \
            .repartition(min(4 * row_blocks * anchor_blocks, 20_000), "_rows", "_anchors")

    def run(left: pd.DataFrame, right: pd.DataFrame) -> pd.DataFrame:
        names = [part.split()[0] for part in schema.split(", ")]
        if left.empty or right.empty:
            return pd.DataFrame(columns=names)
        lists = SortedLists(left["vec_id"].to_numpy(), left["label"].to_numpy(), left["vector"].tolist())
        return pd.DataFrame([row for anchor in right.itertuples(index=False) for row in search(lists, anchor)],
                            columns=names)

    return dealt(rows, "_rows", row_blocks, "_anchors", anchor_blocks).groupBy("_rows", "_anchors").cogroup(
        dealt(anchors, "_anchors", anchor_blocks, "_rows", row_blocks).groupBy("_rows", "_anchors")) \
        .applyInPandas(run, schema)


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def mine_hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, negatives: int = 10,
                        low: int = 30, high: int = 90, scale: int = 256) -> DataFrame:
    """``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``.

    ``vectors`` has ``vec_id, embedding, label``; ``anchors`` has the ``vec_id`` of
    those to mine for. A component counts as ``floor(scale * x)``. An anchor's
    positives are its best ``positives`` other rows of the same label. For each, the
    best ``negatives`` rows of other labels follow whose score is between ``low`` and
    ``high`` percent of the positive's. Equal scores are ordered by ``vec_id``. There
    are fewer rows where fewer exist.

    Rows with a null id or label, or a null or non-finite component, take no part.
    Of rows that share an id the one with the smallest label and vector counts.
    """
    rows = save_step(_whole_numbers(vectors, scale), "whole_vectors")
    chosen = save_step(rows.join(anchors.select(F.col("vec_id").cast("long")).distinct(), "vec_id", "left_semi"),
                       "anchor_vectors")
    n_rows, n_anchors = rows.count(), chosen.count()

    def near(lists: SortedLists, anchor) -> Iterator[tuple]:
        found, scores = lists.search(
            anchor.vector, lambda at: (lists.labels[at] == anchor.label) & (lists.ids[at] != anchor.vec_id),
            [(-1 << 62, 1 << 62)], positives)
        ids = lists.ids[found]
        for i in _top(ids, scores, positives):
            yield anchor.vec_id, ids[i], scores[i]

    best = Window.partitionBy("anchor_id").orderBy(F.desc("positive_score"), "positive_id")
    pairs = save_step(_search_blocks(
        rows, n_rows, chosen, n_anchors, near, "anchor_id long, positive_id long, positive_score long")
        .withColumn("_rank", F.row_number().over(best)).where(F.col("_rank") <= positives).drop("_rank"), "positives")

    def hard(lists: SortedLists, anchor) -> Iterator[tuple]:
        windows = [(-(-low * p["positive_score"] // 100), high * p["positive_score"] // 100) for p in anchor.pairs]
        found, scores = lists.search(anchor.vector, lambda at: lists.labels[at] != anchor.label,
                                     [w for w in windows if w[0] <= w[1]], negatives)
        ids = lists.ids[found]
        for pair, (least, most) in zip(anchor.pairs, windows, strict=True):
            fits = np.flatnonzero((scores >= least) & (scores <= most))
            for i in fits[_top(ids[fits], scores[fits], negatives)]:
                yield anchor.vec_id, pair["positive_id"], ids[i], pair["positive_score"], scores[i]

    with_pairs = chosen.join(pairs.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.collect_list(F.struct("positive_id", "positive_score")).alias("pairs")), "vec_id")
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("negative_score"), "negative_id")
    return _search_blocks(
        rows, n_rows, with_pairs, n_anchors, hard,
        "anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long") \
        .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= negatives) \
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
