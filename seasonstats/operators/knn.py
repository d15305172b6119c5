"""Exact k-nearest neighbours without comparing all pairs.

Space is cut into boxes with about equally many points, at medians of a bounded
sample. Every point is dealt to its box, so the sample decides only where the
borders run. A point is first compared with its own box. No neighbour can be
farther than the k-th found there, so it then visits just the boxes that begin
within that distance. Both steps compare whole boxes as arrays and hand on only
the nearest points, never the pairs.

Points at the same place are searched for once, and no more than k + 1 of them
can be neighbours of anything, so large groups of them cost no more than others.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from seasonstats.session import materialize

#: Points in a box, about.
BOX = 2_000
#: Points that decide where the borders of the boxes run, at most about.
SAMPLE = 100_000
#: Distances held at once.
_AT_ONCE = 1 << 20


def boxes(points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    """Lower and upper corners of about ``count`` boxes that fill space, with equally many of ``points``."""
    parts = [(points, np.full(points.shape[1], -np.inf), np.full(points.shape[1], np.inf))]
    while len(parts) < count:
        halves = []
        for held, low, high in parts:
            axis = np.argmax(np.ptp(held, axis=0)) if len(held) else 0
            border = np.median(held[:, axis]) if len(held) else np.inf
            below = held[:, axis] < border
            if not below.any():
                halves.append((held, low, high))
                continue
            edge = np.arange(len(low)) == axis
            halves += [(held[below], low, np.where(edge, border, high)), (held[~below], np.where(edge, border, low), high)]
        if len(halves) == len(parts):
            break
        parts = halves
    return np.array([p[1] for p in parts]), np.array([p[2] for p in parts])


def _slices(rows: int, columns: int) -> Iterator[slice]:
    step = max(_AT_ONCE // max(columns, 1), 1)
    return (slice(at, at + step) for at in range(0, rows, step))


def _nearest(queries: np.ndarray, points: np.ndarray, k: int) -> Iterator[tuple[np.ndarray, ...]]:
    """``query, point, distance`` of the k nearest points of each query, ties in the order of ``points``."""
    for part in _slices(len(queries), len(points)):
        far = np.zeros((len(queries[part]), len(points)))
        for own, other in zip(queries[part].T, points.T):
            far += (own[:, None] - other) ** 2
        far = np.sqrt(far)
        last = min(k, len(points)) - 1
        rows, columns = np.nonzero(far <= np.partition(far, last, axis=1)[:, last, None])
        found = far[rows, columns]
        order = np.lexsort((columns, found, rows))
        rows, columns, found = rows[order], columns[order], found[order]
        kept = np.arange(len(rows)) - np.searchsorted(rows, rows) < k
        yield rows[kept] + part.start, columns[kept], found[kept]


def exact_knn(points: DataFrame, id_col: str, features: list[str], k: int) -> DataFrame:
    """The k nearest other points of every point: ``id, neighbor_rank, neighbor, distance``.

    Distance is Euclidean over ``features``; ties in distance go to the smaller
    neighbour id. Points without an id or a feature take no part.
    """
    names = [f"f{i}" for i in range(len(features))]
    pts = points.select(F.col(id_col).alias("id"), *[F.col(f).cast("double").alias(n) for f, n in zip(features, names)])
    place = Window.partitionBy(*names).orderBy("id")
    pts = materialize(pts.dropna().select("*", F.first("id").over(place).alias("place"),
                                          F.row_number().over(place).alias("nth")), "knn_points")
    total = pts.count()
    sample = pts.select(*names).sample(min(1.0, SAMPLE / max(total, 1)), seed=1).toPandas().to_numpy(float)
    low, high = boxes(sample, -(-total // BOX))
    id_type = pts.schema["id"].dataType.simpleString()
    coordinates = ", ".join(f"{n} double" for n in names)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            at = batch[names].to_numpy(float)
            box = np.zeros(len(at), dtype=np.int32)
            for part in _slices(len(at), len(low)):
                inside = np.ones((len(at[part]), len(low)), dtype=bool)
                for x, a, b in zip(at[part].T, low.T, high.T):
                    inside &= (x[:, None] >= a) & (x[:, None] < b)
                box[part] = inside.argmax(axis=1)
            yield batch.assign(box=box)

    dealt = materialize(pts.where(F.col("nth") <= k + 1).select("id", *names, "nth").mapInPandas(
        deal, f"id {id_type}, {coordinates}, nth int, box int"), "knn_boxes")

    def at_home(held: pd.DataFrame) -> pd.DataFrame:
        held = held.sort_values("id", ignore_index=True)
        at, ids = held[names].to_numpy(float), held["id"].to_numpy()
        own = np.flatnonzero(held["nth"] == 1)
        near, far, reach = [], [], np.full(len(own), np.inf)
        for rows, columns, found in _nearest(at[own], at, k + 1):
            borders = np.flatnonzero(np.diff(rows)) + 1
            near += np.split(ids[columns], borders)
            far += np.split(found, borders)
        if len(at) > k:
            reach = np.array([x[-1] for x in far])
        visits = []
        for part in _slices(len(own), len(low)):
            gap = np.zeros((len(own[part]), len(low)))
            for x, a, b in zip(at[own[part]].T, low.T, high.T):
                gap += np.maximum(np.maximum(a - x[:, None], x[:, None] - b), 0) ** 2
            # A little more than the reach, for what rounding takes away.
            open_ = np.sqrt(gap) <= reach[part, None] * (1 + 1e-9)
            open_[:, held["box"].iloc[0]] = False
            visits += [np.flatnonzero(row).astype(np.int32) for row in open_]
        columns = {"neighbor": near, "distance": far, "visits": visits}
        return held.loc[own, ["id", *names]].assign(
            reach=reach, **{c: pd.Series(v, index=own, dtype=object) for c, v in columns.items()})

    home = materialize(dealt.groupBy("box").applyInPandas(
        at_home, f"id {id_type}, {coordinates}, reach double, neighbor array<{id_type}>, distance array<double>, "
                 "visits array<int>"), "knn_home")

    def abroad(guests: pd.DataFrame, held: pd.DataFrame) -> pd.DataFrame:
        out = [pd.DataFrame({"place": guests["id"].iloc[:0], "neighbor": held["id"].iloc[:0], "distance": np.zeros(0)})]
        if len(guests) and len(held):
            held = held.sort_values("id", ignore_index=True)
            reach = guests["reach"].to_numpy()
            for rows, columns, found in _nearest(guests[names].to_numpy(float), held[names].to_numpy(float), k + 1):
                close = found <= reach[rows]
                out.append(pd.DataFrame({"place": guests["id"].to_numpy()[rows[close]],
                                         "neighbor": held["id"].to_numpy()[columns[close]], "distance": found[close]}))
        return pd.concat(out, ignore_index=True)

    guests = home.select("id", *names, "reach", F.explode("visits").alias("box"))
    visited = guests.groupBy("box").cogroup(dealt.groupBy("box")).applyInPandas(
        abroad, f"place {id_type}, neighbor {id_type}, distance double")
    found = home.select(F.col("id").alias("place"), F.inline(F.arrays_zip("neighbor", "distance"))).unionByName(visited)
    nearest = Window.partitionBy("place").orderBy("distance", "neighbor")
    found = found.withColumn("_n", F.row_number().over(nearest)).where(F.col("_n") <= k + 1).drop("_n")
    order = Window.partitionBy("id").orderBy("distance", "neighbor")
    return pts.select("id", "place").join(found, "place").where(F.col("id") != F.col("neighbor")).withColumn(
        "neighbor_rank", F.row_number().over(order)).where(F.col("neighbor_rank") <= k).select(
        "id", "neighbor_rank", "neighbor", "distance")
