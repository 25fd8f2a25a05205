"""How many clusters a table needs: k-means for several numbers of clusters, compared by cost and silhouette.

The silhouette of a row compares its mean squared distance to the rows of its
own cluster with that to the nearest other cluster.  Both follow from each
cluster's row count, mean and mean squared length, so the exact value takes two
passes over the different points for all clusterings together, and no pairs.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.operators.cluster import fit_kmeans
from tessera.session import cut_lineage

@dataclass
class Placed:
    """What the clusters of one clustering hold: rows, summed features and squares, cost, and the farthest point of each."""

    n: np.ndarray
    sums: np.ndarray
    squares: np.ndarray
    cost: float
    farthest: list[tuple[float, list[float]]]


def _matrix(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    columns = [c.to_numpy() for c in batch.columns]
    return np.stack(columns[:-1], axis=1), columns[-1]


def place(points: DataFrame, fits: dict[int, np.ndarray]) -> dict[int, Placed]:
    """Give all ``points`` (features, then ``weight``) to their nearest centres, in one pass for all ``fits``."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = []
        for x, w in map(_matrix, batches):
            for k, centres in fits.items():
                off = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2)
                at = off.argmin(axis=1)
                off = off[np.arange(len(x)), at]
                for c in np.unique(at):
                    own = np.flatnonzero(at == c)
                    last = own[off[own].argmax()]
                    rows.append((k, c, w[own].sum(), w[own] @ x[own], w[own] @ (x[own] ** 2).sum(axis=1), w[own] @ off[own], off[last], x[last]))
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(list(c)) for c in zip(*rows)], ["k", "at", "n", "sums", "square", "cost", "off", "last"])

    schema = "k long, at long, n double, sums array<double>, square double, cost double, off double, last array<double>"
    found = {k: Placed(np.zeros(len(c)), np.zeros(c.shape), np.zeros(len(c)), 0.0, [(0.0, [])] * len(c)) for k, c in fits.items()}
    for r in points.mapInArrow(add, schema).groupBy("k", "at").agg(
        F.sum("n").alias("n"), F.sum("square").alias("square"), F.sum("cost").alias("cost"), F.max(F.struct("off", "last")).alias("far"),
        F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(len(points.columns) - 1)]).alias("sums"),
    ).collect():
        held = found[r.k]
        held.n[r.at], held.sums[r.at], held.squares[r.at], held.farthest[r.at] = r.n, r.sums, r.square, tuple(r.far)
        held.cost += r.cost
    return found


def settle(points: DataFrame, fits: dict[int, np.ndarray], tol: float = 1e-6) -> dict[int, tuple[np.ndarray, Placed]]:
    """Move all centres to the means of their nearest points until they stay; an empty cluster takes the farthest point."""
    settled: dict[int, tuple[np.ndarray, Placed]] = {}
    while fits:
        moving = {}
        for k, held in place(points, fits).items():
            spare = sorted(held.farthest, reverse=True)
            new = np.array([held.sums[i] / n if n else spare.pop(0)[1] for i, n in enumerate(held.n)])
            if np.abs(new - fits[k]).max() > tol:
                moving[k] = new
            else:
                settled[k] = fits[k], held
        fits = moving
    return settled


def silhouettes(points: DataFrame, fits: dict[int, tuple[np.ndarray, Placed]]) -> dict[int, float]:
    """The mean silhouette of all rows under each of several settled clusterings."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = dict.fromkeys(fits, 0.0)
        for x, w in map(_matrix, batches):
            every = np.arange(len(x))
            for k, (centres, held) in fits.items():
                at = ((x[:, None, :] - centres[None]) ** 2).sum(axis=2).argmin(axis=1)
                # Mean squared distance to the rows of each cluster; a row does not count itself.
                far = (x**2).sum(axis=1)[:, None] - 2 * x @ (held.sums / held.n[:, None]).T + (held.squares / held.n)[None]
                far = np.maximum(far, 0)
                own = far[every, at] * held.n[at] / np.maximum(held.n[at] - 1, 1)
                far[every, at] = np.inf
                other = far.min(axis=1)
                most = np.maximum(own, other)
                apart = np.divide(other - own, most, out=np.zeros(len(x)), where=(most > 0) & (held.n[at] > 1))
                sums[k] += float(w @ apart)
        yield pa.RecordBatch.from_pydict({"k": list(sums), "total": list(sums.values())})

    found = points.mapInArrow(score, "k long, total double").groupBy("k").agg(F.sum("total").alias("total")).collect()
    return {r.k: r.total / fits[r.k][1].n.sum() for r in found}


def compare_cluster_counts(df: DataFrame, features: Sequence[str], counts: Sequence[int] = range(2, 11)) -> DataFrame:
    """Cluster the rows of ``df`` into each number of ``counts`` groups and compare the results.

    Returns ``k``, ``centres`` (by ascending sum), ``cost``, ``silhouette`` and
    ``is_best``, true for the highest silhouette (the smaller ``k`` of equal
    ones).  Numbers above that of different points are left out.  A clustering
    that would cost more than the one before is replaced by that one's centres
    and the points farthest from them, settled anew, so cost never rises.
    """
    features = list(features)
    points = df.groupBy(*[F.col(f).cast("double").alias(f) for f in features]).agg(F.count(F.lit(1)).cast("double").alias("weight"))
    points = cut_lineage(points)
    counts = [k for k in sorted(counts) if k <= points.count()]
    fit = lambda k: np.array(fit_kmeans(points, features, k, max_iter=1000, weight="weight").centres)
    with ThreadPoolExecutor(4) as pool:
        starts = dict(zip(counts, pool.map(inheritable_thread_target(df.sparkSession)(fit), counts)))
    fits = settle(points, starts)
    for before, k in zip(counts, counts[1:]):
        centres, held = fits[before]
        if fits[k][1].cost > held.cost or len(fits[k][0]) < k:
            spare = [point for _, point in sorted(held.farthest, reverse=True)[: k - before]]
            fits |= settle(points, {k: np.array([*centres, *spare])})
    score = silhouettes(points, fits)
    best = min(fits, key=lambda k: (-score[k], k), default=None)
    rows = [(k, sorted(c.tolist(), key=lambda x: (sum(x), x)), float(held.cost), float(score[k]), k == best) for k, (c, held) in sorted(fits.items())]
    return df.sparkSession.createDataFrame(rows, "k int, centres array<array<double>>, cost double, silhouette double, is_best boolean")
