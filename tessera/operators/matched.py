"""Logistic regression for matched sets: cases compared only with the controls of their own set.

The likelihood of a set is the chance that just its cases were the cases,
given how many there were: the weight of the cases over the summed weights of
every choice of as many rows.  The sum over all choices, with its first and
second derivatives, is built up row by row (a set of *n* rows and *m* cases
takes n x m steps, not one for each choice).

Only differences within a set matter, so sets are shifted to start at zero and
equal ones are counted instead of repeated.  Every Newton step is one pass over
the different sets; tasks return sums whose size depends on the features alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def different_sets(rows: DataFrame, set_col: str, case_col: str, features: Sequence[str]) -> DataFrame:
    """The different sets that have both cases and controls: ``rows``, cases first, and ``times``."""
    lowest = rows.groupBy(set_col).agg(
        F.sort_array(F.collect_list(F.struct((F.col(case_col) != 1).alias("control"), F.array(*[F.col(c).cast("double") for c in features]).alias("x")))).alias("rows"),
        F.array(*[F.min(F.col(c).cast("double")) for c in features]).alias("least"),
    )
    shifted = F.transform("rows", lambda r: F.struct(r["control"].alias("control"), F.zip_with(r["x"], "least", lambda a, b: a - b).alias("x")))
    both = F.exists("rows", lambda r: r["control"]) & F.exists("rows", lambda r: ~r["control"])
    return lowest.where(both).select(shifted.alias("rows")).groupBy("rows").agg(F.count(F.lit(1)).alias("times"))


def set_sums(x: np.ndarray, cases: int, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Log-likelihood, gradient and curvature of sets of one shape.

    ``x`` is sets x rows x features with the cases first.
    """
    n_sets, n, d = x.shape
    score = x @ weights
    top = score.max(axis=1, keepdims=True)
    w = np.exp(score - top)
    # For each number of chosen rows: the summed weights, and their first two derivatives, kept near 1 by a common factor.
    zero, one, two = np.zeros((n_sets, cases + 1)), np.zeros((n_sets, cases + 1, d)), np.zeros((n_sets, cases + 1, d, d))
    zero[:, 0], scale = 1, np.zeros(n_sets)
    for j in range(n):
        v, row = w[:, j, None], x[:, j, None, :]
        cross = row[..., :, None] * one[:, :-1, None, :]
        two[:, 1:] += v[..., None, None] * (two[:, :-1] + cross + np.swapaxes(cross, 2, 3) + row[..., :, None] * row[..., None, :] * zero[:, :-1, None, None])
        one[:, 1:] += v[..., None] * (one[:, :-1] + row * zero[:, :-1, None])
        zero[:, 1:] += v * zero[:, :-1]
        size = zero.max(axis=1)
        zero, one, two = zero / size[:, None], one / size[:, None, None], two / size[:, None, None, None]
        scale += np.log(size)
    total = zero[:, cases]
    mean = one[:, cases] / total[:, None]
    curvature = two[:, cases] / total[:, None, None] - mean[:, :, None] * mean[:, None, :]
    likelihood = score[:, :cases].sum(axis=1) - cases * top[:, 0] - np.log(total) - scale
    return likelihood, x[:, :cases].sum(axis=1) - mean, curvature


def likelihood_at(sets: DataFrame, weights: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Log-likelihood of all ``sets`` with its gradient and curvature at ``weights``."""
    d = len(weights)

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(1 + d + d * d)
        for batch in batches:
            shapes: dict[tuple[int, int], list] = {}
            for rows, times in zip(batch.column("rows").to_pylist(), batch.column("times").to_pylist()):
                cases = sum(not r["control"] for r in rows)
                shapes.setdefault((len(rows), cases), []).append((times, [r["x"] for r in rows]))
            for (_, cases), found in shapes.items():
                for at in range(0, len(found), 2000):
                    times = np.array([t for t, _ in found[at : at + 2000]], float)
                    parts = set_sums(np.array([x for _, x in found[at : at + 2000]]), cases, weights)
                    sums += np.concatenate([np.tensordot(times, p, 1).ravel() for p in parts])
        yield pa.RecordBatch.from_pydict({"sums": [sums.tolist()]})

    parts = sets.mapInArrow(add, "sums array<double>").collect()
    total = np.sum([np.zeros(1 + d + d * d), *(r.sums for r in parts)], axis=0)
    return float(total[0]), total[1 : 1 + d], total[1 + d :].reshape(d, d)


def matched_logistic(rows: DataFrame, set_col: str, case_col: str, features: Sequence[str], rounds: int = 40, tol: float = 1e-9) -> DataFrame:
    """Weights of ``features`` that maximise the likelihood of the cases within their sets.

    Returns ``term``, ``estimate`` and ``std_error``.  All are null where no
    single finite maximum exists: a feature never differs within a set or
    follows from others, or some combination of them always tells cases from
    controls, so that the likelihood keeps rising.
    """
    features = list(features)
    sets = cut_lineage(different_sets(rows, set_col, case_col, features))
    spark = rows.sparkSession
    schema = "term string, estimate double, std_error double"
    unknown = spark.createDataFrame([(f, None, None) for f in features], schema)

    weights = np.zeros(len(features))
    value, gradient, curvature = likelihood_at(sets, weights)
    # Steps are judged on features scaled by their spread within sets.
    spread = np.sqrt(np.diag(curvature) / max(float(np.trace(curvature)), 1e-300))
    if not (spread > 0).all():
        return unknown
    for _ in range(rounds):
        scaled = curvature / np.outer(spread, spread)
        if not np.isfinite(scaled).all() or np.linalg.cond(scaled) > 1e12:
            return unknown
        step = np.linalg.solve(scaled, gradient / spread) / spread
        if np.abs(step * spread).max() <= tol * (np.abs(weights * spread).max() + tol):
            errors = np.sqrt(np.diag(np.linalg.inv(scaled))) / spread
            return spark.createDataFrame([(f, float(w), float(e)) for f, w, e in zip(features, weights, errors)], schema)
        while True:
            after = likelihood_at(sets, weights + step)
            if after[0] >= value - 1e-9 * abs(value):
                break
            step = step / 2
        weights, (value, gradient, curvature) = weights + step, after
    return unknown
