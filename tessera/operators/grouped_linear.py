"""Least squares for many groups at once.

The normal equations of a regression need only means and covariances.  Spark
aggregates them per group, combined in every task first, so one group may
hold any share of the rows; what is left is one small system per group,
solved in batches of groups.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Below this share of the largest possible, the smallest eigenvalue of the
# features' correlation matrix counts as zero and the solution as not unique.
SINGULAR = 1e-11


def solve_moments(means: np.ndarray, cov: np.ndarray, with_label: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Intercept and weights of each group, and whether they are unique.

    ``means`` holds the features' means, then the label's.  Features are
    brought to one scale before solving.
    """
    sd = np.sqrt(np.einsum("nii->ni", cov))
    constant = sd <= 1e-9 * np.abs(means[:, :-1])
    scale = np.where(constant, 1.0, sd)
    corr = cov / (scale[:, :, None] * scale[:, None, :])
    unique = ~constant.any(axis=1) & (np.linalg.eigvalsh(corr)[:, 0] > SINGULAR)
    corr[~unique] = np.eye(corr.shape[1])
    slopes = np.linalg.solve(corr, (with_label / scale)[:, :, None])[:, :, 0] / scale
    intercept = means[:, -1] - (slopes * means[:, :-1]).sum(axis=1)
    return np.column_stack([intercept, slopes]), unique


def grouped_least_squares(df: DataFrame, group: str, features: Sequence[str], label: str) -> DataFrame:
    """Unpenalised regression of ``label`` on a constant and ``features``, for every value of ``group``.

    One row per group and term ('intercept', then the features): ``group``,
    ``term``, ``n_rows`` and ``estimate``.  Rows with a gap are left out.  All
    estimates of a group are null where they are not unique: too few rows, a
    constant feature, or features that determine each other.
    """
    k = len(features)
    upper = np.triu_indices(k)
    values = [F.col(c).cast("double") for c in [*features, label]]
    moments = df.na.drop("any", subset=[*features, label]).groupBy(group).agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.array(*[F.avg(v) for v in values]).alias("means"),
        F.array(*[F.covar_pop(values[i], values[j]) for i, j in zip(*upper)]).alias("cov"),
        F.array(*[F.covar_pop(v, values[-1]) for v in values[:-1]]).alias("with_label"),
    )

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if batch.empty:
                continue
            cov = np.zeros((len(batch), k, k))
            cov[:, upper[0], upper[1]] = cov[:, upper[1], upper[0]] = np.stack(batch["cov"])
            estimates, unique = solve_moments(np.stack(batch["means"]), cov, np.stack(batch["with_label"]))
            unique &= batch["n_rows"].to_numpy() > k
            found = [list(e) if u else None for e, u in zip(estimates, unique)]
            yield batch[[group, "n_rows"]].assign(estimates=pd.Series(found, index=batch.index, dtype=object))

    schema = moments.select(group, "n_rows", F.array(F.lit(0.0)).alias("estimates")).schema
    schema["estimates"].nullable = True
    solved = moments.mapInPandas(solve, schema)
    terms = [F.struct(F.lit(t).alias("term"), F.get("estimates", F.lit(i)).alias("estimate")) for i, t in enumerate(["intercept", *features])]
    return solved.select(group, "n_rows", F.explode(F.array(*terms)).alias("t")).select(group, "t.term", "n_rows", "t.estimate")
