"""Fills missing values from a row's other values, taking all columns as jointly normal.

The distribution is the one under which the values present are most likely,
those of incomplete rows included.  All that its fit needs of the rows are sums
and products for each pattern of gaps, gathered in one pass; the rounds of
expectation and maximisation run on those alone.  There is one entry for each
pattern that occurs, never one for each row.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from typing import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: The fit ends once no mean, variance or covariance of the standardised columns moves by more than this.
SETTLED = 1e-10


def present(column: str) -> Column:
    """The column as double, null where it is null or NaN."""
    value = F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


def regressions(known: np.ndarray, covariance: np.ndarray) -> np.ndarray:
    """For each row of ``known`` the matrix that turns deviations of its known columns into expected ones of all columns."""
    both = known[:, :, None] & known[:, None, :]
    among = np.linalg.pinv(np.where(both, covariance, 0), rcond=1e-12, hermitian=True)
    found = covariance @ among
    # Known columns stay as they are.
    return np.where(known[:, :, None], np.eye(known.shape[1]), found)


@dataclass
class JointNormal:
    """Means and covariances of ``columns``."""

    columns: list[str]
    mean: np.ndarray
    covariance: np.ndarray

    def fill(self, rows: DataFrame) -> DataFrame:
        """``rows`` with each null or NaN of the columns replaced by its expected value, and ``n_filled``.

        Values present never change.  Only rows with gaps leave the JVM.
        """
        values = F.array(*map(present, self.columns))
        gaps = F.size(F.filter(values, lambda v: v.isNull()))
        packed = rows.select(F.struct(*rows.columns).alias("row"), values.alias("values"), gaps.alias("n_filled"))
        scale = np.sqrt(np.diag(self.covariance))
        scale[~(scale > 0)] = 1
        mean, related = self.mean, self.covariance / np.outer(scale, scale)

        def expect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            slopes: dict[bytes, np.ndarray] = {}
            for batch in batches:
                flat = batch.column("values").flatten().to_numpy(zero_copy_only=False)
                filled = []
                for x in flat.reshape(batch.num_rows, len(mean)):
                    known = ~np.isnan(x)
                    key = known.tobytes()
                    if key not in slopes:
                        slopes[key] = regressions(known[None], related)[0]
                    off = np.where(known, (x - mean) / scale, 0)
                    filled.append(np.where(known, x, mean + scale * (slopes[key] @ off)))
                column = pa.array(filled, pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("row"), column, batch.column("n_filled")], ["row", "values", "n_filled"])

        whole = packed.where("n_filled = 0")
        mended = packed.where("n_filled > 0").mapInArrow(expect, packed.schema)
        place = {c: i for i, c in enumerate(self.columns)}
        out = [F.get("values", F.lit(place[c])).alias(c) if c in place else F.col("row").getField(c).alias(c) for c in rows.columns]
        return whole.union(mended).select(*out, "n_filled")


def fit_joint_normal(rows: DataFrame, columns: Sequence[str], max_rounds: int = 10_000) -> JointNormal:
    """The joint normal distribution of ``columns`` with the greatest likelihood of all values present.

    Repeated rows count each time.  A column without any value has no mean and
    stays as it is when gaps are filled; nor does it tell anything about others.
    """
    columns = list(columns)
    d = len(columns)
    stats = rows.select([present(c).alias(f"x{i}") for i, c in enumerate(columns)]).agg(*[f(f"x{i}") for f in (F.avg, F.stddev_pop) for i in range(d)]).first()
    centre = np.array([np.nan if v is None else v for v in stats[:d]], float)
    scale = np.array([v or 1.0 for v in stats[d:]], float)
    shift = np.nan_to_num(centre)

    scaled = rows.select([((present(c) - float(shift[i])) / float(scale[i])).alias(f"x{i}") for i, c in enumerate(columns)])
    pattern = F.concat(*[F.when(F.col(f"x{i}").isNull(), "0").otherwise("1") for i in range(d)])
    zero = F.lit(0.0)
    sums = [F.sum(F.coalesce(f"x{i}", zero)) for i in range(d)]
    products = [F.sum(F.coalesce(F.col(f"x{i}") * F.col(f"x{j}"), zero)) for i in range(d) for j in range(i, d)]
    moments = scaled.groupBy(pattern.alias("pattern")).agg(F.count(F.lit(1)), F.array(*sums), F.array(*products)).where(F.col("pattern").contains("1")).collect()

    known = np.array([[c == "1" for c in m[0]] for m in moments], bool).reshape(-1, d)
    n = np.array([m[1] for m in moments], float)
    first = np.array([m[2] for m in moments], float).reshape(-1, d)
    second = np.zeros((len(moments), d, d))
    upper = np.triu_indices(d)
    second[:, *upper] = second[:, *upper[::-1]] = np.array([m[3] for m in moments], float).reshape(-1, len(upper[0]))

    mean, covariance = np.zeros(d), np.diag(known.any(axis=0).astype(float))
    for _ in range(max_rounds if len(moments) else 0):
        slope = regressions(known, covariance)
        # A row's expected values are slope @ its known ones + base.
        base = mean - np.einsum("pij,pj->pi", slope, np.where(known, mean, 0))
        base[known] = 0
        turned = np.einsum("pij,pj->pi", slope, first)
        left = covariance - slope @ np.where(known[:, :, None], covariance, 0)
        left = np.where(known[:, :, None] | known[:, None, :], 0, left)
        new_mean = (turned + n[:, None] * base).sum(axis=0) / n.sum()
        cross = turned[:, :, None] * base[:, None, :]
        squares = slope @ second @ np.swapaxes(slope, 1, 2) + cross + np.swapaxes(cross, 1, 2)
        squares += n[:, None, None] * (base[:, :, None] * base[:, None, :] + left)
        new_covariance = squares.sum(axis=0) / n.sum() - np.outer(new_mean, new_mean)
        moved = max(np.abs(new_mean - mean).max(), np.abs(new_covariance - covariance).max())
        mean, covariance = new_mean, new_covariance
        if moved <= SETTLED:
            break
    return JointNormal(columns, centre + scale * mean, covariance * np.outer(scale, scale))
