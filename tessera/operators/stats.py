"""Column statistics, correlation matrices and approximate quantiles.

Each report is computed in one aggregation pass.  Spark runs it as a partial
aggregate in every task and a single tiny merge, so the cost is one scan of
the input however large, and nothing of input size reaches the driver.  The
wide single-row result is turned into a long table (one row per feature or
feature pair) by an ``explode`` that runs on an executor.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _long(rows: list[Column]) -> Column:
    return F.explode(F.array(*rows)).alias("r")


def stats_aggregates(cols: Sequence[str]) -> list[Column]:
    """Aggregate columns holding count, mean, sample variance and non-zero count of ``cols``.

    They are mergeable aggregates, so they work as partial aggregates in a
    batch job and as running state in a streaming aggregation.
    """
    aggs = []
    for i, c in enumerate(cols):
        x = F.col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.avg(x).alias(f"m{i}"),
            F.var_samp(x).alias(f"v{i}"),
            F.count_if(x != 0).alias(f"z{i}"),
        ]
    return aggs


def stats_long(
    wide: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    feature_col: str = "feature",
    with_position: bool = False,
) -> DataFrame:
    """Turn the wide result of :func:`stats_aggregates` into one row per column."""
    rows = []
    for i, c in enumerate(cols):
        n = F.col(f"n{i}")
        fields = [F.lit(c).alias(feature_col)]
        if with_position:
            fields.append(F.lit(i + 1).alias("position"))
        fields += [
            n.alias("n"),
            F.col(f"m{i}").alias("mean"),
            F.when(n > 1, F.col(f"v{i}")).when(n == 1, F.lit(0.0)).alias("variance"),
            F.col(f"z{i}").alias("nonzeros"),
        ]
        rows.append(F.struct(*fields))
    return wide.select(*by, _long(rows)).select(*by, "r.*")


def column_stats(
    df: DataFrame,
    cols: Sequence[str],
    by: Sequence[str] = (),
    feature_col: str = "feature",
    with_position: bool = False,
) -> DataFrame:
    """Mean, sample variance and non-zero count of every column in one pass.

    Output: ``by`` columns, ``feature`` (the column name), optionally its
    1-based ``position``, then ``n`` (non-null values), ``mean``,
    ``variance`` (divisor n - 1, and 0 when n = 1) and ``nonzeros``.
    Grouping by ``by`` aggregates partially in each task first, so a group
    holding a large share of the rows never lands in one task whole.
    """
    aggs = stats_aggregates(cols)
    wide = df.groupBy(*by).agg(*aggs) if by else df.agg(*aggs)
    return stats_long(wide, cols, by, feature_col, with_position)


def correlation_matrix(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Pearson correlation of every ordered pair of ``cols`` as a long table.

    Output: ``feature_a``, ``feature_b``, ``corr``.  The diagonal is 1; a pair
    with a constant column is NaN off the diagonal.  Sample variances and
    covariances come from one aggregation pass with Spark's numerically
    stable co-moment updates.
    """
    cols = list(cols)
    aggs = [F.var_samp(F.col(c).cast("double")).alias(f"v{i}") for i, c in enumerate(cols)]
    for i in range(len(cols)):
        for j in range(i + 1, len(cols)):
            a, b = F.col(cols[i]).cast("double"), F.col(cols[j]).cast("double")
            aggs.append(F.covar_samp(a, b).alias(f"c{i}_{j}"))
    moments = df.agg(*aggs)
    rows = []
    for i, a in enumerate(cols):
        for j, b in enumerate(cols):
            if i == j:
                corr = F.lit(1.0)
            else:
                lo, hi = min(i, j), max(i, j)
                va, vb, cov = F.col(f"v{i}"), F.col(f"v{j}"), F.col(f"c{lo}_{hi}")
                corr = F.when((va > 0) & (vb > 0), cov / F.sqrt(va * vb)).otherwise(F.lit(float("nan")))
            rows.append(F.struct(F.lit(a).alias("feature_a"), F.lit(b).alias("feature_b"), corr.alias("corr")))
    return moments.select(_long(rows)).select("r.*")


def approx_quantiles(
    df: DataFrame,
    cols: Sequence[str],
    probabilities: Sequence[float] = (0.01, 0.05, 0.25, 0.5, 0.75, 0.95, 0.99),
    accuracy: int = 10000,
) -> DataFrame:
    """Approximate percentiles of every column, one pass, bounded rank error.

    Uses Spark's mergeable quantile sketch: each returned value is an observed
    value whose rank is within ``n / accuracy`` of ``p * n``.  Output:
    ``feature``, ``p``, ``value``.
    """
    probs = [float(p) for p in probabilities]
    aggs = [
        F.percentile_approx(F.col(c).cast("double"), F.array(*[F.lit(p) for p in probs]), accuracy).alias(f"q{i}")
        for i, c in enumerate(cols)
    ]
    sketch = df.agg(*aggs)
    rows = []
    for i, c in enumerate(cols):
        for k, p in enumerate(probs):
            rows.append(
                F.struct(F.lit(c).alias("feature"), F.lit(p).alias("p"), F.get(F.col(f"q{i}"), k).alias("value"))
            )
    return sketch.select(_long(rows)).select("r.*")
