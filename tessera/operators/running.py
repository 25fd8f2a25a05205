"""Running totals over a global order without sending all rows to one task.

A window ordered over a whole table (``Window.orderBy`` with no partition)
runs in a single task.  Here the keys are first cut into ranges at
approximate quantile boundaries; each range is one window partition, so the
running sums are computed in parallel.  The range totals (one row per range)
are then turned into offsets on a tiny table and broadcast back.  The number
of ranges is bounded by ``spark.sql.shuffle.partitions``, so the broadcast is
bounded too, whatever the data size.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def running_totals(
    df: DataFrame,
    key: str,
    sums: Sequence[str],
    descending: bool = False,
    num_ranges: int | None = None,
    materialized: bool = False,
) -> DataFrame:
    """Inclusive running sums of ``sums`` over rows ordered by ``key``.

    ``df`` must hold one row per distinct ``key`` (aggregate first; that also
    removes any skew from repeated keys).  Adds ``cum_<s>`` for every column
    in ``sums``, ``rank`` (0-based place in the order) and ``next_key`` (the
    following key in the order, null for the last row).

    ``df`` is read three times (range bounds, range totals, running sums), so
    it is checkpointed first unless the caller says it already is
    (``materialized``).
    """
    spark = df.sparkSession
    n = num_ranges or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    keyed = df if materialized else cut_lineage(df)
    bounds: list = []
    if n > 1:
        probs = [i / n for i in range(1, n)]
        found = keyed.agg(F.percentile_approx(F.col(key), probs, 10000)).first()[0]
        bounds = sorted({b for b in (found or []) if b is not None})
    if bounds:
        rng = F.size(F.filter(F.array(*[F.lit(b) for b in bounds]), lambda b: b < F.col(key)))
    else:
        rng = F.lit(0)
    keyed = keyed.withColumn("_range", rng)
    order = F.col(key).desc() if descending else F.col(key).asc()
    w = Window.partitionBy("_range").orderBy(order)
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local = keyed.select(
        "*",
        *[F.sum(s).over(upto).alias(f"_cum_{s}") for s in sums],
        F.row_number().over(w).alias("_rn"),
        F.lead(key).over(w).alias("_next"),
    )
    first_key = F.max(key) if descending else F.min(key)
    totals = keyed.groupBy("_range").agg(
        *[F.sum(s).alias(f"_tot_{s}") for s in sums],
        F.count(F.lit(1)).alias("_tot_rows"),
        first_key.alias("_first"),
    )
    range_order = F.col("_range").desc() if descending else F.col("_range").asc()
    before = Window.orderBy(range_order).rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "_range",
        *[F.coalesce(F.sum(f"_tot_{s}").over(before), F.lit(0)).alias(f"_off_{s}") for s in sums],
        F.coalesce(F.sum("_tot_rows").over(before), F.lit(0)).alias("_off_rows"),
        F.lead("_first").over(Window.orderBy(range_order)).alias("_next_first"),
    )
    out = local.join(F.broadcast(offsets), "_range")
    return out.select(
        *[c for c in df.columns],
        *[(F.col(f"_cum_{s}") + F.col(f"_off_{s}")).alias(f"cum_{s}") for s in sums],
        (F.col("_off_rows") + F.col("_rn") - 1).cast("long").alias("rank"),
        F.coalesce(F.col("_next"), F.col("_next_first")).alias("next_key"),
    )
