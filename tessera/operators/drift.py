"""Drift of a table's columns between a baseline and later periods.

The measure is the population stability index: over the bins of a column, the
sum of ``(p - q) ln(p / q)``, where ``p`` and ``q`` are a bin's share of the
period's and of the baseline's rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators.running import running_totals
from tessera.session import cut_lineage

# Shares below this are raised to it, so that an empty bin has a finite weight.
LEAST_SHARE = 0.0001


def quantile_bounds(df: DataFrame, column: str, parts: int = 10) -> list[float]:
    """Exact upper bounds that cut the values of ``column`` into ``parts`` ranges, equal bounds merged.

    Bound i is the least value with at least i parts of the values at or below it.
    """
    counts = df.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts)
    total = counts.agg(F.sum("n")).first()[0]
    if not total:
        return []
    run = running_totals(counts, "value", ["n"], materialized=True)
    least = [F.min(F.when(F.col("cum_n") * parts >= i * total, F.col("value"))) for i in range(1, parts)]
    return sorted(set(run.agg(*least).first()))


def stability_index(df: DataFrame, period: str, categories: Sequence[str], numbers: Sequence[str]) -> DataFrame:
    """``period``, ``feature``, ``n_rows`` and ``drift`` of every column in every period.

    Rows whose ``period`` is null are the baseline.  Each category is a bin;
    numbers fall into ten ranges of the baseline, a bound belonging to the
    range below it.  Nulls are a bin of their own, and NaN counts as null.
    """
    clean = {c: F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double")) for c in numbers}
    rows = df.select(F.col(period).alias("period"), *categories, *[v.alias(c) for c, v in clean.items()])
    baseline = rows.where("period IS NULL")

    def number_bin(c: str) -> Column:
        place = F.lit(0)
        for bound in quantile_bounds(baseline, c):
            place = place + (F.col(c) > bound).cast("int")
        return place.cast("string")

    bins = {**{c: F.col(c) for c in categories}, **{c: number_bin(c) for c in numbers}}
    # A mark before each value keeps it apart from the bin of nulls.
    named = [
        F.struct(F.lit(c).alias("feature"), F.when(F.col(c).isNull(), "null").otherwise(F.concat(F.lit("="), b)).alias("bin"))
        for c, b in bins.items()
    ]
    counts = rows.select("period", F.explode(F.array(*named)).alias("b")).groupBy("period", "b.feature", "b.bin").agg(F.count(F.lit(1)).alias("n"))
    counts = cut_lineage(counts)
    sizes = counts.groupBy("period", "feature").agg(F.sum("n").alias("n_rows"))

    def term(p: Column, q: Column) -> Column:
        return (p - q) * F.ln(p / q)

    least = F.lit(LEAST_SHARE)
    before = counts.where("period IS NULL").join(sizes.where("period IS NULL").drop("period"), "feature")
    before = before.select("feature", "bin", F.greatest(F.col("n") / F.col("n_rows"), least).alias("q"))
    # What a period without a row in any of the baseline's bins would have;
    # the bins that it does fill then correct that sum.
    empty = before.groupBy("feature").agg(F.sum(term(least, F.col("q"))).alias("if_empty"))
    p, q = F.greatest(F.col("n") / F.col("n_rows"), least), F.coalesce("q", least)
    correction = term(p, q) - F.coalesce(term(least, F.col("q")), F.lit(0.0))
    filled = counts.where("period IS NOT NULL").join(sizes, ["period", "feature"]).join(before, ["feature", "bin"], "left")
    filled = filled.groupBy("period", "feature").agg(F.first("n_rows").alias("n_rows"), F.sum(correction).alias("correction"))
    return filled.join(empty, "feature", "left").select(
        F.col("period").alias(period), "feature", "n_rows", (F.coalesce("if_empty", F.lit(0.0)) + F.col("correction")).alias("drift")
    )
