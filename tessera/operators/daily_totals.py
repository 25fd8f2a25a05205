"""Totals by several columns from stored daily summaries.

A day's summary has one row for each combination of the columns, with its
counts, sums and a sketch of the different customers.  Sketches can be merged,
so every total, and every number of different customers over any span, comes
from the summaries alone.  Each day is a folder of its own: adding or replacing
days rewrites just these.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Accuracy of a sketch: 2^14 registers give a standard error of 0.8 %.
SKETCH_BITS = 14


def store_days(rows: DataFrame, store: str, day: Column, by: Sequence[str], amount: Column, different: str) -> None:
    """Summarise ``rows`` by ``day`` and the columns ``by``, and store the days that they have, replacing earlier versions."""
    known = F.when(amount.isNull() | F.isnan(amount), F.lit(0.0)).otherwise(amount)
    summary = rows.groupBy(day.alias("day"), *by).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(known).alias("amount"), F.hll_sketch_agg(different, SKETCH_BITS).alias("different")
    )
    # A day is written by one task, and many tasks share the days.
    dealt = summary.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), "day")
    dealt.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(store)


def cube(spark: SparkSession, store: str, by: dict[str, Column]) -> DataFrame:
    """Totals of all stored days for every way to split them by the columns ``by``.

    Returns ``split_by`` (the columns split by, joined by commas), these
    columns (null where not split by), ``n_rows``, ``amount`` and
    ``n_different``.
    """
    days = spark.read.option("basePath", store).parquet(store)
    named = days.select(*[c.alias(n) for n, c in by.items()], "n_rows", "amount", "different")
    split = F.concat_ws(",", *[F.when(F.grouping(n) == 0, F.lit(n)) for n in by])
    totals = named.cube(*by).agg(
        split.alias("split_by"), F.sum("n_rows").alias("n_rows"), F.sum("amount").alias("amount"), F.hll_sketch_estimate(F.hll_union_agg("different")).alias("n_different")
    )
    return totals.select("split_by", *by, "n_rows", "amount", "n_different")
