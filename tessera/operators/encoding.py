"""Category levels, category indexes and feature vectors.

Category numbering follows one rule everywhere: within a column, levels are
numbered 0, 1, ... by falling row count, equal counts by ascending text in
code-point order.  That is the order of Spark's ``StringIndexer`` with
``frequencyDesc``, which the model pipelines use, so a level's number in a
report is the number the model saw.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.feature import StringIndexer, VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage

# A level is frequent from one row in so many; there can be no more frequent levels than that.
FREQUENT = 1000


def _stacked(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    pairs = F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("string").alias("level")) for c in cols])
    return df.select(F.explode(pairs).alias("p")).select("p.*")


def levels(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Distinct values of each column with their row counts.

    Output ``feature``, ``level`` (as stored; null is its own level) and
    ``n``.  One pass: rows are stacked as (feature, level) pairs and counted
    with a partial aggregate in every task.
    """
    return _stacked(df, cols).groupBy("feature", "level").agg(F.count(F.lit(1)).alias("n"))


def category_index(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """The index of every non-null level of each column.

    Output ``feature``, ``level``, ``n`` and ``index`` (double): 0 for the most
    frequent level, ties by ascending text.  Free text can have as many levels
    as rows, so the level table is sorted in ranges: levels are numbered within
    their range, and the ranges' sizes, one row each, say where it begins.
    """
    counted = cut_lineage(levels(df, cols).where(F.col("level").isNotNull()))
    order = [F.col("n").desc(), F.col("level").asc()]
    width = max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    # Materialised, so that a repeated task cannot draw the ranges differently.
    ranged = cut_lineage(counted.repartitionByRange(width, F.col("feature").asc(), *order).withColumn("_range", F.spark_partition_id()))
    before = Window.partitionBy("feature").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sizes = ranged.groupBy("feature", "_range").agg(F.count(F.lit(1)).alias("_size"))
    starts = sizes.select("feature", "_range", F.coalesce(F.sum("_size").over(before), F.lit(0)).alias("_start"))
    place = F.row_number().over(Window.partitionBy("feature", "_range").orderBy(*order)) - 1
    numbered = ranged.withColumn("_place", place).join(F.broadcast(starts), ["feature", "_range"])
    return numbered.select("feature", "level", "n", (F.col("_start") + F.col("_place")).cast("double").alias("index"))


def with_category_index(df: DataFrame, index: DataFrame, outputs: dict[str, str]) -> DataFrame:
    """``df`` with the index of its levels; ``outputs`` maps each column to the new one.

    ``index`` comes from :func:`category_index`.  A null or a level that it
    does not have gets a null index.  Frequent levels, at most ``FREQUENT`` of
    them, are broadcast.  The others are joined by a shuffle, through which
    rows that have their index already are spread evenly.
    """
    out = df
    for col, name in outputs.items():
        own = index.where(F.col("feature") == col)
        total = own.agg(F.sum("n")).first()[0] or 0
        often = F.col("n") * FREQUENT >= total
        frequent = own.where(often).select(F.col("level").alias("_often"), F.col("index").alias("_often_index"))
        rare = own.where(~often).select(F.col("level").alias("_rare"), F.xxhash64("level").alias("_rare_hash"), F.col("index").alias("_rare_index"))
        level = F.col(col).cast("string")
        done = F.col("_often").isNotNull() | level.isNull()
        out = out.join(F.broadcast(frequent), level == F.col("_often"), "left")
        out = out.withColumn("_level", F.when(~done, level)).withColumn("_hash", F.when(done, F.xxhash64(*df.columns)).otherwise(F.xxhash64(level)))
        out = out.join(rare, (F.col("_level") == F.col("_rare")) & (F.col("_hash") == F.col("_rare_hash")), "left")
        out = out.withColumn(name, F.coalesce("_often_index", "_rare_index"))
        out = out.drop("_often", "_often_index", "_level", "_hash", "_rare", "_rare_hash", "_rare_index")
    return out


def indexer(cols: Sequence[str], outputs: Sequence[str], handle_invalid: str = "error") -> StringIndexer:
    """A ``StringIndexer`` numbering levels by falling count, ties by text."""
    return StringIndexer(
        inputCols=list(cols),
        outputCols=list(outputs),
        stringOrderType="frequencyDesc",
        handleInvalid=handle_invalid,
    )


def assembler(cols: Sequence[str], output: str = "features", handle_invalid: str = "error") -> VectorAssembler:
    """A ``VectorAssembler`` of numeric columns in the order given."""
    return VectorAssembler(inputCols=list(cols), outputCol=output, handleInvalid=handle_invalid)


def double_array(cols: Sequence[str]) -> Column:
    """The columns as one ``array<double>`` in the order given."""
    return F.array(*[F.col(c).cast("double") for c in cols])


def drop_incomplete(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Rows with no null (or NaN) in ``cols`` (all columns by default)."""
    return df.na.drop("any", subset=list(cols) if cols is not None else None)
