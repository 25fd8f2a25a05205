"""A Parquet store for questions about spans of two columns.

Rows are laid out in a grid: equal shares of the rows by the first column, and
within each share equal parts by the second.  Each cell of the grid has files of
its own, and a small catalogue holds every file's least and greatest values.  A
question reads only the files whose spans meet its own.

Rows with a null or NaN in either column are kept in a cell by themselves, which
no question reads.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def _number(df: DataFrame, column: str) -> Column:
    """A number or a moment as a double, null where it is missing or NaN."""
    kind = dict(df.dtypes)[column]
    value = F.col(column).cast("timestamp").cast("double") if kind.startswith(("timestamp", "date")) else F.col(column).cast("double")
    return F.when(~F.isnan(value), value)


@dataclass
class RangeStore:
    """A written store: its files with their spans (``file``, ``x_least``, ``x_most``, ``y_least``, ``y_most``)."""

    spark: SparkSession
    path: str
    columns: tuple[str, str]
    files: list

    def files_for(self, x: tuple, y: tuple) -> list[str]:
        """The files that may hold rows with both columns in these half-open spans."""
        return [f.file for f in self.files if f.x_least is not None and f.x_least < x[1] and f.x_most >= x[0] and f.y_least < y[1] and f.y_most >= y[0]]

    def find(self, x: tuple, y: tuple) -> DataFrame | None:
        """The rows with both columns in these half-open spans, reading no other files; None if no file can have any."""
        files = self.files_for(x, y)
        if not files:
            return None
        rows = self.spark.read.parquet(*files)
        inside = F.lit(True)
        for column, (since, until) in zip(self.columns, (x, y)):
            inside = inside & (F.col(column) >= F.lit(since)) & (F.col(column) < F.lit(until))
        return rows.where(inside)

    def read(self) -> DataFrame:
        """All rows as they were stored."""
        return self.spark.read.parquet(self.path).drop("_cell")


def write_range_store(df: DataFrame, path: str, x: str, y: str, cells: int = 8, rows_per_cell: int = 2_000_000) -> RangeStore:
    """Store ``df`` below ``path``, replacing an earlier store there, in at least ``cells`` x ``cells`` files if values differ enough.

    Larger tables get a finer grid, so that a cell has about ``rows_per_cell``
    rows.  Cuts are approximate quantiles; what a file holds is read back from it.
    """
    spark = df.sparkSession
    a, b = _number(df, x), _number(df, y)
    placed = df.select("*", a.alias("_x"), b.alias("_y"))
    side = max(cells, int((df.count() / rows_per_cell) ** 0.5) + 1)
    shares = [i / side for i in range(1, side)]
    above = lambda cuts, value: F.size(F.filter(cuts, lambda c: c < value))
    cuts = placed.where("_x IS NOT NULL AND _y IS NOT NULL").agg(F.percentile_approx("_x", shares, 10_000).alias("cuts")).first().cuts or []
    placed = placed.withColumn("_column", above(F.array(*map(F.lit, cuts)).cast("array<double>"), F.col("_x")))
    within = placed.where("_x IS NOT NULL AND _y IS NOT NULL").groupBy("_column").agg(F.percentile_approx("_y", shares, 10_000).alias("_cuts"))
    placed = placed.join(F.broadcast(cut_lineage(within)), "_column", "left")
    cell = F.when(F.col("_x").isNull() | F.col("_y").isNull(), -1).otherwise(F.col("_column") * side + above(F.col("_cuts"), F.col("_y")))
    # A cell of many equal values is written by several tasks.
    parts = F.pmod(F.xxhash64(*df.columns), F.lit(4 if side > cells else 1))
    dealt = placed.withColumn("_cell", cell).select(*df.columns, "_cell").repartition(F.col("_cell"), parts)
    dealt.write.mode("overwrite").partitionBy("_cell").parquet(path)

    stored = spark.read.parquet(path)
    spans = [f(F.when(F.col("_cell") >= 0, F.col(c))).alias(f"{n}_{w}") for n, c in (("x", x), ("y", y)) for f, w in ((F.min, "least"), (F.max, "most"))]
    files = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(*spans).collect()
    return RangeStore(spark, path, (x, y), files)
