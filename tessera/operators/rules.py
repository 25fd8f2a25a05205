"""The smallest sets of marks that tell a row's class.

Frequent sets are found by Spark's parallel FP-growth, with the class as one
more mark of each row.  What is left to compare, the sets that tell a class,
depends on the number of marks and not on the number of rows.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def smallest_rules(rows: DataFrame, marks: Sequence[str], class_col: str, min_support: float = 0.01, min_share: float = 0.9) -> DataFrame:
    """Sets of ``marks`` (columns that are 1 where a row has the mark) that tell the class of a row.

    A set tells a class when at least ``min_support`` of all rows have all its
    marks and that class, and at least ``min_share`` of the rows with all its
    marks have the class.  Sets within which a smaller one, the empty one
    included, tells the same class are left out.  Rows without a class count
    in all shares.  Returns ``marks`` (names in the given order), ``class_col``,
    ``n_rows`` and ``share``.
    """
    total = rows.count()
    kind = rows.schema[class_col].dataType
    # Marks are numbered and classes start with "=", so that neither is taken for the other.
    held = [F.when(F.col(m) == 1, F.lit(str(i))) for i, m in enumerate(marks)]
    items = rows.select(F.array_compact(F.array(*held, F.concat(F.lit("="), F.col(class_col).cast("string")))).alias("items"))
    shares = rows.where(F.col(class_col).isNotNull()).groupBy(F.col(class_col).cast("string").alias("class")).agg(F.count(F.lit(1)).alias("n_rows"))
    empty = shares.select(F.array().cast("array<int>").alias("set"), "class", "n_rows", (F.col("n_rows") / F.lit(total)).alias("share"))
    # Rounding must not raise the least number of rows, so the exact bound is checked below.
    model = FPGrowth(itemsCol="items", minSupport=min_support * (1 - 1e-9), minConfidence=min_share).fit(items)
    told = model.associationRules.where(F.col("consequent")[0].startswith("=")).select(
        F.array_sort(F.col("antecedent").cast("array<int>")).alias("set"),
        F.expr("substring(consequent[0], 2)").alias("class"),
        F.round(F.col("support") * F.lit(total)).cast("long").alias("n_rows"),
        F.col("confidence").alias("share"),
    )
    found = empty.union(told).where((F.col("n_rows") / F.lit(total) >= min_support) & (F.col("share") >= min_share))
    found = cut_lineage(found)
    # A smaller set lies within a larger one only if its first mark does; -1 stands for the empty set.
    within = found.select(F.explode(F.concat(F.array(F.lit(-1)), "set")).alias("first"), "class", F.col("set").alias("large"))
    small = found.select(F.coalesce(F.get("set", F.lit(0)), F.lit(-1)).alias("first"), "class", F.col("set").alias("small"))
    inside = (F.size("small") < F.size("large")) & (F.size(F.array_except("small", "large")) == 0)
    larger = within.join(small, ["first", "class"]).where(inside).select(F.col("large").alias("set"), "class").distinct()
    names = F.array(*[F.lit(m) for m in marks])
    return found.join(larger, ["set", "class"], "left_anti").select(
        F.transform("set", lambda i: F.get(names, i)).alias("marks"), F.col("class").cast(kind).alias(class_col), "n_rows", "share"
    )
