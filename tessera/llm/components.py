"""Connected components of a link table, by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def connected_components(links: DataFrame) -> DataFrame:
    """Every linked node with the smallest node of its component: columns ``node`` and ``component``.

    ``links`` has two columns ``a`` and ``b`` of one type, without nulls, in
    either direction.  Each round hangs every node's neighbours onto the
    smallest node it knows, first the larger neighbours, then the smaller
    ones, until all components are stars; the number of rounds grows with the
    logarithm of the longest chain.  The table never holds more than one row
    for each link it started with and each node.
    """
    stars = cut_lineage(links.select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("up")).where("node != up").distinct())
    while True:
        both = stars.select("node", "up").union(stars.select(F.col("up").alias("node"), F.col("node").alias("up")))
        least = both.groupBy("node").agg(F.least(F.min("up"), F.first("node")).alias("root"))
        larger = both.join(least, "node").where("up > node").select(F.col("up").alias("node"), F.col("root").alias("up"))
        larger = larger.where("node != up").distinct()
        least = larger.groupBy("node").agg(F.min("up").alias("root"))
        hung = larger.join(least, "node")
        smaller = hung.select(F.col("up").alias("node"), F.col("root").alias("up")).union(hung.select("node", F.col("root").alias("up")))
        after = cut_lineage(smaller.where("node != up").distinct())
        if after.exceptAll(stars).isEmpty() and stars.exceptAll(after).isEmpty():
            break
        stars = after
    roots = after.select(F.col("up").alias("node"), F.col("up").alias("component")).distinct()
    return after.select("node", F.col("up").alias("component")).union(roots)
