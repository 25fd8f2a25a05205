"""Exact search for the most similar vectors, by scanning approximations first.

A file of approximations holds every vector with one byte for each component:
the number of the cell that the component lies in, cells being a 127th of the
vector's largest component wide.  From cells alone follow a lower and an upper
bound on each inner product.  The scan keeps, per query, the vectors whose
upper bound reaches the best lower bounds seen so far.  Exact vectors are then
read in the order of their bounds: first as many as are asked for, then only
those whose bound still reaches the last of these exact scores.  What is left
unread cannot be in the result, so it is exact.

The scan works in blocks, some queries against some vectors at a time, and
streams the vectors past the queries.  Equal vectors are scanned once, however
many rows share them.

Defined results: components are compared as ``floor(scale * x)``.  Vectors that
are null, hold a null or a value that is not finite, or a scaled component
beyond 2^26 (whose products could leave 64 bits) take no part.  Only vectors of
equal length are compared.  Equal scores are ordered by identifier, null last.
Repeated rows are separate vectors, and only a query's own row is left out.  An
empty table gives an empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import shuffle_width
from tessera.session import cut_lineage, read_table, work_path

LARGEST = 2**26
#: Queries held by a task, and the least and most vectors that pass them there.
QUERIES, FEWEST, MOST = 100_000, 8_192, 1_000_000
CELLS = 127


def approximate(vectors: DataFrame) -> DataFrame:
    """``node``, ``length``, ``cells`` (a signed byte per component) and ``width`` (of a cell) of every vector."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            cells, widths = [], []
            for vector in batch.column("vector"):
                x = vector.values.to_numpy().astype(np.float64)
                width = max(np.abs(x).max(initial=0) / CELLS, 1e-9)
                cells.append(np.rint(x / width).astype(np.int8).tobytes())
                widths.append(width)
            yield pa.RecordBatch.from_arrays([batch.column("node"), batch.column("length"), pa.array(cells, pa.binary()), pa.array(widths)], ["node", "length", "cells", "width"])

    return vectors.select("node", F.size("vector").alias("length"), "vector").mapInArrow(cut, "node long, length int, cells binary, width double")


class Bounds:
    """Bounds on the scores of some queries, and each one's best lower bounds so far."""

    def __init__(self, nodes: np.ndarray, vectors: np.ndarray, k: int):
        self.nodes, self.vectors, self.k = nodes, vectors.astype(np.float32), k
        # Half a cell off in every component; the rest covers rounding in single precision.
        self.off = np.abs(vectors).sum(axis=1, dtype=np.float64) * (0.5 + CELLS * 3e-7 * max(1, vectors.shape[1]))
        self.best = np.full((len(nodes), k), -np.inf)

    def passing(self, nodes: np.ndarray, cells: np.ndarray, widths: np.ndarray) -> Iterator[tuple]:
        """Pairs of query and vector that may belong to the result, with their upper bound."""
        cells = cells.astype(np.float32).T
        step = max(1, 2_000_000 // len(nodes))
        for at in range(0, len(self.nodes), step):
            some = slice(at, at + step)
            middle = (self.vectors[some] @ cells) * widths
            off = self.off[some, None] * widths
            lower = np.concatenate([self.best[some], middle - off], axis=1)
            self.best[some] = -np.partition(-lower, self.k - 1, axis=1)[:, : self.k]
            query, vector = np.nonzero(middle + off >= self.best[some].min(axis=1)[:, None])
            yield self.nodes[some][query], nodes[vector], (middle + off)[query, vector]


def scan_blocks(queries: DataFrame, approximations: DataFrame, k: int) -> DataFrame:
    """Hold ``queries`` (``node``, ``vector``) against all ``approximations``: ``query``, ``node``, ``bound``.

    Every pair that may be among a query's ``k`` best is returned.
    """
    n, n_queries = approximations.count(), queries.count()
    across = max(1, -(-n_queries // QUERIES))
    down = max(1, -(-n // MOST), min(shuffle_width(queries), -(-n // FEWEST)))
    dealt = lambda parts: F.pmod(F.xxhash64("node"), F.lit(parts))
    every = lambda parts: F.explode(F.sequence(F.lit(0), F.lit(parts - 1)))
    packed = F.transform("vector", lambda x: x.cast("float"))
    first = queries.select(F.size("vector").alias("length"), "node", packed.alias("query"), F.lit(None).cast("binary").alias("cells"), F.lit(0.0).alias("width"), dealt(across).alias("q"), every(down).alias("v"))
    then = approximations.select("length", "node", F.lit(None).cast("array<float>").alias("query"), "cells", "width", every(across).alias("q"), dealt(down).alias("v"))
    block = F.col("length").cast("long") * (across * down) + F.col("q") * down + F.col("v")
    rows = first.union(then).select(block.alias("block"), F.col("query").isNull().alias("passes"), "node", "query", "cells", "width")

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, held, bounds = None, [], None
        for batch in batches:
            key = batch.column("block").to_numpy() * 2 + batch.column("passes").to_numpy(zero_copy_only=False)
            edges = np.r_[0, np.flatnonzero(np.diff(key)) + 1, len(key)]
            for since, until in zip(edges[:-1], edges[1:]):
                if since == until:
                    continue
                part, block, passes = batch.slice(since, until - since), key[since] // 2, key[since] % 2
                if block != current:
                    current, held, bounds = block, [], None
                nodes = part.column("node").to_numpy()
                if not passes:
                    held.append((nodes, part.column("query").flatten().to_numpy().reshape(len(nodes), -1)))
                    continue
                if bounds is None and held:
                    bounds, held = Bounds(*map(np.concatenate, zip(*held)), k), []
                if bounds is None:
                    continue
                cells = np.frombuffer(b"".join(part.column("cells").to_pylist()), np.int8).reshape(len(nodes), -1)
                for found in bounds.passing(nodes, cells, part.column("width").to_numpy()):
                    yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query", "node", "bound"])

    dealt_out = rows.repartition(min(across * down, 8 * shuffle_width(queries)), "block").sortWithinPartitions("block", "passes")
    return dealt_out.mapInArrow(scan, "query long, node long, bound double")


def exact_scores(pairs: DataFrame, vectors: DataFrame) -> DataFrame:
    """``query``, ``node``, its ``id`` and the exact ``score`` of ``pairs``, reading both vectors of each."""
    other = vectors.select(F.col("node").alias("query"), F.col("vector").alias("asked"))
    product = F.aggregate(F.zip_with("asked", "vector", lambda x, y: x * y), F.lit(0).cast("long"), lambda s, x: s + x)
    return pairs.select("query", "node").join(vectors, "node").join(other, "query").select("query", "node", "id", product.alias("score"))


def most_similar(table: DataFrame, asked: Column, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, scale: float = 256) -> DataFrame:
    """The ``k`` rows with the highest inner product for every row of ``table`` where ``asked`` holds.

    Returns ``query_id``, ``rank`` (from 1), ``vec_id`` and ``score``.
    """
    scaled = F.transform(table[vector_col], lambda x: x.cast("double") * F.lit(float(scale)))
    usable = scaled.isNotNull() & F.forall(scaled, lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = table.where(usable).select(
        table[id_col].cast("long").alias("id"),
        F.monotonically_increasing_id().alias("row"),
        F.coalesce(asked, F.lit(False)).alias("asked"),
        F.transform(scaled, lambda x: F.floor(x)).alias("vector"),
    )
    rows = cut_lineage(rows)
    spark = table.sparkSession

    # A query's own row is left out at the end, so one more than k is looked for until then.
    # Equal vectors are one node, named after the first row that holds them.
    in_order = Window.partitionBy("vector").orderBy(F.col("id").asc_nulls_last(), "row").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = rows.select("id", "row", "vector", F.row_number().over(in_order).alias("place"), F.first("row").over(in_order).alias("node"))
    holders = cut_lineage(placed.where(F.col("place") <= k + 1))
    vectors = holders.where("place = 1").select("node", "id", "vector")
    asked_rows = rows.where("asked").join(vectors.select("node", "vector"), "vector").select("node", "id", "row", "vector")
    asked_rows = cut_lineage(asked_rows)
    queries = asked_rows.select("node", "vector").dropDuplicates(["node"])

    stored = work_path(spark, "vector-approximations", unique=True)
    approximate(vectors).write.parquet(stored)
    best_bound = Window.partitionBy("query").orderBy(F.col("bound").desc(), "node")
    found = scan_blocks(queries, spark.read.parquet(stored), k + 1)
    found = cut_lineage(found.withColumn("turn", F.row_number().over(best_bound)))

    first = cut_lineage(exact_scores(found.where(F.col("turn") <= k + 1), vectors))
    last = first.groupBy("query").agg(F.min("score").alias("sure"), F.count(F.lit(1)).alias("n"))
    open_ = found.where(F.col("turn") > k + 1).join(last, "query").where((F.col("bound") >= F.col("sure")) | (F.col("n") <= k))
    scores = first.union(exact_scores(open_, vectors))

    by_score = Window.partitionBy("query").orderBy(F.col("score").desc(), F.col("id").asc_nulls_last(), "node")
    nearest = scores.withColumn("turn", F.row_number().over(by_score)).where(F.col("turn") <= k + 1).drop("turn", "id")
    entry = F.struct((-F.col("score")).alias("under"), F.col("id").isNull().alias("unnamed"), "id", "row")
    answers = nearest.join(holders.select("node", "id", "row"), "node").groupBy("query").agg(F.slice(F.sort_array(F.collect_list(entry)), 1, k + 1).alias("best"))
    results = asked_rows.drop("vector").join(answers, F.col("node") == F.col("query"))
    others = F.slice(F.filter("best", lambda x: x["row"] != F.col("row")), 1, k)
    return results.select(F.col("id").alias("query_id"), F.posexplode(others).alias("at", "hit")).select(
        "query_id",
        (F.col("at") + 1).cast("int").alias("rank"),
        F.col("hit.id").alias("vec_id"),
        (-F.col("hit.under")).alias("score"),
    )


def similar_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five most similar embeddings for every fiftieth one."""
    table = read_table(spark, tables_dir, "embeddings")
    return most_similar(table, F.col("vec_id") % 50 == 0)
