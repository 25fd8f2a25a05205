"""Mixing sources to target weights.

Every document gets a random key from a hash.  Within its source, documents
are ordered by that key and their sizes summed up along the order; a source
gives whole passes over its documents as long as its budget holds them, and
the last pass is cut exactly where the budget ends, inside a document if need
be.  The same input, seed and weights always give the same mixture.

The order is cut into equal ranges of the random key, so a source holding a
third of all rows is summed by many tasks; the range totals (one row for each
source and range) are what carries the sums from range to range.

Defined results: a null text has size 0 and is never taken; a null source is
a source of its own.  Repeated rows are separate documents.  A source without
words has target 0.  An empty table gives an empty result.  Other columns are
carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_names, shuffle_width, text_of
from tessera.session import read_table

#: A word is a run of anything but ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def repeating_weights(place: Column, weights: tuple[float, ...]) -> Column:
    """Weight by place in the list of sources (from 0), the weights repeating."""
    return F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (place % len(weights) + 1).cast("int"))


def source_targets(totals: DataFrame, weight: Column, share: float, most: float) -> DataFrame:
    """Add ``target`` to one row per source (``source_size``): its part of ``share`` x all sizes.

    Sources take parts by ``weight`` but at most ``most`` x their size; what a
    full source cannot take is shared again among the others by weight.  With
    sources sorted by how early they fill up, that is one water level, found
    where the rest of the budget stops filling the next source.
    """
    everything = Window.partitionBy()
    order = Window.orderBy("_full_at", "_source")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onwards = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    rows = (
        totals.withColumn("_weight", weight)
        .withColumn("_room", F.col("source_size") * F.lit(float(most)))
        .withColumn("_full_at", F.col("_room") / F.col("_weight"))
        .withColumn("_budget", F.sum("source_size").over(everything) * F.lit(float(share)))
        .withColumn("_left", F.col("_budget") - F.coalesce(F.sum("_room").over(before), F.lit(0.0)))
        .withColumn("_level", F.col("_left") / F.sum("_weight").over(onwards))
        .withColumn("_place", F.row_number().over(order))
        .withColumn("_first", F.when(F.col("_level") <= F.col("_full_at"), F.struct("_place", "_level")))
        .withColumn("_level", F.min("_first").over(everything).getField("_level"))
    )
    target = F.least(F.col("_room"), F.coalesce(F.col("_weight") * F.col("_level"), F.col("_room")))
    return rows.select("_source", "source_size", target.alias("target"))


def mix_sources(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = (3, 1, 2),
    share: float = 1.5,
    most: float = 2.0,
    seed: int = 17,
    ranges: int | None = None,
) -> tuple[DataFrame, list[str]]:
    """``docs`` with four more columns, whose names are returned too.

    They hold the document's size in words, its source's size, its source's
    target and the words that the mixture takes of this document, repeats
    counted.  ``weights`` go to sources in code-point order (null last) and
    repeat; the mixture has ``share`` x the words of all documents, and no
    document is used more than ``most`` times.
    """
    n = ranges or shuffle_width(docs)
    size, key, place, source, target, total, taken = fresh_names(docs, "size", "key", "range", "from", "target", "total", "taken")
    text = text_of(docs, text_col)
    # Sources as text that is never null, so that joins and windows need no special case.
    name = F.coalesce(F.concat(F.lit("0"), docs[source_col].cast("string")), F.lit("1"))
    keyed = docs.select(
        "*",
        F.regexp_count(text, F.lit(WORD)).cast("long").alias(size),
        F.xxhash64(docs[id_col], F.xxhash64(text), F.lit(seed)).alias(key),
        name.alias(source),
    ).withColumn(place, F.floor(F.shiftrightunsigned(F.col(key), 33) * n / 2**31).cast("int"))

    parts = keyed.groupBy(F.col(source).alias("_source"), F.col(place).alias("_place")).agg(F.sum(size).alias("_part"))
    earlier = Window.partitionBy("_source").orderBy("_place").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before", F.coalesce(F.sum("_part").over(earlier), F.lit(0)))
    totals = parts.groupBy("_source").agg(F.sum("_part").alias("source_size"))
    rank = F.row_number().over(Window.orderBy("_source")) - 1
    targets = source_targets(totals, repeating_weights(rank, weights), share, most)
    mine, at, before, all_words, aim = fresh_names(keyed, "plan_source", "plan_place", "plan_before", "plan_size", "plan_target")
    names = {"_source": mine, "_place": at, "_before": before, "source_size": all_words, "target": aim}
    plan = parts.join(targets, "_source").select(*[F.col(c).alias(n) for c, n in names.items()])

    running = Window.partitionBy(source, place).orderBy(key, size).rowsBetween(Window.unboundedPreceding, -1)
    placed = keyed.withColumn(taken, F.coalesce(F.sum(size).over(running), F.lit(0)))
    joined = placed.join(plan, (F.col(source) == F.col(mine)) & (F.col(place) == F.col(at)))
    budget = F.round(aim).cast("long")
    passes = F.coalesce(F.floor(F.try_divide(budget, F.col(all_words))), F.lit(0)).cast("long")
    rest = budget - passes * F.col(all_words) - F.col(before) - F.col(taken)
    words = F.col(size) * passes + F.greatest(F.lit(0).cast("long"), F.least(F.col(size), rest))
    added = [size, total, target, taken]
    return joined.select(
        *[F.col(f"`{c}`") for c in docs.columns],
        F.col(size),
        F.col(all_words).alias(total),
        F.col(aim).alias(target),
        words.alias(taken),
    ), added


def mixed_corpus(docs: DataFrame, text_col: str = "text", length_col: str | None = None, **options) -> DataFrame:
    """The mixture itself: documents as often as it takes them, columns unchanged.

    The document at which a source's budget ends appears once with its first
    words only; ``length_col``, if given, is then set to the new text length.
    """
    mixed, (size, _, _, taken) = mix_sources(docs, text_col=text_col, **options)
    (copy,) = fresh_names(mixed, "copy")
    whole = F.floor(F.try_divide(F.col(taken), F.col(size))).cast("int")
    left = (F.col(taken) - whole * F.col(size)).cast("int")
    used = mixed.where(F.col(taken) > 0)
    cuts = F.concat(F.array_repeat(F.lit(0), whole), F.when(left > 0, F.array(left)).otherwise(F.array().cast("array<int>")))
    rows = used.withColumn(copy, F.explode(cuts))
    words = F.regexp_extract_all(F.col(text_col), F.lit(rf"[\x20\x09-\x0D]*{WORD}"), F.lit(0))
    text = F.when(F.col(copy) == 0, F.col(text_col)).otherwise(F.array_join(F.slice(words, F.lit(1), F.greatest(F.col(copy), F.lit(1))), ""))
    out = rows.withColumn(text_col, text)
    if length_col:
        kept = F.col(length_col)
        out = out.withColumn(length_col, F.when(F.col(copy) == 0, kept).otherwise(F.char_length(text_col).cast("long")))
    return out.select(*[F.col(f"`{c}`") for c in docs.columns])


def mixture_plan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, how many of its words a 150 % mixture of all sources takes."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    mixed, (size, total, target, taken) = mix_sources(docs)
    return mixed.select(
        "doc_id",
        F.col(size).alias("size"),
        F.col(total).alias("source_size"),
        F.col(target).alias("target"),
        F.col(taken).alias("taken"),
    )
