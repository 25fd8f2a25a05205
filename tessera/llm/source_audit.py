"""How far the sources of a corpus differ in the words they use.

Tasks cut texts into terms, encode them as dictionary numbers and count them
with Arrow's grouping, so that only one row per source and term leaves a task.
The merged counts are then laid out as columnar shards, each with the counts
of some terms of one language for all its sources.  Every shard gives its part
of each pair's divergence and its own candidates for the terms that set a
source apart; the parts add up exactly.

Two shares ``p`` and ``q`` of a term, in billionths and smoothed by two
occurrences, differ by ``(p - q)^2 / (p + q)``, rounded down.  All arithmetic
is in whole numbers.

Defined results: null texts, languages and sources count as empty ones.
Repeated rows are separate documents.  A source without terms is compared like
any other.  Languages without kept terms have divergence 0.  An empty table
gives an empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import text_of
from tessera.llm.words import cut_words, slices
from tessera.session import cut_lineage, read_table

#: What parts terms: all of ASCII but letters.
SEPARATORS = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"
#: Different terms that a task counts before it passes them on, and terms in a shard.
HELD, SHARD = 500_000, 20_000


def partial_counts(docs: DataFrame) -> DataFrame:
    """Each task's counts of ``docs`` (``lang``, ``source``, ``text``): a row for each source and term with ``n`` and ``documents``."""
    keys = ["lang", "source", "term"]

    def merged(tables: list[pa.Table]) -> pa.Table:
        sums = pa.concat_tables(tables).group_by(keys).aggregate([("n", "sum"), ("documents", "sum")])
        return sums.rename_columns([c.removesuffix("_sum") for c in sums.column_names]).select([*keys, "n", "documents"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for part in (p for b in batches for p in slices(b)):
            owners, terms = cut_words(part.column("text"), SEPARATORS)
            found = pa.table({"row": owners, "code": terms.indices}).group_by(["row", "code"]).aggregate([([], "count_all")])
            rows = found.column("row")
            held.append(pa.table({
                "lang": part.column("lang").take(rows.combine_chunks()),
                "source": part.column("source").take(rows.combine_chunks()),
                "code": found.column("code"),
                "n": found.column("count_all"),
            }).group_by(["lang", "source", "code"]).aggregate([("n", "sum"), ("n", "count")]))
            held[-1] = pa.table({
                "lang": held[-1].column("lang"),
                "source": held[-1].column("source"),
                "term": terms.dictionary.take(held[-1].column("code").combine_chunks()),
                "n": held[-1].column("n_sum"),
                "documents": held[-1].column("n_count"),
            })
            if sum(t.num_rows for t in held) > HELD:
                held = [merged(held)]
                if held[0].num_rows > HELD // 2:
                    yield from held.pop().to_batches(max_chunksize=50_000)
        if held:
            yield from merged(held).to_batches(max_chunksize=50_000)

    return docs.select("lang", "source", "text").mapInArrow(count, "lang string, source string, term string, n long, documents long")


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (counts + 2) / (totals + 2 * terms)), by long division so that large counts stay exact."""
    over = totals + 2 * terms
    rest, found = counts + 2, np.zeros(counts.shape, np.int64)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, over)
        found = found * 1000 + digit
    return found + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_shards(kept: DataFrame, sources: DataFrame, top: int) -> DataFrame:
    """Parts of the divergences: ``lang``, ``source``, ``part`` (pair or term), ``item`` and ``value``.

    ``kept`` has a row for each term with ``held``, its counts by source;
    ``sources`` a row for each language with its ``groups`` (``source``,
    ``total``, in order), its number of ``terms`` and of ``shards``.
    """
    heads = sources.withColumn("shard", F.explode(F.sequence(F.lit(0), F.col("shards") - 1)))
    heads = heads.select("lang", "shard", F.lit(None).cast("string").alias("term"), "terms", F.col("groups").alias("held"))
    shard = F.pmod(F.xxhash64("term"), F.col("shards")).cast("int")
    rows = kept.join(sources.select("lang", "terms", "shards"), "lang").select("lang", shard.alias("shard"), "term", "terms", "held")
    out = pa.schema([("lang", pa.string()), ("source", pa.string()), ("part", pa.string()), ("item", pa.string()), ("value", pa.int64())])

    def flat(column: pa.Array) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        held = pc.list_flatten(column)
        return pc.list_parent_indices(column).to_numpy(), held.field(0), held.field(1).to_numpy(zero_copy_only=False)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lang = shard = None
        names, totals, sums, best = pa.array([], pa.string()), np.empty(0), None, []

        def finished() -> Iterator[pa.RecordBatch]:
            if sums is None:
                return
            a, b = np.nonzero(~np.eye(len(names), dtype=bool))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(a)), names.take(pa.array(a)), pa.repeat("pair", len(a)), names.take(pa.array(b)), pa.array(sums[a, b])], schema=out)
            rows = [(names[s].as_py(), term, -value) for s, found in enumerate(best) for value, term in found]
            if rows:
                source, term, value = zip(*rows)
                yield pa.RecordBatch.from_arrays([pa.repeat(lang, len(rows)), pa.array(source, pa.string()), pa.repeat("term", len(rows)), pa.array([t.decode() for t in term], pa.string()), pa.array(value, pa.int64())], schema=out)

        for part in (b.slice(at, 2000) for b in batches for at in range(0, b.num_rows, 2000)):
            column, shards = part.column("lang").to_pylist(), part.column("shard").to_pylist()
            at = 0
            while at < part.num_rows:
                if (column[at], shards[at]) != (lang, shard):
                    # The first row of a shard lists its sources.
                    yield from finished()
                    lang, shard = column[at], shards[at]
                    _, names, totals = flat(part.column("held").slice(at, 1))
                    sums, best = np.zeros((len(names), len(names)), np.int64), [[] for _ in range(len(names))]
                    at += 1
                    continue
                until = at + 1
                while until < part.num_rows and (column[until], shards[until]) == (lang, shard):
                    until += 1
                some = part.slice(at, until - at)
                row, source, n = flat(some.column("held"))
                counts = np.zeros((len(names), some.num_rows), np.int64)
                counts[pc.index_in(source, names).to_numpy(), row] = n
                terms = some.column("terms")[0].as_py()
                p = shares(counts, totals[:, None], terms)
                for s in range(len(names) - 1):
                    more = divergence(p[s], p[s + 1 :]).sum(axis=1)
                    sums[s, s + 1 :] += more
                    sums[s + 1 :, s] += more
                whole = shares(counts.sum(axis=0), totals.sum(), terms)
                word = [t.encode() for t in some.column("term").to_pylist()]
                for s in range(len(names)):
                    apart = np.flatnonzero((counts[s] > 0) & (p[s] > whole))
                    value = divergence(p[s, apart], whole[apart])
                    if len(apart) > top:
                        close = value >= np.partition(value, -top)[-top]
                        apart, value = apart[close], value[close]
                    best[s] = sorted([*best[s], *((-v, word[i]) for v, i in zip(value.tolist(), apart.tolist()))])[:top]
                at = until
        yield from finished()

    dealt = heads.union(rows).repartition("lang", "shard").sortWithinPartitions("lang", "shard", F.col("term").asc_nulls_first())
    return dealt.mapInArrow(compare, "lang string, source string, part string, item string, value long")


def source_divergence(docs: DataFrame, lang_col: str = "lang", source_col: str = "source", text_col: str = "text", least: int = 10, top: int = 10) -> DataFrame:
    """Compare every source of each language with the others, and find the terms that set it apart.

    Terms in at least ``least`` documents of a language are kept.  Returns
    ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``: part
    ``pair`` has a row for each other source, part ``term`` the ``top`` terms
    that a source uses more than its language does.
    """
    named = docs.select(text_of(docs, lang_col).alias("lang"), text_of(docs, source_col).alias("source"), text_of(docs, text_col).alias("text"))
    counts = partial_counts(named).groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("documents").alias("documents"))
    by_term = counts.groupBy("lang", "term").agg(F.sum("documents").alias("documents"), F.collect_list(F.struct("source", "n")).alias("held"))
    kept = cut_lineage(by_term.where(F.col("documents") >= least).drop("documents"))

    used = kept.select("lang", F.explode("held").alias("x")).groupBy("lang", F.col("x.source").alias("source")).agg(F.sum("x.n").alias("total"))
    groups = named.select("lang", "source").distinct().join(used, ["lang", "source"], "left")
    entry: Column = F.struct("source", F.coalesce("total", F.lit(0).cast("long")).alias("total"))
    sources = groups.groupBy("lang").agg(F.sort_array(F.collect_list(entry)).alias("groups"))
    terms = F.coalesce("terms", F.lit(0).cast("long"))
    sources = sources.join(kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms")), "lang", "left").select(
        "lang", "groups", terms.alias("terms"), F.greatest(F.lit(1), F.ceil(terms / SHARD)).cast("int").alias("shards")
    )

    parts = compare_shards(kept, cut_lineage(sources), top)
    added = parts.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.col("value").desc(), "item")
    return added.withColumn("rank", F.row_number().over(order)).where((F.col("part") == "pair") | (F.col("rank") <= top))


def document_source_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Divergence of every pair of document sources in a language, and ten telling terms for each source."""
    return source_divergence(read_table(spark, tables_dir, "documents"))
