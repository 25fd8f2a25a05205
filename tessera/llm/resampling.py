"""Drawing documents so that their words follow those of a target collection.

Every run of one to three words is a feature, and features are counted in
10,000 buckets by checksum, for all documents and for the target.  A bucket's
gain is how much more common it is in the target, on a logarithmic scale; a
document weighs the sum of its gains.  Adding to each weight a random number of
extreme-value distribution and taking the highest sums draws documents without
replacement in proportion to the exponential of their weights.

The lowest sum that is drawn is found without sorting everything.  Tasks report
the medians of the keys still in question, a block of keys at a time.  The
median of these medians, weighted by the blocks' sizes, leaves at least a
quarter of the keys on either side, so that each round rules out a fixed share
of them until the key at the exact place is met.  Only what is drawn is sorted.

Defined results: a null text has no words, weighs nothing and cannot be drawn,
like any text below ``least_words``.  Equal scores go to the smaller identifier,
null last, then in the order of rows, so repeated rows are separate documents.
An empty table gives an empty result, an empty target one where every document
is scored against no features.  Other columns play no part.
"""

from __future__ import annotations

import math
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.frames import shuffle_width, text_of
from tessera.llm.words import cut_words, slices
from tessera.session import cut_lineage, read_table

#: What parts words: all of ASCII but letters and digits.
SEPARATORS = r"[\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
BUCKETS, GRAMS = 10_000, 3
#: Keys that a task holds at a time while looking for medians.
BLOCK = 1_000_000
KEY = ["under", "unnamed", "id", "row"]


class Checksums:
    """CRC-32 of joined strings from those of their parts.

    A checksum is linear in its input: appending bytes to a string turns its
    checksum by a number of zero bytes and adds that of the appended ones.
    Turning is a lookup for each byte of the checksum, in tables for every
    number of zero bytes below 64 and for 64, 128, 256 and so on.
    """

    def __init__(self) -> None:
        step = np.arange(256, dtype=np.uint32)
        for _ in range(8):
            step = np.where(step & 1, (step >> 1) ^ np.uint32(0xEDB88320), step >> 1).astype(np.uint32)
        table = np.arange(256, dtype=np.uint32)[None, :] << np.array([[0], [8], [16], [24]], np.uint32)
        few = []
        for _ in range(64):
            few.append(table)
            table = step[table & 0xFF] ^ (table >> np.uint32(8))
        self.few, self.doubled = np.stack(few), [table]
        for _ in range(30):
            last = self.doubled[-1]
            self.doubled.append(self._look_up(last[None], np.zeros((), np.int64), last))

    @staticmethod
    def _look_up(tables: np.ndarray, which: np.ndarray, x: np.ndarray) -> np.ndarray:
        found = tables[which, 0, x & 0xFF]
        for byte in (1, 2, 3):
            found = found ^ tables[which, byte, (x >> np.uint32(8 * byte)) & 0xFF]
        return found

    def turned(self, x: np.ndarray, zeros: np.ndarray) -> np.ndarray:
        """The checksums ``x`` after so many zero bytes each."""
        x, many = self._look_up(self.few, zeros & 63, x), zeros >> 6
        for table in self.doubled:
            if not many.any():
                break
            odd = np.flatnonzero(many & 1)
            x[odd] = self._look_up(table[None], np.zeros(len(odd), np.int64), x[odd])
            many = many >> 1
        return x


def feature_buckets(texts: pa.Array, checksums: Checksums) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text and bucket of every feature of ``texts``, and the number of words of each text."""
    owners, words = cut_words(texts, SEPARATORS)
    own = np.fromiter(map(zlib.crc32, (w.as_buffer() for w in words.dictionary)), np.uint32, len(words.dictionary))
    size = pc.binary_length(words.dictionary).to_numpy().astype(np.int64)
    code = words.indices.to_numpy()
    # A longer run is the shorter one with a space and the next word.
    spaced = checksums.turned(np.full(len(own), zlib.crc32(b" "), np.uint32), size) ^ own
    run, found = own[code], [(owners, own[code])]
    for n in range(1, GRAMS):
        run = checksums.turned(run[:-1], size[code[n:]] + 1) ^ spaced[code[n:]]
        whole = owners[n:] == owners[:-n]
        found.append((owners[n:][whole], run[whole]))
    return np.concatenate([o for o, _ in found]), np.concatenate([r for _, r in found]) % BUCKETS, np.bincount(owners, minlength=len(texts))


def bucket_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all ``texts`` (column ``text``) fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums, counts = Checksums(), np.zeros(BUCKETS, np.int64)
        for part in (p for b in batches for p in slices(b)):
            counts += np.bincount(feature_buckets(part.column("text"), checksums)[1], minlength=BUCKETS)
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(BUCKETS, np.int64)
        for row in (r for b in batches for r in b.column("counts")):
            counts += np.frombuffer(row.as_buffer(), np.int64)
        yield pa.RecordBatch.from_pydict({"counts": [counts.tobytes()]})

    # One row of fixed size for each task, added up by a few tasks before the last sum.
    sums = texts.select("text").mapInArrow(count, "counts binary").repartition(8).mapInArrow(add, "counts binary").collect()
    return sum((np.frombuffer(r.counts, np.int64) for r in sums), np.zeros(BUCKETS, np.int64))


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandfold logarithm of how much more common each bucket is in the target, rounded down."""
    s, t = float(corpus.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((b + 1) * s / ((a + 1) * t))) for a, b in zip(corpus.tolist(), target.tolist())], np.int64)


def weigh(texts: DataFrame, gains: np.ndarray) -> DataFrame:
    """``texts`` (``id``, ``text``) as ``id``, ``n_words``, ``n_features`` and ``weight``."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        checksums = Checksums()
        for part in (p for b in batches for p in slices(b)):
            owners, buckets, words = feature_buckets(part.column("text"), checksums)
            weight = np.zeros(part.num_rows, np.int64)
            # Features come as runs of one text: a sum for each run is exact in whole numbers.
            if len(owners):
                starts = np.r_[0, np.flatnonzero(np.diff(owners)) + 1]
                np.add.at(weight, owners[starts], np.add.reduceat(gains[buckets], starts))
            features = np.bincount(owners, minlength=part.num_rows)
            yield pa.RecordBatch.from_arrays([part.column("id"), *map(pa.array, (words, features, weight))], ["id", "n_words", "n_features", "weight"])

    return texts.select("id", "text").mapInArrow(score, "id long, n_words long, n_features long, weight long")


def key_at(keys: DataFrame, place: int) -> tuple:
    """The key at ``place`` (from 1) in ascending order, by weighted medians of block medians."""
    pivot: tuple | None = None

    def survey(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Size and median of the keys before and after the pivot, for each block."""
        held, size = [], 0

        def medians() -> Iterator[pa.RecordBatch]:
            block = np.concatenate(held, axis=1)
            later = np.ones(block.shape[1], bool)
            if pivot is not None:
                later, same = np.zeros(block.shape[1], bool), np.ones(block.shape[1], bool)
                for column, bound in zip(block, pivot):
                    later |= same & (column > bound)
                    same &= column == bound
                block, later = block[:, ~same], later[~same]
            for side in (False, True):
                some = block[:, later == side]
                if some.shape[1]:
                    middle = some[:, np.lexsort(some[::-1])[(some.shape[1] - 1) // 2]]
                    yield pa.RecordBatch.from_pydict({"later": [side], "n": [some.shape[1]], "median": [middle.tolist()]})

        for batch in batches:
            held.append(np.stack([c.to_numpy() for c in batch.columns]))
            size += batch.num_rows
            if size >= BLOCK:
                yield from medians()
                held, size = [], 0
        if size:
            yield from medians()

    left = None
    while True:
        found = keys.select(*KEY).mapInArrow(survey, "later boolean, n long, median array<long>").collect()
        before = sum(r.n for r in found if not r.later)
        if pivot is not None and place == before + 1:
            return pivot
        later = pivot is None or place > before + 1
        if pivot is not None:
            bound = F.struct(*[F.lit(x).cast("long") for x in pivot])
            keys = keys.where(F.struct(*KEY) > bound if later else F.struct(*KEY) < bound)
            place -= before + 1 if later else 0
        side = sorted((tuple(r.median), r.n) for r in found if r.later == later)
        remaining = sum(n for _, n in side)
        left = left or remaining
        if remaining * 8 < left:
            # What is left is stored by itself once it is much less than what every round reads.
            keys, left = cut_lineage(keys), remaining
        half = 0
        for median, n in side:
            half += n
            if 2 * half >= remaining:
                pivot = median
                break


def resample(docs: DataFrame, target: DataFrame, id_col: str = "doc_id", text_col: str = "text", percent: int = 5, least_words: int = 20, seed: int = 42) -> DataFrame:
    """Draw ``percent`` of the documents with at least ``least_words`` words, by likeness to the texts of ``target``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    and ``rank``, which is null unless the document is drawn.
    """
    texts = docs.select(docs[id_col].cast("long").alias("id"), text_of(docs, text_col).alias("text"))
    gains = bucket_gains(bucket_counts(texts), bucket_counts(target.select(text_of(target, text_col).alias("text"))))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    draw = (F.conv(F.substring(digest, 1, 8), 16, 10).cast("double") + 0.5) / 4294967296.0
    score = F.col("weight") + F.floor(-1000 * F.log(-F.log(draw)))
    scored = cut_lineage(weigh(texts, gains).withColumn("score", score).withColumn("row", F.monotonically_increasing_id()))

    allowed = F.col("n_words") >= least_words
    place = scored.where(allowed).count() * percent // 100
    columns = ["id", "n_features", "weight", "score"]
    undrawn = F.lit(None).cast("long").alias("rank")
    if not place:
        return scored.select(F.col("id").alias("doc_id"), *columns[1:], undrawn)
    key = [(-F.col("score")).alias("under"), F.col("id").isNull().cast("long").alias("unnamed"), F.coalesce("id", F.lit(0)).alias("id"), "row"]
    last = key_at(scored.where(allowed).select(*key), place)

    drawn = allowed & ~(F.struct(*key) > F.struct(*[F.lit(x).cast("long") for x in last]))
    order = [F.col("score").desc(), F.col("id").asc_nulls_last(), F.col("row")]
    ordered = scored.where(drawn).repartitionByRange(shuffle_width(docs), *order).sortWithinPartitions(*order)
    # Numbers that rise within each partition become ranks once the partitions before are counted.
    ordered = cut_lineage(ordered.select(*columns, F.monotonically_increasing_id().alias("at")))
    part = F.shiftright("at", 33)
    before = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = ordered.groupBy(part.alias("part")).agg(F.count(F.lit(1)).alias("n"))
    parts = parts.select("part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("before"))
    ranked = ordered.join(parts, part == F.col("part")).withColumn("rank", F.col("before") + F.col("at").bitwiseAND(F.lit(2**33 - 1)) + 1)
    rest = scored.where(~drawn).select(*columns, undrawn)
    return ranked.select(*columns, "rank").union(rest).withColumnRenamed("id", "doc_id")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Draw a twentieth of the documents by their likeness to the benchmark's texts."""
    return resample(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
