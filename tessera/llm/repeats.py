"""Removing passages that occur more than once, found by sorting text suffixes.

A byte goes if it lies in a string of ``length`` bytes that also starts
somewhere else, in another document or the same one.  Sorting every suffix of
the corpus would settle that, but needs many times the corpus in memory and on
disk.  Two things keep it small:

* A cover sample.  Each suffix is tied to one position shortly after its
  start, chosen by the text itself (the smallest hash in a window), so equal
  strings have it in the same place.  About one position in a hundred is in
  the sample.  The string around it, half of ``length`` long, is its rank: a
  suffix whose sample has a rank of its own cannot have an equal and is never
  sorted.
* Buckets.  The suffixes left are dealt out by the rank of their sample, and a
  task sorts one stretch of buckets at a time.  Equal suffixes always share a
  bucket, and few ties are left to resolve within it.

Identical texts are looked at once, with their number.  A rank that more than
``bucket_limit`` samples share is not given to one task: the different suffixes of each text
are counted across all tasks instead, with the same result.

Defined results: a null text is an empty one.  Texts shorter than ``length``
lose nothing.  Repeated rows count as other places.  An empty table gives an
empty result.  Other columns play no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import shuffle_width, text_of
from tessera.session import cut_lineage, read_table, work_path

_random = np.random.default_rng(23)
_BYTES = _random.integers(0, 2**63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_SPREAD = np.uint64(0xD6E8FEB86659FD93)


#: Long texts are worked through in pieces of so many places.
PIECE = 2**18


def _powers(base: int, n: int) -> np.ndarray:
    return np.multiply.accumulate(np.r_[np.uint64(1), np.full(n - 1, base, np.uint64)])


_UP, _DOWN = _powers(_BASE, 2 * PIECE + 1), _powers(pow(_BASE, -1, 2**64), PIECE)


def string_hashes(raw: np.ndarray, starts: np.ndarray, length: int) -> np.ndarray:
    """Hashes of the ``length`` bytes (at most a piece) from each of ``starts``, which rise; equal strings have equal hashes wherever they stand."""
    found = np.empty(len(starts), np.uint64)
    at = 0
    while at < len(starts):
        first = int(starts[at])
        until = int(np.searchsorted(starts, first + PIECE))
        inside = starts[at:until] - first
        part = raw[first : int(starts[until - 1]) + length]
        sums = np.zeros(len(part) + 1, np.uint64)
        np.cumsum(_BYTES[part] * _UP[: len(part)], out=sums[1:])
        found[at:until] = (sums[inside + length] - sums[inside]) * _DOWN[inside]
        at = until
    return (found ^ (found >> np.uint64(32))) * _SPREAD


def sample_positions(raw: np.ndarray, length: int) -> np.ndarray:
    """For every start of a full string, the sample position that it is tied to.

    It is the place of the smallest hash of eight bytes within the middle half
    of the string, the last of equal ones.
    """
    n = len(raw) - length + 1
    if n <= PIECE:
        return _positions(raw, length)
    # A string's middle half and the eight bytes from its last place lie within the string, so pieces need no more than its length.
    return np.concatenate([_positions(raw[at : min(at + PIECE, n) + length - 1], length) + at for at in range(0, n, PIECE)])


def _positions(raw: np.ndarray, length: int) -> np.ndarray:
    n = len(raw) - length + 1
    if n <= 0:
        return np.empty(0, np.int64)
    window, first = length // 2, length // 4
    grams = np.lib.stride_tricks.sliding_window_view(np.r_[raw, np.zeros(7, np.uint8)], 8).copy().view("<u8").ravel()
    rank = (grams * _SPREAD) >> np.uint64(32)
    place = np.arange(len(raw), dtype=np.uint64)
    least = (rank << np.uint64(32)) | (np.uint64(2**32 - 1) - place)
    covered = 1
    while covered < window:
        step = min(covered, window - covered)
        least = np.minimum(least[:-step], least[step:])
        covered += step
    return (2**32 - 1 - (least[first : first + n] & np.uint64(2**32 - 1))).astype(np.int64)


def _runs(at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last of each run of consecutive numbers."""
    breaks = np.flatnonzero(np.diff(at) != 1)
    return at[np.r_[0, breaks + 1]], at[np.r_[breaks, len(at) - 1]]


def _bytes_of(text: pa.Scalar) -> np.ndarray:
    return np.frombuffer(text.as_buffer() or b"", np.uint8)


def sample_ranks(texts: DataFrame, length: int) -> DataFrame:
    """The cover sample of ``texts`` (``ref``, ``text``): ``ref``, ``at`` and ``rank``, a hash of the string around it."""
    half = length // 4

    def sample(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in range(0, batch.num_rows, 500):
                refs, places, ranks = [], [], []
                some = batch.slice(part, 500)
                for ref, text in zip(some.column("ref").to_pylist(), some.column("text")):
                    raw = _bytes_of(text)
                    at = np.unique(sample_positions(raw, length))
                    if len(at):
                        refs.append(np.full(len(at), ref, np.int64))
                        places.append(at)
                        ranks.append(string_hashes(raw, at - half, 2 * half + 1).view(np.int64))
                if refs:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in (refs, places, ranks)], ["ref", "at", "rank"])

    return texts.select("ref", "text").mapInArrow(sample, "ref long, at long, rank long")


def suffix_buckets(texts: DataFrame, length: int, crowded: bool) -> DataFrame:
    """Suffixes that may have an equal, by the rank of their sample: ``bucket``, ``digest``, ``copies``, ``at`` and ``stretch``.

    ``stretch`` holds the text of neighbouring suffixes from byte ``at`` on.
    With ``crowded``, it is the samples of overfull ranks instead, a row for
    each different suffix of a text: its own hash is the bucket, ``at`` holds
    all its places, ``copies`` counts them and ``stretch`` is null.
    """
    half = length // 4
    place = pa.list_(pa.int64()) if crowded else pa.int64()
    kind = pa.schema([("bucket", pa.int64()), ("digest", pa.binary()), ("copies", pa.int64()), ("at", place), ("stretch", pa.binary())])

    def emit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, size = [], 0
        for row in (r for b in batches for at in range(0, b.num_rows, 100) for r in b.slice(at, 100).to_pylist()):
            text = row["text"].encode("utf-8", "surrogatepass")
            raw = np.frombuffer(text, np.uint8)
            tied = sample_positions(raw, length)
            wanted = np.array(row["crowded" if crowded else "roomy"], np.int64)
            starts = np.flatnonzero(np.isin(tied, wanted))
            if not len(starts):
                continue
            if crowded:
                keys = string_hashes(raw, starts, length).view(np.int64)
                order = np.argsort(keys, kind="stable")
                different, first = np.unique(keys[order], return_index=True)
                for key, places in zip(different.tolist(), np.split(starts[order], first[1:])):
                    rows.append((key, row["digest"], row["copies"] * len(places), places.tolist(), None))
                size += 60 * len(different) + 8 * len(starts)
            else:
                edges = np.flatnonzero(np.diff(tied[starts]) != 0)
                first, last = starts[np.r_[0, edges + 1]], starts[np.r_[edges, len(starts) - 1]]
                ranks = string_hashes(raw, tied[first] - half, 2 * half + 1).view(np.int64)
                for rank, a, b in zip(ranks.tolist(), first.tolist(), last.tolist()):
                    rows.append((rank, row["digest"], row["copies"], a, text[a : b + length]))
                    size += b - a + length
            if size > 4_000_000:
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), kind)], schema=kind)

    return texts.mapInArrow(emit, f"bucket long, digest binary, copies long, at {'array<long>' if crowded else 'long'}, stretch binary")


def sort_buckets(suffixes: DataFrame, length: int) -> DataFrame:
    """Byte ranges (``digest``, ``ranges``) of the strings that occur again, one stretch of buckets at a time."""

    def settle(rows: list[pa.RecordBatch]) -> pa.RecordBatch:
        table = pa.Table.from_batches(rows).combine_chunks()
        stretches = table.column("stretch").to_pylist()
        sizes = np.array([len(s) for s in stretches], np.int64)
        counts = sizes - length + 1
        before = np.r_[0, np.cumsum(sizes)[:-1]]
        row = np.repeat(np.arange(len(sizes)), counts)
        inside = np.arange(len(row)) - np.repeat(np.r_[0, np.cumsum(counts)[:-1]], counts)
        keys = string_hashes(np.frombuffer(b"".join(stretches), np.uint8), before[row] + inside, length)
        order = np.argsort(keys, kind="stable")
        edges = np.flatnonzero(np.r_[True, keys[order][1:] != keys[order][:-1]])
        places = np.add.reduceat(table.column("copies").to_numpy()[row][order], edges)
        again = np.zeros(len(keys), bool)
        again[order] = np.repeat(places > 1, np.diff(np.r_[edges, len(keys)]))
        found = np.flatnonzero(again)
        if not len(found):
            return pa.RecordBatch.from_pydict({"digest": pa.array([], pa.binary()), "since": pa.array([], pa.int64()), "until": pa.array([], pa.int64())})
        # Runs of neighbouring suffixes of one row; a gap in the numbering keeps rows apart.
        first, last = _runs(found + row[found])
        owner = np.searchsorted(np.r_[0, np.cumsum(counts)[:-1]] + np.arange(len(sizes)), first, side="right") - 1
        offset = (np.r_[0, np.cumsum(counts)[:-1]] + np.arange(len(sizes)))[owner]
        at = table.column("at").to_numpy()[owner]
        return pa.RecordBatch.from_arrays(
            [table.column("digest").combine_chunks().take(pa.array(owner)), pa.array(at + first - offset), pa.array(at + last - offset + length)],
            ["digest", "since", "until"],
        )

    def sort(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for batch in batches:
            for part in range(0, batch.num_rows, 1000):
                some = batch.slice(part, 1000)
                held.append(some)
                if sum(b.nbytes for b in held) < 2_000_000:
                    continue
                # The last bucket may go on; what stands before it is complete.
                buckets = np.concatenate([b.column("bucket").to_numpy() for b in held])
                whole = int(np.argmax(buckets == buckets[-1]))
                if whole:
                    table = pa.Table.from_batches(held).combine_chunks()
                    yield settle(table.slice(0, whole).to_batches())
                    held = table.slice(whole).to_batches()
        if held and sum(b.num_rows for b in held):
            yield settle(held)

    dealt = suffixes.repartition(shuffle_width(suffixes), "bucket").sortWithinPartitions("bucket")
    found = dealt.mapInArrow(sort, "digest binary, since long, until long")
    return found.select("digest", F.array(F.struct("since", "until")).alias("ranges"))


def count_suffixes(suffixes: DataFrame, length: int) -> DataFrame:
    """The same ranges for single suffixes, counted by their own hashes."""
    again = suffixes.groupBy("bucket").agg(F.sum("copies").alias("places")).where("places > 1").select("bucket")
    ranges = F.transform("at", lambda p: F.struct(p.alias("since"), (p + length).alias("until")))
    return suffixes.join(again, "bucket").select("digest", ranges.alias("ranges"))


def cut_spans(texts: DataFrame, spans: DataFrame) -> DataFrame:
    """``digest``, ``spans`` (removed byte ranges, merged and in order) and ``kept`` (the bytes left) of texts with spans."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        span = pa.list_(pa.struct([("since", pa.int64()), ("until", pa.int64())]))
        for batch in batches:
            for part in range(0, batch.num_rows, 200):
                some, merged, kept = batch.slice(part, 200), [], []
                for row in some.select(["text", "ranges"]).to_pylist():
                    raw, out, left, done = row["text"].encode("utf-8", "surrogatepass"), [], [], 0
                    for r in sorted(row["ranges"], key=lambda r: r["since"]):
                        if out and r["since"] <= out[-1]["until"]:
                            out[-1]["until"] = max(out[-1]["until"], r["until"])
                        else:
                            out.append(dict(r))
                    for r in out:
                        left.append(raw[done : r["since"]])
                        done = r["until"]
                    merged.append(out)
                    kept.append(b"".join([*left, raw[done:]]))
                yield pa.RecordBatch.from_arrays([some.column("digest"), pa.array(merged, span), pa.array(kept, pa.binary())], ["digest", "spans", "kept"])

    ranges = spans.groupBy("digest").agg(F.flatten(F.collect_list("ranges")).alias("ranges"))
    return texts.select("digest", "text").join(ranges, "digest").mapInArrow(cut, "digest binary, spans array<struct<since:long,until:long>>, kept binary")


def remove_repeats(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 400, bucket_limit: int = 20_000
) -> tuple[DataFrame, DataFrame]:
    """Find the bytes of ``docs`` that lie in a repeated string of ``length`` bytes.

    Returns the documents (``doc_id``, ``digest``, ``n_bytes``) and, for each
    different text that loses something, its ``digest``, ``spans`` and ``kept``
    bytes.  ``digest`` is the SHA-256 of the text.
    """
    spark = docs.sparkSession
    text = text_of(docs, text_col)
    texts = docs.select(docs[id_col].alias("doc_id"), F.unhex(F.sha2(text, 256)).alias("digest"), text.alias("text")).withColumn("ref", F.xxhash64("digest"))
    rows = texts.select("doc_id", "digest", F.octet_length("text").alias("n_bytes"))

    sample = sample_ranks(texts, length)
    # Stored apart from the join, so that Spark can split a rank that holds a large share of the sample.
    shared = cut_lineage(sample.groupBy("rank").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    places = sample.join(shared, "rank").withColumn("full", F.col("n") > bucket_limit)
    pick = lambda test: F.collect_set(F.when(test, F.col("at")))
    places = places.groupBy("ref").agg(pick(~F.col("full")).alias("roomy"), pick(F.col("full")).alias("crowded"))

    # One document stands for all with its text.
    one = rows.groupBy("digest").agg(F.min("doc_id").alias("one_id"), F.count(F.lit(1)).alias("copies"))
    one = one.withColumn("ref", F.xxhash64("digest")).join(places, "ref").drop("ref").withColumnRenamed("digest", "one_digest")
    mine = (F.col("digest") == F.col("one_digest")) & F.col("doc_id").eqNullSafe(F.col("one_id"))
    stored = work_path(spark, "repeat-candidates", unique=True)
    found = texts.join(one, mine).dropDuplicates(["digest", "doc_id"])
    found.select("digest", "text", "copies", "roomy", "crowded").write.parquet(stored)
    candidates = spark.read.parquet(stored)

    spans = sort_buckets(suffix_buckets(candidates, length, crowded=False), length)
    if not candidates.where(F.size("crowded") > 0).isEmpty():
        spans = spans.union(count_suffixes(suffix_buckets(candidates, length, crowded=True), length))
    return rows, cut_spans(candidates, spans)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per document, what is left once every passage of 400 bytes that occurs twice is gone."""
    rows, cut = remove_repeats(read_table(spark, tables_dir, "documents"))
    lost = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["until"] - s["since"])
    cut = cut_lineage(cut.select("digest", lost.alias("n_removed"), F.size("spans").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256")))
    none = F.lit(0).cast("long")
    return rows.join(cut, "digest", "left").select(
        "doc_id",
        F.col("n_bytes").cast("long").alias("n_bytes"),
        F.coalesce("n_removed", none).alias("n_removed"),
        F.coalesce(F.col("n_spans").cast("long"), none).alias("n_spans"),
        F.coalesce("kept_sha256", F.lower(F.hex("digest"))).alias("kept_sha256"),
    )
