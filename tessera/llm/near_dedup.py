"""Near-duplicate documents by weighted sampling of word shingles.

A text is a weighted set: its shingles of five words, each weighing its count
times how rare it is in the corpus.  Improved consistent weighted sampling
draws 64 shingles from the set so that two texts agree on a draw with
probability equal to their weighted Jaccard similarity.  Draws are banded by
four; texts that share a band are candidates, and candidates count as near
duplicates once their weighted Jaccard similarity, computed from the whole
texts, is at least ``threshold``.  Linked documents form groups.

How often shingles occur is counted over all documents in a table of fixed
size, which is all that is sent to every task.  Within a band, members are first
compared with one text, the one with most ties to others.  Texts of a band that
are still in different groups are then told apart by how they differ from that
text: two that are alike must differ from it in the same way somewhere, however
much of a template all of them share.  Only pairs with such a difference in
common, and whose outlines of 512 bits do not rule it out, are compared, and no
pair of a band that reaches ``threshold`` is left out.  Two texts at 0.8 share no band once in some 5,000 cases, more alike ones
more rarely still; such a pair is linked only through other texts.

Defined results: texts are compared word by word, ignoring case, and character
by character in scripts written without spaces; a text of fewer than five words is one shingle.  Identical texts are always one group,
null and empty texts too.  Repeated rows are separate documents of one group.
An empty table gives an empty result.  Other columns play no part.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.components import connected_components
from tessera.llm.frames import keep_marked, text_of
from tessera.session import cut_lineage, read_table

GRAM, BANDS, PER_BAND = 5, 16, 4
SAMPLES = BANDS * PER_BAND
#: Characters of scripts without spaces between words (Thai, Japanese, Chinese); each counts as a word.
UNSPACED = re.compile("[\u0e01-\u0e3a\u0e40-\u0e5b\u2e80-\u2fd5\u3005\u3007\u3021-\u3029\u3038-\u303b\u3041-\u309f\u30a1-\u30fa\u30fc-\u30ff\u31f0-\u31ff\u3400-\u4dbf\u4e00-\u9fff\uf900-\ufaff\uff66-\uff9d\U00020000-\U000323af]")
#: Bounds on weights give way by this share, so that rounding leaves out no pair.
ROUNDING = 1e-5
#: Shingles are counted by the first bits of their hash; so many slices make up the table of counts.
COUNT_BITS, SLICES = 18, 64
#: An outline has so many bits for each quarter that shingles weigh above 1.
OUTLINE_BITS, LEVELS = 128, 4

_random = np.random.default_rng(11)
_TURNS = _random.integers(0, 2**63, 64, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_DRAWS = 2**16
_R = _random.gamma(2.0, 1.0, _DRAWS).astype(np.float32)
_LOG_C = np.log(_random.gamma(2.0, 1.0, _DRAWS)).astype(np.float32)
_BETA = _random.random(_DRAWS).astype(np.float32)
#: What each draw adds to a rank and divides by, worked out once.
_OFFSET, _PER_R = (_LOG_C + _R * (_BETA - 1)).astype(np.float32), (1 / _R).astype(np.float32)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class WordHashes(dict):
    """Remembers the hashes of words."""

    def __missing__(self, word: str) -> int:
        if len(self) >= 500_000:
            self.clear()
        self[word] = found = xxhash.xxh64_intdigest(word.encode("utf-8", "surrogatepass"))
        return found


def shingles(text: str, hashes: WordHashes) -> tuple[np.ndarray, np.ndarray]:
    """The different shingles of a text as sorted hashes, and how often each occurs."""
    text = text.lower()
    words = (text if text.isascii() else UNSPACED.sub(r" \g<0> ", text)).split()
    if not words:
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    h = np.fromiter(map(hashes.__getitem__, words), np.uint64, len(words))
    n = max(1, len(h) - GRAM + 1)
    grams = np.zeros(n, np.uint64)
    for i in range(min(GRAM, len(h))):
        grams += h[i : i + n] * _TURNS[i]
    return np.unique(_mixed(grams), return_counts=True)


class Rarity:
    """Weights of shingles: 1 for those in every document, up to 2 for the rarest."""

    def __init__(self, counts: np.ndarray, documents: int):
        scale = np.log(documents + 2.0)
        self.counts = np.minimum(counts, documents).astype(np.float32)
        self.weight = (1 + np.log((documents + 1.0) / (np.minimum(counts, documents) + 1.0)) / scale).astype(np.float32)

    def weights(self, grams: np.ndarray, times: np.ndarray) -> np.ndarray:
        return times * self.weight[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]

    def outline(self, grams: np.ndarray) -> np.ndarray:
        """Whether an odd number of a set's shingles falls on each of 512 places, as eight numbers.

        Where two outlines differ, the sets differ in a shingle of at least the
        place's weight, so the places that differ bound from below how far the
        sets are apart.  The longer the texts, the less that tells.
        """
        level = ((self.weights(grams, 1) - 1) * LEVELS).astype(np.int64).clip(0, LEVELS - 1)
        place = level * OUTLINE_BITS + (grams % np.uint64(OUTLINE_BITS)).astype(np.int64)
        return np.packbits(np.bincount(place, minlength=LEVELS * OUTLINE_BITS) % 2 == 1).view(np.int64)

    def found_in(self, grams: np.ndarray) -> np.ndarray:
        return self.counts[(grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)]


def weighted_samples(grams: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Consistent weighted samples of a set: equal sets, equal samples; similar sets, mostly equal ones."""
    best = np.full(SAMPLES, np.inf, np.float32)
    drawn = np.zeros(SAMPLES, np.uint64)
    samples = np.arange(SAMPLES)
    log_weights = np.log(weights).astype(np.float32)
    # A few hundred shingles at a time stay in the processor's cache.
    for at in range(0, len(grams), 512):
        g = grams[at : at + 512]
        draw = ((g[None, :] * _TURNS[:, None]) >> np.uint64(48)).view(np.int64)
        step = np.floor(log_weights[None, at : at + 512] * _PER_R.take(draw, mode="clip") + _BETA.take(draw, mode="clip"))
        rank = _OFFSET.take(draw, mode="clip") - _R.take(draw, mode="clip") * step
        first = rank.argmin(axis=1)
        value = rank[samples, first]
        better = value < best
        best[better] = value[better]
        with_step = g[first] + step[samples, first].astype(np.int64).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
        drawn[better] = with_step[better]
    return _mixed(drawn)


def band_keys(samples: np.ndarray) -> np.ndarray:
    """One key for each band of four samples."""
    bands = samples.reshape(BANDS, PER_BAND) * _TURNS[None, :PER_BAND]
    return _mixed(bands.sum(axis=1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)).view(np.int64)


def similarity(a: tuple[np.ndarray, np.ndarray], b: tuple[np.ndarray, np.ndarray]) -> float:
    """Weighted Jaccard similarity of two sets, given as sorted hashes and weights."""
    _, i, j = np.intersect1d(a[0], b[0], assume_unique=True, return_indices=True)
    shared = np.minimum(a[1][i], b[1][j]).sum(dtype=np.float64)
    union = a[1].sum(dtype=np.float64) + b[1].sum(dtype=np.float64) - shared
    return float(shared / union) if union else 1.0


def telling_differences(text: tuple[np.ndarray, np.ndarray], first: tuple[np.ndarray, np.ndarray], rarity: Rarity, threshold: float) -> tuple[np.ndarray, np.ndarray, float]:
    """Differences of a text from the first of its band, as far as an alike text must share one of them.

    Returns their keys, for each the weight of all differences from it on, and
    the text's excess.  Two sets are alike when what they differ in weighs at
    most a share of both, so two texts need differences in common that weigh at
    least the mean of their excesses.  Differences that few texts are likely to
    have come first; the order is the same for all texts with this first one.
    """
    share = (1 - threshold) / (1 + threshold)
    grams = np.union1d(text[0], first[0])
    change = np.zeros(len(grams))
    change[np.searchsorted(grams, text[0])] += text[1]
    change[np.searchsorted(grams, first[0])] -= first[1]
    grams, change = grams[change != 0], change[change != 0]
    # What the first text shares with many others is rarely missing; what it has alone is missing nearly always.
    found, usual = rarity.found_in(grams), np.quantile(rarity.found_in(first[0]), 0.9)
    order = np.lexsort((grams, np.where(change > 0, found, np.maximum(usual - found, 0))))
    keys = _mixed(grams[order] ^ (change[order] > 0).astype(np.uint64)).view(np.int64)
    onwards = np.abs(change[order])[::-1].cumsum()[::-1]
    excess = np.abs(change).sum() - share * text[1].sum(dtype=np.float64)
    slack = share * first[1].sum(dtype=np.float64)
    # One of two texts in different groups is unlike the first: its excess is over ``slack``, and no excess is under ``-slack``.
    least = (excess + slack) / 2 if excess <= slack * (1 - ROUNDING) else (excess - slack) / 2
    wanted = onwards >= least - ROUNDING * (slack + abs(excess))
    return keys[wanted], onwards[wanted], float(excess)


def corpus_rarity(texts: DataFrame) -> Rarity:
    """Count in how many documents shingles occur, over all of ``texts`` (column ``text``)."""
    width = 2**COUNT_BITS // SLICES

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, counts, n = WordHashes(), np.zeros(2**COUNT_BITS, np.int64), 0
        for batch in batches:
            for text in batch.column("text"):
                grams, _ = shingles(text.as_py(), hashes)
                # Sorted shingles have sorted first bits: each place is counted once for a document.
                places = (grams >> np.uint64(64 - COUNT_BITS)).astype(np.int64)
                counts[places[np.diff(places, prepend=-1) != 0]] += 1
            n += batch.num_rows
        if n:
            parts = [c.tobytes() for c in counts.reshape(SLICES, width)]
            yield pa.RecordBatch.from_pydict({"slice": pa.array(range(SLICES), pa.int32()), "n": pa.array([n] * SLICES), "counts": parts})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, list] = {}
        for row in (r for b in batches for r in b.to_pylist()):
            have = sums.setdefault(row["slice"], [0, np.zeros(width, np.int64)])
            have[0] += row["n"]
            have[1] += np.frombuffer(row["counts"], np.int64)
        if sums:
            yield pa.RecordBatch.from_pydict({"slice": pa.array(sums, pa.int32()), "n": [n for n, _ in sums.values()], "counts": [c.tobytes() for _, c in sums.values()]})

    kind = "slice int, n long, counts binary"
    rows = texts.select("text").mapInArrow(count, kind).repartition("slice").mapInArrow(add, kind).collect()
    counts = np.zeros((SLICES, width), np.int64)
    for row in rows:
        counts[row["slice"]] = np.frombuffer(row.counts, np.int64)
    return Rarity(counts.ravel(), rows[0].n if rows else 0)


def candidate_pairs(nodes: DataFrame) -> DataFrame:
    """Every ``node`` (``a``) with the first text (``b``) of each of its ``bands``: the one that shares most bands with others.

    Of several such texts, the one of least ``weight`` comes first.  It has the
    least of its own beside what all share, so others differ from it in common
    only where they are alike.
    """
    members = nodes.select("node", "weight", F.explode("bands").alias("key"))
    sizes = members.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    shared = cut_lineage(members.join(sizes, "key"))
    ties = shared.groupBy("node").agg(F.sum("n").alias("ties"))
    firsts = shared.join(ties, "node").groupBy("key").agg(F.min(F.struct(-F.col("ties"), F.col("weight"), F.col("node"))).getField("node").alias("first"))
    return shared.join(firsts, "key").where("node != first").select(F.col("node").alias("a"), F.col("first").alias("b")).distinct()


def with_texts(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """``pairs`` with the ``texts`` (``node``, ``text``) of both sides."""
    side = lambda c: texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}"))
    return pairs.join(side("a"), "a").join(side("b"), "b")


def weighted_pairs(batch: pa.RecordBatch, rarity: Rarity, hashes: WordHashes) -> Iterator[tuple]:
    """The weighted sets of both texts of each row; a text ``b`` that stays the same is read once."""
    last = None, None
    for b, x, y in zip(batch.column("b").to_pylist(), batch.column("text_a"), batch.column("text_b")):
        sets = []
        for text in (x,) if last[0] == b else (x, y):
            grams, times = shingles(text.as_py(), hashes)
            sets.append((grams, rarity.weights(grams, times)))
        last = b, sets[1] if len(sets) > 1 else last[1]
        yield sets[0], last[1]


def near_duplicate_links(pairs: DataFrame, texts: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """Those of ``pairs`` whose ``texts`` (``node``, ``text``) are at least ``threshold`` alike."""

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            kept = [similarity(x, y) >= threshold for x, y in weighted_pairs(batch, rarity, hashes)]
            yield batch.select(["a", "b"]).filter(pa.array(kept, pa.bool_()))

    return with_texts(pairs, texts).select("a", "b", "text_a", "text_b").mapInArrow(verify, "a long, b long")


def pairs_across_groups(pairs: DataFrame, groups: DataFrame, texts: DataFrame, rarity: Rarity, threshold: float) -> DataFrame:
    """All pairs of texts compared with the same first one that may be alike and are not in one of ``groups`` yet."""
    place = lambda c: groups.select(F.col("node").alias(c), F.col("component").alias(f"group_{c}"))
    placed = pairs.join(place("a"), "a", "left").join(place("b"), "b", "left")
    placed = cut_lineage(placed.select("a", "b", F.coalesce("group_a", "a").alias("group"), F.coalesce("group_b", "b").alias("first_group")))
    split = placed.where("group != first_group").select("b").distinct()

    def differ(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                found, outlines = [], []
                for x, y in weighted_pairs(part, rarity, hashes):
                    found.append((*telling_differences(x, y, rarity, threshold), x[1].sum(dtype=np.float64)))
                    outlines.append(rarity.outline(x[0]))
                times = [len(keys) for keys, *_ in found]
                rows = part.select(["b", "a", "group"]).append_column("outline", pa.array(outlines, pa.list_(pa.int64())))
                rows = rows.take(pa.array(np.repeat(np.arange(len(found)), times)))
                more = [np.concatenate([f[0] for f in found]), np.concatenate([f[1] for f in found]), np.repeat([f[2] for f in found], times), np.repeat([f[3] for f in found], times)]
                yield pa.RecordBatch.from_arrays([*rows.columns, *map(pa.array, more)], ["b", "a", "group", "outline", "key", "onwards", "excess", "size"])

    told = with_texts(placed.join(split, "b"), texts).select("b", "a", "group", "text_a", "text_b")
    told = cut_lineage(told.mapInArrow(differ, "b long, a long, group long, outline array<long>, key long, onwards double, excess double, size double"))
    x, y = told.alias("x"), told.alias("y")
    give = ROUNDING * (F.col("x.size") + F.col("y.size"))
    words = range(LEVELS * OUTLINE_BITS // 64)
    apart = sum((1 + i * 64 // OUTLINE_BITS / LEVELS) * F.bit_count(F.col("x.outline")[i].bitwiseXOR(F.col("y.outline")[i])) for i in words)
    may_be_alike = (
        (F.col("x.b") == F.col("y.b"))
        & (F.col("x.key") == F.col("y.key"))
        & (F.col("x.a") < F.col("y.a"))
        & (F.col("x.group") != F.col("y.group"))
        & (F.least("x.size", "y.size") >= threshold * F.greatest("x.size", "y.size") - give)
        & (F.least("x.onwards", "y.onwards") >= (F.col("x.excess") + F.col("y.excess")) / 2 - give)
        & (apart <= (1 - threshold) / (1 + threshold) * (F.col("x.size") + F.col("y.size")) + give)
    )
    return x.join(y, may_be_alike).select(F.col("y.a").alias("a"), F.col("x.a").alias("b")).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """One row per document with its group of near duplicates.

    Returns ``doc_id``, ``group_id`` (the smallest identifier of the group),
    ``group_size``, ``kept`` (true for one row of each group, one with that
    identifier) and ``text_sha256``.
    """
    text = text_of(docs, text_col)
    rarity = corpus_rarity(docs.select(text.alias("text")))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            bands, sizes = [], []
            for t in batch.column("text"):
                grams, times = shingles(t.as_py(), hashes)
                weights = rarity.weights(grams, times)
                bands.append(band_keys(weighted_samples(grams, weights)) if len(grams) else [])
                sizes.append(weights.sum(dtype=np.float64))
            columns = [batch.column("doc_id"), batch.column("digest"), pa.array(bands, pa.list_(pa.int64())), pa.array(sizes, pa.float64())]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "digest", "bands", "weight"])

    digest = F.unhex(F.sha2(text, 256))
    texts = docs.select(docs[id_col].cast("long").alias("doc_id"), digest.alias("digest"), text.alias("text"))
    signed = texts.mapInArrow(sign, "doc_id long, digest binary, bands array<long>, weight double")
    signed = cut_lineage(signed.withColumn("row", F.monotonically_increasing_id()))
    # From here on, equal texts are one node, named after one of their rows.
    nodes = cut_lineage(signed.groupBy("digest").agg(F.min("row").alias("node"), F.first("bands").alias("bands"), F.first("weight").alias("weight")))

    pairs = cut_lineage(candidate_pairs(nodes))
    named = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct().join(nodes, "node").select("node", "digest")
    wanted = texts.select("digest", "text").join(named, "digest").groupBy("node").agg(F.first("text").alias("text"))
    wanted = cut_lineage(wanted)
    groups = cut_lineage(connected_components(near_duplicate_links(pairs, wanted, rarity, threshold)))
    across = cut_lineage(pairs_across_groups(pairs, groups, wanted, rarity, threshold))
    links = cut_lineage(near_duplicate_links(across, wanted, rarity, threshold))
    if not links.isEmpty():
        groups = connected_components(groups.select(F.col("node").alias("a"), F.col("component").alias("b")).union(links))
    placed = nodes.select("digest", "node").join(groups, "node", "left").select("digest", F.coalesce("component", "node").alias("group"))
    rows = cut_lineage(signed.select("doc_id", "digest", "row").join(placed, "digest"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("none"), F.col("doc_id"), F.col("row")))
    heads = rows.groupBy("group").agg(first.alias("head"), F.count(F.lit(1)).alias("group_size"))
    return rows.join(heads, "group").select(
        "doc_id",
        F.col("head.doc_id").alias("group_id"),
        "group_size",
        (F.col("row") == F.col("head.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", threshold: float = 0.8) -> DataFrame:
    """``docs`` with one row of every group of near duplicates, columns unchanged."""
    return keep_marked(docs, near_duplicates(docs, id_col, text_col, threshold), id_col, text_col)


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of texts that share four fifths of their five-word shingles by weight."""
    return near_duplicates(read_table(spark, tables_dir, "documents"))
