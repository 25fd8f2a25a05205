"""Exact vector search, the source audit and target resampling against plain Python.  All rows are made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tessera.llm import resampling, source_audit, vector_search

LOWER = str.maketrans({chr(c): chr(c + 32) for c in range(65, 91)})


def best_by_force(rows: list[tuple], k: int) -> list[tuple]:
    usable = [(i, [math.floor(256 * x) for x in v]) for i, v in rows if v is not None and all(x is not None and math.isfinite(x) for x in v)]
    out = []
    for n, (i, v) in enumerate(usable):
        if i is not None and i % 50 == 0:
            others = [(-sum(a * b for a, b in zip(v, w)), j is None, j or 0) for m, (j, w) in enumerate(usable) if m != n and len(w) == len(v)]
            out += [(i, r + 1, None if none else j, -s) for r, (s, none, j) in enumerate(sorted(others)[:k])]
    return sorted(out)


def test_search_finds_exactly_the_best(spark):
    pick = np.random.default_rng(5)
    rows = [(i, (pick.normal(size=6) * pick.choice([0.01, 1, 40])).tolist()) for i in range(700)]
    # One vector held by many rows, near ties, a repeated row, and rows that cannot take part.
    rows += [(1000 + i, [0.5] * 6) for i in range(400)] + [(2000 + i, [9.0 + i / 5000] * 6) for i in range(300)]
    rows += [(50, rows[50][1]), (None, [0.5] * 6), (2500, None), (2550, [1.0, None, 1.0, 1.0, 1.0, 1.0]), (2600, [math.nan] * 6), (2650, [math.inf] * 6), (2700, [0.0] * 6), (2750, [1.0, 2.0])]
    table = spark.createDataFrame([(i, v, 1, 2) for i, v in rows], "vec_id long, embedding array<double>, node int, query int")
    found = vector_search.most_similar(table, F.col("vec_id") % 50 == 0, k=5)
    assert found.columns == ["query_id", "rank", "vec_id", "score"]
    assert sorted(map(tuple, found.collect())) == best_by_force(rows, 5)
    assert vector_search.most_similar(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_bounds_hold_for_cells():
    pick = np.random.default_rng(6)
    vectors = np.floor(pick.normal(size=(500, 64)) * pick.choice([1, 300, 2**20], (500, 1)))
    widths = np.abs(vectors).max(axis=1) / 127
    cells = np.rint(vectors / widths[:, None]).astype(np.int8)
    bounds = vector_search.Bounds(np.arange(20), vectors[:20], 500)
    found = {(q, v): b for part in bounds.passing(np.arange(500), cells, widths) for q, v, b in zip(*part)}
    exact = vectors[:20] @ vectors.T
    assert len(found) == 20 * 500 and all(exact[q, v] <= b for (q, v), b in found.items())


def audit_by_force(rows: list[tuple], least: int) -> list[tuple]:
    counts: dict = {}
    documents: dict = {}
    for lang, source, text in rows:
        terms = Counter(re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(LOWER)))
        counts.setdefault(lang or "", {}).setdefault(source or "", Counter()).update(terms)
        documents.setdefault(lang or "", Counter()).update(terms.keys())
    out = []
    apart = lambda p, q: (p - q) ** 2 // (p + q)
    for lang, sources in counts.items():
        kept = [t for t, n in documents[lang].items() if n >= least]
        share = lambda c: {t: 1 + 10**9 * (c[t] + 2) // (sum(c[t] for t in kept) + 2 * len(kept)) for t in kept}
        p, q = {s: share(c) for s, c in sources.items()}, share(sum(sources.values(), Counter()))
        for s in sources:
            pairs = [(-sum(apart(p[s][t], p[o][t]) for t in kept), o.encode()) for o in sources if o != s]
            terms = [(-apart(p[s][t], q[t]), t.encode()) for t in kept if sources[s][t] and p[s][t] > q[t]]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:10])):
                out += [(lang, s, part, item.decode(), -v, r + 1) for r, (v, item) in enumerate(found)]
    return sorted(out)


def test_audit_equals_counting_by_force(spark, monkeypatch):
    pick = random.Random(3)
    vocabulary = ["Wort", "wort", "élan", "日本", "x1y", "don't", "\x00nul"] + [f"w{chr(97 + i % 26)}{chr(97 + i // 26)}" for i in range(60)]
    rows = [(pick.choice(["en", "de", None, ""]), pick.choice("abcd"), " ".join(pick.choice(vocabulary) for _ in range(pick.randint(0, 60)))) for _ in range(300)]
    rows += [("fr", "only", "alone"), ("en", None, None), ("en", "silent", ""), ("xx", "a", "once"), ("xx", "b", "1 2 3")] + [("en", "a", "same same")] * 50
    docs = spark.createDataFrame([(*r, "t", 1) for r in rows], "lang string, source string, text string, term string, shard int").repartition(5)
    columns = ["lang", "source", "part", "item", "value", "rank"]
    expected = audit_by_force(rows, 10)
    assert sorted(map(tuple, source_audit.source_divergence(docs).select(columns).collect())) == expected
    monkeypatch.setattr(source_audit, "SHARD", 7)
    monkeypatch.setattr(source_audit, "HELD", 40)
    assert sorted(map(tuple, source_audit.source_divergence(docs).select(columns).collect())) == expected
    assert source_audit.source_divergence(docs.limit(0)).count() == 0


def test_shares_stay_exact_for_large_counts():
    counts, totals = np.array([0, 7, 3 * 10**14]), np.array([10**15] * 3)
    assert source_audit.shares(counts, totals, 1000).tolist() == [1 + 10**9 * (c + 2) // (10**15 + 2000) for c in counts.tolist()]


def features(text: str | None) -> tuple[int, list[int]]:
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").translate(LOWER))
    return len(words), [zlib.crc32(" ".join(words[i : i + n]).encode()) % 10000 for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def drawn_by_force(docs: list[tuple], target: list, percent: int) -> list[tuple]:
    found = [(i, *features(t)) for i, t in docs]
    s, t = Counter(b for *_, f in found for b in f), Counter(b for x in target for b in features(x)[1])
    all_s, all_t = s.total() + 10000, t.total() + 10000
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * all_s / ((s[b] + 1) * all_t)))
    rows = []
    for i, n, f in found:
        draw = int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[:8], 16)
        weight = sum(map(gain, f))
        rows.append((i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((draw + 0.5) / 2**32))), n))
    able = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0] is None, r[0] or 0))
    able, rest = able[: percent * len(able) // 100], able[percent * len(able) // 100 :]
    return sorted([(*r[:4], k + 1) for k, r in enumerate(able)] + [(*r[:4], None) for r in rest + [r for r in rows if r[4] < 20]], key=repr)


@pytest.mark.parametrize("percent", [0, 5, 100])
def test_draws_the_highest_scores(spark, odd_rows, percent):
    pick = random.Random(4)
    texts = [" ".join(pick.choice(["Alpha", "beta", "größe", "x9", "10%", "the"]) for _ in range(pick.randint(15, 80))) for _ in range(400)]
    rows = [(i, t) for i, t in enumerate(texts)] + [(r[0], r[1]) for r in odd_rows] + [(900, "w" * 5000 + " ab" * 30)] + [(7, texts[7])] * 30
    docs = spark.createDataFrame([(*r, 0, 0) for r in rows], "doc_id long, text string, rank int, weight int").repartition(6)
    target = ["Alpha beta the Alpha beta", None, "the größe"]
    found = resampling.resample(docs, spark.createDataFrame([(t,) for t in target], "text string"), percent=percent)
    assert found.columns == ["doc_id", "n_features", "weight", "score", "rank"]
    assert sorted(map(tuple, found.collect()), key=repr) == drawn_by_force(rows, target, percent)


def test_resampling_of_nothing(spark, no_docs, odd_docs):
    assert resampling.resample(no_docs, odd_docs).count() == 0
    assert resampling.resample(odd_docs, no_docs).count() == odd_docs.count()


def test_checksums_of_joined_words():
    texts = ["a bc  def", "", None, "ü" * 700 + " end", "one"]
    _, buckets, words = resampling.feature_buckets(pa.array(texts), resampling.Checksums())
    assert sorted(buckets.tolist()) == sorted(b for t in texts for b in features(t)[1]) and words.tolist() == [3, 0, 0, 2, 1]


def test_key_at_every_place(spark, monkeypatch):
    monkeypatch.setattr(resampling, "BLOCK", 10)
    pick = random.Random(8)
    rows = [(pick.randint(0, 5), pick.randint(0, 1), pick.randint(0, 3), n) for n in range(150)]
    keys = spark.createDataFrame(rows, "under long, unnamed long, id long, row long").repartition(4)
    for place in (1, 75, 150):
        assert resampling.key_at(keys, place) == sorted(rows)[place - 1]
