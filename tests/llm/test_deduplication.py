"""Exact copies, near duplicates and repeated passages against brute force."""

from __future__ import annotations

import hashlib
from collections import Counter

import duckdb
import numpy as np
import pytest

from tessera.llm import components, exact_dedup, near_dedup, repeats
from tests.llm.conftest import COLUMNS, with_changes, words


@pytest.mark.parametrize("keep", ["smallest", "largest"])
def test_exact_copies_match_grouping_by_text(odd_docs, odd_rows, keep):
    rows = exact_dedup.exact_copies(odd_docs, keep=keep, runs=5, fan_in=2).collect()
    groups: dict[str, list] = {}
    for doc_id, text, *_ in odd_rows:
        groups.setdefault(text or "", []).append(doc_id)
    best = max if keep == "largest" else min
    expected = Counter()
    for text, ids in groups.items():
        known = [i for i in ids if i is not None]
        for i in ids:
            expected[(i, best(known) if known else None, len(ids), hashlib.sha256(text.encode()).hexdigest())] += 1
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in rows) == expected
    assert sum(r.kept for r in rows) == len(groups)


def test_exact_copies_match_their_sql(spark, tables_small):
    con = duckdb.connect()
    con.sql(f"CREATE VIEW documents AS SELECT * FROM '{tables_small}/documents.parquet'")
    expected = con.sql(exact_dedup.EXACT_COPIES_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.exact_copy_groups(spark, tables_small).collect())) == sorted(expected)


def test_dropping_copies_keeps_columns_and_one_row_of_each_text(odd_docs, odd_rows, no_docs):
    kept = exact_dedup.drop_exact_copies(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r.text or "" for r in kept.collect()) == sorted({t or "" for _, t, *_ in odd_rows})
    assert exact_dedup.drop_exact_copies(no_docs).count() == 0


def test_near_duplicates_group_alike_texts_only(odd_docs, no_docs):
    rows = near_dedup.near_duplicates(odd_docs).collect()
    group = {r.doc_id: r.group_id for r in rows if r.doc_id not in (None, 5)}
    assert group[1] == group[2] == group[3] == group[4] == 1
    assert group[6] == group[7] == 6
    assert len({group[i] for i in (1, 6, 8, 9, 10, 11)}) == 6
    assert len(rows) == odd_docs.count() and sum(r.kept for r in rows) == len({(r.group_id, r.group_size, r.text_sha256 if r.group_id in (None, 5) else "") for r in rows})
    assert near_dedup.near_duplicates(no_docs).count() == 0


def test_variants_of_one_text_stay_together_and_others_apart(spark):
    """Sixty variants with one changed word each, beside texts that share only their first half."""
    base, head = words(50, 200), words(51, 60)
    variants = [" ".join("new" if i == 3 * v else w for i, w in enumerate(base.split(" "))) for v in range(60)]
    others = [f"{head} {words(100 + i, 60)}" for i in range(40)]
    rows = [(i, t, "a", i, "", "") for i, t in enumerate(variants + others)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.group_id for r in found if r.doc_id < 60} == {0}
    assert all(r.group_size == 1 for r in found if r.doc_id >= 60)


def test_pairs_within_a_family_on_one_template_are_found(spark):
    """Sixty texts share a long passage, which alone makes no two alike; every two also share most of their own part."""
    shared = words(60, 300)
    texts = [f"{shared} {own}" for own in (words(200 + i, 30) for i in range(30)) for own in (own, with_changes(own, 7))]
    rows = [(i, t, "a", i, "", "") for i, t in enumerate(texts)]
    found = near_dedup.near_duplicates(spark.createDataFrame(rows, COLUMNS)).collect()
    assert {r.doc_id: r.group_id for r in found} == {i: i - i % 2 for i in range(60)}


def test_groups_of_edited_templates_match_all_pairs(spark):
    """Texts with one to seven changed words each, often the same ones: some pairs are alike, more are not."""
    rng = np.random.default_rng(5)
    texts = []
    for template in (words(70, 150).split(" "), words(71, 120).split(" ")):
        for edits in rng.integers(1, 8, 60):
            text = list(template)
            for at in rng.integers(0, 15, edits) * 8:
                text[at] = f"w{rng.integers(3)}"
            texts.append(" ".join(text))
    docs = spark.createDataFrame([(i, t, "a", i, "", "") for i, t in enumerate(texts)], COLUMNS)

    rarity, hashes = near_dedup.corpus_rarity(docs), near_dedup.WordHashes()
    sets = [(grams, rarity.weights(grams, times)) for grams, times in (near_dedup.shingles(t, hashes) for t in texts)]
    group, apart = list(range(len(texts))), 0
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            distance = sum(a[1]) + sum(b[1]) - 2 * sum(np.minimum(a[1][np.isin(a[0], b[0])], b[1][np.isin(b[0], a[0])]))
            places = np.unpackbits((rarity.outline(a[0]) ^ rarity.outline(b[0])).view(np.uint8)).reshape(near_dedup.LEVELS, -1).sum(axis=1)
            assert places @ (1 + np.arange(near_dedup.LEVELS) / near_dedup.LEVELS) <= distance + 1e-3
            if near_dedup.similarity(a, b) >= 0.8:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
            else:
                apart += 1
    assert apart > 1000 and 2 < len(set(group)) < len(texts) - 20
    assert {r.doc_id: r.group_id for r in near_dedup.near_duplicates(docs).collect()} == dict(enumerate(group))


@pytest.mark.parametrize("start", ["\u4e00", "\u3041", "\u0e01"])
def test_edited_copies_are_alike_without_spaces_between_words(start):
    """Made-up rows of Chinese, Japanese and Thai characters, one of which is replaced in the copy."""
    text = "".join(chr(ord(start) + (i * i + i // 7) % 45) for i in range(300))
    a, b = (near_dedup.shingles(t, near_dedup.WordHashes()) for t in (text, text[:150] + "x" + text[151:]))
    assert near_dedup.similarity(a, b) > 0.9


def test_samples_agree_as_often_as_sets_are_alike():
    hashes = near_dedup.WordHashes()
    rarity = near_dedup.Rarity(np.zeros(2**near_dedup.COUNT_BITS), 10)
    agree, alike = [], []
    for seed in range(60):
        text = words(seed, 400)
        a, b = (near_dedup.shingles(t, hashes) for t in (text, with_changes(text, 20)))
        a, b = ((g, rarity.weights(g, n)) for g, n in (a, b))
        agree.append(np.mean(near_dedup.weighted_samples(*a) == near_dedup.weighted_samples(*b)))
        alike.append(near_dedup.similarity(a, b))
    assert abs(np.mean(agree) - np.mean(alike)) < 0.03


def test_components_of_chains_stars_and_rings(spark):
    links = [(i, i + 1) for i in range(20)] + [(100, i) for i in range(101, 120)] + [(201, 200), (202, 201), (200, 202), (7, 3)]
    rows = components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    assert {r.node: r.component for r in rows} == {**dict.fromkeys(range(21), 0), **dict.fromkeys(range(100, 120), 100), **dict.fromkeys((200, 201, 202), 200)}
    assert len(rows) == 44


def without_repeats(texts: list[bytes], length: int) -> list[tuple]:
    seen = Counter(t[i : i + length] for t in texts for i in range(len(t) - length + 1))
    out = []
    for t in texts:
        gone = np.zeros(len(t), bool)
        for i in range(len(t) - length + 1):
            if seen[t[i : i + length]] > 1:
                gone[i : i + length] = True
        starts = np.diff(np.r_[0, gone.astype(int)]) == 1
        out.append((len(t), int(gone.sum()), int(starts.sum()), hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest()))
    return out


@pytest.mark.parametrize("bucket_limit", [20_000, 1])
def test_repeated_passages_match_brute_force(spark, bucket_limit):
    """Passages just under, at and over the length, inside one text and across texts, and a text of one repeated line."""
    passage, texts = words(9, 80)[:400], [words(20 + i, 120) for i in range(6)]
    texts = [
        texts[0] + passage, passage[:-1] + texts[1], passage + texts[2], texts[3] + passage[1:] + texts[4], "the same line\n" * 60,
        passage + passage, texts[5], texts[5], "é" * 300, None, "", texts[0][50:500],
    ]
    rows = [(i, t, "a", i, "", "") for i, t in enumerate(texts)]
    docs, cut = repeats.remove_repeats(spark.createDataFrame(rows, COLUMNS), length=400, bucket_limit=bucket_limit)
    found = {bytes(r.digest): r for r in cut.collect()}
    expected = without_repeats([(t or "").encode() for t in texts], 400)
    for r in docs.collect():
        n, lost, spans, kept = expected[r.doc_id]
        hit = found.get(bytes(r.digest))
        got = (sum(s.until - s.since for s in hit.spans), len(hit.spans), hashlib.sha256(hit.kept).hexdigest()) if hit else (0, 0, bytes(r.digest).hex())
        assert (r.n_bytes, *got) == (n, lost, spans, kept), r.doc_id


def test_repeats_of_odd_and_empty_tables(odd_docs, no_docs):
    docs, cut = repeats.remove_repeats(odd_docs)
    assert docs.count() == odd_docs.count() and all(len(r.kept) < 300_000 for r in cut.collect())
    docs, cut = repeats.remove_repeats(no_docs)
    assert docs.count() == cut.count() == 0


def test_long_texts_are_hashed_and_sampled_in_pieces(monkeypatch):
    raw = np.random.default_rng(1).integers(97, 100, 5000).astype(np.uint8)
    raw[3000:3600] = raw[100:700]
    whole = repeats.sample_positions(raw, 40)
    monkeypatch.setattr(repeats, "PIECE", 64)
    assert (repeats.sample_positions(raw, 40) == whole).all()
    hashes = repeats.string_hashes(raw, np.arange(len(raw) - 39), 40)
    assert (hashes[3000:3561] == hashes[100:661]).all() and len(set(hashes.tolist())) == len({raw[i : i + 40].tobytes() for i in range(len(raw) - 39)})
