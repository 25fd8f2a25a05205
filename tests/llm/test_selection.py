"""Fingerprints, mixtures, list joins and toxicity."""

from __future__ import annotations

import datetime as dt
import random
import re

import pytest
from pyspark.sql import functions as F

from tessera.llm import exact_dedup, fingerprints, mixing, near_dedup, toxicity, url_lists
from tessera.llm.frames import as_uri
from tests.llm.conftest import words


def test_prints_are_the_rightmost_smallest_of_each_window(spark, odd_docs):
    gram, window = 4, 5
    out = fingerprints.winnow(odd_docs, {"prints": "text"}, gram, window).where("source = 'a' AND doc_id IN (1, 4)").collect()
    for row in out:
        units = row.text.lower().split()
        table = spark.createDataFrame([(i, *units[i : i + gram]) for i in range(len(units) - gram + 1)], "i int, a string, b string, c string, d string")
        hashes = [r.h for r in table.select("i", F.xxhash64("a", "b", "c", "d").alias("h")).orderBy("i").collect()]
        rank = [(h >> 32) & 0xFFFFFFFF for h in hashes]
        kept = {min(range(s, s + window), key=lambda p: (rank[p], -p)) for s in range(len(rank) - window + 1)}
        assert [(p.position, p.hash) for p in row.prints] == [(p, hashes[p]) for p in sorted(kept)]


def test_shared_passages_share_a_print(spark, no_docs):
    passage = words(7, 8)
    rows = [(i, f"{words(10 + i, 40 + i)} {passage} {words(50 + i, 30)}") for i in range(30)]
    out = fingerprints.winnow(spark.createDataFrame(rows, "doc_id long, text string"), {"p": "text"}).collect()
    prints = [{p.hash for p in r.p} for r in out]
    assert all(prints[0] & other for other in prints)
    assert fingerprints.winnow(no_docs, {"p": "text"}).count() == 0


def test_odd_texts_have_prints_and_likeness(odd_docs):
    out = fingerprints.winnow(odd_docs, {"p": "text", "q": "text"}).select("doc_id", F.size("p").alias("n"), fingerprints.likeness(F.col("p"), F.col("q")).alias("same"))
    rows = {r.doc_id: r for r in out.collect()}
    assert all(r.same == 1 for r in rows.values())
    assert rows[6].n == rows[7].n == rows[8].n == 0 and rows[9].n == 1 and rows[11].n > 5000


def shares(sizes: dict, weights: dict, budget: float, most: float) -> dict:
    """Share out by weight, again and again, until no source is above its most."""
    target, open_ = {}, set(sizes)
    while open_:
        left = budget - sum(target.values())
        level = left / sum(weights[s] for s in open_)
        full = {s for s in open_ if weights[s] * level > most * sizes[s]}
        if not full:
            return target | {s: weights[s] * level for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
    return target


def test_mixture_meets_its_targets(odd_docs, odd_rows, no_docs):
    mixed, (size, total, target, taken) = mixing.mix_sources(odd_docs, ranges=4)
    rows = mixed.select("doc_id", "source", *(F.col(c).alias(n) for c, n in ((size, "n"), (total, "total"), (target, "target"), (taken, "taken")))).collect()
    sizes: dict = {}
    for _, text, source, *_ in odd_rows:
        sizes[source] = sizes.get(source, 0) + len(re.findall(r"[^\x20\x09-\x0D]+", text or ""))
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    expected = shares(sizes, {s: (3, 1, 2)[i % 3] for i, s in enumerate(order)}, 1.5 * sum(sizes.values()), 2)
    for source in sizes:
        own = [r for r in rows if r.source == source]
        assert own[0].total == sizes[source] and own[0].target == pytest.approx(expected[source])
        assert sum(r.taken for r in own) == pytest.approx(expected[source], abs=0.51)
    assert all(0 <= r.taken <= 2 * r.n for r in rows) and len(rows) == len(odd_rows)
    assert mixing.mix_sources(no_docs)[0].count() == 0


def test_mixed_corpus_holds_the_words_it_takes(odd_docs):
    mixed, added = mixing.mix_sources(odd_docs)
    corpus = mixing.mixed_corpus(odd_docs)
    assert corpus.columns == odd_docs.columns
    assert sum(len(re.findall(r"[^\x20\x09-\x0D]+", r.text)) for r in corpus.collect()) == mixed.agg(F.sum(added[-1])).first()[0]


def test_captures_are_judged_by_the_lists_of_their_day(spark):
    """Random list histories and captures against a replay of each history."""
    pick, day = random.Random(4), lambda n: dt.date(2026, 1, 1) + dt.timedelta(days=n)
    hosts = ["a.com", "x.a.com", "b.org", "deep.er.b.org", "c.net"]
    entries = [(pick.choice("pq"), pick.choice(hosts[:3]), day(pick.randint(0, 30)), pick.random() < 0.6) for _ in range(40)]
    captures = [(i, f"https://me@{pick.choice(hosts).upper()}:80/p?q", dt.datetime.combine(day(pick.randint(0, 35)), dt.time(23, 59)), "own") for i in range(200)]
    captures += [(900, None, captures[0][2], "own"), (901, "no address", captures[0][2], "own"), (902, captures[0][1], None, "own")]
    rows = url_lists.judge_captures(
        spark.createDataFrame(captures, "id int, url string, fetched_at timestamp, domain string"),
        spark.createDataFrame(entries, "list string, domain string, day date, listed boolean"),
    ).collect()
    assert len(rows) == len(captures)
    for r in rows:
        expected = set()
        for name in "pq":
            for domain in hosts[:3]:
                past = [(d, on) for l, h, d, on in entries if (l, h) == (name, domain) and r.fetch_day and d <= r.fetch_day]
                if r.host and f".{r.host}".endswith(f".{domain}") and past and max(past)[1]:
                    expected.add(name)
        assert set(r.lists) == expected and r.listed == bool(expected) and r.domain == "own"


@pytest.fixture(scope="module")
def rude_docs(spark):
    """Made-up texts; a third use one of two invented slurs, with endings, in place of a word."""
    rows = []
    for i in range(900):
        text = words(1000 + i, 40).split(" ")
        if i % 3 == 0:
            text[i % 40] = ("zornk", "quibb")[i % 2] + words(i, 1)[:2]
        rows.append((i, " ".join(text), int(i % 3 == 0)))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int")


def test_toxicity_finds_words_it_learnt_in_held_out_texts(rude_docs):
    model = toxicity.fit_from_tables(rude_docs.drop("toxic"), rude_docs.select("doc_id", "toxic"))
    scored, score = model.score(rude_docs)
    rows = scored.where(toxicity.held_out(F.col("doc_id"))).select("toxic", F.col(score).alias("score")).collect()
    right = sum((r.score >= 0.7) == bool(r.toxic) for r in rows)
    assert len(rows) > 200 and right / len(rows) > 0.95


def test_toxicity_of_odd_and_empty_tables(spark, odd_docs, no_docs, rude_docs):
    labels = rude_docs.select("doc_id", "toxic")
    nothing = labels.where("false")
    assert toxicity.drop_toxic(odd_docs, nothing).count() == odd_docs.count()
    assert toxicity.drop_toxic(no_docs, labels).count() == 0
    scored, score = toxicity.fit_toxicity(rude_docs.selectExpr("text", "toxic AS label")).score(odd_docs)
    assert scored.where(F.col(score).between(0, 1)).count() == odd_docs.count()


def test_columns_named_like_inner_ones_do_no_harm(spark, odd_rows):
    names = ["target", "source_size", "_source", "_place", "_lost_id", "_lost_text", "look_host", "look_day", "look_lists", "kept", "n"]
    rows = [(i, t, s, *range(len(names))) for i, t, s, *_ in odd_rows]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, " + ", ".join(f"{n} int" for n in names))
    assert mixing.mixed_corpus(docs).columns == docs.columns and mixing.mixed_corpus(docs).count() > 0
    different = len({t or "" for _, t, *_ in rows})
    assert exact_dedup.drop_exact_copies(docs).count() == different
    assert near_dedup.drop_near_duplicates(docs).columns == docs.columns
    captures = docs.withColumn("url", F.lit("http://a.example/x")).withColumn("fetched_at", F.lit(dt.datetime(2024, 1, 5)))
    entries = spark.createDataFrame([("ads", "example", dt.date(2024, 1, 1), True)], "list string, domain string, day date, listed boolean")
    assert {tuple(r.lists) for r in url_lists.judge_captures(captures, entries).collect()} == {("ads",)}


def test_bare_folders_are_in_the_store_that_spark_uses(spark):
    assert as_uri(spark, "/some/folder") == "file:///some/folder" and as_uri(spark, "file:/some/folder") == "file:///some/folder"
