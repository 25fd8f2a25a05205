"""Matched-set regression, out-of-bag scores, cluster numbers and neighbours against plain calculations.  Rows are made up for the tests."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.cluster_choice import compare_cluster_counts
from tessera.operators.matched import matched_logistic, set_sums
from tessera.operators.trees import bootstrap_draws, out_of_bag_scores


def likelihood(sets: dict, b) -> float:
    """The likelihood with every choice of as many rows as there are cases written out."""
    total = 0.0
    for rows in sets.values():
        m = sum(c for c, _ in rows)
        score = [float(np.dot(b, x)) for _, x in rows]
        total += sum(s for s, (c, _) in zip(score, rows) if c) - math.log(sum(math.exp(sum(s)) for s in itertools.combinations(score, m)))
    return total


def test_set_sums_equal_writing_out_all_choices():
    pick = np.random.default_rng(1)
    x, b = pick.normal(size=(3, 7, 2)), np.array([0.7, -1.2])
    for cases in (1, 3, 6):
        value, slope, bend = set_sums(x, cases, b)
        for i in range(3):
            of = lambda w: likelihood({0: [(j < cases, r) for j, r in enumerate(x[i])]}, w)
            assert value[i] == pytest.approx(of(b))
            for f, step in enumerate(np.eye(2) * 1e-4):
                assert slope[i, f] == pytest.approx((of(b + step) - of(b - step)) / 2e-4, abs=1e-6)
                assert -bend[i, f, f] == pytest.approx((of(b + step) + of(b - step) - 2 * of(b)) / 1e-8, rel=1e-3, abs=1e-5)


def test_matched_regression_finds_the_maximum(spark):
    pick = random.Random(2)
    sets = {s: [(int(pick.random() < 0.4), (pick.randint(0, 4) + 1000 * s, pick.randint(0, 2))) for _ in range(pick.randint(1, 6))] for s in range(150)}
    table = lambda rows: spark.createDataFrame([(s, c, *x) for s, held in rows.items() for c, x in held], "s long, c int, a long, b long")
    found = {r.term: r for r in matched_logistic(table(sets), "s", "c", ["a", "b"]).collect()}
    at = np.array([found[t].estimate for t in "ab"])
    near = {s: [(c, (x[0] - 1000 * s, x[1])) for c, x in rows] for s, rows in sets.items()}
    assert all(likelihood(near, at) >= likelihood(near, at + step) for step in ([1e-3, 0], [-1e-3, 0], [0, 1e-3], [0, -1e-3]))
    bend = -(likelihood(near, at + [1e-3, 0]) + likelihood(near, at - [1e-3, 0]) - 2 * likelihood(near, at)) / 1e-6
    assert found["a"].std_error >= 0.99 / math.sqrt(bend)
    # No single finite maximum: cases always higher, one feature following from another, nothing that differs within sets.
    apart = {s: [(1, (5, s % 3)), (0, (1, (s + 1) % 3)), (0, (2, s % 3))] for s in range(30)}
    double = {s: [(c, (x[1], 2 * x[1])) for c, x in rows] for s, rows in sets.items()}
    flat = {s: [(c, (s, x[1])) for c, x in rows] for s, rows in sets.items()}
    for rows in (apart, double, flat, {1: [(1, (1, 2))]}):
        assert [tuple(r)[1:] for r in matched_logistic(table(rows), "s", "c", ["a", "b"]).collect()] == [(None, None)] * 2


def test_out_of_bag_trees_never_saw_the_row(spark):
    pick = random.Random(3)
    rows = [(n, float(pick.random() < 0.2 + 0.6 * (n % 5 > 2)), n % 5, pick.randint(0, 9)) for n in range(600)]
    table = spark.createDataFrame(rows + rows[:100], "n long, label double, x int, noise int")
    found = out_of_bag_scores(table, ["x", "noise"]).collect()
    assert len(found) == 700 and all((r.probability is None) == (not r.left_out) for r in found)
    again = out_of_bag_scores(table.repartition(7), ["x", "noise"]).select("n", "left_out").collect()
    assert sorted((r.n, r.left_out) for r in found) == sorted(map(tuple, again))
    assert np.mean([len(r.left_out) for r in found]) / 10 == pytest.approx(math.exp(-1), abs=0.03)
    assert np.mean([(r.probability > 0.5) == r.label for r in found if r.left_out]) > 0.7
    equal: dict = {}
    for r in found:
        equal.setdefault((r.x, r.noise, tuple(r.left_out)), set()).add(r.probability)
    assert all(len(p) == 1 for p in equal.values())


def test_bootstrap_draws_are_poisson(spark):
    counts = spark.range(20_000).select(bootstrap_draws(F.col("id").cast("string"), 3).alias("d")).groupBy("d").count().collect()
    for r in counts:
        if r.d < 4:
            assert r["count"] / 20_000 == pytest.approx(math.exp(-1) / math.factorial(r.d), abs=0.015)


def test_silhouettes_equal_those_of_all_pairs(spark):
    pick = np.random.default_rng(4)
    x = np.concatenate([pick.normal(c, 1.5, (40, 2)).round() for c in ((0, 0), (12, 3), (5, 20))])
    table = spark.createDataFrame(x.tolist(), "a double, b double")
    found = compare_cluster_counts(table, ["a", "b"], range(2, 7)).collect()
    off = ((x[:, None] - x[None]) ** 2).sum(axis=2)
    for r in found:
        to = ((x[:, None] - np.array(r.centres)[None]) ** 2).sum(axis=2)
        at = to.argmin(axis=1)
        assert r.cost == pytest.approx(to.min(axis=1).sum()) and len(set(at)) == r.k
        assert all(np.allclose(x[at == c].mean(axis=0), r.centres[c], rtol=1e-4) for c in range(r.k))
        scores = []
        for i in range(len(x)):
            own = at == at[i]
            if own.sum() == 1:
                scores.append(0.0)
                continue
            a = off[i, own].sum() / (own.sum() - 1)
            b = min(off[i, at == c].mean() for c in range(r.k) if c != at[i])
            scores.append((b - a) / max(a, b) if max(a, b) else 0.0)
        assert r.silhouette == pytest.approx(np.mean(scores))
    assert [r.k for r in found if r.is_best] == [3] and all(a.cost >= b.cost for a, b in zip(found, found[1:]))
    assert [r.k for r in compare_cluster_counts(table.limit(1).union(table.limit(1)).union(table.orderBy(F.desc("a")).limit(1)), ["a", "b"]).collect()] == [2]
