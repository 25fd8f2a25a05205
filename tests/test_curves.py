"""Exact curves, running totals and the down-sampled ROC against brute force."""

from __future__ import annotations

import numpy as np
import pytest

from tessera.operators import curves
from tessera.operators.running import running_totals


def brute_auc(scores, labels) -> float:
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    wins = sum((p > q) + 0.5 * (p == q) for p in pos for q in neg)
    return wins / (len(pos) * len(neg))


@pytest.fixture(scope="module")
def scored(spark):
    rng = np.random.default_rng(7)
    # Made-up scores with many ties and repeated rows.
    s = np.round(rng.normal(size=400), 1)
    y = (rng.random(400) < 1 / (1 + np.exp(-2 * s))).astype(float)
    rows = [(float(a), float(b)) for a, b in zip(s, y)] + [(0.0, 1.0)] * 30
    return spark.createDataFrame(rows, "score double, label double"), rows


def test_running_totals_match_cumsum_over_many_ranges(spark):
    rng = np.random.default_rng(1)
    keys = rng.permutation(500).astype(float)
    vals = rng.integers(0, 10, 500)
    df = spark.createDataFrame([(float(k), int(v)) for k, v in zip(keys, vals)], "k double, v long")
    out = running_totals(df, "k", ["v"], descending=True, num_ranges=7).orderBy("rank").collect()
    order = np.argsort(-keys)
    assert [r["k"] for r in out] == list(keys[order])
    assert [r["cum_v"] for r in out] == list(np.cumsum(vals[order]))
    assert [r["rank"] for r in out] == list(range(500))
    assert [r["next_key"] for r in out[:-1]] == list(keys[order][1:]) and out[-1]["next_key"] is None


def test_exact_auc_equals_pairwise_share(spark, scored):
    df, rows = scored
    got = curves.auc(curves.Thresholds(df)).first()
    assert got["auc"] == pytest.approx(brute_auc([r[0] for r in rows], [r[1] for r in rows]), abs=1e-12)
    assert got["n_pos"] + got["n_neg"] == len(rows)


def test_roc_is_monotone_and_its_area_is_the_auc(spark, scored):
    df, _ = scored
    th = curves.Thresholds(df)
    roc = curves.roc_curve(th).orderBy("point").collect()
    fpr = np.array([r["fpr"] for r in roc])
    tpr = np.array([r["tpr"] for r in roc])
    assert (np.diff(fpr) >= 0).all() and (np.diff(tpr) >= 0).all()
    assert (fpr[0], tpr[0], fpr[-1], tpr[-1]) == (0.0, 0.0, 1.0, 1.0)
    area = float(np.sum(np.diff(fpr) * (tpr[1:] + tpr[:-1]) / 2))
    assert area == pytest.approx(curves.auc(th).first()["auc"], abs=1e-12)


def test_threshold_metrics_and_pr_curve_by_brute_force(spark, scored):
    df, rows = scored
    th = curves.Thresholds(df)
    metrics = {r["threshold"]: r for r in curves.threshold_metrics(th).collect()}
    total_pos = sum(1 for r in rows if r[1] == 1)
    for t, r in list(metrics.items())[:25]:
        tp = sum(1 for s, y in rows if s >= t and y == 1)
        fp = sum(1 for s, y in rows if s >= t and y == 0)
        assert r["precision"] == pytest.approx(tp / (tp + fp))
        assert r["recall"] == pytest.approx(tp / total_pos)
    pr = curves.pr_curve(th).orderBy("point").collect()
    assert pr[0]["recall"] == 0.0 and pr[0]["precision"] == pr[1]["precision"]
    assert pr[-1]["recall"] == pytest.approx(1.0)


def test_binned_roc_has_few_exact_points_and_a_close_area(spark):
    rng = np.random.default_rng(3)
    s = rng.normal(size=20000)
    y = (rng.random(20000) < 1 / (1 + np.exp(-s))).astype(float)
    df = spark.createDataFrame([(float(a), float(b)) for a, b in zip(s, y)], "score double, label double")
    th = curves.Thresholds(df)
    exact = curves.auc(th).first()["auc"]
    pts = curves.binned_roc(th, max_points=100).orderBy("point").collect()
    assert len(pts) <= 102
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    assert abs(pts[0]["auc"] - exact) < 0.005
    roc = {(r["fpr"], r["tpr"]) for r in curves.roc_curve(th).collect()}
    assert all((p["fpr"], p["tpr"]) in roc for p in pts)
