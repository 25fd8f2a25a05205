"""Reports of fitted models, compared with values worked out again from rows, centres and scores."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.plans import biopsies, credit


def distances(points: np.ndarray, centres: np.ndarray) -> np.ndarray:
    return ((points[:, None, :] - centres[None, :, :]) ** 2).sum(axis=2)


def pair_auc(score: np.ndarray, label: np.ndarray) -> float:
    """Share of positive and negative pairs in the right order, ties counting half."""
    diff = score[label == 1][:, None] - score[label == 0][None, :]
    return float((diff > 0).mean() + (diff == 0).mean() / 2)


def test_labels_are_ordered_by_count(spark, tables_tiny):
    counts = biopsies.biopsies(spark, tables_tiny).where("diagnosis IS NOT NULL").toPandas()["diagnosis"].value_counts()
    expected = [v for v, _ in sorted(counts.items(), key=lambda x: (-x[1], x[0]))]
    assert [r.diagnosis for r in biopsies.biopsy_label_order(spark, tables_tiny).orderBy("label").collect()] == expected


def test_a_tuning_result_is_the_mean_of_refitted_folds(spark, tables_tiny):
    rows = credit.complete(credit.applicants(spark, tables_tiny)).withColumn("fold", credit.keyed_fold(F.col("obs"), 2, 42))
    areas = []
    for fold in (0, 1):
        model = credit.staged_pipeline(reg=0.01, l1_ratio=0.1, unseen_features="keep", max_iter=10, tol=1e-6).fit(rows.where(F.col("fold") != fold))
        scored = model.transform(rows.where(F.col("fold") == fold)).select("label", credit.positive_probability().alias("score")).toPandas()
        areas.append(pair_auc(scored["score"].to_numpy(), scored["label"].to_numpy()))
    grid = credit.credit_cv_tuning(spark, tables_tiny).toPandas()
    (same,) = [r for r in grid.to_dict("records") if 0.01 in r.values() and 0.1 in r.values() and list(r.values()).index(0.01) < list(r.values()).index(0.1)]
    assert same["mean_auc"] == pytest.approx(np.mean(areas))


def test_credit_thresholds_follow_the_scores(spark, tables_tiny):
    report = credit.credit_risk_logistic_report(spark, tables_tiny)
    scored = report.scored.toPandas()
    for row in report.thresholds.collect()[::25]:
        hit = scored["score"] >= row.threshold
        assert row.precision == pytest.approx(scored["label"][hit].mean())
    area = report.weights.where("term = 'auc'").first().estimate
    assert area == pytest.approx(pair_auc(scored["score"].to_numpy(), scored["label"].to_numpy()))
