"""Elastic-net fits reach the minimiser of their stated objective.

The Spark fits are compared with brute-force NumPy solvers of the same
objective on the survey, vehicle and travel tables, and on a small made-up
table with a constant column.
"""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators.linear import coefficients, fit_linear, fit_logistic
from tessera.plans import credit, wellbeing
from tests.solvers import elastic_net_linear, elastic_net_logistic


def estimates(df) -> dict:
    return {r["term"]: r["estimate"] for r in df.collect()}


def check(found: dict, names: list, intercept: float, weights, rel=1e-3, zero_abs=1e-6):
    assert found["intercept"] == pytest.approx(intercept, rel=rel, abs=1e-6)
    for name, w in zip(names, weights):
        if w == 0:
            assert abs(found[name]) <= zero_abs, name
        else:
            assert found[name] == pytest.approx(w, rel=rel), name


def test_satisfaction_regression_is_the_minimiser(spark, tables_small):
    found = estimates(wellbeing.wellbeing_satisfaction_regression(spark, tables_small))
    rows = wellbeing.survey(spark, tables_small).select(*wellbeing.COLUMNS).toPandas()
    c, w = elastic_net_linear(rows[wellbeing.FEATURES].to_numpy(float), rows["satisfy"].to_numpy(float), 0.3, 0.8)
    check(found, wellbeing.FEATURES, c, w)


def test_residuals_are_label_minus_prediction(spark, tables_small):
    fit = wellbeing.satisfaction_fit(spark, tables_small)
    terms = estimates(fit.terms)
    rows = wellbeing.survey(spark, tables_small).toPandas()
    pred = terms["intercept"] + sum(terms[f] * rows[f] for f in wellbeing.FEATURES)
    got = fit.residuals.toPandas()
    assert len(got) == len(rows)
    assert np.allclose(np.sort(got["residual"].to_numpy()), np.sort((rows["satisfy"] - pred).to_numpy()), atol=1e-6)
    assert abs(got["residual"].mean()) < 1e-6


def test_staged_credit_model_is_the_minimiser(spark, tables_small):
    report = credit.credit_risk_staged_report(spark, tables_small, save=False)
    found = estimates(report.weights)
    scored = report.model.transform(credit.complete(credit.applicants(spark, tables_small)))
    pdf = scored.select(*credit.STAGED_FEATURES, "label").toPandas()
    c, w = elastic_net_logistic(pdf[credit.STAGED_FEATURES].to_numpy(float), pdf["label"].to_numpy(float), 0.3, 0.8)
    check(found, credit.STAGED_FEATURES, c, w)
    assert report.label_order[1] != report.label_order[0]


def test_feature_order_does_not_change_named_weights(spark, tables_small):
    stored = estimates(credit.credit_risk_logistic(spark, tables_small))
    staged = estimates(credit.credit_risk_staged_model(spark, tables_small))
    for name in credit.STAGED_FEATURES + ["intercept"]:
        assert stored[name] == pytest.approx(staged[name], rel=1e-4, abs=1e-7)
    assert 0.5 < stored["auc"] <= 1.0


def test_made_up_table_with_constant_and_repeated_rows(spark):
    # Made-up rows: a constant column, repeated rows and a null that is left out.
    rows = [(float(i % 7), 3.0, float((i * 13) % 11), 2.0 * (i % 7) - 0.5 * ((i * 13) % 11) + (i % 3)) for i in range(60)]
    rows += rows[:10] + [(None, 3.0, 1.0, 2.0)]
    df = spark.createDataFrame(rows, "a double, k double, b double, y double").na.drop()
    model = fit_linear(df, ["a", "k", "b"], "y", reg=0.05, l1_ratio=0.5)
    found = estimates(coefficients(spark, model, ["a", "k", "b"]))
    pdf = df.toPandas()
    c, w = elastic_net_linear(pdf[["a", "k", "b"]].to_numpy(), pdf["y"].to_numpy(), 0.05, 0.5)
    assert found["k"] == 0.0
    check(found, ["a", "k", "b"], c, w)
    labelled = df.withColumn("label", (F.col("y") > 3).cast("double"))
    lmodel = fit_logistic(labelled, ["a", "k", "b"], "label", reg=0.05, l1_ratio=0.5)
    lfound = estimates(coefficients(spark, lmodel, ["a", "k", "b"]))
    lpdf = labelled.toPandas()
    lc, lw = elastic_net_logistic(lpdf[["a", "k", "b"]].to_numpy(), lpdf["label"].to_numpy(), 0.05, 0.5)
    check(lfound, ["a", "k", "b"], lc, lw)
