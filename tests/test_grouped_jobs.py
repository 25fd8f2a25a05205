"""Regressions for many groups, copies of files and held-out models against independent calculations."""

from __future__ import annotations

import os

import numpy as np

from tessera.operators.grouped_linear import grouped_least_squares
from tessera.plans.biopsies import biopsies, biopsy_holdout_report


def test_fits_that_are_not_unique_are_null(spark):
    # Made-up points: a line, a constant feature, too few points, and a gap.
    rows = [("line", float(i), 2.0 * i + 1) for i in range(4)] + [("flat", 0.1, float(i)) for i in range(5)] + [("one", 1.0, 1.0), ("line", None, 9.0)]
    found = grouped_least_squares(spark.createDataFrame(rows, "g string, x double, y double"), "g", ["x"], "y").collect()
    got = {(r.g, r.term): (r.n_rows, r.estimate and round(r.estimate, 9)) for r in found}
    assert got["line", "intercept"] == (4, 1.0) and got["line", "x"] == (4, 2.0)
    assert got["flat", "x"] == (5, None) and got["one", "intercept"] == (1, None)


def test_forest_and_tree_are_judged_on_the_same_samples(spark, tables_small):
    report = biopsy_holdout_report(spark, tables_small)
    forest, tree = report.summary.orderBy("model").collect()
    assert (forest.model, tree.model) == ("forest", "tree")
    assert forest.n_train == tree.n_train and forest.n_test == tree.n_test
    assert forest.n_train + forest.n_test == biopsies(spark, tables_small).count()
    held_out = report.scored.where("model = 'tree'").toPandas()
    # Both must do better than naming the commonest diagnosis every time.
    assert min(forest.accuracy, tree.accuracy) > held_out["diagnosis"].value_counts(normalize=True).max() + 0.05
    assert np.isclose(tree.accuracy, held_out["right"].mean()) and np.isclose(tree.error, 1 - tree.accuracy)
