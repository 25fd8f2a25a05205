"""Trees: the exact stump against brute force, node tables against predictions, keyed splits."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_fold, keyed_side
from tessera.operators.trees import best_gini_split
from tessera.plans import fertility


def gini(ones, n):
    p = ones / n
    return 1 - p * p - (1 - p) * (1 - p)


def brute_stump(x, y):
    vals = sorted(set(x))
    n, ones = len(y), sum(y)
    best = None
    for a, b in zip(vals, vals[1:]):
        t = (a + b) / 2
        left = [yy for xx, yy in zip(x, y) if xx <= t]
        right = [yy for xx, yy in zip(x, y) if xx > t]
        g = gini(ones, n) - len(left) / n * gini(sum(left), len(left)) - len(right) / n * gini(sum(right), len(right))
        if g > 0 and (best is None or g > best[1] + 1e-15):
            best = (t, g, len(left))
    return best


def test_stump_matches_brute_force(spark):
    rng = np.random.default_rng(2)
    x = rng.integers(0, 12, 300).astype(float)
    y = (rng.random(300) < (x > 6) * 0.6 + 0.2).astype(int)
    df = spark.createDataFrame([(float(a), int(b)) for a, b in zip(x, y)], "x double, label int")
    got = best_gini_split(df, "x", "label").first()
    t, g, nl = brute_stump(list(x), list(y))
    assert got["threshold"] == t and got["left_n"] == nl and got["gain"] == pytest.approx(g)


def test_stump_without_a_useful_split(spark):
    df = spark.createDataFrame([(1.0, 1), (1.0, 0), (2.0, 1), (2.0, 0)], "x double, label int")
    got = best_gini_split(df, "x", "label").first()
    assert got["threshold"] is None and got["right_n"] == 0 and got["left_n"] == 4


def test_fertility_stump_on_table(spark, tables_small):
    got = fertility.fertility_stump(spark, tables_small).first()
    pdf = fertility.cases(spark, tables_small).where(F.col("spontaneous").isNotNull()).toPandas()
    t, g, nl = brute_stump(list(pdf["spontaneous"].astype(float)), list(pdf["label"].astype(int)))
    assert got["threshold"] == t and got["gain"] == pytest.approx(g)


def test_keyed_side_ignores_partitioning(spark):
    df = spark.range(5000).withColumnRenamed("id", "obs")
    a = df.select("obs", keyed_side(F.col("obs")).alias("side"), keyed_fold(F.col("obs")).alias("fold"))
    b = df.repartition(13).select("obs", keyed_side(F.col("obs")).alias("side"), keyed_fold(F.col("obs")).alias("fold"))
    assert sorted(a.collect()) == sorted(b.collect())
    share = a.where("side = 'train'").count() / 5000
    assert abs(share - 0.7) < 0.03
    assert abs(a.where("fold = 0").count() / 5000 - 0.5) < 0.03


def test_biopsy_tree_beats_the_majority_class(spark, tables_small):
    from tessera.plans import biopsies

    report = biopsies.biopsy_tree_report(spark, tables_small)
    s = report.summary.first()
    scored = report.scored.toPandas()
    majority = scored["label"].value_counts(normalize=True).max()
    assert s["accuracy"] >= majority - 1e-12
    assert s["n_classes"] == scored["diagnosis"].nunique()
    assert s["error"] == pytest.approx(1 - s["accuracy"])
    assert set(scored["prediction"]) <= set(range(s["n_classes"]))


def test_forest_scoring_marks_sides_and_averages_trees(spark, tables_small):
    report = fertility.fertility_forest_report(spark, tables_small, with_nodes=False)
    scored = fertility.fertility_forest_scoring(spark, tables_small).toPandas()
    assert scored["probability"].between(0, 1).all()
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1.0)).all()
    assert abs((scored["side"] == "test").mean() - 0.3) < 0.05
    s = report.summary.first()
    assert s["n_train"] + s["n_test"] == len(scored)


def test_biopsy_node_table_is_a_binary_tree(spark, tables_small):
    from tessera.plans import biopsies

    nodes = biopsies.biopsy_tree_nodes(spark, tables_small).collect()
    inner = [n for n in nodes if n["left_child"] >= 0]
    leaves = [n for n in nodes if n["left_child"] < 0]
    assert len(leaves) == len(inner) + 1
    assert all(n["feature"] in biopsies.MEASUREMENTS and n["threshold"] is not None for n in inner)
    assert max(n["depth"] for n in nodes) <= 5
