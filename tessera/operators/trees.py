"""Decision trees, random forests and their structure tables.

The estimators are Spark MLlib's (distributed, binned split search).  The
structure of a fitted tree is read from the model's own saved form: a fitted
model written with ``model.write()`` stores its nodes as a Parquet table,
which is read back here as a DataFrame.  The node table is bounded by the
model size (at most 2^(depth+1) - 1 nodes per tree), never by the data.

:func:`best_gini_split` is an exact depth-one split search written as a
DataFrame job, used where every candidate threshold must be tried.
"""

from __future__ import annotations

import math
from concurrent.futures import ThreadPoolExecutor
from typing import Sequence

from pyspark import inheritable_thread_target
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    RandomForestClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import DecisionTreeRegressionModel, DecisionTreeRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import key_fraction
from tessera.operators.encoding import assembler
from tessera.operators.running import running_totals
from tessera.session import cut_lineage, remove_own_folder, work_path


def tree_classifier(label: str = "label", max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeClassifier:
    """Gini classification tree, by default at most 5 levels deep with 32 candidate bins per feature."""
    return DecisionTreeClassifier(
        labelCol=label, featuresCol="features", impurity="gini", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )


def tree_regressor(label: str = "label", max_depth: int = 5, max_bins: int = 32, seed: int = 42) -> DecisionTreeRegressor:
    """Variance regression tree, by default at most 5 levels deep with 32 candidate bins per feature."""
    return DecisionTreeRegressor(
        labelCol=label, featuresCol="features", impurity="variance", maxDepth=max_depth, maxBins=max_bins, seed=seed
    )


def forest_classifier(
    label: str = "label", num_trees: int = 10, max_depth: int = 5, max_bins: int = 32, seed: int = 42
) -> RandomForestClassifier:
    """Random forest of bootstrapped Gini trees whose class shares are averaged."""
    return RandomForestClassifier(
        labelCol=label,
        featuresCol="features",
        numTrees=num_trees,
        maxDepth=max_depth,
        maxBins=max_bins,
        impurity="gini",
        bootstrap=True,
        seed=seed,
    )


def fit_with_features(df: DataFrame, features: Sequence[str], estimator) -> PipelineModel:
    """Assemble ``features`` into a vector and fit ``estimator``."""
    return Pipeline(stages=[assembler(features), estimator]).fit(df)


def bootstrap_draws(row: Column, tree: int, seed: int = 42) -> Column:
    """How often a bootstrap sample as large as the table holds a row: Poisson with mean 1, fixed by ``row``, tree and seed."""
    fraction = key_fraction(F.concat_ws(":", F.lit(tree), row), seed)
    share, below, draws = math.exp(-1), 0.0, F.lit(0)
    for k in range(1, 12):
        below += share
        share /= k
        draws = draws + (fraction >= below).cast("int")
    return draws


def out_of_bag_scores(
    rows: DataFrame, features: Sequence[str], label: str = "label", num_trees: int = 10, max_depth: int = 5, seed: int = 42
) -> DataFrame:
    """Fit a forest and score each of its own training rows with the trees that never saw it.

    Returns ``rows`` with ``left_out``, the numbers of the trees whose sample
    lacks the row, and ``probability`` of label 1, the mean of those trees'
    leaf shares (null without such a tree).  What a tree's sample holds follows
    from the row's content and its number among exact copies, so any run on any
    partitioning draws the same samples, and copies are drawn separately.
    """
    columns = rows.columns
    copies = rows.groupBy(*columns).agg(F.count(F.lit(1)).alias("_copies"))
    numbered = copies.withColumn("_copy", F.explode(F.sequence(F.lit(1).cast("long"), "_copies"))).drop("_copies")
    name = F.to_json(F.struct(*columns, "_copy"))
    draws = [bootstrap_draws(name, tree, seed).alias(f"_draws{tree}") for tree in range(num_trees)]
    sampled = cut_lineage(assembler(features).transform(numbered).select("*", *draws))

    def fit(tree: int):
        # One tree of a random forest: half of the features (their root, rounded up) are tried at each split.
        single = forest_classifier(label, 1, max_depth, seed=seed + tree).setBootstrap(False).setFeatureSubsetStrategy("sqrt")
        return single.setWeightCol(f"_draws{tree}").fit(sampled.where(F.col(f"_draws{tree}") > 0))

    with ThreadPoolExecutor(4) as pool:
        models = list(pool.map(inheritable_thread_target(rows.sparkSession)(fit), range(num_trees)))
    scored = sampled
    for tree, model in enumerate(models):
        model.setProbabilityCol("_shares").setRawPredictionCol("").setPredictionCol("")
        share = F.when(F.col(f"_draws{tree}") == 0, vector_to_array("_shares")[1])
        scored = model.transform(scored).withColumn(f"_share{tree}", share).drop("_shares")
    left_out = F.filter(F.array(*[F.when(F.col(f"_draws{t}") == 0, F.lit(t)) for t in range(num_trees)]), lambda t: t.isNotNull())
    shares = F.filter(F.array(*[F.col(f"_share{t}") for t in range(num_trees)]), lambda s: s.isNotNull())
    mean = F.try_divide(F.aggregate(shares, F.lit(0.0), lambda a, b: a + b), F.size(shares))
    return scored.select(*columns, left_out.alias("left_out"), mean.alias("probability"))


def _tree_model(model):
    fitted = model.stages[-1] if isinstance(model, PipelineModel) else model
    kinds = (DecisionTreeClassificationModel, DecisionTreeRegressionModel, RandomForestClassificationModel)
    if not isinstance(fitted, kinds):
        raise TypeError("expected a decision tree or random forest model")
    return fitted


def tree_summary(spark: SparkSession, model) -> DataFrame:
    """``tree``, ``depth``, ``num_nodes`` for a tree (one row) or each tree of a forest."""
    fitted = _tree_model(model)
    trees = fitted.trees if isinstance(fitted, RandomForestClassificationModel) else [fitted]
    rows = [(i, int(t.depth), int(t.numNodes)) for i, t in enumerate(trees)]
    return spark.createDataFrame(rows, "tree int, depth int, num_nodes int")


def feature_importance(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """``feature``, ``importance``: each feature's share of the impurity reduction (sums to 1)."""
    fitted = _tree_model(model)
    values = fitted.featureImportances.toArray()
    rows = [(name, float(values[i])) for i, name in enumerate(feature_names)]
    return spark.createDataFrame(rows, "feature string, importance double")


def tree_nodes(spark: SparkSession, model, feature_names: Sequence[str]) -> DataFrame:
    """The split rules and leaf values of a tree or forest as a table.

    One row per node: ``tree``, ``node`` (pre-order id), ``depth``,
    ``left_child``, ``right_child`` (-1 at a leaf), ``feature`` (name, null at
    a leaf), ``threshold`` (rows with feature <= threshold go left),
    ``categories`` (for a categorical split), ``prediction``, ``impurity``,
    ``gain`` and ``n`` (training rows that reached the node).  The model is
    written below the shared work folder and its node table read back.
    """
    fitted = _tree_model(model)
    path = work_path(spark, "tree-nodes", unique=True)
    fitted.write().save(path)
    data = spark.read.parquet(f"{path}/data")
    if "treeID" in data.columns:
        data = data.select(F.col("treeID").alias("tree"), "nodeData.*")
    else:
        data = data.select(F.lit(0).alias("tree"), "*")
    nodes = data.select(
        "tree", "id", "prediction", "impurity", "rawCount", "gain", "leftChild", "rightChild",
        "split.featureIndex", "split.leftCategoriesOrThreshold", "split.numCategories",
    ).collect()
    remove_own_folder(spark, path)
    by_tree: dict[int, dict[int, object]] = {}
    for r in nodes:
        by_tree.setdefault(r["tree"], {})[r["id"]] = r
    rows = []
    for tree, table in sorted(by_tree.items()):
        depth = {0: 0}
        for node_id in sorted(table):
            r = table[node_id]
            for child in (r["leftChild"], r["rightChild"]):
                if child is not None and child >= 0:
                    depth[child] = depth.get(node_id, 0) + 1
        for node_id in sorted(table):
            r = table[node_id]
            leaf = r["leftChild"] is None or r["leftChild"] < 0
            continuous = r["numCategories"] is not None and r["numCategories"] < 0
            values = list(r["leftCategoriesOrThreshold"] or [])
            rows.append(
                (
                    int(tree), int(node_id), int(depth.get(node_id, 0)),
                    int(r["leftChild"]), int(r["rightChild"]),
                    None if leaf else feature_names[r["featureIndex"]],
                    float(values[0]) if (not leaf and continuous and values) else None,
                    None if (leaf or continuous) else [float(v) for v in values],
                    float(r["prediction"]), float(r["impurity"]),
                    None if leaf else float(r["gain"]), int(r["rawCount"]),
                )
            )
    schema = (
        "tree int, node int, depth int, left_child int, right_child int, feature string, threshold double, "
        "categories array<double>, prediction double, impurity double, gain double, n bigint"
    )
    return spark.createDataFrame(rows, schema)


def best_gini_split(df: DataFrame, feature: str, label: str) -> DataFrame:
    """The exact best depth-one Gini split of a 0/1 ``label`` on one numeric feature.

    Candidate thresholds are the midpoints between adjacent distinct feature
    values; every one is tried.  Rows are first counted per distinct value
    (one row per value, so a heavily repeated value costs nothing), then
    running totals in value order give the left side of every candidate.  The
    gain is parent Gini impurity minus the row-weighted child impurities; the
    highest gain wins, ties to the lower threshold.  Output one row:
    ``threshold``, ``left_n``, ``right_n``, ``left_share``, ``right_share``
    (share of label 1 on each side) and ``gain``.  When no split has a
    positive gain the threshold is null and every row is on the left.
    """
    y = F.col(label).cast("double")
    counts = cut_lineage(
        df.groupBy(F.col(feature).cast("double").alias("value")).agg(
            F.count(F.lit(1)).alias("n"), F.sum(F.when(y == 1.0, 1).otherwise(0)).cast("long").alias("n1")
        )
    )
    totals = counts.agg(F.sum("n"), F.sum("n1")).first()
    total_n, total_1 = int(totals[0] or 0), int(totals[1] or 0)
    spark = df.sparkSession
    schema = "threshold double, left_n bigint, right_n bigint, left_share double, right_share double, gain double"
    if total_n == 0:
        return spark.createDataFrame([], schema)

    def gini(ones, n):
        # Gini impurity of a two-class node with ``ones`` of ``n`` rows in class 1.
        p = ones / n
        return 1.0 - p * p - (1.0 - p) * (1.0 - p)

    run = running_totals(counts, "value", ["n", "n1"], materialized=True).where(F.col("next_key").isNotNull())
    ln, l1 = F.col("cum_n").cast("double"), F.col("cum_n1").cast("double")
    rn, r1 = F.lit(float(total_n)) - ln, F.lit(float(total_1)) - l1
    parent = gini(float(total_1), float(total_n))
    gain = F.lit(parent) - (ln / total_n) * gini(l1, ln) - (rn / total_n) * gini(r1, rn)
    cands = run.select(
        ((F.col("value") + F.col("next_key")) / 2.0).alias("threshold"),
        F.col("cum_n").alias("left_n"),
        (F.lit(total_n) - F.col("cum_n")).cast("long").alias("right_n"),
        (l1 / ln).alias("left_share"),
        (r1 / rn).alias("right_share"),
        gain.alias("gain"),
    ).where(F.col("gain") > 0)
    best = cands.agg(
        F.min_by(F.struct(*cands.columns), F.struct((-F.col("gain")).alias("g"), F.col("threshold"))).alias("b")
    ).select("b.*")
    none = spark.createDataFrame([(None, total_n, 0, total_1 / total_n, None, 0.0)], schema)
    found = best.where(F.col("threshold").isNotNull())
    # The search result is one row at most; fall back when no split helps.
    return found if found.take(1) else none
