"""Cell-biopsy jobs: classification tree, k-means and principal components.

Each biopsy has a ``diagnosis`` (the class, taken as stored) and sixteen
measurements ``m01``..``m16`` on very different scales.  Rows with a missing
measurement are left out of every job; the measurements are never rescaled.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_side
from tessera.operators.cluster import fit_kmeans
from tessera.operators.encoding import category_index, double_array, indexer
from tessera.operators.gaps import fit_joint_normal
from tessera.operators.linear import accuracy
from tessera.operators.pca import PCAFit, fit_pca
from tessera.operators.trees import fit_with_features, forest_classifier, tree_classifier, tree_nodes, tree_summary
from tessera.plans.registry import job
from tessera.session import read_table

MEASUREMENTS = [f"m{i:02d}" for i in range(1, 17)]
NUM_COMPONENTS = 10
# Lloyd rounds allowed for the biopsy clustering.  The three groups overlap,
# so from k-means|| starts the fit needs 30-40 rounds to reach a fixed point
# (every row nearest its own centre, every centre the mean of its rows); the
# fit stops as soon as the centres stop moving.
KMEANS_MAX_ROUNDS = 1000


def biopsies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Biopsies with all sixteen measurements present (repeated rows kept)."""
    return read_table(spark, tables_dir, "biopsies").na.drop("any", subset=MEASUREMENTS)


@dataclass
class TreeReport:
    summary: DataFrame
    scored: DataFrame
    label_order: list[str]
    model: object


def biopsy_tree_report(spark: SparkSession, tables_dir: str) -> TreeReport:
    rows = biopsies(spark, tables_dir)
    label_model = indexer(["diagnosis"], ["label"]).fit(rows)
    labelled = label_model.transform(rows)
    model = fit_with_features(labelled, MEASUREMENTS, tree_classifier())
    scored = model.transform(labelled).select("sample_id", "diagnosis", "label", "prediction")
    shape = tree_summary(spark, model).first()
    order = list(label_model.labelsArray[0])
    summary = accuracy(scored).select(
        "n_rows",
        F.lit(len(order)).alias("n_classes"),
        "accuracy",
        "error",
        F.lit(int(shape["depth"])).alias("depth"),
        F.lit(int(shape["num_nodes"])).alias("num_nodes"),
    )
    return TreeReport(summary, scored, order, model)


@job
def biopsy_tree_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training accuracy, error and size of the diagnosis classification tree."""
    return biopsy_tree_report(spark, tables_dir).summary


@job
def biopsy_tree_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rules and leaf values of the diagnosis classification tree."""
    report = biopsy_tree_report(spark, tables_dir)
    return tree_nodes(spark, report.model, MEASUREMENTS)


@job
def biopsy_scored_preview(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    """A quick look at ``n`` rows of the tree-scored biopsy table."""
    return biopsy_tree_report(spark, tables_dir).scored.limit(n)


@dataclass
class HoldoutReport:
    summary: DataFrame
    scored: DataFrame


def biopsy_holdout_report(spark: SparkSession, tables_dir: str) -> HoldoutReport:
    """Forest and single tree, fitted on the same training samples and scored on the same held-out ones."""
    # A missing diagnosis is a class like any other; a mark keeps it apart from all texts.
    shown = F.coalesce(F.concat(F.lit("="), "diagnosis"), F.lit("null"))
    rows = biopsies(spark, tables_dir).withColumn("shown", shown).withColumn("side", keyed_side(F.col("sample_id"), 0.7, 42))
    train, test = rows.where("side = 'train'"), rows.where("side <> 'train'")
    labels = indexer(["shown"], ["label"]).fit(train)
    known = labels.transform(train)
    names = F.array(*[F.lit(v) for v in labels.labelsArray[0]])
    scored = None
    for name, estimator in (("forest", forest_classifier()), ("tree", tree_classifier())):
        found = fit_with_features(known, MEASUREMENTS, estimator).transform(test)
        right = F.get(names, F.col("prediction").cast("int")) == F.col("shown")
        found = found.select(F.lit(name).alias("model"), "sample_id", "diagnosis", right.alias("right"))
        scored = found if scored is None else scored.unionAll(found)
    accuracy_of = F.avg(F.col("right").cast("double"))
    summary = scored.groupBy("model").agg(
        F.lit(train.count()).cast("long").alias("n_train"), F.count(F.lit(1)).alias("n_test"), accuracy_of.alias("accuracy"), (1 - accuracy_of).alias("error")
    )
    return HoldoutReport(summary, scored)


@job
def biopsy_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy of a random forest of diagnosis beside that of a single tree."""
    return biopsy_holdout_report(spark, tables_dir).summary


@job
def biopsy_kmeans_three(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Centres of three clusters of the raw measurements, plus each cluster's cost.

    Clusters are numbered by ascending centre m01.  The row with feature
    '_cost' holds the cluster's sum of squared distances to its centre.
    """
    rows = biopsies(spark, tables_dir)
    fit = fit_kmeans(rows, MEASUREMENTS, k, max_iter=KMEANS_MAX_ROUNDS, merge_equal=False)
    costs = fit.cluster_costs(rows).select("cluster", F.lit("_cost").alias("feature"), F.col("cost").alias("centre"))
    return fit.centre_table(spark).unionByName(costs)


@job
def biopsy_kmeans_cost(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Total within-cluster sum of squares of the three-cluster fit."""
    rows = biopsies(spark, tables_dir)
    return fit_kmeans(rows, MEASUREMENTS, k, max_iter=KMEANS_MAX_ROUNDS, merge_equal=False).total_cost(rows)


def fit_biopsy_pca(spark: SparkSession, tables_dir: str, k: int = NUM_COMPONENTS) -> tuple[PCAFit, DataFrame]:
    rows = biopsies(spark, tables_dir).withColumn("vec", array_to_vector(double_array(MEASUREMENTS)))
    return fit_pca(rows, k, MEASUREMENTS, "vec"), rows


@job
def biopsy_pca_ten(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Loadings of the ten leading principal components of the measurements."""
    fit, _ = fit_biopsy_pca(spark, tables_dir)
    return fit.loadings(spark)


@job
def biopsy_pca_explained_variance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Eigenvalue and share of total variance of each of the ten components."""
    fit, _ = fit_biopsy_pca(spark, tables_dir)
    return fit.explained_variance(spark)


@job
def biopsy_pca_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete biopsy projected, uncentred, onto the ten components."""
    fit, rows = fit_biopsy_pca(spark, tables_dir)
    return fit.project(rows, "vec").select("sample_id", "scores")


@job
def biopsy_projection_preview(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    """A quick look at ``n`` biopsies as their ten component scores."""
    return biopsy_pca_projection(spark, tables_dir).limit(n)


@job
def biopsy_label_order(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Diagnosis values by label index, as the tree classifier numbers them."""
    index = category_index(biopsies(spark, tables_dir), ["diagnosis"])
    return index.select(F.col("index").alias("label"), F.col("level").alias("diagnosis"))


@job
def biopsy_gap_filling(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every biopsy with its missing measurements estimated from those that it has."""
    rows = read_table(spark, tables_dir, "biopsies").select("sample_id", *MEASUREMENTS)
    return fit_joint_normal(rows, MEASUREMENTS).fill(rows)
