"""Case-control fertility jobs: random forest with a hold-out set, and an exact stump.

Case status ``is_case`` (0/1) is predicted from four counts: ``age``,
``parity``, ``induced`` and ``spontaneous``.  The label indexes ``is_case``
as text by falling count, so label 1 is the rarer status.  Rows go to the
training or hold-out side by a seeded hash of ``case_id``, so repeated rows
stay together and every run and partitioning agrees.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_side
from tessera.operators.encoding import indexer
from tessera.operators.linear import positive_probability
from tessera.operators.matched import matched_logistic
from tessera.operators.trees import best_gini_split, fit_with_features, forest_classifier, out_of_bag_scores, tree_nodes
from tessera.plans.registry import job
from tessera.session import cut_lineage, read_table

FEATURES = ["age", "parity", "induced", "spontaneous"]


def cases(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records with all four counts present, the label and the side."""
    rows = read_table(spark, tables_dir, "fertility_cases").na.drop("any", subset=FEATURES)
    rows = rows.withColumn("status", F.col("is_case").cast("string"))
    labelled = indexer(["status"], ["label"]).fit(rows).transform(rows)
    return labelled.withColumn("side", keyed_side(F.col("case_id"), 0.7, 42))


@dataclass
class ForestReport:
    summary: DataFrame
    scored: DataFrame
    nodes: DataFrame
    label_order: list[str]


def fertility_forest_report(spark: SparkSession, tables_dir: str, with_nodes: bool = True) -> ForestReport:
    rows = read_table(spark, tables_dir, "fertility_cases").na.drop("any", subset=FEATURES)
    rows = rows.withColumn("status", F.col("is_case").cast("string"))
    label_model = indexer(["status"], ["label"]).fit(rows)
    rows = label_model.transform(rows).withColumn("side", keyed_side(F.col("case_id"), 0.7, 42))
    train = rows.where(F.col("side") == "train")
    model = fit_with_features(train, FEATURES, forest_classifier())
    scored = model.transform(rows).select(
        "case_id", "side", "label", positive_probability().alias("probability"), "prediction"
    )
    is_test = F.col("side") == "test"
    hit = F.when(F.col("label") == F.col("prediction"), 1.0).otherwise(0.0)
    summary = scored.agg(
        F.count_if(~is_test).alias("n_train"),
        F.count_if(is_test).alias("n_test"),
        F.avg(F.when(is_test, hit)).alias("accuracy"),
    ).withColumn("error", 1.0 - F.col("accuracy"))
    nodes = tree_nodes(spark, model, FEATURES) if with_nodes else None
    return ForestReport(summary, scored, nodes, list(label_model.labelsArray[0]))


@job
def fertility_forest_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training and hold-out sizes and hold-out accuracy of the ten-tree forest."""
    return fertility_forest_report(spark, tables_dir, with_nodes=False).summary


@job
def fertility_forest_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All records scored by the forest fitted on the training side."""
    scored = fertility_forest_report(spark, tables_dir, with_nodes=False).scored
    return scored.select(
        "case_id", "side", "probability", F.when(F.col("probability") > 0.5, 1.0).otherwise(0.0).alias("prediction")
    )


@job
def fertility_stump(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact best Gini split of case status on spontaneous abortions."""
    rows = read_table(spark, tables_dir, "fertility_cases").where(F.col("spontaneous").isNotNull())
    rows = rows.withColumn("status", F.col("is_case").cast("string"))
    labelled = indexer(["status"], ["label"]).fit(rows).transform(rows)
    return best_gini_split(labelled, "spontaneous", "label")


@job
def fertility_forest_nodes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split rules and leaf values of all ten trees of the forest."""
    return fertility_forest_report(spark, tables_dir).nodes


@job
def fertility_matched_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log-odds weights of the four counts, each case compared with the controls of its matched set only."""
    rows = read_table(spark, tables_dir, "fertility_cases").na.drop("any", subset=FEATURES).distinct()
    return matched_logistic(rows, "stratum", "is_case", FEATURES)


@job
def fertility_forest_oob_accuracy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every training row judged only by the trees of the forest whose sample left it out."""
    train = cases(spark, tables_dir).where(F.col("side") == "train")
    columns = [c for c in train.columns if c not in ("status", "side")]
    scored = out_of_bag_scores(train.select(columns), FEATURES)
    prediction = F.when(F.col("probability") > 0.5, 1.0).when(F.col("probability").isNotNull(), 0.0)
    scored = cut_lineage(scored.select("case_id", "label", "left_out", "probability", prediction.alias("prediction")))
    accuracy = scored.agg(F.avg((F.col("prediction") == F.col("label")).cast("double"))).first()[0]
    return scored.withColumn("accuracy", F.lit(accuracy).cast("double"))


# SQL stating the exact stump (a check, not used by the job).
STUMP_SQL = """WITH r AS (
  SELECT CAST(spontaneous AS DOUBLE) AS v, CAST(is_case AS VARCHAR) AS s FROM fertility_cases WHERE spontaneous IS NOT NULL
), lv AS (
  SELECT s, row_number() OVER (ORDER BY count(*) DESC, s) - 1 AS idx FROM r GROUP BY s
), c AS (
  SELECT v, CAST(count(*) AS DOUBLE) AS n, CAST(sum(CASE WHEN idx = 1 THEN 1 ELSE 0 END) AS DOUBLE) AS n1
  FROM r JOIN lv USING (s) GROUP BY v
), t AS (SELECT sum(n) AS tn, sum(n1) AS t1 FROM c
), run AS (
  SELECT v, lead(v) OVER (ORDER BY v) AS nv, sum(n) OVER (ORDER BY v) AS ln, sum(n1) OVER (ORDER BY v) AS l1 FROM c
), cand AS (
  SELECT (v + nv) / 2 AS threshold, CAST(ln AS BIGINT) AS left_n, CAST(tn - ln AS BIGINT) AS right_n,
    l1 / ln AS left_share, (t1 - l1) / (tn - ln) AS right_share,
    (1 - (t1 / tn) * (t1 / tn) - (1 - t1 / tn) * (1 - t1 / tn))
      - ln / tn * (1 - (l1 / ln) * (l1 / ln) - (1 - l1 / ln) * (1 - l1 / ln))
      - (tn - ln) / tn * (1 - ((t1 - l1) / (tn - ln)) * ((t1 - l1) / (tn - ln))
                           - (1 - (t1 - l1) / (tn - ln)) * (1 - (t1 - l1) / (tn - ln))) AS gain
  FROM run, t WHERE nv IS NOT NULL
), best AS (SELECT * FROM cand WHERE gain > 0 ORDER BY gain DESC, threshold LIMIT 1)
SELECT * FROM best
UNION ALL
SELECT CAST(NULL AS DOUBLE), CAST(tn AS BIGINT), CAST(0 AS BIGINT), t1 / tn, CAST(NULL AS DOUBLE), 0.0
FROM t WHERE NOT EXISTS (SELECT 1 FROM best)"""
