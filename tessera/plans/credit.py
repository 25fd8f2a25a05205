"""Credit-risk models over the applications table.

The staged model is one reusable ``PipelineModel`` of five stages: index
gender, index major, index risk as the label, assemble the features, and an
elastic-net logistic regression.  Because the indexers travel inside the
model, scoring new applications applies exactly the numbering the model was
trained with, and the label order (which risk value is 1) can be read back
from the fitted model.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.regression import IsotonicRegression
from pyspark.ml.tuning import CrossValidator, ParamGridBuilder
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.keys import keyed_fold
from tessera.operators import curves
from tessera.operators.encoding import assembler, category_index, indexer, levels, with_category_index
from tessera.operators.linear import coefficients, logistic_regression, positive_probability
from tessera.operators.tuning import grid_results
from tessera.plans.applicants import CATEGORY_COLUMNS, applicants, complete
from tessera.plans.registry import job
from tessera.session import tables_key, work_path
from tessera.sources.sinks import write_parquet

# Feature order of the staged model and of the stored feature table.
STAGED_FEATURES = ["gender_index", "major_index", "age", "gpa", "hrs"]
STORED_FEATURES = ["age", "gpa", "hrs", "gender_index", "major_index"]
# Penalty grid of the tuning job: penalty outer, L1 share inner.
REG_GRID = [0.1, 0.01]
L1_GRID = [0.01, 0.1, 0.8]
# Grid points fitted at the same time during cross-validation.
CV_PARALLELISM = 6
# Applications before this time train the replayed model.
REPLAY_CUTOFF = datetime(2026, 4, 1)
# Applications from then until this time calibrate its probabilities.
CALIBRATION_END = datetime(2026, 5, 16)


def staged_pipeline(reg: float = 0.3, l1_ratio: float = 0.8, unseen_features: str = "error", **solver) -> Pipeline:
    """The five-stage credit-risk pipeline.

    ``unseen_features`` is the indexers' policy for gender and major levels
    that were not seen in training: 'error' raises, 'keep' gives them one
    extra index (used inside cross-validation, where a free-typed level may
    occur in one fold only).
    """
    return Pipeline(
        stages=[
            indexer(["gender"], ["gender_index"], unseen_features),
            indexer(["major"], ["major_index"], unseen_features),
            indexer(["risk"], ["label"]),
            assembler(STAGED_FEATURES),
            logistic_regression(reg=reg, l1_ratio=l1_ratio, **solver),
        ]
    )


def mark_seen(model: PipelineModel, rows: DataFrame, with_label: bool = True) -> DataFrame:
    """``rows`` with ``seen``: whether all category levels were there when ``model`` was fitted.

    The model's own indexers tell, which number an unseen level or a null
    behind all others.  Without ``with_label`` the risk level does not matter.
    """
    out, seen = rows, F.lit(True)
    for stage in model.stages[: 3 if with_label else 2]:
        place = f"_{stage.getOutputCols()[0]}"
        out = stage.copy().setHandleInvalid("keep").setOutputCols([place]).transform(out)
        seen = seen & (F.col(place) < len(stage.labelsArray[0]))
    return out.select(*rows.columns, seen.alias("seen"))


def label_order(model: PipelineModel) -> list[str]:
    """Risk values by label index: element 1 is the value predicted as positive."""
    return list(model.stages[2].labelsArray[0])


@dataclass
class StagedModelReport:
    model: PipelineModel
    weights: DataFrame
    label_order: list[str]
    model_path: str | None


def credit_risk_staged_report(spark: SparkSession, tables_dir: str, save: bool = True) -> StagedModelReport:
    """Fit the staged model on complete applications, save it, report its weights."""
    train = complete(applicants(spark, tables_dir))
    model = staged_pipeline().fit(train)
    path = None
    if save:
        path = work_path(spark, f"credit_risk_staged_model-{tables_key(tables_dir)}")
        model.write().overwrite().save(path)
    return StagedModelReport(model, coefficients(spark, model, STAGED_FEATURES), label_order(model), path)


@job
def credit_risk_staged_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the staged credit-risk model, by feature name."""
    return credit_risk_staged_report(spark, tables_dir).weights


@dataclass
class FeatureStore:
    path: str
    levels_path: str
    table: DataFrame


def store_features(spark: SparkSession, tables_dir: str, path: str | None = None) -> FeatureStore:
    """Write complete applications as ``obs``, ``features``, ``label`` to Parquet.

    ``features`` is [age, gpa, hrs, gender index, major index] and ``label``
    the risk index.  The level order of every indexed column is written next
    to it (``<path>-levels``) so later readers can decode the numbers.  Both
    folders are replaced on rerun.
    """
    path = path or work_path(spark, f"credit_features-{tables_key(tables_dir)}")
    train = complete(applicants(spark, tables_dir))
    index = category_index(train, CATEGORY_COLUMNS)
    table = with_category_index(train, index, {"gender": "gender_index", "major": "major_index", "risk": "label"}).select(
        "obs",
        F.array(*[F.col(c).cast("double") for c in STORED_FEATURES]).alias("features"),
        F.col("label").cast("double").alias("label"),
    )
    write_parquet(table, path)
    levels_path = f"{path}-levels"
    write_parquet(index.select("feature", "level", "index"), levels_path)
    return FeatureStore(path, levels_path, spark.read.parquet(path))


@job
def credit_features_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored applicant feature table, as read back from its Parquet folder."""
    return store_features(spark, tables_dir).table


@dataclass
class CreditLogisticReport:
    weights: DataFrame
    levels: DataFrame
    store: FeatureStore
    roc: DataFrame
    pr: DataFrame
    thresholds: DataFrame
    scored: DataFrame


def credit_risk_logistic_report(spark: SparkSession, tables_dir: str) -> CreditLogisticReport:
    """Encode, store, fit the elastic-net logistic model of risk, and evaluate it."""
    level_table = levels(applicants(spark, tables_dir), CATEGORY_COLUMNS)
    # A folder of its own per run, so the fit reads exactly what this run stored.
    store = store_features(spark, tables_dir, work_path(spark, "credit_risk_features", unique=True))
    from pyspark.ml.functions import array_to_vector

    train = store.table.select("obs", array_to_vector("features").alias("features"), "label")
    model = logistic_regression().fit(train)
    scored = model.transform(train).select("obs", "label", positive_probability().alias("score"), "prediction")
    th = curves.Thresholds(scored, "score", "label")
    area = curves.auc(th).select(F.lit("auc").alias("term"), F.col("auc").alias("estimate"))
    weights = coefficients(spark, model, STORED_FEATURES).unionByName(area)
    return CreditLogisticReport(
        weights, level_table, store, curves.roc_curve(th), curves.pr_curve(th), curves.threshold_metrics(th), scored
    )


@job
def credit_risk_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weights of the stored-feature logistic model of risk, plus its training AUC."""
    return credit_risk_logistic_report(spark, tables_dir).weights


@dataclass
class ReplayReport:
    scored: DataFrame
    left_out_unseen: int
    label_order: list[str]


def credit_model_replay_report(
    spark: SparkSession, tables_dir: str, cutoff: datetime = REPLAY_CUTOFF
) -> ReplayReport:
    """Fit the staged model on earlier applications and replay it on later ones.

    Scoring rows with a gender, major or risk level unseen in training are
    left out and counted.
    """
    rows = complete(applicants(spark, tables_dir))
    at = F.lit(cutoff).cast("timestamp_ntz")
    train = rows.where(F.col("applied_at") < at)
    later = rows.where(~(F.col("applied_at") < at))
    model = staged_pipeline().fit(train)
    marked = mark_seen(model, later)
    left_out = marked.where("NOT seen").count()
    out = model.transform(marked.where("seen"))
    scored = out.select("obs", "label", positive_probability().alias("probability"), "prediction")
    return ReplayReport(scored, left_out, label_order(model))


@job
def credit_model_replay(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later applications scored by the staged model trained on earlier ones."""
    return credit_model_replay_report(spark, tables_dir).scored


@job
def credit_replay_unseen(spark: SparkSession, tables_dir: str, cutoff: datetime = REPLAY_CUTOFF) -> DataFrame:
    """How many later applications the replay leaves out because a level was unseen in training."""
    rows = complete(applicants(spark, tables_dir))
    at = F.lit(cutoff).cast("timestamp_ntz")
    index = category_index(rows.where(F.col("applied_at") < at), CATEGORY_COLUMNS)
    later = rows.where(~(F.col("applied_at") < at)).select("obs", *CATEGORY_COLUMNS)
    places = {c: f"{c}_index" for c in CATEGORY_COLUMNS}
    unseen = F.greatest(*[F.col(p).isNull() for p in places.values()])
    return with_category_index(later, index, places).agg(F.count_if(unseen).alias("n_left_out"), F.count(F.lit(1)).alias("n_later"))


@dataclass
class CalibrationReport:
    scored: DataFrame
    errors: DataFrame
    model: PipelineModel
    model_path: str


def credit_calibration_report(
    spark: SparkSession, tables_dir: str, fit_end: datetime = REPLAY_CUTOFF, calibration_end: datetime = CALIBRATION_END
) -> CalibrationReport:
    """Fit the staged model on applications before ``fit_end``, calibrate it on those until ``calibration_end``, score the rest.

    The calibration is the non-decreasing function of the model's probability
    that comes closest to the labels.  It is stored as the model's last stage,
    so new applications get both values at once.  Rows with a gender, major or
    risk level unseen in the fit are left out.  Without calibrating rows the
    model has no such stage and ``calibrated`` is null.  ``errors`` gives the
    mean squared error of both values against the labels.
    """
    rows = complete(applicants(spark, tables_dir))
    fitted, calibrated = (F.col("applied_at") < F.lit(t).cast("timestamp_ntz") for t in (fit_end, calibration_end))
    model = staged_pipeline().fit(rows.where(fitted))
    later = mark_seen(model, rows.where(~fitted)).where("seen")
    calibrating = model.transform(later.where(calibrated)).select("probability", "label")
    if not calibrating.isEmpty():
        isotonic = IsotonicRegression(featuresCol="probability", featureIndex=1, labelCol="label", predictionCol="calibrated")
        model = PipelineModel(stages=[*model.stages, isotonic.fit(calibrating)])
    path = work_path(spark, "credit_calibrated_model", unique=True)
    model.write().save(path)
    out = model.transform(later.where(~calibrated))
    value = F.col("calibrated") if "calibrated" in out.columns else F.lit(None).cast("double")
    scored = out.select("obs", "label", positive_probability().alias("probability"), value.alias("calibrated"))
    off = lambda c: F.avg((F.col(c) - F.col("label")) ** 2).alias(c)
    return CalibrationReport(scored, scored.agg(off("probability"), off("calibrated")), model, path)


@job
def credit_risk_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Later applications with the model's probability of high risk, as it is and calibrated to how often it proves right."""
    return credit_calibration_report(spark, tables_dir).scored


@job
def credit_cv_tuning(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    """Two-fold cross-validated AUC of the staged model over the penalty grid."""
    rows = complete(applicants(spark, tables_dir)).withColumn("fold", keyed_fold(F.col("obs"), 2, seed))
    pipe = staged_pipeline(unseen_features="keep", max_iter=10, tol=1e-6)
    lr = pipe.getStages()[-1]
    grid = ParamGridBuilder().addGrid(lr.regParam, REG_GRID).addGrid(lr.elasticNetParam, L1_GRID).build()
    cv = CrossValidator(
        estimator=pipe,
        estimatorParamMaps=grid,
        evaluator=BinaryClassificationEvaluator(metricName="areaUnderROC", numBins=0),
        foldCol="fold",
        numFolds=2,
        seed=seed,
        parallelism=CV_PARALLELISM,
    )
    fitted = cv.fit(rows)
    return grid_results(spark, fitted, lr)


@job
def credit_risk_roc_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact training ROC curve of the stored-feature credit-risk model."""
    return credit_risk_logistic_report(spark, tables_dir).roc


@job
def credit_risk_threshold_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Precision, recall and F1 at every threshold of the credit-risk model's training scores."""
    return credit_risk_logistic_report(spark, tables_dir).thresholds


# SQL stating the replay's left-out count (a check, not used by the job).
REPLAY_UNSEEN_SQL = """WITH complete AS (
  SELECT * FROM applicants WHERE gender IS NOT NULL AND major IS NOT NULL AND age IS NOT NULL
    AND gpa IS NOT NULL AND hrs IS NOT NULL AND risk IS NOT NULL
), train AS (SELECT * FROM complete WHERE applied_at < TIMESTAMP '2026-04-01 00:00:00'),
later AS (SELECT * FROM complete WHERE NOT (applied_at < TIMESTAMP '2026-04-01 00:00:00'))
SELECT count(*) FILTER (WHERE gender NOT IN (SELECT gender FROM train) OR major NOT IN (SELECT major FROM train)
    OR risk NOT IN (SELECT risk FROM train)) AS n_left_out,
  count(*) AS n_later
FROM later"""

# SQL stating the stored feature table (a check, not used by the job).
FEATURES_STORE_SQL = """WITH complete AS (
  SELECT * FROM applicants WHERE gender IS NOT NULL AND major IS NOT NULL AND age IS NOT NULL
    AND gpa IS NOT NULL AND hrs IS NOT NULL AND risk IS NOT NULL
), g AS (
  SELECT gender, row_number() OVER (ORDER BY count(*) DESC, gender) - 1 AS gi FROM complete GROUP BY gender
), m AS (
  SELECT major, row_number() OVER (ORDER BY count(*) DESC, major) - 1 AS mi FROM complete GROUP BY major
), r AS (
  SELECT risk, row_number() OVER (ORDER BY count(*) DESC, risk) - 1 AS ri FROM complete GROUP BY risk
)
SELECT obs, [CAST(age AS DOUBLE), gpa, hrs, CAST(gi AS DOUBLE), CAST(mi AS DOUBLE)] AS features, CAST(ri AS DOUBLE) AS label
FROM complete JOIN g USING (gender) JOIN m USING (major) JOIN r USING (risk)"""
