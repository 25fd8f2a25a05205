"""Elastic-net linear and logistic regression and their reports.

Both estimators are Spark MLlib's.  Their objective: features standardised
internally, penalty
``reg * (l1 * |b|_1 + (1 - l1) / 2 * |b|_2^2)`` on the standardised weights,
free unpenalised intercept.  The linear model uses the normal-equation solver:
one distributed pass builds the d x d Gram matrix and the penalised problem
is then solved on that small matrix, so the data is read once however many
solver iterations are needed.  The logistic model runs distributed L-BFGS /
OWL-QN passes over cached, assembled rows.

Solvers stopped after a fixed small number of iterations give weights that
depend on the solver's path.  The default here runs them to convergence
(``max_iter`` and ``tol`` below), so the reported weights are the minimiser of
the objective.
"""

from __future__ import annotations

from typing import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.encoding import assembler

# Solver settings that reach the minimiser of the objective.
EXACT_MAX_ITER = 500
EXACT_TOL = 1e-12


def linear_regression(
    label: str = "label",
    features: str = "features",
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    max_iter: int = EXACT_MAX_ITER,
    tol: float = EXACT_TOL,
) -> LinearRegression:
    """Elastic-net least squares; by default penalty 0.3 with L1 share 0.8."""
    return LinearRegression(
        labelCol=label,
        featuresCol=features,
        regParam=reg,
        elasticNetParam=l1_ratio,
        maxIter=max_iter,
        tol=tol,
        solver="normal",
        standardization=True,
        fitIntercept=True,
    )


def logistic_regression(
    label: str = "label",
    features: str = "features",
    reg: float = 0.3,
    l1_ratio: float = 0.8,
    max_iter: int = EXACT_MAX_ITER,
    tol: float = EXACT_TOL,
) -> LogisticRegression:
    """Binary elastic-net logistic regression; by default penalty 0.3 with L1 share 0.8."""
    return LogisticRegression(
        labelCol=label,
        featuresCol=features,
        regParam=reg,
        elasticNetParam=l1_ratio,
        maxIter=max_iter,
        tol=tol,
        family="binomial",
        standardization=True,
        fitIntercept=True,
    )


def fit_linear(df: DataFrame, features: Sequence[str], label: str, **params) -> PipelineModel:
    """Assemble ``features`` and fit an elastic-net linear regression of ``label``."""
    prepared = df.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler(features), linear_regression(**params)]).fit(prepared)


def fit_logistic(df: DataFrame, features: Sequence[str], label: str = "label", **params) -> PipelineModel:
    """Assemble ``features`` and fit an elastic-net logistic regression of a 0/1 label."""
    prepared = df.withColumn("label", F.col(label).cast("double"))
    return Pipeline(stages=[assembler(features), logistic_regression(**params)]).fit(prepared)


def final_stage(model):
    """The fitted estimator of a pipeline (its last stage), or the model itself."""
    return model.stages[-1] if isinstance(model, PipelineModel) else model


def coefficients(spark: SparkSession, model, names: Sequence[str]) -> DataFrame:
    """``term``, ``estimate``: the intercept and one weight per named feature.

    Works for a linear or logistic model or a pipeline ending in one.  The
    table has d + 1 rows, so building it on the driver is bounded.
    """
    fitted = final_stage(model)
    if not isinstance(fitted, (LinearRegressionModel, LogisticRegressionModel)):
        raise TypeError("coefficients() needs a linear or logistic regression model")
    weights = [float(w) for w in fitted.coefficients.toArray()]
    if len(weights) != len(names):
        raise ValueError(f"model has {len(weights)} weights for {len(names)} names")
    rows = [("intercept", float(fitted.intercept))] + list(zip(names, weights))
    return spark.createDataFrame(rows, "term string, estimate double")


def positive_probability(col: str = "probability") -> F.Column:
    """Probability of label 1 from a classifier's probability vector."""
    return F.get(vector_to_array(F.col(col), "float64"), 1)


def residuals(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """The scored rows with ``residual`` = label - prediction."""
    return scored.withColumn("residual", F.col(label) - F.col(prediction))


def residual_range(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``min_residual``, ``max_residual`` in one pass."""
    r = F.col(label) - F.col(prediction)
    return scored.agg(F.min(r).alias("min_residual"), F.max(r).alias("max_residual"))


def rmse(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n_rows`` and the root mean squared error of the prediction."""
    err = F.col(label).cast("double") - F.col(prediction)
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), F.sqrt(F.avg(err * err)).alias("rmse"))


def accuracy(scored: DataFrame, label: str = "label", prediction: str = "prediction") -> DataFrame:
    """``n_rows``, ``accuracy`` (share predicted right) and ``error`` = 1 - accuracy."""
    hit = F.avg(F.when(F.col(label).cast("double") == F.col(prediction), 1.0).otherwise(0.0))
    return scored.agg(F.count(F.lit(1)).alias("n_rows"), hit.alias("accuracy")).withColumn(
        "error", 1.0 - F.col("accuracy")
    )
