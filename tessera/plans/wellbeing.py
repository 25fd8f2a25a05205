"""Well-being survey jobs: profile, correlation and the satisfaction regression.

Satisfaction (``satisfy``) is regressed on ``age``, ``illness`` and
``anxiety`` with the elastic-net linear model.  Rows missing any of the four
columns are left out of every job, so all reports share one row set.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.encoding import double_array
from tessera.operators.linear import coefficients, fit_linear, residual_range, rmse
from tessera.operators.stats import column_stats, correlation_matrix
from tessera.plans import sqltext
from tessera.plans.registry import job
from tessera.session import read_table

COLUMNS = ["satisfy", "age", "illness", "anxiety"]
FEATURES = ["age", "illness", "anxiety"]


def survey(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Complete survey rows (repeated rows kept)."""
    return read_table(spark, tables_dir, "wellbeing_survey").na.drop("any", subset=COLUMNS)


@job
def wellbeing_column_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean, sample variance and non-zero count of the four survey columns."""
    return column_stats(survey(spark, tables_dir), COLUMNS)


@job
def wellbeing_correlation_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pearson correlation of the four survey columns."""
    return correlation_matrix(survey(spark, tables_dir), COLUMNS)


@job
def wellbeing_three_feature_vector(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each complete row as [age, illness, anxiety] with satisfaction as label."""
    return survey(spark, tables_dir).select(
        "respondent", double_array(FEATURES).alias("features"), F.col("satisfy").cast("double").alias("label")
    )


@dataclass
class SatisfactionFit:
    model: PipelineModel
    terms: DataFrame
    scored: DataFrame

    @property
    def residuals(self) -> DataFrame:
        return self.scored.select("respondent", (F.col("label") - F.col("prediction")).alias("residual"))


def satisfaction_fit(spark: SparkSession, tables_dir: str) -> SatisfactionFit:
    rows = survey(spark, tables_dir)
    model = fit_linear(rows, FEATURES, "satisfy")
    scored = model.transform(rows.withColumn("label", F.col("satisfy").cast("double"))).select(
        "respondent", "label", "prediction"
    )
    return SatisfactionFit(model, coefficients(spark, model, FEATURES), scored)


@job
def wellbeing_satisfaction_regression(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Intercept and weights of the satisfaction regression."""
    return satisfaction_fit(spark, tables_dir).terms


@job
def wellbeing_training_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every complete row with its label and the regression's prediction."""
    return satisfaction_fit(spark, tables_dir).scored


@job
def wellbeing_residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Label minus prediction for every complete row."""
    return satisfaction_fit(spark, tables_dir).residuals


@job
def wellbeing_residual_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The least and greatest residual of the satisfaction regression."""
    return residual_range(satisfaction_fit(spark, tables_dir).scored)


@job
def wellbeing_model_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and root mean squared error of the satisfaction regression."""
    return rmse(satisfaction_fit(spark, tables_dir).scored)


# SQL stating the exact results of the jobs above (checks, not used by the jobs).
_COMPLETE_SQL = "complete AS (SELECT * FROM wellbeing_survey WHERE " + " AND ".join(f"{c} IS NOT NULL" for c in COLUMNS) + ")"
COLUMN_STATS_SQL = sqltext.with_source(_COMPLETE_SQL, sqltext.column_stats_sql("complete", COLUMNS))
CORRELATION_MATRIX_SQL = sqltext.with_source(_COMPLETE_SQL, sqltext.correlation_sql("complete", COLUMNS))
THREE_FEATURE_VECTOR_SQL = sqltext.with_source(
    _COMPLETE_SQL,
    "SELECT respondent, [CAST(age AS DOUBLE), CAST(illness AS DOUBLE), CAST(anxiety AS DOUBLE)] AS features, "
    "CAST(satisfy AS DOUBLE) AS label FROM complete",
)
