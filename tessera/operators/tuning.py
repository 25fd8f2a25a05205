"""Grid search reports.

Cross-validation itself is Spark's ``CrossValidator``: each grid point is
fitted on all folds but one and scored on the held-out fold, the winner is
refitted on all rows.  Folds come from a seeded hash of a key column
(``foldCol``), so they do not depend on partitioning.
"""

from __future__ import annotations

from pyspark.ml.tuning import CrossValidatorModel
from pyspark.sql import DataFrame, SparkSession


def grid_results(spark: SparkSession, cv_model: CrossValidatorModel, estimator) -> DataFrame:
    """``reg_param``, ``elastic_net_param``, ``mean_auc`` and ``is_best`` per grid point.

    The best point is the first with the highest mean metric, as
    ``CrossValidator`` chooses it.
    """
    maps = cv_model.getEstimatorParamMaps()
    metrics = [float(m) for m in cv_model.avgMetrics]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    rows = [
        (float(pm[estimator.regParam]), float(pm[estimator.elasticNetParam]), metrics[i], i == best)
        for i, pm in enumerate(maps)
    ]
    return spark.createDataFrame(rows, "reg_param double, elastic_net_param double, mean_auc double, is_best boolean")


def best_params(cv_model: CrossValidatorModel, estimator) -> dict:
    """Penalty and L1 share of the winning grid point."""
    maps = cv_model.getEstimatorParamMaps()
    metrics = [float(m) for m in cv_model.avgMetrics]
    best = max(range(len(metrics)), key=lambda i: (metrics[i], -i))
    return {"reg": float(maps[best][estimator.regParam]), "l1_ratio": float(maps[best][estimator.elasticNetParam])}
