"""Sinks replace their folder on rerun and read back exactly what was written."""

from __future__ import annotations

from pyspark.ml import PipelineModel

from tessera.plans.applicants import applicants, complete
from tessera.plans.credit import credit_features_store, credit_risk_staged_report
from tessera.plans import credit
from tessera.session import work_path


def test_feature_store_round_trip_and_levels(spark, tables_small):
    path = work_path(spark, "test-credit-store", unique=True)
    store = credit.store_features(spark, tables_small, path)
    credit.store_features(spark, tables_small, path)
    assert spark.read.parquet(path).count() == credit.complete(credit.applicants(spark, tables_small)).count()
    levels = spark.read.parquet(store.levels_path)
    risk = {r["level"]: r["index"] for r in levels.where("feature = 'risk'").collect()}
    assert set(risk.values()) == {0.0, 1.0}


def test_saved_credit_model_scores_new_rows(spark, tables_small, tables_tiny):
    saved = credit_risk_staged_report(spark, tables_small).model_path
    credit_risk_staged_report(spark, tables_tiny)
    scored = PipelineModel.load(saved).transform(complete(applicants(spark, tables_small)))
    assert scored.where("prediction IN (0, 1)").count() == scored.count() > 0
