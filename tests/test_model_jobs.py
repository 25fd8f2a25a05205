"""Model jobs on the project tables: replay, tuning refit and the down-sampled ROC."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from tessera.operators import curves
from tessera.plans import applicants, credit


def test_replay_scores_later_rows_with_the_earlier_model(spark, tables_small):
    report = credit.credit_model_replay_report(spark, tables_small)
    rows = credit.complete(credit.applicants(spark, tables_small))
    at = F.lit(datetime(2026, 4, 1)).cast("timestamp_ntz")
    train = rows.where(F.col("applied_at") < at).toPandas()
    later = rows.where(~(F.col("applied_at") < at)).toPandas()
    seen = later["gender"].isin(set(train["gender"])) & later["major"].isin(set(train["major"])) & later["risk"].isin(set(train["risk"]))
    scored = report.scored.toPandas()
    assert report.left_out_unseen == int((~seen).sum())
    assert len(scored) == int(seen.sum())
    assert scored["probability"].between(0, 1).all()
    assert ((scored["probability"] > 0.5) == (scored["prediction"] == 1.0)).all()
    assert set(scored["label"]) <= {0.0, 1.0}


def test_binned_roc_on_the_fine_score(spark, tables_small):
    pts = applicants.applicants_binned_roc(spark, tables_small).orderBy("point").collect()
    assert len(pts) <= 1002
    assert (pts[0]["fpr"], pts[0]["tpr"]) == (0.0, 0.0) and (pts[-1]["fpr"], pts[-1]["tpr"]) == (1.0, 1.0)
    df = applicants.applicants(spark, tables_small).na.drop("any", subset=["gpa", "hrs", "risk"])
    scored = df.select(
        (F.lit(4.0) - F.col("gpa") + F.col("hrs") / 10000.0).alias("score"),
        F.when(F.col("risk") == "high", 1.0).otherwise(0.0).alias("label"),
    )
    exact = curves.auc(curves.Thresholds(scored)).first()["auc"]
    assert abs(pts[0]["auc"] - exact) <= 0.005
    fpr = [p["fpr"] for p in pts]
    tpr = [p["tpr"] for p in pts]
    assert fpr == sorted(fpr) and tpr == sorted(tpr)
