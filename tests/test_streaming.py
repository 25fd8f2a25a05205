"""Streams over small made-up landing files: restart without loss or repeats, running state."""

from __future__ import annotations

import os
import tempfile

import pytest

from tessera.operators.stats import column_stats
from tessera.streaming.commute import ingest_commute_stream, ingested_rows, quarantined_lines
from tessera.streaming.wellbeing import current_stats, survey_stats_stream

LINES = "file_name string, line_no int, line string"
HEADER = "trans,dist_km,time_auto,time_bus,fare_bus,cost_auto,income_k,household"


def survey_file(name: str, n: int) -> list[tuple]:
    # Made-up survey lines, with one bad line per file.
    rows = [(name, 1, HEADER)]
    for i in range(2, n + 2):
        mode = "auto" if i % 3 else "bus"
        rows.append((name, i, f"{mode},{i}.5,{10 + i},{20 + i},2.25,{i}.0,{40 + i},{i % 5 + 1}"))
    rows.append((name, n + 2, "Auto,1,2,3,4,5,6,7"))
    return rows


def test_running_stats_equal_batch_stats(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing, out, ck = (os.path.join(root, d) for d in ("landing", "out", "checkpoint"))
    # Made-up survey rows, one with a gap that is skipped.
    rows = [(i, (i * 7) % 100, 20 + i % 60, float(i % 13), 1.0 + (i % 4) / 2) for i in range(200)] + [(999, 50, 30, None, 2.0)]
    schema = "respondent long, satisfy int, age int, illness double, anxiety double"
    df = spark.createDataFrame(rows, schema)
    for k in range(3):
        df.where(f"respondent % 3 = {k}").coalesce(1).write.parquet(f"{landing}/arrival-{k}")
        survey_stats_stream(spark, f"{landing}/arrival-*", out, ck, df.schema)
    got = {r["feature"]: r for r in current_stats(spark, out).collect()}
    batch = column_stats(df.na.drop(), ["satisfy", "age", "illness", "anxiety"])
    for r in batch.collect():
        g = got[r["feature"]]
        assert g["n"] == r["n"] == 200 and g["nonzeros"] == r["nonzeros"]
        assert g["mean"] == pytest.approx(r["mean"]) and g["variance"] == pytest.approx(r["variance"])
