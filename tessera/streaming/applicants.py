"""Streams of credit applications: live risk scoring and daily risk counts.

Applications land in the order they are received.  Scoring applies a staged
model fitted beforehand to each micro-batch; rows it cannot score (a missing
input or a category level the model never saw) are quarantined instead.  The
daily counts assign each application to the calendar day it was made and
count it only if it was received at most ``allowed_days`` after the end of
that day; later rows are counted as late.  The lateness rule depends on the
row alone, so each micro-batch contributes partial counts that are merged by
day when the table is read, and no per-day state has to be held in memory.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.streaming.common import schema

from tessera.operators.linear import positive_probability
from tessera.plans.credit import mark_seen
from tessera.streaming.common import FILES_PER_BATCH, file_stream, read_batches, run_until_caught_up, write_batch

SCORE_INPUTS = ["gender", "major", "age", "gpa", "hrs"]
SCORED_SCHEMA = schema("obs bigint, received_at timestamp_ntz, probability double, prediction double")
DAILY_SCHEMA = schema("day date, n_rows bigint, n_high bigint, n_late bigint")


def scoring_model(staged: PipelineModel) -> PipelineModel:
    """The staged model without its label indexer, for rows whose risk is unknown."""
    return PipelineModel(stages=[s for i, s in enumerate(staged.stages) if i != 2])


def score_applications_stream(
    spark: SparkSession,
    staged: PipelineModel,
    landing: str,
    output: str,
    checkpoint: str,
    schema: StructType,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Score landed applications: ``<output>/scored`` and ``<output>/quarantine``."""
    model = scoring_model(staged)
    complete = F.lit(True)
    for c in SCORE_INPUTS:
        complete = complete & F.col(c).isNotNull()

    def handle(batch: DataFrame, batch_id: int) -> None:
        marked = mark_seen(staged, batch, with_label=False)
        flagged = marked.withColumn("_usable", F.col("seen") & complete).drop("seen").persist()
        scored = model.transform(flagged.where("_usable")).select(
            "obs", "received_at", positive_probability().alias("probability"), "prediction"
        )
        write_batch(scored, f"{output}/scored", batch_id)
        write_batch(flagged.where(~F.col("_usable")).drop("_usable"), f"{output}/quarantine", batch_id)
        flagged.unpersist()

    return run_until_caught_up(file_stream(spark, landing, schema, files_per_batch), handle, checkpoint)


def scored_applications(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/scored", SCORED_SCHEMA).select(*SCORED_SCHEMA.fieldNames())


def quarantined_applications(spark: SparkSession, output: str, schema: StructType) -> DataFrame:
    """Arrived applications that could not be scored (a missing input or an unseen level)."""
    return read_batches(spark, f"{output}/quarantine", schema).select(*schema.fieldNames())


def daily_counts(batch: DataFrame, allowed_days: int = 7) -> DataFrame:
    """Partial per-day counts of one batch of applications."""
    day = F.to_date("applied_at")
    deadline = F.date_add(day, 1 + allowed_days).cast("timestamp_ntz")
    late = F.col("received_at") > deadline
    return batch.groupBy(day.alias("day")).agg(
        F.count_if(~late).alias("n_rows"),
        F.count_if(~late & (F.col("risk") == "high")).alias("n_high"),
        F.count_if(late).alias("n_late"),
    )


def daily_risk_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    schema: StructType,
    allowed_days: int = 7,
    files_per_batch: int = FILES_PER_BATCH,
) -> StreamingQuery:
    """Count landed applications per day, setting aside rows received too late."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(daily_counts(batch, allowed_days), output, batch_id)

    return run_until_caught_up(file_stream(spark, landing, schema, files_per_batch), handle, checkpoint)


def daily_risk_table(spark: SparkSession, output: str) -> DataFrame:
    """Per-day totals of all processed batches: days with at least one counted row."""
    parts = read_batches(spark, output, DAILY_SCHEMA)
    totals = parts.groupBy("day").agg(
        F.sum("n_rows").cast("long").alias("n_rows"),
        F.sum("n_high").cast("long").alias("n_high"),
        F.sum("n_late").cast("long").alias("n_late"),
    )
    return totals.where(F.col("n_rows") > 0)
