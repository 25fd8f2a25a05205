"""Streaming ingest of travel-survey files.

Each landing file holds lines of delivered survey files (``file_name``,
``line_no``, ``line``).  Every micro-batch is validated and recoded exactly as
the batch job does; valid rows are appended to the table folder and invalid
lines, with their reason, to the quarantine folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.streaming.common import schema

from tessera.plans.commute import COMMUTE_FORMAT, recode
from tessera.sources.lines import parse_lines, quarantine
from tessera.streaming.common import FILES_PER_BATCH, file_stream, read_batches, run_until_caught_up, write_batch

RECODED_SCHEMA = schema(
    "file_name string, line_no int, trans double, dist_km double, time_auto double, time_bus double, "
    "fare_bus double, cost_auto double, income_k double, household double"
)
QUARANTINE_SCHEMA = schema("file_name string, line_no int, line string, reason string")


def ingest_commute_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Process every landed survey file once: valid rows to ``<output>/valid``, bad lines to ``<output>/quarantine``."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_lines(batch, COMMUTE_FORMAT).persist()
        write_batch(recode(parsed), f"{output}/valid", batch_id)
        write_batch(quarantine(parsed), f"{output}/quarantine", batch_id)
        parsed.unpersist()

    stream = file_stream(spark, landing, schema, files_per_batch)
    return run_until_caught_up(stream, handle, checkpoint)


def ingested_rows(spark: SparkSession, output: str) -> DataFrame:
    """The recoded rows written so far."""
    return read_batches(spark, f"{output}/valid", RECODED_SCHEMA).select(*RECODED_SCHEMA.fieldNames())


def quarantined_lines(spark: SparkSession, output: str) -> DataFrame:
    """The invalid lines written so far, with their reason."""
    return read_batches(spark, f"{output}/quarantine", QUARANTINE_SCHEMA).select(*QUARANTINE_SCHEMA.fieldNames())
