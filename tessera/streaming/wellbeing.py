"""Running survey statistics over a stream of survey rows.

The statistics are a streaming aggregation: Spark keeps the mergeable
aggregation buffers (count, mean, centred second moment, non-zero count of
every column) as state in the checkpoint, so every micro-batch updates them
and a restart resumes from the last committed state.  After each batch the
complete, current result is written; the final state equals the batch
statistics whatever the arrival order or batch sizes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from tessera.streaming.common import schema

from tessera.operators.stats import stats_aggregates, stats_long
from tessera.plans.wellbeing import COLUMNS
from tessera.streaming.common import FILES_PER_BATCH, file_stream, run_until_caught_up, write_batch

STATS_SCHEMA = schema("feature string, n bigint, mean double, variance double, nonzeros bigint")


def survey_stats_stream(
    spark: SparkSession, landing: str, output: str, checkpoint: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH
) -> StreamingQuery:
    """Keep running statistics of the survey columns over rows as they land."""
    rows = file_stream(spark, landing, schema, files_per_batch).na.drop("any", subset=COLUMNS)
    state = rows.agg(*stats_aggregates(COLUMNS))

    def handle(batch: DataFrame, batch_id: int) -> None:
        write_batch(stats_long(batch, COLUMNS), output, batch_id)

    return run_until_caught_up(state, handle, checkpoint, output_mode="complete")


def current_stats(spark: SparkSession, output: str) -> DataFrame:
    """The statistics after the last processed micro-batch."""
    written = spark.read.parquet(output)
    latest = written.agg(F.max("batch_id").alias("batch_id"))
    return written.join(latest, "batch_id").select(*STATS_SCHEMA.fieldNames())
