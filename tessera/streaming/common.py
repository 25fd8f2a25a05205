"""Stream sources and exactly-once micro-batch sinks."""

from __future__ import annotations

from typing import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import (
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_TYPES = {
    "string": StringType(),
    "int": IntegerType(),
    "bigint": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "timestamp_ntz": TimestampNTZType(),
}

# Files read at once: enough for a backlog to be worked off in parallel.
FILES_PER_BATCH = 1000


def schema(ddl: str) -> StructType:
    """A flat schema from ``"name type, ..."`` text, built without a Spark session."""
    fields = []
    for part in ddl.split(","):
        name, kind = part.split()
        fields.append(StructField(name, _TYPES[kind], True))
    return StructType(fields)


def file_stream(spark: SparkSession, landing: str, schema: StructType, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    """A stream of the Parquet files landing below ``landing``, oldest first."""
    return (
        spark.readStream.schema(schema)
        .option("maxFilesPerTrigger", files_per_batch)
        .option("latestFirst", False)
        .parquet(landing)
    )


def write_batch(df: DataFrame, path: str, batch_id: int) -> None:
    """Write one micro-batch's rows to ``<path>/batch_id=<id>``, replacing a replayed batch."""
    df.write.mode("overwrite").parquet(f"{path.rstrip('/')}/batch_id={batch_id}")


def read_batches(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """All micro-batch outputs of a sink folder, without the batch id."""
    full = StructType(list(schema.fields))
    try:
        return spark.read.schema(full).parquet(path)
    except Exception:
        if _missing(spark, path):
            return spark.createDataFrame([], schema)
        raise


def _missing(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return not fs.exists(hpath)


def run_until_caught_up(
    stream: DataFrame,
    handler: Callable[[DataFrame, int], None],
    checkpoint: str,
    output_mode: str = "append",
    name: str | None = None,
) -> StreamingQuery:
    """Run ``handler`` on every micro-batch of what has landed so far, then stop.

    ``trigger(availableNow=True)`` processes all available files in
    ``maxFilesPerTrigger``-sized batches and ends; progress is kept in
    ``checkpoint``, so the next run picks up only files that landed since.
    """
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).outputMode(output_mode)
    if name:
        writer = writer.queryName(name)
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    return query
