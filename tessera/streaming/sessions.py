"""Sessions of arriving events.

A user's events belong to one session as long as no gap between them is longer
than ``gap``.  Events may arrive up to ``patience`` after they happened; later
ones enter no session and are written to a table of their own.  Open sessions
are kept in Spark's state store.  A session is written, and its state dropped,
as soon as no accepted event can still change it.

Files land in the order in which their events arrived; those that are read at
once may hold theirs in any order.  ``finish`` lands a mark behind the
last event, at which the stream gives out the sessions that are still open.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.timeline import micros
from tessera.streaming.common import FILES_PER_BATCH, file_stream, read_batches, run_until_caught_up, schema, write_batch

EVENT_SCHEMA = schema("event_id bigint, ts timestamp_ntz, user_id bigint, arrived_at timestamp_ntz")
SESSION_SCHEMA = schema("user_id bigint, session_start timestamp_ntz, session_end timestamp_ntz, n_events bigint")
GAP, PATIENCE = timedelta(hours=6), timedelta(minutes=90)
#: Sessions stay open a little longer, so that an event exactly at their end still finds them.
SPARE = timedelta(seconds=1)


def _seconds(span: timedelta) -> str:
    return f"{span // timedelta(microseconds=1)} microseconds"


def is_late(patience: timedelta = PATIENCE) -> Column:
    return F.col("arrived_at") > F.col("ts") + F.lit(patience)


def sessions_stream(
    spark: SparkSession,
    landing: str,
    output: str,
    checkpoint: str,
    gap: timedelta = GAP,
    patience: timedelta = PATIENCE,
    files_per_batch: int = FILES_PER_BATCH,
) -> None:
    """Take in what has landed since the last run: ``<output>/sessions`` and ``<output>/late``."""
    known = F.col("ts").isNotNull() & F.col("user_id").isNotNull()
    arrived = file_stream(spark, landing, EVENT_SCHEMA, files_per_batch)
    late = arrived.where(known & is_late(patience))
    run_until_caught_up(late, lambda batch, n: write_batch(batch, f"{output}/late", n), f"{checkpoint}/late")

    # The mark at the end has no identifier; it must reach the watermark like any event.
    counted = arrived.where((known & ~is_late(patience)) | F.col("event_id").isNull())
    # Watermarks need moments in time; read as UTC, they stand for the same clock times in any session.
    counted = counted.select("user_id", F.timestamp_micros(micros(F.col("ts"))).alias("at")).withWatermark("at", _seconds(patience + SPARE))
    sessions = counted.groupBy("user_id", F.session_window("at", _seconds(gap))).agg(F.min("at").alias("since"), F.max("at").alias("until"), F.count(F.lit(1)).alias("n_events"))
    clock = lambda at: F.timestamp_add("MICROSECOND", F.unix_micros(at), F.lit("1970-01-01").cast("timestamp_ntz"))
    closed = sessions.select(
        "user_id", clock("since").alias("session_start"), clock("until").alias("session_end"), "n_events"
    )
    # Left out here and not in the stream, where Spark would drop the mark before the watermark sees it.
    named = lambda batch: batch.where("user_id IS NOT NULL")
    run_until_caught_up(closed, lambda batch, n: write_batch(named(batch), f"{output}/sessions", n), f"{checkpoint}/sessions")


def finish(spark: SparkSession, last: datetime, folder: str, gap: timedelta = GAP, patience: timedelta = PATIENCE) -> None:
    """Land the mark that ends the stream in ``folder``; ``last`` is the time of the latest event.

    The next run gives out all sessions.  Nothing that lands afterwards can enter one.
    """
    after = last + gap + 2 * (patience + SPARE)
    spark.createDataFrame([(None, after, None, after)], EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def closed_sessions(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/sessions", SESSION_SCHEMA).select(*SESSION_SCHEMA.fieldNames())


def late_events(spark: SparkSession, output: str) -> DataFrame:
    return read_batches(spark, f"{output}/late", EVENT_SCHEMA).select(*EVENT_SCHEMA.fieldNames())
