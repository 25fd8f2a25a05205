"""Jobs on user events."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators.properties import typed_properties
from tessera.operators.timeline import funnel
from tessera.plans.registry import job
from tessera.session import read_table, work_path

FUNNEL = ["signup", "view", "click", "purchase"]
TWO_DAYS = 2 * 24 * 3600 * 10**6


@job
def event_funnel(spark: SparkSession, tables_dir: str, within: int = TWO_DAYS) -> DataFrame:
    """How far each user gets from signup through view and click to purchase, and how fast."""
    return funnel(read_table(spark, tables_dir, "events"), "user_id", "ts", "event_type", FUNNEL, within)


@job
def event_funnel_counts(spark: SparkSession, tables_dir: str, within: int = TWO_DAYS) -> DataFrame:
    """How many users reach each step of the funnel."""
    reached = event_funnel(spark, tables_dir, within).select(F.explode(F.slice(F.array(*map(F.lit, FUNNEL)), 1, F.col("steps"))).alias("step"))
    counts = reached.groupBy("step").agg(F.count(F.lit(1)).alias("n_users"))
    order = spark.createDataFrame([(i + 1, s) for i, s in enumerate(FUNNEL)], "place int, step string")
    return order.join(counts, "step", "left").select("place", "step", F.coalesce("n_users", F.lit(0).cast("long")).alias("n_users"))


@job
def event_props_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Properties found in the events' JSON text, with the kinds of their values and the type of their column.

    The events are stored with a column for each property, and unreadable texts
    with their event in a quarantine beside them.
    """
    found = typed_properties(read_table(spark, tables_dir, "events"), "props")
    store = work_path(spark, "event-properties", unique=True)
    found.typed.write.parquet(f"{store}/events")
    found.quarantine.select("event_id", "props").write.parquet(f"{store}/quarantine")
    return found.kinds


# SQL stating the exact results (a check, not used by the jobs).
FUNNEL_SQL = """WITH e AS (
  SELECT DISTINCT user_id, ts, event_type FROM events WHERE user_id IS NOT NULL AND ts IS NOT NULL
), s1 AS (SELECT user_id, ts, ts AS began FROM e WHERE event_type = 'signup'
), s2 AS (
  SELECT e.user_id, e.ts, max(p.began) AS began FROM e JOIN s1 p ON p.user_id = e.user_id AND p.ts < e.ts
  WHERE event_type = 'view' GROUP BY ALL
), s3 AS (
  SELECT e.user_id, e.ts, max(p.began) AS began FROM e JOIN s2 p ON p.user_id = e.user_id AND p.ts < e.ts
  WHERE event_type = 'click' GROUP BY ALL
), s4 AS (
  SELECT e.user_id, e.ts, max(p.began) AS began FROM e JOIN s3 p ON p.user_id = e.user_id AND p.ts < e.ts
  WHERE event_type = 'purchase' GROUP BY ALL
), runs AS (
  SELECT user_id, 0 AS k, ts, ts AS began FROM e UNION ALL SELECT user_id, 1, ts, began FROM s1 UNION ALL
  SELECT user_id, 2, ts, began FROM s2 UNION ALL SELECT user_id, 3, ts, began FROM s3 UNION ALL SELECT user_id, 4, ts, began FROM s4
)
SELECT user_id, CAST(max(k) AS INTEGER) AS steps,
  min(date_diff('microsecond', began, ts)) FILTER (WHERE k = 4) / 1000000 AS fastest_seconds
FROM runs WHERE ts - began <= INTERVAL 2 DAY GROUP BY user_id"""
