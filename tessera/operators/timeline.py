"""What came last before each row, for keys of any size.

The rows of a key are put in order of time and cut into ranges, so that a key
with a large share of all rows is spread over many tasks.  A range is searched
by itself; what earlier ranges hold of the key that goes on into it is carried
over in a table with at most two rows for each range.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.session import cut_lineage


class Timeline:
    """``rows`` in order of ``time`` (bigint) within each ``key``; both must not be null.

    ``rows`` then holds an extra column ``_range``.
    """

    def __init__(self, rows: DataFrame, key: str, time: str, ranges: int | None = None):
        n = ranges or max(1, int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")))
        # Materialised, as rows must stay in the range that they were found in.  Rows of one key and time share a range.
        self.rows = cut_lineage(rows.repartitionByRange(n, key, time).withColumn("_range", F.spark_partition_id()))
        self.key, self.time = key, time
        ends = self.rows.groupBy("_range").agg(F.max(key).alias(key))
        # Keys that go on from one range to the next are the last of some range.
        self.across = cut_lineage(ends.select(key).distinct())

    def with_greatest(self, value: Column, name: str, strictly: bool) -> None:
        """Add column ``name``: the greatest ``value`` of the key's rows before each row, or up to its time unless ``strictly``."""
        ordered = Window.partitionBy("_range", self.key).orderBy(self.time).rangeBetween(Window.unboundedPreceding, -1 if strictly else 0)
        inside = self.rows.withColumn("_value", value)
        parts = inside.join(F.broadcast(self.across), self.key, "left_semi").groupBy(self.key, "_range").agg(F.max("_value").alias("_value"))
        earlier = Window.partitionBy(self.key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        carried = parts.select(self.key, "_range", F.max("_value").over(earlier).alias("_carried")).where("_carried IS NOT NULL")
        found = inside.withColumn("_inside", F.max("_value").over(ordered)).join(F.broadcast(carried), [self.key, "_range"], "left")
        self.rows = found.withColumn(name, F.greatest("_inside", "_carried")).drop("_value", "_inside", "_carried")

    def with_totals(self, values: dict[str, Column]) -> None:
        """Add a column for each of ``values``: its sum over the key's rows at times before each row's, null if there are none."""
        ordered = Window.partitionBy("_range", self.key).orderBy(self.time).rangeBetween(Window.unboundedPreceding, -1)
        parts = self.rows.join(F.broadcast(self.across), self.key, "left_semi").groupBy(self.key, "_range").agg(*[F.sum(v).alias(c) for c, v in values.items()])
        earlier = Window.partitionBy(self.key).orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
        carried = parts.select(self.key, "_range", *[F.sum(c).over(earlier).alias(f"_carried_{c}") for c in values])
        found = self.rows.select("*", *[F.sum(v).over(ordered).alias(f"_inside_{c}") for c, v in values.items()])
        found = found.join(F.broadcast(carried), [self.key, "_range"], "left")
        total = lambda c: F.coalesce(F.col(f"_inside_{c}") + F.col(f"_carried_{c}"), f"_inside_{c}", f"_carried_{c}")
        self.rows = found.select(*self.rows.columns, *[total(c).alias(c) for c in values])


def micros(moment: Column) -> Column:
    """A timestamp without time zone as microseconds since 1970."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01").cast("timestamp_ntz"), moment)


def last_entry(rows: DataFrame, entries: DataFrame, key: str, time: str, entry: list[str], ranges: int | None = None) -> DataFrame:
    """``rows`` with the last of ``entries`` of the same ``key`` at or before each row's ``time``.

    ``entries`` has ``key``, ``time`` and the columns ``entry``, which are added
    to ``rows``; of entries at one time, the greatest by these columns counts.
    Rows without a key, a time or such an entry get nulls.
    """
    shape = F.struct(F.col(time).alias("_at"), *[F.col(c) for c in entry])
    no_entry = F.lit(None).cast(entries.select(shape.alias("e")).schema["e"].dataType)
    packed = rows.select(F.struct(*[F.col(c) for c in rows.columns]).alias("_row"), key, time)
    no_row = F.lit(None).cast(packed.schema["_row"].dataType)
    usable = F.col(key).isNotNull() & F.col(time).isNotNull()
    given = entries.where(usable).select(no_row.alias("_row"), F.col(key).alias("_key"), micros(F.col(time)).alias("_time"), shape.alias("_entry"))
    asked = packed.where(usable).select("_row", F.col(key).alias("_key"), micros(F.col(time)).alias("_time"), no_entry.alias("_entry"))
    line = Timeline(given.union(asked), "_key", "_time", ranges)
    line.with_greatest(F.col("_entry"), "_last", strictly=False)
    found = line.rows.where("_row IS NOT NULL").select("_row", "_last").union(packed.where(~usable).select("_row", no_entry.alias("_last")))
    return found.select("_row.*", *[F.col("_last").getField(c).alias(c) for c in entry])


def totals_before(rows: DataFrame, key: str, at: str, known: str, within: int, values: dict[str, Column], ranges: int | None = None) -> DataFrame:
    """``rows`` with sums over the rows of the same ``key`` that were known shortly before each row.

    A row counts from its time ``known`` on.  For each row, those count that
    were known before its time ``at``, by at most ``within`` microseconds.
    ``values`` are columns of exact numbers (whole or decimal), as each sum is
    the difference of two running totals.  Sums over no row are 0; so are those
    of rows without a key or without ``at``.
    """
    numbered = rows.select(F.struct(*rows.columns).alias("_row"), F.monotonically_increasing_id().alias("_id"), F.col(key).alias("_key"), micros(F.col(at)).alias("_at"), micros(F.col(known)).alias("_known"), *[v.alias(c) for c, v in values.items()])
    # Each row stands in the timeline three times: where it becomes known, and at both ends of the span that it asks about.
    parts = [(0, F.col("_known")), (1, F.col("_at")), (-1, F.col("_at") - within)]
    moments = F.array(*[F.struct(F.lit(sign).alias("sign"), time.alias("time")) for sign, time in parts])
    spread = numbered.select("*", F.explode(moments).alias("_m")).where("_key IS NOT NULL AND _m.time IS NOT NULL")
    entry = F.col("_m.sign") == 0
    line = Timeline(
        spread.select("_id", "_key", F.col("_m.time").alias("_time"), F.col("_m.sign").alias("_sign"), F.when(F.col("_m.sign") == 1, F.col("_row")).alias("_row"), *[F.when(entry, F.col(c)).alias(f"_of_{c}") for c in values]),
        "_key",
        "_time",
        ranges,
    )
    line.with_totals({c: F.col(f"_of_{c}") for c in values})
    signed = lambda c: F.coalesce(F.when(F.col("_sign") == 1, F.col(c)).otherwise(-F.col(c)), F.lit(0))
    sums = line.rows.where("_sign <> 0").groupBy("_id").agg(F.max_by("_row", "_sign").alias("_row"), *[F.sum(signed(c)).alias(c) for c in values])
    alone = numbered.where("_key IS NULL OR _at IS NULL").select("_row", *[F.lit(0).alias(c) for c in values])
    return sums.select("_row", *values).union(alone).select("_row.*", *values)


def funnel(rows: DataFrame, key: str, time: str, kind: str, steps: list[str], within: int, ranges: int | None = None) -> DataFrame:
    """How far each ``key`` gets through ``steps``, one after the other, within so many microseconds.

    A run takes its steps at strictly rising times; anything may lie between.
    Returns ``key``, ``steps`` (the length of the longest run) and
    ``fastest_seconds`` (the least time from first to last of all steps).
    Rows without a key or a time are left out.

    The best run that reaches a step at some row is the one that began last, so
    each row needs only the latest begin among the rows before it that had
    reached the step before.
    """
    usable = rows.where(F.col(key).isNotNull() & F.col(time).isNotNull())
    known = F.array_position(F.array(*map(F.lit, steps)), F.col(kind)).cast("int")
    short = usable.select(F.col(key).alias("_key"), micros(F.col(time)).alias("_time"), F.coalesce(known, F.lit(0)).alias("_step")).distinct()
    line = Timeline(short, "_key", "_time", ranges)
    began = F.when(F.col("_step") == 1, F.col("_time"))
    for step in range(2, len(steps) + 1):
        line.with_greatest(began, f"_began{step}", strictly=True)
        began = F.when(F.col("_step") == step, F.col(f"_began{step}"))
    took = F.when(F.col("_step") == 1, F.lit(0).cast("long"))
    for step in range(2, len(steps) + 1):
        took = took.when(F.col("_step") == step, F.col("_time") - F.col(f"_began{step}"))
    reached = line.rows.select("_key", "_step", took.alias("_took")).withColumn("_took", F.when(F.col("_took") <= within, F.col("_took")))
    best = reached.groupBy("_key").agg(
        F.coalesce(F.max(F.when(F.col("_took").isNotNull(), F.col("_step"))), F.lit(0)).cast("int").alias("steps"),
        (F.min(F.when(F.col("_step") == len(steps), F.col("_took"))) / 1e6).alias("fastest_seconds"),
    )
    return best.withColumnRenamed("_key", key)
