"""Judging captured pages by dated domain lists.

A list changes over time: domains are added and removed on given days.  Its
entries are turned into intervals in which a domain is listed, and every
capture is held against the intervals that cover the day it was fetched, for
its host and every domain above it.

Only different pairs of host and day are looked up, so a host with a third of
all captures costs as much as any other.

Defined results: an address without a host, a null one or a capture without a
time matches nothing.  A domain added and removed on one day is listed.
Repeated entries count once, repeated captures are judged one by one.  Other
columns are carried along, whatever their names.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.frames import fresh_names


def host_of(url: Column) -> Column:
    """The lower-case host of an address, null where there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:\s]+)", 1)
    return F.nullif(F.rtrim(host, F.lit(".")), F.lit(""))


def listed_intervals(entries: DataFrame) -> DataFrame:
    """Intervals (``list``, ``domain``, ``since``, ``until``) from dated entries.

    ``entries`` has ``list``, ``domain``, ``day`` and ``listed`` (false for a
    removal).  ``until`` is the day of the domain's next entry, when a later
    interval may begin, and null for the last one.
    """
    domain = F.regexp_replace(F.lower(F.trim("domain")), r"^\*?\.|\.$", "")
    days = entries.groupBy("list", domain.alias("domain"), F.to_date("day").alias("since")).agg(F.max("listed").alias("listed"))
    known = days.where("domain IS NOT NULL AND since IS NOT NULL AND list IS NOT NULL")
    later = F.lead("since").over(Window.partitionBy("list", "domain").orderBy("since"))
    return known.withColumn("until", later).where("listed").drop("listed")


def judge_captures(captures: DataFrame, entries: DataFrame, url_col: str = "url", time_col: str = "fetched_at") -> DataFrame:
    """``captures`` with ``host``, ``fetch_day``, ``lists`` (those that name it that day, sorted) and ``listed``.

    These four replace columns of the same names.
    """
    host, day = fresh_names(captures, "host", "day")
    rows = captures.withColumn(host, host_of(captures[url_col])).withColumn(day, F.to_date(captures[time_col]))
    lookups = rows.select(F.col(host).alias("look_host"), F.col(day).alias("look_day")).dropna().distinct()
    labels = F.split("look_host", r"\.")
    above = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    spans = listed_intervals(entries)
    found = (
        lookups.withColumn("domain", F.explode(above))
        .join(spans, "domain")
        .where((F.col("since") <= F.col("look_day")) & (F.col("until").isNull() | (F.col("look_day") < F.col("until"))))
        .groupBy("look_host", "look_day")
        .agg(F.sort_array(F.collect_set("list")).alias("look_lists"))
    )
    for_host, for_day, named = fresh_names(rows, "look_host", "look_day", "look_lists")
    found = found.select(F.col("look_host").alias(for_host), F.col("look_day").alias(for_day), F.col("look_lists").alias(named))
    judged = rows.join(found, (F.col(host) == F.col(for_host)) & (F.col(day) == F.col(for_day)), "left")
    own = [F.col(f"`{c}`") for c in captures.columns if c.lower() not in ("host", "fetch_day", "lists", "listed")]
    return judged.select(
        *own,
        F.col(host).alias("host"),
        F.col(day).alias("fetch_day"),
        F.coalesce(named, F.array().cast("array<string>")).alias("lists"),
        F.col(named).isNotNull().alias("listed"),
    )
