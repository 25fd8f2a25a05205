"""Small helpers shared by the corpus operators."""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.session import cut_lineage


def fresh_names(df: DataFrame, *wanted: str) -> list[str]:
    """Column names like ``wanted`` that ``df`` does not use yet, whatever its own columns are called."""
    taken = {c.lower() for c in df.columns}
    out = []
    for name in wanted:
        candidate = f"_{name}"
        while candidate.lower() in taken:
            candidate = f"_{candidate}"
        taken.add(candidate.lower())
        out.append(candidate)
    return out


def text_of(df: DataFrame, column: str) -> Column:
    """The text column as a string, a null text counting as empty."""
    return F.coalesce(df[column].cast("string"), F.lit(""))


def shuffle_width(df: DataFrame) -> int:
    """How many ranges or buckets to cut a table into: the session's number of shuffle partitions."""
    return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def as_uri(spark: SparkSession, path: str) -> str:
    """A folder's address with its scheme, as readers outside Spark want it; a bare path is in the store that Spark takes it to be in."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    store = folder.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf())
    return re.sub("^file:/+", "file:///", store.makeQualified(folder).toString())


def keep_marked(docs: DataFrame, marks: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """The rows of ``docs`` that ``marks`` keeps, columns unchanged.

    ``marks`` has one row per document: ``doc_id``, ``text_sha256`` and
    ``kept``.  Where rows repeated with identifier and text share one mark to
    keep, one of them stays.
    """
    rows = marks.groupBy("doc_id", "text_sha256").agg(F.max("kept").alias("kept"), F.count(F.lit(1)).alias("n"))
    rows = cut_lineage(rows.where("NOT kept OR n > 1"))
    lost_id, lost_text = fresh_names(docs, "lost_id", "lost_text")
    losers = rows.where("NOT kept").select(F.col("doc_id").alias(lost_id), F.col("text_sha256").alias(lost_text))
    same = docs[id_col].eqNullSafe(F.col(lost_id)) & (F.sha2(text_of(docs, text_col), 256) == F.col(lost_text))
    left = docs.join(losers, same, "left_anti")
    if rows.where("kept").isEmpty():
        return left
    (whole,) = fresh_names(left, "whole")
    return left.withColumn(whole, text_of(left, text_col)).dropDuplicates([id_col, whole]).drop(whole)
