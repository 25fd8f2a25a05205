"""Exact deduplication by merging runs of text digests in a tree.

Documents are dealt into runs by a hash of their row.  Each run holds every
text digest once, with the identifier that stays and a row count.  Runs are
then exchanged and merged ``fan_in`` at a time until one is left, keeping the
winning identifier at every level, and the winners are handed back down to the
documents of the first runs.  A text shared by a third of all rows is
therefore one entry per run, never one group of rows in a task.

Only digests travel: a document's text is read once and never shuffled.  Two
texts are taken as equal when SHA-256, byte length and a second, independent
64-bit hash all agree, and that is compared again in every merge.

Defined results: a null text counts as empty, and all empty texts are copies
of each other.  A null identifier loses against any other.  Of rows repeated
with the same text and identifier exactly one is kept.  An empty table gives
an empty result.  Other columns play no part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.frames import keep_marked, text_of
from tessera.session import cut_lineage, read_table

SAME_TEXT = ["digest", "n_bytes", "check"]

#: The exact answer in SQL, for checks.
EXACT_COPIES_SQL = """
SELECT doc_id,
       max(doc_id) OVER same AS keep_id,
       count(*) OVER same AS group_size,
       doc_id = max(doc_id) OVER same AS kept,
       sha256(coalesce(text, '')) AS text_sha256
FROM documents
WINDOW same AS (PARTITION BY coalesce(text, ''))
"""


def merge_runs(level: DataFrame, runs: int, fan_in: int, winner) -> DataFrame:
    """Merge runs of (digest, winner, count) until a single run is left."""
    while runs > 1:
        runs = -(-runs // fan_in)
        level = (
            level.withColumn("run", F.floor(F.col("run") / fan_in).cast("int"))
            .groupBy("run", *SAME_TEXT)
            .agg(winner("keep").alias("keep"), F.sum("n").alias("n"))
        )
    return level.drop("run")


def exact_copies(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    keep: str = "smallest",
    runs: int = 64,
    fan_in: int = 8,
) -> DataFrame:
    """One row per document with its group of equal texts.

    Returns ``doc_id``, ``keep_id`` (the identifier that stays), ``group_size``,
    ``kept`` and ``text_sha256``.  ``keep`` is ``smallest`` or ``largest``.
    """
    if keep not in ("smallest", "largest"):
        raise ValueError(f"keep must be smallest or largest, not {keep!r}")
    winner = F.max if keep == "largest" else F.min
    text = text_of(docs, text_col)
    rows = docs.select(
        docs[id_col].alias("doc_id"),
        F.unhex(F.sha2(text, 256)).alias("digest"),
        F.octet_length(text).alias("n_bytes"),
        F.xxhash64(text).alias("check"),
        F.monotonically_increasing_id().alias("row"),
    )
    # Materialised, so that row numbers stay what they are when a task is repeated.
    rows = cut_lineage(rows.withColumn("run", F.pmod(F.xxhash64("row"), F.lit(runs)).cast("int")))
    # Without an identifier a row sorts behind every row that has one, whichever end wins.
    has_id = F.col("doc_id").isNotNull() if keep == "largest" else F.col("doc_id").isNull()
    entry = F.struct(has_id.alias("rank"), F.col("doc_id"), F.col("row"))
    first = rows.groupBy("run", *SAME_TEXT).agg(winner(entry).alias("keep"), F.count(F.lit(1)).alias("n"))
    groups = merge_runs(first, runs, fan_in, winner)
    answers = first.select("run", *SAME_TEXT).join(groups, SAME_TEXT)
    return rows.join(answers, ["run", *SAME_TEXT]).select(
        "doc_id",
        F.col("keep.doc_id").alias("keep_id"),
        F.col("n").alias("group_size"),
        (F.col("row") == F.col("keep.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", keep: str = "smallest") -> DataFrame:
    """``docs`` with one row of every group of equal texts, columns unchanged."""
    return keep_marked(docs, exact_copies(docs, id_col, text_col, keep), id_col, text_col)


def exact_copy_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with its group of identical texts, of which the largest ``doc_id`` stays."""
    return exact_copies(read_table(spark, tables_dir, "documents"), keep="largest")
