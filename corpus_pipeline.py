"""From raw documents to packed training sequences.

Each stage takes the documents that the one before kept and returns those that
it keeps; the last returns token sequences.  Between stages the documents are
stored, so that a lost executor costs no more than the stage it was in.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.llm.exact_dedup import drop_exact_copies
from tessera.llm.mixing import mixed_corpus
from tessera.llm.near_dedup import drop_near_duplicates
from tessera.llm.packing import pack_documents
from tessera.llm.tokens import default_tokenizer
from tessera.llm.toxicity import drop_toxic
from tessera.session import read_table, work_path


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that a model of the labelled ones finds toxic."""
    return drop_toxic(docs, read_table(spark, sf_dir, "labels"))


def without_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each text."""
    return drop_exact_copies(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or thin out each source to its share of the mixture."""
    return mixed_corpus(docs, length_col="n_chars")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of equal length, with alike documents side by side."""
    return pack_documents(docs, default_tokenizer())


STAGES = [
    ("toxicity", without_toxic),
    ("exact copies", without_copies),
    ("near duplicates", without_near_copies),
    ("mixture", mixed),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stored = work_path(spark, f"corpus-{name.replace(' ', '-')}", unique=True)
        stage(spark, docs, sf_dir).write.parquet(stored)
        docs = spark.read.parquet(stored)
    return docs
