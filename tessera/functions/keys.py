"""Seeded, partition-independent assignment of rows to sides and folds.

A row's side depends only on its key and a seed: the first 8 hex digits of
``md5("<seed>:<key>")`` read as an unsigned 32-bit integer and divided by
2**32 give a fraction in [0, 1).  The rule is the same in every run, on every
partitioning, and in any SQL engine that has ``md5``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def key_fraction(key: Column, seed: int = 42) -> Column:
    """A fraction in [0, 1) fixed by ``key`` and ``seed``."""
    digest = F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint") / F.lit(4294967296.0)


def keyed_side(key: Column, train_share: float = 0.7, seed: int = 42) -> Column:
    """'train' for about ``train_share`` of the keys and 'test' for the rest."""
    return F.when(key_fraction(key, seed) < F.lit(train_share), F.lit("train")).otherwise(F.lit("test"))


def keyed_fold(key: Column, num_folds: int = 2, seed: int = 42) -> Column:
    """Fold number 0..num_folds-1 of about equal size, fixed by key and seed."""
    return F.floor(key_fraction(key, seed) * F.lit(num_folds)).cast("int")
