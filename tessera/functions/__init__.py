"""Column expressions shared by the parsers and jobs."""

from tessera.functions.keys import key_fraction, keyed_side, keyed_fold
from tessera.functions.text import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    all_match,
    is_decimal,
    split_keep_empty,
    trim_spaces,
)

__all__ = [
    "DECIMAL_PATTERN",
    "INTEGER_PATTERN",
    "all_match",
    "is_decimal",
    "key_fraction",
    "keyed_fold",
    "keyed_side",
    "split_keep_empty",
    "trim_spaces",
]
