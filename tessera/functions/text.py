"""Text-field expressions used to validate and split raw lines.

All of these are built-in Spark SQL expressions, so they run inside
whole-stage code generation (or as JVM-side higher-order functions) and never
in Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A plain decimal number: optional minus sign, digits, optional fraction, and
# nothing after it (``$`` would let a line break through).
DECIMAL_PATTERN = r"^-?[0-9]+(\.[0-9]+)?\z"
# A plain integer: optional minus sign and digits.
INTEGER_PATTERN = r"^-?[0-9]+\z"


def split_keep_empty(line: Column, pattern: str) -> Column:
    """Split on a regex, keeping empty fields (including trailing ones)."""
    return F.split(line, pattern, -1)


def trim_spaces(line: Column) -> Column:
    """Remove leading and trailing spaces only; tabs are kept."""
    return F.regexp_replace(line, r"^ +| +\z", "")


def is_decimal(field: Column) -> Column:
    """True when ``field`` is a plain decimal number."""
    return F.coalesce(field.rlike(DECIMAL_PATTERN), F.lit(False))


def all_match(fields: Column, pattern: str, start: int = 1, length: int | None = None) -> Column:
    """True when every element of ``fields`` from 1-based ``start`` matches ``pattern``.

    ``length`` limits the check to that many elements; by default the rest of
    the array is checked.
    """
    arr = fields if start == 1 and length is None else F.slice(
        fields, start, length if length is not None else F.size(fields)
    )
    return F.forall(arr, lambda x: F.coalesce(x.rlike(pattern), F.lit(False)))
