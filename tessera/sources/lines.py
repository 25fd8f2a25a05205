"""Parsing of delivered text files that arrive as line tables.

A line table has one row per line of a delivered file: ``file_name``,
``line_no`` (1-based) and ``line``.  A :class:`LineFormat` says how a line
splits into fields and which checks a line must pass; :func:`parse_lines`
applies it with built-in expressions only, so parsing is one narrow,
code-generated projection over the scan.  Every line keeps its
``(file_name, line_no)`` so a bad line can be traced to its file.

The checks are ordered and the first one that fails names the line's
``reason``; valid lines have a null reason.  :func:`valid_rows` and
:func:`quarantine` split the parsed table on that column.
"""

from __future__ import annotations

from dataclasses import dataclass, field
from typing import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions.text import split_keep_empty, trim_spaces

# A check takes the array of fields and returns a boolean column.
Check = Callable[[Column], Column]


@dataclass(frozen=True)
class LineFormat:
    """How to split a line and which checks a data line must pass.

    ``separator`` is a Java regex.  ``trim`` removes leading and trailing
    spaces (never tabs) before splitting.  ``strip_suffix`` removes one
    trailing occurrence of that literal text first.  With ``header`` the first
    line of every file is the header and is not data.
    """

    columns: tuple[str, ...]
    separator: str
    checks: tuple[tuple[str, Check], ...] = field(default_factory=tuple)
    header: bool = True
    trim: bool = False
    strip_suffix: str | None = None


def data_lines(lines: DataFrame, header: bool = True) -> DataFrame:
    """The data lines of a line table: line 1 of every file is the header."""
    return lines.where(F.col("line_no") != 1) if header else lines


def split_fields(line: Column, fmt: LineFormat) -> Column:
    """The fields of a line as an array of text."""
    out = line
    if fmt.strip_suffix:
        out = F.regexp_replace(out, "\\Q" + fmt.strip_suffix + "\\E\\z", "")
    if fmt.trim:
        out = trim_spaces(out)
    return split_keep_empty(out, fmt.separator)


def parse_lines(lines: DataFrame, fmt: LineFormat) -> DataFrame:
    """Split every data line into ``fields`` and name the first failed check.

    Output columns: ``file_name``, ``line_no``, ``line``, ``fields``
    (array<string>) and ``reason`` (null for a valid line).
    """
    rows = data_lines(lines, fmt.header).select("file_name", "line_no", "line")
    rows = rows.withColumn("fields", split_fields(F.col("line"), fmt))
    reason: Column | None = None
    for name, check in fmt.checks:
        failed = ~F.coalesce(check(F.col("fields")), F.lit(False))
        reason = F.when(failed, F.lit(name)) if reason is None else reason.when(failed, F.lit(name))
    if reason is None:
        reason = F.lit(None).cast("string")
    return rows.withColumn("reason", reason)


def valid_rows(parsed: DataFrame) -> DataFrame:
    """Lines of a parsed table that passed every check."""
    return parsed.where(F.col("reason").isNull())


def quarantine(parsed: DataFrame) -> DataFrame:
    """Lines that cannot enter a model: file, line number, raw line and reason."""
    return parsed.where(F.col("reason").isNotNull()).select("file_name", "line_no", "line", "reason")


def field_values(columns: tuple[str, ...], cast: str | None = "double", start: int = 0) -> list[Column]:
    """Project fields ``start``.. of a parsed row to named, typed columns.

    ``try_cast`` is used so that the projection can never fail: the optimiser
    may evaluate it before a filter on ``reason`` has removed invalid lines,
    and on valid lines it is the same as a plain cast.
    """
    out = []
    for i, name in enumerate(columns[start:], start=start):
        col = F.get(F.col("fields"), i)
        out.append((col.try_cast(cast) if cast else col).alias(name))
    return out
