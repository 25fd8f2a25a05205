"""Line parsers on made-up odd lines: tabs, padding, gaps, wrong widths, bad tokens."""

from __future__ import annotations

from tessera.functions.text import is_decimal
from tessera.sources.lines import quarantine

SCHEMA = "file_name string, line_no int, line string"


def lines(spark, name, texts):
    return spark.createDataFrame([(name, i + 1, t) for i, t in enumerate(texts)], SCHEMA)


def test_a_line_break_after_a_number_is_not_a_number(spark):
    fields = spark.createDataFrame([("1.5",), ("1.5\n",), ("1.5\r",), ("-2",)], "x string")
    assert [r.ok for r in fields.select(is_decimal(fields.x).alias("ok")).collect()] == [True, False, False, True]
