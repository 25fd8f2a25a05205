"""Typed columns from JSON text whose properties are not known beforehand.

A text is first cut into its top-level properties, each with the original text
of its value, by a small reader.  All else is grouping: the kinds of values that
a property has decide on one type for its column.  Values that the type cannot
hold exactly keep their original text beside the columns.

Defined results: a null text has no properties and is left out.  A text that is
no JSON object, or names a property twice, is quarantined.  Property names are
compared exactly.  Columns whose names differ only in case, or are taken by the
table's own columns, get a number at the end; their metadata names the property.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.session import cut_lineage

_SPACE = " \t\n\r"


def _refuse(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


#: Values are checked in full; numbers stay text, so that long ones are not worked out.
_values = json.JSONDecoder(parse_float=str, parse_int=str, parse_constant=_refuse)


def members(text: str) -> list[tuple[str, str]] | None:
    """Name and original value text of each top-level property; None if it is no object or names one twice."""

    def skip(at: int) -> int:
        while text[at : at + 1] and text[at] in _SPACE:
            at += 1
        return at

    at, found = skip(0), {}
    if text[at : at + 1] != "{":
        return None
    at = skip(at + 1)
    if text[at : at + 1] == "}" and skip(at + 1) == len(text):
        return []
    try:
        while True:
            name, at = _values.raw_decode(text, at)
            at = skip(at)
            if not isinstance(name, str) or text[at : at + 1] != ":" or name in found:
                return None
            start = skip(at + 1)
            _, at = _values.raw_decode(text, start)
            found[name] = text[start:at]
            at = skip(at)
            if text[at : at + 1] == "}":
                return list(found.items()) if skip(at + 1) == len(text) else None
            if text[at : at + 1] != ",":
                return None
            at = skip(at + 1)
            if text[at : at + 1] != '"':
                return None
    except (ValueError, RecursionError):
        return None


def kind_of(value: Column) -> Column:
    """The kind of a value from its original text."""
    first = F.substring(value, 1, 1)
    whole = value.rlike(r"^-?[0-9]+$") & value.try_cast("bigint").isNotNull()
    return (
        F.when(first == '"', "text").when(first == "{", "object").when(first == "[", "list").when(first == "n", "null")
        .when(first.isin("t", "f"), "boolean").when(whole, "whole").otherwise("number")
    )


def column_type(kinds: Column) -> Column:
    """One type for all values of a property, by the set of their ``kinds``."""
    real = F.array_sort(F.array_remove(kinds, "null"))
    is_ = lambda *names: real == F.array(*map(F.lit, names))
    return (
        F.when(is_("whole"), "bigint").when(is_("number") | is_("number", "whole"), "double")
        .when(is_("text"), "string").when(is_("boolean"), "boolean").otherwise("variant")
    )


@dataclass
class Properties:
    """``kinds``: ``property``, ``kind``, ``n_rows``, ``column_type``.  ``typed``: the rows with a column for
    each property and ``kept_text``, original texts by property.  ``quarantine``: rows that cannot be read."""

    kinds: DataFrame
    typed: DataFrame
    quarantine: DataFrame


def typed_properties(df: DataFrame, text_col: str) -> Properties:
    """Turn the JSON objects in ``text_col`` into typed columns beside the other columns of ``df``."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.map_(pa.string(), pa.string())
        for batch in batches:
            found = pa.array([members(t) for t in batch.column("text").to_pylist()], kind)
            yield pa.RecordBatch.from_arrays([batch.column("row"), found], ["row", "held"])

    own = [c for c in df.columns if c != text_col]
    packed = df.where(F.col(text_col).isNotNull()).select(F.struct(*[F.col(f"`{c}`") for c in df.columns]).alias("row"), F.col(text_col).alias("text"))
    row_type = packed.schema["row"].dataType.simpleString()
    read = cut_lineage(packed.mapInArrow(cut, f"row {row_type}, held map<string,string>"))

    values = read.where("held IS NOT NULL").select(F.explode("held").alias("property", "value"))
    counts = values.groupBy("property", kind_of(F.col("value")).alias("kind")).agg(F.count(F.lit(1)).alias("n_rows"))
    counts = cut_lineage(counts)
    types = counts.groupBy("property").agg(column_type(F.collect_set("kind")).alias("column_type"))
    kinds = counts.join(types, "property").select("property", "kind", "n_rows", "column_type")

    taken, columns, kept = {c.lower() for c in [*own, "kept_text"]}, [], []
    for name, type_ in sorted(map(tuple, types.collect())):
        column, n = name, 1
        while column.lower() in taken or not column:
            n += 1
            column = f"{name}_{n}"
        taken.add(column.lower())
        text = F.element_at("held", F.lit(name))
        if type_ == "string":
            value = F.from_json(F.concat(F.lit('{"v":'), text, F.lit("}")), "v string")["v"]
        elif type_ == "variant":
            value = F.try_parse_json(text)
        else:
            value = text.try_cast(type_)
        columns.append(value.alias(column, metadata={"property": name}))
        exact = F.lit(True)
        if type_ == "double":
            # A decimal is held exactly if it is the shortest text of its double, or the same number written otherwise.
            exact = value.cast("string").try_cast("decimal(38,18)").eqNullSafe(text.try_cast("decimal(38,18)")) & text.try_cast("decimal(38,18)").isNotNull()
        elif type_ == "variant":
            exact = value.isNotNull() & ~kind_of(text).isin("number", "object", "list")
        kept.append(F.when(text.isNotNull() & (text != "null") & ~exact, F.struct(F.lit(name).alias("key"), text.alias("value"))))
    texts = F.map_from_entries(F.filter(F.array(*kept), lambda x: x.isNotNull())) if kept else F.lit(None).cast("map<string,string>")
    typed = read.where("held IS NOT NULL").select(*[F.col("row").getField(c).alias(c) for c in own], *columns, texts.alias("kept_text"))
    return Properties(kinds, typed, read.where("held IS NULL").select("row.*"))
