"""Category indexes: many free-typed levels, a frequent one, nulls and unseen levels."""

from __future__ import annotations

from collections import Counter

import pytest

from tessera.operators.encoding import category_index, with_category_index


@pytest.fixture(scope="module")
def majors(spark):
    # Made-up majors: 100,000 different ones, of which some repeat, and one that a third of all rows have.
    many = spark.range(100_000).selectExpr("id", "concat('major ', id) AS major", "if(id % 2 = 0, 'f', 'm') AS gender")
    again = spark.range(300).selectExpr("id + 200000 AS id", "concat('major ', id % 70) AS major", "'f' AS gender")
    hot = spark.range(50_000).selectExpr("id + 300000 AS id", "'Economics' AS major", "string(null) AS gender")
    return many.union(again).union(hot)


def test_levels_are_numbered_as_by_a_plain_sort(majors):
    index = category_index(majors, ["major", "gender"])
    rows = majors.collect()
    for column in ("major", "gender"):
        counts = Counter(r[column] for r in rows if r[column] is not None)
        expected = {v: i for i, (v, _) in enumerate(sorted(counts.items(), key=lambda x: (-x[1], x[0])))}
        assert {r.level: r["index"] for r in index.where(f"feature = '{column}'").collect()} == expected


def test_every_row_gets_the_index_of_its_level(spark, majors):
    index = category_index(majors, ["major", "gender"])
    more = majors.union(spark.createDataFrame([(-1, "never seen", "f"), (-2, None, "m")], majors.schema))
    got = with_category_index(more, index, {"major": "major_index", "gender": "gender_index"})
    assert got.columns == ["id", "major", "gender", "major_index", "gender_index"]
    numbers = {(r.feature, r.level): r["index"] for r in index.collect()}
    rows = got.collect()
    assert len(rows) == 150_302
    assert all(r.major_index == numbers.get(("major", r.major)) and r.gender_index == numbers.get(("gender", r.gender)) for r in rows)
