"""Small document tables for the corpus operators.  All texts are made up for the tests."""

from __future__ import annotations

import random

import pytest

COLUMNS = "doc_id long, text string, source string, row long, digest string, _size string"


def words(seed: int, n: int) -> str:
    pick = random.Random(seed)
    return " ".join("".join(pick.choice("abcdefghij") for _ in range(pick.randint(2, 7))) for _ in range(n))


def with_changes(text: str, every: int) -> str:
    """The text with every so-many-th word replaced."""
    return " ".join("changed" if i % every == every - 1 else w for i, w in enumerate(text.split(" ")))


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    """Nulls, blanks, repeats, ties, one very long text, and columns named like the operators' own."""
    long, plain = words(1, 30_000), words(2, 300)
    texts = [
        (1, plain, "a"), (2, plain, "a"), (3, plain, None), (4, with_changes(plain, 100), "a"), (5, words(3, 300), "b"),
        (6, None, "b"), (7, "", None), (8, " \n\t ", "b"), (9, "one two", "a"), (10, "Größe 日本語 😀  x\r\n\r\ny", "ü"),
        (11, long, "a"), (5, words(3, 300), "b"), (5, words(4, 200), "b"), (None, words(5, 150), "a"), (None, plain, None),
    ]
    return [(i, t, s, n, "x", None) for n, (i, t, s) in enumerate(texts)]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, COLUMNS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], COLUMNS)
