"""Small tables of documents that the tests build themselves."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def words():
    """A thousand made-up words, the same in every run."""
    draw = random.Random(7)
    return ["".join(draw.choice("abcdefghilmnoprstu") for _ in range(draw.randint(2, 9))) for _ in range(1000)]


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Null, empty, blank, short and very long texts, repeated rows, and a null in each other column."""
    long = "word " * 60_000
    rows = [
        (1, None, "en", "a"),
        (2, "", "en", None),
        (3, " \n\t\n ", None, "a"),
        (4, "one", "en", "a"),
        (5, long, "en", "b"),
        (6, "same line of five words\nsame line of five words", "en", "b"),
        (7, "same line of five words", "en", "b"),
        (7, "same line of five words", "en", "b"),
        (None, "no id", "en", "b"),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
