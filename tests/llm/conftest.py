"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

DOCS = "doc_id long, text string, lang string, source string, n_chars long"


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents with nulls in every column, empty, blank and very long texts, and repeated rows."""
    chance = random.Random(5)
    word = lambda: "".join(chance.choices("abcdefgh", k=chance.randint(1, 9)))
    passage = " ".join(word() for _ in range(70))
    long = " ".join(word() for _ in range(30_000))
    rows = [
        (1, passage, "aa", "s", 1),
        (2, passage, "aa", "s", 1),
        (2, passage, "aa", "s", 1),
        (3, f"{word()} {passage}\n{word()} é", "bb", None, None),
        (4, None, None, "s", None),
        (5, "", "aa", None, 0),
        (6, " \t\n ", "aa", "t", 4),
        (7, long, "bb", "t", len(long)),
        (8, f"{long} tail", "bb", "t", len(long)),
        (None, passage, "aa", "s", 1),
        (None, None, None, None, None),
        (9, "one two", "aa", "t", 7),
        (10, "One TWO", None, "t", 7),
        (11, "!!! 123 ...", "aa", "u", 11),
    ]
    return spark.createDataFrame(rows, DOCS)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOCS)
