"""Small tables for the training-data jobs."""

from __future__ import annotations

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `_part` string"


@pytest.fixture(scope="session")
def words():
    """Text number i of n invented words; texts of different i share none."""
    return lambda i, n: " ".join(f"w{i}x{k}" for k in range(n))


@pytest.fixture(scope="session")
def odd_docs(spark, words):
    """Invented documents: NULLs, empty and very long texts, copies, a repeated row, a clashing column."""
    rows = [
        (1, words(1, 60), "en", "a", 400, "x"), (2, words(1, 60).upper(), "en", "a", 400, None),
        (3, words(1, 60) + " more", "en", None, None, "x"), (4, None, None, None, None, None),
        (5, "", "de", "b", 0, "x"), (6, "one two", "de", "b", 7, "x"), (6, "one two", "de", "b", 7, "x"),
        (7, words(7, 30_000), "en", "c", 300_000, "x"), (None, "no id here", "en", "a", 10, "x"),
        (8, "Ünï  <|endoftext|> it's  \n\n we'll", "fr", "b", 20, "x"),
    ]
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="session")
def no_docs(odd_docs):
    return odd_docs.where("false")
