"""Small tables with odd rows for the document operators. All texts are made up for the tests."""

import random

import pytest

DOC_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, text_key string, host string"


@pytest.fixture(scope="session")
def prose():
    """A function that makes repeatable pseudo-prose of a number of words."""

    def make(seed: int, words: int, syllables: str = "the ing ter ath lo ni ka ru sel mo") -> str:
        rng = random.Random(seed)
        parts = syllables.split()
        return " ".join("".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words))

    return make


@pytest.fixture(scope="session")
def odd_docs(spark, prose):
    """Nulls, empty, blank and very long texts, repeated rows, repeated ids and extra columns with clashing names."""
    long_text = prose(1, 30_000)
    rows = [
        (1, prose(2, 80), "en", "a", 1, "x", "y"),
        (1, prose(2, 80), "en", "a", 1, "x", "y"),
        (1, prose(3, 80), "en", None, None, None, None),
        (2, None, None, None, None, None, None),
        (3, "", "", "", 0, "", ""),
        (4, " \n\t ", "??", "a", 4, "x", "y"),
        (None, prose(4, 80), "en", "b", 1, "x", "y"),
        (5, long_text, "en", "b", 1, "x", "y"),
        (6, long_text + " end", "en", "b", 1, "x", "y"),
        (7, "word", "en", "b", 4, "x", "y"),
    ]
    return spark.createDataFrame(rows, DOC_SCHEMA)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], DOC_SCHEMA)
