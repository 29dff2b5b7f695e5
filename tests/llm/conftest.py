"""Helpers for tests of the text operators."""

from __future__ import annotations

import pytest

# Made-up rows: nulls, blanks, a repeated row, a repeated id, and very short and long texts.
ODD_TEXTS = [
    (1, None, "en", "a"), (2, "", "en", "a"), (3, " \n\t ", None, None), (4, "one", "en", "b"), (4, "one", "en", "b"),
    (4, "another text under the same id", "de", "b"), (None, "a text without an id", "en", "a"), (5, "word " * 30_000, "en", "a"),
]
DOCUMENTS = "doc_id long, text string, lang string, source string"


@pytest.fixture(scope="session")
def odd_documents(spark):
    return spark.createDataFrame(ODD_TEXTS, DOCUMENTS)


@pytest.fixture(scope="session")
def no_documents(spark):
    return spark.createDataFrame([], DOCUMENTS)
