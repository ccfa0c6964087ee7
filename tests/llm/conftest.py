"""Small document tables for the corpus operators."""

from __future__ import annotations

import pytest


@pytest.fixture(scope="session")
def odd_documents(spark):
    """Made-up rows: null and empty texts, repeated rows, a long text, no spaces, rare characters, a clashing column."""
    long_text = "the quick brown fox jumps over the lazy dog " * 3000
    rows = [(1, None, "en"), (2, "", None), (3, "123 !!", "en"), (4, "hello world again", "en"), (5, "hello world again", None),
            (5, "hello world again", None), (6, long_text, "en"), (7, "x" * 5000, "en"), (8, "été 漢字 \U0001f600 \x1c", "fr"),
            (None, "bonjour le monde", "fr"), (9, "mail a@b.example and +49 30 1234567", "en")]
    return spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, lang string, length int").repartition(3)
