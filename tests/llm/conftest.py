"""Rows that the corpus tests share."""

from __future__ import annotations

import random

import pytest

SYLLABLES = ["an", "ber", "co", "dul", "es", "fi", "gor", "hu", "ine", "jo", "ka", "lum", "mer", "no", "pla"]


def prose(seed: int, words: int) -> str:
    """Invented prose: the same seed gives the same text."""
    chance = random.Random(seed)
    return " ".join("".join(chance.choices(SYLLABLES, k=chance.randint(1, 3))) for _ in range(words))


@pytest.fixture
def odd_documents(spark):
    """Made-up documents with nulls, blank and long texts, repeated rows and clashing extra columns."""
    rows = [(1, prose(1, 40), "en", "web", 5, 9), (2, None, None, None, None, 1), (3, "", "en", "web", 0, 1),
            (4, " \t\n ", "en", None, 4, 1), (5, prose(5, 30000), "en", "books", 1, 2), (6, "one", "en", "web", 3, 1),
            (6, "one", "en", "web", 3, 1), (7, prose(1, 40), None, "books", 5, 1), (8, prose(8, 400), "en", "web", 1, 7)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, size int")
