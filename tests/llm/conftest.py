"""Helpers for corpus tests: small tables of made-up documents, odd ones included."""

from __future__ import annotations

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, size string, row string, n_words string"


def prose(seed: int, words: int, vocabulary: int = 400) -> str:
    """Made-up text, the same for the same arguments."""
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(vocabulary)}" for _ in range(words))


@pytest.fixture(scope="session")
def documents(spark):
    """Copies, near copies, shared passages, a very long text, nulls, empty texts and repeated ids; extra columns clash."""
    base, passage = prose(1, 300), prose(2, 70)
    texts = [base, base, base.replace("w5 ", "x "), prose(3, 90) + "\n" + passage, passage + " " + prose(4, 80), passage,
             None, "", "  \n\t ", "one", "one", prose(5, 49), prose(5, 50), "a " * 200, prose(6, 20_000, 5_000),
             base.upper(), passage + " end", "x" * 5000 + " <|endoftext|> 'S naïve ÀÉ 日本 1234"]
    rows = [(i, t) for i, t in enumerate(texts)] + [(3, texts[3]), (4, prose(7, 60)), (None, base), (None, None)]
    return spark.createDataFrame([(i, t, "en" if t else None, f"s{n % 3}" if n % 5 else None, None, "clash", "clash", "clash") for n, (i, t) in enumerate(rows)], SCHEMA).repartition(3)


@pytest.fixture(scope="session")
def rows(documents):
    return [(r.doc_id, r.text or "") for r in documents.select("doc_id", "text").collect()]


@pytest.fixture(scope="session")
def nothing(documents):
    return documents.limit(0)
