"""Rows that the tests make up, odd ones included."""

from __future__ import annotations

import random

DOCS = "doc_id long, text string, lang string, source string, n_chars long, shingle string, score int"


def words(seed: int, n: int, size: int = 4000) -> list[str]:
    """Made-up words, the same for the same seed."""
    rng = random.Random(seed)
    return [f"w{rng.randrange(size)}" for _ in range(n)]


def documents(spark, texts, sources=None):
    """A documents table that also has columns with names the operators use inside."""
    rows = [(k, t, "en", (sources or {}).get(k, f"s{k % 3}"), len(t or ""), "x", 7) for k, t in enumerate(texts)]
    return spark.createDataFrame(rows, DOCS)
