"""Periodic runs against brute force over all stretches and periods."""

import random
import re

import pytest

from playmetrics.llm.periodic_text import find_periodic_text
from playmetrics.llm.word_automaton import periodic_runs
from tests.llm.helpers import documents, words


def brute_force(sequence, min_length=6, min_repeats=4):
    """Longest stretches for each period, without those that have a smaller period."""
    n, runs = len(sequence), []
    for period in range(1, n):
        start = 0
        for k in range(period, n + 1):
            if k == n or sequence[k] != sequence[k - period]:
                length = k - start
                if length >= max(min_length, min_repeats * period) and not any(
                        all(sequence[i] == sequence[i - q] for i in range(start + q, k)) for q in range(1, period)):
                    runs.append((start, length, period))
                start = k - period + 1
    return sorted(runs, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("repeats", [2, 4])
def test_runs_of_random_sequences(repeats):
    rng = random.Random(repeats)
    for _ in range(1500):
        letters = rng.randrange(1, 4)
        sequence = [rng.randrange(letters) for _ in range(rng.randrange(1, 40))]
        for _ in range(rng.randrange(3)):
            at = rng.randrange(len(sequence))
            sequence[at:at] = sequence[at:at + rng.randrange(1, 7)] * rng.randrange(2, 7)
        assert periodic_runs(sequence, 2 * repeats - 2, repeats) == brute_force(sequence, 2 * repeats - 2, repeats)


def made_up_texts() -> list:
    rng = random.Random(9)
    texts = [None, "", " \n ", "one", "a " * 5, "a\t" * 6, "a b " * 4, "é\n" * 7 + "x", "a a a a a b " * 9]
    for k in range(60):
        parts = []
        for _ in range(rng.randrange(1, 6)):
            some = words(rng.randrange(10 ** 6), rng.randrange(1, 9), rng.choice((2, 3, 1000)))
            parts += some * rng.randrange(1, 9)
            parts += some[:rng.randrange(len(some))]
            parts += words(rng.randrange(10 ** 6), rng.randrange(20), 5)
        texts.append(rng.choice((" ", "\n", "  ")).join(parts) + " " * (k % 3))
    return [*texts, " ".join(words(1, 7) * 30_000)]


def test_documents(spark):
    texts = made_up_texts()
    got = {r.doc_id: r for r in find_periodic_text(documents(spark, texts)).collect()}
    assert len(got) == len(texts)
    for k, text in enumerate(texts):
        w = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        want = brute_force(w) if len(w) < 10_000 else [(0, 210_000, 7)]
        assert [tuple(run) for run in got[k].runs] == want
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert got[k].collapsed == " ".join(x for i, x in enumerate(w) if i not in gone)


def test_repeated_rows_and_no_rows(spark):
    docs = documents(spark, ["a b " * 8]).selectExpr("cast(null as long) doc_id", "text", "text runs")
    assert [r.collapsed for r in find_periodic_text(docs.union(docs)).collect()] == ["a b", "a b"]
    assert find_periodic_text(docs.limit(0)).count() == 0
