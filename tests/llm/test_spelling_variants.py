"""Spelling variants against brute force over all pairs of words."""

import random
import re
from collections import Counter

import pytest

from playmetrics.llm import spelling_variants
from playmetrics.llm.spelling_variants import group_variants, letter_runs
from tests.llm.helpers import documents


def near(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(b) == len(a) + 1 and any(b[:k] + b[k + 1:] == a for k in range(len(b)))


def expected(counts: dict[str, int]) -> list[tuple]:
    forms, rows = {}, {}
    for word, n in counts.items():
        others = [(-counts[w], w) for w in counts if near(word, w)]
        form_n, form = min(others, default=(0, None))
        forms[word] = form if form and -form_n >= 5 * n else None
        rows[word] = [n, len(others), -form_n if forms[word] else None]
    for word in counts:
        root = word
        while forms[root]:
            root = forms[root]
        rows[word] = (word, forms[word], root, *rows[word])
    return sorted(rows.values())


def made_up_texts() -> list:
    rng = random.Random(5)
    stems = ["".join(rng.choice("aabéÿc") for _ in range(rng.randrange(5, 10))) for _ in range(60)]
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "b" * 3000, "b" * 2999, "short"] * 5
    for k, times in enumerate((5, 26, 180, 1000)):  # each is near the next one only
        words += ["cécécé" + "xyz"[:k]] * times
    for stem in stems:
        words += [stem] * rng.choice((5, 30, 200, 1100))
        for _ in range(6):
            at, letter = rng.randrange(len(stem)), rng.choice("abéÉ")
            words += [stem[:at] + letter + stem[at + rng.randrange(2):]] * rng.choice((4, 5, 6, 30))
    rng.shuffle(words)
    texts = [rng.choice((" ", "-", "7", "\n", "ł")).join(words[k::50]) for k in range(50)]
    return [*texts, None, "", "ABCDEF abcdef", "Éabcdef éabcdef " * 5]


@pytest.mark.parametrize("index_words", [40, 30_000])
def test_variants_equal_brute_force(spark, monkeypatch, index_words):
    monkeypatch.setattr(spelling_variants, "INDEX_WORDS", index_words)
    texts = made_up_texts()
    lower = [re.sub("[A-Z]", lambda m: m[0].lower(), text or "") for text in texts]
    counts = Counter(w for text in lower for w in re.findall("[a-zÀ-ÿ]+", text) if len(w) >= 6)
    want = expected({w: n for w, n in counts.items() if n >= 5})
    got = group_variants(letter_runs(documents(spark, texts))).collect()
    assert sorted(tuple(r) for r in got) == want
    assert any(r.root not in (r.word, r.form) for r in got)


def test_no_words(spark):
    docs = documents(spark, [None, "", "1 2 3"])
    assert group_variants(letter_runs(docs)).count() == 0 == group_variants(letter_runs(docs.limit(0))).count()
