import random
import re

from playmetrics.llm.licence_scan import scan_licences
from playmetrics.llm.licence_templates import FULL_TEXTS, all_templates
from tests.llm.helpers import documents, words


def _brute_force(text: str, templates: list[tuple[str, str]], min_dice: float) -> list[tuple[str, int, int]]:
    """Licence, first and last pair of the best passages, from every stretch of the text."""
    pairs_of = lambda words: list(zip(words, words[1:]))
    own, found = pairs_of(text.split()), []
    for name, template in templates:
        opening, known = pairs_of(template.split())[0], set(pairs_of(template.split()))
        for first in range(len(own)):
            if first and own[first - 1] in known and own[first] != opening:
                continue
            stretches = []
            for last in range(first, len(own)):
                here = set(own[first:last + 1])
                dice = 2 * len(here & known) / (len(here) + len(known))
                if own[first] in known and own[last] in known and dice >= min_dice:
                    stretches.append((2 * len(here & known) - len(here), dice, -first, name, last))
            found += [max(stretches)] if stretches else []
    kept = []
    for new in sorted(found, reverse=True):
        if all(-new[2] > old[4] + 1 or -old[2] > new[4] + 1 for old in kept):
            kept.append(new)
    return sorted((name, -before, last) for _, _, before, name, last in kept)


def test_passages_equal_those_of_brute_force(spark):
    rng = random.Random(4)
    templates = [("a", " ".join("klmnopqr")), ("b", "k l m k l x y"), ("c", "s t u")]
    texts = [" ".join(rng.choice(["k l m n o", "p q r", "k l m", "k l x y", "s t u", "s t", "z", "r", "k"])
                      for _ in range(rng.randrange(1, 9))) for _ in range(150)]
    got = {k: [] for k in range(len(texts))}
    for r in scan_licences(documents(spark, texts), templates=templates, min_dice=0.7).collect():
        start = r.position if r.part == "passage" else 0
        got[r.doc_id].append((r.licence, start, start + len(r.matched_text.split()) - 2))
    want = {k: _brute_force(text, templates, 0.7) for k, text in enumerate(texts)}
    assert sum(map(len, want.values())) > 100
    assert {k: sorted(found) for k, found in got.items()} == want


def test_a_text_of_many_licences(spark):
    body = " ".join(words(8, 30))
    text = f"\n\n{body}\n\n".join([FULL_TEXTS["MIT"].strip(), FULL_TEXTS["BSD-3-Clause"].strip()] * 50)
    rows = scan_licences(documents(spark, [text])).collect()
    assert sorted(r.licence for r in rows) == ["BSD-3-Clause"] * 50 + ["MIT"] * 50
    assert {r.dice for r in rows} == {1.0}


def test_notices_and_whole_licences_are_found(spark):
    body = " ".join(words(7, 60))
    texts = [f"{body}\nReleased under the MIT license\n{body}", f"{body}\n\n{FULL_TEXTS['ISC'].strip()}\n\n{body}",
             FULL_TEXTS["MIT"].replace("persons", "people").replace("\n", " "), f"{body} license {body}", None, "",
             "license"]
    rows = scan_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.part, r.position, r.licence) for r in rows) == [
        (0, "line", 1, "MIT"), (1, "block", 1, "ISC"), (2, "line", 0, "MIT")]
    assert all(0.85 <= r.dice <= 1 for r in rows)
    assert scan_licences(documents(spark, [])).count() == 0


def test_long_templates_are_found_with_changed_words(spark):
    """A changed word takes two pairs at most, so that enough are left of 27 pairs or more after two changes."""
    texts, want = [], []
    for name, text in all_templates():
        parts = text.split()
        if len({*zip(parts, parts[1:])}) < 27:
            continue
        for places in [(), (9,), (5, 15), (len(parts) // 2, len(parts) - 4)]:
            want.append((len(texts), name))
            texts.append(" ".join("changed" if k in places else word for k, word in enumerate(parts)))
    rows = scan_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.licence) for r in rows) == want
    assert all(r.dice == 1 for r in rows if r.doc_id % 4 == 0)


def test_notices_within_lines_and_over_blocks_are_found(spark):
    body = " ".join(words(7, 60))
    mit = FULL_TEXTS["MIT"].strip().replace("conditions:\n", "conditions:\n\n").replace(
        "the Software.\nTHE", "the Software.\n\nTHE")
    mpl = "This Source Code Form is subject to the terms of the Mozilla Public Licence, v. 2.0."
    apache = FULL_TEXTS["Apache-2.0"].strip()
    # The copyright line is made up for the test.
    texts = [f"{body}\n\n{mit}\n\n{body}", "Copyright 2024 Foo Inc. Released under the MIT License.",
             f"{body} and is released under the MIT License (see below), {body}", mpl,
             f"{body}\n\n{apache} {body}\n{mpl} {body}", mit]
    assert mit.count("\n\n") == 2
    rows = scan_licences(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.part, r.position, r.licence) for r in rows) == [
        (0, "passage", 60, "MIT"), (1, "passage", 4, "MIT"), (2, "passage", 62, "MIT"), (3, "line", 0, "MPL-2.0"),
        (4, "passage", 60, "Apache-2.0"), (4, "passage", 120 + len(re.findall(r"[^\W_]+", apache)), "MPL-2.0"),
        (5, "text", 0, "MIT")]
    assert {r.matched_text for r in rows if r.doc_id in (0, 5)} == {mit}
