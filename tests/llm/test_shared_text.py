"""Operators that find text which documents share, against brute force on small rows."""

import hashlib
import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from playmetrics.llm.decontamination import build_index, find_leaks, leaked_items, lowered_words, without_leaks
from playmetrics.llm.jaccard_join import may_be_similar, near_duplicate_groups, profiles
from playmetrics.llm.line_spread import remove_spread_lines
from playmetrics.llm.repeated_bytes import SharedStretches, remove_repeated_bytes, whole_anchors
from tests.llm.helpers import documents, words


def _odd_texts() -> list:
    rng = random.Random(11)
    texts = [None, "", " ", "one", "one", "two words", "Two Words", "é" * 40, "ab" * 400, "ab" * 300]
    base = words(2, 300)
    for k in range(60):
        copy = list(base)
        for _ in range(k % 12):
            copy[rng.randrange(300)] = f"x{rng.randrange(10 ** 6)}"
        texts.append(" ".join(copy))
    passage = " ".join(words(3, 40))
    texts += [f"{' '.join(words(100 + k, 80))} {passage}\n{' '.join(words(200 + k, k))}" for k in range(40)]
    # 17 of 20 shingles of four words: just similar at 85 percent.
    return texts + [" ".join(words(7, n)) for n in (20, 23)]


@pytest.mark.parametrize(("size", "percent"), [(5, 80), (4, 85), (1, 50)])
def test_near_duplicate_groups(spark, size, percent):
    texts = _odd_texts()
    sets = []
    for text in texts:
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets.append({tuple(w[k:k + size]) for k in range(len(w) - size + 1)} or ({tuple(w)} if w else set()))
    group = list(range(len(texts)))
    for a, x in enumerate(sets):
        for b in range(a):
            if x and sets[b] and 100 * len(x & sets[b]) >= percent * len(x | sets[b]):
                low, high = sorted((group[a], group[b]))
                group = [low if g == high else g for g in group]
    rows = near_duplicate_groups(documents(spark, texts), shingle_words=size, min_percent=percent).collect()
    assert sorted((r.doc_id, r.n_shingles, r.component_id) for r in rows) == [
        (k, len(sets[k]), group[k]) for k in range(len(texts))]


def test_profiles_never_rule_out_similar_sets():
    rng = np.random.default_rng(8)
    sets = []
    for n in (1, 3, 70, 70, 300, 5000):
        base = rng.integers(0, 1 << 58, n, dtype=np.uint64)
        sets += [np.unique(np.where(rng.random(n) < change, rng.integers(0, 1 << 58, n, dtype=np.uint64), base))
                 for change in (0, 0.04, 0.08, 0.3)]
    sets.append(np.arange(700, dtype=np.uint64) << np.uint64(12))  # all in one bucket, however many there are
    sizes = np.array([len(x) for x in sets])
    rows = np.repeat(np.arange(len(sets)), sizes)
    found = [np.frombuffer(x, np.uint8) for x in profiles(np.concatenate(sets), rows, sizes).to_pylist()]
    assert [int(x.sum()) for x in found] == sizes.tolist()
    possible = may_be_similar(found, sizes, 85)
    similar = [any(100 * len(np.intersect1d(x, y)) >= 85 * len(np.union1d(x, y)) for j, y in enumerate(sets) if j != i)
               for i, x in enumerate(sets)]
    assert all(possible[np.flatnonzero(similar)]) and not possible[[15, 19, 23]].any()


def test_large_blocks_are_compared_in_parts(spark, monkeypatch):
    docs = documents(spark, _odd_texts())
    whole = sorted(near_duplicate_groups(docs).collect())
    monkeypatch.setattr("playmetrics.llm.jaccard_join.MAX_BLOCK", 7)
    assert sorted(near_duplicate_groups(docs).collect()) == whole


def test_repeated_bytes(spark):
    texts = _odd_texts()
    seen, want = set(), []
    for k, text in enumerate(texts):
        data = (text or "").encode()
        own = [data[i:i + 50] for i in range(len(data) - 49)]
        covered = [any(own[i] in seen for i in range(max(j - 49, 0), min(j + 1, len(own)))) for j in range(len(data))]
        seen.update(own)
        kept = bytes(b for b, gone in zip(data, covered) if not gone)
        spans = sum(c and not (j and covered[j - 1]) for j, c in enumerate(covered))
        want.append((k, len(data), spans, hashlib.sha256(kept).hexdigest()))
    rows = remove_repeated_bytes(documents(spark, texts)).collect()
    assert sorted((r.doc_id, r.n_bytes, len(r.spans), hashlib.sha256(r.kept).hexdigest()) for r in rows) == want


def test_benchmark_passages_are_found_with_changed_words(spark):
    item = words(5, 30)
    changed = [w if k % 9 != 4 else "other" for k, w in enumerate(item)]
    around = " ".join(words(6, 50))
    texts = [f"{around} {' '.join(item).upper()}. {around}", f"{around} {', '.join(changed)}", around, None, "",
             " ".join(item[:8])]
    docs = documents(spark, texts)
    items = spark.createDataFrame([(1, " ".join(item), "x"), (2, None, "x"), (3, "too short", "x")],
                                  "item_id long, text string, score string")
    found = leaked_items(docs, items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(0, 1), (1, 1)]
    assert {r.first_word for r in found} == {50}
    left = without_leaks(docs, items)
    assert left.columns == docs.columns and sorted(r.doc_id for r in left.collect()) == [2, 3, 4, 5]
    assert leaked_items(docs, items.limit(0)).count() == 0 == leaked_items(docs.limit(0), items).count()


def test_lines_on_many_sites_are_removed(spark):
    stamp, rare = "Subscribe to our feed today", "Seen on a few sites"
    own = {k: " ".join(words(300 + k, 30)) for k in range(20)}
    texts = [f"{stamp}\n{own[k]}\n\n{rare if k < 4 else 'line ' + str(k)}" for k in range(20)]
    texts += ["A text that many sites copy whole"] * 20 + [None, "", "\n\n"]
    docs = documents(spark, texts, {k: f"site{k % 20}" for k in range(40)})
    got = remove_spread_lines(docs, min_sites=5)
    assert got.columns == docs.columns
    after = {r.doc_id: r.text for r in got.collect()}
    for k, text in enumerate(texts):
        assert after[k] == (text.removeprefix(stamp + "\n") if k < 20 else text)
    assert remove_spread_lines(docs.limit(0)).count() == 0


def test_short_pages_lose_their_boilerplate_and_copies_stay_whole(spark):
    stamp, menu = "Subscribe to our feed for more stories like this one", ["Home, news and weather", "About this site"]
    article = [" ".join(words(500 + k, 12)) for k in range(8)]
    short = [f"{stamp}\nOwn note {k}" for k in range(10)]
    framed = ["\n".join([*menu, f"Note {k}"]) for k in range(10)]
    long = ["\n".join([*menu, " ".join(words(600 + k, 40))]) for k in range(10)]
    copies = ["\n".join([f"Printed by paper {k}", *article[:k % 8], f"changed {k}", *article[k % 8 + 1:]])
              for k in range(20)]
    texts = short + framed + long + copies + [f"{menu[0]}\n{copies[0]}"]
    got = remove_spread_lines(documents(spark, texts, {k: f"site{k % 10}" for k in range(len(texts))}))
    after = [r.text for r in got.orderBy("doc_id").collect()]
    assert after[:10] == [f"Own note {k}" for k in range(10)]
    assert after[10:20] == [f"Note {k}" for k in range(10)]
    assert after[20:30] == [text.split("\n")[-1] for text in long]
    assert after[30:] == [*copies, copies[0]]


def test_menus_that_fill_short_pages_are_removed(spark):
    menu = ["Home and news", "About this site", "Write to us"]
    texts = ["\r\n".join([*menu, "", f"Note {k}"]) if k % 2 else "\n".join([*menu, "", f"Note {k}"]) for k in range(20)]
    got = remove_spread_lines(documents(spark, texts, {k: f"site{k}" for k in range(20)})).collect()
    assert {r.doc_id: r.text for r in got} == {k: f"\r\nNote {k}" if k % 2 else f"\nNote {k}" for k in range(20)}


@pytest.mark.parametrize("size", range(6, 14))
def test_benchmark_items_are_found_with_any_allowed_changes(size):
    item = words(800 + size, size, 10 ** 6)
    texts = [" ".join("other" if k in places else word for k, word in enumerate(item))
             for places in combinations(range(size), size // 5)]
    index = build_index(np.array([1]), pa.array([" ".join(item)]), 13)
    [(_, found)] = lowered_words(pa.array(texts))
    assert sorted(find_leaks(found, index, 13, 0.8)["row"]) == list(range(len(texts)))


def test_items_with_a_common_stem_equal_brute_force():
    """Every item along every place of every text; short stems give many seeds that lead to nothing."""
    rng = random.Random(21)
    stem = words(900, 11)
    items = [" ".join(stem[:rng.choice([0, 7, 11])] + words(1000 + k, rng.randrange(3, 20))) for k in range(60)]
    texts = [" ".join(words(2000 + k, 5) + [w if rng.random() > 0.1 else "other" for w in items[k % 60].split()]
                      + stem[:k % 12] + words(3000 + k, k % 9)) for k in range(90)] + ["", "one"]
    want = set()
    for row, text in enumerate(texts):
        own = text.split()
        for number, item in enumerate(items):
            other = item.split()
            size = min(13, len(other))
            if size >= 6 and any(
                    sum(x == y for x, y in zip(own[a:a + size], other[b:b + size])) >= 0.8 * size
                    for a in range(len(own) - size + 1) for b in range(len(other) - size + 1)):
                want.add((row, number))
    index = build_index(np.arange(60), pa.array(items), 13)
    [(_, found)] = lowered_words(pa.array(texts))
    leaks = find_leaks(found, index, 13, 0.8)
    assert set(zip(leaks["row"].tolist(), leaks["item"].tolist())) == want and len(want) > 200


def test_repeated_stretches_are_found_across_parts():
    """Strings of common anchors come in many small parts; each part is compared with all before it."""
    rng = random.Random(4)
    rows = []
    for anchor in range(-6, 6):
        core = bytes(rng.choices(b"abc", k=4))
        rows += [(anchor, rng.randrange(40), bytes(rng.choices(b"ab", k=3)) + core + bytes(rng.choices(b"ab", k=3)))
                 for _ in range(rng.choice([1, 5, 60]))]
    rows.sort(key=lambda row: row[:2])
    least = {}
    for anchor, owner, text in rows:
        for k in range(3):
            least[anchor, text[k:k + 8]] = min(owner, least.get((anchor, text[k:k + 8]), owner))
    want = [sum(1 << k for k in range(3) if least[anchor, text[k:k + 8]] < owner) for anchor, owner, text in rows]
    for size in (1, 7, 50):
        shared, got = SharedStretches(8), []
        for at in range(0, len(rows), size):
            anchors, owners, texts = zip(*rows[at:at + size])
            got += shared.masks(pa.array(texts, pa.binary()), np.array(anchors), np.array(owners)).tolist()
        # Stretches that strings of another anchor have too may be found as well.
        assert all(g & w == w for g, w in zip(got, want)) and any(want)


def test_anchors_stay_whole_in_parts():
    anchors = np.sort(np.random.default_rng(3).integers(-5, 5, 300) // 3)
    batches = [pa.record_batch({"anchor": anchors[k:k + 7]}) for k in range(0, 300, 7)]
    parts = [part["anchor"].to_pylist() for part in whole_anchors(iter(batches), 20)]
    assert sum(parts, []) == anchors.tolist() and len(parts) > 2
    assert all(a[-1] != b[0] for a, b in zip(parts, parts[1:]))
