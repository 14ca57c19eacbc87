"""Benchmark decontamination with spaced seeds.

A seed is the hash of some words of a short window; the mask says which. Where a training
text and a benchmark item differ in single words, some mask skips just those, so the seed
still meets its counterpart. Every meeting fixes how the item lies along the text, and the
words on that line are then compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import Texts, Words, find_words, mix, ranges, text_slices

# 1: the word counts, 0: it may differ. Any window of 13 words with two changed words holds one of
# these whole or with the changes at its zeros.
MASKS = ("111111", "11101101", "10110111", "1100110011", "11010111")
# With these too, the same holds for 6 to 12 words of which four fifths are equal. They meet by chance
# more often, so they are used for such short passages only.
SHORT_MASKS = ("1111", "11011")
MASKED_WORDS = 13
SHORTEST_ITEM = 6

# Letters and digits make words; the bytes of non-ASCII letters count as letters.
BETWEEN_WORDS = np.ones(256, bool)
BETWEEN_WORDS[[*range(48, 58), *range(65, 91), *range(97, 123), *range(128, 256)]] = False

FILTER_BITS = 22
BLOCK_WORDS = 500_000
COMPARED_LINES = 20_000

LEAKS_SCHEMA = ("doc_id long, item_id long, first_word long, n_words long, n_equal long, item_words long")


@dataclass
class SeedIndex:
    """Seeds of some benchmark items, sorted by hash, and the items' words."""

    seeds: np.ndarray
    items: np.ndarray
    places: np.ndarray
    item_ids: np.ndarray
    words: np.ndarray
    first: np.ndarray
    maybe: np.ndarray  # whether any seed has these leading bits
    masks: tuple[str, ...]


def lowered_words(column: pa.Array) -> Iterator[tuple[Texts, Words]]:
    for texts in text_slices(pc.utf8_lower(column)):
        yield texts, find_words(texts, gaps=BETWEEN_WORDS)


def spaced_seeds(hashes: np.ndarray, rows: np.ndarray,
                 masks: tuple[str, ...]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each mask, the seeds of all windows within one text and where those begin."""
    for number, mask in enumerate(masks):
        n = len(hashes) - len(mask) + 1
        if n <= 0:
            yield np.zeros(0, np.uint64), np.zeros(0, np.int64)
            continue
        total = np.full(n, number + 1, np.uint64)
        for k, used in enumerate(mask):
            if used == "1":
                total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[k:k + n]
        at = np.flatnonzero(rows[:n] == rows[len(mask) - 1:])
        yield mix(total[at]), at


def build_index(item_ids: np.ndarray, texts: pa.Array, min_words: int) -> SeedIndex:
    hashes, counts = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)]
    for _, words in lowered_words(texts):
        hashes.append(words.hashes)
        counts.append(np.diff(words.first))
    words, counts = np.concatenate(hashes), np.concatenate(counts)
    first = np.concatenate(([0], np.cumsum(counts)))
    rows = np.repeat(np.arange(len(counts)), counts)
    short = (counts >= SHORTEST_ITEM) & (np.minimum(counts, min_words) < MASKED_WORDS)
    masks = MASKS + SHORT_MASKS if short.any() else MASKS
    found = list(spaced_seeds(words, rows, masks))
    for number in range(len(MASKS), len(masks)):
        seeds, at = found[number]
        wanted = short[rows[at]]
        found[number] = seeds[wanted], at[wanted]
    seeds, at = (np.concatenate(x) for x in zip(*found))
    order = np.argsort(seeds)
    seeds, at = seeds[order], at[order]
    maybe = np.zeros(1 << FILTER_BITS, bool)
    maybe[seeds >> np.uint64(64 - FILTER_BITS)] = True
    return SeedIndex(seeds, rows[at], at - first[rows[at]], item_ids, words, first, maybe, masks)


def find_leaks(words: Words, index: SeedIndex, min_words: int, min_equal: float) -> dict[str, np.ndarray]:
    """Overlaps of texts with items: the text's row, the item and the longest agreeing stretch."""
    longest = int(np.diff(index.first).max(initial=0))
    n_starts, n_items = len(words.hashes) + longest, len(index.item_ids)
    lines = [np.zeros(0, np.int64)]
    for seeds, at in spaced_seeds(words.hashes, words.rows, index.masks):
        hit = index.maybe[seeds >> np.uint64(64 - FILTER_BITS)]
        seeds, at = seeds[hit], at[hit]
        low, high = (np.searchsorted(index.seeds, seeds, side) for side in ("left", "right"))
        match, at = ranges(low, high - low), np.repeat(at, high - low)
        start = at - index.places[match] + longest
        lines.append(np.unique((words.rows[at] * n_items + index.items[match]) * n_starts + start))
    line, start = np.divmod(np.unique(np.concatenate(lines)), n_starts)
    row, item = np.divmod(line, max(n_items, 1))
    parts = [agreeing_stretches(words, index, row[k:k + COMPARED_LINES], item[k:k + COMPARED_LINES],
                                start[k:k + COMPARED_LINES] - longest, min_words, min_equal)
             for k in range(0, max(len(row), 1), COMPARED_LINES)]
    row, item, first, n_words, n_equal = np.concatenate(parts, axis=1)
    order = np.lexsort((first, -n_equal, item, row))
    row, item = row[order], item[order]
    best = np.ones(len(order), bool)
    best[1:] = (row[1:] != row[:-1]) | (item[1:] != item[:-1])
    chosen = order[best]
    return {"row": row[best], "item": item[best], "first_word": first[chosen], "n_words": n_words[chosen],
            "n_equal": n_equal[chosen]}


def agreeing_stretches(words: Words, index: SeedIndex, row: np.ndarray, item: np.ndarray, start: np.ndarray,
                       min_words: int, min_equal: float) -> np.ndarray:
    """Compare items with texts word by word, each laid along its text from the word ``start``.

    Where windows of ``min_words`` words (or the whole of a shorter item) agree enough, returns row, item, and
    first word, length and equal words of the part from the first such window to the last.
    """
    size = index.first[item + 1] - index.first[item]
    begin = np.maximum(start, words.first[row])
    length = np.minimum(start + size, words.first[row + 1]) - begin
    window = np.minimum(min_words, size)
    fits = (length >= window) & (window > 0)
    row, item, start, begin, length, window = (x[fits] for x in (row, item, start, begin, length, window))
    equal = (words.hashes[ranges(begin, length)] == index.words[ranges(index.first[item] + begin - start, length)])
    total = np.concatenate(([0], np.cumsum(equal)))
    offset = np.cumsum(length) - length
    line = np.repeat(np.arange(len(row)), length - window + 1)
    at = ranges(offset, length - window + 1)
    good = total[at + window[line]] - total[at] >= min_equal * window[line]
    line, at = line[good], at[good]
    found, first, count = np.unique(line, return_index=True, return_counts=True)
    low, high = at[first], at[first + count - 1] + window[found]
    return np.stack((row[found], item[found], begin[found] + low - offset[found] - words.first[row[found]],
                     high - low, total[high] - total[low]))


def benchmark_blocks(benchmark: DataFrame, min_words: int, block_words: int = BLOCK_WORDS) -> Iterator[SeedIndex]:
    """Indexes of all benchmark items, each over at most ``block_words`` words (or one item)."""
    ids, texts, size = [], [], 0
    items = benchmark.select(F.col("item_id").cast("long"), "text").where("text is not null")
    for item_id, text in items.toLocalIterator():
        if texts and size + len(text) // 2 > block_words:
            yield build_index(np.array(ids), pa.array(texts, pa.string()), min_words)
            ids, texts, size = [], [], 0
        ids.append(-1 if item_id is None else item_id)
        texts.append(text)
        size += len(text) // 2
    if texts:
        yield build_index(np.array(ids), pa.array(texts, pa.string()), min_words)


def leaked_items(docs: DataFrame, benchmark: DataFrame, *, min_words: int = 13,
                 min_equal: float = 0.8) -> DataFrame:
    """One row per document row and benchmark item that it holds a passage of.

    A passage is at least ``min_words`` words in a row (or a whole shorter item, of six words or
    more) of which the share ``min_equal`` is equal; case and punctuation don't count. Returns the
    stretch's first word, length and equal words. Texts are scanned once per benchmark block, of
    bounded size, so neither table is shuffled. Null texts match nothing; a null item id is -1.
    """
    wanted = docs.select(F.col("doc_id").cast("long"), "text")
    found_in = []
    for index in benchmark_blocks(benchmark, min_words):

        def scan(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for texts, words in lowered_words(batch.column(1)):
                    found = find_leaks(words, index, min_words, min_equal)
                    item = found.pop("item")
                    doc = pa.array(found.pop("row") + texts.first)
                    yield pa.record_batch({"doc_id": batch.column(0).take(doc), "item_id": index.item_ids[item],
                                           **found, "item_words": np.diff(index.first)[item]})

        found_in.append(wanted.mapInArrow(scan, LEAKS_SCHEMA))
    if not found_in:
        return docs.sparkSession.createDataFrame([], LEAKS_SCHEMA)
    return reduce(DataFrame.unionByName, found_in)


def without_leaks(docs: DataFrame, benchmark: DataFrame, *, min_words: int = 13,
                  min_equal: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark passage, with all their columns."""
    for index in benchmark_blocks(benchmark, min_words):

        def clean(batches: Iterator[pa.RecordBatch], index=index) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                keep = np.ones(len(batch), bool)
                for texts, words in lowered_words(batch.column("text")):
                    keep[find_leaks(words, index, min_words, min_equal)["row"] + texts.first] = False
                yield batch.filter(pa.array(keep))

        docs = docs.mapInArrow(clean, docs.schema)
    return docs
