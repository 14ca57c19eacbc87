"""Stretches of a text that repeat the same words over and over, and the text without the repeats."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import IS_SPACE, Texts, Words, distinct, find_words, mix, text_slices, window_hashes
from playmetrics.llm.word_automaton import periodic_runs

RUNS_SCHEMA = "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
MIN_LENGTH, MIN_REPEATS = 6, 4


def repeating_stretches(words: Words) -> Iterator[tuple[int, int]]:
    """Ranges of word numbers that hold all runs of at least 6 words and 4 periods.

    Within such a run every three words in a row occur at least three times. Text is cut where they
    don't, again and again until nothing changes, since each piece has fewer occurrences.
    """
    hashes, at = window_hashes(words, 3)
    group = words.rows[at]
    while len(at):
        _, number = distinct(mix(hashes + group.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
        often = np.bincount(number)[number] >= MIN_REPEATS - 1
        new = np.ones(len(at), bool)
        new[1:] = (at[1:] != at[:-1] + 1) | (group[1:] != group[:-1]) | ~often[:-1]
        piece = np.cumsum(new)
        kept = often & (np.bincount(piece, often)[piece] >= MIN_LENGTH - 2)
        if kept.all():
            first = np.flatnonzero(new)
            yield from zip(at[first].tolist(), (at[np.append(first[1:], len(at)) - 1] + 3).tolist())
            return
        hashes, at, group = hashes[kept], at[kept], piece[kept]


def _without(texts: Texts, words: Words, dropped: np.ndarray) -> pa.Array:
    """The texts' words that aren't dropped, joined by single spaces."""
    data = texts.data.copy()
    shown = ~IS_SPACE[data]
    for k in np.flatnonzero(dropped):
        shown[words.starts[k]:words.ends[k]] = False
    kept = np.flatnonzero(~dropped)
    followed = words.rows[kept[:-1]] == words.rows[kept[1:]]
    gaps = words.ends[kept[:-1][followed]]
    data[gaps], shown[gaps] = 0x20, True
    sizes = np.add.reduceat(np.append(shown, False), texts.offsets[:-1], dtype=np.int64)
    sizes[np.diff(texts.offsets) == 0] = 0
    offsets = np.concatenate(([0], np.cumsum(sizes)))
    joined = pa.LargeStringArray.from_buffers(len(texts), pa.py_buffer(offsets), pa.py_buffer(data[shown]))
    return joined.cast(pa.string())


def find_periodic_text(docs: DataFrame) -> DataFrame:
    """Periodic runs of every document, in words, and its text without their repeats.

    ``runs`` lists ``start`` (word number from 0), ``length`` and ``period`` of each longest stretch of at
    least 6 words that repeats with its smallest period at least 4 times, by start and period. ``collapsed``
    keeps the first period of every run and all words outside runs, joined by single spaces; a word that
    another run has among its repeats goes.

    Words are what stands between white space, compared exactly. Null and empty texts have no runs and an
    empty text. Each row gives one row, repeated rows and null ids too; other columns are ignored. Texts are
    searched whole; memory grows with the longest repeating stretch, by about 0.5 kB a word.
    """

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                dropped = np.zeros(len(words.starts), bool)
                runs: list[list[dict]] = [[] for _ in range(len(texts))]
                for start, end in repeating_stretches(words):
                    row = words.rows[start]
                    _, sequence = distinct(words.hashes[start:end])
                    for at, length, period in periodic_runs(sequence.tolist(), MIN_LENGTH, MIN_REPEATS):
                        at += start
                        dropped[at + period:at + length] = True
                        runs[row].append({"start": at - words.first[row], "length": length, "period": period})
                for found in runs:
                    found.sort(key=lambda run: (run["start"], run["period"]))
                yield pa.record_batch({
                    "doc_id": batch.column(0).slice(texts.first, len(texts)),
                    "runs": pa.array(runs, pa.list_(RUN)),
                    "collapsed": _without(texts, words, dropped)})

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, RUNS_SCHEMA)
