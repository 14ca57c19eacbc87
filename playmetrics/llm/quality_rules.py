"""Quality rules: plain text statistics, then a calibrated n-gram model against a fixed threshold.

The model is a logistic regression on hashed n-grams: single words, word pairs and
four-byte windows. Each kind's features are its relative frequencies in the text, so a
score is a sum of mean weights and documents of any length are scored whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import (
    IS_SPACE, Texts, Words, byte_codes, distinct, find_words, mix, per_text, span_hashes, text_slices,
    window_hashes)

BITS = 18
IS_SYMBOL = np.zeros(256, bool)
IS_SYMBOL[list(b"#*$%&|<>")] = True

SCORES_SCHEMA = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, "
                 "n_repeat_words long, probability double")


def _repeated(rows: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Which hashes occur at least twice in their own text."""
    _, number = distinct(mix(hashes + rows.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
    return np.bincount(number)[number] > 1 if len(number) else np.zeros(0, bool)


def text_counts(texts: Texts, words: Words) -> dict[str, np.ndarray]:
    """Per text: words, their characters, symbols, repeated lines and words in repeated three-word windows."""
    data, rows = texts.data, len(texts)
    inside = ~IS_SPACE[data]
    breaks = np.flatnonzero(data == 10)
    starts = np.sort(np.concatenate((texts.offsets[:-1], breaks + 1)), kind="stable")
    ends = np.sort(np.concatenate((texts.offsets[1:], breaks)), kind="stable")
    filled = np.concatenate(([0], np.cumsum(inside)))
    with_word = filled[ends] > filled[starts]
    starts, ends = starts[with_word], ends[with_word]
    line_row = np.searchsorted(texts.offsets, starts, "right") - 1
    line_hash = span_hashes(byte_codes(data), starts, ends)
    first, _ = distinct(mix(line_hash + line_row.astype(np.uint64) * np.uint64(0xA24BAED4963EE407)))
    window, at = window_hashes(words, 3)
    at = at[_repeated(words.rows[at], window)]
    in_repeat = np.zeros(len(words.rows), bool)
    for k in range(3):
        in_repeat[at + k] = True
    return {"n_words": np.diff(words.first),
            "word_chars": per_text(texts, inside & ((data & 0xC0) != 0x80)),
            "n_symbols": per_text(texts, IS_SYMBOL[data]),
            "n_dup_lines": np.bincount(line_row, minlength=rows) - np.bincount(line_row[first], minlength=rows),
            "n_repeat_words": np.bincount(words.rows[in_repeat], minlength=rows)}


def _features(texts: Texts, words: Words) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Bucket of every n-gram and where each text's n-grams begin, kind by kind."""
    shift = np.uint64(64 - BITS)
    yield (words.hashes >> shift).astype(np.int64), words.first
    pairs, at = window_hashes(words, 2)
    yield (pairs >> shift).astype(np.int64), np.searchsorted(at, words.first)
    data = np.concatenate((texts.data, np.zeros(3, np.uint8))).astype(np.uint32)
    n = len(texts.data)
    grams = data[:n] | data[1:n + 1] << 8 | data[2:n + 2] << 16 | data[3:n + 3] << 24
    inside = np.ones(n, bool)  # windows that run on into the next text are left out
    for k in (1, 2, 3):
        inside[np.maximum(texts.offsets[1:] - k, texts.offsets[:-1])[texts.offsets[1:] > texts.offsets[:-1]]] = False
    first = np.concatenate(([0], np.cumsum(inside)))[texts.offsets]
    yield (grams[inside] * np.uint32(2654435769) >> np.uint32(32 - BITS)).astype(np.int64), first


@dataclass
class NgramModel:
    """Weights of the three kinds of n-grams; ``scale`` and ``bias`` turn sums into probabilities."""

    weights: np.ndarray
    scale: float
    bias: float

    def sums(self, texts: Texts, words: Words) -> np.ndarray:
        out = np.zeros(len(texts))
        for weights, (buckets, first) in zip(self.weights, _features(texts, words)):
            total = np.concatenate(([0.0], np.cumsum(weights[buckets], dtype=np.float64)))
            out += np.diff(total[first]) / np.maximum(np.diff(first), 1)
        return out

    def probabilities(self, texts: Texts, words: Words) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.scale * self.sums(texts, words) + self.bias, -30, 30)))


def train(texts: pa.Array, labels: np.ndarray, *, steps: int = 60, rate: float = 0.3,
          decay: float = 1e-5) -> NgramModel:
    """Fit the weights on four fifths of the rows and calibrate the probability on the rest.

    Without rows of both labels the model gives every text the labels' mean, or 1 if there are none.
    """
    weights = np.zeros((3, 1 << BITS), np.float32)
    if len(set(labels.tolist())) < 2:
        return NgramModel(weights, 1.0, 30.0 if not len(labels) or labels[0] else -30.0)
    cells, rows, values = [], [], []
    for part in text_slices(texts):
        for kind, (buckets, first) in enumerate(_features(part, find_words(part))):
            counts = np.diff(first)
            row = np.repeat(np.arange(len(part)), counts) + part.first
            one, number = distinct((row << (BITS + 2)) | (kind << BITS) | buckets)
            cells.append((kind << BITS) | buckets[one])
            rows.append(row[one])
            values.append((np.bincount(number) / counts[row[one] - part.first]).astype(np.float32))
    cell, row, value = map(np.concatenate, (cells, rows, values))
    held = np.arange(len(labels)) % 5 == 0
    flat, slope, bend = weights.reshape(-1), np.zeros(weights.size, np.float32), np.zeros(weights.size, np.float32)
    for step in range(1, steps + 1):
        sums = np.bincount(row, flat[cell] * value, len(labels))
        error = np.where(held, 0, 1 / (1 + np.exp(-sums)) - labels) / (~held).sum()
        gradient = np.bincount(cell, error[row] * value, weights.size) + decay * flat
        slope += 0.1 * (gradient - slope)
        bend += 0.01 * (gradient * gradient - bend)
        flat -= (rate * (slope / (1 - 0.9 ** step))
                 / (np.sqrt(bend / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)
    return NgramModel(weights, *_calibrate(np.bincount(row, flat[cell] * value, len(labels))[held], labels[held]))


def _calibrate(sums: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Scale and bias of a logistic curve through the held-out labels (Platt scaling, smoothed targets)."""
    good, bad = labels.sum(), (1 - labels).sum()
    target = np.where(labels > 0, (good + 1) / (good + 2), 1 / (bad + 2))
    spread = max(float(np.std(sums)), 1e-9)
    x = np.stack((sums / spread, np.ones(len(sums))))
    at = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(at @ x, -30, 30)))
        hessian = (x * (p * (1 - p))) @ x.T + 1e-3 * np.eye(2)
        at = at - np.clip(np.linalg.solve(hessian, x @ (p - target) + 1e-3 * at), -1, 1)
    return float(at[0] / spread), float(at[1])


def score_rules(docs: DataFrame, model: NgramModel, *, min_words: int = 50, max_repeat_percent: int = 50,
                min_probability: float = 0.5) -> DataFrame:
    """Statistics, model probability and verdict of every document.

    ``base_failed`` marks documents with fewer than ``min_words`` words or with more than
    ``max_repeat_percent`` percent of their words in repeated three-word windows; ``kept``
    holds for the others whose probability reaches ``min_probability``. Null texts count as
    empty; repeated rows and null ids each give a row; other columns are ignored.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(1)):
                words = find_words(texts)
                yield pa.record_batch({"doc_id": batch.column(0).slice(texts.first, len(texts)),
                                       **text_counts(texts, words),
                                       "probability": model.probabilities(texts, words)})

    scored = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, SCORES_SCHEMA)
    failed = ((F.col("n_words") < min_words)
              | (100 * F.col("n_repeat_words") > max_repeat_percent * F.col("n_words")))
    return (scored.withColumn("base_failed", failed)
            .withColumn("kept", ~F.col("base_failed") & (F.col("probability") >= min_probability)))
