"""Quality classifier: a small convolutional network that reads raw bytes.

Learned filters slide over the whole text. Their strongest responses are pooled per
chunk of ``CHUNK`` positions; a filter at a chunk's end reads on into the next one, so
chunks overlap and no byte is left out. The mean and the maximum over all chunks
combine into one probability. As filters find less in a text shorter than a chunk, how
much of a chunk the text fills counts too.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import Texts, ranges, text_slices

CHUNK = 256
WIDTH = 5
FILTERS = 24
BLOCK = 128  # chunks computed at once; their responses fit in the CPU's cache


@dataclass
class ByteNetwork:
    """``taps[k, b]`` is what byte ``b`` at place ``k`` of a window adds to each filter's response."""

    taps: np.ndarray
    mean_weights: np.ndarray
    max_weights: np.ndarray
    bias: float

    @classmethod
    def start(cls, seed: int = 7) -> ByteNetwork:
        rng = np.random.default_rng(seed)
        taps = rng.normal(0, 0.4, (WIDTH, 256, FILTERS)).astype(np.float32)
        taps[:, 0] = 0  # padding stays silent
        return cls(taps, np.zeros(FILTERS + 1, np.float32), np.zeros(FILTERS, np.float32), 0.0)

    def pooled(self, chunks: np.ndarray, places: bool = False):
        """Strongest response of each filter per chunk, at least 0, and where it was if asked for."""
        best = np.zeros((len(chunks), FILTERS), np.float32)
        at = np.zeros((len(chunks), FILTERS), np.int64)
        for k in range(0, len(chunks), BLOCK):
            part = chunks[k:k + BLOCK]
            total = self.taps[0].take(part[:, :CHUNK], axis=0)
            for tap in range(1, WIDTH):
                total += self.taps[tap].take(part[:, tap:tap + CHUNK], axis=0)
            if places:
                at[k:k + BLOCK] = total.argmax(1)
            best[k:k + BLOCK] = total.max(1)
        best = np.maximum(best, 0)
        return (best, at) if places else best

    def scores(self, texts: Texts) -> np.ndarray:
        chunks, first = chunk_texts(texts)
        best = self.pooled(chunks)
        mean = means(best, texts, first)
        return sigmoid(mean @ self.mean_weights + np.maximum.reduceat(best, first[:-1]) @ self.max_weights
                       + self.bias)


def sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x.astype(np.float64), -30, 30)))


def means(best: np.ndarray, texts: Texts, first: np.ndarray) -> np.ndarray:
    """Mean response of each filter over a text's chunks, and the filled share of one chunk."""
    filled = np.minimum(np.diff(texts.offsets), CHUNK) / CHUNK
    mean = np.add.reduceat(best, first[:-1]) / np.diff(first)[:, None]
    return np.column_stack((mean, filled)).astype(np.float32)


def chunk_texts(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Chunks of all texts with the bytes that follow them, zero-padded, and each text's first chunk.

    An empty text has one empty chunk.
    """
    lengths = np.diff(texts.offsets)
    counts = np.maximum(-(-lengths // CHUNK), 1)
    first = np.concatenate(([0], np.cumsum(counts)))
    flat = np.zeros((first[-1] + 1) * CHUNK, np.uint8)
    flat[ranges(first[:-1] * CHUNK, lengths)] = texts.data
    grid = flat.reshape(-1, CHUNK)
    after = grid[1:, :WIDTH - 1].copy()
    after[first[1:] - 1] = 0  # the next text's bytes are not this one's
    return np.concatenate((grid[:-1], after), axis=1), first


def train(texts: pa.Array, labels: np.ndarray, *, steps: int = 500, batch: int = 32, rate: float = 0.01,
          seed: int = 7) -> ByteNetwork:
    """Fit the network by stochastic gradient descent (Adam) on whole texts, in about ``steps`` steps.

    Without rows of both labels it gives every text the only label's score, or 1 if there are none.
    """
    net = ByteNetwork.start(seed)
    if len(set(labels.tolist())) < 2:
        net.bias = 30.0 if not len(labels) or labels[0] else -30.0
        return net
    rng = np.random.default_rng(seed)
    state = [[p, np.zeros_like(p), np.zeros_like(p)] for p in (net.taps, net.mean_weights, net.max_weights,
                                                              np.zeros(1, np.float32))]
    step, epochs = 0, max(1, steps * batch // len(labels))
    for epoch in range(epochs):
        order = rng.permutation(len(labels))
        for k in range(0, len(order), batch):
            rows = order[k:k + batch]
            (part,) = text_slices(texts.take(pa.array(rows)), 1 << 40)
            step += 1
            net.bias = float(state[3][0][0])
            for (p, slope, bend), gradient in zip(state, _gradients(net, part, labels[rows])):
                slope += 0.1 * (gradient - slope)
                bend += 0.01 * (gradient * gradient - bend)
                pace = rate * (1 - epoch / epochs) / (1 - 0.9 ** step)
                p -= pace * slope / (np.sqrt(bend / (1 - 0.99 ** step)) + 1e-7)
            net.taps[:, 0] = 0
    net.bias = float(state[3][0][0])
    return net


def _gradients(net: ByteNetwork, texts: Texts, labels: np.ndarray) -> list[np.ndarray]:
    chunks, first = chunk_texts(texts)
    best, at = net.pooled(chunks, places=True)
    counts = np.diff(first)
    owner = np.repeat(np.arange(len(texts)), counts)
    mean, top = means(best, texts, first), np.maximum.reduceat(best, first[:-1])
    error = ((sigmoid(mean @ net.mean_weights + top @ net.max_weights + net.bias) - labels)
             / len(labels)).astype(np.float32)
    back = (error / counts)[owner, None] * net.mean_weights[:FILTERS]
    back = back + np.where(best == top[owner], error[owner, None] * net.max_weights, 0)
    back = np.where(best > 0, back, 0).astype(np.float32)
    taps = np.zeros_like(net.taps)
    column = np.arange(FILTERS)
    for tap in range(WIDTH):
        seen = chunks[np.arange(len(chunks))[:, None], at + tap].astype(np.int64)
        taps[tap] = np.bincount((seen * FILTERS + column).ravel(), back.ravel(),
                                256 * FILTERS).reshape(256, FILTERS)
    return [taps, mean.T @ error, top.T @ error, error.sum(keepdims=True)]


def score_documents(docs: DataFrame, net: ByteNetwork, into: str = "score") -> DataFrame:
    """The documents with the column ``into``, the probability from 0 to 1 that a document is good.

    Keeps every row and column, repeated rows and nulls included; a null text is scored as an
    empty one. A column of the input with that name is replaced.
    """
    kept = docs.drop(into)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [net.scores(texts) for texts in text_slices(batch.column("text"))]
            yield batch.append_column(into, pa.array(np.concatenate([np.zeros(0), *scores])))

    schema = ", ".join(f"`{f.name.replace('`', '``')}` {f.dataType.simpleString()}" for f in kept.schema)
    return kept.mapInArrow(score, f"{schema}, `{into}` double")
