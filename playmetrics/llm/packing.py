"""Cost-balanced packing of whole documents into training sequences.

A sequence costs its tokens times a linear factor plus, for attention, the square
of each document piece in it. Documents are taken in descending order of cost and
each goes to the cheapest sequence that still has room for it. Documents longer
than a sequence fill whole sequences first; a document that fits nowhere is cut.

Each task packs the documents it reads, some millions of tokens at a time, so no
text is shuffled and at most one sequence's worth of padding falls on each window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import text_slices
from playmetrics.llm.tokens import TextEncoder

PIECES_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, "
                 "offset long, ids binary")


@dataclass(frozen=True)
class PackingCost:
    """Relative cost of a token by itself and of each pair of tokens that attend to one another."""

    linear: float = 1.0
    quadratic: float = 1.0 / 4096

    def of(self, tokens):
        return self.linear * tokens + self.quadratic * tokens * tokens


def pack_lengths(lengths: np.ndarray, capacity: int, cost: PackingCost) -> np.ndarray:
    """Place documents of the given lengths; rows of (document, start, length, sequence, offset).

    Uses the fewest sequences that can hold all tokens.
    """
    pieces: list[tuple[int, int, int, int, int]] = []
    whole = lengths // capacity
    sequences = 0
    for doc in np.flatnonzero(whole):
        for k in range(whole[doc]):
            pieces.append((doc, k * capacity, capacity, sequences, 0))
            sequences += 1
    rest = lengths - whole * capacity
    n = -(-int(rest.sum()) // capacity)
    room, price = np.full(n, capacity, np.int64), np.zeros(n)
    for doc in np.argsort(-rest, kind="stable"):
        start, left = int(whole[doc]) * capacity, int(rest[doc])
        while left:
            open_price = np.where(room >= left, price, np.inf)
            at = int(open_price.argmin())
            if room[at] < left:
                at = int(room.argmax())
            length = min(left, int(room[at]))
            pieces.append((doc, start, length, sequences + at, capacity - int(room[at])))
            room[at] -= length
            price[at] += cost.of(length)
            start, left = start + length, left - length
    return np.array(pieces, np.int64).reshape(-1, 5)


def pack_documents(docs: DataFrame, tokenizer_json: str, *, id_col: str = "doc_id", text_col: str = "text",
                   capacity: int = 4096, end_id: int = 2, window_tokens: int = 4 << 20,
                   cost: PackingCost = PackingCost()) -> DataFrame:
    """Pack all documents into sequences of at most ``capacity`` tokens.

    Returns one row per piece: ``doc_id``, ``start`` (tokens of the document before
    it), ``length``, ``doc_tokens`` (with the end token), ``sequence_id``, ``offset``
    (position in the sequence; pieces lie there without gaps) and ``ids``, the
    piece's tokens as little-endian unsigned 32-bit numbers.

    Each row of ``docs`` is packed once, repeated rows and null ids included. Null
    and empty texts hold just the end token. Other columns are ignored. An empty
    table gives an empty result. ``sequence_id`` is unique but has gaps.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = TextEncoder.of_worker(tokenizer_json)
        next_sequence = TaskContext.get().partitionId() << 33
        keys: list[pa.Array] = []
        tokens: list[np.ndarray] = []
        counts: list[np.ndarray] = []

        def packed() -> Iterator[pa.RecordBatch]:
            nonlocal next_sequence
            ids, lengths = np.concatenate(tokens), np.concatenate(counts)
            doc_ids = pa.concat_arrays(keys)
            first = np.cumsum(lengths) - lengths
            doc, start, length, sequence, offset = pack_lengths(lengths, capacity, cost).T
            for at in range(0, len(doc), 2000):
                part = slice(at, at + 2000)
                begin = first[doc[part]] + start[part]
                yield pa.record_batch({
                    "doc_id": doc_ids.take(pa.array(doc[part])), "start": start[part], "length": length[part],
                    "doc_tokens": lengths[doc[part]], "sequence_id": sequence[part] + next_sequence,
                    "offset": offset[part],
                    "ids": pa.array([ids[a:b].tobytes() for a, b in zip(begin, begin + length[part])], pa.binary())})
            next_sequence += int(sequence.max()) + 1
            keys.clear(), tokens.clear(), counts.clear()

        for batch in batches:
            for texts in text_slices(batch.column(1)):
                ids, lengths = encoder.encode(texts)
                ends = np.cumsum(lengths)
                tokens.append(np.insert(ids, ends, end_id))
                counts.append(lengths + 1)
                keys.append(batch.column(0).slice(texts.first, len(texts)))
                if sum(map(len, tokens)) >= window_tokens:
                    yield from packed()
        if tokens:
            yield from packed()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col)).mapInArrow(pack, PIECES_SCHEMA)
