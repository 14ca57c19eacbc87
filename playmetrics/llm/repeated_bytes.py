"""Removal of passages that an earlier document has too, exact to the byte.

1. From every stretch of ``window`` bytes at least one anchor is chosen by its content alone, so
   equal stretches have equal anchors. An anchor and all stretches around it are its surroundings.
2. Surroundings that an earlier document has word for word are repeated as a whole.
3. Where documents share an anchor but not all around it, suffix arrays over those surroundings
   find the stretches they do share. Only surroundings of one anchor have to meet, so a task gets
   them sorted by anchor and holds a few MB at a time, whatever the size of its partition.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.suffix_arrays import suffix_array
from playmetrics.llm.text_arrays import SpanHasher, Texts, byte_codes, distinct, mix, text_slices
from playmetrics.session import new_work_dir, shuffles_dropped

ANCHOR = 12
SHARD_BYTES = 1 << 20
COMPARED_ROWS = 250_000
ALL = (1 << 62) - 1


def _sliding(x: np.ndarray, size: int, pick) -> np.ndarray:
    """Least or greatest of every ``size`` neighbours."""
    width = 1
    while width * 2 <= size:
        x = pick(x[:-width], x[width:])
        width *= 2
    return pick(x[:len(x) - (size - width)], x[size - width:]) if size > width else x


def find_anchors(texts: Texts, hashed: SpanHasher, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Place, hash and text number of all anchors; every ``window`` bytes of a text hold one whole."""
    reach = window - ANCHOR + 1
    if len(texts.data) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.int64)
    grams = hashed.every(ANCHOR)
    least = _sliding(grams, reach, np.minimum)
    for end in texts.offsets[1:-1]:  # no stretch runs on into the next text
        least[max(end - window + 1, 0):end] = 0
    around = np.concatenate((np.zeros(reach - 1, np.uint64), least, np.zeros(reach - 1, np.uint64)))
    at = np.flatnonzero(_sliding(around, reach, np.maximum) == grams)
    return at, grams[at], np.searchsorted(texts.offsets, at, "right") - 1


def _anchors(docs: DataFrame, window: int) -> DataFrame:
    """All anchors: ``anchor`` and hashes of what lies ``around`` it, ``doc_id``, and ``at``: text check and place.

    Of a stretch's bytes outside its anchor, half or more lie on one side. ``sides`` has a 16-bit hash
    of that many bytes before and after the anchor; without one in common no stretch can be.
    """
    half = (window - ANCHOR + 1) // 2

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                hashed = SpanHasher(byte_codes(texts.data))
                at, grams, row = find_anchors(texts, hashed, window)
                start = np.maximum(at - (window - ANCHOR), texts.offsets[row])
                end = np.minimum(at + window, texts.offsets[row + 1])
                around = mix(hashed(start, end) + (at - start).astype(np.uint64))
                before = hashed(np.maximum(at - half, start), at) >> np.uint64(48)
                after = hashed(at + ANCHOR, np.minimum(at + ANCHOR + half, end)) >> np.uint64(48)
                doc = pa.array(row + texts.first)
                check = batch.column(1).take(doc).to_numpy().astype(np.int64) << 32
                yield pa.record_batch({"anchor": (grams >> np.uint64(32)).astype(np.uint32).view(np.int32),
                                       "around": around.view(np.int64),
                                       "sides": (before << np.uint64(16) | after).astype(np.uint32).view(np.int32),
                                       "doc_id": batch.column(0).take(doc),
                                       "at": check | at - texts.offsets[row]})

    return docs.mapInArrow(scan, "anchor int, around long, sides int, doc_id long, at long")


def whole_anchors(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """Rows sorted by ``anchor``, about ``rows`` at a time; those of one anchor stay together."""
    held, count, enough = [], 0, rows
    for batch in batches:
        held.append(batch)
        count += len(batch)
        if count >= enough:
            table = pa.Table.from_batches(held).combine_chunks()
            anchor = table["anchor"].to_numpy()
            last = int(np.searchsorted(anchor, anchor[-1]))
            if last:
                yield table.slice(0, last)
            held, count = table.slice(last).to_batches(), len(table) - last
            enough = max(rows, 2 * count)
    if count:
        yield pa.Table.from_batches(held)


def _compare(anchors: DataFrame) -> DataFrame:
    """Anchors whose surroundings an earlier document has (``open`` false) or may have in part (true)."""

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_anchors(batches, COMPARED_ROWS):
            yield from compare_part(table)

    def compare_part(table: pa.Table) -> Iterator[pa.RecordBatch]:
        anchor, around, sides, doc, at = (column.to_numpy() for column in table.columns)
        order = np.argsort(around)
        anchor, around, sides, doc, at = (x[order] for x in (anchor, around, sides, doc, at))
        first = np.flatnonzero(np.concatenate(([True], around[1:] != around[:-1])))
        sizes = np.diff(np.append(first, len(around)))
        earliest = np.repeat(np.minimum.reduceat(doc, first), sizes)
        several = np.zeros(len(first), bool)
        for side in (sides[first] >> 16 & 0xFFFF, sides[first] & 0xFFFF):
            _, number = distinct(anchor[first].astype(np.int64) << 16 | side)
            several |= np.bincount(number)[number] > 1
        several = np.repeat(several, sizes)
        repeated, unsure = doc > earliest, several & (doc == earliest)
        keep = np.flatnonzero(repeated | unsure)
        for k in range(0, len(keep), 50_000):
            part = keep[k:k + 50_000]
            yield pa.record_batch({"anchor": anchor[part], "doc_id": doc[part], "at": at[part],
                                   "open": unsure[part]})

    return (anchors.repartition("anchor").sortWithinPartitions("anchor")
            .mapInArrow(compare, "anchor int, doc_id long, at long, open boolean"))


class SharedStretches:
    """Finds ``window`` bytes that an earlier owner has too, in strings sorted by anchor and then by owner.

    The strings come part by part. Between two parts only the stretches of the last anchor are kept,
    as its strings may go on in the next part; none of those has a smaller owner than the ones before.
    """

    def __init__(self, window: int):
        self.window = window
        self.anchor = None
        self.keys = np.zeros(0, f"S{window}")
        self.owners = np.zeros(0, np.int64)

    def masks(self, strings: pa.Array, anchors: np.ndarray, owners: np.ndarray) -> np.ndarray:
        """For each string a bit mask of the places where such stretches start."""
        window = self.window
        masks = np.zeros(len(strings), np.int64)
        ends = np.frombuffer(strings.buffers()[1], np.int32)[strings.offset:strings.offset + len(strings) + 1]
        data = np.frombuffer(strings.buffers()[2], np.uint8)[ends[0]:ends[-1]]
        lengths = np.diff(ends).astype(np.int64)
        string = np.repeat(np.arange(len(strings)), lengths)
        offset = np.arange(len(data)) - (np.cumsum(lengths) - lengths)[string]
        whole = offset + window <= lengths[string]
        order, group = suffix_array(data, window)
        stretches = order[whole[order]]
        if anchors[0] != self.anchor:
            self.keys, self.owners = self.keys[:0], self.owners[:0]
        if len(stretches):
            group = group[stretches]
            begin = np.flatnonzero(np.concatenate(([True], group[1:] != group[:-1])))
            string, offset = string[stretches], offset[stretches]
            least = np.minimum.reduceat(owners[string], begin)
            # Only stretches of the first anchor can have been in earlier parts, only those of the last come again.
            going_on = anchors[-1] == anchors[0]
            again = np.maximum.reduceat(string, begin) >= np.searchsorted(anchors, anchors[-1])
            asked = np.flatnonzero(again | (len(self.keys) > 0))
            windows = np.lib.stride_tricks.sliding_window_view(data, window)[stretches[begin[asked]]]
            keys = np.ascontiguousarray(windows).view(f"S{window}").ravel()
            place = np.searchsorted(self.keys, keys)
            if len(self.keys):
                found = np.minimum(place, len(self.keys) - 1)
                known = self.keys[found] == keys
                least[asked[known]] = np.minimum(least[asked[known]], self.owners[found[known]])
            else:
                known = np.zeros(len(keys), bool)
            earlier = np.repeat(least, np.diff(np.append(begin, len(group)))) < owners[string]
            np.bitwise_or.at(masks, string[earlier], np.int64(1) << offset[earlier])
            if not going_on:
                self.keys, self.owners = keys[again[asked]], least[asked[again[asked]]]
            else:
                self.keys = np.insert(self.keys, place[~known], keys[~known])
                self.owners = np.insert(self.owners, place[~known], least[asked[~known]])
        elif anchors[-1] != anchors[0]:
            self.keys, self.owners = self.keys[:0], self.owners[:0]
        self.anchor = anchors[-1]
        return masks


def _parts(batches: Iterator[pa.RecordBatch], rows: int) -> Iterator[pa.Table]:
    """The same rows, about ``rows`` at a time."""
    held, count = [], 0
    for batch in batches:
        for k in range(0, len(batch), rows):
            held.append(batch.slice(k, rows))
            count += len(held[-1])
            if count >= rows:
                yield pa.Table.from_batches(held).combine_chunks()
                held, count = [], 0
    if count:
        yield pa.Table.from_batches(held).combine_chunks()


def _resolve(surroundings: DataFrame, window: int) -> DataFrame:
    """Bit masks of the repeated stretches around each open anchor."""

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shared = SharedStretches(window)
        for table in _parts(batches, SHARD_BYTES // (2 * window)):
            masks = shared.masks(table["bytes"].chunk(0), table["anchor"].to_numpy(), table["doc_id"].to_numpy())
            out = pa.table({"doc_id": table["doc_id"], "at": table["at"], "mask": masks})
            yield from out.filter(pa.array(masks != 0)).to_batches()

    return (surroundings.repartition("anchor").sortWithinPartitions("anchor", "doc_id")
            .mapInArrow(resolve, "doc_id long, at long, mask long"))


def repeated_ranges(size: int, places: np.ndarray, masks: np.ndarray, window: int) -> np.ndarray:
    """Start and end of each maximal removed run of a text of ``size`` bytes."""
    change = np.zeros(size + 1, np.int64)
    low = np.maximum(places - (window - ANCHOR), 0)
    whole = masks == ALL
    np.add.at(change, low[whole], 1)
    np.add.at(change, np.minimum(places[whole] + window, size), -1)
    low, masks = low[~whole], masks[~whole]
    bits = np.arange(window - ANCHOR + 1)
    for k in range(0, len(masks), 4096):
        place, bit = np.nonzero(masks[k:k + 4096, None] >> bits & 1)
        start = low[k + place] + bit
        np.add.at(change, start, 1)
        np.add.at(change, start + window, -1)
    covered = np.concatenate(([False], np.cumsum(change[:-1]) > 0, [False]))
    return np.flatnonzero(covered[1:] != covered[:-1]).reshape(-1, 2)


def remove_repeated_bytes(docs: DataFrame, *, window: int = 50) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``spans`` (removed ranges) and ``kept`` (remaining bytes) of every row.

    Removes each byte of a ``window``-byte string that also starts in a document with a smaller id.
    All texts are judged as they came in. Null texts are empty. Rows without an id lose nothing and
    count as no earlier document; rows with the same id don't count as earlier than each other.
    """
    spark = docs.sparkSession
    check = F.hash("text")
    texts = docs.select(F.col("doc_id").cast("long"), check.alias("check"), F.coalesce("text", F.lit("")).alias("text"))
    path = new_work_dir(spark, "anchors")
    with shuffles_dropped(spark):
        _compare(_anchors(texts.where("doc_id is not null"), window)).write.parquet(path)
    anchors = spark.read.parquet(path)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([("anchor", pa.int32()), ("doc_id", pa.int64()), ("at", pa.int64()), ("bytes", pa.binary())])
        for batch in batches:
            for k in range(0, len(batch), 500):
                rows = {name: [] for name in schema.names}
                for row in batch.slice(k, 500).to_pylist():
                    data = row["text"].encode()
                    for x in row["found"]:
                        if x["at"] >> 32 == row["check"]:
                            place = x["at"] & 0xFFFFFFFF
                            rows["anchor"].append(x["anchor"])
                            rows["doc_id"].append(row["doc_id"])
                            rows["at"].append(x["at"])
                            rows["bytes"].append(data[max(place - window + ANCHOR, 0):place + window])
                yield pa.record_batch(rows, schema=schema)

    unsure = anchors.where("open").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "at")).alias("found"))
    surroundings = texts.join(unsure, "doc_id").mapInArrow(cut, "anchor int, doc_id long, at long, bytes binary")
    repeated = (anchors.where("not open").select("doc_id", "at", F.lit(ALL).alias("mask"))
                .unionByName(_resolve(surroundings, window))
                .groupBy("doc_id").agg(F.collect_list(F.struct("at", "mask")).alias("found")))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 500):
                part = batch.slice(k, 500)
                found = part["found"].fill_null([])
                at, masks = (found.values.field(c).to_numpy() for c in ("at", "mask"))
                ends = found.offsets.to_numpy()
                sizes, spans, kept = [], [], []
                for row, (text, own) in enumerate(zip(part["text"].to_pylist(), part["check"].to_pylist())):
                    data = text.encode()
                    here = slice(ends[row], ends[row + 1])
                    mine = at[here] >> 32 == own
                    runs = repeated_ranges(len(data), at[here][mine] & 0xFFFFFFFF, masks[here][mine], window)
                    cuts = [0, *runs.ravel().tolist(), len(data)]
                    sizes.append(len(data))
                    spans.append([{"start": a, "end": b} for a, b in runs.tolist()])
                    kept.append(b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2])))
                span = pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())]))
                yield pa.record_batch({"doc_id": part["doc_id"], "n_bytes": sizes,
                                       "spans": pa.array(spans, span), "kept": pa.array(kept, pa.binary())})

    return texts.join(repeated, "doc_id", "left").mapInArrow(
        remove, "doc_id long, n_bytes long, spans array<struct<start: long, end: long>>, kept binary")
