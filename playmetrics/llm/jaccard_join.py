"""Groups of near-duplicate documents by exact Jaccard similarity of word shingles.

1. Every text becomes a set of hashed shingles; equal sets are one from here on.
2. Similar sets share one of their first shingles in any common order. Taking frequent
   shingles last keeps the sets that share one few. Sets that do are put in a common block,
   unless no other set there is of a similar size.
3. A block keeps an inverted index of its sets. Each set searches it for others with the
   required overlap (T-occurrence, DivideSkip): the shortest lists are merged by a heap, the
   long ones only probed by binary search for what the short ones gave.
4. The links found make connected components.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.text_arrays import (
    Texts, find_words, mix, order_within, text_slices, window_hashes)
from playmetrics.operators.graph import connected_components
from playmetrics.session import new_work_dir

# Shingles taken last because they are frequent: at most 8 MB go to each task. Which shingles
# these are only decides how many sets meet, never which links are found.
MAX_FREQUENT = 1_000_000
COUNTED_AT_ONCE = 2_000_000
# Larger blocks are compared part by part, each pair of parts in a task of its own.
MAX_BLOCK = 2000
HASH_BITS = np.uint64(6)  # left free for the frequency class


def shingle_sets(texts: Texts, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hash and row of every shingle, as the words come. Texts of fewer words have one shingle, if any."""
    words = find_words(texts, lower=True)
    hashes, at = window_hashes(words, size)
    rows = words.rows[at]
    counts = np.diff(words.first)
    for row in np.flatnonzero((counts > 0) & (counts < size)):
        whole = np.uint64(0)
        for h in words.hashes[words.first[row]:words.first[row + 1]]:
            whole = mix(np.array([h ^ whole], np.uint64))[0]
        hashes, rows = np.append(hashes, whole), np.append(rows, row)
    return hashes >> HASH_BITS, rows


def in_order(hashes: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of each row in ascending order, row by row."""
    order = order_within(rows, hashes)
    hashes, rows = hashes[order], rows[order]
    new = np.ones(len(hashes), bool)
    new[1:] = (hashes[1:] != hashes[:-1]) | (rows[1:] != rows[:-1])
    return hashes[new], rows[new]


def _signature(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """One number for each set, whatever the order; 0 for the empty set."""
    total = np.concatenate((np.zeros(1, np.uint64), np.cumsum(mix(hashes))))
    return mix(total[first[1:]] - total[first[:-1]]).view(np.int64)


def profiles(hashes: np.ndarray, rows: np.ndarray, counts: np.ndarray) -> pa.BinaryArray:
    """For each set how many of its shingles fall into each of some buckets, one byte a bucket.

    Buckets are the last bits of the hash. There are as many, a power of two, as keep two to four in each.
    """
    bits = np.maximum(np.ceil(np.log2(np.maximum(counts, 1) / 4)), 4).astype(np.int64)
    while True:
        ends = np.cumsum(1 << bits)
        bucket = (hashes & ((1 << bits) - 1).astype(np.uint64)[rows]).astype(np.int64) + (ends - (1 << bits))[rows]
        filled = np.bincount(bucket, minlength=int(ends[-1]) if len(ends) else 0)
        over = np.searchsorted(ends, np.flatnonzero(filled > 255), "right")
        if not len(over):
            break
        bits[np.unique(over)] += 1
    offsets = np.concatenate(([0], ends)).astype(np.int32)
    return pa.Array.from_buffers(pa.binary(), len(counts), [None, pa.py_buffer(offsets),
                                                            pa.py_buffer(filled.astype(np.uint8))])


def may_be_similar(sets: list[np.ndarray], sizes: np.ndarray, percent: int) -> np.ndarray:
    """Which sets could have a similar one among the others, by their profiles.

    Two sets share at most as many shingles as the smaller count of each bucket adds up to.
    """
    widths = np.array([len(x) for x in sets])
    levels = {}
    for width in np.unique(widths):
        # Halving the buckets adds up pairs of them, so that larger sets can be compared, too.
        at = np.flatnonzero(widths >= width)
        levels[width] = at, np.stack([sets[k].reshape(-1, width).sum(0, dtype=np.uint16) for k in at])
    possible = np.zeros(len(sets), bool)
    for k in np.argsort(widths, kind="stable"):
        at, folded = levels[widths[k]]
        if possible[k] and possible[at].all():
            continue
        shared = np.minimum(folded, sets[k]).sum(1, dtype=np.int64)
        near = at[(100 * shared >= percent * (sizes[at] + sizes[k] - shared)) & (at != k)]
        possible[near] = True
        possible[k] |= len(near) > 0
    return possible


def _describe(docs: DataFrame, size: int) -> DataFrame:
    """A row for each document (set, number of shingles, profile), and rows that count repeated shingles."""
    schema = "doc_id long, text_key long, set_id long, n_shingles long, profile binary, shingle long, times long"
    types = pa.schema([(x.split()[0], pa.binary() if "binary" in x else pa.int64()) for x in schema.split(", ")])

    def count(parts: list[np.ndarray]) -> pa.RecordBatch:
        values, times = np.unique(np.concatenate(parts), return_counts=True)
        often = times > 1
        none, no_profile = (pa.nulls(int(often.sum()), kind) for kind in (pa.int64(), pa.binary()))
        return pa.record_batch([none, none, none, none, no_profile, values[often].astype(np.int64), times[often]],
                               schema=types)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen, waiting = set(), []
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                hashes, rows = in_order(*shingle_sets(texts, size))
                first = np.searchsorted(rows, np.arange(len(texts) + 1))
                sets, counts = _signature(hashes, first), np.diff(first)
                none = pa.nulls(len(texts), pa.int64())
                part = slice(texts.first, texts.first + len(texts))
                yield pa.record_batch([batch.column(0)[part], batch.column(1)[part], sets, counts,
                                       profiles(hashes, rows, counts), none, none], schema=types)
                new = np.zeros(len(texts), bool)  # exact copies count once
                for row, key in enumerate(sets.tolist()):
                    new[row] = key not in seen
                    seen.add(key)
                waiting.append(hashes[new[rows]])
                if sum(map(len, waiting)) > COUNTED_AT_ONCE:
                    yield count(waiting)
                    waiting, seen = [], set()
        if waiting:
            yield count(waiting)

    return docs.mapInArrow(describe, schema)


def _first_shingles(docs: DataFrame, frequent: np.ndarray, classes: np.ndarray, size: int,
                    percent: int) -> DataFrame:
    """The shingles of which any similar set has one too: ``shingle`` and ``set_id``."""

    def select(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = set()
        for batch in batches:
            for texts in text_slices(batch.column(2)):
                hashes, rows = in_order(*shingle_sets(texts, size))
                first = np.searchsorted(rows, np.arange(len(texts) + 1))
                sets = _signature(hashes, first)
                if len(frequent):
                    at = np.minimum(np.searchsorted(frequent, hashes), len(frequent) - 1)
                    level = np.where(frequent[at] == hashes, classes[at], 0).astype(np.uint64)
                    order = order_within(rows, hashes | level << np.uint64(58))
                    hashes = hashes[order]
                counts = np.diff(first)
                new = np.zeros(len(texts), bool)
                for row, key in enumerate(sets.tolist()):
                    new[row] = key not in seen
                    seen.add(key)
                reach = np.where(new & (counts > 0), counts - (counts * percent + 99) // 100 + 1, 0)
                place = np.arange(len(hashes)) - first[rows]
                wanted = place < reach[rows]
                yield pa.record_batch({"shingle": hashes[wanted].astype(np.int64), "set_id": sets[rows[wanted]]})
                if len(seen) > COUNTED_AT_ONCE:
                    seen.clear()

    return docs.mapInArrow(select, "shingle long, set_id long")


def _size_class(n_shingles: Column, percent: int) -> Column:
    """Similar sets are at most ``100 / percent`` times as large, so their classes differ by one at most."""
    # A little wider than that ratio, so that rounding never sets a pair further apart.
    return F.floor(F.log(n_shingles) / (math.log(100 / percent) + 1e-6)).cast("int")


def _with_partner(blocks: DataFrame) -> DataFrame:
    """The sets of each block that have another one there of a size that allows similarity."""
    near = F.array(*[F.col("size_class") + k for k in (-1, 0, 1)])
    matched = (blocks.select("block", F.explode(near).alias("size_class"))
               .groupBy("block", "size_class").agg(F.count(F.lit(1)).alias("n")).where("n > 1"))
    return blocks.join(matched, ["block", "size_class"], "left_semi")


def _with_close_partner(blocks: DataFrame, percent: int) -> DataFrame:
    """The sets of each block that may be similar to another one there, by their profiles.

    Texts are much larger than profiles and travel to their blocks only for these sets.
    """
    columns = ["block", "set_id", "one_id", "one_key"]

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[pa.RecordBatch] = []
        for batch in batches:
            # The last block of a batch may go on in the next one.
            keys = batch["block"].to_numpy()
            cut = int(np.searchsorted(keys, keys[-1])) if len(keys) else 0
            if waiting and len(keys) and waiting[0]["block"][0].as_py() != keys[0]:
                yield close(waiting)
                waiting = []
            if cut:
                yield close([*waiting, batch.slice(0, cut)])
                waiting = []
            waiting.append(batch.slice(cut))
        if waiting:
            yield close(waiting)

    def close(parts: list[pa.RecordBatch]) -> pa.RecordBatch:
        rows = pa.Table.from_batches(parts).combine_chunks()
        keys, sizes = rows["block"].to_numpy(), rows["n_shingles"].to_numpy()
        found = [np.frombuffer(x, np.uint8) for x in rows["profile"].to_pylist()]
        cuts = np.flatnonzero(np.diff(keys, prepend=~keys[:1], append=~keys[-1:])) if len(keys) else [0]
        kept = [may_be_similar(found[a:b], sizes[a:b], percent) for a, b in zip(cuts[:-1], cuts[1:])]
        rows = rows.select(columns).filter(pa.array(np.concatenate(kept)) if kept else pa.array([], pa.bool_()))
        return pa.record_batch([rows[c].combine_chunks() if len(rows) else pa.array([], pa.int64()) for c in columns],
                               columns)

    return (blocks.select(*columns, "n_shingles", "profile").repartition("block").sortWithinPartitions("block")
            .mapInArrow(search, ", ".join(f"{c} long" for c in columns)))


class Block:
    """An inverted index over some sets and the groups its searches have joined so far."""

    def __init__(self, sets: list[np.ndarray], percent: int):
        self.sets, self.percent = sets, percent
        self.sizes = np.array([len(s) for s in sets])
        members = np.repeat(np.arange(len(sets)), self.sizes)
        tokens, self.token = np.unique(np.concatenate(sets), return_inverse=True)
        self.begin = np.cumsum(self.sizes) - self.sizes
        # Entry (token, member) of the index as one number: a list is a range, probing is a search.
        self.entries = np.sort(self.token.astype(np.int64) << 32 | members)
        self.lists = np.searchsorted(self.entries, np.arange(len(tokens) + 1) << 32)
        self.group = np.arange(len(sets))

    def link(self, member: int) -> None:
        """Join the set with every similar one that is not in its group yet."""
        size = int(self.sizes[member])
        tokens = self.token[self.begin[member]:self.begin[member] + size]
        needed = -(-size * self.percent // 100)  # shared shingles of any similar set, at least
        lengths = self.lists[tokens + 1] - self.lists[tokens]
        order = np.argsort(lengths, kind="stable")
        short, long = tokens[order[:size - needed + 1]], tokens[order[size - needed + 1:]]
        runs = [self.entries[self.lists[t]:self.lists[t + 1]] & 0xFFFFFFFF
                for t in short if self.lists[t + 1] - self.lists[t] > 1]
        merged = np.fromiter(heapq.merge(*(r.tolist() for r in runs)), np.int64)
        others, counts = np.unique(merged, return_counts=True)
        near = (np.minimum(self.sizes[others], size) * 100 >= np.maximum(self.sizes[others], size) * self.percent)
        others, counts = others[near], counts[near]
        best = np.argsort(-counts, kind="stable")
        others, counts = others[best], counts[best]
        while True:
            apart = self.group[others] != self.group[member]
            others, counts = others[apart], counts[apart]
            if not len(others):
                return
            some, had = others[:16], counts[:16]
            probes = long[None, :].astype(np.int64) << 32 | some[:, None]
            at = np.minimum(np.searchsorted(self.entries, probes), len(self.entries) - 1)
            shared = had + (self.entries[at] == probes).sum(1)
            union = self.sizes[some] + size - shared
            for other in some[100 * shared >= self.percent * union]:
                old, new = sorted((self.group[member], self.group[other]), reverse=True)
                self.group[self.group == old] = new
            others, counts = others[16:], counts[16:]


def _links(members: DataFrame, size: int, percent: int) -> DataFrame:
    """Pairs of similar sets that connect all similar sets of each block; rows come sorted by block."""

    def search(found: dict[int, np.ndarray]) -> list[tuple[int, int]]:
        ids = sorted(found)
        sets = [found[i] for i in ids]
        if len(ids) == 2:  # a pair needs no index
            shared = len(np.intersect1d(*sets, assume_unique=True))
            return [(ids[0], ids[1])] if 100 * shared >= percent * (sum(map(len, sets)) - shared) else []
        block = Block(sets, percent)
        for member in range(len(ids)):
            block.link(member)
        return [(ids[root], ids[k]) for k, root in enumerate(block.group.tolist()) if root != k]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, sets = None, {}

        def linked(links: list[tuple[int, int]]) -> pa.RecordBatch:
            return pa.record_batch({"a": pa.array([a for a, _ in links], pa.int64()),
                                    "b": pa.array([b for _, b in links], pa.int64())})

        for batch in batches:
            keys = list(zip(*(batch[c].to_pylist() for c in ("block", "part_a", "part_b", "set_id"))))
            links: list[tuple[int, int]] = []
            for texts in text_slices(batch["text"]):
                hashes, row = in_order(*shingle_sets(texts, size))
                cuts = np.searchsorted(row, np.arange(len(texts) + 1))
                for k in range(len(texts)):
                    *key, set_id = keys[texts.first + k]
                    if key != now:
                        links += search(sets) if len(sets) > 1 else []
                        now, sets = key, {}
                    sets[set_id] = hashes[cuts[k]:cuts[k + 1]].copy()
            yield linked(links)
        yield linked(search(sets) if len(sets) > 1 else [])

    return members.mapInArrow(run, "a long, b long")


def near_duplicate_groups(docs: DataFrame, *, shingle_words: int = 5, min_percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every document row.

    Two documents link when the Jaccard similarity of their sets of ``shingle_words``-word shingles
    (A-Z in lower case) is at least ``min_percent`` percent; ``component_id`` is the smallest id
    reachable by links. A text of fewer words is one shingle; null and empty texts have none and link
    with nothing. Rows without an id take part; a group without any id has a null ``component_id``.
    """
    spark = docs.sparkSession
    texts = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    path = new_work_dir(spark, "shingle-sets")
    _describe(texts, shingle_words).write.parquet(path)
    described = spark.read.parquet(path)
    often = (described.where("shingle is not null").groupBy("shingle").agg(F.sum("times").alias("times"))
             .orderBy(F.desc("times"), "shingle").limit(MAX_FREQUENT).toArrow().sort_by("shingle"))
    frequent = often["shingle"].to_numpy().astype(np.uint64)
    classes = np.minimum(np.log2(np.maximum(often["times"].to_numpy(), 1)) * 2 + 1, 31).astype(np.uint8)

    sets = described.where("set_id is not null and n_shingles > 0")
    one = sets.groupBy("set_id").agg(F.min(F.struct("doc_id", "text_key", "profile")).alias("one"),
                                     F.min("n_shingles").alias("n_shingles"))
    path = new_work_dir(spark, "first-shingles")
    _first_shingles(texts, frequent, classes, shingle_words, min_percent).write.parquet(path)
    first = spark.read.parquet(path)
    shared = (first.groupBy("shingle").agg(F.min("set_id").alias("block"), F.max("set_id").alias("other"))
              .where("block != other").drop("other"))
    path = new_work_dir(spark, "blocks")
    (first.join(shared, "shingle").select("block", "set_id").distinct().join(one, "set_id")
     .withColumn("size_class", _size_class(F.col("n_shingles"), min_percent)).write.parquet(path))
    every = spark.read.parquet(path)
    path = new_work_dir(spark, "matched-blocks")
    _with_partner(every).write.parquet(path)
    blocks = spark.read.parquet(path)
    parts = (blocks.groupBy("block").agg(F.count(F.lit(1)).alias("n"))
             .select("block", F.ceil(F.col("n") / MAX_BLOCK).cast("int").alias("parts")))
    sized = (blocks.join(parts, "block")
             .select("block", "set_id", F.col("one.doc_id").alias("one_id"), F.col("one.text_key").alias("one_key"),
                     "n_shingles", F.col("one.profile").alias("profile"), "parts"))
    small = _with_close_partner(sized.where("parts = 1"), min_percent).withColumn("parts", F.lit(1))
    wanted = small.unionByName(sized.where("parts > 1").drop("n_shingles", "profile"))
    own = F.pmod(F.xxhash64("set_id"), F.col("parts")).cast("int")
    pairs = F.transform(F.sequence(F.lit(0), F.col("parts") - 1), lambda k: F.struct(
        F.least(k, own).alias("part_a"), F.greatest(k, own).alias("part_b")))
    members = (wanted.select("block", "set_id", F.explode(pairs).alias("pair"), "one_id", "one_key")
               .select("block", "pair.*", "set_id", "one_id", "one_key"))
    loaded = (members.join(texts, (members.one_key == texts.text_key) & members.one_id.eqNullSafe(texts.doc_id))
              .select("block", "part_a", "part_b", "set_id", "text")
              .repartition("block", "part_a", "part_b").sortWithinPartitions("block", "part_a", "part_b"))
    groups = connected_components(_links(loaded, shingle_words, min_percent))

    grouped = (described.where("set_id is not null")
               .join(groups.withColumnRenamed("node", "set_id"), "set_id", "left")
               .select("doc_id", "n_shingles", "set_id",
                       F.when(F.col("n_shingles") > 0, F.coalesce("component", "set_id")).alias("set_group")))
    smallest = grouped.where("set_group is not null").groupBy("set_group").agg(F.min("doc_id").alias("component_id"))
    return (grouped.join(smallest, "set_group", "left")
            .select("doc_id", "n_shingles",
                    F.when(F.col("set_group").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
                    .alias("component_id")))
