"""Spelling variants: rare words grouped under the common word that is one letter away.

Two words one letter apart agree in the first or in the second half of the shorter one. Words therefore meet
by length and half, in groups much smaller than the vocabulary. Some groups at a time get an index, one for
words as they are and one for words read backwards; a search matches the common half exactly and allows one
change in the other half.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.word_index import WordIndex
from playmetrics.session import new_work_dir

LETTERS = "a-zÀ-ÿ"
UPPER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
INDEX_WORDS = 30_000

PAIRS_SCHEMA = "word string, n long, near string, near_n long"


def letter_runs(docs: DataFrame, min_letters: int = 6) -> DataFrame:
    """``doc_id`` and ``word`` of every maximal run of at least ``min_letters`` Latin-1 letters.

    A-Z become lower-case, other letters stay. Null texts have no words; repeated rows count each time.
    """
    text = F.translate("text", UPPER, UPPER.lower())
    runs = F.regexp_extract_all(text, F.lit(f"[{LETTERS}]{{{min_letters},}}"), F.lit(0))
    return docs.select("doc_id", F.explode(runs).alias("word"))


def _half_keys(vocabulary: DataFrame) -> DataFrame:
    """Each word under its halves, for pairs in which it is the shorter word or the longer by one letter."""
    def halves(asks: bool):
        size = F.length("word") if asks else F.length("word") - 1
        left = (size / 2).cast("int")
        return [F.struct(size.alias("size"), F.lit(backwards).alias("backwards"), half.alias("half"),
                         F.lit(asks).alias("asks"))
                for backwards, half in ((False, F.right("word", size - left)), (True, F.left("word", left)))]
    keyed = vocabulary.select("word", "n", F.explode(F.array(*halves(True), *halves(False))).alias("key"))
    return keyed.select("key.*", "word", "n")


def _near_words(rows: list[tuple]) -> pa.RecordBatch:
    """Pairs among rows of (size, backwards, half, asks, word, n) that share size and half."""
    out = []
    for backwards in (False, True):
        turn = -1 if backwards else 1
        counts = {row[4][::turn]: row[5] for row in rows if row[1] == backwards}
        words = sorted(counts)
        number = {word: k for k, word in enumerate(words)}
        asking = [(number[row[4][::turn]], len(row[2])) for row in rows if row[1] == backwards and row[3]]
        if not asking:
            continue
        asked, exact = np.array(asking, np.int64).T
        for a, b in zip(*(side.tolist() for side in WordIndex(words).one_letter_apart(asked, exact))):
            word, near = words[a][::turn], words[b][::turn]
            # Pairs that also agree in the right half are found reading forwards.
            if not backwards or not near.endswith(word[len(word) // 2:]):
                out.append((word, counts[words[a]], near, counts[words[b]]))
                if len(near) > len(word):
                    out.append((near, counts[words[b]], word, counts[words[a]]))
    return pa.RecordBatch.from_pylist([dict(zip(("word", "n", "near", "near_n"), pair)) for pair in out],
                                      pa.schema({"word": pa.string(), "n": pa.int64(), "near": pa.string(),
                                                 "near_n": pa.int64()}))


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Near words within rows sorted by half, some whole groups at a time."""
    rows = chain.from_iterable(zip(*(column.to_pylist() for column in batch.columns)) for batch in batches)
    some: list[tuple] = []
    for _, group in groupby(rows, key=lambda row: row[:3]):
        some.extend(group)
        if len(some) >= INDEX_WORDS:
            yield _near_words(some)
            some = []
    if some:
        yield _near_words(some)


def near_words(vocabulary: DataFrame) -> DataFrame:
    """Every word of ``vocabulary`` (``word``, ``n``) with each other word one letter away and its ``near_n``."""
    keys = ["size", "backwards", "half"]
    return (_half_keys(vocabulary).repartition(*keys).sortWithinPartitions(*keys)
            .mapInArrow(_search, PAIRS_SCHEMA))


def group_variants(words: DataFrame, *, min_letters: int = 6, min_count: int = 5, dominance: int = 5) -> DataFrame:
    """The vocabulary of ``words`` (one row per occurrence in column ``word``), each word with its usual form.

    Returns ``word``, ``form``, ``root``, ``n`` (occurrences), ``n_near`` (words one inserted, deleted or
    replaced letter away) and ``form_n``. Words of at least ``min_letters`` letters and ``min_count`` occurrences
    count. The form is the near word with the most occurrences (ties: first in code-point order) if it has at
    least ``dominance`` times as many as the word, else null. ``root`` is the last word reached by following
    forms, the word itself if it has none.

    Words must consist of Latin-1 letters. Null words and other columns are ignored; no rows give no words.
    """
    spark = words.sparkSession
    folder = new_work_dir(spark, "spelling-variants")

    def keep(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vocabulary = keep(words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count(F.lit(1)).alias("n"))
                      .where(F.col("n") >= min_count), "vocabulary")
    alone = vocabulary.select("word", "n", F.lit(None).cast("string").alias("near"),
                              F.lit(None).cast("long").alias("near_n"))
    best = F.min(F.when(F.col("near").isNotNull(), F.struct((-F.col("near_n")).alias("rank"), "near")))
    grouped = alone.unionByName(near_words(vocabulary)).groupBy("word", "n").agg(
        F.count("near").alias("n_near"), best.alias("best"))
    usual = -F.col("best.rank") >= dominance * F.col("n")
    table = keep(grouped.select("word", F.when(usual, F.col("best.near")).alias("form"), "n", "n_near",
                                F.when(usual, -F.col("best.rank")).alias("form_n")), "forms")
    # Each form is several times as frequent as its word, so chains are short. Every step doubles the links
    # that ``root`` jumps over.
    roots = table.where("form is not null").select("word", F.col("form").alias("root"))
    most = table.agg(F.max("n")).first()[0] or 0
    reach = 1
    while min_count * dominance ** (reach + 1) <= most:
        ahead = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = keep(roots.join(ahead, "root", "left").select("word", F.coalesce("next", "root").alias("root")),
                     f"roots-{reach}")
        reach *= 2
    return table.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
