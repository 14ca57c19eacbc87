"""Bounded samples of labelled documents for training models on Spark's driver."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def labelled_sample(docs: DataFrame, labels: DataFrame, *, label: str = "quality", rows: int = 3000,
                    max_chars: int = 32_000, where=None) -> tuple[pa.Array, np.ndarray]:
    """Texts and 0/1 labels of at most ``rows`` labelled documents of at most ``max_chars`` characters.

    Both bounds together cap what the driver receives. The choice depends only on the
    ids, so repeated runs train on the same documents. Rows without an id, a text or a
    0/1 label are left out, as is an id with both labels. Repeated rows count once.
    """
    known = (labels.select(F.col("doc_id").alias("labelled_id"), F.col(label).cast("int").alias("label"))
             .where("labelled_id is not null and label in (0, 1)")
             .groupBy("labelled_id").agg(F.min("label").alias("label"), F.max("label").alias("other"))
             .where("label = other"))
    if where is not None:
        known = known.where(where(F.col("labelled_id")))
    texts = docs.select("doc_id", "text", F.xxhash64("text").alias("text_hash")).where(F.length("text") <= max_chars)
    order = [F.xxhash64("doc_id"), F.col("doc_id"), F.col("text_hash")]
    # Only ids and hashes are sorted and moved; texts are fetched for the chosen rows alone.
    chosen = (texts.select("doc_id", "text_hash").join(known, F.col("doc_id") == F.col("labelled_id"))
              .select("doc_id", "text_hash", "label").distinct().orderBy(*order).limit(rows))
    got = (texts.join(F.broadcast(chosen), ["doc_id", "text_hash"]).dropDuplicates(["doc_id", "text_hash"])
           .orderBy(*order).select("text", "label").toArrow())
    return got["text"].combine_chunks(), got["label"].to_numpy().astype(np.float32)
