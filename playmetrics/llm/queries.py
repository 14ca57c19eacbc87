"""Corpus jobs over a data folder: each reads its whole table and applies one operator."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import (
    byte_network, decontamination, jaccard_join, licence_scan, line_spread, packing, quality_rules, repeated_bytes,
    site_templates, warc)
from playmetrics.llm.labelled import labelled_sample
from playmetrics.tables import read_table

TOKENIZER_FILE = "word_bpe_49k.json"


def tokenizer_json() -> str:
    """The tokenizer's definition, from the folder that ``TOKENIZER_DIR`` names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE), encoding="utf-8") as f:
        return f.read()


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents packed into sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack_documents(read_table(spark, data_dir, "documents"), tokenizer_json())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def _id_remainder(doc_id: Column) -> Column:
    return F.crc32(doc_id.cast("string").cast("binary")) % 3


def quality_rules_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Text statistics and the keep-or-drop verdict of every document."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = quality_rules.train(*labelled_sample(docs, labels))
    return quality_rules.score_rules(docs, model)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality probability of every document; a third of the ids is held out from training."""
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    net = byte_network.train(*labelled_sample(docs, labels, where=lambda doc_id: _id_remainder(doc_id) != 1))
    scored = byte_network.score_documents(docs.select("doc_id", "text"), net)
    return scored.select("doc_id", F.coalesce(_id_remainder(F.col("doc_id")) == 1, F.lit(False)).alias("held_out"),
                         "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return decontamination.leaked_items(read_table(spark, data_dir, "documents"),
                                        read_table(spark, data_dir, "benchmark"))


def documents_without_spread_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents, without the lines that many sites carry."""
    return line_spread.remove_spread_lines(read_table(spark, data_dir, "documents"))


def licence_mentions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every passage of a document that is a known licence or licence notice."""
    return licence_scan.scan_licences(read_table(spark, data_dir, "documents"))


def page_archive_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """All pages archived and read back: the capture history of every URL.

    The pages carry no capture time, so they count as fetched one a second in order of their ids.
    """
    pages = read_table(spark, data_dir, "pages")
    seconds = F.coalesce(F.col("page_id"), F.lit(0)) + F.unix_timestamp(F.lit("2024-03-01 00:00:00"))
    return (warc.capture_history(pages.withColumn("captured_at", F.timestamp_seconds(seconds)))
            .select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "url_key",
                    "captured_at", "archive", "offset"))


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The article text of every page and its length in characters."""
    texts = site_templates.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def shingle_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents linked by 85 percent of common four-word shingles."""
    return jaccard_join.near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4,
                                              min_percent=85)


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What every document keeps after the passages of earlier documents are removed."""
    left = repeated_bytes.remove_repeated_bytes(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s.end - s.start)
    return left.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                       F.sha2("kept", 256).alias("kept_sha256"))
