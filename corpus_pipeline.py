"""From raw documents to packed training sequences, one written table per stage.

Every stage takes ``(spark, docs, data_dir)``: the rows its predecessor kept and the folder with
the ``labels`` and ``benchmark`` tables. All stages but the last return the columns of the
documents; the last returns the packed pieces with their token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.llm import byte_network, decontamination, jaccard_join, line_spread, packing
from playmetrics.llm.labelled import labelled_sample
from playmetrics.llm.queries import tokenizer_json
from playmetrics.session import new_work_dir
from playmetrics.tables import read_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the byte network, trained on the labelled ones, takes for bad."""
    labels = read_table(spark, data_dir, "labels")
    net = byte_network.train(*labelled_sample(docs, labels))
    return byte_network.score_documents(docs, net, into="_good").where("_good >= 0.5").drop("_good")


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Cut the lines that many sites carry out of the texts."""
    return line_spread.remove_spread_lines(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Of documents with nearly the same shingles keep the one with the smallest id.

    Rows without an id can't be told apart by it, so they all stay; of repeated rows one stays.
    """
    groups = jaccard_join.near_duplicate_groups(docs)
    others = groups.where("doc_id != component_id").select("doc_id").distinct()
    return docs.join(others, "doc_id", "left_anti").select(docs.columns).dropDuplicates()


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that hold a passage of a benchmark item."""
    return decontamination.without_leaks(docs, read_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Pack what is left into sequences of 4096 tokens."""
    return packing.pack_documents(docs, tokenizer_json())


STAGES = [
    ("quality classifier", keep_good_documents),
    ("line dedup", drop_boilerplate_lines),
    ("n-gram Jaccard join", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; each stage's rows are written and read again."""
    docs = read_table(spark, data_dir, "documents")
    folder = new_work_dir(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, data_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
