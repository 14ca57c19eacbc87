"""Main text of web pages, without the parts that a site repeats on many of its pages.

The elements of every page are hashed and counted per host. Those that recur on a large
share of a host's pages are its template; they are deleted before the text is read.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from playmetrics.llm.page_text import main_text, read_page
from playmetrics.session import new_work_dir

# Hosts' templates up to this many elements are sent to every executor: at most 64 MB.
MAX_BROADCAST = 4_000_000


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(F.coalesce(url, F.lit("")), r"^\w+://(?:[^/?#@]*@)?([^/?#:]+)", 1))


def host_templates(pages: DataFrame, min_pages: int, min_share: float) -> DataFrame:
    """``host`` and ``template``, the hashes of elements on enough of its pages.

    A page has few elements, and each of these is on the share ``min_share`` of all pages, so a
    host's list is short however many pages it has.
    """

    def elements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                hosts, hashes = [], []
                for host, page in zip(part["host"].to_pylist(), part["html"].to_pylist()):
                    found = {0, *read_page(page)[1]}  # 0 counts the pages themselves
                    hosts += [host] * len(found)
                    hashes += found
                yield pa.record_batch({"host": hosts, "element": pa.array(hashes, pa.int64())})

    counts = (pages.select(_host(F.col("url")).alias("host"), F.coalesce("html", F.lit("")).alias("html"))
              .mapInArrow(elements, "host string, element long")
              .groupBy("host", "element").agg(F.count(F.lit(1)).alias("pages"))
              .where((F.col("pages") >= min_pages) | (F.col("element") == 0)))
    return (counts.groupBy("host")
            .agg(F.max(F.when(F.col("element") == 0, F.col("pages"))).alias("all_pages"),
                 F.collect_list(F.when(F.col("element") != 0, F.struct("element", "pages"))).alias("found"))
            .select("host", F.expr(f"transform(filter(found, x -> x.pages >= {min_share} * all_pages), "
                                   "x -> x.element)").alias("template"))
            .where(F.size("template") > 0))


def extract_main_text(pages: DataFrame, *, min_pages: int = 10, min_share: float = 0.3) -> DataFrame:
    """``page_id``, ``url`` and ``text``, the article of every page, with blocks joined by blank lines.

    Elements on at least ``min_pages`` pages and the share ``min_share`` of a host's pages are
    deleted, as are menus, adverts, notices, forms and comments by their tags and names. A null or
    empty page, or one without an article's text, gives an empty text. Repeated rows and null ids
    are kept; pages without a valid URL count as one host; other columns are ignored.
    """
    spark = pages.sparkSession
    path = new_work_dir(spark, "host-templates")
    host_templates(pages, min_pages, min_share).write.parquet(path)
    templates = spark.read.parquet(path)
    size = templates.agg(F.sum(F.size("template") + 4)).first()[0] or 0
    wanted = pages.select("page_id", "url", "html", _host(F.col("url")).alias("host"))
    joined = wanted.join(F.broadcast(templates) if size <= MAX_BROADCAST else templates, "host", "left")

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(0, len(batch), 200):
                part = batch.slice(k, 200)
                texts = [main_text(read_page(page or "", frozenset(template or ()))[0])
                         for page, template in zip(part["html"].to_pylist(), part["template"].to_pylist())]
                yield pa.record_batch({"page_id": part["page_id"], "url": part["url"],
                                       "text": pa.array(texts, pa.string())})

    return (joined.select(F.col("page_id").cast("long"), "url", "html", "template")
            .mapInArrow(extract, "page_id long, url string, text string"))
