"""WARC archives of captured pages and the merged index of what they hold.

Archives are written by Spark's text writer: one value per record, with the two line breaks
that end a WARC record as separator. So they land on any file system that Spark reaches and
only whole files of finished tasks become visible. Equal payloads are stored once; later
captures are ``revisit`` records that refer to the first.

Each archive gives one sorted run of index entries. Runs are merged key range by key range
with a loser tree, which gives the captures of all URLs in order of key and time.
"""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from playmetrics.session import new_work_dir

RECORD_END = "\r\n\r\n"
READ_BYTES = 1 << 20

ENTRY_SCHEMA = ("url_key string, captured_at string, page_id long, record_type string, refers_to long, "
                "payload_digest string, payload_bytes long, archive string, offset long, run_position long")


def payload_digest(payload: Column) -> Column:
    """SHA-1 in upper-case base32, as WARC headers state it."""
    sha1 = F.sha1(payload)
    digits = [F.lpad(F.conv(F.substring(sha1, 1 + 5 * k, 5), 16, 32), 4, "0") for k in range(8)]
    return F.translate(F.concat(*digits), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def url_key(url: str) -> str:
    """Sort key of a URL: host labels from the last to the first, then the rest, all in lower case."""
    rest = url.lower().partition("://")[2] or url.lower()
    host = re.match(r"[^/?#:]*", rest)[0]
    return ",".join(reversed(host.split("."))) + ")" + rest[len(host):]


def write_archives(pages: DataFrame, path: str, *, min_revisit_bytes: int = 0) -> None:
    """Write a record for every row of ``page_id``, ``url``, ``captured_at`` and ``html``.

    Of the rows with equal payloads of at least ``min_revisit_bytes`` bytes, those with the smallest
    ``page_id`` become responses and all others revisits. A null page counts as an empty payload. A
    row without ``page_id`` is a revisit if its payload has a row with one, else a response.
    """
    payload = F.coalesce("html", F.lit(""))
    rows = pages.select(F.col("page_id").cast("long"), F.coalesce("url", F.lit("")).alias("url"), "captured_at",
                        payload.alias("payload"), payload_digest(payload.cast("binary")).alias("digest"))
    first = (rows.where(F.octet_length("payload") >= min_revisit_bytes)
             .groupBy("digest").agg(F.min("page_id").alias("first_id"), F.count(F.lit(1)).alias("n"))
             .where("n > 1 and first_id is not null").drop("n"))
    known = rows.join(first, "digest", "left")
    again = F.col("first_id").isNotNull() & ~F.col("page_id").eqNullSafe(F.col("first_id"))
    http = F.concat(F.lit("HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: "),
                    F.octet_length("payload"), F.lit("\r\n\r\n"))
    body = F.when(again, F.lit("")).otherwise(F.col("payload"))
    record_id = lambda page_id: F.concat(F.lit("<urn:x-page:"), F.coalesce(page_id.cast("string"), F.lit("")), F.lit(">"))
    header = F.concat(
        F.lit("WARC/1.1\r\nWARC-Type: "), F.when(again, "revisit").otherwise("response"),
        F.lit("\r\nWARC-Record-ID: "), record_id(F.col("page_id")),
        F.lit("\r\nWARC-Date: "), F.date_format("captured_at", "yyyy-MM-dd'T'HH:mm:ss'Z'"),
        F.lit("\r\nWARC-Target-URI: "), F.regexp_replace("url", r"[\x00-\x20]+", "%20"),
        F.lit("\r\nWARC-Payload-Digest: sha1:"), F.col("digest"),
        F.when(again, F.concat(F.lit("\r\nWARC-Refers-To: "), record_id(F.col("first_id")), F.lit(
            "\r\nWARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))).otherwise(""),
        F.lit("\r\nContent-Type: application/http; msgtype=response\r\nContent-Length: "),
        F.octet_length(http) + F.octet_length(body), F.lit("\r\n\r\n"))
    (known.select(F.concat(header, http, body).alias("value"))
     .write.option("lineSep", RECORD_END).option("compression", "gzip").text(path))


def read_records(content: bytes) -> Iterator[tuple[int, dict[str, str], bytes]]:
    """Offset in the unpacked archive, headers and block of every record; unpacks a part at a time."""
    unpack, ahead, at, fed = zlib.decompressobj(31), bytearray(), 0, 0

    def need(n: int) -> bool:
        nonlocal fed, unpack
        while len(ahead) < n and (fed < len(content) or unpack.unconsumed_tail):
            packed = unpack.unconsumed_tail
            if not packed:
                packed, fed = content[fed:fed + READ_BYTES], fed + READ_BYTES
            ahead.extend(unpack.decompress(packed, READ_BYTES))
            if unpack.eof:
                fed -= len(unpack.unused_data)
                unpack = zlib.decompressobj(31)
        return len(ahead) >= n

    while need(1):
        while (end := ahead.find(b"\r\n\r\n")) < 0:
            if not need(len(ahead) + 1):
                raise ValueError(f"the record at byte {at} has no end of headers")
        lines = ahead[:end].decode("utf-8").split("\r\n")
        headers = {k.lower(): v.strip() for k, _, v in (line.partition(":") for line in lines[1:])}
        size = end + 4 + int(headers["content-length"])
        if not need(size + 4) or ahead[size:size + 4] != b"\r\n\r\n":
            raise ValueError(f"the record at byte {at} is cut off")
        yield at, headers, bytes(ahead[end + 4:size])
        del ahead[:size + 4]
        at += size + 4


def index_entry(headers: dict[str, str], block: bytes) -> dict:
    """What the index holds of a record; a response's digest and size are those of its payload itself."""
    number = lambda name: int(headers[name][12:-1]) if headers.get(name, "")[12:-1] else None
    http, _, payload = block.partition(b"\r\n\r\n")
    digest, size = headers["warc-payload-digest"].removeprefix("sha1:"), len(payload)
    if headers["warc-type"] == "response":
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    else:
        size = next(int(x.split(b":")[1]) for x in http.split(b"\r\n") if x.lower().startswith(b"content-length:"))
    return {"url_key": url_key(headers["warc-target-uri"]), "captured_at": headers.get("warc-date", ""),
            "page_id": number("warc-record-id"), "record_type": headers["warc-type"],
            "refers_to": number("warc-refers-to"), "payload_digest": digest, "payload_bytes": size}


def read_runs(spark: SparkSession, path: str) -> DataFrame:
    """Index entries of every archive, sorted by URL and time within each archive."""

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema([(f, pa.string() if kind == "string" else pa.int64())
                            for f, kind in (x.split() for x in ENTRY_SCHEMA.split(", "))])
        for batch in batches:
            for archive, content in zip(batch["path"], batch["content"]):
                found = [index_entry(headers, block) | {"archive": archive.as_py(), "offset": at}
                         for at, headers, block in read_records(content.as_py())]
                found.sort(key=order)
                for k in range(0, len(found), 10_000):
                    part = [x | {"run_position": k + j} for j, x in enumerate(found[k:k + 10_000])]
                    yield pa.RecordBatch.from_pylist(part, schema)

    files = spark.read.format("binaryFile").load(path).select("path", "content")
    return files.mapInArrow(entries, ENTRY_SCHEMA)


def order(entry: dict) -> tuple:
    return entry["url_key"], entry["captured_at"], entry["archive"], entry["offset"]


class LoserTree:
    """Merges sorted runs; each step costs one comparison per level of the tree."""

    def __init__(self, runs: list[list]):
        self._runs = [iter(run) for run in runs]
        self._heads = [next(run, None) for run in self._runs]
        n = len(runs)
        self._losers = [-1] * n
        winners = [-1] * n + list(range(n))
        for node in range(n - 1, 0, -1):
            a, b = winners[2 * node], winners[2 * node + 1]
            winners[node], self._losers[node] = (a, b) if self._first(a, b) else (b, a)
        self._winner = winners[1] if n > 1 else 0

    def _first(self, a: int, b: int) -> bool:
        left, right = self._heads[a], self._heads[b]
        return right is None or left is not None and left <= right

    def __iter__(self) -> Iterator:
        while self._heads and (head := self._heads[self._winner]) is not None:
            yield head
            run = self._winner
            self._heads[run] = next(self._runs[run], None)
            node = (run + len(self._runs)) // 2
            while node:
                if self._first(self._losers[node], run):
                    self._losers[node], run = run, self._losers[node]
                node //= 2
            self._winner = run


def merge_runs(runs: DataFrame) -> DataFrame:
    """All entries in order of URL and time, with ``position``, their place within a partition.

    Every partition holds one range of keys, cut within a URL too if it has very many captures,
    and partitions follow one another in key order.
    """

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(batches) if (batches := list(batches)) else None
        if table is None or not len(table):
            return
        keys = zip(*(table[c].to_pylist() for c in ("url_key", "captured_at", "archive", "offset", "run_position")))
        by_run: dict[str, list] = {}
        for row, key in enumerate(keys):
            by_run.setdefault(key[2], []).append((*key[:4], row, key[4]))
        for run in by_run.values():
            # A run keeps its order on the way here unless a lost task was repeated.
            if any(a[5] > b[5] for a, b in zip(run, run[1:])):
                run.sort()
        rows = [key[4] for key in LoserTree(list(by_run.values()))]
        merged = table.take(pa.array(rows)).drop_columns(["run_position"])
        yield from merged.append_column("position", pa.array(range(len(rows)))).to_batches(max_chunksize=10_000)

    ranged = runs.repartitionByRange("url_key", "captured_at", "archive", "offset")
    return ranged.mapInArrow(merge, ENTRY_SCHEMA.replace("run_position", "position"))


def capture_history(pages: DataFrame, path: str | None = None, *, min_revisit_bytes: int = 0) -> DataFrame:
    """Archive the pages under ``path`` and return the merged index of the archives.

    Without a path the archives go to a new folder under the shared checkpoint folder. An empty table
    gives an empty index. Other columns of ``pages`` are ignored.
    """
    spark = pages.sparkSession
    path = path or new_work_dir(spark, "archives")
    write_archives(pages, path, min_revisit_bytes=min_revisit_bytes)
    runs = new_work_dir(spark, "index-runs")
    read_runs(spark, path).write.parquet(runs)
    return merge_runs(spark.read.parquet(runs))
