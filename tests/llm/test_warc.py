import base64
import gzip
import hashlib
import random
from datetime import datetime

from pyspark.sql import functions as F

from playmetrics.llm.warc import LoserTree, capture_history, read_records, write_archives

SCHEMA = "page_id long, url string, html string, captured_at timestamp, digest string"


def _pages(spark, bodies):
    at = datetime(2024, 3, 1)
    return spark.createDataFrame([(k, f"http://b{k % 2}.example.com/{k % 3}", body, at, "x")
                                  for k, body in enumerate(bodies)], SCHEMA)


def test_round_trip_with_equal_and_odd_payloads(spark):
    # Made-up payloads; one looks like a record itself.
    bodies = ["a", None, "é\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n", "a", "", "a", "x" * 3_000_000]
    rows = {r.page_id: r for r in capture_history(_pages(spark, bodies)).collect()}
    first = {}
    for k, body in enumerate(bodies):
        data = (body or "").encode()
        first.setdefault(data, k)
        assert rows[k].payload_bytes == len(data)
        assert rows[k].payload_digest == base64.b32encode(hashlib.sha1(data).digest()).decode()
        again = first[data] != k
        assert (rows[k].record_type, rows[k].refers_to) == (("revisit", first[data]) if again else ("response", None))


def test_history_is_in_key_order_and_offsets_lead_to_the_records(spark, scratch_dir):
    pages = _pages(spark, [f"body {k}" for k in range(50)]).repartition(5)
    path = f"{scratch_dir}/archives"
    write_archives(pages, path)
    import glob

    found = 0
    for name in glob.glob(f"{path}/*.gz"):
        with open(name, "rb") as f:
            packed = f.read()
        plain = gzip.decompress(packed)
        for at, headers, _ in read_records(packed):
            assert plain[at:].startswith(b"WARC/1.1\r\n") and headers["warc-type"] == "response"
            found += 1
    assert found == 50
    rows = (capture_history(pages).withColumn("partition", F.spark_partition_id())
            .orderBy("partition", "position").collect())
    keys = [(r.url_key, r.captured_at) for r in rows]
    assert keys == sorted(keys)


def test_loser_tree_merges_like_sorting():
    rng = random.Random(5)
    for n in (0, 1, 2, 3, 7, 16):
        runs = [sorted(rng.randrange(50) for _ in range(rng.randrange(20))) for _ in range(n)]
        assert list(LoserTree(runs)) == sorted(x for run in runs for x in run)


def test_empty_table(spark):
    assert capture_history(_pages(spark, [])).count() == 0
