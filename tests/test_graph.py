"""Artist clusters agree with a union-find over the pairwise co-listen graph."""

from __future__ import annotations

import itertools
import random

import duckdb
import pytest

from playmetrics.operators import graph
from playmetrics.operators.graph import connected_components
from playmetrics.plans import reports


def _union_find_components(nodes, pairs):
    parent = {n: n for n in nodes}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in pairs:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    members = {}
    for n in nodes:
        members.setdefault(find(n), []).append(n)
    out = {}
    for group in members.values():
        smallest = min(group)
        for n in group:
            out[n] = (smallest, len(group))
    return out


def test_components_on_small_graph(spark):
    edges = spark.createDataFrame([("b", "c"), ("c", "a"), ("a", "c"), ("f", "e"), ("d", "d")], "a string, b string")
    got = {r.node: r.component for r in connected_components(edges).collect()}
    assert got == {"a": "a", "b": "a", "c": "a", "e": "e", "f": "e"}
    assert connected_components(edges.limit(0)).count() == 0


def test_a_long_chain_takes_few_rounds(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(graph, "new_work_dir", lambda *args: str(tmp_path))
    order = random.Random(4).sample(range(1000), 1000)
    chain = spark.createDataFrame(list(zip(order, order[1:])), "a long, b long")
    rows = connected_components(chain).collect()
    assert len(rows) == 1000 and {r.component for r in rows} == {0}
    assert sum(path.name.isdigit() for path in tmp_path.iterdir()) < 20


@pytest.mark.parametrize("folder", ["sf0.001"])
def test_artist_components_match_brute_force(spark, test_data_dir, folder):
    data_dir = f"{test_data_dir}/{folder}"
    con = duckdb.connect()
    rows = con.sql(f"""
        SELECT DISTINCT s.artists, p.user_id,
               DATE '1970-01-01' + CAST((epoch_us(p.listen_time) // 1000000) // 86400 AS INTEGER) AS d
        FROM read_parquet('{data_dir}/streams.parquet') p
        JOIN read_parquet('{data_dir}/songs.parquet') s ON p.track_id = s.track_id
        WHERE p.user_id IS NOT NULL AND s.artists IS NOT NULL""").fetchall()
    nodes = {a for a, _, _ in rows}
    by_hub = {}
    for a, u, d in rows:
        if d is not None:
            by_hub.setdefault((u, d), set()).add(a)
    pairs = [p for group in by_hub.values() for p in itertools.combinations(sorted(group), 2)]
    expected = _union_find_components(nodes, pairs)
    got = {r.artists: (r.component, r.size) for r in
           reports.artist_co_listen_components(spark, data_dir).collect()}
    assert got == expected


def test_plays_are_joined_before_equal_rows_are_dropped(spark):
    """Making plays distinct by track first would hold nearly all of them in memory."""
    plays = spark.createDataFrame([(1, "t", None)], "user_id long, track_id string, listen_time timestamp")
    songs = spark.createDataFrame([("t", "X")], "track_id string, artists string")
    _, edges = graph.artist_listener_edges(plays, songs)
    plan = edges._jdf.queryExecution().optimizedPlan().toString()
    # One aggregate drops repeated listings, the other repeated edges.
    assert plan.count("Aggregate") == 2
