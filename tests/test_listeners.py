"""Autoplay suggestions and listener segments on plays made up for the tests."""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter, defaultdict

import pytest

from playmetrics.operators.autoplay import track_transitions
from playmetrics.operators.segments import listener_segments
from playmetrics.plans import listeners
from playmetrics.tables import read_table

PLAYS = "user_id long, track_id string, listen_time timestamp"


@pytest.mark.parametrize("chunk", [600, 3600])
def test_transitions_equal_brute_force_with_one_heavy_account(spark, chunk):
    rng, start = random.Random(3), dt.datetime(2024, 3, 1, 9)
    rows = [(user, rng.choice("abcd"), start + dt.timedelta(seconds=rng.randrange(40_000)))
            for user, plays in ((1, 900), (2, 30), (3, 30), (4, 1)) for _ in range(plays)]
    rows += rows[:50] + [(None, "a", start), (1, None, start), (1, "a", None)]
    want, by_user = Counter(), defaultdict(set)
    for user, track, time in rows:
        if None not in (user, track, time):
            by_user[user].add((time, track))
    for plays in map(sorted, by_user.values()):
        want.update((a[1], b[1]) for a, b in zip(plays, plays[1:])
                    if b[0] - a[0] < dt.timedelta(minutes=30) and a[1] != b[1])
    got = track_transitions(spark.createDataFrame(rows, PLAYS), chunk_seconds=chunk).collect()
    assert {(r.track_id, r.next_track_id): r.transitions for r in got} == want


def near_own_mean(spark, data_dir, rows) -> float:
    """Share of listeners who are no farther from their own segment's mean profile than from any other."""
    genres = defaultdict(list)
    for s in read_table(spark, data_dir, "songs").select("track_id", "track_genre").collect():
        if None not in tuple(s):
            genres[s.track_id].append(s.track_genre)
    profiles = defaultdict(Counter)
    for p in read_table(spark, data_dir, "streams").select("user_id", "track_id").collect():
        if p.user_id is not None and p.track_id in genres:
            profiles[p.user_id].update(genres[p.track_id])
    assert {r.user_id: r.plays for r in rows} == {user: sum(n.values()) for user, n in profiles.items()}
    shares = {user: {g: n / sum(c.values()) for g, n in c.items()} for user, c in profiles.items()}
    segment = {r.user_id: r.segment for r in rows}
    sizes, means = Counter(segment.values()), defaultdict(Counter)
    for user, profile in shares.items():
        for genre, share in profile.items():
            means[segment[user]][genre] += share / sizes[segment[user]]
    lengths = {k: sum(x * x for x in mean.values()) for k, mean in means.items()}

    def distance(profile, k):
        return lengths[k] - 2 * sum(share * means[k][genre] for genre, share in profile.items())

    return sum(distance(p, segment[user]) <= min(distance(p, k) for k in means) + 1e-12
               for user, p in shares.items()) / len(shares)


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_segments_hold_similar_profiles(spark, test_data_dir, folder):
    rows = listeners.listener_segments(spark, f"{test_data_dir}/{folder}").collect()
    assert {r.segment for r in rows} == set(range(8))
    assert near_own_mean(spark, f"{test_data_dir}/{folder}", rows) >= 0.95


def test_segments_of_few_listeners(spark):
    songs = spark.createDataFrame([("a", "pop"), ("a", "rock"), ("b", "jazz"), ("c", None)],
                                  "track_id string, track_genre string")
    plays = spark.createDataFrame([(1, "a", None), (2, "a", None), (2, "a", None), (3, "b", None), (4, "c", None)], PLAYS)
    got = {r.user_id: (r.plays, r.segment) for r in listener_segments(plays, songs).collect()}
    assert got[1][1] == got[2][1] != got[3][1] and [got[k][0] for k in (1, 2, 3)] == [2, 4, 1] and len(got) == 3
    assert {r.segment for r in listener_segments(plays.where("user_id = 1"), songs).collect()} == {0}
    assert listener_segments(plays.limit(0), songs).count() == 0
