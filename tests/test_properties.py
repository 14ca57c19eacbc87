"""Property tests on generated inputs (values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

EPOCH = dt.datetime(2024, 3, 1, tzinfo=dt.timezone.utc)

plays_strategy = st.lists(
    st.tuples(st.integers(1, 3), st.sampled_from(["a", "b", "c", None]), st.integers(0, 20_000)),
    min_size=1, max_size=60)


def brute_force_sessions(rows, gap=1800):
    out = {}
    by_user = {}
    for user, track, sec in rows:
        by_user.setdefault(user, []).append((sec, track))
    for user, plays in by_user.items():
        plays.sort(key=lambda p: p[0])
        start = last = None
        for sec, track in plays:
            if start is None or sec - last >= gap:
                start = sec
                out[(user, start)] = [sec, 0, set()]
            session = out[(user, start)]
            session[0] = sec
            session[1] += 1
            if track is not None:
                session[2].add(track)
            last = sec
    return {(u, s): (end + gap, n, len(tracks)) for (u, s), (end, n, tracks) in out.items()}


def session_dict(sessions):
    def seconds(time):
        return int((time.replace(tzinfo=dt.timezone.utc) - EPOCH).total_seconds())
    return {(r.user_id, seconds(r.session_start)): (seconds(r.session_end), r.plays, r.tracks)
            for r in sessions.collect()}


keys = st.sampled_from(["k1", "k2", "k3", "k4"])


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(large=st.lists(st.tuples(st.sampled_from(["hot", "a", "b", None]), st.integers(0, 3)), max_size=80),
       small=st.lists(st.tuples(st.sampled_from(["hot", "a", "c", None]), st.integers(0, 3)), max_size=6),
       how=st.sampled_from(["inner", "left"]))
def test_salted_join_equals_plain_join(spark, large, small, how):
    from playmetrics.operators.skew import salted_join

    big = spark.createDataFrame(large, "k string, v long")
    dim = spark.createDataFrame(small, "k string, w long")
    got = sorted(map(tuple, salted_join(big, dim, "k", how, hot_share=0.2, salts=4).collect()), key=str)
    want = sorted(map(tuple, big.join(dim, "k", how).collect()), key=str)
    assert got == want


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=st.lists(st.tuples(st.one_of(st.none(), st.integers(0, 20)), st.sampled_from(["a", "b", None])), max_size=80))
def test_one_pass_finds_the_hot_keys_of_all_columns(spark, rows):
    from playmetrics.operators.skew import hot_keys

    found = hot_keys(spark.createDataFrame(rows, "n long, word string"), "n", "word", hot_share=0.1)
    for k, name in enumerate(("n", "word")):
        values = [row[k] for row in rows]
        assert set(found[name]) == {v for v in values if v is not None and values.count(v) >= 0.1 * len(rows)}
