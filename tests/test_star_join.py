"""The join of plays with the catalogue and the listeners."""

from playmetrics.operators.relational import plays_star_join


def test_catalogue_texts_are_joined_last(spark):
    songs = spark.createDataFrame([(1, "t", "A", "pop"), (2, "t", "B", None), (3, None, "C", "pop")],
                                  "id long, track_id string, artists string, track_genre string")
    users = spark.createDataFrame([(7, 30), (7, 31), (None, 5)], "user_id long, user_age int")
    plays = spark.createDataFrame([(7, "t", None), (7, "x", None), (8, "t", None), (None, None, None)],
                                  "user_id long, track_id string, listen_time timestamp")
    joined = plays_star_join(plays, songs.hint("merge"), users.hint("merge"))
    assert sorted((r.song_id, r.user_age) for r in joined.collect()) == [(1, 30), (1, 31), (2, 30), (2, 31)]
    plan = joined._jdf.queryExecution().optimizedPlan().toString()
    joins = [line for line in plan.split("\n") if "Join Inner" in line]
    assert "track_id" in joins[0] and "user_id" in joins[1]
