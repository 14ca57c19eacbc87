"""Declared schemas of the inputs and result tables.

Inputs arrive as CSV, so every reader declares these types instead of
inferring them; inference costs a full extra pass over the files and guesses
differently from file to file.
"""

from pyspark.sql import types as T

SONGS = T.StructType([
    T.StructField("id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("album_name", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("popularity", T.IntegerType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("explicit", T.BooleanType()),
    T.StructField("danceability", T.DoubleType()),
    T.StructField("energy", T.DoubleType()),
    T.StructField("key", T.IntegerType()),
    T.StructField("loudness", T.DoubleType()),
    T.StructField("mode", T.IntegerType()),
    T.StructField("speechiness", T.DoubleType()),
    T.StructField("acousticness", T.DoubleType()),
    T.StructField("instrumentalness", T.DoubleType()),
    T.StructField("liveness", T.DoubleType()),
    T.StructField("valence", T.DoubleType()),
    T.StructField("tempo", T.DoubleType()),
    T.StructField("time_signature", T.IntegerType()),
    T.StructField("track_genre", T.StringType()),
])

USERS = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("user_name", T.StringType()),
    T.StructField("user_age", T.IntegerType()),
    T.StructField("user_country", T.StringType()),
    T.StructField("created_at", T.DateType()),
])

# One play as it appears in an uploaded CSV file.
PLAY_FILE = T.StructType([
    T.StructField("user_id", T.LongType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("listen_time", T.TimestampType()),
])

# A stored play: the file columns plus the file it came from.
PLAYS = T.StructType(PLAY_FILE.fields + [T.StructField("source_file", T.StringType())])

SONG_CHART = T.StructType([
    T.StructField("report_date", T.DateType()),
    T.StructField("track_id", T.StringType()),
    T.StructField("track_name", T.StringType()),
    T.StructField("artists", T.StringType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("total_listens", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("total_listening_time", T.LongType()),
    T.StructField("avg_listening_time_per_user", T.DoubleType()),
])

SONG_KPI_STORE = T.StructType([
    T.StructField("track_id", T.StringType()),
    T.StructField("report_date", T.StringType()),
    T.StructField("total_listens", T.LongType()),
    T.StructField("unique_users", T.LongType()),
    T.StructField("total_listening_time", T.DecimalType(38, 0)),
    T.StructField("avg_listening_time_per_user", T.DecimalType(38, 8)),
    T.StructField("first_loaded_at", T.TimestampType()),
])

GENRE_KPIS = T.StructType([
    T.StructField("listen_date", T.DateType()),
    T.StructField("track_genre", T.StringType()),
    T.StructField("listen_count", T.LongType()),
    T.StructField("total_listens", T.LongType()),
    T.StructField("popularity_index", T.DoubleType()),
    T.StructField("average_duration", T.DoubleType()),
    T.StructField("most_popular_track_id", T.StringType()),
])

HOURLY_KPIS = T.StructType([
    T.StructField("listen_date", T.DateType()),
    T.StructField("listen_hour", T.IntegerType()),
    T.StructField("unique_listeners", T.LongType()),
    T.StructField("top_artist", T.StringType()),
    T.StructField("listen_counts", T.LongType()),
    T.StructField("avg_sessions_per_user", T.DoubleType()),
    T.StructField("diversity_index", T.DoubleType()),
    T.StructField("most_engaged_age_group", T.StringType()),
])

# Keys by which the reporting tables are upserted.
SONG_KPI_KEY = ["track_id", "report_date"]
GENRE_KPI_KEY = ["listen_date", "track_genre"]
HOURLY_KPI_KEY = ["listen_date", "listen_hour"]

# Columns each dataset must carry before the KPI jobs may run; names are
# compared case-sensitively, order and extra columns do not matter.
REQUIRED_COLUMNS = {
    "songs": [
        "id", "track_id", "artists", "album_name", "track_name", "popularity",
        "duration_ms", "explicit", "danceability", "energy", "key", "loudness",
        "mode", "speechiness", "acousticness", "instrumentalness", "liveness",
        "valence", "tempo", "time_signature", "track_genre",
    ],
    "users": ["user_id", "user_name", "user_age", "user_country", "created_at"],
    "streams": ["user_id", "track_id", "listen_time"],
}


def column_names(schema: T.StructType) -> list[str]:
    return [f.name for f in schema.fields]
