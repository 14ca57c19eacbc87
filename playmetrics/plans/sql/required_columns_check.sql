-- Required columns missing from the songs and users datasets (names only).
WITH req AS (
    SELECT 'songs' AS dataset,
           unnest(['id', 'track_id', 'artists', 'album_name', 'track_name', 'popularity', 'duration_ms',
                   'explicit', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
                   'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
                   'time_signature', 'track_genre']) AS name
    UNION ALL
    SELECT 'users', unnest(['user_id', 'user_name', 'user_age', 'user_country', 'created_at'])
), have AS (
    SELECT DISTINCT table_name AS dataset, column_name AS name
    FROM information_schema.columns WHERE table_name IN ('songs', 'users')
), checks AS (
    SELECT r.dataset,
           coalesce(list_sort(list(r.name) FILTER (WHERE h.name IS NULL)), CAST([] AS VARCHAR[])) AS missing
    FROM req r LEFT JOIN have h ON r.dataset = h.dataset AND r.name = h.name
    GROUP BY r.dataset
), files AS (
    SELECT path, list_filter(['user_id', 'track_id', 'listen_time'],
                             lambda x: NOT list_contains(coalesce(string_split(header, ','), CAST([] AS VARCHAR[])), x)) AS missing
    FROM stream_files WHERE suffix(path, '.csv')
)
SELECT dataset, len(missing) = 0 AS ok, missing FROM checks
