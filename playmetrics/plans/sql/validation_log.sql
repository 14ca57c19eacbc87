-- Every missing required column of the datasets and play files, and every unreadable play file.
WITH req AS (
    SELECT 'songs' AS dataset,
           unnest(['id', 'track_id', 'artists', 'album_name', 'track_name', 'popularity', 'duration_ms',
                   'explicit', 'danceability', 'energy', 'key', 'loudness', 'mode', 'speechiness',
                   'acousticness', 'instrumentalness', 'liveness', 'valence', 'tempo',
                   'time_signature', 'track_genre']) AS name
    UNION ALL
    SELECT 'users', unnest(['user_id', 'user_name', 'user_age', 'user_country', 'created_at'])
), files AS (
    SELECT path, header FROM stream_files WHERE suffix(path, '.csv')
), plays AS (
    SELECT path, unnest(['user_id', 'track_id', 'listen_time']) AS name, string_split(header, ',') AS names
    FROM files WHERE coalesce(header, '') <> ''
)
SELECT dataset, CAST(NULL AS VARCHAR) AS path, 'warning' AS level, name AS missing_column
FROM req ANTI JOIN information_schema.columns c ON c.table_name = req.dataset AND c.column_name = req.name
UNION ALL
SELECT 'streams', path, 'warning', name FROM plays WHERE NOT list_contains(names, name)
UNION ALL
SELECT 'streams', path, 'error', NULL FROM files WHERE coalesce(header, '') = ''
UNION ALL
SELECT 'streams', NULL, 'error', NULL WHERE NOT EXISTS (FROM files)
