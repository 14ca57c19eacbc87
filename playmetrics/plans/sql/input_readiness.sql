-- Whether songs, users and plays each have a non-empty object, and all together.
WITH parts AS (
    SELECT 'songs' AS dataset, (SELECT count(*) FROM songs) > 0 AS ready, CAST(1 AS BIGINT) AS objects
    UNION ALL
    SELECT 'users', (SELECT count(*) FROM users) > 0, CAST(1 AS BIGINT)
    UNION ALL
    SELECT 'streams', coalesce(bool_or(size_bytes > 0), false), count(*) FROM stream_files
)
SELECT dataset, ready, objects FROM parts
UNION ALL
SELECT 'all', bool_and(ready), CAST(sum(objects) AS BIGINT) FROM parts
