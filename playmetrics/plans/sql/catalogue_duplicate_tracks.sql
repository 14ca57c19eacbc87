-- Track ids listed more than once, with their distinct genres sorted by code point.
WITH g AS (
    SELECT track_id, count(*) AS listings,
           coalesce(list_sort(list(DISTINCT track_genre) FILTER (WHERE track_genre IS NOT NULL)),
                    CAST([] AS VARCHAR[])) AS genres
    FROM songs WHERE track_id IS NOT NULL GROUP BY 1
)
SELECT track_id, listings, CAST(len(genres) AS BIGINT) AS genre_count, genres
FROM g WHERE listings > 1
