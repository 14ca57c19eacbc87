-- The five most-played artists values per UTC day, ties kept.
WITH j AS (
    SELECT DATE '1970-01-01' + CAST((epoch_us(p.listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
           songs.artists
    FROM streams p JOIN songs ON p.track_id = songs.track_id
    WHERE p.listen_time IS NOT NULL AND songs.artists IS NOT NULL
), c AS (
    SELECT listen_date, artists, count(*) AS plays FROM j GROUP BY 1, 2
), r AS (
    SELECT *, rank() OVER (PARTITION BY listen_date ORDER BY plays DESC) AS rank FROM c
)
SELECT listen_date, artists, plays, CAST(rank AS INTEGER) AS rank FROM r WHERE rank <= 5
