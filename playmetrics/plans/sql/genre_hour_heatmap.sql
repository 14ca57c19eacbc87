-- Plays per genre and UTC hour of day over the whole period, with the hour's share.
WITH j AS (
    SELECT songs.track_genre,
           CAST(((epoch_us(p.listen_time) // 1000000) % 86400) // 3600 AS INTEGER) AS listen_hour
    FROM streams p JOIN songs ON p.track_id = songs.track_id
    WHERE p.listen_time IS NOT NULL AND songs.track_genre IS NOT NULL
), c AS (
    SELECT track_genre, listen_hour, count(*) AS plays FROM j GROUP BY 1, 2
)
SELECT track_genre, listen_hour, plays,
       CAST(plays AS DOUBLE) / CAST(sum(plays) OVER (PARTITION BY track_genre) AS DOUBLE) AS share
FROM c
