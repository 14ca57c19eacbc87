-- The daily chart with exact distinct listener counts.
WITH p AS (
    SELECT track_id, user_id, epoch_us(listen_time) // 1000000 AS es
    FROM streams WHERE track_id IS NOT NULL
), d AS (
    SELECT track_id,
           DATE '1970-01-01' + CAST(es // 86400 AS INTEGER) AS report_date,
           count(*) AS total_listens,
           count(DISTINCT user_id) AS unique_users,
           CAST(sum(es) AS BIGINT) AS total_listening_time,
           CASE WHEN count(es) > 0 THEN CAST(sum(es) AS DOUBLE) / count(es) END AS avg_listening_time_per_user
    FROM p GROUP BY 1, 2
), s AS (
    SELECT d.*, songs.track_name, songs.artists, songs.track_genre
    FROM d JOIN songs ON d.track_id = songs.track_id
), r AS (
    SELECT *, rank() OVER (PARTITION BY report_date, track_genre ORDER BY total_listens DESC) AS rank
    FROM s
), g AS (
    SELECT *, rank() OVER (PARTITION BY report_date ORDER BY total_listens DESC) AS genre_rank
    FROM r WHERE rank <= 3
)
SELECT report_date, track_id, track_name, artists, track_genre, total_listens, unique_users,
       total_listening_time, avg_listening_time_per_user
FROM g WHERE genre_rank <= 5
