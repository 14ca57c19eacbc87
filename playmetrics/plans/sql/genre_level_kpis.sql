-- Count, share of the day, mean track length and top track per genre and UTC day.
WITH p AS (
    SELECT DATE '1970-01-01' + CAST((epoch_us(listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
           track_id
    FROM streams WHERE listen_time IS NOT NULL
), j AS (
    SELECT p.listen_date, p.track_id, songs.track_genre, songs.duration_ms
    FROM p LEFT JOIN songs ON p.track_id = songs.track_id
), tot AS (
    SELECT listen_date, count(*) AS total_listens FROM j GROUP BY 1
), g AS (
    SELECT listen_date, track_genre, count(*) AS listen_count,
           sum(duration_ms) AS dur_ms, count(duration_ms) AS dur_rows
    FROM j WHERE track_genre IS NOT NULL GROUP BY 1, 2
), t AS (
    SELECT listen_date, track_genre, track_id, count(*) AS plays
    FROM j WHERE track_genre IS NOT NULL GROUP BY 1, 2, 3
), top AS (
    SELECT listen_date, track_genre, track_id AS most_popular_track_id, plays
    FROM t
    QUALIFY row_number() OVER (PARTITION BY listen_date, track_genre ORDER BY plays DESC, track_id) = 1
)
SELECT g.listen_date, g.track_genre, g.listen_count, tot.total_listens,
       CAST(g.listen_count AS DOUBLE) / tot.total_listens AS popularity_index,
       CASE WHEN g.dur_rows > 0 THEN CAST(g.dur_ms AS DOUBLE) / g.dur_rows / 1000 END AS average_duration,
       top.most_popular_track_id
FROM g JOIN tot ON g.listen_date = tot.listen_date
JOIN top ON g.listen_date = top.listen_date AND g.track_genre = top.track_genre
