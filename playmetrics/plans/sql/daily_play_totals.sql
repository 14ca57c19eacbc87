-- Joined rows, plays and plays with a listing, per UTC day.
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
), per_play AS (
    SELECT listen_date, count(*) AS plays,
           count(*) FILTER (WHERE track_id IN (SELECT track_id FROM songs WHERE track_id IS NOT NULL)) AS matched_plays
    FROM p GROUP BY 1
)
SELECT tot.listen_date, tot.total_listens, per_play.plays, per_play.matched_plays
FROM tot JOIN per_play ON tot.listen_date = per_play.listen_date
