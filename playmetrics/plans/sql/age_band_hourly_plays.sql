-- Joined rows per age band and UTC hour.
WITH p AS (
    SELECT user_id, track_id, epoch_us(listen_time) // 1000000 AS es
    FROM streams WHERE listen_time IS NOT NULL
), j AS (
    SELECT DATE '1970-01-01' + CAST(p.es // 86400 AS INTEGER) AS listen_date,
           CAST((p.es % 86400) // 3600 AS INTEGER) AS listen_hour,
           p.user_id, p.track_id, songs.artists,
           CASE WHEN users.user_age > 0 AND users.user_age <= 25 THEN '18-25'
                WHEN users.user_age > 25 AND users.user_age <= 35 THEN '26-35'
                WHEN users.user_age > 35 AND users.user_age <= 45 THEN '36-45'
                WHEN users.user_age > 45 AND users.user_age <= 55 THEN '46-55'
                WHEN users.user_age > 55 AND users.user_age <= 65 THEN '56-65'
                WHEN users.user_age > 65 AND users.user_age <= 100 THEN '66+' END AS age_group
    FROM p JOIN songs ON p.track_id = songs.track_id JOIN users ON p.user_id = users.user_id
), m AS (
    SELECT listen_date, listen_hour, count(DISTINCT user_id) AS unique_listeners,
           count(*) AS n_rows, count(DISTINCT track_id) AS tracks
    FROM j GROUP BY 1, 2
), a AS (
    SELECT listen_date, listen_hour, artists, count(*) AS c
    FROM j WHERE artists IS NOT NULL GROUP BY 1, 2, 3
), ta AS (
    SELECT listen_date, listen_hour, artists AS top_artist, c AS listen_counts
    FROM a QUALIFY row_number() OVER (PARTITION BY listen_date, listen_hour ORDER BY c DESC, artists) = 1
), b AS (
    SELECT listen_date, listen_hour, age_group, count(*) AS plays
    FROM j WHERE age_group IS NOT NULL GROUP BY 1, 2, 3
), tb AS (
    SELECT listen_date, listen_hour, age_group
    FROM b QUALIFY row_number() OVER (PARTITION BY listen_date, listen_hour ORDER BY plays DESC, age_group) = 1
)
SELECT listen_date, listen_hour, age_group, plays FROM b
