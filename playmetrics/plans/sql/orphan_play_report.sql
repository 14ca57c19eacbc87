-- Per UTC day (null for plays without a time), plays with a missing or unknown track or listener.
WITH kt AS (SELECT DISTINCT track_id FROM songs WHERE track_id IS NOT NULL),
ku AS (SELECT DISTINCT user_id FROM users WHERE user_id IS NOT NULL),
p AS (
    SELECT DATE '1970-01-01' + CAST((epoch_us(s.listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
           s.track_id, s.user_id, kt.track_id AS known_track, ku.user_id AS known_user
    FROM streams s LEFT JOIN kt ON s.track_id = kt.track_id LEFT JOIN ku ON s.user_id = ku.user_id
)
SELECT listen_date, count(*) AS plays,
       count(*) FILTER (WHERE track_id IS NULL) AS null_track,
       count(*) FILTER (WHERE track_id IS NOT NULL AND known_track IS NULL) AS unknown_track,
       count(*) FILTER (WHERE user_id IS NULL) AS null_user,
       count(*) FILTER (WHERE user_id IS NOT NULL AND known_user IS NULL) AS unknown_user
FROM p GROUP BY 1
