-- Plays recorded more than once (same user, track and time; null equals null).
SELECT user_id, track_id, listen_time, count(*) AS copies, count(DISTINCT source_file) AS files
FROM streams GROUP BY 1, 2, 3 HAVING count(*) > 1
