-- Plays per UTC day and track; null day and null track are groups of their own.
SELECT DATE '1970-01-01' + CAST((epoch_us(listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
       track_id, count(*) AS plays
FROM streams
GROUP BY 1, 2
