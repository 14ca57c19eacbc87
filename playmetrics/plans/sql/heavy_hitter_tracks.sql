-- Tracks taking at least one percent of a UTC day's plays (exact counts).
WITH p AS (
    SELECT DATE '1970-01-01' + CAST((epoch_us(listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
           track_id
    FROM streams WHERE listen_time IS NOT NULL
), tot AS (SELECT listen_date, count(*) AS day_total FROM p GROUP BY 1),
c AS (SELECT listen_date, track_id, count(*) AS plays FROM p WHERE track_id IS NOT NULL GROUP BY 1, 2)
SELECT c.listen_date, c.track_id, c.plays, CAST(c.plays AS DOUBLE) / tot.day_total AS share
FROM c JOIN tot ON c.listen_date = tot.listen_date
WHERE CAST(c.plays AS DOUBLE) / tot.day_total >= 0.01
