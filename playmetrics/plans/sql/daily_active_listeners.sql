-- Exact distinct listeners and plays per UTC day.
WITH c AS (
    SELECT DATE '1970-01-01' + CAST((epoch_us(listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
           count(*) AS plays, count(DISTINCT user_id) AS listeners
    FROM streams WHERE listen_time IS NOT NULL GROUP BY 1
)
SELECT listen_date, plays, listeners,
       CASE WHEN listeners > 0 THEN CAST(plays AS DOUBLE) / listeners END AS plays_per_listener
FROM c
