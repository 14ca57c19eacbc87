-- Mean whole epoch second per track and UTC day, each play weighing once.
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
)
SELECT track_id, report_date, avg_listening_time_per_user FROM d
