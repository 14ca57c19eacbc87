-- Per first-listening-day cohort: listeners and those who played again within 7 days.
WITH a AS (
    SELECT DISTINCT user_id,
           DATE '1970-01-01' + CAST((epoch_us(listen_time) // 1000000) // 86400 AS INTEGER) AS day
    FROM streams WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
), f AS (
    SELECT user_id, min(day) AS cohort_date FROM a GROUP BY 1
), u AS (
    SELECT f.user_id, f.cohort_date,
           max(CASE WHEN a.day - f.cohort_date BETWEEN 1 AND 7 THEN 1 ELSE 0 END) AS retained
    FROM f JOIN a ON a.user_id = f.user_id GROUP BY 1, 2
)
SELECT cohort_date, count(*) AS listeners, CAST(sum(retained) AS BIGINT) AS retained_7d,
       CAST(sum(retained) AS DOUBLE) / count(*) AS retention_7d
FROM u GROUP BY 1
