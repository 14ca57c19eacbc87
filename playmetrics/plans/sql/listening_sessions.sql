-- Listener sessions: a play 30 minutes or more after the latest earlier play opens a new session.
WITH p AS (
    SELECT user_id, track_id, epoch_us(listen_time) AS us
    FROM streams WHERE user_id IS NOT NULL AND listen_time IS NOT NULL
), f AS (
    SELECT *, max(us) OVER (PARTITION BY user_id ORDER BY us
                            RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev_us
    FROM p
), s AS (
    SELECT *, sum(CASE WHEN prev_us IS NULL OR us - prev_us >= 1800000000 THEN 1 ELSE 0 END)
                  OVER (PARTITION BY user_id ORDER BY us RANGE UNBOUNDED PRECEDING) AS session_no
    FROM f
)
SELECT user_id, timezone('UTC', make_timestamp(min(us))) AS session_start,
       timezone('UTC', make_timestamp(max(us) + 1800000000)) AS session_end,
       count(*) AS plays, count(DISTINCT track_id) AS tracks
FROM s GROUP BY user_id, session_no
