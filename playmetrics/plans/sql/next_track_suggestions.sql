-- Per track the ten tracks most often played right after it, less than 30 minutes later.
WITH plays AS (
    SELECT DISTINCT user_id, track_id, epoch_us(listen_time) AS us FROM streams
    WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL
), pairs AS (
    SELECT track_id, us, lead(track_id) OVER w AS next_track_id, lead(us) OVER w AS next_us
    FROM plays WINDOW w AS (PARTITION BY user_id ORDER BY us, track_id)
), counts AS (
    SELECT track_id, next_track_id, count(*) AS transitions FROM pairs
    WHERE next_us - us < 1800000000 AND next_track_id <> track_id GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id) AS INTEGER) AS rank,
           transitions / sum(transitions) OVER (PARTITION BY track_id) AS share
    FROM counts
)
SELECT track_id, next_track_id, rank, transitions, share FROM ranked WHERE rank <= 10
