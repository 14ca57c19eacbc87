-- Per uploaded file: plays, plays of a UTC day already past when the file arrived, earliest play.
SELECT f.path, f.modification_time, count(*) AS plays,
       count(*) FILTER (WHERE (epoch_us(s.listen_time) // 1000000) // 86400
                              < (epoch_us(f.modification_time) // 1000000) // 86400) AS late_plays,
       min(s.listen_time) AS earliest_listen_time
FROM streams s JOIN stream_files f ON s.source_file = f.path
GROUP BY 1, 2
