-- Days each uploaded file's plays fall on, with the file's modification time.
SELECT s.source_file,
       DATE '1970-01-01' + CAST((epoch_us(s.listen_time) // 1000000) // 86400 AS INTEGER) AS listen_date,
       any_value(f.modification_time) AS modification_time, count(*) AS plays
FROM streams s LEFT JOIN stream_files f ON s.source_file = f.path
WHERE s.listen_time IS NOT NULL
GROUP BY 1, 2
