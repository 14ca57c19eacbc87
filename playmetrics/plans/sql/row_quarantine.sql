-- Every exported chart row: accepted, the first failing column and the parsed metrics.
WITH t AS (
    SELECT source_file, line_no, report_date,
           CASE WHEN regexp_matches(trim(total_listens), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(total_listens) AS BIGINT) END AS total_listens,
           CASE WHEN regexp_matches(trim(unique_users), '^[+-]?[0-9]+$')
                THEN TRY_CAST(trim(unique_users) AS BIGINT) END AS unique_users,
           CASE WHEN regexp_matches(trim(total_listening_time), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(total_listening_time) AS DECIMAL(38, 8)) END AS total_dec,
           CASE WHEN regexp_matches(trim(avg_listening_time_per_user), '^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?$')
                THEN TRY_CAST(trim(avg_listening_time_per_user) AS DECIMAL(38, 8)) END AS avg_listening_time_per_user
    FROM chart_exports
), v AS (
    SELECT *, CASE WHEN total_dec = floor(total_dec) THEN CAST(total_dec AS DECIMAL(38, 0)) END AS total_listening_time
    FROM t
), r AS (
    SELECT *, CASE WHEN report_date IS NULL THEN 'report_date'
                   WHEN total_listens IS NULL THEN 'total_listens'
                   WHEN unique_users IS NULL THEN 'unique_users'
                   WHEN total_listening_time IS NULL THEN 'total_listening_time'
                   WHEN avg_listening_time_per_user IS NULL THEN 'avg_listening_time_per_user' END AS reason
    FROM v
)
SELECT source_file, line_no, reason IS NULL AS accepted, reason, total_listens, unique_users,
       total_listening_time, avg_listening_time_per_user
FROM r
