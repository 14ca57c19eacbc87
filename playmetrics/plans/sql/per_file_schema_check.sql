-- Each CSV play file's header checked for the required play columns.
WITH h AS (
    SELECT path, coalesce(string_split(header, ','), CAST([] AS VARCHAR[])) AS names
    FROM stream_files WHERE suffix(path, '.csv')
), m AS (
    SELECT path, list_sort(list_filter(['user_id', 'track_id', 'listen_time'], lambda x: NOT list_contains(names, x))) AS missing
    FROM h
)
SELECT path, len(missing) = 0 AS ok, missing FROM m
