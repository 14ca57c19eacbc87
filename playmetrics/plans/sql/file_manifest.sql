-- CSV objects of the play upload listing.
SELECT path, size_bytes, modification_time FROM stream_files WHERE suffix(path, '.csv')
