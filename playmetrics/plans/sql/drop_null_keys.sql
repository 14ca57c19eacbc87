-- Plays that have a track id.
SELECT user_id, track_id, listen_time, source_file FROM streams WHERE track_id IS NOT NULL
