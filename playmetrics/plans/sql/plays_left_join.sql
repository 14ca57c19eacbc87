-- Every play with each of its listings; plays of unknown tracks kept once.
SELECT p.user_id, p.track_id, p.listen_time, p.source_file,
       songs.id AS song_id, songs.track_genre, songs.duration_ms
FROM streams p LEFT JOIN songs ON p.track_id = songs.track_id
