-- Plays with every matching listing and listener row.
SELECT p.user_id, p.track_id, p.listen_time, songs.id AS song_id, songs.artists, songs.track_genre,
       users.user_age
FROM streams p JOIN songs ON p.track_id = songs.track_id JOIN users ON p.user_id = users.user_id
