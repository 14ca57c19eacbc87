-- Every play with the age band of each listener row sharing its user id.
SELECT p.user_id, p.track_id, p.listen_time, CASE WHEN user_age > 0 AND user_age <= 25 THEN '18-25'
            WHEN user_age > 25 AND user_age <= 35 THEN '26-35'
            WHEN user_age > 35 AND user_age <= 45 THEN '36-45'
            WHEN user_age > 45 AND user_age <= 55 THEN '46-55'
            WHEN user_age > 55 AND user_age <= 65 THEN '56-65'
            WHEN user_age > 65 AND user_age <= 100 THEN '66+' END AS age_group
FROM streams p JOIN users ON p.user_id = users.user_id
