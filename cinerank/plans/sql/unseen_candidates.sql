WITH rated AS (SELECT DISTINCT movie_id FROM ratings WHERE rating IS NOT NULL),
users AS (SELECT unnest([2, 3, 5])::BIGINT AS user_id)
SELECT u.user_id, r.movie_id FROM users u, rated r
WHERE NOT EXISTS (SELECT 1 FROM ratings x WHERE x.rating IS NOT NULL AND x.user_id = u.user_id AND x.movie_id = r.movie_id)
