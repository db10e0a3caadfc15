SELECT DISTINCT 2::BIGINT AS user_id, movie_id FROM ratings WHERE rating IS NOT NULL AND user_id <> 2
