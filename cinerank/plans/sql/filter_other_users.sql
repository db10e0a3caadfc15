SELECT user_id, movie_id, rating, rated_at FROM ratings WHERE user_id <> 2
