SELECT movie_id, count(*) AS n_ratings FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id
