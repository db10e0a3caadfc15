SELECT movie_id, count(*) AS n_ratings, avg(rating) AS avg_rating FROM ratings WHERE rating IS NOT NULL GROUP BY movie_id HAVING count(*) >= 12
