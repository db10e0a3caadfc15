WITH usable AS (SELECT user_id, movie_id FROM ratings WHERE rating IS NOT NULL),
listed AS (SELECT movie_id, min(title) AS title FROM movies GROUP BY movie_id),
top AS (
  SELECT movie_id, title, count(*) AS n_ratings, row_number() OVER (ORDER BY count(*) DESC, movie_id)::INT AS rank
  FROM usable JOIN listed USING (movie_id) GROUP BY movie_id, title HAVING count(*) >= 12
),
newcomers AS (
  (SELECT user_id FROM viewers UNION SELECT user_id FROM serving_requests) EXCEPT SELECT user_id FROM usable
)
SELECT user_id, rank, movie_id, title, n_ratings FROM newcomers CROSS JOIN top WHERE rank <= 5
