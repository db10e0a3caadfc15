WITH g AS (
  SELECT DISTINCT movie_id, genre FROM (SELECT movie_id, unnest(string_split(genres, '|')) AS genre FROM movies)
  WHERE genre <> '' AND genre <> '(no genres listed)'
)
SELECT genre, count(r.rating) AS n_ratings, avg(r.rating) AS avg_rating
FROM g LEFT JOIN ratings r USING (movie_id)
GROUP BY genre
