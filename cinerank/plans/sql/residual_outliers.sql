WITH long AS (
  SELECT user_id, movie_id, rating, 'm1_hat' AS model, m1_hat AS prediction FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm2_hat', m2_hat FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm3_hat', m3_hat FROM holdout_scores
),
used AS (SELECT *, rating - prediction AS residual FROM long WHERE prediction IS NOT NULL),
r AS (SELECT *, row_number() OVER (PARTITION BY model ORDER BY abs(residual) DESC, user_id, movie_id, residual) AS rank FROM used)
SELECT model, rank::INT AS rank, user_id, movie_id, rating, prediction, residual FROM r WHERE rank <= 3
