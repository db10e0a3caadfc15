WITH long AS (
  SELECT user_id, movie_id, rating, 'm1_hat' AS model, m1_hat AS prediction FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm2_hat', m2_hat FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm3_hat', m3_hat FROM holdout_scores
),
used AS (SELECT *, rating - prediction AS residual FROM long WHERE prediction IS NOT NULL)
SELECT model, ceil(residual / 0.25 - 0.5) * 0.25 AS bin_center, count(*) AS n FROM used GROUP BY ALL
