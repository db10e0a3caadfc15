WITH long AS (
  SELECT user_id, movie_id, rating, 'm1_hat' AS model, m1_hat AS prediction FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm2_hat', m2_hat FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm3_hat', m3_hat FROM holdout_scores
),
used AS (SELECT *, rating - prediction AS residual FROM long WHERE prediction IS NOT NULL),
acc AS (
  SELECT model, count(*) AS n,
         CASE WHEN count(*) < 2 OR stddev_samp(rating) = 0 OR stddev_samp(prediction) = 0 THEN NULL
              ELSE corr(rating, prediction) END AS correlation,
         sqrt(avg(residual * residual)) AS rmse, avg(abs(residual)) AS mae
  FROM used GROUP BY model
)
SELECT model, correlation FROM acc
