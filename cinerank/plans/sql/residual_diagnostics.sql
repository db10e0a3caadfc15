WITH long AS (
  SELECT user_id, movie_id, rating, 'm1_hat' AS model, m1_hat AS prediction FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm2_hat', m2_hat FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm3_hat', m3_hat FROM holdout_scores
),
used AS (SELECT *, rating - prediction AS residual FROM long WHERE prediction IS NOT NULL),
m AS (SELECT model, avg(residual) AS mu FROM used GROUP BY model)
SELECT model, count(*) AS n, avg(residual) AS bias, stddev_samp(residual) AS sd,
       CASE WHEN avg(power(residual - mu, 2)) = 0 THEN NULL
            ELSE avg(power(residual - mu, 3)) / power(avg(power(residual - mu, 2)), 1.5) END AS skewness
FROM used JOIN m USING (model) GROUP BY model
