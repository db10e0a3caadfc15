WITH long AS (
  SELECT user_id, movie_id, rating, 'm1_hat' AS model, m1_hat AS prediction FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm2_hat', m2_hat FROM holdout_scores
  UNION ALL SELECT user_id, movie_id, rating, 'm3_hat', m3_hat FROM holdout_scores
),
used AS (SELECT *, rating - prediction AS residual FROM long WHERE prediction IS NOT NULL),
c AS (SELECT model, rating, prediction AS p, count(*) AS n FROM used GROUP BY model, rating, prediction),
lv AS (SELECT model, rating, count(*) AS tot, median(prediction) AS med FROM used GROUP BY model, rating),
w AS (
  SELECT a.model, a.rating AS lo, b.rating AS hi,
         sum(a.n * b.n * CASE WHEN b.p > a.p THEN 1.0 WHEN b.p = a.p THEN 0.5 ELSE 0.0 END) AS wins
  FROM c a JOIN c b ON a.model = b.model AND a.rating < b.rating
  GROUP BY a.model, a.rating, b.rating
),
pr AS (
  SELECT w.model, wins / (l1.tot * l2.tot) AS a_inc, l1.med AS med_lo, l2.med AS med_hi
  FROM w JOIN lv l1 ON l1.model = w.model AND l1.rating = w.lo
         JOIN lv l2 ON l2.model = w.model AND l2.rating = w.hi
),
auc AS (
  SELECT model, avg(CASE WHEN med_lo > med_hi THEN 1 - a_inc ELSE a_inc END) AS auc_auto,
         avg(a_inc) AS auc_increasing
  FROM pr GROUP BY model
)
SELECT m.model, auc_auto, auc_increasing FROM (SELECT DISTINCT model FROM used) m LEFT JOIN auc USING (model)
