SELECT user_id, movie_id, rating, rated_at,
  CASE WHEN (('0x' || substr(md5(concat_ws(':', 'split:5', user_id, movie_id)), 1, 8))::BIGINT + 0.5) / 4294967296 < 1 / 7
       THEN 'holdout' ELSE 'train' END AS part
FROM ratings WHERE rating IS NOT NULL
