SELECT user_id, movie_id, rating, m1_hat, m2_hat, m3_hat FROM holdout_scores
