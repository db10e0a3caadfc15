"""The stored tables of a rating service, one Parquet dataset per table below a folder.

``ratings``          user_id, movie_id, rating, rated_at   (explicit star ratings, a bag)
``movies``           movie_id, title, genres               (catalog; an id may be listed twice)
``viewers``          user_id, name, joined_at, country     (user roster)
``upload_lines``     source_file, line_no, line            (uploaded CSV files, line by line)
``rating_posts``     post_id, user_id, body, sent_at, received_at (posted rating messages)
``retrain_requests`` request_id, body, requested_at        (model refit requests)
``holdout_scores``   user_id, movie_id, rating, <model>_hat... (a holdout scored by models)
``serving_requests`` call_id, user_id, movie_id, requested_at (calls for predictions)
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

RATINGS = "ratings"
MOVIES = "movies"
VIEWERS = "viewers"
UPLOAD_LINES = "upload_lines"
RATING_POSTS = "rating_posts"
RETRAIN_REQUESTS = "retrain_requests"
HOLDOUT_SCORES = "holdout_scores"
SERVING_REQUESTS = "serving_requests"


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one stored table; column pruning and filters reach the Parquet scan."""
    return spark.read.parquet(table_path(tables_dir, name))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Rating rows that carry a rating.  Repeats and re-ratings are all kept: ratings are a bag."""
    return ratings.where(F.col("rating").isNotNull())
