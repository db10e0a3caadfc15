"""Named exports: files for other programs, of which each run replaces the last one's as a whole.

The files of a run lie in a folder of their own, and a manifest names the current folders.  A reader that started earlier
can finish with the old files; a run that fails changes nothing.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import latest_manifest, read_manifest, write_manifest
from cinerank.sources.posts import accepted_posts
from cinerank.sources.sinks import read_csv, write_csv
from cinerank.sources.uploads import accepted_rating_lines

MIN_STARS, MAX_STARS = 0.5, 5.0


def export_tables(tables: dict[str, DataFrame], root: str) -> dict[str, DataFrame]:
    """Write ``tables`` as headed CSV and make them the current export of ``root``; returns them read back."""
    spark = next(iter(tables.values())).sparkSession
    number = f"{time.time_ns():020d}"
    files = {name: f"{root}/files/{number}-{uuid.uuid4().hex[:8]}/{name}" for name in tables}
    for name, table in tables.items():
        write_csv(table, files[name])
    write_manifest(spark, f"{root}/export-{number}.json", files)
    return {name: read_csv(spark, files[name], table.schema) for name, table in tables.items()}


def current_export(spark: SparkSession, root: str) -> dict[str, str]:
    """The folder of each table in the current export of ``root``; empty before the first one."""
    path = latest_manifest(spark, root, "export-")
    return read_manifest(spark, path) if path else {}


def current_ratings(ratings: DataFrame, upload_lines: DataFrame, rating_posts: DataFrame) -> DataFrame:
    """One rating per user and movie from all sources: ``user_id, movie_id, rating, timestamp`` (epoch seconds or null).

    The latest one counts, a rating without a time is older than any other, and of several at one second the highest stays.
    Ratings other than half to five stars in half steps are ignored.
    """
    def timed(rows: DataFrame, seconds) -> DataFrame:
        return rows.select("user_id", "movie_id", F.col("rating").cast("double").alias("rating"), seconds.alias("timestamp"))

    posted = rating_posts.select("post_id", F.unix_seconds("sent_at").alias("sent")).dropDuplicates(["post_id"])
    every = (timed(ratings, F.unix_seconds("rated_at"))
             .unionByName(timed(accepted_rating_lines(upload_lines), F.col("epoch_seconds")))
             .unionByName(timed(accepted_posts(rating_posts).join(posted, "post_id"), F.col("sent"))))
    stars = every.where(F.col("rating").between(MIN_STARS, MAX_STARS) & (F.col("rating") * 2 == F.floor(F.col("rating") * 2)))
    return (stars.groupBy("user_id", "movie_id").agg(F.max(F.struct("timestamp", "rating")).alias("latest"))
            .select("user_id", "movie_id", "latest.rating", "latest.timestamp"))


def export_ratings_dataset(ratings: DataFrame, movies: DataFrame, root: str) -> DataFrame:
    """Export :func:`current_ratings`, ordered by user and movie, and the catalog of the rated movies; returns the ratings.

    Both have the layout of uploaded files.  A movie listed twice gets one line.
    """
    rows = ratings.select(F.col("user_id").alias("userId"), F.col("movie_id").alias("movieId"), "rating", "timestamp")
    listed = movies.groupBy("movie_id").agg(F.min(F.struct(F.col("title").isNull(), "title", "genres")).alias("first"))
    catalog = (listed.join(ratings.select("movie_id").distinct(), "movie_id", "left_semi")
               .select(F.col("movie_id").alias("movieId"), "first.title", "first.genres"))
    written = export_tables({"ratings": rows.orderBy("userId", "movieId"), "movies": catalog.orderBy("movieId")}, root)["ratings"]
    return written.select(F.col("userId").alias("user_id"), F.col("movieId").alias("movie_id"), "rating", "timestamp")
