"""Exports that replace each other, and the ratings dataset from all sources."""

import os
from datetime import datetime

from pyspark.sql import functions as F

from cinerank.sources import exports


def test_second_run_leaves_one_current_export(spark, scratch):
    first = spark.createDataFrame([(1, "a"), (2, None)], "id bigint, name string")
    exports.export_tables({"t": first}, scratch)
    old = exports.current_export(spark, scratch)
    back = exports.export_tables({"t": first.where("id = 2")}, scratch)["t"]
    new = exports.current_export(spark, scratch)
    assert [tuple(r) for r in back.collect()] == [(2, None)] and old != new
    assert spark.read.option("header", True).csv(new["t"]).count() == 1
    assert exports.current_export(spark, scratch + "/other") == {}


def _sources(spark):
    # Ratings, upload lines and posts made up for the test.
    at = datetime(2025, 1, 1, 0, 0, 10, 900000)
    ratings = spark.createDataFrame(
        [(1, 1, 3.0, at), (1, 1, 3.0, at), (1, 2, 4.5, None), (1, 3, 0.0, at), (1, 4, 2.2, at), (2, 1, 5.0, at), (2, 2, None, at)],
        "user_id bigint, movie_id bigint, rating double, rated_at timestamp")
    lines = ["userId,movieId,rating,timestamp", "1,1,4,1735689610", "1,2,1.0", "2, 1 ,2,1735689611", "2,1,n/a,1935689611", "7,7,3,99999999999999"]
    uploads = spark.createDataFrame([("u/ratings_1.csv", i, line) for i, line in enumerate(lines, 1)], "source_file string, line_no bigint, line string")
    bodies = [(1, 1, '{"movieId": 5, "rating": "3.5"}'), (1, 1, '{"movieId": 5, "rating": "3.5"}'), (2, 1, '{"movieId": 5}')]
    posts = spark.createDataFrame([(*b, at, at) for b in bodies], "post_id bigint, user_id bigint, body string, sent_at timestamp, received_at timestamp")
    return ratings, uploads, posts


def test_latest_valid_rating_of_each_pair_is_exported(spark, scratch):
    ratings, uploads, posts = _sources(spark)
    movies = spark.createDataFrame([(1, 'One, "1"', "Drama"), (1, None, "Drama"), (5, "Five", "A|B"), (9, "Nine", "A")],
                                   "movie_id bigint, title string, genres string")
    current = exports.current_ratings(ratings, uploads, posts)
    got = sorted(tuple(r) for r in exports.export_ratings_dataset(current, movies, scratch).collect())
    # At one second the higher rating stays; a time beats no time; of two ratings without one the higher stays.
    assert got == [(1, 1, 4.0, 1735689610), (1, 2, 4.5, None), (1, 5, 3.5, 1735689610), (2, 1, 2.0, 1735689611), (7, 7, 3.0, 99999999999999)]
    files = exports.current_export(spark, scratch)
    parts = sorted(name for name in os.listdir(files["ratings"]) if name.endswith(".csv"))
    lines = [line for name in parts for line in open(os.path.join(files["ratings"], name)).read().splitlines()]
    assert lines[0] == "userId,movieId,rating,timestamp" and lines[1] == "1,1,4.0,1735689610"
    catalog = spark.read.option("header", True).option("escape", '"').csv(files["movies"]).collect()
    assert [tuple(r) for r in catalog] == [("1", 'One, "1"', "Drama"), ("5", "Five", "A|B")]


def test_exporting_the_export_changes_nothing(spark):
    ratings, uploads, posts = _sources(spark)
    once = exports.current_ratings(ratings, uploads, posts).where("timestamp < 9999999999 or timestamp is null")
    again = ratings.unionByName(once.withColumn("rated_at", F.timestamp_seconds("timestamp")).drop("timestamp"))
    twice = exports.current_ratings(again, uploads.where("line_no < 6"), posts)
    assert sorted(map(str, once.collect())) == sorted(map(str, twice.collect()))
