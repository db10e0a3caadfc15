"""Published snapshots: all or nothing, served by other sessions, fed by a ratings table that grows once per row."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerank.operators.factors import AlsParams, user_sums
from cinerank.plans import jobs

PARAMS = AlsParams(rank=2, seed=5, num_iterations=3, reg=0.1, num_blocks=2)


@pytest.fixture(scope="module")
def tables(spark):
    ratings = spark.range(400).select((F.col("id") % 20).alias("user_id"), (F.col("id") % 7).alias("movie_id"),
                                      (F.col("id") % 5 + 1).cast("double").alias("rating"))
    movies = spark.createDataFrame([(i, f"Movie {i}") for i in range(7)], "movie_id bigint, title string")
    return ratings, movies


def _bytes_below(folder):
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names if name.endswith(".parquet"))


def test_ingest_goes_on_in_the_same_store(spark, data_root, scratch):
    small = os.path.join(data_root, "sf0.001")
    first = jobs.stream_ingest_ratings(spark, small, scratch).count()
    assert first > 0 and jobs.stream_ingest_ratings(spark, small, scratch).count() == first


def test_sums_of_a_user_leave_few_places(spark):
    """Products are several times as large as the ratings they come from, so they must not be shuffled once per rating."""
    rows = spark.range(0, 4000, 1, 40).selectExpr("id % 100 as user_id", "id div 100 as movie_id", "cast(id % 5 as double) as rating")
    vectors = spark.range(40).selectExpr("id", "array(1D, cast(id as double)) as features")
    sums = user_sums(rows, vectors, 2)
    found = {row["user_id"]: (row["products"], row["target"], row["n"]) for row in sums.collect()}
    assert found[7] == ([40.0, 780.0, 20540.0], [80.0, 1560.0], 40) and len(found) == 100
    plan = sums._jdf.queryExecution().executedPlan().toString()
    assert plan.index("ENSURE_REQUIREMENTS") < plan.index("REBALANCE_PARTITIONS_BY_COL")  # the latter comes first, further down
