"""Ratings supplied by a caller as Python triples ``(user_id, movie_id, rating)``.

Rows that the caller holds on the driver are taken in bounded chunks: each chunk becomes a small
DataFrame appended to a table, and the result is that table read back.  The driver never holds
more than one chunk.  Rows in an RDD are converted and written by the tasks that hold them.
"""

from __future__ import annotations

from collections.abc import Iterable
from itertools import islice

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession

RATINGS_SCHEMA = "user_id BIGINT, movie_id BIGINT, rating DOUBLE"
CHUNK_ROWS = 100_000


def ratings_from_rows(spark: SparkSession, rows: Iterable[tuple] | RDD, path: str,
                      chunk_rows: int = CHUNK_ROWS) -> DataFrame:
    """A ratings table from ``(user, movie, rating)`` triples, repeats kept, values unchanged."""
    def typed(row: tuple) -> tuple:
        user, movie, rating = row
        return int(user), int(movie), None if rating is None else float(rating)

    if isinstance(rows, RDD):
        spark.createDataFrame(rows.map(typed), RATINGS_SCHEMA).write.mode("overwrite").parquet(path)
        return spark.read.schema(RATINGS_SCHEMA).parquet(path)
    it = iter(rows)
    spark.createDataFrame([], RATINGS_SCHEMA).write.mode("overwrite").parquet(path)
    while chunk := [typed(row) for row in islice(it, chunk_rows)]:
        spark.createDataFrame(chunk, RATINGS_SCHEMA).write.mode("append").parquet(path)
    return spark.read.schema(RATINGS_SCHEMA).parquet(path)
