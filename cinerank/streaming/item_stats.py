"""Keep per-movie rating count and mean current as posted ratings stream in.

The stream keeps running totals (count and sum of accepted ratings per movie) in checkpointed
state, one row per movie, and emits all of them with every micro-batch (complete mode), to a folder named by its
batch id.  The current statistics are the totals of the latest batch added to those of the stored ratings, so
what is read doesn't grow with the number of batches.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.sources.tables import usable_ratings
from cinerank.streaming.common import batch_folder, latest_batch_folder, parsed_posts_stream, run_available_now

TOTALS_SCHEMA = "movie_id BIGINT, n BIGINT, total DOUBLE"


def item_stats_writer(spark: SparkSession, posts_path: str, totals_root: str,
                      max_files_per_trigger: int | None = None):
    accepted = parsed_posts_stream(spark, posts_path, max_files_per_trigger).where("accepted")
    totals = accepted.groupBy("movie_id").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(batch_folder(totals_root, batch_id))

    return totals.writeStream.outputMode("complete").foreachBatch(write_batch)


def run_item_stats(spark: SparkSession, posts_path: str, totals_root: str, checkpoint: str,
                   max_files_per_trigger: int | None = None):
    return run_available_now(item_stats_writer(spark, posts_path, totals_root, max_files_per_trigger), checkpoint)


def current_item_stats(spark: SparkSession, base_ratings: DataFrame, totals_root: str) -> DataFrame:
    """``movie_id, n_ratings, avg_rating`` over the stored ratings plus the streamed posts."""
    latest = latest_batch_folder(spark, totals_root)
    streamed = spark.read.schema(TOTALS_SCHEMA).parquet(latest) if latest else spark.createDataFrame([], TOTALS_SCHEMA)
    base = (usable_ratings(base_ratings).groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    both = base.unionByName(streamed).groupBy("movie_id").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    return both.select("movie_id", F.col("n").alias("n_ratings"), (F.col("total") / F.col("n")).alias("avg_rating"))
