"""Stream posted ratings into a durable ratings table, each valid message exactly once.

Every micro-batch is split into accepted rows, appended to ``<sink>/ratings``, and rejected
messages with a reason, kept in ``<sink>/rejects`` for fixing and resending.  Both are written to a
folder named by the batch id in overwrite mode, so a batch replayed after a failure replaces its
own output instead of adding to it.

Redeliveries are found in the durable tables, not in stream state, which would grow with every message ever sent.  The ids
of all messages written so far lie in ``<sink>/seen``, in buckets of ids that follow each other.  As new messages have ids
close together, a batch reads few buckets, however many messages there are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import list_children
from cinerank.streaming.common import batch_folder, parsed_posts_stream, run_available_now

ACCEPTED_SCHEMA = "post_id BIGINT, user_id BIGINT, movie_id BIGINT, rating DOUBLE, received_at TIMESTAMP"
SEEN_SCHEMA = "post_id BIGINT, bucket INT, batch_id BIGINT"
IDS_IN_A_ROW = 1 << 16  # ids that follow each other and share a bucket
BUCKETS = 1024
REJECTED_SCHEMA = "post_id BIGINT, user_id BIGINT, body STRING, reason STRING, received_at TIMESTAMP"


def _not_seen(spark: SparkSession, batch: DataFrame, seen: str, batch_id: int) -> DataFrame:
    """The messages of ``batch`` that no earlier batch has written, each once, with their ``bucket``."""
    bucket = F.pmod(F.floor(F.col("post_id") / IDS_IN_A_ROW), F.lit(BUCKETS)).cast("int")
    batch = batch.dropDuplicates(["post_id"]).withColumn("bucket", bucket)
    written = {int(name.split("=", 1)[1]) for name in list_children(spark, seen) if name.startswith("bucket=")}
    touched = written & {row[0] for row in batch.select("bucket").distinct().collect()}
    if not touched:
        return batch
    known = (spark.read.schema(SEEN_SCHEMA).option("basePath", seen).parquet(*[f"{seen}/bucket={b}" for b in sorted(touched)])
             .where(F.col("batch_id") < batch_id).select("post_id"))
    return batch.join(known, "post_id", "left_anti")


def ingest_writer(spark: SparkSession, posts_path: str, sink_root: str,
                  max_files_per_trigger: int | None = None):
    """The stream writer (not started): validate, leave out known messages and append per micro-batch."""
    parsed = parsed_posts_stream(spark, posts_path, max_files_per_trigger, keep=("body",), redelivered=True)

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        new = _not_seen(spark, batch, sink_root + "/seen", batch_id).persist()
        (new.where("accepted").select("post_id", "user_id", "movie_id", "rating", "received_at")
         .write.mode("overwrite").parquet(batch_folder(sink_root + "/ratings", batch_id)))
        (new.where(~F.col("accepted")).select("post_id", "user_id", "body", "reason", "received_at")
         .write.mode("overwrite").parquet(batch_folder(sink_root + "/rejects", batch_id)))
        (new.select("post_id", "bucket", F.lit(batch_id).alias("batch_id")).write.mode("overwrite")
         .option("partitionOverwriteMode", "dynamic").partitionBy("bucket", "batch_id").parquet(sink_root + "/seen"))
        new.unpersist()
        batch.unpersist()

    return parsed.writeStream.foreachBatch(write_batch)


def run_ingest(spark: SparkSession, posts_path: str, sink_root: str, checkpoint: str,
               max_files_per_trigger: int | None = None):
    """Ingest everything available now and stop; call again later to continue where it stopped."""
    return run_available_now(ingest_writer(spark, posts_path, sink_root, max_files_per_trigger), checkpoint)


def read_ingested(spark: SparkSession, sink_root: str) -> DataFrame:
    """The accepted rows written so far: ``post_id, user_id, movie_id, rating, received_at``."""
    return (spark.read.schema(ACCEPTED_SCHEMA + ", batch_id INT").parquet(sink_root + "/ratings")
            .select("post_id", "user_id", "movie_id", "rating", "received_at"))


def read_rejects(spark: SparkSession, sink_root: str) -> DataFrame:
    return (spark.read.schema(REJECTED_SCHEMA + ", batch_id INT").parquet(sink_root + "/rejects")
            .select("post_id", "user_id", "body", "reason", "received_at"))
