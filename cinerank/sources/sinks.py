"""Result sinks: headed CSV for scored holdouts, one JSON document per user for top-k results.

Both writers replace earlier output at the path and are read back through an explicit schema,
so a reader never infers types from the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

RECS_FIELDS = ["movie_id", "title", "prediction", "n_ratings"]
RECS_SCHEMA = ("user_id BIGINT, recs ARRAY<STRUCT<movie_id: BIGINT, title: STRING, "
               "prediction: DOUBLE, n_ratings: BIGINT>>")


def write_csv(df: DataFrame, path: str) -> None:
    """Headed CSV, no index column, replacing earlier output; nulls become empty fields."""
    df.write.mode("overwrite").option("header", True).option("escape", '"').csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    return (spark.read.option("header", True).option("escape", '"')
            .option("mode", "FAILFAST").schema(schema).csv(path))


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as headed CSV and return the files read back with the same schema."""
    write_csv(df, path)
    return read_csv(df.sparkSession, path, df.schema)


def recs_documents(top_k: DataFrame, field: str = "recs") -> DataFrame:
    """One row per user with the ranked list under ``field``, best first.

    Each user's list holds at most k entries, so the per-user collection is bounded.
    """
    entry = F.struct(F.col("rank"), *[F.col(c) for c in RECS_FIELDS])
    ordered = F.sort_array(F.collect_list(entry))
    return (top_k.groupBy("user_id")
            .agg(ordered.alias("_ranked"))
            .select("user_id", F.transform("_ranked", lambda e: F.struct(*[e[c].alias(c) for c in RECS_FIELDS]))
                    .alias(field)))


def write_recs_json(top_k: DataFrame, path: str, field: str = "recs") -> None:
    """One JSON document per user: ``{"user_id": ..., "recs": [{movie_id, title, prediction, n_ratings}, ...]}``."""
    recs_documents(top_k, field).write.mode("overwrite").json(path)


def read_recs_json(spark: SparkSession, path: str) -> DataFrame:
    """Documents read back, one row per list element with its 1-based ``rank``."""
    docs = spark.read.schema(RECS_SCHEMA).json(path)
    return (docs.select("user_id", F.posexplode("recs").alias("_pos", "_rec"))
            .select("user_id", (F.col("_pos") + 1).cast("int").alias("rank"),
                    *[F.col("_rec")[c].alias(c) for c in RECS_FIELDS]))
