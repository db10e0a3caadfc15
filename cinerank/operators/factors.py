"""Factor models: one vector per user and per movie, scored by their dot product.

A :class:`FactorModel` is two tables, ``user_factors`` and ``item_factors``, each
``(id BIGINT, features ARRAY<FLOAT|DOUBLE>)``, plus the rank.  Scoring code takes these tables,
not a fitted estimator, so a trained model and any other factor source are used the same way.

Training is Spark ML's explicit-feedback ALS (alternating least squares with weighted-lambda
regularisation): it minimises ``sum (r - x_u.y_m)^2 + reg * (sum n_u |x_u|^2 + sum n_m |y_m|^2)``
with no bias terms and no centring.  The block counts follow from the data alone, so a fit is repeatable for
a seed however the input is partitioned, and ALS checkpoints its factor RDDs to the session's checkpoint folder, so a lost executor
recomputes from the last checkpoint rather than from the first iteration.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.operators.hot_keys import join_hot_keys
from cinerank.session import JOBS_AT_ONCE, ensure_checkpoint_dir, release_shuffles, store_table, work_dir
from cinerank.sources.tables import usable_ratings

INT_MAX = 2147483647
RATINGS_PER_BLOCK = 30_000_000
RATINGS_AT_ONCE = 30_000_000


@dataclass(frozen=True)
class AlsParams:
    """Hyperparameters of one fit.  Start-up uses these defaults; reload defaults to 15 / 0.1.

    ``num_blocks`` sets ALS's user and item block counts.  Left unset there is a block per
    ``RATINGS_PER_BLOCK`` ratings (at least 10), so the memory per task stays bounded as the ratings grow
    and the same ratings give the same factors for a seed on any cluster.  Every iteration sends a user's vector
    to each block that holds one of the user's movies, so more blocks than memory asks for only add traffic.
    ``checkpoint_interval`` also says after how many iterations the files of their shuffles are removed.
    """

    rank: int = 8
    seed: int = 5
    num_iterations: int = 10
    reg: float = 0.16
    num_blocks: int | None = None
    checkpoint_interval: int = 2


RELOAD_PARAMS = AlsParams(rank=8, seed=5, num_iterations=15, reg=0.1)


@dataclass(frozen=True)
class FactorModel:
    user_factors: DataFrame  # id BIGINT, features ARRAY
    item_factors: DataFrame  # id BIGINT, features ARRAY
    rank: int

    def table(self) -> DataFrame:
        """Both sides in one table: ``side ('user' | 'item'), id, features``."""
        return (self.user_factors.select(F.lit("user").alias("side"), "id", "features")
                .unionByName(self.item_factors.select(F.lit("item").alias("side"), "id", "features")))


def dense_numbers(ids: DataFrame) -> DataFrame:
    """``id, number`` for each different non-null id: its place, from 0, among all in ascending order.

    The ids are sorted in ranges; the number of ids in the ranges before is all that ranges need to know of each other.
    """
    column = ids.columns[0]
    known = ids.select(F.col(column).alias("id")).where("id is not null").distinct()
    ranges = int(ids.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    placed = store_table(known.repartitionByRange(ranges, "id").sortWithinPartitions("id")
                         .select("id", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("place")), "ids")
    sizes = placed.groupBy("part").agg(F.count("*").alias("size"), F.min("place").alias("first")).orderBy("part").collect()
    total, before = 0, []
    for part, size, first in sizes:
        before.append((part, total - first))
        total += size
    if total > INT_MAX:
        raise ValueError(f"{total} different values of {column} are more than ALS can index")
    shifts = ids.sparkSession.createDataFrame(before, "part int, shift bigint")
    return placed.join(F.broadcast(shifts), "part").select("id", (F.col("place") + F.col("shift")).cast("int").alias("number"))


def block_count(n_rows: int) -> int:
    """User and movie blocks for ``n_rows`` ratings."""
    return max(10, -(-n_rows // RATINGS_PER_BLOCK))


def fits_at_once(ratings: DataFrame) -> int:
    """How many fits of the stored table ``ratings`` to run side by side.

    Each fit keeps its own copies of the ratings in memory and on the executors' disks.  Small fits leave most of a cluster idle;
    a large one fills it, so several at once would only multiply the copies.
    """
    return max(1, min(JOBS_AT_ONCE, RATINGS_AT_ONCE // max(ratings.count(), 1)))


def als_fit(ratings: DataFrame, params: AlsParams, n_rows: int, partitions: int = 1):
    """Fit ALS on ``n_rows`` rows ``user_id, movie_id, rating`` with 32-bit ids; every row is one observation.

    Returns the fitted Spark ``ALSModel``.  ``partitions`` says over how many the rows are known to lie.
    """
    ensure_checkpoint_dir(ratings.sparkSession)
    blocks = params.num_blocks or block_count(n_rows)
    # ALS groups its rating blocks into as many tasks as the input has partitions; a single-file
    # input would build every block in one task.
    rows = ratings if partitions >= blocks else ratings.repartition(blocks)
    als = ALS(rank=params.rank, maxIter=params.num_iterations, regParam=params.reg, seed=params.seed,
              implicitPrefs=False, nonnegative=False,
              numUserBlocks=blocks, numItemBlocks=blocks,
              checkpointInterval=params.checkpoint_interval,
              userCol="user_id", itemCol="movie_id", ratingCol="rating", coldStartStrategy="drop")
    typed = rows.select(F.col("user_id").cast("int").alias("user_id"),
                        F.col("movie_id").cast("int").alias("movie_id"),
                        F.col("rating").cast("float").alias("rating"))
    return als.fit(typed)


def fit_users(ratings: DataFrame, item_factors: DataFrame, rank: int, reg: float) -> DataFrame:
    """Vectors of the users in ``ratings``, fit to movie vectors that stay as they are: ``id, features``.

    Minimises ``sum (r - x.y)^2 + reg * n * |x|^2`` over a user's ``n`` rows.
    """
    return solve_users(user_sums(ratings, item_factors, rank), rank, reg)


def user_sums(ratings: DataFrame, item_factors: DataFrame, rank: int) -> DataFrame:
    """What a fit needs of each user: ``user_id, products`` (of vector entries, upper triangle), ``target, n``.

    A row of products is several times as large as a rated vector, so vectors are brought together by user first, a heavy user's
    in several tasks.  Each task then sums before the next shuffle.
    """
    y = [F.col("features")[k].cast("double") for k in range(rank)]
    pairs = zip(*(side.tolist() for side in np.triu_indices(rank)))
    rated = ratings.join(item_factors.select(F.col("id").alias("movie_id"), "features"), "movie_id")
    # Dealt by the user alone, a heavy user would have to stay in one task; so Spark may split their rows and sums twice.
    return (rated.select("user_id", "rating", "features", F.lit(0).alias("place")).hint("rebalance", "user_id", "place").groupBy("user_id")
            .agg(F.array(*[F.sum(y[i] * y[j]) for i, j in pairs]).alias("products"),
                 F.array(*[F.sum(F.col("rating") * v) for v in y]).alias("target"), F.count(F.lit(1)).alias("n")))


def solve_users(sums: DataFrame, rank: int, reg: float, id_type: str = "bigint") -> DataFrame:
    """``id, features`` that solve each row's ``rank`` x ``rank`` system for its ``target``; ``id`` is its ``user_id``."""
    rows, cols = np.triu_indices(rank)

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in batches:
            if len(part):
                system = np.zeros((len(part), rank, rank))
                system[:, rows, cols] = system[:, cols, rows] = np.vstack(part["products"])
                system += reg * part["n"].to_numpy()[:, None, None] * np.eye(rank)
                x = np.linalg.solve(system, np.vstack(part["target"])[:, :, None])[:, :, 0]
                yield pd.DataFrame({"id": part["user_id"], "features": list(x)})

    return sums.select("user_id", "products", "target", "n").mapInPandas(solve, f"id {id_type}, features array<double>")


def save_model(model: FactorModel, path: str) -> FactorModel:
    """Write both factor tables below ``path`` and return the model read back.

    Reading back cuts the lineage of the fit: later jobs and retried tasks start from the
    written tables instead of re-running the iterations.
    """
    spark = model.user_factors.sparkSession
    model.user_factors.write.mode("overwrite").parquet(path + "/user_factors")
    model.item_factors.write.mode("overwrite").parquet(path + "/item_factors")
    return load_model(spark, path, model.rank)


def load_model(spark, path: str, rank: int) -> FactorModel:
    return FactorModel(spark.read.parquet(path + "/user_factors"),
                       spark.read.parquet(path + "/item_factors"), rank)


def als_train(ratings: DataFrame, params: AlsParams = AlsParams(), path: str | None = None) -> FactorModel:
    """Fit the rows with ids and a rating, repeats included, and write the factor tables below ``path``.

    ``path`` defaults to a fresh folder under the checkpoint root.  Ids may be any 64-bit integers: ALS indexes by 32 bits, so
    where a side has negative or larger ids, it is fit by their numbers in ascending order.
    """
    rows = usable_ratings(ratings).select("user_id", "movie_id", "rating").where("user_id is not null and movie_id is not null")
    sides = ("user_id", "movie_id")
    placed = rows.withColumn("part", F.spark_partition_id())
    *bounds, n_rows, last = placed.agg(*[f(c) for c in sides for f in (F.min, F.max)], F.count("*"), F.max("part")).first()
    numbers, partitions = {}, 1 + (last or 0)
    for side, low, high in zip(sides, bounds[::2], bounds[1::2]):
        if n_rows and not 0 <= low <= high <= INT_MAX:
            numbers[side] = dense_numbers(rows.select(side))
            rows = join_hot_keys(rows, numbers[side].withColumnRenamed("id", side), side).drop(side).withColumnRenamed("number", side)
    model = _fit_and_save(rows, params, n_rows, 1 if numbers else partitions, numbers, path or work_dir(ratings.sparkSession, "models"))
    release_shuffles(ratings.sparkSession)
    return model


def _fit_and_save(rows: DataFrame, params: AlsParams, n_rows: int, partitions: int, numbers: dict[str, DataFrame],
                  path: str) -> FactorModel:
    """Fit ``rows`` and save the factors; sides in ``numbers`` get their ids back.  Nothing refers to the fit afterwards."""
    fitted = als_fit(rows, params, n_rows, partitions)

    def factors(table: DataFrame, side: str) -> DataFrame:
        if side in numbers:
            table = table.withColumnRenamed("id", "number").join(numbers[side], "number")
        return table.select(F.col("id").cast("bigint").alias("id"), "features")

    return save_model(FactorModel(factors(fitted.userFactors, "user_id"), factors(fitted.itemFactors, "movie_id"), params.rank), path)
