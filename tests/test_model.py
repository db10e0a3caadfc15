"""ALS fits, splits, noise and the model lifecycle."""

import time

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.functions.hashing import keyed_gauss
from cinerank.operators import scoring
from cinerank.operators.factors import AlsParams, als_fit, als_train, block_count, dense_numbers

PARAMS = AlsParams(rank=3, seed=5, num_iterations=8, reg=0.1, num_blocks=2)


@pytest.fixture(scope="module")
def ratings(spark):
    rng = np.random.default_rng(11)
    rows = [(int(u), int(m), float(r)) for u, m, r in
            zip(rng.integers(0, 30, 600), rng.integers(0, 40, 600), rng.integers(1, 6, 600))]
    rows.append((99, 77, 0.0))  # a movie whose only rating is 0
    rows.append((1, 10, 4.0))   # a repeated pair
    rows.append((1, 10, 4.0))
    return spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")


@pytest.fixture(scope="module")
def model(ratings):
    return als_train(ratings, PARAMS)


def test_one_vector_per_id(ratings, model):
    users = {r[0] for r in ratings.select("user_id").distinct().collect()}
    items = {r[0] for r in ratings.select("movie_id").distinct().collect()}
    u = model.user_factors.collect()
    assert {r["id"] for r in u} == users and len(u) == len(users)
    assert {r["id"] for r in model.item_factors.collect()} == items
    assert all(len(r["features"]) == PARAMS.rank for r in u)


def test_any_64_bit_id_is_fit_and_comes_back(spark, ratings, model):
    """Ids far apart, negative or near the ends of 64 bits are fit as small ones in the same order are."""
    def wide(side):
        return F.when(F.col(side) < 10, F.col(side) + -2**63).otherwise(F.col(side) * 2**50)

    got = als_train(ratings.withColumns({"user_id": wide("user_id"), "movie_id": wide("movie_id")}), PARAMS)
    users = {r[0] for r in ratings.select(wide("user_id")).distinct().collect()}
    movies = {r[0] for r in ratings.select(wide("movie_id")).distinct().collect()}
    assert {r.id for r in got.user_factors.collect()} == users and min(users) == -2**63
    assert {r.id for r in got.item_factors.collect()} == movies
    near = ratings.select("user_id", "movie_id").distinct()
    far = near.withColumns({"u": wide("user_id"), "m": wide("movie_id")})
    both = scoring.score_pairs(near, model).join(
        scoring.score_pairs(far.select(F.col("u").alias("user_id"), F.col("m").alias("movie_id")), got)
        .withColumnsRenamed({"user_id": "u", "movie_id": "m", "raw": "other"}).join(far, ["u", "m"]), ["user_id", "movie_id"])
    errors = both.select(F.abs(F.col("raw") - F.col("other"))).toPandas().iloc[:, 0]
    assert len(errors) == near.count() and errors.median() < 0.1  # other blocks, so another start


def test_dense_numbers_follow_the_order_of_ids(spark):
    ids = [5, -3, 2**40, 5, None, -2**63, 0]
    got = dense_numbers(spark.createDataFrame([(i,) for i in ids], "user_id bigint")).collect()
    assert sorted((r.number, r.id) for r in got) == list(enumerate(sorted({i for i in ids if i is not None})))


def test_factors_do_not_depend_on_the_input_partitions(ratings):
    params = AlsParams(rank=3, seed=5, num_iterations=4, reg=0.1)
    a, b = ({(r.side, r.id): r.features for r in als_train(ratings.repartition(n), params).table().collect()} for n in (4, 16))
    assert a.keys() == b.keys()
    assert all(np.allclose(a[key], b[key], atol=1e-3) for key in a)


def test_user_vectors_solve_the_normal_equations(ratings, model):
    Y = {r["id"]: np.array(r["features"], dtype=float) for r in model.item_factors.collect()}
    X = {r["id"]: np.array(r["features"], dtype=float) for r in model.user_factors.collect()}
    by_user = ratings.toPandas().groupby("user_id")
    for uid, rows in by_user:
        A = np.stack([Y[m] for m in rows.movie_id])
        r = rows.rating.to_numpy()
        lhs = A.T @ A + PARAMS.reg * len(r) * np.eye(PARAMS.rank)
        x = np.linalg.solve(lhs, A.T @ r)
        assert np.allclose(x, X[uid], rtol=1e-3, atol=1e-4), uid


def test_dot_product_matches_als_transform(spark, ratings):
    fitted = als_fit(ratings, PARAMS, ratings.count())
    from cinerank.operators.factors import FactorModel
    model = FactorModel(fitted.userFactors.select(F.col("id").cast("bigint").alias("id"), "features"),
                        fitted.itemFactors.select(F.col("id").cast("bigint").alias("id"), "features"), PARAMS.rank)
    pairs = ratings.select("user_id", "movie_id").distinct()
    ours = scoring.score_pairs(pairs, model).toPandas().set_index(["user_id", "movie_id"]).raw
    theirs = fitted.transform(pairs.select(F.col("user_id").cast("int"), F.col("movie_id").cast("int"))).toPandas()
    theirs = theirs.set_index(["user_id", "movie_id"]).prediction
    assert np.allclose(ours.sort_index().to_numpy(), theirs.sort_index().to_numpy(), atol=1e-5)


def test_movie_rated_only_zero_scores_zero(spark, model):
    pair = spark.createDataFrame([(99, 77)], "user_id bigint, movie_id bigint")
    assert abs(scoring.score_pairs(pair, model).first()["raw"]) < 1e-6


def test_noise_ignores_partitioning(spark):
    df = spark.range(20000).select((F.col("id") % 97).alias("u"), (F.col("id") * 7).alias("m"))
    a = df.select("u", "m", keyed_gauss(F.col("u"), F.col("m")).alias("g"))
    b = df.repartition(13).select("u", "m", keyed_gauss(F.col("u"), F.col("m")).alias("g"))
    joined = a.join(b.withColumnRenamed("g", "g2"), ["u", "m"])
    assert joined.where("g <> g2").count() == 0
    stats = a.agg(F.avg("g"), F.stddev("g")).first()
    assert abs(stats[0]) < 0.03 and abs(stats[1] - 1) < 0.03


def test_blocks_follow_memory_not_traffic():
    assert block_count(7_000_000) == block_count(70_000_000) == 10
    assert block_count(900_000_000) == 30


def test_finished_fits_leave_the_cluster(spark):
    ratings = spark.createDataFrame([(u, m, float(1 + (u + m) % 5)) for u in range(12) for m in range(8)], "user_id long, movie_id long, rating double")
    for _ in range(6):
        als_train(ratings, AlsParams(rank=2, num_iterations=1, num_blocks=2))
    deadline = time.monotonic() + 20  # Spark cleans up in the background
    while len(spark.sparkContext._jsc.getPersistentRDDs()) > 9 and time.monotonic() < deadline:
        time.sleep(0.5)
    assert len(spark.sparkContext._jsc.getPersistentRDDs()) <= 9  # three fits' worth
