"""Recommendation on a hand-made catalog with rank-one factors (user 1's factor is 2.0)."""

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from cinerank.functions.hashing import keyed_gauss, keyed_gauss_array
from cinerank.operators.factors import AlsParams, FactorModel, als_train
from cinerank.operators.recommend import (ITEM_BLOCK, MAX_USER_BLOCK, _block_count, _score_cells, blocks_to_search, by_length, rank_items,
                                           rankable_items, top_k_for_user, top_k_per_user)

RATINGS = [(1, 10, 4.0), (1, 10, 2.0), (1, 11, 5.0), (2, 10, 3.0), (2, 12, 0.0), (3, 12, 1.0),
           (3, 13, 4.5), (3, 14, 2.0)]
MOVIES = [(10, "alpha"), (11, "beta"), (12, "gamma"), (13, "delta, the"), (15, "epsilon")]
ITEM_FACTORS = [(10, [2.75]), (11, [1.0]), (12, [-0.25]), (13, [3.0]), (14, [2.0])]
USER_FACTORS = [(1, [2.0]), (2, [1.0]), (3, [0.5])]


@pytest.fixture()
def world(spark):
    ratings = spark.createDataFrame(RATINGS, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame(MOVIES, "movie_id bigint, title string")
    model = FactorModel(spark.createDataFrame(USER_FACTORS, "id bigint, features array<double>"),
                        spark.createDataFrame(ITEM_FACTORS, "id bigint, features array<double>"), 1)
    return ratings, movies, model


def _items(df):
    return [r["movie_id"] for r in df.orderBy("rank").collect()]


@pytest.mark.parametrize("kwargs, expected", [
    ({"min_ratings": 1}, [10, 13, 12]),
    ({"min_ratings": 1, "exclude_seen": True}, [13, 12]),
    ({"min_ratings": 2}, [10, 12]),
    ({}, []),
])
def test_top_k_for_user_cases(world, kwargs, expected):
    ratings, movies, model = world
    assert _items(top_k_for_user(model, ratings, movies, 1, **kwargs)) == expected


def test_scores_are_capped_above_only(world):
    ratings, movies, model = world
    rows = {r["movie_id"]: r["prediction"] for r in top_k_for_user(model, ratings, movies, 1, min_ratings=1).collect()}
    assert rows == {10: 5.0, 13: 5.0, 12: -0.5}


@pytest.mark.parametrize("kwargs", [{"min_ratings": 1}, {"min_ratings": 1, "exclude_seen": True},
                                    {"min_ratings": 2}, {"min_ratings": 1, "sigma": 0.1}])
def test_per_user_matches_single_user(world, kwargs):
    ratings, movies, model = world
    many = top_k_per_user(model, ratings, movies, user_block=1, item_block=2, **kwargs).toPandas()
    for user in (1, 2, 3):
        one = top_k_for_user(model, ratings, movies, user, **kwargs).toPandas()
        mine = many[many.user_id == user].sort_values("rank")
        assert mine.movie_id.tolist() == one.sort_values("rank").movie_id.tolist()
        assert np.allclose(mine.prediction, one.sort_values("rank").prediction)


def _brute_force(users, items, ratings, k, min_ratings, sigma, exclude_seen, titles):
    """All pairs in pandas: the expected answer for small random inputs."""
    counts = ratings.groupby("movie_id").size()
    raters = ratings.groupby("movie_id").user_id.agg(lambda s: set(s))
    rows = []
    for u, x in users:
        cand = []
        for m, y in items:
            if m not in counts or counts[m] < min_ratings or m not in titles:
                continue
            if raters[m] == {u} or (exclude_seen and u in raters[m]):
                continue
            cand.append((m, float(np.dot(x, y))))
        rows += [(u, m, raw) for m, raw in cand]
    return pd.DataFrame(rows, columns=["user_id", "movie_id", "raw"])


@pytest.mark.parametrize("sigma, exclude_seen", [(0.0, False), (0.1, False), (0.0, True), (0.3, True)])
def test_blocked_top_k_equals_brute_force(spark, sigma, exclude_seen):
    rng = np.random.default_rng(7)
    n_users, n_items, rank, k = 40, 60, 3, 5
    ratings = pd.DataFrame({"user_id": rng.integers(0, n_users, 900), "movie_id": rng.integers(0, n_items, 900),
                            "rating": rng.integers(0, 6, 900).astype(float)})
    # Quantised factors make exact ties (and many capped scores) common.
    users = [(u, (rng.integers(0, 12, rank) / 4.0).tolist()) for u in range(n_users)]
    items = [(m, (rng.integers(0, 12, rank) / 4.0).tolist()) for m in range(n_items)]
    titles = {m: f"t{m}" for m in range(0, n_items, 1) if m % 7}
    model = FactorModel(spark.createDataFrame(users, "id bigint, features array<double>"),
                        spark.createDataFrame(items, "id bigint, features array<double>"), rank)
    r_df = spark.createDataFrame(ratings)
    m_df = spark.createDataFrame(list(titles.items()), "movie_id bigint, title string")
    got = top_k_per_user(model, r_df, m_df, k=k, min_ratings=10, sigma=sigma, exclude_seen=exclude_seen,
                         user_block=7, item_block=11).toPandas()
    pairs = _brute_force(users, items, ratings, k, 10, sigma, exclude_seen, titles)
    pdf = spark.createDataFrame(pairs, "user_id bigint, movie_id bigint, raw double")
    noisy = pdf.withColumn("p", F.col("raw") + F.lit(sigma) * keyed_gauss(F.col("user_id"), F.col("movie_id"), 5))
    pairs = noisy.toPandas()
    pairs["prediction"] = np.minimum(pairs["p"], 5.0)
    pairs = pairs.sort_values(["user_id", "prediction", "movie_id"], ascending=[True, False, True])
    want = pairs.groupby("user_id").head(k)
    got = got.sort_values(["user_id", "rank"])
    assert got.user_id.tolist() == want.user_id.tolist()
    assert got.movie_id.tolist() == want.movie_id.tolist()
    assert np.allclose(got.prediction.to_numpy(), want.prediction.to_numpy())


def test_neighbouring_large_ids_are_told_apart(spark):
    big = 2**53
    vectors = [(big + i, [1.0, 1.0 + i]) for i in range(4)]
    users, items = (spark.createDataFrame(vectors, "id bigint, features array<double>") for _ in range(2))
    ratings = spark.createDataFrame([(big, big, 4.0), (big + 1, big + 1, 4.0)], "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(big, "a"), (big + 1, "b")], "movie_id bigint, title string")
    for exclude_seen in (False, True):
        got = top_k_per_user(FactorModel(users, items, 2), ratings, movies, min_ratings=1, exclude_seen=exclude_seen).collect()
        assert {(r.user_id, r.movie_id) for r in got} == {(big, big + 1), (big + 1, big)}


@pytest.mark.parametrize("sigma, digits, exclude_seen", [(0.0, None, False), (0.0, None, True), (0.02, None, False), (0.0, 1, False)])
def test_short_vectors_are_skipped_without_loss(spark, sigma, digits, exclude_seen):
    """Fitted factors of clustered tastes: the best movies have long vectors, so most blocks need no search."""
    random = np.random.default_rng(11)
    quality = random.random(240) * 4 + 0.5
    rows = [(int(u), int(m), float(np.clip(quality[m] + random.normal() * 0.3, 0, 4.9))) for u in range(60) for m in random.choice(240, 60, False)]
    ratings = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double")
    movies = spark.createDataFrame([(m, f"Movie {m}") for m in range(240)], "movie_id bigint, title string")
    model = als_train(ratings, AlsParams(rank=3, num_iterations=4, num_blocks=2))
    items = rankable_items(model, ratings, movies, 1)
    users, seen = ratings.select("user_id"), ratings.select("user_id", "movie_id").distinct() if exclude_seen else None
    one_block = rank_items(users, model, items, seen, sigma=sigma, digits=digits).collect()
    many_blocks = rank_items(users, model, items, seen, sigma=sigma, digits=digits, item_block=20, user_block=16).collect()
    assert len(one_block) == 300 and sorted(one_block) == sorted(many_blocks)

    blocks = by_length(items, 3, 12)
    vectors = model.user_factors.select(F.col("id").alias("user_id"), "features")
    first = rank_items(users, model, blocks.where("ib = 0").drop("ib", "length"))
    searched = blocks_to_search(vectors, first, blocks, 3, 5, 0.0).count()
    assert searched < 60 * 11 / 2


def test_large_tables_are_copied_to_few_blocks():
    """Movies are copied once per block of users, and users once per block of movies that they search."""
    assert _block_count(1_600_000, MAX_USER_BLOCK) <= 25 and _block_count(250_000, ITEM_BLOCK) == 1


def test_draws_below_what_is_needed_may_be_spared():
    a, b = np.arange(200), np.arange(200) * 7
    draws, some = keyed_gauss_array(a, b), keyed_gauss_array(a, b, least=np.full(200, 1.5))
    assert np.array_equal(some[draws >= 1.5], draws[draws >= 1.5])
    assert np.isneginf(some).any() and np.array_equal(some[some > -np.inf], draws[some > -np.inf])


def test_each_cell_has_a_task_of_its_own_and_no_null_lists(spark):
    """Cells that share a task make the others wait, and Spark writes runs of null lists in quadratic time."""
    users = spark.range(24).selectExpr("id as user_id", "array(1.0D, 2.0D) as features", "cast(id % 6 as int) as ub", "cast(id div 12 as int) as ib",
                                       "0.0D as to_beat", "0L as to_beat_id")
    items = spark.range(8).selectExpr("id as movie_id", "cast(null as bigint) as sole_rater", "array(1.0D, 2.0D) as features",
                                      "cast(id % 2 as int) as ib")
    seen = users.selectExpr("user_id", "user_id % 8 as movie_id", "ub", "ib")

    def look(users, items):
        return pa.table({"user_id": [TaskContext.get().partitionId()], "movie_id": [users["features"].null_count],
                         "raw": [float(len(users) * len(items))]})

    cells = _score_cells(users, items, seen, 6, 2, look).collect()
    assert len(cells) == len({cell.user_id for cell in cells}) == 12
    assert {(cell.movie_id, cell.raw) for cell in cells} == {(0, 16.0)}
