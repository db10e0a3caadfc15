"""Hot keys and plan shape: one user and one movie each hold about a third of the rating rows.

Results must equal brute force whatever the skew, and the plans must aggregate on the map side
before shuffling and read only the columns a job uses.
"""

import math

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from cinerank.functions.hashing import keyed_gauss
from cinerank.operators import evaluation, scoring, stats
from cinerank.operators.factors import FactorModel
from cinerank.operators.recommend import top_k_per_user
from cinerank.sources.tables import RATINGS, read_table
from test_evaluation import _brute_auc
from test_recommend import _brute_force

HOT_USER, HOT_MOVIE = 0, 0


def _skewed_ratings(rng, n_rows=3000, n_users=50, n_items=40):
    users = rng.integers(1, n_users, n_rows)
    movies = rng.integers(1, n_items, n_rows)
    users[: n_rows // 3] = HOT_USER
    movies[n_rows // 3: 2 * n_rows // 3] = HOT_MOVIE
    ratings = rng.integers(0, 6, n_rows).astype(float)
    return pd.DataFrame({"user_id": users, "movie_id": movies, "rating": ratings})


def _plan(spark, df, view):
    df.createOrReplaceTempView(view)
    return spark.sql(f"EXPLAIN FORMATTED SELECT * FROM {view}").first()[0]


def test_stats_equal_brute_force_under_skew(spark):
    pdf = _skewed_ratings(np.random.default_rng(11))
    pdf.loc[::97, "rating"] = np.nan
    df = spark.createDataFrame(pdf).withColumn(
        "rating", F.when(F.isnan("rating"), None).otherwise(F.col("rating")))
    got = stats.item_rating_stats(df.repartition(8)).toPandas().set_index("movie_id").sort_index()
    kept = pdf.dropna(subset=["rating"])
    want = kept.groupby("movie_id").rating.agg(["size", "mean"]).sort_index()
    assert got.index.tolist() == want.index.tolist()
    assert got.n_ratings.tolist() == want["size"].tolist()
    assert np.allclose(got.avg_rating.to_numpy(), want["mean"].to_numpy())
    assert got.loc[HOT_MOVIE, "n_ratings"] >= 0.3 * len(pdf)


@pytest.mark.parametrize("sigma, exclude_seen", [(0.0, False), (0.2, True)])
def test_blocked_top_k_with_a_hot_user_and_movie(spark, sigma, exclude_seen):
    rng = np.random.default_rng(5)
    ratings = _skewed_ratings(rng)
    rank, k = 3, 4
    users = [(u, (rng.integers(0, 12, rank) / 4.0).tolist()) for u in range(50)]
    items = [(m, (rng.integers(0, 12, rank) / 4.0).tolist()) for m in range(40)]
    titles = {m: f"t{m}" for m in range(40)}
    model = FactorModel(spark.createDataFrame(users, "id bigint, features array<double>"),
                        spark.createDataFrame(items, "id bigint, features array<double>"), rank)
    got = top_k_per_user(model, spark.createDataFrame(ratings),
                         spark.createDataFrame(list(titles.items()), "movie_id bigint, title string"),
                         k=k, min_ratings=20, sigma=sigma, exclude_seen=exclude_seen,
                         user_block=6, item_block=9).toPandas()
    pairs = spark.createDataFrame(_brute_force(users, items, ratings, k, 20, sigma, exclude_seen, titles),
                                  "user_id bigint, movie_id bigint, raw double")
    want = (pairs.withColumn("p", F.col("raw") + F.lit(sigma) * keyed_gauss(F.col("user_id"), F.col("movie_id"), 5))
            .toPandas())
    want["prediction"] = np.minimum(want["p"], 5.0)
    want = (want.sort_values(["user_id", "prediction", "movie_id"], ascending=[True, False, True])
            .groupby("user_id").head(k))
    got = got.sort_values(["user_id", "rank"])
    assert got.user_id.tolist() == want.user_id.tolist()
    assert got.movie_id.tolist() == want.movie_id.tolist()
    assert np.allclose(got.prediction.to_numpy(), want.prediction.to_numpy())
    assert HOT_USER in set(got.user_id)


def test_auc_with_one_dominant_level(spark):
    rng = np.random.default_rng(8)
    r = rng.integers(0, 6, 900).astype(float)
    r[:600] = 4.0
    p = np.round(r * 0.4 + rng.normal(0, 1.0, 900), 1)
    rows = [(i, i, float(a), float(b)) for i, (a, b) in enumerate(zip(r, p))]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, m double")
    got = evaluation.multiclass_auc(evaluation.long_form(df.repartition(8))).first()
    auto, inc = _brute_auc(r, p)
    assert math.isclose(got["auc_auto"], auto, rel_tol=1e-12)
    assert math.isclose(got["auc_increasing"], inc, rel_tol=1e-12)


def _tree(plan):
    return [line.strip("+- ").split(" (")[0] for line in plan.split("\n\n")[0].splitlines()[1:]]


def test_stats_plan_aggregates_before_the_shuffle_and_prunes_columns(spark, sf001):
    plan = _plan(spark, stats.item_rating_stats(read_table(spark, sf001, RATINGS)), "movie_stats_plan")
    tree = _tree(plan)
    shuffle = tree.index("Exchange")
    assert tree[shuffle - 1] == "HashAggregate" and tree[shuffle + 1] == "HashAggregate"
    assert "partial_count(1), partial_avg(rating" in plan
    scan = plan[plan.index("Scan parquet"):]
    assert "ReadSchema: struct<movie_id:bigint,rating:double>" in scan
    assert "PushedFilters: [IsNotNull(rating)]" in scan


def test_support_filter_adds_no_shuffle(spark, sf001):
    counts = stats.filter_min_support(stats.item_rating_counts(read_table(spark, sf001, RATINGS)), 12)
    tree = _tree(_plan(spark, counts, "movie_support_plan"))
    assert tree.count("Exchange") == 1
    assert tree.index("Filter") < tree.index("Exchange")


def test_a_hot_movie_is_spread_over_the_tasks(spark):
    """A third of the pairs name one movie and none of the sides is broadcast: all tasks still get about the same share."""
    pairs = spark.range(60000).select((F.col("id") % 3001).alias("user_id"),
                                      F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id") % 997).alias("movie_id"))
    vectors = spark.range(3001).select("id", F.array(F.lit(0.5), F.col("id") / 3001).alias("features"))
    model = FactorModel(vectors, vectors, 2)
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.enabled": "false"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        scored = scoring.score_pairs(pairs, model)
        sizes = [r["count"] for r in scored.groupBy(F.spark_partition_id()).count().collect()]
        wrong = scored.where("abs(raw - (0.25 + user_id * movie_id / 3001 / 3001)) > 1e-9").count()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert sum(sizes) == 60000 and wrong == 0
    assert len(sizes) == 8 and max(sizes) <= 2 * sorted(sizes)[4]
