"""Holdout metrics on hand-checked rows and against brute force."""

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.operators import evaluation

ROWS = [(1, 1, 1.0, 1.0), (1, 2, 1.0, 2.0), (1, 3, 2.0, 2.0), (1, 4, 3.0, 4.0)]


@pytest.fixture()
def scored(spark):
    return spark.createDataFrame(ROWS, "user_id bigint, movie_id bigint, rating double, m double")


def test_hand_checked_metrics(scored):
    long = evaluation.long_form(scored)
    row = evaluation.compare_models(long, digits=None).first()
    assert row["n"] == 4
    assert math.isclose(row["rmse"], math.sqrt(0.5))
    assert math.isclose(row["mae"], 0.5)
    assert math.isclose(row["correlation"], 0.899229, rel_tol=1e-6)
    assert math.isclose(row["auc"], 11 / 12)


def test_auc_directions_under_negation(spark, scored):
    neg = scored.selectExpr("user_id", "movie_id", "rating", "-m AS m")
    row = evaluation.multiclass_auc(evaluation.long_form(neg)).first()
    assert math.isclose(row["auc_auto"], 11 / 12)
    assert math.isclose(row["auc_increasing"], 1 / 12)


def test_single_level_and_constant_predictions_give_null(spark):
    df = spark.createDataFrame([(1, 1, 3.0, 2.0), (1, 2, 3.0, 2.0)], "user_id bigint, movie_id bigint, rating double, m double")
    row = evaluation.compare_models(evaluation.long_form(df)).first()
    assert row["auc"] is None and row["correlation"] is None and row["rmse"] == 1.0


def _brute_auc(r, p):
    levels = sorted(set(r))
    auto, inc = [], []
    for a, b in combinations(levels, 2):
        pa, pb = p[r == a], p[r == b]
        diff = pb[:, None] - pa[None, :]
        A = ((diff > 0).sum() + 0.5 * (diff == 0).sum()) / diff.size
        inc.append(A)
        auto.append(1 - A if np.median(pa) > np.median(pb) else A)
    return np.mean(auto), np.mean(inc)


def test_auc_equals_brute_force(spark):
    rng = np.random.default_rng(3)
    r = rng.integers(0, 6, 700).astype(float)
    p = np.round(r * 0.3 + rng.normal(0, 1.2, 700), 1)
    rows = [(i, i, float(a), float(b)) for i, (a, b) in enumerate(zip(r, p))]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, m double")
    got = evaluation.multiclass_auc(evaluation.long_form(df)).first()
    auto, inc = _brute_auc(r, p)
    assert math.isclose(got["auc_auto"], auto, rel_tol=1e-12)
    assert math.isclose(got["auc_increasing"], inc, rel_tol=1e-12)


def test_auc_of_unrounded_predictions_needs_no_task_for_a_whole_level_pair(spark, monkeypatch):
    monkeypatch.setattr(evaluation, "PREDICTIONS_PER_RANGE", 500)
    rng = np.random.default_rng(4)
    r = rng.integers(3, 5, 4000).astype(float)
    p = r * 0.2 + rng.normal(0, 1.0, 4000)
    df = spark.createDataFrame([(i, i, float(a), float(b)) for i, (a, b) in enumerate(zip(r, p))], "user_id bigint, movie_id bigint, rating double, m double")
    got = evaluation.multiclass_auc(evaluation.long_form(df)).first()
    assert np.allclose([got["auc_auto"], got["auc_increasing"]], _brute_auc(r, p), rtol=1e-12)
    counts = evaluation.level_counts(evaluation.long_form(df)).withColumn("pair", F.lit(0))
    splits = np.quantile(p, np.arange(1, 8) / 8).tolist()
    adaptive = spark.conf.get("spark.sql.adaptive.enabled")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    try:
        running = evaluation._with_running_total(counts.groupBy("pair", "prediction").agg(F.sum("n").alias("n")), ["pair"], "n", splits)
        sizes = [row["count"] for row in running.groupBy(F.spark_partition_id()).count().collect()]
        assert running.agg(F.max("upto")).first()[0] == 4000 and max(sizes) <= 2000
    finally:
        spark.conf.set("spark.sql.adaptive.enabled", adaptive)


def test_histogram_bins_are_closed_on_the_right(spark):
    df = spark.createDataFrame([(1, 1, 1.0, 0.88), (1, 2, 1.0, 0.86), (1, 3, 1.0, 1.13)],
                               "user_id bigint, movie_id bigint, rating double, m double")
    bins = {r["bin_center"]: r["n"] for r in evaluation.residual_histogram(evaluation.long_form(df)).collect()}
    assert bins == {0.0: 1, 0.25: 1, -0.25: 1}


def test_outliers_rank_by_absolute_residual(scored):
    rows = evaluation.residual_outliers(evaluation.long_form(scored), n=2).orderBy("rank").collect()
    assert [(r["movie_id"], r["residual"]) for r in rows] == [(2, -1.0), (4, -1.0)]
