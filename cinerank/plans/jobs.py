"""End-to-end jobs over a folder holding the stored tables (see ``sources.tables``).

Each job reads what it needs from ``tables_dir`` and returns a lazy DataFrame; jobs that publish
tables (models, sinks, stream output) write below a fresh folder of the session's checkpoint root
and return what they wrote, read back.  Parameters that the service fixes (the start-up model,
the support threshold of 12, the example users) are named constants here.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from cinerank.operators import candidates, evaluation, lifecycle, model_quality, scoring, serving, split, stats
from cinerank.operators.factors import RELOAD_PARAMS, AlsParams, als_train
from cinerank.operators.recommend import top_k_cold_start as popular_for_newcomers
from cinerank.session import ensure_checkpoint_dir, in_parallel, store_table, work_dir
from cinerank.sources import exports, posts, sinks, tables, uploads
from cinerank.streaming import ingest, item_stats, retrain

log = logging.getLogger(__name__)

STARTUP_PARAMS = AlsParams(rank=8, seed=5, num_iterations=10, reg=0.16)
EXAMPLE_USER = 2
EXAMPLE_USERS = (2, 3, 5)
MIN_SUPPORT = 12


def _read(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return tables.read_table(spark, tables_dir, name)


def _ratings(spark, tables_dir):
    return _read(spark, tables_dir, tables.RATINGS)


def _holdout(spark, tables_dir):
    return _read(spark, tables_dir, tables.HOLDOUT_SCORES)


def _uploads(spark, tables_dir):
    return _read(spark, tables_dir, tables.UPLOAD_LINES)


def _posts_path(tables_dir):
    return tables.table_path(tables_dir, tables.RATING_POSTS)


# Statistics and candidates -------------------------------------------------------------------

def item_rating_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.item_rating_stats(_ratings(spark, tables_dir))


def item_rating_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.item_rating_counts(_ratings(spark, tables_dir))


def item_stats_by_genre(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.item_stats_by_genre(_ratings(spark, tables_dir), _read(spark, tables_dir, tables.MOVIES))


def top_k_cold_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Popular movies for everyone on the roster, or asking for an answer, who has not rated anything."""
    users = _read(spark, tables_dir, tables.VIEWERS).select("user_id").union(
        _read(spark, tables_dir, tables.SERVING_REQUESTS).select("user_id"))
    return popular_for_newcomers(users, _ratings(spark, tables_dir), _read(spark, tables_dir, tables.MOVIES),
                                 min_ratings=MIN_SUPPORT)


def filter_min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.filter_min_support(stats.item_rating_stats(_ratings(spark, tables_dir)), MIN_SUPPORT)


def filter_other_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.filter_other_users(_ratings(spark, tables_dir), EXAMPLE_USER).select(
        "user_id", "movie_id", "rating", "rated_at")


def distinct_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.distinct_candidates(_ratings(spark, tables_dir), EXAMPLE_USER)


def unseen_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return candidates.unseen_candidates(_ratings(spark, tables_dir), EXAMPLE_USERS)


def append_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    new = posts.posts_as_ratings(_read(spark, tables_dir, tables.RATING_POSTS))
    return lifecycle.append_ratings(_ratings(spark, tables_dir), new)


# Model fitting -------------------------------------------------------------------------------

def als_train_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up fit on all ratings: ``side, id, features``."""
    return als_train(_ratings(spark, tables_dir), STARTUP_PARAMS).table()


def add_ratings_and_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    state = lifecycle.loaded_state(_ratings(spark, tables_dir), _read(spark, tables_dir, tables.MOVIES),
                                   STARTUP_PARAMS)
    new = posts.posts_as_ratings(_read(spark, tables_dir, tables.RATING_POSTS))
    snapshot = lifecycle.add_ratings_and_retrain(state, new)
    return snapshot.model.table()


def reload_and_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    snapshot = lifecycle.reload_and_retrain(_uploads(spark, tables_dir), RELOAD_PARAMS)
    log.info("reload_and_retrain: fit in %.2f s, published at %s", snapshot.train_seconds, snapshot.path)
    return snapshot.model.table()


def split_train_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return split.split_train_holdout(_ratings(spark, tables_dir)).select(
        "user_id", "movie_id", "rating", "rated_at", "part")


def train_and_evaluate_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Split, fit the start-up model on the training part, score the holdout, report metrics."""
    train, holdout = split.stored_split(_ratings(spark, tables_dir))
    root = work_dir(spark, "train_and_evaluate")
    model = als_train(train, STARTUP_PARAMS, root + "/model")
    pairs = holdout.select("user_id", "movie_id").distinct()
    scored_pairs = scoring.score_pairs(pairs, model).select(
        "user_id", "movie_id", scoring.served_prediction("raw", digits=2).alias("als"))
    scored = holdout.join(scored_pairs, ["user_id", "movie_id"])
    sinks.write_csv(scored, root + "/scored_holdout")
    stored = sinks.read_csv(spark, root + "/scored_holdout", scored.schema)
    return evaluation.compare_models(evaluation.long_form(stored, ["als"]))


def startup_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Start-up job: summarise, fit rank 8 / seed 5 / 10 iterations / reg 0.16, top five per user."""
    ratings = _ratings(spark, tables_dir)
    snapshot = lifecycle.build_snapshot(ratings, _read(spark, tables_dir, tables.MOVIES), STARTUP_PARAMS)
    return serving.recommend(snapshot, k=5, min_ratings=MIN_SUPPORT)


def refresh_recommendations(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Add uploaded and posted ratings to the durable ratings table, refit on it and serve everyone's top five.

    ``store`` is the folder that holds the ratings table and the published snapshots; runs that name the same one add
    only what is new.  Without it each run starts a folder of its own.
    """
    store = store or work_dir(spark, "refresh")
    uploaded = uploads.accepted_rating_lines(_uploads(spark, tables_dir)).select(
        F.col("source_file").alias("source"), F.col("line_no").cast("bigint").alias("source_id"), "user_id", "movie_id", "rating")
    posted = posts.accepted_posts(_read(spark, tables_dir, tables.RATING_POSTS)).select(
        F.lit("posts").alias("source"), F.col("post_id").alias("source_id"), "user_id", "movie_id", "rating")
    ratings = lifecycle.extend_ratings_table(store + "/ratings", _ratings(spark, tables_dir), uploaded.unionByName(posted))
    snapshot = lifecycle.build_snapshot(ratings, _read(spark, tables_dir, tables.MOVIES), STARTUP_PARAMS, store + "/published")
    return serving.recommend(snapshot, k=5, min_ratings=MIN_SUPPORT)


def ingest_retrain_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.parse_retrain_requests(_read(spark, tables_dir, tables.RETRAIN_REQUESTS))


def _valid_requests(spark: SparkSession, tables_dir: str) -> list[Row]:
    """The valid retrain requests in time order; the table is a short control table that launches one fit per row."""
    return (posts.parse_retrain_requests(_read(spark, tables_dir, tables.RETRAIN_REQUESTS))
            .where("valid").orderBy("requested_at", "request_id").collect())


def _requested(request: Row) -> AlsParams:
    return AlsParams(*(request[name] for name in ("rank", "seed", "num_iterations", "reg")))


def retrain_on_requests(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Reload ratings and catalog, fit them with the parameters of each valid request, and put each model live.

    One row per request: its parameters, the number of ratings, their RMSE under the model, and the seconds of the fit.
    ``store`` is the folder of published snapshots to serve from; without it each run starts one of its own.
    """
    requests = _valid_requests(spark, tables_dir)
    loaded = lifecycle.store_ratings(_ratings(spark, tables_dir), _read(spark, tables_dir, tables.MOVIES), store or work_dir(spark, "retrain"))
    snapshots = lifecycle.refit_on_requests(loaded, [_requested(request) for request in requests])

    def report(job: tuple) -> tuple:
        request, snapshot = job
        fit = scoring.score_pairs(snapshot.ratings, snapshot.model).agg(
            F.count("*"), F.sqrt(F.avg((F.col("rating") - F.col("raw")) ** 2))).first()
        return (*(request[name] for name in ("request_id", "requested_at", "rank", "seed", "num_iterations", "reg")), *fit,
                snapshot.train_seconds)

    schema = ("request_id bigint, requested_at timestamp, rank int, seed bigint, num_iterations int, reg double, "
              "n_ratings bigint, train_rmse double, train_seconds double")
    return spark.createDataFrame(in_parallel(report, zip(requests, snapshots)), schema)


def serve_across_retrains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Put each requested model live and answer every call by the model live at its time, with the serving noise on."""
    requests, store = _valid_requests(spark, tables_dir), work_dir(spark, "served")
    start = lifecycle.build_snapshot(_ratings(spark, tables_dir), _read(spark, tables_dir, tables.MOVIES), STARTUP_PARAMS, store)
    snapshots = lifecycle.refit_on_requests(start, [_requested(request) for request in requests])
    for request, snapshot in zip(requests, snapshots):
        log.info("request %s: fit in %.2f s, live as %s", request["request_id"], snapshot.train_seconds, snapshot.path)
    live = [(None, None, start), *((r["requested_at"], r["request_id"], s) for r, s in zip(requests, snapshots))]
    return serving.answer_across_models(_read(spark, tables_dir, tables.SERVING_REQUESTS), live, sigma=scoring.DEFAULT_SIGMA)


def tune_model_parameters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Holdout accuracy of every parameter set that a valid request asks for."""
    candidates = dict.fromkeys(map(_requested, _valid_requests(spark, tables_dir)))
    return model_quality.compare_parameters(_ratings(spark, tables_dir), candidates)


def evaluate_top_k(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of later liked movies in users' top five, for the start-up model and for plain popularity."""
    return model_quality.top_k_quality(_ratings(spark, tables_dir), STARTUP_PARAMS, min_ratings=MIN_SUPPORT)


def monitor_model_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly error of the start-up model on the ratings posted after it was fit."""
    ratings = _ratings(spark, tables_dir)
    posted = store_table(posts.accepted_posts(_read(spark, tables_dir, tables.RATING_POSTS)), "posted")
    return model_quality.weekly_drift(als_train(ratings, STARTUP_PARAMS), ratings, posted)


def export_ratings_dataset(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """One current rating per user and movie from all sources, exported with the catalog; ``root`` names the export to replace."""
    current = exports.current_ratings(_ratings(spark, tables_dir), _uploads(spark, tables_dir), _read(spark, tables_dir, tables.RATING_POSTS))
    return exports.export_ratings_dataset(store_table(current, "current_ratings"), _read(spark, tables_dir, tables.MOVIES),
                                          root or ensure_checkpoint_dir(spark) + "/cinerank/exports/ratings_dataset")


# Evaluation of a scored holdout ---------------------------------------------------------------

def _long(spark, tables_dir):
    return evaluation.long_form(_holdout(spark, tables_dir))


def scan_eval_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _long(spark, tables_dir)


def residuals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residuals(_long(spark, tables_dir))


def metric_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.metric_rmse(_long(spark, tables_dir))


def metric_mae(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.metric_mae(_long(spark, tables_dir))


def metric_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.metric_correlation(_long(spark, tables_dir))


def metric_multiclass_auc(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.metric_multiclass_auc(_long(spark, tables_dir))


def residual_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residual_histogram(_long(spark, tables_dir))


def residual_diagnostics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residual_diagnostics(_long(spark, tables_dir))


def residual_outliers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return evaluation.residual_outliers(_long(spark, tables_dir))


def evaluate_scored_holdout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Metrics per model, written as a table and returned read back."""
    metrics = evaluation.evaluate_scored_holdout(_holdout(spark, tables_dir))
    path = work_dir(spark, "metrics")
    metrics.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def export_scored_holdout_csv(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """The scored holdout as the current CSV export of ``root`` (default: a fixed folder of the checkpoint root)."""
    holdout = _holdout(spark, tables_dir).select("user_id", "movie_id", "rating", "m1_hat", "m2_hat", "m3_hat")
    return exports.export_tables({"holdout": holdout}, root or ensure_checkpoint_dir(spark) + "/cinerank/exports/scored_holdout")["holdout"]


# Uploaded files ------------------------------------------------------------------------------

def scan_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.scan_ratings(_uploads(spark, tables_dir))


def parse_rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.parse_rating_lines(_uploads(spark, tables_dir))


def drop_header_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.drop_header_rows(_uploads(spark, tables_dir))


def quarantine_bad_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.quarantine_bad_uploads(_uploads(spark, tables_dir))


def scan_items(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.scan_items(_uploads(spark, tables_dir))


def scan_wide_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return uploads.scan_wide_layout(_uploads(spark, tables_dir))


def scan_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _read(spark, tables_dir, tables.VIEWERS).select("user_id", "name")


def load_rating_uploads(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accepted lines to a ratings table and rejects to a quarantine table; returns the ratings."""
    lines = _uploads(spark, tables_dir)
    root = work_dir(spark, "rating_uploads")
    uploads.quarantine_bad_uploads(lines).write.mode("overwrite").parquet(root + "/quarantine")
    uploads.accepted_rating_lines(lines).drop("epoch_seconds").write.mode("overwrite").parquet(root + "/ratings")
    return spark.read.parquet(root + "/ratings")


def load_movie_catalog(spark: SparkSession, tables_dir: str) -> DataFrame:
    path = work_dir(spark, "items")
    uploads.load_movie_catalog(_uploads(spark, tables_dir)).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


# Posted messages -----------------------------------------------------------------------------

def validate_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.validate_rating_events(_read(spark, tables_dir, tables.RATING_POSTS))


def parse_rating_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    return posts.parse_rating_events(_read(spark, tables_dir, tables.RATING_POSTS))


def stream_ingest_ratings(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Ingest the posts that have arrived; runs that name the same ``store`` go on where the last one stopped."""
    root = store or work_dir(spark, "stream_ingest")
    ingest.run_ingest(spark, _posts_path(tables_dir), root + "/sink", root + "/checkpoint")
    return ingest.read_ingested(spark, root + "/sink")


def ingest_rating_posts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stream_ingest_ratings(spark, tables_dir).select("post_id", "user_id", "movie_id", "rating")


def stream_item_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_item_stats")
    item_stats.run_item_stats(spark, _posts_path(tables_dir), root + "/totals", root + "/checkpoint")
    return item_stats.current_item_stats(spark, _ratings(spark, tables_dir), root + "/totals")


def stream_retrain(spark: SparkSession, tables_dir: str) -> DataFrame:
    root = work_dir(spark, "stream_retrain")
    base = _ratings(spark, tables_dir)
    retrain.run_retrain(spark, _posts_path(tables_dir), base, root, root + "/checkpoint", STARTUP_PARAMS)
    model = retrain.current_model(spark, root, STARTUP_PARAMS.rank)
    if model is None:  # there are no posts; a failed fit or publication has raised an error above
        model = als_train(base, STARTUP_PARAMS, root + "/models/initial")
    return model.table()
