"""Scoring: predicted ratings for (user, movie) pairs from a factor model.

The serving pipeline is score -> optional noise -> cap -> titles -> counts.  A pair whose user or
movie has no vector gives no row when serving (an inner join), but the holdout scorers keep such
pairs with a null prediction so every evaluated row is accounted for.

Factor tables have one row per id.  When a factor side is small the optimizer broadcasts it;
otherwise both joins shuffle on the id, with the rows of hot users and movies dealt over many tasks.
Pairs are de-duplicated before scoring where the input repeats them, then joined back on the pair.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.hashing import keyed_gauss
from cinerank.functions.vectors import MAX_RATING, cap, dot
from cinerank.operators.factors import FactorModel
from cinerank.operators.hot_keys import join_hot_keys

DEFAULT_SIGMA = 0.1
DEFAULT_NOISE_SEED = 5


def _user_side(model: FactorModel) -> DataFrame:
    return model.user_factors.select(F.col("id").alias("user_id"), F.col("features").alias("_uf"))


def _item_side(model: FactorModel) -> DataFrame:
    return model.item_factors.select(F.col("id").alias("movie_id"), F.col("features").alias("_if"))


def score_pairs(pairs: DataFrame, model: FactorModel, score_col: str = "raw") -> DataFrame:
    """Add ``raw = x_user . y_movie``; pairs without both vectors drop silently."""
    with_users = join_hot_keys(pairs, _user_side(model), "user_id")
    return (join_hot_keys(with_users, _item_side(model), "movie_id")
            .withColumn(score_col, dot("_uf", "_if", model.rank))
            .drop("_uf", "_if")
            .select(*pairs.columns, score_col))


def noise(user: Column | str, movie: Column | str, sigma: float = DEFAULT_SIGMA,
          seed: int = DEFAULT_NOISE_SEED) -> Column:
    """``sigma * g`` with ``g`` a standard normal drawn from the pair's keyed hash.

    The draw depends only on ``(seed, user, movie)``, so a retried task or another partitioning
    gives the same value.  This is output noise only; it carries no privacy guarantee.
    """
    u = F.col(user) if isinstance(user, str) else user
    m = F.col(movie) if isinstance(movie, str) else movie
    return F.lit(float(sigma)) * keyed_gauss(u, m, seed)


def add_prediction_noise(scores: DataFrame, sigma: float = DEFAULT_SIGMA, seed: int = DEFAULT_NOISE_SEED,
                         score_col: str = "raw", out_col: str = "noisy") -> DataFrame:
    """Add seeded Gaussian noise (standard deviation ``sigma``) before any cap."""
    return scores.withColumn(out_col, F.col(score_col) + noise("user_id", "movie_id", sigma, seed))


def cap_predictions(scores: DataFrame, score_col: str = "raw", out_col: str = "prediction",
                    max_rating: float = MAX_RATING) -> DataFrame:
    """Cap from above only; low and negative scores stay as they are."""
    return scores.withColumn(out_col, cap(score_col, max_rating))


def served_prediction(raw: Column | str, sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED,
                      user: str = "user_id", movie: str = "movie_id", digits: int | None = None,
                      max_rating: float = MAX_RATING) -> Column:
    """``cap(raw + noise)``, optionally rounded (half away from zero) to ``digits`` places."""
    r = F.col(raw) if isinstance(raw, str) else raw
    value = r if not sigma else r + noise(user, movie, sigma, seed)
    capped = cap(value, max_rating)
    return F.round(capped, digits) if digits is not None else capped


def catalog_titles(movies: DataFrame) -> DataFrame:
    """One row per catalog id with a title from one of its listings (listings differ only in case
    and blanks)."""
    return movies.groupBy("movie_id").agg(F.min("title").alias("title"))


def join_titles(scores: DataFrame, movies: DataFrame) -> DataFrame:
    """Attach ``title``; a movie listed twice yields a row per listing, an unlisted one drops."""
    return join_hot_keys(scores, movies.select("movie_id", "title"), "movie_id").select(*scores.columns, "title")


def join_counts(scores: DataFrame, counts: DataFrame, score_col: str = "raw",
                max_rating: float = MAX_RATING) -> DataFrame:
    """Attach each movie's ``n_ratings`` and flatten to ``user_id, movie_id, prediction, n_ratings``."""
    return (join_hot_keys(scores, counts.select("movie_id", "n_ratings"), "movie_id")
            .select("user_id", "movie_id", cap(score_col, max_rating).alias("prediction"), "n_ratings"))


def attach_predictions(holdout: DataFrame, model: FactorModel, name: str, digits: int = 2,
                       sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED) -> DataFrame:
    """Add one model's capped, rounded prediction to every holdout row as column ``name``.

    Distinct pairs are scored once and joined back on ``(user_id, movie_id)``; pairs the model
    cannot score get null.  Row count and order of columns of the holdout are kept.
    """
    pairs = holdout.select("user_id", "movie_id").distinct()
    scored = (score_pairs(pairs, model)
              .select("user_id", "movie_id",
                      served_prediction("raw", sigma, seed, digits=digits).alias(name)))
    return holdout.join(scored, ["user_id", "movie_id"], "left").select(*holdout.columns, name)


def score_holdout(holdout: DataFrame, model: FactorModel, sigma: float = DEFAULT_SIGMA,
                  seed: int = DEFAULT_NOISE_SEED, digits: int = 2) -> DataFrame:
    """Every holdout row with ``plain`` (noise off) and ``noisy`` (noise on) predictions.

    Both are ``round(min(raw [+ noise], 5), digits)``, null when the pair cannot be scored.
    One scoring pass over the distinct pairs feeds both columns.
    """
    pairs = holdout.select("user_id", "movie_id").distinct()
    scored = (score_pairs(pairs, model)
              .select("user_id", "movie_id",
                      served_prediction("raw", 0.0, seed, digits=digits).alias("plain"),
                      served_prediction("raw", sigma, seed, digits=digits).alias("noisy")))
    base = holdout.select("user_id", "movie_id", "rating")
    return base.join(scored, ["user_id", "movie_id"], "left").select(
        "user_id", "movie_id", "rating", "plain", "noisy")


def expand_requests(requests: DataFrame, list_col: str = "movie_ids") -> DataFrame:
    """One ``(user_id, movie_id)`` pair per element of each requested list; repeats kept."""
    return requests.select("user_id", F.explode(list_col).alias("movie_id"))


def predict_for_user(requests: DataFrame, model: FactorModel, counts: DataFrame, movies: DataFrame,
                     sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED) -> DataFrame:
    """Predicted rating, title and rating count for each requested ``(user_id, movie_id)``.

    No support or seen filter: every requested movie with a vector and a catalog listing gives a
    row (one per listing); requested repeats give repeated rows.
    """
    scored = score_pairs(requests.select("user_id", "movie_id"), model)
    if sigma:
        scored = scored.withColumn("raw", F.col("raw") + noise("user_id", "movie_id", sigma, seed))
    flat = join_counts(scored, counts)
    return join_titles(flat, movies).select("user_id", "movie_id", "title", "prediction", "n_ratings")
