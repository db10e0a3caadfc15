"""Per-movie rating statistics: the support table that gates recommendations.

Ratings are a bag: exact repeats and re-ratings of a pair all count, so ``n_ratings`` is a row
count, not a count of distinct raters.  Rows without a rating are ignored; there is no range check.
The aggregation is partial on the map side, so a blockbuster movie costs one row per input
partition in the shuffle, whatever its share of the ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.sources.tables import usable_ratings
from cinerank.sources.uploads import NO_GENRES

DEFAULT_MIN_RATINGS = 12


def item_rating_stats(ratings: DataFrame) -> DataFrame:
    """One row per movie: ``movie_id, n_ratings, avg_rating`` over rows with a rating."""
    return (usable_ratings(ratings)
            .groupBy("movie_id")
            .agg(F.count(F.lit(1)).alias("n_ratings"), F.avg("rating").alias("avg_rating")))


def item_rating_counts(ratings: DataFrame) -> DataFrame:
    """One row per movie: ``movie_id, n_ratings`` (rows, not distinct raters)."""
    return usable_ratings(ratings).groupBy("movie_id").agg(F.count(F.lit(1)).alias("n_ratings"))


def filter_min_support(stats: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Keep movies whose rating count reaches ``min_ratings``."""
    return stats.where(F.col("n_ratings") >= F.lit(min_ratings))


def item_stats_by_genre(ratings: DataFrame, movies: DataFrame) -> DataFrame:
    """One row per genre of the catalog: ``genre, n_ratings, avg_rating``.

    A rating counts once for every genre of its movie, also when the catalog lists the movie twice.  Ratings are
    summed per movie first, so only one row per movie meets its genres.  A genre without ratings stays.
    """
    genres = (movies.select("movie_id", F.explode(F.split("genres", r"\|")).alias("genre"))
              .where((F.col("genre") != "") & (F.col("genre") != NO_GENRES)).distinct())
    per_movie = (usable_ratings(ratings).groupBy("movie_id")
                 .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total")))
    return (genres.join(per_movie, "movie_id", "left").groupBy("genre")
            .agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n_ratings"),
                 F.try_divide(F.sum("total"), F.sum("n")).alias("avg_rating")))
