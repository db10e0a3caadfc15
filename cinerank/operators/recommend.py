"""Top-k recommendation: the best-predicted well-supported movies for one user or for many.

Candidates for user ``u`` are catalog movies with at least ``min_ratings`` rating rows that someone
other than ``u`` rated (``exclude_seen=True``: that ``u`` has not rated).  The prediction is
``min(raw + noise, 5)``; ranking is by prediction descending, then ``movie_id`` ascending, so ties
(every score above the cap ties at 5) have a defined order.

For one user the candidates are scored with equi-joins and ``orderBy(...).limit(k)``, which Spark
runs as a bounded top-k (``TakeOrderedAndProject``).

For many users the score matrix users x movies is never materialised as rows, nor computed in full.
Movies lie in blocks by the length of their vectors, longest first.  Every user is scored against the first
block, which gives a k-th best prediction to beat.  As ``x.y <= |x| |y|``, only the blocks whose longest vector
can still beat it are searched for that user.

Users are hashed into blocks, too; each (user block, movie block) cell is one task of a cogrouped
``applyInArrow`` that searches the movie block with numpy and returns, per user, only the
pairs that can still reach that user's top k: pairs whose best possible noisy score beats the
k-th best worst-possible score (noise is bounded, see ``functions.hashing.max_abs_gauss``).  Blocks
are large, as each is copied to all blocks of the other side; a task multiplies small parts at a time.  The
exact noisy prediction is then computed in the JVM for those few pairs, and a ranking window
(trimmed early by ``WindowGroupLimit``) keeps the final k per user.  Work per task is bounded by
the block sizes; a heavy user or a blockbuster movie is one row of one block like any other.
"""

from __future__ import annotations

import math
from collections.abc import Callable

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F

from cinerank.functions.hashing import keyed_gauss_array, max_abs_gauss
from cinerank.functions.vectors import MAX_RATING, dot
from cinerank.operators.candidates import seen_pairs
from cinerank.operators.factors import FactorModel
from cinerank.operators.scoring import DEFAULT_NOISE_SEED, catalog_titles, served_prediction
from cinerank.operators.stats import DEFAULT_MIN_RATINGS, filter_min_support, item_rating_counts
from cinerank.session import ship_library, store_table
from cinerank.sources.tables import usable_ratings

DEFAULT_K = 5
MAX_USER_BLOCK = 131_072
MIN_USER_BLOCK = 256
ITEM_BLOCK = 262_144
RESULT_COLUMNS = ["user_id", "rank", "movie_id", "title", "prediction", "n_ratings"]


def eligible_items(ratings: DataFrame, movies: DataFrame, min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """Movies that may be recommended: rated, listed in the catalog, with enough support.

    ``movie_id, n_ratings, title, sole_rater`` where ``sole_rater`` is the only user who rated the
    movie, or null when several did; the default candidate rule excludes a movie only for its sole
    rater, so no per-user anti-join is needed.
    """
    stats = (usable_ratings(ratings).groupBy("movie_id")
             .agg(F.count(F.lit(1)).alias("n_ratings"),
                  F.min("user_id").alias("_lo"), F.max("user_id").alias("_hi"))
             .where(F.col("n_ratings") >= F.lit(min_ratings)))
    return (stats.join(catalog_titles(movies), "movie_id")
            .select("movie_id", "n_ratings", "title",
                    F.when(F.col("_lo") == F.col("_hi"), F.col("_lo")).alias("sole_rater")))


def _ranked(df: DataFrame, k: int) -> DataFrame:
    w = Window.partitionBy("user_id").orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def top_k_for_user(model: FactorModel, ratings: DataFrame, movies: DataFrame, user_id: int,
                   k: int = DEFAULT_K, min_ratings: int = DEFAULT_MIN_RATINGS, exclude_seen: bool = False,
                   sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED) -> DataFrame:
    """One user's ``k`` best candidates: ``rank, user_id, movie_id, title, prediction, n_ratings``."""
    items = eligible_items(ratings, movies, min_ratings)
    cand = items.where(F.col("sole_rater").isNull() | (F.col("sole_rater") != F.lit(user_id)))
    if exclude_seen:
        own = usable_ratings(ratings).where(F.col("user_id") == F.lit(user_id)).select("movie_id")
        cand = cand.join(own, "movie_id", "left_anti")
    # One user's vector is ``rank`` numbers: fetch it and score the candidates by a projection.
    found = model.user_factors.where(F.col("id") == F.lit(user_id)).select("features").first()
    if found is None:
        return ratings.sparkSession.createDataFrame(
            [], "rank int, user_id bigint, movie_id bigint, title string, prediction double, n_ratings bigint")
    user_vec = F.array(*[F.lit(float(v)) for v in found["features"]])
    item_vec = model.item_factors.select(F.col("id").alias("movie_id"), F.col("features").alias("_if"))
    scored = cand.join(item_vec, "movie_id").withColumn("user_id", F.lit(user_id).cast("bigint"))
    pred = served_prediction(dot(user_vec, "_if", model.rank), sigma, seed)
    top = (scored.select("user_id", "movie_id", "title", "n_ratings", pred.alias("prediction"))
           .orderBy(F.col("prediction").desc(), F.col("movie_id").asc())
           .limit(k))
    w = Window.orderBy(F.col("prediction").desc(), F.col("movie_id").asc())  # k rows only
    return top.withColumn("rank", F.row_number().over(w)).select(
        "rank", "user_id", "movie_id", "title", "prediction", "n_ratings")


def _block_count(n: int, block: int) -> int:
    return max(1, math.ceil(n / block))


# How far numpy's noise and the JVM's may lie apart.
TIE_MARGIN = 1e-9
MAX_ID = 2 ** 63 - 1
USERS_AT_ONCE = 512
ITEMS_AT_ONCE = 4096
FIRST_ITEMS = 128


def _kth_best(r: np.ndarray, ids: np.ndarray, low: np.ndarray, k: int, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Score and id of the ``k``-th best pair of each of ``n`` rows, by ``low`` descending, then id; -inf where there are fewer."""
    floor, floor_id = np.full(n, -np.inf), np.full(n, MAX_ID)
    order = np.lexsort((ids, -low, r))
    ends = np.searchsorted(r[order], np.arange(n)) + k - 1
    full = np.bincount(r, minlength=n) >= k
    kth = order[ends[full]]
    floor[full], floor_id[full] = low[kth], ids[kth]
    return floor, floor_id


def _can_reach(high: np.ndarray, ids: np.ndarray, floor: np.ndarray, floor_id: np.ndarray) -> np.ndarray:
    return (high > floor) | ((high == floor) & (ids <= floor_id))


def _frontier_kernel(k: int, delta: float, max_rating: float, sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED):
    """The per-cell kernel: the pairs that may be among a user's ``k`` best, with their scores.

    Users are taken a few hundred at a time, and movies from the longest vector on, until none of the rest can beat a user's
    k-th best.  Where k predictions reach the cap, only movies with smaller ids still count, so these are searched by id.
    A quick product in single precision finds the pairs worth an exact score, and noise is drawn only for pairs that it can
    lift into the k best.  ``delta`` is the most by which noise and rounding move a score.
    """
    rounding = delta - sigma * max_abs_gauss() + TIE_MARGIN if sigma else delta

    def search(uid, x, floor, floor_id, items, taken):
        """``row, item, score`` of a few users' candidates; ``floor`` and ``floor_id`` are their k-th best so far."""
        mid, y, y32, length, by_id, sole = items
        n, x32, size = len(uid), x.astype(np.float32), np.sqrt((x * x).sum(axis=1))
        slack = (x.shape[1] + 4) * float(np.finfo(np.float32).eps) * size * length[0] + TIE_MARGIN
        found = [np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0), np.zeros(0), np.zeros(0)]  # row, item, score, low, high
        done = np.zeros(n, np.int64)  # how many of the longest movies each user has been scored against

        def look(rows, cols):
            least = (floor[rows] - delta - slack[rows]).astype(np.float32)
            hits = np.flatnonzero(x32[rows] @ y32[cols].T >= np.nextafter(least, np.float32(-np.inf))[:, None])
            r, c = rows[hits // len(cols)], cols[hits % len(cols)]
            score = x[r, 0] * y[c, 0]
            for j in range(1, x.shape[1]):  # left to right in double precision, as the JVM's dot product
                score += x[r, j] * y[c, j]
            low, high = np.minimum(score - delta, max_rating), np.minimum(score + delta, max_rating)
            keep = _can_reach(high, mid[c], floor[r], floor_id[r]) & (c >= done[r]) & ~(sole[0][c] & (sole[1][c] == uid[r]))
            keep[keep] = ~taken(r[keep], c[keep])
            r, c, score, low, high = (v[keep] for v in (r, c, score, low, high))
            if not sigma:
                return add(r, c, score, low, high)
            for last in (False, False, True):
                # Noise of the likeliest pairs first: what they reach spares most others theirs.
                first = np.ones(r.size, bool)
                if not last:
                    ranked = np.minimum(score, max_rating)
                    best, best_id = _kth_best(r, mid[c], ranked, k, n)
                    first = _can_reach(ranked, mid[c], best[r], best_id[r])
                draw(r[first], c[first], score[first])
                keep = ~first & _can_reach(high, mid[c], floor[r], floor_id[r])
                r, c, score, low, high = (v[keep] for v in (r, c, score, low, high))

        def draw(r, c, score):
            least = (floor[r] - score - rounding) / sigma
            noisy = score + sigma * keyed_gauss_array(uid[r], mid[c], seed, least)
            add(r, c, score, np.minimum(noisy - rounding, max_rating), np.minimum(noisy + rounding, max_rating))

        def add(r, c, score, low, high):
            nonlocal found, floor, floor_id
            if not r.size:
                return
            found = [np.concatenate(pair) for pair in zip(found, (r, c, score, low, high))]
            best, best_id = _kth_best(found[0], mid[found[1]], found[3], k, n)
            better = (best > floor) | ((best == floor) & (best_id < floor_id))
            floor, floor_id = np.where(better, best, floor), np.where(better, best_id, floor_id)
            keep = _can_reach(found[4], mid[found[1]], floor[found[0]], floor_id[found[0]])
            found = [v[keep] for v in found]

        start, step = 0, FIRST_ITEMS
        while start < len(mid):
            rows = np.flatnonzero((floor < max_rating) & (size * length[start] * (1 + TIE_MARGIN) + delta + TIE_MARGIN >= floor))
            if not rows.size:
                break
            cols = np.arange(start, min(start + step, len(mid)))
            look(rows, cols)
            start, step = start + len(cols), min(4 * step, ITEMS_AT_ONCE)
            done[rows] = start
        start, step = 0, FIRST_ITEMS
        capped = floor >= max_rating
        while start < len(mid):
            rows = np.flatnonzero(capped & (floor_id > mid[by_id[start]]))
            if not rows.size:
                break
            look(rows, by_id[start:start + step])
            start, step = start + step, min(2 * step, ITEMS_AT_ONCE)
        return found[:3]

    def kernel(users: pa.Table, items: pa.Table) -> pa.Table:
        seen, users = (users.filter(pc.equal(users["kind"], kind)) for kind in (1, 0))
        results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
        if len(users) and len(items):
            x, y = (pc.list_flatten(side["features"]).to_numpy().reshape(len(side), -1).astype(np.float64) for side in (users, items))
            length = np.sqrt((y * y).sum(axis=1))
            mid = items["movie_id"].to_numpy()
            order = np.lexsort((mid, -length))
            mid, y, length = mid[order], y[order], length[order]
            sole = items["has_sole"].to_numpy()[order], items["sole_rater"].to_numpy()[order]
            table = mid, y, y.astype(np.float32), length, np.argsort(mid), sole
            by_size = np.argsort((x * x).sum(axis=1))  # users searched together need about as many movies
            uid, x = users["user_id"].to_numpy()[by_size], x[by_size]
            floor, floor_id = (users[name].to_numpy()[by_size] for name in ("to_beat", "to_beat_id"))
            rows, cols = (pd.Index(ids).get_indexer(seen[name].to_numpy()) for ids, name in ((uid, "user_id"), (mid, "movie_id")))
            # The end mark, larger than any pair, keeps every place that a search returns inside the table.
            pairs = np.append(np.sort((rows * len(mid) + cols)[(rows >= 0) & (cols >= 0)]), MAX_ID)
            for i in range(0, len(uid), USERS_AT_ONCE):
                part = slice(i, i + USERS_AT_ONCE)

                def taken(r, c):
                    pair = (r + i) * len(mid) + c
                    return pairs[np.searchsorted(pairs, pair)] == pair

                r, c, score = search(uid[part], x[part], floor[part], floor_id[part], table, taken)
                results.append((uid[part][r], mid[c], score))
        return pa.table(dict(zip(("user_id", "movie_id", "raw"), map(np.concatenate, zip(*results)))))

    return kernel


def rankable_items(model: FactorModel, ratings: DataFrame, movies: DataFrame,
                   min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """The ``eligible_items`` that have a vector, with it as ``features``."""
    vectors = model.item_factors.select(F.col("id").alias("movie_id"), "features")
    return eligible_items(ratings, movies, min_ratings).join(vectors, "movie_id")


def top_k_per_user(model: FactorModel, ratings: DataFrame, movies: DataFrame, users: DataFrame | None = None,
                   k: int = DEFAULT_K, min_ratings: int = DEFAULT_MIN_RATINGS, exclude_seen: bool = False,
                   sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED, **blocks) -> DataFrame:
    """Top ``k`` per user in one job: ``user_id, rank, movie_id, title, prediction, n_ratings``.

    ``users`` is a table with a ``user_id`` column (default: every user with a rating); users
    without a vector get no rows.
    """
    if users is None:
        users = usable_ratings(ratings).select("user_id")
    items = store_table(rankable_items(model, ratings, movies, min_ratings), "top_k", "items")
    return rank_items(users, model, items, seen_pairs(ratings) if exclude_seen else None, k, sigma, seed, **blocks)


def rank_items(users: DataFrame, model: FactorModel, items: DataFrame, seen: DataFrame | None = None,
               k: int = DEFAULT_K, sigma: float = 0.0, seed: int = DEFAULT_NOISE_SEED, digits: int | None = None,
               user_block: int | None = None, item_block: int = ITEM_BLOCK,
               max_rating: float = MAX_RATING) -> DataFrame:
    """Top ``k`` of the stored table ``items`` (see :func:`rankable_items`) for each of ``users``.

    ``seen`` holds ``(user_id, movie_id)`` pairs to leave out.  With ``digits`` set, predictions are rounded before
    they are ranked.
    """
    spark = items.sparkSession
    users_f = store_table(users.select("user_id").distinct()
                          .join(model.user_factors.select(F.col("id").alias("user_id"), "features"), "user_id"),
                          "top_k", "users")

    # Two counts of stored tables size the block grid; the grid then bounds every task's work.
    n_users, n_items = users_f.count(), items.count()
    if n_users == 0 or n_items == 0:
        return spark.createDataFrame([], "user_id bigint, rank int, movie_id bigint, title string, "
                                         "prediction double, n_ratings bigint")
    if user_block is None:
        # Enough cells to keep every core busy on small inputs, at most MAX_USER_BLOCK users per block on
        # large ones (the user side is copied once per movie block, the movies once per user block).
        user_block = min(MAX_USER_BLOCK, max(MIN_USER_BLOCK, math.ceil(n_users / (2 * spark.sparkContext.defaultParallelism))))
    nub, nib = _block_count(n_users, user_block), _block_count(n_items, item_block)
    ship_library(spark)
    # How far noise and rounding can move a score; pairs this close to the k-th are ranked by their final score.
    delta = (float(sigma) * max_abs_gauss() if sigma else 0.0) + (0.0 if digits is None else 10.0 ** -digits)
    users_f = users_f.withColumn("ub", F.pmod(F.xxhash64("user_id"), F.lit(nub)).cast("int"))
    items = by_length(items, model.rank, nib)
    if seen is not None:
        seen = (seen.join(items.select("movie_id", "ib"), "movie_id")
                .join(users_f.select("user_id", "ub"), "user_id"))
        seen = store_table(seen, "top_k", "seen") if nib > 1 else seen
    kernel = _frontier_kernel(k, delta, max_rating, float(sigma), seed)

    def best(user_blocks: DataFrame, blocks: str) -> DataFrame:
        """Each user's top ``k`` in the given movie blocks; ``user_blocks`` says which of them to search."""
        pairs = _score_cells(user_blocks, items.where(blocks), None if seen is None else seen.where(blocks), nub, nib, kernel)
        scored = (pairs.join(items.select("movie_id", "title", "n_ratings"), "movie_id")
                  .select("user_id", "movie_id", "title", "n_ratings",
                          served_prediction("raw", sigma, seed, digits=digits, max_rating=max_rating).alias("prediction")))
        return _ranked(scored, k).select(*RESULT_COLUMNS)

    anything = {"ib": F.lit(0), "to_beat": F.lit(float("-inf")), "to_beat_id": F.lit(MAX_ID)}
    first = best(users_f.withColumns(anything), "ib = 0")
    if nib == 1:
        return first
    first = store_table(first, "top_k", "first")
    rest = best(blocks_to_search(users_f, first, items, model.rank, k, delta), "ib > 0")
    return _ranked(first.unionByName(rest).drop("rank"), k).select(*RESULT_COLUMNS)


def _length(features: str, rank: int) -> Column:
    return F.sqrt(dot(features, features, rank))


def by_length(items: DataFrame, rank: int, n_blocks: int) -> DataFrame:
    """``items`` with the ``length`` of their vectors and a block number ``ib``: block 0 holds the longest vectors.

    Equal lengths are told apart by movie id, so blocks have about the same size.
    """
    items = items.withColumn("length", _length("features", rank))
    if n_blocks == 1:
        return items.withColumn("ib", F.lit(0))
    dealt = items.repartitionByRange(n_blocks, F.col("length").desc(), "movie_id")
    return store_table(dealt.withColumn("ib", F.spark_partition_id()), "top_k", "items_by_length")


def blocks_to_search(users: DataFrame, first: DataFrame, items: DataFrame, rank: int, k: int, delta: float) -> DataFrame:
    """A row of ``users`` per further movie block ``ib`` that may hold one of the user's ``k`` best movies.

    ``first`` is the users' top ``k`` of block 0, ``delta`` the most by which a prediction exceeds its score.  Blocks go by
    length, so a user needs a number of blocks from the first one on.
    """
    longest = [row[0] for row in items.where("ib > 0").groupBy("ib").agg(F.max("length").alias("m")).orderBy("ib").select("m").collect()]
    to_beat = first.where(F.col("rank") == k).select("user_id", F.col("prediction").alias("to_beat"), F.col("movie_id").alias("to_beat_id"))
    users = users.join(to_beat, "user_id", "left").withColumn("length", _length("features", rank) * (1 + TIE_MARGIN))
    may_beat = F.filter(F.lit(longest).cast("array<double>"), lambda m: m * F.col("length") + F.lit(delta + TIE_MARGIN) >= F.col("to_beat"))
    needed = F.when(F.col("to_beat").isNull(), F.lit(len(longest))).otherwise(F.size(may_beat))
    return (users.withColumn("needed", needed).where("needed > 0")
            .withColumns({"ib": F.explode(F.sequence(F.lit(1), F.col("needed"))), "to_beat": F.coalesce("to_beat", F.lit(float("-inf"))),
                          "to_beat_id": F.coalesce("to_beat_id", F.lit(MAX_ID))}).drop("needed", "length"))


def _score_cells(user_blocks: DataFrame, items: DataFrame, seen: DataFrame | None, n_user_blocks: int, n_item_blocks: int,
                 kernel: Callable) -> DataFrame:
    """``user_id, movie_id, raw`` of what ``kernel`` returns for each cell of users and the movie block they search."""
    user_rows = user_blocks.select(F.lit(0).alias("kind"), "user_id", F.lit(0).cast("bigint").alias("movie_id"), "features", "ub", "ib",
                                   "to_beat", "to_beat_id")
    if seen is not None:
        # An empty list, not null: for each row of a run of null lists, Spark's Arrow writer goes through the whole run again.
        user_rows = user_rows.unionByName(seen.select(
            F.lit(1).alias("kind"), "user_id", "movie_id", F.array().cast(user_blocks.schema["features"].dataType).alias("features"), "ub", "ib",
            F.lit(0.0).alias("to_beat"), F.lit(0).cast("bigint").alias("to_beat_id")))
    # Id columns hold no nulls, as numpy would turn them into floating point and round large ids.
    item_rows = items.select("movie_id", F.col("sole_rater").isNotNull().alias("has_sole"),
                             F.coalesce("sole_rater", F.lit(0)).alias("sole_rater"), "features", "ib",
                             F.explode(F.sequence(F.lit(0), F.lit(n_user_blocks - 1))).alias("ub"))
    # Each cell is heavy work, so each gets a task of its own; dealt by a hash, several would share one while others had none.
    def by_cell(rows: DataFrame) -> GroupedData:
        cells = rows.withColumn("cell", F.col("ub") * F.lit(n_item_blocks) + F.col("ib"))
        return cells.repartitionById(n_user_blocks * n_item_blocks, "cell").groupBy("cell")

    return by_cell(user_rows).cogroup(by_cell(item_rows)).applyInArrow(kernel, "user_id bigint, movie_id bigint, raw double")


def similar_items(items: DataFrame, rank: int, k: int = DEFAULT_K, digits: int = 6) -> DataFrame:
    """The ``k`` movies most like each of ``items`` (see :func:`rankable_items`), by the cosine of their vectors.

    ``movie_id, rank, similar_id, title, similarity``, rounded to ``digits`` before ranking; ties rank by movie id.  A movie
    whose vector is zero is like no other.
    """
    length = _length("features", rank)
    unit = store_table(items.where(length > 0).withColumns({
        "features": F.transform("features", lambda v: v.cast("double") / length),
        "sole_rater": F.lit(None).cast("bigint")}), "similar")
    directions = FactorModel(unit.select(F.col("movie_id").alias("id"), "features"), unit, rank)
    movies = unit.select(F.col("movie_id").alias("user_id"))
    itself = unit.select(F.col("movie_id").alias("user_id"), "movie_id")
    return rank_items(movies, directions, unit, itself, k, digits=digits).select(
        F.col("user_id").alias("movie_id"), "rank", F.col("movie_id").alias("similar_id"), "title",
        F.col("prediction").alias("similarity"))


def top_k_cold_start(users: DataFrame, ratings: DataFrame, movies: DataFrame, k: int = DEFAULT_K,
                     min_ratings: int = DEFAULT_MIN_RATINGS) -> DataFrame:
    """The ``k`` most-rated movies for each of ``users`` who has no rating: ``user_id, rank, movie_id, title, n_ratings``.

    Such users have no factor vector, so popularity stands in for a prediction.  Ties rank by movie id.
    """
    most_rated = Window.orderBy(F.col("n_ratings").desc(), F.col("movie_id"))  # k rows only
    top = (filter_min_support(item_rating_counts(ratings), min_ratings).join(catalog_titles(movies), "movie_id")
           .orderBy(F.col("n_ratings").desc(), F.col("movie_id")).limit(k)
           .withColumn("rank", F.row_number().over(most_rated)))
    newcomers = (users.select("user_id").distinct()
                 .join(usable_ratings(ratings).select("user_id").distinct(), "user_id", "left_anti"))
    return (newcomers.withColumn("rank", F.explode(F.sequence(F.lit(1), F.lit(k)))).join(F.broadcast(top), "rank")
            .select("user_id", "rank", "movie_id", "title", "n_ratings"))
