"""Holdout evaluation: residuals and accuracy metrics per model, computed as Spark aggregations.

A *scored holdout* is wide: ``user_id, movie_id, rating`` followed by one prediction column per
model.  :func:`long_form` turns it into one row per holdout row and model; every metric below takes
that long form and groups by a key (``model`` by default, or e.g. ``sigma``).  Rows without a
prediction are skipped, repeated rows count, and the residual is ``e = rating - prediction``.

Multi-class AUC (Hand and Till) is the unweighted mean over pairs of rating levels ``a < b`` of
``P(p_b > p_a) + P(p_b = p_a) / 2``.  No pair of rows is ever formed: rows are first counted per
``(key, level, prediction)``, and for each level pair a running sum over the distinct prediction
values of the two levels gives the pairwise counts.  The ``'auto'`` direction reverses a level
pair when the lower level's median prediction is above the higher level's, as the common
``multiclass.roc`` default does.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.vectors import MAX_RATING, cap
from cinerank.operators.factors import FactorModel
from cinerank.operators.scoring import DEFAULT_NOISE_SEED, noise, score_pairs
from cinerank.session import ensure_checkpoint_dir

ID_COLUMNS = ("user_id", "movie_id", "rating")
METRIC_COLUMNS = ["n", "correlation", "rmse", "mae", "auc"]


def prediction_columns(scored: DataFrame, id_columns: Sequence[str] = ID_COLUMNS) -> list[str]:
    """The model columns of a scored holdout: every column after the identifying ones."""
    return [c for c in scored.columns if c not in id_columns]


def long_form(scored: DataFrame, models: Sequence[str] | None = None,
              id_columns: Sequence[str] = ID_COLUMNS) -> DataFrame:
    """One row per holdout row and model: ``user_id, movie_id, rating, model, prediction``.

    Null predictions are kept here; metrics skip them.
    """
    models = list(models) if models is not None else prediction_columns(scored, id_columns)
    typed = scored.select(*id_columns, *[F.col(m).cast("double").alias(m) for m in models])
    return typed.unpivot(list(id_columns), models, "model", "prediction")


def _used(long: DataFrame) -> DataFrame:
    return (long.where(F.col("prediction").isNotNull())
            .withColumn("residual", F.col("rating") - F.col("prediction")))


def residuals(long: DataFrame) -> DataFrame:
    """Rows with a prediction and their residual, actual minus predicted."""
    return _used(long).select("user_id", "movie_id", "rating", "model", "prediction", "residual")


def _correlation(x: str, y: str) -> Column:
    """Pearson correlation; null for fewer than two rows or a constant side (no ANSI error)."""
    return F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y))


def _accuracy(used: DataFrame, keys: Sequence[str]) -> DataFrame:
    e = F.col("residual")
    return used.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        _correlation("rating", "prediction").alias("correlation"),
        F.sqrt(F.avg(e * e)).alias("rmse"),
        F.avg(F.abs(e)).alias("mae"))


def metric_rmse(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return _accuracy(_used(long), keys).select(*keys, "rmse")


def metric_mae(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return _accuracy(_used(long), keys).select(*keys, "mae")


def metric_correlation(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return _accuracy(_used(long), keys).select(*keys, "correlation")


def level_counts(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Rows with a prediction counted per ``(key, rating, prediction)``.

    Every metric of :func:`compare_models` is a function of this table, so the long form (and
    whatever scored it) is read once.  It has at most one row per distinct prediction of a rating
    level, so it is no larger than the long form and usually far smaller.
    """
    return _used(long).groupBy(*keys, "rating", "prediction").agg(F.count(F.lit(1)).alias("n"))


def _accuracy_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``n, correlation, rmse, mae`` per key from weighted moments of the count table.

    The correlation is null for fewer than two rows or a constant side, detected exactly from the
    side's minimum and maximum rather than from a rounded variance.
    """
    w = F.col("n").cast("double")
    r, p = F.col("rating").cast("double"), F.col("prediction")
    e = r - p
    moments = counts.groupBy(*keys).agg(
        F.sum("n").alias("n"), F.sum(w * r).alias("sr"), F.sum(w * p).alias("sp"),
        F.sum(w * r * r).alias("srr"), F.sum(w * p * p).alias("spp"), F.sum(w * r * p).alias("srp"),
        F.sum(w * e * e).alias("see"), F.sum(w * F.abs(e)).alias("sae"),
        (F.min("rating") < F.max("rating")).alias("r_varies"),
        (F.min("prediction") < F.max("prediction")).alias("p_varies"))
    n = F.col("n").cast("double")
    cov = F.col("srp") - F.col("sr") * F.col("sp") / n
    var_r = F.col("srr") - F.col("sr") * F.col("sr") / n
    var_p = F.col("spp") - F.col("sp") * F.col("sp") / n
    corr = F.when((F.col("n") >= 2) & F.col("r_varies") & F.col("p_varies"),
                  F.least(F.greatest(cov / F.sqrt(var_r * var_p), F.lit(-1.0)), F.lit(1.0)))
    return moments.select(*keys, "n", corr.alias("correlation"),
                          F.sqrt(F.col("see") / n).alias("rmse"), (F.col("sae") / n).alias("mae"))


PREDICTIONS_PER_RANGE = 1 << 20


def _with_running_total(counts: DataFrame, groups: Sequence[str], n: str, splits: Sequence[float]) -> DataFrame:
    """Add ``upto``: the sum of ``n`` over the group's rows with this prediction or a lower one.

    A group's predictions are dealt into ranges between ``splits``.  Sums run within each range at once, and only one total
    per range is carried to the later ones, so no task needs a whole group.
    """
    if not splits:
        whole = Window.partitionBy(*groups).orderBy("prediction").rowsBetween(Window.unboundedPreceding, Window.currentRow)
        return counts.withColumn("upto", F.sum(n).over(whole))
    part = F.size(F.filter(F.lit(list(splits)).cast("array<double>"), lambda split: split < F.col("prediction")))
    dealt = counts.withColumn("part", part)
    within = Window.partitionBy(*groups, "part").orderBy("prediction").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    parts = Window.partitionBy(*groups).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    carried = (dealt.groupBy(*groups, "part").agg(F.sum(n).alias("total"))
               .select(*groups, "part", F.coalesce(F.sum("total").over(parts), F.lit(0)).alias("carried")))
    return (dealt.withColumn("within", F.sum(n).over(within)).join(carried, [*groups, "part"])
            .withColumn("upto", F.col("within") + F.col("carried")).drop("part", "within", "carried"))


def _level_medians(counts: DataFrame, keys: Sequence[str], splits: Sequence[float]) -> DataFrame:
    """Rows and median prediction of every rating level: ``rating, total, median``."""
    totals = counts.groupBy(*keys, "rating").agg(F.sum("n").alias("total"))
    ranked = _with_running_total(counts, [*keys, "rating"], "n", splits).join(totals, [*keys, "rating"])
    before = F.col("upto") - F.col("n")

    def at(place: Column) -> Column:  # the prediction of the row with this number, from 0
        return F.max(F.when((before <= place) & (place < F.col("upto")), F.col("prediction")))

    lower, upper = (F.floor((F.col("total") - odd) / 2) for odd in (1, 0))
    return ranked.groupBy(*keys, "rating", "total").agg(((at(lower) + at(upper)) / 2).alias("median"))


def _pairwise_auc(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Per key and level pair ``lo < hi``: ``a_inc = P(p_hi > p_lo) + tie / 2`` and both medians."""
    keys = list(keys)
    ranges = -(-counts.count() // PREDICTIONS_PER_RANGE)
    splits = []
    if ranges > 1:
        splits = sorted(set(counts.agg(F.percentile_approx("prediction", [i / ranges for i in range(1, ranges)])).first()[0]))
    levels = _level_medians(counts, keys, splits)
    lo = levels.select(*keys, F.col("rating").alias("lo"), F.col("total").alias("n_lo_total"),
                       F.col("median").alias("med_lo"))
    hi = levels.select(*keys, F.col("rating").alias("hi"), F.col("total").alias("n_hi_total"),
                       F.col("median").alias("med_hi"))
    pairs = lo.join(hi, keys).where(F.col("lo") < F.col("hi"))
    known = counts.select(*keys, "rating").distinct()
    pair_keys = (known.withColumnRenamed("rating", "lo").join(known.withColumnRenamed("rating", "hi"), keys)
                 .where(F.col("lo") < F.col("hi")))
    lo_side = (counts.withColumnRenamed("rating", "lo").join(pair_keys, [*keys, "lo"])
               .select(*keys, "lo", "hi", "prediction", F.col("n").alias("n_lo"), F.lit(0).cast("bigint").alias("n_hi")))
    hi_side = (counts.withColumnRenamed("rating", "hi").join(pair_keys, [*keys, "hi"])
               .select(*keys, "lo", "hi", "prediction", F.lit(0).cast("bigint").alias("n_lo"), F.col("n").alias("n_hi")))
    merged = (lo_side.unionByName(hi_side)
              .groupBy(*keys, "lo", "hi", "prediction")
              .agg(F.sum("n_lo").alias("n_lo"), F.sum("n_hi").alias("n_hi")))
    wins = (_with_running_total(merged, [*keys, "lo", "hi"], "n_lo", splits).groupBy(*keys, "lo", "hi")
            .agg(F.sum(F.col("n_hi") * (F.col("upto") - F.col("n_lo") * 0.5)).alias("wins")))
    return (pairs.join(wins, [*keys, "lo", "hi"])
            .select(*keys, "lo", "hi", "med_lo", "med_hi",
                    (F.col("wins") / (F.col("n_lo_total").cast("double") * F.col("n_hi_total"))).alias("a_inc")))


def _auc_from_counts(counts: DataFrame, keys: Sequence[str]) -> DataFrame:
    pairwise = _pairwise_auc(counts, keys)
    auto = F.when(F.col("med_lo") > F.col("med_hi"), F.lit(1.0) - F.col("a_inc")).otherwise(F.col("a_inc"))
    per_key = pairwise.groupBy(*keys).agg(F.avg(auto).alias("auc_auto"), F.avg("a_inc").alias("auc_increasing"))
    present = counts.select(*keys).distinct()
    return present.join(per_key, list(keys), "left")


def multiclass_auc(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """``auc_auto`` and ``auc_increasing`` per key; null when fewer than two rating levels."""
    return _auc_from_counts(_materialised(level_counts(long, keys)), keys)


def metric_multiclass_auc(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    return multiclass_auc(long, keys).select(*keys, "auc_auto", "auc_increasing")


def _materialised(counts: DataFrame) -> DataFrame:
    """The count table written once below the session's checkpoint folder.

    Several branches (moments, level medians, both sides of every level pair) read it; without a
    cut each branch would re-plan and re-run the scan and scoring underneath, since the optimizer
    infers different filters per branch and cannot reuse one exchange for all of them.
    """
    ensure_checkpoint_dir(counts.sparkSession)
    return counts.checkpoint(eager=True)


def compare_models(long: DataFrame, keys: Sequence[str] = ("model",), digits: int | None = 3) -> DataFrame:
    """One row per key: ``n, correlation, rmse, mae, auc`` (direction ``'auto'``), rounded."""
    counts = _materialised(level_counts(long, keys))
    acc = _accuracy_from_counts(counts, keys)
    auc = _auc_from_counts(counts, keys).select(*keys, F.col("auc_auto").alias("auc"))
    table = acc.join(auc, list(keys), "left")

    def r(c):
        return F.round(F.col(c), digits).alias(c) if digits is not None else F.col(c)

    return table.select(*keys, "n", r("correlation"), r("rmse"), r("mae"), r("auc"))


def coverage(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Share of rows that each model can score, beside its accuracy on them.

    ``n_rows, n_scored, coverage, correlation, rmse, mae, auc`` per key, unrounded.  A model that scores no row
    stays, with null metrics.
    """
    seen = long.groupBy(*keys).agg(F.count(F.lit(1)).alias("n_rows"), F.count("prediction").alias("n_scored"))
    return (seen.withColumn("coverage", F.col("n_scored") / F.col("n_rows"))
            .join(compare_models(long, keys, digits=None).drop("n"), list(keys), "left"))


def residual_histogram(long: DataFrame, width: float = 0.25, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Residual counts per bin of ``width`` centred on multiples of ``width``, closed on the right."""
    k = F.ceil(F.col("residual") / F.lit(width) - F.lit(0.5))
    return (_used(long).groupBy(*keys, k.alias("_k")).agg(F.count(F.lit(1)).alias("n"))
            .select(*keys, (F.col("_k") * F.lit(width)).alias("bin_center"), "n"))


def residual_diagnostics(long: DataFrame, keys: Sequence[str] = ("model",)) -> DataFrame:
    """Bias (mean), spread (sample sd) and skew (``m3 / m2^1.5``, population moments) of residuals."""
    e = F.col("residual")
    return _used(long).groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"), F.avg(e).alias("bias"),
        F.stddev_samp(e).alias("sd"), F.skewness(e).alias("skewness"))


def residual_outliers(long: DataFrame, n: int = 3, keys: Sequence[str] = ("model",)) -> DataFrame:
    """The ``n`` largest absolute residuals per key with their rows.

    A ranking window with a small limit: Spark trims each partition to ``n`` rows per key before
    the shuffle (``WindowGroupLimit``), so a key holding most rows does not become one big sort.
    """
    w = Window.partitionBy(*keys).orderBy(F.abs("residual").desc(), "user_id", "movie_id", "residual")
    return (_used(long).withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select(*keys, "rank", "user_id", "movie_id", "rating", "prediction", "residual"))


def noise_tradeoff(holdout: DataFrame, model: FactorModel, sigmas: Sequence[float] = (0.0, 0.1),
                   seed: int = DEFAULT_NOISE_SEED, digits: int = 2, metric_digits: int = 3,
                   max_rating: float = MAX_RATING) -> DataFrame:
    """Accuracy of the served predictions at each noise level over the scorable holdout rows.

    The distinct pairs are scored once; the noise levels are a short argument list exploded
    beside each row, so every level reuses the same scores.
    """
    pairs = holdout.select("user_id", "movie_id").distinct()
    scored = score_pairs(pairs, model)
    rows = holdout.select("user_id", "movie_id", "rating").join(scored, ["user_id", "movie_id"])
    levels = F.array(*[F.lit(float(s)) for s in sigmas])
    g = noise("user_id", "movie_id", 1.0, seed)
    exploded = rows.select("user_id", "movie_id", "rating", "raw", F.explode(levels).alias("sigma"))
    pred = F.round(cap(F.col("raw") + F.col("sigma") * g, max_rating), digits)
    long = exploded.select("user_id", "movie_id", "rating", "sigma", pred.alias("prediction"))
    return compare_models(long, keys=("sigma",), digits=metric_digits)


def evaluate_scored_holdout(scored: DataFrame, models: Sequence[str] | None = None, digits: int = 3) -> DataFrame:
    """``compare_models`` over a wide scored holdout."""
    return compare_models(long_form(scored, models), digits=digits)
