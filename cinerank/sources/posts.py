"""Posted messages: rating posts and model retrain requests, each carrying a JSON body.

A rating post is ``(post_id, user_id, body, sent_at, received_at)`` where the body is normally
``{"movieId": ..., "rating": ...}``.  A body counts only when it is a JSON object; where a key
repeats its last value counts.  ``movieId`` must be integral and ``rating`` finite, given either as
JSON numbers or as strings holding them.  Extra keys are ignored and no range check is made.
A redelivered message repeats the whole row, so rows with one ``post_id`` are one message.

Parsing runs in the JVM: ``from_json`` reads every field as text (strings lose their quotes, and numbers
with a fraction or an exponent are written as doubles are).  It ignores what follows a complete value, so a
body is read as the first element of an array that ends with the body's own hash: text after the object breaks
the array or moves the hash, and no body can hold its own.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.parsing import strip_blanks

# A JSON number or numeric string: optional sign, digits with an optional fraction, optional exponent.
JSON_NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
# An integral id: digits, optionally followed by a fraction of zeros only (``12`` or ``12.0``).
JSON_INTEGRAL_PATTERN = r"^[+-]?[0-9]+(\.0*)?$"
# How a JSON number with a fraction or exponent is written once it reaches ten million.
LARGE_DOUBLE_PATTERN = r"^-?[0-9]\.[0-9]+E[0-9]+$"

_BODY_SCHEMA = "ARRAY<STRUCT<movieId: STRING, rating: STRING, end_mark: STRING>>"
_BODY_OPTIONS = {"allowNonNumericNumbers": "true", "allowSingleQuotes": "false"}


def _body_elements(body: Column) -> Column:
    return F.from_json(F.concat(F.lit("["), body, F.lit(', {"end_mark": "'), F.md5(body), F.lit('"}]')), _BODY_SCHEMA, _BODY_OPTIONS)


def _integral(t: Column, body: Column) -> Column:
    """The movie id with text ``t`` as a BIGINT, or null.  A double's text may be inexact: the body is then read again."""
    exact = F.from_json(body, "movieId DECIMAL(38, 18)", _BODY_OPTIONS)["movieId"]
    return (F.when(t.rlike(JSON_INTEGRAL_PATTERN), F.regexp_replace(t, r"\.0*$", "").try_cast("bigint"))
            .when(t.rlike(LARGE_DOUBLE_PATTERN) & (exact == F.floor(exact)), exact.try_cast("bigint")))


def _finite(t: Column) -> Column:
    value = F.when(t.rlike(JSON_NUMBER_PATTERN), t.try_cast("double"))
    return F.when(~F.isnan(value) & (F.abs(value) < F.lit(float("inf"))), value)


def parse_post_bodies(posts: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Every post with ``movie_id``, ``rating``, ``accepted`` and a ``reason`` for rejects.

    Repeated rows stay; see :func:`accepted_posts` for one row per message.  Columns named in
    ``keep`` (such as ``body``) are carried along.  The body is parsed once per row in its own
    projection, and each field is trimmed once, before the verdict reads them.
    """
    carried = ["post_id", "user_id", "received_at", *keep]
    parsed = posts.select(*carried, F.col("body").alias("_body"), _body_elements(F.col("body")).alias("_all"))
    parsed = parsed.select(*carried, "_body", F.get("_all", F.lit(0)).alias("_j"),
                           ((F.size("_all") == 2) & (F.get("_all", F.lit(1))["end_mark"] == F.md5("_body"))).alias("_alone"))
    fields = parsed.select(
        *carried, "_body",
        (F.col("_body").isNull() | (strip_blanks(F.col("_body")) == "")).alias("_empty"),
        (F.col("_j").isNotNull() & F.coalesce("_alone", F.lit(False))).alias("_object"),
        strip_blanks(F.col("_j.movieId")).alias("_m"),
        strip_blanks(F.col("_j.rating")).alias("_r"))
    values = fields.select(
        *carried, "_empty", "_object", "_m", "_r",
        F.when(F.col("_object"), _integral(F.col("_m"), F.col("_body"))).alias("movie_id"),
        F.when(F.col("_object"), _finite(F.col("_r"))).alias("rating"))
    reason = (F.when(F.col("_empty"), F.lit("empty body"))
              .when(~F.col("_object"), F.lit("body is not a JSON object"))
              .when(F.col("_m").isNull(), F.lit("movieId missing or null"))
              .when(F.col("_r").isNull(), F.lit("rating missing or null"))
              .when(F.col("movie_id").isNull(), F.lit("movieId is not an integer"))
              .when(F.col("rating").isNull(), F.lit("rating is not a finite number")))
    return values.select("post_id", "user_id", "movie_id", "rating",
                         reason.isNull().alias("accepted"), reason.alias("reason"),
                         "received_at", *keep)


def parse_rating_events(posts: DataFrame) -> DataFrame:
    """Movie id and rating from each body; values that do not qualify are null."""
    return parse_post_bodies(posts).select("post_id", "user_id", "movie_id", "rating")


def validate_rating_events(posts: DataFrame) -> DataFrame:
    """One verdict per posted row: accepted, or rejected with a reason."""
    return parse_post_bodies(posts).select("post_id", "accepted", "reason")


def accepted_posts(posts: DataFrame) -> DataFrame:
    """One row per accepted message (redeliveries removed): post_id, user_id, movie_id, rating, received_at.

    Redeliveries share ``post_id``, so the de-duplication shuffles on that unique-ish key and
    cannot be skewed by a popular movie or a heavy user.  It comes after parsing, so it moves narrow
    rows instead of message bodies.
    """
    return (parse_post_bodies(posts).dropDuplicates(["post_id"])
            .where("accepted")
            .select("post_id", "user_id", "movie_id", "rating", "received_at"))


def rejected_posts(posts: DataFrame) -> DataFrame:
    """One row per rejected message with its reason, for fixing and resending."""
    return (parse_post_bodies(posts, keep=("body",)).dropDuplicates(["post_id"])
            .where(~F.col("accepted"))
            .select("post_id", "user_id", "body", "reason", "received_at"))


def posts_as_ratings(posts: DataFrame) -> DataFrame:
    """Accepted messages in the ratings shape (user_id, movie_id, rating)."""
    return accepted_posts(posts).select("user_id", "movie_id", "rating")


# Retrain requests: {"rank": int >= 1, "seed": 64-bit int, "num_iterations": int >= 1, "reg": number >= 0}.
# The JSON type matters here (a rank written as a string is invalid), so bodies are parsed into
# VARIANT values, whose type is visible per field; malformed JSON parses to null.
_INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")


def _variant_type(v: Column, path: str) -> Column:
    return F.schema_of_variant(F.variant_get(v, path, "variant"))


def parse_retrain_requests(requests: DataFrame) -> DataFrame:
    """One parameter row per distinct request: valid flag and rank, seed, num_iterations, reg.

    Parameters are null for invalid requests; a request that repeats a key is invalid.  The body is read
    as an array element before its own hash, as text after the object would be ignored otherwise.
    """
    elements = F.try_parse_json(F.concat(F.lit("["), F.col("body"), F.lit(', "'), F.md5("body"), F.lit('"]')))
    alone = F.coalesce(F.try_variant_get(elements, "$[1]", "string") == F.md5("body"), F.lit(False))
    v = F.when(alone, F.try_variant_get(elements, "$[0]", "variant"))
    rank_t, seed_t = _variant_type(v, "$.rank"), _variant_type(v, "$.seed")
    iter_t, reg_t = _variant_type(v, "$.num_iterations"), _variant_type(v, "$.reg")
    rank = F.try_variant_get(v, "$.rank", "bigint")
    seed = F.try_variant_get(v, "$.seed", "bigint")
    iters = F.try_variant_get(v, "$.num_iterations", "bigint")
    reg = F.try_variant_get(v, "$.reg", "double")
    is_number = reg_t.isin(*_INTEGER_TYPES) | reg_t.startswith("DECIMAL") | reg_t.isin("DOUBLE", "FLOAT")
    valid = (v.isNotNull() & (F.schema_of_variant(v).startswith("OBJECT"))
             & rank_t.isin(*_INTEGER_TYPES) & (rank >= 1) & (rank <= 2147483647)
             & iter_t.isin(*_INTEGER_TYPES) & (iters >= 1) & (iters <= 2147483647)
             & seed_t.isin(*_INTEGER_TYPES)
             & is_number & (reg >= 0) & ~F.isnan(reg))
    valid = F.coalesce(valid, F.lit(False))
    return (requests.dropDuplicates(["request_id"])
            .select("request_id", "requested_at", valid.alias("valid"),
                    F.when(valid, rank.cast("int")).alias("rank"),
                    F.when(valid, seed).alias("seed"),
                    F.when(valid, iters.cast("int")).alias("num_iterations"),
                    F.when(valid, reg).alias("reg")))
