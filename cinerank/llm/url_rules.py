"""Allow and block rules for web addresses.

A rule names a host and the start of a path, as in ``example.net/en/``; it holds for the host and all its subdomains.
Each address is expanded into its host suffixes combined with its path's folders.  The expressions meet the rules in
an equi-join on the first 32 bits of a digest, and the full digest and the rule's whole path confirm a match.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
ADDRESS = r"(?s)^.*?://([^/?#]*)([^?#]*)"


def host_of(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z lower-cased; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, ADDRESS, 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host up to the query or fragment; else empty."""
    return F.coalesce(F.regexp_extract(url, ADDRESS, 2), F.lit(""))


def _digest(host: Column, folder: Column) -> Column:
    return F.sha2(F.concat(host, folder), 256)


def _keyed_rules(rules: DataFrame) -> DataFrame:
    rule = F.col("rule")
    host = F.translate(F.substring_index(rule, "/", 1), UPPER, LOWER)
    path = F.regexp_extract(rule, r"(?s)^[^/]*(.*)$", 1)
    digest = _digest(host, F.regexp_extract(path, r"(?s)^(.*/)?", 0))
    return rules.where("rule is not null and verdict is not null").select(
        rule, F.col("verdict"), host.alias("rule_host"), path.alias("rule_path"),
        digest.alias("rule_digest"), F.left(digest, F.lit(8)).alias("rule_key"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow", id_col: str = "page_id",
               url_col: str = "url") -> DataFrame:
    """``page_id, host, path, rule, verdict`` per page, from ``rules`` with columns ``rule, verdict``.

    The longest rule that fits wins; of equally long ones the one with the longer host, then ``block``.
    Where none fits, ``rule`` is null and the verdict is ``default``.  A null address, or one without ``://``, has an
    empty host and path.  A row that occurs several times is returned as often.
    """
    parsed = pages.select(F.col(id_col).alias("page_id"), host_of(F.col(url_col)).alias("host"),
                          path_of(F.col(url_col)).alias("path"))
    suffixes = F.transform(F.sequence(F.lit(1), F.size(F.split("host", r"\."))),
                           lambda i: F.call_function("substring_index", F.col("host"), F.lit("."), -i))
    folders = F.size(F.split("path", "/")) - 1
    prefixes = F.when(folders > 0, F.transform(
        F.sequence(F.lit(1), F.greatest(folders, F.lit(1))),
        lambda i: F.concat(F.call_function("substring_index", F.col("path"), F.lit("/"), i), F.lit("/"))))
    # A null folder stands for the row itself, so that rows without a match stay and repeats can be counted.
    expressions = (parsed.withColumn("suffix", F.explode(F.concat(F.array(F.lit(None).cast("string")), suffixes)))
                   .withColumn("folder", F.explode(F.when(F.col("suffix").isNull(), F.array(F.lit(None).cast("string")))
                                                   .otherwise(F.coalesce(prefixes, F.array().cast("array<string>")))))
                   .withColumn("digest", _digest(F.col("suffix"), F.col("folder"))))
    keyed = _keyed_rules(rules)
    # Only the short key is compared by equality, so it alone is the join's key; the whole digest confirms what meets there.
    fits = ((F.left(expressions.digest, F.lit(8)) == keyed.rule_key) & F.startswith(expressions.digest, keyed.rule_digest)
            & F.startswith(expressions.path, keyed.rule_path))
    matched = expressions.join(keyed, fits, "left").where("digest is null or rule is not null")
    order = F.struct(F.length("rule"), F.length("rule_host"), F.col("verdict"), F.col("rule"))
    judged = matched.groupBy("page_id", "host", "path").agg(
        F.max(F.when(F.col("rule").isNotNull(), order)).alias("best"),
        F.sum(F.when(F.col("digest").isNull(), 1).otherwise(0)).cast("int").alias("times"))
    return (judged.withColumn("again", F.explode(F.array_repeat(F.lit(0), F.col("times"))))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
