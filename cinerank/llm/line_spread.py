"""Boilerplate lines: lines that stand on many different sites.

HyperLogLog sketches per line hash count the sites and the different texts; sketches merge in the aggregation, so a line
that is everywhere costs two sketches per input partition.  Lines with an estimate near the threshold are counted exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import stored

SKETCH_BITS = 10
MARGIN = 0.15  # over four standard errors of a sketch of 2**10 registers


def _line_hash(line: Column) -> Column:
    return F.xxhash64(F.trim(line))


def _lines(docs: DataFrame, text_col: str, site_col: str) -> DataFrame:
    texts = docs.select(F.coalesce(F.col(site_col).cast("string"), F.lit("")).alias("site"), F.col(text_col).alias("body"),
                        F.xxhash64(text_col).alias("text"))
    return (texts.select("site", "text", F.explode(F.split("body", "\n")).alias("line"))
            .where(F.trim("line") != "").select("site", "text", _line_hash(F.col("line")).alias("hash")))


def boilerplate_lines(docs: DataFrame, min_sites: int = 10, text_col: str = "text", site_col: str = "source") -> DataFrame:
    """``hash`` of every line that occurs on at least ``min_sites`` different sites and in as many different texts.

    Equal texts count as one, so a document that is copied to many sites doesn't turn its own lines into boilerplate.
    Lines are compared without blanks around them; blank lines are never boilerplate.  Rows without a site count as one
    site of their own.
    """
    lines = _lines(docs, text_col, site_col)
    sites, texts = (F.hll_sketch_estimate(F.hll_sketch_agg(c, SKETCH_BITS)) for c in ("site", "text"))
    spread = stored(lines.groupBy("hash").agg(F.least(sites, texts).alias("spread"))
                    .where(F.col("spread") >= min_sites * (1 - MARGIN)), "spread")
    near = spread.where(F.col("spread") < min_sites * (1 + MARGIN)).select("hash")
    counted = lines.join(near, "hash").groupBy("hash").agg(
        F.least(F.count_distinct("site"), F.count_distinct("text")).alias("spread"))
    sure = spread.where(F.col("spread") >= min_sites * (1 + MARGIN))
    return stored(sure.union(counted.where(F.col("spread") >= min_sites)).select("hash"), "boilerplate")


def cut_lines(docs: DataFrame, boilerplate: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with all its columns and rows, the boilerplate lines taken out of the text.

    A text of which nothing but blanks would remain stays whole.  Texts without such lines, null and empty ones stay as
    they are.
    """
    rows = docs.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("body"))
    rows = rows.withColumn("key", F.xxhash64("body"))
    lines = rows.select("id", "key", F.explode(F.split("body", "\n")).alias("line"))
    found = (lines.select("id", "key", _line_hash(F.col("line")).alias("hash")).join(boilerplate, "hash")
             .groupBy(F.col("id").alias("cut_id"), F.col("key").alias("cut_key")).agg(F.collect_set("hash").alias("cut")))
    joined = rows.join(found, rows.id.eqNullSafe(found.cut_id) & (rows.key == found.cut_key), "left")
    kept = F.array_join(F.filter(F.split("body", "\n"), lambda line: ~F.array_contains("cut", _line_hash(line))), "\n")
    joined = joined.withColumn("kept", F.when(F.col("cut").isNotNull(), kept))
    text = F.when(F.col("kept").rlike(r"\S"), F.col("kept")).otherwise(F.col("body"))
    return joined.select(F.col("row").withField(text_col, text).alias("row")).select("row.*")
