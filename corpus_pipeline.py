"""Clean a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and gets everything that the stage before it kept, written as Parquet and
read again.  All but the last return the columns of ``documents``; the last returns token ids.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import byte_bpe, decontaminate, line_spread, simhash, toxicity
from cinerank.llm.common import stored
from cinerank.llm.queries import tokenizer_file
from cinerank.sources.tables import read_table


KEY = "row_key"


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` stored with a key for each row, as ids may be missing or repeat."""
    return stored(docs.withColumn(KEY, F.monotonically_increasing_id()), "keyed")


def _by_key(keyed: DataFrame) -> DataFrame:
    """The texts with the row's key as their ``doc_id``, for operators whose results then name single rows."""
    return keyed.select(F.col(KEY).alias("doc_id"), "text")


def _without(keyed: DataFrame, found: DataFrame) -> DataFrame:
    """The documents but for the rows whose key is a ``doc_id`` of ``found``."""
    return keyed.join(found.select(F.col("doc_id").alias(KEY)).distinct(), KEY, "left_anti").drop(KEY)


def drop_toxic(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents with a toxicity score of 0.7 or more."""
    lexicon = toxicity.learn_lexicon(docs, read_table(spark, tables_dir, "labels"))
    keyed = _keyed(docs)
    return _without(keyed, toxicity.score_documents(_by_key(keyed), lexicon).where("score >= 0.7"))


def drop_boilerplate(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of the texts that at least ten sources share; every document stays."""
    cleaned = line_spread.cut_lines(docs, line_spread.boilerplate_lines(docs, min_sites=10))
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates: the one with the smallest id, or any if none has an id."""
    keyed = _keyed(docs)
    near = simhash.near_duplicates(_by_key(keyed), shingle_words=3, max_bits=2).select(F.col("doc_id").alias(KEY), "component_id")
    members = stored(near.join(keyed.select(KEY, "doc_id"), KEY), "members")
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", KEY))[KEY]
    kept = members.groupBy("component_id").agg(first.alias(KEY))
    return _without(keyed, members.join(kept, KEY, "left_anti").select(F.col(KEY).alias("doc_id")))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Leave out documents that hold a benchmark item."""
    keyed = _keyed(docs)
    return _without(keyed, decontaminate.find_items(_by_key(keyed), read_table(spark, tables_dir, "benchmark")))


def encode_tokens(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Token ids of each document that is left: ``doc_id, ids``."""
    return byte_bpe.encode(docs, tokenizer_file("byte_bpe_50k.tiktoken"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line_dedup", drop_boilerplate),
    ("near_duplicates", keep_one_of_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to ``documents``."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name)
    return docs
