"""Jobs over a folder of stored tables: each takes ``(spark, tables_dir)`` and returns a DataFrame.

``documents`` holds ``doc_id, text, lang, source, n_chars``; ``labels`` marks some of them toxic; ``pages`` holds web
addresses; ``benchmark`` holds evaluation items.  Tokenizer files lie in the folder that the environment
variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.llm import (byte_bpe, decontaminate, exact_dedup, line_spread, passages, periodic_runs, personal_data, phrases, simhash, token_counts, token_files,
                          toxicity, url_rules)
from cinerank.llm.common import stored
from cinerank.sources.tables import read_table


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def corpus_token_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the corpus as token files, each document closed by id 2, and report what they hold.

    Columns: doc_id, start (ids of all documents before it), n_tokens, ids_crc32.
    """
    index = token_files.write_token_files(read_table(spark, tables_dir, "documents"),
                                          tokenizer_file("byte_bpe_50k.json"), end_id=2)
    return (token_files.checksum_tokens(token_files.with_starts(index))
            .select("doc_id", "start", "n_tokens", "ids_crc32"))


def document_token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Bytes and tokens of each document, and whether it is longer than a context of 512 tokens."""
    return token_counts.count_tokens(read_table(spark, tables_dir, "documents"),
                                     tokenizer_file("byte_bpe_50k.json"), limit=512)


def bpe_digests(docs: DataFrame, rank_file: str) -> DataFrame:
    """Encode and decode every document: token count and digests of the ids and of the decoded bytes."""
    decoded = byte_bpe.decode(byte_bpe.encode(docs, rank_file), rank_file)
    return decoded.select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def bpe_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``bpe_digests`` of the stored documents with the 50k byte-level vocabulary."""
    return bpe_digests(read_table(spark, tables_dir, "documents"), tokenizer_file("byte_bpe_50k.tiktoken"))


def near_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of each document and the smallest id among its near duplicates.

    Shingles of three words; fingerprints link at two or fewer differing bits.
    """
    near = simhash.near_duplicates(read_table(spark, tables_dir, "documents"), shingle_words=3, max_bits=2)
    return near.select("doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


URL_RULES = [("net/", "block"), ("example.net/en/", "allow"), ("example.com/de/", "block"), ("org/fr/", "allow")]


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which pages may be used, by the longest of ``URL_RULES`` that fits the address."""
    rules = spark.createDataFrame(URL_RULES, "rule string, verdict string")
    return url_rules.judge_urls(read_table(spark, tables_dir, "pages"), rules)


def documents_without_boilerplate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with the lines taken out that at least ten sources share, equal texts counted once.

    A text of such lines alone stays whole.
    """
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "source", "text")
    cleaned = line_spread.cut_lines(docs, line_spread.boilerplate_lines(docs, min_sites=10))
    return cleaned.select("doc_id", F.size(F.split("text", "\n")).cast("long").alias("n_lines"), "text")


def exact_duplicate_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents stay when equal texts are removed: the later half of the ids as a new batch on the earlier half.

    Columns: doc_id, keep_id (the document that stays), group_size, kept, text_sha256.
    """
    docs = read_table(spark, tables_dir, "documents")
    digests = stored(exact_dedup.text_digests(docs), "digests")
    middle = digests.agg(((F.min("doc_id") + F.max("doc_id")) / 2).cast("long")).first()[0]
    loaded = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False))
    known = digests.where(loaded)
    return exact_dedup.deduplicate(exact_dedup.Snapshot(known), known, digests.where(~loaded), docs)


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Passages that stand in an earlier document, or earlier in the same one, with the documents they repeat."""
    return passages.repeated_passages(read_table(spark, tables_dir, "documents"))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document by a lexicon learned from labels, a third of the ids held out.

    Columns: doc_id, held_out, score (0 to 1), predicted (1 from a score of 0.7 on).
    """
    docs, labels = read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    lexicon = toxicity.learn_lexicon(docs, labels.where(~held_out))
    return toxicity.score_documents(docs, lexicon).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Places in documents that hold a benchmark item, whole or slightly changed."""
    return decontaminate.find_items(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))


def phrase_collocations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each language's 2000 strongest phrases of two to five words among those that occur at least 100 times."""
    frequent = phrases.frequent_phrases(read_table(spark, tables_dir, "documents"), support=100)
    return phrases.collocations(frequent, top=2000).withColumnRenamed("group", "lang")


def run_digests(docs: DataFrame) -> DataFrame:
    """Where documents repeat themselves: the number of runs, the longest one, and digests of all runs and of what is left.

    Columns: doc_id, n_runs, start, length, period, exponent_milli (length in thousandths of the period), runs_sha256,
    collapsed_sha256.
    """
    found = periodic_runs.collapse_runs(docs).withColumns({
        "longest": F.expr("array_max(transform(runs, r -> struct(r.length, -r.start as start, -r.period as period)))"),
        "lines": F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\n'))")})
    length, period = F.col("longest.length"), -F.col("longest.period")
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), length.alias("length"),
        period.alias("period"), F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join("lines", ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))


def identifier_digests(docs: DataFrame) -> DataFrame:
    """Personal identifiers of each document: counts and a digest of those of known form, and all places found.

    Columns: doc_id, n_email, n_ip, n_card, n_phone, base_sha256, spans (``kind:start:end``, joined by commas).
    """
    found = personal_data.find_personal_data(docs).withColumn("base", F.filter("spans", lambda s: s["by_form"]))

    def listed(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("base", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal_data.FORMS), F.sha2(listed("base"), 256).alias("base_sha256"), listed("spans").alias("spans"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``identifier_digests`` of the stored documents."""
    return identifier_digests(read_table(spark, tables_dir, "documents"))
