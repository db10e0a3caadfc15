"""Token counts of documents without moving a word between machines.

Each text is cut into words in place.  The lengths, in tokens, of the most frequent words are looked up in a
table that is sent to every executor once; its size is bounded by ``table_words``.  Other words are encoded on
the spot and kept in a bounded cache of the worker.  The table is drawn from a sample of about
``sample_docs`` documents.  The sample decides only how many words are found in the table, never a count.
"""

from __future__ import annotations

import uuid
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import WordTable, id_and_text, per_worker, read_file, ready, texts_in_parts
from cinerank.llm.words import WordEncoder, cut_words


def _lengths_of(vocabulary: bytes):
    encoder = WordEncoder(vocabulary)
    return lambda words: [len(ids) // encoder.dtype.itemsize for ids in encoder(words)]


def frequent_word_lengths(docs: DataFrame, vocabulary: bytes, table_words: int, sample_docs: int) -> dict[str, int]:
    """Token counts of the most frequent words of a sample of ``docs``.

    Words are counted where their texts lie.  Each task hands over a short list of its most frequent ones, so what reaches the
    driver is bounded by the sample, and no word is shuffled.
    """
    rows = max(docs.count(), 1)
    texts = docs.sample(fraction=min(1.0, sample_docs / rows), seed=7) if rows > sample_docs else docs

    def count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column("text"):
                found.update(cut_words(text.as_py()))
        frequent = [(word, n) for word, n in found.most_common(table_words // 2) if n > 1 and len(word) <= 64]
        yield pa.record_batch([pa.array([w for w, _ in frequent], pa.string()), pa.array([n for _, n in frequent], pa.int64())],
                              names=["word", "times"])

    total = Counter()
    for word, times in texts.select("text").mapInArrow(count_words, "word string, times long").collect():
        total[word] += times
    found = [word for word, _ in total.most_common(table_words)]
    return dict(zip(found, _lengths_of(vocabulary)(found)))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512, table_words: int = 30_000,
                 sample_docs: int = 4_000, cache_words: int = 400_000) -> DataFrame:
    """``doc_id, n_bytes, n_tokens, over_limit`` per document; ``over_limit`` is ``n_tokens > limit``.

    Counts are those of the tokenizers library for the whole text, without added start or end tokens.  A
    null or empty text has 0 bytes and 0 tokens.
    """
    spark = docs.sparkSession
    ready(spark)
    docs, vocabulary = id_and_text(docs), read_file(tokenizer_file)
    shared = spark.sparkContext.broadcast(
        (vocabulary, frequent_word_lengths(docs, vocabulary, table_words, sample_docs)))
    run = uuid.uuid4().hex

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths = per_worker("token_counts", run, lambda: WordTable(
            _lengths_of(shared.value[0]), cache_words, shared.value[1]))
        for batch in batches:
            counts = [sum(found) for texts in texts_in_parts(batch.column("text"))
                      for found in lengths.values_of([cut_words(t) for t in texts])]
            yield pa.record_batch([batch.column("doc_id"), batch.column("n_bytes"), pa.array(counts, pa.int64())],
                                  names=["doc_id", "n_bytes", "n_tokens"])

    return (docs.select("doc_id", "text", F.octet_length("text").cast("long").alias("n_bytes"))
            .mapInArrow(count, "doc_id long, n_bytes long, n_tokens long")
            .withColumn("over_limit", F.col("n_tokens") > limit))
