"""Token ids of a corpus as equal-length sequences in Arrow stream files.

A folder of token files is made of shards.  Documents are ranged by id over the shards and sorted within
them, so reading the shards in order gives the corpus in ascending id order.  A shard is one Arrow IPC
stream whose record batches hold two fixed-size lists per row:

``ids``   ``sequence_length`` token ids, 16-bit where the vocabulary allows it, else 32-bit
``mask``  true for a token, false for the padding that fills a shard's last sequence

Batches are not compressed and each but the last has ``BATCH_ROWS`` rows, so a reader that maps the file into
memory gets any sequence, or any document, as a view without copying.  A Parquet index beside the
shards names each document's shard, place and length.  The index lists only shards of tasks that
finished; a file left by a lost task is never read.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.llm.common import WordTable, id_and_text, per_worker, read_file, ready, texts_in_parts
from cinerank.llm.words import WordEncoder, encode_texts
from cinerank.session import work_dir

BATCH_ROWS = 256
INDEX_SCHEMA = "doc_id long, shard long, path string, place long, n_tokens long"


class _ShardWriter:
    """Packs ids into fixed-size-list rows and writes them batch by batch."""

    def __init__(self, path: str, sequence_length: int, dtype: np.dtype):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        filesystem.create_dir(os.path.dirname(inner), recursive=True)
        self.length, self.dtype = sequence_length, dtype
        self.schema = pa.schema([("ids", pa.list_(pa.from_numpy_dtype(dtype), sequence_length)),
                                 ("mask", pa.list_(pa.bool_(), sequence_length))])
        self.sink = filesystem.open_output_stream(inner)
        self.stream = pa.ipc.new_stream(self.sink, self.schema)
        self.waiting, self.size, self.written = [], 0, 0

    def add(self, ids: np.ndarray) -> int:
        """Append one document's ids; returns its place in the shard."""
        place = self.written + self.size
        self.waiting.append(ids)
        self.size += len(ids)
        if self.size >= BATCH_ROWS * self.length:
            self._flush(last=False)
        return place

    def _flush(self, last: bool) -> None:
        ids, batch = np.concatenate(self.waiting), BATCH_ROWS * self.length
        full = len(ids) if last else len(ids) // batch * batch
        for at in range(0, full, batch):
            part = ids[at:min(at + batch, full)]
            rows = -(-len(part) // self.length)
            padded = np.zeros(rows * self.length, self.dtype)
            padded[:len(part)] = part
            mask = np.arange(len(padded)) < len(part)
            self.stream.write_batch(pa.record_batch(
                [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (padded, mask)],
                schema=self.schema))
        self.waiting, self.size, self.written = [ids[full:]], len(ids) - full, self.written + full

    def close(self) -> None:
        if self.size:
            self._flush(last=True)
        self.stream.close()
        self.sink.close()


class TokenShard:
    """Random access to one shard; on a local or mounted path the ids are views into the mapped file."""

    def __init__(self, path: str):
        filesystem, inner = pafs.FileSystem.from_uri(path)
        local = isinstance(filesystem, pafs.LocalFileSystem)
        source = pa.memory_map(inner) if local else filesystem.open_input_file(inner)
        self.batches = list(pa.ipc.open_stream(source))
        self.flat = [b.column("ids").values.to_numpy(zero_copy_only=True) for b in self.batches]

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """Ids and mask of the sequence numbered ``row``."""
        batch, at = self.batches[row // BATCH_ROWS], row % BATCH_ROWS
        return (batch.column("ids")[at].values.to_numpy(),
                batch.column("mask")[at].values.to_numpy(zero_copy_only=False))

    def tokens(self, place: int, count: int) -> np.ndarray:
        """``count`` ids from ``place`` on: a view, or a copy where they lie in several batches."""
        found = []
        while count > 0:
            size = len(self.flat[0])
            ids = self.flat[place // size][place % size:][:count]
            found.append(ids)
            place, count = place + len(ids), count - len(ids)
        return found[0] if len(found) == 1 else np.concatenate(found or [np.zeros(0, "u2")])


def write_token_files(docs: DataFrame, tokenizer_file: str, end_id: int, folder: str | None = None,
                      sequence_length: int = 2048, cache_words: int = 1_000_000) -> DataFrame:
    """Encode every document, append ``end_id`` to each, and write the shards; returns the index.

    The index has a row per document: ``doc_id, shard, path, place, n_tokens``, where ``place`` is the number
    of ids before it in its shard.  A null or empty text has the end id alone.
    """
    spark = docs.sparkSession
    ready(spark)
    folder = folder or work_dir(spark, "token_files")
    shared = spark.sparkContext.broadcast(read_file(tokenizer_file))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build():
            encoder = WordEncoder(shared.value, least_ids=end_id + 1)
            return encoder.dtype, WordTable(encoder, cache_words)

        dtype, words = per_worker("token_files", (tokenizer_file, end_id, cache_words), build)
        end, shard, writer = np.array([end_id], dtype).tobytes(), TaskContext.get().partitionId(), None
        path = f"{folder}/shards/{shard:06d}-{uuid.uuid4().hex}.arrows"
        for batch in batches:
            places, counts = [], []
            for texts in texts_in_parts(batch.column("text")):
                writer = writer or _ShardWriter(path, sequence_length, dtype)
                for encoded in encode_texts(texts, words):
                    ids = np.frombuffer(encoded + end, dtype)
                    places.append(writer.add(ids))
                    counts.append(len(ids))
            n = len(places)
            yield pa.record_batch([batch.column("doc_id"), pa.array([shard] * n, pa.int64()), pa.array([path] * n, pa.string()),
                                   pa.array(places, pa.int64()), pa.array(counts, pa.int64())],
                                  names=["doc_id", "shard", "path", "place", "n_tokens"])
        if writer:
            writer.close()

    ranged = id_and_text(docs).repartitionByRange("doc_id").sortWithinPartitions("doc_id")
    ranged.mapInArrow(write, INDEX_SCHEMA).write.parquet(f"{folder}/index")
    return read_index(spark, folder)


def read_index(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.schema(INDEX_SCHEMA).parquet(f"{folder}/index")


def with_starts(index: DataFrame) -> DataFrame:
    """Add ``start``: the number of ids of all documents before this one in the whole corpus.

    Only one total per shard is brought together for the running sum.
    """
    totals = index.groupBy("shard").agg(F.sum("n_tokens").alias("total"))
    before = totals.select("shard", (F.sum("total").over(Window.orderBy("shard")) - F.col("total")).alias("before"))
    return index.join(before, "shard").withColumn("start", F.col("before") + F.col("place")).drop("before")


def checksum_tokens(index: DataFrame) -> DataFrame:
    """Read each document's ids back from the shards: the index with ``ids_crc32``.

    The checksum is the unsigned CRC-32 of the ids written as little-endian unsigned 32-bit integers.
    """
    ready(index.sparkSession)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened, shard = None, None
        for batch in batches:
            sums = []
            for path, place, count in zip(*(batch.column(c).to_pylist() for c in ("path", "place", "n_tokens"))):
                if path != opened:
                    opened, shard = path, TokenShard(path)
                sums.append(zlib.crc32(shard.tokens(place, count).astype("<u4").tobytes()))
            yield pa.record_batch([*batch.columns, pa.array(sums, pa.int64())], names=[*batch.schema.names, "ids_crc32"])

    return index.mapInArrow(read, ", ".join(f"{n} {t}" for n, t in index.dtypes) + ", ids_crc32 long")
