"""Repeated passages across a corpus, found by content-defined chunks.

A gear rolling hash over the last 16 bytes decides where a chunk ends, so an insertion moves only the cuts near it and
equal passages get equal chunks wherever they stand.  Chunks are compared by digest; consecutive chunks that occurred
before are joined to one passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, ready, stored

GEAR = np.random.default_rng(20).integers(0, 1 << 16, 256, dtype=np.uint16)
CUT_BELOW = (1 << 16) // 24
LEAST_GAP, LONGEST = 8, 4096


def chunk_ends(data: bytes) -> np.ndarray:
    """Where each chunk of ``data`` ends.

    A place is a cut if the hash of the 16 bytes before it is low and no other such place lies within ``LEAST_GAP`` bytes
    before it.  Both depend on nearby bytes alone.  Stretches without a cut are cut every ``LONGEST`` bytes.
    """
    if not data:
        return np.zeros(0, np.int64)
    rolled = GEAR[np.frombuffer(data, np.uint8)]
    for step in (1, 2, 4, 8):  # doubles the window each time
        more = rolled.copy()
        more[step:] += rolled[:-step] << np.uint16(step)
        rolled = more
    low = np.flatnonzero(rolled < CUT_BELOW) + 1
    cuts = low[np.diff(low, prepend=-LEAST_GAP) >= LEAST_GAP]
    cuts = np.unique(np.append(cuts, len(data)))
    sizes = np.diff(cuts, prepend=0)
    if sizes.max() > LONGEST:
        cuts = np.unique(np.concatenate([cuts, *(np.arange(c - s, c, LONGEST)[1:] for c, s in zip(cuts, sizes) if s > LONGEST)]))
    return cuts


def chunks(docs: DataFrame) -> DataFrame:
    """``doc_id, start, size, digest`` (64 bits) of every chunk, places in bytes; an empty text has none."""
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        digest = xxhash.xxh3_64_intdigest
        for batch in batches:
            for at in range(0, batch.num_rows, 512):
                part = batch.slice(at, 512)
                texts = part.column("text").to_pylist()
                ends = [chunk_ends(t) for t in texts]
                starts = [np.concatenate([[0], e[:-1]]) if len(e) else e for e in ends]
                found = [digest(t[i:j]) for t, s, e in zip(texts, starts, ends) for i, j in zip(s.tolist(), e.tolist())]
                start, end = np.concatenate(starts).astype(np.int32), np.concatenate(ends).astype(np.int32)
                ids = part.column("doc_id").take(pa.array(np.repeat(np.arange(len(texts)), [len(e) for e in ends])))
                yield pa.record_batch([ids, pa.array(start), pa.array(end - start), pa.array(np.array(found, np.uint64).view(np.int64))],
                                      names=["doc_id", "start", "size", "digest"])

    binary = id_and_text(docs).where("doc_id is not null").withColumn("text", F.col("text").cast("binary"))
    return binary.mapInArrow(run, "doc_id long, start int, size int, digest long")


def repeated_passages(docs: DataFrame, least_bytes: int = 100) -> DataFrame:
    """``doc_id, start, size, first_ids`` of passages that occurred before.

    Of equal chunks the one with the smallest ``(doc_id, start)`` is the original.  Runs of other chunks with at least
    ``least_bytes`` bytes are reported, with the ids of the documents that hold the originals.  Places are in bytes of the
    text in UTF-8.  Documents without an id are left out, as nothing could refer to them; a row that repeats an id
    and its text adds nothing.  Runs of one repeated word are mostly missed, as such text has no places to cut by content.
    """
    pieces = stored(chunks(docs), "chunks")
    several = stored(pieces.groupBy("digest").count().where("count > 1").select("digest"), "several")
    again = stored(pieces.join(several, "digest"), "again")
    first = stored(again.groupBy("digest").agg(F.min(F.struct("doc_id", "start")).alias("first")), "first")
    copies = again.join(first, "digest").where("doc_id <> first.doc_id or start <> first.start")
    copies = copies.select("doc_id", "start", "size", F.col("first.doc_id").alias("first_id")).distinct()
    in_order = Window.partitionBy("doc_id").orderBy("start", "size")
    opens = (F.col("start") > F.coalesce(F.lag(F.col("start") + F.col("size")).over(in_order), F.lit(-1))).cast("int")
    runs = copies.withColumn("opens", opens).withColumn("run", F.sum("opens").over(in_order))
    return (runs.groupBy("doc_id", "run")
            .agg(F.min("start").alias("start"), (F.max(F.col("start") + F.col("size")) - F.min("start")).alias("size"),
                 F.array_sort(F.collect_set("first_id")).alias("first_ids"))
            .where(F.col("size") >= least_bytes).drop("run"))
