"""Exact duplicates of a new batch of documents against an immutable snapshot of earlier ones.

Texts are equal when they are identical after lower-casing A-Z.  The snapshot keeps one entry per different text, dealt
into buckets by digest, and a static binary-fuse filter per bucket.  Duplicates within the new batch are grouped
first.  Each of its different digests then passes the filter of its bucket; only those that may be known are joined
with the exact entries, and their texts are compared byte by byte.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.binary_fuse import build_filter, may_contain
from cinerank.llm.common import id_and_text, ready, stored
from cinerank.llm.url_rules import LOWER, UPPER

KEYS_PER_BUCKET = 100_000
FILTER = "bucket long, seed long, segment long, segments long, filter binary"


def text_digests(docs: DataFrame) -> DataFrame:
    """``doc_id, digest``: SHA-256 of each text in UTF-8 after lower-casing A-Z; null counts as empty."""
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [hashlib.sha256(t.as_py().lower()).digest() for t in batch.column("text")]
            yield pa.record_batch([batch.column("doc_id"), pa.array(found, pa.binary())], names=["doc_id", "digest"])

    binary = id_and_text(docs).withColumn("text", F.col("text").cast("binary"))
    return binary.mapInArrow(run, "doc_id long, digest binary")


def _groups(digests: DataFrame, buckets: int) -> DataFrame:
    """One row per different text, with its newest id and how often it occurs."""
    return (digests.groupBy("digest").agg(F.max("doc_id").alias("newest"), F.count("*").alias("times"))
            .withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets))))


def _keys(digests: pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(d[:8] for d in digests.to_pylist()), "<u8")


class Snapshot:
    """Entries and filters of documents that were loaded before; both are stored and never change."""

    def __init__(self, digests: DataFrame):
        def build(rows: pa.Table) -> pa.Table:
            made = build_filter(_keys(rows.column("digest")))
            return pa.table({"bucket": rows.column("bucket")[:1], "seed": [made["seed"]], "segment": [made["segment"]],
                             "segments": [made["segments"]], "filter": pa.array([made["table"]], pa.binary())})

        self.buckets = digests.count() // KEYS_PER_BUCKET + 1
        self.entries = stored(_groups(digests, self.buckets), "entries")
        self.filters = stored(self.entries.select("bucket", "digest").groupBy("bucket").applyInArrow(build, FILTER), "filters")


def _in_parts(groups: DataFrame, snapshot: Snapshot) -> tuple[DataFrame, DataFrame]:
    """``groups`` and the snapshot's filters with a column ``part``.

    Buckets are sized by the snapshot.  A batch that is larger has each bucket's digests dealt over several parts, every one
    with a copy of the small filter, so no task gets many more than ``KEYS_PER_BUCKET`` of them.
    """
    parts = groups.count() // (snapshot.buckets * KEYS_PER_BUCKET) + 1
    return (groups.withColumn("part", F.pmod(F.xxhash64("digest", F.lit("part")), F.lit(parts).cast("long"))),
            snapshot.filters.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long")))))


def _screen(groups: DataFrame, snapshot: Snapshot) -> DataFrame:
    """Those of ``groups`` that the filter of their bucket does not rule out."""
    def pass_filter(rows: pa.Table, filters: pa.Table) -> pa.Table:
        if not rows.num_rows or not filters.num_rows:
            return rows.slice(0, 0)
        made = filters.to_pylist()[0]
        known = may_contain(_keys(rows.column("digest")), made["seed"], made["segment"], made["segments"], made["filter"])
        return rows.filter(pa.array(known))

    dealt, filters = _in_parts(groups, snapshot)
    schema = ", ".join(f"{n} {t}" for n, t in dealt.dtypes)
    return (dealt.groupBy("bucket", "part").cogroup(filters.groupBy("bucket", "part"))
            .applyInArrow(pass_filter, schema).drop("part"))


def _same_bytes(matches: DataFrame, texts: DataFrame) -> DataFrame:
    """Those of ``matches`` whose two documents have the same normalised bytes, read from ``texts``."""
    ids = matches.select("digest", F.explode(F.array("newest", "known_newest")).alias("doc_id"))
    read = (id_and_text(texts).join(ids, "doc_id").select("digest", F.translate("text", UPPER, LOWER).alias("text"))
            .where(F.unhex(F.sha2("text", 256)) == F.col("digest")))  # an id may stand on rows with other texts
    same = read.groupBy("digest").agg(F.min("text").alias("a"), F.max("text").alias("b")).where("a = b")
    return matches.join(same.select("digest"), "digest", "left_semi")


def deduplicate(snapshot: Snapshot, known: DataFrame, new: DataFrame, texts: DataFrame) -> DataFrame:
    """``doc_id, keep_id, group_size, kept, text_sha256`` for every document of the snapshot and the new batch.

    ``known`` and ``new`` are the ``text_digests`` of both, and ``texts`` is where their texts can be read.  Of equal texts the
    document with the largest id stays; rows that repeat it stay with it.  Documents without an id are grouped
    like others and stay only if no equal text has an id.
    """
    fresh = stored(_groups(new, snapshot.buckets), "new_groups")
    entries = snapshot.entries.select("bucket", "digest", F.col("newest").alias("known_newest"), F.col("times").alias("known_times"))
    screened = stored(_screen(fresh, snapshot).join(entries, ["bucket", "digest"]), "matches")
    with_ids = F.col("newest").isNotNull() & F.col("known_newest").isNotNull()
    same = stored(_same_bytes(screened.where(with_ids), texts).unionByName(screened.where(~with_ids)), "same")

    merged = same.select("digest", F.greatest("newest", "known_newest").alias("keep_id"),
                         (F.col("times") + F.col("known_times")).alias("group_size"))
    results = []
    for groups, rows in ((fresh, new), (snapshot.entries, known)):
        alone = groups.join(merged, "digest", "left_anti").select("digest", F.col("newest").alias("keep_id"), F.col("times").alias("group_size"))
        part = merged.join(groups.select("digest"), "digest", "left_semi").unionByName(alone)
        results.append(rows.join(stored(part, "groups"), "digest"))
    return results[0].unionByName(results[1]).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"))
