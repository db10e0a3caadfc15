"""Near duplicates by SimHash: documents whose 64-bit fingerprints differ in few bits."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, ready, stored
from cinerank.llm.components import connected_components
from cinerank.llm.gray_index import near_links

HASHES_AT_ONCE = 1 << 16


def fingerprint(text: str, shingle_words: int = 3) -> int:
    """SimHash of a text's word shingles; 0 for a text without words.

    A-Z are lower-cased, words end at ASCII white space, and each shingle counts as often as it occurs.  A text
    with fewer words is one shingle.  A bit is set if it is set in more than half of the shingles' hashes.
    """
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    size = min(shingle_words, len(words))
    spans = list(zip(starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()))
    ones, digest = np.zeros(64, np.int64), xxhash.xxh64_intdigest
    for at in range(0, len(spans), HASHES_AT_ONCE):
        hashes = np.array([digest(joined[i:j], 42) for i, j in spans[at:at + HASHES_AT_ONCE]], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(spans), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle_words: int = 3) -> DataFrame:
    """``doc_id, fingerprint`` (bigint) per document; null and empty texts have fingerprint 0."""
    ready(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column("text")], np.uint64)
            yield pa.record_batch([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "fingerprint"])

    return id_and_text(docs).mapInArrow(run, "doc_id long, fingerprint long")


def near_duplicates(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per document.

    Documents whose fingerprints differ in at most ``max_bits`` bits are linked; the component is the smallest id
    that can be reached over links.  Documents without an id take the component of their fingerprint, which
    is null if no document with an id belongs to it.
    """
    marked = stored(fingerprints(docs, shingle_words), "fingerprints")
    different = stored(marked.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "different")
    sets = connected_components(near_links(different.select("fingerprint"), max_bits))
    member = stored(different.join(sets, F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("set")), "sets")
    first = member.groupBy("set").agg(F.min("first_id").alias("component_id"))
    named = stored(member.join(first, "set").select("fingerprint", "component_id"), "components")
    return marked.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
