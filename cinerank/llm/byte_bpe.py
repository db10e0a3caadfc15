"""Byte-level BPE: texts to token ids by a rank file, and ids back to bytes.

Texts are cut into pre-tokens by ``pretokens`` for a batch at a time.  Each pre-token's bytes are merged pair by
pair, lowest rank first; workers keep the ids of pre-tokens they have seen in a bounded cache.  The ids of
a batch lie in one array with an offset per document, and decoding uses the offsets to cut the bytes again.
"""

from __future__ import annotations

import base64
import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from cinerank.llm.common import BoundedCache, id_and_text, per_worker, read_file, ready, texts_in_parts
from cinerank.llm.pretokens import SEPARATOR, token_starts


def read_ranks(rank_lines: bytes) -> dict[bytes, int]:
    """Token bytes and their ranks from the lines ``<base64 of the bytes> <rank>``."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, rank_lines.splitlines())}


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Ids of one pre-token: the adjacent pair of lowest rank merges first, the leftmost of equals.

    A heap of pairs keeps long pre-tokens at ``n log n`` steps.
    """
    if piece in ranks:
        return [ranks[piece]]
    n = len(piece)
    end, before = list(range(1, n + 1)), list(range(-1, n - 1))  # a part is named by where it starts

    def pair(at: int) -> tuple[int, int, int] | None:
        middle = end[at]
        rank = ranks.get(piece[at:end[middle]]) if middle < n else None
        return None if rank is None else (rank, at, end[middle])

    heap = [p for p in map(pair, range(n)) if p]
    heapq.heapify(heap)
    gone = bytearray(n)
    while heap:
        rank, at, stop = heapq.heappop(heap)
        middle = end[at]
        if gone[at] or middle >= n or end[middle] != stop:
            continue  # one of the two parts has merged with another since
        gone[middle], end[at] = 1, stop
        if stop < n:
            before[stop] = at
        for changed in (at, before[at]):
            if changed >= 0 and (p := pair(changed)):
                heapq.heappush(heap, p)
    return [ranks[piece[at:end[at]]] for at in range(n) if not gone[at]]


def encode_texts(texts: list[str], cache: BoundedCache) -> list[bytes]:
    """Ids of each text as 32-bit integers in bytes; ``cache`` maps a pre-token to its ids' bytes."""
    joined = SEPARATOR.join(texts)
    starts = token_starts(joined)
    ends_of_texts = np.cumsum([len(t) + 1 for t in texts]) - 1
    first_after = np.searchsorted(starts, ends_of_texts).tolist()
    starts = starts.tolist() + [len(joined)]
    out, at = [], 0
    for stop in first_after:
        out.append(b"".join([cache[joined[i:j]] for i, j in zip(starts[at:stop], starts[at + 1:stop + 1])]))
        at = stop + 1  # the separator is a token of its own
    return out


def encode(docs: DataFrame, rank_file: str, cache_pieces: int = 400_000) -> DataFrame:
    """``doc_id, ids`` per document; a null or empty text has no ids.

    Each match of the split pattern is encoded by itself and no special tokens are known, as with
    tiktoken's ``encode_ordinary``.
    """
    spark = docs.sparkSession
    ready(spark)
    shared = spark.sparkContext.broadcast(read_file(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build():
            ranks = read_ranks(shared.value)
            return BoundedCache(lambda p: np.array(merge_pairs(p.encode(), ranks), "<i4").tobytes(), cache_pieces)

        cache = per_worker("byte_bpe", (rank_file, cache_pieces), build)
        for batch in batches:
            at = 0
            for texts in texts_in_parts(batch.column("text")):
                encoded = encode_texts(texts, cache)
                offsets = np.zeros(len(texts) + 1, np.int32)
                np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), "<i4")))
                yield pa.record_batch([batch.column("doc_id")[at:at + len(texts)], ids], names=["doc_id", "ids"])
                at += len(texts)

    return id_and_text(docs).mapInArrow(run, "doc_id long, ids array<int>")


def decode(encoded: DataFrame, rank_file: str) -> DataFrame:
    """``doc_id, ids, decoded`` with the bytes of each document's ids; null ids count as none."""
    spark = encoded.sparkSession
    ready(spark)
    shared = spark.sparkContext.broadcast(read_file(rank_file))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def build():
            tokens = {rank: token for token, rank in read_ranks(shared.value).items()}
            return tokens, np.array([len(tokens.get(i, b"")) for i in range(max(tokens) + 1)])

        tokens, sizes = per_worker("byte_bpe_tokens", rank_file, build)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                lists = part.column("ids").fill_null([]) if part.column("ids").null_count else part.column("ids")
                ids, counts = lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
                ends = np.concatenate([[0], np.cumsum(sizes[ids])])[np.cumsum(counts)]
                offsets = np.concatenate([[0], ends]).astype(np.int64)
                data = b"".join(map(tokens.__getitem__, ids.tolist()))
                decoded = pa.LargeBinaryArray.from_buffers(
                    pa.large_binary(), len(counts), [None, pa.py_buffer(offsets), pa.py_buffer(data)])
                yield pa.record_batch([part.column("doc_id"), lists, decoded.cast(pa.binary())],
                                      names=["doc_id", "ids", "decoded"])

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")
