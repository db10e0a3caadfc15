"""Pairs of 64-bit fingerprints that differ in few bits, from a hierarchical index in Gray order.

The 64 bits are cut into eight bands of eight.  Two fingerprints that differ in at most ``k`` bits agree outside some
``k`` bands, so for every choice of ``k`` bands the fingerprints are grouped by the other bits.  Such a group holds
at most ``2**(8*k)`` different fingerprints, whatever the data, and mostly a single one.

In a group the fingerprints are sorted by Gray rank, which keeps those with equal leading bits together.  The shared
leading bits become upper nodes, one level per band.  The search goes down the levels for all pairs of nodes at
once, adds up the differing bits on the way, and drops a pair of nodes, with all that lies below, when the sum exceeds
``k``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import ready

BANDS = 8
PAIRS_AT_ONCE = 1 << 20


def gray_rank(values: np.ndarray) -> np.ndarray:
    """Position of each value in the reflected Gray sequence."""
    rank = values.astype(np.uint64)
    for shift in (1, 2, 4, 8, 16, 32):
        rank = rank ^ (rank >> np.uint64(shift))
    return rank


def near_pairs(groups: np.ndarray, values: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Pairs within equal ``groups`` whose values differ in at most ``max_bits`` bits.

    Returns the sorted order of the input and two arrays of places in that order.
    """
    order = np.lexsort((gray_rank(values), groups))
    groups, values = groups[order], values[order]
    first = np.flatnonzero(np.concatenate([[True], groups[1:] != groups[:-1]])) if len(groups) else np.zeros(0, int)
    stack = [(0, first, np.append(first[1:], len(groups)), first, np.append(first[1:], len(groups)),
              np.zeros(len(first), np.int64))]
    levels = []
    new = np.concatenate([[True], groups[1:] != groups[:-1]]) if len(groups) else np.zeros(0, bool)
    for band in range(BANDS):
        prefix = values >> np.uint64(64 - 8 * (band + 1))
        new = new | np.concatenate([[True], prefix[1:] != prefix[:-1]])[:len(new)]
        starts = np.append(np.flatnonzero(new), len(values))
        levels.append((starts, np.cumsum(new) - 1, (prefix & np.uint64(255)).astype(np.uint8)))
    left, right = [], []
    while stack:
        level, a, a_end, b, b_end, bits = stack.pop()
        if level == BANDS:
            left.append(a)
            right.append(b)
            continue
        starts, node_of, band = levels[level]
        a_node, b_node = node_of[a], node_of[b]
        a_count, b_count = node_of[a_end - 1] - a_node + 1, node_of[b_end - 1] - b_node + 1
        counts = a_count * b_count
        if counts.sum() > PAIRS_AT_ONCE and len(counts) > 1:  # halves keep the pairs at hand few
            half = len(counts) // 2
            parts = (a, a_end, b, b_end, bits)
            stack += [(level, *(p[:half] for p in parts)), (level, *(p[half:] for p in parts))]
            continue
        source = np.repeat(np.arange(len(counts)), counts)
        child = np.arange(len(source)) - np.repeat(np.cumsum(counts) - counts, counts)
        x = a_node[source] + child // b_count[source]
        y = b_node[source] + child % b_count[source]
        bits = bits[source] + np.bitwise_count(band[starts[x]] ^ band[starts[y]])
        keep = (bits <= max_bits) & (x <= y)
        x, y = x[keep], y[keep]
        stack.append((level + 1, starts[x], starts[x + 1], starts[y], starts[y + 1], bits[keep]))
    left, right = (np.concatenate(v) if v else np.zeros(0, np.int64) for v in (left, right))
    apart = left != right
    return order, left[apart], right[apart]


def _smallest_linked(n: int, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """For each of ``n`` places the smallest place it is linked with, over any number of links."""
    label = np.arange(n)
    while True:
        least = np.minimum(label[left], label[right])
        after = label.copy()
        np.minimum.at(after, left, least)
        np.minimum.at(after, right, least)
        after = after[after]
        if (after == label).all():
            return label
        label = after


def near_links(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a, b`` that join all fingerprints within ``max_bits`` bits of each other, directly or in steps.

    ``fingerprints`` has one bigint column of different values.  In each group every linked fingerprint is
    joined to one of its set instead of to all others, so links never outnumber the group.
    """
    ready(fingerprints.sparkSession)
    value = fingerprints.columns[0]
    masks = []
    for free in combinations(range(BANDS), max_bits):
        mask = (1 << 64) - 1 - sum(255 << (8 * band) for band in free)
        masks.append(mask - (1 << 64) if mask >> 63 else mask)
    keyed = fingerprints.select(F.col(value).alias("value"), F.explode(F.array(*map(F.lit, masks))).alias("mask"))
    groups = (keyed.groupBy("mask", F.col("value").bitwiseAND(F.col("mask")).alias("shared"))
              .agg(F.collect_list("value").alias("members")).where(F.size("members") > 1).select("members"))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            members = batch.column("members")
            sizes = members.value_lengths().to_numpy()
            values = members.flatten().to_numpy().view(np.uint64)
            order, left, right = near_pairs(np.repeat(np.arange(len(sizes)), sizes), values, max_bits)
            label, sorted_values = _smallest_linked(len(values), left, right), values[order].view(np.int64)
            linked = np.flatnonzero(label != np.arange(len(label)))
            yield pa.record_batch([pa.array(sorted_values[label[linked]]), pa.array(sorted_values[linked])], names=["a", "b"])

    return groups.mapInArrow(search, "a long, b long")
