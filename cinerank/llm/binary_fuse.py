"""A static binary-fuse filter: set membership in about nine bits per key, never missing a key.

Each key owns three slots in neighbouring segments; the exclusive or of the slots gives the key's 8-bit mark.  Keys are
placed in rounds: every key that is alone in some slot takes that slot and leaves, which frees others.
"""

from __future__ import annotations

import math

import numpy as np


def _mix(keys: np.ndarray, seed: int) -> np.ndarray:
    """A 64-bit hash of each key that depends on ``seed``."""
    h = keys + np.uint64(seed)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (33, 0xC4CEB9FE1A85EC53)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return h ^ (h >> np.uint64(33))


def _slots(h: np.ndarray, segment: int, segments: int) -> np.ndarray:
    """Three slots per hash, one in each of three segments in a row."""
    first = ((h >> np.uint64(32)) * np.uint64(segment * segments)) >> np.uint64(32)
    mask = np.uint64(segment - 1)
    second = (first + np.uint64(segment)) ^ ((h >> np.uint64(18)) & mask)
    third = (first + np.uint64(2 * segment)) ^ (h & mask)
    return np.stack([first, second, third]).astype(np.int64)


def _marks(h: np.ndarray) -> np.ndarray:
    return (h ^ (h >> np.uint64(32))).astype(np.uint8)


def _place(slots: np.ndarray, size: int) -> list[tuple[np.ndarray, np.ndarray]] | None:
    """Rounds of ``(keys, slot of each)``, or None if some keys hold each other up."""
    n = slots.shape[1]
    count, total = np.bincount(slots.ravel(), minlength=size), np.zeros(size, np.int64)
    for row in slots:
        np.add.at(total, row, np.arange(n))
    rounds, left, free = [], n, np.flatnonzero(count == 1)
    while len(free):
        keys, first = np.unique(total[free], return_index=True)
        rounds.append((keys, free[first]))
        left -= len(keys)
        for row in slots[:, keys]:
            np.subtract.at(count, row, 1)
            np.subtract.at(total, row, keys)
        touched = np.unique(slots[:, keys])
        free = touched[count[touched] == 1]
    return None if left else rounds


def build_filter(keys: np.ndarray) -> dict:
    """Filter over 64-bit ``keys``; repeats are allowed."""
    keys = np.unique(keys.astype(np.uint64))
    n = max(len(keys), 2)
    segment = 1 << max(2, min(18, math.floor(math.log(n) / math.log(3.33) + 2.25)))
    spare = max(1.125, 0.875 + 0.25 * math.log(1_000_000) / math.log(n))
    seed = 1
    while True:
        segments = max(1, -(-round(n * spare) // segment) - 2)
        size = segment * (segments + 2)
        h = _mix(keys, seed)
        slots = _slots(h, segment, segments)
        rounds = _place(slots, size)
        if rounds is not None:
            break
        seed, spare = seed + 1, spare * 1.02
    table, marks = np.zeros(size, np.uint8), _marks(h)
    for placed, own in reversed(rounds):
        others = np.bitwise_xor.reduce(table[slots[:, placed]], axis=0)  # its own slot is still zero
        table[own] = others ^ marks[placed]
    return {"seed": seed, "segment": segment, "segments": segments, "table": table.tobytes()}


def may_contain(keys: np.ndarray, seed: int, segment: int, segments: int, table: bytes) -> np.ndarray:
    """True for every key of the filter, and for about one in 256 others."""
    h = _mix(keys.astype(np.uint64), seed)
    found = np.bitwise_xor.reduce(np.frombuffer(table, np.uint8)[_slots(h, segment, segments)], axis=0)
    return found == _marks(h)
