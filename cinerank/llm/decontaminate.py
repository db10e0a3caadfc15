"""Benchmark items that leaked into documents, whole or slightly changed.

Items and documents are compared as word sequences.  A window of an item's size is a candidate where it shares as many runs
of three words with the item as every window within the allowed edits does.  The window then walks through a CGK
embedding: at each step it emits its current word, and a random bit of that word decides whether to move on.  Two
sequences with few edits emit the same word at most steps, so edit distance becomes Hamming distance, and sampled
steps serve as hash keys.  Many independent walks make it unlikely to miss a close window.  Windows that agree with
the item in one walk are verified by their exact edit distance.

Items are sent to the executors in blocks of bounded size, and every block is held against all documents.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, ready, stored

SEED_WORDS, LEAST_WORDS = 3, 5
SAMPLED_STEPS, WALKS = 1, 64
ITEMS_PER_BLOCK = 10_000
FOUND = "doc_id long, item_id long, start_word long, n_words long, edits long"
_WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return _WORD.findall(text.lower())


def allowed_edits(n_words: int) -> int:
    """Words that may be inserted, removed or replaced: a similarity of 0.8 or more; none in the shortest items."""
    return n_words // 5 if n_words > LEAST_WORDS else 0


class _WordIds(dict):
    def __missing__(self, word):
        return 0


class ItemIndex:
    """Items as arrays of word numbers, their runs of three words, and their keys in every walk."""

    def __init__(self, items: list[tuple[int, str]], seed: int = 9):
        split = [(i, w) for i, text in items if len(w := words_of(text)) >= LEAST_WORDS]
        self.word_ids = _WordIds({w: n for n, w in enumerate(sorted({w for _, ws in split for w in ws}), 1)})
        self.ids = [i for i, _ in split]
        self.items = [np.array([self.word_ids[w] for w in ws], np.int64) for _, ws in split]
        self.sizes = np.array([len(x) for x in self.items], np.int64)
        self.edits = np.array([allowed_edits(int(n)) for n in self.sizes], np.int64)
        random = np.random.default_rng(seed)
        steps = 2 * int(self.sizes.max(initial=1))
        self.factors = random.integers(0, 1 << 62, (steps, WALKS), dtype=np.int64) * 2 + 1
        # Steps are sampled where a walk is expected to be inside the item.
        self.sampled = (random.random((len(split), WALKS, SAMPLED_STEPS)) * 2 * (self.sizes[:, None, None] - 1)).astype(np.int64)
        runs = [(self._runs(x), n) for n, x in enumerate(self.items)]
        seeds = np.concatenate([r for r, _ in runs] or [np.zeros(0, np.int64)])
        order = np.argsort(seeds, kind="stable")
        self.seeds = seeds[order]
        self.seed_item = np.concatenate([np.full(len(r), n) for r, n in runs] or [np.zeros(0, int)])[order].astype(np.int64)
        self.seed_place = np.concatenate([np.arange(len(r)) for r, _ in runs] or [np.zeros(0, int)])[order].astype(np.int64)
        flat = np.concatenate([*self.items, [0]])
        begin = np.cumsum(self.sizes) - self.sizes
        self.keys = self.walk(flat, begin, begin, begin + self.sizes, np.arange(len(split)))

    def _runs(self, words: np.ndarray) -> np.ndarray:
        """A number for each three words in a row; 0 where one of them is in no item."""
        a, b, c = words[:-2], words[1:-1], words[2:]
        base = len(self.word_ids) + 1
        return np.where((a > 0) & (b > 0) & (c > 0), (a * base + b) * base + c, 0)

    def walk(self, words: np.ndarray, start: np.ndarray, first: np.ndarray, end: np.ndarray, item: np.ndarray) -> np.ndarray:
        """Words emitted at the item's sampled steps by every walk from ``start`` on; -1 outside ``words[first:end]``."""
        place = np.repeat(start[:, None], WALKS, 1)
        keys, sampled = np.zeros((len(start), WALKS, SAMPLED_STEPS), np.int64), self.sampled[item]
        for step in range(int(sampled.max(initial=-1)) + 1):
            inside = (place >= first[:, None]) & (place < end[:, None])
            word = np.where(inside, words[np.clip(place, 0, len(words) - 1)], -1)
            keys = np.where(sampled == step, word[:, :, None], keys)
            place = place + (((word + 2) * self.factors[step]) >> 61 & 1)  # never 0 times a factor, which would not move
        return keys

    def candidates(self, words: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Two rows: starts of windows in ``words``, and their items, that agree in at least one walk."""
        if len(words) < SEED_WORDS or not len(self.seeds):
            return np.zeros((2, 0), np.int64)
        runs = self._runs(words)
        at = np.flatnonzero(runs)
        low, high = (np.searchsorted(self.seeds, runs[at], side) for side in ("left", "right"))
        counts = high - low
        which = np.repeat(low, counts) + np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
        start, item = np.repeat(at, counts) - self.seed_place[which], self.seed_item[which]
        # With k edits a window still shares all but 3k of the item's runs, at starts that differ by k at most.
        spare = self.edits[item]
        line = item * (2 * len(words) + 1024) + start
        lines = np.sort(line)
        shared = np.searchsorted(lines, line + spare, "right") - np.searchsorted(lines, line - spare, "left")
        enough = shared >= self.sizes[item] - (SEED_WORDS - 1) - SEED_WORDS * spare
        windows = np.unique(np.stack([start[enough], item[enough]]), axis=1)
        found, firsts = [], np.concatenate([[0], ends[:-1] + SEED_WORDS])
        for part in range(0, windows.shape[1], 4096):
            start, item = windows[:, part:part + 4096]
            middle = np.clip(start + self.sizes[item] // 2, 0, len(words) - 1)
            text = np.searchsorted(ends, middle, "right").clip(max=len(ends) - 1)
            found.append((self.walk(words, start, firsts[text], ends[text], item) == self.keys[item]).all(2).any(1))
        return windows[:, np.concatenate(found)] if found else windows


def closest_span(item: np.ndarray, words: np.ndarray) -> tuple[int, int, int]:
    """Fewest edits between ``item`` and any stretch of ``words``, with the stretch's start and end."""
    def best_end(x: np.ndarray, y: np.ndarray, free_start: bool) -> tuple[int, int]:
        places = np.arange(len(y) + 1)
        row = np.zeros(len(y) + 1, np.int64) if free_start else places.copy()
        for n, word in enumerate(x, 1):
            step = np.minimum(row[1:] + 1, row[:-1] + (y != word))
            row = np.minimum.accumulate(np.concatenate([[n], step]) - places) + places
        return int(row.min()), int(row.argmin())

    edits, end = best_end(item, words, free_start=True)
    return edits, end - best_end(item[::-1], words[:end][::-1], free_start=False)[1], end


def matches(index: ItemIndex, texts: list[str]) -> Iterator[tuple[int, int, int, int, int]]:
    """``(text, item, start, words, edits)`` of the best place of each item in each text."""
    split = [np.array([index.word_ids[w] for w in words_of(t)], np.int64) for t in texts]
    gap = np.zeros(SEED_WORDS, np.int64)  # keeps runs of words from reaching into the next text
    words = np.concatenate([x for s in split for x in (s, gap)] or [gap])
    stops = np.cumsum([len(s) + SEED_WORDS for s in split])
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    seen: dict[tuple[int, int], int] = {}  # the last start that was verified
    for start, item in index.candidates(words, stops - SEED_WORDS).T if len(texts) else []:
        size = int(index.sizes[item])
        spare = allowed_edits(size)
        text = int(np.searchsorted(stops, max(int(start) + size // 2, 0), "right"))
        if text >= len(texts):
            continue
        if (text, int(item)) in best and best[text, int(item)][0] == 0 or start - seen.get((text, int(item)), -size) <= spare:
            continue
        seen[text, int(item)] = int(start)
        first = int(stops[text]) - SEED_WORDS - len(split[text])
        low = max(int(start) - spare - first, 0)  # reaches far enough for the starts that are skipped next
        edits, begin, end = closest_span(index.items[item], split[text][low:int(start) + size + 2 * spare - first])
        if edits <= spare and (edits, low + begin) < best.get((text, int(item)), (size, 0, 0))[:2]:
            best[text, int(item)] = (edits, low + begin, end - begin)
    for (text, item), (edits, begin, size) in sorted(best.items()):
        yield text, item, begin, size, edits


def find_items(docs: DataFrame, items: DataFrame, item_id: str = "item_id", item_text: str = "text") -> DataFrame:
    """``doc_id, item_id, start_word, n_words, edits`` for each document and item that it holds.

    At most a fifth of an item's words may be inserted, removed or replaced.  Of several places the one with the fewest
    edits is given, then the first.  Items with under five words say too little to tell a leak from ordinary text
    and are left out, as are null ones; null and empty documents hold none.  Items that repeat count once.
    """
    spark = docs.sparkSession
    ready(spark)
    wanted = stored(items.select(F.col(item_id).cast("long").alias("item_id"), F.col(item_text).cast("string").alias("text"))
                    .where("text is not null").distinct(), "items")
    blocks = wanted.count() // ITEMS_PER_BLOCK + 1
    texts = id_and_text(docs)

    def search(block: int) -> DataFrame:
        rows = wanted.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).orderBy("item_id", "text").collect()
        shared = spark.sparkContext.broadcast([(r.item_id, r.text) for r in rows])

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            index = ItemIndex(shared.value)
            for batch in batches:
                for at in range(0, batch.num_rows, 500):
                    part = batch.slice(at, 500)
                    found = list(matches(index, part.column("text").to_pylist()))
                    text, item, start, size, edits = (list(x) for x in zip(*found)) if found else ([],) * 5
                    yield pa.record_batch([part.column("doc_id").take(pa.array(text, pa.int64())),
                                           pa.array([index.ids[i] for i in item], pa.int64()),
                                           *(pa.array(x, pa.int64()) for x in (start, size, edits))],
                                          names=["doc_id", "item_id", "start_word", "n_words", "edits"])

        return texts.mapInArrow(run, FOUND)

    return reduce(DataFrame.unionByName, map(search, range(blocks)))
