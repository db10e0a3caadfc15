"""Phrases that occur often, and how strongly their words belong together.

Mining goes by shards, each a stretch of texts that fits in one task's memory.  A phrase with ``support`` occurrences in
the corpus reaches its share of them in at least one shard, so every shard lists all phrases that reach the support
lowered to its share of the text.  The lists are united: a phrase's counts, with the most that silent shards can hide,
bound its true count from above.  What can still reach ``support`` is then counted in all texts.

The first count names phrases by 64-bit fingerprints, and the second finds them by a bit table of fixed size.  Both can
only let too many phrases through, never too few; the words themselves decide in the end.  With over ``support`` shards the
lowered support is one, and the first count is complete by itself.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import ready, stored, texts_in_parts

SHARD_CHARS = 1 << 24
TABLE_BITS = 1 << 26  # 8 MB, however many phrases there are
SKIP, GAP = 0, 1  # numbers of the empty word and of the end of a piece
_ENDS = b".,;:!?\n\x0b\x0c\r"
_PLAIN = bytes.maketrans(bytes(range(65, 91)) + b"\t" + _ENDS, bytes(range(97, 123)) + b" " + b"\n" * len(_ENDS))
_FACTOR = np.uint64(0x9E3779B97F4A7C15)


class _WordNumbers(dict):
    """Numbers words in the order in which they come."""

    def __missing__(self, word: bytes) -> int:
        number = self[word] = len(self)
        return number


class _Shard:
    """The words of one group's texts, as numbers."""

    def __init__(self, group: str):
        self.group, self.numbers, self.parts = group, _WordNumbers({b"": SKIP, b"\n": GAP}), []

    def add(self, texts: list[str]) -> None:
        tokens = "\n".join([*texts, ""]).encode().translate(_PLAIN).replace(b"\n", b" \n ").split(b" ")
        numbers = np.fromiter(map(self.numbers.__getitem__, tokens), np.int32, len(tokens))
        self.parts.append(numbers[numbers != SKIP])

    def phrases(self, max_words: int, keep: Callable) -> Iterator[tuple]:
        """``words before, last word, count, fingerprint`` of all phrases that ``keep(fingerprint, count)`` lets through.

        One tuple of arrays per length.  ``words before`` points into the arrays of the length before.  A phrase is
        looked at only where both phrases that are a word shorter got through.
        """
        words = np.concatenate(self.parts)
        seed = xxhash.xxh64_intdigest(self.group.encode())
        marks = np.fromiter((xxhash.xxh64_intdigest(w, seed) for w in self.numbers), np.uint64, len(self.numbers))
        codes, before, last, prints = words, np.zeros(len(marks), np.int64), np.arange(len(marks)), marks
        counts = np.bincount(words, minlength=len(marks))
        counts[:GAP + 1] = 0
        for length in range(1, max_words + 1):
            if length > 1:
                open_here = np.flatnonzero((places[:-1] >= 0) & (places[1:] >= 0))
                pairs = places[open_here].astype(np.int64) << 32 | words[open_here + length - 1]
                codes, found = pd.factorize(pairs)
                before, last = found >> 32, found & 0xFFFFFFFF
                prints = (prints[before] ^ (prints[before] >> np.uint64(29))) * _FACTOR + marks[last]
                counts = np.bincount(codes, minlength=len(found))
            through = (counts > 0) & keep(prints, counts)
            renumbered = np.where(through, np.cumsum(through) - 1, -1)
            if length == 1:
                places = renumbered[codes]
            else:
                places = np.full(len(places) - 1, -1)
                places[open_here] = renumbered[codes]
            before, last, prints, counts = before[through], last[through], prints[through], counts[through]
            yield before, last, counts, prints
            if not len(counts):
                return


def _shards(batches: Iterator[pa.RecordBatch], chars: int) -> Iterator[tuple[int, list[_Shard]]]:
    """The task's texts in shards of about ``chars`` characters: their size, and the words of each group."""
    shards, size = {}, 0
    for batch in batches:
        table = pa.Table.from_batches([batch])
        for group in table["group"].unique().to_pylist():
            shard = shards.setdefault(group, _Shard(group))
            own = table.filter(pa.compute.equal(table["group"], group))["text"]
            for texts in texts_in_parts(own):
                shard.add(texts)
                size += sum(map(len, texts))
        if size >= chars:
            yield size, list(shards.values())
            shards, size = {}, 0
    if shards:
        yield size, list(shards.values())


def _mine(total_chars: int, support: int, max_words: int, shard_chars: int) -> Callable:
    """Fingerprints of each shard's frequent phrases, with their counts beyond what a shard may hide; a null stands for that."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for size, shards in _shards(batches, shard_chars):
            hidden = max(-(-support * size // max(total_chars, 1)) - 1, 0)
            yield pa.RecordBatch.from_arrays([pa.array([None], pa.int64()), pa.array([hidden], pa.int64())], ["mark", "count"])
            for shard in shards:
                for *_, counts, prints in shard.phrases(max_words, lambda _, counts: counts > hidden):
                    yield pa.RecordBatch.from_arrays([pa.array(prints.view(np.int64)), pa.array(counts - hidden)], ["mark", "count"])

    return run


def _count(table: bytes, max_words: int, shard_chars: int) -> Callable:
    """Every phrase whose fingerprint is in the bit table, with its count in a shard; no words stand for all of them."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bits = np.frombuffer(table, np.uint8)

        def known(prints: np.ndarray, _) -> np.ndarray:
            place = prints & np.uint64(TABLE_BITS - 1)
            return (bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1).astype(bool)

        for _, shards in _shards(batches, shard_chars):
            for shard in shards:
                words, phrases = list(shard.numbers), []
                n_words = sum(int((part != GAP).sum()) for part in shard.parts)
                found = [("", 0, n_words)]
                for length, (before, last, counts, _) in enumerate(shard.phrases(max_words, known), 1):
                    ends = [words[w].decode() for w in last.tolist()]
                    phrases = ends if length == 1 else [f"{phrases[b]} {end}" for b, end in zip(before.tolist(), ends)]
                    found += zip(phrases, [length] * len(phrases), counts.tolist())
                names, lengths, counts = zip(*found)
                yield pa.RecordBatch.from_arrays(
                    [pa.array([shard.group] * len(found)), pa.array(names), pa.array(lengths, pa.int32()), pa.array(counts, pa.int64())],
                    ["group", "phrase", "n_words", "count"])

    return run


def _bit_table(marks: DataFrame) -> bytes:
    """A bit for every fingerprint, as the bytes of a table of ``TABLE_BITS`` bits."""
    places = marks.select(F.col("mark").bitwiseAND(TABLE_BITS - 1).alias("place"))
    cells = (places.groupBy(F.shiftright("place", 5).alias("cell"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(place & 31 as int)))").alias("bits")).toPandas())
    table = np.zeros(TABLE_BITS // 32, "<u4")
    table[cells["cell"].to_numpy(np.int64)] = cells["bits"].to_numpy(np.int64)
    return table.tobytes()


def frequent_phrases(docs: DataFrame, support: int, max_words: int = 5, group_col: str = "lang", text_col: str = "text",
                     no_group: str = "und", shard_chars: int = SHARD_CHARS) -> DataFrame:
    """``group, phrase, n_words, count`` of all phrases with at least ``support`` occurrences in their group's texts.

    Letters A-Z count as small.  Phrases have 1 to ``max_words`` words and don't reach across ``.,;:!?`` or a line's end;
    overlapping occurrences all count.  A phrase of no words stands for the group's number of words, whatever the support.
    Rows without a group belong to ``no_group``, null texts are empty, and repeated rows count as often as they occur.
    """
    ready(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(group_col).cast("string"), F.lit(no_group)).alias("group"),
                        F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    total = texts.agg(F.sum(F.length("text"))).first()[0] or 0
    marks = stored(texts.mapInArrow(_mine(total, support, max_words, shard_chars), "mark bigint, count bigint")
                   .groupBy("mark").agg(F.sum("count").alias("count")), "phrase_marks")
    hidden = marks.where("mark is null").agg(F.sum("count")).first()[0] or 0
    table = _bit_table(marks.where(F.col("mark").isNotNull() & (F.col("count") + hidden >= support)))
    counted = (texts.mapInArrow(_count(table, max_words, shard_chars), "group string, phrase string, n_words int, count bigint")
               .groupBy("group", "phrase", "n_words").agg(F.sum("count").alias("count")))
    return stored(counted.where((F.col("count") >= support) | (F.col("n_words") == 0)), "phrases")


def collocations(phrases: DataFrame, top: int) -> DataFrame:
    """The ``top`` phrases of each group whose words belong together most: ``group, rank, phrase, a, l, r, n, score``.

    ``phrases`` is what :func:`frequent_phrases` returns.  Cut in two, a phrase with ``a`` occurrences has parts with ``l``
    and ``r``, and scores ``1000 * a * n / (l * r)``, rounded down, among ``n`` words; its weakest cut counts.  A phrase that
    occurs only within a longer one is left out.  Ties rank by ``a``, then by the phrase's bytes.
    """
    words, cut = F.split("phrase", " "), F.col("cut")
    counts = phrases.where("n_words > 0")
    longer = counts.where("n_words > 2").select("group", "count", "n_words", words.alias("words"))
    inside = longer.select("group", "count", F.explode(F.array(*[
        F.array_join(F.slice("words", start, F.col("n_words") - 1), " ") for start in (1, 2)])).alias("phrase"))
    whole = counts.where("n_words > 1").join(inside, ["group", "phrase", "count"], "left_anti")
    cuts = whole.select("group", "phrase", F.col("count").alias("a"), words.alias("words"),
                        F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)).alias("cut"))
    cuts = cuts.select("group", "phrase", "a", "cut", F.array_join(F.slice("words", F.lit(1), cut), " ").alias("left"),
                       F.array_join(F.slice("words", cut + 1, F.size("words")), " ").alias("right"))
    left = counts.select("group", F.col("phrase").alias("left"), F.col("count").alias("l"))
    right = counts.select("group", F.col("phrase").alias("right"), F.col("count").alias("r"))
    sizes = phrases.where("n_words = 0").select("group", F.col("count").alias("n"))
    exact = "cast({} as decimal(19, 0))".format
    score = F.expr(f"cast(1000 as decimal(4, 0)) * ({exact('a')} * {exact('n')}) div ({exact('l')} * {exact('r')})")
    scored = (cuts.join(left, ["group", "left"]).join(right, ["group", "right"]).join(sizes, "group")
              .withColumn("score", score).groupBy("group", "phrase", "a", "n")
              .agg(F.min(F.struct("score", "cut", "l", "r")).alias("weakest")))
    best_first = Window.partitionBy("group").orderBy(F.col("weakest.score").desc(), F.col("a").desc(), "phrase")
    return (scored.withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= top)
            .select("group", F.col("rank").cast("long").alias("rank"), "phrase", "a", "weakest.l", "weakest.r", "n", "weakest.score"))
