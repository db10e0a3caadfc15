"""Runs: stretches where a text repeats the same words over and over, and the text with a single copy of each.

The search goes by octaves of periods.  Within a run every word stood at most a period before, so only stretches of such
words are looked at; ordinary prose has none.  For an octave with periods below ``span`` a stretch is dealt into tiles that
overlap by ``span``, and a long document's tiles go to many tasks.  In a tile every ``span``-th place is a boundary.  Z-functions
to its right and left tell for all periods at once how far the repetition around it reaches.  A run that crosses several
boundaries comes out in pieces that overlap by a period or more; they are put together per document and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.llm.common import id_and_text, ready, stored

MIN_REPEATS = 4  # a run is at least so many periods long; the search needs three
MIN_WORDS = 6
TILE_WORDS = 4096
WORDS_AT_ONCE = 1 << 20
_SCANNED = pa.schema([("row", pa.int64()), ("doc_id", pa.int64()), ("text", pa.string()), ("repeats", pa.bool_()),
                      ("span", pa.int64()), ("first", pa.int64()), ("words", pa.list_(pa.int32()))])
_PIECES = pa.schema([("row", pa.int64()), ("period", pa.int64()), ("start", pa.int64()), ("end", pa.int64())])


def _tiles(words: list[bytes]) -> Iterator[tuple[int, int, np.ndarray]]:
    """``span, place of the first word, words as numbers`` of all tiles that may hold part of a run."""
    last, numbers, gaps = {}, {}, []
    for place, word in enumerate(words):
        gaps.append(place - last.get(word, -len(words)))
        last[word] = place
    gaps, span, codes = np.array(gaps), 2, None
    while span // 2 * MIN_REPEATS <= len(words):
        far = np.r_[-1, np.flatnonzero(gaps >= span), len(words)]
        for i in np.flatnonzero(np.diff(far) > (MIN_REPEATS - 1) * (span // 2)):
            if codes is None:
                codes = np.array([numbers.setdefault(word, len(numbers)) for word in words], np.int32)
            block = max(TILE_WORDS, 4 * span)
            begin = -(-max(int(far[i]) + 2 - span, 0) // span) * span
            for first in range(begin, int(far[i + 1]), block):
                start = max(first - span, 0)
                yield span, start, codes[start:min(first + block, int(far[i + 1])) + 2 * span]
        span *= 2


def _scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Every document's words joined by single spaces, and its tiles as rows of their own."""
    for batch in batches:
        rows, size = [], 0
        for row, doc_id, text in zip(*(batch[name] for name in ("row", "doc_id", "text"))):
            words, repeats = text.as_py().encode().split(), False
            for span, first, codes in _tiles(words):
                repeats = True
                rows.append((row.as_py(), None, None, None, span, first, codes))
                size += len(codes)
                if size >= WORDS_AT_ONCE:
                    yield _batch(rows, _SCANNED)
                    rows, size = [], 0
            rows.append((row.as_py(), doc_id.as_py(), b" ".join(words).decode(), repeats, None, None, None))
            size += len(words)
            if size >= WORDS_AT_ONCE:
                yield _batch(rows, _SCANNED)
                rows, size = [], 0
        if rows:
            yield _batch(rows, _SCANNED)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(column, field.type) for column, field in zip(zip(*rows), schema)], schema=schema)


def _z_function(text: list[int]) -> list[int]:
    """For every place, how many words from there on equal those from the start on."""
    n = len(text)
    z, left, right = [n] + [0] * (n - 1), 0, 0
    for i in range(1, n):
        k = min(right - i, z[i - left]) if i < right else 0
        if i + k >= right:
            while i + k < n and text[k] == text[i + k]:
                k += 1
            left, right = i, i + k
        z[i] = k
    return z


def _pieces_at(words: list[int], at: int, span: int) -> Iterator[tuple[int, int, int]]:
    """``period, start, end`` of repetitions around the boundary before word ``at``, for periods from ``span / 2`` to ``span``."""
    behind, ahead = words[max(at - span, 0):at][::-1], words[at:at + 2 * span]
    right = [*_z_function(ahead), 0]
    near = words[at:at + span][::-1]
    left = _z_function([*behind, -1, *near, *behind])
    shorter = []  # smallest periods of what repeats from the boundary on; there are few
    for period in range(1, min(span, len(ahead) + 1)):
        if period < span // 2 and right[period] < period:
            continue
        after = right[period]
        before = left[len(behind) + 1 + len(near) - period] if behind and period <= len(near) else 0
        if any(period % part == 0 and right[part] >= period - part for part in shorter):
            continue
        if after >= period:
            shorter.append(period)
        if period >= span // 2 and before + after >= period:
            yield period, at - before, at + period + after


def _joined(pieces: list[tuple[int, int, int]]) -> Iterator[tuple[int, int, int]]:
    """Pieces of one period put together where they share a period or more."""
    current = None
    for period, start, end in sorted(pieces):
        if current and current[0] == period and start <= current[2] - period:
            current = (period, current[1], max(end, current[2]))
        else:
            if current:
                yield current
            current = (period, start, end)
    if current:
        yield current


def _solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = []
        for row, span, first, words in zip(*(batch[name] for name in ("row", "span", "first", "words"))):
            row, span, first, words = row.as_py(), span.as_py(), first.as_py(), words.as_py()
            pieces = [piece for at in range(-first % span, len(words), span) for piece in _pieces_at(words, at, span)]
            found += [(row, period, first + start, first + end) for period, start, end in _joined(pieces)]
        if found:
            yield _batch(found, _PIECES)


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The texts without the words that repeat a run's first period."""
    for batch in batches:
        kept = []
        for text, runs in zip(batch["text"], batch["runs"]):
            words = text.as_py().split(" ")
            change = np.zeros(len(words) + 1, np.int64)
            for run in runs.as_py() or []:
                change[run["start"] + run["period"]] += 1
                change[run["start"] + run["length"]] -= 1
            kept.append(" ".join([words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)]))
        yield pa.RecordBatch.from_arrays([batch["doc_id"], batch["runs"], pa.array(kept, pa.string())], ["doc_id", "runs", "collapsed"])


def collapse_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``doc_id, runs, collapsed`` for every row: its runs, and its words with one period left of each run.

    Words are separated by ASCII white space.  A run has a smallest period of ``q`` words, at least ``MIN_WORDS`` words and
    ``MIN_REPEATS`` periods, and can't be extended.  ``runs`` are structs of ``start`` (word number from 0), ``period`` and
    ``length``, in this order; a text without any, such as a null or empty one, has an empty list.
    """
    spark = docs.sparkSession
    ready(spark)
    keyed = id_and_text(docs, id_col, text_col).withColumn("row", F.monotonically_increasing_id())
    scanned = stored(keyed.mapInArrow(_scan, "row long, doc_id long, text string, repeats boolean, span long, first long, words array<int>"),
                     "run_tiles")
    # Tiles are small but take long, so their number of tasks must not follow from their bytes.
    tiles = (scanned.where("words is not null").select("row", "span", "first", "words")
             .repartition(int(spark.conf.get("spark.sql.shuffle.partitions")), "row", "span", "first"))
    along = Window.partitionBy("row", "period").orderBy("start")
    reached = F.max("end").over(along.rowsBetween(Window.unboundedPreceding, -1))
    pieces = tiles.mapInArrow(_solve, "row long, period long, start long, end long").withColumn(
        "opens", F.coalesce((F.col("start") > reached - F.col("period")).cast("int"), F.lit(1)))
    runs = (pieces.withColumn("run", F.sum("opens").over(along)).groupBy("row", "period", "run")
            .agg(F.min("start").alias("start"), (F.max("end") - F.min("start")).alias("length"))
            .where(F.col("length") >= F.greatest(F.lit(MIN_WORDS), MIN_REPEATS * F.col("period")))
            .groupBy("row").agg(F.sort_array(F.collect_list(F.struct("start", "period", "length"))).alias("runs")))
    texts, form = scanned.where("words is null"), "array<struct<start: long, period: long, length: long>>"
    none = F.array().cast(form)
    repeating = (texts.where("repeats").join(runs, "row", "left").select("doc_id", F.coalesce("runs", none).alias("runs"), "text")
                 .mapInArrow(_collapse, f"doc_id long, runs {form}, collapsed string"))
    return texts.where("not repeats").select("doc_id", none.alias("runs"), F.col("text").alias("collapsed")).unionByName(repeating)
