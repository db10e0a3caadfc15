"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.session import ship_library, work_dir

CHARS_AT_ONCE = 1 << 20
_WORKER: dict = {}


def per_worker(name: str, key, build: Callable):
    """``build()`` once per Python worker process; later tasks of the worker reuse the value.

    One value is kept per ``name``: a new ``key`` replaces it, so caches of earlier jobs don't pile up.
    """
    if name not in _WORKER or _WORKER[name][0] != key:
        _WORKER.pop(name, None)
        _WORKER[name] = (key, build())
    return _WORKER[name][1]


def id_and_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The two columns ``doc_id`` and ``text``, a null text as the empty text."""
    return docs.select(F.col(id_col).cast("long").alias("doc_id"),
                       F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` below the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost executor costs only its
    running tasks and no step is computed twice.
    """
    spark = df.sparkSession
    path = work_dir(spark, "text", name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def read_file(path: str) -> bytes:
    with open(path, "rb") as f:
        return f.read()


def ready(spark: SparkSession) -> None:
    """Make the package importable on executors before Python functions are sent there."""
    ship_library(spark)


def texts_in_parts(column: pa.Array) -> Iterator[list[str]]:
    """The texts of a column in lists of about ``CHARS_AT_ONCE`` characters."""
    texts, size = [], 0
    for value in column:
        texts.append(value.as_py())
        size += len(texts[-1])
        if size >= CHARS_AT_ONCE:
            yield texts
            texts, size = [], 0
    if texts:
        yield texts


class WordTable(dict):
    """A value per word, computed for many new words at once, with a bound on the words that are kept.

    The table maps a word to its place in ``values_at``, so a single look-up both finds a known word and notes a new one.
    It starts again from ``seed`` when it holds ``limit`` more words, or words of ``CHARS_PER_WORD`` times as many characters.
    """

    CHARS_PER_WORD = 32

    def __init__(self, compute: Callable[[list[str]], list], limit: int, seed: dict | None = None):
        super().__init__()
        self.compute, self.limit, self.seed = compute, limit, seed or {}
        self._restart()

    def _restart(self) -> None:
        self.clear()
        self.update(zip(self.seed, range(len(self.seed))))
        self.values_at, self.new, self.chars = list(self.seed.values()), [], 0

    def __missing__(self, word: str) -> int:
        place = self[word] = len(self)
        self.new.append(word)
        return place

    def values_of(self, texts: list[list[str]]) -> list[map]:
        """The values of the words of each text, in order."""
        if len(self) > self.limit + len(self.seed) or self.chars > self.limit * self.CHARS_PER_WORD:
            self._restart()
        places = [list(map(self.__getitem__, text)) for text in texts]
        self.chars += sum(map(len, self.new))
        self.values_at += self.compute(self.new)
        self.new = []
        return [map(self.values_at.__getitem__, text) for text in places]


class BoundedCache(dict):
    """A dictionary that computes missing values and starts again from ``seed`` when it is full.

    ``map(cache.__getitem__, keys)`` stays in C for the keys that are present, which is what makes
    word-by-word encoding cheap.
    """

    def __init__(self, compute: Callable, limit: int, seed: dict | None = None):
        super().__init__(seed or {})
        self.compute, self.limit, self.seed = compute, limit, seed or {}

    def __missing__(self, key):
        if len(self) >= self.limit + len(self.seed):
            self.clear()
            self.update(self.seed)
        value = self[key] = self.compute(key)
        return value
