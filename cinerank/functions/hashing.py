"""Keyed hashing: repeatable pseudo-random numbers that depend only on the row's keys.

``randn(seed)`` and ``randomSplit`` depend on how rows are partitioned, so a re-run on another
cluster, or a retried task after an executor is lost, would draw different numbers.  Hashing the
keys instead makes noise and train/holdout splits a pure function of ``(tag, a, b)``.

``keyed_hash(tag, a, b)`` is the integer value of the first 8 hex digits of the MD5 of the text
``'tag:a:b'`` (ids written in decimal), so it lies in ``[0, 2**32)``.
"""

from __future__ import annotations

import hashlib
import math

import numpy as np

from pyspark.sql import Column
from pyspark.sql import functions as F

TWO_32 = 4294967296.0


def _col(value) -> Column:
    return value if isinstance(value, Column) else F.lit(value)


def keyed_hash(tag, a, b) -> Column:
    """First 32 bits of ``md5('tag:a:b')`` as a non-negative BIGINT."""
    text = F.concat_ws(":", _col(tag).cast("string"), _col(a).cast("string"), _col(b).cast("string"))
    return F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("bigint")


def keyed_uniform(tag, a, b) -> Column:
    """A number in the open interval (0, 1): ``(keyed_hash + 0.5) / 2**32``."""
    return (keyed_hash(tag, a, b) + F.lit(0.5)) / F.lit(TWO_32)


def keyed_gauss(a, b, seed: int = 5) -> Column:
    """A standard normal draw per key pair by the Box-Muller transform over two keyed uniforms."""
    v1 = keyed_uniform(f"n1:{seed}", a, b)
    v2 = keyed_uniform(f"n2:{seed}", a, b)
    return F.sqrt(F.lit(-2.0) * F.log(v1)) * F.cos(F.lit(2.0 * math.pi) * v2)


def max_abs_gauss() -> float:
    """Largest possible ``|keyed_gauss|``: the smallest uniform is ``0.5 / 2**32``."""
    return math.sqrt(-2.0 * math.log(0.5 / TWO_32)) * (1.0 + 1e-12)


def keyed_uniform_array(tag: str, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """``keyed_uniform`` for integer arrays inside a vectorised task (same values as the column)."""
    prefix, md5 = tag.encode(), hashlib.md5
    digests = b"".join([md5(b"%b:%d:%d" % (prefix, x, y)).digest() for x, y in zip(a.tolist(), b.tolist())])
    return (np.frombuffer(digests, ">u4")[::4] + 0.5) / TWO_32


def keyed_gauss_array(a: np.ndarray, b: np.ndarray, seed: int = 5, least: np.ndarray | None = None) -> np.ndarray:
    """``keyed_gauss`` for integer arrays inside a vectorised task.

    The first hash bounds a draw.  Where it can't reach ``least``, the second is spared and the result is -inf.
    """
    radius = np.sqrt(-2.0 * np.log(keyed_uniform_array(f"n1:{seed}", a, b)))
    needed = np.ones(len(a), bool) if least is None else radius * (1 + 1e-12) >= least
    draws = np.full(len(a), -np.inf)
    draws[needed] = radius[needed] * np.cos(2.0 * math.pi * keyed_uniform_array(f"n2:{seed}", a[needed], b[needed]))
    return draws
