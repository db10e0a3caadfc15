"""Vector and score expressions.

Factor vectors are ``ARRAY<FLOAT>`` (trained) or ``ARRAY<DOUBLE>`` (fixed).  The dot product is
unrolled for a known rank so it compiles into straight-line generated code instead of an
interpreted higher-order function; the sum runs left to right in double precision, the same
order the vectorised scorer in ``operators.recommend`` uses, so both give identical scores.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MAX_RATING = 5.0


def dot(x: Column | str, y: Column | str, rank: int) -> Column:
    """``sum(x[k] * y[k] for k < rank)`` in double precision."""
    x = F.col(x) if isinstance(x, str) else x
    y = F.col(y) if isinstance(y, str) else y
    total = None
    for k in range(rank):
        term = x[k].cast("double") * y[k].cast("double")
        total = term if total is None else total + term
    return total


def cap(score: Column | str, max_rating: float = MAX_RATING) -> Column:
    """Cap from above only.  Null and NaN stay null: ``least`` would turn them into the cap."""
    s = F.col(score) if isinstance(score, str) else score
    return F.when(s.isNotNull() & ~F.isnan(s), F.least(s, F.lit(max_rating)))
