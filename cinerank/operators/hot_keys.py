"""Equi-joins in which a few keys hold a large share of the rows, such as a blockbuster's ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MAX_HOT_KEYS = 100
SPREAD = 16  # places per shuffle partition over which a hot key's rows are dealt


def fits_broadcast(table: DataFrame) -> bool:
    """Whether the optimizer takes ``table`` for small enough to broadcast it by itself."""
    session = table.sparkSession
    limit = session._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()
    return table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= limit


def join_hot_keys(rows: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """``rows.join(table, key)``, with no task burdened by a key that many of ``rows`` share.

    ``table`` has few rows per key.  Unless it is broadcast, the ``MAX_HOT_KEYS`` most frequent keys of ``rows`` are looked up
    first; their rows are dealt over many places, and so are copies of their rows in ``table``.
    """
    if fits_broadcast(table):
        return rows.join(table, key)
    counts = rows.where(F.col(key).isNotNull()).groupBy(key).count()
    hot = F.col(key).isin([row[0] for row in counts.orderBy(F.col("count").desc()).limit(MAX_HOT_KEYS).collect()])
    places = SPREAD * int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = rows.withColumn("_place", F.when(hot, F.pmod(F.xxhash64(*rows.columns), F.lit(places))).otherwise(F.lit(0)))
    copies = table.withColumn("_place", F.explode(F.when(hot, F.sequence(F.lit(0), F.lit(places - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(copies.withColumn("_place", F.col("_place").cast("bigint")), [key, "_place"]).drop("_place")
