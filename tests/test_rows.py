"""Ratings that a caller hands over as triples."""

import pytest

from cinerank.sources.rows import ratings_from_rows

TRIPLES = [(1, 10, 4), (1, 10, 4), (2, 2 ** 40, None), (3, -5, 0.5)]
STORED = [(1, 10, 4.0), (1, 10, 4.0), (2, 2 ** 40, None), (3, -5, 0.5)]


@pytest.mark.parametrize("chunk_rows", [1, 3, 100])
def test_rows_of_the_driver_arrive_in_chunks(spark, scratch, chunk_rows):
    stored = ratings_from_rows(spark, iter(TRIPLES), scratch + "/rows", chunk_rows)
    assert stored.dtypes == [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double")]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(STORED, key=str)


def test_rows_in_an_rdd_do_not_pass_through_the_driver(spark, scratch, monkeypatch):
    rdd = spark.sparkContext.parallelize(TRIPLES, 3)
    monkeypatch.setattr(type(rdd), "collect", lambda _: pytest.fail("rows were collected"))
    monkeypatch.setattr(type(rdd), "toLocalIterator", lambda *_: pytest.fail("rows were collected"))
    stored = ratings_from_rows(spark, rdd, scratch + "/rows")
    assert stored.dtypes == [("user_id", "bigint"), ("movie_id", "bigint"), ("rating", "double")]
    assert sorted(map(tuple, stored.collect()), key=str) == sorted(STORED, key=str)
