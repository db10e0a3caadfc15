"""The package reaches the Python workers however many jobs ask for it at once."""

from concurrent.futures import ThreadPoolExecutor

from cinerank import session


def test_jobs_side_by_side_can_all_ship_the_library(spark, monkeypatch):
    for _ in range(2):  # the second time, the application has the package already, but nobody remembers
        monkeypatch.setattr(session, "_SHIPPED", set())
        with ThreadPoolExecutor(4) as pool:
            list(pool.map(lambda _: session.ship_library(spark), range(4)))
    assert session._SHIPPED == {spark.sparkContext.applicationId}
