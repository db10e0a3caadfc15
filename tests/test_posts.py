"""Posted rating messages and retrain requests with malformed bodies."""

import pytest

from cinerank.sources import posts

# Made-up message bodies for the test.
BODIES = [
    (1, '{"movieId": 12, "rating": 4}', True, 12, 4.0),
    (2, '{"movieId": "12", "rating": "4.5"}', True, 12, 4.5),
    (3, '{"rating": 3}', False, None, 3.0),
    (4, '{"movieId": 12.5, "rating": 3}', False, None, 3.0),
    (5, '{"movieId": 12, "rating": NaN}', False, 12, None),
    (6, '{"movieId": 12, "rating": Infinity}', False, 12, None),
    (7, '{"movieId": 12, "rating": 2, "client": "tv"}', True, 12, 2.0),
    (8, '{"movieId": 12, "rating": 4.5', False, None, None),
    (9, 'rating=4', False, None, None),
    (10, '', False, None, None),
    (11, '{"movieId": 1, "rating": 3, "movieId": 7}', True, 7, 3.0),
    (12, '{"movieId": 12, "rating": null}', False, 12, None),
    (13, '{"movieId": 9, "rating": -1}', True, 9, -1.0),
    (14, "{'movieId': 9, 'rating': 1}", False, None, None),
    (15, '{"movieId": 9, "rating": 1} thanks', False, None, None),
    (16, '{"movieId": 9, "rating": 1} {"movieId": 8, "rating": 2}', False, None, None),
    (17, '{"movieId": 9, "rating": 1}, {"movieId": 8, "rating": 2}', False, None, None),
    (18, '{"movieId": 9, "rating": 1}] x', False, None, None),
    (19, '[{"movieId": 9, "rating": 1}]', False, None, None),
    (20, '5', False, None, None),
    (21, 'null', False, None, None),
    (22, ' {"movieId": 9, "rating": 1, "more": {"a": [1, 2]}}\n', True, 9, 1.0),
    (23, None, False, None, None),
    (24, '{}', False, None, None),
    (25, '{"movieId": 12345678.0, "rating": 4}', True, 12345678, 4.0),
    (26, '{"movieId": 9007199254740993.0, "rating": 4}', True, 9007199254740993, 4.0),
    (27, '{"movieId": 12345678.5, "rating": 4}', False, None, 4.0),
    (28, '{"movieId": 1e30, "rating": 4}', False, None, 4.0),
    (29, '{"movieId": 1, "rating": 2}, {"end_mark": "1"}] junk', False, None, None),
]


@pytest.fixture()
def messages(spark):
    rows = [(pid, 100 + pid, body, None, None) for pid, body, *_ in BODIES]
    return spark.createDataFrame(rows, "post_id bigint, user_id bigint, body string, sent_at timestamp, received_at timestamp")


def test_verdicts_and_values(messages):
    got = {r["post_id"]: r for r in posts.parse_post_bodies(messages).collect()}
    for pid, _, ok, movie, rating in BODIES:
        assert got[pid]["accepted"] is ok, pid
        assert got[pid]["movie_id"] == movie, pid
        assert got[pid]["rating"] == rating, pid
        assert (got[pid]["reason"] is None) == ok, pid


def test_redeliveries_count_once(spark, messages):
    doubled = messages.unionByName(messages)
    assert posts.accepted_posts(doubled).count() == sum(1 for b in BODIES if b[2])
    assert posts.rejected_posts(doubled).count() == sum(1 for b in BODIES if not b[2])


REQUESTS = [
    (1, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.16}', True),
    (2, '{"rank": "8", "seed": 5, "num_iterations": 10, "reg": 0.16}', False),
    (3, '{"rank": 0, "seed": 5, "num_iterations": 10, "reg": 0.16}', False),
    (4, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": -0.1}', False),
    (5, '{"rank": 8, "seed": 1099511627783, "num_iterations": 10, "reg": 0}', True),
    (6, '{"rank": 8, "seed": 5, "num_iterations": 10}', False),
    (7, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.1, "note": "x"}', True),
    (8, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.', False),
    (9, '{"rank": 8, "seed": 99999999999999999999, "num_iterations": 10, "reg": 0.1}', False),
    (10, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.1} please', False),
    (11, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.1}] x', False),
    (12, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.1, "rank": 9}', False),
    (13, None, False),
    (14, '{"rank": 8, "seed": 5, "num_iterations": 10, "reg": 0.1}, "end"] junk', False),
]


def test_retrain_requests(spark):
    df = spark.createDataFrame([(i, b, None) for i, b, _ in REQUESTS] + [(1, REQUESTS[0][1], None)],
                               "request_id bigint, body string, requested_at timestamp")
    got = {r["request_id"]: r for r in posts.parse_retrain_requests(df).collect()}
    assert len(got) == len(REQUESTS)
    for rid, _, ok in REQUESTS:
        assert got[rid]["valid"] is ok, rid
        assert (got[rid]["rank"] is None) != ok
    assert got[5]["seed"] == 1099511627783
