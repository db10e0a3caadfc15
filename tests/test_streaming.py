"""Streams over posted ratings equal their batch counterparts, across micro-batches and restarts."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from cinerank.operators.stats import item_rating_stats
from cinerank.sources import posts
from cinerank.streaming import ingest, item_stats

SCHEMA = "post_id bigint, user_id bigint, body string, sent_at timestamp, received_at timestamp"


def _posts(start, stop, redeliver=()):
    # Made-up messages for the test; every 9th body is malformed.
    rows = []
    for pid in list(range(start, stop)) + list(redeliver):
        body = '{"movieId": %d, "rating": %d}' % (pid % 6, pid % 5) if pid % 9 else '{"movieId": 3, "rating":'
        rows.append((pid, pid % 4, body, None, None))
    return rows


def _write(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, name))


@pytest.fixture()
def feed(spark, scratch):
    folder = os.path.join(scratch, "posts")
    _write(spark, folder, "part1", _posts(0, 30))
    _write(spark, folder, "part2", _posts(30, 60, redeliver=[3, 4]))
    return folder


def _add_more(spark, folder):
    _write(spark, folder, "part3", _posts(60, 90, redeliver=[5, 40]))


def _files(folder):
    return os.path.join(folder, "*")


def _all_posts(spark, folder):
    return spark.read.schema(SCHEMA).parquet(os.path.join(folder, "*"))


def test_ingest_is_exactly_once_across_restarts(spark, feed, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    ingest.run_ingest(spark, _files(feed), sink, ck, max_files_per_trigger=1)
    _add_more(spark, feed)
    ingest.run_ingest(spark, _files(feed), sink, ck, max_files_per_trigger=1)
    got = sorted(tuple(r) for r in ingest.read_ingested(spark, sink).collect())
    want = sorted(tuple(r) for r in posts.accepted_posts(_all_posts(spark, feed)).collect())
    assert got == want
    rejects = ingest.read_rejects(spark, sink)
    assert rejects.count() == posts.rejected_posts(_all_posts(spark, feed)).count()
    assert rejects.where("reason is null").count() == 0


def test_item_stats_stream_equals_batch(spark, feed, scratch):
    base = spark.createDataFrame([(1, 0, 4.0), (2, 1, None), (2, 7, 2.0)], "user_id bigint, movie_id bigint, rating double")
    totals, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    item_stats.run_item_stats(spark, _files(feed), totals, ck, max_files_per_trigger=1)
    _add_more(spark, feed)
    item_stats.run_item_stats(spark, _files(feed), totals, ck, max_files_per_trigger=1)
    got = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in
           item_stats.current_item_stats(spark, base, totals).collect()}
    both = base.unionByName(posts.posts_as_ratings(_all_posts(spark, feed)))
    want = {r["movie_id"]: (r["n_ratings"], r["avg_rating"]) for r in item_rating_stats(both).collect()}
    assert got.keys() == want.keys()
    for m in want:
        assert got[m][0] == want[m][0] and np.isclose(got[m][1], want[m][1])


def test_ingest_keeps_no_stream_state_and_drops_old_redeliveries(spark, scratch):
    feed, sink, ck = (os.path.join(scratch, name) for name in ("posts", "sink", "ck"))
    for n in range(10):  # each batch brings back the very first messages
        _write(spark, feed, f"part{n}", _posts(10 * n, 10 * n + 10, redeliver=[0, 1, 2]))
        ingest.run_ingest(spark, _files(feed), sink, ck)
    assert not os.path.exists(os.path.join(ck, "state"))
    got = [r.post_id for r in ingest.read_ingested(spark, sink).collect()]
    assert sorted(got) == [n for n in range(100) if n % 9]
    assert ingest.read_rejects(spark, sink).count() == 12


def test_replayed_ingest_batch_replaces_its_own_output(spark, feed, scratch):
    sink, ck = os.path.join(scratch, "sink"), os.path.join(scratch, "ck")
    ingest.run_ingest(spark, _files(feed), sink, ck, max_files_per_trigger=1)
    before = sorted(tuple(r) for r in ingest.read_ingested(spark, sink).collect())
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    for name in (str(last), f".{last}.crc"):  # forget that the last batch finished
        if os.path.exists(os.path.join(commits, name)):
            os.remove(os.path.join(commits, name))
    ingest.run_ingest(spark, _files(feed), sink, ck, max_files_per_trigger=1)
    assert sorted(tuple(r) for r in ingest.read_ingested(spark, sink).collect()) == before


def test_current_stats_read_one_batch(spark, feed, scratch):
    base = spark.createDataFrame([], "user_id bigint, movie_id bigint, rating double")
    totals, ck = os.path.join(scratch, "totals"), os.path.join(scratch, "ck")
    item_stats.run_item_stats(spark, _files(feed), totals, ck, max_files_per_trigger=1)
    folders = {os.path.dirname(f) for f in item_stats.current_item_stats(spark, base, totals).inputFiles()}
    assert len(os.listdir(totals)) == 2 and len(folders) == 1
