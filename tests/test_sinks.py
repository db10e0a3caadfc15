"""CSV and JSON sinks round-trip exactly and replace earlier output."""

from cinerank.sources import sinks


def test_csv_round_trip_and_overwrite(spark, scratch):
    rows = [(1, 2, 4.0, 3.91, None), (1, 2, 4.0, 3.91, None), (3, 4, 0.0, -0.19, 2.5)]
    df = spark.createDataFrame(rows, "user_id bigint, movie_id bigint, rating double, a double, b double")
    path = scratch + "/csv"
    sinks.export_csv(df.limit(1), path)
    back = sinks.export_csv(df, path)
    assert sorted(back.collect()) == sorted(df.collect())
    header = spark.read.text(path).where("value like 'user_id%'").first()[0]
    assert header == "user_id,movie_id,rating,a,b"


def test_json_documents_keep_rank_order(spark, scratch):
    rows = [(1, 2, 11, "b, \"q\"", 4.5, 30), (1, 1, 10, "a", 5.0, 12), (2, 1, 10, "a", 3.0, 12)]
    top = spark.createDataFrame(rows, "user_id bigint, rank int, movie_id bigint, title string, prediction double, n_ratings bigint")
    sinks.write_recs_json(top, scratch + "/json")
    docs = spark.read.json(scratch + "/json").collect()
    assert len(docs) == 2
    back = sinks.read_recs_json(spark, scratch + "/json")
    assert sorted(back.collect()) == sorted(top.select(*back.columns).collect())
    first = {d["user_id"]: [r["movie_id"] for r in d["recs"]] for d in docs}
    assert first[1] == [10, 11]
