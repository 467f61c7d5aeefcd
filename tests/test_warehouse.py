"""The review warehouse, dump imports, live activity, and models kept current."""

import datetime as dt
import json

import numpy as np
import pytest
from pyspark.sql import functions as F

from tastebud.operators import factorization as fz
from tastebud.plans import models, warehouse
from tastebud.sources import topics, writers
from tastebud.streaming import activity, ingest

T0 = dt.datetime(2016, 6, 1, 23, 59, 0)


def _review(rid="R1", uid="U1", bid="B1", stars=4, **more):
    return json.dumps({"review_id": rid, "user_id": uid, "business_id": bid, "stars": stars, **more})


def _lines(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_no bigint, line string")


def _messages(spark, rows):
    return spark.createDataFrame([(t, p, o, None, v, T0) for t, p, o, v in rows], topics.ENVELOPE_SCHEMA)


# Made-up records for the tests, unusable ones among them.
BUSINESSES = ['{"business_id": "B1", "name": "Old", "city": "Elm Town"}', '{"business_id": "B1", "name": "New", "city": "Oak Hill"}',
              '{"name": "nameless"}']
DUMPED = [_review(text="first", date="2015-03-01"), _review(text="second", date="2015-01-01"), _review("R2", stars="five"),
          _review("R3", bid="B9", text="Keep\nCase"), ""]


def test_newest_version_of_each_review(spark, tmp_path):
    messages = [("reviews", 0, 5, _review(text="later offset, no time")),
                ("reviews", 0, 1, _review(text="Streamed", created_at="2016-06-01T23:30:00-02:00")),
                ("reviews", 0, 1, _review(text="Streamed", created_at="2016-06-01T23:30:00-02:00")),
                ("reviews", 0, 6, _review("", text="no id")), ("reviews", 1, 0, None), ("request", 0, 0, _review("R7"))]
    args = (_lines(spark, DUMPED), _lines(spark, BUSINESSES), _messages(spark, messages), str(tmp_path / "warehouse"))
    first = warehouse.load_review_warehouse(spark, *args, name="test_reviews").collect()
    warehouse.load_review_warehouse(spark, *args, name="test_reviews")
    rows = {r.review_id: r for r in spark.sql("SELECT * FROM test_reviews").collect()}
    assert sorted(map(str, first)) == sorted(map(str, rows.values())) and set(rows) == {"R1", "R3"}
    assert rows["R1"][1:] == ("stream", "U1", "B1", 4.0, "Streamed", dt.date(2016, 6, 2), "New", "OakHill")
    assert rows["R3"][1:] == ("dump", "U1", "B9", 4.0, "Keep\nCase", None, None, None)
    bad = spark.table("test_reviews_quarantine").select("origin", "position", "reason").collect()
    assert sorted(map(tuple, bad)) == [("business line", 2, "missing_id"), ("review line", 2, "bad_stars"), ("review line", 4, "not_json"),
                                       ("review message", 0, "not_json"), ("review message", 6, "missing_id")]


@pytest.mark.parametrize("cuts", [[3], [1, 2], [1, 1, 1]])
def test_import_numbers_lines_across_files(spark, tmp_path, cuts):
    lines = ['{"a": 1}\r', "", "x y\tz"]
    folder, at = tmp_path / "dump", 0
    folder.mkdir()
    for i, n in enumerate(cuts):
        (folder / f"part-{i}.json").write_bytes("".join(x + "\n" for x in lines[at:at + n]).encode())
        at += n
    run = warehouse.import_dump_files(spark, str(folder), str(folder), str(tmp_path / "tables"))
    assert writers.current_run(spark, str(tmp_path / "tables")) == run
    rows = warehouse.imported_lines(spark, run).orderBy("dump", "line_no").collect()
    assert [tuple(r) for r in rows] == [(d, i, x) for d in ("business", "review") for i, x in enumerate(lines)]


def test_live_activity_counts_once_over_restarts(spark, tmp_path):
    batches = [
        [("reviews", 0, 0, _review(stars=2, created_at="2016-06-01T10:00:00Z")), ("reviews", 0, 1, _review(bid="B9")),
         ("request", 0, 0, json.dumps({"user_id": "U1", "city_name": "Oak Hill", "sent_at": "2016-06-01T01:00:00Z"}))],
        [("reviews", 0, 0, _review(stars=2, created_at="2016-06-01T10:00:00Z")),
         ("reviews", 0, 2, _review(stars=5, created_at="2016-06-01T09:00:00Z")), ("reviews", 0, 3, "{"),
         ("request", 0, 1, json.dumps({"user_id": 7, "city_name": "Elm Town", "sent_at": "never"}))]]
    known = warehouse.dumps.parse_businesses(_lines(spark, BUSINESSES))
    source, out, ck = (str(tmp_path / x) for x in ("source", "out", "ck"))
    for i, batch in enumerate(batches):
        _messages(spark, batch).coalesce(1).write.parquet(f"{source}/drop={i}")
        stream = ingest.topic_stream(spark, f"{source}/*")
        ingest.run_to_end(activity.start_city_activity(stream, known, out, ck, {"availableNow": True}))
    day = dt.date(2016, 6, 1)
    rows = {tuple(r) for r in activity.current_activity(spark, out).collect()}
    assert rows == {("OakHill", day, 2, 3.5, 1), (None, day, 1, 4.0, 0), ("ElmTown", day, 0, None, 1)}


def test_new_users_get_the_best_fitting_vector(spark):
    rng = np.random.default_rng(3)
    vectors = {("A", f"b{i}"): rng.normal(size=2) for i in range(6)} | {("C", f"b{i}"): rng.normal(size=3) for i in range(2)}
    factors = [(c, "business", b, v.tolist()) for (c, b), v in vectors.items()] + [("A", "user", "known", [1.0, 0.0])]
    ratings = [("A", "new", "b0", 5.0), ("A", "new", "b1", 1.0), ("A", "new", "b1", 2.0), ("A", "new", "b-unseen", 5.0),
               ("A", "known", "b2", 3.0), ("C", "known", "b1", 4.0), ("A", "lost", "b-unseen", 1.0), (None, "new", "b0", 1.0)]
    got = models.recommend_to_new_users(spark.createDataFrame(ratings, "city_key string, user_id string, business_id string, stars double"),
                                        spark.createDataFrame(factors, fz.FACTOR_SCHEMA)).collect()
    want = []
    for city, user in (("A", "new"), ("C", "known")):
        mine = [(vectors[c, b], s) for c, u, b, s in ratings if (c, u) == (city, user) and (c, b) in vectors]
        b, stars = np.array([v for v, _ in mine]), np.array([s for _, s in mine])
        # The penalty as further rows of a least-squares problem.
        rows = np.vstack([b, np.sqrt(0.1 * len(b)) * np.eye(b.shape[1])])
        u = np.linalg.lstsq(rows, np.append(stars, np.zeros(b.shape[1])), rcond=None)[0]
        best = sorted(((-(u @ v), name) for (c, name), v in vectors.items() if c == city))[:3]
        want += [(city, user, i, name, -score) for i, (score, name) in enumerate(best, 1)]
    got = sorted(map(tuple, got))
    assert [r[:4] for r in got] == [r[:4] for r in want]
    assert np.allclose([r[4] for r in got], [r[4] for r in want], atol=1e-5)


def test_refresh_keeps_the_better_model(spark, tmp_path):
    ids = spark.range(900).select(
        F.when(F.col("id") % 2 == 0, "Good").otherwise("Bad").alias("city_key"), F.concat(F.lit("r"), "id").alias("review_id"),
        F.concat(F.lit("u"), (F.col("id") / 2 % 15).cast("int")).alias("user_id"),
        F.concat(F.lit("b"), (F.col("id") / 30 % 10).cast("int")).alias("business_id"), F.lit(4.0).alias("stars"))
    ends = ids.select("city_key", F.inline(F.array(*[F.struct(F.lit(k).alias("kind"), F.col(f"{k}_id").alias("id"))
                                                     for k in ("user", "business")]))).distinct()
    # All ratings are 4: one city's current model is exact, the other's is far off.
    exact = F.when(F.col("city_key") == "Good", 2.0).otherwise(9.0).cast("float")
    fz.save_factors(ends.withColumns({"features": F.array(exact), "rank": F.lit(1)}), str(tmp_path / "old" / "factors"))
    report = models.refresh_city_models(spark, ids, str(tmp_path / "old"), str(tmp_path / "new"))
    rows = {r.city_key: r for r in report.collect()}
    assert not rows["Good"].promoted and rows["Good"].current_rmse == 0 and rows["Bad"].promoted
    assert all(r.ratings == 450 and r.compared_rows > 0 for r in rows.values())
    saved = models.load_city_model(spark, str(tmp_path / "new"))
    kept = saved.groupBy("city_key").agg(F.min("rank"), F.count(F.lit(1))).collect()
    assert {tuple(r) for r in kept if r.city_key == "Good"} == {("Good", 1, 25)}
    assert all(r[1] > 1 for r in kept if r.city_key == "Bad") and len(kept) == 2
