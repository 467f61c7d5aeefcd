"""Streaming jobs: restart and replay safety, and equality with batch results."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tastebud.operators.etl import latest_per_key
from tastebud.sources import topics
from tastebud.streaming import ingest, recommend

T0 = dt.datetime(2016, 6, 1, 12, 0, 0)


def _msg(topic, part, off, value, minutes):
    return (topic, part, off, None, value, T0 + dt.timedelta(minutes=minutes))


def _review(uid, bid, stars, created, text="Nice\r\nPlace", rid="r"):
    return json.dumps({"review_id": rid, "user_id": uid, "business_id": bid, "stars": stars,
                       "text": text, "created_at": created})


# Made-up messages for the test, including bad JSON, re-read copies and late events.
BATCHES = [
    [_msg("reviews", 0, 0, _review("U1", "B1", 4, "2016-06-01T10:00:00Z", rid="a"), 0),
     _msg("reviews", 0, 1, _review("U2", "B1", "2.5", "2016-06-01T10:05:00Z", rid="b"), 1),
     _msg("reviews", 0, 2, '{"review_id": "x", "user_id"', 2),
     _msg("meetup", 0, 0, json.dumps({"business_id": "B1", "name": "Blue\nKettle", "stars": "4.0",
                                      "city": "Harbor Falls", "updated_at": "2016-06-01T09:00:00Z"}), 3)],
    [_msg("reviews", 1, 0, _review("U1", "B2", 5, "2016-05-20T10:00:00Z", rid="c"), 4),
     _msg("reviews", 0, 1, _review("U2", "B1", "2.5", "2016-06-01T10:05:00Z", rid="b"), 1),
     _msg("reviews", 1, 1, _review("U3", "B2", "NaN", "2016-06-01T11:00:00Z", rid="d"), 5)],
    [_msg("reviews", 1, 2, _review("U1", "B3", 1, "2016-06-02T10:00:00Z", rid="e"), 6),
     _msg("reviews", 1, 3, _review("U1", "B3", 1, "2016-06-02T10:00:00Z", rid="e"), 7),
     _msg("request", 0, 0, json.dumps({"user_id": "U1", "city_name": "Harbor Falls", "keywords": "x"}), 8),
     _msg("request", 0, 1, json.dumps({"user_id": "U1", "city_name": "Harbor Falls", "keywords": "y"}), 9),
     _msg("request", 0, 2, json.dumps({"user_id": "nobody", "city_name": "Harbor Falls"}), 10),
     _msg("request", 0, 3, json.dumps({"user_id": 7, "city_name": "Atlantis", "keywords": None}), 11),
     _msg("request", 0, 3, json.dumps({"user_id": 7, "city_name": "Atlantis", "keywords": None}), 11)],
]


def _drop(spark, folder, k):
    spark.createDataFrame(BATCHES[k], topics.ENVELOPE_SCHEMA).coalesce(1).write.parquet(f"{folder}/drop={k}")


def _batch_reviews(spark):
    allrows = [m for b in BATCHES for m in b]
    df = topics.distinct_messages(spark.createDataFrame(allrows, topics.ENVELOPE_SCHEMA))
    r = topics.review_messages(df)
    ver = F.coalesce("created_at", F.lit("0001-01-01 00:00:00").cast("timestamp"))
    best = latest_per_key(r.select("user_id", ver.alias("_v"), "partition", "offset", "review_id",
                                   "business_id", "stars", "text", "created_at"),
                          "user_id", ["_v", "partition", "offset"])
    return sorted(best.select("user_id", "review_id", "business_id", "stars", "text", "created_at").collect())


def test_review_ingest_restart_and_replay(spark, tmp_path):
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    _drop(spark, src, 0)
    _drop(spark, src, 1)
    once = {"availableNow": True}
    def stream():
        return ingest.topic_stream(spark, src, max_files_per_trigger=1)

    ingest.run_to_end(ingest.ingest_reviews(stream(), table, ck, once))
    mid = {r.user_id: r.review_id for r in ingest.review_table(spark, table).collect()}
    assert mid == {"U1": "a", "U2": "b"}
    _drop(spark, src, 2)
    ingest.run_to_end(ingest.ingest_reviews(stream(), table, ck, once))
    ingest.run_to_end(ingest.ingest_reviews(stream(), table, ck, once))
    final = sorted(ingest.review_table(spark, table).collect())
    assert final == _batch_reviews(spark)
    assert {r.user_id: r.text for r in final}["U2"] == "niceplace"
    skipped = {r.reason: r.messages for r in ingest.skipped_reviews(spark, table).collect()}
    assert skipped == {"not_json": 1, "bad_stars": 1}


def test_tallies_and_business_table(spark, tmp_path):
    src = str(tmp_path / "src")
    for k in range(3):
        _drop(spark, src, k)
    once = {"availableNow": True}
    t1, t2 = str(tmp_path / "t1"), str(tmp_path / "t2")
    ingest.run_to_end(ingest.ingest_review_tallies(ingest.topic_stream(spark, src), t1, str(tmp_path / "c1"), once))
    tallies = {r.business_id: (r.reviews, r.mean_stars) for r in ingest.review_tallies(spark, t1).collect()}
    assert tallies == {"B1": (2, 3.25), "B2": (1, 5.0), "B3": (2, 1.0)}
    _drop_last_commit(str(tmp_path / "c1"))
    ingest.run_to_end(ingest.ingest_review_tallies(ingest.topic_stream(spark, src), t1, str(tmp_path / "c1"), once))
    assert tallies == {r.business_id: (r.reviews, r.mean_stars) for r in ingest.review_tallies(spark, t1).collect()}
    ingest.run_to_end(ingest.ingest_businesses(ingest.topic_stream(spark, src), t2, str(tmp_path / "c2"), once))
    b = ingest.business_table(spark, t2).collect()
    assert [(r.business_id, r.name, r.stars, r.city) for r in b] == [("B1", "bluekettle", 4.0, "Harbor Falls")]


def test_request_stream_routes_by_city(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "answers"), str(tmp_path / "ck")
    _drop(spark, src, 2)
    factors = spark.createDataFrame([
        ("HarborFalls", "user", "U1", [1.0, 0.0]), ("HarborFalls", "business", "B1", [0.5, 0.0]),
        ("HarborFalls", "business", "B2", [2.0, 0.0]), ("HarborFalls", "business", "B3", [1.0, 1.0]),
        ("HarborFalls", "business", "B4", [0.1, 0.0]), ("Elsewhere", "business", "Z9", [9.0, 9.0]),
        ("Elsewhere", "user", "nobody", [1.0, 1.0])], "city_key string, kind string, id string, features array<float>")
    once = {"availableNow": True}
    for _ in range(2):
        q = recommend.start_request_stream(ingest.topic_stream(spark, src), factors, sink, ck, 3, once)
        ingest.run_to_end(q)
    got = {r.offset: (r.user_id, r.status, r.recommended) for r in recommend.answers(spark, sink).collect()}
    assert got == {0: ("U1", "ok", ["B2", "B3", "B1"]), 1: ("U1", "ok", ["B2", "B3", "B1"]),
                   2: ("nobody", "unknown_user", []), 3: ("7", "unknown_city", [])}
    report = recommend.latency_report(spark, sink).collect()
    assert [(r.requests, r.unknown_users, r.unknown_cities) for r in report] == [(4, 1, 1)]
    assert report[0].longest_seconds >= report[0].median_seconds > 0
    rendered = spark.read.parquet(sink).select("rendered").first()[0]
    assert rendered.startswith("user ")


def _drop_last_commit(ck):
    """Make the stream re-run its last batch on restart, as after a crash
    between writing the batch and committing it."""
    import os
    commits = os.path.join(ck, "commits")
    last = max(int(n) for n in os.listdir(commits) if n.isdigit())
    os.remove(os.path.join(commits, str(last)))
    crc = os.path.join(commits, f".{last}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def test_replayed_batch_adds_no_rows(spark, tmp_path):
    src, table, ck = str(tmp_path / "src"), str(tmp_path / "table"), str(tmp_path / "ck")
    for k in range(3):
        _drop(spark, src, k)
    once = {"availableNow": True}
    ingest.run_to_end(ingest.ingest_reviews(ingest.topic_stream(spark, src), table, ck, once))
    log_rows = spark.read.parquet(f"{table}/log").count()
    before = sorted(ingest.review_table(spark, table).collect())
    _drop_last_commit(ck)
    ingest.run_to_end(ingest.ingest_reviews(ingest.topic_stream(spark, src), table, ck, once))
    assert spark.read.parquet(f"{table}/log").count() == log_rows
    assert sorted(ingest.review_table(spark, table).collect()) == before


def test_replayed_request_batch_is_answered_once(spark, tmp_path):
    src, sink, ck = str(tmp_path / "src"), str(tmp_path / "answers"), str(tmp_path / "ck")
    _drop(spark, src, 2)
    factors = spark.createDataFrame([("HarborFalls", "user", "U1", [1.0]), ("HarborFalls", "business", "B1", [1.0])],
                                    "city_key string, kind string, id string, features array<float>")
    once = {"availableNow": True}
    ingest.run_to_end(recommend.start_request_stream(ingest.topic_stream(spark, src), factors, sink, ck, 3, once))
    n = spark.read.parquet(sink).count()
    _drop_last_commit(ck)
    ingest.run_to_end(recommend.start_request_stream(ingest.topic_stream(spark, src), factors, sink, ck, 3, once))
    assert spark.read.parquet(sink).count() == n == 4


def test_topic_table_is_read_from_one_file_and_from_many(spark, tmp_path):
    import shutil
    rows = spark.createDataFrame([m for b in BATCHES for m in b], topics.ENVELOPE_SCHEMA)
    many, one = tmp_path / "many", tmp_path / "one"
    rows.repartition(4).write.parquet(str(many / "topic_messages.parquet"))
    rows.coalesce(1).write.parquet(str(tmp_path / "part"))
    one.mkdir()
    shutil.copy(next((tmp_path / "part").glob("*.parquet")), one / "topic_messages.parquet")
    from tastebud.plans import streams, topics as plans
    for query in (plans.inspect_topics, plans.topic_inventory, streams.review_stream_ingest, streams.stream_business_review_tallies):
        found = [sorted(map(str, query(spark, str(d)).collect())) for d in (one, many)]
        assert found[0] == found[1] and found[0]


def test_restarted_labelling_reuses_the_model(spark, tmp_path):
    """Reviews made up for the test: the word decides."""
    from tastebud.streaming import opinions
    docs = spark.createDataFrame([(w, int(w == "nice place"), int(w != "nice place")) for w in ["nice place", "awful room"] * 20],
                                 "text string, positive_label int, negative_label int")
    src, models, out, ck = (str(tmp_path / n) for n in ("src", "models", "out", "ck"))
    _drop(spark, src, 0)
    model = opinions.saved_classifier(spark, lambda: docs, models)

    def run(model):
        stream = ingest.topic_stream(spark, src)
        ingest.run_to_end(opinions.label_reviews(stream, model, out, ck, trigger={"availableNow": True}))
        return {(r.partition, r.offset): (r.label, r.prediction) for r in opinions.labelled_reviews(spark, out).collect()}

    assert run(model) == {(0, 0): (1, 1), (0, 1): (0, 1)}
    for k in (1, 2):
        _drop(spark, src, k)

    def never():
        raise AssertionError("trained again")

    again = run(opinions.saved_classifier(spark, never, models))
    assert set(again) == {(0, 0), (0, 1), (1, 0), (1, 2), (1, 3)}
    assert spark.read.parquet(out).count() == 6  # one message was delivered twice


def test_serving_cells_ignore_order_and_replays(spark, tmp_path):
    """Reviews made up for the test."""
    from tastebud.plans import serving
    dumped = spark.createDataFrame(
        [("U1", "B1", "old text", 2.0, 1, 1, dt.date(2015, 1, 1), "Kettle", 3.5), ("U9", "B9", "kept", 5.0, 2, 2, None, "Nine", None)],
        "user_id string, business_id string, text string, stars double, review_line_no bigint, business_line_no bigint, "
        "review_date date, name string, business_stars double")
    src = str(tmp_path / "src")
    for k in range(3):
        _drop(spark, src, k)

    def state(location, loads):
        for reviews in loads:
            cells = serving.refresh_serving_tables(spark, reviews, ingest.topic_stream(spark, src), location)
        return sorted(tuple(r) for r in cells.collect())

    want = state(str(tmp_path / "a"), [dumped])
    assert want == state(str(tmp_path / "a"), [dumped, dumped])
    cells = {r[:3]: r[3:] for r in want}
    assert cells["U1", "review", "business_id"] == ("B3", "stream") and cells["U9", "review", "text"] == ("kept", "dump")
    assert cells["B1", "business", "stars"] == ("4.0", "stream") and cells["B9", "business", "name"] == ("Nine", "dump")
    assert ("B9", "business", "stars") not in cells
