"""Hand-built cases for dump parsing, the food rule, the join and labels."""

import json

from pyspark.sql import functions as F

from tastebud.functions.json_fields import parse_json_object
from tastebud.functions.text import city_key, is_food, normalize_text
from tastebud.operators import etl
from tastebud.sources import dumps


def _lines(spark, rows):
    return spark.createDataFrame(list(enumerate(rows)), "line_no bigint, line string")


def biz(bid, cats, city="Las Vegas", stars=4.0, name="Grill"):
    return json.dumps({"business_id": bid, "name": name, "city": city, "categories": cats,
                       "stars": stars, "review_count": "12", "extra": {"k": 1}})


def rev(rid, bid, stars, text="ok", user="U1", date="2015-01-02"):
    d = {"review_id": rid, "user_id": user, "business_id": bid, "stars": stars, "date": date,
         "votes": {"funny": "1", "useful": 2, "cool": "x"}}
    if text is not None:
        d["text"] = text
    return json.dumps(d)


def test_food_rule(spark):
    cats = [["Seafood"], ["Fast Food"], ["Restaurants"], ["FOOD"], ["Bars"], [], None, [None, "Food"]]
    df = spark.createDataFrame([(c,) for c in cats], "c array<string>")
    got = [r[0] for r in df.select(is_food(F.col("c"))).collect()]
    assert got == [True, True, True, False, False, False, False, True]


def test_city_key_and_normalize(spark):
    df = spark.createDataFrame([("Las Vegas",), ("LasVegas",), ("las vegas",), (None,), ("a\tb c",)], "c string")
    assert [r[0] for r in df.select(city_key(F.col("c"))).collect()] == [
        "LasVegas", "LasVegas", "lasvegas", None, "a\tbc"]
    # Made-up review text for the test.
    t = spark.createDataFrame([("Good^Food\r\nHere",)], "t string")
    assert t.select(normalize_text(F.col("t"))).first()[0] == "good^foodhere"


def test_quarantine_reasons_and_cover(spark):
    # Made-up dump lines for the test, several deliberately broken.
    rows = [rev("r1", "b1", 3), rev("r2", "b1", "3.5"), rev("r3", "b1", "abc"), rev("r4", "b1", "NaN"),
            rev("r5", "b1", None), rev("r6", "b1", " 4 "), '{"review_id": "r7", "user_id"', "", "   ",
            rev("", "b1", 4), json.dumps({"review_id": 5, "user_id": "u", "business_id": "b", "stars": 1}),
            rev("r8", "b1", "4,5"), rev("r9", "b1", 10), "<html>junk</html>",
            rev("r10", "b1", 4).replace('"ok"', '"a\\\\nb"')]
    lines = _lines(spark, rows)
    good = {r.review_id: r for r in dumps.parse_reviews(lines).collect()}
    bad = {r.line_no: r.reason for r in dumps.review_quarantine(lines).collect()}
    assert set(good) == {"r1", "r2", "r6", "r9", "r10"}
    assert good["r2"].stars == 3.5 and good["r6"].stars == 4.0 and good["r9"].stars == 10.0
    assert good["r10"].text == "ab"
    assert good["r1"].votes_funny == 1 and good["r1"].votes_useful == 2 and good["r1"].votes_cool is None
    assert bad == {2: "bad_stars", 3: "bad_stars", 4: "bad_stars", 6: "not_json", 7: "not_json",
                   8: "not_json", 9: "missing_id", 10: "missing_id", 11: "bad_stars", 13: "not_json"}
    assert len(good) + len(bad) == len(rows)


def test_join_labels_and_multiplicity(spark):
    # Made-up businesses and reviews for the test.
    b = dumps.parse_businesses(_lines(spark, [
        biz("b1", ["Seafood"]), biz("b1", ["Seafood"], name="Grill 2"), biz("b2", ["Bars"]),
        biz("b3", ["Restaurants"], city=None)]))
    r = dumps.parse_reviews(_lines(spark, [
        rev("r1", "b1", 3), rev("r2", "b1", 3.5), rev("r3", "b1", 5, text=None),
        rev("r4", "b2", 5), rev("r5", "bX", 5), rev("r6", "b3", 4, text="")]))
    lab = etl.labeled_food_reviews(r, b)
    rows = sorted((x.review_id, x.positive_label, x.negative_label, x.city_key) for x in lab.collect())
    assert rows == [("r1", 0, 1, "LasVegas"), ("r1", 0, 1, "LasVegas"), ("r2", 1, 0, "LasVegas"),
                    ("r2", 1, 0, "LasVegas"), ("r6", 1, 0, None)]
    per_city = {x.city_key: (x.reviews, x.positives) for x in etl.reviews_per_city(lab).collect()}
    assert per_city == {"LasVegas": (4, 2), None: (1, 1)}


def test_label_threshold_and_expected_counts(spark):
    import pytest
    df = spark.createDataFrame([(3.0,), (3.5,), (5.0,)], "stars double")
    assert [r[0] for r in df.select(etl.label_sentiment(F.col("stars"))).collect()] == [0, 1, 1]
    assert [r[0] for r in df.select(etl.label_sentiment(F.col("stars"), 4.0)).collect()] == [0, 0, 1]
    r = spark.createDataFrame([("C", "u1", "b1"), ("C", "u1", "b2"), ("D", "u2", "b3")],
                              "city_key string, user_id string, business_id string")
    assert etl.rating_stats(r, expect=(3, 2)).count() == 3
    with pytest.raises(etl.UnexpectedCounts):
        etl.rating_stats(r, expect=(3, 3))


def test_strict_encoding_fails_on_unknown_ids(spark):
    import pytest
    from pyspark.errors import PySparkException
    from tastebud.plans.cities import index_ratings
    r = spark.createDataFrame([("C", 1, "u1", "b1", 4.0), ("C", 2, "u9", "b1", 2.0)],
                              "city_key string, review_line_no bigint, user_id string, business_id string, stars double")
    idx = spark.createDataFrame([("C", "user", "u1", 0), ("C", "business", "b1", 0)],
                                "city_key string, kind string, id string, idx bigint")
    assert index_ratings(r, idx, strict=False).count() == 1
    with pytest.raises(PySparkException):
        index_ratings(r, idx).collect()


def test_integer_fields_reject_decimal_points(spark):
    # Made-up dump lines for the test.
    rows = [json.dumps({"business_id": "b1", "review_count": 5}),
            '{"business_id": "b2", "review_count": 5.0}',
            json.dumps({"business_id": "b3", "review_count": "7"}),
            '{"business_id": "b4", "review_count": 12345678901234567}',
            json.dumps({"business_id": "b5", "review_count": "7.0"})]
    got = {r.business_id: r.review_count for r in dumps.parse_businesses(_lines(spark, rows)).collect()}
    assert got == {"b1": 5, "b2": None, "b3": 7, "b4": 12345678901234567, "b5": None}
    reviews = [rev("r1", "b1", 4).replace('"funny": "1"', '"funny": 2.0')]
    r = dumps.parse_reviews(_lines(spark, reviews)).first()
    assert r.votes_funny is None and r.votes_useful == 2


def test_one_whole_object_for_each_text(spark):
    """The texts are made up: broken and odd JSON."""
    texts = {'{"a":1}': True, ' {"a":{"b":"}"}}\r': True, '{"a":1,"a":2}': True, '{}': True, '{"a":1}x}': False,
             '{"a":1}{"a":2}': False, '{"a":1},{"a":2}': False, '{"a":1}]}': False, '[{"a":1}]': False, '{"a":1': False,
             '': False}
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    got = {r.text: r.ok for r in df.select("text", parse_json_object(F.col("text")).isNotNull().alias("ok")).collect()}
    assert got == texts
