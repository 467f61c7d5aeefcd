"""TF-IDF values, repeatable indexes and splits, ALS and classifier properties."""

import math
import random

import pytest
from pyspark.sql import functions as F

from tastebud.operators import factorization as fz
from tastebud.operators import sentiment as st
from tastebud.operators.indexing import dense_index, number_rows
from tastebud.operators.splits import train_validation_test


def test_tfidf_values(spark):
    docs = spark.createDataFrame([(1, 0, "good good food"), (2, 0, "bad food"), (3, 0, "good food service")],
                                 "review_line_no bigint, business_line_no bigint, text string")
    got = {(r.review_line_no, r.term): r.weight for r in st.tfidf(docs).collect()}
    want = {(1, "good"): .9322, (1, "food"): .3620, (2, "bad"): .8610, (2, "food"): .5085,
            (3, "good"): .5478, (3, "food"): .4254, (3, "service"): .7203}
    assert set(got) == set(want)
    for k, v in want.items():
        assert math.isclose(got[k], v, abs_tol=1e-4), k


def test_tokens_unicode_and_stop_words(spark):
    # Made-up review text for the test.
    df = spark.createDataFrame([("The Crème brûlée was NOT bad; 東京 ramen_2 a x!",)], "text string")
    toks = df.select(st.tokens(F.col("text"))).first()[0]
    assert toks == ["crème", "brûlée", "bad", "東京", "ramen_2"]


@pytest.mark.parametrize("parts", [1, 3, 7])
def test_dense_index_independent_of_partitioning(spark, parts):
    rows = [(c, f"u{k % 37}", k) for k in range(400) for c in (["A", "B", None][k % 3],)]
    df = spark.createDataFrame(rows, "city string, uid string, line bigint").repartition(parts)
    idx = dense_index(df, "uid", "line", ["city"], "idx")
    got = sorted((r.city or "", r.uid, r.idx) for r in idx.collect())
    want = []
    for c in ["A", "B", None]:
        firsts = {}
        for city, u, ln in rows:
            if city == c:
                firsts[u] = min(firsts.get(u, ln), ln)
        for i, (u, _) in enumerate(sorted(firsts.items(), key=lambda t: (t[1], t[0]))):
            want.append((c or "", u, i))
    assert got == sorted(want)


def test_number_rows_global_gap_free(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7919 % 1000).alias("k")).repartition(5)
    nums = sorted((r.k, r.row_number) for r in number_rows(df, ["k"], [], "row_number", 4).collect())
    assert nums == [(k, k) for k in range(1000)]


def test_split_repeatable_and_shares(spark):
    df = spark.range(0, 20000).select(F.concat(F.lit("r"), F.col("id").cast("string")).alias("review_id"))
    a = train_validation_test(df.repartition(3)).groupBy("part").count().collect()
    shares = {r.part: r["count"] / 20000 for r in a}
    assert abs(shares["train"] - .6) < .01 and abs(shares["validation"] - .2) < .01
    b1 = {r.review_id: r.part for r in train_validation_test(df.repartition(2)).collect()}
    b2 = {r.review_id: r.part for r in train_validation_test(df.repartition(5)).collect()}
    assert b1 == b2
    with pytest.raises(ValueError):
        st.split(df, 101)


def _planted_ratings(spark, cities=("C1", "C2"), users=60, items=25, seed=3):
    rnd = random.Random(seed)
    rows, line = [], 0
    for c in cities:
        uf = [[rnd.uniform(0.5, 1.5) for _ in range(2)] for _ in range(users)]
        vf = [[rnd.uniform(0.5, 1.5) for _ in range(2)] for _ in range(items)]
        for u in range(users):
            for i in rnd.sample(range(items), 15):
                s = sum(a * b for a, b in zip(uf[u], vf[i]))
                rows.append((c, line, f"{c}-r{line}", f"{c}u{u}", f"{c}b{i}", float(s)))
                line += 1
    return spark.createDataFrame(rows, "city_key string, review_line_no bigint, review_id string, "
                                       "user_id string, business_id string, stars double")


def test_als_learns_and_stays_in_city(spark, tmp_path):
    r = _planted_ratings(spark)
    report, factors, parts = fz.rank_selection(r, ranks=(2, 4))
    rep = report.collect()
    assert sum(x.chosen for x in rep) == 2
    test = fz.predict(parts.where(F.col("part") == "test"), factors)
    rmse = test.agg(F.sqrt(F.avg(F.pow(F.col("stars") - F.col("prediction"), 2)))).first()[0]
    train = parts.where(F.col("part") == "train")
    mean = train.agg(F.avg("stars")).first()[0]
    base = parts.where(F.col("part") == "test").agg(F.sqrt(F.avg(F.pow(F.col("stars") - mean, 2)))).first()[0]
    assert rmse < base
    recs = fz.recommend(factors, 5)
    assert recs.where(F.substring("business_id", 1, 2) != F.col("city_key")).count() == 0
    fz.save_factors(factors, str(tmp_path / "f"))
    again = fz.predict(train, fz.load_factors(spark, str(tmp_path / "f")))
    before = fz.predict(train, factors)
    j = before.join(again.withColumnRenamed("prediction", "p2"), ["review_line_no", "city_key"])
    assert j.where(F.col("prediction") != F.col("p2")).count() == 0 and j.count() == before.count()


@pytest.mark.parametrize("technique", ["nb", "svm", "lr", "dt"])
def test_classifiers_beat_majority(spark, technique):
    rnd = random.Random(1)
    good, bad, filler = ["great", "tasty", "friendly"], ["awful", "cold", "rude"], ["table", "menu", "lunch"]
    rows = []
    for k in range(400):
        pos = rnd.random() < 0.4
        words = rnd.sample(good if pos else bad, 2) + rnd.sample(filler, 2)
        rows.append((k, 0, f"r{k}", " ".join(words), 5.0 if pos else 1.0, int(pos), 1 - int(pos)))
    docs = spark.createDataFrame(rows, "review_line_no bigint, business_line_no bigint, review_id string, "
                                       "text string, stars double, positive_label int, negative_label int")
    scored = st.classify(docs, technique, "positive", 80)
    acc = st.accuracy(scored)
    majority = scored.agg(F.avg("label")).first()[0]
    assert acc > max(majority, 1 - majority)
    vocab_test_only = spark.createDataFrame([(999, 0, "zz", "unseenword great", 5.0, 1, 0)], docs.schema)
    feats = st.TextFeatures().fit(docs)
    assert "unseenword" not in feats.cv.vocabulary and len(feats.transform(vocab_test_only).collect()) == 1


def test_accuracy_report_tokenizes_documents_once(spark, monkeypatch):
    """Reviews made up for the test."""
    read, plain = spark.sparkContext.accumulator(0), st.tokenize

    def counted(docs, *stop_words):
        def seen(batches):
            for batch in batches:
                read.add(batch.num_rows)
                yield batch
        return plain(docs.mapInArrow(seen, docs.schema), *stop_words)

    monkeypatch.setattr(st, "tokenize", counted)
    docs = spark.createDataFrame([(f"r{k}", f"{'great' if k % 3 else 'awful'} lunch", 5.0 if k % 3 else 1.0, int(k % 3 > 0), int(k % 3 == 0))
                                  for k in range(90)], "review_id string, text string, stars double, positive_label int, negative_label int")
    rows = st.accuracy_report(docs, ["nb"], log=lambda line: None)
    assert read.value == 90
    held_out = st.split(docs).where("part = 'test'").count()
    assert [row[:4] for row in rows] == [("nb", "positive", held_out, 1.0), ("nb", "negative", held_out, 1.0)]


def test_approx_users_within_bound(spark):
    from tastebud.plans.cities import approx_users
    rows = [("big", f"u{k}", k) for k in range(30000)] + [("small", f"u{k % 40}", k) for k in range(500)]
    df = spark.createDataFrame(rows, "city_key string, user_id string, review_line_no bigint")
    got = {r.city_key: r.approx_users for r in approx_users(df).collect()}
    assert got["small"] == 40
    assert abs(got["big"] - 30000) / 30000 < 0.05


def test_small_tree_nodes_are_not_split(spark):
    """Made up for the test: 45 documents that one word parts into 40 and 5, of which a second word could part 2."""
    texts = [("plain table", 1)] * 40 + [("rude table", 0)] * 3 + [("rude corner", 1)] * 2
    docs = spark.createDataFrame([(t, y, 1 - y) for t, y in texts], "text string, positive_label int, negative_label int")
    tree = st.fit_pipeline(docs, "dt").stages[-1]
    assert tree.numNodes == 3 and tree.depth == 1
    small = spark.createDataFrame([(t, y, 1 - y) for t, y in texts[6:]], docs.schema)
    assert st.fit_pipeline(small, "dt").stages[-1].numNodes == 1


def test_hits_and_coverage_of_held_out_ratings(spark):
    from tastebud.plans import models
    _, factors, parts = fz.rank_selection(_planted_ratings(spark), ranks=(2,))
    every = {r.city_key: r for r in models.hit_report(factors, parts, 25).collect()}
    assert set(every) == {"C1", "C2"}
    assert all(r.model_hit_rate == r.popular_hit_rate == 1.0 and r.users for r in every.values())
    rows = parts.collect()
    for r in models.hit_report(factors, parts, 1).collect():
        train = [x for x in rows if x.city_key == r.city_key and x.part == "train"]
        counts = {}
        for x in train:
            counts[x.business_id] = counts.get(x.business_id, 0) + 1
        top = min(counts, key=lambda b: (-counts[b], b))
        liked = {}
        for x in rows:
            if x.city_key == r.city_key and x.part == "test" and x.stars > 3 and x.business_id in counts and x.user_id in {t.user_id for t in train}:
                liked.setdefault(x.user_id, set()).add(x.business_id)
        assert r.users == len(liked) and r.popular_hit_rate == pytest.approx(sum(top in b for b in liked.values()) / len(liked))
    cover = models.coverage(parts).collect()
    assert all(r.ratings == 900 == r.train_rows + r.validation_rows + r.test_rows and r.test_coverage == 1.0 for r in cover)


def test_saved_model_serves_asked_users(spark, tmp_path):
    from tastebud.plans import models
    models.train_city_models(spark, _planted_ratings(spark, users=20), str(tmp_path / "m"))
    asked = spark.createDataFrame([("C1u1",), ("C1u1",), ("C2u1",), (None,)], "user_id string")
    got = models.recommend_from_model(spark, str(tmp_path / "m"), "C1", asked, 4).orderBy("position").collect()
    assert [(r.user_id, r.position) for r in got] == [("C1u1", i) for i in range(1, 5)]
    assert [r.score for r in got] == sorted((r.score for r in got), reverse=True)
    with pytest.raises(LookupError):
        models.recommend_from_model(spark, str(tmp_path / "m"), "C9")
