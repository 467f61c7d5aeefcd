"""Sentiment analyses over labeled food reviews."""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators import sentiment as st
from tastebud.operators.etl import latest_per_key
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import labeled
from tastebud.sources.writers import read_labeled_reviews

KEY = st.DOC_KEY


def review_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lower-cased word tokens of every labeled review, stop words removed."""
    return st.tokenize(labeled(spark, tables_dir)).select(*KEY, "tokens")


def review_term_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Term counts per labeled review document (the sparse term matrix in long form)."""
    return st.term_counts(labeled(spark, tables_dir))


def review_tfidf(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Smoothed, unit-normalized TF-IDF weight of every term in every labeled review."""
    return st.tfidf(labeled(spark, tables_dir))


def review_train_test_split(spark: SparkSession, tables_dir: str, percent: float = 85,
                            seed: int = 0) -> DataFrame:
    """Training or test part of every labeled review (85% training by default)."""
    return st.split(labeled(spark, tables_dir), percent, seed).select(*KEY, "part")


def sentiment_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How much likelier each word is in positive than in negative food reviews.
    A review that several lines hold counts once, by its newest line."""
    docs = labeled(spark, tables_dir).select("review_id", "review_line_no", "text", "positive_label")
    return st.word_ratios(latest_per_key(docs, "review_id", ["review_line_no"]))


def _binary(spark, tables_dir, technique, target="positive"):
    scored = st.classify(labeled(spark, tables_dir), technique, target)
    return scored.select(*KEY, F.col("label").cast("int"), F.col("prediction").cast("int"))


def sentiment_naive_bayes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Multinomial naive Bayes (smoothing 1) on the positive label."""
    return _binary(spark, tables_dir, "nb")


def sentiment_linear_svm(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Linear SVM (hinge loss, L2 0.001) on the positive label."""
    return _binary(spark, tables_dir, "svm")


def sentiment_logistic(spark: SparkSession, tables_dir: str) -> DataFrame:
    """L2 logistic regression (inverse strength 1) on the positive label."""
    return _binary(spark, tables_dir, "lr")


def sentiment_decision_tree(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gini decision tree on the positive label."""
    return _binary(spark, tables_dir, "dt")


def sentiment_stars_multiclass(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Naive Bayes over star values as classes."""
    scored = st.classify(labeled(spark, tables_dir), "nb", "stars")
    return scored.select(*KEY, F.col("label").cast("double"), F.col("prediction").cast("double"))


def sentiment_accuracy_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Held-out accuracy and time of every technique on both binary targets."""
    rows = st.accuracy_report(labeled(spark, tables_dir))
    return spark.createDataFrame(rows, "technique string, target string, test_rows bigint, "
                                       "accuracy double, seconds double")


def run_classifier_job(spark: SparkSession, labeled_path: str, technique: str = "nb",
                       target: str = "positive", percent: float = 85, log=print) -> float:
    """Classifier job over the labeled JSON folder written by the ETL: trains
    on ``percent`` of the documents (split by a hash of the text, since the
    folder holds no review ids), prints and returns the held-out accuracy."""
    if not 0 <= percent <= 100:
        raise ValueError(f"training percent must lie in 0-100, got {percent}")
    docs = read_labeled_reviews(spark, labeled_path).withColumn("_key", F.md5(F.col("text")))
    t0 = time.time()
    acc = st.accuracy(st.classify(docs, technique, target, percent, key="_key"))
    log(f"{technique} {target}: accuracy {acc:.4f} in {time.time() - t0:.1f}s")
    return acc


# DuckDB statements of the same results.
_STOP = ", ".join("'" + w.replace("'", "''") + "'" for w in st.ENGLISH_STOP_WORDS)
_TRAIN_PART = "('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT % 100 < 85"


def _tok_sql(where: str = "TRUE") -> str:
    """Tokens, term counts, document frequencies and TF-IDF weights of the
    labeled documents passing ``where``."""
    return _TOK_TEMPLATE.replace("{where}", where)


_TOK_TEMPLATE = f"""
, toks AS (SELECT review_line_no, business_line_no, review_id,
                  list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                              lambda t: NOT list_contains([{_STOP}], t)) AS tokens
           FROM lab WHERE {{where}}),
  tc AS (SELECT review_line_no, business_line_no, term, count(*) AS count
         FROM (SELECT review_line_no, business_line_no, unnest(tokens) AS term FROM toks) GROUP BY ALL),
  n AS (SELECT count(*) AS n FROM toks),
  dfq AS (SELECT term, count(*) AS df FROM tc GROUP BY term),
  w AS (SELECT tc.*, tc.count * (ln((1 + n.n) / (1 + dfq.df)) + 1) AS w FROM tc JOIN dfq USING (term), n),
  nw AS (SELECT review_line_no, business_line_no, sqrt(sum(w * w)) AS nrm FROM w GROUP BY ALL)
"""
REVIEW_TOKENS_SQL = with_dumps(_tok_sql() + "SELECT review_line_no, business_line_no, tokens FROM toks")
REVIEW_TERM_COUNTS_SQL = with_dumps(_tok_sql() + "SELECT * FROM tc")
REVIEW_TFIDF_SQL = with_dumps(_tok_sql() + """
SELECT w.review_line_no, w.business_line_no, w.term, w.w / nw.nrm AS weight
FROM w JOIN nw USING (review_line_no, business_line_no)""")
SENTIMENT_WORDS_SQL = with_dumps("""
, once AS (SELECT DISTINCT ON (review_id) review_id, text, positive_label FROM lab ORDER BY review_id, review_line_no DESC),
  n AS (SELECT count(*) FILTER (positive_label = 1) AS p, count(*) FILTER (positive_label = 0) AS n FROM once),
  words AS (SELECT positive_label, unnest(list_distinct(regexp_extract_all(lower(text), '[\\p{L}\\p{N}_]{2,}'))) AS term FROM once),
  c AS (SELECT term, count(*) FILTER (positive_label = 1) AS positive_reviews,
               count(*) FILTER (positive_label = 0) AS negative_reviews FROM words GROUP BY term)
SELECT c.*, ((positive_reviews + 1) / (n.p + 2)) / ((negative_reviews + 1) / (n.n + 2)) AS positive_ratio FROM c, n""")
REVIEW_TRAIN_TEST_SPLIT_SQL = with_dumps("""
SELECT review_line_no, business_line_no,
       CASE WHEN ('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT % 100 < 85 THEN 'train' ELSE 'test' END AS part
FROM lab""")


def _naive_bayes_sql(label: str, label_type: str) -> str:
    """Closed form of the naive Bayes job: vocabulary, IDF and class sums
    from the training part only; smoothing 1 on term weights and on class
    priors; prediction = the class with the largest log posterior."""
    return with_dumps(_tok_sql(_TRAIN_PART) + f"""
, docs AS (SELECT review_line_no, business_line_no, review_id, CAST({label} AS {label_type}) AS label,
                  CASE WHEN {_TRAIN_PART} THEN 'train' ELSE 'test' END AS part,
                  list_filter(regexp_extract_all(lower(text), '[\\p{{L}}\\p{{N}}_]{{2,}}'),
                              lambda t: NOT list_contains([{_STOP}], t)) AS tokens
           FROM lab),
  vocab AS (SELECT DISTINCT term FROM tc),
  v AS (SELECT count(*) AS v FROM vocab),
  ntr AS (SELECT count(*) AS n FROM docs WHERE part = 'train'),
  idf AS (SELECT term, ln((1 + ntr.n) / (1 + df)) + 1 AS idf FROM dfq, ntr),
  dterm AS (SELECT d.review_line_no, d.business_line_no, d.part, d.label, t.term, count(*) AS c
            FROM (SELECT review_line_no, business_line_no, part, label, unnest(tokens) AS term FROM docs) d
            JOIN vocab t USING (term) GROUP BY ALL),
  dw AS (SELECT dterm.*, c * idf.idf AS w FROM dterm JOIN idf USING (term)),
  dn AS (SELECT review_line_no, business_line_no, sqrt(sum(w * w)) AS nrm FROM dw GROUP BY ALL),
  x AS (SELECT dw.review_line_no, dw.business_line_no, dw.part, dw.label, dw.term, dw.w / dn.nrm AS x
        FROM dw JOIN dn USING (review_line_no, business_line_no)),
  classes AS (SELECT label, count(*) AS nc FROM docs WHERE part = 'train' AND label IS NOT NULL GROUP BY label),
  k AS (SELECT count(*) AS k FROM classes),
  prior AS (SELECT label, ln(nc + 1) - ln(ntr.n + k.k) AS pi FROM classes, ntr, k),
  csum AS (SELECT label, term, sum(x) AS s FROM x WHERE part = 'train' GROUP BY ALL),
  ctot AS (SELECT c.label, coalesce(sum(s.s), 0) AS tot FROM classes c LEFT JOIN csum s USING (label) GROUP BY c.label),
  test AS (SELECT review_line_no, business_line_no, label FROM docs WHERE part = 'test' AND label IS NOT NULL),
  scores AS (
    SELECT t.review_line_no, t.business_line_no, t.label AS actual, p.label AS cls,
           p.pi + coalesce((SELECT sum(x.x * (ln(coalesce(cs.s, 0) + 1) - ln(ct.tot + v.v)))
                            FROM x LEFT JOIN csum cs ON cs.label = p.label AND cs.term = x.term
                            WHERE x.review_line_no = t.review_line_no AND x.business_line_no = t.business_line_no), 0)
             AS score
    FROM test t, prior p JOIN ctot ct USING (label), v),
  best AS (SELECT *, row_number() OVER (PARTITION BY review_line_no, business_line_no ORDER BY score DESC, cls) AS r
           FROM scores)
SELECT review_line_no, business_line_no, actual AS label, cls AS prediction FROM best WHERE r = 1""")


SENTIMENT_NAIVE_BAYES_SQL = _naive_bayes_sql("positive_label", "INTEGER")
SENTIMENT_STARS_MULTICLASS_SQL = _naive_bayes_sql("stars", "DOUBLE")
