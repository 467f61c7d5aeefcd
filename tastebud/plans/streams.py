"""The streaming jobs run over the topic table to completion (available-now
trigger), returning their final tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebud.plans.models import load_city_model, train_city_models
from tastebud.plans.sql_common import PARSED_DUMPS_SQL
from tastebud.plans.tables import businesses, labeled, ratings_by_city
from tastebud.plans.topics import _MSG_CTES, _MSG_SQL, _NORM, _n, _s
from tastebud.session import work_path
from tastebud.streaming import activity, ingest, opinions, recommend

_ONCE = {"availableNow": True}


def review_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest review per user after consuming the whole review topic."""
    table, ck = work_path(spark, "review-table"), work_path(spark, "review-ckpt")
    ingest.run_to_end(ingest.ingest_reviews(ingest.topic_table_stream(spark, tables_dir), table, ck, _ONCE))
    return ingest.review_table(spark, table)


def business_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest name, stars and city per business after the whole topic."""
    table, ck = work_path(spark, "business-table"), work_path(spark, "business-ckpt")
    ingest.run_to_end(ingest.ingest_businesses(ingest.topic_table_stream(spark, tables_dir), table, ck, _ONCE))
    return ingest.business_table(spark, table)


def stream_business_review_tallies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review messages, mean stars and latest time per business."""
    table, ck = work_path(spark, "tally-table"), work_path(spark, "tally-ckpt")
    ingest.run_to_end(ingest.ingest_review_tallies(ingest.topic_table_stream(spark, tables_dir), table, ck, _ONCE))
    return ingest.review_tallies(spark, table)


def review_stream_sentiment(spark: SparkSession, tables_dir: str, technique: str = "nb", target: str = "positive") -> DataFrame:
    """Train and save a classifier on all labeled reviews, then label every review
    message of the topic by its text."""
    model = opinions.saved_classifier(spark, lambda: labeled(spark, tables_dir), work_path(spark, "classifier"), technique, target)
    out, ck = work_path(spark, "opinions"), work_path(spark, "opinions-ckpt")
    ingest.run_to_end(opinions.label_reviews(ingest.topic_table_stream(spark, tables_dir), model, out, ck, target, _ONCE))
    return opinions.labelled_reviews(spark, out)


def live_city_activity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews, mean stars and requests per city and day after both topics' end."""
    out, ck = work_path(spark, "activity"), work_path(spark, "activity-ckpt")
    known = businesses(spark, tables_dir, ["line_no", "business_id", "city"])
    ingest.run_to_end(activity.start_city_activity(ingest.topic_table_stream(spark, tables_dir), known, out, ck, _ONCE))
    return activity.current_activity(spark, out)


def _answer_requests(spark: SparkSession, tables_dir: str) -> str:
    """Train the city models, answer every request of the topic, and return the
    folder of the answers."""
    model_dir = work_path(spark, "models")
    train_city_models(spark, ratings_by_city(spark, tables_dir), model_dir)
    sink, ck = work_path(spark, "answers"), work_path(spark, "answers-ckpt")
    stream = ingest.topic_table_stream(spark, tables_dir)
    ingest.run_to_end(recommend.start_request_stream(stream, load_city_model(spark, model_dir), sink, ck, 3, _ONCE))
    return sink


def request_stream_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The answer to every request of the topic by freshly trained city models."""
    return recommend.answers(spark, _answer_requests(spark, tables_dir)).select(*recommend.ANSWER_COLUMNS)


def request_latency_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each micro-batch of the request stream answered, and how long the
    requests had waited."""
    return recommend.latency_report(spark, _answer_requests(spark, tables_dir))


# DuckDB statements of the final tables.
_VALID_REVIEWS = f"""
, r AS (SELECT "partition", "offset", {_s('$.user_id')} AS user_id, {_s('$.review_id')} AS review_id,
               {_s('$.business_id')} AS business_id, {_n('$.stars')} AS stars,
               {_NORM.format(_s('$.text'))} AS text, TRY_CAST({_s('$.created_at')} AS TIMESTAMPTZ) AS created_at
        FROM p WHERE topic = 'reviews' AND j IS NOT NULL AND length({_s('$.user_id')}) > 0
          AND length({_s('$.business_id')}) > 0 AND {_n('$.stars')} IS NOT NULL)
"""
REVIEW_STREAM_INGEST_SQL = _MSG_SQL + _VALID_REVIEWS + """
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
               ORDER BY created_at DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rk FROM r)
SELECT user_id, review_id, business_id, stars, text, created_at FROM ranked WHERE rk = 1"""
BUSINESS_STREAM_INGEST_SQL = _MSG_SQL + f"""
, b AS (SELECT "partition", "offset", {_s('$.business_id')} AS business_id, {_NORM.format(_s('$.name'))} AS name,
               {_n('$.stars')} AS stars, {_s('$.city')} AS city,
               TRY_CAST({_s('$.updated_at')} AS TIMESTAMPTZ) AS updated_at
        FROM p WHERE topic = 'meetup' AND j IS NOT NULL AND length({_s('$.business_id')}) > 0),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY business_id
               ORDER BY updated_at DESC NULLS LAST, "partition" DESC, "offset" DESC) AS rk FROM b)
SELECT business_id, name, stars, city, updated_at FROM ranked WHERE rk = 1"""
STREAM_BUSINESS_REVIEW_TALLIES_SQL = _MSG_SQL + _VALID_REVIEWS + """
SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars, max(created_at) AS last_created_at
FROM r GROUP BY business_id"""
LIVE_CITY_ACTIVITY_SQL = f"WITH {PARSED_DUMPS_SQL}, {_MSG_CTES}" + f"""
, places AS (SELECT business_id, city FROM biz QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1),
  counted AS (
    SELECT replace(c.city, ' ', '') AS city_key, p.stars, 1 AS review,
           CAST(coalesce(created_at, timestamp AT TIME ZONE 'UTC') AS DATE) AS day
    FROM (SELECT {_s('$.business_id')} AS business_id, {_n('$.stars')} AS stars, timestamp::TIMESTAMP AS timestamp,
                 TRY_CAST({_s('$.created_at')} AS TIMESTAMPTZ) AS created_at
          FROM p WHERE topic = 'reviews' AND j IS NOT NULL AND length({_s('$.user_id')}) > 0
            AND length({_s('$.business_id')}) > 0 AND {_n('$.stars')} IS NOT NULL) p
    LEFT JOIN places c USING (business_id)
    UNION ALL
    SELECT replace({_s('$.city_name')}, ' ', ''), NULL, 0,
           CAST(coalesce(TRY_CAST({_s('$.sent_at')} AS TIMESTAMPTZ), timestamp::TIMESTAMP AT TIME ZONE 'UTC') AS DATE)
    FROM p WHERE topic = 'request' AND j IS NOT NULL AND length({_s('$.city_name')}) > 0
      AND (length({_s('$.user_id')}) > 0 OR json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT')))
SELECT city_key, day, sum(review)::BIGINT AS reviews, avg(stars) AS mean_stars, sum(1 - review)::BIGINT AS requests
FROM counted GROUP BY ALL"""
