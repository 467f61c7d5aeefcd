"""Analyses of consumed topic messages: inspection, parsing, inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.session import work_path
from tastebud.sources import topics
from tastebud.streaming.ingest import append_stream, run_to_end, topic_table_stream


def consume(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every message of the topic table, read as a stream to its present end and
    appended to a sink folder.  The sink's log makes each append count once; copies
    that the source itself delivers stay and are left to the reader."""
    sink = work_path(spark, "messages")
    stream = topic_table_stream(spark, tables_dir)
    run_to_end(append_stream(stream, sink, work_path(spark, "messages-ckpt"), {"availableNow": True}))
    return spark.read.schema(topics.ENVELOPE_SCHEMA).parquet(sink)


def messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Distinct messages of the topic table, consumed as a stream."""
    return topics.distinct_messages(consume(spark, tables_dir))


def inspect_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct message with its envelope and, for reviews, the review text."""
    return topics.inspect(messages(spark, tables_dir))


def topic_inventory(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages, rows, offset range and time range per topic partition."""
    return topics.inventory(consume(spark, tables_dir))


def parse_review_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable review messages as typed columns with normalized text."""
    r = topics.review_messages(messages(spark, tables_dir))
    return r.select("partition", "offset", "user_id", "business_id", "text", "stars")


def parse_business_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Usable business update messages as typed columns with a normalized name."""
    b = topics.business_messages(messages(spark, tables_dir))
    return b.select("partition", "offset", "business_id", "name", "stars", "city")


def parse_request_messages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid recommendation requests: user, city and keywords."""
    r = topics.requests(messages(spark, tables_dir))
    return r.select("partition", "offset", "user_id", "city_name", "keywords")


def rejected_request_count(spark: SparkSession, tables_dir: str) -> int:
    """Number of request messages that failed validation."""
    c = topics.classify_requests(messages(spark, tables_dir))
    return c.where(F.col("reason").isNotNull()).count()


def publish_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cleaned requests published as keyless JSON messages to a folder sink."""
    msgs = topics.request_messages(topics.requests(messages(spark, tables_dir)))
    sink = work_path(spark, "request-topic")
    topics.publish(msgs, sink, "request")
    return spark.read.parquet(sink).select("partition", "offset", "key", "value")


# DuckDB statements of the same results.
_MSG_CTES = r"""msgs AS (SELECT DISTINCT ON (topic, "partition", "offset") * FROM topic_messages),
p AS (SELECT *, CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                      AND rtrim(value, ' ' || chr(9) || chr(13) || chr(10)) LIKE '%}' THEN value END AS j
      FROM msgs)"""
_MSG_SQL = "WITH " + _MSG_CTES + "\n"


def _s(p):
    """DuckDB: the string at path p of JSON column j, else null."""
    return f"(CASE WHEN json_type(j, '{p}') = 'VARCHAR' THEN j ->> '{p}' END)"


def _n(p):
    """DuckDB: the numeric value at path p of JSON column j, else null."""
    return (f"(CASE WHEN json_type(j, '{p}') IN ('BIGINT','UBIGINT','DOUBLE') AND isfinite(TRY_CAST(j ->> '{p}' AS DOUBLE)) "
            f"THEN TRY_CAST(j ->> '{p}' AS DOUBLE) WHEN json_type(j, '{p}') = 'VARCHAR' AND regexp_matches(j ->> '{p}', "
            r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') THEN TRY_CAST(regexp_extract(j ->> '" + p +
            r"', '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) END)")


_NORM = "lower(regexp_replace({}, '[\\r\\n]', '', 'g'))"
INSPECT_TOPICS_SQL = _MSG_SQL + f"""
SELECT topic, "partition", "offset", key, value, CASE WHEN topic = 'reviews' THEN {_s('$.text')} END AS text FROM p"""
TOPIC_INVENTORY_SQL = """
SELECT topic, "partition", count(DISTINCT "offset") AS messages, count(*) AS rows, min("offset") AS min_offset,
       max("offset") AS max_offset, min(timestamp) AS first_time, max(timestamp) AS last_time
FROM topic_messages GROUP BY topic, "partition\""""
PARSE_REVIEW_MESSAGES_SQL = _MSG_SQL + f"""
SELECT "partition", "offset", {_s('$.user_id')} AS user_id, {_s('$.business_id')} AS business_id,
       {_NORM.format(_s('$.text'))} AS text, {_n('$.stars')} AS stars
FROM p WHERE topic = 'reviews' AND j IS NOT NULL AND length({_s('$.user_id')}) > 0
  AND length({_s('$.business_id')}) > 0 AND {_n('$.stars')} IS NOT NULL"""
PARSE_BUSINESS_MESSAGES_SQL = _MSG_SQL + f"""
SELECT "partition", "offset", {_s('$.business_id')} AS business_id, {_NORM.format(_s('$.name'))} AS name,
       {_n('$.stars')} AS stars, {_s('$.city')} AS city
FROM p WHERE topic = 'meetup' AND j IS NOT NULL AND length({_s('$.business_id')}) > 0"""
REQ_CTES = _MSG_CTES + f"""
, req_raw AS (SELECT "partition", "offset",
           CASE WHEN length({_s('$.user_id')}) > 0 THEN {_s('$.user_id')}
                WHEN json_type(j, '$.user_id') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.user_id' END AS user_id,
           {_s('$.city_name')} AS city_name, {_s('$.keywords')} AS keywords
         FROM p WHERE topic = 'request' AND j IS NOT NULL),
  ok AS (SELECT * FROM req_raw WHERE user_id IS NOT NULL AND length(city_name) > 0)"""
_REQ_SQL = "WITH " + REQ_CTES + "\n"
PARSE_REQUEST_MESSAGES_SQL = _REQ_SQL + "SELECT * FROM ok"
PUBLISH_REQUESTS_SQL = _REQ_SQL + """
SELECT "partition", "offset", NULL::VARCHAR AS key,
       '{"user_id":' || to_json(user_id) || ',"city_name":' || to_json(city_name) || ',"keywords":' ||
       coalesce(to_json(keywords)::VARCHAR, 'null') || '}' AS value
FROM ok"""
