"""Analyses of landed search-service responses and of business search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators.etl import latest_per_key
from tastebud.operators.search import matching_businesses
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import businesses, read_table, reviews
from tastebud.session import work_path
from tastebud.plans import topics as topics_sql
from tastebud.sources import api, topics


def _responses(spark, tables_dir):
    return read_table(spark, tables_dir, "api_responses")


def flatten_business_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per business returned by a successful search response."""
    return api.flatten_businesses(_responses(spark, tables_dir))


def flatten_review_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per review returned by a successful reviews response."""
    return api.flatten_reviews(_responses(spark, tables_dir))


def publish_responses(responses: DataFrame, sink: str) -> DataFrame:
    """Whole producer job: flatten landed responses and publish one JSON
    message per record (businesses to ``meetup``, reviews to ``reviews``) to a
    Kafka cluster (``kafka:<servers>``) or a folder sink."""
    msgs = api.records_to_messages(api.flatten_businesses(responses), api.flatten_reviews(responses))
    topics.publish(msgs.select("topic", "key", "value", "response_id", "position"), sink)
    return msgs


def api_responses_to_topics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Messages produced from the landed responses, published to a folder sink."""
    sink = work_path(spark, "topics")
    publish_responses(_responses(spark, tables_dir), sink)
    out = spark.read.parquet(sink)
    return out.select("response_id", "position", "topic", "value")


def search_businesses(spark: SparkSession, tables_dir: str):
    """``(searches, businesses)``: distinct landed (term, location) pairs and
    the newest line of every parsed business."""
    s = (_responses(spark, tables_dir).where(F.col("endpoint") == "search")
         .where(F.col("term").isNotNull() & F.col("location").isNotNull())
         .select("term", "location").distinct()
         .withColumn("_city", F.substring_index(F.col("location"), ",", 1)))
    b = latest_per_key(businesses(spark, tables_dir).drop("is_open"), "business_id", ["line_no"])
    return s, b


def search_hits(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` best matching businesses of every landed search, with full records."""
    s, b = search_businesses(spark, tables_dir)
    return matching_businesses(s, b, ["term", "location"], "term", "_city", k)


def search_businesses_top3(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Top three matching businesses of each landed search."""
    h = search_hits(spark, tables_dir)
    return h.select("term", "location", F.col("rank").cast("int"), "business_id", "name", "stars")


def search_hit_details(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full record of each search's first hit."""
    h = search_hits(spark, tables_dir, 1)
    return h.select("term", "location", "business_id", "name", "full_address", "city",
                    "categories", "stars", "review_count")


def reviews_of_search_hits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every review line of a business found by any search (each line once)."""
    hits = search_hits(spark, tables_dir).select("business_id").distinct()
    r = reviews(spark, tables_dir).join(hits, "business_id", "left_semi")
    return r.select("line_no", "review_id", "business_id", "user_id", "stars", "text")


def keyword_answers(reqs: DataFrame, biz: DataFrame, k: int = 3) -> DataFrame:
    """Each request with up to ``k`` matching business ids of its city."""
    hits = matching_businesses(reqs, biz, ["partition", "offset"], "keywords", "city_name", k)
    lists = hits.groupBy("partition", "offset").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("rank", "business_id"))),
                    lambda x: x["business_id"]).alias("matches"))
    return (reqs.join(lists, ["partition", "offset"], "left")
            .select("partition", "offset", "user_id", "city_name", "keywords",
                    F.coalesce("matches", F.array().cast("array<string>")).alias("matches")))


def request_keyword_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each recommendation request answered by keyword search in its city."""
    msgs = topics.distinct_messages(read_table(spark, tables_dir, "topic_messages"))
    reqs = topics.requests(msgs)
    b = latest_per_key(businesses(spark, tables_dir).drop("is_open"), "business_id", ["line_no"])
    return keyword_answers(reqs, b)


# DuckDB statements of the same results.
_RESP_SQL = r"""
WITH ok AS (SELECT * FROM api_responses
            WHERE status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT'
              AND rtrim(body, ' ' || chr(9) || chr(13) || chr(10)) LIKE '%}'),
bel AS (SELECT response_id, business_id AS parent, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position,
               unnest(arr) AS e
        FROM (SELECT response_id, business_id, CAST(json_extract(body, '$.businesses') AS JSON[]) AS arr
              FROM ok WHERE endpoint = 'search' AND json_type(body, '$.businesses') = 'ARRAY')),
rel AS (SELECT response_id, business_id AS parent, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position,
               unnest(arr) AS e
        FROM (SELECT response_id, business_id, CAST(json_extract(body, '$.reviews') AS JSON[]) AS arr
              FROM ok WHERE endpoint = 'reviews' AND json_type(body, '$.reviews') = 'ARRAY'))
"""


def _num(p):
    return (f"(CASE WHEN json_type(e, '{p}') IN ('BIGINT','UBIGINT','DOUBLE') THEN TRY_CAST(e ->> '{p}' AS DOUBLE) "
            f"WHEN json_type(e, '{p}') = 'VARCHAR' AND regexp_matches(e ->> '{p}', "
            r"'^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$') THEN TRY_CAST(regexp_extract(e ->> '" + p +
            r"', '^\s*([+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+))\s*$', 1) AS DOUBLE) END)")


def _str(p):
    return f"(CASE WHEN json_type(e, '{p}') = 'VARCHAR' THEN e ->> '{p}' END)"


FLATTEN_BUSINESS_RESPONSES_SQL = _RESP_SQL + f"""
SELECT response_id, position, {_str('$.id')} AS business_id, {_str('$.name')} AS name,
       {_str('$.city')} AS city, {_num('$.rating')} AS stars,
       CASE WHEN json_type(e, '$.review_count') IN ('BIGINT','UBIGINT') THEN (e ->> '$.review_count')::BIGINT
            WHEN json_type(e, '$.review_count') = 'VARCHAR' AND regexp_matches(e ->> '$.review_count', '^[0-9]+$')
            THEN (e ->> '$.review_count')::BIGINT END AS review_count,
       CASE WHEN json_type(e, '$.location.display_address') = 'ARRAY' THEN
         array_to_string(list_filter(json_extract_string(e, '$.location.display_address[*]'), lambda x: x IS NOT NULL), ', ') END AS address,
       CASE WHEN json_type(e, '$.categories') = 'ARRAY' THEN
         list_transform(CAST(json_extract(e, '$.categories') AS JSON[]), lambda p: json_extract_string(p, '$[0]')) END AS categories
FROM bel WHERE coalesce(length({_str('$.id')}), 0) > 0"""
FLATTEN_REVIEW_RESPONSES_SQL = _RESP_SQL + f"""
SELECT response_id, position, parent AS business_id,
       CASE WHEN length({_str('$.user.id')}) > 0 THEN {_str('$.user.id')} ELSE {_str('$.user.name')} END AS user_id,
       {_str('$.user.name')} AS user_name, {_num('$.rating')} AS stars, {_str('$.text')} AS text,
       TRY_CAST({_str('$.time_created')} AS TIMESTAMP) AS created_at
FROM rel"""
_SEARCH_SQL = """
, lb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rk FROM biz)
         WHERE rk = 1),
  s AS (SELECT DISTINCT term, location FROM api_responses
        WHERE endpoint = 'search' AND term IS NOT NULL AND location IS NOT NULL),
  m AS (SELECT s.term, s.location, lb.* FROM s JOIN lb
        ON lower(replace(lb.city, ' ', '')) = lower(replace(split_part(s.location, ',', 1), ' ', ''))
        WHERE contains(lower(lb.name), lower(trim(s.term)))
           OR coalesce(list_bool_or(list_transform(lb.categories, lambda c: contains(lower(c), lower(trim(s.term))))), false)),
  hits AS (SELECT *, row_number() OVER (PARTITION BY term, location ORDER BY stars DESC NULLS LAST, business_id) AS rnk
           FROM m)
"""
SEARCH_BUSINESSES_TOP3_SQL = with_dumps(_SEARCH_SQL + """
SELECT term, location, CAST(rnk AS INTEGER) AS rank, business_id, name, stars FROM hits WHERE rnk <= 3""")
SEARCH_HIT_DETAILS_SQL = with_dumps(_SEARCH_SQL + """
SELECT term, location, business_id, name, full_address, city, categories, stars, review_count
FROM hits WHERE rnk = 1""")
REVIEWS_OF_SEARCH_HITS_SQL = with_dumps(_SEARCH_SQL + """
SELECT line_no, review_id, business_id, user_id, stars, text FROM rev
WHERE business_id IN (SELECT business_id FROM hits WHERE rnk <= 3)""")


def _js(expr):
    return f"coalesce(CAST(to_json({expr}) AS VARCHAR), 'null')"


API_RESPONSES_TO_TOPICS_SQL = f"""
WITH fb AS ({FLATTEN_BUSINESS_RESPONSES_SQL}),
fr AS ({FLATTEN_REVIEW_RESPONSES_SQL})
SELECT response_id, position, 'meetup' AS topic,
       '{{"business_id":' || {_js('business_id')} || ',"name":' || {_js('name')} || ',"stars":' ||
       {_js('stars')} || ',"city":' || {_js('city')} || '}}' AS value
FROM fb
UNION ALL
SELECT response_id, position, 'reviews',
       '{{"user_id":' || {_js('user_id')} || ',"business_id":' || {_js('business_id')} || ',"stars":' ||
       {_js('stars')} || ',"text":' || {_js('text')} || '}}'
FROM fr"""
REQUEST_KEYWORD_MATCHES_SQL = with_dumps(
    ", " + topics_sql.REQ_CTES + """,
  lb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rk FROM biz)
         WHERE rk = 1),
  m AS (SELECT ok."partition", ok."offset", lb.business_id, lb.stars FROM ok JOIN lb
        ON lower(replace(lb.city, ' ', '')) = lower(replace(ok.city_name, ' ', ''))
        WHERE contains(lower(lb.name), lower(trim(ok.keywords)))
           OR coalesce(list_bool_or(list_transform(lb.categories, lambda c: contains(lower(c), lower(trim(ok.keywords))))), false)),
  r AS (SELECT *, row_number() OVER (PARTITION BY "partition", "offset" ORDER BY stars DESC NULLS LAST, business_id) AS rnk
        FROM m),
  l AS (SELECT "partition", "offset", list(business_id ORDER BY rnk) AS matches FROM r WHERE rnk <= 3 GROUP BY ALL)
SELECT ok."partition", ok."offset", ok.user_id, ok.city_name, ok.keywords,
       coalesce(l.matches, []::VARCHAR[]) AS matches
FROM ok LEFT JOIN l USING ("partition", "offset")""")
