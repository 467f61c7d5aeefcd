"""Serving tables: user and business cells loaded from the dumps, then kept
current from the review and business topics.

The load and the two streams write to places of their own, and a cell's source
decides between them when the tables are read.  So the order in which loads and
messages arrive does not matter, and repeating any of them changes nothing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.functions.text import one_decimal
from tastebud.operators import keyed
from tastebud.plans.cells import KEYED_PROFILES_LOAD_SQL, profile_cells
from tastebud.plans.streams import BUSINESS_STREAM_INGEST_SQL, REVIEW_STREAM_INGEST_SQL
from tastebud.plans.tables import labeled
from tastebud.session import work_path
from tastebud.streaming import ingest


def refresh_serving_tables(spark: SparkSession, reviews: DataFrame | None, messages: DataFrame, location: str) -> DataFrame:
    """Whole serving job: add the cells of labeled ``reviews`` (skipped if None),
    consume what is new in the stream ``messages``, and return the current cells.
    Both streams keep their progress under ``location``."""
    location = location.rstrip("/")
    if reviews is not None:
        # Of several loads, the newest value of a cell counts.
        cells = profile_cells(reviews).withColumn("version", F.unix_millis(F.current_timestamp()))
        cells.write.mode("append").parquet(f"{location}/dumps")
    once = {"availableNow": True}
    running = [ingest.ingest_reviews(messages, f"{location}/users", f"{location}/progress/users", once),
               ingest.ingest_businesses(messages, f"{location}/businesses", f"{location}/progress/businesses", once)]
    for query in running:
        ingest.run_to_end(query)
    return serving_cells(spark, location)


def serving_cells(spark: SparkSession, location: str) -> DataFrame:
    """``(row_key, family, qualifier, value, source)`` of every current cell.

    A user's streamed review replaces all cells of the dumped one.  A business's
    streamed name, stars and city replace or join its dumped cells."""
    location = location.rstrip("/")
    columns = ["row_key", "family", "qualifier", "value"]
    dumped = keyed.visible_cells(spark.read.schema(keyed.RECORD_SCHEMA).parquet(f"{location}/dumps")).select(*columns)
    users = ingest.review_table(spark, f"{location}/users")
    businesses = ingest.business_table(spark, f"{location}/businesses")
    streamed = keyed.to_cells(users, "user_id", "review", {
        "text": F.col("text"), "business_id": F.col("business_id"), "stars": one_decimal(F.col("stars"))}).unionByName(
        keyed.to_cells(businesses, "business_id", "business", {
            "name": F.col("name"), "stars": one_decimal(F.col("stars")), "city": F.col("city")})).select(*columns)
    replaced = users.select(F.col("user_id").alias("row_key"), F.lit("review").alias("family"))
    kept = (dumped.join(replaced, ["row_key", "family"], "left_anti")
            .join(streamed.select(*columns[:3]), columns[:3], "left_anti"))
    return (kept.withColumn("source", F.lit("dump")).unionByName(streamed.withColumn("source", F.lit("stream")))
            .select(*columns, "source"))


def serving_table_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Serving cells after a load of the dumps and the whole of both topics."""
    return refresh_serving_tables(spark, labeled(spark, tables_dir), ingest.topic_table_stream(spark, tables_dir), work_path(spark, "serving"))


# DuckDB statement of the same cells.
SERVING_TABLE_REFRESH_SQL = f"""
WITH dumped AS ({KEYED_PROFILES_LOAD_SQL}), users AS ({REVIEW_STREAM_INGEST_SQL}), businesses AS ({BUSINESS_STREAM_INGEST_SQL}),
streamed AS (
  SELECT user_id AS row_key, 'review' AS family, unnest(['text', 'business_id', 'stars']) AS qualifier,
         unnest([text, business_id, printf('%.1f', stars)]) AS value FROM users
  UNION ALL
  SELECT business_id, 'business', unnest(['name', 'stars', 'city']), unnest([name, printf('%.1f', stars), city]) FROM businesses)
SELECT *, 'stream' AS source FROM streamed WHERE value IS NOT NULL
UNION ALL
SELECT row_key, family, qualifier, value, 'dump' FROM dumped
WHERE NOT (family = 'review' AND row_key IN (SELECT user_id FROM users))
  AND (row_key, family, qualifier) NOT IN (SELECT (row_key, family, qualifier) FROM streamed WHERE value IS NOT NULL)"""
