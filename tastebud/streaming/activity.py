"""Live activity of each city by day: reviews, their mean stars, and requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastebud.functions.text import city_key
from tastebud.functions.time import utc_date
from tastebud.operators.etl import latest_per_key
from tastebud.session import checkpoint_root
from tastebud.sources import topics

DAY = ["city_key", "day"]


def city_activity(messages: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(city_key, day, reviews, mean_stars, requests)`` of review and request
    messages, a stream or not.  Each message counts once, for the UTC day of its own
    time, or of its append if it states none.  ``businesses`` (one row for each
    ``business_id``, with ``city_key``) tells the city of a review; unknown
    businesses count under a null city."""
    reviews = topics.review_messages(messages).select(
        F.lit("reviews").alias("topic"), "partition", "offset", "business_id", "stars",
        F.lit(None).cast("string").alias("city_name"), F.coalesce("created_at", "timestamp").alias("time"))
    requests = topics.requests(messages).select(
        F.lit("request").alias("topic"), "partition", "offset", F.lit(None).cast("string").alias("business_id"),
        F.lit(None).cast("double").alias("stars"), "city_name", F.coalesce("sent_at", "timestamp").alias("time"))
    located = (topics.distinct_messages(reviews.unionByName(requests))
               .join(businesses.select("business_id", F.col("city_key").alias("business_city")), "business_id", "left"))
    return (located.groupBy(F.coalesce(city_key(F.col("city_name")), "business_city").alias("city_key"),
                            utc_date(F.col("time")).alias("day"))
            .agg(F.count_if(F.col("topic") == "reviews").alias("reviews"), F.avg("stars").alias("mean_stars"),
                 F.count_if(F.col("topic") == "request").alias("requests")))


def start_city_activity(stream: DataFrame, businesses: DataFrame, table_dir: str, checkpoint_dir: str,
                        trigger: dict | None = None) -> StreamingQuery:
    """Keep the activity of every city and day current from the topics.

    ``businesses`` are parsed business lines; the newest line of each counts, as of
    the start.  Every batch appends the rows it changed.  Offsets and sums live in
    the state store, so nothing counts twice after a restart, and a message counts
    for its day however late it comes."""
    checkpoint_root(stream.sparkSession)
    cities = (latest_per_key(businesses.select("business_id", "line_no", "city"), "business_id", ["line_no"])
              .select("business_id", city_key(F.col("city")).alias("city_key")).checkpoint())

    def save(rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch)).write.mode("append").parquet(table_dir)

    return (city_activity(stream, cities).writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1500 milliseconds"})).foreachBatch(save).start())


def current_activity(spark: SparkSession, table_dir: str) -> DataFrame:
    """The newest row of every city and day."""
    newest = F.max_by(F.struct("reviews", "mean_stars", "requests"), "batch").alias("newest")
    return spark.read.parquet(table_dir).groupBy(*DAY).agg(newest).select(*DAY, "newest.*")
