"""Streaming ingest of review and business messages into keyed tables, and
a running tally of reviews per business.

Each ingest appends the parsed messages of every micro-batch to a log folder
through Spark's file sink, whose commit log makes the append exactly-once:
after a restart the job resumes from its checkpoint, and a replayed batch is
not written twice.  The keyed table is the newest version per key over that
log (a per-key ``max_by``, aggregated partially before its shuffle), so late
messages simply lose on version and no watermark or in-memory state is
needed.  Re-read copies of one message (same topic, partition, offset) are
identical rows and change no maximum.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastebud.operators.etl import latest_per_key
from tastebud.session import table_path
from tastebud.sources import topics

_OLDEST = "0001-01-01 00:00:00"


def topic_stream(spark: SparkSession, source: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Envelope stream from Kafka (``kafka:<servers>``) or a Parquet folder."""
    return topics.read_topic_stream(spark, source, max_files_per_trigger=max_files_per_trigger)


def topic_table_stream(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The table ``topic_messages`` as a stream.  A streaming source takes folders
    and patterns but no single file; the path as a pattern matches the table whether
    it is one file or a folder of part files."""
    path = table_path(tables_dir, "topic_messages")
    return topic_stream(spark, f"{path[:-1]}[{path[-1]}]")


def append_stream(df: DataFrame, log_dir: str, checkpoint_dir: str, trigger: dict) -> StreamingQuery:
    """Append a stream to a Parquet folder, each micro-batch once."""
    return (df.writeStream.format("parquet").outputMode("append")
            .option("checkpointLocation", checkpoint_dir).trigger(**trigger).start(log_dir))


def ingest_reviews(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Start the review ingest: every review message (with its skip reason)
    is appended to ``table_dir``/log."""
    parsed = topics.classify_review_messages(stream.where(F.col("topic") == "reviews"))
    return append_stream(parsed.drop("value"), f"{table_dir.rstrip('/')}/log", checkpoint_dir,
                         trigger or {"processingTime": "1500 milliseconds"})


def _log_rows(spark: SparkSession, table_dir: str) -> DataFrame:
    return spark.read.parquet(f"{table_dir.rstrip('/')}/log")


def _latest_reviews(rows: DataFrame) -> DataFrame:
    """Highest-version row per user (created_at, missing oldest; partition; offset)."""
    ver = F.coalesce("created_at", F.lit(_OLDEST).cast("timestamp"))
    cols = [c for c in rows.columns if c != "user_id"]
    best = latest_per_key(rows.withColumn("_v", ver), "user_id", ["_v", "partition", "offset"])
    return best.select("user_id", *cols)


def review_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Current keyed table: the highest-version review message per user
    (created_at, missing oldest; then partition; then offset)."""
    rows = _log_rows(spark, table_dir).where(F.col("reason").isNull())
    return _latest_reviews(rows).select("user_id", "review_id", "business_id", "stars", "text", "created_at")


def skipped_reviews(spark: SparkSession, table_dir: str) -> DataFrame:
    """Count of skipped review messages by reason."""
    log = _log_rows(spark, table_dir).where(F.col("reason").isNotNull())
    return (log.dropDuplicates(["partition", "offset"]).groupBy("reason")
            .agg(F.count(F.lit(1)).alias("messages")))


def ingest_businesses(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                      trigger: dict | None = None) -> StreamingQuery:
    """Start the business ingest: valid business messages appended to the log."""
    parsed = topics.business_messages(stream.where(F.col("topic") == "meetup"))
    return append_stream(parsed, f"{table_dir.rstrip('/')}/log", checkpoint_dir,
                         trigger or {"processingTime": "1500 milliseconds"})


def _latest_businesses(rows: DataFrame) -> DataFrame:
    ver = F.coalesce("updated_at", F.lit(_OLDEST).cast("timestamp"))
    cols = [c for c in rows.columns if c != "business_id"]
    best = latest_per_key(rows.withColumn("_v", ver), "business_id", ["_v", "partition", "offset"])
    return best.select("business_id", *cols)


def business_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """Latest name, stars and city per business (updated_at, then partition,
    then offset); the stored name is the normalized name, never the id."""
    best = _latest_businesses(_log_rows(spark, table_dir))
    return best.select("business_id", "name", "stars", "city", "updated_at")


def ingest_review_tallies(stream: DataFrame, table_dir: str, checkpoint_dir: str,
                          trigger: dict | None = None) -> StreamingQuery:
    """Start the running tally of review messages per business.

    Spark's state store remembers the offsets seen and each business's sums, so a
    batch reads only new messages and copies of old ones change nothing.  Every
    batch appends the businesses it changed; one that is repeated after a failure
    appends the same rows."""
    fresh = topics.distinct_messages(topics.review_messages(stream.where(F.col("topic") == "reviews"))
                                     .withColumn("topic", F.lit("reviews")))
    sums = fresh.groupBy("business_id").agg(F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
                                            F.max("created_at").alias("last_created_at"))

    def save(rows: DataFrame, batch: int) -> None:
        rows.withColumn("batch", F.lit(batch)).write.mode("append").parquet(f"{table_dir.rstrip('/')}/tallies")

    return (sums.writeStream.outputMode("update").option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1500 milliseconds"})).foreachBatch(save).start())


def review_tallies(spark: SparkSession, table_dir: str) -> DataFrame:
    """Per business: review messages, mean stars and latest valid created_at."""
    changed = spark.read.parquet(f"{table_dir.rstrip('/')}/tallies")
    return latest_per_key(changed, "business_id", ["batch"]).drop("batch")


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an available-now query and surface its failure, if any."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
