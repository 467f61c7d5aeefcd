"""Streaming recommendation requests answered from per-city factor models.

Every micro-batch (default trigger: 1.5 seconds) parses its requests, routes
each one to the model of its own city (city name with spaces removed, case
kept) and writes the answers to ``sink/batch=<id>``.  A batch whose folder is
already complete is skipped, so a restart from the checkpoint answers every
request once.  Unknown cities and users get a status row instead of being
dropped."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastebud.functions.text import city_key
from tastebud.operators.factorization import business_vectors, recommend
from tastebud.session import checkpoint_root
from tastebud.sources import topics

ANSWER_COLUMNS = ["partition", "offset", "user_id", "city_name", "keywords", "status", "recommended"]


def answer(reqs: DataFrame, factors: DataFrame, k: int = 3, businesses: DataFrame | None = None) -> DataFrame:
    """``reqs``: (partition, offset, user_id, city_name, keywords);
    ``factors``: (city_key, kind, id, features); ``businesses``: stored
    business vectors to reuse.  One answer per request; only the requested
    cities' factors are touched (the factor folders are partitioned by city)."""
    r = reqs.withColumn("city_key", city_key(F.col("city_name")))
    asked = r.select("city_key", "user_id").distinct()
    asked_cities = asked.select("city_key").distinct()
    mine = factors.join(asked_cities, "city_key", "left_semi")
    cities = mine.select("city_key").distinct().withColumn("_has_city", F.lit(True))
    users = (mine.where(F.col("kind") == "user").join(asked.withColumnRenamed("user_id", "id"),
                                                       ["city_key", "id"], "left_semi")
             .select("city_key", F.col("id").alias("user_id")).withColumn("_has_user", F.lit(True)))
    recs = recommend(mine, k, asked, businesses)
    lists = recs.groupBy("city_key", "user_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("position", "business_id"))),
                    lambda x: x["business_id"]).alias("_recs"))
    out = (r.join(cities, "city_key", "left").join(users, ["city_key", "user_id"], "left")
           .join(lists, ["city_key", "user_id"], "left"))
    status = (F.when(F.col("_has_city").isNull(), F.lit("unknown_city"))
              .when(F.col("_has_user").isNull(), F.lit("unknown_user")).otherwise(F.lit("ok")))
    recommended = F.when(status == "ok", F.coalesce("_recs", F.array().cast("array<string>"))) \
        .otherwise(F.array().cast("array<string>"))
    times = [c for c in ("timestamp",) if c in reqs.columns]
    return out.select("partition", "offset", *times, "user_id", "city_name", "keywords",
                      status.alias("status"), recommended.alias("recommended"))


def render(answers: DataFrame) -> DataFrame:
    """Adds ``rendered``: user, city, keywords and the recommended ids."""
    text = F.format_string("user %s in %s asked for %s: %s", F.col("user_id"), F.col("city_name"),
                           F.coalesce(F.col("keywords"), F.lit("")),
                           F.when(F.col("status") == "ok", F.array_join("recommended", ", "))
                           .otherwise(F.col("status")))
    return answers.withColumn("rendered", text)


def _batch_done(spark: SparkSession, folder: str) -> bool:
    """Whether some attempt at a batch was written to its end."""
    p = spark._jvm.org.apache.hadoop.fs.Path(folder, "attempt=*/_SUCCESS")
    return len(p.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(p) or []) > 0


def start_request_stream(stream: DataFrame, factors: DataFrame, sink: str, checkpoint_dir: str,
                         k: int = 3, trigger: dict | None = None) -> StreamingQuery:
    """Start answering the request topic of ``stream`` into ``sink``."""
    spark = stream.sparkSession
    # Business vectors are stored once for the life of the stream.
    checkpoint_root(spark)
    businesses = business_vectors(factors).checkpoint(eager=True)

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        target = f"{sink.rstrip('/')}/batch={batch_id:012d}"
        if _batch_done(spark, target):
            return
        reqs = topics.requests(topics.distinct_messages(batch), strict=False)
        answered = render(answer(reqs, factors, k, businesses)).withColumn("answered_at", F.current_timestamp())
        answered.write.parquet(f"{target}/attempt={uuid.uuid4().hex}")

    return (stream.where(F.col("topic") == "request").writeStream.foreachBatch(per_batch)
            .option("checkpointLocation", checkpoint_dir)
            .trigger(**(trigger or {"processingTime": "1500 milliseconds"})).start())


def answers(spark: SparkSession, sink: str) -> DataFrame:
    """All answers written so far, one per request message.  Each attempt at a
    batch has a folder of its own, so a batch that failed half-way is repeated
    beside what it left."""
    return spark.read.parquet(sink).drop("attempt").dropDuplicates(["partition", "offset"])


def latency_report(spark: SparkSession, sink: str) -> DataFrame:
    """One row for each micro-batch with requests: how many it answered, how many of
    them named an unknown city or user, and the seconds from a request's append to
    the start of its answer.  A request that several batches read counts in the
    first, so the counts add up to the requests."""
    rows = spark.read.parquet(sink)
    firsts = rows.groupBy("partition", "offset").agg(
        F.min_by(F.struct("batch", "status", "timestamp", "answered_at"), F.struct("batch", "answered_at")).alias("a"))
    waited = F.unix_micros("answered_at") / 1e6 - F.unix_micros("timestamp") / 1e6
    return (firsts.select("a.*").withColumn("waited", waited).groupBy("batch").agg(
        F.count(F.lit(1)).alias("requests"), F.count_if(F.col("status") == "unknown_city").alias("unknown_cities"),
        F.count_if(F.col("status") == "unknown_user").alias("unknown_users"),
        F.percentile_approx("waited", 0.5).alias("median_seconds"), F.max("waited").alias("longest_seconds")))
