"""Topic messages: the envelope ``(topic, partition, offset, key, value,
timestamp)`` as a Kafka source delivers it, or as files with the same
columns.  Parsers here work on batch and streaming DataFrames alike."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.functions.json_fields import json_number, json_string, json_type, parse_record, utc_timestamp
from tastebud.functions.text import normalize_text

ENVELOPE_SCHEMA = ("topic string, partition int, offset bigint, key string, value string, "
                   "timestamp timestamp")
ENVELOPE = ["topic", "partition", "offset", "key", "value", "timestamp"]


def read_topic_stream(spark: SparkSession, source: str, topics=None, options: dict | None = None,
                      max_files_per_trigger: int | None = None,
                      starting_offsets: str = "earliest") -> DataFrame:
    """Stream of envelopes.  ``source`` is ``kafka:<bootstrap servers>`` for a
    Kafka cluster (``starting_offsets`` applies to a new checkpoint only;
    a restarted query resumes from its checkpoint), otherwise a folder of
    Parquet files with the envelope."""
    if source.startswith("kafka:"):
        r = (spark.readStream.format("kafka")
             .option("kafka.bootstrap.servers", source[len("kafka:"):])
             .option("subscribe", ",".join(topics or ["meetup", "reviews", "request"]))
             .option("startingOffsets", starting_offsets))
        for k, v in (options or {}).items():
            r = r.option(k, v)
        raw = r.load()
        return raw.select("topic", "partition", "offset", F.col("key").cast("string").alias("key"),
                          F.col("value").cast("string").alias("value"), "timestamp")
    r = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    df = r.parquet(source)
    return df if topics is None else df.where(F.col("topic").isin(list(topics)))


def distinct_messages(df: DataFrame, watermark: str | None = None) -> DataFrame:
    """One row per (topic, partition, offset).  On a stream a watermark delay
    bounds what is remembered, but drops messages that come later; without one,
    no message is lost and all keys are remembered."""
    if df.isStreaming and watermark:
        return (df.withWatermark("timestamp", watermark)
                .dropDuplicatesWithinWatermark(["topic", "partition", "offset"]))
    return df.dropDuplicates(["topic", "partition", "offset"])


def inspect(df: DataFrame) -> DataFrame:
    """Envelope fields plus ``text`` of review messages."""
    rec = parse_record(F.col("value"), lambda v: [json_string(v, "$.text").alias("_text")])
    text = F.when(F.col("topic") == "reviews", F.col("_text"))
    return (df.select("topic", "partition", "offset", "key", "value", rec)
            .select("topic", "partition", "offset", "key", "value", text.alias("text")))


def _non_empty(c):
    return c.isNotNull() & (F.length(c) > 0)


def _review_fields(v, as_written: bool = False):
    text = json_string(v, "$.text")
    uid, bid, stars = json_string(v, "$.user_id"), json_string(v, "$.business_id"), json_number(v, "$.stars")
    reason = (F.when(v.isNull(), F.lit("not_json"))
              .when(~(_non_empty(uid) & _non_empty(bid)), F.lit("missing_id"))
              .when(stars.isNull(), F.lit("bad_stars")))
    return [reason.alias("reason"), json_string(v, "$.review_id").alias("review_id"),
            uid.alias("user_id"), bid.alias("business_id"),
            (text if as_written else normalize_text(text)).alias("text"), stars.alias("stars"),
            utc_timestamp(json_string(v, "$.created_at")).alias("created_at")]


_REVIEW_FIELD_NAMES = ["reason", "review_id", "user_id", "business_id", "text", "stars", "created_at"]


def classify_review_messages(df: DataFrame) -> DataFrame:
    """Review messages with ``reason`` null when usable."""
    rec = parse_record(F.col("value"), _review_fields)
    return (df.where(F.col("topic") == "reviews")
            .select("partition", "offset", "timestamp", "value", rec)
            .select("partition", "offset", "timestamp", *[f for f in _REVIEW_FIELD_NAMES], "value"))


def review_messages(df: DataFrame) -> DataFrame:
    """Usable review messages (reason dropped)."""
    return classify_review_messages(df).where(F.col("reason").isNull()).drop("reason")


def review_records(df: DataFrame) -> DataFrame:
    """Review messages as records of their own: text as written, and ``reason`` null
    only with a ``review_id``."""
    rec = parse_record(F.col("value"), lambda v: _review_fields(v, as_written=True))
    nameless = F.when(~_non_empty(F.col("review_id")), F.lit("missing_id"))
    rows = df.where(F.col("topic") == "reviews").select("partition", "offset", "value", rec)
    # Reasons rank as for dump lines: a missing id comes before bad stars.
    reason = F.when(F.col("reason") == "not_json", F.col("reason")).otherwise(F.coalesce(nameless, F.col("reason")))
    return rows.withColumn("reason", reason)


def review_documents(df: DataFrame) -> DataFrame:
    """Usable review messages that have a text, as it was written."""
    rec = parse_record(F.col("value"), lambda v: _review_fields(v, as_written=True))
    return (df.where(F.col("topic") == "reviews").select("partition", "offset", rec)
            .where(F.col("reason").isNull() & F.col("text").isNotNull())
            .select("partition", "offset", "business_id", "stars", "text"))


def _business_fields(v):
    bid = json_string(v, "$.business_id")
    return [(v.isNotNull() & _non_empty(bid)).alias("ok"), bid.alias("business_id"),
            normalize_text(json_string(v, "$.name")).alias("name"),
            json_number(v, "$.stars").alias("stars"), json_string(v, "$.city").alias("city"),
            utc_timestamp(json_string(v, "$.updated_at")).alias("updated_at")]


def business_messages(df: DataFrame) -> DataFrame:
    """Business update messages with a non-empty string business_id."""
    rec = parse_record(F.col("value"), _business_fields)
    return (df.where(F.col("topic") == "meetup")
            .select("partition", "offset", "timestamp", rec)
            .where(F.col("ok")).drop("ok"))


def _request_fields(strict: bool):
    def fields(v):
        t = json_type(v, "$.user_id")
        as_text = json_string(v, "$.user_id")
        # An integral decimal in the VARIANT may have been written 7.0; only
        # digits in the message text count as an integer.
        dec0 = F.when(t.rlike(r"^DECIMAL\(\d+,0\)$"),
                      F.get_json_object(F.col("value"), "$.user_id").rlike(r"^-?[0-9]+$")).otherwise(F.lit(False))
        as_int = F.when(t.isin("BIGINT", "INT", "SMALLINT", "TINYINT") | dec0,
                        F.try_variant_get(v, "$.user_id", "decimal(38,0)").cast("string"))
        text_ok = _non_empty(as_text) if strict else as_text.isNotNull()
        uid = F.coalesce(F.when(text_ok, as_text), as_int)
        city = json_string(v, "$.city_name")
        city_ok = _non_empty(city) if strict else city.isNotNull()
        reason = (F.when(v.isNull(), F.lit("not_json"))
                  .when(uid.isNull(), F.lit("bad_user"))
                  .when(~city_ok, F.lit("bad_city")))
        return [reason.alias("reason"), uid.alias("user_id"), city.alias("city_name"),
                json_string(v, "$.keywords").alias("keywords"),
                utc_timestamp(json_string(v, "$.sent_at")).alias("sent_at")]
    return fields


def classify_requests(df: DataFrame, strict: bool = True) -> DataFrame:
    """Request messages with ``reason`` null when valid: a JSON object whose
    user_id is a string or an integer and whose city_name is a string, both
    non-empty when ``strict``.  Integer ids become their plain decimal text."""
    rec = parse_record(F.col("value"), _request_fields(strict))
    return (df.where(F.col("topic") == "request")
            .select("partition", "offset", "timestamp", rec))


def requests(df: DataFrame, strict: bool = True) -> DataFrame:
    """Valid request messages (reason dropped)."""
    return classify_requests(df, strict).where(F.col("reason").isNull()).drop("reason")


def inventory(df: DataFrame) -> DataFrame:
    """Per topic partition: distinct offsets, rows read, offset and time range."""
    return df.groupBy("topic", "partition").agg(
        F.count_distinct("offset").alias("messages"), F.count(F.lit(1)).alias("rows"),
        F.min("offset").alias("min_offset"), F.max("offset").alias("max_offset"),
        F.min("timestamp").alias("first_time"), F.max("timestamp").alias("last_time"))


def request_messages(reqs: DataFrame) -> DataFrame:
    """Keyless messages ``{user_id, city_name, keywords}`` for the request topic."""
    from tastebud.sources.api import to_json_object
    return reqs.select("partition", "offset", F.lit(None).cast("string").alias("key"),
                       to_json_object("user_id", "city_name", "keywords").alias("value"))


def publish(messages: DataFrame, sink: str, topic: str | None = None) -> None:
    """Write ``(key, value[, topic])`` rows to Kafka (``kafka:<servers>``) or
    append them as Parquet files to a folder sink."""
    if sink.startswith("kafka:"):
        out = messages if topic is None else messages.withColumn("topic", F.lit(topic))
        (out.select("topic", "key", "value").write.format("kafka")
         .option("kafka.bootstrap.servers", sink[len("kafka:"):]).save())
        return
    out = messages if topic is None else messages.withColumn("topic", F.lit(topic))
    out.write.mode("append").parquet(sink)
