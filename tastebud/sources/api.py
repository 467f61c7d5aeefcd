"""Landed responses of the business search service.

Bodies are parsed once into a VARIANT; records are renamed structurally
(``id`` -> ``business_id``, ``rating`` -> ``stars``), so values that merely
contain words such as "rating" are never touched."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.functions.json_fields import (
    json_integer,
    json_number,
    json_string,
    json_type,
    parse_json_object,
    utc_timestamp,
)


def usable_responses(responses: DataFrame, endpoint: str) -> DataFrame:
    """Responses of ``endpoint`` with status 200 whose body is a JSON object."""
    return (responses.where((F.col("endpoint") == endpoint) & (F.col("status") == 200))
            .withColumn("_v", parse_json_object(F.col("body")))
            .where(F.col("_v").isNotNull()))


def _elements(df: DataFrame, path: str) -> DataFrame:
    arr = F.when(json_type(F.col("_v"), path).startswith("ARRAY"),
                 F.try_variant_get(F.col("_v"), path, "array<variant>"))
    keep = [c for c in df.columns if c != "_v"]
    return df.select(*keep, F.posexplode(arr).alias("position", "_e"))


def flatten_businesses(responses: DataFrame) -> DataFrame:
    """One row per element of ``businesses`` with a non-empty string id."""
    e = F.col("_e")
    rows = _elements(usable_responses(responses, "search"), "$.businesses")
    bid = json_string(e, "$.id")
    addr = F.when(json_type(e, "$.location.display_address").startswith("ARRAY"),
                  F.try_variant_get(e, "$.location.display_address", "array<string>"))
    cats = F.when(json_type(e, "$.categories").startswith("ARRAY"),
                  F.try_variant_get(e, "$.categories", "array<array<string>>"))
    return (rows.where(bid.isNotNull() & (F.length(bid) > 0))
            .select("response_id", F.col("position").cast("int"), bid.alias("business_id"),
                    json_string(e, "$.name").alias("name"), json_string(e, "$.city").alias("city"),
                    json_number(e, "$.rating").alias("stars"),
                    json_integer(e, "$.review_count").alias("review_count"),
                    F.array_join(addr, ", ").alias("address"),
                    F.transform(cats, lambda p: F.get(p, 0)).alias("categories")))


def flatten_reviews(responses: DataFrame) -> DataFrame:
    """One row per element of ``reviews`` with the response's business id.
    ``user_id`` is user.id when it is a non-empty string, else user.name."""
    e = F.col("_e")
    rows = _elements(usable_responses(responses, "reviews"), "$.reviews")
    uid = json_string(e, "$.user.id")
    uname = json_string(e, "$.user.name")
    created = json_string(e, "$.time_created")
    return rows.select(
        "response_id", F.col("position").cast("int"), "business_id",
        F.when(F.length(uid) > 0, uid).otherwise(uname).alias("user_id"),
        uname.alias("user_name"), json_number(e, "$.rating").alias("stars"),
        json_string(e, "$.text").alias("text"),
        utc_timestamp(created).alias("created_at"))


def to_json_object(*cols) -> "F.Column":
    """Compact JSON object of ``cols`` in order, nulls written as null."""
    return F.to_json(F.struct(*cols), {"ignoreNullFields": "false"})


def records_to_messages(businesses: DataFrame, reviews: DataFrame) -> DataFrame:
    """One message per flattened record: businesses to topic ``meetup``,
    reviews to ``reviews``; ``(response_id, position, topic, key, value)``."""
    b = businesses.select("response_id", "position", F.lit("meetup").alias("topic"),
                          F.lit(None).cast("string").alias("key"),
                          to_json_object("business_id", "name", "stars", "city").alias("value"))
    r = reviews.select("response_id", "position", F.lit("reviews").alias("topic"),
                       F.lit(None).cast("string").alias("key"),
                       to_json_object("user_id", "business_id", "stars", "text").alias("value"))
    return b.unionByName(r)
