"""Rating files in text layouts: whitespace-separated rating logs, CSV exports
with repeated headers, headerless integer triples, pipe-separated names."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.sources.writers import of_city

INTEGER_TEXT = r"^[+-]?[0-9]+$"
DECIMAL_TEXT = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)$"


def rating_log_lines(ratings: DataFrame, sep: str = "\t") -> DataFrame:
    """One text line per rating: user, item, stars (NA when null) and the epoch,
    which is left out together with its separator when null."""
    stars = F.coalesce(F.col("stars").cast("string"), F.lit("NA"))
    return ratings.select(F.concat_ws(sep, F.col("user_id").cast("string"),
                                      F.col("item_id").cast("string"), stars,
                                      F.col("epoch").cast("string")).alias("value"))


def classify_rating_lines(lines: DataFrame) -> DataFrame:
    """Split each ``value`` line on runs of blanks or tabs.  A good line has
    three or four fields, integer user and item, numeric stars and an integer
    epoch when present; ``reason`` is null for good lines.  No line is taken
    as a header."""
    f = F.split(F.trim(F.col("value"), F.lit(" \t\r\n")), r"[ \t]+")
    n = F.size(f)
    u, i, s, e = (F.get(f, k) for k in range(4))
    reason = (F.when(~n.isin(3, 4), F.lit("field_count"))
              .when(~(u.rlike(INTEGER_TEXT) & i.rlike(INTEGER_TEXT)), F.lit("bad_id"))
              .when(~s.rlike(DECIMAL_TEXT), F.lit("bad_stars"))
              .when((n == 4) & ~e.rlike(INTEGER_TEXT), F.lit("bad_epoch")))
    return lines.select(
        F.col("value").alias("line"), reason.alias("reason"),
        u.try_cast("bigint").alias("user_id"), i.try_cast("bigint").alias("item_id"),
        s.try_cast("double").alias("stars"),
        F.when(n == 4, e.try_cast("bigint")).alias("epoch"))


def read_rating_text(spark: SparkSession, path: str):
    """``(ratings, rejected)`` from whitespace-separated rating text files."""
    c = classify_rating_lines(spark.read.text(path))
    good = c.where(F.col("reason").isNull()).select("user_id", "item_id", "stars", "epoch")
    bad = c.where(F.col("reason").isNotNull()).select("line", "reason")
    return good, bad


def write_rating_text(ratings: DataFrame, path: str, sep: str = "\t") -> None:
    """Write the rating log as separator-delimited text lines."""
    rating_log_lines(ratings, sep).write.mode("errorifexists").text(path)


def read_ratings_csv(spark: SparkSession, path: str) -> DataFrame:
    """The all-city ratings CSV: header ``row,user_id,business_id,stars``,
    column 0 ignored, and every line equal to the header dropped (files
    concatenated from several cities repeat it)."""
    raw = spark.read.schema("c0 string, user_id string, business_id string, stars string").csv(path)
    header = ((F.col("c0") == "row") & (F.col("user_id") == "user_id")
              & (F.col("business_id") == "business_id") & (F.col("stars") == "stars"))
    return raw.where(~header).select("user_id", "business_id", F.col("stars").try_cast("double").alias("stars"))


def read_city_business_ids(spark: SparkSession, path: str, index: DataFrame) -> DataFrame:
    """A city's business-id list (CSV with header; only column 1 is used),
    trimmed and mapped to that city's business index.

    ``path`` holds one folder per city (``city_key=<key>``); ``index`` is
    ``(city_key, kind, id, idx)``.  Ids without a rating get a null index."""
    raw = (spark.read.option("header", True)
           .schema("n string, business_id string, city_key string").csv(path))
    ids = of_city(raw).select("city_key", F.trim(F.col("business_id")).alias("business_id"))
    biz = index.where(F.col("kind") == "business").select(
        "city_key", F.col("id").alias("business_id"), F.col("idx").alias("business_index"))
    return ids.join(biz, ["city_key", "business_id"], "left").select("city_key", "business_id", "business_index")


def read_item_names_text(spark: SparkSession, path: str) -> DataFrame:
    """Pipe-separated ``id|name`` lines as ``(item_id, name)``; the name is the
    raw text after the first pipe (later pipes belong to the name).  Lines
    without a pipe or a numeric id are skipped."""
    raw = spark.read.text(path)
    parts = F.split(F.col("value"), r"\|", 2)
    rows = raw.select(F.trim(F.get(parts, 0)).alias("id"), F.get(parts, 1).alias("name"))
    return (rows.where(F.col("id").rlike(INTEGER_TEXT) & F.col("name").isNotNull())
            .select(F.col("id").cast("bigint").alias("item_id"), "name"))


def read_graph_files(spark: SparkSession, vertices_path: str, edges_path: str):
    """``(vertices, ratings)`` from a vertex file (one id per line) and an edge
    file of ``src,dst,stars`` lines, ready for ``operators.graph.build_graph``."""
    v = spark.read.text(vertices_path).select(F.trim("value").alias("v")).where(F.col("v").rlike(INTEGER_TEXT))
    vertices = v.select(F.col("v").cast("bigint").alias("vertex_id"))
    e = spark.read.schema("user_id string, item_id string, stars string").csv(edges_path)
    ratings = (e.where(F.trim("user_id").rlike(INTEGER_TEXT) & F.trim("item_id").rlike(INTEGER_TEXT))
               .select(F.trim("user_id").cast("bigint").alias("user_id"),
                       F.trim("item_id").cast("bigint").alias("item_id"),
                       F.trim("stars").try_cast("double").alias("stars")))
    return vertices, ratings
