"""Analyses of the raw business and review dumps (parsing, ETL, summaries)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.functions.text import city_key, normalize_text
from tastebud.operators import etl
from tastebud.operators.indexing import dense_index, number_rows
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import businesses, labeled, read_table, reviews
from tastebud.session import work_path
from tastebud.sources import dumps, writers


def parse_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed business rows from the business dump, one per usable line."""
    return businesses(spark, tables_dir)


def parse_reviews(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed review rows from the review dump, votes flattened."""
    return reviews(spark, tables_dir)


def business_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business lines that cannot be used, each with its first failing reason."""
    return dumps.business_quarantine(read_table(spark, tables_dir, "business_json"))


def review_line_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review lines that cannot be used, each with its first failing reason."""
    return dumps.review_quarantine(read_table(spark, tables_dir, "review_json"))


def strip_escaped_newlines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dump lines that carried backslash-backslash-n, with the count removed."""
    b = dumps.escaped_newline_report(read_table(spark, tables_dir, "business_json"), "business")
    r = dumps.escaped_newline_report(read_table(spark, tables_dir, "review_json"), "review")
    return b.unionByName(r)


def food_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Business lines that are food places, copies included."""
    return (etl.food_businesses(businesses(spark, tables_dir))
            .select("line_no", "business_id", "name", "city", "categories"))


def reviews_with_businesses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All parsed reviews inner-joined to all parsed business lines."""
    j = etl.join_reviews_businesses(reviews(spark, tables_dir), businesses(spark, tables_dir))
    return j.select("review_line_no", "business_line_no", "review_id", "user_id", "business_id",
                    "stars", "text", "name", "city")


def food_reviews_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled food reviews with text, and positive ones, per city key."""
    return etl.reviews_per_city(labeled(spark, tables_dir))


def city_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each city key with the raw spellings that map to it and its businesses."""
    b = businesses(spark, tables_dir).withColumn("city_key", city_key(F.col("city")))
    return (b.where(F.col("city_key").isNotNull()).groupBy("city_key")
            .agg(F.array_sort(F.collect_set("city")).alias("spellings"),
                 F.count_distinct("business_id").alias("businesses")))


def normalize_review_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Review text with line breaks deleted and lower-cased."""
    r = reviews(spark, tables_dir).where(F.col("text").isNotNull())
    return r.select("line_no", "review_id", normalize_text(F.col("text")).alias("text"))


def split_sentences(df: DataFrame, text_col: str = "text", min_length: int = 1,
                    pattern: str | None = r"[.!?]+") -> DataFrame:
    """One row per piece of ``text_col`` split at ``pattern`` (trimmed, at least
    ``min_length`` characters); ``position`` counts pieces before filtering."""
    pieces = F.split(F.col(text_col), pattern, -1) if pattern else F.array(F.col(text_col))
    others = [c for c in df.columns if c != text_col]
    exploded = df.select(*others, F.posexplode(pieces).alias("position", "piece"))
    return (exploded.withColumn("piece", F.trim(F.col("piece")))
            .where(F.length("piece") >= min_length))


def split_review_sentences(spark: SparkSession, tables_dir: str, min_length: int = 1,
                           pattern: str | None = r"[.!?]+") -> DataFrame:
    """Normalized review text split into sentence pieces."""
    r = reviews(spark, tables_dir).where(F.col("text").isNotNull())
    norm = r.select("line_no", normalize_text(F.col("text")).alias("text"))
    return split_sentences(norm, "text", min_length, pattern).select(
        "line_no", F.col("position").cast("int").alias("position"), "piece")


def review_datasets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled food reviews with a per-city item index for every business."""
    lab = labeled(spark, tables_dir)
    idx = dense_index(lab, "business_id", "review_line_no", ["city_key"], "item_index")
    rows = lab.join(idx.withColumnRenamed("city_key", "_ck"),
                    (lab["business_id"] == idx["business_id"]) & lab["city_key"].eqNullSafe(F.col("_ck")),
                    "inner").drop(idx["business_id"]).drop("_ck")
    return rows.select("review_line_no", "business_line_no", "city_key", "review_id", "user_id",
                       "business_id", "item_index", "name", "text", "stars",
                       "positive_label", "negative_label")


def joined_row_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One gap-free counter over all labeled rows, by review then business line."""
    lab = labeled(spark, tables_dir).select("review_line_no", "business_line_no")
    return number_rows(lab, ["review_line_no", "business_line_no"], [], "row_number")


def business_review_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Listed stars and review count of each business beside what the dump holds."""
    b = etl.latest_per_key(
        businesses(spark, tables_dir).select("business_id", "line_no", "name", "stars", "review_count"),
        "business_id", ["line_no"])
    r = etl.latest_per_key(reviews(spark, tables_dir).select("review_id", "line_no", "business_id", "stars"),
                           "review_id", ["line_no"])
    agg = r.groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
        F.avg((F.col("stars") > 3).cast("double")).alias("positive_share"))
    out = b.join(agg, "business_id", "left")
    return out.select("business_id", "name", F.col("stars").alias("listed_stars"),
                      F.col("review_count").alias("listed_reviews"),
                      F.coalesce("reviews", F.lit(0)).cast("bigint").alias("reviews"),
                      "mean_stars", "positive_share")


def _oldest():
    return F.lit("0001-01-01").cast("date")


def latest_review_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The last review with text written by each user (date, then line order)."""
    r = reviews(spark, tables_dir).where(F.col("text").isNotNull()).select(
        "user_id", "review_id", "business_id", "stars", "text", "review_date", "line_no",
        F.coalesce("review_date", _oldest()).alias("_d"))
    best = etl.latest_per_key(r, "user_id", ["_d", "line_no"])
    return best.select("user_id", "review_id", "business_id", "stars", "text", "review_date")


def food_business_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Name and stars of every food business with at least one review with text."""
    food = etl.food_businesses(businesses(spark, tables_dir))
    reviewed = reviews(spark, tables_dir).where(F.col("text").isNotNull()).select("business_id")
    kept = food.join(reviewed, "business_id", "left_semi")
    best = etl.latest_per_key(kept.select("business_id", "line_no", "name", "stars"),
                              "business_id", ["line_no"])
    return best.select("business_id", "name", "stars")


# DuckDB statements of the same results, used by the tests as independent checks.

PARSE_BUSINESSES_SQL = with_dumps("SELECT * FROM biz")
PARSE_REVIEWS_SQL = with_dumps("SELECT * FROM rev")
BUSINESS_LINE_QUARANTINE_SQL = with_dumps(
    "SELECT line_no, line, reason FROM bq WHERE reason IS NOT NULL")
REVIEW_LINE_QUARANTINE_SQL = with_dumps(
    "SELECT line_no, line, reason FROM rq WHERE reason IS NOT NULL")
STRIP_ESCAPED_NEWLINES_SQL = r"""
SELECT 'business' AS source, line_no,
       CAST((length(line) - length(replace(line, '\\n', ''))) / 3 AS INTEGER) AS removed,
       replace(line, '\\n', '') AS line
FROM business_json WHERE contains(line, '\\n')
UNION ALL
SELECT 'review', line_no,
       CAST((length(line) - length(replace(line, '\\n', ''))) / 3 AS INTEGER),
       replace(line, '\\n', '')
FROM review_json WHERE contains(line, '\\n')
"""
FOOD_BUSINESSES_SQL = with_dumps(
    "SELECT line_no, business_id, name, city, categories FROM food")
REVIEWS_WITH_BUSINESSES_SQL = with_dumps("""
SELECT r.line_no AS review_line_no, b.line_no AS business_line_no, r.review_id, r.user_id,
       r.business_id, r.stars, r.text, b.name, b.city
FROM rev r JOIN biz b ON r.business_id = b.business_id""")
FOOD_REVIEWS_PER_CITY_SQL = with_dumps("""
SELECT city_key, count(*) AS reviews, sum(positive_label)::BIGINT AS positives
FROM lab GROUP BY city_key""")
CITY_KEYS_SQL = with_dumps("""
SELECT replace(city, ' ', '') AS city_key, list_sort(list(DISTINCT city)) AS spellings,
       count(DISTINCT business_id) AS businesses
FROM biz WHERE city IS NOT NULL GROUP BY 1""")
NORMALIZE_REVIEW_TEXT_SQL = with_dumps(r"""
SELECT line_no, review_id, lower(regexp_replace(text, '[\r\n]', '', 'g')) AS text
FROM rev WHERE text IS NOT NULL""")
SPLIT_REVIEW_SENTENCES_SQL = with_dumps(r"""
, pieces AS (
  SELECT line_no, regexp_split_to_array(lower(regexp_replace(text, '[\r\n]', '', 'g')), '[.!?]+') AS arr
  FROM rev WHERE text IS NOT NULL),
  flat AS (
  SELECT line_no, CAST(generate_subscripts(arr, 1) - 1 AS INTEGER) AS position, unnest(arr) AS piece
  FROM pieces)
SELECT line_no, position, trim(piece) AS piece FROM flat WHERE length(trim(piece)) >= 1""")
REVIEW_DATASETS_ETL_SQL = with_dumps("""
, firsts AS (SELECT city_key, business_id, min(review_line_no) AS f FROM lab GROUP BY ALL),
  idx AS (SELECT city_key, business_id,
                 row_number() OVER (PARTITION BY city_key ORDER BY f, business_id) - 1 AS item_index
          FROM firsts)
SELECT l.review_line_no, l.business_line_no, l.city_key, l.review_id, l.user_id, l.business_id,
       i.item_index, l.name, l.text, l.stars, l.positive_label, l.negative_label
FROM lab l JOIN idx i ON l.business_id = i.business_id AND l.city_key IS NOT DISTINCT FROM i.city_key""")
JOINED_ROW_NUMBERS_SQL = with_dumps("""
SELECT review_line_no, business_line_no,
       row_number() OVER (ORDER BY review_line_no, business_line_no) - 1 AS row_number
FROM lab""")
BUSINESS_REVIEW_SUMMARY_SQL = with_dumps("""
, lb AS (SELECT business_id, arg_max_null(name, line_no) AS name, arg_max_null(stars, line_no) AS listed_stars,
                arg_max_null(review_count, line_no) AS listed_reviews
         FROM biz GROUP BY business_id),
  lr AS (SELECT review_id, arg_max_null(business_id, line_no) AS business_id, arg_max_null(stars, line_no) AS stars
         FROM rev GROUP BY review_id),
  agg AS (SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars,
                 avg(CASE WHEN stars > 3 THEN 1.0 ELSE 0.0 END) AS positive_share
          FROM lr GROUP BY business_id)
SELECT lb.business_id, lb.name, lb.listed_stars, lb.listed_reviews,
       coalesce(agg.reviews, 0) AS reviews, agg.mean_stars, agg.positive_share
FROM lb LEFT JOIN agg USING (business_id)""")
LATEST_REVIEW_PER_USER_SQL = with_dumps("""
, ranked AS (SELECT *, row_number() OVER (PARTITION BY user_id
               ORDER BY review_date DESC NULLS LAST, line_no DESC) AS rk
             FROM rev WHERE text IS NOT NULL)
SELECT user_id, review_id, business_id, stars, text, review_date FROM ranked WHERE rk = 1""")
FOOD_BUSINESS_PROFILES_SQL = with_dumps("""
, kept AS (SELECT * FROM food WHERE business_id IN (SELECT business_id FROM rev WHERE text IS NOT NULL))
SELECT business_id, arg_max_null(name, line_no) AS name, arg_max_null(stars, line_no) AS stars
FROM kept GROUP BY business_id""")


def labeled_reviews_roundtrip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled food reviews written as JSON lines per city and read back."""
    path = work_path(spark, "labeled-reviews")
    writers.write_labeled_reviews(labeled(spark, tables_dir), path)
    return writers.read_labeled_reviews(spark, path)


def rating_triples_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city ``user item_index stars`` lines, written and read back."""
    path = work_path(spark, "rating-triples")
    writers.write_city_lines(writers.rating_triple_lines(review_datasets(spark, tables_dir)), path)
    return writers.read_city_lines(spark, path)


def item_names_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city ``item_index|name`` lines of reviewed food businesses."""
    lines = writers.item_name_lines(review_datasets(spark, tables_dir))
    path = work_path(spark, "item-names")
    writers.write_city_lines(lines, path, writers.NAME_END)
    written = writers.read_city_lines(spark, path, writers.NAME_END)
    index = F.substring_index("line", "|", 1).cast("bigint")
    return written.select("city_key", index.alias("item_index"), "line")


def run_review_datasets_job(spark: SparkSession, business_path: str, review_path: str,
                            out_dir: str) -> str:
    """Whole batch ETL over the two dumps (Parquet tables of line_no, line).

    Writes, under a new run folder of ``out_dir``: both quarantines, labeled
    JSON lines, rating triples and item names per city.  Returns the run
    folder; ``writers.current_run`` finds the newest complete one."""
    run = writers.new_run_folder(out_dir)
    blines = spark.read.parquet(business_path)
    rlines = spark.read.parquet(review_path)
    dumps.business_quarantine(blines).write.parquet(f"{run}/quarantine/business")
    dumps.review_quarantine(rlines).write.parquet(f"{run}/quarantine/review")
    lab = etl.labeled_food_reviews(dumps.parse_reviews(rlines), dumps.parse_businesses(blines))
    lab = lab.checkpoint(eager=True)
    idx = dense_index(lab, "business_id", "review_line_no", ["city_key"], "item_index")
    rows = lab.join(idx.withColumnRenamed("city_key", "_ck"),
                    (lab["business_id"] == idx["business_id"]) & lab["city_key"].eqNullSafe(F.col("_ck")),
                    "inner").drop(idx["business_id"]).drop("_ck")
    writers.write_labeled_reviews(rows, f"{run}/labeled")
    writers.write_city_lines(writers.rating_triple_lines(rows), f"{run}/ratings")
    # Copies of a business may differ in its name: the last one in the dump counts.
    named = rows.groupBy("city_key", "item_index").agg(F.max_by("name", "business_line_no").alias("name"))
    writers.write_city_lines(writers.item_name_lines(named), f"{run}/names", writers.NAME_END)
    writers.mark_complete(spark, run)
    return run


LABELED_REVIEWS_ROUNDTRIP_SQL = with_dumps("""
SELECT city_key, text, stars, positive_label, negative_label FROM lab""")
_DATASETS_SQL = """
, firsts AS (SELECT city_key, business_id, min(review_line_no) AS f FROM lab GROUP BY ALL),
  idx AS (SELECT city_key, business_id,
                 row_number() OVER (PARTITION BY city_key ORDER BY f, business_id) - 1 AS item_index
          FROM firsts),
  ds AS (SELECT l.*, i.item_index FROM lab l JOIN idx i
         ON l.business_id = i.business_id AND l.city_key IS NOT DISTINCT FROM i.city_key)
"""
RATING_TRIPLES_EXPORT_SQL = with_dumps(_DATASETS_SQL + """
SELECT city_key, user_id || ' ' || item_index || ' ' || printf('%.1f', stars) AS line
FROM ds""")
ITEM_NAMES_EXPORT_SQL = with_dumps(_DATASETS_SQL + """
SELECT DISTINCT city_key, item_index, item_index || '|' || coalesce(name, '') AS line FROM ds""")


def _latest_reviews(spark, tables_dir):
    r = reviews(spark, tables_dir).select("review_id", "line_no", "user_id", "business_id", "stars",
                                          "review_date")
    return etl.latest_per_key(r, "review_id", ["line_no"])


def city_food_leaderboard(spark: SparkSession, tables_dir: str, top: int = 10,
                          min_reviews: int = 3) -> DataFrame:
    """Best-reviewed food businesses of each city: the ``top`` businesses with
    at least ``min_reviews`` distinct reviews by mean review stars, then more
    reviews, then id.  Each review id counts once (its newest line) and each
    business is described by its newest line; this is the popularity list a
    recommender falls back to for users without a model."""
    b = etl.latest_per_key(businesses(spark, tables_dir).drop("is_open"), "business_id", ["line_no"])
    food = etl.food_businesses(b).select("business_id", "name", city_key(F.col("city")).alias("city_key"))
    stats = _latest_reviews(spark, tables_dir).groupBy("business_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"))
    ranked = (food.where(F.col("city_key").isNotNull()).join(stats, "business_id")
              .where(F.col("reviews") >= min_reviews))
    w = Window.partitionBy("city_key").orderBy(F.col("mean_stars").desc(), F.col("reviews").desc(),
                                               F.col("business_id"))
    return (ranked.withColumn("rank", F.row_number().over(w).cast("int")).where(F.col("rank") <= top)
            .select("city_key", "rank", "business_id", "name", "reviews", "mean_stars"))


def user_review_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per reviewer: distinct reviews, mean stars, distinct businesses and the
    first and last review dates (each review id counted once, newest line)."""
    r = _latest_reviews(spark, tables_dir)
    return r.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("reviews"), F.avg("stars").alias("mean_stars"),
        F.count_distinct("business_id").alias("businesses"),
        F.min("review_date").alias("first_date"), F.max("review_date").alias("last_date"))


_LATEST_REVIEWS_SQL = """
, lrev AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) AS rk
                          FROM rev) WHERE rk = 1)
"""
CITY_FOOD_LEADERBOARD_SQL = with_dumps(_LATEST_REVIEWS_SQL + """
, lb AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) AS rk2
                        FROM biz) WHERE rk2 = 1),
  lfood AS (SELECT business_id, name, replace(city, ' ', '') AS city_key FROM lb
            WHERE city IS NOT NULL AND coalesce(list_bool_or(list_transform(categories, lambda c: coalesce(
              contains(c, 'Food') OR contains(c, 'food') OR contains(c, 'Restaurant')
              OR contains(c, 'restaurant'), false))), false)),
  st AS (SELECT business_id, count(*) AS reviews, avg(stars) AS mean_stars FROM lrev GROUP BY business_id),
  rk AS (SELECT f.city_key, f.business_id, f.name, s.reviews, s.mean_stars,
                row_number() OVER (PARTITION BY f.city_key ORDER BY s.mean_stars DESC, s.reviews DESC,
                                   f.business_id) AS rnk
         FROM lfood f JOIN st s USING (business_id) WHERE s.reviews >= 3)
SELECT city_key, CAST(rnk AS INTEGER) AS rank, business_id, name, reviews, mean_stars FROM rk WHERE rnk <= 10""")
USER_REVIEW_PROFILE_SQL = with_dumps(_LATEST_REVIEWS_SQL + """
SELECT user_id, count(*) AS reviews, avg(stars) AS mean_stars, count(DISTINCT business_id) AS businesses,
       min(review_date) AS first_date, max(review_date) AS last_date
FROM lrev GROUP BY user_id""")
