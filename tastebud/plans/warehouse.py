"""The review warehouse: one current table of dumped and streamed reviews, and
the import of original dump files that feeds it.

Outputs go to new run folders, and a view of a fixed name shows the newest one.
So a rerun replaces what SQL users see without touching files they still read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.functions.text import city_key
from tastebud.functions.time import utc_date
from tastebud.operators.etl import latest_per_key
from tastebud.plans.sql_common import num, string, with_dumps
from tastebud.plans.tables import read_table, reviews
from tastebud.session import work_path
from tastebud.sources import dumps, topics, writers

REVIEW_COLUMNS = ["review_id", "source", "user_id", "business_id", "stars", "text", "review_date",
                  "business_name", "city_key"]


def merged_reviews(review_lines: DataFrame, business_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """The newest version of every review, with its business's name and city key.

    A streamed version beats a dumped one.  Streamed versions rank by creation
    time (missing is oldest), partition and offset, dumped ones by line number.
    Copies of lines and messages therefore change nothing."""
    fields = ["review_id", "user_id", "business_id", "stars", "text", "review_date"]
    never = F.lit(None).cast("timestamp")
    dumped = dumps.parse_reviews(review_lines, ["line_no", *fields]).select(
        *fields, F.lit("dump").alias("source"),
        F.struct(F.lit(0).alias("streamed"), never.alias("time"), F.lit(0).alias("partition"),
                 F.col("line_no").alias("position")).alias("version"))
    streamed = topics.review_records(messages).where("reason is null").withColumn(
        "review_date", utc_date(F.col("created_at"))).select(
        *fields, F.lit("stream").alias("source"),
        F.struct(F.lit(1).alias("streamed"), F.col("created_at").alias("time"), "partition",
                 F.col("offset").alias("position")).alias("version"))
    newest = latest_per_key(dumped.unionByName(streamed), "review_id", ["version"])
    businesses = latest_per_key(dumps.parse_businesses(business_lines, ["line_no", "business_id", "name", "city"]),
                                "business_id", ["line_no"])
    named = businesses.select("business_id", F.col("name").alias("business_name"), city_key(F.col("city")).alias("city_key"))
    return newest.join(named, "business_id", "left").select(*REVIEW_COLUMNS)


def unusable_records(review_lines: DataFrame, business_lines: DataFrame, messages: DataFrame) -> DataFrame:
    """``(origin, partition, position, record, reason)`` of every dump line and
    review message that the warehouse can't use."""
    def lines(rows: DataFrame, origin: str) -> DataFrame:
        return rows.select(F.lit(origin).alias("origin"), F.lit(None).cast("int").alias("partition"),
                           F.col("line_no").alias("position"), F.col("line").alias("record"), "reason")
    bad = topics.review_records(topics.distinct_messages(messages)).where("reason is not null").select(
        F.lit("review message").alias("origin"), "partition", F.col("offset").alias("position"),
        F.col("value").alias("record"), "reason")
    return (lines(dumps.review_quarantine(review_lines), "review line")
            .unionByName(lines(dumps.business_quarantine(business_lines), "business line")).unionByName(bad))


def load_review_warehouse(spark: SparkSession, review_lines: DataFrame, business_lines: DataFrame, messages: DataFrame,
                          location: str, name: str = "current_reviews") -> DataFrame:
    """Whole load: write the merged reviews and the unusable records to a new run
    folder of ``location``, then point the views ``name`` and ``name``_quarantine
    at them.  Returns the reviews."""
    run = writers.new_run_folder(location)
    merged_reviews(review_lines, business_lines, messages).write.parquet(f"{run}/reviews")
    unusable_records(review_lines, business_lines, messages).write.parquet(f"{run}/quarantine")
    writers.mark_complete(spark, run)
    for view, folder in ((name, "reviews"), (f"{name}_quarantine", "quarantine")):
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS SELECT * FROM parquet.`{run}/{folder}`")
    return spark.table(name)


def review_warehouse_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current reviews of the dumps and the review topic, as SQL finds them."""
    review_lines, business_lines, messages = (
        read_table(spark, tables_dir, t) for t in ("review_json", "business_json", "topic_messages"))
    return load_review_warehouse(spark, review_lines, business_lines, messages, work_path(spark, "warehouse"))


def warehouse_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Merged reviews with a known city as ratings for the city models."""
    merged = merged_reviews(*(read_table(spark, tables_dir, t) for t in ("review_json", "business_json", "topic_messages")))
    return merged.where("city_key is not null").select("city_key", "review_id", "user_id", "business_id", "stars")


def import_dump_files(spark: SparkSession, business_path: str, review_path: str, out_dir: str) -> str:
    """Whole import: number the lines of both original dumps (text files with one
    JSON record per line) and write them as the tables ``business_json`` and
    ``review_json`` of a new run folder, which other jobs take as their folder of
    tables.  Returns the run folder; ``writers.current_run`` finds the newest."""
    run = writers.new_run_folder(out_dir)
    for name, path in (("business_json", business_path), ("review_json", review_path)):
        dumps.read_dump_lines(spark, path).write.parquet(f"{run}/{name}.parquet")
    writers.mark_complete(spark, run)
    return run


def imported_lines(spark: SparkSession, run: str) -> DataFrame:
    """``(dump, line_no, line)`` of both dumps of an import."""
    of = lambda dump: read_table(spark, run, f"{dump}_json").select(F.lit(dump).alias("dump"), "line_no", "line")
    return of("business").unionByName(of("review"))


def business_rating_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reviews and mean stars of each business by month, and over all its reviews
    up to the end of that month.

    Each review id counts once, by its newest line; reviews without a date are
    left out.  Months are summed first, so the running totals of a business pass
    over one row for each month."""
    columns = ["line_no", "review_id", "business_id", "stars", "review_date"]
    newest = latest_per_key(reviews(spark, tables_dir, columns), "review_id", ["line_no"]).where("review_date is not null")
    months = newest.groupBy("business_id", F.trunc("review_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("reviews"), F.sum("stars").alias("sum"))
    to_date = Window.partitionBy("business_id").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    total = F.sum("reviews").over(to_date)
    return months.select("business_id", "month", "reviews", (F.col("sum") / F.col("reviews")).alias("mean_stars"),
                         total.alias("reviews_to_date"), (F.sum("sum").over(to_date) / total).alias("mean_stars_to_date"))


# DuckDB statements of the same results.
BUSINESS_RATING_TRENDS_SQL = with_dumps("""
, newest AS (SELECT * FROM rev QUALIFY row_number() OVER (PARTITION BY review_id ORDER BY line_no DESC) = 1),
  dated AS (SELECT business_id, CAST(date_trunc('month', review_date) AS DATE) AS month, stars FROM newest
            WHERE review_date IS NOT NULL)
SELECT m.business_id, m.month, m.reviews, m.mean_stars, count(*) AS reviews_to_date, avg(d.stars) AS mean_stars_to_date
FROM (SELECT business_id, month, count(*) AS reviews, avg(stars) AS mean_stars FROM dated GROUP BY ALL) m
JOIN dated d ON d.business_id = m.business_id AND d.month <= m.month GROUP BY ALL""")
REVIEW_WAREHOUSE_LOAD_SQL = with_dumps(f"""
, msgs AS (SELECT "partition", "offset", CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                AND rtrim(value, ' ' || chr(9) || chr(13) || chr(10)) LIKE '%}}' THEN value END AS j
           FROM topic_messages WHERE topic = 'reviews'),
  streamed AS (SELECT {string('$.review_id')} AS review_id, {string('$.user_id')} AS user_id,
                      {string('$.business_id')} AS business_id, {num('$.stars')} AS stars, {string('$.text')} AS text,
                      TRY_CAST({string('$.created_at')} AS TIMESTAMPTZ) AS created_at, "partition", "offset" FROM msgs
               WHERE j IS NOT NULL),
  versions AS (
    SELECT review_id, 'dump' AS source, user_id, business_id, stars, text, review_date,
           0 AS streamed, NULL::TIMESTAMPTZ AS created_at, 0 AS p, line_no AS o FROM rev
    UNION ALL
    SELECT review_id, 'stream', user_id, business_id, stars, text, CAST(created_at AS DATE), 1, created_at, "partition", "offset"
    FROM streamed WHERE length(review_id) > 0 AND length(user_id) > 0 AND length(business_id) > 0 AND stars IS NOT NULL),
  newest AS (SELECT * FROM versions QUALIFY row_number() OVER (
    PARTITION BY review_id ORDER BY streamed DESC, created_at DESC NULLS LAST, p DESC, o DESC) = 1),
  named AS (SELECT business_id, name, city FROM biz QUALIFY row_number() OVER (PARTITION BY business_id ORDER BY line_no DESC) = 1)
SELECT n.review_id, n.source, n.user_id, n.business_id, n.stars, n.text, n.review_date, b.name AS business_name,
       replace(b.city, ' ', '') AS city_key
FROM newest n LEFT JOIN named b USING (business_id)""")
