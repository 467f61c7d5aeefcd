"""City-scoped rating analyses: the rating table per city, its dense id
indexes, exports, repeatable splits, and scoring under stand-in factors."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators import etl
from tastebud.operators.indexing import dense_index
from tastebud.operators.splits import train_validation_test
from tastebud.operators.topk import top_k
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import ratings_by_city
from tastebud.session import work_path
from tastebud.sources.writers import by_city, of_city

DEFAULT_CITIES = ("HarborFalls", "Lakemont", "CedarRidge")


def ratings_for_cities(spark: SparkSession, tables_dir: str, cities=DEFAULT_CITIES) -> DataFrame:
    """City ratings of the listed city keys only."""
    return etl.select_cities(ratings_by_city(spark, tables_dir), cities)


def rating_stats_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating rows and distinct users per city and over all cities."""
    return etl.rating_stats(ratings_by_city(spark, tables_dir))


def approx_users(ratings: DataFrame, rsd: float = 0.01, exact_below: int = 100) -> DataFrame:
    """Distinct users per city by HyperLogLog++ (relative standard deviation
    ``rsd``; 0.01 keeps errors far inside 5%).  Small cities are recounted
    exactly: their distinct users come from a bounded set of (city, user)
    pairs, gathered only for cities whose estimate is below a margin."""
    est = ratings.groupBy("city_key").agg(F.approx_count_distinct("user_id", rsd).alias("approx_users"))
    small = est.where(F.col("approx_users") < int(exact_below * 1.5)).select("city_key")
    exact = (ratings.join(F.broadcast(small), "city_key", "left_semi")
             .groupBy("city_key").agg(F.count_distinct("user_id").alias("exact_users")))
    return (est.join(exact, "city_key", "left")
            .select("city_key", F.coalesce("exact_users", "approx_users").cast("bigint").alias("approx_users")))


def approx_distinct_users_per_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct reviewers per city."""
    return approx_users(ratings_by_city(spark, tables_dir))


def id_index(ratings: DataFrame) -> DataFrame:
    """``(city_key, kind, id, idx)``: users and businesses numbered per city
    from 0 by their first review line there, ties by id."""
    end = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
    ids = ratings.select("city_key", "review_line_no", F.inline(F.array(end("user"), end("business"))))
    return dense_index(ids, "id", "review_line_no", ["city_key", "kind"], "idx")


def city_id_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-city dictionaries from user and business ids to dense 0-based indexes."""
    return id_index(ratings_by_city(spark, tables_dir))


def index_ratings(ratings: DataFrame, index: DataFrame, strict: bool = True) -> DataFrame:
    """Ratings with ``user_index`` and ``business_index`` of their city.

    An id missing from the index is an error when ``strict`` (the row would
    silently vanish otherwise); the check fails the job from inside the
    tasks, without a separate pass."""
    users = index.where(F.col("kind") == "user").select(
        "city_key", F.col("id").alias("user_id"), F.col("idx").alias("user_index"))
    items = index.where(F.col("kind") == "business").select(
        "city_key", F.col("id").alias("business_id"), F.col("idx").alias("business_index"))
    how = "left" if strict else "inner"
    out = ratings.join(users, ["city_key", "user_id"], how).join(items, ["city_key", "business_id"], how)
    if strict:
        missing = F.col("user_index").isNull() | F.col("business_index").isNull()
        msg = F.concat(F.lit("id without an index in city "), F.coalesce("city_key", F.lit("?")),
                       F.lit(": "), F.coalesce("user_id", F.lit("?")), F.lit(" / "),
                       F.coalesce("business_id", F.lit("?")))
        out = out.withColumn("user_index", F.when(missing, F.raise_error(msg)).otherwise(F.col("user_index")))
    return out


def indexed_city_ratings(ratings: DataFrame) -> DataFrame:
    """City ratings with their dense user and business indexes."""
    r = index_ratings(ratings, id_index(ratings))
    return r.select("city_key", "review_line_no", "user_index", "business_index", "stars")


def write_indexed_ratings(indexed: DataFrame, out_dir: str) -> None:
    """Headerless ``user_index,business_index,stars`` CSV, one folder per
    city key; refuses to overwrite an existing folder."""
    by_city(indexed.select("city_key", "user_index", "business_index", "stars")).csv(out_dir)


def read_indexed_ratings_folder(spark: SparkSession, out_dir: str, city: str) -> DataFrame:
    """One city's headerless integer triples; the first line is data."""
    triples = spark.read.schema("user_index bigint, business_index bigint, stars double, city_key string").csv(out_dir)
    return of_city(triples, city).drop("city_key")


def run_city_index_export(spark: SparkSession, business_path: str, review_path: str,
                          out_dir: str, cities=None) -> DataFrame:
    """Whole indexing job over the two dump tables (Parquet of line_no, line)."""
    from tastebud.sources.dumps import parse_businesses, parse_reviews
    r = etl.city_ratings(parse_reviews(spark.read.parquet(review_path)),
                         parse_businesses(spark.read.parquet(business_path)))
    indexed = indexed_city_ratings(etl.select_cities(r, cities))
    write_indexed_ratings(indexed, out_dir)
    return indexed


def city_rating_index_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City ratings with dense user and business indexes."""
    return indexed_city_ratings(ratings_by_city(spark, tables_dir))


def read_indexed_ratings(spark: SparkSession, tables_dir: str, city: str = "HarborFalls") -> DataFrame:
    """Export every city's integer triples, then read back one city's folder."""
    out = work_path(spark, "indexed-ratings")
    write_indexed_ratings(city_rating_index_export(spark, tables_dir), out)
    return read_indexed_ratings_folder(spark, out, city)


def rating_split(spark: SparkSession, tables_dir: str, seed: int = 0) -> DataFrame:
    """Train / validation / test part of every city rating (60/20/20)."""
    r = train_validation_test(ratings_by_city(spark, tables_dir), "review_id", seed)
    return r.select("city_key", "review_line_no", "part")


def stand_in_factors(index: DataFrame) -> DataFrame:
    """Three-dimensional factors computed from indexes, in multiples of 1/8 so
    every dot product is exact: users ((u%7)+1, (u%5)+1, (u%3)+1)/8 and
    businesses ((b%4)+1, (b%6)+1, (b%2)+1)/8."""
    i = F.col("idx")
    user_f = F.array(*[((i % m) + 1) / 8.0 for m in (7, 5, 3)])
    biz_f = F.array(*[((i % m) + 1) / 8.0 for m in (4, 6, 2)])
    return index.select("city_key", "kind", "id", "idx",
                        F.when(F.col("kind") == "user", user_f).otherwise(biz_f).alias("features"))


def dot(a, b) -> "F.Column":
    """Dot product of two equal-length numeric arrays, as a built-in expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def fixed_factor_rmse(spark: SparkSession, tables_dir: str) -> DataFrame:
    """RMSE per city of stand-in factor predictions over every rating row."""
    r = ratings_by_city(spark, tables_dir)
    f = stand_in_factors(id_index(r))
    uf = f.where(F.col("kind") == "user").select("city_key", F.col("id").alias("user_id"),
                                                 F.col("features").alias("uf"))
    bf = f.where(F.col("kind") == "business").select("city_key", F.col("id").alias("business_id"),
                                                     F.col("features").alias("bf"))
    scored = r.join(uf, ["city_key", "user_id"]).join(bf, ["city_key", "business_id"])
    err = F.pow(F.col("stars") - dot(F.col("uf"), F.col("bf")), 2)
    return scored.groupBy("city_key").agg(F.count(F.lit(1)).alias("ratings"),
                                          F.sqrt(F.avg(err)).alias("rmse"))


def fixed_factor_top_k(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Top businesses per city user under stand-in factors."""
    f = stand_in_factors(id_index(ratings_by_city(spark, tables_dir)))
    users = f.where(F.col("kind") == "user").select(F.col("city_key").alias("scope"),
                                                    F.col("id").alias("user_id"),
                                                    F.col("features").alias("uf"))
    items = f.where(F.col("kind") == "business").select(F.col("city_key").alias("scope"),
                                                        F.col("id").alias("item_id"),
                                                        F.lpad(F.col("idx").cast("string"), 20, "0").alias("tie"),
                                                        F.col("features").alias("bf"))
    best = top_k(users, items, k)
    return best.select(F.col("scope").alias("city_key"), "user_id", "position",
                       F.col("item_id").alias("business_id"), "score")


# DuckDB statements of the same results.
_IDX_SQL = """
, ids AS (SELECT city_key, 'user' AS kind, user_id AS id, review_line_no FROM cr
          UNION ALL SELECT city_key, 'business', business_id, review_line_no FROM cr),
  firsts AS (SELECT city_key, kind, id, min(review_line_no) AS f FROM ids GROUP BY ALL),
  idx AS (SELECT city_key, kind, id,
                 row_number() OVER (PARTITION BY city_key, kind ORDER BY f, id) - 1 AS idx FROM firsts),
  icr AS (SELECT cr.*, u.idx AS user_index, b.idx AS business_index FROM cr
          JOIN idx u ON u.kind = 'user' AND u.city_key = cr.city_key AND u.id = cr.user_id
          JOIN idx b ON b.kind = 'business' AND b.city_key = cr.city_key AND b.id = cr.business_id),
  sc AS (SELECT *, ((user_index % 7) + 1) / 8.0 * ((business_index % 4) + 1) / 8.0
                 + ((user_index % 5) + 1) / 8.0 * ((business_index % 6) + 1) / 8.0
                 + ((user_index % 3) + 1) / 8.0 * ((business_index % 2) + 1) / 8.0 AS pred FROM icr)
"""
EXACT_USERS_PER_CITY_SQL = with_dumps("""
SELECT city_key, count(DISTINCT user_id) AS users FROM cr GROUP BY city_key""")
RATINGS_FOR_CITIES_SQL = with_dumps("""
SELECT * FROM cr WHERE city_key IN ('HarborFalls', 'Lakemont', 'CedarRidge')""")
RATING_STATS_PER_CITY_SQL = with_dumps("""
SELECT 'city' AS scope, city_key, count(*) AS ratings, count(DISTINCT user_id) AS users FROM cr GROUP BY city_key
UNION ALL SELECT 'all', NULL, count(*), count(DISTINCT user_id) FROM cr""")
CITY_ID_INDEX_SQL = with_dumps(_IDX_SQL + "SELECT city_key, kind, id, idx FROM idx")
CITY_RATING_INDEX_EXPORT_SQL = with_dumps(
    _IDX_SQL + "SELECT city_key, review_line_no, user_index, business_index, stars FROM icr")
READ_INDEXED_RATINGS_SQL = with_dumps(
    _IDX_SQL + "SELECT user_index, business_index, stars FROM icr WHERE city_key = 'HarborFalls'")
RATING_SPLIT_SQL = with_dumps("""
, b AS (SELECT city_key, review_line_no,
               ('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT % 100 AS bk FROM cr)
SELECT city_key, review_line_no,
       CASE WHEN bk < 60 THEN 'train' WHEN bk < 80 THEN 'validation' ELSE 'test' END AS part FROM b""")
FIXED_FACTOR_RMSE_SQL = with_dumps(_IDX_SQL + """
SELECT city_key, count(*) AS ratings, sqrt(avg((stars - pred) * (stars - pred))) AS rmse
FROM sc GROUP BY city_key""")
FIXED_FACTOR_TOP_K_SQL = with_dumps(_IDX_SQL + """
, u AS (SELECT city_key, id AS user_id, idx AS ui FROM idx WHERE kind = 'user'),
  b AS (SELECT city_key, id AS business_id, idx AS bi FROM idx WHERE kind = 'business'),
  s AS (SELECT u.city_key, u.user_id, b.business_id, b.bi,
               ((ui % 7) + 1) / 8.0 * ((bi % 4) + 1) / 8.0 + ((ui % 5) + 1) / 8.0 * ((bi % 6) + 1) / 8.0
               + ((ui % 3) + 1) / 8.0 * ((bi % 2) + 1) / 8.0 AS score
        FROM u JOIN b USING (city_key)),
  r AS (SELECT *, row_number() OVER (PARTITION BY city_key, user_id ORDER BY score DESC, bi) AS position FROM s)
SELECT city_key, user_id, CAST(position AS INTEGER) AS position, business_id, score FROM r WHERE position <= 3""")
