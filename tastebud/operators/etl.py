"""The batch ETL: food businesses joined to their reviews, sentiment labels,
and the city-scoped rating table the factorization jobs train on."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.functions.text import city_key, is_food


def food_businesses(businesses: DataFrame) -> DataFrame:
    """Business rows whose categories mark a food place (case-sensitive rule)."""
    return businesses.where(is_food(F.col("categories")))


def join_reviews_businesses(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Inner equi-join on ``business_id``; a business on k lines and a review on
    m lines give k*m rows.  Both sides are data-sized, so the plan is a
    shuffle (sort-merge) join; AQE splits a hot business across tasks."""
    r = reviews.select(F.col("line_no").alias("review_line_no"), "review_id", "user_id",
                       "business_id", "stars", "text", "review_date")
    b = businesses.select(F.col("line_no").alias("business_line_no"), "business_id",
                          "name", "city", "categories",
                          F.col("stars").alias("business_stars"))
    return r.join(b, "business_id", "inner")


def label_sentiment(stars, threshold: float = 3.0):
    """1 when stars are strictly above ``threshold`` (3 itself is negative)."""
    return (stars > threshold).cast("int")


def labeled_food_reviews(reviews: DataFrame, businesses: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Food-business reviews with text, labeled and keyed by city.

    Null text is dropped, empty text kept; positive_label is 1 when stars
    exceed ``threshold``, negative_label its complement; city_key removes
    spaces from the city."""
    joined = join_reviews_businesses(reviews.where(F.col("text").isNotNull()),
                                     food_businesses(businesses))
    pos = label_sentiment(F.col("stars"), threshold)
    return joined.select(
        "review_line_no", "business_line_no", city_key(F.col("city")).alias("city_key"),
        "review_id", "user_id", "business_id", "name", "text", "stars", "review_date",
        pos.alias("positive_label"), (F.lit(1) - pos).alias("negative_label"), "business_stars")


def reviews_per_city(labeled: DataFrame) -> DataFrame:
    """Labeled rows and positive rows per city key (a null key is a group)."""
    return labeled.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("reviews"),
        F.sum("positive_label").cast("bigint").alias("positives"))


def business_cities(businesses: DataFrame) -> DataFrame:
    """Distinct (business_id, city_key) pairs with a non-null key."""
    return (businesses.select("business_id", city_key(F.col("city")).alias("city_key"))
            .where(F.col("city_key").isNotNull()).distinct())


def city_ratings(reviews: DataFrame, businesses: DataFrame) -> DataFrame:
    """Every parsed review once per city its business lies in (all categories).

    The business side is reduced to distinct (business_id, city_key) pairs
    before the join, so duplicate business lines do not multiply ratings."""
    r = reviews.select(F.col("line_no").alias("review_line_no"), "review_id", "user_id",
                       "business_id", "stars")
    return r.join(business_cities(businesses), "business_id", "inner").select(
        "city_key", "review_line_no", "review_id", "user_id", "business_id", "stars")


def select_cities(df: DataFrame, cities) -> DataFrame:
    """Keep rows whose city_key is in ``cities`` (exact match); None keeps all."""
    if cities is None:
        return df
    return df.where(F.col("city_key").isin(list(cities)))


class UnexpectedCounts(AssertionError):
    """Raised when the rating table does not hold the expected totals."""


def rating_stats(ratings: DataFrame, expect: tuple[int, int] | None = None) -> DataFrame:
    """Rating rows and distinct users per city, plus one 'all' row.

    With ``expect = (ratings, users)`` the totals are checked first and a
    mismatch raises ``UnexpectedCounts`` (a sanity check on a known dump)."""
    if expect is not None:
        got = ratings.agg(F.count(F.lit(1)), F.count_distinct("user_id")).first()
        if (got[0], got[1]) != tuple(expect):
            raise UnexpectedCounts(f"expected {expect[0]} ratings by {expect[1]} users, "
                                   f"found {got[0]} by {got[1]}")
    per_city = ratings.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("ratings"), F.count_distinct("user_id").alias("users"))
    overall = ratings.agg(F.count(F.lit(1)).alias("ratings"),
                          F.count_distinct("user_id").alias("users"))
    return (per_city.select(F.lit("city").alias("scope"), "city_key", "ratings", "users")
            .unionByName(overall.select(F.lit("all").alias("scope"),
                                        F.lit(None).cast("string").alias("city_key"),
                                        "ratings", "users")))


def latest_per_key(df: DataFrame, key: str, order_cols) -> DataFrame:
    """One row per ``key``: the row with the largest ``order_cols`` tuple.

    ``max_by`` over a struct aggregates partially before the shuffle, so a hot
    key costs one small record per map task, not all its rows in one task."""
    others = [c for c in df.columns if c != key]
    best = F.max_by(F.struct(*others), F.struct(*order_cols))
    return df.groupBy(key).agg(best.alias("_b")).select(key, "_b.*")
