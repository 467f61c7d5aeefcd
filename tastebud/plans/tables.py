"""Shared reads of the input tables, parsed once per plan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebud.operators.etl import city_ratings, labeled_food_reviews
from tastebud.session import table_path
from tastebud.sources.dumps import BUSINESS_COLUMNS, REVIEW_COLUMNS, parse_businesses, parse_reviews


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One table of ``tables_dir``."""
    return spark.read.parquet(table_path(tables_dir, name))


def businesses(spark: SparkSession, tables_dir: str, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Parsed business lines of the business dump (only ``columns`` typed)."""
    return parse_businesses(read_table(spark, tables_dir, "business_json"), columns)


def reviews(spark: SparkSession, tables_dir: str, columns=REVIEW_COLUMNS) -> DataFrame:
    """Parsed review lines of the review dump (only ``columns`` typed)."""
    return parse_reviews(read_table(spark, tables_dir, "review_json"), columns)


def labeled(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Labeled food reviews with text (the batch ETL's joined rows)."""
    r = reviews(spark, tables_dir, ["line_no", "review_id", "user_id", "business_id", "stars", "text",
                                    "review_date"])
    b = businesses(spark, tables_dir, ["line_no", "business_id", "name", "city", "categories", "stars"])
    return labeled_food_reviews(r, b)


def ratings_by_city(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every parsed review once per city of its business (all categories)."""
    r = reviews(spark, tables_dir, ["line_no", "review_id", "user_id", "business_id", "stars"])
    return city_ratings(r, businesses(spark, tables_dir, ["line_no", "business_id", "city"]))
