"""Per-city ALS training, evaluation, persistence and recommendation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.operators import factorization as fz
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import ratings_by_city
from tastebud.plans.warehouse import warehouse_ratings
from tastebud.session import checkpoint_root, work_path

DEFAULT_CITY = "HarborFalls"


def als_fit_city_factors(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY,
                         rank: int = 8) -> DataFrame:
    """Factors of one city's ALS fit on its training part."""
    r = ratings_by_city(spark, tables_dir).where(F.col("city_key") == city)
    train = fz.split(r).where(F.col("part") == "train")
    gids = fz.global_ids(train)
    model = fz.fit_als(fz.with_gids(train, gids), rank)
    return fz.factor_table(model, gids).select("kind", "id", "features")


def als_rank_selection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validation RMSE of ranks 4, 8 and 12 per city, the chosen rank and its test RMSE."""
    report, _, _ = fz.rank_selection(ratings_by_city(spark, tables_dir))
    return report


def train_city_models(spark: SparkSession, ratings: DataFrame, model_dir: str) -> DataFrame:
    """Whole training job: choose each city's rank, save its factor tables
    (original ids, one folder per city) and a metrics table under
    ``model_dir``; returns the metrics."""
    report, factors, parts = fz.rank_selection(ratings)
    fz.save_factors(factors, f"{model_dir.rstrip('/')}/factors")
    counts = parts.groupBy("city_key").agg(
        F.sum((F.col("part") == "train").cast("long")).alias("train_rows"),
        F.sum((F.col("part") == "validation").cast("long")).alias("validation_rows"),
        F.sum((F.col("part") == "test").cast("long")).alias("test_rows"))
    sizes = factors.groupBy("city_key").agg(
        F.sum((F.col("kind") == "user").cast("long")).alias("users"),
        F.sum((F.col("kind") == "business").cast("long")).alias("businesses"))
    chosen = report.where("chosen")
    metrics = (chosen.join(counts, "city_key").join(sizes, "city_key", "left")
               .select("city_key", "rank", "train_rows", "validation_rows", "test_rows",
                       "validation_rmse", "test_rmse",
                       F.coalesce("users", F.lit(0)).alias("users"),
                       F.coalesce("businesses", F.lit(0)).alias("businesses")))
    metrics.write.mode("errorifexists").parquet(f"{model_dir.rstrip('/')}/metrics")
    return spark.read.parquet(f"{model_dir.rstrip('/')}/metrics")


def city_als_training(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Train and save every city's model; one metrics row per city."""
    return train_city_models(spark, ratings_by_city(spark, tables_dir), work_path(spark, "models"))


def load_city_model(spark: SparkSession, model_dir: str, city: str | None = None) -> DataFrame:
    """Saved factor tables ``(city_key, kind, id, features, rank)``."""
    return fz.load_factors(spark, f"{model_dir.rstrip('/')}/factors", city)


def predict_held_out_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test-part ratings scored by their city's chosen model."""
    _, factors, parts = fz.rank_selection(ratings_by_city(spark, tables_dir))
    test = parts.where(F.col("part") == "test")
    return fz.predict(test, factors).select("city_key", "review_line_no", "user_id", "business_id",
                                            "stars", "prediction")


def recommend_top_k_users(spark: SparkSession, tables_dir: str, k: int = 100) -> DataFrame:
    """The k best businesses of its city for every user of each city model."""
    _, factors, _ = fz.rank_selection(ratings_by_city(spark, tables_dir))
    return fz.recommend(factors, k)


def model_save_reload(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY) -> DataFrame:
    """Save every city's model, reload one city's, and compare the scores of
    its training ratings before and after: one row per scored rating."""
    report, factors, parts = fz.rank_selection(ratings_by_city(spark, tables_dir))
    model_dir = work_path(spark, "models")
    fz.save_factors(factors, f"{model_dir}/factors")
    reloaded = load_city_model(spark, model_dir, city)
    rows = parts.where((F.col("part") == "train") & (F.col("city_key") == city))
    before = fz.predict(rows, factors.where(F.col("city_key") == city)).select(
        "review_line_no", F.col("prediction").alias("before"))
    after = fz.predict(rows, reloaded).select("review_line_no", "user_id", "business_id",
                                              F.col("prediction").alias("after"))
    return after.join(before, "review_line_no").withColumn("same", F.col("before") == F.col("after"))


def recommend_from_model(spark: SparkSession, model_dir: str, city: str = DEFAULT_CITY, user_ids: DataFrame | None = None,
                         k: int = 50) -> DataFrame:
    """The ``k`` best businesses of a city by its saved model, for the users in
    ``user_ids`` (``user_id``) or all of the model's.  Users that the model lacks
    get no row; a city without a saved model raises ``LookupError``."""
    factors = load_city_model(spark, model_dir, city)
    if factors.isEmpty():
        raise LookupError(f"no saved model for city {city!r} in {model_dir}")
    users = None if user_ids is None else user_ids.select(F.lit(city).alias("city_key"), "user_id")
    return fz.recommend(factors, k, users)


def recommend_from_saved_model(spark: SparkSession, tables_dir: str, city: str = DEFAULT_CITY, k: int = 50) -> DataFrame:
    """Save the models of all cities, then serve one city's users from its model."""
    model_dir = work_path(spark, "models")
    train_city_models(spark, ratings_by_city(spark, tables_dir), model_dir)
    return recommend_from_model(spark, model_dir, city, k=k)


def recommend_to_new_users(ratings: DataFrame, factors: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` best businesses of its city for every user in ``ratings`` whom the
    city's model lacks, already rated ones included."""
    users = fz.new_user_factors(ratings, factors)
    businesses = factors.where(F.col("kind") == "business").select(*users.columns)
    return fz.recommend(users.unionByName(businesses), k).select("city_key", "user_id", "position", "business_id", "score")


def new_user_recommendations(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """Save models of the dumped ratings, then serve users whom only later, streamed
    reviews or held-out ones make known, without training again."""
    model_dir = work_path(spark, "models")
    train_city_models(spark, ratings_by_city(spark, tables_dir), model_dir)
    return recommend_to_new_users(warehouse_ratings(spark, tables_dir), load_city_model(spark, model_dir), k)


def refresh_city_models(spark: SparkSession, ratings: DataFrame, current_dir: str, model_dir: str) -> DataFrame:
    """Fit new models on ``ratings`` and save each city's better one to ``model_dir``.

    Both models are compared on the same held-out ratings, those whose user and
    business both know; the split depends on the review id alone, so neither was
    fitted on them.  The current model stays only where the new one is worse, and for
    cities without new ones.  ``model_dir`` then holds the models of all cities, as
    ``load_city_model`` reads them, and the report ``(city_key, ratings,
    compared_rows, current_rmse, candidate_rmse, promoted)`` that is returned."""
    # Line numbers only order the ids of a fit; merged reviews have none.
    numbered = ratings.withColumn("review_line_no", F.xxhash64("review_id"))
    _, candidates, parts = fz.rank_selection(numbered)
    current = load_city_model(spark, current_dir)
    held_out = fz.predict(parts.where(F.col("part") == "test"), candidates).withColumnRenamed("prediction", "candidate")
    rmse = lambda guess: F.sqrt(F.avg(F.pow(F.col("stars") - F.col(guess), 2)))
    errors = fz.predict(held_out, current).groupBy("city_key").agg(
        F.count(F.lit(1)).alias("compared_rows"), rmse("prediction").alias("current_rmse"), rmse("candidate").alias("candidate_rmse"))
    fitted = parts.groupBy("city_key").agg(F.count(F.lit(1)).alias("ratings"), F.count_if(F.col("part") == "train").alias("_train"))
    worse = F.coalesce(F.col("candidate_rmse") > F.col("current_rmse"), F.lit(False))
    report = fitted.where("_train > 0").join(errors, "city_key", "left").select(
        "city_key", "ratings", F.coalesce("compared_rows", F.lit(0)).cast("bigint").alias("compared_rows"),
        "current_rmse", "candidate_rmse", (~worse).alias("promoted"))
    model_dir = model_dir.rstrip("/")
    report.write.mode("errorifexists").parquet(f"{model_dir}/comparison")
    report = spark.read.parquet(f"{model_dir}/comparison")
    promoted = report.where("promoted").select("city_key")
    fz.save_factors(candidates.join(promoted, "city_key", "left_semi").unionByName(
        current.join(promoted, "city_key", "left_anti")), f"{model_dir}/factors")
    return report


def city_model_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Models of the dumped ratings, refreshed with dumped and streamed ones."""
    current, refreshed = work_path(spark, "models"), work_path(spark, "refreshed-models")
    train_city_models(spark, ratings_by_city(spark, tables_dir), current)
    return refresh_city_models(spark, warehouse_ratings(spark, tables_dir), current, refreshed)


def rating_city_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per city, ratings of each part and the share of held-out ones whose user and
    business both occur in the training part."""
    parts = fz.split(ratings_by_city(spark, tables_dir))
    return coverage(parts)


def coverage(parts: DataFrame) -> DataFrame:
    """``rating_city_coverage`` of ratings that are already split."""
    checkpoint_root(parts.sparkSession)
    parts = parts.select("city_key", "user_id", "business_id", "part").checkpoint()
    train = parts.where(F.col("part") == "train")
    known = {c: train.select("city_key", c).distinct().withColumn(f"_{c}", F.lit(True)) for c in ("user_id", "business_id")}
    rows = parts
    for column, ids in known.items():
        rows = rows.join(ids, ["city_key", column], "left")
    covered = F.coalesce(F.col("_user_id") & F.col("_business_id"), F.lit(False)).cast("double")
    of = lambda part, value: F.when(F.col("part") == part, value)
    return rows.groupBy("city_key").agg(
        F.count(F.lit(1)).alias("ratings"), *[F.count(of(p, 1)).alias(f"{p}_rows") for p in ("train", "validation", "test")],
        *[F.avg(of(p, covered)).alias(f"{p}_coverage") for p in ("validation", "test")])


def hit_report(factors: DataFrame, parts: DataFrame, k: int = 3) -> DataFrame:
    """Per city with a model: evaluated users, and the share of them for whom the
    ``k`` best businesses of the model, and the ``k`` most rated ones of the city,
    include a business that they liked in the test part.

    Evaluated are users with training ratings who gave more than three stars to a
    business that has training ratings too."""
    checkpoint_root(parts.sparkSession)
    train = parts.where(F.col("part") == "train")
    popular = (train.groupBy("city_key", "business_id").agg(F.count(F.lit(1)).alias("ratings"))
               .withColumn("place", F.row_number().over(Window.partitionBy("city_key").orderBy(F.desc("ratings"), "business_id"))))
    liked = (parts.where((F.col("part") == "test") & (F.col("stars") > 3)).select("city_key", "user_id", "business_id").distinct()
             .join(train.select("city_key", "user_id").distinct(), ["city_key", "user_id"], "left_semi")
             .join(popular.select("city_key", "business_id", "place"), ["city_key", "business_id"])).checkpoint()
    best = fz.recommend(factors, k, liked).select("city_key", "user_id", "business_id", F.lit(True).alias("best"))
    users = (liked.join(best, ["city_key", "user_id", "business_id"], "left").groupBy("city_key", "user_id")
             .agg(F.max(F.coalesce("best", F.lit(False)).cast("double")).alias("model"),
                  F.max((F.col("place") <= k).cast("double")).alias("popular")))
    rates = users.groupBy("city_key").agg(F.count(F.lit(1)).alias("users"), F.avg("model").alias("model_hit_rate"),
                                          F.avg("popular").alias("popular_hit_rate"))
    return (factors.select("city_key").distinct().join(rates, "city_key", "left")
            .withColumn("users", F.coalesce("users", F.lit(0))))


def recommendation_hit_report(spark: SparkSession, tables_dir: str, k: int = 3) -> DataFrame:
    """How often recommendations hit businesses that users liked in held-out
    ratings, beside a list of popular ones."""
    _, factors, parts = fz.rank_selection(ratings_by_city(spark, tables_dir))
    return hit_report(factors, parts, k)


# DuckDB statement of the same shares.
RATING_CITY_COVERAGE_SQL = with_dumps("""
, b AS (SELECT cr.*, ('0x' || substr(md5('0:' || review_id), 1, 8))::BIGINT % 100 AS bucket FROM cr),
  train AS (SELECT * FROM b WHERE bucket < 60),
  covered AS (SELECT *, ((city_key, user_id) IN (SELECT (city_key, user_id) FROM train)
                         AND (city_key, business_id) IN (SELECT (city_key, business_id) FROM train))::INT AS known FROM b)
SELECT city_key, count(*) AS ratings, count(*) FILTER (bucket < 60) AS train_rows,
       count(*) FILTER (bucket BETWEEN 60 AND 79) AS validation_rows, count(*) FILTER (bucket >= 80) AS test_rows,
       avg(known) FILTER (bucket BETWEEN 60 AND 79) AS validation_coverage, avg(known) FILTER (bucket >= 80) AS test_coverage
FROM covered GROUP BY city_key""")
