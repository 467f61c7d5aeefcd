"""Per-city matrix factorization with ALS.

Users and businesses are numbered densely per city and shifted by a per-city
offset into one integer id space.  The rating matrix is then block-diagonal
by city, so one explicit-feedback ALS fit over all cities optimizes every
city's objective independently (no user rates outside its city, so no factor
update mixes cities): one fit per candidate rank replaces a loop of fits per
city.  Each city then takes the rank with the lowest validation RMSE.  Factor
tables keep the original string ids and are only ever scored against their
own city's factors.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml.recommendation import ALS
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebud.operators.indexing import dense_index
from tastebud.operators.splits import train_validation_test
from tastebud.operators.topk import top_k
from tastebud.sources.writers import by_city, of_city

RANKS = (4, 8, 12)
MAX_ITER = 10
REG = 0.1
SEED = 5
FACTOR_SCHEMA = "city_key string, kind string, id string, features array<float>"


def global_ids(ratings: DataFrame) -> DataFrame:
    """``(city_key, kind, id, idx, gid)``: per-city dense index and a global
    int id (idx plus the city's offset).  Raises if ids exceed int range."""
    end = lambda kind: F.struct(F.lit(kind).alias("kind"), F.col(f"{kind}_id").alias("id"))
    ids = ratings.select("city_key", "review_line_no", F.inline(F.array(end("user"), end("business"))))
    idx = dense_index(ids, "id", "review_line_no", ["city_key", "kind"], "idx")
    sizes = idx.groupBy("kind", "city_key").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy("kind").orderBy("city_key").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_off", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    top = offsets.agg(F.max(F.col("_off") + F.col("_n"))).first()[0] or 0
    if top >= 2 ** 31:
        raise ValueError(f"{top} ids per kind exceed the integer id space of ALS")
    out = idx.join(F.broadcast(offsets.select("kind", "city_key", "_off")), ["kind", "city_key"])
    return out.select("city_key", "kind", "id", "idx", (F.col("idx") + F.col("_off")).cast("int").alias("gid"))


def with_gids(ratings: DataFrame, gids: DataFrame) -> DataFrame:
    """Ratings with the global int ids of their user (ugid) and business (bgid)."""
    u = gids.where(F.col("kind") == "user").select("city_key", F.col("id").alias("user_id"),
                                                   F.col("gid").alias("ugid"))
    b = gids.where(F.col("kind") == "business").select("city_key", F.col("id").alias("business_id"),
                                                       F.col("gid").alias("bgid"))
    return ratings.join(u, ["city_key", "user_id"]).join(b, ["city_key", "business_id"])


def fit_als(train: DataFrame, rank: int, max_iter: int = MAX_ITER, reg: float = REG, seed: int = SEED):
    """Explicit-feedback ALS on ``(ugid, bgid, stars)`` rows."""
    als = ALS(rank=rank, maxIter=max_iter, regParam=reg, seed=seed, userCol="ugid", itemCol="bgid",
              ratingCol="stars", coldStartStrategy="drop", nonnegative=False, implicitPrefs=False)
    return als.fit(train.select("ugid", "bgid", F.col("stars").cast("float").alias("stars")))


def factor_table(model, gids: DataFrame) -> DataFrame:
    """Model factors with original ids: ``(city_key, kind, id, features)``."""
    uf = model.userFactors.select(F.col("id").alias("gid"), "features", F.lit("user").alias("kind"))
    bf = model.itemFactors.select(F.col("id").alias("gid"), "features", F.lit("business").alias("kind"))
    return uf.unionByName(bf).join(gids, ["kind", "gid"]).select(
        "city_key", "kind", "id", F.col("features").cast("array<float>").alias("features"))


def dot(a, b):
    """Float dot product of two factor arrays, as a built-in expression."""
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0).cast("float"),
                       lambda acc, x: acc + x)


def predict(rows: DataFrame, factors: DataFrame) -> DataFrame:
    """Rows whose user and business both have factors in their city, with
    ``prediction`` = the factors' dot product (not clipped); others dropped."""
    u = factors.where(F.col("kind") == "user").select("city_key", F.col("id").alias("user_id"),
                                                      F.col("features").alias("_uf"))
    b = factors.where(F.col("kind") == "business").select("city_key", F.col("id").alias("business_id"),
                                                          F.col("features").alias("_bf"))
    j = rows.join(u, ["city_key", "user_id"]).join(b, ["city_key", "business_id"])
    return j.withColumn("prediction", dot(F.col("_uf"), F.col("_bf")).cast("float")).drop("_uf", "_bf")


def rmse_by_city(scored: DataFrame) -> DataFrame:
    """Root mean squared error of ``prediction`` against ``stars`` per city."""
    return scored.groupBy("city_key").agg(
        F.sqrt(F.avg(F.pow(F.col("stars") - F.col("prediction"), 2))).alias("rmse"),
        F.count(F.lit(1)).alias("scored"))


def split(ratings: DataFrame, seed: int = 0) -> DataFrame:
    """Train / validation / test part of every rating, 60/20/20 by review id."""
    return train_validation_test(ratings, "review_id", seed)


def rank_selection(ratings: DataFrame, ranks=RANKS, seed: int = 0):
    """Fit each rank on the training part of every city at once.

    Returns ``(report, factors, parts)``: report rows (city_key, rank,
    validation_rmse, chosen, test_rmse); factors of each city's chosen rank;
    and the split ratings (checkpointed, reused by every fit)."""
    parts = split(ratings, seed).checkpoint(eager=True)
    gids = global_ids(parts.where(F.col("part") == "train")).checkpoint(eager=True)
    train = with_gids(parts.where(F.col("part") == "train"), gids)
    cities = parts.select("city_key").distinct()
    reports, tables = [], []
    for pos, rank in enumerate(ranks):
        factors = factor_table(fit_als(train, rank), gids).withColumn("rank", F.lit(rank))
        factors = factors.checkpoint(eager=True)
        tables.append(factors)
        val = rmse_by_city(predict(parts.where(F.col("part") == "validation"), factors))
        tst = rmse_by_city(predict(parts.where(F.col("part") == "test"), factors))
        reports.append(cities.join(val.select("city_key", F.col("rmse").alias("validation_rmse")),
                                   "city_key", "left")
                       .join(tst.select("city_key", F.col("rmse").alias("_test")), "city_key", "left")
                       .withColumn("rank", F.lit(rank)).withColumn("_pos", F.lit(pos)))
    rep = reports[0]
    for r in reports[1:]:
        rep = rep.unionByName(r)
    # Lowest validation RMSE wins, the first rank on ties or when none is scorable.
    order = Window.partitionBy("city_key").orderBy(
        F.col("validation_rmse").asc_nulls_last(), F.col("_pos").asc())
    rep = rep.withColumn("chosen", F.row_number().over(order) == 1)
    rep = rep.withColumn("test_rmse", F.when(F.col("chosen"), F.col("_test")))
    allf = tables[0]
    for t in tables[1:]:
        allf = allf.unionByName(t)
    report = rep.select("city_key", F.col("rank").cast("int"), "validation_rmse", "chosen",
                        "test_rmse").checkpoint(eager=True)
    chosen = report.where("chosen").select("city_key", "rank")
    best = allf.join(chosen, ["city_key", "rank"], "left_semi").checkpoint(eager=True)
    return report, best, parts


def save_factors(factors: DataFrame, path: str) -> None:
    """Factor tables by city (Parquet, one folder per city key)."""
    by_city(factors.select("city_key", "kind", "id", "features", "rank")).parquet(path)


def load_factors(spark, path: str, city: str | None = None) -> DataFrame:
    """Saved factor tables, optionally one city's (pruned by folder)."""
    return of_city(spark.read.schema(FACTOR_SCHEMA + ", rank int").parquet(path), city)


def business_vectors(factors: DataFrame) -> DataFrame:
    """The businesses of every city's model as items to rank, ties by business id."""
    return factors.where(F.col("kind") == "business").select(
        F.col("city_key").alias("scope"), F.col("id").alias("item_id"), F.col("id").alias("tie"),
        F.col("features").alias("bf"))


def recommend(factors: DataFrame, k: int, users: DataFrame | None = None,
              businesses: DataFrame | None = None) -> DataFrame:
    """The ``k`` best-scored businesses of its own city for every user in the
    factors (or only for ``users``: city_key, user_id); rated ones included,
    ties by business id.  Scores are float dot products.  ``businesses`` may hold
    the stored result of ``business_vectors`` to reuse."""
    u = factors.where(F.col("kind") == "user").select(
        F.col("city_key").alias("scope"), F.col("id").alias("user_id"), F.col("features").alias("uf"))
    if users is not None:
        u = u.join(users.select(F.col("city_key").alias("scope"), "user_id").distinct(),
                   ["scope", "user_id"], "left_semi")
    best = top_k(u, businesses if businesses is not None else business_vectors(factors), k)
    return best.select(F.col("scope").alias("city_key"), "user_id", "position",
                       F.col("item_id").alias("business_id"), F.col("score").cast("float").alias("score"))


def new_user_factors(ratings: DataFrame, factors: DataFrame, reg: float = REG) -> DataFrame:
    """``(city_key, kind, id, features)`` of users whom their city's model lacks but
    who rated businesses that it holds; the model stays as it is.

    A user's vector ``u`` minimizes ``sum((stars - u.b)^2) + reg * n * |u|^2`` over
    the user's ``n`` ratings, with the business vectors ``b`` fixed.  Spark sums the
    products that this needs, partially before the shuffle, so a user with very many
    ratings costs no more than another; only small systems are solved in Python."""
    held = factors.where(F.col("kind") == "business").select("city_key", F.col("id").alias("business_id"), "features")
    known = factors.where(F.col("kind") == "user").select("city_key", F.col("id").alias("user_id"))
    rated = (ratings.select("city_key", "user_id", "business_id", "stars")
             .join(known, ["city_key", "user_id"], "left_anti").join(held, ["city_key", "business_id"]))
    # Cities differ in rank: shorter vectors are filled with zeros.
    width = factors.agg(F.max(F.size("features"))).first()[0] or 1
    b = [F.coalesce(F.get("features", F.lit(i)), F.lit(0)).cast("double") for i in range(width)]
    sums = rated.groupBy("city_key", "user_id").agg(
        F.count(F.lit(1)).alias("n"), F.max(F.size("features")).alias("rank"),
        F.array(*[F.sum(b[i] * b[j]) for i in range(width) for j in range(i + 1)]).alias("products"),
        F.array(*[F.sum(F.col("stars") * x) for x in b]).alias("targets"))

    def solve(batches):
        rows, columns = np.tril_indices(width)
        for users in batches:
            if users.empty:
                continue
            systems = np.zeros((len(users), width, width))
            systems[:, rows, columns] = systems[:, columns, rows] = np.stack(users["products"])
            systems += reg * users["n"].to_numpy()[:, None, None] * np.eye(width)
            found = np.linalg.solve(systems, np.stack(users["targets"])[:, :, None])[:, :, 0]
            yield pd.DataFrame({"city_key": users["city_key"], "kind": "user", "id": users["user_id"],
                                "features": [u[:rank] for u, rank in zip(found, users["rank"])]})

    return sums.mapInPandas(solve, FACTOR_SCHEMA)
