"""Repeatable splits that depend only on a seed and a record key.

``randomSplit`` depends on partitioning and row order; here each key is
hashed (first 32 bits of md5 of ``seed:key``) into 100 buckets, so reruns,
repartitioning and repeated lines of one key always agree."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def bucket(key: Column, seed: int) -> Column:
    """Bucket 0-99 of ``key`` under ``seed``."""
    h = F.conv(F.substring(F.md5(F.concat(F.lit(f"{seed}:"), key.cast("string"))), 1, 8), 16, 10)
    return (h.cast("bigint") % 100).cast("int")


def assign_parts(df: DataFrame, key: str, weights, names, seed: int = 0, col: str = "part") -> DataFrame:
    """Add ``col`` naming the part of each row, parts sized by ``weights``."""
    total = float(sum(weights))
    edges, acc = [], 0.0
    for w in weights:
        acc += w
        edges.append(round(100 * acc / total))
    b = bucket(F.col(key), seed)
    expr = None
    for edge, name in zip(edges, names):
        expr = F.when(b < edge, F.lit(name)) if expr is None else expr.when(b < edge, F.lit(name))
    return df.withColumn(col, expr)


def train_validation_test(df: DataFrame, key: str = "review_id", seed: int = 0,
                          weights=(6, 2, 2)) -> DataFrame:
    """Train / validation / test part by hash of ``key``, sized by ``weights``."""
    return assign_parts(df, key, weights, ("train", "validation", "test"), seed)


def train_test(df: DataFrame, percent: float, key: str = "review_id", seed: int = 0) -> DataFrame:
    """Training share ``percent`` (0-100, else ValueError)."""
    if not 0 <= percent <= 100:
        raise ValueError(f"training percent must lie in 0-100, got {percent}")
    return assign_parts(df, key, (percent, 100 - percent), ("train", "test"), seed)
