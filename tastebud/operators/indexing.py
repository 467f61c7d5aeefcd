"""Gap-free numbering without funnelling rows through one partition.

``row_number()`` over an unpartitioned window moves every row into a single
task, and a window partitioned by a hot scope (one city holding a third of
all users) does the same for that scope.  Instead rows are range-partitioned
on (scope, order), sorted inside each partition, materialized once so the
partition boundaries and positions are fixed, and numbered by adding each
(partition, scope) block's offset to the row's position inside its block.
The offset table has at most (partitions + scopes) rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebud.session import checkpoint_root


def _null_safe_join(left: DataFrame, right: DataFrame, keys) -> DataFrame:
    cond = None
    r = right
    for k in keys:
        r = r.withColumnRenamed(k, f"_r_{k}")
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def number_rows(df: DataFrame, order_by, scope=(), name: str = "row_number",
                num_partitions: int | None = None) -> DataFrame:
    """Add ``name``: 0-based, gap-free position of each row within its scope
    (``scope`` columns, nulls forming a group of their own) in ``order_by``
    order.  ``order_by`` must make the order total for a repeatable result."""
    scope = list(scope)
    order_by = list(order_by)
    spark = df.sparkSession
    checkpoint_root(spark)
    n = num_partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = scope + order_by
    staged = (df.repartitionByRange(n, *[F.col(k).asc_nulls_first() for k in keys])
              .sortWithinPartitions(*[F.col(k).asc_nulls_first() for k in keys])
              .withColumn("_pid", F.spark_partition_id())
              .withColumn("_pos", F.monotonically_increasing_id()))
    # Reliable checkpoint: fixes range boundaries and positions, and cuts the
    # lineage so a lost executor recomputes from the checkpoint files.
    staged = staged.checkpoint(eager=True)
    blocks = staged.groupBy("_pid", *scope).agg(F.min("_pos").alias("_first"),
                                                F.count(F.lit(1)).alias("_n"))
    spec = Window.partitionBy(*scope).orderBy("_pid") if scope else Window.orderBy("_pid")
    before = spec.rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("_off", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    out = _null_safe_join(staged, blocks, ["_pid"] + scope)
    return (out.withColumn(name, (F.col("_off") + F.col("_pos") - F.col("_first")).cast("bigint"))
            .drop("_pid", "_pos", "_first", "_n", "_off"))


def dense_index(df: DataFrame, key: str, order_by: str, scope=(), name: str = "idx") -> DataFrame:
    """Dense 0-based index of the distinct ``key`` values of each scope, ordered
    by the smallest ``order_by`` value of the key there, ties by the key.

    Returns ``(*scope, key, name)``, one row per distinct (scope, key)."""
    scope = list(scope)
    firsts = df.groupBy(*scope, key).agg(F.min(order_by).alias("_first_seen"))
    numbered = number_rows(firsts, ["_first_seen", key], scope, name)
    return numbered.select(*scope, key, name)
