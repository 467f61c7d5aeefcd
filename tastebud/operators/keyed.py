"""A keyed wide-column table on ordinary Spark tables.

The table is long-form: one record per cell write ``(row_key, family,
qualifier, version, value, batch_id, op)``.  ``op`` is ``put`` for a cell
write and ``delete`` for a row tombstone (family and qualifier null), which
hides every cell of its row with a version at or below its own.

State is a pure function of the set of records: per cell the put with the
highest (version, batch_id, value) wins, and it is visible when its version
exceeds the newest tombstone of its row.  Merging is therefore an aggregate
over ``current UNION changes`` -- replayed records change nothing, late
(older) writes lose, and the merge is partially aggregated before the
shuffle so a hot row key is not funnelled into one task.  Compaction keeps
one put per cell plus one tombstone per deleted row, which is exactly what
later batches need.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CELL_COLUMNS = ["row_key", "family", "qualifier", "version", "value"]
RECORD_COLUMNS = CELL_COLUMNS + ["batch_id", "op"]
RECORD_SCHEMA = ("row_key string, family string, qualifier string, version bigint, "
                 "value string, batch_id int, op string")


def compact(records: DataFrame) -> DataFrame:
    """Reduce records to one winning put per cell and one tombstone per row."""
    puts = records.where(F.col("op") == "put")
    win = F.max_by(F.struct("version", "value", "batch_id"),
                   F.struct("version", "batch_id", "value"))
    cells = (puts.groupBy("row_key", "family", "qualifier").agg(win.alias("w"))
             .select("row_key", "family", "qualifier", "w.version", "w.value", "w.batch_id",
                     F.lit("put").alias("op")))
    tombs = (records.where(F.col("op") == "delete").groupBy("row_key")
             .agg(F.max("version").alias("version"), F.max("batch_id").alias("batch_id"))
             .select("row_key", F.lit(None).cast("string").alias("family"),
                     F.lit(None).cast("string").alias("qualifier"), "version",
                     F.lit(None).cast("string").alias("value"), "batch_id",
                     F.lit("delete").alias("op")))
    return cells.unionByName(tombs)


def visible_cells(records: DataFrame) -> DataFrame:
    """Current cells ``(row_key, family, qualifier, version, value)``."""
    c = compact(records)
    cells = c.where(F.col("op") == "put")
    tombs = c.where(F.col("op") == "delete").select("row_key", F.col("version").alias("_dv"))
    return (cells.join(tombs, "row_key", "left")
            .where(F.col("_dv").isNull() | (F.col("version") > F.col("_dv")))
            .select(*CELL_COLUMNS))


def upsert(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Merge change records into the current records (compacted result)."""
    return compact(current.select(*RECORD_COLUMNS).unionByName(changes.select(*RECORD_COLUMNS)))


def get_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """All cells of the given row keys (``keys`` has a ``row_key`` column)."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_semi")


def delete_rows(cells: DataFrame, keys: DataFrame) -> DataFrame:
    """Every cell except those of the given row keys."""
    return cells.join(keys.select("row_key").distinct(), "row_key", "left_anti")


def tombstones(keys: DataFrame, version, batch_id: int) -> DataFrame:
    """Delete records for ``keys`` at ``version`` (a column or a literal)."""
    v = version if not isinstance(version, int) else F.lit(version).cast("bigint")
    return keys.select("row_key").distinct().select(
        "row_key", F.lit(None).cast("string").alias("family"),
        F.lit(None).cast("string").alias("qualifier"), v.cast("bigint").alias("version"),
        F.lit(None).cast("string").alias("value"), F.lit(batch_id).alias("batch_id"),
        F.lit("delete").alias("op"))


def to_cells(df: DataFrame, key: str, family: str, columns, version: str | None = None,
             batch_id: int = 0) -> DataFrame:
    """One put record per non-null field: ``columns`` maps qualifier -> column
    (values become strings).  ``version`` names the version column; without
    one every cell gets version 0."""
    stacked = F.explode(F.array(*[
        F.struct(F.lit(q).alias("qualifier"), c.cast("string").alias("value"))
        for q, c in columns.items()]))
    ver = F.col(version).cast("bigint") if version else F.lit(0).cast("bigint")
    return (df.select(F.col(key).alias("row_key"), ver.alias("version"), stacked.alias("_c"))
            .where(F.col("_c.value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "_c.qualifier", "version",
                    "_c.value", F.lit(batch_id).alias("batch_id"), F.lit("put").alias("op")))


def ensure_table(spark: SparkSession, name: str, location: str | None = None,
                 families=("review", "business")) -> None:
    """Create a keyed table with its families if the catalog has none of this
    name.  Records that lie in ``location`` already belong to it; without a
    location, the catalog keeps the files and removes them with the table."""
    place = f"LOCATION '{location}' " if location else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({RECORD_SCHEMA}) USING parquet {place}"
              f"TBLPROPERTIES ('families' = '{','.join(families)}')")


def families(spark: SparkSession, name: str) -> list[str]:
    """Column families of a keyed table."""
    listed = spark.sql(f"SHOW TBLPROPERTIES {name} ('families')").first()["value"]
    return listed.split(",")


def apply_changes(spark: SparkSession, name: str, changes: DataFrame) -> None:
    """Append change records to a keyed table.  State is a maximum over all
    records, so applying a batch again leaves it as it was.  A put to a named
    family that the table lacks fails the whole write; puts without a family are
    kept as cells."""
    unknown = (F.col("op") == "put") & ~F.col("family").isin(*families(spark, name))
    checked = F.when(unknown, F.raise_error(F.concat(F.lit("family outside the table: "), "family"))).otherwise(F.col("family"))
    changes.withColumn("family", checked).select(*RECORD_COLUMNS).write.insertInto(name)


def current_cells(spark: SparkSession, name: str) -> DataFrame:
    """Current visible cells of a keyed table."""
    return visible_cells(spark.table(name))


def drop_table(spark: SparkSession, name: str) -> None:
    """Remove a keyed table.  Files in a location that was given stay."""
    spark.sql(f"DROP TABLE IF EXISTS {name}")
