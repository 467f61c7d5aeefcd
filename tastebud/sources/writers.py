"""Per-city text outputs of the review ETL and their readers.

Outputs are Hive-style partitions (``city_key=<key>`` folders), so readers
prune to one city by path.  Every key reads back as it was written, also null,
empty and quoted ones."""

from __future__ import annotations

import datetime as _dt
import uuid

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from tastebud.functions.text import folder_key, key_of_folder, one_decimal

LABELED_SCHEMA = ("text string, stars double, `positive label` int, `negative label` int, "
                  "city_key string")

# Names may hold line feeds, so their lines end with a record separator as well.
NAME_END = "\x1e\n"
# File that marks a run folder whose outputs are all written.
COMPLETE = "_COMPLETE"


def by_city(rows: DataFrame) -> DataFrameWriter:
    """Writer of one folder for each city key.  Rows of a city are brought together
    first, those of a large city in several tasks, so that not every task writes
    a file for every city."""
    keyed = rows.withColumn("city_key", folder_key(F.col("city_key")))
    return keyed.hint("rebalance", "city_key").write.mode("errorifexists").partitionBy("city_key")


def of_city(rows: DataFrame, city: str | None = None) -> DataFrame:
    """``rows`` read from folders of ``by_city`` with their own city keys; with
    ``city``, only that city's folder is read."""
    if city is not None:
        rows = rows.where(F.col("city_key") == folder_key(F.lit(city)))
    return rows.withColumn("city_key", key_of_folder(F.col("city_key")))


def labeled_json(rows: DataFrame) -> DataFrame:
    """Labeled rows with the label keys spelled with a space."""
    return rows.select("city_key", "text", "stars",
                       F.col("positive_label").alias("positive label"),
                       F.col("negative_label").alias("negative label"))


def write_labeled_reviews(rows: DataFrame, path: str) -> None:
    """JSON lines ``{text, stars, positive label, negative label}`` per city."""
    by_city(labeled_json(rows)).json(path)


def read_labeled_reviews(spark: SparkSession, path: str) -> DataFrame:
    """Labeled JSON lines back as typed rows, label names with underscores."""
    raw = of_city(spark.read.schema(LABELED_SCHEMA).json(path))
    return raw.select("city_key", "text", "stars",
                      F.col("positive label").alias("positive_label"),
                      F.col("negative label").alias("negative_label"))


def rating_triple_lines(rows: DataFrame) -> DataFrame:
    """``user_id item_index stars`` lines (stars with one decimal) per city."""
    return rows.select("city_key", F.concat_ws(" ", "user_id", F.col("item_index").cast("string"),
                                               one_decimal(F.col("stars"))).alias("line"))


def item_name_lines(rows: DataFrame) -> DataFrame:
    """``item_index|name`` lines, one per distinct (city, index, name)."""
    d = rows.select("city_key", "item_index", "name").distinct()
    return d.select("city_key", "item_index",
                    F.concat(F.col("item_index").cast("string"), F.lit("|"),
                             F.coalesce("name", F.lit(""))).alias("line"))


def write_city_lines(lines: DataFrame, path: str, line_end: str = "\n") -> None:
    """Text lines in one folder per city key."""
    by_city(lines.select("city_key", F.col("line").alias("value"))).option("lineSep", line_end).text(path)


def read_city_lines(spark: SparkSession, path: str, line_end: str = "\n") -> DataFrame:
    """Text lines of a per-city folder with their city key."""
    raw = of_city(spark.read.schema("value string, city_key string").option("lineSep", line_end).text(path))
    return raw.select("city_key", F.col("value").alias("line"))


def _run_path(spark: SparkSession, folder: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())


def mark_complete(spark: SparkSession, run: str) -> None:
    """Mark a run folder as complete; call it after the run's last write."""
    path, fs = _run_path(spark, f"{run}/{COMPLETE}")
    fs.create(path).close()


def current_run(spark: SparkSession, out_dir: str) -> str | None:
    """The newest complete run folder under ``out_dir``, or None."""
    path, fs = _run_path(spark, out_dir)
    names = [s.getPath().getName() for s in fs.listStatus(path)] if fs.exists(path) else []
    runs = (f"{out_dir.rstrip('/')}/{n}" for n in sorted(names, reverse=True) if n.startswith("run="))
    return next((r for r in runs if fs.exists(_run_path(spark, f"{r}/{COMPLETE}")[0])), None)


def new_run_folder(out_dir: str) -> str:
    """A fresh run folder under ``out_dir``; names sort by start time, so the
    newest complete run is the current output and reruns never overwrite."""
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f")
    return f"{out_dir.rstrip('/')}/run={stamp}-{uuid.uuid4().hex[:8]}"
