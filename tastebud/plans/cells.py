"""Keyed-table analyses over the cell change log, and the keyed side outputs
of the review ETL."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.functions.text import one_decimal
from tastebud.operators import keyed
from tastebud.operators.etl import latest_per_key
from tastebud.operators.indexing import number_rows
from tastebud.plans.sql_common import with_dumps
from tastebud.plans.tables import labeled, read_table, reviews
from tastebud.session import work_path


def _log(spark, tables_dir):
    return read_table(spark, tables_dir, "cell_log").select(*keyed.RECORD_COLUMNS)


def _batch9_keys(log: DataFrame) -> DataFrame:
    return log.where(F.col("batch_id") == 9).select("row_key").distinct()


def run_cell_batches(spark: SparkSession, log: DataFrame, name: str, location: str) -> DataFrame:
    """Whole keyed-table job: create the table if absent, append all change
    batches of ``log`` to it, and return the current cells."""
    keyed.ensure_table(spark, name, location)
    keyed.apply_changes(spark, name, log)
    return keyed.current_cells(spark, name)


def _new_table(spark: SparkSession) -> tuple[str, str]:
    """A table name that is not taken, and a folder for it."""
    location = work_path(spark, "cells")
    return "cells_" + location.rsplit("-", 1)[-1], location


def cell_table_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Current cells after the initial load and every change batch."""
    return run_cell_batches(spark, _log(spark, tables_dir), *_new_table(spark))


def cell_upsert(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Batch 1 merged into the table holding the state of batch 0."""
    log = _log(spark, tables_dir)
    current = keyed.compact(log.where(F.col("batch_id") == 0))
    return keyed.visible_cells(keyed.upsert(current, log.where(F.col("batch_id") == 1)))


def get_cell_rows(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Current cells of the given row keys (default: keys touched by batch 9)."""
    log = _log(spark, tables_dir)
    return keyed.get_rows(keyed.visible_cells(log), keys if keys is not None else _batch9_keys(log))


def delete_cell_rows(spark: SparkSession, tables_dir: str, keys: DataFrame | None = None) -> DataFrame:
    """Current cells left after removing the given rows (default: batch 9 keys)."""
    log = _log(spark, tables_dir)
    return keyed.delete_rows(keyed.visible_cells(log), keys if keys is not None else _batch9_keys(log))


def scan_current_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current cell in key order with a 1-based position; numbered by
    range partitions, not by a single-partition window."""
    cells = keyed.visible_cells(_log(spark, tables_dir))
    numbered = number_rows(cells, ["row_key", "family", "qualifier"], [], "row_no")
    return numbered.select((F.col("row_no") + 1).alias("position"), *keyed.CELL_COLUMNS)


def keyed_table_lifecycle(spark: SparkSession, tables_dir: str, drop: bool = False) -> DataFrame:
    """Create a keyed table, load the whole change log into it, and report current
    cells and rows per family; with ``drop`` the table is removed afterwards."""
    name, location = _new_table(spark)
    summary = (run_cell_batches(spark, _log(spark, tables_dir), name, location).groupBy("family")
               .agg(F.count(F.lit(1)).alias("cells"), F.count_distinct("row_key").alias("rows")))
    if drop:
        summary = summary.checkpoint(eager=True)
        keyed.drop_table(spark, name)
    return summary


def review_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed reviews as 'review' family cells keyed by review id, versioned
    by line number; the newest line wins per cell."""
    r = reviews(spark, tables_dir)
    recs = keyed.to_cells(r, "review_id", "review", {
        "user_id": F.col("user_id"), "business_id": F.col("business_id"),
        "stars": one_decimal(F.col("stars")), "text": F.col("text"),
        "date": F.date_format("review_date", "yyyy-MM-dd")}, version="line_no")
    return keyed.visible_cells(recs)


def profile_cells(lab: DataFrame) -> DataFrame:
    """Latest review cells per user and profile cells per food business."""
    d = F.coalesce("review_date", F.lit("0001-01-01").cast("date"))
    users = latest_per_key(lab.select("user_id", d.alias("_d"), "review_line_no", "text",
                                      "business_id", "stars"), "user_id", ["_d", "review_line_no"])
    biz = latest_per_key(lab.select("business_id", "business_line_no", "name", "business_stars"),
                         "business_id", ["business_line_no"])
    u = keyed.to_cells(users, "user_id", "review", {
        "text": F.col("text"), "business_id": F.col("business_id"),
        "stars": one_decimal(F.col("stars"))})
    b = keyed.to_cells(biz, "business_id", "business", {
        "name": F.col("name"), "stars": one_decimal(F.col("business_stars"))})
    return u.unionByName(b)


def keyed_profiles_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ETL's keyed side output as cells ``(row_key, family, qualifier, value)``."""
    return profile_cells(labeled(spark, tables_dir)).select("row_key", "family", "qualifier", "value")


def load_profiles(spark: SparkSession, lab: DataFrame, name: str, location: str) -> None:
    """Add the profile cells to the keyed table ``name`` (created if absent);
    a rerun adds the same cells and changes nothing."""
    keyed.ensure_table(spark, name, location)
    keyed.apply_changes(spark, name, profile_cells(lab))


# DuckDB statements of the same results.
_STATE_SQL = """
WITH log AS (SELECT * FROM cell_log {where}),
ranked AS (SELECT row_key, family, qualifier, version, value,
                  row_number() OVER (PARTITION BY row_key, family, qualifier
                                     ORDER BY version DESC, batch_id DESC, value DESC) AS rk
           FROM log WHERE op = 'put'),
dels AS (SELECT row_key, max(version) AS dv FROM log WHERE op = 'delete' GROUP BY row_key),
state AS (SELECT r.row_key, r.family, r.qualifier, r.version, r.value
          FROM ranked r LEFT JOIN dels d USING (row_key)
          WHERE r.rk = 1 AND (d.dv IS NULL OR r.version > d.dv)),
keys9 AS (SELECT DISTINCT row_key FROM cell_log WHERE batch_id = 9)
"""
CELL_TABLE_STATE_SQL = _STATE_SQL.format(where="") + "SELECT * FROM state"
CELL_UPSERT_SQL = _STATE_SQL.format(where="WHERE batch_id IN (0, 1)") + "SELECT * FROM state"
GET_CELL_ROWS_SQL = _STATE_SQL.format(where="") + """
SELECT * FROM state WHERE row_key IN (SELECT row_key FROM keys9)"""
DELETE_CELL_ROWS_SQL = _STATE_SQL.format(where="") + """
SELECT * FROM state WHERE row_key NOT IN (SELECT row_key FROM keys9)"""
SCAN_CURRENT_CELLS_SQL = _STATE_SQL.format(where="") + """
SELECT row_number() OVER (ORDER BY row_key NULLS FIRST, family NULLS FIRST, qualifier NULLS FIRST) AS position, * FROM state"""
REVIEW_CELLS_SQL = with_dumps("""
, cells AS (
  SELECT review_id AS row_key, 'review' AS family, q AS qualifier, line_no AS version, v AS value
  FROM (SELECT review_id, line_no,
               unnest(['user_id', 'business_id', 'stars', 'text', 'date']) AS q,
               unnest([user_id, business_id, printf('%.1f', stars), text,
                       strftime(review_date, '%Y-%m-%d')]) AS v
        FROM rev)
  WHERE v IS NOT NULL),
  ranked AS (SELECT *, row_number() OVER (PARTITION BY row_key, family, qualifier ORDER BY version DESC) AS rk
             FROM cells)
SELECT row_key, family, qualifier, version, value FROM ranked WHERE rk = 1""")
KEYED_PROFILES_LOAD_SQL = with_dumps("""
, labb AS (SELECT l.*, b.stars AS bstars FROM lab l JOIN biz b ON b.line_no = l.business_line_no),
  u AS (SELECT user_id, text, business_id, stars, row_number() OVER (PARTITION BY user_id
          ORDER BY review_date DESC NULLS LAST, review_line_no DESC) AS rk FROM labb),
  bz AS (SELECT business_id, name, bstars, row_number() OVER (PARTITION BY business_id
          ORDER BY business_line_no DESC) AS rk FROM labb),
  cells AS (
    SELECT user_id AS row_key, 'review' AS family, unnest(['text', 'business_id', 'stars']) AS qualifier,
           unnest([text, business_id, printf('%.1f', stars)]) AS value FROM u WHERE rk = 1
    UNION ALL
    SELECT business_id, 'business', unnest(['name', 'stars']), unnest([name, printf('%.1f', bstars)])
    FROM bz WHERE rk = 1)
SELECT * FROM cells WHERE value IS NOT NULL""")
