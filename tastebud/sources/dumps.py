"""Business and review dumps: one raw JSON text line per record.

Each dump is a table ``(line_no, line)``.  A line is parsed once; every line
ends up either as a typed row or in quarantine with the first reason that
applies, so no line is lost silently and a bad line never fails the job.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tastebud.functions.json_fields import (
    json_bool,
    json_integer,
    json_number,
    json_string,
    json_string_array,
    json_type,
    parse_record,
    strip_escaped_newlines,
)

BUSINESS_COLUMNS = ["line_no", "business_id", "name", "full_address", "city", "is_open",
                    "categories", "stars", "review_count"]
REVIEW_COLUMNS = ["line_no", "review_id", "user_id", "business_id", "stars", "text",
                  "review_date", "votes_funny", "votes_useful", "votes_cool", "display_user"]
QUARANTINE_COLUMNS = ["line_no", "line", "reason"]


def _non_empty(c: Column) -> Column:
    return c.isNotNull() & (F.length(c) > 0)


def _raw() -> Column:
    """The JSON text that is parsed: the line without escaped-newline triples."""
    return strip_escaped_newlines(F.col("line"))


def _business_fields(columns):
    def fields(v: Column):
        bid = json_string(v, "$.business_id")
        reason = (F.when(v.isNull(), F.lit("not_json"))
                  .when(~_non_empty(bid), F.lit("missing_id")))
        typed = {
            "business_id": bid,
            "name": json_string(v, "$.name"),
            "full_address": json_string(v, "$.full_address"),
            "city": json_string(v, "$.city"),
            "is_open": F.coalesce(json_bool(v, "$.is_open"), F.lit(False)),
            "categories": json_string_array(v, "$.categories"),
            "stars": json_number(v, "$.stars"),
            "review_count": json_integer(v, "$.review_count", _raw()),
        }
        return [reason.alias("reason")] + [typed[c].alias(c) for c in columns if c in typed]
    return fields


def _review_fields(columns):
    def fields(v: Column):
        rid = json_string(v, "$.review_id")
        uid = json_string(v, "$.user_id")
        bid = json_string(v, "$.business_id")
        stars = json_number(v, "$.stars")
        reason = (F.when(v.isNull(), F.lit("not_json"))
                  .when(~(_non_empty(rid) & _non_empty(uid) & _non_empty(bid)), F.lit("missing_id"))
                  .when(stars.isNull(), F.lit("bad_stars")))
        date_s = json_string(v, "$.date")
        votes_obj = json_type(v, "$.votes").startswith("OBJECT")
        typed = {
            "review_id": rid, "user_id": uid, "business_id": bid, "stars": stars,
            "text": json_string(v, "$.text"),
            "review_date": F.when(date_s.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                                  F.try_to_date(date_s, "yyyy-MM-dd")),
            "votes_funny": F.when(votes_obj, json_integer(v, "$.votes.funny", _raw())),
            "votes_useful": F.when(votes_obj, json_integer(v, "$.votes.useful", _raw())),
            "votes_cool": F.when(votes_obj, json_integer(v, "$.votes.cool", _raw())),
            "display_user": json_string(v, "$.user"),
        }
        return [reason.alias("reason")] + [typed[c].alias(c) for c in columns if c in typed]
    return fields


def classify_business_lines(lines: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Parse every business line once; ``reason`` is null for usable lines.
    Only the requested ``columns`` are typed (the validity checks always run)."""
    rec = parse_record(strip_escaped_newlines(F.col("line")), _business_fields(columns))
    return lines.select("line_no", "line", rec)


def classify_review_lines(lines: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Parse every review line once; ``reason`` is null for usable lines.
    Only the requested ``columns`` are typed (the validity checks always run)."""
    rec = parse_record(strip_escaped_newlines(F.col("line")), _review_fields(columns))
    return lines.select("line_no", "line", rec)


def parse_businesses(lines: DataFrame, columns=BUSINESS_COLUMNS) -> DataFrame:
    """Typed business rows, one per usable line (copies of an id stay)."""
    return (classify_business_lines(lines, columns).where(F.col("reason").isNull())
            .select(*[c for c in BUSINESS_COLUMNS if c in columns]))


def parse_reviews(lines: DataFrame, columns=REVIEW_COLUMNS) -> DataFrame:
    """Typed review rows, one per usable line (repeated ids stay)."""
    return (classify_review_lines(lines, columns).where(F.col("reason").isNull())
            .select(*[c for c in REVIEW_COLUMNS if c in columns]))


def business_quarantine(lines: DataFrame) -> DataFrame:
    """Unusable business lines with the raw line and the first failing reason."""
    return classify_business_lines(lines, ["line_no"]).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def review_quarantine(lines: DataFrame) -> DataFrame:
    """Unusable review lines with the raw line and the first failing reason."""
    return classify_review_lines(lines, ["line_no"]).where(F.col("reason").isNotNull()).select(*QUARANTINE_COLUMNS)


def escaped_newline_report(lines: DataFrame, source: str) -> DataFrame:
    """Lines that contained backslash-backslash-n: how many were removed and the result."""
    cleaned = strip_escaped_newlines(F.col("line"))
    removed = ((F.length("line") - F.length(cleaned)) / 3).cast("int")
    return (lines.select(F.lit(source).alias("source"), "line_no", removed.alias("removed"),
                         cleaned.alias("line"))
            .where(F.col("removed") > 0))



def read_dump_lines(spark, path: str) -> DataFrame:
    """A JSON-lines dump from text files as ``(line_no, line)``.  Only a line feed
    ends a line; carriage returns and other separators stay in it.

    Line numbers are 0-based positions in file-name order, then position
    within each file.  Each line is located by its file, the start of the
    split that read it and its position in that split; numbering is the
    distributed gap-free counter, so no single task sees every line."""
    from tastebud.operators.indexing import number_rows

    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("_f"), F.col("_metadata.file_block_start").alias("_b"),
        F.monotonically_increasing_id().alias("_i"), F.col("value").alias("line"))
    numbered = number_rows(raw, ["_f", "_b", "_i"], [], "line_no")
    return numbered.select("line_no", "line")
