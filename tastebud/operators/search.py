"""Keyword search of businesses within a city, the data work behind the
search service calls and the request answers."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Letters of the pieces that names and categories are indexed by.
PIECE = 3


def city_match_key(c) -> "F.Column":
    """City compared without spaces and case."""
    return F.lower(F.replace(c, F.lit(" "), F.lit("")))


def _pieces(text):
    """All pieces of ``PIECE`` letters of a text."""
    return F.transform(F.sequence(F.lit(1), F.greatest(F.length(text) - PIECE + 1, F.lit(1))),
                       lambda i: F.substring(text, i, PIECE))


def candidate_pairs(queries: DataFrame, businesses: DataFrame) -> DataFrame:
    """``(_query, business_id)`` of businesses in the query's city that have the
    rarest piece of its term in their name or a category.

    ``queries``: ``_query``, ``_city`` and ``_term`` (lower case); ``businesses``:
    ``business_id``, ``_city`` and ``_texts``.  Terms shorter than a piece have no
    piece to look up and meet all businesses of their city."""
    empty = F.array(F.lit(""))
    index = businesses.select("business_id", "_city", F.explode(F.array_distinct(F.concat(
        empty, F.flatten(F.transform("_texts", _pieces))))).alias("_piece"))
    wanted = queries.select("_query", "_city", F.explode(F.when(F.length("_term") < PIECE, empty)
                                                         .otherwise(F.array_distinct(_pieces(F.col("_term"))))).alias("_piece"))
    found = (index.join(wanted.select("_city", "_piece").distinct(), ["_city", "_piece"], "left_semi")
             .groupBy("_city", "_piece").agg(F.count(F.lit(1)).alias("_n")))
    # A piece that no business has rules out every match.
    rarest = (wanted.join(found, ["_city", "_piece"], "left").groupBy("_query", "_city")
              .agg(F.min_by("_piece", F.struct(F.coalesce("_n", F.lit(0)), "_piece")).alias("_piece")))
    return index.join(rarest, ["_city", "_piece"]).select("_query", "business_id")


def matching_businesses(queries: DataFrame, businesses: DataFrame, keys, term: str, city: str,
                        k: int) -> DataFrame:
    """For each query (``keys`` columns), the ``k`` best businesses of its city
    whose name or some category contains the trimmed term, case-insensitively;
    best = stars descending (nulls last), then business_id.  Returns the query
    keys with ``rank`` and the business columns.

    An index of short pieces of names and categories finds the candidates; only
    these are compared with the term.  Queries for the same term and city are
    answered once."""
    q = (queries.select(*keys, F.lower(F.trim(F.col(term))).alias("_term"), city_match_key(F.col(city)).alias("_city"))
         .where(F.col("_term").isNotNull() & F.col("_city").isNotNull()).withColumn("_query", F.struct("_term", "_city")))
    asked = q.select("_query", "_term", "_city").distinct()
    texts = F.filter(F.concat(F.array(F.lower("name")), F.coalesce(F.transform("categories", F.lower), F.array().cast("array<string>"))),
                     lambda t: t.isNotNull())
    b = businesses.withColumn("_city", city_match_key(F.col("city"))).withColumn("_texts", texts)
    found = (candidate_pairs(asked, b).join(b.drop("_city"), "business_id")
             .where(F.exists("_texts", lambda t: t.contains(F.col("_query._term")))))
    w = Window.partitionBy("_query").orderBy(F.col("stars").desc_nulls_last(), F.col("business_id").asc())
    ranked = found.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return q.select("_query", *keys).join(ranked, "_query").drop("_query", "_texts")
