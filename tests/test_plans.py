"""Plan shape and partitioning invariance of the analyses."""

import os

import pytest

from tastebud.plans import  cities, reviews
FORBIDDEN = ["CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython"]


def test_keyword_search_compares_few_businesses(spark):
    """Businesses made up for the test: one in fifty has the term's letters."""
    from tastebud.operators import search
    rows = [(f"b{i:03}", f"{'Ramen' if i % 50 == 0 else 'Diner'} {i}", ["Food", None] if i % 2 else None, "Bay City", float(i % 5)) for i in range(400)]
    businesses = spark.createDataFrame(rows, "business_id string, name string, categories array<string>, city string, stars double")
    queries = spark.createDataFrame([(1, " RAMEN ", "baycity"), (2, "od", "Bay City"), (3, "xyz", "Bay City"), (4, "", "Bay City"), (5, None, "Bay City")],
                                    "q int, term string, place string")
    found = search.matching_businesses(queries, businesses, ["q"], "term", "place", 1000).collect()

    def matches(term):
        return {b for b, name, kinds, *_ in rows if any(term in t.lower() for t in [name, *(k for k in kinds or [] if k)])}

    assert {q: {r.business_id for r in found if r.q == q} for q in range(1, 6)} == {
        1: matches("ramen"), 2: matches("od"), 3: set(), 4: matches(""), 5: set()}
    from pyspark.sql import functions as F
    asked = queries.where("q = 1").select(F.col("q").alias("_query"), F.lit("baycity").alias("_city"), F.lit("ramen").alias("_term"))
    indexed = businesses.select("business_id", F.lit("baycity").alias("_city"), F.array(F.lower("name")).alias("_texts"))
    assert search.candidate_pairs(asked, indexed).count() == 8
