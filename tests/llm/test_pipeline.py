"""The corpus pipeline keeps, mixes and encodes whole documents, odd rows included."""

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tastebud.session import table_path


@pytest.fixture(scope="module")
def tables(data_root):
    return os.path.join(data_root, "sf0.001")


def test_stages_take_odd_rows_and_clashing_columns(spark, tables):
    """Made up for the test: null and empty texts, a missing id, repeated rows, one very
    long text, and columns named like those that the stages use inside."""
    docs = spark.read.parquet(table_path(tables, "documents")).limit(20)
    odd = docs.limit(1).select(F.lit(None).cast("bigint").alias("doc_id"), F.explode(F.array(
        F.lit(None).cast("string"), F.lit(""), F.repeat(F.lit("many words "), 50000))).alias("text"), "lang", "source", "n_chars")
    clash = {c: F.lit(1) for c in ("node", "key", "score", "size", "copy", "label", "group", "row")}
    rows = docs.unionByName(odd.select(docs.columns)).unionByName(docs.limit(3)).withColumns(clash).checkpoint()
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, rows, tables)
        assert kept.columns == rows.columns, name
        assert kept.select("text").subtract(rows.select("text")).count() == 0, name
        assert stage(spark, rows.limit(0), tables).count() == 0, name
    ids = corpus_pipeline.encode(spark, rows, tables)
    assert ids.count() == rows.count()


def test_run_keeps_labelled_good_documents_once(spark, tables):
    result = corpus_pipeline.run(spark, tables).select("doc_id").distinct()
    labels = spark.read.parquet(table_path(tables, "labels"))
    kept = result.join(labels, "doc_id").agg(F.avg("quality"), F.count(F.lit(1))).first()
    assert kept[1] > 0 and kept[0] > 0.9
