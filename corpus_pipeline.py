"""Prepare ``documents`` for training: keep good ones, once each, in the wanted
mix of sources, and encode them.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame.  Its
result is written as Parquet and read again as the next stage's ``docs``, so a
lost executor repeats the work of one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tastebud.llm.near_dedup import keep_one_per_class
from tastebud.llm.quality_classifier import keep_good
from tastebud.llm.quality_rules import keep_passing
from tastebud.llm.sentencepiece_codec import default_model, encode_documents
from tastebud.llm.source_mix import mixed_documents
from tastebud.session import table_path, work_path


def drop_low_quality(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that the classifier, fitted on ``labels``, rejects."""
    return keep_good(docs, spark.read.parquet(table_path(tables_dir, "labels")))


def drop_rule_failures(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that fail the current policy of quality rules."""
    return keep_passing(docs)


def drop_duplicates(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of exact and near copies."""
    return keep_one_per_class(docs)


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take documents, some of them twice, to the target weights of sources."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every document of the mix."""
    return encode_documents(docs, default_model())


STAGES = [
    ("quality classifier", drop_low_quality),
    ("quality rules", drop_rule_failures),
    ("near duplicates", drop_duplicates),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All stages over ``documents``; returns the last one's result."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    path = work_path(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        stage(spark, docs, tables_dir).write.parquet(f"{path}/{i}")
        docs = spark.read.parquet(f"{path}/{i}")
    return docs
