"""Sentiment labels for review messages, by a classifier that is trained once.

The fitted features and classifier are one saved pipeline.  A small table beside
the saved pipelines names the one in use; it is written after the pipeline is
complete, so a run that failed while saving leaves nothing that would be loaded.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tastebud.operators import sentiment as st
from tastebud.sources import topics
from tastebud.streaming.ingest import append_stream


def _in_use(spark: SparkSession, model_dir: str, technique: str, target: str) -> str | None:
    """Folder of the newest complete pipeline for a technique and target."""
    try:
        found = spark.read.parquet(f"{model_dir.rstrip('/')}/in_use")
    except AnalysisException:
        return None
    newest = (found.where((F.col("technique") == technique) & (F.col("target") == target))
              .agg(F.max_by("path", "saved_at")).first()[0])
    return newest


def saved_classifier(spark: SparkSession, documents: Callable[[], DataFrame], model_dir: str,
                     technique: str = "nb", target: str = "positive") -> PipelineModel:
    """The classifier saved under ``model_dir``.  If there is none, it is trained on
    all ``documents`` (labeled reviews; asked for only then) and saved."""
    path = _in_use(spark, model_dir, technique, target)
    if path is None:
        path = f"{model_dir.rstrip('/')}/{technique}-{target}-{uuid.uuid4().hex[:12]}"
        st.fit_pipeline(documents(), technique, target).write().save(path)
        (spark.createDataFrame([(technique, target, path)], "technique string, target string, path string")
         .withColumn("saved_at", F.current_timestamp()).write.mode("append").parquet(f"{model_dir.rstrip('/')}/in_use"))
    return PipelineModel.load(path)


def label_reviews(stream: DataFrame, model: PipelineModel, out_dir: str, checkpoint_dir: str, target: str = "positive",
                  trigger: dict | None = None) -> StreamingQuery:
    """Start labelling: every usable review message with a text gets its ``label``
    by stars and its ``prediction`` by the text alone, appended to ``out_dir``.  The
    sink's log makes each message count once over restarts."""
    docs = topics.review_documents(stream)
    label = (F.col("stars") > 3) if target == "positive" else (F.col("stars") <= 3)
    scored = model.transform(st.tokenize(docs)).select(
        "partition", "offset", "business_id", label.cast("int").alias("label"), F.col("prediction").cast("int").alias("prediction"))
    return append_stream(scored, out_dir, checkpoint_dir, trigger or {"processingTime": "1500 milliseconds"})


def labelled_reviews(spark: SparkSession, out_dir: str) -> DataFrame:
    """One row for each labelled message.  Copies that the source delivered again
    have the same text, and so the same prediction."""
    return spark.read.parquet(out_dir).dropDuplicates(["partition", "offset"])
