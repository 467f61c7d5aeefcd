"""Quality scores of documents by kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel
over statistics of a text.  Every partition sums its share of the normal
equations, Spark adds the shares row by row, and the ridge weights are solved
from the total.  Isotonic regression on labelled documents that the ridge did
not see turns its output into a share of good documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from tastebud.llm.text_arrays import WHITE_SPACE, distinct_per_text, shingle_hashes, slices, utf8, word_hashes
from tastebud.session import checkpoint_root, table_path

FEATURES = 256
KERNEL_WIDTH = 3.0
RIDGE = 1e-3
SEED = 11
FOLDS = 5
# Scores are counted in so many bins before the isotonic fit.
SCORE_BINS = 4096
THRESHOLD = 0.3

STATISTICS = ("log_words", "word_length", "upper", "digits", "punctuation", "symbols", "other", "distinct_words",
              "distinct_shingles", "line_words", "bars", "exclamations", "stops", "capital_words")

_KINDS = np.zeros((8, 256), np.uint8)
for _row, _chars in enumerate((b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"0123456789", b".,;:'\"()-?", b"#$%&*<>{}[]@^~=+\\/_`",
                               bytes(range(0x80, 0xC0)), b"|", b"!", b".")):
    _KINDS[_row, list(_chars)] = 1


def text_statistics(texts: pa.Array) -> np.ndarray:
    """A row of ``STATISTICS`` for each text, all zero for one without words.  A mean
    word length above 40 counts as 40, as there are no words of that length."""
    data, offsets = utf8(texts)
    words, spans = word_hashes(data, offsets)
    n = np.diff(spans).astype(float)
    at_least = np.maximum(n, 1)

    def per_text(flags: np.ndarray) -> np.ndarray:
        return np.diff(np.append(0, np.cumsum(flags, dtype=np.int64))[offsets])

    solid = np.maximum(per_text(~WHITE_SPACE[data]), 1)
    upper, digits, punctuation, symbols, other, bars, exclamations, stops = (per_text(k[data]) for k in _KINDS)
    lines = per_text(data == 10) + 1
    starts = ~WHITE_SPACE[data]
    starts[1:] &= WHITE_SPACE[data[:-1]]
    capitals = per_text(starts & _KINDS[0].astype(bool)[data])
    kinds = np.diff(distinct_per_text(words, spans)[2])
    hashes, ends = shingle_hashes(words, spans)
    shingles = np.diff(distinct_per_text(hashes, ends)[2])
    out = np.column_stack([
        np.log1p(n), np.minimum(solid / at_least, 40), upper / solid, digits / solid, punctuation / solid,
        symbols / solid, other / solid, kinds / at_least, shingles / np.maximum(np.diff(ends), 1),
        np.log1p(n / lines), bars / at_least, exclamations / at_least, stops / at_least, capitals / at_least])
    out[n == 0] = 0
    return out


@dataclass
class QualityModel:
    """Scales of the statistics, random frequencies and phases, ridge weights,
    and the steps of the calibration."""
    mean: np.ndarray
    scale: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray
    weights: np.ndarray
    steps: np.ndarray
    shares: np.ndarray

    def features(self, statistics: np.ndarray) -> np.ndarray:
        """Random Fourier features and a constant.  The kernel is flat beyond eight
        standard deviations."""
        z = np.clip((statistics - self.mean) / self.scale, -8, 8)
        waves = np.sqrt(2 / FEATURES) * np.cos(z @ self.frequencies + self.phases)
        return np.column_stack([waves, np.ones(len(z))])

    def raw(self, statistics: np.ndarray) -> np.ndarray:
        return self.features(statistics) @ self.weights

    def score(self, statistics: np.ndarray) -> np.ndarray:
        """Share of good documents, 0 to 1."""
        return np.interp(self.raw(statistics), self.steps, self.shares)


def isotonic(values: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The closest never-falling sequence (pool adjacent violators)."""
    pools: list[list[float]] = []
    for v, w in zip(values, weights):
        pools.append([v, w, 1])
        while len(pools) > 1 and pools[-2][0] >= pools[-1][0]:
            v2, w2, n2 = pools.pop()
            v1, w1, n1 = pools.pop()
            pools.append([(v1 * w1 + v2 * w2) / (w1 + w2), w1 + w2, n1 + n2])
    return np.repeat([p[0] for p in pools], [int(p[2]) for p in pools])


def _sum_equations(df: DataFrame, make, size: int) -> np.ndarray:
    """Sum over all partitions of the matrix that ``make`` returns for a table
    of statistics and labels; Spark adds it row by row."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((size, size))
        for batch in batches:
            x = np.array(batch.column("statistics").flatten()).reshape(batch.num_rows, -1)
            total += make(x, np.array(batch.column("quality"), dtype=float))
        yield pa.RecordBatch.from_arrays([pa.array(range(size), pa.int32()), pa.array(list(total))], ["row", "sums"])

    parts = df.select("statistics", "quality").mapInArrow(run, "row int, sums array<double>")
    sums = parts.groupBy("row").agg(F.array(*[F.sum(F.get("sums", F.lit(i))) for i in range(size)]).alias("sums"))
    out = np.zeros((size, size))
    for row in sums.collect():
        out[row.row] = row.sums
    return out


def fit_quality(labelled: DataFrame) -> QualityModel:
    """Fit on ``statistics`` (array), ``quality`` (0 to 1) and ``fold``; every
    row is used.  Fold 1 calibrates, the others fit the ridge.  Without labels
    every score is 0.5."""
    rng = np.random.default_rng(SEED)
    d = len(STATISTICS)
    moments = labelled.agg(*[f(F.get("statistics", F.lit(i))).alias(f"{n}{i}")
                             for i in range(d) for n, f in (("m", F.mean), ("s", F.stddev_pop))]).first()
    mean = np.array([moments[f"m{i}"] or 0.0 for i in range(d)])
    scale = np.array([max(moments[f"s{i}"] or 0.0, 1e-6) for i in range(d)])
    model = QualityModel(mean, scale, rng.normal(0, 1 / KERNEL_WIDTH, (d, FEATURES)), rng.uniform(0, 2 * np.pi, FEATURES),
                         np.zeros(FEATURES + 1), np.array([0.0]), np.array([0.5]))

    def equations(x: np.ndarray, y: np.ndarray) -> np.ndarray:
        z = np.column_stack([model.features(x), y])
        return z.T @ z

    sums = _sum_equations(labelled.where("fold <> 1"), equations, FEATURES + 2)
    n = sums[-2, -2]
    if n:
        model.weights = np.linalg.solve(sums[:-1, :-1] + RIDGE * n * np.eye(FEATURES + 1) / FEATURES, sums[:-1, -1])
    raw = _udf(lambda x: model.raw(x))
    bins = (labelled.where("fold = 1").select(F.round(raw("statistics") * SCORE_BINS / 4).alias("bin"), "quality")
            # Scores beyond the range belong to the outer bins.
            .withColumn("bin", F.greatest(F.lit(-SCORE_BINS), F.least(F.lit(SCORE_BINS), "bin"))).groupBy("bin").agg(F.count(F.lit(1)).alias("n"), F.avg("quality").alias("y"))
            .orderBy("bin").toPandas())
    if len(bins):
        model.steps = bins["bin"].to_numpy() * 4 / SCORE_BINS
        model.shares = np.clip(isotonic(bins["y"].to_numpy(), bins["n"].to_numpy()), 0, 1)
    return model



def _udf(score):
    @F.pandas_udf("double")
    def run(statistics: pd.Series) -> pd.Series:
        return pd.Series(score(np.stack(statistics.to_numpy())) if len(statistics) else [], dtype=float)
    return run


def _statistics(docs: DataFrame) -> DataFrame:
    """``(doc_id, fold, statistics)`` of whole texts; a null counts as empty."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                rows = pa.array(list(text_statistics(batch.column("text"))), pa.list_(pa.float64()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), rows], ["doc_id", "statistics"])

    schema = StructType([docs.schema["doc_id"], StructField("statistics", ArrayType(DoubleType()))])
    return docs.select("doc_id", "text").mapInArrow(run, schema).select("doc_id", fold_of("doc_id").alias("fold"), "statistics")


def fold_of(doc_id: Column | str) -> Column:
    """Fold of a document, 0 to 4: CRC-32 of its id as text, modulo 5."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))


def score_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted)`` for every document.

    Learns from ``labels`` (``doc_id``, ``quality``) of documents outside fold 0
    (``held_out``).  Only the text is scored.  ``predicted`` is 1 for a score of
    0.3 or more.  Rows with a null label are left out; several labels of one id
    count as their mean.  A null text is scored as an empty one."""
    checkpoint_root(docs.sparkSession)
    known = _statistics(docs).checkpoint()
    score = _udf(fit_quality(_labelled(known, labels)).score)
    return (known.select("doc_id", (F.col("fold") == 0).alias("held_out"), score("statistics").alias("score"))
            .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int")))


def _labelled(known: DataFrame, labels: DataFrame) -> DataFrame:
    labels = labels.where("quality is not null").groupBy("doc_id").agg(F.avg("quality").alias("quality"))
    return known.where("fold <> 0").join(labels, "doc_id")


def keep_good(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that the classifier predicts to be good, columns as they
    are.  The text is read twice, to fit and to score, and never shuffled."""
    checkpoint_root(docs.sparkSession)
    model = fit_quality(_labelled(_statistics(docs), labels).checkpoint())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield batch.filter(pa.array(model.score(text_statistics(batch.column("text"))) >= THRESHOLD))

    return docs.mapInArrow(run, docs.schema)


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score_quality`` of ``documents`` by ``labels``."""
    return score_quality(spark.read.parquet(table_path(tables_dir, "documents")),
                         spark.read.parquet(table_path(tables_dir, "labels")))
