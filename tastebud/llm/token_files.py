"""Token counts of documents in flat token files.

A token file holds the 16-bit ids of many documents in a row, each ended by a
separator id, and no index.  Blocks of the files are searched for the separator
at once with numpy.  A document may span blocks: a running maximum over the
blocks of a file (a prefix scan) gives each block the last separator before it.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.llm.sentencepiece_codec import PieceModel, encoded_batches

TOKEN_BYTES = 2
BLOCK_TOKENS = 1 << 20


def _packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """``token_ids`` of each row as bytes."""
    for batch in batches:
        ids = batch.column("token_ids")
        flat = np.asarray(ids.flatten())
        if len(flat) and flat.max() >> 8 * TOKEN_BYTES:
            raise ValueError("a token id needs more than 16 bits")
        data = flat.astype("<u2").tobytes()
        ends = TOKEN_BYTES * np.cumsum(np.append(0, np.asarray(ids.value_lengths().fill_null(0))))
        yield pa.RecordBatch.from_arrays([pa.array([data[a:b] for a, b in zip(ends, ends[1:])], pa.binary())], ["ids"])


def _write(packed: DataFrame, path: str, separator: int) -> None:
    line_end = separator.to_bytes(TOKEN_BYTES, "little").decode("ascii")
    packed.select(F.col("ids").cast("string").alias("value")).write.option("lineSep", line_end).text(path)


def write_token_files(tokens: DataFrame, path: str, separator: int) -> None:
    """Write ``token_ids`` of every row, each followed by ``separator``, as flat
    files of little-endian 16-bit ids, one for each partition.

    The ids go through Spark's text writer with the separator as the line end,
    so ``separator`` must have bytes below 128 (as 2 has).  Ids must be below
    65,536; null lists are empty documents."""
    _write(tokens.select("token_ids").mapInArrow(_packed, "ids binary"), path, separator)


def write_documents(docs: DataFrame, model_path: str, path: str, separator: int) -> None:
    """Encode documents with a SentencePiece model and write them as token files,
    in one pass through Python."""
    model = docs.sparkSession.sparkContext.broadcast(PieceModel.load(model_path))
    _write(docs.select("doc_id", "text").mapInArrow(lambda batches: _packed(encoded_batches(model, batches)), "ids binary"),
           path, separator)


def count_tokens(spark: SparkSession, path: str, separator: int, block_tokens: int = BLOCK_TOKENS) -> DataFrame:
    """``(file, document, first_token, n_tokens)`` for every document of the
    token files in ``path``.

    ``document`` counts from 0 in each file and ``first_token`` is its place in
    the file; the separator isn't counted.  Tokens after the last separator are
    a document too.  Empty files have none."""
    size = TOKEN_BYTES * block_tokens
    files = spark.read.format("binaryFile").load(path).where("length > 0")
    starts = F.sequence(F.lit(0).cast("bigint"), F.col("length") - 1, F.lit(size).cast("bigint"))
    blocks = files.select(F.element_at(F.split("path", "/"), -1).alias("file"), "length", "content",
                          F.explode(starts).alias("start")).select(
        "file", "length", "start", F.substring("content", F.col("start").cast("int") + 1, F.lit(size)).alias("content"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [np.flatnonzero(np.frombuffer(content, "<u2", len(content) // TOKEN_BYTES) == separator)
                    + start // TOKEN_BYTES
                    for start, content in zip(batch.column("start").to_pylist(), batch.column("content").to_pylist())]
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in ("file", "length", "start")), pa.array(ends, pa.list_(pa.int64()))],
                ["file", "length", "start", "ends"])

    found = blocks.mapInArrow(run, "file string, length bigint, start bigint, ends array<bigint>")
    tokens = F.floor(F.col("length") / TOKEN_BYTES)
    order = Window.partitionBy("file").orderBy("start")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    # The end of the file ends its last document, unless a separator just did.
    last = F.col("start") + size >= F.col("length")
    stitched = found.withColumns({
        "previous": F.coalesce(F.max(F.try_element_at("ends", F.lit(-1))).over(before), F.lit(-1)),
        "documents": F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0))})
    final = F.coalesce(F.try_element_at("ends", F.lit(-1)), F.col("previous"))
    stitched = stitched.withColumn("ends", F.when(last & (final < tokens - 1), F.concat("ends", F.array(tokens)))
                                   .otherwise(F.col("ends")))
    begins = F.concat(F.array("previous"), F.col("ends"))
    return (stitched.select("file", "documents", begins.alias("begins"), F.posexplode("ends").alias("at", "end"))
            .select("file", (F.col("documents") + F.col("at")).alias("document"),
                    (F.get("begins", F.col("at")) + 1).alias("first_token"),
                    (F.col("end") - F.get("begins", F.col("at")) - 1).alias("n_tokens")))
