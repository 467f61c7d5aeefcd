"""MinHash fingerprints of documents, and joins on them.

A fingerprint holds, for each of 64 universal hash functions, the least hash of
a text's five-word shingles, as 8 hex digits.  The share of places in which two
fingerprints agree estimates the Jaccard similarity of the shingle sets.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.text_arrays import slices, text_shingles
from tastebud.session import table_path

PERMUTATIONS = 64
BAND_ROWS = 4

_draw = np.random.default_rng(64)
_FACTORS = _draw.integers(1, 2**63, PERMUTATIONS, dtype=np.uint64) | np.uint64(1)
_TERMS = _draw.integers(0, 2**63, PERMUTATIONS, dtype=np.uint64)
# Shingles that are permuted at once, so that they stay in the processor's cache.
_RUN = 1 << 15

FIRST_KEY = -2**63


def signatures(texts: pa.Array) -> np.ndarray:
    """A row of ``PERMUTATIONS`` 32-bit minima for each text.  Texts without
    words share the highest possible value in all places."""
    hashes, offsets = text_shingles(texts)
    out = np.full((len(offsets) - 1, PERMUTATIONS), 2**32 - 1, np.uint32)
    full = np.flatnonzero(np.diff(offsets) > 0)
    start = 0
    while start < len(full):
        stop = max(start + 1, int(np.searchsorted(offsets[full + 1], offsets[full[start]] + _RUN, side="right")))
        rows = full[start:stop]
        part = hashes[offsets[rows[0]]:offsets[rows[-1] + 1]]
        firsts = offsets[rows] - offsets[rows[0]]
        for p in range(PERMUTATIONS):
            least = np.minimum.reduceat(part * _FACTORS[p] + _TERMS[p], firsts)
            out[rows, p] = least >> np.uint64(32)
        start = stop
    return out


def to_hex(signature: np.ndarray) -> list[str]:
    """Each signature as a string of 8 hex digits for each place."""
    width = 8 * PERMUTATIONS
    digits = signature.astype(">u4").tobytes().hex()
    return [digits[i:i + width] for i in range(0, len(digits), width)]


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited copy of it.

    The edited copy has the last third of the text (``floor(n_chars / 3)`` code
    points) replaced by the first as many of the next document's, or all if that
    is shorter.  The next document has the next smaller ``doc_id``; the last is
    followed by the first.  Returns ``doc_id``, ``n_chars``, ``edited_sha256``
    (of the UTF-8 bytes), ``fingerprint``, ``edited_fingerprint`` and the
    likeness (0 to 1) of the fingerprint to the edited text's (``near_edited``)
    and to the next document's (``near_next``).

    A null text is empty.  Documents without an id come last; those with equal
    ids are ordered by text.  A single document is followed by itself.  Other
    columns are ignored.

    Documents are dealt into ranges of ids.  The documents that start a range
    are also sent to the end of the range before it, so every task knows the
    document after its last."""
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranges = 8 * tasks
    key = F.coalesce("doc_id", F.lit(FIRST_KEY)).cast("bigint")
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), key.alias("key"))
    shares = F.array(*[F.lit(i / ranges) for i in range(1, ranges)])
    found = keyed.agg(F.percentile_approx("key", shares, 20 * ranges).alias("cuts"), F.max("key").alias("top")).first()
    # Highest id of every range, ascending; ids of one range are above the next lower one.
    tops = np.unique(np.array([*(found.cuts or []), *([] if found.top is None else [found.top])], np.int64))

    @F.pandas_udf("array<struct<part:int,after:boolean>>")
    def places(keys: pd.Series) -> pd.Series:
        at = np.searchsorted(tops, keys.to_numpy(np.int64))
        return pd.Series([[(int(i), False), (int(i + 1) % len(tops), True)] if tops[i] == k else [(int(i), False)]
                          for i, k in zip(at, keys)])

    dealt = keyed.withColumn("place", F.explode(places("key"))).select("place.*", "doc_id", "key", "text")
    return (dealt.repartition(tasks, "part")
            .sortWithinPartitions("part", "after", F.desc("key"), "text")
            .mapInArrow(_fingerprint_rows, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                           "edited_fingerprint string, near_edited double, near_next double"))


def _fingerprint_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows come by range, then descending id; the row after a document's own
    is the next document."""
    rest: pa.RecordBatch | None = None
    for whole in batches:
        for batch in slices(whole):
            if rest is not None:
                batch = pa.Table.from_batches([rest, batch]).combine_chunks().to_batches()[0]
            if batch.num_rows > 1:
                yield _with_edits(batch)
            rest = batch.slice(batch.num_rows - 1)


def _with_edits(batch: pa.RecordBatch) -> pa.RecordBatch:
    """Results for all rows but the last, which is only looked at."""
    texts = batch.column("text").to_pylist()
    own = signatures(batch.column("text"))
    keep = np.flatnonzero(~np.asarray(batch.column("after").to_pylist(), bool)[:-1])
    edited = [texts[i][:len(texts[i]) - len(texts[i]) // 3] + texts[i + 1][:len(texts[i]) // 3] for i in keep]
    changed = signatures(pa.array(edited, pa.large_string()))
    return pa.RecordBatch.from_arrays([
        batch.column("doc_id").take(pa.array(keep)),
        pa.array([len(texts[i]) for i in keep], pa.int64()),
        pa.array([hashlib.sha256(x.encode()).hexdigest() for x in edited], pa.string()),
        pa.array(to_hex(own[keep]), pa.string()),
        pa.array(to_hex(changed), pa.string()),
        pa.array((own[keep] == changed).mean(axis=1)),
        pa.array((own[keep] == own[keep + 1]).mean(axis=1)),
    ], ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"])


def similar_fingerprints(left: DataFrame, right: DataFrame, similarity: float = 0.8) -> DataFrame:
    """``(left_id, right_id, jaccard)``: pairs of a text in ``left`` and one in
    ``right`` with that similarity or more.

    Both have ``doc_id`` and ``text``.  Fingerprints that agree in all places of
    a band (4 of 64) are joined; the Jaccard similarity of the five-word
    shingles then decides.  Texts without words match nothing.  ``left`` is a
    stated set of queries: the result has a row for each of its matches."""
    @F.pandas_udf("array<string>")
    def bands(texts: pd.Series) -> pd.Series:
        width = 8 * BAND_ROWS
        digits = to_hex(signatures(pa.Array.from_pandas(texts, type=pa.large_string())))
        return pd.Series([[f"{i}:{x[i:i + width]}" for i in range(0, len(x), width)] if x.strip("f") else []
                          for x in digits])

    def keys(docs: DataFrame, name: str) -> DataFrame:
        return docs.where("doc_id is not null").select(F.col("doc_id").alias(name), F.explode(bands("text")).alias("band"))

    def shingles(docs: DataFrame, name: str) -> DataFrame:
        words = F.filter(F.split(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != "")
        each = F.transform(F.sequence(F.lit(1), F.greatest(F.size("words") - 4, F.lit(1))),
                           lambda i: F.array_join(F.slice("words", i, 5), " "))
        return docs.select(F.col("doc_id").alias(name), words.alias("words")).select(
            name, F.array_distinct(each).alias(f"{name}_shingles"))

    pairs = keys(left, "left_id").join(keys(right, "right_id"), "band").select("left_id", "right_id").distinct()
    both = F.size(F.array_intersect("left_id_shingles", "right_id_shingles"))
    union = F.size("left_id_shingles") + F.size("right_id_shingles") - both
    return (pairs.join(shingles(left, "left_id"), "left_id").join(shingles(right, "right_id"), "right_id")
            .select("left_id", "right_id", (both / union).alias("jaccard")).where(F.col("jaccard") >= similarity))


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``fingerprint_edits`` of ``documents``."""
    return fingerprint_edits(spark.read.parquet(table_path(tables_dir, "documents")))
