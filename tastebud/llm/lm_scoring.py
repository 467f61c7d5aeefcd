"""Scores of documents by cross-entropy difference (Moore and Lewis, 2010).

Words and pairs of neighbouring words are counted in target documents and in the
whole corpus.  Both models share one vocabulary, all words of the corpus.  A word
is predicted from the word before it as far as their pair is known, and otherwise
by its own frequency; a document's loss is the mean over its words.  Its score is
the background model's loss less the target model's: the higher, the more the
document resembles the target.

The counts are complete and grow with the corpus.  So documents are dealt into
parts of a bounded size.  Each part sends its own counts to be added up and gets
back the totals of just these words and pairs, and its documents are scored where
they lie.  Counts travel as packed arrays, one for each part and range of hashes:
most pairs are rare, and a row for each would take more room than the texts.  Each document is scored by the counts of all others: most word pairs are
rare, and a target document would otherwise be recognized by its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.text_arrays import mix, slices, utf8, word_hashes
from tastebud.session import table_path

# Weight of a word's own frequency after a given word, in words seen.
PRIOR = 8.0
# Text of a part.  A longer document is a part of its own size.
PART_BYTES = 8 << 20

ALL_WORDS = 0  # stands for the number of words in a part's counts


def text_grams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all words, and of each with the word before it (0 at the start of a
    text), and the ``len + 1`` offsets of the texts."""
    words, offsets = word_hashes(*utf8(texts))
    pairs = np.zeros(len(words), np.uint64)
    pairs[1:] = mix(words[:-1] * np.uint64(0x9E3779B97F4A7C15) + words[1:])
    pairs[_starts(offsets)] = 0
    return words, pairs, offsets


def _starts(offsets: np.ndarray) -> np.ndarray:
    """First words of texts that have words."""
    return offsets[:-1][np.diff(offsets) > 0]


def count_grams(texts: pa.Array, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct words and pairs in ascending order, after ``ALL_WORDS``; their number
    in all texts and in ``wanted`` ones."""
    words, pairs, offsets = text_grams(texts)
    inside = np.repeat(wanted, np.diff(offsets))
    follows = np.ones(len(words), bool)
    follows[_starts(offsets)] = False
    grams = np.concatenate([words, pairs[follows]])
    inside = np.concatenate([inside, inside[follows]])
    found, at = np.unique(grams, return_inverse=True)
    return (np.insert(found, 0, ALL_WORDS), np.insert(np.bincount(at, minlength=len(found)), 0, len(words)),
            np.insert(np.bincount(at, inside, len(found)), 0, inside[:len(words)].sum()).astype(np.int64))


def _own(owner: np.ndarray, grams: np.ndarray) -> np.ndarray:
    """How often each gram occurs in its own text."""
    order = np.lexsort((grams, owner))
    new = np.ones(len(order), bool)
    new[1:] = (grams[order[1:]] != grams[order[:-1]]) | (owner[order[1:]] != owner[order[:-1]])
    run = np.cumsum(new) - 1
    out = np.empty(len(order), np.int64)
    out[order] = np.bincount(run)[run] if len(order) else 0
    return out


def pack(values: np.ndarray) -> bytes:
    """64-bit values by their bytes: all first ones, all second ones and so on, so
    that the many zeros of small numbers lie together and compress."""
    return np.ascontiguousarray(values.astype(np.int64).view(np.uint8).reshape(-1, 8).T).tobytes()


def unpack(packed: bytes) -> np.ndarray:
    return np.ascontiguousarray(np.frombuffer(packed, np.uint8).reshape(8, -1).T).view(np.int64).ravel()


def text_losses(texts: pa.Array, wanted: np.ndarray, known: np.ndarray, counts: np.ndarray, vocabulary: int
                ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words, target loss and background loss of each text.  ``known`` are all of
    their words and pairs in ascending order, ``counts`` the totals of these in the
    background and target."""
    words, pairs, offsets = text_grams(texts)
    sizes = np.diff(offsets)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    starts = _starts(offsets)
    own_words, own_pairs = _own(owner, words), _own(owner, pairs)
    word_at, pair_at = np.searchsorted(known, words), np.searchsorted(known, pairs)
    all_words = counts[:, 0]
    scale = min(1.0, all_words[1] / max(all_words[0], 1)) or 1.0
    losses = []
    # The background is scaled to the size of the target, so that both are smoothed alike.
    for totals, total, share, mine in ((counts[1], all_words[1], 1.0, wanted.astype(np.int64)),
                                       (counts[0], all_words[0], scale, np.ones(len(sizes), np.int64))):
        per_word = mine[owner]
        single = (totals[word_at] - own_words * per_word) * share
        double = (totals[pair_at] - own_pairs * per_word) * share
        alone = (single + 1) / ((total - sizes * mine)[owner] * share + vocabulary)
        before = np.roll(single, 1)
        before[starts] = double[starts] = 0
        chance = (double + PRIOR * alone) / (before + PRIOR)
        losses.append(np.bincount(owner, -np.log(chance), len(sizes)) / np.maximum(sizes, 1))
    return sizes, *losses


def _vocabulary(docs: DataFrame) -> int:
    """Number of distinct words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                yield pa.RecordBatch.from_arrays([pa.array(np.unique(word_hashes(*utf8(batch.column("text")))[0]).view(np.int64))], ["word"])
    return docs.select("text").mapInArrow(run, "word bigint").distinct().count()


def _texts_of(part: pa.Table) -> tuple[pa.Table, np.ndarray]:
    """The documents of a part, and which of them the target names."""
    named = part.filter(part.column("text").is_null()).column("doc_id")
    docs = part.filter(part.column("text").is_valid())
    return docs, np.asarray(pa.compute.is_in(docs.column("doc_id"), value_set=named, skip_nulls=True).combine_chunks()
                            .to_numpy(zero_copy_only=False), bool)


def _range_bounds(grams: np.ndarray, ranges: int) -> np.ndarray:
    """Where each of ``ranges`` equal ranges of hashes begins in ascending grams."""
    return np.searchsorted((grams >> np.uint64(32)) * np.uint64(ranges) >> np.uint64(32), np.arange(ranges + 1))


def _count_part(part: pa.Table, ranges: int) -> pa.Table:
    """Counts of a part, a row for each range of hashes that it has."""
    docs, wanted = _texts_of(part)
    grams, n, inside = count_grams(docs.column("text"), wanted)
    bounds = _range_bounds(grams, ranges)
    rows = [(i, bounds[i], bounds[i + 1]) for i in np.flatnonzero(np.diff(bounds)).tolist()]
    return pa.table({"part": pa.array([part.column("part")[0].as_py()] * len(rows), pa.int32()), "range": pa.array([i for i, *_ in rows], pa.int32()),
                     "grams": pa.array([pack(np.diff(grams[a:b], prepend=np.uint64(0)).view(np.int64)) for _, a, b in rows], pa.binary()),
                     "n": pa.array([pack(n[a:b]) for _, a, b in rows], pa.binary()),
                     "wanted": pa.array([pack(inside[a:b]) for _, a, b in rows], pa.binary())})


def _add_range(rows: pa.Table) -> pa.Table:
    """Replace the counts of each part by the totals of all parts."""
    grams = [np.cumsum(unpack(g).view(np.uint64)) for g in rows.column("grams").to_pylist()]
    ends = np.cumsum([len(g) for g in grams])
    _, at = np.unique(np.concatenate(grams), return_inverse=True)
    out = {}
    for name in ("n", "wanted"):
        totals = np.bincount(at, np.concatenate([unpack(c) for c in rows.column(name).to_pylist()])).astype(np.int64)
        out[name] = pa.array([pack(c) for c in np.split(totals[at], ends[:-1])], pa.binary())
    return pa.table({"part": rows.column("part"), "range": rows.column("range"), **out})


def score_against(docs: DataFrame, target: DataFrame) -> DataFrame:
    """``(doc_id, n_words, target_loss, background_loss, score)`` of every
    document of ``docs``; losses are means over its whole text.

    The target are the documents whose ``doc_id`` is in ``target``; ids that
    ``docs`` lacks and nulls name none, and a repeated id names all documents that
    have it.  A null text counts as an empty one; a text without words has losses
    and score 0.  Repeated rows are scored one by one, and other columns ignored."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = -(-size // PART_BYTES) or 1
    vocabulary = max(_vocabulary(docs), 1)
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).unionByName(
        target.where("doc_id is not null").select("doc_id", F.lit(None).cast("string").alias("text")))
    # Documents without an id are dealt by their text.
    key = F.when(F.col("doc_id").isNull(), F.xxhash64("text")).otherwise(F.xxhash64("doc_id"))
    dealt = rows.withColumn("part", F.pmod(key, F.lit(parts)).cast("int")).repartition(parts, "part")

    totals = (dealt.groupBy("part").applyInArrow(lambda part: _count_part(part, parts), "part int, range int, grams binary, n binary, wanted binary")
              .groupBy("range").applyInArrow(_add_range, "part int, range int, n binary, wanted binary"))

    def score(part: pa.Table, counts: pa.Table) -> pa.Table:
        if not part.num_rows:
            return empty
        docs, wanted = _texts_of(part)
        known = count_grams(docs.column("text"), wanted)[0]
        counts = counts.sort_by("range")
        both = np.array([np.concatenate([unpack(c) for c in counts.column(name).to_pylist()]) for name in ("n", "wanted")])
        out = []
        for batch in docs.append_column("wanted", pa.array(wanted)).combine_chunks().to_batches():
            for piece in slices(batch):
                n, inside, background = text_losses(piece.column("text"), np.asarray(piece.column("wanted").to_numpy(zero_copy_only=False)),
                                                    known, both, vocabulary)
                out.append(pa.table({"doc_id": piece.column("doc_id"), "n_words": n, "target_loss": inside,
                                     "background_loss": background, "score": background - inside}))
        return pa.concat_tables(out) if out else empty

    names = ("n_words", "target_loss", "background_loss", "score")
    empty = pa.table({"doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), **{n: pa.array([], pa.float64()) for n in names[1:]}})
    return (dealt.groupBy("part").cogroup(totals.groupBy("part"))
            .applyInArrow(score, "doc_id bigint, n_words bigint, target_loss double, background_loss double, score double"))


def document_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score_against`` for all ``documents``; the target is those labelled as
    good and not toxic."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    good = spark.read.parquet(table_path(tables_dir, "labels")).where("quality = 1 and toxic = 0")
    return score_against(docs, good)
