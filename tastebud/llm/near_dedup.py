"""Near-duplicate documents by DartMinHash signatures.

Two texts are near duplicates if the weighted Jaccard similarity of their
five-word shingles is 0.8 or more; a document's class is its connected
component of such links.  The steps:

1. Texts are reduced to one per exact copy, keyed by their MD5.
2. Every shingle has an endless row of darts for each unit of its weight, at
   hashed distances (a Poisson process) and with a hashed coordinate.  Only the
   darts nearer than a limit are thrown, about ``k ln k + 2k`` for a text of any
   length, and the nearest dart of each coordinate is its signature there.  Two
   texts agree on a coordinate with the probability of their similarity.
3. Signatures are cut into bands.  Texts that share a band meet in a bucket;
   buckets with the same members count once.
4. Members of a bucket are compared exactly, by a product of their incidence
   matrices, in pairs of blocks of bounded size.  A block pair returns only
   the links that span its groups, never all pairs.
5. Connected components of these links are the classes.

With 20 bands of 5, a pair of similarity 0.8 meets with probability 0.9996 and
a more similar one nearly always.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tastebud.llm.text_arrays import distinct_per_text, mix, slices, text_shingles
from tastebud.operators.graph import connected_components
from tastebud.session import checkpoint_root, table_path

SIMILARITY = 0.8
BANDS = 20
BAND_ROWS = 5
# Texts of a bucket that are compared in one go; larger buckets are dealt out.
BLOCK = 256
# Cells of an incidence matrix held at once.
MATRIX_CELLS = 4 << 20

_UNIT = 1.0 / 2**53


def _uniform(h: np.ndarray) -> np.ndarray:
    """Hashes as numbers over 0 and up to 1."""
    return ((h >> np.uint64(11)).astype(np.float64) + 1) * _UNIT


def dart_signatures(elements: np.ndarray, weights: np.ndarray, texts: np.ndarray,
                    k: int = BANDS * BAND_ROWS) -> np.ndarray:
    """A signature of ``k`` 64-bit values for each weighted set.

    ``elements`` and ``weights`` of all sets lie in a row, cut by ``texts``
    (offsets).  Elements of a set must be distinct and weights positive.  An
    empty set has a signature of zeros."""
    sets = len(texts) - 1
    signature = np.zeros((sets, k), np.uint64)
    totals = np.add.reduceat(np.append(weights, 0.0), texts[:-1]) if sets else np.empty(0)
    totals[np.diff(texts) == 0] = 0
    limit = np.divide(k * np.log(k) + 2 * k, totals, out=np.zeros(sets), where=totals > 0)
    open_sets = np.flatnonzero(totals > 0)
    while len(open_sets):
        sizes = (texts[1:] - texts[:-1])[open_sets]
        owner = np.repeat(open_sets, sizes)
        at = np.repeat(texts[:-1][open_sets] - (np.cumsum(sizes) - sizes), sizes) + np.arange(len(owner))
        # One row of darts for each unit of weight; the last unit may be a part.
        units = np.ceil(weights[at]).astype(np.int64)
        owner, left, h = np.repeat(owner, units), np.repeat(weights[at], units), np.repeat(elements[at], units)
        unit = np.arange(len(owner)) - np.repeat(np.cumsum(units) - units, units)
        left = left - unit
        h = mix(h + unit.astype(np.uint64) * np.uint64(0xD6E8FEB86659FD93))
        distance = np.zeros(len(h))
        thrown: list[tuple[np.ndarray, ...]] = []
        while len(h):
            h = mix(h + np.uint64(0x9E3779B97F4A7C15))
            distance = distance - np.log(_uniform(h))
            near = distance < limit[owner]
            h, distance, owner, left = h[near], distance[near], owner[near], left[near]
            dart = mix(h ^ np.uint64(0xA0761D6478BD642F))
            hit = _uniform(mix(dart)) <= left
            thrown.append((owner[hit], (dart[hit] % np.uint64(k)).astype(np.int64), distance[hit], dart[hit]))
        who, coordinate, distance, dart = (np.concatenate(x) for x in zip(*thrown))
        cell = who * k + coordinate
        order = np.argsort(cell + distance / limit[who])
        who, coordinate, dart, cell = who[order], coordinate[order], dart[order], cell[order]
        first = np.ones(len(cell), bool)
        first[1:] = cell[1:] != cell[:-1]
        signature[who[first], coordinate[first]] = dart[first]
        filled = np.bincount(who[first], minlength=sets)
        open_sets = open_sets[filled[open_sets] < k]
        limit[open_sets] *= 2  # some coordinate had no dart yet: throw farther
    return signature


def _band_keys(signature: np.ndarray) -> np.ndarray:
    """One 64-bit key for each band of each signature."""
    rows = signature.reshape(len(signature), BANDS, BAND_ROWS)
    h = np.broadcast_to(np.arange(1, BANDS + 1, dtype=np.uint64), rows.shape[:2]).copy()
    for i in range(BAND_ROWS):
        h = mix(h * np.uint64(0x9E3779B97F4A7C15) + rows[:, :, i])
    return h


def _weights(counts: np.ndarray, weighting: str) -> np.ndarray:
    return counts.astype(np.float64) if weighting == "count" else np.ones(len(counts))


def _bands(weighting: str):
    """Band keys of each text; none for a text without words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                elements, counts, texts = distinct_per_text(*text_shingles(batch.column("text")))
                full = np.diff(texts) > 0
                keys = _band_keys(dart_signatures(elements, _weights(counts, weighting), texts))[full]
                ends = np.concatenate([[0], np.cumsum(full)]) * BANDS
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(keys.view(np.int64).ravel()))
                yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("node"), lists],
                                                 ["doc_id", "node", "bands"])
    return run


def _shingle_sets(weighting: str):
    """Each text's distinct shingles as sorted 32-bit hashes, with their counts
    if these are its weights."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                elements, counts, texts = distinct_per_text(*text_shingles(batch.column("text")), bits=32)
                elements = elements.astype("<u4").tobytes()
                counts = counts.astype("<u4").tobytes() if weighting == "count" else b""
                parts = [pa.array([x[4 * a:4 * b] for a, b in zip(texts, texts[1:])], pa.binary())
                         for x in (elements, counts)]
                yield pa.RecordBatch.from_arrays([batch.column("node"), *parts], ["node", "shingles", "counts"])
    return run


def similarities(sets: list[np.ndarray], weights: list[np.ndarray]) -> np.ndarray:
    """Weighted Jaccard similarity of all pairs of sets.

    The sum of minima is a product of incidence matrices, one for each level of
    weight: unit weights need one, and a weight of w takes w columns."""
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    elements, column = np.unique(np.concatenate(sets), return_inverse=True)
    w = np.concatenate(weights)
    both = np.zeros((len(sets), len(sets)))
    levels = np.unique(w)
    for low, high in zip(np.append(0.0, levels), levels):
        deep = w >= high
        used, place = np.unique(column[deep], return_inverse=True)
        who = owner[deep]
        width = max(1, MATRIX_CELLS // len(sets))
        for a in range(0, len(used), width):
            part = (place >= a) & (place < a + width)
            m = np.zeros((len(sets), min(width, len(used) - a)), np.float32)
            m[who[part], place[part] - a] = 1
            both += (high - low) * (m @ m.T)
    totals = np.bincount(owner, w, len(sets))
    return both / (totals[:, None] + totals[None, :] - both)


def _spanning_links(near: np.ndarray) -> list[tuple[int, int]]:
    """Links that connect what the symmetric matrix of links connects."""
    links, waiting = [], np.ones(len(near), bool)
    for start in range(len(near)):
        if not waiting[start]:
            continue
        waiting[start] = False
        frontier = [start]
        while frontier:
            i = frontier.pop()
            found = np.flatnonzero(near[i] & waiting)
            waiting[found] = False
            links += [(i, j) for j in found]
            frontier += found.tolist()
    return links


def _compare():
    """Links of each run of rows with the same block pair; rows come sorted."""
    def links(group: list[tuple]) -> list[tuple[str, str]]:
        sets = {node: (np.frombuffer(s, "<u4"), np.frombuffer(c, "<u4").astype(float) if c else np.ones(len(s) // 4))
                for _, node, s, c in group}
        names = list(sets)
        if len(names) == 2:
            (a, v), (b, w) = sets.values()
            if min(v.sum(), w.sum()) < SIMILARITY * max(v.sum(), w.sum()):
                return []
            _, i, j = np.intersect1d(a, b, assume_unique=True, return_indices=True)
            both = np.minimum(v[i], w[j]).sum()
            return [(names[0], names[1])] if both >= SIMILARITY * (v.sum() + w.sum() - both) - 1e-9 else []
        if len(names) < 2:
            return []
        near = similarities([s for s, _ in sets.values()], [w for _, w in sets.values()]) >= SIMILARITY - 1e-9
        return [(names[i], names[j]) for i, j in _spanning_links(near)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group: list[tuple] = []
        for batch in batches:
            found = []
            for row in zip(*(batch.column(c).to_pylist() for c in ("pair", "node", "shingles", "counts"))):
                if group and group[0][0] != row[0]:
                    found += links(group)
                    group = []
                group.append(row)
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in found], pa.string()) for i in (0, 1)],
                                             ["src", "dst"])
        if group:
            yield pa.RecordBatch.from_arrays([pa.array([x[i] for x in links(group)], pa.string()) for i in (0, 1)],
                                             ["src", "dst"])
    return run


def _keyed(docs: DataFrame) -> DataFrame:
    """``docs`` with the MD5 of the text as ``node`` and a ``doc_id`` that is
    never null as ``key``."""
    return docs.withColumns({"node": F.md5(F.coalesce("text", F.lit(""))),
                             "key": F.coalesce("doc_id", F.lit(-2**63)).cast("bigint")})


def _buckets(signed: DataFrame) -> DataFrame:
    """``(bucket, node, n)``: members of every bucket of two texts or more, each
    set of members once, with the number of members."""
    members = signed.select("node", F.explode("bands").alias("bucket"))
    sets = (members.groupBy("bucket")
            .agg(F.count(F.lit(1)).alias("n"), F.min("node").alias("lo"), F.max("node").alias("hi"),
                 F.bit_xor(F.xxhash64("node")).alias("all"))
            .where("n > 1")
            .groupBy("n", "lo", "hi", "all").agg(F.min("bucket").alias("bucket")))
    return members.join(sets.select("bucket", "n"), "bucket")


def _block_pairs(members: DataFrame) -> DataFrame:
    """``(node, pair)``: the block pairs in which each member is compared. A
    bucket of one block is a pair by itself."""
    blocks = F.ceil(F.col("n") / BLOCK).cast("int")
    dealt = members.withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("node", "bucket"), F.col("blocks")).cast("int"))
    others = F.filter(F.sequence(F.lit(0), F.col("blocks") - 1), lambda x: (x != F.col("block")) | (F.col("blocks") == 1))
    return (dealt.withColumn("other", F.explode(others))
            .select("node", F.xxhash64("bucket", F.least("block", "other"), F.greatest("block", "other")).alias("pair")))


def _links(docs: DataFrame, signed: DataFrame, weighting: str) -> DataFrame:
    """``(src, dst)``: links between different texts that connect every group of
    near duplicates."""
    firsts = signed.groupBy("node").agg(F.min("key").alias("key"), F.first("bands").alias("bands"))
    members = _buckets(firsts).checkpoint()
    wanted = firsts.select("key", "node").join(members.select("node").distinct(), "node", "left_semi")
    texts = _keyed(docs.select("doc_id", "text")).join(wanted, ["key", "node"], "left_semi")
    sets = (texts.dropDuplicates(["key", "node"]).select("node", "text")
            .mapInArrow(_shingle_sets(weighting), "node string, shingles binary, counts binary"))
    return (_block_pairs(members).join(sets, "node").repartition("pair").sortWithinPartitions("pair")
            .mapInArrow(_compare(), "src string, dst string").distinct())


def duplicate_classes(docs: DataFrame, weighting: str = "distinct") -> DataFrame:
    """``(doc_id, key, node, group, class_id)``: one row for each document, with
    the MD5 of its text (``node``), a name of its group of exact and near
    duplicates that no other group has (``group``, the smallest MD5 in it) and
    the smallest ``doc_id`` of the group (``class_id``).  ``key`` is the
    ``doc_id``, or the smallest bigint for null.

    ``weighting`` "distinct" weighs every distinct shingle 1 (plain Jaccard
    similarity of shingle sets), "count" by its occurrences in the text.  A null
    text counts as empty; empty and blank texts have no shingles and are
    duplicates of their exact copies only.  Rows with the same ``doc_id`` are
    documents of their own.  Other columns are ignored."""
    checkpoint_root(docs.sparkSession)
    signed = (_keyed(docs.select("doc_id", "text")).withColumn("text", F.coalesce("text", F.lit("")))
              .select("doc_id", "node", "text")
              .mapInArrow(_bands(weighting), "doc_id bigint, node string, bands array<bigint>")
              .withColumn("key", F.coalesce("doc_id", F.lit(-2**63))).checkpoint())
    links = _links(docs, signed, weighting).checkpoint()
    ends = links.select(F.col("src").alias("vertex_id")).union(links.select("dst")).distinct()
    groups = connected_components(ends, links).withColumnRenamed("vertex_id", "node")
    texts = signed.groupBy("node").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies"))
    grouped = texts.join(groups, "node")
    near = grouped.join(grouped.groupBy("component").agg(F.min("first_id").alias("class_id")), "component")
    classes = (texts.join(near.select("node", "component", "class_id"), "node", "left")
               .where("copies > 1 or component is not null")
               .select("node", "component", F.coalesce("class_id", "first_id").alias("class_id")))
    return (signed.select("doc_id", "key", "node").join(classes, "node", "left")
            .select("doc_id", "key", "node", F.coalesce("component", "node").alias("group"),
                    F.coalesce("class_id", "doc_id").alias("class_id")))


def keep_one_per_class(docs: DataFrame) -> DataFrame:
    """The documents with one of each group of duplicates left: the one with
    the smallest ``doc_id`` (of several with that id, the one with the smallest
    MD5), or one without an id if none has one.  Columns stay as they are."""
    first = F.min(F.struct(F.col("doc_id").isNull().alias("nameless"), "key", "node")).alias("first")
    firsts = duplicate_classes(docs).groupBy("group").agg(first).select("first.key", "first.node")
    names = docs.columns
    kept = (docs.select(F.struct(*[docs[c] for c in names]).alias("row"), "doc_id", "text").transform(_keyed)
            .select("row", "key", "node").join(firsts, ["key", "node"], "left_semi"))
    copy = F.row_number().over(Window.partitionBy("key", "node").orderBy("key"))
    return kept.withColumn("copy", copy).where("copy = 1").select("row.*")


def near_duplicates(spark, tables_dir: str) -> DataFrame:
    """Class of near duplicates of every row of ``documents``:
    ``(doc_id, class_id)``."""
    return duplicate_classes(spark.read.parquet(table_path(tables_dir, "documents"))).select("doc_id", "class_id")
