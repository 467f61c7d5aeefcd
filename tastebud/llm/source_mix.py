"""Mixing documents of several sources to target weights.

Each source gets a budget of words.  Whole passes over a source come first; what
is left of the budget is filled by a subset of its documents whose sizes sum to
it.  The subset is found on the counts of documents by exact size alone: an even
share of every size, rounded up or down by a seeded draw, then a bounded knapsack
for the small rest.  Which documents of a size are taken is drawn by the seed too,
so no length is preferred.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tastebud.session import checkpoint_root, table_path

WEIGHTS = (5.0, 2.0, 1.0)
SHARE = 1.5
MOST_PASSES = 2
SEED = 5
# The documents of a source and size are drawn in so many slots, so that a very
# common size is ranked in pieces.
SLOTS = 64
# Largest budget left to the knapsack, in words.
KNAPSACK = 1 << 16
DRAWS = 8


def source_targets(sizes: dict, share: float = SHARE, most: float = MOST_PASSES) -> dict:
    """Budget of each source from the total size of each: ``share`` of all sizes
    by weight.  Weights repeat over the sources by code point, null last.  A
    budget stops at ``most`` times its source; the excess goes to the others."""
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = np.array([WEIGHTS[i % len(WEIGHTS)] for i in range(len(names))])
    cap = most * np.array([float(sizes[s]) for s in names])
    target, full = np.zeros(len(names)), np.zeros(len(names), bool)
    left = share * sum(float(v) for v in sizes.values())
    while not full.all():
        target[~full] = (left - cap[full].sum()) * weight[~full] / weight[~full].sum()
        over = ~full & (target > cap)
        if not over.any():
            break
        full |= over
        target[full] = cap[full]
    return dict(zip(names, target.tolist()))


def fill_budget(sizes: np.ndarray, counts: np.ndarray, budget: int, seed: int = SEED) -> np.ndarray:
    """How many documents of each size to take so that their sizes sum to
    ``budget`` or to the nearest sum below it that a few draws find."""
    total = int((sizes * counts).sum())
    budget = min(max(int(budget), 0), total)
    if not total:
        return np.zeros_like(counts)
    best, least = None, None
    for attempt in range(DRAWS):
        taken = _draw_subset(sizes, counts, budget, np.random.default_rng([seed, attempt]))
        gap = budget - int((sizes * taken).sum())
        if best is None or gap < least:
            best, least = taken, gap
        if not gap:
            break
    return best


def _draw_subset(sizes: np.ndarray, counts: np.ndarray, budget: int, draw: np.random.Generator) -> np.ndarray:
    """One draw for ``fill_budget``."""
    total = int((sizes * counts).sum())
    taken = np.minimum(np.floor(counts * (budget / total) + draw.random(len(counts))).astype(np.int64), counts)
    rest = budget - int((sizes * taken).sum())

    def some(left: np.ndarray, most: float, enough: int) -> np.ndarray:
        """Single documents of drawn sizes up to ``most``, as far as ``enough`` needs."""
        order = draw.permutation(np.flatnonzero((sizes > 0) & (sizes <= most) & (left > 0)))
        return order[:np.searchsorted(np.cumsum(sizes[order]), enough) + 1]

    # Leave the exact step a rest that many subsets can fill, but no more.
    room = min(KNAPSACK, budget) // 4
    while rest < room and len(back := some(taken, np.inf, room - rest)):
        taken[back] -= 1
        rest += int(sizes[back].sum())
    while rest > KNAPSACK and len(more := some(counts - taken, rest, rest - KNAPSACK)):
        more = more[np.cumsum(sizes[more]) <= rest]
        taken[more] += 1
        rest -= int(sizes[more].sum())
        if not len(more):
            break
    # Bit s of reach[k]: some subset of the first k items sums to s.
    items, reach, all_sums = [], [1], (1 << (min(rest, 4 * KNAPSACK) + 1)) - 1
    for i in draw.permutation(np.flatnonzero((sizes > 0) & (sizes <= rest) & (taken < counts))):
        free, lot = min(int(counts[i] - taken[i]), rest // int(sizes[i])), 1
        while free:
            lot = min(lot, free)
            items.append((i, lot))
            reach.append((reach[-1] | reach[-1] << lot * int(sizes[i])) & all_sums)
            free -= lot
            lot *= 2
        if reach[-1] >> rest & 1:
            break
    at = reach[-1].bit_length() - 1
    for (i, lot), before in zip(reversed(items), reversed(reach[:-1])):
        if not before >> at & 1:
            taken[i] += lot
            at -= lot * int(sizes[i])
    return taken


def _plan(counts: pd.DataFrame, seed: int) -> pd.DataFrame:
    """Number of documents of each size that one source gives to its subset."""
    counts = counts.sort_values("size", ignore_index=True)
    size, n = counts["size"].to_numpy(np.int64), counts["n"].to_numpy(np.int64)
    total = int((size * n).sum())
    budget = counts["target"].iloc[0] - counts["passes"].iloc[0] * total
    return counts[["source_key", "size"]].assign(chosen=fill_budget(size, n, round(budget), seed))


def mix_sources(docs: DataFrame, size: Column, seed: int = SEED) -> DataFrame:
    """``row`` (the document as a struct), ``size``, ``source_size``, ``target``
    and ``times``, how often the mix takes the document.

    Every row of ``docs`` (``doc_id``, ``source`` and more) is returned once.  A
    null source is a source of its own; documents of size 0 are never taken.
    The draw depends on the seed, the ids and the sizes only."""
    checkpoint_root(docs.sparkSession)
    names = docs.columns
    source_key = F.to_json(F.array("source"))  # tells a null from any text
    sized = docs.select(F.struct(*[docs[c] for c in names]).alias("row"), F.col("doc_id").alias("id"), "source",
                        source_key.alias("source_key"), size.cast("bigint").alias("size"),
                        F.xxhash64(F.lit(seed), "doc_id", size).alias("draw"))
    sized = sized.withColumn("slot", F.pmod("draw", F.lit(SLOTS)))
    # One row for each source, size and slot; the draws within a slot differ from
    # the slot's number, so slots are filled in order.
    groups = (sized.groupBy("source", "source_key", "size", "slot").agg(F.count(F.lit(1)).alias("n"))).checkpoint()
    totals = groups.groupBy("source", "source_key").agg(F.sum(F.col("size") * F.col("n")).alias("source_size"))
    per_source = totals.toPandas()  # one row for each source
    targets = source_targets(dict(zip(per_source["source"].where(per_source["source"].notna(), None),
                                      per_source["source_size"])))
    per_source["target"] = [targets[None if pd.isna(s) else s] for s in per_source["source"]]
    per_source["passes"] = [int(t // s) if s else 0 for t, s in zip(per_source["target"], per_source["source_size"])]
    budgets = docs.sparkSession.createDataFrame(
        [tuple(x) for x in per_source[["source_key", "source_size", "target", "passes"]].itertuples(index=False)],
        "source_key string, source_size bigint, target double, passes int")
    counts = groups.groupBy("source_key", "size").agg(F.sum("n").alias("n")).join(budgets, "source_key")
    chosen = counts.groupBy("source_key").applyInPandas(lambda c: _plan(c, seed), "source_key string, size bigint, chosen bigint")
    before = Window.partitionBy("source_key", "size").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    quotas = (groups.select("source_key", "size", "slot", "n").join(chosen, ["source_key", "size"])
              .withColumn("quota", F.col("chosen") - F.coalesce(F.sum("n").over(before), F.lit(0)))
              .select("source_key", "size", "slot", "quota"))
    rank = F.row_number().over(Window.partitionBy("source_key", "size", "slot").orderBy("draw", "id"))
    return (sized.withColumn("rank", rank).join(quotas, ["source_key", "size", "slot"]).join(budgets, "source_key")
            .select("row", "size", "source_size", "target",
                    F.when(F.col("size") == 0, 0).otherwise(
                        F.col("passes") + (F.col("rank") <= F.col("quota")).cast("int")).alias("times")))


def word_count(text: str = "text") -> Column:
    """Number of words cut at ASCII white space; 0 for null."""
    return F.size(F.filter(F.split(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+"), lambda w: w != ""))


def mixed_documents(docs: DataFrame) -> DataFrame:
    """The documents of the mix, each as often as it is taken, columns as they
    are."""
    mix = mix_sources(docs, word_count())
    return mix.where("times > 0").withColumn("copy", F.explode(F.sequence(F.lit(1), "times"))).select("row.*")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that the mix of all ``documents`` takes from each: ``(doc_id, size,
    source_size, target, taken)``."""
    docs = spark.read.parquet(table_path(tables_dir, "documents"))
    docs = docs.select("doc_id", "source", word_count().cast("bigint").alias("words"))
    return mix_sources(docs, F.col("words")).select(
        "row.doc_id", "size", "source_size", "target", (F.col("size") * F.col("times")).alias("taken"))
