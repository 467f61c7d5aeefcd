"""Quality rules of documents as a ledger of failure bits.

Every rule is evaluated once for each document and leaves a bit; measurements
are kept beside the bits.  A policy is a mask of rules: it can be applied,
changed or ablated later from the ledger alone.  All work is done by built-in
SQL functions on the rows themselves, without a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.session import table_path

WHITE = r"[\x20\x09-\x0D]+"

# Name of each rule and when a document fails it; the place in the list is the
# number of its bit.  New rules go to the end.
RULES = (
    ("few_words", "n_words < 50"),
    ("repeated_words", "100 * n_repeat_words > 50 * n_words"),
    ("symbols", "10 * n_symbols > n_words"),
    ("repeated_lines", "100 * n_dup_lines > 60 * n_lines"),
    ("word_length", "word_chars < 2 * n_words or word_chars > 15 * n_words"),
)

# Policies by version: the rules that reject a document.
POLICIES = {
    "base": ("few_words", "repeated_words"),
    "v1": ("few_words", "repeated_words", "symbols", "repeated_lines", "word_length"),
}
CURRENT_POLICY = "v1"


def policy_mask(version: str) -> int:
    """Bits of the rules of a policy."""
    names = [name for name, _ in RULES]
    return sum(1 << names.index(rule) for rule in POLICIES[version])


def _together(df: DataFrame, row, **columns: Column) -> DataFrame:
    """``row`` and computed columns, each computed once: later filters and
    projections are not pushed into a generator."""
    values = F.struct(*[c.alias(n) for n, c in columns.items()])
    return df.select(row, F.explode(F.array(values)).alias("_v")).select("row", "_v.*")


def _repeat_words() -> Column:
    """Number of words that lie in a three-word window found twice or more.

    ``windows`` has a hash of each window.  They are sorted with their places;
    the places of repeated ones, in order, add three words each, less what the
    next one covers too."""
    placed = F.sort_array(F.arrays_zip("windows", F.sequence(F.lit(1), F.size("windows")).alias("i")))

    def repeated(ordered: Column) -> Column:
        same = lambda w, k: F.coalesce(F.get(ordered, k)["windows"] == w["windows"], F.lit(False))
        return F.sort_array(F.transform(
            F.filter(ordered, lambda w, k: same(w, k - 1) | same(w, k + 1)), lambda w: w["i"]))

    def covered(places: Column) -> Column:
        each = F.transform(places, lambda p, k: F.least(F.lit(3), F.coalesce(F.get(places, k + 1) - p, F.lit(3))))
        return F.aggregate(each, F.lit(0), lambda total, n: total + n)

    bind = lambda value, use: F.get(F.transform(F.array(value), use), F.lit(0))
    return F.when(F.size(F.array_distinct("windows")) == F.size("windows"), F.lit(0)).otherwise(
        bind(placed, lambda ordered: bind(repeated(ordered), covered)))


def rule_ledger(docs: DataFrame) -> DataFrame:
    """``row`` (the document as a struct), its measurements and ``failed``, the
    bits of the ``RULES`` that it fails.

    Measurements: ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols`` (characters of ``#*$%&|<>``), ``n_lines`` (lines with a word),
    ``n_dup_lines`` (those equal to an earlier line), ``n_repeat_words`` (words
    in three-word windows found twice or more).  Words are cut at ASCII white
    space.  A null text has none."""
    names = docs.columns
    rows = docs.select(F.struct(*[docs[c] for c in names]).alias("row"))
    text = F.coalesce("row.text", F.lit(""))
    cut = _together(
        rows, "row",
        words=F.filter(F.split(text, WHITE), lambda w: w != ""),
        lines=F.filter(F.split(text, "\n"), lambda x: x.rlike(r"[^\x20\x09-\x0D]")),
        n_symbols=(F.length(text) - F.length(F.regexp_replace(text, r"[#*$%&|<>]+", ""))).cast("bigint"))
    last = F.size("words") - 2
    windows = F.when(last > 0, F.transform(F.slice("words", F.lit(1), F.greatest(last, F.lit(0))), lambda w, i: F.xxhash64(
        w, F.get("words", i + 1), F.get("words", i + 2)))).otherwise(F.array().cast("array<bigint>"))
    sized = _together(
        cut, "row", windows=windows, n_words=F.size("words").cast("bigint"),
        word_chars=F.length(F.array_join("words", "")).cast("bigint"), n_symbols=F.col("n_symbols"),
        n_lines=F.size("lines").cast("bigint"),
        n_dup_lines=(F.size("lines") - F.size(F.array_distinct("lines"))).cast("bigint"))
    measures = ["n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines"]
    measured = _together(sized, "row", **{c: F.col(c) for c in measures}, n_repeat_words=_repeat_words().cast("bigint"))
    bits = [F.when(F.expr(condition), F.lit(1 << i)).otherwise(F.lit(0)) for i, (_, condition) in enumerate(RULES)]
    failed = bits[0]
    for bit in bits[1:]:
        failed = failed.bitwiseOR(bit)
    return measured.withColumn("failed", failed)


def passes(version: str) -> Column:
    """Whether a document of the ledger passes a policy."""
    return F.col("failed").bitwiseAND(F.lit(policy_mask(version))) == 0


def ablate(ledger: DataFrame, version: str) -> DataFrame:
    """``(rule, failed, only)``: for each rule of a policy, the documents that
    fail it and those that no other rule of the policy rejects, which would be
    kept without the rule."""
    mask = policy_mask(version)
    sets = ledger.groupBy(F.col("failed").bitwiseAND(F.lit(mask)).alias("bits")).agg(F.count(F.lit(1)).alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit"))
                      for i, (name, _) in enumerate(RULES) if mask >> i & 1])
    count = lambda condition: F.coalesce(F.sum(F.when(condition, F.col("n"))), F.lit(0)).cast("bigint")
    return (sets.select("bits", "n", F.explode(rules).alias("r")).groupBy("r.rule")
            .agg(count(F.col("bits").bitwiseAND(F.col("r.bit")) != 0).alias("failed"),
                 count(F.col("bits") == F.col("r.bit")).alias("only")))


def keep_passing(docs: DataFrame, version: str = CURRENT_POLICY) -> DataFrame:
    """The documents that pass a policy, columns as they are."""
    return rule_ledger(docs).where(passes(version)).select("row.*")


def document_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Measurements of every document, whether the base policy rejects it
    (``base_failed``) and whether the current one keeps it (``kept``)."""
    ledger = rule_ledger(spark.read.parquet(table_path(tables_dir, "documents")).select("doc_id", "text"))
    return ledger.select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        (~passes("base")).alias("base_failed"), passes(CURRENT_POLICY).alias("kept"), "n_lines", "failed")
