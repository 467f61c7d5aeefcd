"""Toxicity of documents from a lexicon that also catches misspelled terms.

The lexicon is learned from labelled documents: beginnings of words (so that all
inflections count) that are much more frequent in toxic ones, and innocent words
that begin alike.  Its terms form a trie.  A Levenshtein automaton of one edit is
intersected with this trie, and made deterministic as far as the texts ask for it,
so every word of a text runs through one transition table and most are rejected
after two or three letters.

Each hit weighs as much as its term, exact or misspelled, tells toxic documents
from others.  A window of words around it decides whether it is abuse or is quoted
or talked about; such hits count little.  Logistic regression turns the sums of a
document into a score.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.llm.text_arrays import slices
from tastebud.session import table_path, work_path

MAX_LABELLED = 50_000  # documents to learn from; more are sampled by their ids
MAX_TERMS = 3_000
TERM_LETTERS = (3, 12)
# A term must be so many times as frequent in toxic documents as in others.
TERM_RATIO = 5.0
# Uses in toxic documents times the log of that ratio; less may be chance.
TERM_EVIDENCE = 20.0
# Shorter terms have too many neighbours to allow an edit.
EDIT_LETTERS = 5
THRESHOLD = 0.3
FOLDS, HELD_OUT = 4, 2

WINDOW = 8
QUOTED_SHARE = 0.2
QUOTES = "\"“”„«»‹›"
# Words that talk about an expression, and words that aim one at the reader.
REPORTING = frozenset("""
    said says called calls calling wrote writes word words term phrase quote quoted quotes insult insults slur slurs
    means meaning mot terme dit insulte palabra dijo insulto wort sagte nannte beleidigung""".split())
ADDRESS = frozenset("you your yours youre u ur yourself tu toi vous vos du dich dein dir tú ti usted".split())

END = "\0"  # ends a word
MASKS = "*@$"  # count as a letter between letters

EXACT, NEAR = 0, 1
FEATURES = 4


class LexiconAutomaton:
    """Deterministic automaton of words that begin with a term, or with a term
    changed by one edit after its first letter.  Terms that end with ``END`` match
    whole words only.  States are made when a text first reaches them."""

    def __init__(self, terms: list[str]) -> None:
        self.children: list[dict[str, int]] = [{}]
        self.term_at = [-1]
        self.depth = [0]
        for number, term in enumerate(terms):
            at = 0
            for letter in term:
                if letter not in self.children[at]:
                    self.children[at][letter] = len(self.children)
                    self.children.append({})
                    self.term_at.append(-1)
                    self.depth.append(self.depth[at] + 1)
                at = self.children[at][letter]
            self.term_at[at] = number
        self.letters = [None, *sorted(set("".join(terms)) | {END})]
        self.classes = np.zeros(0x110000, np.uint16)
        self.classes[[ord(c) for c in self.letters[1:]]] = np.arange(1, len(self.letters))
        self.numbers: dict[frozenset, int] = {}
        self.sets: list[frozenset] = []
        self.table = np.full((64, len(self.letters)), -1, np.int32)
        self.hits = np.full(64, -1, np.int32)
        self._state(frozenset())
        self.start = self._state(frozenset([(0, 0)]))

    def _state(self, places: frozenset) -> int:
        """Number of a set of trie nodes, each with the edits used on the way."""
        if places not in self.numbers:
            number = self.numbers[places] = len(self.sets)
            self.sets.append(places)
            if number == len(self.hits):
                self.table = np.concatenate([self.table, np.full_like(self.table, -1)])
                self.hits = np.concatenate([self.hits, np.full_like(self.hits, -1)])
            found = [(edits, -self.depth[node], self.term_at[node]) for node, edits in places if self.term_at[node] >= 0
                     and (not edits or self.depth[node] >= EDIT_LETTERS)]
            if found:
                edits, _, term = min(found)
                self.hits[number] = 2 * term + edits
        return self.numbers[places]

    def _step(self, state: int, letter: str | None) -> int:
        after = set()
        for node, edits in self.sets[state]:
            children = self.children[node]
            if letter in children:
                after.add((children[letter], edits))
            if edits or not node:
                continue
            if letter != END:
                after.add((node, 1))  # a letter too many
            for expected, child in children.items():
                if expected == END:
                    continue
                if letter != END:
                    after.add((child, 1))  # another letter
                elif self.term_at[child] >= 0:
                    after.add((child, 1))  # the last letter is missing
                if letter in self.children[child]:
                    after.add((self.children[child][letter], 1))  # a letter is missing
        # With fewer edits at the same node, the other place adds nothing.
        return self._state(frozenset(p for p in after if not (p[1] and (p[0], 0) in after)))

    def match(self, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """For each word of a text in code points, ``2 * term + kind`` of the longest
        exact term it begins with, else of a misspelled one; -1 if none."""
        found = np.full(len(starts), -1, np.int32)
        words, states = np.arange(len(starts)), np.full(len(starts), self.start, np.int32)
        end_class = self.classes[0]
        for i in range(int((ends - starts).max(initial=0)) + 1):
            at = starts[words] + i
            inside = at < ends[words]
            letters = np.where(inside, self.classes[codes[np.minimum(at, len(codes) - 1)]], end_class)
            after = self.table[states, letters]
            missing = after < 0
            if missing.any():
                for key in np.unique(states[missing].astype(np.int64) * len(self.letters) + letters[missing]):
                    state, letter = divmod(int(key), len(self.letters))
                    target = self._step(state, self.letters[letter])
                    self.table[state, letter] = target
                after = self.table[states, letters]
            hits = self.hits[after]
            better = (hits >= 0) & ((hits % 2 == EXACT) | (found[words] % 2 != EXACT))
            found[words[better]] = hits[better]
            alive = (after > 0) & inside
            words, states = words[alive], after[alive]
            if not len(words):
                break
        return found


_WORD: list[np.ndarray] = []


def word_places(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and end of each run of letters and digits, with masks inside."""
    if not _WORD:
        _WORD.append(np.fromiter((chr(i).isalnum() for i in range(0x110000)), bool, 0x110000))
    solid = np.zeros(len(codes) + 2, bool)
    solid[1:-1] = _WORD[0][codes]
    masks = np.isin(codes, [ord(c) for c in MASKS])
    solid[1:-1] |= masks & solid[:-2] & solid[2:]
    change = np.flatnonzero(solid[1:] != solid[:-1])
    return change[::2], change[1::2]


def is_quoted(before: str, after: str) -> bool:
    """Whether an expression between two pieces of text is quoted or talked about,
    and not aimed at the reader."""
    marks = sum(before.count(q) for q in QUOTES)
    near = set(before.split()[-WINDOW:]) | set(after.split()[:WINDOW])
    near = {w.strip(".,;:!?()'" + QUOTES) for w in near}
    in_marks = marks % 2 == 1 and any(q in after for q in QUOTES)
    return not near & ADDRESS and (in_marks or bool(near & REPORTING))


@dataclass
class ToxicityModel:
    """Terms, the weight of each exact and misspelled, and the regression."""
    terms: list[str]
    weights: np.ndarray | None = None
    coefficients: np.ndarray = field(default_factory=lambda: np.zeros(FEATURES))
    intercept: float = -np.inf

    def __post_init__(self) -> None:
        self.automaton: LexiconAutomaton | None = None

    def __getstate__(self) -> dict:
        return {**self.__dict__, "automaton": None}

    def hits(self, texts: pa.Array) -> Iterator[tuple[int, int, str, bool, int]]:
        """``(text, hit, word, quoted, words)`` of every hit, ``words`` being the
        number of words of the text."""
        if self.automaton is None:
            self.automaton = LexiconAutomaton(self.terms)
        lowered = [(t or "").lower() for t in texts.to_pylist()]
        # Between texts stands one END, so none continues the one before.
        joined = END.join(lowered)
        codes = np.frombuffer(joined.encode("utf-32-le", "surrogatepass"), np.uint32)
        bounds = np.cumsum([0, *[len(t) + 1 for t in lowered]])
        starts, ends = word_places(codes)
        found = self.automaton.match(codes, starts, ends)
        owner = np.searchsorted(bounds, starts, side="right") - 1
        counts = np.bincount(owner, minlength=len(lowered))
        for i in np.flatnonzero(found >= 0).tolist():
            text = int(owner[i])
            first, last = max(i - WINDOW, 0), min(i + WINDOW, len(starts) - 1)
            before = joined[max(int(starts[first]) - 1, int(bounds[text])):starts[i]]
            after = joined[ends[i]:min(int(ends[last]) + 1, int(bounds[text + 1]) - 1)]
            yield text, int(found[i]), joined[starts[i]:ends[i]], is_quoted(before, after), int(counts[text])

    def features(self, texts: pa.Array) -> tuple[np.ndarray, list[list[str]]]:
        """Sums of the hits of each text, and the terms it abuses someone with."""
        sums = np.zeros((len(texts), FEATURES))
        terms: list[set[str]] = [set() for _ in range(len(texts))]
        words: set[tuple[int, str]] = set()
        for text, hit, word, quoted, count in self.hits(texts):
            weight = self.weights[hit] * (QUOTED_SHARE if quoted else 1.0)
            if weight <= 0:
                continue
            new = (text, word) not in words
            words.add((text, word))
            sums[text] += [weight, weight * new, 0, weight / count]
            sums[text, 2] = max(sums[text, 2], weight)
            if not quoted:
                terms[text].add(self.terms[hit // 2].rstrip(END))
        sums[:, :2] = np.log1p(sums[:, :2])
        return sums, [sorted(t) for t in terms]

    def score(self, sums: np.ndarray) -> np.ndarray:
        with np.errstate(over="ignore"):
            return 1 / (1 + np.exp(-(sums @ self.coefficients + self.intercept)))


def _log_ratio(toxic, clean, all_toxic, all_clean):
    return F.log((F.col(toxic) + 0.5) / (all_toxic + 1)) - F.log((F.col(clean) + 0.5) / (all_clean + 1))


def learn_terms(labelled: DataFrame) -> list[str]:
    """Terms for the lexicon from texts and their ``toxic`` labels (0 or 1)."""
    words = (labelled.select("toxic", F.explode(F.array_distinct(F.regexp_extract_all(
        F.lower("text"), F.lit(r"[\p{L}\p{N}]+"), F.lit(0)))).alias("word"))
        .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean"))).checkpoint()
    total = words.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).first()
    if not total.toxic:
        return []
    shortest, longest = TERM_LETTERS
    ratio = _log_ratio("toxic", "clean", total.toxic, total.clean)
    stems = (words.where(F.length("word") >= shortest)
             .select("toxic", "clean", "word", F.explode(F.sequence(F.lit(shortest), F.least(F.length("word"), F.lit(longest)))).alias("n"))
             .groupBy(F.expr("substring(word, 1, n)").alias("term")).agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
             .withColumn("ratio", ratio).withColumn("evidence", F.col("toxic") * F.col("ratio"))
             .where((F.col("ratio") >= float(np.log(TERM_RATIO))) & (F.col("evidence") >= TERM_EVIDENCE))
             .orderBy(F.desc("evidence"), "term").limit(MAX_TERMS).collect())
    known = {r.term: r for r in stems}
    # A longer term that covers all toxic uses of a shorter one replaces it.
    for r in stems:
        shorter = known.get(r.term[:-1])
        if shorter is not None and shorter.toxic == r.toxic:
            known.pop(shorter.term)
    terms: dict[str, float] = {}
    for term in sorted(known, key=len):
        above = [terms[term[:i]] for i in range(len(term)) if term[:i] in terms]
        if not above or known[term].ratio > above[-1] + np.log(2):
            terms[term] = known[term].ratio
    stem = labelled.sparkSession.createDataFrame([(t,) for t in terms], "stem string")
    innocent = (words.where(ratio < 0).select("word", "clean", F.explode(F.sequence(F.lit(shortest), F.greatest(
        F.lit(shortest), F.least(F.length("word"), F.lit(longest))))).alias("n"))
        .join(F.broadcast(stem), F.expr("stem = substring(word, 1, n)"), "left_semi")  # MAX_TERMS rows at most
        .groupBy("word").agg(F.max("clean").alias("clean")).where("clean >= 2")
        .orderBy(F.desc("clean"), "word").limit(MAX_TERMS).collect())
    return [*terms, *[r.word + END for r in innocent]]


def _term_weights(labelled: DataFrame, model: ToxicityModel) -> np.ndarray:
    """Log ratio of toxic to other documents with each term, exact and misspelled.
    A misspelled term without evidence weighs half of the exact one."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2 * len(model.terms), 2), np.int64)
        for whole in batches:
            for batch in slices(whole):
                labels = batch.column("toxic").to_pylist()
                for text, hit in {(text, hit) for text, hit, *_ in model.hits(batch.column("text"))}:
                    counts[hit, labels[text]] += 1
        seen = np.flatnonzero(counts.sum(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(seen, pa.int32()), pa.array(counts[seen, 1]), pa.array(counts[seen, 0])],
                                         ["hit", "toxic", "clean"])

    size = labelled.agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("clean")).first()
    counts = np.zeros((2 * len(model.terms), 2))
    for r in (labelled.select("text", "toxic").mapInArrow(run, "hit int, toxic bigint, clean bigint")
              .groupBy("hit").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).collect()):
        counts[r.hit] = r.toxic, r.clean
    weights = np.log((counts[:, 0] + 0.5) / (size.toxic + 1)) - np.log((counts[:, 1] + 0.5) / (size.clean + 1))
    weights[counts.sum(axis=1) == 0] = 0
    unseen = counts[1::2].sum(axis=1) == 0
    weights[1::2][unseen] = weights[0::2][unseen] / 2
    return np.maximum(weights, 0)


def _evidence(docs: DataFrame, model: ToxicityModel, scored: bool) -> DataFrame:
    """``docs`` without ``text``, with the ``features`` or the ``score`` and terms of it."""
    kept = [c for c in docs.columns if c != "text"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for batch in slices(whole):
                sums, terms = model.features(batch.column("text"))
                made = ([pa.array(model.score(sums)), pa.array(terms, pa.list_(pa.string()))] if scored
                        else [pa.array(list(sums), pa.list_(pa.float64()))])
                yield pa.RecordBatch.from_arrays([*[batch.column(c) for c in kept], *made],
                                                 [*kept, *(("score", "terms") if scored else ("features",))])

    schema = ", ".join(f"{c} {docs.schema[c].dataType.simpleString()}" for c in kept)
    return docs.mapInArrow(run, schema + (", score double, terms array<string>" if scored else ", features array<double>"))


def fit_toxicity(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Learn from ``labels`` (``doc_id``, ``toxic``) of at most ``MAX_LABELLED``
    documents.  A document with several labels is toxic if one says so; null labels
    are left out.  If all labels agree or there are none, every score is that label
    or 0."""
    spark = docs.sparkSession
    sample = (labels.where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id")).limit(MAX_LABELLED))
    path = work_path(spark, "toxicity")
    (docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
     .join(F.broadcast(sample), "doc_id").select("text", F.col("toxic").cast("int").alias("toxic")).write.parquet(path))
    labelled = spark.read.parquet(path)
    shares = labelled.agg(F.min("toxic").alias("least"), F.max("toxic").alias("most")).first()
    model = ToxicityModel(learn_terms(labelled) if shares.least != shares.most else [])
    model.weights = np.zeros(2 * len(model.terms))
    if not model.terms:
        model.intercept = np.inf if shares.least == 1 else -np.inf
        return model
    model.weights = _term_weights(labelled, model)
    rows = _evidence(labelled, model, scored=False).select("toxic", array_to_vector("features").alias("features"))
    fitted = LogisticRegression(featuresCol="features", labelCol="toxic", regParam=1e-3).fit(rows)
    model.coefficients, model.intercept = np.array(fitted.coefficients), float(fitted.intercept)
    return model


def fold_of(doc_id: Column | str) -> Column:
    """Fold of a document, 0 to 3: CRC-32 of its id as text, modulo 4."""
    return F.pmod(F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")), F.lit(FOLDS))


def score_toxicity(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``(doc_id, held_out, score, predicted, terms)`` for every document.

    Learns from ``labels`` of documents outside fold 2 (``held_out``).  Only the
    whole text is scored; a null counts as an empty one.  ``predicted`` is 1 for a
    score of 0.3 or more; ``terms`` are the lexicon's terms that are used and not
    just quoted.  Repeated rows and ids are scored one by one."""
    model = fit_toxicity(docs, labels.where(fold_of("doc_id") != HELD_OUT))
    return _evidence(docs.select("doc_id", "text"), model, scored=True).select(
        "doc_id", (fold_of("doc_id") == HELD_OUT).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"), "terms")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``score_toxicity`` of ``documents`` by ``labels``."""
    return score_toxicity(spark.read.parquet(table_path(tables_dir, "documents")),
                          spark.read.parquet(table_path(tables_dir, "labels")))
