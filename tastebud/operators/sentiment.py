"""Review sentiment: tokens, term counts, smoothed TF-IDF and classifiers.

Tokenizing, counting and weighting in long form are plain DataFrame work
(no vocabulary is gathered on the driver).  The classifiers use pyspark.ml
on sparse vectors fitted on the training part only, so terms that occur only
in held-out documents are ignored.
"""

from __future__ import annotations

import time

from pyspark.ml import PipelineModel
from pyspark.ml.classification import (
    DecisionTreeClassificationModel,
    DecisionTreeClassifier,
    LinearSVC,
    LogisticRegression,
    NaiveBayes,
    OneVsRest,
)
from pyspark.ml.feature import IDF, CountVectorizer, ElementwiseProduct, Normalizer
from pyspark.ml.linalg import DenseVector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tastebud.operators.splits import train_test
from tastebud.session import checkpoint_root, work_path

# Token rule: maximal runs of two or more letters, digits or underscores, any script.
TOKEN_PATTERN = r"[\p{L}\p{N}_]{2,}"

# The standard English stop-word list shipped with Spark ML (StopWordsRemover, "english").
ENGLISH_STOP_WORDS = (
    "i", "me", "my", "myself", "we", "our", "ours", "ourselves", "you", "your", "yours",
    "yourself", "yourselves", "he", "him", "his", "himself", "she", "her", "hers", "herself",
    "it", "its", "itself", "they", "them", "their", "theirs", "themselves", "what", "which",
    "who", "whom", "this", "that", "these", "those", "am", "is", "are", "was", "were", "be",
    "been", "being", "have", "has", "had", "having", "do", "does", "did", "doing", "a", "an",
    "the", "and", "but", "if", "or", "because", "as", "until", "while", "of", "at", "by", "for",
    "with", "about", "against", "between", "into", "through", "during", "before", "after",
    "above", "below", "to", "from", "up", "down", "in", "out", "on", "off", "over", "under",
    "again", "further", "then", "once", "here", "there", "when", "where", "why", "how", "all",
    "any", "both", "each", "few", "more", "most", "other", "some", "such", "no", "nor", "not",
    "only", "own", "same", "so", "than", "too", "very", "s", "t", "can", "will", "just", "don",
    "should", "now", "i'll", "you'll", "he'll", "she'll", "we'll", "they'll", "i'd", "you'd",
    "he'd", "she'd", "we'd", "they'd", "i'm", "you're", "he's", "she's", "it's", "we're",
    "they're", "i've", "we've", "you've", "they've", "isn't", "aren't", "wasn't", "weren't",
    "haven't", "hasn't", "hadn't", "don't", "doesn't", "didn't", "won't", "wouldn't", "shan't",
    "shouldn't", "mustn't", "can't", "couldn't", "cannot", "could", "here's", "how's", "let's",
    "ought", "that's", "there's", "what's", "when's", "where's", "who's", "why's", "would",
)

DOC_KEY = ["review_line_no", "business_line_no"]
TARGETS = ("positive", "negative", "stars")
# A tree node needs so many training documents to be split.
SPLIT_DOCUMENTS = 40
TECHNIQUES = ("nb", "svm", "lr", "dt")
# The largest size of a vocabulary, so that no term is left out.
ALL_TERMS = 2 ** 31 - 1


def tokens(text: Column, stop_words=ENGLISH_STOP_WORDS) -> Column:
    """Lower-cased tokens of ``text`` in order, repeats kept, stop words removed."""
    toks = F.regexp_extract_all(F.lower(text), F.lit(TOKEN_PATTERN), 0)
    return F.filter(toks, lambda t: ~t.isin(*stop_words)) if stop_words else toks


def tokenize(docs: DataFrame, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """``docs`` with a ``tokens`` column (null text gives no tokens)."""
    return docs.withColumn("tokens", tokens(F.coalesce(F.col("text"), F.lit("")), stop_words))


def term_counts(docs: DataFrame, key=DOC_KEY, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Long-form term matrix ``(*key, term, count)``."""
    t = tokenize(docs, stop_words).select(*key, F.explode("tokens").alias("term"))
    return t.groupBy(*key, "term").agg(F.count(F.lit(1)).alias("count"))


def tfidf(docs: DataFrame, key=DOC_KEY, stop_words=ENGLISH_STOP_WORDS) -> DataFrame:
    """Long-form ``(*key, term, weight)``: count * (ln((1+N)/(1+df)) + 1),
    scaled to unit length per document; N and df over ``docs``."""
    checkpoint_root(docs.sparkSession)
    # Tokenized documents are materialized once: the document count, the
    # document frequencies and the weights all read them.
    toks = tokenize(docs, stop_words).select(*key, "tokens").checkpoint(eager=True)
    n_docs = toks.select(*key).distinct().count()
    counts = (toks.select(*key, F.explode("tokens").alias("term"))
              .groupBy(*key, "term").agg(F.count(F.lit(1)).alias("count")))
    dfreq = counts.groupBy("term").agg(F.count(F.lit(1)).alias("df"))
    w = counts.join(dfreq, "term").withColumn(
        "w", F.col("count") * (F.log((1.0 + n_docs) / (1.0 + F.col("df"))) + 1.0))
    norms = w.groupBy(*key).agg(F.sqrt(F.sum(F.col("w") * F.col("w"))).alias("_norm"))
    return w.join(norms, key).select(*key, "term", (F.col("w") / F.col("_norm")).alias("weight"))


def word_ratios(docs: DataFrame) -> DataFrame:
    """``(term, positive_reviews, negative_reviews, positive_ratio)``: in how many
    positive and negative ``docs`` each word occurs, and how much likelier it is in
    a positive one, both shares smoothed by one review with and one without it.  No
    word is left out, and repeats within a document count once."""
    checkpoint_root(docs.sparkSession)
    words = F.array_distinct(tokens(F.coalesce(F.col("text"), F.lit("")), None))
    # A null beside the words of each document counts the documents themselves.
    counts = (docs.select("positive_label", F.explode(F.array_append(words, F.lit(None))).alias("term"))
              .groupBy("term").agg(F.count_if(F.col("positive_label") == 1).alias("positive_reviews"),
                                   F.count_if(F.col("positive_label") == 0).alias("negative_reviews")).checkpoint())
    positive, negative = (counts.where("term is null").select("positive_reviews", "negative_reviews").first() or (0, 0))
    ratio = (((F.col("positive_reviews") + 1) / F.lit(positive + 2.0)) / ((F.col("negative_reviews") + 1) / F.lit(negative + 2.0)))
    return counts.where("term is not null").withColumn("positive_ratio", ratio)


def split(docs: DataFrame, percent: float = 85, seed: int = 0, key: str = "review_id") -> DataFrame:
    """Training or test part by a hash of ``key`` and ``seed``."""
    return train_test(docs, percent, key, seed)


def label_column(target: str) -> Column:
    """The label of a target: positive or negative label, or the stars value."""
    if target == "positive":
        return F.col("positive_label").cast("double")
    if target == "negative":
        return F.col("negative_label").cast("double")
    if target == "stars":
        return F.col("stars").cast("double")
    raise ValueError(f"target must be one of {TARGETS}, got {target!r}")


class TextFeatures:
    """Counts, smoothed IDF and unit scaling fitted on training documents.
    Documents that have ``tokens`` already are not tokenized again."""

    def __init__(self, stop_words=ENGLISH_STOP_WORDS):
        self.stop_words = stop_words

    def fit(self, train: DataFrame) -> "TextFeatures":
        """Fit vocabulary, IDF and scaling on training documents.  Every term of
        theirs is kept; the models hold the vocabulary on the driver."""
        tok = self._tokenized(train)
        self.cv = CountVectorizer(inputCol="tokens", outputCol="tf", vocabSize=ALL_TERMS, minDF=1.0).fit(tok)
        counted = self.cv.transform(tok)
        idf = IDF(inputCol="tf", outputCol="_idf", minDocFreq=0).fit(counted)
        # Spark's IDF is ln((N+1)/(df+1)); the smoothed weight adds 1.
        self.scale = ElementwiseProduct(scalingVec=DenseVector(idf.idf.toArray() + 1.0),
                                        inputCol="tf", outputCol="raw")
        self.norm = Normalizer(p=2.0, inputCol="raw", outputCol="features")
        return self

    def _tokenized(self, docs: DataFrame) -> DataFrame:
        return docs if "tokens" in docs.columns else tokenize(docs, self.stop_words)

    def transform(self, docs: DataFrame) -> DataFrame:
        """Unit-length TF-IDF ``features`` of documents under the fitted vocabulary."""
        out = self.norm.transform(self.scale.transform(self.cv.transform(self._tokenized(docs))))
        return out.drop("tokens", "tf", "raw")


def classifier(technique: str, n_train: int, multiclass: bool):
    """The unfitted estimator of a technique (nb, svm, lr, dt)."""
    if technique == "nb":
        return NaiveBayes(smoothing=1.0, modelType="multinomial")
    if technique == "svm":
        svc = LinearSVC(regParam=1e-3, standardization=False, maxIter=100)
        return OneVsRest(classifier=svc) if multiclass else svc
    if technique == "lr":
        return LogisticRegression(regParam=1.0 / max(n_train, 1), elasticNetParam=0.0,
                                  standardization=False, maxIter=100)
    if technique == "dt":
        return DecisionTreeClassifier(impurity="gini", maxDepth=30, minInstancesPerNode=1)
    raise ValueError(f"technique must be one of {TECHNIQUES}, got {technique!r}")


def fit_pipeline(docs: DataFrame, technique: str = "nb", target: str = "positive") -> PipelineModel:
    """Features and a classifier of a binary target as one model to save.  It
    scores documents with ``tokens`` and predicts 1 or 0."""
    if target == "stars":
        raise ValueError("only the targets positive and negative have a label of 0 or 1")
    checkpoint_root(docs.sparkSession)
    train = tokenize(docs.select("text", label_column(target).alias("label"))).drop("text").checkpoint()
    features = TextFeatures().fit(train)
    fitted = fit_classifier(features.transform(train), technique, multiclass=False)
    return PipelineModel(stages=[features.cv, features.scale, features.norm, fitted])


def pruned_tree(spark: SparkSession, tree: DecisionTreeClassificationModel, least: int = SPLIT_DOCUMENTS) -> DecisionTreeClassificationModel:
    """The tree without splits of nodes that hold fewer than ``least`` training
    documents.  Spark only limits the documents of a split's children, but a saved
    tree lists every node with its documents: such nodes are saved as leaves."""
    path = work_path(spark, "tree")
    tree.write().save(f"{path}/full")
    small = F.col("rawCount") < least
    nodes = spark.read.parquet(f"{path}/full/data")
    nodes = nodes.withColumns({side: F.when(small, -1).otherwise(F.col(side)).cast("int") for side in ("leftChild", "rightChild")})
    nodes.write.parquet(f"{path}/pruned/data")
    spark.read.text(f"{path}/full/metadata").coalesce(1).write.text(f"{path}/pruned/metadata")
    return DecisionTreeClassificationModel.load(f"{path}/pruned")


def fit_classifier(train: DataFrame, technique: str, multiclass: bool):
    """Fit a technique on ``features`` and ``label``."""
    fitted = classifier(technique, train.count(), multiclass).fit(train)
    return pruned_tree(train.sparkSession, fitted) if technique == "dt" else fitted


def classify(docs: DataFrame, technique: str = "nb", target: str = "positive", percent: float = 85,
             seed: int = 0, key: str = "review_id") -> DataFrame:
    """Fit features and one classifier on the training part, predict the rest.

    Returns the test documents with ``label`` and ``prediction`` (doubles in
    the target's own values)."""
    return fit_predict(*prepare(docs, [target], percent, seed, key)[target], technique)


def prepare(docs: DataFrame, targets, percent: float, seed: int,
            key: str) -> dict[str, tuple[DataFrame, DataFrame, list[float]]]:
    """``(train, test, classes)`` of each target: both parts with TF-IDF ``features``
    fitted on the training part, and the label values found in it.

    All labels of a document come from its stars, so it has all of them or none.
    Documents are therefore tokenized and weighted once for all targets, and all
    techniques can share them."""
    checkpoint_root(docs.sparkSession)
    labels = {target: f"_{target}" for target in targets}
    parts = tokenize(split(docs.withColumns({c: label_column(t) for t, c in labels.items()}), percent, seed, key))
    for column in labels.values():
        parts = parts.where(F.col(column).isNotNull())
    parts = parts.checkpoint(eager=True)
    train = parts.where(F.col("part") == "train")
    feats = TextFeatures().fit(train)
    train, test = (feats.transform(part).checkpoint() for part in (train, parts.where(F.col("part") == "test")))
    return {target: (train.withColumn("_target", F.col(column)), test.withColumn("_target", F.col(column)),
                     sorted(r[0] for r in train.select(column).distinct().collect()))
            for target, column in labels.items()}


def fit_predict(train: DataFrame, test: DataFrame, classes: list[float], technique: str) -> DataFrame:
    """Fit one classifier on prepared training documents and predict the others."""
    if len(classes) < 2:
        only = classes[0] if classes else None
        return test.withColumn("label", F.col("_target")).withColumn("prediction", F.lit(only).cast("double"))
    mapping = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(c), F.lit(float(i)))])
    back = F.create_map(*[x for i, c in enumerate(classes) for x in (F.lit(float(i)), F.lit(c))])
    labelled = train.withColumn("label", mapping[F.col("_target")])
    scored = fit_classifier(labelled, technique, len(classes) > 2).transform(test)
    return scored.withColumn("label", F.col("_target")).withColumn("prediction", back[F.col("prediction")])


def accuracy(scored: DataFrame) -> float:
    """Share of rows whose prediction equals the label."""
    r = scored.agg(F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()[0]
    return float(r) if r is not None else float("nan")


def accuracy_report(docs: DataFrame, techniques=("nb", "svm", "lr", "dt"),
                    targets=("positive", "negative"), percent: float = 85, seed: int = 0,
                    key: str = "review_id", log=print):
    """One row per (technique, target): held-out rows, accuracy, and seconds of
    fitting and predicting.  Features are worked out once for all of them, before
    the clock starts."""
    if not 0 <= percent <= 100:
        raise ValueError(f"training percent must lie in 0-100, got {percent}")
    prepared = prepare(docs.select(key, "text", "stars", "positive_label", "negative_label"), targets, percent, seed, key)
    rows = []
    for tech in techniques:
        for target in targets:
            t0 = time.time()
            scored = fit_predict(*prepared[target], tech)
            n, right = scored.agg(F.count(F.lit(1)), F.avg((F.col("label") == F.col("prediction")).cast("double"))).first()
            secs = time.time() - t0
            acc = float("nan") if right is None else right
            log(f"{tech} {target}: accuracy {acc:.4f} on {n} held-out documents in {secs:.1f}s")
            rows.append((tech, target, n, acc, secs))
    return rows
