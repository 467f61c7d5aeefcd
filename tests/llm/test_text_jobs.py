"""Corpus operations on small made-up documents against plain definitions."""

import collections
import hashlib
import os
import random

import numpy as np
import pyarrow as pa
import pytest

from tastebud.llm import (
    chat_format, fingerprints, html_text, lm_scoring, near_dedup, quality_classifier, quality_rules, source_mix, token_files)
from tastebud.session import work_path

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, node string, row int"


@pytest.fixture(scope="module")
def texts():
    """Made up for the test: prose, near copies, repeats, blanks and odd characters."""
    draw = random.Random(3)
    words = ["word%d" % i for i in range(400)]
    out = [None, "", " \n\t ", "one", "one two three", "é ☃ ▁x  y\n\n z ", "x" * 30_000]
    for i in range(12):
        base = draw.choices(words, k=60 + 20 * i)
        out += [" ".join(base), " ".join(base), " ".join([*base[:30], "changed", *base[31:]]), " ".join(base[:40])]
    return out + ["same line here\nother\n" * 30, "a b c " * 50, "$$$ ### | & <> " * 20]


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts with repeated ids, null ids and sources, and clashing extra columns."""
    rows = [(None if i == 9 else i - i % 2 if i > 50 else i, t, "en", None if i % 7 == 0 else f"s{i % 3}", 0, "n", i)
            for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3).checkpoint()


def shingles(text):
    words = [w for w in (text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes_equal_components_of_all_pairs(docs):
    rows = docs.collect()
    group = list(range(len(rows)))
    for i, a in enumerate(rows):
        for j, b in enumerate(rows[:i]):
            x, y = shingles(a.text), shingles(b.text)
            if (a.text or "") == (b.text or "") or x and len(x & y) >= 0.8 * len(x | y):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    ids = collections.defaultdict(list)
    for g, r in zip(group, rows):
        ids[g].append(r.doc_id)
    want = sorted((str(i), str(min((x for x in v if x is not None), default=None))) for v in ids.values() for i in v)
    got = near_dedup.duplicate_classes(docs).collect()
    assert sorted((str(r.doc_id), str(r.class_id)) for r in got) == want
    kept = near_dedup.keep_one_per_class(docs)
    group_of = {r.row: g for g, r in zip(group, rows)}
    assert kept.columns == docs.columns
    assert sorted(group_of[r.row] for r in kept.collect()) == sorted(ids)


def test_one_of_each_group_is_kept_without_ids(spark):
    """Made up for the test: two near copies, two exact copies and a text of its own."""
    base = [f"w{i}" for i in range(100)]
    texts = [" ".join(base), " ".join([*base, "more"]), "same text", "same text", "another text"]
    for doc_id in (None, 7):
        docs = spark.createDataFrame([(doc_id, t) for t in texts], "doc_id bigint, text string")
        kept = [r.text for r in near_dedup.keep_one_per_class(docs).collect()]
        assert len(kept) == 3 and {"same text", "another text"} < set(kept)


def test_dart_signatures_estimate_weighted_similarity():
    draw = np.random.default_rng(1)
    elements = np.sort(draw.choice(2**40, 300, replace=False).astype(np.uint64))
    a, b = draw.uniform(0.2, 3, 300), draw.uniform(0.2, 3, 300)
    s = near_dedup.dart_signatures(np.tile(elements, 2), np.concatenate([a, b]), np.array([0, 300, 600]), 2000)
    assert abs((s[0] == s[1]).mean() - np.minimum(a, b).sum() / np.maximum(a, b).sum()) < 0.04


def test_fingerprints_of_edits(docs):
    rows = sorted(docs.collect(), key=lambda r: (-r.doc_id if r.doc_id is not None else 2**63, r.text or ""))
    want = []
    for r, after in zip(rows, rows[1:] + rows[:1]):
        t, n = r.text or "", after.text or ""
        edited = t[:len(t) - len(t) // 3] + n[:len(t) // 3]
        want.append((str(r.doc_id), len(t), hashlib.sha256(edited.encode()).hexdigest()))
    got = fingerprints.fingerprint_edits(docs).collect()
    assert sorted((str(r.doc_id), r.n_chars, r.edited_sha256) for r in got) == sorted(want)
    assert all(0 <= r.near_edited <= 1 and 0 <= r.near_next <= 1 for r in got)


def test_similar_fingerprints_find_near_copies(docs):
    left, right = docs.where("row = 7"), docs.where("row between 7 and 40")
    assert {r.right_id for r in fingerprints.similar_fingerprints(left, right).collect()} == {7, 8}


def test_rules_and_policies(docs):
    ledger = quality_rules.rule_ledger(docs)
    for r in ledger.collect():
        words = [w for w in (r.row.text or "").replace("\n", " ").replace("\t", " ").split(" ") if w]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        seen = collections.Counter(windows)
        repeated = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(3)}
        lines = [x for x in (r.row.text or "").split("\n") if x.strip(" \t")]
        assert (r.n_words, r.word_chars, r.n_repeat_words, r.n_dup_lines) == (
            len(words), sum(map(len, words)), len(repeated), len(lines) - len(set(lines)))
        assert bool(r.failed & 1) == (len(words) < 50)
    assert quality_rules.keep_passing(docs).columns == docs.columns
    lost = {r.rule: r.only for r in quality_rules.ablate(ledger, "base").collect()}
    assert lost["few_words"] == ledger.where("failed & 3 = 1").count()


def test_mix_meets_targets_and_repeats(docs):
    mix = source_mix.mix_sources(docs, source_mix.word_count()).collect()
    assert len(mix) == docs.count() and all(r.times <= 2 for r in mix)
    by = collections.defaultdict(int)
    for r in mix:
        by[r.row.source, r.target] += r.size * r.times
    # Most sizes are multiples of 20, so a sum lies near every target.
    assert all(0 <= target + 0.5 - taken < 21 for (_, target), taken in by.items())
    again = source_mix.mix_sources(docs, source_mix.word_count()).collect()
    assert sorted((r.row.row, r.times) for r in mix if r.row.doc_id is not None and r.row.row < 50) == sorted(
        (r.row.row, r.times) for r in again if r.row.doc_id is not None and r.row.row < 50)


def test_subset_sums():
    taken = source_mix.fill_budget(np.array([3, 5, 70_000]), np.array([4, 2, 3]), 70_011)
    assert (taken * [3, 5, 70_000]).sum() == 70_011 and (taken <= [4, 2, 3]).all()
    assert source_mix.source_targets({"a": 10, "b": 100, None: 0}) == {"a": 20.0, "b": 145.0, None: 0.0}


def test_every_length_has_its_chance():
    """Made up for the test: a hundred documents of different sizes, half of whose words are wanted."""
    sizes = np.arange(100, 1100, 10) + np.arange(100) % 7
    ones = np.ones(100, np.int64)
    budget = int(sizes.sum()) // 2
    drawn = np.array([source_mix.fill_budget(sizes, ones, budget, seed) for seed in range(200)])
    assert (drawn @ sizes == budget).all()
    assert drawn.mean(axis=0).min() > 0.25 and drawn.mean(axis=0).max() < 0.8


def test_best_reply_path(spark):
    """Made-up chat turns; the path over message 4 has the higher score."""
    rows = [("t", 1, None, 1.0, "user", "hi <|im_end|>"), ("t", 2, 1, 1.0, "assistant", "a<\\|b"),
            ("t", 3, 2, 0.0, "user", "c"), ("t", 4, 2, 5.0, "user", None), ("u", 1, 7, 0.0, None, "lost parent")]
    m = spark.createDataFrame(rows, "tree string, id bigint, parent bigint, score double, role string, text string")
    assert sorted(tuple(r) for r in chat_format.reply_paths(m).collect()) == [
        ("t", 4, 1, 1), ("t", 4, 2, 2), ("t", 4, 4, 3), ("u", 1, 1, 1)]
    assert chat_format.reply_paths(m, branches=2).where("tree = 't'").count() == 6
    out = chat_format.format_paths(m, chat_format.reply_paths(m)).selectExpr("tree", "array_join(segments.text, '') as f")
    turns = {r.tree: [tuple(t) for t in r.t] for r in out.select("tree", chat_format.read_turns(out.f).alias("t")).collect()}
    assert turns == {"t": [("user", "hi <|im_end|>"), ("assistant", "a<\\|b"), ("user", "")], "u": [("", "lost parent")]}


def test_scores_prefer_the_target(spark):
    """Made up for the test: numbers against words."""
    docs = spark.createDataFrame([(i, "12 34 56 78 " * 9 if i % 2 else "plain old words " * 9) for i in range(40)]
                                 + [(40, None), (41, "")], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.score_against(docs, docs.where("doc_id in (1, 3)")).collect()}
    assert min(scores[i] for i in range(1, 40, 2)) > max(scores[i] for i in range(0, 40, 2))
    assert scores[40] == scores[41] == 0


def test_scores_tell_numbers_and_word_order_apart(spark):
    """Made up for the test: the same words and digits, in another order or of another value."""
    kinds = ["price 1999 today", "price 2024 today", "today 1999 price"]
    docs = spark.createDataFrame([(i, " ".join([kinds[i % 3]] * 9)) for i in range(30)], "doc_id bigint, text string")
    scores = {r.doc_id: r.score for r in lm_scoring.score_against(docs, docs.where("doc_id in (0, 3)")).collect()}
    assert min(scores[i] for i in range(0, 30, 3)) > max(scores[i] for i in range(30) if i % 3)


def test_scores_equal_the_definition(spark):
    """Made-up words; each text is scored by the counts of all others."""
    draw = random.Random(8)
    texts = [draw.choices("abcdefgh", k=3 + i) for i in range(12)]
    docs = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(texts)], "doc_id bigint, text string")
    v = len({w for t in texts for w in t})
    scale = sum(map(len, texts[:4])) / sum(map(len, texts))

    def loss(text, others, scale):
        one = collections.Counter(w for t in others for w in t)
        two = collections.Counter(p for t in others for p in zip(t, t[1:]))
        alone = [(one[w] * scale + 1) / (one.total() * scale + v) for w in text]
        after = [(two[a, b] * scale + 8 * p) / (one[a] * scale + 8) for a, b, p in zip(text, text[1:], alone[1:])]
        return -np.log([*alone[:1], *after]).mean()
    for r in lm_scoring.score_against(docs, docs.where("doc_id < 4")).collect():
        others = [t for i, t in enumerate(texts) if i != r.doc_id]
        good = [t for i, t in enumerate(texts[:4]) if i != r.doc_id]
        assert r.target_loss == pytest.approx(loss(texts[r.doc_id], good, 1))
        assert r.background_loss == pytest.approx(loss(texts[r.doc_id], others, scale))


def test_scores_do_not_depend_on_parts(docs, monkeypatch):
    target = docs.where("doc_id % 3 = 0")

    def scores():
        return sorted((str(r.doc_id), r.n_words, round(r.score, 9)) for r in lm_scoring.score_against(docs, target).collect())

    whole = scores()
    monkeypatch.setattr(lm_scoring, "PART_BYTES", 2000)
    assert scores() == whole and len(whole) == docs.count()
    assert lm_scoring.score_against(docs.limit(0), target).count() == 0


def test_classifier_on_held_out_documents(spark):
    """Made up for the test: prose is good, symbols are bad."""
    draw = random.Random(5)
    rows = [(i, " ".join(draw.choices(["some", "words", "of", "prose."] if i % 2 else ["$$", "##x", "|", "A%"], k=40)))
            for i in range(300)] + [(300, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(300)], "doc_id bigint, quality int")
    got = quality_classifier.score_quality(docs, labels).collect()
    assert len(got) == 301 and all(r.predicted == r.doc_id % 2 for r in got if r.held_out and r.doc_id < 300)
    assert quality_classifier.score_quality(docs.limit(0), labels).count() == 0
    # Filtering keeps the same documents, with columns of any name as they are.
    named = docs.selectExpr("*", "doc_id * 2 as score", "'x' as statistics")
    kept = quality_classifier.keep_good(named, labels)
    assert kept.schema == named.schema
    assert {(r.doc_id, r.score) for r in kept.collect()} == {(r.doc_id, 2 * r.doc_id) for r in got if r.predicted}
    assert quality_classifier.keep_good(named.limit(0), labels).count() == 0


def test_token_files_round_trip(spark):
    lengths = [0, 5, 0, 17, 1, 40]
    rows = [([3 + i] * n,) for i, n in enumerate(lengths)]
    path = work_path(spark, "token-test")
    token_files.write_token_files(spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), path, 2)
    for block in (4, 1000):
        got = token_files.count_tokens(spark, path, 2, block).orderBy("file", "document").collect()
        assert [r.n_tokens for r in got if r] == lengths


@pytest.mark.parametrize("html,text", [
    (None, ""), ("", ""), ("<nav><a href=x>Home</a></nav>", ""),
    ("<body><div class='sidebar'>Side text here.</div><article><h1>Head &amp; line</h1><p>First  <b>bold</b>\nwords."
     "<p>Second.</article><div id=comments><p>I disagree with all of this.</p></div><footer>(c)</footer>",
     "Head & line\nFirst bold words.\nSecond."),
    ("<script>var a='<p>';</script><div>" + "Long enough text. " * 9 + "</div><ul><li><a href=y>More</a></li></ul>",
     ("Long enough text. " * 9).strip()),
    # Short lines after a long paragraph.
    ("<body><nav>Home</nav><div><h1>Soup</h1><p>" + "Long enough text. " * 9 + "</p><ul><li>salt<li>two onions<li>oil"
     "<li>water<li>a pot</ul></div><div class=ad>Buy</div></body>",
     "Soup\n" + ("Long enough text. " * 9).strip() + "\nsalt\ntwo onions\noil\nwater\na pot"),
    # Articles inside a page-wide form or a container with a name of furniture.
    ("<body><form><label>Find</label><button>Go</button><article><p>First words.</p><p>More.</p></article></form></body>",
     "First words.\nMore."),
    ("<body><form><label>Find</label><div><p>First words.</p><p>More.</p></div></form></body>", "First words.\nMore."),
    ("<body><div class='post category-legal'><article><p>First words.</p></article></div>"
     "<div class=comments><article>No.</article></div></body>", "First words.")])
def test_main_text(html, text):
    assert html_text.main_text(html) == text


@pytest.mark.skipif("TOKENIZER_DIR" not in os.environ, reason="needs a SentencePiece model")
def test_encoding_equals_the_sentencepiece_library(texts):
    import sentencepiece

    from tastebud.llm import sentencepiece_codec as codec

    model = codec.PieceModel.load(codec.default_model())
    library = sentencepiece.SentencePieceProcessor(model_file=codec.default_model())
    more = [*texts, "The quick, brown fox's 12 jumps!!\n\n\tdef f(x): return x  # odd", "\n", " ", "🎉a\x00"]
    ids = model.encode(pa.array(more))
    assert ids.to_pylist() == library.encode([t or "" for t in more])
    assert model.decode(ids).to_pylist() == [(t or "").replace("▁", " ") for t in more]
