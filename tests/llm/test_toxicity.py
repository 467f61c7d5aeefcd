"""Toxicity scores on made-up documents, and the automaton against edit distances."""

import itertools
import random

import numpy as np
import pytest

from tastebud.llm.toxicity import END, LexiconAutomaton, is_quoted, score_toxicity, word_places


def distance(a, b):
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row[0] = row[0], i
        for j, y in enumerate(b, 1):
            last, row[j] = row[j], min(row[j] + 1, row[j - 1] + 1, last + (x != y))
    return row[-1]


def test_automaton_finds_words_within_one_edit():
    terms = ["abcab", "cabbac", "bca", "aabca" + END]
    words = ["".join(w) for n in range(1, 8) for w in itertools.product("abc", repeat=n)]
    text = " ".join(words)
    codes = np.frombuffer(text.encode("utf-32-le"), np.uint32)
    found = LexiconAutomaton(terms).match(codes, *word_places(codes))

    def kinds(word):
        exact = [(len(t), i) for i, t in enumerate(terms) if (word == t[:-1] if t.endswith(END) else word.startswith(t))]
        near = any(len(t) >= 5 and word[0] == t[0] and any(distance(word[:n], t) == 1 for n in range(1, len(word) + 1))
                   for t in terms[:2]) or word[0] == "a" and distance(word, terms[3][:-1]) == 1
        return 2 * max(exact)[1] if exact else "near" if near else -1

    for word, hit in zip(words, found.tolist()):
        want = kinds(word)
        assert hit % 2 == 1 and hit >= 0 if want == "near" else hit == want, (word, hit, want)


def test_quotation_is_not_abuse():
    assert is_quoted('the word "', '" is rude')
    assert not is_quoted("you are an ", " and a liar")
    assert not is_quoted("he said you are an ", "")


@pytest.fixture(scope="module")
def scores(spark):
    """Made up for the test: texts of random syllables; toxic ones hold invented insults."""
    draw = random.Random(5)
    words = ["".join(draw.choices(["ba", "ko", "ti", "nu", "re"], k=3)) for _ in range(90)]
    rows = []
    for i in range(400):
        text = draw.choices(words, k=40)
        if i % 4 == 0:
            for insult in ("grobnik", "fleezel"):
                text[draw.randrange(40)] = insult
        rows.append((i, " ".join(text)))
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(1, None), (None, 1), (9999, 1)]
    filler = " ".join(words[:20])
    rows += [(1000, None), (1001, ""), (1002, f"{filler} you grobnic you fleazel {filler}"), (1003, " ".join(words) * 300),
             (1004, f'{filler} the word "grobnik" is an insult {filler}'), (1005, f"{filler} you grobnik {filler}"), (None, "koti"), (7, "again")]
    docs = spark.createDataFrame([(*r, "x", 1.0) for r in rows], "doc_id bigint, text string, terms string, score double")
    found = score_toxicity(docs, spark.createDataFrame(labels, "doc_id bigint, toxic int")).collect()
    assert len(found) == len(rows)
    return found


def test_held_out_documents_are_told_apart(scores):
    held = [r for r in scores if r.held_out and r.doc_id is not None and r.doc_id < 400]
    assert len(held) > 50
    assert all(r.predicted == (r.doc_id % 4 == 0) for r in held)


def test_misspelled_abuse_counts_and_quotation_does_not(scores):
    by_id = {r.doc_id: r for r in scores}
    assert by_id[1002].predicted == 1 and by_id[1002].terms == ["fleezel", "grobnik"]
    assert by_id[1004].score < by_id[1005].score and by_id[1004].terms == []
    assert by_id[1000].score == by_id[1001].score < 0.1 and by_id[1003].predicted == 0


def test_no_labels_and_no_documents(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id bigint, text string")
    labels = spark.createDataFrame([], "doc_id bigint, toxic int")
    assert [r.score for r in score_toxicity(docs, labels).collect()] == [0.0]
    assert score_toxicity(docs.limit(0), labels).count() == 0
