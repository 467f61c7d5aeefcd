"""Merkle proofs of small tables against trees built with plain lists."""

import hashlib

import pytest
from pyspark.sql import functions as F

from tastebud.llm.merkle_manifest import leaf_hash, verify_documents

FIELDS = ("doc_id", "lang", "text")


def digest(*parts):
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def leaf(row):
    return digest(*("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row))


def tree(hashes):
    """The top, and each leaf's siblings."""
    proofs, at = [""] * len(hashes), list(range(len(hashes)))
    while len(hashes) > 1:
        for i, p in enumerate(at):
            run = p - p % 8
            proofs[i] += "".join(hashes[run:p] + hashes[p + 1:run + 8])
            at[i] = p // 8
        hashes = [digest(*hashes[i:i + 8]) for i in range(0, len(hashes), 8)]
    return hashes[0], proofs


def expected(rows):
    groups = {}
    for row in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, leaf(r))):
        groups.setdefault(row[1], []).append(row)
    langs = sorted(groups, key=lambda x: (x is not None, (x or "").encode()))
    trees = {lang: tree([leaf(r) for r in groups[lang]]) for lang in langs}
    root, upper = tree([trees[lang][0] for lang in langs])
    return {(r[0], leaf(r)): (trees[lang][0], root, proof + up)
            for lang, up in zip(langs, upper) for r, proof in zip(groups[lang], trees[lang][1])}


def verified(spark, rows, changed=()):
    docs = spark.createDataFrame([(*r, "x") for r in rows], "doc_id bigint, lang string, text string, node string")
    text = F.when(F.col("doc_id").isin(list(changed)), F.lit("tampered")).otherwise(F.col("text"))
    columns = [F.col(c) for c in FIELDS]
    return verify_documents(docs.select("doc_id", "lang", "node", leaf_hash(*columns).alias("leaf"),
                                        leaf_hash(*columns[:2], text).alias("received"))).collect()


@pytest.mark.parametrize("rows", [
    [(7, "en", "alone")],
    [(i, "en", "é" * i) for i in range(9)],
    # Made up for the test: more than eight languages, a null and an empty one, null ids, texts and repeated rows.
    [(i * 7 % 199, "en", f"text {i}") for i in range(150)] + [(i, f"l{i}", None) for i in range(200, 212)]
    + [(300, None, ""), (None, None, "x"), (301, "", "y"), (302, "", "z"), (302, "", "z")],
], ids=["one document", "nine documents", "odd rows"])
def test_proofs_equal_those_of_plain_trees(spark, rows):
    changed = [3, 205, 301]
    got, want = verified(spark, rows, changed), expected(rows)
    assert len(got) == len(rows)
    for r in got:
        assert (r.subroot.hex(), r.root.hex(), r.proof.hex()) == want[r.doc_id, r.leaf.hex()]
        assert r.verified == (r.doc_id not in changed) == (r.folded_root == r.root)


def test_an_empty_table_has_no_proofs(spark):
    assert verified(spark, []) == []
