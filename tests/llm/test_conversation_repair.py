"""Repairs of small conversations against a search over all short edit lists."""

import heapq
import itertools
import re

import pytest

from tastebud.llm.conversation_repair import apply_edits, cheapest_edits, repair_conversations, repair_digests, signature_of

GRAMMAR = re.compile(r"(s?(ua)+)?")


def brute_force(roles, texts):
    """Cheapest edits by trying lists of edits in the order of cost and letters."""
    signature, _ = signature_of(roles, texts)
    waiting = [(0, "", 0, "")]
    while True:
        cost, edits, at, made = heapq.heappop(waiting)
        if at == len(roles) and GRAMMAR.fullmatch(made):
            return cost, edits
        if not any(GRAMMAR.fullmatch(made + rest) for rest in ("", "a", "ua", "uaua")):
            continue
        for role in "ua":
            heapq.heappush(waiting, (cost + 2, edits + "I", at, made + role))
        if at < len(roles):
            heapq.heappush(waiting, (cost + 3, edits + "D", at + 1, made))
            if signature[at] != "x":
                extra = int(signature[at].isupper())
                heapq.heappush(waiting, (cost + extra, edits + "K", at + 1, made + roles[at][:1].ljust(1)))
                for role in "ua":
                    heapq.heappush(waiting, (cost + 2 + extra, edits + "R", at + 1, made + role))


def test_cheapest_edits_equal_a_search_over_all_edits():
    cases = [list(zip(*c)) for n in range(1, 5)
             for c in itertools.product([("system", "Be kind."), ("user", "Why?"), ("assistant", "so"), ("tool", "1."), ("user", " ")], repeat=n)]
    rows = sorted(([r, t, signature_of(r, t)[0]] for r, t in cases), key=lambda c: c[2][::-1])
    for (roles, texts, signature), found in zip(rows, cheapest_edits(r[2] for r in rows)):
        assert found == brute_force(roles, texts), signature
        assert GRAMMAR.fullmatch("".join(r[0] for r, _ in apply_edits(roles, texts, found[1])))


@pytest.fixture(scope="module")
def repaired(spark):
    """Made up for the test: odd turns, a long conversation, and one without turns."""
    rows = [(1, 0, "user", "Hi."), (1, 1, "assistant", "Hello!"), (1, 1, "assistant", "Hello!"), (1, 4, "user", "No end"),
            (2, None, None, "What?"), (2, None, "user", None), (None, 3, "assistant", "Alone.")]
    rows += [(3, i, ("user", "assistant")[i % 2], f"Turn {i}.") for i in range(5001)]
    turns = spark.createDataFrame([(*r, "x", 1) for r in rows], "conv_id bigint, turn bigint, role string, text string, audit string, salt int")
    ids = spark.createDataFrame([(1,), (4,)], "conv_id bigint")
    return {r.conv_id: r for r in repair_digests(repair_conversations(turns, ids)).collect()}


def test_faults_and_repairs_of_conversations(repaired):
    assert set(repaired) == {None, 1, 2, 3, 4}
    one = repaired[1]
    assert (one.gaps, one.blank, one.duplicate, one.truncated, one.illegal) == (2, 0, 1, 1, 1)
    assert (one.cost, one.audit) == (6, "KKDD")
    assert (repaired[None].cost, repaired[None].audit) == (2, "IK")
    assert (repaired[2].blank, repaired[2].illegal, repaired[2].gaps) == (1, 1, 0)
    assert (repaired[3].cost, repaired[3].audit) == (2, "K" * 5001 + "I")


def test_a_conversation_without_turns_needs_no_repair(repaired):
    import hashlib
    row = repaired[4]
    assert (row.gaps, row.illegal, row.cost, row.audit) == (0, 0, 0, "")
    assert row.repaired_sha256 == hashlib.sha256(b"").hexdigest()


def test_no_conversations(spark):
    assert repair_conversations(spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")).count() == 0
