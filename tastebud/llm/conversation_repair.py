"""Cheapest repair of damaged conversations.

A repaired conversation has an optional system turn, then user and assistant
turns in pairs.  What a repair costs depends only on each turn's role and fault,
so a conversation is reduced to a signature of one letter a turn.  All distinct
signatures are sorted from their ends and share their common endings as nodes of
one acyclic word graph.  Each node is solved once for each state of the grammar:
the least cost from there to the end, and the edit that begins it.  The edits of a
conversation are then read off along its own path.

Edits and costs: keep 0, set the role to user or assistant 2, delete 3, insert an
empty user or assistant turn 2; 1 more for a truncated turn that stays.  Blank and
duplicate turns must be deleted.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tastebud.session import work_path

WHITE_SPACE = "\t\n\v\f\r "
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

# States of the grammar: nothing yet, after a system, user and assistant turn.
START, SYSTEM, USER, ASSISTANT = range(4)
# The role that an edit gives a turn in each state, and the state after it.
NEEDED = ("user", "user", "assistant", "user")
AFTER = (USER, USER, ASSISTANT, USER)
# Letters: s, u or a as the role begins, o for any other, upper case if truncated;
# x for a turn that must go.
GONE = "x"
KEPT = {(START, "s"): SYSTEM, (START, "u"): USER, (SYSTEM, "u"): USER, (USER, "a"): ASSISTANT, (ASSISTANT, "u"): USER}

# Conversations with the same signature are dealt over so many join keys.
SALTS = 16

Node = tuple[tuple[int, ...], str]


def _solve(options: list[dict[str, int]]) -> Node:
    """Least cost and its first edit for each state, given the costs of all edits
    but insertions.  Ties go to the least letter, as then the whole list of edits
    is the least: in a given state, a letter leaves no choice of what it does."""
    costs = [min(o.values()) for o in options]
    for _ in range(2):  # no cheapest repair inserts more than two turns in a row
        costs = [min(cost, 2 + costs[AFTER[s]]) for s, cost in enumerate(costs)]
    first = []
    for s, cost in enumerate(costs):
        best = [letter for letter, c in options[s].items() if c == cost]
        if 2 + costs[AFTER[s]] == cost:
            best.append("I")
        first.append(min(best))
    return tuple(costs), "".join(first)


_NEVER = 1 << 30
# After the last turn; "." stops.
END = _solve([{".": 0}, {".": _NEVER}, {".": _NEVER}, {".": 0}])


def _node(letter: str, following: Node) -> Node:
    """The node of a turn before the node ``following``."""
    after = following[0]
    extra = int(letter.isupper())
    options = []
    for state in range(4):
        costs = {"D": 3 + after[state]}
        if letter != GONE:
            costs["R"] = 2 + extra + after[AFTER[state]]
            kept = KEPT.get((state, letter.lower()))
            if kept is not None:
                costs["K"] = extra + after[kept]
        options.append(costs)
    return _solve(options)


def cheapest_edits(signatures: Iterable[str]) -> Iterator[tuple[int, str]]:
    """Cost and edits (K, R, D and I) of signatures that ascend when read
    backwards.  Only the nodes of one path are held at a time."""
    before, path = "", [END]
    for signature in signatures:
        backwards = signature[::-1]
        shared = len(os.path.commonprefix([before, backwards]))
        del path[shared + 1:]
        for letter in backwards[shared:]:
            path.append(_node(letter, path[-1]))
        before = backwards
        state, at, edits = START, len(path) - 1, []
        while (edit := path[at][1][state]) != ".":
            edits.append(edit)
            if edit == "K":
                state = KEPT[state, backwards[at - 1].lower()]
            elif edit != "D":
                state = AFTER[state]
            at -= edit != "I"
        yield path[-1][0][START], "".join(edits)


def signature_of(roles: list[str], texts: list[str]) -> tuple[str, dict[str, int]]:
    """Signature of a conversation and the number of turns with each fault; of
    several faults of a turn, the first in the order blank, duplicate, truncated
    counts."""
    seen: set[tuple[str, str]] = set()
    faults = {BLANK: 0, DUPLICATE: 0, TRUNCATED: 0}
    letters = []
    for turn in zip(roles, texts):
        role, text = turn
        worded = text.rstrip(WHITE_SPACE)
        fault = (BLANK if not worded else DUPLICATE if turn in seen else TRUNCATED if worded[-1] not in ".!?" else None)
        seen.add(turn)
        if fault:
            faults[fault] += 1
        letter = role[:1] if role[:1] in ("s", "u", "a") else "o"
        letters.append(GONE if fault in (BLANK, DUPLICATE) else letter.upper() if fault else letter)
    return "".join(letters), faults


def apply_edits(roles: list[str], texts: list[str], edits: str) -> list[tuple[str, str]]:
    """The repaired turns, as (role, text)."""
    state, at, out = START, 0, []
    for edit in edits:
        if edit == "K":
            out.append((roles[at], texts[at]))
            state = KEPT[state, roles[at][0]]
        elif edit != "D":
            out.append((NEEDED[state], "" if edit == "I" else texts[at]))
            state = AFTER[state]
        at += edit != "I"
    return out


def _conversations(batch: pa.RecordBatch) -> Iterator[tuple[list, list[str], list[str]]]:
    """Turn numbers, roles and texts of each row's ``turns``."""
    turns = batch.column("turns")
    flat = turns.flatten()
    columns = [flat.field(i).to_pylist() for i in range(3)]
    start = 0
    for n in turns.value_lengths().to_pylist():
        yield tuple(c[start:start + n] for c in columns)
        start += n


def _describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for numbers, roles, texts in _conversations(batch):
            signature, faults = signature_of(roles, texts)
            known = {n for n in numbers if n is not None}
            pairs = [a[:1] + b[:1] for a, b in zip(roles, roles[1:])]
            rows.append({"signature": signature, "gaps": max(known) - min(known) + 1 - len(known) if known else 0, **faults,
                         "illegal": sum(p not in ("su", "ua", "au") for p in pairs)})
        found = pa.Table.from_pylist(rows, pa.schema([("signature", pa.string()), *[
            (c, pa.int64()) for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal")]])).combine_chunks()
        yield pa.RecordBatch.from_arrays([*batch.columns, *[c.combine_chunks() for c in found.columns]],
                                         [*batch.schema.names, *found.schema.names])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def signatures() -> Iterator[str]:
        for batch in batches:
            for signature in batch.column("signature").to_pylist():
                waiting.append(signature)
                yield signature

    waiting: list[str] = []
    rows: list[tuple[int, str]] = []

    def flush() -> pa.RecordBatch:
        done = pa.RecordBatch.from_arrays([pa.array(waiting[:len(rows)], pa.string()), pa.array([r[0] for r in rows], pa.int64()),
                                           pa.array([r[1] for r in rows], pa.string())], ["signature", "cost", "audit"])
        del waiting[:len(rows)]
        rows.clear()
        return done

    size = 0
    for row in cheapest_edits(signatures()):
        rows.append(row)
        size += len(row[1])
        if len(rows) == 4096 or size > 1 << 24:
            yield flush()
            size = 0
    yield flush()


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    turn = pa.struct([("role", pa.string()), ("text", pa.string())])
    for batch in batches:
        repaired = [[{"role": role, "text": text} for role, text in apply_edits(roles, texts, edits)]
                    for (_, roles, texts), edits in zip(_conversations(batch), batch.column("audit").to_pylist())]
        kept = [n for n in batch.schema.names if n != "turns"]
        yield pa.RecordBatch.from_arrays([*[batch.column(n) for n in kept], pa.array(repaired, pa.list_(turn))],
                                         [*kept, "repaired"])


def repair_conversations(turns: DataFrame, conv_ids: DataFrame | None = None) -> DataFrame:
    """One row for each conversation of ``turns`` (``conv_id``, ``turn``, ``role``,
    ``text``): ``gaps`` in its turn numbers, turns that are ``blank``,
    ``duplicate`` or ``truncated``, ``illegal`` neighbours, the ``cost`` of the
    cheapest repair, its edits (``audit``), and the ``repaired`` turns.

    Turns are taken by number, nulls first; turns with the same number by role and
    text.  A null role or text counts as an empty one, and a null ``conv_id`` as a
    conversation of its own.  Repeated rows are duplicate turns.  ``conv_ids`` may
    name conversations that have no turn left; they have zeros and no edits.
    Other columns are ignored.  One conversation has to fit in a task."""
    spark = turns.sparkSession
    rows = turns.select("conv_id", F.struct("turn", *[F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")]).alias("row"))
    if conv_ids is not None:
        # Lists leave out nulls, so such a row only names its conversation.
        rows = rows.union(conv_ids.select("conv_id", F.lit(None).cast(rows.schema["row"].dataType)))
    gathered = rows.groupBy("conv_id").agg(F.sort_array(F.collect_list("row")).alias("turns"))
    counts = ", ".join(f"{c} bigint" for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal"))
    turn_type = "array<struct<turn:bigint,role:string,text:string>>"
    path = work_path(spark, "conversations")
    gathered.mapInArrow(_describe, f"conv_id bigint, turns {turn_type}, signature string, {counts}").write.parquet(path)
    described = spark.read.parquet(path)

    distinct = described.select("signature").distinct().withColumn("backwards", F.reverse("signature"))
    edits = (distinct.repartitionByRange("backwards").sortWithinPartitions("backwards").select("signature")
             .mapInArrow(_search, "signature string, cost bigint, audit string")
             .withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))))
    salted = described.withColumn("salt", F.pmod(F.xxhash64("conv_id"), F.lit(SALTS)).cast("int"))
    return (salted.join(edits, ["signature", "salt"]).select("conv_id", "turns", *counts.replace(" bigint", "").split(", "), "cost", "audit")
            .mapInArrow(_repair, f"conv_id bigint, {counts}, cost bigint, audit string, repaired array<struct<role:string,text:string>>"))


def repair_digests(repaired: DataFrame) -> DataFrame:
    """``repair_conversations`` with the SHA-256 of the repaired turns, each as
    ``role:text`` on lines of their own, in place of the turns."""
    lines = F.transform("repaired", lambda t: F.concat(t["role"], F.lit(":"), t["text"]))
    return repaired.withColumn("repaired_sha256", F.sha2(F.array_join(lines, "\n").cast("binary"), 256)).drop("repaired")
