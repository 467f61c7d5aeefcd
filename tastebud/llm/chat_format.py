"""Training conversations from trees of replies.

Each conversation is a tree of messages; a path from its root to a leaf is one
way it went.  Iterative self-joins find all paths: every message points to an
ancestor, and each join doubles the distance, so a path of n messages takes
log2(n) joins.  Paths are ranked by the sum of their messages' scores, and the
best are formatted with a chat template.  All work is done by built-in SQL
functions.

The template puts a turn as ``<|im_start|>role``, a line feed, the text and
``<|im_end|>``.  A ``<|`` inside a text or role gets a backslash between its two
characters, and one more if there are some, so that no text can end its turn.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tastebud.operators.indexing import number_rows
from tastebud.session import checkpoint_root

START, END = "<|im_start|>", "<|im_end|>\n"
# Joins double the distance: no path can be longer than 2 to this power.
MOST_JOINS = 40


def escape(text: Column) -> Column:
    """``text`` without the template's control strings."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    """The text that ``escape`` was given."""
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def reply_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, leaf, id, depth)``: the messages on the best paths of each tree.

    ``messages`` has ``tree``, ``id`` (unique in its tree), ``parent`` (an id, or
    null) and ``score``, none of them null but the parent.  A message whose
    parent is missing is a root.  Paths with equal scores are ranked by length,
    then by the smaller leaf.  Raises ``ValueError`` if parents form a circle."""
    checkpoint_root(messages.sparkSession)
    base = messages.select("tree", "id", "parent", "score")
    known = base.select("tree", F.col("id").alias("parent"), F.lit(True).alias("known"))
    jumps = [base.join(known, ["tree", "parent"], "left").select(
        "tree", "id", F.when(F.col("known"), F.col("parent")).alias("up"), F.col("score").cast("double").alias("total"),
        F.lit(1).cast("bigint").alias("depth")).checkpoint()]
    while jumps[-1].where("up is not null").limit(1).count():
        if len(jumps) > MOST_JOINS:
            raise ValueError("the parents of some messages form a circle")
        last = jumps[-1]
        above = last.select("tree", F.col("id").alias("up"), F.col("up").alias("next"), F.col("total").alias("more"),
                            F.col("depth").alias("steps"))
        farther = last.where("up is not null").join(above, ["tree", "up"]).select(
            "tree", "id", F.col("next").alias("up"), (F.col("total") + F.col("more")).alias("total"),
            (F.col("depth") + F.col("steps")).alias("depth"))
        jumps.append(farther.union(last.where("up is null")).checkpoint())  # these have reached their root
    parents = jumps[0].select("tree", F.col("up").alias("id")).where("id is not null")
    leaves = jumps[-1].join(parents, ["tree", "id"], "left_anti")
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("total"), F.desc("depth"), "id"))
    path = (leaves.withColumn("rank", rank).where(F.col("rank") <= branches)
            .select("tree", F.col("id").alias("leaf"), "id"))
    # Every ancestor is one sum of jumps of different lengths away from the leaf.
    for jump in reversed(jumps[:-1]):
        up = path.join(jump.where("up is not null").select("tree", "id", "up"), ["tree", "id"])
        path = path.union(up.select("tree", "leaf", F.col("up").alias("id"))).checkpoint()
    return path.join(jumps[-1].select("tree", "id", "depth"), ["tree", "id"]).select("tree", "leaf", "id", "depth")


def format_paths(messages: DataFrame, paths: DataFrame) -> DataFrame:
    """``(tree, leaf, segments)``: each path as one conversation.

    ``segments`` (``text``, ``loss``) give the formatted conversation when their
    texts are joined; ``loss`` marks the assistant's texts, which a model is
    trained to write.  ``messages`` has ``role`` and ``text`` besides ``tree``
    and ``id``; null ones are empty."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    segment = lambda value, loss: F.struct(value.alias("text"), loss.alias("loss"))
    turn = F.array(
        segment(F.concat(F.lit(START), escape(F.replace(role, F.lit("\n"), F.lit(" "))), F.lit("\n")), F.lit(False)),
        segment(escape(text), role == "assistant"), segment(F.lit(END), F.lit(False)))
    turns = paths.join(messages.select("tree", "id", turn.alias("turn")), ["tree", "id"])
    return (turns.groupBy("tree", "leaf").agg(F.sort_array(F.collect_list(F.struct("depth", "turn"))).alias("turns"))
            .select("tree", "leaf", F.flatten("turns.turn").alias("segments")))


def read_turns(formatted: Column) -> Column:
    """Roles and texts of a formatted conversation, read back from it."""
    def read(turn: Column) -> Column:
        role = F.substring_index(turn, "\n", 1)
        text = F.substring(turn, F.length(role) + 2, F.length(turn) - F.length(role) - 1 - len(END))
        return F.struct(unescape(role).alias("role"), unescape(text).alias("text"))
    turns = F.split(formatted, START.replace("|", r"\|"))
    return F.transform(F.slice(turns, F.lit(2), F.size(turns)), read)


def linear_messages(conversations: DataFrame) -> DataFrame:
    """Messages of ``conversations`` (``conv_id``, ``turn``, ``role``, ``text``) in
    which each row replies to the one before it.

    Rows are ordered by turn, those of one turn by role and text.  A null
    ``conv_id`` is a conversation of its own.  ``tree`` is the id as text."""
    ordered = number_rows(conversations.select("conv_id", "turn", "role", "text"), ["turn", "role", "text"], ["conv_id"], "id")
    return ordered.select(
        "conv_id", F.coalesce(F.col("conv_id").cast("string"), F.lit("")).alias("tree"), "id",
        F.when(F.col("id") > 0, F.col("id") - 1).alias("parent"), F.lit(1.0).alias("score"), "role", "text")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """``(conv_id, formatted, segments)``: every conversation in one piece."""
    messages = linear_messages(conversations).checkpoint()
    formatted = format_paths(messages, reply_paths(messages))
    return formatted.select(
        F.when(F.col("tree") != "", F.col("tree")).cast("bigint").alias("conv_id"),
        F.array_join("segments.text", "").alias("formatted"), "segments")


def conversation_digests(formatted: DataFrame) -> DataFrame:
    """Counts and SHA-256 digests of what formatted conversations hold, read back
    from them: ``(conv_id, n_turns, turns_sha256, loss_chars, loss_sha256,
    formatted_chars)``."""
    turns = formatted.select("conv_id", F.explode(F.array(F.struct(
        read_turns(F.col("formatted")).alias("turns"), F.length("formatted").cast("bigint").alias("chars"),
        F.array_join(F.transform(F.filter("segments", lambda s: s["loss"]), lambda s: unescape(s["text"])), "")
        .alias("loss")))).alias("v")).select("conv_id", "v.*")
    said = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return turns.select(
        "conv_id", F.size("turns").cast("bigint").alias("n_turns"), F.sha2(said, 256).alias("turns_sha256"),
        F.length("loss").cast("bigint").alias("loss_chars"), F.sha2("loss", 256).alias("loss_sha256"),
        F.col("chars").alias("formatted_chars"))
