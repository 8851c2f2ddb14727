"""Chat formatting of reply trees.

A tree of messages holds as many conversations as it has leaves. Paths from
leaf to root are found by self-joins that double the distance each time, so a
thread of a thousand replies takes ten of them. Branches are ranked by the mean
score of their messages, and each chosen one becomes one conversation.

Turns look like ``<|im_start|>role\\ntext<|im_end|>\\n``. In texts, ``<|`` gets a
backslash between its characters, and one more if it has some already; so no
text can contain a control string, and ``unescaped`` gives back the original.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wholesail.llm.tables import stored

START, END = "<|im_start|>", "<|im_end|>\n"


def escaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescaped(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def tree_paths(messages: DataFrame) -> DataFrame:
    """``tree, leaf, id, up``: the messages from each leaf to its root; ``up`` is
    the distance from the leaf. A message whose parent is missing is a root;
    messages on a ring of parents have no leaf and belong to no path, and neither
    do answers to them."""
    nodes = stored(messages.select("tree", "id", "parent"), "reply-nodes")
    ids = nodes.select("tree", F.col("id").alias("parent"))
    above = stored(nodes.join(ids, ["tree", "parent"], "left_semi").select("tree", "id", "parent"), "reply-parents")
    has_reply = above.select("tree", F.col("parent").alias("id"))
    paths = nodes.join(has_reply, ["tree", "id"], "left_anti").select("tree", F.col("id").alias("leaf"), "id", F.lit(0).alias("up"))
    most, step = nodes.groupBy("tree").count().agg(F.max("count")).first()[0] or 0, 1
    while step <= most and not above.isEmpty():
        further = paths.join(above, ["tree", "id"]).select("tree", "leaf", F.col("parent").alias("id"), (F.col("up") + step).alias("up"))
        paths = stored(paths.union(further), "reply-paths")
        next_above = above.select("tree", F.col("id").alias("parent"), F.col("parent").alias("top"))
        above = stored(above.join(next_above, ["tree", "parent"]).select("tree", "id", F.col("top").alias("parent")), "reply-parents")
        step *= 2
    # Whoever still has someone above, after as many steps as a tree has
    # messages, goes round in a ring.
    return paths.join(above.select("tree", F.col("id").alias("leaf")), ["tree", "leaf"], "left_anti")


def format_reply_trees(messages: DataFrame, branches: int | None = None, learn_from: str = "assistant") -> DataFrame:
    """``tree, leaf, branch, chat, loss_spans`` for each chosen path.

    ``messages`` has ``tree, id, parent, role, text, score``; ``tree`` and
    ``id`` together are unique and not null. ``branch`` ranks the paths of a
    tree from 1 by mean score (null counts as 0), ties by leaf; all paths are
    kept unless ``branches`` says how many. ``loss_spans`` are the start and
    length, in code points of ``chat``, of the texts whose role is
    ``learn_from``. Null roles and texts count as empty; line breaks in a role
    become spaces.
    """
    paths = tree_paths(messages)
    scored = paths.join(messages.select("tree", "id", F.coalesce("score", F.lit(0.0)).alias("score")), ["tree", "id"])
    scored = scored.groupBy("tree", "leaf").agg(F.avg("score").alias("score"))
    rank = F.row_number().over(Window.partitionBy("tree").orderBy(F.desc("score"), "leaf"))
    chosen = scored.select("tree", "leaf", rank.alias("branch"))
    if branches is not None:
        chosen = chosen.filter(F.col("branch") <= branches)
    turn = messages.select(
        "tree", "id",
        F.regexp_replace(escaped(F.coalesce("role", F.lit(""))), "\n", " ").alias("role"),
        escaped(F.coalesce("text", F.lit(""))).alias("text"),
    )
    turns = F.sort_array(F.collect_list(F.struct((-F.col("up")).alias("place"), "role", "text")))
    chats = paths.join(turn, ["tree", "id"]).groupBy("tree", "leaf").agg(turns.alias("turns")).join(chosen, ["tree", "leaf"])
    chat = F.array_join(F.transform("turns", lambda t: F.concat(F.lit(START), t.role, F.lit("\n"), t.text, F.lit(END))), "")
    return chats.select("tree", "leaf", "branch", chat.alias("chat"), _spans("turns", learn_from).alias("loss_spans"))


def _spans(turns: str, learn_from: str) -> Column:
    span = "struct<start:bigint,length:bigint>"
    begin = F.struct(F.lit(0).cast("long").alias("at"), F.array().cast(f"array<{span}>").alias("spans"))

    def add(state: Column, t: Column) -> Column:
        start = state.at + len(START) + F.char_length(t.role) + 1
        length = F.char_length(t.text).cast("long")
        own = F.array(F.struct(start.alias("start"), length.alias("length")))
        spans = F.when(t.role == learn_from, F.concat(state.spans, own)).otherwise(state.spans)
        return F.struct((start + length + len(END)).alias("at"), spans.alias("spans"))

    return F.aggregate(turns, begin, add, lambda state: state.spans)


def read_chat(chat: Column) -> Column:
    """The turns of a formatted chat, as role and original text."""
    parts = F.split(chat, r"<\|im_end\|>\n")
    bodies = F.transform(F.slice(parts, 1, F.size(parts) - 1), lambda p: F.substr(p, F.lit(len(START) + 1)))
    return F.transform(
        bodies,
        lambda b: F.struct(
            unescaped(F.substring_index(b, "\n", 1)).alias("role"), unescaped(F.substr(b, F.locate("\n", b) + 1)).alias("text")
        ),
    )


def learnt_text(chat: Column, spans: Column) -> Column:
    """All text under the loss mask, one span after the other."""
    return F.array_join(F.transform(spans, lambda s: unescaped(F.substr(chat, (s.start + 1).cast("int"), s.length.cast("int")))), "")


def threads(rows: DataFrame) -> DataFrame:
    """Messages of plain conversations (``conv_id, turn, role, text``): every
    row answers the one before it. Repeated rows are turns of their own."""
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    placed = rows.withColumn("id", F.row_number().over(order).cast("long"))
    return placed.select(
        F.col("conv_id").alias("tree"), "id", (F.col("id") - 1).alias("parent"), "role", "text", F.lit(0.0).alias("score")
    )


def conversation_digests(rows: DataFrame) -> DataFrame:
    """Format conversations, read them back and digest what was read."""
    chats = stored(format_reply_trees(stored(threads(rows), "thread-messages")), "formatted-chats")
    read = chats.select("tree", "chat", read_chat(F.col("chat")).alias("turns"), learnt_text(F.col("chat"), F.col("loss_spans")).alias("learnt"))
    said = F.array_join(F.transform("turns", lambda t: F.concat(t.role, F.lit("\n"), t.text, F.lit("\n"))), "")
    return read.select(
        F.col("tree").alias("conv_id"),
        F.size("turns").cast("long").alias("n_turns"),
        F.sha2(said, 256).alias("turns_sha256"),
        F.char_length("learnt").cast("long").alias("loss_chars"),
        F.sha2("learnt", 256).alias("loss_sha256"),
        F.char_length("chat").cast("long").alias("formatted_chars"),
    )
