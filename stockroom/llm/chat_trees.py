"""Conversations from reply trees.

Messages point to the message they answer.  Self-joins that double the distance
in every round give each message its root, depth and summed score, so a thread of
a million replies takes about twenty rounds.  Each conversation then follows its
best root-to-leaf path, which is written as one text.

Turns are marked by control strings that all begin with ``<`` or ``[``.  Inside
texts a backslash follows each of these two characters, which breaks every control
string and is undone by removing one backslash again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stockroom.session import materialize

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])", r"$1\\")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"([<\[])\\", "$1")


def best_paths(messages: DataFrame) -> DataFrame:
    """(conv_id, node, depth) of the messages on the best path of each conversation.

    ``messages`` has conv_id, node (unique in a conversation), parent and score.
    A message whose parent is missing begins a tree.  The path with the largest
    sum of scores wins, then the smallest leaf.  Messages that answer each other in
    a circle lead to no root and are left out.
    """
    own = messages.select("conv_id", "node", "parent", F.coalesce("score", F.lit(0.0)).cast("double").alias("score"))
    nodes = own.select("conv_id", F.col("node").alias("parent"), F.col("node").alias("up"))
    reached = materialize(own.join(nodes, ["conv_id", "parent"], "left")
                          .select("conv_id", "node", "up", F.lit(1).cast("bigint").alias("depth"), "score"), "replies")
    # Only messages that have not met their root yet go into the next round.
    rooted, climbing = reached.where("up is null"), reached.where("up is not null")
    jumps = []
    span, count = 1, reached.count()
    while span <= 2 * count and climbing.limit(1).count():
        jumps.append(climbing.select("conv_id", "node", "up"))
        further = rooted.unionByName(climbing).select(
            "conv_id", F.col("node").alias("up"), F.col("up").alias("_up"), F.col("depth").alias("_depth"),
            F.col("score").alias("_score"))
        reached = materialize(climbing.join(further, ["conv_id", "up"]).select(
            "conv_id", "node", F.col("_up").alias("up"), (F.col("depth") + F.col("_depth")).alias("depth"),
            (F.col("score") + F.col("_score")).alias("score")), "replies")
        rooted, climbing = rooted.unionByName(reached.where("up is null")), reached.where("up is not null")
        span *= 2
    answered = messages.select("conv_id", F.col("parent").alias("node")).where("node is not null")
    path = (rooted.join(answered, ["conv_id", "node"], "left_anti").groupBy("conv_id")
            .agg(F.min(F.struct((-F.col("score")).alias("order"), "node"))["node"].alias("node")))
    for jump in reversed(jumps):
        path = (path.join(jump, ["conv_id", "node"], "left")
                .select("conv_id", F.explode(F.array_compact(F.array("node", "up"))).alias("node")))
    return path.join(rooted.select("conv_id", "node", "depth"), ["conv_id", "node"])


def format_conversations(messages: DataFrame, learned_role: str = "assistant") -> DataFrame:
    """One row per conversation: conv_id, formatted, loss_spans (start, length in code points).

    ``messages`` has conv_id, node, parent, score, role and text.  A NULL role or
    text is an empty one; a message without a conv_id belongs to no conversation and is left out.  The loss spans cover exactly the texts of ``learned_role``.
    """
    role, text = (escape(F.coalesce(F.col(name).cast("string"), F.lit(""))) for name in ("role", "text"))
    head = F.concat(F.lit(TURN), role, F.lit(TEXT))
    turns = (best_paths(messages).join(messages.select("conv_id", "node", "role", "text"), ["conv_id", "node"])
             .select("conv_id", "depth", (F.col("role") == learned_role).alias("learned"), head.alias("head"),
                     text.alias("body")))
    earlier = Window.partitionBy("conv_id").orderBy("depth").rowsBetween(Window.unboundedPreceding, -1)
    whole = F.length("head") + F.length("body") + len(END)
    placed = turns.withColumn("begin", F.coalesce(F.sum(whole).over(earlier), F.lit(0)) + F.length("head"))
    return (placed.groupBy("conv_id")
            .agg(F.array_sort(F.collect_list(F.struct(
                "depth", F.concat("head", "body", F.lit(END)).alias("turn"), "learned", "begin",
                F.length("body").alias("length")))).alias("turns"))
            .select("conv_id", F.array_join("turns.turn", "").alias("formatted"),
                    F.transform(F.filter("turns", lambda turn: turn["learned"]), lambda turn: F.struct(
                        turn["begin"].alias("start"), turn["length"].alias("length"))).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns (role, text) of a formatted conversation."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>"), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.regexp_replace(F.substring_index(part, TEXT, -1), r"<\|end\|>$", "")).alias("text")))


def learned_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, as it was before formatting."""
    return F.array_join(F.transform(spans, lambda span: unescape(F.substring(
        formatted, (span["start"] + 1).cast("int"), span["length"].cast("int")))), "")
