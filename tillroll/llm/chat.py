"""Format the branches of reply trees as conversations.

Messages name the message they reply to.  Every path from a tree's first message to one without replies is a branch.
Branches are found by self-joins that double their reach: each message first knows the one above it, then the one two above,
then four.  A thread of a thousand turns takes ten joins.  Branches are ranked by the sum of their messages' scores, and each
chosen one becomes one text.

The template marks a turn as ``<|turn|>role<|text|>text<|end|>``.  Inside roles and texts, ``<|`` becomes ``<\\|``, and a
backslash is added where some stand there already, so every text can be read back and none can imitate a mark.  The loss mask
lists the parts of the formatted text that are answers, as start and length in characters.

Defined results: null texts and roles are empty, null scores count 0.  A message whose parent is missing begins a tree.
Messages without a tree id belong together like those of any other tree.
Repeated message ids must be told apart by the caller.  Of messages that reply to each other in a circle, the one with the
smallest id begins the tree.  An empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window, functions as F

TURN, TEXT, END = "<|turn|>", "<|text|>", "<|end|>"


def escape(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<(\\*)\\\|", "<$1|")


def branches(messages: DataFrame, per_tree: int | None = None) -> DataFrame:
    """``tree_id``, ``leaf``, ``branch`` (rank from 1), ``up`` (steps from the leaf) and ``message_id`` of every message on
    the chosen branches.

    ``messages`` has ``tree_id``, ``message_id``, ``parent_id`` and ``score``.
    """
    # Within a struct, which is never null itself, missing tree ids meet in joins.
    return _branches(messages.select(F.struct("tree_id").alias("tree_id"), "message_id", "parent_id",
                                     F.coalesce("score", F.lit(0)).cast("double").alias("score")), per_tree)


def _branches(own: DataFrame, per_tree: int | None) -> DataFrame:
    above = own.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    jumps = own.join(above, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("target")).withColumn(
        "lowest", F.col("target")).checkpoint()
    replied = jumps.select("tree_id", F.col("target").alias("message_id")).where("message_id is not null").distinct()
    path = jumps.join(replied, ["tree_id", "message_id"], "left_anti").select(
        "tree_id", F.col("message_id").alias("leaf"), "message_id", F.lit(0).cast("long").alias("up"))
    longest = own.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0
    first = jumps.where("target is null").select("tree_id", F.col("message_id"), F.lit(True).alias("is_first"))
    reach = 1
    while reach < longest and not jumps.where("target is not null").isEmpty():
        more = path.join(jumps.where("target is not null"), ["tree_id", "message_id"]).select(
            "tree_id", "leaf", F.col("target").alias("message_id"), (F.col("up") + reach).alias("up"))
        path = path.union(more).checkpoint()
        further = jumps.select("tree_id", F.col("message_id").alias("target"), F.col("target").alias("next"), F.col("lowest").alias("_lowest"))
        jumps = jumps.where("target is not null").join(further, ["tree_id", "target"]).select(
            "tree_id", "message_id", F.col("next").alias("target"), F.least("lowest", "_lowest").alias("lowest")).checkpoint()
        reach *= 2
    # Only circles still lead on.  A message that is the lowest of all above it stands above itself: its circle is cut there.
    cuts = jumps.where("target is not null and lowest = message_id").select("tree_id", "message_id", F.lit(True).alias("_cut"))
    if not cuts.isEmpty():
        opened = own.join(cuts, ["tree_id", "message_id"], "left").withColumn("parent_id", F.when(F.col("_cut").isNull(), F.col("parent_id")))
        return _branches(opened.drop("_cut"), per_tree)
    scored = path.join(own.drop("parent_id"), ["tree_id", "message_id"]).join(
        first, ["tree_id", "message_id"], "left")
    totals = scored.groupBy("tree_id", "leaf").agg(F.sum("score").alias("total"), F.max("is_first").alias("whole"))
    best = F.row_number().over(Window.partitionBy("tree_id").orderBy(F.desc("total"), "leaf"))
    chosen = totals.where("whole").withColumn("branch", best).drop("whole", "total")
    if per_tree is not None:
        chosen = chosen.where(F.col("branch") <= per_tree)
    return path.join(chosen, ["tree_id", "leaf"]).select("tree_id.tree_id", "leaf", "branch", "up", "message_id")


def format_branches(messages: DataFrame, per_tree: int | None = None, answers: str = "assistant") -> DataFrame:
    """One row per chosen branch: ``tree_id``, ``branch``, ``formatted`` and ``loss_mask``.

    ``messages`` also has ``role`` and ``text``.  The mask covers the texts, not the marks, of role ``answers``.
    """
    turn = F.struct((-F.col("up")).alias("at"), escape(F.col("role")).alias("role"), escape(F.col("text")).alias("text"))
    texts = messages.select(F.col("tree_id").alias("_tree"), "message_id", "role", "text")
    told = (branches(messages, per_tree).join(texts, "message_id").where(F.col("tree_id").eqNullSafe(F.col("_tree")))
            .groupBy("tree_id", "leaf", "branch").agg(F.sort_array(F.collect_list(turn)).alias("turns")))
    formatted = F.array_join(F.transform("turns", lambda t: F.concat(
        F.lit(TURN), t["role"], F.lit(TEXT), t["text"], F.lit(END))), "")
    # Running through the turns, the mask's last entry says where the next turn begins.
    marks = len(TURN) + len(TEXT)
    start = F.struct(F.lit(0).alias("next"), F.array().cast("array<struct<start:int,length:int>>").alias("mask"))
    mask = F.aggregate("turns", start, lambda done, t: F.struct(
        (done["next"] + marks + len(END) + F.length(t["role"]) + F.length(t["text"])).alias("next"),
        F.when(t["role"] == answers, F.concat(done["mask"], F.array(F.struct(
            (done["next"] + marks + F.length(t["role"])).alias("start"), F.length(t["text"]).alias("length")))))
        .otherwise(done["mask"]).alias("mask")))["mask"]
    return told.select("tree_id", "branch", formatted.alias("formatted"), mask.alias("loss_mask"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted text: an array of ``role`` and ``text``."""
    parts = F.filter(F.split(formatted, r"<\|turn\|>", -1), lambda part: part != "")
    return F.transform(parts, lambda part: F.struct(
        unescape(F.substring_index(part, TEXT, 1)).alias("role"),
        unescape(F.substring_index(F.substring_index(part, END, 1), TEXT, -1)).alias("text")))


def read_answers(formatted: Column, loss_mask: Column) -> Column:
    """The texts under the mask, unescaped, one after the other."""
    return F.array_join(F.transform(loss_mask, lambda m: unescape(F.substr(formatted, m["start"] + 1, m["length"]))), "")


def threads(conversations: DataFrame) -> DataFrame:
    """Plain conversations (``conv_id``, ``turn``, ``role``, ``text``) as trees in which every turn replies to the last.

    Turns that repeat a number are ordered by role and text; null numbers come last.
    """
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_last(), "role", "text")
    number = F.row_number().over(order).cast("long")
    return conversations.select(F.col("conv_id").alias("tree_id"), number.alias("message_id"), "role", "text").select(
        "*", F.when(F.col("message_id") > 1, F.col("message_id") - 1).alias("parent_id"), F.lit(0.0).alias("score"))


def read_back(formatted: DataFrame) -> DataFrame:
    """What the formatted conversations hold, as counts and digests: the proof that nothing was lost."""
    answers = read_answers(F.col("formatted"), F.col("loss_mask"))
    turns = read_turns(F.col("formatted"))
    told = F.array_join(F.transform(turns, lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return formatted.select(
        F.col("tree_id").alias("conv_id"), F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.encode(told, "UTF-8"), 256).alias("turns_sha256"), F.length(answers).cast("long").alias("loss_chars"),
        F.sha2(F.encode(answers, "UTF-8"), 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))
