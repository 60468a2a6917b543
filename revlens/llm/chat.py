"""Format threads of replies as training conversations.

Messages form trees: each answers its parent, and several may answer the
same one. Every root-to-leaf path is a possible conversation. Paths are
followed with self-joins that double their reach each time, so a thread of
a thousand replies takes ten joins, and only ids and scores take part. The
best-scored paths of each tree are then formatted with their texts.

A turn is written as ``<|im_start|>role``, a line break, the text, and
``<|im_end|>`` with a line break. Inside texts ``<|`` becomes ``<\\|`` (and
``<\\|`` becomes ``<\\\\|``, and so on), so no text can open or close a turn
and every text can be read back exactly. Roles are URL-encoded, which leaves
plain names as they are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from revlens.llm.common import staged

TURN_START, TURN_END = "<|im_start|>", "<|im_end|>\n"


def escape(text: Column) -> Column:
    """Make control strings inside a text harmless; ``unescape`` reverses it."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<\\$1|")


def unescape(text: Column) -> Column:
    return F.regexp_replace(text, r"<\\(\\*)\|", r"<$1|")


def thread_turns(conversations: DataFrame) -> DataFrame:
    """Linear conversations as reply trees: each turn answers the one before it.

    Input: ``conv_id``, ``turn``, ``role``, ``text``. Turns are ordered by
    ``turn`` (null first), ties by role and text, so repeated rows become
    turns of their own. Without scores all paths count the same.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    message = F.row_number().over(order).cast("long")
    return conversations.select(
        F.col("conv_id").alias("tree_id"), message.alias("message_id"), "role", "text",
    ).withColumn("parent_id", F.expr("nullif(message_id - 1, 0)")).withColumn("score", F.lit(0.0))


def reply_paths(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """The messages on the best root-to-leaf paths of every tree.

    Input: ``tree_id``, ``message_id`` (unique in its tree), ``parent_id``
    (null for roots) and ``score``. Returns ``tree_id``, ``leaf_id``,
    ``branch`` (1 is the best), ``message_id`` and ``depth`` (1 is the root).
    A path's score is the mean over its messages, null scores counting 0;
    ties go to the smaller leaf id. ``branches=None`` keeps all paths.

    A message whose parent is missing starts a tree of its own. Messages that
    answer each other in a circle have no root and are on no path.
    """
    ids = messages.select("tree_id", "message_id", "parent_id",
                          F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("total"))
    known = ids.select("tree_id", F.col("message_id").alias("parent_id"), F.lit(True).alias("known"))
    step = staged(ids.join(known, ["tree_id", "parent_id"], "left").select(
        "tree_id", "message_id", F.when(F.col("known"), F.col("parent_id")).alias("ancestor"),
        F.lit(1).cast("long").alias("depth"), "total"), "reply-steps")
    largest = step.groupBy("tree_id").count().agg(F.max("count")).first()[0] or 0

    # jumps[i] leads from a message to its ancestor 2**i messages above; messages that have
    # none are done, and know the depth and score of their whole path
    climbing, done, jumps = step.where("ancestor is not null"), step.where("ancestor is null"), []
    for _ in range(int(largest).bit_length()):
        jumps.append(climbing.select("tree_id", "message_id", "ancestor"))
        upper = climbing.unionByName(done).select(
            "tree_id", F.col("message_id").alias("ancestor"), F.col("ancestor").alias("next"),
            F.col("depth").alias("more_depth"), F.col("total").alias("more_total"))
        climbed = staged(climbing.join(upper, ["tree_id", "ancestor"]).select(
            "tree_id", "message_id", F.col("next").alias("ancestor"),
            (F.col("depth") + F.col("more_depth")).alias("depth"),
            (F.col("total") + F.col("more_total")).alias("total")), "reply-steps")
        climbing = climbed.where("ancestor is not null")
        done = done.unionByName(climbed.where("ancestor is null"))

    answered = step.select("tree_id", F.col("ancestor").alias("message_id")).distinct()
    best = Window.partitionBy("tree_id").orderBy((F.col("total") / F.col("depth")).desc(), "message_id")
    leaves = (done.join(answered, ["tree_id", "message_id"], "left_anti")
              .withColumn("branch", F.row_number().over(best)))
    if branches is not None:
        leaves = leaves.where(F.col("branch") <= branches)

    # each jump finds as many messages of a path again as are known, so each is found once
    path = staged(leaves.select("tree_id", F.col("message_id").alias("leaf_id"), "branch",
                                "message_id", "depth"), "reply-paths")
    for i, jump in enumerate(jumps):
        path = path.unionByName(staged(path.join(jump, ["tree_id", "message_id"]).select(
            "tree_id", "leaf_id", "branch", F.col("ancestor").alias("message_id"),
            (F.col("depth") - 2 ** i).alias("depth")), "reply-paths"))
    return path


def format_threads(messages: DataFrame, branches: int | None = 1) -> DataFrame:
    """One row per chosen path: ``tree_id``, ``leaf_id``, ``branch``, ``n_turns``,
    ``formatted`` and ``loss_spans``.

    Takes the columns of ``reply_paths`` with ``role`` and ``text`` (null:
    empty). ``loss_spans`` holds start and end, in code points of
    ``formatted``, of each assistant text; loss is taken there only.
    """
    texts = messages.select("tree_id", "message_id",
                            F.url_encode(F.coalesce("role", F.lit(""))).alias("role"),
                            escape(F.coalesce("text", F.lit(""))).alias("body"))
    head = F.concat(F.lit(TURN_START), F.col("role"), F.lit("\n"))
    length = F.length("body")
    before = (Window.partitionBy("tree_id", "leaf_id").orderBy("depth")
              .rowsBetween(Window.unboundedPreceding, 0))
    turns = (reply_paths(messages, branches).join(texts, ["tree_id", "message_id"])
             .withColumn("turn", F.concat(head, "body", F.lit(TURN_END)))
             .withColumn("end", F.sum(F.length("turn")).over(before) - len(TURN_END)))
    span = F.when(F.col("role") == "assistant",
                  F.struct((F.col("end") - length).alias("start"), F.col("end").alias("end")))
    ordered = F.sort_array(F.collect_list(F.struct("depth", "turn", span.alias("span"))))
    return (turns.groupBy("tree_id", "leaf_id", "branch").agg(ordered.alias("turns"))
            .select("tree_id", "leaf_id", "branch", F.size("turns").cast("long").alias("n_turns"),
                    F.array_join("turns.turn", "").alias("formatted"),
                    F.filter("turns.span", lambda s: s.isNotNull()).alias("loss_spans")))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted conversation: an array of ``role`` and ``text``."""
    closed = F.split(formatted, r"<\|im_end\|>\n")
    turns = F.slice(closed, 1, F.size(closed) - 1)  # nothing follows the last end mark
    return F.transform(turns, lambda t: F.struct(
        F.url_decode(F.regexp_extract(t, r"^<\|im_start\|>([^\n]*)\n", 1)).alias("role"),
        unescape(F.regexp_replace(t, r"^<\|im_start\|>[^\n]*\n", "")).alias("text")))


def read_loss_text(formatted: Column, loss_spans: Column) -> Column:
    """All text under the loss mask, unescaped, with nothing between."""
    return F.array_join(F.transform(loss_spans, lambda s: unescape(
        F.substring(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), "")


def format_conversations(conversations: DataFrame) -> DataFrame:
    """Format each conversation and describe what reads back from the result.

    ``turns_sha256`` digests role and text of every turn, each followed by a
    line break; ``loss_chars`` and ``loss_sha256`` cover the text under the
    loss mask.
    """
    formatted = format_threads(thread_turns(conversations))
    turns = F.transform(read_turns(F.col("formatted")),
                        lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n")))
    return formatted.select(
        F.col("tree_id").alias("conv_id"), "formatted",
        F.size(turns).cast("long").alias("n_turns"),
        F.sha2(F.array_join(turns, ""), 256).alias("turns_sha256"),
        read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss"),
    ).select("conv_id", "n_turns", "turns_sha256", F.length("loss").cast("long").alias("loss_chars"),
             F.sha2("loss", 256).alias("loss_sha256"),
             F.length("formatted").cast("long").alias("formatted_chars"))
