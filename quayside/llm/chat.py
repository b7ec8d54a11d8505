"""Format reply trees as chat text, one conversation per chosen path.

Messages form trees: each names the message it replies to.  Every leaf ends one
root-to-leaf path.  Paths are walked by pointer doubling: each self-join doubles
the distance that a message knows, so a thread of a thousand replies takes ten
joins.  Branches are ranked by the mean score of their messages, and the best ones
become conversations.

Every turn is written as ``[role]text</s>``.  Backslashes, brackets and ``<`` inside
roles and texts are replaced by two-character codes, so a text cannot contain
anything that looks like a mark, and :func:`read_turns` restores it exactly.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.operators.relational import per_key_side
from quayside.session import shared_dir

END = "</s>"
# the backslash comes first when writing and last when reading
CODES = {"\\": "\\-", "<": "\\l", "[": "\\b", "]": "\\e"}


def escape(text: Column) -> Column:
    for char, code in CODES.items():
        text = F.replace(text, F.lit(char), F.lit(code))
    return text


def unescape(text: Column) -> Column:
    for char, code in reversed(CODES.items()):
        text = F.replace(text, F.lit(code), F.lit(char))
    return text


def chosen_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, path, rank, depth, node)``: the messages on the best ``branches``
    paths of every tree, ``path`` being the leaf's node and ``depth`` 0 at the leaf.

    ``messages`` has ``tree``, ``node``, ``parent`` (NULL or unknown: a root) and
    ``score`` (NULL: 0).  Ties go to the smaller leaf.  Of repeated nodes the row with the
    greatest parent, then score, counts.  Messages that answer each other in a circle
    have no root, so the smallest node of the circle becomes one.
    """
    shared_dir(messages.sparkSession)
    nodes = (
        messages.groupBy("tree", "node").agg(F.max(F.struct("parent", F.coalesce(F.col("score").cast("double"), F.lit(0.0)).alias("score"))).alias("_own"))
        .select("tree", "node", "_own.*")
    )
    return _walk(nodes, branches)


def _circle_roots(jump: DataFrame, steps: int) -> DataFrame:
    """The smallest node of every reply circle, among rows ``(tree, node, up)`` that all
    lead into one; ``2 ** steps`` is at least the number of nodes in a tree."""
    reach = jump.select("tree", "node", "up", F.col("up").alias("least"))
    for _ in range(steps):
        far = reach.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("least").alias("beyond"))
        reach = reach.join(far, ["tree", "up"]).select("tree", "node", F.col("top").alias("up"), F.least("least", "beyond").alias("least")).checkpoint()
    return reach.where("node = least").select("tree", "node")


def _walk(nodes: DataFrame, branches: int) -> DataFrame:
    known = nodes.select("tree", F.col("node").alias("parent"), F.lit(True).alias("known"))
    trees = per_key_side(nodes.groupBy("tree").agg(F.count(F.lit(1)).alias("messages")))
    up = F.when(F.col("known"), F.col("parent")).alias("up")
    jump = (
        nodes.join(known, ["tree", "parent"], "left").join(trees, "tree")
        .select("tree", "node", up, F.col("score").alias("total"), F.lit(1).alias("size"), "messages")
        .checkpoint()
    )
    leaves = jump.select("tree", "node").join(
        jump.select("tree", F.col("up").alias("node")).where("node is not null"), ["tree", "node"], "left_anti"
    )
    # after k rounds a message knows 2^k steps, so trees of that size are done and stay behind
    jumps = [jump]
    longest = jump.agg(F.max("messages")).first()[0] or 0
    while 2 ** (len(jumps) - 1) < longest:
        climbing = jumps[-1].where(F.col("messages") > 2 ** (len(jumps) - 1))
        far = climbing.select("tree", F.col("node").alias("up"), F.col("up").alias("top"), F.col("total").alias("more"), F.col("size").alias("hops"))
        jumps.append(
            climbing.join(far, ["tree", "up"], "left")
            .select(
                "tree", "node", F.col("top").alias("up"),
                (F.col("total") + F.coalesce("more", F.lit(0.0))).alias("total"),
                (F.col("size") + F.coalesce("hops", F.lit(0))).alias("size"), "messages",
            )
            .checkpoint()
        )
    done = jumps[-1]
    for k, settled in enumerate(jumps[:-1]):
        done = done.unionAll(settled.where(F.col("messages") <= 2**k))
    endless = done.where("up is not null").select("tree", "node")
    if not endless.isEmpty():  # still on the way: in a circle, or below one
        roots = _circle_roots(jump.join(endless, ["tree", "node"], "left_semi"), len(jumps))
        cut = nodes.join(roots.withColumn("root", F.lit(True)), ["tree", "node"], "left")
        return _walk(cut.select("tree", "node", F.when(F.col("root").isNull(), F.col("parent")).alias("parent"), "score").checkpoint(), branches)
    best = Window.partitionBy("tree").orderBy(F.desc(F.col("total") / F.col("size")), "node")
    steps = (
        leaves.join(done, ["tree", "node"])
        .select("tree", "node", F.row_number().over(best).alias("rank"))
        .where(F.col("rank") <= branches)
        .select("tree", F.col("node").alias("path"), "rank", F.lit(0).alias("depth"), "node")
    )
    for k in reversed(range(len(jumps) - 1)):
        up = jumps[k].where("up is not null").select("tree", "node", "up")
        above = steps.join(up, ["tree", "node"]).select("tree", "path", "rank", (F.col("depth") + 2**k).alias("depth"), F.col("up").alias("node"))
        steps = steps.unionAll(above).checkpoint()
    return steps


def format_paths(messages: DataFrame, branches: int = 1) -> DataFrame:
    """``(tree, path, rank, formatted, loss_spans)``: chat text of the chosen paths.

    ``loss_spans`` are the code-point ranges (end exclusive) of the assistant's
    texts, which a model learns to write.  NULL roles and texts are empty.  Of repeated
    nodes the greatest role and text are taken.
    """
    paths = chosen_paths(messages, branches)
    role, text = (escape(F.coalesce(F.col(c), F.lit(""))) for c in ("role", "text"))
    told = messages.groupBy("tree", "node").agg(F.max(F.struct("role", "text")).alias("_own")).select("tree", "node", "_own.*")
    turns = told.select("tree", "node", F.concat(F.lit("["), role, F.lit("]")).alias("head"), text.alias("body"), F.col("role").eqNullSafe("assistant").alias("learned"))
    order = Window.partitionBy("tree", "path").orderBy(F.desc("depth"))
    piece = F.length("head") + F.length("body") + len(END)
    placed = paths.join(turns, ["tree", "node"]).withColumn("stop", F.sum(piece).over(order) - len(END))
    span = F.when(F.col("learned"), F.struct((F.col("stop") - F.length("body")).alias("start"), F.col("stop").alias("end")))
    return (
        placed.groupBy("tree", "path", "rank")
        .agg(
            F.sort_array(F.collect_list(F.struct("stop", F.concat("head", "body", F.lit(END)).alias("turn")))).alias("turns"),
            F.sort_array(F.collect_list(span)).alias("loss_spans"),
        )
        .select("tree", "path", "rank", F.array_join("turns.turn", "").alias("formatted"), "loss_spans")
    )


def read_turns(formatted: Column) -> Column:
    """The ``(role, text)`` turns of a formatted conversation."""
    pieces = F.split(formatted, END, -1)
    return F.transform(
        F.slice(pieces, F.lit(1), F.size(pieces) - 1),
        lambda turn: F.struct(
            unescape(F.substring_index(F.substring(turn, 2, 2**31 - 1), "]", 1)).alias("role"),
            unescape(F.substring_index(turn, "]", -1)).alias("text"),
        ),
    )


def read_loss_text(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, in order."""
    return F.array_join(
        F.transform(spans, lambda s: unescape(F.substr(formatted, s["start"].cast("int") + 1, (s["end"] - s["start"]).cast("int")))), ""
    )


def replies_in_order(conversations: DataFrame) -> DataFrame:
    """Messages of plain conversations, each a reply to the turn before.

    ``conversations`` has ``conv_id``, ``turn``, ``role`` and ``text``.  Equal turns
    follow each other by role and text, NULL first.
    """
    order = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    numbered = conversations.select(F.col("conv_id").alias("tree"), F.row_number().over(order).alias("node"), "role", "text")
    return numbered.withColumns({"parent": F.col("node") - 1, "score": F.lit(1.0)})
