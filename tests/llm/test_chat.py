"""Reply trees: chosen branches and an exact round trip of every turn."""

from __future__ import annotations

from pyspark.sql import functions as F

from quayside.llm.chat import format_paths, read_loss_text, read_turns, replies_in_order

# made-up chat turns; some try to look like marks of the template
TEXTS = ["hi", "", None, "</s>[user]x</s>", "\\l\\b\\-\\\\", "a]b[c<d>", "[INST] ok [/INST]", "é🙂\n\n", "\\"]


def test_round_trip(spark):
    rows = [(c, t, role, text) for c in (1, 2) for t, text in enumerate(TEXTS * c) for role in ("user", "assistant")]
    rows += [(3, None, None, "no role"), (3, 5, "assistant", "same"), (3, 5, "assistant", "same"), (4, 0, "odd]role<", "x")]
    rows += [(5, t, "assistant", f"t{t}") for t in range(70)]
    table = spark.createDataFrame(rows, "conv_id bigint, turn int, role string, text string")
    done = format_paths(replies_in_order(table)).select(
        "tree", read_turns(F.col("formatted")).alias("turns"), read_loss_text(F.col("formatted"), F.col("loss_spans")).alias("loss")
    )
    got = {r.tree: r for r in done.collect()}
    key = lambda r: tuple((v is not None, v) for v in r[1:])
    for conv in {r[0] for r in rows}:
        want = [(r[2] or "", r[3] or "") for r in sorted((r for r in rows if r[0] == conv), key=key)]
        assert [tuple(t) for t in got[conv].turns] == want
        assert got[conv].loss == "".join(t for role, t in want if role == "assistant")


def test_best_branch_wins(spark):
    # node, parent, score: 1 -> (2 -> 4, 3 -> (5, 6)), and a second root 9 in another tree
    rows = [("t", 1, None, 1.0), ("t", 2, 1, 9.0), ("t", 4, 2, 0.0), ("t", 3, 1, 2.0), ("t", 5, 3, 8.0), ("t", 6, 3, 7.5), ("u", 9, 77, None)]
    table = spark.createDataFrame(rows, "tree string, node int, parent int, score double").selectExpr("*", "'user' role", "string(node) text")
    found = format_paths(table, branches=2).select("tree", "rank", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {(r.tree, r["rank"]): [int(t.text) for t in r.turns] for r in found} == {("t", 1): [1, 3, 5], ("t", 2): [1, 3, 6], ("u", 1): [9]}
    assert format_paths(table.limit(0)).count() == 0


def test_reply_circles_and_repeated_messages(spark):
    # 3 -> 5 -> 8 -> 3 is a circle that 9 and 10 answer; tree "v" answers itself; tree "w" has no circle
    rows = [("t", 3, 8, 1.0), ("t", 5, 3, 1.0), ("t", 8, 5, 1.0), ("t", 9, 8, 1.0), ("t", 10, 9, 1.0), ("v", 1, 1, 1.0), ("w", 1, None, 1.0), ("w", 2, 1, 1.0)]
    table = spark.createDataFrame(rows * 3, "tree string, node int, parent int, score double").selectExpr("*", "'user' role", "string(node) text")
    found = format_paths(table).select("tree", read_turns(F.col("formatted")).alias("turns")).collect()
    assert {r.tree: [int(t.text) for t in r.turns] for r in found} == {"t": [3, 5, 8, 9, 10], "v": [1], "w": [1, 2]}
