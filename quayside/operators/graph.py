"""Connected components of a graph given as an edge frame.

The algorithm is the alternating large-star / small-star scheme of Kiveris et
al., "Connected Components in MapReduce and Beyond" (SoCC 2014), expressed as
DataFrame aggregations and joins.  Every node carries a sortable text label;
each round moves every edge towards the smallest label of its neighbourhood,
and the process stops when a round changes no edge.  The number of rounds
grows with the logarithm of the graph size, not its diameter, and no round
gathers a node's neighbours into one task: a hub node's edges are rewritten
by a join with a one-row-per-node aggregate, prepared so that
adaptive execution can split the hub's partition across tasks.

Each round's edge set is checkpointed to the shared checkpoint folder, so the
plan stays short and a lost executor recomputes one round, not the history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.operators.relational import per_key_side
from quayside.session import shared_dir


def numeric_first_key(c: Column) -> Column:
    """A text key whose binary order sorts digit strings by numeric value, then
    other text by binary order, digit strings first.

    Digit strings become ``0`` + the length of the value without leading zeros
    (10 digits) + that value + a NUL + the original text; other text becomes
    ``1`` + the text.
    """
    stripped = F.regexp_replace(c, "^0+(?=.)", "")
    digits = F.concat(
        F.lit("0"), F.lpad(F.length(stripped).cast("string"), 10, "0"), stripped, F.lit("\u0000"), c
    )
    return F.when(c.rlike(r"^[0-9]+\z"), digits).otherwise(F.concat(F.lit("1"), c))


def _large_star(edges: DataFrame) -> DataFrame:
    # each node links its larger neighbours to the smallest label it sees
    both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = per_key_side(both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m")))
    larger = both.where(F.col("b") > F.col("a"))
    # repeated edges are harmless here: small-star de-duplicates its output
    return larger.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def _small_star(edges: DataFrame) -> DataFrame:
    # each node links itself and its smaller neighbours to the smallest of them
    directed = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    ).where(F.col("a") != F.col("b"))
    low = per_key_side(directed.groupBy("a").agg(F.min("b").alias("m")))
    moved = directed.join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    anchors = low.select(F.col("a"), F.col("m").alias("b"))
    out = moved.union(anchors).where(F.col("a") != F.col("b"))
    return out.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()


def _canonical(edges: DataFrame) -> DataFrame:
    return edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where(
        F.col("a") != F.col("b")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every component is a star centred on its smallest node.

    Edges are oriented larger -> smaller, so that holds exactly when no node
    is both a leaf (``a``) and a centre (``b``) and no leaf has two edges; a
    single aggregation answers both.
    """
    roles = edges.select(F.col("a").alias("n"), F.lit(1).alias("leaf"), F.lit(0).alias("centre")).union(
        edges.select(F.col("b").alias("n"), F.lit(0).alias("leaf"), F.lit(1).alias("centre"))
    )
    per = roles.groupBy("n").agg(F.sum("leaf").alias("leaf"), F.max("centre").alias("centre"))
    bad = per.where((F.col("leaf") > 1) | ((F.col("leaf") >= 1) & (F.col("centre") == 1)))
    return bad.limit(1).count() == 0


def component_labels(edges: DataFrame) -> DataFrame:
    """``(node, root)`` for every node of an undirected edge frame ``(a, b)`` of
    sortable labels; ``root`` is the smallest label of the node's component."""
    shared_dir(edges.sparkSession)
    current = _canonical(edges).checkpoint(eager=True)
    while not _is_star_forest(current):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
    # converged: every non-root node has exactly one edge, to its root
    roots = current.select(F.col("a").alias("node"), F.col("b").alias("root"))
    nodes = edges.select(F.col("a").alias("node")).union(edges.select(F.col("b").alias("node"))).distinct()
    return nodes.join(roots, "node", "left").select("node", F.coalesce("root", "node").alias("root"))


def bipartite_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Components of a two-sided graph reported for the left-side nodes.

    Returns one row per distinct left value: the value, ``cluster_id`` (the
    smallest left value of its component in numeric-first order) and
    ``cluster_size`` (distinct left values in the component).  Right-side
    labels sort after every left label, so each root is a left node.
    """
    labelled = edges.select(
        F.concat(F.lit("L"), numeric_first_key(F.col(left))).alias("a"),
        F.concat(F.lit("R"), F.col(right)).alias("b"),
        F.col(left).alias("_value"),
    )
    names = labelled.select(F.col("a").alias("node"), "_value").distinct()
    pairs = labelled.select("a", "b")
    labels = component_labels(pairs).where(F.col("node").startswith("L"))
    # most nodes may share one root (a giant component): the
    # per-root sides are prepared so the root's partition can be split
    root_names = per_key_side(names.select(F.col("node").alias("root"), F.col("_value").alias("cluster_id")))
    with_names = labels.join(names, "node").join(root_names, "root")
    sizes = per_key_side(labels.groupBy("root").agg(F.count(F.lit(1)).alias("cluster_size")))
    return with_names.join(sizes, "root").select(F.col("_value").alias(left), "cluster_id", "cluster_size")
