"""N-gram Jaccard join by chosen paths.

Documents are sets of five-word runs.  Each set is embedded into 64 MinHash
tokens, of which two sets share, on average, a share equal to their Jaccard
similarity.  A *chosen path* starts at a root and repeatedly picks one or two of
the tokens at random, 1 / threshold on average; the pick depends only on the path,
so similar sets tend to follow the same paths, and unrelated sets soon part.
Sets whose paths end at the same place share a bucket.  Independent runs are
repeated until a pair at the threshold is found with the target probability.

The sets of a small bucket are compared by their tokens, and found pairs are
verified on the exact sets.  Large buckets come from groups of near copies, which
have more pairs than can be written out.  Documents that large buckets connect form
a *crowd*, which is cut into blocks of bounded size.  Every two blocks meet in a task
of their own that compares all exact sets and returns the number of links of each
document, and one link per class instead of all of them.

Equal texts are one member of the join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import any_extra_columns, hash_runs, hash_words, mix, slices, split_words, text_bytes, texts_by_id
from quayside.operators.graph import component_labels
from quayside.operators.relational import per_key_side

SHINGLE = 5
THRESHOLD = 0.8
RECALL = 0.98
TOKENS = 64
DEPTH = 4
SMALL = 32
BLOCK_DOCUMENTS = 512
BLOCK_RUNS = 1 << 20
_COLUMNS = 2048  # of the matrix that compares two blocks, at a time

_ODD = (mix(np.arange(1, TOKENS + 1, dtype=np.uint64)) | np.uint64(1)).tolist()


def runs_needed(threshold: float, recall: float, depth: int = DEPTH) -> int:
    """Runs after which a pair at the threshold shares a path with probability ``recall``."""
    two, share = 1 / threshold - 1, 1.0
    for _ in range(depth):
        one = threshold * share
        share = (1 - two) * one + two * (1 - (1 - one) ** 2)
    return math.ceil(math.log(1 - recall) / math.log(1 - share))


def shingles(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all five-word runs and the number of runs of each text; a shorter
    text counts as one run, a text without words has none."""
    data, offsets = text_bytes(texts)
    starts, ends, first = split_words(data, offsets)
    words, count = hash_words(data, starts, ends), np.diff(first)
    size = np.where(count >= SHINGLE, count - SHINGLE + 1, np.minimum(count, 1))
    value = np.zeros(int(size.sum()), np.uint64)
    at = np.cumsum(size) - size
    text = np.repeat(np.arange(len(size)), size)
    place = first[text] + np.arange(len(text)) - at[text]
    long = count[text] >= SHINGLE
    value[long] = hash_runs(words, SHINGLE)[place[long]]
    for k in np.flatnonzero((count > 0) & (count < SHINGLE)):
        value[at[k]] = hash_runs(words[first[k] : first[k + 1]], int(count[k]))[0]
    return value, size


def minhash(value: np.ndarray, size: np.ndarray) -> np.ndarray:
    """``TOKENS`` MinHash tokens of each non-empty set."""
    at = np.cumsum(size)[:-1]
    at = np.append(0, at)
    tokens = np.empty((len(size), TOKENS), np.uint64)
    for k, odd in enumerate(_ODD):
        tokens[:, k] = np.minimum.reduceat(value * np.uint64(odd), at)
    return mix(tokens)


def paths(tokens: np.ndarray, threshold: float, runs: int) -> tuple[np.ndarray, np.ndarray]:
    """The ends of all chosen paths: (row, path)."""
    row = np.repeat(np.arange(len(tokens)), runs)
    path = mix(np.tile(np.arange(1, runs + 1, dtype=np.uint64), len(tokens)))
    for _ in range(DEPTH):
        pick = mix(path + np.uint64(0x51ED27))
        one = (pick % np.uint64(TOKENS)).astype(np.int64)
        other = (one + 1 + ((pick >> np.uint64(8)) % np.uint64(TOKENS - 1)).astype(np.int64)) % TOKENS
        twice = (pick >> np.uint64(32)) < np.uint64(int((1 / threshold - 1) * 2**32))
        row, token = np.append(row, row[twice]), np.append(one, other[twice])
        path = np.append(path, path[twice])
        path = mix(path ^ mix(tokens[row, token] + token.astype(np.uint64)))
    return row, path


def _sign(threshold: float, runs: int):
    """The size, the paths and one byte of each token of every set that is not empty."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                value, size = shingles(part.column("text"))
                some = size > 0
                if not some.any():
                    continue
                tokens = minhash(value, size[some])
                row, path = paths(tokens, threshold, runs)
                order = np.argsort(row, kind="stable")
                ends = np.searchsorted(row[order], np.arange(len(tokens) + 1)).astype(np.int32)
                sketches = (tokens >> np.uint64(56)).astype(np.uint8)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id").filter(pa.array(some)),
                        pa.array(size[some], pa.int64()),
                        pa.array([s.tobytes() for s in sketches], pa.binary()),
                        pa.ListArray.from_arrays(pa.array(ends), pa.array(path[order].view(np.int64))),
                    ],
                    names=["doc_id", "size", "sketch", "paths"],
                )

    return run


def _meet(threshold: float):
    """Pairs of a small bucket that share enough tokens; rows are sorted by path."""
    least = math.floor((threshold - 3 * math.sqrt(threshold * (1 - threshold) / TOKENS)) * TOKENS)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, ids, sketches = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, TOKENS), np.uint8)
        for batch in batches:
            old = len(path)  # the end of the batch before, whose last bucket may go on
            path = np.append(path, batch.column("path").to_numpy())
            ids = np.append(ids, batch.column("doc_id").to_numpy())
            sketches = np.concatenate([sketches, text_bytes(batch.column("sketch"))[0].reshape(-1, TOKENS)])
            for apart in range(1, SMALL):
                later = np.arange(max(old, apart), len(path))
                later = later[path[later] == path[later - apart]]
                near = later[(sketches[later] == sketches[later - apart]).sum(1) >= least]
                if len(near):
                    one, two = ids[near], ids[near - apart]
                    yield pa.RecordBatch.from_arrays([pa.array(np.minimum(one, two)), pa.array(np.maximum(one, two))], names=["a", "b"])
            path, ids, sketches = path[-SMALL:], ids[-SMALL:], sketches[-SMALL:]

    return run


def shared_runs(value: np.ndarray, size: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of distinct runs that each two sets share, and that each set has."""
    n = len(size)
    row = np.repeat(np.arange(n), size)
    order = np.lexsort((row, value))
    value, row = value[order], row[order]
    new = np.append(True, (value[1:] != value[:-1]) | (row[1:] != row[:-1]))
    value, row = value[new], row[new]
    own = np.bincount(row, minlength=n)
    # runs that the same sets hold are one column with a weight
    start = np.flatnonzero(np.append(True, value[1:] != value[:-1]))
    held = np.diff(np.append(start, len(value)))
    holders = np.add.reduceat(mix((row + 1).astype(np.uint64)), start)
    start, held, holders = start[held > 1], held[held > 1], holders[held > 1]
    _, one, weight = np.unique(holders, return_index=True, return_counts=True)
    start, held = start[one], held[one]
    shared = np.zeros((n, n), np.float32)
    for k in range(0, len(start), _COLUMNS):
        count = held[k : k + _COLUMNS]
        column = np.repeat(np.arange(len(count)), count)
        entry = np.arange(len(column)) + np.repeat(start[k : k + _COLUMNS] - (np.cumsum(count) - count), count)
        matrix = np.zeros((n, len(count)), np.float32)
        matrix[row[entry], column] = 1
        shared += (matrix * weight[k : k + _COLUMNS].astype(np.float32)) @ matrix.T
    np.fill_diagonal(shared, own)
    return shared, own


def _leaders(linked: np.ndarray) -> np.ndarray:
    """For every row the first row that links connect it to."""
    leader = np.full(len(linked), -1)
    for first in range(len(linked)):
        reached = np.array([first]) if leader[first] < 0 else np.zeros(0, np.int64)
        while len(reached):
            leader[reached] = first
            reached = np.flatnonzero(linked[reached].any(0) & (leader < 0))
    return leader


def _compare_blocks(threshold: float):
    """Links between two blocks of a crowd, or within one."""

    def run(table: pa.Table) -> pa.Table:
        batch = table.combine_chunks().to_batches()[0]
        ids, block = batch.column("doc_id").to_numpy(), batch.column("block").to_numpy()
        shared, own = shared_runs(*shingles(batch.column("text")))
        linked = shared / (own[:, None] + own[None, :] - shared) >= threshold - 1e-12
        linked &= ids[:, None] != ids[None, :]
        if block.min() != block.max():
            linked &= block[:, None] != block[None, :]
        elif batch.column("x")[0] != batch.column("y")[0]:
            linked[:] = False  # the other block is empty
        some = linked.any(1)
        return pa.table({"a": ids[some], "b": ids[_leaders(linked)][some], "links": linked.sum(1)[some]})

    return run


def _verify(threshold: float):
    """Keep the pairs whose exact similarity reaches the threshold."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 500):
                part = batch.slice(start, 500)
                sides = []
                for column in ("text_a", "text_b"):
                    value, size = shingles(part.column(column))
                    sides.append(np.split(value, np.cumsum(size)[:-1]))
                near = []
                for one, two in zip(*sides):
                    one, two = np.unique(one), np.unique(two)
                    shared = len(np.intersect1d(one, two, assume_unique=True))
                    total = len(one) + len(two) - shared
                    near.append(shared / total if total else 0.0)
                rows = pa.RecordBatch.from_arrays([part.column("a"), part.column("b"), pa.array(near)], names=["a", "b", "similarity"])
                yield rows.filter(pa.array([n >= threshold - 1e-12 for n in near]))

    return run


def first_copies(docs: DataFrame) -> DataFrame:
    """``(doc_id, first_id)``: the smallest id with an equal text (NULL: empty)."""
    text = F.coalesce("text", F.lit(""))
    keys = docs.where("doc_id is not null").select(
        F.col("doc_id").cast("bigint"), F.xxhash64(text).alias("h1"), F.xxhash64(F.lit(1), text).alias("h2")
    )
    # one row per text, dealt out anew so that a text with very many copies can be split
    first = keys.groupBy("h1", "h2").agg(F.min("doc_id").alias("first_id")).repartition(F.xxhash64("h1", "h2"))
    return keys.join(first, ["h1", "h2"]).select("doc_id", "first_id")


def _pair_links(texts: DataFrame, pairs: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, links)`` of the pairs that reach the threshold, once from each side."""
    with_a = pairs.join(texts, F.col("a") == F.col("doc_id")).select("a", "b", F.col("text").alias("text_a"))
    with_both = with_a.join(texts, F.col("b") == F.col("doc_id")).select("a", "b", "text_a", F.col("text").alias("text_b"))
    found = with_both.mapInArrow(_verify(threshold), "a bigint, b bigint, similarity double")
    sides = F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))))
    return found.select("a", "b").distinct().select(sides.alias("side")).select("side.a", "side.b", F.lit(1).cast("bigint").alias("links"))


def _crowd_links(texts: DataFrame, crowds: DataFrame, signed: DataFrame, threshold: float) -> DataFrame:
    """``(a, b, links)``: how many links a document has to the documents of one block
    of its crowd, and a document of the same class."""
    sized = crowds.join(signed.select("doc_id", "size"), "doc_id")
    blocks = F.ceil(F.greatest(F.count(F.lit(1)) / BLOCK_DOCUMENTS, F.sum("size") / BLOCK_RUNS)).cast("int")
    members = crowds.join(per_key_side(sized.groupBy("crowd").agg(blocks.alias("blocks"))), "crowd").withColumn(
        "block", F.pmod(F.xxhash64("doc_id"), F.col("blocks")).cast("int")
    )
    met = texts.join(members, "doc_id").withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    met = met.select("doc_id", "text", "crowd", "block", F.least("block", "other").alias("x"), F.greatest("block", "other").alias("y"))
    return met.groupBy("crowd", "x", "y").applyInArrow(_compare_blocks(threshold), "a bigint, b bigint, links bigint")


def similarity_links(docs: DataFrame, copies: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``(a, b, links)`` between distinct texts, each named by its first copy: the
    links of ``a`` add up to the number of texts alike to it, and every ``b`` is in
    its class."""
    texts = texts_by_id(docs)
    first = copies.where("doc_id = first_id").select("doc_id")
    signed = texts.mapInArrow(
        _sign(threshold, runs_needed(threshold, recall)), "doc_id bigint, size bigint, sketch binary, paths array<bigint>"
    ).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"]).checkpoint()
    placed = signed.select("doc_id", "sketch", F.explode(F.array_distinct("paths")).alias("path"))
    buckets = placed.groupBy("path").agg(F.count(F.lit(1)).alias("held"), F.min("doc_id").alias("head")).where("held > 1")
    small, large = (per_key_side(buckets.where(f"held {sign} {SMALL}")) for sign in ("<=", ">"))
    crowds = component_labels(
        placed.select("doc_id", "path").join(large, "path").select(F.col("doc_id").alias("a"), F.col("head").alias("b"))
    ).select(F.col("node").alias("doc_id"), F.col("root").alias("crowd")).checkpoint()
    pairs = (
        placed.join(small.select("path"), "path")
        .repartition("path")
        .sortWithinPartitions("path")
        .mapInArrow(_meet(threshold), "a bigint, b bigint")
        .distinct()
    )
    one, two = (crowds.select(F.col("doc_id").alias(c), F.col("crowd").alias(f"crowd_{c}")) for c in "ab")
    apart = pairs.join(one, "a", "left").join(two, "b", "left").where("not crowd_a <=> crowd_b or crowd_a is null").select("a", "b")
    return _pair_links(texts, apart, threshold).unionAll(_crowd_links(texts, crowds, signed, threshold))


def near_duplicate_classes(docs: DataFrame, threshold: float = THRESHOLD, recall: float = RECALL) -> DataFrame:
    """``(doc_id, class_id, n_links)`` for every row with an id.

    A class holds the documents connected by equal texts or by links; its id is its
    smallest ``doc_id``.  ``n_links`` counts the links of a document's text to other
    texts.  NULL counts as an empty text, and texts without words are alike only if
    they are equal.  Ids are expected to be unique; rows that share one are compared
    as one document.
    """
    copies = first_copies(docs)
    links = similarity_links(docs, copies, threshold, recall).checkpoint()
    labels = component_labels(links.select("a", "b"))
    linked = (
        links.groupBy(F.col("a").alias("first_id")).agg(F.sum("links").alias("n_links"))
        .join(labels.withColumnRenamed("node", "first_id"), "first_id")
        .repartition(F.xxhash64("first_id"))
    )
    return copies.join(linked, "first_id", "left").select(
        "doc_id", F.coalesce("root", "first_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links")
    )


@any_extra_columns
def keep_one_of_each(docs: DataFrame) -> DataFrame:
    """The documents without those that a document of smaller id in their class
    makes redundant; all columns stay."""
    extra = near_duplicate_classes(docs).where("doc_id <> class_id").select(F.col("doc_id").alias("_extra")).distinct()
    return docs.join(extra, docs["doc_id"] == extra["_extra"], "left_anti")


def near_duplicate_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's class of near duplicates."""
    return near_duplicate_classes(spark.read.parquet(f"{sf_dir}/documents.parquet"))
