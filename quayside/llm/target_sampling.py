"""Draw documents so that they resemble a target collection.

Every text becomes its words, joined by single spaces.  One overlapped regular
expression then finds, at each word, the span of that word and of the pair it starts.
Both are counted by CRC-32 in a fixed number of buckets.  A bucket's gain is the log of how
much more often the target has it than the documents have; a document weighs the mean
gain of its features.  Gumbel noise made from the document's id turns "the highest
scores" into a draw without replacement in proportion to the weights, which repeats
exactly.

Texts are scanned once.  Their buckets, two bytes for each feature, are written to the
shared checkpoint folder and read back for counting and for weighing.
"""

from __future__ import annotations

import math
import re
import zlib
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.llm.textbytes import slices
from quayside.session import run_folder

BUCKETS = 10_000
SHARE = 25  # per cent of the documents that are long enough
MIN_WORDS = 20
SEED = 7

# lower-case letters, digits and all bytes of other scripts stay, the rest separates words
_WORDS = bytearray(b" " * 256)
for _c in (*range(0x30, 0x3A), *range(0x61, 0x7B), *range(0x80, 0x100)):
    _WORDS[_c] = _c
_WORDS[0x41:0x5B] = _WORDS[0x61:0x7B]
_SPACES = re.compile(rb" +")
_SPANS = regex.compile(rb"(?<![^ ])([^ ]+)(?: [^ ]+)?(?![^ ])")


def feature_buckets(text: str) -> array:
    """The buckets of all words and pairs of neighbouring words, in order."""
    crc, found = zlib.crc32, array("H")
    plain = _SPACES.sub(b" ", text.encode().translate(_WORDS))
    for span in _SPANS.finditer(plain, overlapped=True):
        word, run = span[1], span[0]
        code = crc(word)
        found.append(code % BUCKETS)
        if len(run) > len(word):  # the checksum goes on from the word's
            found.append(crc(run[len(word) :], code) % BUCKETS)
    return found


def with_buckets(docs: DataFrame) -> DataFrame:
    """``(doc_id, features)`` for every row: bucket numbers as two bytes each, none for a
    NULL text."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                features = [feature_buckets(t or "").tobytes() for t in part.column("text").to_pylist()]
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), pa.array(features, pa.binary())], names=["doc_id", "features"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, features binary")


def _numbers(features: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """All bucket numbers of a batch in a row, and how many each document has."""
    raw = b"".join(features.to_pylist())
    return np.frombuffer(raw, np.uint16), np.array([len(f) // 2 for f in features.to_pylist()], np.int64)


def bucket_counts(features: DataFrame) -> np.ndarray:
    """How many features of all rows fall into each bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for part in slices(batch, "features"):
                total += np.bincount(_numbers(part.column("features"))[0], minlength=BUCKETS)
        held = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(total[held])], names=["bucket", "n"])

    counts = np.zeros(BUCKETS, np.int64)
    for row in features.select("features").mapInArrow(run, "bucket bigint, n bigint").groupBy("bucket").agg(F.sum("n").alias("n")).collect():
        counts[row.bucket] = row.n
    return counts


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's smoothed shares, rounded down."""
    all_documents, all_target = float(documents.sum() + BUCKETS), float(target.sum() + BUCKETS)
    return np.array(
        [
            math.floor(1000 * math.log((t + 1) * all_documents / ((s + 1) * all_target)))
            for s, t in zip(documents.tolist(), target.tolist())
        ],
        np.int64,
    )


def with_weight(features: DataFrame, gains: np.ndarray) -> DataFrame:
    """``(doc_id, n_features, weight)``: the mean gain of a document's features, rounded
    down; 0 without features."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, "features"):
                numbers, count = _numbers(part.column("features"))
                sums = np.concatenate([[0], np.cumsum(gains[numbers])])
                ends = np.cumsum(count)
                weight = (sums[ends] - sums[ends - count]) // np.maximum(count, 1)
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(count), pa.array(weight)], names=["doc_id", "n_features", "weight"]
                )

    return features.mapInArrow(run, "doc_id bigint, n_features bigint, weight bigint")


def gumbel_noise(doc_id: Column, seed: int = SEED) -> Column:
    """Thousandths of a standard Gumbel value that depends on the id alone, rounded down."""
    digits = F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), doc_id.cast("string")), 256), 1, 8)
    even = (F.conv(digits, 16, 10).cast("double") + 0.5) / F.lit(4294967296.0)
    return F.floor(F.lit(-1000.0) * F.log(-F.log(even)))


def ranked(scored: DataFrame, share: int = SHARE) -> DataFrame:
    """Number the highest scores among documents of ``MIN_WORDS`` words or more, until
    ``share`` per cent of these are drawn; ``rank`` is NULL for all others.

    Scores are whole numbers from a narrow range, so a table of how many documents have
    each score is small.  It says where every score's numbers begin, and documents are
    sorted among equal scores only.
    """
    eligible = (F.col("n_features") >= 2 * MIN_WORDS - 1) & F.col("score").isNotNull()
    above = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    places = (
        scored.where(eligible).groupBy("score").agg(F.count(F.lit(1)).alias("_n"))
        .select(
            F.col("score").alias("_score"), F.coalesce(F.sum("_n").over(above), F.lit(0)).alias("_above"),
            F.floor(F.sum("_n").over(Window.partitionBy()) * share / 100).alias("_drawn"),
        )
    )
    placed = scored.where(eligible).join(F.broadcast(places), F.col("score") == F.col("_score"))
    tied = Window.partitionBy("score").orderBy("doc_id")
    rank = F.col("_above") + F.row_number().over(tied)
    numbered = placed.select(*scored.columns, F.when(rank <= F.col("_drawn"), rank).cast("bigint").alias("rank"))
    return numbered.unionByName(scored.where(~eligible).withColumn("rank", F.lit(None).cast("bigint")))


def draw_like_target(docs: DataFrame, target: DataFrame, share: int = SHARE, seed: int = SEED) -> DataFrame:
    """``(doc_id, n_features, weight, score, rank)`` for every document; those with a
    ``rank`` are drawn, 1 first.

    ``target`` has a column ``text``.  Ties go to the smaller id.  A document without id has
    no score and is never drawn; repeated rows are documents of their own.  Other columns are
    ignored.
    """
    folder = run_folder(docs.sparkSession, "target-sampling")
    with_buckets(docs).write.parquet(folder)
    features = docs.sparkSession.read.parquet(folder)
    wanted = with_buckets(target.select(F.lit(0).alias("doc_id"), "text"))
    gains = bucket_gains(bucket_counts(features), bucket_counts(wanted))
    return ranked(with_weight(features, gains).withColumn("score", F.col("weight") + gumbel_noise(F.col("doc_id"), seed)), share)


def benchmark_like_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Draw a quarter of the documents so that they resemble the benchmark."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    return draw_like_target(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
