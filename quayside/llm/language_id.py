"""Identify languages with a small convolutional network over bytes.

A text is read as windows of 256 bytes, all of them.  Filters of two, three and
four bytes slide over each window, max pooling keeps the strongest answer of each
filter, and a softmax layer turns the answers into language probabilities.  A
text's probabilities are the mean over its windows.

The first layer works on single bytes, so a filter is a table with one weight per
place and byte, and a convolution is a sum of table lookups.  The network is
trained in numpy on a bounded sample of labelled texts and travels to the tasks,
where Arrow batches of texts are scored.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import slices, text_bytes

WINDOW = 256
WIDTHS = (2, 3, 4)
FILTERS = 12
SAMPLE_TEXTS = 2_000
SAMPLE_WINDOWS = 6  # of each sampled text
UNKNOWN = "und"

_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32


def windows(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All texts cut into windows, the last of each filled up with zeros, and the
    number of windows of each text."""
    size = np.diff(offsets)
    count = -(-size // WINDOW)
    text = np.repeat(np.arange(len(size)), count)
    start = (np.arange(len(text)) - (np.cumsum(count) - count)[text]) * WINDOW
    at = start[:, None] + np.arange(WINDOW)
    inside = at < size[text][:, None]
    held = np.append(_LOWER[data], np.uint8(0))
    return held[np.where(inside, offsets[text][:, None] + at, len(data))], count


class ByteNetwork:
    """Filters, max pooling and softmax over byte windows."""

    def __init__(self, classes: list[str], seed: int = 0):
        rng = np.random.default_rng(seed)
        self.classes = classes
        self.tables = [rng.normal(0, 0.3, (w, 256, FILTERS)).astype(np.float32) for w in WIDTHS]
        self.out = rng.normal(0, 0.1, (len(WIDTHS) * FILTERS, len(classes))).astype(np.float32)
        self.bias = np.zeros(len(classes), np.float32)

    def pooled(self, cut: np.ndarray, places: bool = False) -> tuple[np.ndarray, list[np.ndarray]]:
        """Strongest answer of each filter, and where it was given if asked for."""
        best, where = [], []
        for width, table in zip(WIDTHS, self.tables):
            span = cut.shape[1] - width + 1
            answer = table[0][cut[:, :span]]
            for k in range(1, width):
                answer += table[k][cut[:, k : k + span]]
            best.append(answer.max(1))
            if places:
                where.append(answer.argmax(1))
        return np.maximum(np.concatenate(best, 1), 0), where

    def probabilities(self, cut: np.ndarray) -> np.ndarray:
        score = self.pooled(cut)[0] @ self.out + self.bias
        score = np.exp(score - score.max(1, keepdims=True))
        return score / score.sum(1, keepdims=True)

    def train(self, cut: np.ndarray, label: np.ndarray, epochs: int = 12, batch: int = 64, seed: int = 0) -> None:
        """Minimise cross entropy by Adam."""
        rng = np.random.default_rng(seed)
        weights = [*self.tables, self.out, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in weights]
        step = 0
        for _ in range(epochs):
            order = rng.permutation(len(cut))
            for start in range(0, len(order), batch):
                rows = order[start : start + batch]
                x, hidden = cut[rows], None
                hidden, where = self.pooled(x, places=True)
                score = hidden @ self.out + self.bias
                score = np.exp(score - score.max(1, keepdims=True))
                error = score / score.sum(1, keepdims=True)
                error[np.arange(len(rows)), label[rows]] -= 1
                error /= len(rows)
                back = (error @ self.out.T) * (hidden > 0)
                slopes = []
                for i, (width, table) in enumerate(zip(WIDTHS, self.tables)):
                    slope = np.zeros_like(table)
                    part = back[:, i * FILTERS : (i + 1) * FILTERS]
                    for k in range(width):
                        byte = np.take_along_axis(x, where[i] + k, 1)
                        np.add.at(slope[k], (byte, np.arange(FILTERS)[None, :]), part)
                    slopes.append(slope)
                slopes += [hidden.T @ error, error.sum(0)]
                step += 1
                for weight, slope, (mean, square) in zip(weights, slopes, moments):
                    mean += 0.1 * (slope - mean)
                    square += 0.001 * (slope * slope - square)
                    weight -= 0.01 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-7)


def bounded_sample(rows: DataFrame, key: str, size: int) -> DataFrame:
    """At most about ``size`` rows, chosen by a hash of the key."""
    order = F.xxhash64(key)
    last = rows.select(order.alias("h")).orderBy("h").limit(size).agg(F.max("h")).first()[0]
    return rows.where(order <= F.lit(last))


def train_language_model(labelled: DataFrame, sample: int = SAMPLE_TEXTS) -> ByteNetwork:
    """Fit the network on ``text`` and ``lang`` of at most ``sample`` rows."""
    held = labelled.where("text is not null and lang is not null").select("doc_id", "text", "lang")
    rows = bounded_sample(held, "doc_id", sample).select("text", "lang", "doc_id").orderBy("doc_id").collect()
    classes = sorted({r.lang for r in rows})
    network = ByteNetwork(classes)
    cut, label = [], []
    rng = np.random.default_rng(0)
    for row in rows:
        own, _ = windows(*text_bytes(pa.array([row.text])))
        cut.append(own[np.sort(rng.permutation(len(own))[:SAMPLE_WINDOWS])])
        label += [classes.index(row.lang)] * len(cut[-1])
    if len(classes) > 1:
        network.train(np.concatenate(cut), np.array(label))
    return network


def _score(network: ByteNetwork):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                cut, count = windows(*text_bytes(part.column("text")))
                total = np.zeros((len(count), len(network.classes)))
                text = np.repeat(np.arange(len(count)), count)
                for start in range(0, len(cut), 512):
                    np.add.at(total, text[start : start + 512], network.probabilities(cut[start : start + 512]))
                mean = total / np.maximum(count, 1)[:, None]
                known = part.column("has_letter").to_numpy(zero_copy_only=False) & (count > 0)
                best = mean.argmax(1)
                yield pa.RecordBatch.from_arrays(
                    [
                        part.column("doc_id"),
                        pa.array([network.classes[b] if k else UNKNOWN for b, k in zip(best, known)], pa.string()),
                        pa.array(np.where(known, np.minimum(mean[np.arange(len(best)), best], 1.0), 0.0)),
                    ],
                    names=["doc_id", "lang_pred", "score"],
                )

    return run


def predict_languages(docs: DataFrame, network: ByteNetwork) -> DataFrame:
    """``(doc_id, lang_pred, score)`` for every row, from its text alone.

    A text that is NULL or has no letter is ``und`` with score 0.  A model that has
    learnt no language calls every text ``und``.
    """
    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) if network.classes else F.lit(False)
    rows = docs.select("doc_id", "text", letter.alias("has_letter"))
    if not network.classes:
        return rows.select("doc_id", F.lit(UNKNOWN).alias("lang_pred"), F.lit(0.0).alias("score"))
    return rows.mapInArrow(_score(network), "doc_id bigint, lang_pred string, score double")


def held_out(doc_id: Column, parts: int, part: int) -> Column:
    """True for the rows of one fold, by CRC-32 of the id as text."""
    return F.crc32(doc_id.cast("string").cast("binary")) % parts == part


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's language, learnt from three quarters of the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    apart = held_out(F.col("doc_id"), 4, 2)
    found = predict_languages(docs, train_language_model(docs.where(~apart)))
    return found.select("doc_id", apart.alias("held_out"), "lang_pred", "score")
