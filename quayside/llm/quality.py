"""Score text quality with a factorisation machine.

Features are the hashed words of a text and a few figures of its structure and
size.  Besides a weight, every feature has a short vector, and each pair of
features adds the product of their vectors to the score.  The sum over all pairs
is half of the squared sum less the sum of squares, so a text is scored in one pass
over its words.

The model is trained in numpy on a bounded sample of labelled documents.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.language_id import bounded_sample, held_out
from quayside.llm.textbytes import any_extra_columns, hash_words, slices, split_words, text_bytes

BUCKETS = 1 << 12
RANK = 6
SAMPLE_DOCUMENTS = 3_000

# lower case, upper case, digits, white space, line breaks, symbols; bytes of other scripts count as lower case
_CLASS = np.zeros(256, np.int64)
_CLASS[65:91], _CLASS[48:58], _CLASS[9:14], _CLASS[32], _CLASS[10] = 1, 2, 3, 3, 4
for _c in (*range(33, 48), *range(58, 65), *range(91, 97), *range(123, 127)):
    _CLASS[_c] = 5
_PUNCTUATION = np.isin(np.arange(256), list(b".,'"))


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashed words of all texts in a row, the number of each text's words, and the
    figures of its structure."""
    data, offsets = text_bytes(texts)
    starts, ends, first = split_words(data, offsets)
    words, count = hash_words(data, starts, ends), np.diff(first)
    n, size = len(texts), np.diff(offsets)
    text = np.repeat(np.arange(n), size)
    kinds = np.bincount(text * 6 + _CLASS[data], minlength=6 * n).reshape(n, 6)
    marks = np.bincount(text, _PUNCTUATION[data], n)
    of = np.repeat(np.arange(n), count)
    again = np.zeros(len(words))
    for back in (1, 2, 3):
        again[back:] += (words[back:] == words[:-back]) & (of[back:] == of[:-back])
    lone = np.bincount(of, ends - starts == 1, n)  # table rules and list marks
    chars, total = np.maximum(size, 1), np.maximum(count, 1)
    figures = np.stack(
        [
            np.log1p(size), np.log1p(count), size / total / 10, kinds[:, 4] / total,
            *(kinds[:, k] / chars for k in (1, 2, 3)), (kinds[:, 5] - marks) / chars, marks / total,
            np.bincount(of, np.minimum(again, 1), n) / total, lone / total,
        ],
        1,
    )
    return (words % np.uint64(BUCKETS)).astype(np.int64), count, figures


def _sums(values: np.ndarray, count: np.ndarray) -> np.ndarray:
    """Sum of each text's rows; texts without words get zeros."""
    out = np.zeros((len(count), values.shape[1]))
    some = count > 0
    if some.any():
        out[some] = np.add.reduceat(values, (np.cumsum(count) - count)[some], axis=0)
    return out


class FactorisationMachine:
    """Weights and vectors of hashed words and of structure figures."""

    def __init__(self, seed: int = 0):
        rng = np.random.default_rng(seed)
        figures = features(pa.array([""]))[2].shape[1]
        # the first column holds the weights, the others the vectors
        self.words = np.concatenate([np.zeros((BUCKETS, 1)), rng.normal(0, 0.05, (BUCKETS, RANK))], 1)
        self.figures = np.concatenate([np.zeros((figures, 1)), rng.normal(0, 0.05, (figures, RANK))], 1)
        self.bias = np.zeros(1)
        self.mean, self.spread = np.zeros(figures), np.ones(figures)
        self.trained = False

    def raw(self, words: np.ndarray, count: np.ndarray, figures: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Log odds, and each text's summed vectors; a word weighs 1 / sqrt(words)."""
        weight = 1 / np.sqrt(np.maximum(count, 1))[:, None]
        held = self.words[words]
        total = _sums(held, count) * weight + figures @ self.figures
        squares = _sums(held[:, 1:] ** 2, count) * weight**2 + figures**2 @ self.figures[:, 1:] ** 2
        return self.bias[0] + total[:, 0] + 0.5 * (total[:, 1:] ** 2 - squares).sum(1), total[:, 1:]

    def scaled(self, figures: np.ndarray) -> np.ndarray:
        return np.clip((figures - self.mean) / self.spread, -4, 4)

    def scores(self, texts: pa.Array) -> np.ndarray:
        words, count, figures = features(texts)
        return 1 / (1 + np.exp(-np.clip(self.raw(words, count, self.scaled(figures))[0], -30, 30)))

    def train(self, texts: pa.Array, label: np.ndarray, steps: int = 150) -> None:
        """Minimise the log loss with a small penalty on the size of all weights, by Adam."""
        self.trained = True
        words, count, figures = features(texts)
        self.mean, self.spread = figures.mean(0), figures.std(0) + 1e-6
        figures = self.scaled(figures)
        weight = 1 / np.sqrt(np.maximum(count, 1))
        text = np.repeat(np.arange(len(count)), count)
        held = [self.words, self.figures, self.bias]
        moments = [(np.zeros_like(w), np.zeros_like(w)) for w in held]
        for step in range(1, steps + 1):
            score, total = self.raw(words, count, figures)
            error = (1 / (1 + np.exp(-np.clip(score, -30, 30))) - label) / len(label)
            pull = (error * weight)[text]
            slope = np.empty_like(self.words)
            slope[:, 0] = np.bincount(words, pull, BUCKETS)
            square = np.bincount(words, pull * weight[text], BUCKETS)
            for k in range(RANK):
                slope[:, k + 1] = np.bincount(words, pull * total[text, k], BUCKETS) - square * self.words[:, k + 1]
            own = np.concatenate(
                [(figures.T @ error)[:, None], figures.T @ (error[:, None] * total) - (figures**2).T @ error[:, None] * self.figures[:, 1:]], 1
            )
            slopes = [slope + 1e-5 * self.words, own + 1e-4 * self.figures, np.array([error.sum()])]
            for w, s, (mean, squared) in zip(held, slopes, moments):
                mean += 0.1 * (s - mean)
                squared += 0.01 * (s * s - squared)
                w -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(squared / (1 - 0.99**step)) + 1e-8)


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> FactorisationMachine:
    """Fit the machine on the texts and ``quality`` labels of at most ``sample`` documents."""
    known = bounded_sample(labels.where("quality is not null").select("doc_id", "quality"), "doc_id", sample)
    known = known.withColumnsRenamed({"doc_id": "_id", "quality": "_quality"})
    rows = docs.select("doc_id", "text").join(F.broadcast(known), F.col("doc_id") == F.col("_id"))  # at most the sample
    rows = rows.orderBy("doc_id").select("text", "_quality").collect()
    machine = FactorisationMachine()
    if rows:
        machine.train(pa.array([r.text or "" for r in rows]), np.array([float(r["_quality"]) for r in rows]))
    return machine


def with_quality(docs: DataFrame, machine: FactorisationMachine, name: str = "score") -> DataFrame:
    """All rows and columns with the probability of good quality, from the text
    alone; a NULL text is scored as an empty one."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = pa.array(machine.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([*part.columns, score], names=[*part.schema.names, name])

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema.fields)
    return docs.mapInArrow(run, f"{fields}, `{name}` double")


@any_extra_columns
def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """The documents that are likelier good than not, with all their columns; all
    documents if no label was there to learn from."""
    machine = train_quality_model(docs, labels.where(~held_out(F.col("doc_id"), 3, 1)))
    if not machine.trained:
        return docs
    return with_quality(docs, machine, "_score").where("_score >= 0.5").drop("_score")


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's quality, learnt from two thirds of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 3, 1)
    scored = with_quality(docs, train_quality_model(docs, labels.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
