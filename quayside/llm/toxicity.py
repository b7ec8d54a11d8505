"""Score the toxicity of texts with a factorisation machine over hashed terms.

Terms are words, without case and punctuation, and the first letters of words, which
inflected forms share.  Besides a weight, every term has a short vector, and each
pair of terms in a text adds the product of their vectors to the score.  An insult
and the mention of a group, each of them harmless alone, can so count as toxic
together.  The sum over all pairs is half of the squared sum less the sum of squares,
so the time to score a text grows with its length only.

The model is trained in numpy on a bounded sample of labelled documents, half of them
toxic as far as there are enough.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.language_id import bounded_sample, held_out
from quayside.llm.textbytes import mix, slices, split_words, text_bytes

BUCKETS = 1 << 18
STARTS = (4, 6, 8)  # letters of a word's beginning, in bytes
TERMS = 2_000
RANK = 4
SAMPLE_DOCUMENTS = 6_000

_PLACES = 32
_TABLE = mix(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * np.uint64(0xD6E8FEB86659FD93))
# letters and digits of any script stay, everything else parts words
_LETTERS = np.full(256, 32, np.uint8)
for _c in (*range(48, 58), *range(97, 123), *range(128, 256)):
    _LETTERS[_c] = _c


def hashed_terms(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bucket of every term, the text it stands in, and each text's number of words."""
    data, offsets = text_bytes(pc.utf8_lower(texts))
    data = _LETTERS[data]
    starts, ends, first = split_words(data, offsets)
    size = ends - starts
    begun = np.cumsum(size) - size
    place = np.arange(int(size.sum())) - np.repeat(begun, size)
    sums = np.zeros(len(place) + 1, np.uint64)
    np.cumsum(_TABLE[np.minimum(place, _PLACES - 1) * 256 + data[place + np.repeat(starts, size)]], out=sums[1:])
    count = np.diff(first)
    text = np.repeat(np.arange(len(count)), count)
    terms, of = [sums[begun + size] - sums[begun]], [text]
    for n in STARTS:
        long = size > n
        terms.append(sums[begun[long] + n] - sums[begun[long]] + np.uint64(n))
        of.append(text[long])
    return (mix(np.concatenate(terms)) % np.uint64(BUCKETS)).astype(np.int64), np.concatenate(of), count

def _per_text(text: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Each text's different terms and how often it has them."""
    pair, count = np.unique(text * BUCKETS + bucket, return_counts=True)
    return pair // BUCKETS, pair % BUCKETS, count


def _share(count: np.ndarray, words: np.ndarray) -> np.ndarray:
    """A term's value: its occurrences per hundred words, at most three."""
    return np.minimum(count * 100 / np.maximum(words, 1), 3)


class TermMachine:
    """Weights and vectors of the hashed terms that tell toxic from clean texts best.

    An untrained machine calls every text clean, with score 0.
    """

    def __init__(self):
        self.slot = np.full(BUCKETS, -1, np.int16)  # place of a bucket's term in the tables, -1: none
        self.weight, self.vector, self.bias = np.zeros(0), np.zeros((0, RANK)), -np.inf

    def raw(self, text: np.ndarray, term: np.ndarray, value: np.ndarray, texts: int) -> tuple[np.ndarray, np.ndarray]:
        """Log odds of every text, and its summed vectors."""
        total = np.stack([np.bincount(text, value * self.vector[term, k], texts) for k in range(RANK)], 1)
        single = value * self.weight[term] - 0.5 * value**2 * (self.vector[term] ** 2).sum(1)
        return self.bias + np.bincount(text, single, texts) + 0.5 * (total**2).sum(1), total

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Probability that each text is toxic."""
        bucket, text, words = hashed_terms(texts)
        known = self.slot[bucket] >= 0
        text, bucket, count = _per_text(text[known], bucket[known])
        odds, _ = self.raw(text, self.slot[bucket], _share(count, words[text]), len(words))
        return 1 / (1 + np.exp(-odds))

    def train(self, texts: pa.RecordBatch, toxic: np.ndarray, steps: int = 200, seed: int = 0) -> None:
        """Choose the terms, then minimise the log loss by Adam, both classes weighing the same."""
        parts, base = [], 0
        for part in slices(texts):
            bucket, text, words = hashed_terms(part.column("text"))
            text, bucket, count = _per_text(text, bucket)
            parts.append((text + base, bucket, _share(count, words[text])))
            base += len(words)
        text, bucket, value = (np.concatenate(p) for p in zip(*parts))
        balance = np.where(toxic, 0.5 / toxic.sum(), 0.5 / (~toxic).sum())

        apart = np.bincount(bucket, value * np.where(toxic, balance, -balance)[text], BUCKETS)
        spread = np.sqrt((np.bincount(bucket, value**2, BUCKETS) + 3) / len(toxic))
        apart[np.bincount(bucket, minlength=BUCKETS) < 3] = 0
        best = np.argsort(-np.abs(apart) / spread, kind="stable")[:TERMS]
        self.slot[best] = np.arange(len(best))
        known = self.slot[bucket] >= 0
        text, term, value = text[known], self.slot[bucket[known]], value[known]

        self.weight = np.zeros(len(best))
        self.vector = np.random.default_rng(seed).normal(0, 0.05, (len(best), RANK))
        self.bias = np.zeros(1)
        tables = [self.weight, self.vector, self.bias]
        moments = [(np.zeros_like(t), np.zeros_like(t)) for t in tables]
        for step in range(1, steps + 1):
            odds, total = self.raw(text, term, value, len(toxic))
            error = (1 / (1 + np.exp(-np.clip(odds, -30, 30))) - toxic) * balance
            pull = error[text] * value
            own = np.bincount(term, pull * value, len(best))
            pairs = [np.bincount(term, pull * total[text, k], len(best)) - own * self.vector[:, k] for k in range(RANK)]
            slopes = [np.bincount(term, pull, len(best)) + 1e-4 * self.weight, np.stack(pairs, 1) + 1e-4 * self.vector, error.sum()]
            for table, slope, (mean, square) in zip(tables, slopes, moments):
                mean += 0.1 * (slope - mean)
                square += 0.01 * (slope**2 - square)
                table -= 0.03 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)


def train_toxicity_model(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE_DOCUMENTS) -> TermMachine:
    """Fit the machine on the texts and ``toxic`` labels of at most about ``sample``
    documents; labels that lack one of the two classes leave it untrained."""
    held = labels.where("toxic is not null and doc_id is not null").select(F.col("doc_id").alias("_id"), (F.col("toxic") == 1).alias("_toxic"))
    chosen = bounded_sample(held.where("_toxic"), "_id", sample // 2).union(bounded_sample(held.where("not _toxic"), "_id", sample // 2))
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(chosen), F.col("doc_id") == F.col("_id"))  # at most the sample
        .select("text", "_toxic", "doc_id").orderBy("doc_id", "text").collect()
    )
    toxic = np.array([r["_toxic"] for r in rows], bool)
    machine = TermMachine()
    if toxic.any() and not toxic.all():
        machine.train(pa.RecordBatch.from_arrays([pa.array([r.text for r in rows], pa.string())], names=["text"]), toxic)
    return machine


def toxicity_scores(docs: DataFrame, machine: TermMachine) -> DataFrame:
    """``(doc_id, score)`` for every row, from its text alone; a NULL text counts as empty.

    Repeated rows and NULL ids are kept as they are; other columns are ignored."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                score = pa.array(machine.scores(part.column("text")), pa.float64())
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), score], names=["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint"), "text").mapInArrow(run, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's toxicity, learnt from four fifths of the labels."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    apart = held_out(F.col("doc_id"), 5, 0)
    scored = toxicity_scores(docs, train_toxicity_model(docs, labels.where(~apart)))
    return scored.select("doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
