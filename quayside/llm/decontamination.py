"""Find benchmark items inside training documents.

The benchmark items form a BM25 inverted index, and every passage of every
document is a query against it.  Scores are taken relative to what an item scores
against itself, so one threshold fits long and short items.

Most passages cannot reach the threshold and are skipped without scoring, by
block-max WAND bounds.  The most frequent terms together give no item more than
half of the threshold, so an item can only be found through the others, the
*essential* terms.  Items are kept in blocks, and each essential term holds its
greatest impact per block; only the blocks whose summed bounds reach what is still
missing are scored exactly.

Every item above the threshold is then verified: at least ``OVERLAP`` of its question
and of its answer must occur in the passage, counted in five-word runs or in words
that match in order.  One edit breaks five runs but only one word, so lightly edited
items are found too.  An answer of fewer than five words must be there unchanged; with
another word it is another answer.
Upper and lower case and ASCII punctuation are ignored throughout.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import any_extra_columns, hash_runs, hash_words, slices, split_words, text_bytes
from quayside.session import shared_dir

K1, B = 1.2, 0.75
SCORE = 0.7
OVERLAP = 0.8
SHINGLE = 5
BLOCK_ITEMS = 16
INDEX_ITEMS = 50_000

_FOLD = np.arange(256, dtype=np.uint8)
_FOLD[65:91] += 32
for _c in b"!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~":
    _FOLD[_c] = 32
_FOUND = pa.schema(
    [("doc_id", pa.int64()), ("item_id", pa.int64()), ("first_word", pa.int64())]
    + [(c, pa.float64()) for c in ("score", "question_overlap", "answer_overlap")]
)


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    data, offsets = text_bytes(texts)
    data = _FOLD[data]
    starts, ends, first = split_words(data, offsets)
    return hash_words(data, starts, ends), first


def question_and_answer(text: str) -> tuple[str, str]:
    """Split an item before its last line, else before its last sentence; a text of
    one sentence is both question and answer."""
    text = text.strip()
    for mark in ("\n", ". ", "? ", "! "):
        question, _, answer = text.rpartition(mark)
        if question.strip() and answer.strip():
            return question, answer
    return text, text


class Statistics(NamedTuple):
    """Figures of a whole benchmark for the terms of one set, in ascending order."""

    items: int
    mean_words: float
    terms: np.ndarray
    frequency: np.ndarray


class ItemIndex:
    """Inverted index of one bounded set of items, which are the whole benchmark
    unless ``whole_benchmark`` gives its figures."""

    def __init__(self, items: list[tuple[int, str]], whole_benchmark: Statistics | None = None):
        parts = [question_and_answer(text) for _, text in items]
        asked, first = _words(pa.array([p[0] for p in parts], pa.large_string()))
        told, second = _words(pa.array([p[1] for p in parts], pa.large_string()))
        whole, bound = _words(pa.array([text for _, text in items], pa.large_string()))
        self.ids, self.questions, self.answers, terms = [], [], [], []
        for k, (item, _) in enumerate(items):
            q, a, w = asked[first[k] : first[k + 1]], told[second[k] : second[k + 1]], whole[bound[k] : bound[k + 1]]
            if len(w):
                self.ids.append(item)
                self.questions.append(q if len(q) else w)
                self.answers.append(a if len(a) else w)
                terms.append(w)
        n = len(terms)
        lengths = np.array([len(t) for t in terms])
        self.longest = int(lengths.max()) if n else 0
        counted = [np.unique(t, return_counts=True) for t in terms]
        every = np.concatenate([t for t, _ in counted]) if n else np.zeros(0, np.uint64)
        times = np.concatenate([c for _, c in counted]) if n else np.zeros(0)
        item_of = np.repeat(np.arange(n), [len(t) for t, _ in counted])
        self.vocabulary, term, frequency = np.unique(every, return_inverse=True, return_counts=True)
        total, mean = n, lengths.mean() if n else 1
        if whole_benchmark:
            total, mean = whole_benchmark.items, whole_benchmark.mean_words
            frequency = whole_benchmark.frequency[np.searchsorted(whole_benchmark.terms, self.vocabulary)]
        idf = np.log1p((total - frequency + 0.5) / (frequency + 0.5))
        norm = K1 * (1 - B + B * lengths / max(1, mean))
        impact = idf[term] * times * (K1 + 1) / (times + norm[item_of])
        impact = impact / np.bincount(item_of, impact, n)[item_of] if n else impact
        cut = np.searchsorted(item_of, np.arange(n + 1))
        self.postings = [(term[a:b], impact[a:b]) for a, b in zip(cut, cut[1:])]

        # frequent terms, as long as they give no item over half of the threshold
        essential, given = np.ones(len(self.vocabulary), bool), np.zeros(n)
        by_term = np.argsort(term, kind="stable")
        at = np.searchsorted(term[by_term], np.arange(len(self.vocabulary) + 1))
        for t in np.argsort(-frequency, kind="stable"):
            rows = by_term[at[t] : at[t + 1]]
            if np.all(given[item_of[rows]] + impact[rows] <= SCORE / 2):
                given[item_of[rows]] += impact[rows]
                essential[t] = False
        rows = np.flatnonzero(essential[term])
        share = impact[rows] / (SCORE - given[item_of[rows]])
        key = term[rows] * (n // BLOCK_ITEMS + 1) + item_of[rows] // BLOCK_ITEMS
        keys, group = np.unique(key, return_inverse=True)
        self.share = np.zeros(len(keys))
        np.maximum.at(self.share, group, share)
        self.block = keys % (n // BLOCK_ITEMS + 1)
        self.of_term = np.searchsorted(keys // (n // BLOCK_ITEMS + 1), np.arange(len(self.vocabulary) + 1))
        self.essential = essential
        self.slots = np.zeros(1 << 20, bool)
        self.slots[(self.vocabulary[essential] & np.uint64((1 << 20) - 1)).astype(np.int64)] = True

    def candidates(self, words: np.ndarray, passage: np.ndarray) -> list[tuple[int, int]]:
        """(passage, block of items) pairs whose bounds reach the threshold; each
        word counts for its own passage and the one before."""
        hit = np.flatnonzero(self.slots[(words & np.uint64((1 << 20) - 1)).astype(np.int64)])
        term = np.minimum(np.searchsorted(self.vocabulary, words[hit]), len(self.vocabulary) - 1)
        right = (self.vocabulary[term] == words[hit]) & self.essential[term]
        hit, term = hit[right], term[right]
        if not len(hit):
            return []
        size = len(self.vocabulary)
        own = passage[hit].astype(np.int64) * size + term
        pairs = np.unique(np.concatenate([own, own - size]))
        passage, term = pairs // size, pairs % size
        count = self.of_term[term + 1] - self.of_term[term]
        entry = np.repeat(self.of_term[term] - (np.cumsum(count) - count), count) + np.arange(int(count.sum()))
        blocks = int(self.block.max()) + 1
        key = np.repeat(passage, count) * blocks + self.block[entry]
        order = np.argsort(key, kind="stable")
        key = key[order]
        head = np.flatnonzero(np.append(True, key[1:] != key[:-1]))
        bound = np.add.reduceat(self.share[entry][order], head)
        return [divmod(int(k), blocks) for k in key[head[bound >= 1 - 1e-9]]]

    def matches(self, words: np.ndarray, block: int) -> Iterator[tuple[int, float, float, float]]:
        """Verified items of a block within the words of one passage."""
        there = np.isin(self.vocabulary, words)
        for k in range(block * BLOCK_ITEMS, min((block + 1) * BLOCK_ITEMS, len(self.ids))):
            term, impact = self.postings[k]
            score = float(impact[there[term]].sum())
            if score >= SCORE:
                question, answer = overlap(self.questions[k], words), overlap(self.answers[k], words)
                if min(question, answer) >= OVERLAP:
                    yield self.ids[k], min(1.0, score), question, answer


def overlap(part: np.ndarray, words: np.ndarray) -> float:
    """Share of the part that occurs among the words: of its word runs, or of its
    words in order if that is more."""
    size = min(SHINGLE, len(part))
    runs = float(np.isin(hash_runs(part, size), hash_runs(words, size)).mean())
    if runs >= OVERLAP or np.isin(part, words).mean() < OVERLAP:
        return runs
    return max(runs, 1 - edits(part, words) / len(part))


def edits(part: np.ndarray, words: np.ndarray) -> int:
    """The fewest words to insert, delete or replace until the part occurs among the words."""
    place = np.arange(len(words) + 1)
    cost = np.zeros(len(words) + 1, np.int64)  # the part may start anywhere
    for k, word in enumerate(part, 1):
        best = np.append(k, np.minimum(cost[:-1] + (words != word), cost[1:] + 1))
        cost = np.minimum.accumulate(best - place) + place
    return int(cost.min())


def _search(index: ItemIndex):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        step = index.longest  # a passage has twice as many words, so every item fits into one
        for batch in batches:
            for part in slices(batch):
                words, first = _words(part.column("text"))
                count = np.diff(first)
                steps = -(-count // step) + 1  # one spare, so that documents share no passage
                base = np.cumsum(steps) - steps + 1
                text = np.repeat(np.arange(len(count)), count)
                place = np.arange(len(words)) - first[text]
                ids = part.column("doc_id").to_pylist()
                best: dict[tuple[int, int], tuple] = {}
                for passage, block in index.candidates(words, base[text] + place // step):
                    row = int(np.searchsorted(base, passage + 1, side="right")) - 1
                    start = max(0, (passage - int(base[row])) * step)
                    span = words[first[row] + start : min(first[row + 1], first[row] + start + 2 * step)]
                    for item, *figures in index.matches(span, block):
                        if (row, item) not in best or best[row, item][1] < figures[0]:
                            best[row, item] = (start, *figures)
                if best:
                    rows = [(ids[row], item, *rest) for (row, item), rest in best.items()]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(c, f.type) for c, f in zip(zip(*rows), _FOUND)], schema=_FOUND
                    )

    return run


def _item_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The number of words and the distinct terms of every item that has words."""
    for batch in batches:
        for part in slices(batch):
            words, first = _words(part.column("text"))
            rows = [(k, words[a:b]) for k, (a, b) in enumerate(zip(first, first[1:])) if b > a]
            yield pa.RecordBatch.from_arrays(
                [
                    part.column("part").take(pa.array([k for k, _ in rows], pa.int64())),
                    pa.array([len(w) for _, w in rows], pa.int64()),
                    pa.array([np.unique(w).view(np.int64) for _, w in rows], pa.list_(pa.int64())),
                ],
                names=["part", "words", "terms"],
            )


def _statistics(items: DataFrame) -> Callable[[int], Statistics]:
    """Figures over all items, for the terms of the set with a given number."""
    shared_dir(items.sparkSession)
    counted = items.select("part", "text").mapInArrow(_item_terms, "part bigint, words bigint, terms array<bigint>").checkpoint()
    total, mean = counted.agg(F.count(F.lit(1)), F.avg("words")).first()
    terms = counted.select("part", F.explode("terms").alias("term"))
    frequency = terms.groupBy("term").agg(F.count(F.lit(1)).alias("frequency")).checkpoint()

    def of_set(k: int) -> Statistics:
        held = frequency.join(terms.where(F.col("part") == k), "term", "left_semi").toArrow()
        term = held.column("term").to_numpy().view(np.uint64)
        order = np.argsort(term)
        return Statistics(total, mean or 1.0, term[order], held.column("frequency").to_numpy()[order])

    return of_set


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``(doc_id, item_id, first_word, score, question_overlap, answer_overlap)`` for
    every benchmark item that a document contains, with the word position where
    the matching passage starts.

    ``benchmark`` has ``item_id`` and ``text``.  Its index travels to the tasks in
    sets of at most ``INDEX_ITEMS`` items; a larger benchmark takes one pass over
    the documents per set.  Scores don't depend on the sets.  Items and documents without words match nothing, and
    repeated rows are found repeatedly.
    """
    items = benchmark.where("text is not null").select(F.col("item_id").cast("bigint"), "text")
    sets = items.count() // INDEX_ITEMS * 2 + 1  # hashing deals out unevenly
    texts = docs.where("text is not null").select(F.col("doc_id").cast("bigint"), "text")
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(sets)).cast("bigint"))
    whole = _statistics(items) if sets > 1 else lambda k: None
    found = None
    for k in range(sets):
        held = items.where(F.col("part") == k).select("item_id", "text")
        index = ItemIndex([tuple(r) for r in held.orderBy("item_id", "text").toLocalIterator()], whole(k))
        if index.ids:
            part = texts.mapInArrow(_search(index), ", ".join(f"{f.name} {'bigint' if f.type == pa.int64() else 'double'}" for f in _FOUND))
            found = part if found is None else found.unionAll(part)
    if found is None:
        return docs.sparkSession.createDataFrame(
            [], "doc_id bigint, item_id bigint, first_word bigint, score double, question_overlap double, answer_overlap double"
        )
    return found


@any_extra_columns
def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The documents that contain no benchmark item, with all their columns; rows
    without id are searched like all others."""
    key = F.xxhash64("doc_id", "text")
    found = find_benchmark_items(docs.select(key.alias("doc_id"), "text"), benchmark)
    found = found.select(F.col("doc_id").alias("_leaking")).distinct()
    return docs.join(found, key == F.col("_leaking"), "left_anti")


def contaminated_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every benchmark item found in a document."""
    return find_benchmark_items(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    )
