"""Remove passages that occur earlier in the corpus, word by word.

A *window* is a run of consecutive words of one document.  A word goes when some
window covering it also starts earlier: in a document with a smaller id, or
earlier in the same document.

Windows are partitioned by *minimiser*, the least hash among the short word runs
a window contains.  Neighbouring windows mostly share it, so they travel as one
packed string to the minimiser's bucket instead of one row per window.  Equal
windows have equal minimisers and meet in one bucket; there the rows are sorted
by document and position, and a window already seen is a repeat.

A window can only repeat if its minimiser occurs elsewhere, too.  So minimisers meet
first, without any text, and only windows whose minimiser occurs more than once are
packed and sent.

A passage that a large share of the corpus repeats is reduced before the shuffle:
of equal minimisers met by one task one travels, of equal packed strings the
earliest, and the others are known to repeat at once.  A bucket therefore receives at most a few rows
per task for each passage.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.llm.textbytes import hash_runs, hash_words, mix, sliding_min, slices, split_words, text_bytes, texts_by_id

WINDOW = 20
ANCHOR_WORDS = 6

_PACKED = pa.schema(
    [("bucket", pa.int64()), ("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("words", pa.binary())]
)
_RUNS = pa.schema([("doc_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])


class _Windows:
    """The windows of one slice of texts, in runs that share a minimiser."""

    def __init__(self, part: pa.RecordBatch, window: int, anchor: int, wanted: bool = False):
        self.ids = part.column("doc_id").to_numpy()
        self.data, offsets = text_bytes(part.column("text"))
        self.starts, self.ends, first_word = split_words(self.data, offsets)
        self.words = hash_words(self.data, self.starts, self.ends)
        text = np.repeat(np.arange(len(self.ids)), np.diff(first_word))
        count = max(0, len(self.words) - window + 1)
        inside = text[:count] == text[window - 1 :]
        if wanted:
            inside &= self._wanted(part.column("runs"), first_word)[:count]
        self.at = np.flatnonzero(inside)
        self.anchors = hash_runs(self.words, anchor)
        low = sliding_min(self.anchors, window - anchor + 1)[self.at]
        new = np.ones(len(self.at), dtype=bool)
        new[1:] = (low[1:] != low[:-1]) | (np.diff(self.at) != 1)
        self.head = np.flatnonzero(new)
        self.tail = np.append(self.head[1:], len(self.at))[: len(self.head)] - 1
        self.anchor = low[self.head]
        self.first, self.last = self.at[self.head], self.at[self.tail]
        row = text[self.first]
        self.doc, self.place, self.size = self.ids[row], self.first - first_word[row], self.last - self.first

    def recurs(self, reach: int) -> np.ndarray:
        """Runs of windows that hold some word run twice within ``reach`` words."""
        twice = np.zeros(len(self.anchors) + 1, np.int64)
        for k in range(1, min(reach, len(self.anchors) - 1) + 1):
            twice[1:-k] |= self.anchors[k:] == self.anchors[:-k]
        total = np.cumsum(twice)
        return total[self.last + reach] > total[self.first]

    def _wanted(self, runs: pa.Array, first_word: np.ndarray) -> np.ndarray:
        held = runs.flatten()
        base = np.repeat(first_word[:-1], runs.value_lengths().to_numpy())
        depth = np.zeros(len(self.words) + 1, np.int64)
        np.add.at(depth, base + held.field("first").to_numpy(), 1)
        np.add.at(depth, base + held.field("last").to_numpy() + 1, -1)
        return np.cumsum(depth) > 0


def _in_order(batch: pa.RecordBatch) -> pa.RecordBatch:
    return batch.take(pa.array(np.argsort(batch.column("doc_id").to_numpy(), kind="stable")))


def _name_anchors(window: int, anchor: int):
    """Every run of windows with its minimiser; ``sure`` if the minimiser is known
    to occur again, and then all but one of its runs go to any bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        common = np.zeros(0, np.uint64)
        for batch in batches:
            for part in slices(batch):
                found = _Windows(part, window, anchor)
                if not len(found.head):
                    continue
                value, lead, group, count = np.unique(found.anchor, return_index=True, return_inverse=True, return_counts=True)
                sent = np.isin(value, common)
                common = np.union1d(common, value[count > 1])
                sure = (sent | (count > 1))[group] | found.recurs(window - anchor + 1)
                stays = sent[group] | (lead[group] != np.arange(len(group)))
                bucket = np.where(stays, mix(found.doc.astype(np.uint64)), found.anchor)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket.view(np.int64)), pa.array(found.doc), pa.array(found.place.astype(np.int32)),
                        pa.array((found.place + found.size).astype(np.int32)), pa.array(sure),
                    ],
                    names=["bucket", "doc_id", "first", "last", "sure"],
                )

    return run


def _met_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Runs whose bucket holds another run; the input is sorted by bucket."""
    held = None
    for batch in batches:
        batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0] if held and batch.num_rows else batch
        if not batch.num_rows:
            continue
        bucket = batch.column("bucket").to_numpy()
        equal = bucket[1:] == bucket[:-1]
        keep = batch.column("sure").to_numpy(zero_copy_only=False) | np.append(equal, False) | np.append(False, equal)
        # the last row waits for the next batch, marked if it has met another
        rest = [batch.column(c).slice(batch.num_rows - 1) for c in ("bucket", "doc_id", "first", "last")]
        held = pa.RecordBatch.from_arrays([*rest, pa.array(keep[-1:])], names=batch.schema.names)
        keep[-1] = False
        yield batch.filter(pa.array(keep)).select(_RUNS.names)
    if held and held.column("sure")[0].as_py():
        yield held.select(_RUNS.names)


def _pack(window: int, anchor: int):
    """Packed strings of the wanted windows that share a minimiser; a string known
    to repeat an earlier one of the same task has NULL words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # passages repeated within some slice, with their earliest place so far
        common = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            for part in slices(_in_order(batch)):
                found = _Windows(part, window, anchor, wanted=True)
                if not len(found.head):
                    continue
                doc, at, size = found.doc, found.place, found.size
                step = (found.at - np.repeat(found.first, found.tail - found.head + 1)).astype(np.uint64)
                content = np.add.reduceat(mix(hash_runs(found.words, window)[found.at] + step), found.head)

                _, lead, group, count = np.unique(content, return_index=True, return_inverse=True, return_counts=True)
                lead = lead[group]
                lead_doc, lead_at = doc[lead], at[lead]
                if len(common[0]):
                    k = np.minimum(np.searchsorted(common[0], content), len(common[0]) - 1)
                    known = common[0][k] == content
                    earlier = known & (
                        (common[1][k] < lead_doc) | ((common[1][k] == lead_doc) & (common[2][k] < lead_at))
                    )
                    lead_doc, lead_at = np.where(earlier, common[1][k], lead_doc), np.where(earlier, common[2][k], lead_at)
                repeat = (lead_doc != doc) | (lead_at != at)
                many = np.unique(lead[(count[group] > 1)])
                merged = [np.concatenate([a, b]) for a, b in zip(common, (content[many], lead_doc[many], lead_at[many]))]
                order = np.lexsort((merged[2], merged[1], merged[0]))
                keep = order[np.append(True, np.diff(merged[0][order]) != 0)] if len(order) else order
                common = merged[0][keep], merged[1][keep], merged[2][keep]

                raw = found.data.tobytes()
                strings = [
                    None if gone else raw[a:b]
                    for gone, a, b in zip(
                        repeat.tolist(), found.starts[found.first].tolist(), found.ends[found.last + window - 1].tolist()
                    )
                ]
                bucket = np.where(repeat, mix(doc.astype(np.uint64)), found.anchor).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(bucket),
                        pa.array(doc),
                        pa.array(at.astype(np.int32)),
                        pa.array((at + size).astype(np.int32)),
                        pa.array(strings, pa.binary()),
                    ],
                    schema=_PACKED,
                )

    return run


def _find_repeats(window: int):
    """Runs of repeated windows; the input is sorted by bucket, document and
    position, so a window's first row is its earliest place."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        open_bucket = None  # the bucket that the next batch may continue
        seen = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in batches:
            packed = batch.column("words").is_valid().to_numpy(zero_copy_only=False)
            known = batch.filter(pa.array(~packed))
            if known.num_rows:
                yield pa.RecordBatch.from_arrays([known.column(c) for c in _RUNS.names], schema=_RUNS)
            batch = batch.filter(pa.array(packed))
            if not batch.num_rows:
                continue
            bucket = batch.column("bucket").to_numpy()
            data, offsets = text_bytes(batch.column("words"))
            starts, ends, first_word = split_words(data, offsets)
            windows = np.diff(first_word) - window + 1
            row = np.repeat(np.arange(len(windows)), windows)
            place = np.arange(len(row)) - np.repeat(np.cumsum(windows) - windows, windows)
            value = hash_runs(hash_words(data, starts, ends), window)[first_word[row] + place]
            value = mix(value + mix(bucket.view(np.uint64))[row])
            doc = batch.column("doc_id").to_numpy()[row]
            at = batch.column("first").to_numpy().astype(np.int64)[row] + place

            before = len(seen[0]) if open_bucket == bucket[0] else 0
            if before:
                value, doc, at = (np.concatenate([a, b]) for a, b in zip(seen, (value, doc, at)))
            _, lead, group = np.unique(value, return_index=True, return_inverse=True)
            first = lead[group]
            repeat = ((doc[first] != doc) | (at[first] != at))[before:]

            in_last = np.flatnonzero(np.append(np.full(before, bucket[0] == bucket[-1]), bucket[row] == bucket[-1]))
            in_last = in_last[first[in_last] == in_last]
            open_bucket, seen = bucket[-1], (value[in_last], doc[in_last], at[in_last])

            hit = np.flatnonzero(repeat)
            if len(hit):
                new = np.append(True, (np.diff(hit) != 1) | (np.diff(row[hit]) != 0))
                head = hit[new]
                tail = hit[np.append(np.flatnonzero(new)[1:], len(hit)) - 1]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(doc[before:][head]),
                        pa.array(at[before:][head].astype(np.int32)),
                        pa.array(at[before:][tail].astype(np.int32)),
                    ],
                    schema=_RUNS,
                )

    return run


def _by_document(runs: DataFrame) -> DataFrame:
    return runs.groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))


def repeated_windows(texts: DataFrame, window: int = WINDOW, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, first, last)``: runs of windows, by word position, that occur
    earlier.  ``texts`` has ``doc_id`` (bigint, not NULL) and ``text``."""
    runs, anchor = "doc_id bigint, first int, last int", min(anchor, window)
    met = (
        texts.mapInArrow(_name_anchors(window, anchor), f"bucket bigint, {runs}, sure boolean")
        .repartition("bucket")
        .sortWithinPartitions("bucket")
        .mapInArrow(_met_anchors, runs)
    )
    return (
        texts.join(_by_document(met), "doc_id")
        .mapInArrow(_pack(window, anchor), f"bucket bigint, {runs}, words binary")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "doc_id", "first")
        .mapInArrow(_find_repeats(window), runs)
    )


def _cut(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch):
                texts, counts, removed = [], [], []
                for text, runs in zip(part.column("text").to_pylist(), part.column("runs").to_pylist()):
                    words = (text or "").encode().split()
                    counts.append(len(words))
                    if runs:
                        depth = np.zeros(len(words) + 1, np.int64)
                        for r in runs:
                            depth[r["first"]] += 1
                            depth[r["last"] + window] -= 1
                        kept = np.flatnonzero(np.cumsum(depth[:-1]) == 0).tolist()
                        words = [words[i] for i in kept]
                    removed.append(counts[-1] - len(words))
                    texts.append(None if text is None else b" ".join(words).decode())
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), pa.array(texts, pa.string()), pa.array(counts, pa.int64()), pa.array(removed, pa.int64())],
                    names=["doc_id", "text", "n_words", "n_removed"],
                )

    return run


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW, anchor: int = ANCHOR_WORDS) -> DataFrame:
    """``(doc_id, text, n_words, n_removed)`` with every repeated word gone.

    ``text`` holds the kept words joined by one space (NULL stays NULL, counted
    as no words).  Rows are judged on the input, not on what is left.  Rows that
    share a ``doc_id`` are versions of one document: the same words at the same
    place don't repeat each other.  Rows without ``doc_id`` are returned whole.
    Other columns of ``docs`` are ignored.
    """
    named = texts_by_id(docs)
    runs = _by_document(repeated_windows(named, window, anchor))
    unnamed = docs.where("doc_id is null").select(
        F.lit(None).cast("bigint"), "text", F.lit(None).cast("array<struct<first:int,last:int>>")
    )
    return named.join(runs, "doc_id", "left").unionAll(unnamed).mapInArrow(
        _cut(window), "doc_id bigint, text string, n_words bigint, n_removed bigint"
    )


def deduplicated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's word counts and a digest of the words that stay."""
    kept = remove_repeated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.coalesce("text", F.lit("")), 256).alias("kept_sha256"))
