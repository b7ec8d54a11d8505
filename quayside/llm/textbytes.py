"""Vectorised word splitting and hashing over Arrow text columns.

Words are runs of bytes other than ASCII white space, so UTF-8 text needs no
decoding.  All helpers work on one slice of a batch at a time; a slice holds a
few megabytes of text, whatever the batch or the table holds.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import wraps

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SLICE_BYTES = 2 << 20
_BREAK = np.zeros(256, dtype=bool)
_BREAK[[9, 10, 11, 12, 13, 32]] = True
_STEP = 0x9E3779B97F4A7C15
_ONES = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


# one random number per (place in the word, byte); longer words derive theirs from these
_PLACES = 64
_TABLE = mix(np.arange(1, _PLACES * 256 + 1, dtype=np.uint64) * np.uint64(_STEP))


def texts_by_id(docs: DataFrame) -> DataFrame:
    """The ``doc_id`` (bigint) and ``text`` of rows that have an id.

    Columns that already fit are taken as they are, so that a job which reads the
    texts twice shuffles them once."""
    key = F.col("doc_id") if dict(docs.dtypes)["doc_id"] == "bigint" else F.col("doc_id").cast("bigint")
    return docs.select(key, "text").where("doc_id is not null")


def slices(batch: pa.RecordBatch, column: str = "text") -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows with about ``SLICE_BYTES`` of text each; a
    longer text travels alone."""
    if not batch.num_rows:
        return
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    total = np.cumsum(size, dtype=np.int64)
    start, spent = 0, 0
    while start < batch.num_rows:
        stop = max(start + 1, int(np.searchsorted(total, spent + SLICE_BYTES, side="right")))
        yield batch.slice(start, stop - start)
        start, spent = stop, int(total[stop - 1])


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts in a row and each text's offset (NULL: empty)."""
    kind = pa.large_binary() if pa.types.is_binary(texts.type) else pa.large_string()
    texts = pc.fill_null(texts.cast(kind), b"" if kind == pa.large_binary() else "")
    _, offsets, data = texts.buffers()
    at = np.frombuffer(offsets, np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def split_words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end byte of every word, and the index of each text's first word
    (with the word count as last entry)."""
    gap = _BREAK[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    before, after = edge[:-1].copy(), edge[1:].copy()
    before[1:] |= gap[:-1]
    after[:-1] |= gap[1:]
    starts = np.flatnonzero(before & ~gap)
    ends = np.flatnonzero(after & ~gap) + 1
    return starts, ends, np.searchsorted(starts, offsets)


def hash_words(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every word's bytes."""
    if not len(starts):
        return np.zeros(0, np.uint64)
    lengths = ends - starts
    each = np.cumsum(lengths) - lengths
    place = np.arange(int(lengths.sum())) - np.repeat(each, lengths)
    letters = data[place + np.repeat(starts, lengths)]
    value = _TABLE[((place & (_PLACES - 1)) << 8) | letters]
    if lengths.max() > _PLACES:
        far = np.flatnonzero(place >= _PLACES)
        value[far] = mix(value[far] + (place[far] // _PLACES).astype(np.uint64) * np.uint64(_STEP))
    return np.add.reduceat(value, each)


def hash_runs(words: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` consecutive words that start at each word."""
    count = len(words) - size + 1
    if count < 1:
        return np.zeros(0, np.uint64)
    total, done, power, width = None, 0, words, 1
    while size:
        if size & 1:
            if total is None:
                total = power
            else:
                fits = len(words) - done - width + 1
                total = total[:fits] + np.uint64(pow(_STEP, done, _ONES + 1)) * power[done : done + fits]
            done += width
        size >>= 1
        if size:
            power = power[:-width] + np.uint64(pow(_STEP, width, _ONES + 1)) * power[width:]
            width *= 2
    return mix(total[:count])


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """The least of ``size`` consecutive values from each position on."""
    count = len(values) - size + 1
    if count < 1:
        return values[:0]
    low, width = values, 1
    while width * 2 <= size:
        low = np.minimum(low[:-width], low[width:])
        width *= 2
    return np.minimum(low[:count], low[size - width : size - width + count])


DOCUMENT_COLUMNS = ("doc_id", "text", "lang", "source", "n_chars")


def any_extra_columns(stage: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """Let a function that filters documents take further columns of any name: they are
    renamed while it runs, so its working columns can't clash with them."""

    @wraps(stage)
    def run(docs: DataFrame, *rest, **options) -> DataFrame:
        names = [c if c in DOCUMENT_COLUMNS else f"further column {k}" for k, c in enumerate(docs.columns)]
        return stage(docs.toDF(*names), *rest, **options).toDF(*docs.columns)

    return run
