"""Document fingerprints from content-defined chunks.

A rolling *gear* hash of the last 16 bytes decides where a text is cut, so an
insertion or a replacement only changes the chunks around it, wherever it lies.
Cuts are normalised: a strict rule up to the wanted chunk size, a lenient one
beyond it, so that sizes stay close together.  The fingerprint is the set of chunk
digests with their lengths; two fingerprints are alike by the share of bytes of
the smaller one that the other also holds.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from quayside.llm.textbytes import hash_words, mix, slices, text_bytes

LEAST, WANTED, MOST = 16, 32, 255
_STRICT, _LENIENT = np.uint32(0x3F << 26), np.uint32(0xF << 28)
_GEAR = (mix(np.arange(7, 263, dtype=np.uint64)) >> np.uint64(32)).astype(np.uint32)


def gear_hash(data: np.ndarray) -> np.ndarray:
    """At each byte, the gear hash of the 16 bytes that end there."""
    value = _GEAR[data]
    for width in (1, 2, 4, 8):
        earlier = value[:-width] << np.uint32(width)
        value = value.copy()
        value[width:] += earlier
    return value


def chunk_ends(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """End of every chunk, and the number of chunks of each text."""
    value = gear_hash(data)
    lenient = np.flatnonzero((value & _LENIENT) == 0)
    strict = ((value[lenient] & _STRICT) == 0).tolist()
    lenient = (lenient + 1).tolist()
    ends, counts, k = [], [], 0
    for start, stop in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
        before = len(ends)
        while start < stop:
            cut = min(start + MOST, stop)
            while k < len(lenient) and lenient[k] < start + LEAST:
                k += 1
            j = k
            while j < len(lenient) and lenient[j] < cut:
                if strict[j] or lenient[j] >= start + WANTED:
                    cut = lenient[j]
                    break
                j += 1
            ends.append(cut)
            start = cut
        counts.append(len(ends) - before)
    return np.array(ends, np.int64), np.array(counts, np.int64)


def fingerprints(texts: pa.Array) -> list[str]:
    """Ten hex digits a chunk, eight of its digest and two of its length, in
    ascending order and each distinct chunk once; a NULL or empty text has none."""
    data, offsets = text_bytes(texts)
    ends, counts = chunk_ends(data, offsets)
    if not len(ends):
        return [""] * len(texts)
    starts = np.append(0, ends[:-1])
    digest = hash_words(data, starts, ends) >> np.uint64(32)
    chunk = (digest << np.uint64(8)) | (ends - starts).astype(np.uint64)
    text = np.repeat(np.arange(len(texts)), counts)
    order = np.lexsort((chunk, text))
    chunk, text = chunk[order], text[order]
    new = np.append(True, (chunk[1:] != chunk[:-1]) | (text[1:] != text[:-1]))
    bound = np.searchsorted(text[new], np.arange(len(texts) + 1)).tolist()
    digits = chunk[new].astype(">u8").view(np.uint8).reshape(-1, 8)[:, 3:].tobytes().hex()
    return [digits[10 * a : 10 * b] for a, b in zip(bound, bound[1:])]


def likeness(a: str | None, b: str | None) -> float:
    """Share of the smaller fingerprint's bytes that the other also holds, 0 to 1;
    two empty texts are alike."""
    if (a or "") == (b or ""):
        return 1.0
    one, two = ({f[i : i + 10] for i in range(0, len(f), 10)} for f in (a or "", b or ""))
    size = lambda chunks: sum(int(c[8:], 16) for c in chunks)
    least = min(size(one), size(two))
    return size(one & two) / least if least else 0.0


def _added(rows: DataFrame, kind, *names: str) -> StructType:
    return StructType([*rows.schema.fields, *(StructField(n, kind) for n in names)])


def with_fingerprint(rows: DataFrame, text: str = "text", name: str = "fingerprint") -> DataFrame:
    """Add the fingerprint of a text column; all rows and columns stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices(batch, text):
                found = pa.array(fingerprints(part.column(text)), pa.string())
                yield pa.RecordBatch.from_arrays([*part.columns, found], names=[*part.schema.names, name])

    return rows.mapInArrow(run, _added(rows, StringType(), name))


def with_likeness(rows: DataFrame, pairs: dict[str, tuple[str, str]]) -> DataFrame:
    """Add one likeness column for each named pair of fingerprint columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [
                pa.array(map(likeness, batch.column(a).to_pylist(), batch.column(b).to_pylist()), pa.float64())
                for a, b in pairs.values()
            ]
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], names=[*batch.schema.names, *pairs])

    return rows.mapInArrow(run, _added(rows, DoubleType(), *pairs))
