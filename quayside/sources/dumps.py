"""Large dumps whose quoted fields may span lines, read by many tasks at once.

Spark reads a multi-line file in one task, as a line break ends a record only outside quotes,
which depends on everything before it.  Here a file is cut into blocks of whole lines.  A first
pass finds for each block whether its end lies in a quoted field, both if its start does and if
not; put together in order, these few values tell how every block begins.  Then each block gives
its own records, and a record that goes on in the next block is joined from its pieces.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator, Sequence

from pyspark import RDD
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.sources import files as file_sources

BLOCK_BYTES = 64 << 20
SPLIT_ABOVE = 128 << 20  # smaller files are each read by one task

_WHOLE = re.compile(r"[][{}*?,\\]|\.(gz|bz2|zst|lz4|snappy|deflate)$")

# A field is quoted only if it begins with a quote; the first quote that is not escaped ends it.
_FIELD = r'(?:"(?:[^"\\]++|\\.)*+"[^|]*+|[^"|][^|]*+)?+'
_ENDED = {
    False: re.compile(rf"{_FIELD}(?:\|{_FIELD})*+", re.DOTALL),
    True: re.compile(rf'(?:[^"\\]++|\\.)*+"[^|]*+(?:\|{_FIELD})*+', re.DOTALL),
}


def ends_quoted(line: str, quoted: bool) -> bool:
    """Whether a line ends in a quoted field, given whether it begins in one."""
    return _ENDED[quoted].fullmatch(line) is None if '"' in line else quoted


def _survey(index: int, lines: Iterable[tuple[int, str]]) -> Iterator[tuple]:
    """``(block, first line if a file begins here, ends)`` of a block with lines; ``ends`` holds, for
    a start outside and inside quotes, whether the end is inside and whether a record ended."""
    first, plain, quoted, ended = None, False, True, [False, False]
    for k, (offset, line) in enumerate(lines):
        if k == 0:
            first = (offset, line)
        same = plain == quoted
        plain = ends_quoted(line, plain)
        quoted = plain if same else ends_quoted(line, quoted)
        ended = [ended[0] or not plain, ended[1] or not quoted]
    if first:
        yield index, first[1] if first[0] == 0 else None, ((plain, ended[0]), (quoted, ended[1]))


def _starts(blocks: Sequence[tuple]) -> dict[int, tuple[int | None, str]]:
    """For each block, the block where the record began that goes on at its start, if one does, and
    what its file has before each line break."""
    starts, opener, before = {}, None, ""
    for index, header, ends in sorted(blocks, key=lambda b: b[0]):
        if header is not None:
            opener, before = None, "\r" if header.endswith("\r") else ""
        starts[index] = opener, before
        quoted, ended = ends[opener is not None]
        if not quoted:
            opener = None
        elif opener is None or ended:
            opener = index
    return starts


def _records(index: int, lines: Iterable[tuple[int, str]], starts: dict, whole: bool) -> Iterator[tuple[int, int, str]]:
    """``(block where it began, this block, text)`` of a block's records without header: those that
    lie in it as a whole, or the pieces of the others."""
    opener, before = starts.get(index, (None, ""))
    quoted, parts, header = opener is not None, [], False
    for offset, line in lines:
        header = header or offset == 0
        quoted = ends_quoted(line, quoted)
        parts.append(line.removesuffix(before))  # also in quotes, as in Spark's reader
        if quoted:
            continue
        text = "\n".join(parts)
        if header:
            header = not text  # empty lines may stand before it
        elif opener is not None:
            if not whole:
                yield opener, index, text
        elif whole and text:
            yield index, index, text
        opener, parts = None, []
    if parts and not whole:
        yield index if opener is None else opener, index, "\n".join(parts)


def _lines(spark: SparkSession, paths: Sequence[str]) -> RDD:
    """``(offset in its file, line)``; a partition is a block, and blocks are in order."""
    return spark.sparkContext.newAPIHadoopFile(
        ",".join(paths),
        "org.apache.hadoop.mapreduce.lib.input.TextInputFormat",
        "org.apache.hadoop.io.LongWritable",
        "org.apache.hadoop.io.Text",
        conf={
            "textinputformat.record.delimiter": "\n",
            "mapreduce.input.fileinputformat.split.maxsize": str(BLOCK_BYTES),
        },
    )


def dump_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame | None:
    """The text of every record as the column ``value``, without headers; None if a file has
    carriage returns alone as line ends, which cannot be cut into blocks."""
    lines = _lines(spark, paths)
    blocks = lines.mapPartitionsWithIndex(_survey).collect()
    if any("\r" in header[:-1] for _, header, _ in blocks if header):
        return None
    starts = _starts(blocks)

    def found(whole: bool) -> DataFrame:
        cut = lines.mapPartitionsWithIndex(lambda index, own: _records(index, own, starts, whole))
        return spark.createDataFrame(cut, "opener int, block int, value string", verifySchema=False)

    pieces = F.array_sort(F.collect_list(F.struct("block", "value")))
    joined = found(False).groupBy("opener").agg(F.array_join(pieces["value"], "\n").alias("value"))
    return found(True).select("value").unionByName(joined.select("value"))


def read_large_dump(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """The rows of :func:`~quayside.sources.files.read_dump_multiline`, where several tasks share a
    file of more than ``SPLIT_ABOVE`` bytes.

    Compressed files, and paths that the file system would take for a pattern, are read whole.
    Where a text follows a closing quote against the dialect, records may be cut otherwise.
    """
    usual = file_sources.read_dump_multiline(spark, path)
    found = file_sources.data_file_sizes(spark, path)
    large = [p for p, size in found if size > SPLIT_ABOVE and not _WHOLE.search(p)]
    if not large or len(usual.inputFiles()) > len({p for p, _ in found}):  # also files of subfolders
        return usual
    records = dump_records(spark, large)
    if records is None:
        return usual
    dialect = {k: v for k, v in file_sources.DUMP_DIALECT.items() if k != "header"}
    parsed = F.from_csv("value", usual.schema.toDDL(), {**dialect, "multiLine": "true", "lineSep": "\n"})
    rows = records.select(parsed.alias("row")).select("row.*")
    small = [p for p, _ in found if p not in set(large)]
    if not small:
        return rows
    return rows.union(file_sources.read_dump_multiline(spark, small, schema=usual.schema))
