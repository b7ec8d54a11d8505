"""File readers: comma exports, pipe-delimited dumps, JSON documents, whole files.

Every delimited reader returns string columns only; typing happens later, at
promotion, where bad text can be diverted instead of failing a read.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from concurrent.futures import ThreadPoolExecutor
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# The export dialect shared by comma exports and database dumps: header line,
# double-quote quoting, backslash escape, \N for NULL, UTF-8.
EXPORT_DIALECT = {
    "header": "true",
    "quote": '"',
    "escape": "\\",
    "nullValue": "\\N",
    "encoding": "UTF-8",
}
# A database dump is the export dialect with '|' between fields.
DUMP_DIALECT = {**EXPORT_DIALECT, "sep": "|"}
# Writing side of the dialects: keep white space exactly as it is.
_WRITE_EXACT = {"ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false"}


def _paths(path: str | Sequence[str]) -> list[str]:
    return [path] if isinstance(path, str) else list(path)


def read_csv_export(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Comma CSV in the export dialect; every column is a string."""
    return spark.read.options(**EXPORT_DIALECT).csv(_paths(path))


def read_dump(spark: SparkSession, path: str | Sequence[str], schema: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """Pipe-delimited dump, one record per line; ``\\N`` and empty fields are NULL,
    ``""`` is the empty string.  Splittable, so large files read in parallel."""
    r = spark.read.options(**DUMP_DIALECT).option("mode", mode)
    if schema:
        r = r.schema(schema)
    return r.csv(_paths(path))


def read_dump_multiline(spark: SparkSession, path: str | Sequence[str], schema: str | None = None, mode: str = "PERMISSIVE") -> DataFrame:
    """A dump whose quoted fields may span lines.

    Spark does not split such a file, so parallelism comes from the number of files;
    :func:`quayside.sources.dumps.read_large_dump` also reads one large file in parallel.
    """
    r = spark.read.options(**DUMP_DIALECT).option("multiLine", "true").option("mode", mode)
    if schema:
        r = r.schema(schema)
    return r.csv(_paths(path))


def read_csv_plain(spark: SparkSession, path: str | Sequence[str]) -> DataFrame:
    """Header CSV with Spark's default options (``\\N`` stays text)."""
    return spark.read.option("header", "true").csv(_paths(path))


def read_json_document(spark: SparkSession, path: str | Sequence[str], schema: str | None = None) -> DataFrame:
    """Whole-file JSON; a top-level array gives one row per element.

    With a schema, a nested value read into a string field arrives as its
    compact JSON text.
    """
    r = spark.read.option("multiLine", "true")
    if schema:
        r = r.schema(schema)
    return r.json(_paths(path))


def read_parquet_glob(spark: SparkSession, folder: str) -> DataFrame:
    """Every ``*.parquet`` file under a folder, as the input of a load."""
    return spark.read.option("pathGlobFilter", "*.parquet").parquet(folder)


def write_dump(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a frame as pipe-delimited dump files in the export dialect."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").options(**DUMP_DIALECT, **_WRITE_EXACT).csv(path)


def write_csv_export(df: DataFrame, path: str, files: int | None = None) -> None:
    """Write a frame as comma CSV files in the export dialect."""
    out = df.repartition(files) if files else df
    out.write.mode("overwrite").options(**EXPORT_DIALECT, **_WRITE_EXACT).csv(path)


def data_files(spark: SparkSession, path: str | Sequence[str]) -> list[str]:
    """The data files a reader would take from paths, folders or globs: a
    folder contributes its direct children whose names do not start with
    ``_`` or ``.``."""
    return [p for p, _ in data_file_sizes(spark, path)]


def data_file_sizes(spark: SparkSession, path: str | Sequence[str]) -> list[tuple[str, int]]:
    """The files of :func:`data_files` with their sizes in bytes."""
    out = []
    for p in _paths(path):
        fs, hpath = _hadoop_fs(spark, p)
        for st in fs.globStatus(hpath) or []:
            if st.isDirectory():
                out += [(c.getPath().toString(), c.getLen()) for c in fs.listStatus(st.getPath())
                        if c.isFile() and not _is_hidden(c.getPath().getName())]
            else:
                out.append((st.getPath().toString(), st.getLen()))
    return out


def first_line(spark: SparkSession, path: str) -> str | None:
    """The first line of a (possibly compressed) text file; reads only as many
    bytes as that line needs."""
    fs, hpath = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    stream = fs.open(hpath)
    try:
        codec = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(
            spark.sparkContext._jsc.hadoopConfiguration()
        ).getCodec(hpath)
        raw = codec.createInputStream(stream) if codec is not None else stream
        return jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(raw, "UTF-8")).readLine()
    finally:
        stream.close()


def header_columns(line: str | None, sep: str = "|") -> list[str]:
    """Column names of a header line: split on the separator, byte-order mark
    removed, surrounding double quotes removed."""
    if line is None:
        return []
    names = line.lstrip("\ufeff").split(sep)
    return [n[1:-1] if len(n) >= 2 and n[0] == n[-1] == '"' else n for n in names]


def read_headers(spark: SparkSession, path: str | Sequence[str], sep: str = "|", threads: int = 32) -> DataFrame:
    """The header of every delimited file: one ``(file, columns)`` row per file.

    Only the first line of each file is read, through the Hadoop file system
    on a pool of driver threads, so validating headers costs a few kilobytes
    per file instead of a pass over the data (Spark cannot skip the splits
    after a file's first).  The result has one row per file: metadata, like a
    file listing.
    """
    files = data_files(spark, path)
    with ThreadPoolExecutor(max_workers=max(1, min(threads, len(files)))) as pool:
        lines = list(pool.map(lambda f: first_line(spark, f), files))
    rows = [(f, header_columns(line, sep)) for f, line in zip(files, lines)]
    return spark.createDataFrame(rows, "file string, columns array<string>")


@lru_cache(maxsize=1)
def _path_class(jvm):
    """Hadoop's ``Path``; looking it up takes several calls, which add up over thousands of files."""
    return jvm.org.apache.hadoop.fs.Path


def _hadoop_fs(spark: SparkSession, path: str):
    hpath = _path_class(spark.sparkContext._jvm)(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def list_files(spark: SparkSession, folder_glob: str, suffixes: Iterable[str]) -> DataFrame:
    """Files matched by a folder glob whose names end in any suffix: ``(path, length,
    modified_ms)``, the last in milliseconds since 1970.

    Only direct children of the matched folders are listed (no recursion), and
    names starting with ``_`` or ``.`` are included, which Spark's own file
    index would hide.  Listing is metadata work on the driver, as in Spark's
    file index.
    """
    fs, hpath = _hadoop_fs(spark, folder_glob)
    suffixes = tuple(suffixes)
    rows = []
    for folder in fs.globStatus(hpath) or []:
        if not folder.isDirectory():
            continue
        for st in fs.listStatus(folder.getPath()):
            name = st.getPath().getName()
            if st.isFile() and name.endswith(suffixes):
                rows.append((st.getPath().toString(), int(st.getLen()), int(st.getModificationTime())))
    return spark.createDataFrame(rows, "path string, length bigint, modified_ms bigint")


def _is_hidden(path: str) -> bool:
    name = path.rstrip("/").rsplit("/", 1)[-1]
    return name.startswith(("_", "."))


def _read_text_via_fs(spark: SparkSession, path: str) -> str:
    fs, hpath = _hadoop_fs(spark, path)
    stream = fs.open(hpath)
    try:
        jvm = spark.sparkContext._jvm
        data = jvm.org.apache.commons.io.IOUtils.toByteArray(stream)
    finally:
        stream.close()
    return bytes(data).decode("utf-8")


def read_whole_files(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """One ``(path, content)`` row per file, read with Spark's text source.

    Files whose names start with ``_`` or ``.`` are invisible to Spark's file
    sources even when named explicitly; those few are fetched through the
    Hadoop file system instead.
    """
    paths = list(paths)
    visible = [p for p in paths if not _is_hidden(p)]
    hidden = [p for p in paths if _is_hidden(p)]
    parts = []
    if visible:
        parts.append(
            spark.read.text(visible, wholetext=True).select(
                F.col("_metadata.file_path").alias("path"), F.col("value").alias("content")
            )
        )
    if hidden:
        rows = [(p, _read_text_via_fs(spark, p)) for p in hidden]
        parts.append(spark.createDataFrame(rows, "path string, content string"))
    if not parts:
        return spark.createDataFrame([], "path string, content string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_folder_texts(spark: SparkSession, folders: Sequence[str], suffix: str) -> DataFrame:
    """One ``(path, content)`` row per file below the folders whose name ends in ``suffix``.

    Folders are listed as a whole, where Spark runs one listing task for each of many named
    files.  Files whose names start with ``_`` or ``.`` are left out, as by Spark's sources.
    """
    found = spark.read.options(recursiveFileLookup="true", pathGlobFilter=f"*{suffix}").text(list(folders), wholetext=True)
    return found.select(F.col("_metadata.file_path").alias("path"), F.col("value").alias("content"))


# Where Parquet files written by Spark keep the schema of their rows.
SPARK_SCHEMA = "org.apache.spark.sql.parquet.row.metadata"


def read_parquet_schemas(spark: SparkSession, folders: Sequence[str]) -> DataFrame:
    """The columns of many small Parquet datasets: ``(folder, position, column_name, data_type)``.

    One job reads all footers.  Folders whose names start with ``_`` or ``.`` are invisible to
    it unless they are named, so those few are.
    """
    columns = "folder string, position int, column_name string, data_type string"
    if not folders:
        return spark.createDataFrame([], columns)

    def footers(batches):
        for batch in batches:
            found = []
            for path, content in zip(batch["path"], batch["content"]):
                stored = pq.read_schema(pa.BufferReader(content)).metadata[SPARK_SCHEMA.encode()]
                fields = StructType.fromJson(json.loads(stored)).fields
                found += [(path.rsplit("/", 1)[0], i, f.name, f.dataType.simpleString()) for i, f in enumerate(fields)]
            yield pd.DataFrame(found, columns=["folder", "position", "column_name", "data_type"])

    named = sorted({f if _is_hidden(f) else f.rsplit("/", 1)[0] for f in folders})
    files = spark.read.format("binaryFile").options(recursiveFileLookup="true", pathGlobFilter="*.parquet").load(named)
    wanted = spark.createDataFrame([(f,) for f in folders], "folder string")
    return files.select("path", "content").mapInPandas(footers, columns).join(wanted, "folder", "left_semi")


def write_bytes(spark: SparkSession, path: str, data: bytes) -> None:
    """Write one small file through its file system."""
    fs, target = _hadoop_fs(spark, path)
    out = fs.create(target, True)
    try:
        out.write(bytearray(data))
    finally:
        out.close()


def path_exists(spark: SparkSession, path: str) -> bool:
    """True if the file or folder exists in its file system."""
    fs, found = _hadoop_fs(spark, path)
    return fs.exists(found)


def move_path(spark: SparkSession, path: str, to: str) -> None:
    """Rename a file or folder within its file system; fails if the new name is taken."""
    fs, found = _hadoop_fs(spark, path)
    _, target = _hadoop_fs(spark, to)
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(found, target):
        raise FileExistsError(f"could not move {path} to {to}")
