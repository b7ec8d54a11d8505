"""Folder writers."""

from __future__ import annotations

import uuid
from collections.abc import Sequence

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from quayside.sources.files import SPARK_SCHEMA, move_path, path_exists, write_bytes


def rebalanced(df: DataFrame, partition_by: Sequence[str]) -> DataFrame:
    """Group rows by output partition before a partitioned write.

    Without it every task writes a file into every partition it holds (tasks
    x partitions small files).  The ``rebalance`` hint hashes on the partition
    columns and lets adaptive execution split a partition that holds a large
    share of the rows and merge small ones, so a hot day is written by several
    tasks rather than one.
    """
    return df.hint("rebalance", *partition_by)


def write_parquet(df: DataFrame, path: str, partition_by: Sequence[str] = ()) -> None:
    """Replace a Parquet folder; writing stays parallel."""
    if partition_by:
        rebalanced(df, partition_by).write.mode("overwrite").partitionBy(*partition_by).parquet(path)
    else:
        df.write.mode("overwrite").parquet(path)


def write_parquet_single(df: DataFrame, path: str) -> None:
    """Replace a Parquet folder with exactly one part file.

    ``repartition(1)`` rather than ``coalesce(1)`` so that the work upstream
    (a de-duplication, say) keeps its parallelism and only the final write runs
    in one task.
    """
    df.repartition(1).write.mode("overwrite").parquet(path)


# Values reach the file exactly: outer spaces stay and instants keep their microseconds.
EXACT_CSV = {
    "header": "true",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def write_csv_single(df: DataFrame, path: str, order_by: Sequence[str | Column] | None = None) -> None:
    """Replace a folder with one header CSV part file, optionally in an order.

    The optional sort is global (range-partitioned); ``coalesce(1)`` then
    concatenates the sorted partitions in order into one writer.
    """
    if order_by:
        out = df.orderBy(*order_by).coalesce(1)
    else:
        out = df.repartition(1)
    out.write.mode("overwrite").options(**EXACT_CSV).csv(path)


def write_schema_only(spark: SparkSession, schema: StructType, path: str) -> None:
    """Zero-row Parquet that carries a schema (one file), replacing the folder.

    A new folder gets its file without a Spark job, as there are no rows to work on, so
    thousands of schemas take little time.
    """
    if path_exists(spark, path):
        spark.createDataFrame([], schema).coalesce(1).write.mode("overwrite").parquet(path)
        return
    described = to_arrow_schema(schema).with_metadata({SPARK_SCHEMA: schema.json()})
    out = pa.BufferOutputStream()
    pq.write_table(described.empty_table(), out)
    write_bytes(spark, f"{path}/part-00000.parquet", out.getvalue().to_pybytes())


def replace_partitions(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite only the partitions present in ``df``; other partitions stay."""
    (
        rebalanced(df, partition_by).write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(*partition_by)
        .parquet(path)
    )


# Rows that are about to replace partitions; Spark's readers skip names that start with "_".
PENDING = "_pending"


def finish_replacement(spark: SparkSession, path: str, partition_by: Sequence[str]) -> None:
    """Complete a replacement by :func:`replace_partitions_safely` that was stopped."""
    if path_exists(spark, f"{path}/{PENDING}"):
        replace_partitions(spark.read.parquet(f"{path}/{PENDING}"), path, partition_by)
        move_path(spark, f"{path}/{PENDING}", f"{path}/_replaced/{uuid.uuid4().hex}")


def replace_partitions_safely(df: DataFrame, path: str, partition_by: Sequence[str]) -> None:
    """Overwrite the partitions present in ``df``, which may come from ``path`` itself, so that
    a stop loses no rows.

    Spark deletes old partitions before it moves new ones in, so a stop in between would lose
    rows that only the old ones had.  The new rows are therefore written aside and put under
    a fixed name first.  If that name is still there, the next replacement begins by
    completing the last one; callers that read ``path`` for a merge call
    :func:`finish_replacement` before.  The rows stay in ``_replaced`` below ``path``, where
    they can be deleted at any time.
    """
    spark = df.sparkSession
    finish_replacement(spark, path, partition_by)
    staged = f"{path}/_staged/{uuid.uuid4().hex}"
    df.write.parquet(staged)
    move_path(spark, staged, f"{path}/{PENDING}")
    finish_replacement(spark, path, partition_by)
