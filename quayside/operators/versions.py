"""Versioned rows: current state per key and validity histories."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir


def latest_per_key(df: DataFrame, keys: Sequence[str], rank: Column) -> DataFrame:
    """One row per key: the row with the greatest ``rank`` (all columns kept).

    ``max_by`` is an ordinary aggregate with a partial step, so every task
    reduces its rows to one candidate per key before the shuffle; a key with a
    third of the rows costs no more than any other.  When ranks tie exactly the
    rows are equal in every ranked column.
    """
    others = [c for c in df.columns if c not in keys]
    best = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), rank).alias("_qs_row"))
    return best.select(*keys, "_qs_row.*").select(*df.columns)


def version_history(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    valid_from: Column,
) -> DataFrame:
    """Number each key's versions in ``order`` and give each its validity span.

    Adds ``version_no`` (1-based), ``valid_from``, ``valid_to`` (the next
    version's ``valid_from``, NULL for the last) and ``is_current``.

    A window per key would sort each key's versions in one task, so a key
    holding a third of all rows would hold a third of the work.  Instead the
    rows are range-partitioned on the keys and the first ``order`` column (Spark
    samples these values on the driver, so wide payloads stay out of them) and
    sorted within partitions;
    a key then spans one or more consecutive *blocks* (its rows inside one
    partition).  Positions and the next value are found inside each block,
    and per-block offsets come from a table of blocks, which holds at most one
    row per key and partition.  The sorted rows are checkpointed so both
    passes see one partitioning.  ``order`` must make rows of a key distinct
    (ties would be numbered in any order).
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    key_cols = [F.col(k) for k in keys]
    sorted_rows = (
        df.withColumn("_qs_from", valid_from)
        .repartitionByRange(parts, *key_cols, *order[:1])
        .sortWithinPartitions(*key_cols, *order)
        .withColumn("_qs_pid", F.spark_partition_id())
        .withColumn("_qs_pos", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    in_block = Window.partitionBy("_qs_pid", *keys).orderBy("_qs_pos")
    local = sorted_rows.withColumn("_qs_i", F.row_number().over(in_block)).withColumn(
        "_qs_next", F.lead("_qs_from").over(in_block)
    )
    blocks = sorted_rows.groupBy("_qs_pid", *keys).agg(
        F.count(F.lit(1)).alias("_qs_n"), F.min_by("_qs_from", "_qs_pos").alias("_qs_first")
    )
    across = Window.partitionBy(*keys).orderBy("_qs_pid")
    blocks = blocks.select(
        F.col("_qs_pid").alias("_qs_bpid"),
        *[F.col(k).alias(f"_qs_k_{i}") for i, k in enumerate(keys)],
        "_qs_n",
        F.coalesce(F.sum("_qs_n").over(across.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_qs_off"),
        F.lead("_qs_first").over(across).alias("_qs_next_first"),
        F.lead("_qs_pid").over(across).isNull().alias("_qs_last_block"),
    )
    cond = F.col("_qs_pid") == F.col("_qs_bpid")
    for i, k in enumerate(keys):
        cond = cond & F.col(k).eqNullSafe(F.col(f"_qs_k_{i}"))
    joined = local.join(blocks, cond)
    block_end = F.col("_qs_i") == F.col("_qs_n")
    return joined.select(
        *df.columns,
        (F.col("_qs_off") + F.col("_qs_i")).cast("int").alias("version_no"),
        F.col("_qs_from").alias("valid_from"),
        F.when(block_end, F.col("_qs_next_first")).otherwise(F.col("_qs_next")).alias("valid_to"),
        (block_end & F.col("_qs_last_block")).alias("is_current"),
    )
