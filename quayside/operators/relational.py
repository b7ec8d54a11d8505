"""Relational operators: grouping, numbering, ordering, limits and unions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.session import shared_dir


def sum_by(df: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """Grouped sum that keeps the value column's name (map-side combined)."""
    return df.groupBy(*keys).agg(F.sum(value).alias(value))


def distinct_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """``GROUP BY`` with no aggregate."""
    return df.select(*keys).distinct()


def drop_duplicate_rows(df: DataFrame) -> DataFrame:
    """Whole-row deduplication; NULL equals NULL."""
    return df.dropDuplicates()


def sort_rows(df: DataFrame, keys: Sequence[str | Column]) -> DataFrame:
    """Global ascending sort (range-partitioned by Spark)."""
    return df.orderBy(*keys)


def preview(df: DataFrame, n: int, order_by: Sequence[str | Column] | None = None) -> DataFrame:
    """The first ``n`` rows; with ``order_by`` a repeatable top-k."""
    return (df.orderBy(*order_by) if order_by else df).limit(n)


def union_all(a: DataFrame, b: DataFrame) -> DataFrame:
    """Positional union that keeps duplicates."""
    return a.union(b)


def per_key_side(df: DataFrame) -> DataFrame:
    """Prepare the per-key side of a join (one row per key: distinct keys or
    per-key results) so that adaptive execution can split a hot key on the
    other side.

    Spark splits a skewed sort-merge-join partition only when both inputs are
    plain shuffles; a side computed by an aggregation hides its shuffle under
    the aggregate, and the hot partition would then be joined by one task.
    Dealing the small side out by a hash that is not the join key makes the join
    add a plain shuffle of its own above the aggregate.
    """
    return df.repartition(F.xxhash64(*df.columns))


def top_n(df: DataFrame, n: int, order_by: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``n`` rows in ``order_by`` order, numbered 1..n in column ``rank``.

    ``orderBy().limit()`` plans as a per-partition top-k merged at the end, so
    no task sees more than ``n`` rows of another; the final numbering runs over
    at most ``n`` rows.
    """
    top = df.orderBy(*order_by).limit(n)
    numbered = top.withColumn(rank, F.row_number().over(Window.orderBy(*order_by)))
    return numbered.select(rank, *[c for c in df.columns])


def number_rows(
    df: DataFrame,
    order_by: Sequence[Column],
    partition_by: Sequence[str | Column] | None = None,
    name: str = "row_num",
) -> DataFrame:
    """1-based ``int`` row numbers in ``order_by`` order.

    Without ``partition_by`` the numbering is global and never funnels the
    table through one task: the rows are range-partitioned on the ordering,
    each partition is sorted and numbered locally, and a per-partition offset
    (one row per partition, so a proven-small broadcast) is added.  The
    range-partitioned rows are checkpointed so both passes see the same
    partitioning.  With ``partition_by`` (column names) each group is
    numbered the same way, by range-partitioned blocks with per-block offsets
    (see :func:`quayside.operators.versions.version_history`), so one group
    holding a large share of the rows is numbered by many tasks.
    """
    if partition_by:
        from quayside.operators.versions import version_history

        numbered = version_history(df, list(partition_by), order_by, F.lit(None))
        return numbered.withColumnRenamed("version_no", name).drop("valid_from", "valid_to", "is_current")
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = (
        df.repartitionByRange(parts, *order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_qs_pid", F.spark_partition_id())
        .withColumn("_qs_mono", F.monotonically_increasing_id())
        .checkpoint(eager=True)
    )
    counts = tagged.groupBy("_qs_pid").agg(F.count(F.lit(1)).alias("_qs_n"))
    offsets = counts.withColumn(
        "_qs_off",
        F.coalesce(
            F.sum("_qs_n").over(Window.orderBy("_qs_pid").rowsBetween(Window.unboundedPreceding, -1)),
            F.lit(0),
        ),
    ).select("_qs_pid", "_qs_off")
    local = F.col("_qs_mono") - F.shiftleft(F.col("_qs_pid").cast("bigint"), 33)
    out = tagged.join(F.broadcast(offsets), "_qs_pid").withColumn(
        name, (F.col("_qs_off") + local + F.lit(1)).cast("int")
    )
    return out.drop("_qs_pid", "_qs_mono", "_qs_off")


def running_totals(df: DataFrame, order_by: str, names: Sequence[str]) -> DataFrame:
    """Replace each named column by its sum over all rows up to and including this one.

    ``order_by`` differs in all rows.  As in :func:`number_rows`, rows are range-partitioned,
    summed inside each partition, and lifted by the sums of the partitions before, so no task
    holds them all.
    """
    spark = df.sparkSession
    shared_dir(spark)
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    tagged = df.repartitionByRange(parts, order_by).withColumn("_qs_pid", F.spark_partition_id()).checkpoint(eager=True)
    before = Window.orderBy("_qs_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = tagged.groupBy("_qs_pid").agg(*[F.sum(c).alias(f"_qs_{i}") for i, c in enumerate(names)])
    offsets = offsets.select("_qs_pid", *[F.coalesce(F.sum(f"_qs_{i}").over(before), F.lit(0)).alias(f"_qs_{i}") for i in range(len(names))])
    inside = Window.partitionBy("_qs_pid").orderBy(order_by).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    lifted = {c: F.sum(c).over(inside) + F.col(f"_qs_{i}") for i, c in enumerate(names)}
    return tagged.join(F.broadcast(offsets), "_qs_pid").withColumns(lifted).select(*df.columns)
