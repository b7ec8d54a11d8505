"""Catalog-table writers: replace, cluster, create, append and merge.

Spark's ``mode('overwrite').saveAsTable`` drops the old table before the new
rows exist, so a failed load would lose it, and a table cannot be overwritten
from a query that reads it.  Every replacement here therefore writes a staging
table first and swaps names only once the new rows are complete.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.functions.text import named_flags
from quayside.session import run_folder
from quayside.sources.files import read_parquet_glob


def _q(name: str) -> str:
    return ".".join(f"`{p}`" for p in name.split("."))


def table_exists(spark: SparkSession, table: str) -> bool:
    """Whether the catalog knows the table."""
    return spark.catalog.tableExists(table)


def swap_in(spark: SparkSession, staging: str, table: str) -> None:
    """Move a complete staging table into place, keeping the old one until the end.

    If the final rename fails, the old table is renamed back.
    """
    old = None
    if table_exists(spark, table):
        old = f"{table}__old_{uuid.uuid4().hex[:8]}"
        spark.sql(f"ALTER TABLE {_q(table)} RENAME TO {_q(old)}")
    try:
        spark.sql(f"ALTER TABLE {_q(staging)} RENAME TO {_q(table)}")
    except Exception:
        if old is not None:
            spark.sql(f"ALTER TABLE {_q(old)} RENAME TO {_q(table)}")
        raise
    if old is not None:
        spark.sql(f"DROP TABLE IF EXISTS {_q(old)}")


def replace_with_empty_table(spark: SparkSession, schema: StructType, table: str) -> DataFrame:
    """Create or replace a table without rows; the catalog alone does it, without a job."""
    if not table_exists(spark, table):
        return spark.catalog.createTable(_q(table), source="parquet", schema=schema)
    staging = f"{table}__stage_{uuid.uuid4().hex[:8]}"
    spark.catalog.createTable(_q(staging), source="parquet", schema=schema)
    swap_in(spark, staging, table)
    return spark.table(table)


def replace_table(spark: SparkSession, df: DataFrame, table: str) -> DataFrame:
    """Replace a table's rows and schema with ``df``; the old table stays readable
    and unchanged if the write fails.  Returns the table as read after the swap."""
    staging = f"{table}__stage_{uuid.uuid4().hex[:8]}"
    try:
        df.write.mode("errorifexists").format("parquet").saveAsTable(staging)
    except Exception:
        spark.sql(f"DROP TABLE IF EXISTS {_q(staging)}")
        raise
    swap_in(spark, staging, table)
    return spark.table(table)


def truncate_load(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """Replace a table's rows and schema from the Parquet files of a folder."""
    return replace_table(spark, read_parquet_glob(spark, folder), table)


def clustered(df: DataFrame, keys: Sequence[str | Column], partitions: int | None = None) -> DataFrame:
    """Range-partition and sort on ``keys`` so each output file holds a disjoint,
    sorted key range."""
    n = partitions or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionByRange(n, *keys).sortWithinPartitions(*keys)


def write_clustered_table(
    spark: SparkSession, df: DataFrame, table: str, cluster_by: Sequence[str] = ("id",), partitions: int | None = None
) -> DataFrame:
    """Create or replace a table clustered on ``cluster_by``; one partition, for a few rows,
    saves the job that looks for the key ranges."""
    return replace_table(spark, clustered(df, list(cluster_by), partitions), table)


def write_new_table(df: DataFrame, table: str) -> DataFrame:
    """Save a result as a new table; fails if the table already exists."""
    df.write.mode("errorifexists").format("parquet").saveAsTable(table)
    return df.sparkSession.table(table)


def append_table(df: DataFrame, table: str) -> None:
    """Positional ``INSERT INTO ... SELECT``; a rerun appends the rows again."""
    df.write.insertInto(table)


# Partition column of keyed tables: a hash bucket of the key columns, and the
# table property that records how many buckets a keyed table has.
BUCKET = "_key_bucket"
BUCKETS_PROPERTY = "quayside.key_buckets"
# Table property naming the merged rows while they replace a keyed table's buckets.
PENDING_PROPERTY = "quayside.pending_merge"


def key_bucket(keys: Sequence[str], buckets: int) -> Column:
    """The bucket of a row's key: a stable hash of the key columns modulo ``buckets``."""
    return F.pmod(F.xxhash64(*[F.col(k) for k in keys]), F.lit(buckets)).cast("int")


def table_property(spark: SparkSession, table: str, name: str) -> str | None:
    """Value of a table property, or ``None``."""
    return {r.key: r.value for r in spark.sql(f"SHOW TBLPROPERTIES {_q(table)}").collect()}.get(name)


def key_buckets(spark: SparkSession, table: str) -> int | None:
    """Bucket count of a keyed table, or ``None`` for a plain table."""
    value = table_property(spark, table, BUCKETS_PROPERTY)
    return int(value) if value else None


def create_keyed_table(
    spark: SparkSession, df: DataFrame, table: str, keys: Sequence[str], buckets: int = 64
) -> DataFrame:
    """Create a new table partitioned by key-hash bucket, so later merges
    rewrite only the buckets their batches touch; fails if the table exists.

    A partitioned table is never renamed: the catalog keeps each partition's
    location, which a rename of the table would leave behind.  Rows are grouped by
    bucket before the write, so a bucket holds few files however many tasks ran.
    """
    out = df.withColumn(BUCKET, key_bucket(keys, buckets))
    # stored with the table: an overwrite of it replaces only the partitions written
    (
        out.hint("rebalance", BUCKET).write.mode("errorifexists").format("parquet")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(BUCKET)
        .saveAsTable(table)
    )
    spark.sql(f"ALTER TABLE {_q(table)} SET TBLPROPERTIES ('{BUCKETS_PROPERTY}' = '{buckets}')")
    return spark.table(table)


def _latest(both: DataFrame, keys: Sequence[str], cols: Sequence[str], rank: Column) -> DataFrame:
    payload = [c for c in cols if c not in keys]
    order = F.struct(rank.alias("r"), F.col("_qs_src"))
    if not payload:
        return both.select(*keys).distinct()
    merged = both.groupBy(*keys).agg(F.max_by(F.struct(*payload), order).alias("_qs_row"))
    return merged.select(*keys, "_qs_row.*").select(*cols)


def merge_latest(
    spark: SparkSession,
    table: str,
    batch: DataFrame,
    keys: Sequence[str],
    rank: Column,
    buckets: int = 64,
) -> DataFrame:
    """Merge ``batch`` into ``table`` keyed by ``keys``: per key the row with the
    greatest ``rank`` stands, and on equal rank the batch row replaces the
    table row.  Absent keys are inserted; absent tables are created.  Merging
    the same batch again changes nothing.

    Per key the winner is found with ``max_by``, a map-side combinable
    aggregate, so a key carrying a large share of the rows is reduced before
    the shuffle.  An absent table is created as a keyed table with ``buckets``
    buckets.  Returns the table's rows with the batch's columns.

    On a keyed table (see :func:`create_keyed_table`) only the buckets that
    the batch touches are read (partition pruning) and overwritten (dynamic
    partition overwrite), so a merge costs in proportion to the batch, not the
    table.  A merge that is stopped while its buckets are being replaced is
    completed by the next one, or by :func:`finish_merge`.  On a plain table the merge is copy-on-write: the merged
    rows go to a staging table that is swapped in, so readers never see half a
    merge.  A keyed merge writes its merged buckets to the session's shared
    checkpoint folder before overwriting them, so that folder must be set.
    """
    cols = batch.columns
    if not table_exists(spark, table):
        first = _latest(batch.withColumn("_qs_src", F.lit(1)), keys, cols, rank)
        return create_keyed_table(spark, first, table, keys, buckets).select(*cols)
    stored_buckets = key_buckets(spark, table)
    if stored_buckets:
        return _merge_buckets(spark, table, batch, keys, rank, stored_buckets).select(*cols)
    stored = spark.table(table).select(*cols).withColumn("_qs_src", F.lit(0))
    both = stored.unionByName(batch.withColumn("_qs_src", F.lit(1)))
    return replace_table(spark, _latest(both, keys, cols, rank), table).select(*cols)


def finish_merge(spark: SparkSession, table: str) -> None:
    """Replace a keyed table's buckets by the merged rows that its property names, if any.

    Spark deletes old partitions before it moves new ones in.  The merged rows are complete
    and stay where they are, so a stop in between is mended by doing this again.
    """
    folder = table_property(spark, table, PENDING_PROPERTY)
    if folder:
        # the keyed table carries partitionOverwriteMode=dynamic as a table option,
        # so this overwrite replaces only the touched buckets
        rows = spark.read.parquet(folder).select(*spark.table(table).columns)
        rows.hint("rebalance", BUCKET).write.insertInto(table, overwrite=True)
        spark.sql(f"ALTER TABLE {_q(table)} UNSET TBLPROPERTIES ('{PENDING_PROPERTY}')")


def _merge_buckets(
    spark: SparkSession, table: str, batch: DataFrame, keys: Sequence[str], rank: Column, buckets: int
) -> DataFrame:
    finish_merge(spark, table)
    cols = batch.columns
    incoming = batch.withColumn(BUCKET, key_bucket(keys, buckets))
    touched = [r[0] for r in incoming.select(BUCKET).distinct().collect()]  # at most `buckets` ids
    if not touched:
        return spark.table(table)
    stored = spark.table(table).where(F.col(BUCKET).isin(touched)).select(*cols, BUCKET)
    both = stored.withColumn("_qs_src", F.lit(0)).unionByName(incoming.withColumn("_qs_src", F.lit(1)))
    _replace_buckets(spark, table, _latest(both, [*keys, BUCKET], [*cols, BUCKET], rank))
    return spark.table(table)


def _replace_buckets(spark: SparkSession, table: str, rows: DataFrame) -> None:
    folder = run_folder(spark, "merge")
    rows.write.parquet(folder)
    spark.sql(f"ALTER TABLE {_q(table)} SET TBLPROPERTIES ('{PENDING_PROPERTY}' = '{folder}')")
    finish_merge(spark, table)


def sync_keyed_table(spark: SparkSession, table: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Make a keyed table hold exactly ``rows`` (one for each key); returns what changed.

    One row per changed key: ``change`` is ``inserted``, ``deleted`` or ``updated``, and
    ``changed_columns`` lists the columns that differ after an update, in the order of
    ``rows``.  NULL equals NULL.  Only buckets with a change are rewritten.  A second run
    with the same rows reports and changes nothing.
    """
    finish_merge(spark, table)
    buckets, values = key_buckets(spark, table), [c for c in rows.columns if c not in keys]
    old = spark.table(table).select(*keys, F.struct(*values).alias("_old"))
    both = old.join(rows.select(*keys, F.struct(*values).alias("_new")), list(keys), "full")
    differ = named_flags([(c, ~F.col(f"_old.{c}").eqNullSafe(F.col(f"_new.{c}"))) for c in values])
    updated = F.col("_old").isNotNull() & F.col("_new").isNotNull()
    change = F.when(F.col("_old").isNull(), "inserted").when(F.col("_new").isNull(), "deleted").otherwise("updated")
    compared = both.select(*keys, change.alias("change"), F.when(updated, differ).alias("changed_columns"))
    folder = run_folder(spark, "changes")
    compared.where("changed_columns is null or size(changed_columns) > 0").write.parquet(folder)
    changes = spark.read.parquet(folder)

    touched = [r[0] for r in changes.select(key_bucket(keys, buckets)).distinct().collect()]  # at most `buckets` ids
    placed = rows.withColumn(BUCKET, key_bucket(keys, buckets)).where(F.col(BUCKET).isin(touched))
    if touched:
        _replace_buckets(spark, table, placed)
        held = {r[0] for r in placed.select(BUCKET).distinct().collect()}
        for bucket in set(touched) - held:  # all of its rows are gone
            spark.sql(f"ALTER TABLE {_q(table)} DROP IF EXISTS PARTITION ({BUCKET} = {bucket})")
    return changes
