"""Undo accidental reruns of manual loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans.feeds import LINK, Feed
from quayside.sinks.tables import replace_table

LOAD = "record_ingestion_time"


def load_digests(rows: DataFrame, payload) -> DataFrame:
    """``(record_ingestion_time, rows, digest)`` of every load; loads with the same payload rows,
    equally often and in any order, have the same digest.

    The digest is the number of rows with two sums of 64-bit hashes, so tasks add up their own rows.
    A row is hashed as JSON text, where NULL differs from any value.
    """
    row = F.to_json(F.struct(*payload))
    sums = [F.sum(F.xxhash64(F.lit(seed), row).cast("decimal(38,0)")) for seed in (1, 2)]
    digest = F.struct(F.count(F.lit(1)), *sums)
    return rows.groupBy(LOAD).agg(F.count(F.lit(1)).alias("rows"), digest.alias("digest"))


def remove_repeated_loads(spark: SparkSession, table: str, feed: Feed = LINK) -> DataFrame:
    """Delete the loads of a landing table that repeat an earlier one, and report all loads.

    One row for each load: its rows before the run, and in ``repeat_of`` the earliest load with the
    same rows.  All other rows stay, repeated ones too.  The table is replaced as a whole, and only
    if there is something to delete; a second run deletes nothing.
    """
    loads = load_digests(spark.table(table), feed.payload)
    first = loads.groupBy("digest").agg(F.min(LOAD).alias("first"))
    found = loads.join(first, "digest").select(LOAD, "rows", F.when(F.col(LOAD) > F.col("first"), F.col("first")).alias("repeat_of"))
    report = spark.createDataFrame(found.collect(), found.schema)  # one row for each load
    repeats = report.where("repeat_of is not null")
    if not repeats.isEmpty():
        replace_table(spark, spark.table(table).join(F.broadcast(repeats.select(LOAD)), LOAD, "left_anti").select(*spark.table(table).columns), table)
    return report
