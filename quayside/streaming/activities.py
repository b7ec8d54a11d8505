"""Streaming meeting counts from activity files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.plans.activities import activity_instant, is_external_meeting
from quayside.sinks.files import finish_replacement, replace_partitions_safely
from quayside.sources.files import path_exists


def hour_start(ts) -> F.Column:
    """The UTC hour an instant falls in, as ``timestamp_ntz`` (zone-free)."""
    return F.make_timestamp_ntz(F.year(ts), F.month(ts), F.dayofmonth(ts), F.hour(ts), F.lit(0), F.lit(0))


def hourly_meeting_counts(rows: DataFrame) -> DataFrame:
    """Qualifying meeting rows per (account, UTC hour), repeated rows counted."""
    at = activity_instant()
    keep = rows.where(is_external_meeting() & F.col("account_crm_id").isNotNull() & at.isNotNull())
    return keep.groupBy("account_crm_id", hour_start(at).alias("window_start")).agg(
        F.count(F.lit(1)).alias("meeting_rows")
    )


def merge_hourly_updates(spark: SparkSession, updates: DataFrame, result_dir: str) -> None:
    """Fold updated (account, hour, count) rows into the day-partitioned result.

    Only the days present in ``updates`` are rewritten: their stored rows,
    minus the updated keys, plus the updates.  Replaying the same updates gives
    the same result, also after a stop while the days were being replaced.
    """
    finish_replacement(spark, result_dir, ["day"])
    if updates.isEmpty():
        return
    keyed = updates.withColumn("day", F.to_date("window_start"))
    merged = keyed
    if path_exists(spark, result_dir):
        days = keyed.select("day").distinct()
        stored = spark.read.schema(keyed.schema).parquet(result_dir).join(days, "day", "left_semi")
        kept = stored.join(keyed.select("account_crm_id", "window_start"), ["account_crm_id", "window_start"], "left_anti")
        merged = kept.select(*keyed.columns).unionByName(keyed)
    replace_partitions_safely(merged, result_dir, ["day"])


def read_hourly_counts(spark: SparkSession, result_dir: str) -> DataFrame:
    """The maintained hourly counts, without the day partition column."""
    return spark.read.parquet(result_dir).select("account_crm_id", "window_start", "meeting_rows")


def meeting_counts_hourly_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    result_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Maintain hourly meeting counts per account in ``result_dir``.

    ``schema`` (a ``StructType`` or DDL string) is the activity files' schema.

    No watermark is set, so a late row still counts in its own hour.  The
    aggregation runs in update mode: each micro-batch emits only the groups
    whose counts changed, and those are merged into a result folder
    partitioned by day, rewriting only the touched days.  The aggregation
    state is restored from the checkpoint on restart, and a replayed batch
    merges to the same result.
    """
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    counts = hourly_meeting_counts(reader.parquet(source_dir))

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        merge_hourly_updates(spark, batch, result_dir)

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


HOURLY_MEETING_COUNTS_SQL = r"""
SELECT account_crm_id, date_trunc('hour', activity_at) AS window_start, count(*) AS meeting_rows
FROM (SELECT *, TRY_CAST(regexp_replace(activity_timestamp, '\+00(:?00)?$', '') AS TIMESTAMP) AS activity_at
      FROM crm_activities)
WHERE lower(activity_type) = 'meeting' AND coalesce(lower(external) = 'true', false)
  AND (deleted IS NULL OR lower(deleted) = 'false')
  AND (is_source_hard_deleted IS NULL OR lower(is_source_hard_deleted) = 'false')
  AND account_crm_id IS NOT NULL AND activity_at IS NOT NULL
GROUP BY 1, 2
"""
