"""Dump folders as streams: exactly-once landing, de-duplication and a
ledgered incremental ingest.

A dump folder is read with Spark's file stream source, whose checkpoint logs
every file it has taken; files must appear atomically (written elsewhere, then
renamed in).  ``availableNow`` triggers process whatever has arrived and stop,
so the same code serves a scheduled batch run and a continuous stream.  Every
sink here is idempotent per micro-batch, so a stop at any point followed by a
restart from the checkpoint neither loses nor repeats a file.

Headers are checked against the feed's columns (``enforceSchema=false``): a
file whose header lacks a payload column fails the batch instead of landing
shifted values.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from quayside.operators import columns, relational
from quayside.plans.feeds import FEEDS, LINK, Feed, land
from quayside.session import run_instant
from quayside.sources.files import DUMP_DIALECT, path_exists


LEDGER = "file string, rows bigint, landed_at timestamp"
LINK_KEYS = "mid string, id string, sid string"


def dump_stream(spark: SparkSession, feed: Feed, source_dir: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A streaming frame of a feed's dump files (payload columns as strings)."""
    schema = ", ".join(f"`{c}` string" for c in feed.payload)
    reader = (
        spark.readStream.options(**DUMP_DIALECT)
        .option("enforceSchema", "false")
        .option("multiLine", str(feed.multi_line).lower())
        .schema(schema)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.csv(source_dir)


def land_dump_stream(
    spark: SparkSession,
    feed: Feed,
    source_dir: str,
    landing_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Land every dump file arriving in ``source_dir`` into the Parquet folder
    ``landing_dir`` in the manual-load layout, each file exactly once.

    ``record_ingestion_time`` is the micro-batch's timestamp: one value per
    processed batch.  The file sink commits each batch atomically through its
    metadata log, and the source checkpoint remembers the files taken.
    """
    rows = dump_stream(spark, feed, source_dir, max_files_per_trigger)
    landed = columns.land_columns(rows, list(feed.payload), F.current_timestamp())
    return (
        landed.writeStream.format("parquet")
        .option("path", landing_dir)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def dedupe_link_stream(
    spark: SparkSession, source_dir: str, table_dir: str, checkpoint_dir: str, max_files_per_trigger: int | None = None
) -> StreamingQuery:
    """Append each distinct (mid, id, sid) once to ``table_dir``, however many
    files repeat it.

    The keys seen so far live in the streaming state store (checkpointed with
    the query); for very large key sets use the RocksDB state store provider.
    """
    rows = dump_stream(spark, LINK, source_dir, max_files_per_trigger)
    return (
        rows.dropDuplicates(["mid", "id", "sid"])
        .writeStream.format("parquet")
        .option("path", table_dir)
        .option("checkpointLocation", checkpoint_dir)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def release_complete_links(
    spark: SparkSession,
    inbox: Mapping[str, str],
    table_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append each distinct link to ``table_dir`` once, as soon as a sample with its mid and a
    signature with its sid have arrived.

    ``inbox`` maps the feeds' names to their dump folders, which fill in any order.  Each
    micro-batch first stores the keys that it brings as Parquet with the checkpoint; then all links
    that have arrived and are not in the table yet meet all ids that have arrived, in ordinary
    joins.  So links wait on disk, without a time limit, and not in the executors' memory.  A batch
    that is repeated after a stop replaces its keys and adds only the links that the table lacks.
    """
    arrived = f"{checkpoint_dir}/arrived"
    wanted = {"link": LINK.payload, "sample": ["mid"], "signature": ["sid"]}
    stream = lambda name: dump_stream(spark, FEEDS[name], inbox[name], max_files_per_trigger).select(
        F.lit(name).alias("feed"), *[(F.col(c) if c in wanted[name] else F.lit(None).cast("string")).alias(c) for c in LINK.payload]
    )
    if not path_exists(spark, table_dir):
        spark.createDataFrame([], LINK_KEYS).write.parquet(table_dir)

    def release(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").partitionBy("feed").parquet(f"{arrived}/batch={batch_id}")
        rows = spark.read.schema(f"{LINK_KEYS}, feed string").parquet(arrived)
        links, mids, sids = (rows.where(F.col("feed") == name).select(*wanted[name]) for name in wanted)
        if any(part.isEmpty() for part in (mids, sids, links)):  # nothing can be complete yet
            return
        complete = links.join(relational.per_key_side(sids.distinct()), "sid", "left_semi")
        complete = complete.join(relational.per_key_side(mids.distinct()), "mid", "left_semi").select(*LINK.payload).alias("complete")
        released = spark.read.schema(LINK_KEYS).parquet(table_dir).alias("released")
        known = [F.col(f"complete.{c}").eqNullSafe(F.col(f"released.{c}")) for c in LINK.payload]
        complete.join(released, known, "left_anti").distinct().write.mode("append").parquet(table_dir)

    return (
        stream("link").unionByName(stream("sample")).unionByName(stream("signature"))
        .writeStream.foreachBatch(release)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def link_release_state(spark: SparkSession, links: DataFrame, table_dir: str) -> DataFrame:
    """Every distinct link row that has arrived, and whether it was released to ``table_dir``."""
    keys = ["mid", "id", "sid"]
    released = spark.read.schema(LINK_KEYS).parquet(table_dir).withColumn("_released", F.lit(True))
    both = links.select(*keys).withColumn("_released", F.lit(False)).unionByName(released)
    return both.groupBy(*keys).agg(F.max("_released").alias("released"))


def ingest_new_dump_files(
    spark: SparkSession,
    feed: Feed,
    source_dir: str,
    landing_dir: str,
    ledger_dir: str,
    checkpoint_dir: str,
    max_files_per_trigger: int | None = None,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """One scheduled run: land the dump files not yet processed and record them.

    Each micro-batch writes its landed rows to ``landing_dir/batch=<id>`` and
    one ledger row per file (file, rows, landed_at) to ``ledger_dir/batch=<id>``,
    both replacing that batch's folder, so replaying a batch after a crash
    rewrites the same folders instead of adding rows.  Files that hold only a header
    show in no batch; the run records them at its end.  ``landed_at`` is one
    value for the whole run.  Returns the ledger after the run.
    """
    if not path_exists(spark, source_dir):
        return read_ledger(spark, ledger_dir)
    landed_at = at or run_instant()
    listed = spark.read.format("binaryFile").load(source_dir).select(F.col("_metadata.file_path").alias("file"))
    new = listed.join(read_ledger(spark, ledger_dir), "file", "left_anti").collect()  # as many as this run takes
    waiting = spark.createDataFrame(new, "file string")
    rows = dump_stream(spark, feed, source_dir, max_files_per_trigger).withColumn(
        "_file", F.col("_metadata.file_path")
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()
        try:
            land(batch, feed, landed_at).write.mode("overwrite").parquet(f"{landing_dir}/batch={batch_id}")
            ledger = batch.groupBy(F.col("_file").alias("file")).agg(F.count(F.lit(1)).alias("rows"))
            ledger = ledger.withColumn("landed_at", F.lit(landed_at).cast("timestamp"))
            ledger.write.mode("overwrite").parquet(f"{ledger_dir}/batch={batch_id}")
        finally:
            batch.unpersist()

    query = (
        rows.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    bare = waiting.join(read_ledger(spark, ledger_dir), "file", "left_anti")
    if not bare.isEmpty():
        entries = bare.select("file", F.lit(0).cast("bigint").alias("rows"), F.lit(landed_at).cast("timestamp").alias("landed_at"))
        entries.write.parquet(f"{ledger_dir}/batch=run-{uuid.uuid4().hex}")
    return read_ledger(spark, ledger_dir)


def read_ledger(spark: SparkSession, ledger_dir: str) -> DataFrame:
    """The ledger of landed files: file, rows, landed_at."""
    if not path_exists(spark, ledger_dir):  # nothing has arrived yet
        return spark.createDataFrame([], LEDGER)
    return spark.read.schema(LEDGER).parquet(ledger_dir).select("file", "rows", "landed_at")


def read_landing(spark: SparkSession, landing_dir: str) -> DataFrame:
    """The landing rows of every committed batch."""
    return spark.read.parquet(landing_dir).drop("batch")
