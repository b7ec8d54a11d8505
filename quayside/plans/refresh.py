"""Scheduled refresh of the three feeds: land new dump files and promote their rows.

Every run is one batch over nine tables: a landing, a typed and a quarantine table for
each feed.  A stop between two writes must neither lose rows nor bring any in twice, so
the tables are not appended to one after the other.  Instead

1. new files are those that the ledger does not name; their headers are checked, and a
   file that lacks a payload column is rejected whole;
2. the batch's rows are written to folders of their own, which no table shows yet;
3. one rename puts the batch into the ledger, with its files and its folders: from
   here on it counts, all of it;
4. the folders become partitions of the catalog tables.

A run that stops before step 3 leaves unused folders and nothing else; the next run takes
the same files again.  One that stops in step 4 is completed by the next run, which first
adds every partition that the ledger has and the catalog lacks.  The ledger can also
rebuild the tables in a new catalog.  Runs must not overlap.
"""

from __future__ import annotations

import datetime as _dt
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.plans import feeds
from quayside.plans.feeds import FEEDS, Feed
from quayside.session import run_instant
from quayside.sources import files as file_sources

# One row for each handled file.  ``folder`` holds the rows of the file's batch and feed.
LEDGER = "feed string, file string, status string, missing array<string>, handled_at timestamp, folder string"
LANDED, REJECTED = "landed", "rejected"
BATCH = "load_batch"


def table_schemas(feed: Feed) -> dict[str, str]:
    """Columns of a feed's three tables, by the last part of their names."""
    typed = feeds.typed_schema(feed)
    return {
        "landing": typed.replace(feeds.numbers.WAREHOUSE_DECIMAL, "string"),
        "events": typed,
        "quarantine": ", ".join(f"`{c}` string" for c in feed.payload) + ", bad_columns array<string>",
    }


def read_ledger(spark: SparkSession, root: str) -> DataFrame:
    """Every handled file with the number of its batch."""
    if not file_sources.path_exists(spark, f"{root}/ledger"):
        return spark.createDataFrame([], f"{LEDGER}, {BATCH} bigint")
    return spark.read.schema(f"{LEDGER}, {BATCH} bigint").parquet(f"{root}/ledger")


def new_files(spark: SparkSession, inbox: Mapping[str, str], ledger: DataFrame) -> DataFrame:
    """``(feed, file, missing)`` of the files that the ledger does not name."""
    found = [
        (name, file)
        for name, folder in inbox.items()
        if file_sources.path_exists(spark, folder)
        for file in file_sources.data_files(spark, folder)
    ]
    waiting = spark.createDataFrame(found, "feed string, file string").join(ledger, ["feed", "file"], "left_anti")
    files = {name: [] for name in inbox}
    for row in waiting.collect():  # as many as arrived since the last run
        files[row.feed].append(row.file)
    reports = [feeds.header_report(spark, FEEDS[name], paths) for name, paths in files.items() if paths]
    rows = [r for report in reports for r in report.select("feed", "file", "missing").collect()]
    return spark.createDataFrame(rows, "feed string, file string, missing array<string>")


def write_rows(df: DataFrame, folder: str) -> None:
    """Write rows of a batch to a new folder."""
    df.write.mode("errorifexists").parquet(folder)


def write_batch(spark: SparkSession, feed: Feed, files: list[str], folder: str, at: _dt.datetime) -> None:
    """Land the files' rows and split them into typed and quarantined ones."""
    write_rows(feeds.land(feeds.read_feed_dump(spark, feed, files), feed, at), f"{folder}/landing")
    landed = spark.read.parquet(f"{folder}/landing")
    write_rows(feeds.typed_rows(landed, feed), f"{folder}/events")
    write_rows(feeds.quarantine_rows(landed, feed), f"{folder}/quarantine")


def commit(spark: SparkSession, root: str, batch: int, entries: DataFrame) -> None:
    """Put a batch into the ledger by one rename."""
    staged = f"{root}/staged/{uuid.uuid4().hex}"
    entries.coalesce(1).write.parquet(staged)
    fs, target = file_sources._hadoop_fs(spark, f"{root}/ledger/{BATCH}={batch}")
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(staged), target):
        raise RuntimeError(f"batch {batch} is in the ledger already: two runs overlapped")


def show_committed(spark: SparkSession, root: str, database: str, names) -> None:
    """Make the catalog tables show exactly the batches of the ledger."""
    landed = read_ledger(spark, root).where(F.col("status") == LANDED).select("feed", BATCH, "folder").distinct()
    folders = {(r.feed, r[BATCH]): r.folder for r in landed.collect()}  # one for each run and feed
    for name in names:
        for kind, columns in table_schemas(FEEDS[name]).items():
            table = f"{database}.{name}_{kind}"
            # an external table: dropping it leaves the rows, and a later run shows them again
            spark.sql(
                f"CREATE TABLE IF NOT EXISTS {table} ({columns}, {BATCH} bigint) USING parquet "
                f"PARTITIONED BY ({BATCH}) LOCATION '{root}/tables/{name}_{kind}'"
            )
            shown = {int(r[0].split("=")[1]) for r in spark.sql(f"SHOW PARTITIONS {table}").collect()}
            missing = [(batch, folder) for (feed, batch), folder in sorted(folders.items()) if feed == name and batch not in shown]
            if missing:
                parts = " ".join(f"PARTITION ({BATCH}={batch}) LOCATION '{folder}/{kind}'" for batch, folder in missing)
                spark.sql(f"ALTER TABLE {table} ADD {parts}")


def refresh_feeds(
    spark: SparkSession, inbox: Mapping[str, str], root: str, database: str, at: _dt.datetime | None = None
) -> DataFrame:
    """One scheduled run over the feeds' inbox folders; returns the files it handled.

    ``inbox`` maps a feed name (``sample``, ``signature``, ``link``) to its folder, where
    files must appear whole and under new names.  ``root`` keeps the ledger and the rows,
    ``database`` the tables ``<feed>_landing``, ``<feed>_events`` and ``<feed>_quarantine``.
    """
    root = root.rstrip("/")
    show_committed(spark, root, database, inbox)
    ledger = read_ledger(spark, root)
    files = new_files(spark, inbox, ledger).collect()
    batch = (ledger.agg(F.max(BATCH)).first()[0] or 0) + 1
    at = at or run_instant()
    rows = []
    for name in inbox:
        own = [f for f in files if f.feed == name]
        accepted = [f.file for f in own if not f.missing]
        folder = f"{root}/rows/{name}-{batch}-{uuid.uuid4().hex[:12]}"
        if accepted:
            write_batch(spark, FEEDS[name], accepted, folder, at)
        rows += [(name, f.file, REJECTED if f.missing else LANDED, f.missing, at, None if f.missing else folder) for f in own]
    entries = spark.createDataFrame(rows, LEDGER)
    if rows:
        commit(spark, root, batch, entries)
        show_committed(spark, root, database, inbox)
    return entries


def refresh_summary(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Per feed: rows of its landing, typed and quarantine table, and rejected files."""
    rejected = read_ledger(spark, root.rstrip("/")).where(F.col("status") == REJECTED)
    out = None
    for name in FEEDS:
        counts = [
            spark.table(f"{database}.{name}_{kind}").agg(F.count(F.lit(1)).alias(column))
            for kind, column in (("landing", "landed_rows"), ("events", "promoted_rows"), ("quarantine", "quarantined_rows"))
        ]
        counts.append(rejected.where(F.col("feed") == name).agg(F.count(F.lit(1)).alias("rejected_files")))
        row = counts[0]
        for other in counts[1:]:  # one row each
            row = row.crossJoin(other)
        row = row.select(F.lit(name).alias("feed"), "*")
        out = row if out is None else out.unionByName(row)
    return out
