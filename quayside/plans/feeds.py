"""Dump-to-table flow for the malware-intelligence feeds.

Three feeds arrive as pipe-delimited database dumps: samples, signatures and
the links between them.  Each is

1. **validated**: every dump file's header is checked against the feed's
   payload columns before any row is read;
2. **landed**: read as strings, wrapped in the manual-load envelope and written
   to a landing Parquet folder (replacing it);
3. **promoted**: appended positionally to a typed catalog table with the
   numeric columns cast to ``decimal(38,9)``; rows whose numeric text cannot be
   cast are diverted to a quarantine table instead of failing the append.

Promoted and quarantined rows partition the landed rows exactly.
"""

from __future__ import annotations

import datetime as _dt
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from quayside.functions import numbers, text
from quayside.operators import columns, relational
from quayside.session import run_instant
from quayside.sinks import files as file_sinks
from quayside.sinks import tables as table_sinks
from quayside.sources import dumps
from quayside.sources import files as file_sources


@dataclass(frozen=True)
class Feed:
    """A dump feed: its payload columns in landing order, the columns promoted
    to decimals, and whether quoted fields may span lines."""

    name: str
    payload: tuple[str, ...]
    numeric: tuple[str, ...]
    multi_line: bool


# Payload columns of each feed, in dump (and landing) order, and the columns
# that become decimal(38,9) on promotion.
SAMPLE = Feed(
    "sample",
    ("filetype", "sha256", "mid", "source", "type", "analysis", "platform", "update_date",
     "sha1", "size", "family", "create_date", "md5", "status"),
    ("filetype", "mid", "source", "size", "status"),
    True,
)
SIGNATURE = Feed(
    "signature",
    ("severity", "min_version", "build_version", "type", "update_date", "sid", "max_version",
     "xml", "wildfire", "name", "category", "create_date", "status", "regression_time"),
    ("severity", "min_version", "build_version", "type", "sid", "max_version", "wildfire",
     "status", "regression_time"),
    True,
)
LINK = Feed("link", ("mid", "id", "sid"), ("mid", "id", "sid"), False)
FEEDS = {f.name: f for f in (SAMPLE, SIGNATURE, LINK)}

LANDING_HEAD = ("pubsub_attribute_metadata", "retry_attempt_number", "record_ingestion_time")
LANDING_TAIL = ("action", "metadata")


def landing_columns(feed: Feed) -> list[str]:
    """Column names of a feed's landing layout, in order."""
    return [*LANDING_HEAD, *feed.payload, *LANDING_TAIL]


def typed_schema(feed: Feed) -> str:
    """DDL of the typed table of a feed, in landing column order."""
    cols = ["pubsub_attribute_metadata string", "retry_attempt_number int", "record_ingestion_time timestamp"]
    cols += [f"`{c}` {numbers.WAREHOUSE_DECIMAL if c in feed.numeric else 'string'}" for c in feed.payload]
    cols += ["action string", "metadata string"]
    return ", ".join(cols)


# ------------------------------------------------------------------ validate

def header_report(spark: SparkSession, feed: Feed, paths: Sequence[str]) -> DataFrame:
    """One row per dump file: ``file, feed, missing, extra, status``.

    ``missing`` lists expected payload columns absent from the header, in
    expected order; ``extra`` lists header names that are not expected, in
    header order; ``status`` is ``ok`` when both are empty, else ``rejected``.
    """
    expected = F.array(*[F.lit(c) for c in feed.payload])
    heads = file_sources.read_headers(spark, list(paths))
    missing = F.filter(expected, lambda c: ~F.array_contains(F.col("columns"), c))
    extra = F.filter(F.col("columns"), lambda c: ~F.array_contains(expected, c))
    out = heads.select(
        "file", F.lit(feed.name).alias("feed"), missing.alias("missing"), extra.alias("extra")
    )
    ok = (F.size("missing") == 0) & (F.size("extra") == 0)
    return out.withColumn("status", F.when(ok, "ok").otherwise("rejected"))


def validate_dump_headers(spark: SparkSession, files_by_feed: dict[str, Sequence[str]]) -> DataFrame:
    """Header report over several feeds' files."""
    reports = [header_report(spark, FEEDS[name], paths) for name, paths in files_by_feed.items()]
    if not reports:
        raise ValueError("no feeds given")
    out = reports[0]
    for r in reports[1:]:
        out = out.unionByName(r)
    return out


# --------------------------------------------------------------------- land

def read_feed_dump(spark: SparkSession, feed: Feed, paths: Sequence[str]) -> DataFrame:
    """The payload columns of a feed's dump files, as strings.

    Files are grouped by header so that files whose columns come in another
    order are still read by name.  A file lacking a payload column fails the
    job before any row is read; extra columns are dropped.
    """
    paths = list(paths)
    heads = file_sources.read_headers(spark, paths).collect()
    if not heads:
        raise ValueError(f"no dump files found at {paths}")
    bad = {r.file: [c for c in feed.payload if c not in r.columns] for r in heads}
    bad = {f: m for f, m in bad.items() if m}
    if bad:
        raise ValueError(f"dump files lack payload columns: {bad}")
    groups: dict[tuple, list[str]] = {}
    for r in heads:
        groups.setdefault(tuple(r.columns), []).append(r.file)
    reader = dumps.read_large_dump if feed.multi_line else file_sources.read_dump
    parts = [columns.select_columns(reader(spark, files), feed.payload) for files in groups.values()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def land(df: DataFrame, feed: Feed, at: _dt.datetime) -> DataFrame:
    """Wrap payload rows in the manual-load landing layout."""
    return columns.land_columns(df, list(feed.payload), at)


def land_feed(
    spark: SparkSession, feed: Feed, paths: Sequence[str], dst: str, at: _dt.datetime | None = None
) -> DataFrame:
    """Read a feed's dump files and land them in ``dst`` (replaced); returns the
    landing folder as read back."""
    landed = land(read_feed_dump(spark, feed, paths), feed, at or run_instant())
    file_sinks.write_parquet(landed, dst)
    return spark.read.parquet(dst)


def land_accepted_files(
    spark: SparkSession, feed: Feed, paths: Sequence[str], dst: str, at: _dt.datetime | None = None
) -> DataFrame:
    """Validate every dump file's header, then land only the files that carry
    all payload columns (extra columns are dropped on landing) into ``dst``.

    Returns the header report; rejected files are listed there and never
    read.  When no file is accepted nothing is written.
    """
    report = header_report(spark, feed, paths).persist()
    accepted = [r.file for r in report.where(F.size("missing") == 0).select("file").collect()]
    if accepted:
        land_feed(spark, feed, accepted, dst, at)
    return report


def land_sample_events(spark: SparkSession, paths: Sequence[str], dst: str, at=None) -> DataFrame:
    """Land the sample dump as the 19-column sample landing table."""
    return land_feed(spark, SAMPLE, paths, dst, at)


def land_signature_events(spark: SparkSession, paths: Sequence[str], dst: str, at=None) -> DataFrame:
    """Land the signature dump as the 19-column signature landing table."""
    return land_feed(spark, SIGNATURE, paths, dst, at)


def land_signature_sample_links(spark: SparkSession, paths: Sequence[str], dst: str, at=None) -> DataFrame:
    """Land the link dump (one record per line) as the 8-column link landing table."""
    return land_feed(spark, LINK, paths, dst, at)


def dump_to_parquet(spark: SparkSession, paths: Sequence[str], dst: str) -> DataFrame:
    """A multi-line dump to Parquet with header names and string values kept."""
    file_sinks.write_parquet(dumps.read_large_dump(spark, list(paths)), dst)
    return spark.read.parquet(dst)


def inspect_dump(spark: SparkSession, paths: Sequence[str], n: int = 100, at=None) -> DataFrame:
    """Dry run: read a dump, stamp the ingestion time and preview ``n`` rows.

    Quoted fields may span lines, so the dump is read record-wise; nothing is
    written and the scan stops once ``n`` rows are found.
    """
    rows = file_sources.read_dump_multiline(spark, list(paths))
    return relational.preview(columns.with_ingestion_time(rows, at), n)


# ------------------------------------------------------------------ promote

def numeric_ok(feed: Feed):
    """True when every numeric column is NULL or fits ``decimal(38,9)``."""
    cond = F.lit(True)
    for c in feed.numeric:
        cond = cond & numbers.is_valid_numeric(c)
    return cond


def bad_columns(feed: Feed):
    """Names of the numeric columns holding text that cannot be cast, in order."""
    return text.named_flags([(c, ~numbers.is_valid_numeric(c)) for c in feed.numeric])


def typed_rows(landed: DataFrame, feed: Feed) -> DataFrame:
    """Landed rows with valid numeric text, cast, in landing column order."""
    good = landed.where(numeric_ok(feed))
    return good.select(
        *[
            numbers.cast_numeric(c).alias(c) if c in feed.numeric else F.col(c)
            for c in landing_columns(feed)
        ]
    )


def quarantine_rows(landed: DataFrame, feed: Feed) -> DataFrame:
    """Payload of landed rows with invalid numeric text, plus ``bad_columns``."""
    bad = landed.where(~numeric_ok(feed))
    return bad.select(*feed.payload, bad_columns(feed).alias("bad_columns"))


def ensure_table(spark: SparkSession, table: str, ddl: str) -> None:
    """Create an empty table with the given columns unless it exists."""
    if not spark.catalog.tableExists(table):
        spark.createDataFrame([], ddl).write.format("parquet").saveAsTable(table)


def promote_feed(
    spark: SparkSession, feed: Feed, landed: DataFrame, target: str, quarantine: str | None = None
) -> DataFrame:
    """Append valid landed rows to the typed table ``target`` and divert the
    others to ``quarantine``; returns the whole target afterwards."""
    ensure_table(spark, target, typed_schema(feed))
    table_sinks.append_table(typed_rows(landed, feed), target)
    if quarantine is not None:
        quarantine_rows(landed, feed).write.mode("append").format("parquet").saveAsTable(quarantine)
    return spark.table(target)


def promote_staging(
    spark: SparkSession, feed: Feed, staging: str, target: str, quarantine: str | None = None
) -> DataFrame:
    """Promote the rows of a staging (landing) catalog table into ``target``."""
    return promote_feed(spark, feed, spark.table(staging), target, quarantine)


def land_and_promote_all(
    spark: SparkSession,
    dumps: dict[str, Sequence[str]],
    landing_root: str,
    database: str,
    at: _dt.datetime | None = None,
) -> DataFrame:
    """Land and promote every feed; one row of stage counts per feed.

    ``dumps`` maps a feed name (``sample``, ``signature``, ``link``) to its dump
    files.  Landing folders go under ``landing_root``; typed tables
    ``<feed>_events`` and quarantine tables ``<feed>_quarantine`` go in
    ``database``.  The source, promoted and quarantined counts are observed
    metrics of the passes that land, append and divert the rows, so counting
    costs no extra read of the dumps; the landed count comes from the Parquet
    footers.  ``source_rows = landed_rows = promoted_rows + quarantined_rows``
    can then be checked by the caller.
    """
    at = at or run_instant()
    rows = []
    for name, paths in dumps.items():
        feed = FEEDS[name]
        source_obs, promoted_obs, quarantined_obs = Observation(), Observation(), Observation()
        source = read_feed_dump(spark, feed, paths).observe(source_obs, F.count(F.lit(1)).alias("n"))
        dst = f"{landing_root.rstrip('/')}/{name}"
        file_sinks.write_parquet(land(source, feed, at), dst)
        landed = spark.read.parquet(dst)
        target, quarantine = f"{database}.{name}_events", f"{database}.{name}_quarantine"
        ensure_table(spark, target, typed_schema(feed))
        typed = typed_rows(landed, feed).observe(promoted_obs, F.count(F.lit(1)).alias("n"))
        table_sinks.append_table(typed, target)
        diverted = quarantine_rows(landed, feed).observe(quarantined_obs, F.count(F.lit(1)).alias("n"))
        diverted.write.mode("append").format("parquet").saveAsTable(quarantine)
        rows.append((
            name,
            source_obs.get["n"],
            landed.count(),
            promoted_obs.get["n"],
            quarantined_obs.get["n"],
        ))
    schema = "feed string, source_rows bigint, landed_rows bigint, promoted_rows bigint, quarantined_rows bigint"
    return spark.createDataFrame(rows, schema)


def partition_by_create_day(landed_payload: DataFrame) -> DataFrame:
    """Payload rows with ``create_day``: the date text of a real
    ``YYYY-MM-DD HH:MM:SS`` create_date, else ``unknown``."""
    from quayside.functions import times

    day = F.date_format(times.parse_wall_clock("create_date", fraction=False), "yyyy-MM-dd")
    return landed_payload.withColumn("create_day", F.coalesce(day, F.lit("unknown")))


def write_samples_by_create_day(spark: SparkSession, batch: DataFrame, dst: str) -> DataFrame:
    """Write a batch of sample payload rows into ``dst`` partitioned by creation
    day, replacing only the days present in the batch; returns those days'
    partitions as read back."""
    rows = partition_by_create_day(batch.select(*SAMPLE.payload))
    file_sinks.replace_partitions(rows, dst, ["create_day"])
    days = [r.create_day for r in rows.select("create_day").distinct().collect()]  # calendar days only
    back = spark.read.schema(rows.schema).parquet(dst)
    return back.where(F.col("create_day").isin(days)).select(*SAMPLE.payload, "create_day")
