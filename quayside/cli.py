"""Command line: one sub-command per job, for ``spark-submit`` or ``python -m quayside``.

Each sub-command takes the job's paths and names as positional arguments and
uses the session that ``spark-submit`` configures (master, checkpoint folder,
catalog); nothing here sets a master.

    spark-submit --py-files quayside.zip quayside/cli.py land-samples /shared/dumps/samples /shared/landing/samples
    python -m quayside activity-report /shared/extract 0018c00002ZzHotAAA meeting 2022-12-15 2023-03-15
"""

from __future__ import annotations

import argparse
import sys
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from quayside.plans import activities, dictionary, exports, extract, feeds, schemas, words
from quayside.sinks import tables as table_sinks
from quayside.streaming import feeds as stream_feeds


def _feed_lander(feed: feeds.Feed) -> Callable:
    return lambda spark, a: feeds.land_feed(spark, feed, [a.src], a.dst)


def _stream_land(spark: SparkSession, a) -> DataFrame:
    stream_feeds.land_dump_stream(spark, feeds.FEEDS[a.feed], a.src, a.landing, a.checkpoint).awaitTermination()
    return spark.read.parquet(a.landing)


def _parser() -> argparse.ArgumentParser:
    p = argparse.ArgumentParser(prog="quayside", description="Batch landing and reporting jobs on Spark.")
    sub = p.add_subparsers(dest="job", required=True)

    def job(name: str, help_: str, run: Callable, *args: tuple) -> None:
        sp = sub.add_parser(name, help=help_)
        for arg in args:
            sp.add_argument(*arg[:-1], **arg[-1])
        sp.set_defaults(run=run)

    plain = {}
    job("json-to-csv", "field-list JSON documents to a numbered dictionary CSV",
        lambda s, a: dictionary.json_to_numbered_csv(s, a.src, a.table_name, a.dst),
        ("src", plain), ("table_name", plain), ("dst", plain))
    job("csv-to-parquet", "comma export to Parquet with normalised headers",
        lambda s, a: exports.csv_export_to_parquet(s, a.src, a.dst), ("src", plain), ("dst", plain))
    job("dump-to-parquet", "pipe-delimited dump to Parquet, headers and text kept",
        lambda s, a: feeds.dump_to_parquet(s, [a.src], a.dst), ("src", plain), ("dst", plain))
    job("csv-to-table", "comma export to a catalog table through a Parquet stage",
        lambda s, a: exports.csv_export_to_table(s, a.src, a.stage, a.table),
        ("src", plain), ("stage", plain), ("table", plain))
    job("land-samples", "land the sample dump", _feed_lander(feeds.SAMPLE), ("src", plain), ("dst", plain))
    job("land-signatures", "land the signature dump", _feed_lander(feeds.SIGNATURE), ("src", plain), ("dst", plain))
    job("land-links", "land the sample-signature link dump", _feed_lander(feeds.LINK), ("src", plain), ("dst", plain))
    job("inspect-dump", "dry run: read a dump, stamp the ingestion time, show rows",
        lambda s, a: feeds.inspect_dump(s, [a.src], a.n), ("src", plain), ("n", {"nargs": "?", "type": int, "default": 100}))
    job("ingest-new-dumps", "scheduled run: land dump files not landed before and record them in a ledger",
        lambda s, a: stream_feeds.ingest_new_dump_files(s, feeds.FEEDS[a.feed], a.src, a.landing, a.ledger, a.checkpoint),
        ("feed", {"choices": sorted(feeds.FEEDS)}), ("src", plain), ("landing", plain), ("ledger", plain), ("checkpoint", plain))
    job("stream-land", "land every dump file that has arrived since the last run, exactly once, then stop",
        _stream_land, ("feed", {"choices": sorted(feeds.FEEDS)}), ("src", plain), ("landing", plain), ("checkpoint", plain))
    job("promote", "append a landed staging table to its typed table, diverting bad rows",
        lambda s, a: feeds.promote_staging(s, feeds.FEEDS[a.feed], a.staging, a.target, a.quarantine),
        ("feed", {"choices": sorted(feeds.FEEDS)}), ("staging", plain), ("target", plain),
        ("quarantine", {"nargs": "?", "default": None}))
    job("avro-to-parquet", "one Avro schema to an empty typed Parquet dataset",
        lambda s, a: schemas.avro_schema_to_parquet(s, a.avsc, a.dst), ("avsc", plain), ("dst", plain))
    job("provision-tables", "one empty table per value schema in a schema folder",
        lambda s, a: schemas.provision_tables(s, a.root, a.database), ("root", plain), ("database", plain))
    job("provision-clustered", "a clustered table with one placeholder row from an Avro schema",
        lambda s, a: schemas.provision_clustered_table(s, a.avsc, a.database, a.cluster_by),
        ("avsc", plain), ("database", plain), ("cluster_by", {"nargs": "?", "default": "id"}))
    job("activity-report", "distinct ids of an account's external, undeleted activities in a local date range",
        lambda s, a: activities.activity_report(activities.activities(s, a.data_dir), a.account, a.activity_type,
                                                a.start, a.end, a.zone),
        ("data_dir", plain), ("account", plain), ("activity_type", plain), ("start", plain), ("end", plain),
        ("zone", {"nargs": "?", "default": activities.REPORT_ZONE}))
    job("split-export", "cut one entity out of a wide export into a single Parquet file",
        lambda s, a: exports.split_export(s, a.src, a.entity, a.dst),
        ("src", plain), ("entity", {"choices": sorted(exports.ENTITIES)}), ("dst", plain))
    job("split-export-by-table", "cut the entity a catalog table describes out of a wide export",
        lambda s, a: exports.split_export_by_table(s, a.src, a.table, a.prefix, a.dst),
        ("src", plain), ("table", plain), ("prefix", plain), ("dst", plain))
    job("word-count", "total pre-counted words of a table into a new table",
        lambda s, a: table_sinks.write_new_table(words.word_totals(s.table(a.src_table)), a.dst_table),
        ("src_table", plain), ("dst_table", plain))
    job("extract-csv", "copy a JDBC table to CSV, reading ranges of a column in parallel",
        lambda s, a: extract.extract_table_to_csv(s, a.url, a.table, a.column, a.upper_bound, a.dst),
        ("url", plain), ("table", plain), ("column", plain), ("upper_bound", {"type": int}), ("dst", plain))
    return p


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> DataFrame:
    """Run one job; prints up to 20 rows of its result and returns the frame."""
    args = _parser().parse_args(argv)
    session = spark or SparkSession.builder.appName(f"quayside {args.job}").getOrCreate()
    result = args.run(session, args)
    result.show(20, truncate=False)
    return result


if __name__ == "__main__":
    main(sys.argv[1:])
