"""Command-line jobs, run in-process on a test session."""

from __future__ import annotations

import os

import pytest

from quayside import cli
from quayside.plans import activities
from quayside.sources import files as file_sources

from conftest import rows_of


def test_activity_report_command(spark, small_dir):
    out = cli.main(["activity-report", small_dir, activities.REPORT_ACCOUNT, "meeting", activities.REPORT_START,
                    activities.REPORT_END], spark=spark)
    assert rows_of(out) == rows_of(activities.external_meeting_uids_report(spark, small_dir))


def test_land_links_command(spark, scratch):
    src = f"{scratch}/dump"
    file_sources.write_dump(spark.createDataFrame([("1", "2", "3")], "mid string, id string, sid string"), src, files=1)
    out = cli.main(["land-links", src, f"{scratch}/land"], spark=spark)
    assert [(r.mid, r.id, r.sid) for r in out.collect()] == [("1", "2", "3")]
    assert os.path.isdir(f"{scratch}/land")


def test_unknown_job_is_rejected(spark):
    with pytest.raises(SystemExit):
        cli.main(["no-such-job"], spark=spark)


def test_ingest_command_lands_each_file_once(spark, scratch):
    inbox = f"{scratch}/inbox"
    file_sources.write_dump(spark.createDataFrame([("1", "2", "3"), ("4", "5", "6")], "mid string, id string, sid string"), inbox, files=2)
    args = ["ingest-new-dumps", "link", inbox, f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/ck"]
    first = cli.main(args, spark=spark).collect()
    second = cli.main(args, spark=spark).collect()
    assert sum(r.rows for r in first) == 2 and sorted(first) == sorted(second)


def _write(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_file_commands(spark, scratch):
    import json
    import uuid

    db = f"c_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    _write(f"{scratch}/fields/a.json", json.dumps([{"name": "b", "type": "X"}, {"name": "a", "type": {"t": 1}}]))
    assert cli.main(["json-to-csv", f"{scratch}/fields/a.json", "inventory", f"{scratch}/dict"], spark=spark).count() == 2
    _write(f"{scratch}/export/e.csv", "Tenant Id,Machine  Hostname\n1,h\n")
    assert cli.main(["csv-to-parquet", f"{scratch}/export/e.csv", f"{scratch}/pq"], spark=spark).columns == ["tenant_id", "machine__hostname"]
    assert cli.main(["csv-to-table", f"{scratch}/export/e.csv", f"{scratch}/stage", f"{db}.inv"], spark=spark).count() == 1
    _write(f"{scratch}/dump/d.csv", 'mid|id|sid\n1|"a\nb"|3\n')
    assert cli.main(["dump-to-parquet", f"{scratch}/dump/d.csv", f"{scratch}/dpq"], spark=spark).first().id == "a\nb"
    assert cli.main(["inspect-dump", f"{scratch}/dump/d.csv", "5"], spark=spark).count() == 1
    _write(f"{scratch}/links/l.csv", "mid|id|sid\n1|x|3\n")
    cli.main(["land-links", f"{scratch}/links/l.csv", f"{scratch}/landed"], spark=spark)
    spark.read.parquet(f"{scratch}/landed").write.format("parquet").saveAsTable(f"{db}.staging")
    promoted = cli.main(["promote", "link", f"{db}.staging", f"{db}.typed", f"{db}.bad"], spark=spark)
    assert promoted.count() == 0 and spark.table(f"{db}.bad").count() == 1
    _write(f"{scratch}/plain/p.csv", "tenant_id,tenant_name,tenant_creation_date\n7,T,2022-05-20 18:11:30\n")
    assert cli.main(["split-export", f"{scratch}/plain/p.csv", "tenant", f"{scratch}/tenants"], spark=spark).count() == 1
    spark.createDataFrame([("w", 2, "c", 1), ("w", 3, "c", 1)], "word string, word_count bigint, corpus string, corpus_date bigint") \
        .write.format("parquet").saveAsTable(f"{db}.words")
    assert cli.main(["word-count", f"{db}.words", f"{db}.totals"], spark=spark).collect() == [("w", 5)]


def test_schema_commands(spark, scratch):
    import json
    import uuid

    db = f"v_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    schema = {"type": "record", "name": "acct", "fields": [{"name": "id", "type": "long"}, {"name": "n", "type": "string"}]}
    _write(f"{scratch}/root/schemas/g/acct-value.avsc", json.dumps(schema))
    avsc = f"{scratch}/root/schemas/g/acct-value.avsc"
    assert cli.main(["avro-to-parquet", avsc, f"{scratch}/empty"], spark=spark).columns == ["id", "n", "record_ingestion_time"]
    assert cli.main(["provision-tables", f"{scratch}/root", db], spark=spark).first().status == "created"
    assert cli.main(["provision-clustered", avsc, db], spark=spark).first().n == "dummy"
