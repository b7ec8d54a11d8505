"""Consolidated entities, repeated loads and synchronised samples."""

from __future__ import annotations

import datetime as dt
import uuid

import pytest

from quayside.plans import loads, samples
from quayside.sinks import tables

from conftest import rows_of


@pytest.fixture()
def db(spark, scratch):
    name = f"u_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def test_repeated_loads_are_deleted(spark, db):
    at = lambda n: dt.datetime(2023, 7, 1, n)
    content = {0: [("1", "a", None), ("1", "a", None)], 1: [("1", "a", None)], 2: [("1", None, "a"), ("1", "a", None)],
               3: [("1", "a", None), ("1", "a", None)], 4: [("1", "a", None), ("1", None, "a")], 5: [("1", "a", None), ("1", "a", None)]}
    rows = [(at(n), *r) for n, held in content.items() for r in held]
    spark.createDataFrame(rows, "record_ingestion_time timestamp, mid string, id string, sid string").write.saveAsTable(f"{db}.links")
    report = loads.remove_repeated_loads(spark, f"{db}.links")
    found = {r[0].hour: (r.rows, r.repeat_of and r.repeat_of.hour) for r in report.collect()}
    assert found == {0: (2, None), 1: (1, None), 2: (2, None), 3: (2, 0), 4: (2, 2), 5: (2, 0)}
    assert spark.table(f"{db}.links").count() == 5
    assert {r.repeat_of for r in loads.remove_repeated_loads(spark, f"{db}.links").collect()} == {None}
    assert spark.table(f"{db}.links").count() == 5


def test_samples_follow_a_full_dump(spark, small_dir, db):
    rows = samples.samples(spark, small_dir)
    before = rows.where("update_date < '2021-01-01' or update_date is null")
    dump = rows.where("mid not like '%7'")
    samples.create_sample_state(spark, before, f"{db}.state", buckets=8)
    old = {r.sha256: r for r in samples.latest_samples(before).collect()}
    new = {r.sha256: r for r in samples.latest_samples(dump).collect()}
    want = {}
    for key in old.keys() | new.keys():
        if key not in old or key not in new:
            want[key] = ("inserted" if key in new else "deleted", None)
        elif old[key] != new[key]:
            want[key] = ("updated", [c for c in rows.columns if old[key][c] != new[key][c]])
    report = samples.sync_samples(spark, dump, f"{db}.state")
    assert {r.sha256: (r.change, r.changed_columns) for r in report.collect()} == want
    assert {r[0] for r in want.values()} == {"inserted", "updated", "deleted"}
    state = lambda: rows_of(spark.table(f"{db}.state").select(*rows.columns))
    assert state() == rows_of(samples.latest_samples(dump).select(*rows.columns))
    assert samples.sync_samples(spark, dump, f"{db}.state").count() == 0


def test_a_bucket_without_rows_is_emptied(spark, db):
    rows = spark.createDataFrame([(f"k{i}", i) for i in range(20)], "k string, v int")
    tables.create_keyed_table(spark, rows, f"{db}.t", ["k"], buckets=16)
    left = rows.where("k = 'k3'")
    assert tables.sync_keyed_table(spark, f"{db}.t", left, ["k"]).count() == 19
    assert [r.k for r in spark.table(f"{db}.t").collect()] == ["k3"]
    assert tables.sync_keyed_table(spark, f"{db}.t", left.limit(0), ["k"]).count() == 1
    assert spark.table(f"{db}.t").count() == 0
