"""Live tables follow newer schema versions and keep their rows."""

from __future__ import annotations

import json
import os
import uuid

import pytest
from pyspark.sql import types as T

from quayside.plans.evolution import evolve_table, evolve_tables

from conftest import rows_of

AT = "record_ingestion_time"


def write(root, path, seconds, name, *fields):
    """Save a made-up schema version with its time of modification."""
    full = os.path.join(root, path)
    os.makedirs(os.path.dirname(full), exist_ok=True)
    with open(full, "w") as out:
        json.dump({"type": "record", "name": name, "fields": [{"name": n, "type": t} for n, t in fields]}, out)
    os.utime(full, (seconds, seconds))


@pytest.fixture()
def database(spark, scratch):
    name = f"evolved_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def test_versions_in_order_of_time(spark, scratch, database):
    inner = {"type": "record", "name": "inner", "fields": [{"name": "x", "type": "int"}]}
    write(scratch, "schemas/a/z-value.avsc", 100, "Orders", ("id", "long"), ("note", "string"))
    write(scratch, "schemas/b/a-value.avsc", 300, "orders", ("ID", "long"), ("note", "int"), ("place", inner))
    write(scratch, "schemas/b/_b-value.avsc", 200, "ORDERS", ("id", "long"), ("Due", {"type": "int", "logicalType": "date"}))
    write(scratch, "schemas/b/twice-value.avsc", 150, "orders", ("id", "long"), ("Id", "long"), ("never", "long"))
    write(scratch, "schemas/b/other-value.avsc", 150, "other", ("id", "string"))
    write(scratch, "schemas/b/c-key.avsc", 150, "orders", ("key", "long"))
    report = rows_of(evolve_tables(spark, scratch, database))
    first, second, third = ("schemas/a/z-value.avsc", "Orders"), ("schemas/b/_b-value.avsc", "Orders"), ("schemas/b/a-value.avsc", "Orders")
    other = ("schemas/b/other-value.avsc", "other")
    assert report == sorted([
        (*first, "id", "added", "bigint"), (*first, "note", "added", "string"), (*first, AT, "added", "timestamp"),
        (*second, "id", "same", "bigint"), (*second, "note", "absent", "string"), (*second, AT, "same", "timestamp"),
        (*second, "Due", "added", "date"),
        (*third, "id", "same", "bigint"), (*third, "note", "retyped", "string"), (*third, AT, "same", "timestamp"),
        (*third, "Due", "absent", "date"), (*third, "place", "added", "struct<x:int>"),
        (*other, "id", "added", "string"), (*other, AT, "added", "timestamp"),
    ])
    assert spark.table(f"{database}.orders").columns == ["id", "note", AT, "Due", "place"]


def test_rows_stay_and_read_null_in_new_columns(spark, scratch, database):
    write(scratch, "schemas/g/1-value.avsc", 100, "orders", ("id", "long"), ("note", "string"))
    evolve_tables(spark, scratch, database)
    spark.sql(f"INSERT INTO {database}.orders VALUES (1, 'old', NULL), (2, NULL, NULL)")
    write(scratch, "schemas/g/2-value.avsc", 200, "orders", ("id", "string"), ("odd `name`", "long"), ("tags", {"type": "array", "items": "string"}))
    for _ in range(2):  # running again changes nothing
        report = rows_of(evolve_tables(spark, scratch, database))
        table = spark.table(f"{database}.orders")
        assert table.columns == ["id", "note", AT, "odd `name`", "tags"]
        assert dict(table.dtypes)["id"] == "bigint"
        assert rows_of(table) == [(1, "old", None, None, None), (2, None, None, None, None)]
    assert {r[3] for r in report if r[2] == "tags"} == {"absent", "same"}
    spark.sql(f"INSERT INTO {database}.orders VALUES (3, 'new', NULL, 7, array('x'))")
    assert rows_of(table.where("id = 3")) == [(3, "new", None, 7, ("x",))]


def test_no_schemas(spark, scratch, database):
    assert evolve_tables(spark, scratch, database).count() == 0


def test_new_table_takes_no_job(spark, database):
    sc, group = spark.sparkContext, uuid.uuid4().hex
    sc.setJobGroup(group, "counted")
    evolve_table(spark, f"{database}.`made`", [T.StructField("id", T.LongType())])
    sc.setLocalProperty("spark.jobGroup.id", None)
    assert len(sc.statusTracker().getJobIdsForGroup(group)) == 0
    assert spark.table(f"{database}.made").dtypes == [("id", "bigint")]
