"""Projections onto a table's layout, the landing envelope, unions and typed empty frames."""

from __future__ import annotations

import datetime as dt
import json
import uuid

import pytest

from quayside.operators import columns, relational
from quayside.sources.tables import read_table

AT = dt.datetime(2023, 5, 1, 12, tzinfo=dt.timezone.utc)


def test_wide_rows_take_a_tables_layout(spark, scratch):
    db = f"c_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    spark.sql(f"CREATE TABLE {db}.t (b string, a bigint, loaded timestamp) USING parquet")
    wide = spark.createDataFrame([(1, "x", "spare")], "a int, b string, c string")
    rows = columns.conform_to_table(wide, spark, f"{db}.t", exclude=["loaded"])
    assert rows.dtypes == [("b", "string"), ("a", "int")]  # no cast
    columns.with_ingestion_time(rows, AT, "loaded").write.insertInto(f"{db}.t")
    assert [tuple(r)[:2] for r in read_table(spark, f"{db}.t").collect()] == [("x", 1)]
    with pytest.raises(ValueError, match="loaded"):
        columns.conform_to_table(wide, spark, f"{db}.t")


def test_landing_envelope_replaces_columns_of_the_same_name(spark):
    rows = spark.createDataFrame([("x", "own")], "a string, action string")
    landed = columns.with_landing_envelope(rows, AT)
    assert landed.columns == ["a", "action", "pubsub_attribute_metadata", "retry_attempt_number", "record_ingestion_time", "metadata"]
    first = landed.first()
    assert (first.a, first.action, first.metadata, first.retry_attempt_number) == ("x", "NONE", "NONE", 0)
    assert json.loads(first.pubsub_attribute_metadata) == {"manual_load": True}


def test_absent_columns_are_not_dropped_and_unions_keep_repeats(spark):
    rows = spark.createDataFrame([("x", 1)], "a string, b int")
    assert columns.drop_columns(rows, ["b", "none"]).columns == ["a"]
    both = relational.union_all(rows, spark.createDataFrame([("x", 1), ("y", 2)], "other string, names int"))
    assert both.columns == ["a", "b"] and sorted(map(tuple, both.collect())) == [("x", 1), ("x", 1), ("y", 2)]
