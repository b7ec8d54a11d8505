"""Values and files at the edges: long numbers, empty text, outer spaces, bad documents."""

from __future__ import annotations

import csv
import glob
import os

import pytest
from pyspark.sql import functions as F

from quayside.functions import numbers, times
from quayside.plans import activities, dictionary, samples
from quayside.plans.feeds import SAMPLE
from quayside.sources.tables import read_query
from quayside.streaming.feeds import ingest_new_dump_files


def test_numbers_of_any_length_compare(spark):
    rows = [("9" * 45, "5", True), ("0005", "5", False), ("10", "9", True), ("x", "1", False), (None, "1", False)]
    table = spark.createDataFrame(rows, "a string, b string, more boolean")
    assert table.where(F.coalesce(numbers.digits_exceed("a", "b"), F.lit(False)) != F.col("more")).count() == 0


def test_instant_beyond_ten_digits_is_null(spark):
    row = spark.sql("select '9999-12-31 00:00:00' t, '2020-01-01 00:00:00' u")
    assert tuple(row.select(*map(times.timestamp_to_epoch_decimal, "tu")).first()) == (None, 1577836800)


def test_sketch_counts_empty_text(spark, scratch):
    links = [("", "1", "7"), ("a", "2", "7"), ("b", "3", "7"), (None, "4", "7")]
    spark.createDataFrame(links, "mid string, id string, sid string").write.parquet(f"{scratch}/sample_signature_links.parquet")
    assert samples.approx_distinct_samples_per_signature(spark, scratch).first().approx_samples == 3
    assert activities.HLL_LG_K > 0


def test_dictionary_file_is_exact(spark, scratch):
    with open(f"{scratch}/good.json", "w") as file:
        file.write('[{"name":" a ","type":"int"},{"name":"","type":"x\\ny"}]')
    with open(f"{scratch}/bad.json", "w") as file:
        file.write('[{"name":"cut')
    rows = dictionary.json_to_numbered_csv(spark, f"{scratch}/*.json", "t", f"{scratch}/out")
    assert [(r.name, r.type) for r in rows.collect()] == [("", "x\ny"), (" a ", "int")]
    with open(glob.glob(f"{scratch}/out/part-*.csv")[0], newline="") as file:
        assert [r[2:] for r in csv.reader(file)][1:] == [["", "x\ny"], [" a ", "int"]]


def test_failed_statement_keeps_the_old_table(spark):
    read_query(spark, "select 1 as n", "kept_rows")
    with pytest.raises(Exception):
        read_query(spark, "select raise_error('made up') as n", "kept_rows")
    assert spark.table("kept_rows").first().n == 1
    spark.sql("drop table kept_rows")


def test_ingest_of_a_missing_inbox_is_empty(spark, scratch):
    folders = [f"{scratch}/{name}" for name in ("inbox", "landing", "ledger", "progress")]
    assert ingest_new_dump_files(spark, SAMPLE, *folders).count() == 0
