"""Catalog sinks: replace with rollback, create-only, clustering and merges."""

from __future__ import annotations

import uuid

import pytest
from pyspark.sql import functions as F

from quayside.sinks import tables as T
from quayside.sources import tables as S


@pytest.fixture()
def db(spark, scratch):
    name = f"t_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {name} LOCATION '{scratch}/db'")
    return name


def test_replace_table_swaps_rows_and_schema(spark, db):
    spark.range(3).write.format("parquet").saveAsTable(f"{db}.t")
    new = spark.createDataFrame([("a", 1)], "x string, y int")
    out = T.replace_table(spark, new, f"{db}.t")
    assert out.columns == ["x", "y"] and out.count() == 1
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]


def test_failed_replace_keeps_old_table(spark, db):
    spark.range(3).write.format("parquet").saveAsTable(f"{db}.t")
    bad = spark.createDataFrame([("x",)], "v string").select(F.col("v").cast("int").alias("v"))
    with pytest.raises(Exception):
        T.replace_table(spark, bad, f"{db}.t")
    assert sorted(r.id for r in spark.table(f"{db}.t").collect()) == [0, 1, 2]
    assert [t.name for t in spark.catalog.listTables(db)] == ["t"]


def test_replace_table_reading_itself(spark, db):
    spark.range(3).write.format("parquet").saveAsTable(f"{db}.t")
    out = T.replace_table(spark, spark.table(f"{db}.t").withColumn("id", F.col("id") * 10), f"{db}.t")
    assert sorted(r.id for r in out.collect()) == [0, 10, 20]


def test_write_new_table_refuses_existing(spark, db):
    T.write_new_table(spark.range(2), f"{db}.n")
    with pytest.raises(Exception):
        T.write_new_table(spark.range(2), f"{db}.n")


def test_clustered_table_files_hold_disjoint_sorted_ranges(spark, db):
    df = spark.range(0, 2000).select((F.col("id") * 7919 % 2000).alias("id"), F.lit("x").alias("v"))
    out = T.write_clustered_table(spark, df, f"{db}.c", ["id"])
    per_file = out.select("id", F.col("_metadata.file_path").alias("f")).groupBy("f").agg(
        F.min("id").alias("lo"), F.max("id").alias("hi"), F.count("*").alias("n")
    ).orderBy("lo").collect()
    assert len(per_file) > 1 and sum(r.n for r in per_file) == 2000
    for a, b in zip(per_file, per_file[1:]):
        assert a.hi < b.lo
    for f in per_file:
        ids = [r.id for r in spark.read.parquet(f.f).collect()]
        assert ids == sorted(ids)


def test_merge_latest_is_idempotent(spark, db):
    target = f"{db}.m"
    first = spark.createDataFrame([("k1", 1, "a"), ("k2", 5, "b")], "k string, v int, p string")
    T.merge_latest(spark, target, first, ["k"], F.struct("v", "p"))
    batch = spark.createDataFrame([("k1", 3, "c"), ("k2", 4, "z"), ("k3", 1, None), ("k3", 1, "y")], "k string, v int, p string")
    once = sorted(T.merge_latest(spark, target, batch, ["k"], F.struct("v", "p")).collect())
    twice = sorted(T.merge_latest(spark, target, batch, ["k"], F.struct("v", "p")).collect())
    assert once == twice == [("k1", 3, "c"), ("k2", 5, "b"), ("k3", 1, "y")]


def test_read_query_materializes(spark, db):
    spark.range(5).createOrReplaceTempView("numbers_view")
    out = S.read_query(spark, "SELECT id % 2 AS odd, count(*) AS n FROM numbers_view GROUP BY 1", f"{db}.q")
    assert spark.catalog.tableExists(f"{db}.q") and sorted(out.collect()) == [(0, 3), (1, 2)]


def test_query_view_caches(spark):
    out = S.query_view(spark.range(4), "four", "SELECT sum(id) AS s FROM four", cache=True)
    assert out.first().s == 6


def test_keyed_table_merge_rewrites_only_touched_buckets(spark, db):
    target = f"{db}.k"
    rows = [(f"k{i}", i, "a") for i in range(200)]
    T.create_keyed_table(spark, spark.createDataFrame(rows, "k string, v int, p string"), target, ["k"], buckets=16)
    assert T.key_buckets(spark, target) == 16
    before = {r.f for r in spark.table(target).select(F.col("_metadata.file_path").alias("f")).collect()}
    batch = spark.createDataFrame([("k1", 5, "b"), ("k2", 0, "z"), ("new", 1, None), ("new", 1, "y")], "k string, v int, p string")
    for _ in range(2):
        out = T.merge_latest(spark, target, batch, ["k"], F.struct("v", "p"))
        got = {r.k: (r.v, r.p) for r in out.collect()}
        assert len(got) == 201 and out.count() == 201
        assert got["k1"] == (5, "b") and got["k2"] == (2, "a") and got["new"] == (1, "y") and got["k150"] == (150, "a")
    after = {r.f for r in spark.table(target).select(F.col("_metadata.file_path").alias("f")).collect()}
    touched = {r[0] for r in batch.select(T.key_bucket(["k"], 16)).distinct().collect()}
    untouched_files = {f for f in before if not any(f"{T.BUCKET}={b}/" in f for b in touched)}
    assert untouched_files and untouched_files <= after


def test_keyed_table_holds_few_files_a_bucket(spark, db):
    rows = spark.range(4000).select(F.col("id").alias("k"), F.lit(1).alias("v")).repartition(16)
    for rank in (1, 2):  # creation, then a merge that touches every bucket
        T.merge_latest(spark, f"{db}.few_files", rows.withColumn("v", F.lit(rank)), ["k"], F.col("v"), buckets=8)
        spark.catalog.refreshTable(f"{db}.few_files")
        assert len(spark.table(f"{db}.few_files").inputFiles()) == 8
    assert spark.table(f"{db}.few_files").where("v = 2").count() == 4000


def test_a_merge_stopped_while_replacing_buckets_is_completed(spark, db, monkeypatch):
    target = f"{db}.stopped"
    rows = spark.createDataFrame([(f"k{i}", 1) for i in range(50)], "k string, v int")
    T.merge_latest(spark, target, rows, ["k"], F.col("v"), buckets=4)
    batch = spark.createDataFrame([("k1", 2), ("new", 1)], "k string, v int")
    finish = T.finish_merge

    def stopped(spark, table):  # made-up stop after all touched buckets were deleted
        if T.table_property(spark, table, T.PENDING_PROPERTY):
            for bucket in range(4):
                spark.sql(f"ALTER TABLE {table} DROP PARTITION ({T.BUCKET} = {bucket})")
            raise KeyboardInterrupt
        finish(spark, table)

    with monkeypatch.context() as patch:
        patch.setattr(T, "finish_merge", stopped)
        with pytest.raises(KeyboardInterrupt):
            T.merge_latest(spark, target, spark.table(target).select("k", "v").unionByName(batch), ["k"], F.col("v"))
    got = {r.k: r.v for r in T.merge_latest(spark, target, batch, ["k"], F.col("v")).collect()}
    assert len(got) == 51 and got["k1"] == 2 and got["k2"] == 1
    assert T.table_property(spark, target, T.PENDING_PROPERTY) is None
