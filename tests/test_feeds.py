"""Dump landing, promotion and quarantine on made-up dump rows."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from quayside.plans import feeds
from quayside.sources import files as file_sources

AT = dt.datetime(2024, 5, 1, 12, 0, tzinfo=dt.timezone.utc)

# made-up link rows with the awkward values a dump can carry
ODD_LINKS = [
    ("1", "10", "100"),
    ("2", "11", None),
    (None, "12", "100"),
    ("", "13", "100"),
    ("a|b", "14", 'say "hi"'),
    ("l1\nl2", "15", "back\\slash"),
    (" pad ", "16", "ünïcode"),
    ("1", "10", "100"),
]


def _dump(spark, rows, schema, folder, files=2):
    file_sources.write_dump(spark.createDataFrame(rows, schema), folder, files=files)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


def test_dump_round_trip_keeps_values(spark, scratch):
    paths = _dump(spark, ODD_LINKS, "mid string, id string, sid string", f"{scratch}/dump")
    multi_line_links = feeds.Feed("link", feeds.LINK.payload, feeds.LINK.numeric, True)
    landed = feeds.land_feed(spark, multi_line_links, paths, f"{scratch}/land", AT)
    assert landed.columns == feeds.landing_columns(feeds.LINK)
    got = sorted(((r.mid, r.id, r.sid) for r in landed.collect()), key=repr)
    assert got == sorted(ODD_LINKS, key=repr)
    assert landed.select("record_ingestion_time").distinct().count() == 1


def test_missing_payload_column_fails_before_landing(spark, scratch):
    paths = _dump(spark, [("1", "2")], "mid string, sid string", f"{scratch}/short", files=1)
    with pytest.raises(ValueError, match="lack payload"):
        feeds.land_feed(spark, feeds.LINK, paths, f"{scratch}/land", AT)
    assert not os.path.exists(f"{scratch}/land")


def test_files_with_reordered_headers_land_by_name(spark, scratch):
    a = _dump(spark, [("1", "2", "3")], "mid string, id string, sid string", f"{scratch}/a", files=1)
    b = _dump(spark, [("9", "8", "7", "x")], "sid string, id string, mid string, extra string", f"{scratch}/b", files=1)
    landed = feeds.land_feed(spark, feeds.LINK, a + b, f"{scratch}/land", AT)
    assert sorted((r.mid, r.id, r.sid) for r in landed.collect()) == [("1", "2", "3"), ("7", "8", "9")]


def test_header_report(spark, scratch):
    good = _dump(spark, [("1", "2", "3")], "mid string, id string, sid string", f"{scratch}/g", files=1)
    bad = _dump(spark, [("1", "2", "x")], "mid string, id string, unused string", f"{scratch}/b", files=1)
    rep = {r.file.rsplit("/", 1)[-1]: r for r in feeds.header_report(spark, feeds.LINK, good + bad).collect()}
    g, b = rep[good[0].rsplit("/", 1)[-1]], rep[bad[0].rsplit("/", 1)[-1]]
    assert (g.missing, g.extra, g.status) == ([], [], "ok")
    assert (b.missing, b.extra, b.status) == (["sid"], ["unused"], "rejected")


def test_promote_and_quarantine_partition_rows(spark, scratch):
    rows = [("1", "10", "100"), ("x", "11", "100"), (None, "12", "1.5"), ("", "13", "1e3"), ("1", "10", "100")]
    paths = _dump(spark, rows, "mid string, id string, sid string", f"{scratch}/d")
    landed = feeds.land_feed(spark, feeds.LINK, paths, f"{scratch}/land", AT)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS promo LOCATION '{scratch}/db'")
    out = feeds.promote_feed(spark, feeds.LINK, landed, "promo.links", "promo.links_bad")
    assert dict(out.dtypes)["mid"] == "decimal(38,9)"
    assert sorted((str(r.mid), str(r.sid)) for r in out.collect()) == [
        ("1.000000000", "100.000000000"), ("1.000000000", "100.000000000"), ("None", "1.500000000")]
    bad = sorted((r.id, r.bad_columns) for r in spark.table("promo.links_bad").collect())
    assert bad == [("11", ["mid"]), ("13", ["mid", "sid"])]


def test_inspect_dump_previews_without_writing(spark, scratch):
    rows = [(str(i), str(i), "1") for i in range(250)]
    paths = _dump(spark, rows, "mid string, id string, sid string", f"{scratch}/d")
    before = set(os.listdir(scratch))
    out = feeds.inspect_dump(spark, paths, 100, AT)
    got = out.collect()
    assert len(got) == 100 and out.columns == ["mid", "id", "sid", "record_ingestion_time"]
    assert {r.record_ingestion_time for r in got} == {AT.replace(tzinfo=None)}
    assert set(os.listdir(scratch)) == before


def test_samples_by_create_day_replace_only_batch_days(spark, scratch):
    cols = ", ".join(f"{c} string" for c in feeds.SAMPLE.payload)
    base = {c: None for c in feeds.SAMPLE.payload}

    def row(sha, created):
        r = dict(base, sha256=sha, mid="1", create_date=created)
        return tuple(r[c] for c in feeds.SAMPLE.payload)

    folder = f"{scratch}/by_day"
    old = spark.createDataFrame([row("old-in", "2021-01-01 00:00:00"), row("old-out", "2020-01-01 00:00:00")], cols)
    feeds.write_samples_by_create_day(spark, old, folder)
    batch = spark.createDataFrame([row("new", "2021-01-01 10:00:00"), row("junk", "0000-00-00 00:00:00")], cols)
    back = feeds.write_samples_by_create_day(spark, batch, folder)
    assert sorted((r.sha256, r.create_day) for r in back.collect()) == [("junk", "unknown"), ("new", "2021-01-01")]
    every = spark.read.parquet(folder).select("sha256", F.col("create_day").cast("string")).collect()
    assert sorted(r.sha256 for r in every) == ["junk", "new", "old-out"]


def test_land_accepted_files_rejects_before_landing(spark, scratch):
    good = _dump(spark, [("1", "2", "3")], "mid string, id string, sid string", f"{scratch}/g", files=1)
    extra = _dump(spark, [("4", "5", "6", "x")], "mid string, id string, sid string, unused string", f"{scratch}/e", files=1)
    bad = _dump(spark, [("7", "8", "x")], "mid string, id string, unused string", f"{scratch}/b", files=1)
    report = feeds.land_accepted_files(spark, feeds.LINK, good + extra + bad, f"{scratch}/land", AT)
    assert sorted(r.status for r in report.collect()) == ["ok", "rejected", "rejected"]
    landed = spark.read.parquet(f"{scratch}/land")
    assert sorted((r.mid, r.id, r.sid) for r in landed.collect()) == [("1", "2", "3"), ("4", "5", "6")]


def test_landing_without_files_fails_clearly(spark, scratch):
    os.makedirs(f"{scratch}/empty")
    with pytest.raises(ValueError, match="no dump files"):
        feeds.land_feed(spark, feeds.LINK, [f"{scratch}/empty"], f"{scratch}/land", AT)


def test_land_and_promote_all_counts_obey_the_stage_law(spark, scratch):
    import uuid

    def rows_for(feed, n_bad):
        good = {c: ("7" if c in feed.numeric else "t") for c in feed.payload}
        bad = dict(good, **{feed.numeric[0]: "n/a"})
        return [tuple(good[c] for c in feed.payload)] * 3 + [tuple(bad[c] for c in feed.payload)] * n_bad

    dumps = {}
    for name, feed in feeds.FEEDS.items():
        schema = ", ".join(f"`{c}` string" for c in feed.payload)
        dumps[name] = _dump(spark, rows_for(feed, 2), schema, f"{scratch}/{name}", files=2)
    db = f"f_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    report = {r.feed: r for r in feeds.land_and_promote_all(spark, dumps, f"{scratch}/landing", db, AT).collect()}
    assert set(report) == {"sample", "signature", "link"}
    for r in report.values():
        assert (r.source_rows, r.landed_rows, r.promoted_rows, r.quarantined_rows) == (5, 5, 3, 2)
    assert spark.table(f"{db}.sample_events").count() == 3 and spark.table(f"{db}.link_quarantine").count() == 2
