"""Streams over dump and activity folders: exactly once across restarts."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from quayside.plans import feeds
from quayside.sources import files as file_sources
from quayside.streaming import activities as stream_activities
from quayside.streaming import feeds as stream_feeds

LINK_COLS = "mid string, id string, sid string"


def _stage(spark, rows, folder, files):
    file_sources.write_dump(spark.createDataFrame(rows, LINK_COLS), folder, files=files)
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


def _arrive(files, inbox):
    os.makedirs(inbox, exist_ok=True)
    for f in files:
        shutil.move(f, os.path.join(inbox, os.path.basename(f)))


def test_link_dedup_across_files_and_restarts(spark, scratch):
    rows = [("1", "10", "100"), ("1", "10", "100"), ("2", "11", None), ("2", "11", None), (None, "12", "7")] * 3
    staged = _stage(spark, rows, f"{scratch}/staged", files=3)
    inbox, out, ck = f"{scratch}/inbox", f"{scratch}/out", f"{scratch}/ck"
    for wave in (staged[:1], staged[1:]):
        _arrive(wave, inbox)
        stream_feeds.dedupe_link_stream(spark, inbox, out, ck, max_files_per_trigger=1).awaitTermination()
    got = sorted(spark.read.parquet(out).collect(), key=repr)
    assert got == sorted({tuple(r) for r in rows}, key=repr)


def test_land_stream_each_file_once(spark, scratch):
    rows = [(str(i), str(i), "5") for i in range(40)]
    staged = _stage(spark, rows, f"{scratch}/staged", files=4)
    inbox, landing, ck = f"{scratch}/inbox", f"{scratch}/landing", f"{scratch}/ck"
    for wave in (staged[:2], staged[2:], []):
        _arrive(wave, inbox)
        stream_feeds.land_dump_stream(spark, feeds.LINK, inbox, landing, ck, max_files_per_trigger=1).awaitTermination()
    landed = spark.read.parquet(landing)
    assert landed.columns == feeds.landing_columns(feeds.LINK)
    assert sorted((r.mid, r.id, r.sid) for r in landed.collect()) == sorted(rows)
    assert landed.select("record_ingestion_time").distinct().count() == 4


def test_ingest_replays_an_uncommitted_batch_without_duplicates(spark, scratch):
    rows = [(str(i), str(i), "5") for i in range(30)]
    staged = _stage(spark, rows, f"{scratch}/staged", files=3)
    inbox, landing, ledger, ck = (f"{scratch}/{n}" for n in ("inbox", "landing", "ledger", "ck"))
    _arrive(staged[:2], inbox)
    stream_feeds.ingest_new_dump_files(spark, feeds.LINK, inbox, landing, ledger, ck, 1)
    # a stop after the last batch's writes but before its commit: the restart replays it
    commits = sorted(int(n) for n in os.listdir(f"{ck}/commits") if n.isdigit())
    os.remove(f"{ck}/commits/{commits[-1]}")
    if os.path.exists(f"{ck}/commits/.{commits[-1]}.crc"):
        os.remove(f"{ck}/commits/.{commits[-1]}.crc")
    _arrive(staged[2:], inbox)
    out = stream_feeds.ingest_new_dump_files(spark, feeds.LINK, inbox, landing, ledger, ck, 1)
    assert out.count() == 3 and out.agg(F.sum("rows")).first()[0] == 30
    land = stream_feeds.read_landing(spark, landing)
    assert sorted((r.mid, r.id, r.sid) for r in land.collect()) == sorted(rows)


def test_hourly_counts_include_late_rows(spark, scratch):
    # made-up activity rows: two in one hour, one late row for an earlier hour
    schema = "uid string, account_crm_id string, activity_timestamp string, activity_type string, external string, deleted string, is_source_hard_deleted string"
    first = [("u1", "A", "2023-01-01 10:05:00+00", "meeting", "true", None, "false"),
             ("u2", "A", "2023-01-01 10:55:00.5+00", "Meeting", "TRUE", "false", None),
             ("u3", "A", "2023-01-01 11:00:00+00", "call", "true", None, None)]
    late = [("u4", "A", "2023-01-01 10:59:59+00", "meeting", "true", None, None),
            ("u5", None, "2023-01-01 10:00:00+00", "meeting", "true", None, None)]
    inbox, result, ck = f"{scratch}/inbox", f"{scratch}/result", f"{scratch}/ck"
    for i, rows in enumerate((first, late)):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/staged{i}")
        _arrive([os.path.join(f"{scratch}/staged{i}", f) for f in os.listdir(f"{scratch}/staged{i}") if f.endswith(".parquet")], inbox)
        stream_activities.meeting_counts_hourly_stream(spark, inbox, schema, result, ck).awaitTermination()
    got = [(r.account_crm_id, str(r.window_start), r.meeting_rows) for r in stream_activities.read_hourly_counts(spark, result).collect()]
    assert got == [("A", "2023-01-01 10:00:00", 3)]


def test_hourly_counts_start_with_a_batch_without_meetings(spark, scratch):
    # made-up activity rows: the first file holds no qualifying meeting
    schema = "uid string, account_crm_id string, activity_timestamp string, activity_type string, external string, deleted string, is_source_hard_deleted string"
    waves = [[("u1", "A", "2023-01-01 10:05:00+00", "call", "true", None, None)],
             [("u2", "A", "2023-01-01 10:15:00+00", "meeting", "true", None, None)]]
    inbox, result, ck = f"{scratch}/inbox", f"{scratch}/result", f"{scratch}/ck"
    for i, rows in enumerate(waves):
        spark.createDataFrame(rows, schema).coalesce(1).write.parquet(f"{scratch}/staged{i}")
        _arrive([os.path.join(f"{scratch}/staged{i}", f) for f in os.listdir(f"{scratch}/staged{i}") if f.endswith(".parquet")], inbox)
        stream_activities.meeting_counts_hourly_stream(spark, inbox, schema, result, ck).awaitTermination()
    got = [(r.account_crm_id, str(r.window_start), r.meeting_rows) for r in stream_activities.read_hourly_counts(spark, result).collect()]
    assert got == [("A", "2023-01-01 10:00:00", 1)]


def test_files_with_only_a_header_are_recorded(spark, scratch):
    inbox = f"{scratch}/in box"
    run = lambda: stream_feeds.ingest_new_dump_files(spark, feeds.LINK, inbox, f"{scratch}/landing", f"{scratch}/ledger", f"{scratch}/ck")
    os.makedirs(inbox)
    for name, text in (("a b.csv", "mid|id|sid\n1|2|3\n4|5|6\n"), ("bare one.csv", "mid|id|sid\n")):
        with open(f"{inbox}/{name}", "w") as out:
            out.write(text)
    for _ in range(2):
        assert sorted((r.file.rsplit("/", 1)[-1], r.rows) for r in run().collect()) == [("a%20b.csv", 2), ("bare%20one.csv", 0)]


def test_hourly_counts_survive_a_stop_while_days_are_replaced(spark, scratch, monkeypatch):
    from quayside.sinks import files as file_sinks

    updates = lambda *rows: spark.createDataFrame(rows, "account_crm_id string, hour string, meeting_rows bigint").select(
        "account_crm_id", F.col("hour").cast("timestamp_ntz").alias("window_start"), "meeting_rows"
    )
    result = f"{scratch}/hourly"
    stream_activities.merge_hourly_updates(spark, updates(("A", "2023-01-01 10:00:00", 3), ("B", "2023-01-01 11:00:00", 1)), result)

    def stopped(df, path, partition_by):  # made-up stop after the old day was deleted
        shutil.rmtree(f"{path}/day=2023-01-01")
        raise KeyboardInterrupt

    second = updates(("A", "2023-01-01 10:00:00", 5))
    with monkeypatch.context() as patch:
        patch.setattr(file_sinks, "replace_partitions", stopped)
        with pytest.raises(KeyboardInterrupt):
            stream_activities.merge_hourly_updates(spark, second, result)
    stream_activities.merge_hourly_updates(spark, second, result)
    got = sorted((r.account_crm_id, r.meeting_rows) for r in stream_activities.read_hourly_counts(spark, result).collect())
    assert got == [("A", 5), ("B", 1)]


@pytest.mark.parametrize("order", ["links first", "links last"])
def test_links_wait_for_sample_and_signature(spark, scratch, order):
    # made-up feeds; link 4 has no sample, link 5 no signature, link 6 no mid
    links = [("m1", "1", "s1"), ("m2", "2", "s1"), ("m1", "3", "s2"), ("m9", "4", "s1"), ("m1", "5", "s9"), (None, "6", "s1")]
    row = lambda feed, **own: [own.get(c, "x") for c in feed.payload]
    waves = {
        "link": [links[:3] + links[:1], links[2:] + [links[5]]],
        "sample": [[row(feeds.SAMPLE, mid="m1"), row(feeds.SAMPLE, mid="m1", family="y")], [row(feeds.SAMPLE, mid="m2"), row(feeds.SAMPLE, mid="m1")]],
        "signature": [[row(feeds.SIGNATURE, sid="s1")], [row(feeds.SIGNATURE, sid="s2"), row(feeds.SIGNATURE, sid="s1")]],
    }
    names = ["link", "sample", "signature"] if order == "links first" else ["signature", "sample", "link"]
    inbox = {name: f"{scratch}/inbox/{name}" for name in names}
    for folder in inbox.values():
        os.makedirs(folder)
    for k, name in enumerate(n for wave in (0, 1) for n in [(x, wave) for x in names]):
        feed, wave = name
        frame = spark.createDataFrame(waves[feed][wave], ", ".join(f"{c} string" for c in feeds.FEEDS[feed].payload))
        file_sources.write_dump(frame, f"{scratch}/staged{k}", files=1)
        _arrive([os.path.join(f"{scratch}/staged{k}", f) for f in os.listdir(f"{scratch}/staged{k}") if f.endswith(".csv")], inbox[feed])
        if k % 2:
            stream_feeds.release_complete_links(spark, inbox, f"{scratch}/released", f"{scratch}/ck").awaitTermination()
    released = spark.read.parquet(f"{scratch}/released")
    assert sorted(map(tuple, released.collect())) == sorted(links[:3])
    state = stream_feeds.link_release_state(spark, spark.createDataFrame(links * 2, LINK_COLS), f"{scratch}/released").collect()
    assert {r.id: r.released for r in state} == {"1": True, "2": True, "3": True, "4": False, "5": False, "6": False}
    assert len(state) == 6


def test_released_links_stay_single_when_all_files_are_read_again(spark, scratch):
    """Links wait on disk, not in streaming state, and a lost checkpoint repeats none of them."""
    inbox = {name: f"{scratch}/again-{name}" for name in ("link", "sample", "signature")}
    links = [("1", None, "7"), ("1", "2", "7"), ("1", "2", "7"), ("9", "3", "7")]
    for feed, rows, schema in (("link", links, LINK_COLS), ("sample", [("1",)], "mid string"), ("signature", [("7",)], "sid string")):
        frame = spark.createDataFrame(rows, schema)
        columns = [c if c in frame.columns else F.lit("x").alias(c) for c in feeds.FEEDS[feed].payload]
        file_sources.write_dump(frame.select(*columns), inbox[feed], files=1)
    for k in range(2):
        query = stream_feeds.release_complete_links(spark, inbox, f"{scratch}/again", f"{scratch}/again-ck{k}")
        query.awaitTermination()
        assert not any(p.stateOperators for p in query.recentProgress)
        released = spark.read.parquet(f"{scratch}/again").select("mid", "id", "sid").collect()
        assert sorted(map(str, map(tuple, released))) == ["('1', '2', '7')", "('1', None, '7')"]
