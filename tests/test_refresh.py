"""Scheduled feed refresh: rows, rejected files, and a stop after every single write."""

from __future__ import annotations

import uuid

import pytest

from quayside.plans import refresh
from quayside.plans.feeds import FEEDS

from conftest import rows_of

# made-up dump rows; the second of each pair has numeric text that no decimal can hold
VALUES = {"sample": ("7", "none"), "signature": ("3", "high"), "link": ("5", "n/a")}


def dump(folder, name, feed, rows, columns=None):
    columns = columns or FEEDS[feed].payload
    folder.mkdir(parents=True, exist_ok=True)
    lines = ["|".join(columns)] + ["|".join(f"{v}" for _ in columns) for v in rows]
    (folder / name).write_text("\n".join(lines) + "\n")


def first_wave(inbox):
    for feed, (good, bad) in VALUES.items():
        dump(inbox / feed, "a.csv", feed, [good, bad, good])
        dump(inbox / feed, "only-header.csv", feed, [])
        dump(inbox / feed, "short.csv", feed, [good], FEEDS[feed].payload[:-1])


def second_wave(inbox):
    for feed, (good, bad) in VALUES.items():
        if feed != "link":
            dump(inbox / feed, "b.csv", feed, [good, good, bad, bad], FEEDS[feed].payload[::-1])


EXPECTED = [("link", 3, 2, 1, 1), ("sample", 7, 4, 3, 1), ("signature", 7, 4, 3, 1)]


@pytest.fixture()
def job(spark, tmp_path):
    database = f"refresh_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{tmp_path}/db'")
    inbox = {feed: str(tmp_path / "inbox" / feed) for feed in FEEDS}
    run = lambda: refresh.refresh_feeds(spark, inbox, f"{tmp_path}/state", database)
    summary = lambda: rows_of(refresh.refresh_summary(spark, f"{tmp_path}/state", database))
    return tmp_path / "inbox", database, run, summary


def test_only_new_files_are_taken(spark, job):
    inbox, database, run, summary = job
    assert run().count() == 0 and [r[1:] for r in summary()] == [(0, 0, 0, 0)] * 3
    first_wave(inbox)
    handled = run().collect()
    assert len(handled) == 9 and sorted(r.status for r in handled).count("rejected") == 3
    assert {tuple(r.missing) for r in handled if r.status == "rejected"} == {("status",), ("regression_time",), ("sid",)}
    assert run().count() == 0
    second_wave(inbox)
    assert run().count() == 2
    assert summary() == EXPECTED
    assert rows_of(spark.sql(f"SELECT load_batch, count(*) FROM {database}.sample_landing GROUP BY 1")) == [(1, 3), (2, 4)]
    bad = spark.sql(f"SELECT DISTINCT bad_columns FROM {database}.sample_quarantine").collect()
    assert [r.bad_columns for r in bad] == [list(FEEDS["sample"].numeric)]
    for name in FEEDS:  # a new catalog is filled from the ledger
        for kind in ("landing", "events", "quarantine"):
            spark.sql(f"DROP TABLE {database}.{name}_{kind}")
    run()
    assert summary() == EXPECTED


class Stopped(Exception):
    """Made-up end of a run."""


# the first run writes three folders for each feed, then the ledger, then the partitions of nine tables
@pytest.mark.parametrize("step,call,after", [("write_rows", k, True) for k in range(9)] + [("commit", 0, False), ("commit", 0, True)])
def test_a_stopped_run_loses_and_repeats_nothing(monkeypatch, job, step, call, after):
    inbox, _, run, summary = job
    original, calls = getattr(refresh, step), []

    def stopping(*args):
        calls.append(args)
        if len(calls) - 1 == call and not after:
            raise Stopped
        original(*args)
        if len(calls) - 1 == call:
            raise Stopped

    first_wave(inbox)
    with monkeypatch.context() as patch:
        patch.setattr(refresh, step, stopping)
        with pytest.raises(Stopped):
            run()
    second_wave(inbox)
    run()
    assert summary() == EXPECTED


def test_a_stop_between_two_tables_is_completed(spark, monkeypatch, job):
    inbox, database, run, summary = job
    run()
    first_wave(inbox)
    sql, done = spark.sql, []

    def stopping(text, *args, **kwargs):
        if text.startswith("ALTER TABLE"):
            done.append(text)
            if len(done) == 5:
                raise Stopped
        return sql(text, *args, **kwargs)

    with monkeypatch.context() as patch:
        patch.setattr(type(spark), "sql", lambda self, *args, **kwargs: stopping(*args, **kwargs))
        with pytest.raises(Stopped):
            run()
    second_wave(inbox)
    run()
    assert summary() == EXPECTED


def test_overlapping_runs_are_refused(spark, job):
    inbox, _, run, summary = job
    first_wave(inbox)
    entries = run()
    with pytest.raises(RuntimeError, match="overlapped"):
        refresh.commit(spark, str(inbox.parent / "state"), 1, entries)
