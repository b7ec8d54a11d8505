"""Large dump files with line breaks inside fields, read by several tasks."""

from __future__ import annotations

import os
import tempfile

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.plans import feeds
from quayside.sources import dumps
from quayside.sources import files as file_sources

TEXT = st.text(st.sampled_from(list('ab|"\\\n ,é')), max_size=12)
QUOTED = TEXT.map(lambda v: '"' + v.replace("\\", "\\\\").replace('"', '\\"') + '"')
FIELD = st.one_of(st.sampled_from(["", "\\N", "x", '""', " y "]), QUOTED, QUOTED)
LINES = st.lists(st.tuples(FIELD, FIELD, FIELD).map("|".join), max_size=25)


def _write(text: str) -> str:
    path = os.path.join(tempfile.mkdtemp(prefix="quayside-dumps-"), "d.csv")
    with open(path, "w", encoding="utf-8", newline="") as out:
        out.write(text)
    return path


def _rows(df) -> list[tuple]:
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.fixture()
def tiny_blocks(monkeypatch):
    monkeypatch.setattr(dumps, "SPLIT_ABOVE", 0)
    monkeypatch.setattr(dumps, "BLOCK_BYTES", 40)


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=LINES, end=st.sampled_from(["\n", "\r\n"]))
def test_blocks_give_the_rows_of_the_whole_file(spark, tiny_blocks, lines, end):
    path = _write(end.join(["a|b|c", *lines, ""]))
    assert _rows(dumps.read_large_dump(spark, path)) == _rows(file_sources.read_dump_multiline(spark, path))


def test_a_record_longer_than_several_blocks_stays_whole(spark, tiny_blocks):
    long = "\n".join(["one | line"] * 30)
    path = _write(f'a|b\n1|"{long}"\n2|"{"x" * 300}"\n\n3|""\n')
    assert _rows(dumps.read_large_dump(spark, path)) == [("1", long), ("2", "x" * 300), ("3", "")]


def test_large_and_small_files_are_read_together(spark, monkeypatch):
    monkeypatch.setattr(dumps, "SPLIT_ABOVE", 60)
    monkeypatch.setattr(dumps, "BLOCK_BYTES", 40)
    large = [_write("a|b\n" + "".join(f'{k}{i}|"l\n{i}"\n' for i in range(20))) for k in "xy"]
    small, old = _write('a|b\nz|"l\nm"\n'), _write("a|b\r" + "w|v\r" * 20)
    want = [(f"{k}{i}", f"l\n{i}") for k in "xy" for i in range(20)] + [("z", "l\nm")]
    assert _rows(dumps.read_large_dump(spark, [large[0], small, large[1]])) == sorted(want, key=repr)
    assert _rows(dumps.read_large_dump(spark, old)) == [("w", "v")] * 20


def test_one_dump_file_is_landed_by_several_tasks(spark, tiny_blocks, scratch):
    """The samples are made up for this test."""
    sample = "|".join(f'"{c}\n"' for c in feeds.SAMPLE.payload)
    path = _write("|".join(feeds.SAMPLE.payload) + "\n" + f"{sample}\n" * 50)
    assert feeds.read_feed_dump(spark, feeds.SAMPLE, [path]).rdd.getNumPartitions() > 10
    landed = feeds.land_feed(spark, feeds.SAMPLE, [path], f"{scratch}/landing")
    assert _rows(landed.select(*feeds.SAMPLE.payload)) == [tuple(f"{c}\n" for c in feeds.SAMPLE.payload)] * 50
