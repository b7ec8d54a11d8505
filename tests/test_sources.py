"""Readers: the dump dialect's edge cases, plain CSV, headers, whole files."""

from __future__ import annotations

import os

from quayside.sources import files as file_sources

# A made-up dump covering the dialect's edge cases: NULL markers, empty and
# quoted fields, separators and escaped quotes inside quotes, a quoted line
# break, short and long rows, padding and a backslash before a separator.
DUMP = (
    "id|v|z\n"
    "1|\\N|a\n"
    "2||a\n"
    '3|""|a\n'
    '4|"\\N"|a\n'
    '5|"a|b"|a\n'
    '6|"say \\"hi\\""|a\n'
    '7|"l1\nl2"|a\n'
    "8|short\n"
    "9|x|a|extra\n"
    "10| pad |a\n"
    "11|a\\|b|a\n"
)


def _write(folder, name, text):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)
    return path


def test_dump_dialect_multiline(spark, scratch):
    path = _write(scratch, "d.csv", DUMP)
    got = {r.id: (r.v, r.z) for r in file_sources.read_dump_multiline(spark, path).collect()}
    assert got["1"] == (None, "a") and got["2"] == (None, "a") and got["3"] == ("", "a")
    assert got["4"] == (None, "a") and got["5"] == ("a|b", "a") and got["6"] == ('say "hi"', "a")
    assert got["7"] == ("l1\nl2", "a") and got["8"] == ("short", None) and got["9"] == ("x", "a")
    assert got["10"] == (" pad ", "a") and got["11"] == ("a\\", "b")
    assert len(got) == 11


def test_dump_without_multiline_splits_quoted_breaks(spark, scratch):
    path = _write(scratch, "d.csv", DUMP)
    assert file_sources.read_dump(spark, path).count() == 12


def test_plain_csv_keeps_null_marker_text(spark, scratch):
    path = _write(scratch, "p.csv", "a,b\n\\N,x\n,y\n")
    rows = sorted(file_sources.read_csv_plain(spark, path).collect(), key=repr)
    assert rows == sorted([("\\N", "x"), (None, "y")], key=repr)


def test_headers_per_file(spark, scratch):
    a = _write(scratch, "a.csv", "mid|id|sid\n1|2|3\n")
    b = _write(scratch, "b.csv", '\ufeff"sid"|mid\n9|8\n')
    got = {r.file.rsplit("/", 1)[-1]: r.columns for r in file_sources.read_headers(spark, [a, b]).collect()}
    assert got == {"a.csv": ["mid", "id", "sid"], "b.csv": ["sid", "mid"]}


def test_list_and_read_whole_files_include_hidden_names(spark, scratch):
    _write(f"{scratch}/g", "_u-value.avsc", "one")
    _write(f"{scratch}/g", ".d-value.avsc", "two")
    _write(f"{scratch}/g", "n-value.avsc", "three")
    _write(f"{scratch}/g", "n-key.avsc", "four")
    _write(f"{scratch}/g/sub", "deep-value.avsc", "five")
    listed = file_sources.list_files(spark, f"{scratch}/*", ["-value.avsc"]).collect()
    names = sorted(r.path.rsplit("/", 1)[-1] for r in listed)
    assert names == [".d-value.avsc", "_u-value.avsc", "n-value.avsc"]
    texts = {r.path.rsplit("/", 1)[-1]: r.content for r in file_sources.read_whole_files(spark, [r.path for r in listed]).collect()}
    assert texts == {".d-value.avsc": "two", "_u-value.avsc": "one", "n-value.avsc": "three"}


def test_json_document_array_rows(spark, scratch):
    path = _write(scratch, "f.json", '[\n {"name": "a", "type": "X"},\n {"name": null}\n]')
    rows = file_sources.read_json_document(spark, path, "name string, type string").collect()
    assert [(r.name, r.type) for r in rows] == [("a", "X"), (None, None)]
