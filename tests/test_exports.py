"""Inventory exports, field dictionaries and word totals."""

from __future__ import annotations

import decimal
import json
import os
import uuid

import pytest

from quayside.plans import dictionary, words
from quayside.sources import files as file_sources

from conftest import assert_matches_sql


def _csv(spark, rows, columns, folder, dialect=True):
    df = spark.createDataFrame(rows, ", ".join(f"`{c}` string" for c in columns))
    if dialect:
        file_sources.write_csv_export(df, folder, files=2)
    else:
        df.write.options(header="true", ignoreLeadingWhiteSpace="false", ignoreTrailingWhiteSpace="false").csv(folder)
    return folder


def test_field_dictionary_numbering(spark, scratch):
    docs = [
        [{"name": "b", "type": "STRING"}, {"name": "B", "type": "INTEGER"}, {"type": "DATE"}],
        [{"name": "a", "type": {"type": "RECORD", "fields": []}}, {"name": "b", "type": "BOOL"}, {"name": "c"}],
    ]
    for i, d in enumerate(docs):
        os.makedirs(f"{scratch}/fields/g", exist_ok=True)
        with open(f"{scratch}/fields/g/doc{i}.json", "w") as fh:
            json.dump(d, fh, indent=2)
    out = dictionary.json_to_numbered_csv(spark, f"{scratch}/fields/g/*", "inventory", f"{scratch}/dict")
    rows = [tuple(r) for r in out.collect()]
    assert rows == [
        (1, "inventory", None, "DATE"), (2, "inventory", "B", "INTEGER"),
        (3, "inventory", "a", '{"type":"RECORD","fields":[]}'), (4, "inventory", "b", "BOOL"),
        (5, "inventory", "b", "STRING"), (6, "inventory", "c", None),
    ]
    assert len([f for f in os.listdir(f"{scratch}/dict") if f.endswith(".csv")]) == 1


@pytest.mark.parametrize("size", ["small_dir", "odd_dir"])
def test_word_totals(spark, request, size, scratch):
    data_dir = request.getfixturevalue(size)
    assert_matches_sql(words.word_count_top_words(spark, data_dir), data_dir, words.WORD_COUNT_TOP_WORDS_SQL)
    db = f"w_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch}/db'")
    assert_matches_sql(words.word_count_totals(spark, data_dir, f"{db}.totals"), data_dir, words.WORD_COUNT_TOTALS_SQL)
    with pytest.raises(Exception):
        words.word_count_totals(spark, data_dir, f"{db}.totals")


def test_field_dictionary_keeps_empty_names_apart_from_null(spark, scratch):
    os.makedirs(f"{scratch}/f", exist_ok=True)
    with open(f"{scratch}/f/d.json", "w") as fh:
        json.dump([{"name": "", "type": "X"}, {"name": None, "type": "X"}], fh)
    out = dictionary.json_to_numbered_csv(spark, f"{scratch}/f/d.json", "inventory", f"{scratch}/dict")
    assert [(r.row_num, r.name) for r in out.collect()] == [(1, None), (2, "")]
    with open([f"{scratch}/dict/{n}" for n in os.listdir(f"{scratch}/dict") if n.endswith(".csv")][0]) as fh:
        assert fh.read().splitlines()[1:] == ["1,inventory,,X", '2,inventory,"",X']


def test_writing_jobs_default_to_fresh_places_under_the_shared_folder(spark, small_dir):
    from quayside.plans import activities, samples

    first = words.word_count_totals(spark, small_dir)
    second = words.word_count_totals(spark, small_dir)
    assert first.count() == second.count() > 0
    assert samples.clustered_sample_table(spark, small_dir).count() > 0
    assert activities.activities_partitioned_by_local_month(spark, small_dir).count() > 0
    assert samples.write_sample_version_history(spark, small_dir).count() > 0
