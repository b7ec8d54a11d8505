"""Property tests: dump round trips and idempotent operators."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from quayside.operators import columns, relational
from quayside.sinks import tables
from quayside.sources import files as file_sources

# Field text drawn from the characters a dump treats specially, plus letters
# and non-ASCII.  The dialect's NULL marker itself (a lone \N) reads back as
# NULL by design, so it is the one value excluded.
FIELD_ALPHABET = st.sampled_from(list('ab|"\\\n\r ,;ßé漢\t'))
FIELD = st.one_of(st.none(), st.text(FIELD_ALPHABET, max_size=12).filter(lambda s: s != "\\N"))
ROWS = st.lists(st.tuples(FIELD, FIELD, FIELD), min_size=1, max_size=25)
SLOW = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def _files(folder):
    return sorted(os.path.join(folder, f) for f in os.listdir(folder) if f.endswith(".csv"))


@SLOW
@given(rows=ROWS)
def test_dump_round_trip(spark, rows):
    folder = tempfile.mkdtemp(prefix="quayside-prop-")
    df = spark.createDataFrame(rows, "a string, b string, c string")
    file_sources.write_dump(df, f"{folder}/dump", files=2)
    back = file_sources.read_dump_multiline(spark, _files(f"{folder}/dump"))
    assert sorted(map(tuple, back.collect()), key=repr) == sorted(rows, key=repr)


NAME = st.text(st.sampled_from(list("Ab c\tD_.é-")), min_size=1, max_size=8)


@SLOW
@given(names=st.lists(NAME, min_size=1, max_size=6, unique=True))
def test_normalized_names_are_idempotent(spark, names):
    normalised = [columns.normalized_name(n) for n in names]
    if len(set(normalised)) < len(normalised):
        return
    df = spark.createDataFrame([tuple(range(len(names)))], [f"c{i}" for i in range(len(names))]).toDF(*names)
    once = columns.normalize_column_names(df)
    assert columns.normalize_column_names(once).columns == once.columns == normalised


@SLOW
@given(rows=ROWS)
def test_row_dedup_is_idempotent(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    once = relational.drop_duplicate_rows(df)
    twice = relational.drop_duplicate_rows(once)
    got = sorted(map(tuple, once.collect()), key=repr)
    assert got == sorted(set(rows), key=repr) == sorted(map(tuple, twice.collect()), key=repr)


@SLOW
@given(rows=ROWS)
def test_table_replace_is_idempotent(spark, rows):
    db = f"p_{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{tempfile.mkdtemp(prefix='quayside-prop-')}/db'")
    df = spark.createDataFrame(rows, "a string, b string, c string")
    first = sorted(map(tuple, tables.replace_table(spark, df, f"{db}.t").collect()), key=repr)
    second = sorted(map(tuple, tables.replace_table(spark, spark.createDataFrame(rows, df.schema), f"{db}.t").collect()), key=repr)
    assert first == second == sorted(rows, key=repr)


INSTANT = st.datetimes(min_value=dt.datetime(2022, 3, 10), max_value=dt.datetime(2023, 11, 10))
DAY = st.dates(min_value=dt.date(2022, 3, 1), max_value=dt.date(2023, 11, 20))


@SLOW
@given(keys=st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("aAbB_é")), max_size=3)), min_size=1, max_size=60))
def test_global_numbering_is_dense_and_ordered(spark, keys):
    from pyspark.sql import functions as F

    df = spark.createDataFrame([(k, i) for i, k in enumerate(keys)], "k string, i int")
    out = relational.number_rows(df, [F.col("k").asc_nulls_first()])
    rows = sorted(out.collect(), key=lambda r: r.row_num)
    assert [r.row_num for r in rows] == list(range(1, len(keys) + 1))
    ordered = [r.k for r in rows]
    expected = sorted(keys, key=lambda k: (k is not None, (k or "").encode("utf-8")))
    assert ordered == expected


@SLOW
@given(values=st.lists(st.text(st.sampled_from(list("0123456789+-. e\n")), max_size=34), min_size=1, max_size=40))
def test_decimal_text_rule_matches_a_plain_regex(spark, values):
    import re

    from quayside.functions import numbers

    rule = re.compile(r"[+-]?[0-9]{1,29}(\.[0-9]+)?")
    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.ok for r in df.select(numbers.is_valid_numeric("v").alias("ok")).collect()]
    assert got == [bool(rule.fullmatch(v)) for v in values]


@SLOW
@given(values=st.lists(st.one_of(st.none(), st.text(st.sampled_from(list("aB.@ \t\n-")), max_size=10)), min_size=1, max_size=40))
def test_email_domain_matches_a_plain_rule(spark, values):
    from quayside.functions import text

    def reference(v):
        if v is None:
            return None
        clean = v.strip(" \t\n").lower()
        parts = clean.split("@")
        return parts[1] if len(parts) == 2 and parts[0] and parts[1] else None

    df = spark.createDataFrame([(v,) for v in values], "v string")
    got = [r.d for r in df.select(text.email_domain("v").alias("d")).collect()]
    assert got == [reference(v) for v in values]
