"""Projection operators: names, literal columns, audit envelopes.

Each operator is a single projection so chained calls collapse into one
``Project`` node.
"""

from __future__ import annotations

import datetime as _dt
import re
from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.session import run_instant

# Java's \s: space, tab, newline, vertical tab, form feed, carriage return.
_JAVA_SPACE = re.compile(r"[ \t\n\x0b\f\r]")

# The manual-load landing envelope: a batch load dressed as a message delivery.
MANUAL_LOAD_METADATA = '{"manual_load": true}'
NO_ACTION = "NONE"


def normalized_name(name: str) -> str:
    """Each white-space character becomes ``_``, then lower case.

    There is no trimming or collapsing: two spaces give two underscores and
    punctuation is kept.
    """
    return _JAVA_SPACE.sub("_", name).lower()


def normalize_column_names(df: DataFrame) -> DataFrame:
    """Rename every column with :func:`normalized_name` in one projection.

    Raises ``ValueError`` when two columns would get the same name.
    """
    new = [normalized_name(c) for c in df.columns]
    seen: dict[str, str] = {}
    for old, n in zip(df.columns, new):
        if n in seen:
            raise ValueError(f"columns {seen[n]!r} and {old!r} both normalise to {n!r}")
        seen[n] = old
    return df.toDF(*new)


def select_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Keep and order columns; a missing column is an error, extras are dropped."""
    names = list(names)
    missing = [n for n in names if n not in df.columns]
    if missing:
        raise ValueError(f"missing columns: {missing}")
    return df.select(*[F.col(f"`{n}`") for n in names])


def with_constants(df: DataFrame, values: Mapping[str, object], types: Mapping[str, str] | None = None) -> DataFrame:
    """Add literal columns, optionally cast to a type."""
    types = types or {}
    cols = {}
    for name, v in values.items():
        c = F.lit(v)
        if name in types:
            c = c.cast(types[name])
        cols[name] = c
    return df.withColumns(cols)


def with_ingestion_time(df: DataFrame, at: _dt.datetime | None = None, name: str = "record_ingestion_time") -> DataFrame:
    """Add the load instant as a timestamp; one value for the whole run."""
    return df.withColumn(name, F.lit(at or run_instant()).cast("timestamp"))


def landing_envelope(at: _dt.datetime | Column) -> dict:
    """The five audit columns of a manual load, by name.

    ``at`` is the load instant, or a column giving it (a stream's batch time).
    """
    at_col = at if isinstance(at, Column) else F.lit(at)
    return {
        "pubsub_attribute_metadata": F.lit(MANUAL_LOAD_METADATA),
        "retry_attempt_number": F.lit(0).cast("int"),
        "record_ingestion_time": at_col.cast("timestamp"),
        "action": F.lit(NO_ACTION),
        "metadata": F.lit(NO_ACTION),
    }


def with_landing_envelope(df: DataFrame, at: _dt.datetime | None = None) -> DataFrame:
    """Add the manual-load envelope; same-named input columns are replaced."""
    return df.withColumns(landing_envelope(at or run_instant()))


def land_columns(df: DataFrame, payload: list[str], at: _dt.datetime | Column) -> DataFrame:
    """Landing layout: metadata, retry number, ingestion time, payload, action, metadata.

    A payload column missing from ``df`` is an error; other columns are dropped.
    """
    missing = [c for c in payload if c not in df.columns]
    if missing:
        raise ValueError(f"payload columns missing from input: {missing}")
    env = landing_envelope(at)
    return df.select(
        env["pubsub_attribute_metadata"].alias("pubsub_attribute_metadata"),
        env["retry_attempt_number"].alias("retry_attempt_number"),
        env["record_ingestion_time"].alias("record_ingestion_time"),
        *[F.col(f"`{c}`").cast("string").alias(c) for c in payload],
        env["action"].alias("action"),
        env["metadata"].alias("metadata"),
    )


def drop_columns(df: DataFrame, names: Iterable[str]) -> DataFrame:
    """Remove columns; absent names are ignored."""
    return df.drop(*list(names))


def rename_columns(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Rename columns by a mapping; absent names are ignored."""
    return df.withColumnsRenamed(dict(mapping))


def conform_to_table(df: DataFrame, spark: SparkSession, table: str, exclude: Iterable[str] = ()) -> DataFrame:
    """Project a wide frame onto a table's columns, in table order, without casting.

    ``exclude`` names table columns that the frame is not expected to carry (for
    example audit columns added later).  A table column missing from the frame
    is an error rather than a silent NULL.
    """
    skip = set(exclude)
    return select_columns(df, [c for c in spark.table(table).columns if c not in skip])
