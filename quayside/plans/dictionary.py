"""Data dictionary from JSON field-list documents."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import columns, relational
from quayside.sinks import files as file_sinks

# Each document is a JSON array of field records; nested type objects are kept
# as their compact JSON text.
FIELD_RECORD_SCHEMA = "struct<name: string, type: string>"
DICTIONARY_SCHEMA = "row_num int, TableName string, name string, type string"


def field_dictionary(fields: DataFrame, table_name: str) -> DataFrame:
    """Number field records by (name, type) ascending, NULLs first, binary order.

    The numbering is global but never funnels the rows through one task (see
    :func:`quayside.operators.relational.number_rows`).
    """
    tagged = columns.with_constants(fields.select("name", "type"), {"TableName": table_name})
    order = [F.col("name").asc_nulls_first(), F.col("type").asc_nulls_first()]
    numbered = relational.number_rows(tagged, order, name="row_num")
    return numbered.select("row_num", "TableName", "name", "type")


def field_records(spark: SparkSession, paths: Sequence[str] | str) -> DataFrame:
    """``(name, type)`` of every field record of every document.

    Documents are read whole and parsed with ``from_json``, which renders a
    nested ``type`` object as compact JSON in document order (the JSON file
    source would keep its original layout).  A document holding a single
    record object counts as a one-record list; a malformed document has no records.
    """
    docs = spark.read.text(paths if isinstance(paths, str) else list(paths), wholetext=True)
    docs = docs.where(F.try_parse_json("value").isNotNull())
    many = F.from_json("value", f"array<{FIELD_RECORD_SCHEMA}>")
    one = F.from_json("value", FIELD_RECORD_SCHEMA)
    records = F.coalesce(many, F.when(one.isNotNull(), F.array(one)), F.array().cast(f"array<{FIELD_RECORD_SCHEMA}>"))
    return docs.select(F.explode(records).alias("f")).select("f.name", "f.type")


def json_to_numbered_csv(spark: SparkSession, paths: Sequence[str] | str, table_name: str, dst: str) -> DataFrame:
    """Field-list documents to one numbered header CSV file (``dst`` replaced).

    Returns the dictionary rows that were written, in ``row_num`` order.  They
    come from the same checkpointed numbering as the file; reading the file
    back would turn an empty name into NULL, which CSV readers cannot tell
    apart although the file does (``""`` against an empty field).
    """
    fields = field_records(spark, paths)
    numbered = field_dictionary(fields, table_name)
    file_sinks.write_csv_single(numbered, dst, order_by=["row_num"])
    return numbered.orderBy("row_num")
