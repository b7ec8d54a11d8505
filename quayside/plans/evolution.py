"""Bring live tables up to newer versions of their Avro schemas.

Valid schema files with one record name are versions of one table, in the order in which
they were last modified.  A table only ever grows: a version adds the columns that the
table lacks at its end, and neither drops nor retypes any, so rows that are there already
stay readable and hold NULL in new columns.  Names compare without regard to case, as in
the catalog; the first spelling stands.

All versions of a table are folded into one list of columns before the catalog is touched,
so a table changes once in a run, whatever the number of versions, and running again
changes nothing.  Schemas are small metadata; the rows of a table are never read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from quayside.plans.schemas import collected_documents, concurrently, mapped_record, typed_columns

ADDED, SAME, RETYPED, ABSENT = "added", "same", "retyped", "absent"
REPORT = "path string, table_name string, column_name string, change string, data_type string"


def version_columns(doc) -> tuple[str, list[T.StructField]] | None:
    """Table name and columns of a schema document; None if it is invalid or names a
    column twice."""
    found = mapped_record(doc)
    if found is None:
        return None
    names = [name.lower() for name in found[1].fieldNames()]
    if len(set(names)) < len(names):
        return None
    return found[0], typed_columns(*found[1:]).fields


def fold_version(table: list[T.StructField], version: list[T.StructField]) -> tuple[list[T.StructField], list[tuple[T.StructField, str]]]:
    """The table's columns after a version, and what the version means for each column."""
    held = {f.name.lower(): f for f in table}
    given = {f.name.lower(): f for f in version}
    changes = []
    for name, column in held.items():
        own = given.get(name)
        change = ABSENT if own is None else SAME if own.dataType.simpleString() == column.dataType.simpleString() else RETYPED
        changes.append((column, change))
    new = [f for name, f in given.items() if name not in held]
    return table + new, changes + [(f, ADDED) for f in new]


def evolve_table(spark: SparkSession, table: str, columns: list[T.StructField]) -> None:
    """Create a table, or add the columns that it lacks at its end."""
    if not spark.catalog.tableExists(table):
        spark.catalog.createTable(table, source="parquet", schema=T.StructType(columns))
        return
    new = [T.StructField(f.name, f.dataType) for f in columns[len(spark.table(table).columns) :]]
    if new:
        spark.sql(f"ALTER TABLE {table} ADD COLUMNS ({T.StructType(new).toDDL()})")


def evolve_tables(spark: SparkSession, root: str, database: str) -> DataFrame:
    """Create or extend the table of every record name under a schema folder; one row for
    each version and column that its file or the table before it has.

    ``change`` is ``added``, ``same``, ``retyped`` (the file has another type, the table
    keeps its own) or ``absent`` (the file lacks the column); ``data_type`` is the table's.
    """
    versions: dict[str, list[tuple]] = {}
    for doc in sorted(collected_documents(spark, root), key=lambda d: (d.modified_ms, d.path)):
        found = version_columns(doc)
        if found:
            versions.setdefault(found[0].lower(), []).append((doc.path, *found))

    def evolve(own: list[tuple]) -> list[tuple]:
        name = own[0][1]
        table = f"{database}.`{name}`"
        columns = spark.table(table).schema.fields if spark.catalog.tableExists(table) else []
        rows = []
        for path, _, version in own:
            columns, changes = fold_version(columns, version)
            rows += [(path, name, f.name, change, f.dataType.simpleString()) for f, change in changes]
        evolve_table(spark, table, columns)
        return rows

    return spark.createDataFrame([r for rows in concurrently(evolve, list(versions.values())) for r in rows], REPORT)
