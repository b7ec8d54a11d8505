"""Table and SQL sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, name: str) -> DataFrame:
    """Scan a catalog table by (qualified) name."""
    return spark.table(name)


def read_query(spark: SparkSession, sql: str, materialize_as: str | None = None) -> DataFrame:
    """Run a SQL statement; optionally store the result as a table and return the
    table as read back, so later readers see exactly the stored rows.
    If the statement fails, an existing table keeps its rows."""
    result = spark.sql(sql)
    if materialize_as is None:
        return result
    from quayside.sinks.tables import replace_table  # sinks read tables, too

    return replace_table(spark, result, materialize_as)


def query_view(df: DataFrame, name: str, sql: str, cache: bool = False) -> DataFrame:
    """Register a frame as a temporary view (optionally cached) and query it."""
    if cache:
        df = df.cache()
    df.createOrReplaceTempView(name)
    return df.sparkSession.sql(sql)


def read_data_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One table of a data folder laid out as ``<data_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")
