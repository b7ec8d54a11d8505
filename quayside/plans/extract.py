"""Copy a database table to CSV through JDBC, reading ranges in parallel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.sinks.files import EXACT_CSV


def extract_table_to_csv(
    spark: SparkSession,
    url: str,
    table: str,
    column: str,
    upper_bound: int,
    dst: str,
    lower_bound: int = 0,
    partitions: int = 16,
    properties: dict | None = None,
) -> DataFrame:
    """Read ``table`` split into ``partitions`` ranges of ``column`` and write it
    as header CSV files to ``dst`` (replaced).

    The bounds only decide the split points: Spark's first range also takes
    NULLs and values below ``lower_bound`` and its last range takes everything
    above ``upper_bound``, so every row is copied exactly once however far the
    bound is from the data's maximum.  Returns the folder as read back with the
    source schema.
    """
    df = spark.read.jdbc(
        url,
        table,
        column=column,
        lowerBound=lower_bound,
        upperBound=upper_bound,
        numPartitions=partitions,
        properties=properties or {},
    )
    df.write.mode("overwrite").options(**EXACT_CSV).csv(dst)
    return spark.read.options(**EXACT_CSV).schema(df.schema).csv(dst)
