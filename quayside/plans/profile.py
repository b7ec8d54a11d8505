"""Column profile of the feeds, in place of looking at a preview by eye."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions import numbers
from quayside.plans.feeds import FEEDS, Feed
from quayside.plans.samples import links, samples, signatures


def column_profile(rows: DataFrame, feed: Feed) -> DataFrame:
    """One row for each payload column of a feed: how many values are missing, blank or
    numbers, how many differ, the longest, and the commonest with its rows.

    Each row becomes one (position, value) pair for each column, and equal pairs are
    counted.  All figures of all columns follow from these counts, so the rows are shuffled
    once, and a value that fills a column travels as one pair from each task.
    """
    values = rows.select(F.posexplode(F.array(*feed.payload)).alias("position", "value"))
    counted = values.groupBy("position", "value").agg(F.count(F.lit(1)).alias("n"))
    held = F.col("value").isNotNull()
    total = lambda cond: F.coalesce(F.sum(F.when(cond, F.col("n"))), F.lit(0)).cast("bigint")
    per = counted.groupBy("position").agg(
        F.sum("n").cast("bigint").alias("rows"),
        total(~held).alias("nulls"),
        total(F.col("value").rlike(r"^ *\z")).alias("blanks"),
        total(numbers.is_decimal_text("value")).alias("numbers"),
        F.count("value").alias("distinct_values"),
        F.max(F.length("value")).alias("max_length"),
        F.min(F.when(held, F.struct((-F.col("n")).alias("less"), "value"))).alias("_top"),
    )
    # a feed without rows still has its columns
    places = rows.sparkSession.createDataFrame(list(enumerate(feed.payload)), "position int, column_name string")
    zero = ["rows", "nulls", "blanks", "numbers", "distinct_values"]
    return places.join(per, "position", "left").select(
        F.lit(feed.name).alias("feed"), "column_name", "position", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in zero],
        "max_length", F.col("_top.value").alias("top_value"), F.coalesce(-F.col("_top.less"), F.lit(0)).cast("bigint").alias("top_rows"),
    )


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile of every column of the sample, signature and link feeds."""
    tables = {"sample": samples, "signature": signatures, "link": links}
    profiles = [column_profile(tables[name](spark, data_dir), feed) for name, feed in FEEDS.items()]
    out = profiles[0]
    for other in profiles[1:]:
        out = out.unionByName(other)
    return out


def _column_sql(feed: str, table: str, position: int, column: str) -> str:
    top = f"FROM (SELECT {column} AS v, count(*) AS n FROM {table} WHERE {column} IS NOT NULL GROUP BY 1 ORDER BY n DESC, v LIMIT 1)"
    return f"""
SELECT '{feed}' AS feed, '{column}' AS column_name, {position} AS position, count(*) AS rows, count(*) FILTER ({column} IS NULL) AS nulls,
       count(*) FILTER (regexp_full_match({column}, ' *')) AS blanks,
       count(*) FILTER (regexp_full_match({column}, '[+-]?[0-9]{{1,29}}(\\.[0-9]+)?')) AS numbers,
       count(DISTINCT {column}) AS distinct_values, max(length({column})) AS max_length,
       (SELECT v {top}) AS top_value, coalesce((SELECT n {top}), 0) AS top_rows
FROM {table}"""


_TABLES = {"sample": "malware_samples", "signature": "signatures", "link": "sample_signature_links"}
FEED_COLUMN_PROFILE_SQL = "\nUNION ALL".join(
    _column_sql(name, _TABLES[name], position, column) for name, feed in FEEDS.items() for position, column in enumerate(feed.payload)
)
