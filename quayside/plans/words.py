"""Pre-counted word totals."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import relational
from quayside.session import run_database
from quayside.sinks import tables as table_sinks
from quayside.sources.tables import read_data_table

TOP_WORDS = 100


def word_totals(df: DataFrame) -> DataFrame:
    """Sum of ``word_count`` per exact word (case-sensitive, no folding)."""
    return relational.sum_by(df, ["word"], "word_count")


def word_count_totals(spark: SparkSession, data_dir: str, table: str | None = None) -> DataFrame:
    """Total the word counts per word and save them as a new table; the run
    fails if the table already exists.  Without a name, the table goes to a
    fresh database under the shared checkpoint folder."""
    table = table or f"{run_database(spark, 'words')}.word_count_totals"
    return table_sinks.write_new_table(word_totals(read_data_table(spark, data_dir, "word_counts")), table)


def word_count_top_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """The words with the highest totals, ties by word (binary order)."""
    totals = word_totals(read_data_table(spark, data_dir, "word_counts")).withColumnRenamed("word_count", "total")
    ranked = relational.top_n(totals, TOP_WORDS, [F.col("total").desc(), F.col("word").asc()])
    return ranked.select(F.col("rank").cast("int").alias("rank"), "word", "total")


WORD_COUNT_TOTALS_SQL = """
SELECT word, CAST(sum(word_count) AS BIGINT) AS word_count FROM word_counts GROUP BY word
"""

WORD_COUNT_TOP_WORDS_SQL = """
SELECT CAST(row_number() OVER (ORDER BY total DESC, word) AS INTEGER) AS rank, word, total
FROM (SELECT word, CAST(sum(word_count) AS BIGINT) AS total FROM word_counts GROUP BY word)
ORDER BY total DESC, word LIMIT 100
"""
