"""Grouped sums over ``(word, frequency)`` rows.

Words compare as exact strings; all null words form one group. Totals skip
null frequencies and are null when a group has none. The aggregate combines
map-side, so Zipf-skewed words do not pile up in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

WORD_COUNT_VIEW = "WordCount"

# The grouped sum as SQL text over the registered word-frequency table.
WORD_COUNT_SQL = "SELECT word, SUM(frequency) AS frequency FROM WordCount GROUP BY word"


def grouped_sum(words: DataFrame) -> DataFrame:
    """Total frequency per word."""
    return words.groupBy("word").agg(F.sum("frequency").alias("frequency"))


def grouped_sum_having(words: DataFrame, target: int = 3) -> DataFrame:
    """Words whose total equals ``target``, through the DataFrame interface."""
    return grouped_sum(words).filter(F.col("frequency") == F.lit(target))


def word_count_sql(spark: SparkSession, words: DataFrame,
                   view: str = WORD_COUNT_VIEW) -> DataFrame:
    """Register ``words`` as a table and total the frequency per word in SQL."""
    words.createOrReplaceTempView(view)
    return spark.sql(WORD_COUNT_SQL.replace(WORD_COUNT_VIEW, view))
