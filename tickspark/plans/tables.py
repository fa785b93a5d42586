"""Depth, word-count and text-line jobs.

Every function takes ``(spark, tables_dir)`` and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.operators import depth as Dp
from tickspark.operators import text as Tx
from tickspark.operators import words as W
from tickspark.operators.encode import label_lines as prefix_lines
from tickspark.sources.tables import depth_feed, text_lines, word_counts


def parse_depth(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Depth messages split into typed 14-field records."""
    return Dp.parse_depth(depth_feed(spark, tables_dir))


def depth_view_select(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Symbol, time and last price of every depth record, through the named table."""
    return Dp.depth_view_select(spark, Dp.parse_depth(depth_feed(spark, tables_dir)))


def depth_table_job(spark: SparkSession, tables_dir: str, symbol: str = "QRT") -> DataFrame:
    """The depth stream as a named table, answering a symbol selection in SQL."""
    return Dp.depth_symbol_query(spark, Dp.parse_depth(depth_feed(spark, tables_dir)), symbol)


def distinct_symbols(spark: SparkSession, tables_dir: str,
                     symbols: tuple[str, ...] = ("QRT", "VKM")) -> DataFrame:
    """Listed symbols present among the depth records, with record counts."""
    return Dp.distinct_symbols(Dp.parse_depth(depth_feed(spark, tables_dir)), symbols)


def depth_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per symbol and minute of the records' own time: count, high, low, close."""
    return Dp.depth_bars(Dp.depth_records(depth_feed(spark, tables_dir)))


def grouped_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Total frequency per exact word."""
    return W.grouped_sum(word_counts(spark, tables_dir))


def grouped_sum_having(spark: SparkSession, tables_dir: str, target: int = 3) -> DataFrame:
    """Words whose total frequency equals ``target``."""
    return W.grouped_sum_having(word_counts(spark, tables_dir), target)


def word_count_sql_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The word totals as SQL text over the registered ``WordCount`` table."""
    return W.word_count_sql(spark, word_counts(spark, tables_dir))


def tokenize(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tokens of every text line, split on spaces then commas."""
    return Tx.tokenize(text_lines(spark, tables_dir))


def token_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(token, 1) for every comma-separated token."""
    return Tx.token_pairs(text_lines(spark, tables_dir))


def day_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(piece, 1) for every piece split on the two characters ``/n``."""
    return Tx.day_pairs(text_lines(spark, tables_dir))


def token_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Occurrences and lines of every comma-separated token."""
    return Tx.token_frequency(Tx.token_pairs(text_lines(spark, tables_dir)))


def cast_lines(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Every line as a 32-bit integer, or null when it is not one."""
    return Tx.cast_lines(text_lines(spark, tables_dir), strict)


def label_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every line prefixed with ``KD Index: ``."""
    return prefix_lines(text_lines(spark, tables_dir))
