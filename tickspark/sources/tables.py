"""Batch reads of the quote tables stored as Parquet in one folder.

Each table is ``<folder>/<name>.parquet``. Reads are lazy: Catalyst prunes the
columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tickspark.functions.scan import SeqBounds, seq_bounds

QUOTE_FEED = "quote_feed"
DEPTH_FEED = "depth_feed"
KD_CELLS = "kd_cells"
WORD_COUNTS = "word_counts"
TEXT_LINES = "text_lines"


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in the folder."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of the folder, read lazily."""
    return spark.read.parquet(table_path(tables_dir, name))


def quote_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw quote records: ``seq, broker_time, kafka_partition, value``."""
    return read_table(spark, tables_dir, QUOTE_FEED)


def quote_bounds(spark: SparkSession, tables_dir: str) -> SeqBounds:
    """``seq`` bounds of the quote feed, reading only the ``seq`` column."""
    return seq_bounds(quote_feed(spark, tables_dir).select("seq"))


def depth_feed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw depth messages: ``msg_id, broker_time, value``."""
    return read_table(spark, tables_dir, DEPTH_FEED)


def kd_cells(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored KD cells: ``row_key, family, qualifier, value, batch_id``."""
    return read_table(spark, tables_dir, KD_CELLS)


def word_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word-frequency rows: ``word, frequency``."""
    return read_table(spark, tables_dir, WORD_COUNTS)


def text_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines of a text file: ``line_id, value``."""
    return read_table(spark, tables_dir, TEXT_LINES)


def stream_table(spark: SparkSession, tables_dir: str, name: str, schema: str,
                 max_bytes_per_trigger: int = 10 << 30) -> DataFrame:
    """A stored table, one file or a folder of them, read as a stream of
    micro-batches of bounded size; new files are picked up as they appear."""
    # Written as a pattern, the path may name a single file, which a stream does not accept otherwise.
    return (spark.readStream.schema(schema).option("maxBytesPerTrigger", max_bytes_per_trigger)
            .parquet(f"{table_path(tables_dir, name)[:-1]}[t]"))
