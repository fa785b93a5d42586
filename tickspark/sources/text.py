"""Plain text files read line by line, in batch or as a growing stream.

Lines are split on ``\\n`` only, so carriage returns, tabs and surrounding
spaces stay in the line; nothing is trimmed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of the file(s) at ``path`` as ``value``."""
    return spark.read.option("lineSep", "\n").text(path)


def stream_lines(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Lines of files as they appear in the folder ``path``."""
    reader = spark.readStream.option("lineSep", "\n")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.text(path)


def write_lines(lines: DataFrame, path: str, order_col: str | None = None) -> None:
    """Write one string column as newline-terminated UTF-8 lines, in
    ``order_col`` order across the written part files when given."""
    rows = lines.orderBy(order_col) if order_col else lines
    value = [c for c in lines.columns if c != order_col][0]
    rows.select(value).write.option("lineSep", "\n").text(path)
