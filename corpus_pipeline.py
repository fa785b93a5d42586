"""Clean a text corpus for training, stage by stage.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame; it works
on all that the stage before it kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.decontaminate import without_benchmark
from tickspark.llm.line_dedup import without_repeated_lines
from tickspark.llm.mixing import mix_sources
from tickspark.llm.near_duplicates import without_near_duplicates
from tickspark.llm.quality import without_low_quality
from tickspark.llm.rules import BLANKS
from tickspark.llm.storage import read_table, saved
from tickspark.session import ship_package


def keep_good_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that look like those labelled as bad."""
    ship_package(spark)
    labels = read_table(spark, tables_dir, "labels")
    return without_low_quality(docs, labels.select("doc_id", F.col("quality").alias("label")))


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Take lines out of a text that an earlier document has already, and drop texts of which no line is left."""
    cleaned = without_repeated_lines(docs)
    emptied = (F.size("removed_lines") > 0) & (F.translate("text", BLANKS, "") == "")
    return cleaned.where(~emptied).select(docs.columns)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    ship_package(spark)
    return without_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Drop documents that hold a passage of a benchmark."""
    ship_package(spark)
    return without_benchmark(docs, read_table(spark, tables_dir, "benchmark"))


def mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Even the sources out and shuffle."""
    return mix_sources(docs)


STAGES = [
    ("quality classifier", keep_good_texts),
    ("line dedup", drop_repeated_lines),
    ("near-duplicate removal", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark_texts),
    ("source mixing", mix),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder, writing each one's result before the next."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
