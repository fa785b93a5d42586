"""Kafka sources: the quote topic as ``seq, broker_time, kafka_partition, value``.

Start positions: ``earliest`` (every record), ``latest`` (only new records),
``specific`` (a start offset per listed partition; unlisted partitions from the
earliest) and ``group`` (``specific`` with the positions a previous run
committed, see :func:`committed_positions`).

:func:`records_from` applies the same start rules to a stored copy of a topic,
which is how backfills and checks replay a topic from a table.
"""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

START_MODES = ("earliest", "latest", "specific", "group")

QUOTE_RECORD_SCHEMA = "seq BIGINT, broker_time TIMESTAMP, kafka_partition INT, value STRING"


def starting_offsets(mode: str, topic: str, positions: dict[int, int] | None = None,
                     n_partitions: int = 0) -> str:
    """The ``startingOffsets`` option for a start mode.

    Spark wants a position for every partition of the topic, so give their
    number: those missing from ``positions`` start at the earliest offset, -2.
    """
    if mode not in START_MODES:
        raise ValueError(f"mode must be one of {START_MODES}, got {mode!r}")
    if mode in ("earliest", "latest"):
        return mode
    positions = positions or {}
    if not positions:
        return "earliest"
    offsets = {str(p): int(positions.get(p, -2)) for p in sorted({*range(n_partitions), *positions})}
    return json.dumps({topic: offsets})


def kafka_options(bootstrap_servers: str, topic: str, mode: str = "earliest",
                  positions: dict[int, int] | None = None, n_partitions: int = 0,
                  max_offsets_per_trigger: int = 10_000_000) -> dict[str, str]:
    """Reader options for the quote topic; a stream takes at most
    ``max_offsets_per_trigger`` records in a micro-batch."""
    return {
        "kafka.bootstrap.servers": bootstrap_servers,
        "subscribe": topic,
        "startingOffsets": starting_offsets(mode, topic, positions, n_partitions),
        "maxOffsetsPerTrigger": str(max_offsets_per_trigger),
        "failOnDataLoss": "true",
    }


def as_quote_records(kafka_rows: DataFrame) -> DataFrame:
    """Kafka rows to quote records: the offset is the arrival order ``seq``."""
    return kafka_rows.select(
        F.col("offset").alias("seq"), F.col("timestamp").alias("broker_time"),
        F.col("partition").alias("kafka_partition"), F.col("value").cast("string").alias("value"))


def read_quote_topic(spark: SparkSession, bootstrap_servers: str, topic: str,
                     mode: str = "earliest", positions: dict[int, int] | None = None,
                     n_partitions: int = 0, stream: bool = True) -> DataFrame:
    """The quote topic as quote records, as a stream or a batch."""
    reader = spark.readStream if stream else spark.read
    rows = reader.format("kafka").options(**kafka_options(bootstrap_servers, topic, mode,
                                                          positions, n_partitions)).load()
    return as_quote_records(rows)


def records_from(records: DataFrame, mode: str = "earliest",
                 positions: dict[int, int] | None = None) -> DataFrame:
    """Apply a start position to stored records; repeated deliveries stay."""
    if mode not in START_MODES:
        raise ValueError(f"mode must be one of {START_MODES}, got {mode!r}")
    if mode == "earliest":
        return records
    if mode == "latest":
        return records.filter(F.lit(False))
    positions = positions or {}
    if not positions:
        return records
    # Plain comparisons, so the scan can skip row groups by their statistics.
    partition, seq = F.col("kafka_partition"), F.col("seq")
    keep = ~partition.isin([int(p) for p in positions]) | partition.isNull()
    for p, start in positions.items():
        keep = keep | ((partition == int(p)) & (seq >= int(start)))
    return records.filter(keep)


def commit_positions(records: DataFrame, path: str) -> None:
    """Record, per partition, the position after the last record consumed."""
    (records.groupBy("kafka_partition").agg((F.max("seq") + 1).alias("next_seq"))
            .write.mode("overwrite").parquet(path))


def committed_positions(spark: SparkSession, path: str) -> dict[int, int]:
    """Positions written by :func:`commit_positions`: one small row per partition."""
    return {int(r["kafka_partition"]): int(r["next_seq"])
            for r in spark.read.parquet(path).collect()}
