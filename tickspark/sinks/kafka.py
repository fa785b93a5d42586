"""Kafka sinks: results and relayed quotes as topic records.

Records are shaped as Spark's Kafka sink expects them (``key``, ``value`` and
``headers`` as binary), then written with ``format("kafka")`` in batch or in a
stream. Spark's Kafka sink takes no record-timestamp column, so a record's
event time travels in the ``event_time`` header as epoch milliseconds text;
:func:`decode_records` reads it back. A failed send fails the batch, and
delivery is at least once.

The Kafka connector (``spark-sql-kafka``) must be on the classpath to write.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

TIME_HEADER = "event_time"


def kafka_records(df: DataFrame, value: Column | str, key: Column | str | None = None,
                  timestamp: Column | str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Shape rows as Kafka records: UTF-8 ``value``, optional ``key`` and the
    event time in a header. Columns named in ``keep`` ride along for callers
    that want to check what was sent; they must be dropped before writing."""
    value = F.col(value) if isinstance(value, str) else value
    cols = [*keep, F.encode(value, "UTF-8").alias("value")]
    if key is not None:
        key = F.col(key) if isinstance(key, str) else key
        cols.append(F.encode(key, "UTF-8").alias("key"))
    else:
        cols.append(F.lit(None).cast("binary").alias("key"))
    if timestamp is not None:
        ts = F.col(timestamp) if isinstance(timestamp, str) else timestamp
        header = F.struct(F.lit(TIME_HEADER).alias("key"),
                          F.encode(F.unix_millis(ts).cast("string"), "UTF-8").alias("value"))
        cols.append(F.array(header).alias("headers"))
    return df.select(*cols)


def decode_records(records: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Read records back: ``value`` as text and ``record_time`` from the
    event-time header when present."""
    out = [*keep, F.decode(F.col("value"), "UTF-8").alias("value")]
    if "headers" in records.columns:
        stamp = F.filter(F.col("headers"), lambda h: h["key"] == F.lit(TIME_HEADER))
        millis = F.decode(F.get(stamp, 0)["value"], "UTF-8").cast("long")
        out.append(F.timestamp_millis(millis).alias("record_time"))
    return records.select(*out)


def write_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                **options: str) -> None:
    """Write shaped records to ``topic`` in batch."""
    (records.select(*[c for c in ("key", "value", "headers") if c in records.columns])
            .write.format("kafka")
            .option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).options(**options).save())


def stream_to_kafka(records: DataFrame, bootstrap_servers: str, topic: str,
                    checkpoint: str, trigger: dict | None = None,
                    **options: str) -> StreamingQuery:
    """Write a stream of shaped records to ``topic``, checkpointed at ``checkpoint``."""
    writer = (records.select(*[c for c in ("key", "value", "headers") if c in records.columns])
              .writeStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("topic", topic).option("checkpointLocation", checkpoint)
              .options(**options))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()
