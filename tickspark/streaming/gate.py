"""Record-by-record lateness for live streams.

Spark moves its event-time watermark between micro-batches, so on its own a
stream accepts a tick that is late only relative to records of its own
micro-batch. The rule these jobs follow is per record: a tick meets the greatest
time of every parsed record that arrived before it. This module keeps that rule
in a live stream with two queries:

1. The *gate* (``foreachBatch``) replays the rule inside each micro-batch
   with the distributed ordered scan, starting from the greatest time of all
   earlier micro-batches. Every parsed record is written on once, with the
   watermark it met, to a folder with one partition per micro-batch, rewritten
   whole on a replay; late clean ticks also go to a side-output folder.
2. A *bars* query reads that folder as a stream. All records advance its
   watermark, and each window counts the clean ones whose own watermark had not
   passed the window's end plus the lateness. Its own watermark never passes a
   record's, so it drops nothing that a window accepts, and it closes a window
   exactly when the per-record rule does.

Records arrive in the order of broker time, partition and offset, whatever the
order in which partitions deliver them: records newer than the slowest
partition's clock are held back until it has caught up.

What the gate remembers between micro-batches is one log row per micro-batch:
the greatest time, and of each source partition its clock and the last ``seq``
judged. A record above the last one is new. One at or below it was delivered
again, or was missing before; only then are the records already written looked
up.

When the input has ended, :func:`end_input` judges what is held back and leaves
a mark behind the last record, which closes the windows still open.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.functions.scan import SeqBounds, running_max_before
from tickspark.operators.ticks import is_clean, parse_ticks

POSITION = ["kafka_partition", "seq"]
GATED_COLUMNS = ["arrived", *POSITION, "symbol", "last_price", "event_time", "clock", "clean", "watermark"]
#: ``arrived`` is the broker time in microseconds; it orders records together with their position.
GATED_SCHEMA = ("arrived BIGINT, kafka_partition INT, seq BIGINT, symbol STRING, last_price DOUBLE, event_time TIMESTAMP, "
                "clock TIMESTAMP, clean BOOLEAN, watermark TIMESTAMP, batch_id BIGINT")
HELD_SCHEMA = ("kafka_partition INT, seq BIGINT, symbol STRING, last_price DOUBLE, event_time TIMESTAMP, "
               "clock TIMESTAMP, clean BOOLEAN, arrived BIGINT")
LOG_SCHEMA = "batch_id BIGINT, max_time TIMESTAMP, last_seq MAP<INT, BIGINT>, clocks MAP<INT, BIGINT>"
#: Where the end mark lies among the micro-batches, which count from 0, and its time.
END_BATCH = -1
END_TIME = dt.datetime(9999, 1, 1, tzinfo=dt.timezone.utc)


@dataclass
class Progress:
    """What all micro-batches up to one have seen: the greatest time judged, and of each partition the last
    ``seq`` judged and the latest broker time received, in microseconds."""

    max_time: dt.datetime | None = None
    last_seq: dict[int, int] = field(default_factory=dict)
    clocks: dict[int, int] = field(default_factory=dict)


def _write_batch(rows: DataFrame, path: str) -> None:
    """Write rows into their ``batch_id`` partitions, replacing what a replayed micro-batch wrote before."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy("batch_id").parquet(path))


def _later(one: dict[int, int], other: dict[int, int]) -> dict[int, int]:
    """The greater value of each partition."""
    return one | {key: max(one.get(key, value), value) for key, value in other.items()}


@dataclass(frozen=True)
class Gate:
    """The folders and the rule of one lateness gate.

    ``time_col`` is the clock that watermarks and windows follow: the quote's
    own time, or ``broker_time``. ``size`` and ``lateness`` say which ticks the
    side output reports as late; the gated records themselves serve windows of
    any size. A partition whose clock is more than ``longest_wait`` seconds
    behind the fastest one is not waited for.
    """

    gated_path: str
    late_path: str
    log_path: str
    size: str = "60 seconds"
    lateness: str = "3 seconds"
    time_col: str = "event_time"
    longest_wait: float = 600.0

    def _progress(self, spark: SparkSession, batch_id: int) -> Progress:
        """The log row of a micro-batch."""
        if batch_id < 0:
            return Progress()
        # Read the micro-batch's own partition: one small folder, however
        # long the stream has run.
        try:
            rows = spark.read.schema(LOG_SCHEMA).parquet(f"{self.log_path}/batch_id={batch_id}").collect()
        except AnalysisException as missing:
            raise RuntimeError(f"the progress log {self.log_path} lacks micro-batch {batch_id}; "
                               "without it late ticks would pass") from missing
        return Progress(rows[0].max_time, dict(rows[0].last_seq), dict(rows[0].clocks)) if rows else Progress()

    def _held(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The records held back after a micro-batch."""
        try:
            return spark.read.schema(HELD_SCHEMA).parquet(f"{self.log_path}-held/batch_id={batch_id}")
        except AnalysisException:  # none were held back
            return spark.createDataFrame([], HELD_SCHEMA)

    def _first_deliveries(self, rows: DataFrame, batch_id: int, low: int, high: int) -> DataFrame:
        """The records that no earlier micro-batch has judged; those in doubt have a ``seq`` from ``low`` to ``high``."""
        judged = (rows.sparkSession.read.schema(GATED_SCHEMA).parquet(self.gated_path)
                  .where(F.col("batch_id").between(0, batch_id - 1) & F.col("seq").between(low, high)))
        return rows.join(judged.select(*POSITION), POSITION, "left_anti")

    def _judge(self, rows: DataFrame, batch_id: int, before: Progress) -> Progress:
        """Write ``rows`` with the watermark each of them meets, and the late ones; returns what has been judged since."""
        # One row per source partition.
        seen = rows.groupBy("kafka_partition").agg(
            F.min("seq").alias("low"), F.max("seq").alias("high"), F.max("clock").alias("latest"),
            F.min("arrived").alias("first"), F.max("arrived").alias("last"), F.count(F.lit(1)).alias("n")).collect()
        doubtful = [row for row in seen if row.low <= before.last_seq.get(row.kafka_partition, row.low - 1)]
        if doubtful:
            rows = self._first_deliveries(rows, batch_id, min(row.low for row in doubtful),
                                          max(before.last_seq[row.kafka_partition] for row in doubtful))
        bounds = SeqBounds(min((row.first for row in seen), default=0), max((row.last for row in seen), default=0),
                           sum(row.n for row in seen))
        # The micro-batch is cached already, so the scan need not write it.
        marked = running_max_before(rows, "clock", "_in_batch", bounds, "arrived", hold=lambda scanned: scanned,
                                    ties=tuple(POSITION))
        watermark = F.greatest("_in_batch", F.lit(before.max_time).cast("timestamp"))
        judged = marked.withColumn("watermark", watermark).select(
            *GATED_COLUMNS, F.lit(batch_id).cast("long").alias("batch_id")).persist()
        _write_batch(judged, self.gated_path)
        late = judged.withColumn("window_end", F.window("clock", self.size).end).where(
            F.col("clean") & (F.col("watermark") >= F.col("window_end") + F.expr(f"INTERVAL {self.lateness}")))
        _write_batch(late.select("seq", "symbol", F.col("clock").alias("event_time"), "window_end", "watermark", "batch_id"),
                     self.late_path)
        judged.unpersist()
        times = [time for time in (before.max_time, *(row.latest for row in seen)) if time]
        return Progress(max(times, default=None), _later(before.last_seq, {row.kafka_partition: row.high for row in seen}))

    def take(self, batch: DataFrame, batch_id: int) -> None:
        """Judge the records of one micro-batch, and those held back before, that no partition can precede any more."""
        spark = batch.sparkSession
        before = self._progress(spark, batch_id - 1)
        rows = parse_ticks(batch, dedup=False).select(
            *POSITION, "symbol", "last_price", "event_time", F.col(self.time_col).alias("clock"), is_clean().alias("clean"),
            F.unix_micros("broker_time").alias("arrived"))
        if batch_id > 0:
            rows = rows.unionByName(self._held(spark, batch_id - 1))
        rows = rows.persist()
        newest = rows.groupBy("kafka_partition").agg(F.max("arrived").alias("newest")).collect()
        clocks = _later(before.clocks, {row.kafka_partition: row.newest for row in newest})
        fastest = max(clocks.values(), default=0)
        slowest = min((clock for clock in clocks.values() if clock >= fastest - self.longest_wait * 1e6), default=0)
        after = self._judge(rows.where(F.col("arrived") <= slowest), batch_id, before)
        _write_batch(rows.where(F.col("arrived") > slowest).withColumn("batch_id", F.lit(batch_id).cast("long")),
                     f"{self.log_path}-held")
        _write_batch(spark.createDataFrame([(batch_id, after.max_time, after.last_seq, clocks)], LOG_SCHEMA), self.log_path)
        rows.unpersist()

    def end(self, spark: SparkSession) -> None:
        """Judge what is held back, and mark the end; may be repeated after a failure."""
        last = spark.read.schema(LOG_SCHEMA).parquet(self.log_path).agg(F.max("batch_id")).first()[0]
        held = self._held(spark, last).persist()
        self._judge(held, last + 1, self._progress(spark, last))
        held.unpersist()
        mark = spark.createDataFrame([(None, None, None, None, None, END_TIME, END_TIME, False, None, END_BATCH)], GATED_SCHEMA)
        _write_batch(mark, self.gated_path)


def start_gate(records: DataFrame, gated_path: str, late_path: str, log_path: str, checkpoint: str,
               trigger: dict | None = None, **rule: object) -> StreamingQuery:
    """Start a :class:`Gate` over a stream of quote records."""
    gate = Gate(gated_path, late_path, log_path, **rule)
    writer = records.writeStream.foreachBatch(gate.take).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def end_input(spark: SparkSession, gated_path: str, late_path: str, log_path: str, **rule: object) -> None:
    """Mark the end of a stopped gate's input: queries over its records then close every open window.

    The mark is no record and belongs to no symbol. Records gated after it are
    late for every window.
    """
    Gate(gated_path, late_path, log_path, **rule).end(spark)


def gated_stream(spark: SparkSession, gated_path: str) -> DataFrame:
    """The gate's output read as a stream."""
    return spark.readStream.schema(GATED_SCHEMA).parquet(gated_path)
