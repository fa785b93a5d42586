"""Structured Streaming KD jobs.

Builders return a streaming DataFrame; the caller chooses the sink and its
checkpoint location, which holds the source offsets, open windows and K/D state
so a restarted query resumes where it stopped. Bars and their K and D are
built from gated records (:mod:`tickspark.streaming.gate`), all others from
quote records (``seq, broker_time, kafka_partition, value`` - from Kafka via
:func:`tickspark.sources.kafka.read_quote_topic`, or from files via
:func:`quote_file_stream`).

Every parsed record advances the event-time watermark, also those that the
session and price tests reject. The tests are therefore applied inside the
aggregates (rejected ticks count for nothing), never as a filter that would
hide them from the watermark.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tickspark.functions.time import utc_date_text, utc_time_text
from tickspark.operators.depth import DEPTH_SYMBOL_SQL, depth_records, register_depth_view
from tickspark.operators.encode import (KD_LABEL, number_text, row_id, six_field_value,
                                        with_salted_key)
from tickspark.operators.ticks import is_clean, parse_quote_lines, parse_ticks
from tickspark.sinks.cells import write_cell_batches
from tickspark.sources.kafka import QUOTE_RECORD_SCHEMA
from tickspark.streaming.processors import (COUNT_OUTPUT_SCHEMA, KD_OUTPUT_SCHEMA,
                                            CountBarProcessor, KDStateProcessor)

LATENESS = "3 seconds"
MINUTE = "60 seconds"
# Offsets repeat across the partitions of a topic.
RECORD_POSITION = ["kafka_partition", "seq"]
ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB, which the stateful processors need."""
    key = "spark.sql.streaming.stateStore.providerClass"
    if spark.conf.get(key, None) != ROCKSDB_PROVIDER:
        spark.conf.set(key, ROCKSDB_PROVIDER)


def quote_file_stream(spark: SparkSession, path: str,
                      max_files_per_trigger: int | None = 1) -> DataFrame:
    """Quote records stored as Parquet files in a folder, read as a stream."""
    reader = spark.readStream.schema(QUOTE_RECORD_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def clean_tick_stream(records: DataFrame) -> DataFrame:
    """Parse, keep in-session positive quotes; malformed lines are dropped and
    never stop the job. Of repeated deliveries one stays: the positions of the
    clean ticks are remembered on disk, so no tick is dropped for being late."""
    use_rocksdb_state(records.sparkSession)
    ticks = parse_ticks(records, dedup=False).filter(is_clean())
    return ticks.dropDuplicates(RECORD_POSITION).select(
        "seq", "symbol", "trade_date", "trade_time", "last_price", "bid1", "ask1", "avg_qty",
        "event_time")


def _masked(valid: Column, value: Column) -> Column:
    return F.when(valid, value)


def stream_bars(gated: DataFrame, size: str = MINUTE, slide: str | None = None, lateness: str = LATENESS,
                low_mode: str = "zero", counted: bool = True) -> DataFrame:
    """Final tumbling or sliding bars per symbol, each emitted once its lateness has passed.

    Every gated record advances the watermark. A window counts the clean ones
    that met a watermark before its end plus ``lateness``; each window judges a
    record on its own.

    Only ``n_ticks`` needs the state to hold every record of the open windows.
    Without it (``counted=False``) the state is one row per symbol and window."""
    rows = gated.withWatermark("clock", lateness)
    # The window is the only event-time column past this point; other times
    # ride along as plain microseconds.
    rows = rows.select(
        "arrived", *RECORD_POSITION, "symbol", "last_price", "clean",
        F.unix_micros("event_time").alias("event_us"), F.unix_micros("watermark").alias("watermark_us"),
        F.window("clock", size, slide or size).alias("window"))
    if counted:
        # A micro-batch of the gate that was written twice may be read twice. That changes
        # the count, but no greatest, least, first or last value.
        rows = rows.dropDuplicates([*RECORD_POSITION, "window"])
    deadline = F.unix_micros(F.col("window.end") + F.expr(f"INTERVAL {lateness}"))
    valid = F.col("clean") & F.coalesce(F.col("watermark_us") < deadline, F.lit(True))
    arrival = _masked(valid, F.struct("arrived", *RECORD_POSITION))
    count = {"n_ticks": F.count(_masked(valid, F.lit(1)))} if counted else {}
    bars = rows.groupBy("symbol", "window").agg(
        *[column.alias(name) for name, column in count.items()],
        F.max(_masked(valid, F.col("last_price"))).alias("high"),
        F.min(_masked(valid, F.col("last_price"))).alias("_min"),
        F.max_by("last_price", arrival).alias("close"),
        F.min_by("event_us", arrival).alias("_first_us"),
    )
    low = F.lit(0.0) if low_mode == "zero" else F.col("_min")
    bars = bars.withColumn("_first", F.timestamp_micros("_first_us"))
    # Every clean tick has a price.
    return bars.filter(F.col("high").isNotNull()).select(
        "symbol", F.col("window.start").alias("window_start"),
        F.col("window.end").alias("window_end"),
        utc_date_text(F.col("_first")).alias("trade_date"),
        utc_time_text(F.col("_first")).alias("first_time"),
        *count, "high", low.alias("low"), "close")


def stream_kd(bars: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """K and D per symbol along the final bars, kept in durable state.

    A stream without a checkpoint begins with the K and D of ``start`` (symbol,
    k, d; one row per symbol), and with 50 for all other symbols. One with a
    checkpoint goes on from its own state; it must be given ``start`` again."""
    use_rocksdb_state(bars.sparkSession)
    initial = start.select("symbol", "k", "d").groupBy("symbol") if start is not None else None
    schema = KD_OUTPUT_SCHEMA if "n_ticks" in bars.columns else KD_OUTPUT_SCHEMA.replace("n_ticks BIGINT, ", "")
    return bars.groupBy("symbol").transformWithStateInPandas(
        KDStateProcessor(), schema, "Append", "None", initial)


def kd_lines(bars: DataFrame, start: DataFrame | None = None) -> DataFrame:
    """K and D along final one-minute bars, with the result line
    ``trade_date,symbol,HHmmss,K,D``; ``start`` as for :func:`stream_kd`."""
    kd = stream_kd(bars, start)
    end_text = utc_time_text(F.col("window_end"))
    line = F.concat_ws(",", F.col("trade_date"), F.col("symbol"), end_text,
                       number_text(F.col("k")), number_text(F.col("d")))
    return kd.select("symbol", "window_end", "trade_date", end_text.alias("window_end_time"),
                     "first_time", "rsv", "k", "d", line.alias("line"))


def kd_tumbling_stream(gated: DataFrame, start: DataFrame | None = None, since: dt.datetime | None = None) -> DataFrame:
    """The flagship: one-minute K and D with their result lines.

    With ``since``, windows that start earlier give no result; ``start`` holds
    the K and D that symbols had by then."""
    bars = stream_bars(gated, counted=False)
    return kd_lines(bars.where(F.col("window_start") >= F.lit(since)) if since else bars, start)


def kd_with_id_stream(gated: DataFrame, start: DataFrame | None = None, since: dt.datetime | None = None) -> DataFrame:
    """Flagship lines prefixed by the row id."""
    rid = row_id(F.col("symbol"), F.col("window_end"), F.col("first_time"))
    return kd_tumbling_stream(gated, start, since).withColumn("row_id", rid).withColumn("line", F.concat_ws(",", rid, F.col("line")))


def kd_sliding_stream(gated: DataFrame) -> DataFrame:
    """KD every 10 s over 60 s windows, on the clock that the gate follows."""
    return stream_kd(stream_bars(gated, slide="10 seconds"))


def stream_count_bars(gated: DataFrame, n: int = 12, low_mode: str = "zero") -> DataFrame:
    """Bars closed on every ``n``-th clean tick of a symbol, with K and D.

    Count bars wait for no watermark; a symbol's partial run stays in state
    across micro-batches and restarts. Gated records come in order of arrival,
    also where a symbol has several source partitions."""
    use_rocksdb_state(gated.sparkSession)
    ticks = gated.where("clean").select("arrived", *RECORD_POSITION, "symbol", "last_price", "event_time")
    bars = ticks.groupBy("symbol").transformWithStateInPandas(
        CountBarProcessor(n, low_mode), COUNT_OUTPUT_SCHEMA, "Append", "None")
    return bars.select(
        "symbol", "bar_no", "first_seq", "last_seq",
        utc_date_text(F.col("first_event_time")).alias("first_date"),
        utc_time_text(F.col("first_event_time")).alias("first_time"),
        "high", "low", "close", "rsv", "k", "d",
        F.concat_ws(",", utc_date_text(F.col("first_event_time")), F.col("symbol"),
                    utc_time_text(F.col("first_event_time")), number_text(F.col("k")),
                    number_text(F.col("d"))).alias("line"))


def write_batches(stream: DataFrame, path: str, checkpoint: str,
                  trigger: dict | None = None) -> StreamingQuery:
    """Write each micro-batch into its own ``batch_id`` partition of a Parquet
    folder, replacing that partition when the micro-batch is replayed, so a
    restart neither loses nor repeats rows."""

    def write(batch: DataFrame, batch_id: int) -> None:
        (batch.withColumn("batch_id", F.lit(batch_id).cast("long"))
              .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
              .partitionBy("batch_id").parquet(path))

    writer = stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    return writer.trigger(**(trigger or {"availableNow": True})).start()


def quote_relay_stream(records: DataFrame) -> DataFrame:
    """Every non-null raw record once, stamped with its quote time when the
    line parses and its broker time otherwise; for relaying to a second topic.

    Of repeated deliveries one stays: all positions are remembered on disk, so
    no record is dropped because its partition lags behind."""
    use_rocksdb_state(records.sparkSession)
    parsed = parse_quote_lines(records.filter(F.col("value").isNotNull()))
    stamped = parsed.select(
        "seq", "kafka_partition", "value",
        F.when(F.col("reason").isNull(), F.col("event_time")).otherwise(F.col("broker_time"))
        .alias("record_time"))
    return stamped.dropDuplicates(RECORD_POSITION)


def labelled_result_stream(result_records: DataFrame, label: str = KD_LABEL) -> DataFrame:
    """Result-topic records (Kafka rows or plain ``value`` strings) as
    labelled KD index lines."""
    value = F.col("value").cast("string")
    return result_records.select(F.concat(F.lit(label), value).alias("value"))


def to_console(stream: DataFrame, checkpoint: str, truncate: bool = False,
               trigger: dict | None = None) -> StreamingQuery:
    """Print every micro-batch of a stream."""
    writer = (stream.writeStream.format("console").option("truncate", str(truncate).lower())
              .option("checkpointLocation", checkpoint).outputMode("append"))
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def to_cell_table(kd_with_id: DataFrame, path: str, checkpoint: str,
                  family: str = "cf", qualifier: str = "kd",
                  trigger: dict | None = None) -> StreamingQuery:
    """Store each micro-batch of KD results (with ``row_id``) as cells, the
    micro-batch id as the version, so a replayed micro-batch rewrites its
    own cells and adds nothing."""

    def write(batch: DataFrame, batch_id: int) -> None:
        keyed = with_salted_key(batch)
        cells = keyed.select(
            "row_key", F.lit(family).alias("family"), F.lit(qualifier).alias("qualifier"),
            six_field_value(keyed).alias("value"), F.lit(batch_id).cast("long").alias("batch_id"))
        write_cell_batches(cells, path)

    writer = kd_with_id.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
    if trigger:
        writer = writer.trigger(**trigger)
    return writer.start()


def depth_symbol_stream(spark: SparkSession, depth_messages: DataFrame, symbol: str = "QRT") -> DataFrame:
    """The depth stream parsed into named records, registered as the table
    ``depthmarket``, and the symbol selection run on it as SQL text.

    The ``DISTINCT`` is a streaming aggregate whose state is one row per
    distinct symbol; write it in ``complete`` or ``update`` output mode."""
    records = depth_records(depth_messages)
    register_depth_view(records)
    return spark.sql(DEPTH_SYMBOL_SQL, args={"symbol": symbol})
