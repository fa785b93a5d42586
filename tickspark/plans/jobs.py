"""The streaming KD jobs, replayed over a whole feed in batch.

A live job sees records one at a time in ``seq`` order; its watermark is the
greatest event time seen before each record, and a tick more than the allowed
lateness behind its window's end is dropped. These functions compute the same
results from the stored feed - for backfills, for checking a live run, and for
rebuilding a result table after a loss. The live jobs themselves are in
:mod:`tickspark.streaming.jobs`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.time import utc_date_text, utc_time_text
from tickspark.operators import bars as B
from tickspark.operators import indicator as I
from tickspark.operators import lateness as L
from tickspark.operators import ticks as T
from tickspark.operators.encode import KD_LABEL, number_text, six_field_value, with_row_id
from tickspark.operators.encode import with_salted_key
from tickspark.sources.tables import quote_bounds, quote_feed

CELL_FAMILY = "cf"
CELL_QUALIFIER = "kd"


def payload_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Event time of every parsed record and the watermark it meets."""
    return L.payload_watermark(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def broker_watermark(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broker time of every parsed record and the watermark it meets."""
    return L.broker_watermark(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def allowed_lateness(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks the one-minute windows accept under 3 s lateness."""
    return L.allowed_lateness(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def late_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks too late for their one-minute window (the side output)."""
    return L.late_ticks(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def _kept(spark: SparkSession, tables_dir: str) -> DataFrame:
    return L.kept_ticks(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def stream_tumbling_bars(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """Final one-minute bars of the ticks the stream keeps."""
    return B.time_bars(_kept(spark, tables_dir), low_mode=low_mode).select(
        "symbol", "window_start", "window_end", "trade_date", "first_time", "n_ticks", "high",
        "low", "close")


def _sliding_kept_bars(spark: SparkSession, tables_dir: str, time_col: str) -> DataFrame:
    rows = L.kept_window_ticks(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir),
                               time_col=time_col)
    bars = rows.groupBy("symbol", "w").agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.max("last_price").alias("high"),
        F.max_by("last_price", "seq").alias("close"),
        F.min_by("event_time", "seq").alias("_first"),
    )
    return bars.select("symbol", F.col("w.start").alias("window_start"),
                       F.col("w.end").alias("window_end"),
                       utc_date_text(F.col("_first")).alias("trade_date"),
                       "n_ticks", "high", "close")


def stream_sliding_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Final 60 s bars every 10 s; each window applies lateness on its own end."""
    return _sliding_kept_bars(spark, tables_dir, "event_time")


def kd_sliding_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KD every 10 s over 60 s windows on broker time, with 3 s lateness."""
    bars = _sliding_kept_bars(spark, tables_dir, "broker_time").withColumn("low", F.lit(0.0))
    kd = I.kd_smooth(I.bar_rsv(bars))
    return kd.select("symbol", "window_start", "window_end", "trade_date", "rsv", "k", "d")


def stream_kd_state(spark: SparkSession, tables_dir: str) -> DataFrame:
    """K and D carried along the stream's final one-minute bars."""
    bars = B.time_bars(_kept(spark, tables_dir))
    return I.kd_smooth(I.bar_rsv(bars)).select("symbol", "window_end", "rsv", "k", "d")


def _flagship(spark: SparkSession, tables_dir: str) -> DataFrame:
    bars = B.time_bars(_kept(spark, tables_dir))
    return I.kd_smooth(I.bar_rsv(bars)).withColumn(
        "window_end_time", utc_time_text(F.col("window_end")))


def kd_tumbling_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The flagship: one-minute KD lines per symbol, as written to the result topic."""
    kd = _flagship(spark, tables_dir)
    line = F.concat_ws(",", "trade_date", "symbol", "window_end_time", number_text(F.col("k")),
                       number_text(F.col("d")))
    return kd.select("symbol", "window_end", "trade_date", "window_end_time", "k", "d",
                     line.alias("line"))


def kd_with_id_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flagship lines prefixed by the result's row id."""
    kd = with_row_id(_flagship(spark, tables_dir))
    line = F.concat_ws(",", "row_id", "trade_date", "symbol", "window_end_time",
                       number_text(F.col("k")), number_text(F.col("d")))
    return kd.select("symbol", "window_end", "row_id", "first_time", "k", "d",
                     line.alias("line"))


def kd_cells_of(kd_with_id: DataFrame, family: str = CELL_FAMILY,
                qualifier: str = CELL_QUALIFIER) -> DataFrame:
    """KD results as cells: salted key, family, qualifier, six-field value."""
    keyed = with_salted_key(kd_with_id)
    return keyed.select("row_key", F.lit(family).alias("family"),
                        F.lit(qualifier).alias("qualifier"),
                        six_field_value(keyed).alias("value"), "symbol", "k", "d")


def kd_to_cell_table_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cells the flagship results become, before they are stored."""
    return kd_cells_of(with_row_id(_flagship(spark, tables_dir)))


def kd_consumer_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every flagship result line, labelled as a KD index line."""
    lines = kd_tumbling_job(spark, tables_dir)
    return lines.select("symbol", "window_end",
                        F.concat(F.lit(KD_LABEL), F.col("line")).alias("value"))


def kd_count_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KD per 12 ticks with its text line; no lateness applies to count bars."""
    ticks = T.clean_ticks(quote_feed(spark, tables_dir), dedup=False, columns=T.QUOTE_INPUT)
    kd = I.kd_count_table(ticks, bounds=quote_bounds(spark, tables_dir))
    line = F.concat_ws(",", "first_date", "symbol", "first_time", number_text(F.col("k")),
                       number_text(F.col("d")))
    return kd.select("symbol", "bar_no", "first_date", "first_time", "high", "close", "rsv",
                     "k", "d", line.alias("line"))


def stream_count_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count bars of 12 ticks as the stream closes them."""
    ticks = T.clean_ticks(quote_feed(spark, tables_dir), dedup=False, columns=T.QUOTE_INPUT)
    bars = B.count_bars(ticks, bounds=quote_bounds(spark, tables_dir))
    return bars.select("symbol", "bar_no", "first_date", "first_time", "high", "low", "close")


def quote_relay_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every non-null raw record once, stamped with its quote time when the
    line parses and its broker time otherwise."""
    parsed = T.parse_quote_lines(quote_feed(spark, tables_dir).filter(F.col("value").isNotNull()))
    stamped = parsed.select(
        "seq", "kafka_partition", "value",
        F.when(F.col("reason").isNull(), F.col("event_time")).otherwise(F.col("broker_time"))
        .alias("record_time"))
    return stamped.distinct()
