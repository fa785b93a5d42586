"""Bars: per-symbol aggregates over time windows and tick-count windows.

All aggregates keep fixed-width buffers (``max_by``/``min_by`` ordered by
``seq``, times as seconds of the day), so Spark plans them as hash aggregates
with a map-side partial step. The date and time strings of a bar's first tick
are rebuilt from its event time after aggregating; the event time was parsed
from exactly those strings, so the result is the same.

Time-window inputs must hold one row per ``seq`` (see
:func:`tickspark.operators.ticks.clean_ticks`). Count-window inputs may still
hold repeated deliveries: numbering removes them in the same shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.kd import bar_low
from tickspark.functions.scan import SeqBounds, rank_within, seq_bounds
from tickspark.functions.time import utc_date_text, utc_time_text

# Window sizes of the jobs: one-minute bars, 10 s steps for sliding bars,
# five-minute windows for the minimum, and 12 ticks per count bar.
MINUTE = "60 seconds"
SLIDE = "10 seconds"
FIVE_MINUTES = "300 seconds"
COUNT_SIZE = 12


def _seconds_of_day(ts: Column) -> Column:
    return F.pmod(F.unix_seconds(ts), F.lit(86400)).cast("int")


def _hhmmss(sod: Column) -> Column:
    return F.format_string("%02d%02d%02d", (sod / 3600).cast("int"),
                           ((sod % 3600) / 60).cast("int"), (sod % 60).cast("int"))


def time_bars(ticks: DataFrame, size: str = MINUTE, slide: str | None = None,
              low_mode: str = "zero", time_col: str = "event_time") -> DataFrame:
    """Per symbol and window ``[start, start + size)`` on ``time_col``:
    tick count, high, low (0 or the true minimum), close by arrival order and
    the first-arrived tick's date and time."""
    window = F.window(time_col, size, slide or size)
    bars = ticks.groupBy("symbol", window.alias("w")).agg(
        F.count(F.lit(1)).alias("n_ticks"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("_min"),
        F.max_by("last_price", "seq").alias("close"),
        F.min_by("event_time", "seq").alias("_first"),
    )
    return bars.select(
        "symbol",
        F.col("w.start").alias("window_start"),
        F.col("w.end").alias("window_end"),
        utc_date_text(F.col("_first")).alias("trade_date"),
        utc_time_text(F.col("_first")).alias("first_time"),
        "n_ticks",
        "high",
        bar_low(F.col("_min"), low_mode).alias("low"),
        "close",
    )


def sliding_bars(ticks: DataFrame, size: str = MINUTE, slide: str = SLIDE,
                 low_mode: str = "window") -> DataFrame:
    """Bars ``size`` long starting every ``slide``; each tick is in several."""
    return time_bars(ticks, size, slide, low_mode)


def number_ticks(ticks: DataFrame, bounds: SeqBounds | None = None,
                 n: int = COUNT_SIZE) -> DataFrame:
    """Add ``tick_no`` (1, 2, ... per symbol in ``seq`` order) and
    ``bar_no = (tick_no - 1) div n + 1``; one row per ``seq``."""
    bounds = bounds or seq_bounds(ticks)
    numbered = rank_within(ticks, ["symbol"], "tick_no", bounds)
    return numbered.withColumn("bar_no", F.floor((F.col("tick_no") - 1) / n).cast("long") + 1)


def count_bars(ticks: DataFrame, n: int = COUNT_SIZE, low_mode: str = "zero",
               bounds: SeqBounds | None = None, close_col: Column | None = None) -> DataFrame:
    """Per symbol, bars of ``n`` consecutive ticks in arrival order; an
    incomplete last run gives no row.

    ``close_col`` replaces the close price (the last tick's value of it)."""
    numbered = number_ticks(ticks, bounds, n)
    close_value = close_col if close_col is not None else F.col("last_price")
    bars = numbered.groupBy("symbol", "bar_no").agg(
        F.count(F.lit(1)).alias("_n"),
        F.min("seq").alias("first_seq"),
        F.max("seq").alias("last_seq"),
        F.min_by("event_time", "seq").alias("_first"),
        F.max("last_price").alias("high"),
        F.min("last_price").alias("_min"),
        F.max_by(close_value, "seq").alias("close"),
        F.max(_seconds_of_day(F.col("event_time"))).alias("_max_sod"),
        F.min_by("last_price", "seq").alias("_first_last"),
        F.min_by("bid1", "seq").alias("_first_bid1"),
    )
    return bars.filter(F.col("_n") == n).select(
        "symbol", "bar_no", "first_seq", "last_seq",
        utc_date_text(F.col("_first")).alias("first_date"),
        utc_time_text(F.col("_first")).alias("first_time"),
        "high",
        bar_low(F.col("_min"), low_mode).alias("low"),
        "close",
        _hhmmss(F.col("_max_sod")).alias("max_trade_time"),
        F.col("_first_last").alias("first_last_price"),
        F.col("_first_bid1").alias("first_bid1"),
    )


def window_count(ticks: DataFrame, size: str = MINUTE) -> DataFrame:
    """Ticks per symbol and window, with a printable label naming the window
    by its bounds in epoch milliseconds."""
    counts = ticks.groupBy("symbol", F.window("event_time", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"))
    label = F.format_string("Window: TimeWindow{start=%d, end=%d}count: %d",
                            F.unix_millis(F.col("w.start")), F.unix_millis(F.col("w.end")),
                            F.col("n"))
    return counts.select("symbol", F.col("w.start").alias("window_start"),
                         F.col("w.end").alias("window_end"), "n", label.alias("label"))


def window_snapshot(ticks: DataFrame, size: str = MINUTE) -> DataFrame:
    """Per symbol and window: the first-arrived tick's date, time, last price
    and bid, the window end, total average quantity and tick count."""
    snap = ticks.groupBy("symbol", F.window("event_time", size).alias("w")).agg(
        F.min_by("event_time", "seq").alias("_first"),
        F.min_by("last_price", "seq").alias("last_price"),
        F.min_by("bid1", "seq").alias("bid1"),
        F.sum("avg_qty").alias("sum_avg_qty"),
        F.count(F.lit(1)).alias("n_ticks"),
    )
    return snap.select(
        "symbol", F.col("w.end").alias("window_end"),
        utc_date_text(F.col("_first")).alias("trade_date"),
        utc_time_text(F.col("_first")).alias("trade_time"),
        "last_price", "bid1", "sum_avg_qty", "n_ticks",
    )


def window_min(ticks: DataFrame, size: str = FIVE_MINUTES) -> DataFrame:
    """Earliest trade time per symbol and window; the other fields come from
    the first-arrived tick, which need not be the earliest one."""
    agg = ticks.groupBy("symbol", F.window("event_time", size).alias("w")).agg(
        F.min(_seconds_of_day(F.col("event_time"))).alias("_min_sod"),
        F.min_by("event_time", "seq").alias("_first"),
        F.min_by("last_price", "seq").alias("last_price"),
        F.min_by("bid1", "seq").alias("bid1"),
        F.min_by("ask1", "seq").alias("ask1"),
        F.min_by("avg_qty", "seq").alias("avg_qty"),
    )
    return agg.select(
        "symbol", F.col("w.start").alias("window_start"),
        _hhmmss(F.col("_min_sod")).alias("min_trade_time"),
        utc_date_text(F.col("_first")).alias("trade_date"),
        "last_price", "bid1", "ask1", "avg_qty",
    )


def count_window_max(ticks: DataFrame, n: int = COUNT_SIZE,
                     bounds: SeqBounds | None = None) -> DataFrame:
    """Latest trade time per complete run of ``n`` ticks of a symbol, with the
    run's first tick's date, last price and bid."""
    bars = count_bars(ticks, n, "zero", bounds)
    return bars.select("symbol", "bar_no", "max_trade_time",
                       F.col("first_date").alias("trade_date"),
                       F.col("first_last_price").alias("last_price"),
                       F.col("first_bid1").alias("bid1"))


def global_sliding_sum(ticks: DataFrame, value_col: str = "trade_count",
                       size: str = "10 seconds", slide: str = "1 second") -> DataFrame:
    """Sum of ``value_col`` over all symbols in sliding windows; rows whose
    value is null are skipped."""
    rows = ticks.filter(F.col(value_col).isNotNull())
    agg = rows.groupBy(F.window("event_time", size, slide).alias("w")).agg(
        F.sum(value_col).alias("total"), F.count(F.lit(1)).alias("n"))
    return agg.select(F.col("w.start").alias("window_start"),
                      F.col("w.end").alias("window_end"), "total", "n")
