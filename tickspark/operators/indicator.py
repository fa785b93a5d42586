"""The KD indicator over bars.

``bar_rsv`` adds the raw stochastic value, ``kd_smooth`` carries K and D along
each symbol's bars, and the midpoint variants compute a stateless KD whose
close is the last tick's bid/ask midpoint.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.kd import bar_low, rsv, stateless_kd, with_kd, with_kd_in_blocks
from tickspark.functions.scan import SeqBounds
from tickspark.functions.time import utc_date_text
from tickspark.operators.bars import COUNT_SIZE, MINUTE, count_bars, time_bars


def bar_rsv(bars: DataFrame) -> DataFrame:
    """Add ``rsv = (close - low) / (high - low) * 100``; a flat bar gets 50."""
    return bars.withColumn("rsv", rsv(F.col("close"), F.col("high"), F.col("low")))


def kd_smooth(bars: DataFrame, order_col: str = "window_end",
              partition_cols: tuple[str, ...] = ("symbol",)) -> DataFrame:
    """Add ``k`` and ``d``: each symbol's RSV series smoothed from 50 along
    ``order_col``. Gaps add no step and nothing resets between days."""
    return with_kd(bars, list(partition_cols), order_col, "rsv")


def kd_table(ticks: DataFrame, size: str = MINUTE, slide: str | None = None,
             low_mode: str = "zero", time_col: str = "event_time") -> DataFrame:
    """Bars, RSV and smoothed K and D per symbol and window."""
    bars = time_bars(ticks, size, slide, low_mode, time_col)
    return kd_smooth(bar_rsv(bars))


def kd_count_table(ticks: DataFrame, n: int = COUNT_SIZE, low_mode: str = "zero",
                   bounds: SeqBounds | None = None) -> DataFrame:
    """KD per run of ``n`` ticks, smoothed along ``bar_no``.

    A busy symbol has any number of such bars, so they are smoothed in blocks."""
    bars = count_bars(ticks, n, low_mode, bounds)
    return with_kd_in_blocks(bar_rsv(bars), ["symbol"], "bar_no")


def _midpoint() -> Column:
    return (F.col("bid1") + F.col("ask1")) / F.lit(2.0)


def _with_stateless_kd(bars: DataFrame) -> DataFrame:
    rated = bar_rsv(bars)
    k, d = stateless_kd(F.col("rsv"))
    return rated.withColumn("k", k).withColumn("d", d)


def kd_mid_time(ticks: DataFrame, size: str = MINUTE, low_mode: str = "zero") -> DataFrame:
    """Stateless KD per time window; the close is the last tick's bid/ask
    midpoint and the RSV is not clamped, so it may leave 0 to 100."""
    window = F.window("event_time", size)
    bars = ticks.groupBy("symbol", window.alias("w")).agg(
        F.max("last_price").alias("high"),
        F.min("last_price").alias("_min"),
        F.max_by(_midpoint(), "seq").alias("close"),
        F.min_by("event_time", "seq").alias("_first"),
    )
    bars = bars.select(
        "symbol", F.col("w.end").alias("window_end"),
        utc_date_text(F.col("_first")).alias("trade_date"),
        "high", bar_low(F.col("_min"), low_mode).alias("low"), "close")
    return _with_stateless_kd(bars).select("symbol", "window_end", "trade_date", "close",
                                           "rsv", "k", "d")


def kd_mid_count(ticks: DataFrame, n: int = COUNT_SIZE, low_mode: str = "zero",
                 bounds: SeqBounds | None = None) -> DataFrame:
    """Stateless KD per complete run of ``n`` ticks with the midpoint close."""
    bars = count_bars(ticks, n, low_mode, bounds, close_col=_midpoint())
    return _with_stateless_kd(bars).select("symbol", "bar_no", "first_date", "first_time",
                                           "rsv", "k", "d")
