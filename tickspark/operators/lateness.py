"""Event-time watermarks and allowed lateness, replayed record by record.

A live quote job advances its watermark with every parsed record: the
watermark a record meets is the greatest event time among the parsed records
that arrived before it (smaller ``seq``), across all source partitions, with
no delay. A tick is kept for its window while that watermark is earlier than
``window_end + lateness``; otherwise it is late and goes to a side output.

These functions compute exactly that over a whole feed in batch, for
backfills and for checking the streaming jobs. The running maximum along
``seq`` is a two-level scan (:mod:`tickspark.functions.scan`), so it never
orders the whole feed in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickspark.functions.scan import SeqBounds, running_max_before
from tickspark.operators.ticks import is_clean, parse_ticks

LATENESS = "3 seconds"
MINUTE = "60 seconds"


# What the watermark replay carries per record: the clean test is evaluated
# first, so the price and quantity columns need not travel through its shuffle.
REPLAY_COLUMNS = ("seq", "symbol", "event_time", "broker_time", "trade_date", "trade_time",
                  "last_price", "clean")


def with_watermark_column(raw: DataFrame, bounds: SeqBounds, time_col: str = "event_time",
                          columns: tuple[str, ...] = REPLAY_COLUMNS) -> DataFrame:
    """``columns`` of the parsed records (one per ``seq``) with ``watermark``: the
    greatest ``time_col`` of earlier parsed records, null for the first."""
    accepted = parse_ticks(raw, dedup=False).withColumn("clean", is_clean())
    return running_max_before(accepted.select(*columns), time_col, "watermark", bounds)


def payload_watermark(raw: DataFrame, bounds: SeqBounds) -> DataFrame:
    """Event time from the quote line and the watermark each record meets."""
    return with_watermark_column(raw, bounds, columns=("seq", "event_time"))


def broker_watermark(raw: DataFrame, bounds: SeqBounds) -> DataFrame:
    """Event time from the broker stamp and the watermark each record meets;
    date and time still come from the quote line."""
    rows = with_watermark_column(raw, bounds, "broker_time", ("seq", "broker_time", "trade_date", "trade_time"))
    return rows.select("seq", F.col("broker_time").alias("event_time"), "watermark",
                       "trade_date", "trade_time")


def marked_ticks(raw: DataFrame, bounds: SeqBounds, size: str = MINUTE,
                 lateness: str = LATENESS, time_col: str = "event_time") -> DataFrame:
    """Clean ticks with their watermark, tumbling ``window_end`` and ``kept``:
    true while the watermark is null or earlier than ``window_end + lateness``."""
    rows = with_watermark_column(raw, bounds, time_col).filter("clean")
    end = F.window(time_col, size).end
    rows = rows.withColumn("window_end", end)
    deadline = F.col("window_end") + F.expr(f"INTERVAL {lateness}")
    return rows.withColumn("kept", F.col("watermark").isNull() | (F.col("watermark") < deadline))


def allowed_lateness(raw: DataFrame, bounds: SeqBounds, size: str = MINUTE,
                     lateness: str = LATENESS) -> DataFrame:
    """Clean ticks that their window still accepts."""
    return marked_ticks(raw, bounds, size, lateness).filter("kept").select(
        "seq", "symbol", "event_time", "window_end")


def late_ticks(raw: DataFrame, bounds: SeqBounds, size: str = MINUTE,
               lateness: str = LATENESS) -> DataFrame:
    """Clean ticks that arrive too late for their window, with the watermark
    they met; they reach no bar."""
    return marked_ticks(raw, bounds, size, lateness).filter(~F.col("kept")).select(
        "seq", "symbol", "event_time", "window_end", "watermark")


def kept_ticks(raw: DataFrame, bounds: SeqBounds, size: str = MINUTE,
               lateness: str = LATENESS) -> DataFrame:
    """The tick rows (one per ``seq``) that tumbling windows keep."""
    return marked_ticks(raw, bounds, size, lateness).filter("kept").drop(
        "kept", "watermark", "window_end")


def kept_window_ticks(raw: DataFrame, bounds: SeqBounds, size: str = MINUTE,
                      slide: str = "10 seconds", lateness: str = LATENESS,
                      time_col: str = "event_time") -> DataFrame:
    """Clean ticks once per sliding window that still accepts them, with the
    window as ``w``. Each window is checked on its own end."""
    rows = with_watermark_column(raw, bounds, time_col).filter("clean")
    rows = rows.withColumn("w", F.window(time_col, size, slide))
    deadline = F.col("w.end") + F.expr(f"INTERVAL {lateness}")
    return rows.filter(F.col("watermark").isNull() | (F.col("watermark") < deadline))
