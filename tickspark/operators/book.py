"""Ticks beside the market depth known when they arrived.

Both feeds are laid on one time line per symbol, cut into ranges of broker time.
Inside a range, a window carries the newest depth record forward to the ticks
after it; a tick without one takes the newest of the ranges before. So a symbol
with a third of all ticks is spread over as many tasks as there are ranges, and
no tick meets more than one depth record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.scan import SeqBounds, bucket_of, written

BOOK_COLUMNS = ("msg_id", "rec_no", "book_time", "bidprice1", "bidvolume1", "askprice1", "askvol1")


def with_book(ticks: DataFrame, depth: DataFrame, bounds: SeqBounds, rows_per_range: int = 1_000_000) -> DataFrame:
    """Add to each tick (seq, symbol, broker_time, ...) the newest depth record of its symbol that had arrived by then.

    ``depth`` has the columns of ``depth_records``. Symbols are compared without
    outer spaces. Of records that arrived at once, the one with the greatest
    message id and record number counts. Without any, the book columns are
    null. ``bounds`` are those of the ticks' broker time in microseconds.
    """
    at = F.unix_micros("broker_time")
    # Depth records older than all ticks go to the first range.
    part = F.greatest(F.lit(0), bucket_of(at, bounds, rows_per_range)).alias("part")
    key = F.trim("symbol").alias("key")
    book = F.struct("msg_id", "rec_no", F.col("broker_time").alias("book_time"), *BOOK_COLUMNS[3:])
    empty = F.lit(None)
    tick = F.struct(*ticks.columns)
    records = depth.select(key, part, at.alias("at"), book.alias("book"), empty.cast(ticks.schema).alias("tick"))
    line = ticks.select(key, part, at.alias("at"), empty.cast(records.schema["book"].dataType).alias("book"), tick.alias("tick"))
    # At the same instant, depth comes before the ticks that may use it.
    order = ["at", F.col("book").isNull(), "book.msg_id", "book.rec_no"]
    within = Window.partitionBy("key", "part").orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    rows = written(records.unionByName(line).withColumn("newest", F.last("book", ignorenulls=True).over(within)))

    # One row per symbol and range: its last depth record, then the last of all earlier ranges.
    last = (rows.groupBy("key", "part").agg(F.max(F.when(F.col("book").isNotNull(), F.struct(
        "at", "book.msg_id", "book.rec_no", "book"))).alias("last")))
    before = Window.partitionBy("key").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = last.select("key", "part", F.last("last.book", ignorenulls=True).over(before).alias("earlier"))
    joined = rows.where("tick is not null").join(starts, ["key", "part"])
    return joined.withColumn("newest", F.coalesce("newest", "earlier")).select("tick.*", *[f"newest.{name}" for name in BOOK_COLUMNS])
