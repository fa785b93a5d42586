"""Ticks and market depth met in arrival order, against a plain search."""

import datetime as dt
import random

from tickspark.functions.scan import SeqBounds
from tickspark.operators.book import BOOK_COLUMNS, with_book

START = dt.datetime(2025, 6, 2, 9, 30)


def test_newest_depth_across_ranges(spark):
    """Made-up ticks and records, many at the same instant, over ranges of a few rows each."""
    drawn = random.Random(1)
    at = lambda: START + dt.timedelta(seconds=drawn.randint(0, 60))
    ticks = [(seq, drawn.choice(["A", " A", "B", "C"]), at(), float(seq)) for seq in range(300)]
    depth = [(drawn.randint(1, 20), at() - dt.timedelta(seconds=20), rec, drawn.choice(["A", "A ", "B"]), rec * 1.0, 2.0, 3.0, 4.0)
             for rec in range(1, 60)]
    bounds = SeqBounds(int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6), int(START.replace(tzinfo=dt.timezone.utc).timestamp() * 1e6) + 60_000_000, 300)
    found = with_book(
        spark.createDataFrame(ticks, "seq bigint, symbol string, broker_time timestamp, last_price double"),
        spark.createDataFrame(depth, "msg_id bigint, broker_time timestamp, rec_no int, symbol string, bidprice1 double, "
                                     "bidvolume1 double, askprice1 double, askvol1 double"), bounds, rows_per_range=20).collect()
    assert len(found) == len(ticks)
    for row in found:
        fitting = [(r[1], r[0], r[2]) for r in depth if r[3].strip() == row.symbol.strip() and r[1] <= row.broker_time]
        newest = max(fitting, default=(None, None, None))
        assert (row.book_time, row.msg_id, row.rec_no) == newest
        assert row[BOOK_COLUMNS[3]] == (None if newest[2] is None else float(newest[2]))
