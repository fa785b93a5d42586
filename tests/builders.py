"""Small made-up inputs built inside the tests."""

from __future__ import annotations

import datetime as dt

QUOTE_SCHEMA = "seq BIGINT, broker_time TIMESTAMP, kafka_partition INT, value STRING"


def quote_line(time: str, last, bid="9.9", ask="10.1", qty_a="100", qty_b="300",
               symbol="AAA", date="20180104", extra: list[str] | None = None,
               n_fields: int = 31) -> str:
    """A made-up quote line in the 31-field layout; unread fields are 0."""
    fields = ["0"] * 31
    fields[0], fields[1] = symbol, date + time
    fields[6], fields[10], fields[30] = str(last), str(bid), str(ask)
    fields[11], fields[13] = str(qty_a), str(qty_b)
    return ",".join(fields[:n_fields] + (extra or []))


def quote_rows(lines: list[str | None], start_seq: int = 1, partition: int = 0):
    base = dt.datetime(2018, 1, 4, 9, 0, 0)
    return [(start_seq + i, base + dt.timedelta(seconds=start_seq + i), partition, line)
            for i, line in enumerate(lines)]


def quotes(spark, lines: list[str | None], start_seq: int = 1):
    return spark.createDataFrame(quote_rows(lines, start_seq), QUOTE_SCHEMA)


def ticks_at(spark, prices_by_time: list[tuple[str, float]], symbol: str = "AAA"):
    return quotes(spark, [quote_line(t, p, symbol=symbol) for t, p in prices_by_time])
