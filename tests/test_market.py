"""Trades, market breadth, outages and restored K and D, on small made-up rows."""

import datetime as dt
import os

import pytest

from tests.builders import QUOTE_SCHEMA, quote_line, quote_rows
from tickspark.operators.checks import feed_outages
from tickspark.operators.signals import kd_breadth, kd_trades
from tickspark.streaming import jobs as S
from tickspark.streaming.pipeline import end_kd_pipeline, start_kd_pipeline

UTC = dt.timezone.utc


def _minute(n):
    return dt.datetime(2018, 1, 4, 9, 30, tzinfo=UTC) + dt.timedelta(minutes=n)


def _kd(spark, rows):
    return spark.createDataFrame([(symbol, _minute(n), float(close), float(k), float(d)) for symbol, n, close, k, d in rows],
                                 "symbol STRING, window_end TIMESTAMP, close DOUBLE, k DOUBLE, d DOUBLE")


def test_trades_follow_the_crossings(spark):
    # "A" starts above D, which is no signal; equal K and D keep the side; the last purchase stays open.
    a = [("A", 0, 9, 60, 50), ("A", 1, 10, 40, 50), ("A", 2, 10, 50, 50), ("A", 3, 20, 55, 50), ("A", 4, 25, 50, 50),
         ("A", 5, 30, 40, 50), ("A", 6, 10, 60, 50), ("A", 7, 5, 40, 50), ("A", 8, 8, 51, 50)]
    rows = kd_trades(_kd(spark, a + [("B", 0, 1, 60, 50)])).orderBy("bought_at").collect()
    assert [(r.symbol, r.buy_price, r.sell_price, r.gain, r.capital) for r in rows] == [
        ("A", 20, 30, 0.5, 1.5), ("A", 10, 5, -0.5, 0.75), ("A", 8, None, None, None)]


def test_breadth_keeps_symbols_without_ticks(spark):
    rows = kd_breadth(_kd(spark, [("A", 0, 1, 90, 0), ("B", 1, 1, 10, 0), ("A", 3, 1, 50, 0), ("B", 3, 1, 80, 0)]))
    assert [tuple(r)[1:] for r in rows.orderBy("window_end").collect()] == [
        (1, 1, 1, 0, 90.0), (2, 1, 1, 1, 50.0), (2, 2, 0, 0, 65.0)]


def test_outages_need_deliveries_of_others(spark):
    at = lambda clock: dt.datetime.fromisoformat(f"2018-01-04T{clock}+00:00")
    busy = [(n, at("09:30:00") + dt.timedelta(seconds=30 * n), 0, None) for n in range(21)]
    # Partition 1 pauses from 09:31:00.5; partition 2 only delivers before the session; one record came twice.
    rows = busy + busy[:3] + [(100, at("09:30:20"), 1, ""), (101, at("09:31:00.500000"), 1, "x"),
                              (102, at("09:35:00"), 1, "x"), (103, at("08:00:00"), 2, "x")]
    found = feed_outages(spark.createDataFrame(rows, QUOTE_SCHEMA)).orderBy("kafka_partition", "started").collect()
    clock = lambda time: time.strftime("%H:%M:%S.%f")[:10]
    assert [(r.kafka_partition, clock(r.started), clock(r.ended), r.n_others) for r in found] == [
        (1, "09:31:00.5", "09:35:00.0", 7), (1, "09:35:00.0", "15:00:00.0", 10), (2, "09:30:00.0", "15:00:00.0", 23)]
    assert feed_outages(spark.createDataFrame([], QUOTE_SCHEMA)).count() == 0
    with pytest.raises(ValueError):
        feed_outages(spark.createDataFrame([], QUOTE_SCHEMA), shortest=0)


def test_restored_stream_keeps_its_own_checkpoint(spark, scratch):
    """K and D begin with the given values once; a restart goes on from where the stream was."""
    src, work = os.path.join(scratch, "src"), os.path.join(scratch, "work")
    start = spark.createDataFrame([("AAA", 80.0, 20.0)], "symbol STRING, k DOUBLE, d DOUBLE")
    output = {"start": start, "since": _minute(1)}
    lines = [("093000", 10), ("093110", 10), ("093210", 10), ("093310", 10)]
    for first in (0, 2):
        part = [quote_line(time, price, symbol=symbol) for time, price in lines[first:first + 2] for symbol in ("AAA", "BBB")]
        spark.createDataFrame(quote_rows(part, start_seq=1 + 2 * first), QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        start_kd_pipeline(spark, S.quote_file_stream(spark, src, None), work, **output).await_termination()
    end_kd_pipeline(spark, work, **output)
    expected = []
    for symbol, k, d in (("AAA", 80.0, 20.0), ("BBB", 50.0, 50.0)):
        for minute in (2, 3, 4):
            k = (2 * k + 100) / 3
            d = (2 * d + k) / 3
            expected.append((symbol, _minute(minute).strftime("%H%M%S"), pytest.approx(k), pytest.approx(d)))
    results = spark.read.parquet(f"{work}/results").orderBy("symbol", "window_end").collect()
    assert [(r.symbol, r.window_end_time, r.k, r.d) for r in results] == expected
