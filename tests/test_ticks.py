import datetime as dt

import pytest
from pyspark.errors import PySparkException

from tests.builders import quote_line, quotes
from tickspark.operators import ticks as T


def _one(spark, line):
    return T.parse_ticks(quotes(spark, [line])).collect()


def test_parse_golden_line(spark):
    line = ("AAA,20180104093000,0,0,0,0,10.0,0,0,0,9.9,100,0,300,0,0,0,0,0,0,0,0,0,0,0,0,0,0,0,"
            "0,10.1")
    [row] = _one(spark, line)
    assert (row.symbol, row.trade_date, row.trade_time) == ("AAA", "20180104", "093000")
    assert (row.last_price, row.bid1, row.ask1, row.avg_qty) == (10.0, 9.9, 10.1, 200.0)
    assert row.event_time == dt.datetime(2018, 1, 4, 9, 30, 0)


@pytest.mark.parametrize("time,kept", [("093000", True), ("120000", True), ("150000", True),
                                       ("092959", False), ("150001", False)])
def test_session_bounds(spark, time, kept):
    ticks = T.clean_ticks(quotes(spark, [quote_line(time, 10.0)]))
    assert (ticks.count() == 1) is kept


@pytest.mark.parametrize("change,kept", [
    (dict(last="0"), False), (dict(last="-1.00"), False), (dict(last="NaN"), False),
    (dict(bid="0.00"), False), (dict(ask="NaN"), False),
    (dict(qty_a="0"), True), (dict(qty_a="0", qty_b="0"), False),
    (dict(extra=["x", "free text"]), True),
])
def test_price_filter(spark, change, kept):
    args = dict(last="10.0")
    args.update(change)
    last = args.pop("last")
    ticks = T.clean_ticks(quotes(spark, [quote_line("093000", last, **args)]))
    assert (ticks.count() == 1) is kept


def test_reasons_in_order(spark):
    lines = [
        None,
        "HEARTBEAT 1748856038582",
        "",
        quote_line("093000", 10.0, n_fields=30),
        quote_line("093000", 10.0).replace("20180104093000", "20180230093000"),
        quote_line("093000", 10.0).replace("20180104093000", "2018010409300a"),
        quote_line("093000", "abc"),
        quote_line("093000", 10.0, bid=""),
        quote_line("093000", 10.0),
    ]
    rejected = {r.seq: r.reason for r in T.drop_malformed(quotes(spark, lines)).collect()}
    assert rejected == {1: "null", 2: "no_comma", 3: "no_comma", 4: "short", 5: "bad_time",
                        6: "bad_time", 7: "bad_number", 8: "bad_number"}
    assert [r.seq for r in T.parse_ticks(quotes(spark, lines)).collect()] == [9]


def test_trailing_empty_fields_do_not_count(spark):
    # 30 fields followed by empty ones stay short, as trailing empties are dropped.
    line = quote_line("093000", 10.0, n_fields=30) + ",,,"
    [row] = T.drop_malformed(quotes(spark, [line])).collect()
    assert row.reason == "short"


def test_strict_mode_fails(spark):
    df = T.drop_malformed(quotes(spark, ["no comma here"]), strict=True)
    with pytest.raises(PySparkException):
        df.collect()


def test_repeated_seq_counts_once(spark):
    rows = quotes(spark, [quote_line("093000", 10.0)])
    doubled = rows.unionByName(rows)
    assert T.parse_ticks(doubled).count() == 1
    [copy] = T.dedup_redelivered(doubled).collect()
    assert copy.copies == 2


def test_symbol_filter_keeps_padding(spark):
    lines = [quote_line("093000", 10.0, symbol=" QRT"), quote_line("093000", 10.0, symbol="qrt"),
             quote_line("093000", 10.0, symbol="QRT ", ask="0")]
    kept = T.symbol_filter(T.parse_ticks(quotes(spark, lines)), "QRT").collect()
    assert sorted(r.symbol for r in kept) == [" QRT", "QRT "]


def test_parse_is_zone_independent(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        [row] = _one(spark, quote_line("093000", 10.0))
        seconds = spark.createDataFrame([row]).selectExpr("unix_seconds(event_time)").first()[0]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert seconds == 1515058200
