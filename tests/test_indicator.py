import math

import pytest
from pyspark.sql import functions as F

from tests.builders import quote_line, quotes, ticks_at
from tickspark.functions.kd import with_kd, with_kd_in_blocks
from tickspark.functions.scan import seq_bounds
from tickspark.operators import bars as B
from tickspark.operators import indicator as I
from tickspark.operators import ticks as T
from tickspark.operators.encode import encode_results, with_row_id, with_salted_key

# Made-up ticks (time, price): a tick on a boundary, a gap and a lone bar.
TUMBLING = [("093000", 10), ("093020", 12), ("093040", 11), ("093100", 11), ("093130", 13),
            ("093510", 8)]


def _kd(spark, prices, low_mode):
    ticks = T.clean_ticks(ticks_at(spark, prices))
    return I.kd_table(ticks, low_mode=low_mode).orderBy("window_end").collect()


@pytest.mark.parametrize("low_mode,expected", [
    ("zero", [(12, 0, 11, 91.666667, 63.888889, 54.629630),
              (13, 0, 13, 100.0, 75.925926, 61.728395),
              (8, 0, 8, 100.0, 83.950617, 69.135802)]),
    ("window", [(12, 10, 11, 50.0, 50.0, 50.0),
                (13, 11, 13, 100.0, 66.666667, 55.555556),
                (8, 8, 8, 50.0, 61.111111, 57.407407)]),
])
def test_tumbling_kd_golden(spark, low_mode, expected):
    rows = _kd(spark, TUMBLING, low_mode)
    got = [(r.high, r.low, r.close, round(r.rsv, 6), round(r.k, 6), round(r.d, 6)) for r in rows]
    assert got == expected
    assert [r.first_time for r in rows] == ["093000", "093100", "093510"]


def test_row_id_and_encodings(spark):
    ticks = T.clean_ticks(ticks_at(spark, TUMBLING))
    kd = with_row_id(I.kd_table(ticks)).orderBy("window_end")
    first = kd.first()
    assert first.row_id == "0003900000628505151AAA"
    line = encode_results(kd).orderBy("window_end").first()
    k, d = repr(first.k), repr(first.d)
    assert line.plain == f"20180104,AAA,093100,{k},{d}"
    assert line.with_id == f"0003900000628505151AAA,20180104,AAA,093100,{k},{d}"
    assert line.six == f"0003900000628505151AAA,AAA,AAA,1515058260000,{k},{d}"
    keyed = with_salted_key(kd).orderBy("window_end").first()
    assert 1 <= keyed.salt <= 100
    assert keyed.row_key == f"{keyed.salt}-1515058260000-AAA"


def _count_prices(spark, prices):
    lines = [quote_line(f"09{30 + i // 60:02d}{i % 60:02d}", p) for i, p in enumerate(prices)]
    return T.clean_ticks(quotes(spark, lines), dedup=False)


@pytest.mark.parametrize("prices,low_mode,expected", [
    (list(range(1, 26)), "zero", [("093000", 12, 0, 12, 100.0, 66.666667, 55.555556),
                                  ("093012", 24, 0, 24, 100.0, 77.777778, 62.962963)]),
    (list(range(25, 0, -1)), "zero", [("093000", 25, 0, 14, 56.0, 52.0, 50.666667),
                                      ("093012", 13, 0, 2, 15.384615, 39.794872, 47.042735)]),
    (list(range(25, 0, -1)), "window", [("093000", 25, 14, 14, 0.0, 33.333333, 44.444444),
                                        ("093012", 13, 2, 2, 0.0, 22.222222, 37.037037)]),
])
def test_count_bars_golden(spark, prices, low_mode, expected):
    ticks = _count_prices(spark, prices)
    rows = I.kd_count_table(ticks, low_mode=low_mode).orderBy("bar_no").collect()
    got = [(r.first_time, r.high, r.low, r.close, round(r.rsv, 6), round(r.k, 6), round(r.d, 6))
           for r in rows]
    assert got == expected


def test_count_bars_hot_symbol_across_buckets(spark):
    # Tiny buckets force the numbering to cross many buckets of one symbol.
    prices = [10 + (i % 7) for i in range(100)]
    ticks = _count_prices(spark, prices)
    bounds = seq_bounds(ticks)
    numbered = B.number_ticks(ticks, bounds)
    from tickspark.functions import scan
    small = scan.rank_within(ticks, ["symbol"], "tick_no", bounds, rows_per_bucket=3)
    assert ([r.tick_no for r in small.orderBy("seq").collect()]
            == [r.tick_no for r in numbered.orderBy("seq").collect()] == list(range(1, 101)))
    bars = B.count_bars(ticks, bounds=bounds)
    assert bars.count() == 8


def test_blocks_give_the_values_of_the_whole_series(spark):
    """One long series over many blocks, and a short one, equal the sequential pass bit by bit."""
    bars = spark.range(1, 5001).selectExpr("'HOT' as symbol", "id as bar_no", "pmod(xxhash64(id), 10001) / 100 as rsv").union(
        spark.range(1, 8).selectExpr("'A'", "id", "id * 1.5D"))
    whole = with_kd(bars, ["symbol"], "bar_no")
    blocks = with_kd_in_blocks(bars, ["symbol"], "bar_no", block=400)
    assert blocks.count() == 5007 and blocks.exceptAll(whole).take(3) == []


def test_sliding_tick_steps_six_times(spark):
    ticks = T.clean_ticks(ticks_at(spark, [("093000", 10)]))
    kd = I.kd_table(ticks, slide=B.SLIDE).orderBy("window_end").collect()
    ends = [r.window_end.strftime("%H%M%S") for r in kd]
    assert ends == ["093010", "093020", "093030", "093040", "093050", "093100"]
    k = 50.0
    for row in kd:
        k = 2 / 3 * k + 1 / 3 * 100.0
        assert row.k == pytest.approx(k)


def test_midpoint_example(spark):
    ticks = T.clean_ticks(quotes(spark, [quote_line("093000", 10, bid=9, ask=10)]))
    [row] = I.kd_mid_time(ticks).collect()
    assert (row.rsv, row.k, row.d) == (pytest.approx(95.0), pytest.approx(65.0),
                                       pytest.approx(55.0))


def test_long_series_matches_sequential_recurrence(spark):
    # 300 one-minute bars: longer than the folded frame.
    prices = [(f"{9 + (30 + i) // 60:02d}{(30 + i) % 60:02d}00", 10 + math.sin(i) * 3)
              for i in range(300)]
    ticks = T.clean_ticks(ticks_at(spark, prices))
    rows = I.kd_table(ticks, low_mode="window").orderBy("window_end").collect()
    k = d = 50.0
    for row in rows:
        span = row.high - row.low
        r = 50.0 if span == 0 else (row.close - row.low) / span * 100
        k = 2 / 3 * k + 1 / 3 * r
        d = 2 / 3 * d + 1 / 3 * k
        assert row.k == pytest.approx(k, abs=1e-9)
        assert row.d == pytest.approx(d, abs=1e-9)
        assert 0 <= row.k <= 100


def test_symbols_do_not_affect_each_other(spark):
    a = ticks_at(spark, TUMBLING, symbol="AAA")
    b = ticks_at(spark, [("093005", 50), ("093305", 40)], symbol="BBB").withColumn(
        "seq", F.col("seq") + 100)
    alone = I.kd_table(T.clean_ticks(a)).select("window_end", "k", "d").collect()
    mixed = (I.kd_table(T.clean_ticks(a.unionByName(b))).filter("symbol = 'AAA'")
             .select("window_end", "k", "d").collect())
    assert sorted(alone) == sorted(mixed)


def test_repartitioning_changes_nothing(spark):
    raw = ticks_at(spark, TUMBLING)
    one = I.kd_table(T.clean_ticks(raw.coalesce(1))).collect()
    many = I.kd_table(T.clean_ticks(raw.repartition(7))).collect()
    assert sorted(one) == sorted(many)


def test_slide_equal_to_size_is_tumbling(spark):
    ticks = T.clean_ticks(ticks_at(spark, TUMBLING))
    a = B.time_bars(ticks, slide="60 seconds").collect()
    b = B.time_bars(ticks).collect()
    assert sorted(a) == sorted(b)


def test_kd_pass_carries_across_arrow_batches(spark):
    import datetime as dt
    import random
    from tickspark.functions.kd import with_kd

    rng = random.Random(7)
    # Made-up RSV series for three symbols, shuffled before the pass.
    rows = [(sym, dt.datetime(2025, 6, 2, 9, 30) + dt.timedelta(minutes=i), rng.uniform(0, 100))
            for sym in ("AAA", "BBB", "CCC") for i in range(40)]
    rng.shuffle(rows)
    bars = spark.createDataFrame(rows, "symbol STRING, window_end TIMESTAMP, rsv DOUBLE")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    try:
        got = {(r.symbol, r.window_end): (r.k, r.d)
               for r in with_kd(bars.repartition(2), ["symbol"], "window_end").collect()}
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    for sym in ("AAA", "BBB", "CCC"):
        k = d = 50.0
        for _, end, r in sorted(x for x in rows if x[0] == sym):
            k = 2 / 3 * k + 1 / 3 * r
            d = 2 / 3 * d + 1 / 3 * k
            assert got[(sym, end)] == (k, d)
