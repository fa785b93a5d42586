import pytest

from tickspark.operators import depth as Dp
from tickspark.operators import words as W
from tickspark.operators.encode import label_lines


def _lines(spark, values):
    return spark.createDataFrame(list(enumerate(values, start=1)), "line_id BIGINT, value STRING")


def test_label_lines(spark):
    rows = label_lines(_lines(spark, ["", "  a\t"])).orderBy("line_id").collect()
    assert [r.value for r in rows] == ["KD Index: ", "KD Index:   a\t"]


def test_word_sums(spark):
    # Made-up rows: case, padding, composed and decomposed forms, nulls.
    composed, decomposed = "\u00e9", "e\u0301"
    rows = [("a", 1), ("a", 1), ("b", 3), ("A", 1), (" a", 2), (None, 4), (None, None),
            ("", 5), (composed, 1), (decomposed, 1), ("z", None), ("n", -2)]
    words = spark.createDataFrame(rows, "word STRING, frequency BIGINT")
    totals = {r.word: r.frequency for r in W.grouped_sum(words).collect()}
    assert totals == {"a": 2, "b": 3, "A": 1, " a": 2, None: 4, "": 5, composed: 1,
                      decomposed: 1, "z": None, "n": -2}
    assert {r.word for r in W.grouped_sum_having(words, 3).collect()} == {"b"}
    sql = {r.word: r.frequency for r in W.word_count_sql(spark, words).collect()}
    assert sql == totals


DEPTH = ("AAA,20180104093000,9.8,9.9,10.2,9.7,10.0,500,5000,7,9.9,100,10.1,300 "
         "BBB,20180104093000,20,20,21,19,20.5,40,820,2,20.4,10,20.6,30")


def _depth(spark, messages):
    import datetime as dt
    rows = [(i, dt.datetime(2018, 1, 4, 9, 30, i), m) for i, m in enumerate(messages, start=1)]
    return spark.createDataFrame(rows, "msg_id BIGINT, broker_time TIMESTAMP, value STRING")


def test_parse_depth(spark):
    raw = _depth(spark, [DEPTH, None, "CCC,20180104093000,1,1  " + DEPTH + " ",
                         "DDD,20180104093000,abc,1,1,1,1,1,1,1,1,1,1,1"])
    recs = Dp.parse_depth(raw).orderBy("msg_id", "rec_no").collect()
    assert [(r.msg_id, r.rec_no, r.symbol) for r in recs] == [
        (1, 1, "AAA"), (1, 2, "BBB"), (3, 3, "AAA"), (3, 4, "BBB")]
    assert recs[0].last == 10.0 and recs[1].askvol1 == 30.0
    for use_sql in (True, False):
        view = Dp.depth_view_select(spark, Dp.parse_depth(raw), use_sql).collect()
        assert {(r.symbol, r.timestamp, r.last) for r in view} == {
            ("AAA", "20180104093000", 10.0), ("BBB", "20180104093000", 20.5)}
    assert [r.symbol for r in Dp.depth_symbol_query(spark, Dp.parse_depth(raw), "BBB").collect()] \
        == ["BBB"]
    counts = {r.symbol: r.n_records
              for r in Dp.distinct_symbols(Dp.parse_depth(raw), ("AAA", "ZZZ")).collect()}
    assert counts == {"AAA": 2}


def test_depth_bars_close_is_latest_arrival(spark):
    later = DEPTH.replace("10.0,500", "10.5,500")
    bars = Dp.depth_bars(Dp.depth_records(_depth(spark, [DEPTH, later]))).collect()
    aaa = [b for b in bars if b.symbol == "AAA"][0]
    assert (aaa.n, aaa.high, aaa.low, aaa.close) == (2, 10.5, 10.0, 10.5)
