import os

import pytest
from pyspark.sql import functions as F

from tests.builders import QUOTE_SCHEMA, quote_line, quote_rows
from tickspark.plans import jobs
from tickspark.sources.tables import quote_feed
from tickspark.streaming import jobs as S
from tickspark.streaming.gate import GATED_SCHEMA, end_input, gated_stream, start_gate

# Made-up ticks for one symbol, one micro-batch per list: a late tick that is
# accepted, one that is too late, and an invalid price that closes the windows.
LATE_BATCHES = [
    [("093000", 10), ("093020", 12), ("093040", 11), ("093101", 11)],
    [("093050", 9)],
    [("093130", 13)],
    [("093140", 12)],
    [("093055", 99)],
    [("094000", 0)],
]


def _stage(spark, folder, batches):
    """Append each batch as its own file, in order, so each is one micro-batch."""
    seq = 1
    for batch in batches:
        lines = [quote_line(t, p) for t, p in batch]
        rows = quote_rows(lines, start_seq=seq)
        seq += len(lines)
        spark.createDataFrame(rows, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)
        yield


def _run(df, path, name):
    query = (df.writeStream.format("memory").queryName(name).outputMode("append")
             .option("checkpointLocation", path).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def _gated(spark, scratch, source, max_files=None, **options):
    """Run the lateness gate over a source, and read what it lets through; late ticks go to ``late``."""
    paths = [os.path.join(scratch, name) for name in ("gated", "late", "log", "ck-gate")]
    start_gate(S.quote_file_stream(spark, source, max_files), *paths, **options).awaitTermination()
    return gated_stream(spark, paths[0])


def _end(spark, scratch, **options):
    end_input(spark, *(os.path.join(scratch, name) for name in ("gated", "late", "log")), **options)


@pytest.fixture()
def late_source(spark, scratch):
    src = os.path.join(scratch, "src")
    for _ in _stage(spark, src, LATE_BATCHES):
        pass
    return src


def test_flagship_late_data(spark, scratch, late_source):
    _run(S.kd_tumbling_stream(_gated(spark, scratch, late_source, 1)),
         os.path.join(scratch, "ck"), "kd_late")
    rows = spark.sql("select * from kd_late order by window_end").collect()
    got = [(r.window_end_time, round(r.k, 6), round(r.d, 6)) for r in rows]
    assert got == [("093100", 58.333333, 52.777778), ("093200", 69.65812, 58.404558)]
    assert rows[0].line == f"20180104,AAA,093100,{rows[0].k!r},{rows[0].d!r}"


def test_window_low_late_data(spark, scratch, late_source):
    bars = S.stream_bars(_gated(spark, scratch, late_source, 1), low_mode="window")
    _run(S.stream_kd(bars), os.path.join(scratch, "ck"), "kd_late_low")
    rows = spark.sql("select * from kd_late_low order by window_end").collect()
    assert [(r.low, r.close, round(r.k, 6), round(r.d, 6)) for r in rows] == [
        (9.0, 9.0, 33.333333, 44.444444), (11.0, 12.0, 38.888889, 42.592593)]


def test_late_side_output(spark, scratch, late_source):
    _gated(spark, scratch, late_source, 1)
    [row] = spark.read.parquet(os.path.join(scratch, "late")).collect()
    assert row.event_time.strftime("%H%M%S") == "093055"
    assert row.watermark.strftime("%H%M%S") == "093140"


def test_gated_stream_with_restarts_matches_per_record_rule(spark, scratch):
    """Late ticks inside one micro-batch are checked record by record, and
    stopping and restarting between micro-batches loses and repeats nothing."""
    batches = [
        # 09:30:55 arrives after 09:31:40 in the same micro-batch: late.
        [("093000", 10), ("093020", 12), ("093140", 12), ("093055", 99)],
        [("093130", 13), ("093201", 11)],
        [("093030", 50)],          # late against earlier micro-batches
        [("094000", 0)],           # invalid price, still closes the windows
    ]
    src, gated, late = (os.path.join(scratch, p) for p in ("src", "gated", "late"))
    out = os.path.join(scratch, "out")
    for i, _ in enumerate(_stage(spark, src, batches)):
        records = S.quote_file_stream(spark, src, None)
        start_gate(records, gated, late, os.path.join(scratch, "log"),
                    os.path.join(scratch, "ck-gate")).awaitTermination()
        S.write_batches(S.kd_tumbling_stream(gated_stream(spark, gated)), out,
                        os.path.join(scratch, "ck-kd")).awaitTermination()
    rows = spark.read.parquet(out).orderBy("window_end").collect()
    assert [(r.window_end_time, r.symbol) for r in rows] == [("093100", "AAA"),
                                                             ("093200", "AAA"),
                                                             ("093300", "AAA")]
    k1 = 2 / 3 * 50 + 1 / 3 * (12 / 12 * 100)
    assert rows[0].k == pytest.approx(k1)
    late_seqs = sorted(r.event_time.strftime("%H%M%S") for r in spark.read.parquet(late).collect())
    assert late_seqs == ["093030", "093055"]


def test_count_bars_keep_partial_runs_across_restarts(spark, scratch):
    prices = list(range(1, 26))
    batches = [[(f"0930{i:02d}", p) for i, p in enumerate(prices[:7])],
               [(f"0930{i:02d}", p) for i, p in enumerate(prices[7:20], start=7)],
               [(f"0930{i:02d}", p) for i, p in enumerate(prices[20:], start=20)]]
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for _ in _stage(spark, src, batches):
        S.write_batches(S.stream_count_bars(_gated(spark, scratch, src)), out,
                        os.path.join(scratch, "ck")).awaitTermination()
    rows = spark.read.parquet(out).orderBy("bar_no").collect()
    assert [(r.bar_no, r.first_time, r.high, r.close) for r in rows] == [
        (1, "093000", 12.0, 12.0), (2, "093012", 24.0, 24.0)]
    assert [round(r.k, 6) for r in rows] == [66.666667, 77.777778]


def test_equal_offsets_in_two_partitions_lose_no_tick(spark, scratch):
    """Made-up ticks of one symbol that alternate between two partitions, each counting its own offsets."""
    lines = [quote_line(f"0930{second:02d}", second + 1) for second in range(24)]
    rows = [(seq // 2, at, seq % 2, value) for seq, (_, at, _, value) in enumerate(quote_rows(lines))]
    source, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for part in (rows[:9], rows[5:]):
        spark.createDataFrame(part, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        gated = _gated(spark, scratch, source)
        S.write_batches(S.stream_count_bars(gated), out, os.path.join(scratch, "ck")).awaitTermination()
    _end(spark, scratch)
    S.write_batches(S.stream_count_bars(gated), out, os.path.join(scratch, "ck")).awaitTermination()
    bars = spark.read.parquet(out).orderBy("bar_no").collect()
    assert [(row.bar_no, row.high, row.close) for row in bars] == [(1, 12.0, 12.0), (2, 24.0, 24.0)]


def test_clean_tick_stream_drops_copies(spark, scratch):
    src = os.path.join(scratch, "src")
    rows = quote_rows([quote_line("093000", 10.0), "junk", quote_line("093001", 11.0)])
    frame = spark.createDataFrame(rows + rows[:1], QUOTE_SCHEMA)
    frame.coalesce(1).write.parquet(src)
    _run(S.clean_tick_stream(S.quote_file_stream(spark, src, None)),
         os.path.join(scratch, "ck"), "clean_out")
    assert sorted(r.seq for r in spark.sql("select seq from clean_out").collect()) == [1, 3]


def test_late_side_output_in_another_zone(spark, scratch, late_source):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Tokyo")
    try:
        _gated(spark, scratch, late_source, 1)
        [row] = spark.read.parquet(os.path.join(scratch, "late")).selectExpr(
            "unix_seconds(event_time) AS e", "unix_seconds(window_end) AS w", "unix_seconds(watermark) AS m").collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert (row.e, row.w, row.m) == (1515058255, 1515058260, 1515058300)


def test_sliding_stream_on_broker_time(spark, scratch):
    import datetime as dt
    src = os.path.join(scratch, "src")
    rows = quote_rows([quote_line("093000", 10), quote_line("094000", 0)])
    # The made-up closing record arrives ten minutes later by the broker's clock.
    rows[1] = (rows[1][0], dt.datetime(2018, 1, 4, 9, 10, 0), 0, rows[1][3])
    for row in rows:
        spark.createDataFrame([row], QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
    _run(S.kd_sliding_stream(_gated(spark, scratch, src, 1, time_col="broker_time")),
         os.path.join(scratch, "ck"), "sliding_out")
    rows = spark.sql("select * from sliding_out order by window_end").collect()
    # The first tick's broker time is 09:00:01.
    assert [r.window_end.strftime("%H%M%S") for r in rows] == [
        "090010", "090020", "090030", "090040", "090050", "090100"]
    assert [r.trade_date for r in rows] == ["20180104"] * 6
    assert rows[-1].k > rows[0].k


def test_records_delivered_again_are_judged_once(spark, scratch):
    """Kept, late and rejected ticks come again in later runs, and one that was missing before comes late."""
    first = [("093000", 10), ("093020", 12), ("093140", 12), ("093055", 99)]
    rows = quote_rows([quote_line(*tick) for tick in first])
    later = quote_rows([quote_line("093130", 13), quote_line("093150", 20), quote_line("093700", 1)], start_seq=6)
    missing = quote_rows([quote_line("093141", 50)], start_seq=5)
    source, late = os.path.join(scratch, "src"), os.path.join(scratch, "late")
    for part in (rows, later + rows, missing + rows[:2] + later[:1]):
        spark.createDataFrame(part, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(source)
        gated = _gated(spark, scratch, source)
    _end(spark, scratch)
    assert sorted(row.seq for row in spark.read.parquet(late).collect()) == [4, 5]
    _run(S.stream_bars(gated), os.path.join(scratch, "ck"), "again_out")
    bars = spark.sql("select * from again_out order by window_end").collect()
    assert [(row.n_ticks, row.high) for row in bars] == [(2, 12.0), (3, 20.0), (1, 1.0)]


def test_kd_state_holds_bars_not_ticks(spark, scratch):
    """Also where the stream reads every gated record twice."""
    # Made-up ticks: 90 in two minutes, the last of which stays open.
    ticks = quote_rows([quote_line(f"0930{k:02d}" if k < 60 else f"0932{k - 60:02d}", 10 + k % 7) for k in range(90)])
    source = os.path.join(scratch, "src")
    spark.createDataFrame(ticks, QUOTE_SCHEMA).coalesce(1).write.parquet(source)
    _gated(spark, scratch, source)
    twice = os.path.join(scratch, "twice")
    gated = spark.read.schema(GATED_SCHEMA).parquet(os.path.join(scratch, "gated"))
    for _ in range(2):
        gated.write.mode("append").partitionBy("batch_id").parquet(twice)
    query = _run(S.kd_tumbling_stream(gated_stream(spark, twice)), os.path.join(scratch, "ck"), "kd_twice_out")
    assert max(state["numRowsTotal"] for progress in query.recentProgress for state in progress["stateOperators"]) <= 2
    [bar] = spark.table("kd_twice_out").collect()
    # Highest price 16, last price 10 + 59 % 7, from the start value 50.
    assert bar.k == pytest.approx(50 * 2 / 3 + (13 / 16 * 100) / 3)


def test_sliding_stream_equals_the_replay(spark, odd_dir, scratch):
    """Each window judges a late tick on its own, also inside one micro-batch."""
    source = os.path.join(scratch, "src")
    quote_feed(spark, odd_dir).write.parquet(source)
    gated = _gated(spark, scratch, source)
    _end(spark, scratch)
    _run(S.stream_bars(gated, slide="10 seconds"), os.path.join(scratch, "ck"), "sliding_bars_out")
    replay = jobs.stream_sliding_bars(spark, odd_dir)
    found = spark.table("sliding_bars_out").select(*replay.columns)
    assert found.count() == replay.count() > 0 and found.exceptAll(replay).take(3) == []


def test_a_partition_an_hour_behind_changes_nothing(spark, odd_dir, scratch):
    """Sliding K and D on broker time, with a hot partition delivered an hour after the others."""
    feed, source = quote_feed(spark, odd_dir), os.path.join(scratch, "src")
    hot = feed.groupBy("kafka_partition").count().orderBy("count", ascending=False).first()[0]
    rule = {"time_col": "broker_time", "longest_wait": 7 * 86400.0}
    delivered = F.unix_seconds("broker_time") + F.when(F.col("kafka_partition") == hot, 3600).otherwise(0)
    first, cut, last = feed.select(F.percentile(delivered, F.array(F.lit(0.0), F.lit(0.5), F.lit(1.0)))).first()[0]
    for low, high in ((first, cut), (cut, last + 1)):
        feed.where((delivered >= low) & (delivered < high)).write.mode("append").parquet(source)
        gated = _gated(spark, scratch, source, **rule)
    _end(spark, scratch, **rule)
    _run(S.kd_sliding_stream(gated), os.path.join(scratch, "ck"), "hour_behind_out")
    replay = jobs.kd_sliding_job(spark, odd_dir)
    found = spark.table("hour_behind_out").select(*replay.columns)
    assert found.count() == replay.count() > 0 and found.exceptAll(replay).take(3) == []


def test_console_sink(spark, scratch, capfd):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("a line",)], "value STRING").write.parquet(src)
    query = S.to_console(spark.readStream.schema("value STRING").parquet(src),
                         os.path.join(scratch, "ck"), trigger={"availableNow": True})
    query.awaitTermination()
    assert query.lastProgress["numInputRows"] == 1
