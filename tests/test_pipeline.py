import os

from pyspark.sql import functions as F

from tests.builders import QUOTE_SCHEMA, quote_line, quote_rows
from tickspark.plans import quotes as Q
from tickspark.streaming import jobs as S
from tickspark.streaming.gate import end_input, gated_stream, start_gate


def _feed(spark, folder, lines, start_seq=1):
    rows = quote_rows(lines, start_seq=start_seq)
    spark.createDataFrame(rows, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(folder)


def test_kd_table_partitioned_by_trade_date(spark, data_root, scratch):
    Q.write_kd_table(spark, f"{data_root}/sf0.001", scratch)
    dates = sorted(n for n in os.listdir(scratch) if n.startswith("trade_date="))
    assert dates and all(len(n) == len("trade_date=20250602") for n in dates)
    back = spark.read.parquet(scratch)
    assert back.count() == Q.kd_tumbling_batch(spark, f"{data_root}/sf0.001").count()


def test_quarantine_table(spark, odd_dir, scratch):
    Q.write_quarantine(spark, odd_dir, scratch)
    back = spark.read.parquet(scratch)
    assert back.count() == Q.drop_malformed(spark, odd_dir).count() > 0
    assert {r.reason for r in back.select("reason").distinct().collect()} <= {
        "null", "no_comma", "short", "bad_time", "bad_number"}


def test_relay_stream_stamps_and_dedups(spark, scratch):
    src = os.path.join(scratch, "src")
    lines = [quote_line("093000", 10.0), "junk line", None]
    rows = quote_rows(lines)
    spark.createDataFrame(rows + rows[:2], QUOTE_SCHEMA).coalesce(1).write.parquet(src)
    out = os.path.join(scratch, "out")
    S.write_batches(S.quote_relay_stream(S.quote_file_stream(spark, src, None)), out,
                    os.path.join(scratch, "ck")).awaitTermination()
    got = {r.seq: (r.value, r.record_time) for r in spark.read.parquet(out).collect()}
    assert set(got) == {1, 2}
    assert got[1][1].strftime("%H%M%S") == "093000"
    assert got[2][1] == rows[1][1]


def test_consumer_labels_lines(spark, scratch):
    src = os.path.join(scratch, "src")
    spark.createDataFrame([("20180104,AAA,093100,1.0,2.0",)], "value STRING").write.parquet(src)
    stream = spark.readStream.schema("value STRING").parquet(src)
    out = os.path.join(scratch, "out")
    S.write_batches(S.labelled_result_stream(stream), out,
                    os.path.join(scratch, "ck")).awaitTermination()
    [row] = spark.read.parquet(out).collect()
    assert row.value == "KD Index: 20180104,AAA,093100,1.0,2.0"


def test_stream_count_bars_equal_batch(spark, odd_dir, scratch):
    from tickspark.functions.scan import seq_bounds
    from tickspark.plans import jobs as J
    from tickspark.sources.tables import quote_feed

    tables_dir = odd_dir
    feed = quote_feed(spark, tables_dir)
    bounds = seq_bounds(feed.select("seq"))
    width = (bounds.hi - bounds.lo) // 3 + 1
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    for run in range(3):
        lo = bounds.lo + run * width
        feed.filter((F.col("seq") >= lo) & (F.col("seq") < lo + width)).write.mode(
            "append").parquet(src)
        paths = [os.path.join(scratch, name) for name in ("gated", "late", "log")]
        start_gate(S.quote_file_stream(spark, src, None), *paths, os.path.join(scratch, "ck-gate")).awaitTermination()
        if run == 2:
            end_input(spark, *paths)
        S.write_batches(S.stream_count_bars(gated_stream(spark, paths[0])), out,
                        os.path.join(scratch, "ck")).awaitTermination()
    cols = ["symbol", "bar_no", "first_date", "first_time", "high", "close", "rsv", "k", "d",
            "line"]
    streamed = spark.read.parquet(out).select(*cols)
    batch = J.kd_count_job(spark, tables_dir).select(*cols)
    assert streamed.count() == batch.count() > 0
    assert streamed.exceptAll(batch).count() == 0


def test_depth_symbol_stream(spark, scratch):
    import datetime as dt
    src = os.path.join(scratch, "src")
    # Made-up depth messages, one repeated.
    msg = ("QRT,20250602093000,1,1,1,1,5.5,1,1,1,1,1,1,1 "
           "VKM,20250602093000,1,1,1,1,2.5,1,1,1,1,1,1,1")
    rows = [(1, dt.datetime(2025, 6, 2, 9, 30), msg), (1, dt.datetime(2025, 6, 2, 9, 30), msg),
            (2, dt.datetime(2025, 6, 2, 9, 31), None)]
    spark.createDataFrame(rows, "msg_id BIGINT, broker_time TIMESTAMP, value STRING").write.parquet(src)
    stream = spark.readStream.schema("msg_id BIGINT, broker_time TIMESTAMP, value STRING").parquet(src)
    query = (S.depth_symbol_stream(spark, stream, "QRT").writeStream.format("memory")
             .queryName("depth_symbols").outputMode("complete")
             .option("checkpointLocation", os.path.join(scratch, "ck"))
             .trigger(availableNow=True).start())
    query.awaitTermination()
    assert [r.symbol for r in spark.table("depth_symbols").collect()] == ["QRT"]
