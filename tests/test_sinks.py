import os
import uuid

import pytest

from tests.builders import quotes
from tickspark.sinks.kafka import decode_records, kafka_records
from tickspark.sources import kafka as K
from tickspark.sources.text import read_lines, stream_lines, write_lines

# Made-up cells: a version repeated within a batch, a newer version, a note cell.
CELLS = [("1-100-AAA", "cf", "kd", "v1", 1), ("1-100-AAA", "cf", "kd", "v1", 1),
         ("1-100-AAA", "cf", "kd", "v2", 2), ("2-100-BBB", "cf", "note", "n", 1)]


def test_kafka_records_round_trip(spark):
    import datetime as dt
    rows = spark.createDataFrame([(1, "line,1", dt.datetime(2018, 1, 4, 9, 30))],
                                 "seq BIGINT, value STRING, t TIMESTAMP")
    records = kafka_records(rows, "value", timestamp="t", keep=("seq",))
    assert set(records.columns) == {"seq", "key", "value", "headers"}
    [back] = decode_records(records, keep=("seq",)).collect()
    assert (back.seq, back.value, back.record_time) == (1, "line,1", dt.datetime(2018, 1, 4, 9, 30))


def test_kafka_start_positions(spark):
    recs = spark.createDataFrame(
        [(1, None, 0, "a"), (2, None, 1, "b"), (3, None, 0, "c"), (3, None, 0, "c")],
        K.QUOTE_RECORD_SCHEMA)
    assert K.records_from(recs, "earliest").count() == 4
    assert K.records_from(recs, "latest").count() == 0
    assert sorted(r.seq for r in K.records_from(recs, "specific", {0: 3}).collect()) == [2, 3, 3]
    assert K.starting_offsets("specific", "quotes", {0: 5}) == '{"quotes": {"0": 5}}'
    with pytest.raises(ValueError):
        K.records_from(recs, "middle")


def test_group_positions_round_trip(spark, scratch):
    recs = spark.createDataFrame([(1, None, 0, "a"), (7, None, 1, "b")], K.QUOTE_RECORD_SCHEMA)
    K.commit_positions(recs, scratch)
    assert K.committed_positions(spark, scratch) == {0: 2, 1: 8}


def test_text_scan_keeps_lines(spark, scratch):
    values = ["", "  lead", "tab\there ", "last"]
    write_lines(spark.createDataFrame(list(enumerate(values)), "line_id BIGINT, value STRING"),
                scratch, order_col="line_id")
    assert sorted(r.value for r in read_lines(spark, scratch).collect()) == sorted(values)
    query = (stream_lines(spark, scratch).writeStream.format("memory").queryName("scanned")
             .option("checkpointLocation", scratch + "-ck").trigger(availableNow=True).start())
    query.awaitTermination()
    assert sorted(r.value for r in spark.table("scanned").collect()) == sorted(values)
