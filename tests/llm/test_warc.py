"""Archives: exact round trips, segments, revisits and damaged records."""

import os

from tickspark.llm.warc import END, VERSION, chunked, read_archives, unchunked, write_archives

SCHEMA = "record_id string, target_uri string, payload binary, rank bigint"


def test_chunks_round_trip():
    for payload in (b"", b"a", b"0\r\n\r\n", VERSION * 3, END + VERSION + b"x", os.urandom(5000)):
        for size in (1, 7, 1 << 20):
            framed = chunked(payload, size)
            assert unchunked(framed) == payload and VERSION not in framed and unchunked(framed[:-6]) is None


def test_archives_round_trip(spark, scratch):
    payloads = [b"", None, "é\r\n\r\nWARC/1.1\r\n".encode() * 9, os.urandom(3000), b"same", b"same", b"same"]
    rows = [(f"urn:{k}", f"http://x/{k}\r\nWARC-Type: other", payload, k) for k, payload in enumerate(payloads)]
    write_archives(spark.createDataFrame(rows, SCHEMA), scratch, segment_bytes=100)
    found = {row.record_id: row for row in read_archives(spark, scratch).collect()}
    assert len(found) == len(rows) and all(row.intact for row in found.values())
    assert {k: found[f"urn:{k}"].refers_to for k in range(7)} == {0: "urn:1", 1: None, 2: None, 3: None, 4: "urn:6", 5: "urn:6", 6: None}
    for k in (1, 2, 3, 6):
        assert found[f"urn:{k}"].payload == (payloads[k] or b"")


def test_ties_and_null_ranks(spark, scratch):
    rows = [("a", None, b"x", 2), ("b", None, b"x", 2), ("c", None, b"x", None), ("d", None, b"y", None)]
    write_archives(spark.createDataFrame(rows, SCHEMA), scratch)
    assert {row.record_id: row.record_type for row in read_archives(spark, scratch).collect()} == {
        "a": "response", "b": "response", "c": "revisit", "d": "response"}


def test_a_lost_segment_is_reported(spark, scratch):
    write_archives(spark.createDataFrame([("a", None, b"z" * 500, 1), ("b", None, b"w", 1)], SCHEMA), scratch, segment_bytes=100)
    records = spark.read.option("lineSep", VERSION.decode()).text(scratch).where("value > ''")
    damaged = scratch + "-damaged"
    records.where("value not like '%WARC-Segment-Number: 3%'").write.option("lineSep", VERSION.decode()).text(damaged)
    found = {row.record_id: (row.intact, row.payload) for row in read_archives(spark, damaged).collect()}
    assert found["a"] == (False, None) and found["b"] == (True, b"w")


def test_no_record_is_lost_where_a_reader_changes_buffers(spark, scratch):
    """Borders between records at every place around the ends of 64 KB buffers."""
    os.makedirs(scratch)
    for shift in range(40):
        with open(os.path.join(scratch, f"{shift}.warc"), "wb") as file:
            for number in range(3):
                header = b"WARC-Type: response\r\nWARC-Record-ID: <%d:%d>\r\nContent-Length: %06d\r\n\r\n"
                size = (64 << 10) - len(VERSION + header % (shift, number, 0) + END) + (number == 0) * (20 - shift)
                head = b"HTTP/1.1 200 OK\r\n\r\n"
                file.write(VERSION + header % (shift, number, size) + head + b"x" * (size - len(head)) + END)
    found = read_archives(spark, scratch)
    assert found.count() == found.where("intact").count() == 120


def test_a_block_longer_than_stated_is_reported(spark, scratch):
    os.makedirs(scratch)
    with open(os.path.join(scratch, "a.warc"), "wb") as file:
        file.write(VERSION + b"WARC-Type: response\r\nWARC-Record-ID: <a>\r\nContent-Length: 20\r\n\r\nHTTP/1.1 200 OK\r\n\r\nmore" + END)
    assert [row.intact for row in read_archives(spark, scratch).collect()] == [False]


def test_no_pages(spark, scratch):
    write_archives(spark.createDataFrame([], SCHEMA), scratch)
    assert read_archives(spark, scratch).count() == 0
