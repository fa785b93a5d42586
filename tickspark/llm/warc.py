"""Write web pages as WARC archives and read them back.

A long record is written in segments, each a record of its own, so no single
record of an archive grows without bound. Payloads travel as HTTP responses in
chunked transfer framing. Archives are gzip files, written and read by Spark as
text whose rows are records.
"""

from __future__ import annotations

import base64
import hashlib
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.llm.storage import brief_shuffles

#: The first line of each record; archives are split here. The blank lines before it are no part of the
#: separator: as its start would repeat, a reader could miss one that two of its buffers share.
VERSION = b"WARC/1.1\r\n"
END = b"\r\n\r\n"
HTTP = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n"
PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
DATE = "1970-01-01T00:00:00Z"

RECORD = ("record_id string, target_uri string, record_type string, refers_to string, payload_digest string, "
          "payload_bytes bigint, payload binary, intact boolean")


def payload_digest(payload: bytes) -> str:
    """SHA-1 in base 32, as WARC headers give it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def chunked(payload: bytes, size: int) -> bytes:
    """Frame a payload as HTTP chunks of at most ``size`` bytes.

    A chunk also ends inside each version line that the payload happens to
    hold, so a reader may split an archive where records begin.
    """
    out, start = [], 0
    while start < len(payload):
        end = min(start + size, len(payload))
        version = payload.find(VERSION, start, end + len(VERSION) - 1)
        if 0 <= version < end:
            end = version + 1
        out.append(b"%x\r\n%b\r\n" % (end - start, payload[start:end]))
        start = end
    return b"".join(out) + b"0\r\n\r\n"


def unchunked(body: bytes) -> bytes | None:
    """The payload of chunked framing; None if the framing is broken or cut off."""
    out, at = [], 0
    while True:
        line = body.find(b"\r\n", at)
        digits = body[at:line].split(b";")[0].strip() if line >= 0 else b""
        if not digits or digits.strip(b"0123456789abcdefABCDEF"):
            return None
        size = int(digits, 16)
        at = line + 2 + size
        if size == 0:
            return b"".join(out)
        if body[at:at + 2] != b"\r\n":
            return None
        out.append(body[at - size:at])
        at += 2


def _header(fields: dict[str, object], block: bytes) -> bytes:
    lines = [f"{name}: {' '.join(str(value).split())}\r\n" for name, value in fields.items() if value is not None]
    return "".join(lines).encode() + b"Content-Length: %d\r\n\r\n" % len(block) + block


def _records(row: dict, segment_bytes: int) -> Iterator[bytes]:
    """The WARC record of one row, or its segments, without version line and end."""
    payload = row["payload"] or b""
    fields = {"WARC-Type": "response", "WARC-Record-ID": f"<{row['record_id']}>", "WARC-Date": DATE,
              "WARC-Target-URI": row["target_uri"], "WARC-Payload-Digest": "sha1:" + row["payload_digest"],
              "Content-Type": "application/http;msgtype=response"}
    if row["refers_to"] is not None:
        fields |= {"WARC-Type": "revisit", "WARC-Refers-To": f"<{row['refers_to']}>", "WARC-Profile": PROFILE}
        yield _header(fields, HTTP + b"Content-Length: %d\r\n\r\n" % len(payload))
        return
    block = HTTP + b"Transfer-Encoding: chunked\r\n\r\n" + chunked(payload, segment_bytes)
    if len(block) <= segment_bytes:
        yield _header(fields, block)
        return
    cuts = [0]
    while cuts[-1] < len(block):
        end = min(cuts[-1] + segment_bytes, len(block))
        cuts.append(end)
    for number, (start, end) in enumerate(zip(cuts, cuts[1:]), 1):
        if number > 1:
            fields = {"WARC-Type": "continuation", "WARC-Record-ID": f"<{row['record_id']}:{number}>",
                      "WARC-Date": DATE, "WARC-Segment-Origin-ID": f"<{row['record_id']}>"}
        fields["WARC-Segment-Number"] = number
        if end == len(block):
            fields["WARC-Segment-Total-Length"] = len(block)
        yield _header(fields, block[start:end])


def write_archives(pages: DataFrame, path: str, least_bytes: int = 0, segment_bytes: int = 1 << 20) -> None:
    """Write ``pages`` (record_id, target_uri, payload) as WARC files under ``path``.

    ``record_id`` must differ between rows. Among rows with equal payloads of
    at least ``least_bytes`` bytes, the one with the greatest ``rank`` column is
    stored in full and the others as revisits of it; rows that tie for the
    greatest rank are all stored in full, and a null rank is the lowest. A null
    payload is an empty one. Other columns are ignored, and an empty table gives
    archives without records.
    """
    def digest(payloads: pd.Series) -> pd.Series:
        return payloads.map(lambda payload: payload_digest(payload or b""))

    rows = pages.select("record_id", "target_uri", "payload", "rank",
                        F.pandas_udf(digest, "string")("payload").alias("payload_digest"))
    shared = F.coalesce(F.length("payload"), F.lit(0)) >= least_bytes
    first = (rows.where(shared).groupBy("payload_digest")
             .agg(F.max("rank").alias("top"), F.max_by("record_id", "rank").alias("stored")))
    joined = rows.join(first, "payload_digest", "left").withColumn(
        "refers_to", F.when(shared & F.coalesce(F.col("rank") < F.col("top"), F.col("top").isNotNull()), F.col("stored")))

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(len(batch)):
                record = batch.slice(row, 1).to_pylist()[0]
                yield pa.RecordBatch.from_arrays([pa.array(list(_records(record, segment_bytes)), pa.binary())], ["record"])

    # Each row of the text files is one record: version line, header, block.
    records = joined.mapInArrow(encode, "record binary").select(F.concat(F.lit(VERSION.decode()), F.col("record").cast("string")).alias("value"))
    with brief_shuffles(pages.sparkSession):
        records.write.option("lineSep", END.decode()).option("compression", "gzip").text(path)


def _fields(header: bytes) -> dict[str, str]:
    pairs = (line.split(":", 1) for line in header.decode("utf-8", "replace").split("\r\n") if ":" in line)
    return {name.strip().lower(): value.strip() for name, value in pairs}


def _parsed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Header fields and block of each record."""
    for batch in batches:
        rows = []
        for record in batch.column(0).to_pylist():
            header, _, block = record.partition(END)
            fields = _fields(header)
            size = fields.get("content-length", "")
            size = int(size) if size.isdecimal() else -1
            origin = fields.get("warc-segment-origin-id", fields.get("warc-record-id", "")).strip("<>")
            number, total = fields.get("warc-segment-number"), fields.get("warc-segment-total-length")
            rows.append({
                "record_id": origin, "number": int(number) if number else 0, "total": int(total) if total else None,
                "type": fields.get("warc-type"), "target_uri": fields.get("warc-target-uri"),
                "refers_to": fields.get("warc-refers-to", "").strip("<>") or None,
                "payload_digest": fields.get("warc-payload-digest", "").removeprefix("sha1:") or None,
                "whole": 0 <= size <= len(block) and not block[size:].strip(b"\r\n"), "block": block[:max(size, 0)]})
        yield pa.RecordBatch.from_pylist(rows, pa.schema([
            ("record_id", pa.string()), ("number", pa.int64()), ("total", pa.int64()), ("type", pa.string()),
            ("target_uri", pa.string()), ("refers_to", pa.string()), ("payload_digest", pa.string()),
            ("whole", pa.bool_()), ("block", pa.binary())]))


def _decoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Join the segments of each record and take the payload out of its framing."""
    kinds = pa.schema([("record_id", pa.string()), ("target_uri", pa.string()), ("record_type", pa.string()),
                       ("refers_to", pa.string()), ("payload_digest", pa.string()), ("payload_bytes", pa.int64()),
                       ("payload", pa.binary()), ("intact", pa.bool_())])
    for batch in batches:
        for at in range(len(batch)):
            row = batch.slice(at, 1).to_pylist()[0]
            parts = sorted(row["segments"], key=lambda part: part["number"])
            block = b"".join(part["block"] for part in parts)
            whole = all(part["whole"] for part in parts)
            if parts[0]["number"]:
                whole &= [part["number"] for part in parts] == list(range(1, len(parts) + 1))
                whole &= parts[-1]["total"] == len(block)
            head, _, body = block.partition(b"\r\n\r\n")
            fields, payload = _fields(head), None
            if parts[0]["type"] == "revisit":
                length = fields.get("content-length", "")
                size = int(length) if length.isdecimal() else None
            else:
                payload = unchunked(body) if fields.get("transfer-encoding", "").lower() == "chunked" else body
                size = None if payload is None else len(payload)
                whole &= payload is not None and parts[0]["payload_digest"] in (None, payload_digest(payload))
            out = {"record_id": row["record_id"], "record_type": parts[0]["type"], "payload_bytes": size,
                   "payload": payload if whole else None, "intact": whole}
            out |= {name: parts[0][name] for name in ("target_uri", "refers_to", "payload_digest")}
            yield pa.RecordBatch.from_pylist([out], kinds)


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read WARC archives of HTTP responses and their revisits, one row per record.

    Segments of a record meet by their origin, in order of their numbers; only
    records in several segments are shuffled. ``intact`` is false, and the
    payload null, where a segment is missing or short, the total length or the
    digest does not agree, a block is not as long as stated, or the chunk framing
    is broken. A revisit has no payload of its own, only its digest and length.
    Archives must not hold a record's version line inside a block, as those of
    ``write_archives`` never do; a record that it cuts is reported as not intact.
    """
    lines = spark.read.option("lineSep", VERSION.decode()).text(path)
    parts = lines.select(F.col("value").cast("binary").alias("value")).mapInArrow(_parsed, (
        "record_id string, number bigint, total bigint, type string, target_uri string, refers_to string, "
        "payload_digest string, whole boolean, block binary")).where("type in ('response', 'revisit', 'continuation')")
    segment = F.struct("number", "total", "type", "target_uri", "refers_to", "payload_digest", "whole", "block")
    single = parts.where("number = 0").select("record_id", F.array(segment).alias("segments"))
    several = parts.where("number > 0").groupBy("record_id").agg(F.collect_list(segment).alias("segments"))
    return single.unionByName(several).mapInArrow(_decoded, RECORD)
