"""Text encodings of KD results and their storage keys.

Shapes carried by the sinks:

* plain: ``trade_date,symbol,HHmmss of window end,K,D``
* with id: ``row_id,`` followed by the plain line
* six fields: ``row_id,symbol,symbol,window end ms,K,D`` (the symbol appears
  twice in this shape, as existing consumers expect)
* count line: ``first_date,symbol,first_time,K,D``

K and D print in shortest round-trip decimal form.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.time import utc_time_text

KD_LABEL = "KD Index: "
SALT_BUCKETS = 100


def number_text(col: Column) -> Column:
    """A double in shortest round-trip decimal form."""
    return col.cast("string")


def row_id(symbol: Column, window_end: Column, first_time: Column) -> Column:
    """Characters of symbol + window end in epoch ms + first tick time, reversed."""
    return F.reverse(F.concat(symbol, F.unix_millis(window_end).cast("string"), first_time))


def salt(text: Column, buckets: int = SALT_BUCKETS) -> Column:
    """1 + (first 8 hex digits of the MD5 of ``text``, unsigned) mod ``buckets``."""
    head = F.conv(F.substring(F.md5(text), 1, 8), 16, 10).cast("long")
    return (F.pmod(head, F.lit(buckets)) + 1).cast("int")


def with_row_id(bars: DataFrame) -> DataFrame:
    """Add ``row_id`` to rows with ``symbol``, ``window_end`` and ``first_time``."""
    return bars.withColumn("row_id", row_id(F.col("symbol"), F.col("window_end"),
                                            F.col("first_time")))


def with_salted_key(rows: DataFrame, buckets: int = SALT_BUCKETS) -> DataFrame:
    """Add ``salt`` and ``row_key = salt-end_ms-symbol``.

    The key is a pure function of the result, so writing it again overwrites
    instead of adding, while the salt spreads writes over ``buckets`` prefixes.
    """
    salted = rows.withColumn("salt", salt(F.col("row_id"), buckets))
    return salted.withColumn("row_key", F.concat_ws(
        "-", F.col("salt").cast("string"), F.unix_millis("window_end").cast("string"),
        F.col("symbol")))


def plain_line(date: Column, symbol: Column, time_text: Column, k: Column, d: Column) -> Column:
    """``date,symbol,time,K,D`` joined by single commas."""
    return F.concat_ws(",", date, symbol, time_text, number_text(k), number_text(d))


def encode_results(kd: DataFrame) -> DataFrame:
    """Render KD rows (symbol, window_end, trade_date, first_time, k, d) in the
    plain, with-id and six-field shapes."""
    end_text = utc_time_text(F.col("window_end"))
    end_ms = F.unix_millis("window_end").cast("string")
    rid = row_id(F.col("symbol"), F.col("window_end"), F.col("first_time"))
    k, d = number_text(F.col("k")), number_text(F.col("d"))
    return kd.select(
        "symbol", "window_end",
        plain_line(F.col("trade_date"), F.col("symbol"), end_text, F.col("k"),
                   F.col("d")).alias("plain"),
        F.concat_ws(",", rid, F.col("trade_date"), F.col("symbol"), end_text, k, d)
        .alias("with_id"),
        F.concat_ws(",", rid, F.col("symbol"), F.col("symbol"), end_ms, k, d).alias("six"),
    )


def six_field_value(kd_with_id: DataFrame) -> Column:
    """The six-field text of rows that carry ``row_id``."""
    return F.concat_ws(",", F.col("row_id"), F.col("symbol"), F.col("symbol"),
                       F.unix_millis("window_end").cast("string"),
                       number_text(F.col("k")), number_text(F.col("d")))


def label_lines(lines: DataFrame, label: str = KD_LABEL, col: str = "value") -> DataFrame:
    """Prefix every line with ``label``."""
    return lines.withColumn(col, F.concat(F.lit(label), F.col(col)))
