"""Market-depth messages: records, named views and per-minute bars.

A message holds one or more depth records separated by single spaces. Each
record is 14 comma-separated fields: symbol, timestamp (``yyyyMMddHHmmss``)
and twelve numbers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.text import decimal_or_null, split_pieces
from tickspark.functions.time import parse_compact_utc

# Names of the 14 fields of a depth record, in order.
DEPTH_FIELDS = ["symbol", "timestamp", "preclose", "open", "high", "low", "last", "vol",
                "turnover", "tickdeals", "bidprice1", "bidvolume1", "askprice1", "askvol1"]

DEPTH_VIEW = "depthmarket"

# The symbol selection run against the registered depth table.
DEPTH_SYMBOL_SQL = "SELECT DISTINCT symbol FROM depthmarket WHERE symbol = :symbol"

# The projection of the registered depth table to symbol, time and last price.
DEPTH_PROJECTION_SQL = "SELECT msg_id, rec_no, symbol, timestamp, last FROM depthmarket"


def depth_records(raw: DataFrame) -> DataFrame:
    """One row per well-formed record: ``msg_id``, ``broker_time``,
    ``rec_no`` (position among the message's pieces, empty ones included),
    ``symbol``, ``ts`` and the twelve numbers.

    Repeated messages (same ``msg_id``) count once; null messages give nothing.
    A stream remembers every ``msg_id``, so a message is never dropped for
    being late.
    """
    messages = raw.filter(F.col("value").isNotNull())
    messages = messages.dropDuplicates(["msg_id"]) if raw.isStreaming else messages.distinct()
    pieces = messages.select(
        "msg_id", "broker_time",
        F.posexplode(split_pieces(F.col("value"), " ")).alias("pos", "piece"))
    # One-element explode: the record filter below cannot be pushed beneath
    # it, so each record is split once rather than once per field test.
    split = pieces.select("msg_id", "broker_time", "pos",
                          F.explode(F.array(split_pieces(F.col("piece"), ","))).alias("_f"))
    fields = F.col("_f")
    numbers = [decimal_or_null(F.get(fields, i)).alias(name)
               for i, name in enumerate(DEPTH_FIELDS[2:], start=2)]
    parsed = split.select(
        "msg_id", "broker_time", (F.col("pos") + 1).cast("int").alias("rec_no"),
        F.size(fields).alias("_n"),
        F.get(fields, 0).alias("symbol"), F.get(fields, 1).alias("ts"), *numbers)
    ok = F.col("_n") == 14
    for name in DEPTH_FIELDS[2:]:
        ok = ok & F.col(name).isNotNull()
    return parsed.filter(ok).drop("_n")


def parse_depth(raw: DataFrame) -> DataFrame:
    """Depth records in the 16-column typed layout."""
    return depth_records(raw).select("msg_id", "rec_no", "symbol", "ts", *DEPTH_FIELDS[2:])


def register_depth_view(records: DataFrame, view: str = DEPTH_VIEW) -> None:
    """Expose records under the 14 field names (plus ``msg_id`` and ``rec_no``)."""
    records.withColumnRenamed("ts", "timestamp").createOrReplaceTempView(view)


def depth_view_select(spark: SparkSession, records: DataFrame, use_sql: bool = True) -> DataFrame:
    """``symbol, timestamp, last`` of every record, through the named table,
    as SQL text or through the table interface."""
    register_depth_view(records)
    if use_sql:
        return spark.sql(DEPTH_PROJECTION_SQL)
    return spark.table(DEPTH_VIEW).select("msg_id", "rec_no", "symbol", "timestamp", "last")


def depth_symbol_query(spark: SparkSession, records: DataFrame, symbol: str = "QRT") -> DataFrame:
    """``SELECT DISTINCT symbol ... WHERE symbol = s`` over the named table."""
    register_depth_view(records)
    return spark.sql(DEPTH_SYMBOL_SQL, args={"symbol": symbol})


def distinct_symbols(records: DataFrame, symbols: tuple[str, ...] = ("QRT", "VKM")) -> DataFrame:
    """Distinct listed symbols among the records, with their record counts."""
    return (records.filter(F.col("symbol").isin(list(symbols)))
                   .groupBy("symbol").agg(F.count(F.lit(1)).alias("n_records")))


def depth_bars(records: DataFrame, size: str = "60 seconds") -> DataFrame:
    """Per symbol and minute of the record's own timestamp: count, high and
    low last price, and the last price of the latest-arriving record
    (arrival order ``broker_time, msg_id, rec_no``)."""
    ts = parse_compact_utc(F.col("ts"))
    valid = records.withColumn("_ts", ts).filter(
        F.col("_ts").isNotNull() & (F.col("last") > 0) & ~F.isnan("last"))
    arrival = F.struct("broker_time", "msg_id", "rec_no")
    bars = valid.groupBy("symbol", F.window("_ts", size).alias("w")).agg(
        F.count(F.lit(1)).alias("n"), F.max("last").alias("high"),
        F.min("last").alias("low"), F.max_by("last", arrival).alias("close"))
    return bars.select("symbol", F.col("w.start").alias("window_start"), "n", "high", "low",
                       "close")
