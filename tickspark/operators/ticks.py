"""Quote lines to typed ticks, and the filters that make them clean.

A quote line is one headerless CSV record of at least 31 fields. The fields
read are (0-based): 0 symbol, 1 ``yyyyMMddHHmmss``, 6 last price, 9 trade
count, 10 best bid, 11 and 13 the two quantities averaged into ``avg_qty``, and
30 best ask. Every function takes and returns a DataFrame and works the same on
a batch or a streaming DataFrame.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tickspark.functions.text import decimal_or_null, split_pieces
from tickspark.functions.time import parse_compact_utc

# Rejection reasons, in the order they are tested.
REASONS = ("null", "no_comma", "short", "bad_time", "bad_number")

# Trading session bounds (HHmmss, both inclusive) of the KD jobs.
SESSION_START = "093000"
SESSION_END = "150000"

# Plain decimal without NaN, for fields that are summed.
_STRICT_DECIMAL = r"^[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)?\z"


@dataclass(frozen=True)
class QuoteLayout:
    """0-based positions of the fields read from a quote line."""

    symbol: int = 0
    time: int = 1
    last: int = 6
    trade_count: int = 9
    bid1: int = 10
    qty_a: int = 11
    qty_b: int = 13
    ask1: int = 30

    @property
    def min_fields(self) -> int:
        return max(self.symbol, self.time, self.last, self.trade_count, self.bid1,
                   self.qty_a, self.qty_b, self.ask1) + 1


DEFAULT_LAYOUT = QuoteLayout()

TICK_COLUMNS = ["seq", "symbol", "trade_date", "trade_time", "last_price", "bid1", "ask1",
                "avg_qty", "event_time"]
PARSED_COLUMNS = ["seq", "kafka_partition", "broker_time", "symbol", "trade_date",
                  "trade_time", "last_price", "bid1", "ask1", "avg_qty", "event_time"]


def parse_quote_lines(raw: DataFrame, layout: QuoteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """Add the parsed tick columns and ``reason``: null when the line parses,
    else the first test it fails (see :data:`REASONS`).

    Splitting is bounded to the fields read, so long free-text tails are not
    cut up. The raw columns are kept.
    """
    value = F.col("value")
    # The split array comes out of a one-element explode: filters on the
    # fields cannot be pushed beneath it (which would inline the split into
    # every field test), so each line is split exactly once.
    split_rows = raw.select(
        "*", F.explode(F.array(split_pieces(value, ",", layout.min_fields + 1))).alias("_fields"))
    fields = F.col("_fields")

    def field(i: int) -> Column:
        return F.get(fields, i)

    stamp = field(layout.time)
    event_time = parse_compact_utc(stamp)
    last = decimal_or_null(field(layout.last))
    bid1 = decimal_or_null(field(layout.bid1))
    ask1 = decimal_or_null(field(layout.ask1))
    qty_a = decimal_or_null(field(layout.qty_a))
    qty_b = decimal_or_null(field(layout.qty_b))
    trade_count = F.when(field(layout.trade_count).rlike(_STRICT_DECIMAL),
                         field(layout.trade_count).try_cast("double"))
    numbers_ok = (last.isNotNull() & bid1.isNotNull() & ask1.isNotNull()
                  & qty_a.isNotNull() & qty_b.isNotNull())
    reason = (
        F.when(value.isNull(), F.lit("null"))
        .when(~value.contains(","), F.lit("no_comma"))
        .when(F.size(fields) < layout.min_fields, F.lit("short"))
        .when(event_time.isNull(), F.lit("bad_time"))
        .when(~numbers_ok, F.lit("bad_number"))
    )
    return split_rows.select(
        *raw.columns,
        field(layout.symbol).alias("symbol"),
        F.substring(stamp, 1, 8).alias("trade_date"),
        F.substring(stamp, 9, 6).alias("trade_time"),
        last.alias("last_price"),
        bid1.alias("bid1"),
        ask1.alias("ask1"),
        ((qty_a + qty_b) / F.lit(2.0)).alias("avg_qty"),
        event_time.alias("event_time"),
        trade_count.alias("trade_count"),
        reason.alias("reason"),
    )


def dedup_by_seq(df: DataFrame) -> DataFrame:
    """Keep one row per ``seq``.

    Repeated deliveries are identical rows, so a distinct over all columns is
    exact; unlike keeping the first of each ``seq`` it groups on the columns
    themselves and stays a hash aggregate.
    """
    return df.distinct()


def parse_ticks(raw: DataFrame, dedup: bool = True, layout: QuoteLayout = DEFAULT_LAYOUT,
                extra: tuple[str, ...] = ()) -> DataFrame:
    """Typed ticks of the lines that parse; no time or price filter.

    The projection happens before deduplication, so the shuffle carries the
    parsed fields rather than the raw lines.
    """
    parsed = parse_quote_lines(raw, layout).filter(F.col("reason").isNull())
    ticks = parsed.select(*PARSED_COLUMNS, *extra)
    return dedup_by_seq(ticks) if dedup else ticks


def drop_malformed(raw: DataFrame, strict: bool = False,
                   layout: QuoteLayout = DEFAULT_LAYOUT) -> DataFrame:
    """The records :func:`parse_ticks` rejects, one per ``seq``, with the reason.

    In strict mode the job fails on the first rejected record instead.
    """
    parsed = parse_quote_lines(raw, layout).filter(F.col("reason").isNotNull())
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.raise_error(F.concat(F.lit("malformed quote record, seq "),
                                   F.col("seq").cast("string"), F.lit(": "), F.col("reason"))),
        )
    return dedup_by_seq(parsed.select("seq", "kafka_partition", "value", "reason"))


def in_session(start: str = SESSION_START, end: str = SESSION_END) -> Column:
    """``trade_time`` within ``[start, end]``, compared as strings."""
    return F.col("trade_time").between(start, end)


def _positive(name: str) -> Column:
    c = F.col(name)
    return (c > 0) & ~F.isnan(c)


def is_positive_quote() -> Column:
    """Last price, best bid, best ask and average quantity all > 0 and not NaN."""
    return (_positive("last_price") & _positive("bid1") & _positive("ask1")
            & _positive("avg_qty"))


def session_filter(ticks: DataFrame, start: str = SESSION_START,
                   end: str = SESSION_END) -> DataFrame:
    """Ticks inside the trading session; no lunch break is removed."""
    return ticks.filter(in_session(start, end))


def positive_quote_filter(ticks: DataFrame) -> DataFrame:
    """Ticks whose prices and average quantity are all positive."""
    return ticks.filter(is_positive_quote())


def symbol_filter(ticks: DataFrame, symbol: str = "QRT") -> DataFrame:
    """Ticks of one symbol, ignoring surrounding spaces, with positive last
    price and bid. The symbol column keeps its original value."""
    return ticks.filter((F.trim(F.col("symbol")) == F.lit(symbol))
                        & _positive("last_price") & _positive("bid1"))


def is_clean() -> Column:
    """The session and price tests of a clean tick, as one boolean."""
    return in_session() & is_positive_quote()


# Columns the bar aggregates read; narrower inputs make a smaller shuffle.
BAR_INPUT = ("seq", "symbol", "event_time", "last_price")
QUOTE_INPUT = BAR_INPUT + ("bid1", "ask1", "avg_qty")


def clean_ticks(raw: DataFrame, dedup: bool = True, extra: tuple[str, ...] = (),
                columns: tuple[str, ...] | None = None) -> DataFrame:
    """Parse, keep in-session positive quotes, one row per ``seq``.

    ``columns`` keeps only those columns (``seq`` among them) before the
    deduplication, so its shuffle carries only what later steps read: a
    distinct groups on every column of its input, and Catalyst cannot prune
    beneath it. With ``dedup=False`` repeated deliveries stay, for consumers
    that are insensitive to exact copies (max, min, first and last by ``seq``)
    or that deduplicate themselves.
    """
    ticks = parse_ticks(raw, dedup=False, extra=extra).filter(is_clean())
    if columns:
        ticks = ticks.select(*columns)
    return dedup_by_seq(ticks) if dedup else ticks


def dedup_redelivered(raw: DataFrame) -> DataFrame:
    """One row per ``seq`` with the number of times it was delivered."""
    return raw.groupBy("seq", "broker_time", "kafka_partition", "value").agg(
        F.count(F.lit(1)).alias("copies"))
