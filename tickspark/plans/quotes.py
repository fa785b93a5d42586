"""Quote-table jobs: ticks, bars and the KD indicator in batch.

Every function takes ``(spark, tables_dir)``, reads the raw feed from the
folder and returns a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickspark.functions.scan import seq_bounds
from tickspark.operators import bars as B
from tickspark.operators import indicator as I
from tickspark.operators import ticks as T
from tickspark.operators.book import with_book
from tickspark.operators.depth import depth_records
from tickspark.operators.encode import encode_results as render_results
from tickspark.operators.encode import with_row_id, with_salted_key
from tickspark.operators.signals import kd_alerts, kd_breadth, kd_trades
from tickspark.sources.tables import depth_feed, quote_bounds, quote_feed

BAR_COLUMNS = ["symbol", "window_start", "window_end", "trade_date", "first_time", "n_ticks",
               "high", "low", "close"]


def _clean(spark: SparkSession, tables_dir: str, dedup: bool = True,
           columns: tuple[str, ...] | None = T.QUOTE_INPUT) -> DataFrame:
    """Clean ticks narrowed to ``columns``. Jobs whose results are counts or
    sums deduplicate; jobs built only from max, min and first/last by ``seq``
    skip that shuffle, since an exact copy cannot change them."""
    return T.clean_ticks(quote_feed(spark, tables_dir), dedup=dedup, columns=columns)


def parse_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ticks of every quote line that parses, one per ``seq``."""
    return T.parse_ticks(quote_feed(spark, tables_dir))


def drop_malformed(spark: SparkSession, tables_dir: str, strict: bool = False) -> DataFrame:
    """Quarantine rows: quote records that do not parse, with the first reason."""
    return T.drop_malformed(quote_feed(spark, tables_dir), strict=strict)


def session_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticks inside the 09:30:00-15:00:00 session."""
    ticks = T.parse_ticks(quote_feed(spark, tables_dir))
    return T.session_filter(ticks).select(*T.TICK_COLUMNS)


def positive_quote_filter(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parsed ticks whose prices and average quantity are positive."""
    ticks = T.parse_ticks(quote_feed(spark, tables_dir))
    return T.positive_quote_filter(ticks).select(*T.TICK_COLUMNS)


def symbol_filter(spark: SparkSession, tables_dir: str, symbol: str = "QRT") -> DataFrame:
    """Ticks of one symbol (surrounding spaces ignored) with positive last and bid."""
    ticks = T.parse_ticks(quote_feed(spark, tables_dir))
    return T.symbol_filter(ticks, symbol).select(
        "seq", "symbol", "trade_time", "last_price", "bid1", "ask1", "event_time")


def dedup_redelivered(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per delivered record with its number of copies."""
    return T.dedup_redelivered(quote_feed(spark, tables_dir))


def clean_ticks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clean ticks: parsed, in session, positive, one per ``seq``."""
    return _clean(spark, tables_dir, columns=tuple(T.TICK_COLUMNS))


def time_bars(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """One-minute bars per symbol."""
    ticks = _clean(spark, tables_dir, columns=T.BAR_INPUT)
    return B.time_bars(ticks, low_mode=low_mode).select(*BAR_COLUMNS)


def sliding_bars(spark: SparkSession, tables_dir: str) -> DataFrame:
    """60 s bars starting every 10 s per symbol, with the true low."""
    return B.sliding_bars(_clean(spark, tables_dir, columns=T.BAR_INPUT)).select(*BAR_COLUMNS)


def count_bars(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """Bars of 12 consecutive ticks per symbol; incomplete runs give nothing."""
    bars = B.count_bars(_clean(spark, tables_dir, dedup=False), low_mode=low_mode,
                        bounds=quote_bounds(spark, tables_dir))
    return bars.select("symbol", "bar_no", "first_seq", "last_seq", "first_date", "first_time",
                       "high", "low", "close")


def window_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ticks per symbol and minute with a printable label."""
    return B.window_count(_clean(spark, tables_dir, columns=T.BAR_INPUT))


def window_snapshot(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First-arrived tick, total average quantity and count per symbol and minute."""
    return B.window_snapshot(_clean(spark, tables_dir))


def window_min(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Earliest trade time per symbol and five minutes."""
    return B.window_min(_clean(spark, tables_dir, dedup=False))


def count_window_max(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Latest trade time per complete run of 12 ticks."""
    return B.count_window_max(_clean(spark, tables_dir, dedup=False),
                              bounds=quote_bounds(spark, tables_dir))


def global_sliding_sum(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trade-count field summed over all symbols in 10 s windows sliding by 1 s."""
    ticks = T.parse_ticks(quote_feed(spark, tables_dir), extra=("trade_count",))
    return B.global_sliding_sum(ticks)


def bar_rsv(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """One-minute bars with their raw stochastic value."""
    bars = B.time_bars(_clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT),
                       low_mode=low_mode)
    return I.bar_rsv(bars).select("symbol", "window_end", "high", "low", "close", "rsv")


def kd_smooth(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """K and D along each symbol's one-minute bars."""
    ticks = _clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT)
    return I.kd_table(ticks, low_mode=low_mode).select("symbol", "window_end", "rsv", "k", "d")


def kd_tumbling_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one-minute KD table over the whole quote history."""
    ticks = _clean(spark, tables_dir, columns=T.BAR_INPUT)
    return I.kd_table(ticks).select(*BAR_COLUMNS, "rsv", "k", "d")


def kd_tumbling_window_low(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The textbook one-minute KD, with each bar's true low."""
    ticks = _clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT)
    return I.kd_table(ticks, low_mode="window").select(
        "symbol", "window_end", "high", "low", "close", "rsv", "k", "d")


def kd_alert_job(spark: SparkSession, tables_dir: str, upper: float = 80.0, lower: float = 20.0) -> DataFrame:
    """Stretches in which a symbol's textbook one-minute K stays overbought or oversold."""
    return kd_alerts(kd_tumbling_window_low(spark, tables_dir), upper, lower)


def kd_backtest_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trades that the textbook one-minute KD would have made over the whole quote history."""
    return kd_trades(kd_tumbling_window_low(spark, tables_dir))


def kd_breadth_job(spark: SparkSession, tables_dir: str, upper: float = 80.0, lower: float = 20.0) -> DataFrame:
    """Minute by minute, how many symbols stand overbought or oversold, and the mean K."""
    return kd_breadth(kd_tumbling_window_low(spark, tables_dir), upper, lower)


def quote_book_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every clean tick beside the newest market depth of its symbol that had arrived by then."""
    columns = ("seq", "symbol", "last_price", "bid1", "ask1", "broker_time")
    feed = quote_feed(spark, tables_dir)
    bounds = seq_bounds(feed.select(F.unix_micros("broker_time").alias("seq")))
    return with_book(_clean(spark, tables_dir, columns=columns), depth_records(depth_feed(spark, tables_dir)),
                     bounds).drop("broker_time")


def kd_sliding_batch(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KD over 60 s windows stepped every 10 s; each window is one step."""
    ticks = _clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT)
    kd = I.kd_table(ticks, slide=B.SLIDE, low_mode="zero")
    return kd.select("symbol", "window_end", "rsv", "k", "d")


def kd_mid_time(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """Stateless one-minute KD with the bid/ask midpoint as close."""
    return I.kd_mid_time(_clean(spark, tables_dir, dedup=False), low_mode=low_mode)


def kd_mid_count(spark: SparkSession, tables_dir: str, low_mode: str = "zero") -> DataFrame:
    """Stateless KD per 12 ticks with the bid/ask midpoint as close."""
    return I.kd_mid_count(_clean(spark, tables_dir, dedup=False), low_mode=low_mode,
                          bounds=quote_bounds(spark, tables_dir))


def encode_results(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The KD table as plain, with-id and six-field text lines."""
    ticks = _clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT)
    return render_results(I.kd_table(ticks))


def result_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row ids of the one-minute bars."""
    bars = B.time_bars(_clean(spark, tables_dir, dedup=False, columns=T.BAR_INPUT))
    return with_row_id(bars).select("symbol", "window_end", "first_time", "row_id")


def salted_row_key(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Deterministic salted storage keys of the one-minute bars."""
    bars = with_row_id(B.time_bars(_clean(spark, tables_dir, dedup=False,
                                          columns=T.BAR_INPUT)))
    return with_salted_key(bars).select("symbol", "window_end", "row_id", "salt", "row_key")


def kd_count_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """KD per 12 ticks, smoothed along the bar number."""
    return I.kd_count_table(_clean(spark, tables_dir, dedup=False),
                            bounds=quote_bounds(spark, tables_dir))



def write_kd_table(spark: SparkSession, tables_dir: str, out_path: str,
                   mode: str = "overwrite") -> None:
    """Backfill: write the one-minute KD table partitioned by trade date.

    With ``overwrite`` only the trade dates present in this run are replaced,
    so a backfill of some days leaves the others in place.
    """
    kd = kd_tumbling_batch(spark, tables_dir)
    (kd.repartition("trade_date", "symbol").write.mode(mode)
       .option("partitionOverwriteMode", "dynamic")
       .partitionBy("trade_date").parquet(out_path))


def write_quarantine(spark: SparkSession, tables_dir: str, out_path: str,
                     strict: bool = False) -> None:
    """Write the quote records that do not parse, with their reasons, to a
    new quarantine table; in strict mode the first such record fails the job."""
    (drop_malformed(spark, tables_dir, strict=strict).write.mode("errorifexists")
        .partitionBy("reason").parquet(out_path))
