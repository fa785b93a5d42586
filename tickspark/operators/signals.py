"""Signals read off the KD lines: alerts, trades and the state of the market."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def kd_alerts(kd: DataFrame, upper: float = 80.0, lower: float = 20.0) -> DataFrame:
    """Stretches in which a symbol's K stays above ``upper`` (zone ``high``) or below ``lower`` (``low``).

    A stretch is a longest run of successive bars in one zone; minutes without
    ticks and changes of day don't end it. Returns one row per stretch: symbol,
    started and last_seen (window ends of its first and last bar), zone, ended
    (window end of the symbol's next bar; null while the stretch is open),
    n_bars and extreme_k, the K furthest out.
    """
    in_order = Window.partitionBy("symbol").orderBy("window_end")
    zone = F.when(F.col("k") > upper, "high").when(F.col("k") < lower, "low")
    rows = kd.select("symbol", "window_end", "k", zone.alias("zone"),
                     F.lead("window_end").over(in_order).alias("next_end"))
    changed = ~F.col("zone").eqNullSafe(F.lag("zone").over(in_order))
    rows = rows.withColumn("changed", changed.cast("int")).withColumn("stretch", F.sum("changed").over(in_order))
    found = rows.where("zone is not null").groupBy("symbol", "stretch", "zone").agg(
        F.min("window_end").alias("started"), F.max("window_end").alias("last_seen"),
        F.max_by("next_end", "window_end").alias("ended"), F.count(F.lit(1)).alias("n_bars"),
        F.max("k").alias("highest"), F.min("k").alias("lowest"))
    extreme = F.when(F.col("zone") == "high", F.col("highest")).otherwise(F.col("lowest"))
    return found.select("symbol", "started", "zone", "last_seen", "ended", "n_bars", extreme.alias("extreme_k"))


def kd_trades(kd: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """Purchases that the KD rule makes: buy when K rises above D, sell when it falls below.

    ``kd`` has symbol, window_end, close, k and d. K within ``tolerance`` of D
    stays on the side it was on before. Orders are filled at the close of the
    bar that gives the signal, cost nothing and may stay open overnight. Returns
    one row per purchase: symbol, bought_at, buy_price, sold_at, sell_price,
    gain and capital, what 1 invested in the symbol's first trade has become.
    The last four are null while a position is open.
    """
    in_order = Window.partitionBy("symbol").orderBy("window_end")
    ahead = F.col("k") - F.col("d")
    side = F.when(ahead > tolerance, "above").when(ahead < -tolerance, "below")
    rows = kd.select("symbol", "window_end", "close", F.last(side, ignorenulls=True).over(in_order).alias("side"))
    # The sides alternate from one crossing to the next, so each purchase is sold at the next crossing.
    crossings = rows.withColumn("before", F.lag("side").over(in_order)).where("side != before")
    trades = crossings.select("symbol", "window_end", "side", F.col("close").alias("buy_price"),
                              F.lead("window_end").over(in_order).alias("sold_at"),
                              F.lead("close").over(in_order).alias("sell_price")).where("side = 'above'")
    growth = F.try_divide(F.col("sell_price"), F.col("buy_price"))
    capital = F.when(F.col("sold_at").isNotNull(), F.product(growth).over(in_order))
    return trades.select("symbol", F.col("window_end").alias("bought_at"), "buy_price", "sold_at", "sell_price",
                         (growth - 1).alias("gain"), capital.alias("capital"))


def kd_breadth(kd: DataFrame, upper: float = 80.0, lower: float = 20.0) -> DataFrame:
    """The whole market at each window end: how many symbols stand high or low, and their mean K.

    A symbol counts from its first bar on and stands at the K of its newest one.
    Returns window_end, n_symbols, n_fresh (symbols with a bar in this very
    window), n_high (K above ``upper``), n_low (K below ``lower``) and mean_k.

    Each bar says by how much it changes these figures. The changes are added up
    per window and then over time, so no window meets all symbols.
    """
    before = F.lag("k").over(Window.partitionBy("symbol").orderBy("window_end"))
    change = lambda now, earlier: now - F.coalesce(earlier, F.lit(0))
    high, low = lambda k: (k > upper).cast("int"), lambda k: (k < lower).cast("int")
    # Decimal sums are exact, so nothing builds up over a long history.
    exact = lambda k: k.cast("decimal(28,18)")
    rows = kd.select("window_end", "k", before.alias("before"))
    now, earlier = F.col("k"), F.col("before")
    changes = rows.groupBy("window_end").agg(
        F.count_if(earlier.isNull()).alias("n_symbols"), F.count(F.lit(1)).alias("n_fresh"),
        *[F.sum(change(of(now), of(earlier))).alias(name) for name, of in (("n_high", high), ("n_low", low), ("total", exact))])
    # One row per minute of trading is left, few enough for one ordered pass.
    so_far = Window.orderBy("window_end")
    summed = changes.select("window_end", "n_fresh", *[
        F.sum(name).over(so_far).alias(name) for name in ("n_symbols", "n_high", "n_low", "total")])
    return summed.select("window_end", "n_symbols", "n_fresh", "n_high", "n_low",
                         (F.col("total").cast("double") / F.col("n_symbols")).alias("mean_k"))
