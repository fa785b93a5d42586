"""Checks of the feed and of published KD results: what was lost, late, missing or wrong."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.functions.scan import SeqBounds, running_max_before, written
from tickspark.functions.text import decimal_or_null
from tickspark.functions.time import utc_date
from tickspark.operators.bars import time_bars
from tickspark.operators.indicator import bar_rsv, kd_smooth
from tickspark.operators.lateness import LATENESS, marked_ticks, with_watermark_column
from tickspark.operators.ticks import in_session, is_positive_quote, parse_quote_lines

FATES = ("malformed", "off_session", "not_positive", "late", "kept")
DAY = 86_400
#: When trading sessions begin and end, in seconds after midnight.
SESSION = (9 * 3600 + 30 * 60, 15 * 3600)


def _minute_end(ts: Column) -> Column:
    return F.timestamp_seconds((F.floor(F.unix_seconds(ts) / 60) + 1) * 60)


def feed_quality(raw: DataFrame, bounds: SeqBounds, lateness: str = LATENESS) -> DataFrame:
    """What became of the records of each UTC day and source partition.

    Returns feed_date, kafka_partition, deliveries (copies included), records,
    and how many of these were malformed, outside the session, without positive
    prices, too late for their one-minute window, or kept. A record counts
    once, under the first of these that fits; null and empty lines are malformed.
    """
    day = [utc_date(F.col("broker_time")).alias("feed_date"), "kafka_partition"]
    fate = (F.when(F.col("reason").isNotNull(), "malformed").when(~in_session(), "off_session")
            .when(~is_positive_quote(), "not_positive").otherwise("kept"))
    parsed = parse_quote_lines(raw).select(
        "seq", "broker_time", "kafka_partition", fate.alias("fate"),
        F.when(F.col("reason").isNull(), F.col("event_time")).alias("event_time"))
    met = running_max_before(parsed, "event_time", "watermark", bounds)
    late = (F.col("fate") == "kept") & (
        F.col("watermark") >= _minute_end(F.col("event_time")) + F.expr(f"INTERVAL {lateness}"))
    records = met.withColumn("fate", F.when(late, "late").otherwise(F.col("fate"))).groupBy(*day).agg(
        F.count(F.lit(1)).alias("records"), *[F.count_if(F.col("fate") == name).alias(name) for name in FATES])
    # Copies are gone from the scan above; counting them again reads two narrow columns.
    deliveries = raw.groupBy(*day).agg(F.count(F.lit(1)).alias("deliveries"))
    return deliveries.join(records, ["feed_date", "kafka_partition"]).select(
        "feed_date", "kafka_partition", "deliveries", "records", *FATES)


def feed_outages(raw: DataFrame, shortest: int = 60) -> DataFrame:
    """Stretches of a trading session in which a source partition delivered nothing while others did.

    A silence runs from one record of the partition to its next, or from and to
    the bounds of the session, 09:30 to 15:00 UTC of each day with records.
    Silences of at least ``shortest`` whole seconds in which other partitions
    delivered are returned: kafka_partition, started, ended and n_others, the
    records of others strictly inside. Unreadable records count, copies don't.

    The feed is reduced to one row per partition and second first. Only the
    seconds in which an outage starts or ends are then looked up record by record.
    """
    if shortest < 1:
        raise ValueError("an outage lasts at least one second")
    second = F.unix_seconds("broker_time")
    rows = raw.select("kafka_partition", "seq", F.floor(second / DAY).alias("day"), second.alias("second"),
                      F.unix_micros("broker_time").alias("at"))
    opens, closes = [(F.col("day") * DAY + clock) * 1_000_000 for clock in SESSION]
    rows = rows.where((F.col("at") >= opens) & (F.col("at") <= closes))
    seconds = rows.distinct().groupBy("kafka_partition", "day", "second").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count(F.lit(1)).alias("n"))
    seconds = written(seconds)

    # Two short lists, of partitions and of days: each partition meets both bounds of each session.
    sessions = raw.select("kafka_partition").distinct().crossJoin(seconds.select("day").distinct())
    bounds = sessions.select("kafka_partition", "day", F.explode(F.array(opens, closes)).alias("first"))
    in_order = Window.partitionBy("kafka_partition", "day").orderBy("first", "last")
    silences = (seconds.select("kafka_partition", "day", "first", "last")
                .unionByName(bounds.withColumn("last", F.col("first")))
                .withColumn("started", F.lag("last").over(in_order)).withColumnRenamed("first", "ended"))
    silences = silences.where(F.col("ended") - F.col("started") >= shortest * 1_000_000)

    # Records inside = records before the end, less those up to the start. Both are counted
    # as those of all earlier seconds of the day and those earlier in the same second.
    edge = lambda at, before, sign: F.struct(
        F.floor(F.col(at) / 1_000_000).alias("second"), before.alias("before"), F.lit(sign).alias("sign"))
    outage = ["kafka_partition", "started", "ended"]
    edges = silences.select(*outage, "day", F.explode(F.array(
        edge("started", F.col("started") + 1, -1), edge("ended", F.col("ended"), 1))).alias("edge")).select(*outage, "day", "edge.*")
    earlier = Window.partitionBy("day").orderBy("second").rangeBetween(Window.unboundedPreceding, -1)
    whole = (seconds.groupBy("day", "second").agg(F.sum("n").alias("n")).unionByName(edges, allowMissingColumns=True)
             .withColumn("n", F.coalesce(F.sum("n").over(earlier), F.lit(0))).where("sign is not null"))
    part = (rows.select("second", "at", "seq").join(edges, "second").where("at < before")
            .groupBy(*outage, "sign").agg(F.count_distinct("seq").alias("n")))
    signed = (F.col("sign") * F.col("n")).alias("n")
    inside = whole.select(*outage, signed).unionByName(part.select(*outage, signed)).groupBy(*outage).agg(F.sum("n").alias("n_others"))
    return inside.where("n_others > 0").select(
        "kafka_partition", *[F.timestamp_micros(name).alias(name) for name in ("started", "ended")], "n_others")


def restated_kd(raw: DataFrame, bounds: SeqBounds, lateness: str = LATENESS) -> DataFrame:
    """One-minute K and D as published without late ticks, beside their values with them.

    A late tick changes its own window and, as K and D carry over, every later
    one of its symbol; so each symbol is listed from its first window with a
    late tick on. Returns symbol, window_end, n_late (late ticks of this window),
    k_published, d_published (null where all ticks of the window were late),
    k_corrected and d_corrected. Symbols without late ticks are left out.
    """
    # The lateness scan writes its rows once, so all three uses below read that copy.
    ticks = marked_ticks(raw, bounds, lateness=lateness)

    def kd(rows: DataFrame, suffix: str) -> DataFrame:
        bars = kd_smooth(bar_rsv(time_bars(rows)))
        return bars.select("symbol", "window_end", F.col("k").alias(f"k_{suffix}"), F.col("d").alias(f"d_{suffix}"))

    late = ticks.where("not kept").groupBy("symbol", "window_end").agg(F.count(F.lit(1)).alias("n_late"))
    touched = late.groupBy("symbol").agg(F.min("window_end").alias("first_late"))
    corrected = kd(ticks, "corrected").join(touched, "symbol").where("window_end >= first_late")
    return (corrected.join(late, ["symbol", "window_end"], "left")
            .join(kd(ticks.where("kept"), "published"), ["symbol", "window_end"], "left")
            .select("symbol", "window_end", F.coalesce("n_late", F.lit(0)).alias("n_late"),
                    "k_published", "d_published", "k_corrected", "d_corrected"))


def lateness_costs(raw: DataFrame, bounds: SeqBounds, choices: tuple[int, ...]) -> DataFrame:
    """What each allowed lateness, in whole seconds, costs the one-minute bars.

    Returns one row per choice: lateness_s, late_ticks, lost_bars (all ticks
    late), cut_bars (some late) and median_wait, the median over the windows of
    the seconds from a window's end to the broker time of the record that closes
    it: the first parsed one whose quote time has reached the end plus the
    lateness. Windows that no record closes have no wait.
    """
    spark = raw.sparkSession
    met = with_watermark_column(raw, bounds, columns=("seq", "symbol", "event_time", "broker_time", "clean"))
    ticks = met.where("clean").withColumn("window_end", _minute_end(F.col("event_time")))
    behind = F.unix_micros("watermark") - F.unix_micros("window_end")
    bars = ticks.groupBy("symbol", "window_end").agg(F.count(F.lit(1)).alias("n"), *[
        F.count_if(behind >= choice * 1_000_000).alias(f"late_{choice}") for choice in choices])
    each = bars.select("n", F.explode(F.array(*[
        F.struct(F.lit(choice).alias("lateness_s"), F.col(f"late_{choice}").alias("late")) for choice in choices])).alias("one"))
    lost = each.select("n", "one.*").groupBy("lateness_s").agg(
        F.sum("late").alias("late_ticks"), F.count_if(F.col("late") == F.col("n")).alias("lost_bars"),
        F.count_if((F.col("late") > 0) & (F.col("late") < F.col("n"))).alias("cut_bars"))

    # Only records that raise the watermark close windows: one per second of quote time at
    # most, however large the feed, so they and the windows fit one ordered pass.
    raising = met.where("watermark is null or event_time > watermark").select(
        F.col("event_time").alias("at"), "broker_time", F.lit(None).cast("int").alias("lateness_s"),
        F.lit(None).cast("timestamp").alias("window_end"))
    ends = ticks.select("window_end").distinct().select(
        F.explode(F.array(*[F.lit(choice) for choice in choices])).alias("lateness_s"), "window_end")
    due = ends.select((F.col("window_end") + F.make_dt_interval(secs=F.col("lateness_s"))).alias("at"),
                      F.lit(None).cast("timestamp").alias("broker_time"), "lateness_s", "window_end")
    from_here_on = Window.orderBy(F.col("at").desc()).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    closed = raising.unionByName(due).withColumn("closed_at", F.last("broker_time", ignorenulls=True).over(from_here_on))
    waits = closed.where("lateness_s is not null").groupBy("lateness_s").agg(
        F.median((F.unix_micros("closed_at") - F.unix_micros("window_end")) / 1e6).alias("median_wait"))
    asked = spark.createDataFrame([(choice,) for choice in choices], "lateness_s int")
    return asked.join(lost, "lateness_s", "left").join(waits, "lateness_s", "left").select(
        "lateness_s", *[F.coalesce(name, F.lit(0)).alias(name) for name in ("late_ticks", "lost_bars", "cut_bars")], "median_wait")


def read_kd_cells(cells: DataFrame) -> DataFrame:
    """Add what KD cells say: ``symbol``, ``window_end``, ``stored_k`` and ``stored_d``, and whether they are ``readable``.

    A readable value has six fields: row id, symbol, symbol, window end in
    milliseconds (13 digits), K and D as decimal numbers.
    """
    fields = F.split("value", ",", -1)
    numbers = [F.nanvl(decimal_or_null(F.get(fields, place)), F.lit(None).cast("double")) for place in (4, 5)]
    readable = ((F.size(fields) == 6) & F.get(fields, 3).rlike(r"^[0-9]{13}\z")
                & numbers[0].isNotNull() & numbers[1].isNotNull())
    return cells.select("*", F.get(fields, 1).alias("symbol"),
                        F.timestamp_millis(F.get(fields, 3).try_cast("bigint")).alias("window_end"),
                        numbers[0].alias("stored_k"), numbers[1].alias("stored_d"),
                        F.coalesce(readable, F.lit(False)).alias("readable"))


def last_stored_kd(stored: DataFrame, until: dt.datetime) -> DataFrame:
    """The K and D that each symbol had at ``until``: symbol, k, d and state_from, the window end they belong to.

    Of the readable KD cells (as of :func:`read_kd_cells`) with a window end up
    to ``until``, that with the latest one counts, then the newest version, then the greatest row key.
    """
    return stored.where(F.col("window_end") <= F.lit(until)).groupBy("symbol").agg(
        F.max_by(F.struct("stored_k", "stored_d", "window_end"), F.struct("window_end", "batch_id", "row_key")).alias("last")
    ).select("symbol", F.col("last.stored_k").alias("k"), F.col("last.stored_d").alias("d"),
             F.col("last.window_end").alias("state_from"))


def audit_stored_kd(stored: DataFrame, expected: DataFrame, tolerance: float = 0.000001) -> DataFrame:
    """Compare readable KD cells (as of :func:`read_kd_cells`) with ``expected`` (symbol, window_end, k, d).

    Returns one row per symbol and window end of either side: status, n_cells and
    the expected k and d. The status is ``missing`` (no cell), ``orphan`` (not
    expected), ``wrong`` (K or D of any cell is off by more than ``tolerance``) or ``right``.
    """
    cells = stored.groupBy("symbol", "window_end").agg(
        F.count(F.lit(1)).alias("n_cells"), *[how(f"stored_{line}").alias(f"{name}_{line}")
                                              for line in ("k", "d") for name, how in (("low", F.min), ("high", F.max))])
    off = [F.greatest(F.col(f"high_{line}") - F.col(line), F.col(line) - F.col(f"low_{line}")) > tolerance for line in ("k", "d")]
    status = (F.when(F.col("n_cells").isNull(), "missing").when(F.col("k").isNull(), "orphan")
              .when(off[0] | off[1], "wrong").otherwise("right"))
    return expected.select("symbol", "window_end", "k", "d").join(cells, ["symbol", "window_end"], "full").select(
        "symbol", "window_end", status.alias("status"), F.coalesce("n_cells", F.lit(0)).alias("n_cells"), "k", "d")
