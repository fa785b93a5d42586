"""Independent SQL statements of what the jobs compute, for DuckDB.

Each constant is a complete query over the tables registered as views under
their own names (``quote_feed``, ``depth_feed``, ``kd_cells``,
``word_counts``, ``text_lines``). They restate the rules directly - a
recursive CTE for K and D, a whole-feed window for the running watermark -
and the tests compare every job with its statement.
"""

from __future__ import annotations

from tickspark.functions.text import _OTHER_DIGIT_VALUES, _OTHER_DIGITS

_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?|NaN"
_STRICT_NUM = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"

# Quote records, split and checked: one row per distinct record.
_PARSED = f"""
feed AS (SELECT DISTINCT seq, broker_time, kafka_partition, value FROM quote_feed),
split AS (
  SELECT *, CASE WHEN value = '' THEN [''] ELSE string_split(rtrim(value, ','), ',') END AS f
  FROM feed),
typed AS (
  SELECT seq, broker_time, kafka_partition, value, f,
    f[1] AS symbol, substr(f[2], 1, 8) AS trade_date, substr(f[2], 9, 6) AS trade_time,
    CASE WHEN regexp_full_match(f[2], '[0-9]{{14}}')
         THEN try_strptime(f[2] || '+0000', '%Y%m%d%H%M%S%z') END AS event_time,
    CASE WHEN regexp_full_match(f[7], '{_NUM}') THEN TRY_CAST(f[7] AS DOUBLE) END AS last_price,
    CASE WHEN regexp_full_match(f[11], '{_NUM}') THEN TRY_CAST(f[11] AS DOUBLE) END AS bid1,
    CASE WHEN regexp_full_match(f[31], '{_NUM}') THEN TRY_CAST(f[31] AS DOUBLE) END AS ask1,
    CASE WHEN regexp_full_match(f[12], '{_NUM}') THEN TRY_CAST(f[12] AS DOUBLE) END AS qty_a,
    CASE WHEN regexp_full_match(f[14], '{_NUM}') THEN TRY_CAST(f[14] AS DOUBLE) END AS qty_b,
    CASE WHEN regexp_full_match(f[10], '{_STRICT_NUM}') THEN TRY_CAST(f[10] AS DOUBLE) END
      AS trade_count
  FROM split),
checked AS (
  SELECT *, (qty_a + qty_b) / 2.0 AS avg_qty,
    CASE WHEN value IS NULL THEN 'null'
         WHEN NOT contains(value, ',') THEN 'no_comma'
         WHEN len(f) < 31 THEN 'short'
         WHEN event_time IS NULL THEN 'bad_time'
         WHEN last_price IS NULL OR bid1 IS NULL OR ask1 IS NULL OR qty_a IS NULL
              OR qty_b IS NULL THEN 'bad_number' END AS reason
  FROM typed),
ticks AS (
  SELECT seq, kafka_partition, broker_time, symbol, trade_date, trade_time, last_price, bid1,
         ask1, avg_qty, event_time, trade_count
  FROM checked WHERE reason IS NULL),
clean AS (
  SELECT * FROM ticks
  WHERE trade_time BETWEEN '093000' AND '150000'
    AND last_price > 0 AND NOT isnan(last_price) AND bid1 > 0 AND NOT isnan(bid1)
    AND ask1 > 0 AND NOT isnan(ask1) AND avg_qty > 0 AND NOT isnan(avg_qty))
"""

# Windows aligned to the epoch, as instants.
def _start(ts: str, size: int) -> str:
    return f"to_timestamp(floor(epoch({ts}) / {size}) * {size})"


_TIME_BARS = f"""
bars AS (
  SELECT symbol, {_start('event_time', 60)} AS window_start,
         {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end,
         arg_min(trade_date, seq) AS trade_date, arg_min(trade_time, seq) AS first_time,
         count(*) AS n_ticks, max(last_price) AS high, min(last_price) AS min_price,
         arg_max(last_price, seq) AS close
  FROM clean GROUP BY ALL)
"""

# Per-record watermark: greatest event time of earlier parsed records.
_WATERMARK = """
marked AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark
  FROM ticks),
kept AS (
  SELECT m.* FROM marked m
  WHERE m.seq IN (SELECT seq FROM clean)
    AND (m.watermark IS NULL
         OR m.watermark < to_timestamp(floor(epoch(m.event_time) / 60) * 60) + INTERVAL 63 SECOND))
"""


def _kd(bars: str, order: str, key: str = "symbol") -> str:
    """K and D along ``order`` per ``key`` over a relation with ``rsv``."""
    return f"""
numbered AS (SELECT *, row_number() OVER (PARTITION BY {key} ORDER BY {order}) AS i FROM {bars}),
kd AS (
  SELECT {key} AS kd_key, i,
         (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv AS k,
         (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE)
           * ((2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv) AS d
  FROM numbered WHERE i = 1
  UNION ALL
  SELECT n.{key}, n.i,
         (2.0::DOUBLE / 3.0::DOUBLE) * kd.k + (1.0::DOUBLE / 3.0::DOUBLE) * n.rsv,
         (2.0::DOUBLE / 3.0::DOUBLE) * kd.d + (1.0::DOUBLE / 3.0::DOUBLE)
           * ((2.0::DOUBLE / 3.0::DOUBLE) * kd.k + (1.0::DOUBLE / 3.0::DOUBLE) * n.rsv)
  FROM kd JOIN numbered n ON n.{key} = kd.kd_key AND n.i = kd.i + 1),
smoothed AS (SELECT n.*, kd.k, kd.d FROM numbered n JOIN kd ON kd.kd_key = n.{key} AND kd.i = n.i)
"""


def _rsv(close: str, high: str, low: str) -> str:
    return (f"CASE WHEN {high} = {low} THEN 50.0 "
            f"ELSE ({close} - {low}) / ({high} - {low}) * 100.0 END")


# --- ticks -----------------------------------------------------------------

PARSE_TICKS_SQL = f"""WITH {_PARSED}
SELECT seq, kafka_partition, broker_time, symbol, trade_date, trade_time, last_price, bid1, ask1,
       avg_qty, event_time FROM ticks"""

DROP_MALFORMED_SQL = f"""WITH {_PARSED}
SELECT seq, kafka_partition, value, reason FROM checked WHERE reason IS NOT NULL"""

SESSION_FILTER_SQL = f"""WITH {_PARSED}
SELECT seq, symbol, trade_date, trade_time, last_price, bid1, ask1, avg_qty, event_time
FROM ticks WHERE trade_time BETWEEN '093000' AND '150000'"""

POSITIVE_QUOTE_FILTER_SQL = f"""WITH {_PARSED}
SELECT seq, symbol, trade_date, trade_time, last_price, bid1, ask1, avg_qty, event_time
FROM ticks WHERE last_price > 0 AND NOT isnan(last_price) AND bid1 > 0 AND NOT isnan(bid1)
  AND ask1 > 0 AND NOT isnan(ask1) AND avg_qty > 0 AND NOT isnan(avg_qty)"""

SYMBOL_FILTER_SQL = f"""WITH {_PARSED}
SELECT seq, symbol, trade_time, last_price, bid1, ask1, event_time
FROM ticks WHERE trim(symbol, ' ') = 'QRT' AND last_price > 0 AND NOT isnan(last_price)
  AND bid1 > 0 AND NOT isnan(bid1)"""

DEDUP_REDELIVERED_SQL = """
SELECT seq, any_value(broker_time) AS broker_time, any_value(kafka_partition) AS kafka_partition,
       any_value(value) AS value, count(*) AS copies
FROM quote_feed GROUP BY seq"""

CLEAN_TICKS_SQL = f"""WITH {_PARSED}
SELECT seq, symbol, trade_date, trade_time, last_price, bid1, ask1, avg_qty, event_time
FROM clean"""

# --- bars ------------------------------------------------------------------

TIME_BARS_SQL = f"""WITH {_PARSED}, {_TIME_BARS}
SELECT symbol, window_start, window_end, trade_date, first_time, n_ticks, high, 0.0 AS low, close
FROM bars"""

_COUNT_RUNS = """
runs AS (
  SELECT *, (row_number() OVER (PARTITION BY symbol ORDER BY seq) - 1) // 12 + 1 AS bar_no
  FROM clean),
count_bars AS (
  SELECT symbol, bar_no, min(seq) AS first_seq, max(seq) AS last_seq,
         arg_min(trade_date, seq) AS first_date, arg_min(trade_time, seq) AS first_time,
         max(last_price) AS high, min(last_price) AS min_price,
         arg_max(last_price, seq) AS close, arg_max((bid1 + ask1) / 2.0, seq) AS mid_close,
         max(trade_time) AS max_trade_time, arg_min(last_price, seq) AS first_last,
         arg_min(bid1, seq) AS first_bid1, count(*) AS n
  FROM runs GROUP BY ALL HAVING count(*) = 12)
"""

COUNT_BARS_SQL = f"""WITH {_PARSED}, {_COUNT_RUNS}
SELECT symbol, bar_no, first_seq, last_seq, first_date, first_time, high, 0.0 AS low, close
FROM count_bars"""

WINDOW_COUNT_SQL = f"""WITH {_PARSED}
SELECT symbol, {_start('event_time', 60)} AS window_start,
       {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end, count(*) AS n,
       'Window: TimeWindow{{start=' || (floor(epoch(event_time) / 60) * 60000)::BIGINT
         || ', end=' || ((floor(epoch(event_time) / 60) + 1) * 60000)::BIGINT
         || '}}count: ' || count(*) AS label
FROM clean GROUP BY symbol, floor(epoch(event_time) / 60)"""

WINDOW_SNAPSHOT_SQL = f"""WITH {_PARSED}
SELECT symbol, {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end,
       arg_min(trade_date, seq) AS trade_date, arg_min(trade_time, seq) AS trade_time,
       arg_min(last_price, seq) AS last_price, arg_min(bid1, seq) AS bid1,
       sum(avg_qty) AS sum_avg_qty, count(*) AS n_ticks
FROM clean GROUP BY ALL"""

WINDOW_MIN_SQL = f"""WITH {_PARSED}
SELECT symbol, {_start('event_time', 300)} AS window_start, min(trade_time) AS min_trade_time,
       arg_min(trade_date, seq) AS trade_date, arg_min(last_price, seq) AS last_price,
       arg_min(bid1, seq) AS bid1, arg_min(ask1, seq) AS ask1, arg_min(avg_qty, seq) AS avg_qty
FROM clean GROUP BY ALL"""

COUNT_WINDOW_MAX_SQL = f"""WITH {_PARSED}, {_COUNT_RUNS}
SELECT symbol, bar_no, max_trade_time, first_date AS trade_date, first_last AS last_price,
       first_bid1 AS bid1
FROM count_bars"""

GLOBAL_SLIDING_SUM_SQL = f"""WITH {_PARSED},
starts AS (
  SELECT trade_count, floor(epoch(event_time)) - k AS s
  FROM ticks, range(0, 10) AS r(k) WHERE trade_count IS NOT NULL)
SELECT to_timestamp(s) AS window_start, to_timestamp(s + 10) AS window_end,
       sum(trade_count) AS total, count(*) AS n
FROM starts GROUP BY s"""

_SLIDING = """
sliding AS (
  SELECT c.*, floor(epoch(c.event_time) / 10) * 10 - 10 * k AS s
  FROM clean c, range(0, 6) AS r(k))
"""

SLIDING_BARS_SQL = f"""WITH {_PARSED}, {_SLIDING}
SELECT symbol, to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end,
       arg_min(trade_date, seq) AS trade_date, arg_min(trade_time, seq) AS first_time,
       count(*) AS n_ticks, max(last_price) AS high, min(last_price) AS low,
       arg_max(last_price, seq) AS close
FROM sliding GROUP BY symbol, s"""

# --- indicator ---------------------------------------------------------------

BAR_RSV_SQL = f"""WITH {_PARSED}, {_TIME_BARS}
SELECT symbol, window_end, high, 0.0 AS low, close, {_rsv('close', 'high', '0.0')} AS rsv
FROM bars"""

_RATED = """
rated AS (SELECT *, CASE WHEN high = 0.0 THEN 50.0 ELSE close / high * 100.0 END AS rsv FROM bars)
"""

KD_SMOOTH_SQL = f"""WITH RECURSIVE {_PARSED}, {_TIME_BARS}, {_RATED}, {_kd('rated', 'window_end')}
SELECT symbol, window_end, rsv, k, d FROM smoothed"""

KD_TUMBLING_BATCH_SQL = f"""WITH RECURSIVE {_PARSED}, {_TIME_BARS}, {_RATED},
{_kd('rated', 'window_end')}
SELECT symbol, window_start, window_end, trade_date, first_time, n_ticks, high, 0.0 AS low, close,
       rsv, k, d FROM smoothed"""

KD_TUMBLING_WINDOW_LOW_SQL = f"""WITH RECURSIVE {_PARSED}, {_TIME_BARS},
rated AS (SELECT *, {_rsv('close', 'high', 'min_price')} AS rsv FROM bars),
{_kd('rated', 'window_end')}
SELECT symbol, window_end, high, min_price AS low, close, rsv, k, d FROM smoothed"""

# Bars of one zone that follow each other keep their distance between two numberings.
KD_ALERT_JOB_SQL = f"""WITH RECURSIVE {_PARSED}, {_TIME_BARS},
rated AS (SELECT *, {_rsv('close', 'high', 'min_price')} AS rsv FROM bars),
{_kd('rated', 'window_end')},
zoned AS (
  SELECT symbol, window_end, k, CASE WHEN k > 80 THEN 'high' WHEN k < 20 THEN 'low' ELSE 'none' END AS zone,
         row_number() OVER (PARTITION BY symbol ORDER BY window_end) AS place
  FROM smoothed),
stretches AS (
  SELECT *, place - row_number() OVER (PARTITION BY symbol, zone ORDER BY window_end) AS stretch FROM zoned),
alerts AS (
  SELECT symbol, zone, min(window_end) AS started, max(window_end) AS last_seen, max(place) AS last_place,
         count(*) AS n_bars, CASE WHEN zone = 'high' THEN max(k) ELSE min(k) END AS extreme_k
  FROM stretches WHERE zone <> 'none' GROUP BY symbol, zone, stretch)
SELECT a.symbol, started, a.zone, last_seen, z.window_end AS ended, n_bars, extreme_k
FROM alerts a LEFT JOIN zoned z ON z.symbol = a.symbol AND z.place = a.last_place + 1"""

_TEXTBOOK_KD = f"""{_PARSED}, {_TIME_BARS},
rated AS (SELECT *, {_rsv('close', 'high', 'min_price')} AS rsv FROM bars),
{_kd('rated', 'window_end')}"""

KD_BACKTEST_JOB_SQL = f"""WITH RECURSIVE {_TEXTBOOK_KD},
sides AS (
  SELECT symbol, window_end, close, i, last_value(
    CASE WHEN k - d > 0.000001 THEN 'above' WHEN d - k > 0.000001 THEN 'below' END IGNORE NULLS)
    OVER (PARTITION BY symbol ORDER BY i) AS side
  FROM smoothed),
bought AS (
  SELECT b.*, (SELECT min(s.i) FROM sides s WHERE s.symbol = b.symbol AND s.i > b.i AND s.side = 'below') AS sold_i
  FROM sides b JOIN sides p ON p.symbol = b.symbol AND p.i = b.i - 1 WHERE b.side = 'above' AND p.side = 'below')
SELECT b.symbol, b.window_end AS bought_at, b.close AS buy_price, s.window_end AS sold_at, s.close AS sell_price,
       s.close / b.close - 1 AS gain,
       CASE WHEN s.i IS NOT NULL THEN exp(sum(ln(s.close / b.close)) OVER (PARTITION BY b.symbol ORDER BY b.i)) END AS capital
FROM bought b LEFT JOIN sides s ON s.symbol = b.symbol AND s.i = b.sold_i"""

KD_BREADTH_JOB_SQL = f"""WITH RECURSIVE {_TEXTBOOK_KD},
standing AS (
  SELECT e.window_end, s.symbol, arg_max(s.k, s.window_end) AS k, max(s.window_end) AS newest
  FROM (SELECT DISTINCT window_end FROM smoothed) e JOIN smoothed s ON s.window_end <= e.window_end GROUP BY ALL)
SELECT window_end, count(*) AS n_symbols, count(*) FILTER (newest = window_end) AS n_fresh,
       count(*) FILTER (k > 80) AS n_high, count(*) FILTER (k < 20) AS n_low, avg(k) AS mean_k
FROM standing GROUP BY window_end"""

KD_SLIDING_BATCH_SQL = f"""WITH RECURSIVE {_PARSED}, {_SLIDING},
bars AS (
  SELECT symbol, to_timestamp(s + 60) AS window_end, max(last_price) AS high,
         arg_max(last_price, seq) AS close
  FROM sliding GROUP BY symbol, s),
{_RATED}, {_kd('rated', 'window_end')}
SELECT symbol, window_end, rsv, k, d FROM smoothed"""

KD_MID_TIME_SQL = f"""WITH {_PARSED},
bars AS (
  SELECT symbol, {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end,
         arg_min(trade_date, seq) AS trade_date, max(last_price) AS high,
         arg_max((bid1 + ask1) / 2.0, seq) AS close
  FROM clean GROUP BY ALL),
rated AS (SELECT *, close / high * 100.0 AS rsv FROM bars)
SELECT symbol, window_end, trade_date, close, rsv,
       (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv AS k,
       (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE)
         * ((2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv) AS d
FROM rated"""

KD_MID_COUNT_SQL = f"""WITH {_PARSED}, {_COUNT_RUNS},
rated AS (SELECT *, mid_close / high * 100.0 AS rsv FROM count_bars)
SELECT symbol, bar_no, first_date, first_time, rsv,
       (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv AS k,
       (2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE)
         * ((2.0::DOUBLE / 3.0::DOUBLE) * 50.0 + (1.0::DOUBLE / 3.0::DOUBLE) * rsv) AS d
FROM rated"""

_ROW_ID = """
ided AS (
  SELECT *, reverse(symbol || (epoch_ms(window_end))::VARCHAR || first_time) AS row_id
  FROM bars)
"""

RESULT_ROW_ID_SQL = f"""WITH {_PARSED}, {_TIME_BARS}, {_ROW_ID}
SELECT symbol, window_end, first_time, row_id FROM ided"""

SALTED_ROW_KEY_SQL = f"""WITH {_PARSED}, {_TIME_BARS}, {_ROW_ID},
salted AS (
  SELECT *, (1 + (('0x' || substr(md5(row_id), 1, 8))::UBIGINT % 100))::INTEGER AS salt
  FROM ided)
SELECT symbol, window_end, row_id, salt,
       salt::VARCHAR || '-' || (epoch_ms(window_end))::VARCHAR || '-' || symbol AS row_key
FROM salted"""

KD_COUNT_JOB_KD_SQL = f"""WITH RECURSIVE {_PARSED}, {_COUNT_RUNS},
rated AS (SELECT *, close / high * 100.0 AS rsv FROM count_bars),
{_kd('rated', 'bar_no')}
SELECT symbol, bar_no, first_date, first_time, high, close, rsv, k, d FROM smoothed"""

STREAM_COUNT_BARS_SQL = f"""WITH {_PARSED}, {_COUNT_RUNS}
SELECT symbol, bar_no, first_date, first_time, high, 0.0 AS low, close FROM count_bars"""

# --- lateness ------------------------------------------------------------------

PAYLOAD_WATERMARK_SQL = f"""WITH {_PARSED}, {_WATERMARK}
SELECT seq, event_time, watermark FROM marked"""

BROKER_WATERMARK_SQL = f"""WITH {_PARSED}
SELECT seq, broker_time AS event_time,
       max(broker_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark, trade_date, trade_time
FROM ticks"""

ALLOWED_LATENESS_SQL = f"""WITH {_PARSED}, {_WATERMARK}
SELECT seq, symbol, event_time, {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end
FROM kept"""

LATE_TICKS_SQL = f"""WITH {_PARSED}, {_WATERMARK}
SELECT seq, symbol, event_time, {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end,
       watermark
FROM marked
WHERE seq IN (SELECT seq FROM clean) AND seq NOT IN (SELECT seq FROM kept)"""

_KEPT_BARS = f"""
bars AS (
  SELECT symbol, {_start('event_time', 60)} AS window_start,
         {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end,
         arg_min(trade_date, seq) AS trade_date, arg_min(trade_time, seq) AS first_time,
         count(*) AS n_ticks, max(last_price) AS high, arg_max(last_price, seq) AS close
  FROM kept GROUP BY ALL)
"""

STREAM_TUMBLING_BARS_SQL = f"""WITH {_PARSED}, {_WATERMARK}, {_KEPT_BARS}
SELECT symbol, window_start, window_end, trade_date, first_time, n_ticks, high, 0.0 AS low, close
FROM bars"""

STREAM_KD_STATE_SQL = f"""WITH RECURSIVE {_PARSED}, {_WATERMARK}, {_KEPT_BARS}, {_RATED},
{_kd('rated', 'window_end')}
SELECT symbol, window_end, rsv, k, d FROM smoothed"""

CHECKPOINT_RESUME_SQL = f"""WITH RECURSIVE {_PARSED}, {_WATERMARK}, {_KEPT_BARS}, {_RATED},
{_kd('rated', 'window_end')}
SELECT symbol, window_end, trade_date, k, d FROM smoothed"""

# --- checks of the feed and of published results -----------------------------------

FEED_QUALITY_JOB_SQL = f"""WITH {_PARSED}, {_WATERMARK},
fates AS (
  SELECT c.seq, c.kafka_partition, CAST(c.broker_time AT TIME ZONE 'UTC' AS DATE) AS feed_date,
         CASE WHEN c.reason IS NOT NULL THEN 'malformed'
              WHEN c.trade_time NOT BETWEEN '093000' AND '150000' THEN 'off_session'
              WHEN l.seq IS NULL THEN 'not_positive'
              WHEN k.seq IS NULL THEN 'late' ELSE 'kept' END AS fate
  FROM checked c LEFT JOIN clean l ON l.seq = c.seq LEFT JOIN kept k ON k.seq = c.seq),
delivered AS (
  SELECT CAST(broker_time AT TIME ZONE 'UTC' AS DATE) AS feed_date, kafka_partition, count(*) AS deliveries
  FROM quote_feed GROUP BY ALL)
SELECT feed_date, kafka_partition, any_value(deliveries) AS deliveries, count(*) AS records,
       count(*) FILTER (fate = 'malformed') AS malformed, count(*) FILTER (fate = 'off_session') AS off_session,
       count(*) FILTER (fate = 'not_positive') AS not_positive, count(*) FILTER (fate = 'late') AS late,
       count(*) FILTER (fate = 'kept') AS kept
FROM fates JOIN delivered USING (feed_date, kafka_partition) GROUP BY ALL"""

KD_RESTATEMENT_JOB_SQL = f"""
WITH corrected AS ({KD_TUMBLING_BATCH_SQL}), published AS ({STREAM_KD_STATE_SQL}), late AS ({LATE_TICKS_SQL}),
touched AS (SELECT symbol, min(window_end) AS first_late FROM late GROUP BY symbol),
counted AS (SELECT symbol, window_end, count(*) AS n_late FROM late GROUP BY ALL)
SELECT c.symbol, c.window_end, coalesce(n.n_late, 0) AS n_late, p.k AS k_published, p.d AS d_published,
       c.k AS k_corrected, c.d AS d_corrected
FROM corrected c JOIN touched t ON t.symbol = c.symbol AND c.window_end >= t.first_late
LEFT JOIN counted n ON n.symbol = c.symbol AND n.window_end = c.window_end
LEFT JOIN published p ON p.symbol = c.symbol AND p.window_end = c.window_end"""

LATENESS_TUNING_JOB_SQL = f"""WITH {_PARSED}, {_WATERMARK},
choices AS (SELECT unnest([0, 3, 10, 30, 60, 120, 300]) AS lateness_s),
judged AS (
  SELECT symbol, {_start('event_time', 60)} + INTERVAL 60 SECOND AS window_end, watermark
  FROM marked WHERE seq IN (SELECT seq FROM clean)),
bars AS (
  SELECT lateness_s, symbol, window_end, count(*) AS n,
         count(*) FILTER (watermark >= window_end + to_seconds(lateness_s)) AS late
  FROM judged, choices GROUP BY ALL),
lost AS (
  SELECT lateness_s, sum(late)::BIGINT AS late_ticks, count(*) FILTER (late = n) AS lost_bars,
         count(*) FILTER (late > 0 AND late < n) AS cut_bars
  FROM bars GROUP BY lateness_s),
ends AS (SELECT DISTINCT lateness_s, window_end FROM bars),
raising AS (SELECT broker_time, event_time, watermark FROM marked WHERE watermark IS NULL OR event_time > watermark),
waits AS (
  SELECT lateness_s, median(epoch_us(broker_time) - epoch_us(window_end)) / 1e6 AS median_wait
  FROM ends JOIN raising ON event_time >= window_end + to_seconds(lateness_s)
    AND (watermark IS NULL OR watermark < window_end + to_seconds(lateness_s))
  GROUP BY lateness_s)
SELECT lateness_s, late_ticks, lost_bars, cut_bars, median_wait FROM lost LEFT JOIN waits USING (lateness_s)"""

# The newest version of each readable KD cell.
_STORED_KD = f"""
newest AS (
  SELECT row_key, max(batch_id) AS batch_id, string_split(arg_max(value, batch_id), ',') AS f FROM kd_cells
  WHERE family = 'cf' AND qualifier = 'kd' GROUP BY row_key),
stored AS (
  SELECT f[2] AS symbol, to_timestamp(f[4]::BIGINT / 1000.0) AS window_end, f[5]::DOUBLE AS k, f[6]::DOUBLE AS d,
         batch_id, row_key
  FROM newest WHERE len(f) = 6 AND regexp_full_match(f[4], '[0-9]{{13}}')
    AND regexp_full_match(f[5], '{_STRICT_NUM}') AND regexp_full_match(f[6], '{_STRICT_NUM}'))
"""

KD_STORE_AUDIT_JOB_SQL = f"""
WITH expected AS ({STREAM_KD_STATE_SQL}), {_STORED_KD}
SELECT coalesce(e.symbol, s.symbol) AS symbol, coalesce(e.window_end, s.window_end) AS window_end,
       CASE WHEN any_value(s.symbol) IS NULL THEN 'missing' WHEN any_value(e.symbol) IS NULL THEN 'orphan'
            WHEN bool_or(abs(s.k - e.k) > 0.000001 OR abs(s.d - e.d) > 0.000001) THEN 'wrong' ELSE 'right' END AS status,
       count(s.symbol) AS n_cells, any_value(e.k) AS k, any_value(e.d) AS d
FROM expected e FULL JOIN stored s ON s.symbol = e.symbol AND s.window_end = e.window_end
GROUP BY 1, 2"""

KD_STATE_RESTORE_JOB_SQL = f"""
WITH RECURSIVE {_PARSED}, {_WATERMARK}, {_KEPT_BARS}, {_RATED}, {_STORED_KD},
starts AS (
  SELECT * FROM stored WHERE window_end <= TIMESTAMPTZ '2025-06-05 00:00:00+00'
  QUALIFY row_number() OVER (PARTITION BY symbol ORDER BY window_end DESC, batch_id DESC, row_key DESC) = 1),
resumed AS (
  SELECT r.symbol, r.window_end, rsv, coalesce(s.k, 50.0) AS k, coalesce(s.d, 50.0) AS d, s.window_end AS state_from,
         row_number() OVER (PARTITION BY r.symbol ORDER BY r.window_end) AS i
  FROM rated r LEFT JOIN starts s ON s.symbol = r.symbol
  WHERE r.window_start >= TIMESTAMPTZ '2025-06-05 00:00:00+00'),
kd AS (
  SELECT DISTINCT symbol, 0::BIGINT AS i, k, d FROM resumed
  UNION ALL
  SELECT kd.symbol, r.i, (2 * kd.k + r.rsv) / 3, (2 * kd.d + (2 * kd.k + r.rsv) / 3) / 3
  FROM kd JOIN resumed r ON r.symbol = kd.symbol AND r.i = kd.i + 1)
SELECT r.symbol, window_end, rsv, kd.k, kd.d, state_from FROM resumed r JOIN kd ON kd.symbol = r.symbol AND kd.i = r.i"""

FEED_OUTAGE_JOB_SQL = """
WITH records AS (
  SELECT DISTINCT seq, kafka_partition, epoch_us(broker_time) AS us, epoch_us(broker_time) // 86400000000 AS day
  FROM quote_feed),
sessions AS (SELECT DISTINCT day, day * 86400000000 + 34200000000 AS opens, day * 86400000000 + 54000000000 AS closes FROM records),
inside AS (SELECT r.* FROM records r JOIN sessions s ON s.day = r.day AND r.us BETWEEN opens AND closes),
marks AS (
  SELECT kafka_partition, day, us FROM inside
  UNION ALL
  SELECT kafka_partition, day, unnest([opens, closes]) FROM (SELECT DISTINCT kafka_partition FROM records), sessions),
silences AS (
  SELECT kafka_partition, day, us AS started, lead(us) OVER (PARTITION BY kafka_partition, day ORDER BY us) AS ended FROM marks)
SELECT s.kafka_partition, make_timestamp(started) AT TIME ZONE 'UTC' AS started,
       make_timestamp(ended) AT TIME ZONE 'UTC' AS ended, count(*) AS n_others
FROM silences s JOIN inside o ON o.day = s.day AND o.kafka_partition <> s.kafka_partition AND o.us > started AND o.us < ended
WHERE ended - started >= 60000000 GROUP BY ALL"""

_SLIDING_KEPT = """
slid AS (
  SELECT m.*, floor(epoch(m.{t}) / 10) * 10 - 10 * k AS s
  FROM marked_{t} m, range(0, 6) AS r(k)
  WHERE m.seq IN (SELECT seq FROM clean)),
kept_windows AS (
  SELECT * FROM slid WHERE watermark IS NULL OR watermark < to_timestamp(s + 63))
"""

STREAM_SLIDING_BARS_SQL = f"""WITH {_PARSED},
marked_event_time AS (
  SELECT *, max(event_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark FROM ticks),
{_SLIDING_KEPT.format(t='event_time')}
SELECT symbol, to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end,
       arg_min(trade_date, seq) AS trade_date, count(*) AS n_ticks, max(last_price) AS high,
       arg_max(last_price, seq) AS close
FROM kept_windows GROUP BY symbol, s"""

KD_SLIDING_JOB_SQL = f"""WITH RECURSIVE {_PARSED},
marked_broker_time AS (
  SELECT *, max(broker_time) OVER (ORDER BY seq ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)
         AS watermark FROM ticks),
{_SLIDING_KEPT.format(t='broker_time')},
bars AS (
  SELECT symbol, to_timestamp(s) AS window_start, to_timestamp(s + 60) AS window_end,
         arg_min(trade_date, seq) AS trade_date, max(last_price) AS high,
         arg_max(last_price, seq) AS close
  FROM kept_windows GROUP BY symbol, s),
{_RATED}, {_kd('rated', 'window_end')}
SELECT symbol, window_start, window_end, trade_date, rsv, k, d FROM smoothed"""

QUOTE_RELAY_JOB_SQL = f"""WITH {_PARSED}
SELECT seq, kafka_partition, value,
       CASE WHEN reason IS NULL THEN event_time ELSE broker_time END AS record_time
FROM checked WHERE value IS NOT NULL"""

KAFKA_SINK_TIMESTAMPED_SQL = f"""WITH {_PARSED}
SELECT c.seq, f.value, c.event_time AS record_time FROM clean c JOIN feed f USING (seq)"""

KAFKA_START_POSITION_SQL = "SELECT seq, broker_time, kafka_partition, value FROM quote_feed"

TIME_BUCKETED_SINK_SQL = """
SELECT strftime(broker_time AT TIME ZONE 'UTC', '%Y-%m-%d--%H%M') AS bucket, value
FROM (SELECT DISTINCT seq, broker_time, value FROM quote_feed WHERE value IS NOT NULL)"""

# --- cells -----------------------------------------------------------------------

CELL_TABLE_MERGE_SQL = """
SELECT DISTINCT row_key, family, qualifier, value, batch_id FROM kd_cells"""

CELL_TABLE_SCAN_SQL = """
SELECT row_key, family, qualifier, arg_max(value, batch_id) AS value, max(batch_id) AS batch_id,
       count(DISTINCT batch_id) AS n_versions
FROM kd_cells GROUP BY row_key, family, qualifier"""

CELL_TABLE_TRUNCATE_SQL = """
SELECT row_key, family, qualifier, value, batch_id FROM kd_cells WHERE false"""

# --- depth -------------------------------------------------------------------------

_DEPTH = f"""
msgs AS (SELECT DISTINCT msg_id, broker_time, value FROM depth_feed WHERE value IS NOT NULL),
pieces AS (
  SELECT msg_id, broker_time,
         CASE WHEN value = '' THEN [''] ELSE string_split(rtrim(value, ' '), ' ') END AS p
  FROM msgs),
recs AS (
  SELECT msg_id, broker_time, unnest(generate_series(1, len(p))) AS rec_no, unnest(p) AS piece
  FROM pieces),
fields AS (
  SELECT *, CASE WHEN piece = '' THEN [''] ELSE string_split(rtrim(piece, ','), ',') END AS f
  FROM recs),
records AS (
  SELECT msg_id, broker_time, rec_no::INTEGER AS rec_no, f[1] AS symbol, f[2] AS ts,
    {", ".join(f"TRY_CAST(f[{i}] AS DOUBLE) AS {name}" for i, name in enumerate(
        ["preclose", "open", "high", "low", "last", "vol", "turnover", "tickdeals",
         "bidprice1", "bidvolume1", "askprice1", "askvol1"], start=3))}
  FROM fields
  WHERE len(f) = 14 AND {" AND ".join(f"regexp_full_match(f[{i}], '{_NUM}')"
                                       for i in range(3, 15))})
"""

PARSE_DEPTH_SQL = f"""WITH {_DEPTH}
SELECT msg_id, rec_no, symbol, ts, preclose, open, high, low, last, vol, turnover, tickdeals,
       bidprice1, bidvolume1, askprice1, askvol1 FROM records"""

DEPTH_VIEW_SELECT_SQL = f"""WITH {_DEPTH}
SELECT msg_id, rec_no, symbol, ts AS timestamp, last FROM records"""

DEPTH_TABLE_JOB_SQL = f"""WITH {_DEPTH}
SELECT DISTINCT symbol FROM records WHERE symbol = 'QRT'"""

DISTINCT_SYMBOLS_SQL = f"""WITH {_DEPTH}
SELECT symbol, count(*) AS n_records FROM records WHERE symbol IN ('QRT', 'VKM') GROUP BY symbol"""

DEPTH_BARS_SQL = f"""WITH {_DEPTH},
timed AS (
  SELECT *, try_strptime(ts || '+0000', '%Y%m%d%H%M%S%z') AS t FROM records
  WHERE regexp_full_match(ts, '[0-9]{{14}}') AND last > 0 AND NOT isnan(last))
SELECT symbol, {_start('t', 60)} AS window_start, count(*) AS n, max(last) AS high,
       min(last) AS low, arg_max(last, (epoch_us(broker_time), msg_id, rec_no)) AS close
FROM timed WHERE t IS NOT NULL GROUP BY ALL"""

QUOTE_BOOK_JOB_SQL = f"""WITH {_PARSED}, {_DEPTH},
matched AS (
  SELECT c.seq, r.msg_id, r.rec_no, r.broker_time AS book_time, r.bidprice1, r.bidvolume1, r.askprice1, r.askvol1,
         row_number() OVER (PARTITION BY c.seq ORDER BY r.broker_time DESC, r.msg_id DESC, r.rec_no DESC) AS age
  FROM clean c JOIN records r ON trim(r.symbol, ' ') = trim(c.symbol, ' ') AND r.broker_time <= c.broker_time)
SELECT c.seq, c.symbol, c.last_price, c.bid1, c.ask1, m.msg_id, m.rec_no, m.book_time, m.bidprice1, m.bidvolume1,
       m.askprice1, m.askvol1
FROM clean c LEFT JOIN matched m ON m.seq = c.seq AND m.age = 1"""

# --- words and text --------------------------------------------------------------

GROUPED_SUM_SQL = "SELECT word, sum(frequency)::BIGINT AS frequency FROM word_counts GROUP BY word"

GROUPED_SUM_HAVING_SQL = """
SELECT word, sum(frequency)::BIGINT AS frequency FROM word_counts GROUP BY word
HAVING sum(frequency) = 3"""

WORD_COUNT_SQL_JOB_SQL = GROUPED_SUM_SQL


def _java_split(expr: str, sep: str) -> str:
    pattern = "".join("\\" + c if c in "\\.[]{}()*+?^$|/" else c for c in sep)
    return (f"CASE WHEN {expr} = '' THEN [''] "
            f"WHEN regexp_replace({expr}, '({pattern})+$', '') = '' THEN []::VARCHAR[] "
            f"ELSE string_split(regexp_replace({expr}, '({pattern})+$', ''), '{sep}') END")


TOKENIZE_SQL = f"""
WITH toks AS (
  SELECT line_id, flatten(list_transform({_java_split('value', ' ')},
                                         lambda p: {_java_split('p', ',')})) AS t
  FROM text_lines)
SELECT line_id, unnest(generate_series(1, len(t)))::INTEGER AS token_no, unnest(t) AS token
FROM toks"""

_PAIRS = f"""
pieces AS (SELECT line_id, {_java_split('value', ',')} AS t FROM text_lines),
pairs AS (
  SELECT line_id, unnest(generate_series(1, len(t)))::INTEGER AS token_no, unnest(t) AS token,
         1 AS one
  FROM pieces)
"""

TOKEN_PAIRS_SQL = f"WITH {_PAIRS} SELECT line_id, token_no, token, one FROM pairs"

DAY_PAIRS_SQL = f"""
WITH pieces AS (SELECT line_id, {_java_split('value', '/n')} AS t FROM text_lines)
SELECT line_id, unnest(generate_series(1, len(t)))::INTEGER AS piece_no, unnest(t) AS piece,
       1 AS one
FROM pieces"""

TOKEN_FREQUENCY_SQL = f"""WITH {_PAIRS}
SELECT token, sum(one)::BIGINT AS frequency, count(DISTINCT line_id) AS n_lines
FROM pairs GROUP BY token"""

CSV_SINK_SQL = f"WITH {_PAIRS} SELECT token || ',1' AS line FROM pairs"

TEXT_EXPORT_JOB_SQL = CSV_SINK_SQL

LABEL_LINES_SQL = "SELECT line_id, 'KD Index: ' || value AS value FROM text_lines"

TEXT_SCAN_SQL = "SELECT value FROM text_lines"

JDBC_SINK_SQL = "SELECT value AS name FROM text_lines"

_DIGITS_FROM = _OTHER_DIGITS.replace("'", "''")

CAST_LINES_SQL = f"""
WITH ascii AS (
  SELECT line_id, value, translate(value, '{_DIGITS_FROM}', '{_OTHER_DIGIT_VALUES}') AS v
  FROM text_lines),
n AS (
  SELECT line_id,
         CASE WHEN regexp_full_match(v, '[+-]?[0-9]+') AND length(v) = length(value)
              THEN TRY_CAST(v AS INTEGER) END AS number
  FROM ascii)
SELECT line_id, number, number IS NOT NULL AS ok FROM n"""


def oracle_queries() -> dict[str, str]:
    """Query name to oracle statement."""
    return {
        "parse_ticks": PARSE_TICKS_SQL,
        "drop_malformed": DROP_MALFORMED_SQL,
        "session_filter": SESSION_FILTER_SQL,
        "positive_quote_filter": POSITIVE_QUOTE_FILTER_SQL,
        "symbol_filter": SYMBOL_FILTER_SQL,
        "dedup_redelivered": DEDUP_REDELIVERED_SQL,
        "time_bars": TIME_BARS_SQL,
        "count_bars": COUNT_BARS_SQL,
        "window_count": WINDOW_COUNT_SQL,
        "window_snapshot": WINDOW_SNAPSHOT_SQL,
        "window_min": WINDOW_MIN_SQL,
        "count_window_max": COUNT_WINDOW_MAX_SQL,
        "global_sliding_sum": GLOBAL_SLIDING_SUM_SQL,
        "sliding_bars": SLIDING_BARS_SQL,
        "bar_rsv": BAR_RSV_SQL,
        "kd_smooth": KD_SMOOTH_SQL,
        "kd_tumbling_batch": KD_TUMBLING_BATCH_SQL,
        "kd_tumbling_window_low": KD_TUMBLING_WINDOW_LOW_SQL,
        "kd_alert_job": KD_ALERT_JOB_SQL,
        "kd_backtest_job": KD_BACKTEST_JOB_SQL,
        "kd_breadth_job": KD_BREADTH_JOB_SQL,
        "quote_book_job": QUOTE_BOOK_JOB_SQL,
        "feed_quality_job": FEED_QUALITY_JOB_SQL,
        "kd_restatement_job": KD_RESTATEMENT_JOB_SQL,
        "lateness_tuning_job": LATENESS_TUNING_JOB_SQL,
        "kd_store_audit_job": KD_STORE_AUDIT_JOB_SQL,
        "kd_state_restore_job": KD_STATE_RESTORE_JOB_SQL,
        "feed_outage_job": FEED_OUTAGE_JOB_SQL,
        "kd_sliding_batch": KD_SLIDING_BATCH_SQL,
        "kd_mid_time": KD_MID_TIME_SQL,
        "kd_mid_count": KD_MID_COUNT_SQL,
        "result_row_id": RESULT_ROW_ID_SQL,
        "salted_row_key": SALTED_ROW_KEY_SQL,
        "stream_count_bars": STREAM_COUNT_BARS_SQL,
        "payload_watermark": PAYLOAD_WATERMARK_SQL,
        "broker_watermark": BROKER_WATERMARK_SQL,
        "allowed_lateness": ALLOWED_LATENESS_SQL,
        "late_ticks": LATE_TICKS_SQL,
        "late_tick_stream": LATE_TICKS_SQL,
        "stream_tumbling_bars": STREAM_TUMBLING_BARS_SQL,
        "stream_kd_state": STREAM_KD_STATE_SQL,
        "checkpoint_resume": CHECKPOINT_RESUME_SQL,
        "stream_sliding_bars": STREAM_SLIDING_BARS_SQL,
        "kd_sliding_job": KD_SLIDING_JOB_SQL,
        "quote_relay_job": QUOTE_RELAY_JOB_SQL,
        "parse_depth": PARSE_DEPTH_SQL,
        "depth_view_select": DEPTH_VIEW_SELECT_SQL,
        "depth_table_job": DEPTH_TABLE_JOB_SQL,
        "distinct_symbols": DISTINCT_SYMBOLS_SQL,
        "depth_bars": DEPTH_BARS_SQL,
        "grouped_sum": GROUPED_SUM_SQL,
        "grouped_sum_having": GROUPED_SUM_HAVING_SQL,
        "word_count_sql_job": WORD_COUNT_SQL_JOB_SQL,
        "tokenize": TOKENIZE_SQL,
        "token_pairs": TOKEN_PAIRS_SQL,
        "day_pairs": DAY_PAIRS_SQL,
        "token_frequency": TOKEN_FREQUENCY_SQL,
        "label_lines": LABEL_LINES_SQL,
        "text_scan": TEXT_SCAN_SQL,
        "cast_lines": CAST_LINES_SQL,
    }
