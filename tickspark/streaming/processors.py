"""Stateful processors for the streaming KD jobs.

Both run under ``groupBy("symbol").transformWithStateInPandas``: Spark routes
each symbol's rows of a micro-batch to one call, and keeps the per-symbol state
in the checkpointed state store, so a restarted query continues exactly where
it stopped. Only closed bars (or one micro-batch of one symbol's ticks) enter
Python, never the whole history.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql.streaming import StatefulProcessor, StatefulProcessorHandle

from tickspark.functions.kd import NEW_WEIGHT, PREV_WEIGHT, SEED

# The processors travel with the query by value, so streaming workers run them
# whether or not this package is installed where they start.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

KD_STATE_SCHEMA = "k DOUBLE, d DOUBLE"

KD_OUTPUT_SCHEMA = ("symbol STRING, window_start TIMESTAMP, window_end TIMESTAMP, "
                    "trade_date STRING, first_time STRING, n_ticks BIGINT, high DOUBLE, "
                    "low DOUBLE, close DOUBLE, rsv DOUBLE, k DOUBLE, d DOUBLE")

#: What orders ticks by their arrival.
ARRIVAL = ["arrived", "kafka_partition", "seq"]

COUNT_STATE_SCHEMA = ("next_bar BIGINT, last_arrived BIGINT, last_partition INT, last_seq BIGINT, n BIGINT, first_seq BIGINT, "
                      "first_time TIMESTAMP, high DOUBLE, low DOUBLE, close DOUBLE, "
                      "k DOUBLE, d DOUBLE")

COUNT_OUTPUT_SCHEMA = ("symbol STRING, bar_no BIGINT, first_seq BIGINT, last_seq BIGINT, "
                       "first_event_time TIMESTAMP, high DOUBLE, low DOUBLE, close DOUBLE, "
                       "rsv DOUBLE, k DOUBLE, d DOUBLE")


def _rsv(close: float, high: float, low: float) -> float:
    span = high - low
    return 50.0 if span == 0 else (close - low) / span * 100.0


class KDStateProcessor(StatefulProcessor):
    """Carries K and D per symbol from one closed bar to the next.

    Input rows are final bars (any order, any number per batch); they are
    sorted by ``window_end`` and folded from the stored (K, D), which starts at
    (50, 50), or at a given initial state, and never expires.
    """

    def __init__(self, prev_weight: float = PREV_WEIGHT, new_weight: float = NEW_WEIGHT,
                 seed: float = SEED) -> None:
        self.prev_weight, self.new_weight, self.seed = prev_weight, new_weight, seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("kd", KD_STATE_SCHEMA)

    def handleInitialState(self, key, initialState: pd.DataFrame, timerValues) -> None:
        self.state.update((float(initialState["k"].iloc[0]), float(initialState["d"].iloc[0])))

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues) -> Iterator[pd.DataFrame]:
        bars = pd.concat(list(rows), ignore_index=True).sort_values("window_end",
                                                                    kind="stable")
        k, d = self.state.get() if self.state.exists() else (self.seed, self.seed)
        ks, ds, rsvs = [], [], []
        for close, high, low in zip(bars["close"], bars["high"], bars["low"]):
            r = _rsv(close, high, low)
            k = self.prev_weight * k + self.new_weight * r
            d = self.prev_weight * d + self.new_weight * k
            rsvs.append(r)
            ks.append(k)
            ds.append(d)
        self.state.update((k, d))
        columns = [f.split()[0] for f in KD_OUTPUT_SCHEMA.split(", ")]
        # Bars may come without their number of ticks.
        yield bars.assign(rsv=rsvs, k=ks, d=ds).filter(items=columns)

    def close(self) -> None:
        pass


class CountBarProcessor(StatefulProcessor):
    """Closes a bar on every ``n``-th tick of a symbol and smooths K and D.

    State per symbol: the open partial run (count, first tick, high, low,
    close), the next bar number, the place of the last tick taken and (K, D).
    Ticks are taken in order of arrival: broker time, source partition, offset.
    One that is not after the last one taken was read twice and is skipped. A
    partial run stays in state until it completes.
    """

    def __init__(self, n: int = 12, low_mode: str = "zero", prev_weight: float = PREV_WEIGHT,
                 new_weight: float = NEW_WEIGHT, seed: float = SEED) -> None:
        self.n, self.low_mode = n, low_mode
        self.prev_weight, self.new_weight, self.seed = prev_weight, new_weight, seed

    def init(self, handle: StatefulProcessorHandle) -> None:
        self.state = handle.getValueState("run", COUNT_STATE_SCHEMA)

    def handleInputRows(self, key, rows: Iterator[pd.DataFrame],
                        timerValues) -> Iterator[pd.DataFrame]:
        ticks = pd.concat(list(rows), ignore_index=True)
        ticks = ticks.drop_duplicates(ARRIVAL).sort_values(ARRIVAL, kind="stable")
        if self.state.exists():
            (next_bar, *last, n, first_seq, first_time, high, low, close,
             k, d) = self.state.get()
        else:
            next_bar, last, n = 1, None, 0
            first_seq = first_time = high = low = close = None
            k = d = self.seed
        if last is not None:
            at, partition, seq = (ticks[name] for name in ARRIVAL)
            ticks = ticks[(at > last[0]) | (at == last[0]) & (
                (partition > last[1]) | (partition == last[1]) & (seq > last[2]))]
        if ticks.empty:
            return
        seqs = ticks["seq"].to_numpy()
        prices = ticks["last_price"].to_numpy(dtype="float64")
        times = [t.to_pydatetime() for t in ticks["event_time"]]
        # Position of every tick in its symbol's run sequence, continuing the
        # partial run kept in state; runs start where the position is a multiple of n.
        pos = n + np.arange(len(seqs))
        starts = np.flatnonzero((pos % self.n == 0) | (np.arange(len(seqs)) == 0))
        highs = np.maximum.reduceat(prices, starts)
        lows = np.minimum.reduceat(prices, starts)
        ends = np.append(starts[1:], len(seqs)) - 1
        out = []
        for i, (s0, e0) in enumerate(zip(starts, ends)):
            continues = i == 0 and n > 0
            bar_first_seq = first_seq if continues else int(seqs[s0])
            bar_first_time = first_time if continues else times[s0]
            bar_high = max(high, highs[i]) if continues else float(highs[i])
            bar_low_seen = min(low, lows[i]) if continues else float(lows[i])
            size = (n if continues else 0) + int(e0 - s0 + 1)
            if size < self.n:
                n, first_seq, first_time = size, bar_first_seq, bar_first_time
                high, low, close = bar_high, bar_low_seen, float(prices[e0])
                break
            used_low = 0.0 if self.low_mode == "zero" else bar_low_seen
            r = _rsv(float(prices[e0]), bar_high, used_low)
            k = self.prev_weight * k + self.new_weight * r
            d = self.prev_weight * d + self.new_weight * k
            out.append((key[0], next_bar, bar_first_seq, int(seqs[e0]), bar_first_time, bar_high,
                        used_low, float(prices[e0]), r, k, d))
            next_bar, n = next_bar + 1, 0
            first_seq = first_time = high = low = close = None
        last = [int(ticks[name].iloc[-1]) for name in ARRIVAL]
        self.state.update((next_bar, *last, n, first_seq, first_time, high, low, close,
                           k, d))
        if out:
            columns = ["symbol", "bar_no", "first_seq", "last_seq", "first_event_time", "high",
                       "low", "close", "rsv", "k", "d"]
            yield pd.DataFrame(out, columns=columns)

    def close(self) -> None:
        pass
