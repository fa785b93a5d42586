"""The KD indicator as column expressions.

For a symbol's bars ``i = 1, 2, ...`` in time order::

    RSV[i] = (close[i] - low[i]) / (high[i] - low[i]) * 100
    K[i]   = (2/3) * K[i-1] + (1/3) * RSV[i]        K[0] = 50
    D[i]   = (2/3) * D[i-1] + (1/3) * K[i]          D[0] = 50

No built-in aggregate carries a value from one row to the next, so the
recurrence runs as one sequential pass per task over rows sorted by symbol and
time (see :func:`with_kd`), in exactly the operation order above.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

# Smoothing weights and seed of the indicator: K and D keep two thirds of their
# previous value and take one third of the new input, starting from 50.
PREV_WEIGHT = 2.0 / 3.0
NEW_WEIGHT = 1.0 / 3.0
SEED = 50.0

LOW_MODES = ("zero", "window")


def rsv(close: Column, high: Column, low: Column) -> Column:
    """Raw stochastic value; a flat bar (``high == low``) gives 50."""
    return F.coalesce(F.try_divide(close - low, high - low) * F.lit(100.0), F.lit(50.0))


def bar_low(min_price: Column, low_mode: str) -> Column:
    """The low a bar uses: 0 in mode ``zero``, the true minimum in ``window``."""
    if low_mode not in LOW_MODES:
        raise ValueError(f"low_mode must be one of {LOW_MODES}, got {low_mode!r}")
    return F.lit(0.0) if low_mode == "zero" else min_price


def stateless_kd(rsv_col: Column, prev_weight: float = PREV_WEIGHT,
                 new_weight: float = NEW_WEIGHT, seed: float = SEED) -> tuple[Column, Column]:
    """One step of the recurrence from the seed, for windows that keep no state."""
    k = F.lit(prev_weight) * F.lit(seed) + F.lit(new_weight) * rsv_col
    d = F.lit(prev_weight) * F.lit(seed) + F.lit(new_weight) * k
    return k, d


def with_kd(df: DataFrame, partition_cols: list[str], order_col: str, rsv_col: str = "rsv",
            prev_weight: float = PREV_WEIGHT, new_weight: float = NEW_WEIGHT,
            seed: float = SEED) -> DataFrame:
    """Add ``k`` and ``d`` along each partition's rows ordered by ``order_col``.

    Rows are shuffled by ``partition_cols`` and sorted within each task, then
    one Arrow-batched pass folds the recurrence in exactly the sequential
    order, carrying (K, D) from batch to batch. No series is ever gathered
    whole: memory per task is one Arrow batch, whatever a symbol's length.
    """
    schema = StructType(df.schema.fields + [StructField("k", DoubleType()),
                                            StructField("d", DoubleType())])
    keys = list(partition_cols)
    ordered = df.repartition(*keys).sortWithinPartitions(*keys, order_col)

    def fold(batches):
        last, k, d = None, seed, seed
        for frame in batches:
            key_rows = list(zip(*[frame[c].tolist() for c in keys]))
            ks, ds = [], []
            for key, r in zip(key_rows, frame[rsv_col].tolist()):
                if key != last:
                    last, k, d = key, seed, seed
                k = prev_weight * k + new_weight * r
                d = prev_weight * d + new_weight * k
                ks.append(k)
                ds.append(d)
            yield frame.assign(k=ks, d=ds)

    return ordered.mapInPandas(fold, schema)


# After this many steps nothing is left of the values that K and D began with:
# two thirds to the power of 300 is below 1e-52, and equal inputs have long
# since rounded to equal values.
WARM_UP = 300
BLOCK = 100_000


def with_kd_in_blocks(df: DataFrame, partition_cols: list[str], position_col: str, rsv_col: str = "rsv",
                      block: int = BLOCK) -> DataFrame:
    """As :func:`with_kd`, for long series whose rows are numbered 1, 2, ... by ``position_col``.

    A series is cut into blocks of ``block`` rows that separate tasks can take.
    The last ``WARM_UP`` rows before a block are folded ahead of it, once more,
    so that K and D enter it with the values they have in the whole series.
    """
    if block < WARM_UP:
        raise ValueError(f"a block takes at least {WARM_UP} rows")
    at = F.col(position_col) - 1
    own = F.floor(at / block).cast("long")
    ends = at % block >= block - WARM_UP
    rows = df.withColumn("_block", F.explode(F.when(ends, F.array(own, own + 1)).otherwise(F.array(own))))
    folded = with_kd(rows, [*partition_cols, "_block"], position_col, rsv_col)
    return folded.where(F.col("_block") == own).drop("_block")
