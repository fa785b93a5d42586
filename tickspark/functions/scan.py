"""Ordered scans over arrival order (``seq``) that stay distributed.

A running value along ``seq`` - the greatest event time seen so far, or a
tick's position within its symbol - is computed in two levels:

1. ``seq`` is cut into equal-width ranges (buckets). Rows are shuffled once by
   bucket (plus any key), deduplicated on ``seq`` in the same stage, scanned
   with a window inside each bucket, and written once.
2. One summary row per bucket (and key), read from that copy, is scanned in
   bucket order and joined back as the starting value of each bucket.

So the source is read, parsed and shuffled once. The copy lies in the shared
folder, where it outlives a lost executor.

No task ever sees more than one bucket of one key, so a symbol holding a third
of all rows is spread over as many tasks as it has buckets. The bucket width
comes from the ``seq`` bounds and row count, read from the narrowest column
of the source table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tickspark.session import new_work_path

# Aim for about this many rows in one bucket; the bucket count is capped so the
# per-bucket summary table stays small enough to broadcast, and has a floor so
# a small feed still spreads over every task.
ROWS_PER_BUCKET = 1_000_000
MIN_BUCKETS = 256
MAX_BUCKETS = 1 << 20
# Numbering within keys keeps one summary row per key and range, so it uses
# larger ranges: the summary stays near (keys x ranges) small, and a key with a
# third of all rows still sorts only a third of one range in a task.
KEYED_ROWS_PER_BUCKET = 10_000_000


@dataclass(frozen=True)
class SeqBounds:
    """Smallest and largest ``seq`` and the row count of a feed."""

    lo: int
    hi: int
    rows: int

    def bucket_width(self, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
        wanted = -(-self.rows // rows_per_bucket)
        n_buckets = max(1, min(MAX_BUCKETS, max(wanted, min(MIN_BUCKETS, self.rows))))
        span = max(1, self.hi - self.lo + 1)
        return max(1, -(-span // n_buckets))

    def n_buckets(self, rows_per_bucket: int = ROWS_PER_BUCKET) -> int:
        width = self.bucket_width(rows_per_bucket)
        return max(1, (self.hi - self.lo) // width + 1)


def seq_bounds(df: DataFrame, col: str = "seq") -> SeqBounds:
    """Read the bounds of ``col`` with one small aggregate."""
    row = df.select(col).agg(F.min(col), F.max(col), F.count(F.lit(1))).first()
    lo, hi, rows = row[0], row[1], row[2]
    if lo is None:
        return SeqBounds(0, 0, 0)
    return SeqBounds(int(lo), int(hi), int(rows))


def bucket_of(seq: Column, bounds: SeqBounds, rows_per_bucket: int = ROWS_PER_BUCKET) -> Column:
    """Monotone bucket number of ``seq``; values outside the bounds still order correctly."""
    width = bounds.bucket_width(rows_per_bucket)
    return F.floor((seq - F.lit(bounds.lo)) / F.lit(width)).cast("long")


def dedup_in_buckets(df: DataFrame, keys: list[str], bounds: SeqBounds,
                     order_col: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET) -> DataFrame:
    """Add ``_bucket``, shuffle once by ``keys + _bucket`` and drop repeated ``order_col``.

    Repeated deliveries are identical rows, so they share keys and bucket and
    meet in the same task, where a distinct over all columns removes them
    without another shuffle; the later window and aggregate on the same
    columns reuse this partitioning.
    """
    with_bucket = df.withColumn("_bucket", bucket_of(F.col(order_col), bounds, rows_per_bucket))
    return with_bucket.repartition(*keys, "_bucket").distinct()


def written(rows: DataFrame) -> DataFrame:
    """``rows`` as read back from a fresh folder of the shared storage."""
    path = new_work_path(rows.sparkSession, "ordered-scan")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def running_max_before(df: DataFrame, value_col: str, out_col: str, bounds: SeqBounds,
                       order_col: str = "seq", rows_per_bucket: int = ROWS_PER_BUCKET,
                       hold: Callable[[DataFrame], DataFrame] = written,
                       ties: tuple[str, ...] = ()) -> DataFrame:
    """Add ``out_col`` = greatest ``value_col`` over all rows with a smaller
    ``order_col`` (null for the first row). Repeated ``order_col`` count once.

    ``hold`` keeps the scanned rows for their two uses; for small or cached
    input it may return them as they are. ``ties`` orders rows that are equal in
    ``order_col``.
    """
    rows = dedup_in_buckets(df, [], bounds, order_col, rows_per_bucket)
    inside = Window.partitionBy("_bucket").orderBy(order_col, *ties).rowsBetween(
        Window.unboundedPreceding, -1)
    rows = hold(rows.withColumn("_within", F.max(value_col).over(inside)))

    # One row per bucket: its greatest value, then the greatest of all earlier buckets.
    # The table has at most MAX_BUCKETS rows, so broadcasting it is bounded.
    per_bucket = rows.groupBy("_bucket").agg(F.max(value_col).alias("_bucket_max"))
    before = Window.orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = per_bucket.select("_bucket", F.max("_bucket_max").over(before).alias("_before"))
    return (rows.join(F.broadcast(starts), "_bucket", "left")
                .withColumn(out_col, F.greatest("_before", "_within"))
                .drop("_bucket", "_within", "_before"))


def rank_within(df: DataFrame, keys: list[str], out_col: str, bounds: SeqBounds,
                order_col: str = "seq", rows_per_bucket: int = KEYED_ROWS_PER_BUCKET,
                hold: Callable[[DataFrame], DataFrame] = written) -> DataFrame:
    """Add ``out_col`` = 1-based position of each row within ``keys`` by
    ``order_col``. Repeated ``order_col`` count once and keep one row.
    """
    rows = dedup_in_buckets(df, keys, bounds, order_col, rows_per_bucket)
    local = Window.partitionBy(*keys, "_bucket").orderBy(order_col)
    rows = hold(rows.withColumn("_local", F.row_number().over(local)))

    # Rows per key and bucket, and how many of the key's rows lie in earlier buckets.
    counts = rows.groupBy(*keys, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    offsets = counts.select(*keys, "_bucket",
                            F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    return (rows.join(offsets, [*keys, "_bucket"], "inner")
                .withColumn(out_col, (F.col("_offset") + F.col("_local")).cast("long"))
                .drop("_bucket", "_local", "_offset"))
