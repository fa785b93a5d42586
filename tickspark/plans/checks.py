"""Jobs that check the quote feed and the published KD results, and resume from these.

Every function takes ``(spark, tables_dir)`` and returns a DataFrame.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from tickspark.functions.scan import written
from tickspark.operators import checks as C
from tickspark.plans.jobs import CELL_FAMILY, CELL_QUALIFIER, kd_tumbling_job
from tickspark.session import new_work_path, ship_package, state_partitions
from tickspark.sinks.cells import latest_cells
from tickspark.sources.kafka import QUOTE_RECORD_SCHEMA
from tickspark.sources.tables import kd_cells, quote_bounds, quote_feed, stream_table
from tickspark.streaming.pipeline import end_kd_pipeline, start_kd_pipeline

LATENESS_CHOICES = (0, 3, 10, 30, 60, 120, 300)
RESUMED_AT = dt.datetime(2025, 6, 5, tzinfo=dt.timezone.utc)


def feed_quality_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily account per source partition of what became of every quote record."""
    return C.feed_quality(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def kd_restatement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Published one-minute KD results that late ticks would have changed, with corrected values."""
    return C.restated_kd(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir))


def lateness_tuning_job(spark: SparkSession, tables_dir: str,
                        choices: tuple[int, ...] = LATENESS_CHOICES) -> DataFrame:
    """Ticks and bars lost, and time waited for results, for each allowed lateness."""
    return C.lateness_costs(quote_feed(spark, tables_dir), quote_bounds(spark, tables_dir), choices)


def feed_outage_job(spark: SparkSession, tables_dir: str, shortest: int = 60) -> DataFrame:
    """Stretches of each session in which a source partition was silent while others delivered."""
    return C.feed_outages(quote_feed(spark, tables_dir), shortest)


def stored_kd(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The newest version of each stored KD cell, with what it says."""
    return C.read_kd_cells(latest_cells(kd_cells(spark, tables_dir)).where(
        f"family = '{CELL_FAMILY}' and qualifier = '{CELL_QUALIFIER}'"))


def kd_state_restore_job(spark: SparkSession, tables_dir: str, resumed_at: dt.datetime = RESUMED_AT) -> DataFrame:
    """Resume the live one-minute KD without its checkpoint: K and D begin with the results stored by ``resumed_at``.

    The quote feed runs through the live pipeline, which keeps a new checkpoint
    from then on. Returns its results from ``resumed_at`` on: symbol, window_end,
    rsv, k, d and state_from, the window end of the stored result that the
    symbol began with (null: it began with 50).
    """
    ship_package(spark)
    work_dir = new_work_path(spark, "kd-restored")
    start = written(C.last_stored_kd(stored_kd(spark, tables_dir).where("readable"), resumed_at))
    with state_partitions(spark):
        feed = stream_table(spark, tables_dir, "quote_feed", QUOTE_RECORD_SCHEMA)
        start_kd_pipeline(spark, feed, work_dir, start=start, since=resumed_at).await_termination()
        end_kd_pipeline(spark, work_dir, start=start, since=resumed_at)
    results = spark.read.parquet(f"{work_dir}/results")
    return results.join(start.select("symbol", "state_from"), "symbol", "left").select(
        "symbol", "window_end", "rsv", "k", "d", "state_from")


def kd_store_audit_job(spark: SparkSession, tables_dir: str, unreadable_path: str | None = None) -> DataFrame:
    """The stored KD cells against results recomputed from the feed.

    Cells whose value can't be read are written to ``unreadable_path``, a new
    folder (by default one in the shared folder), and left out of the comparison.
    """
    cells = stored_kd(spark, tables_dir)
    cells.where("not readable").select("row_key", "family", "qualifier", "value", "batch_id").write.parquet(
        unreadable_path or new_work_path(spark, "unreadable-cells"))
    return C.audit_stored_kd(cells.where("readable"), kd_tumbling_job(spark, tables_dir))
