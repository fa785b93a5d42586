"""Command line: run a job over a folder of quote tables.

    python -m tickspark list
    python -m tickspark run QUERY --tables DIR [--out DIR] [--show N]
    python -m tickspark backfill --tables DIR --out DIR
    python -m tickspark quarantine --tables DIR --out DIR [--strict]

``run`` writes the job's result as Parquet to ``--out`` (or shows rows).
The session comes from ``spark-submit`` settings when present; otherwise a
local one is started.
"""

from __future__ import annotations

import argparse

from pyspark import SparkConf
from pyspark.sql import SparkSession

from tickspark.plans import checks, jobs, quotes, storage, tables
from tickspark.session import ship_package

JOBS = {
    name: getattr(module, name)
    for module, names in (
        (quotes, ("parse_ticks", "drop_malformed", "session_filter", "positive_quote_filter",
                  "symbol_filter", "dedup_redelivered", "clean_ticks", "time_bars", "count_bars",
                  "window_count", "window_snapshot", "window_min", "count_window_max",
                  "global_sliding_sum", "sliding_bars", "bar_rsv", "kd_smooth",
                  "kd_tumbling_batch", "kd_tumbling_window_low", "kd_sliding_batch",
                  "kd_mid_time", "kd_mid_count", "encode_results", "result_row_id",
                  "salted_row_key")),
        (jobs, ("payload_watermark", "broker_watermark", "allowed_lateness", "late_ticks",
                "stream_tumbling_bars", "stream_sliding_bars", "stream_count_bars",
                "stream_kd_state", "kd_tumbling_job", "kd_with_id_job", "kd_sliding_job",
                "kd_count_job", "kd_consumer_job", "quote_relay_job")),
        (checks, ("feed_quality_job", "kd_restatement_job", "lateness_tuning_job", "kd_store_audit_job")),
        (storage, ("clean_ticks_job", "kd_to_cell_table_job", "kafka_sink",
                   "kafka_sink_timestamped", "kafka_start_position", "cell_table_merge",
                   "cell_table_scan", "cell_table_truncate", "jdbc_sink", "csv_sink",
                   "text_export_job", "time_bucketed_sink")),
        (tables, ("parse_depth", "depth_view_select", "depth_table_job", "distinct_symbols",
                  "depth_bars", "grouped_sum", "grouped_sum_having", "word_count_sql_job",
                  "tokenize", "token_pairs", "day_pairs", "token_frequency", "cast_lines",
                  "label_lines")),
    )
    for name in names
}


def main(argv: list[str] | None = None) -> None:
    """Parse the command line and run the chosen command."""
    parser = argparse.ArgumentParser(prog="tickspark")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list")
    run = sub.add_parser("run")
    run.add_argument("query", choices=sorted(JOBS))
    run.add_argument("--tables", required=True)
    run.add_argument("--out")
    run.add_argument("--show", type=int, default=20)
    for name in ("backfill", "quarantine"):
        cmd = sub.add_parser(name)
        cmd.add_argument("--tables", required=True)
        cmd.add_argument("--out", required=True)
        if name == "quarantine":
            cmd.add_argument("--strict", action="store_true")
    args = parser.parse_args(argv)

    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return
    submitted = SparkConf()
    builder = SparkSession.builder.appName(f"tickspark-{args.command}")
    if not submitted.contains("spark.master"):
        builder = builder.master("local[*]")
    # No web UI unless the submitter asked for one.
    builder = builder.config("spark.ui.enabled", submitted.get("spark.ui.enabled", "false"))
    spark = builder.getOrCreate()
    ship_package(spark)
    if args.command == "run":
        result = JOBS[args.query](spark, args.tables)
        if args.out:
            result.write.mode("errorifexists").parquet(args.out)
        else:
            result.show(args.show, truncate=False)
    elif args.command == "backfill":
        quotes.write_kd_table(spark, args.tables, args.out)
    else:
        quotes.write_quarantine(spark, args.tables, args.out, strict=args.strict)


if __name__ == "__main__":
    main()
