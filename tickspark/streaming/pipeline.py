"""The live flagship pipeline: quote records in, KD results out.

:func:`start_kd_pipeline` starts the lateness gate and the bars-and-K/D query
(:mod:`tickspark.streaming.gate`) under one working folder that holds both
checkpoints, the gated records, the late-tick side output and the progress log.
Restarting with the same folder resumes where the last run stopped.
:func:`end_kd_pipeline` closes what is still open once the input has ended.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tickspark.sinks.kafka import kafka_records, stream_to_kafka
from tickspark.streaming import jobs as S
from tickspark.streaming.gate import end_input, gated_stream, start_gate


@dataclass
class KDPipeline:
    """The two running queries of the live flagship and its late-tick folder."""

    gate: StreamingQuery
    results: StreamingQuery
    late_path: str

    def await_termination(self) -> None:
        self.gate.awaitTermination()
        self.results.awaitTermination()

    def stop(self) -> None:
        self.gate.stop()
        self.results.stop()


def _start_results(spark: SparkSession, work_dir: str, trigger: dict, kafka_servers: str | None = None,
                   result_topic: str = "kd-results", with_id: bool = False,
                   cell_table: str | None = None, start: DataFrame | None = None,
                   since: dt.datetime | None = None) -> StreamingQuery:
    gated, checkpoint = gated_stream(spark, f"{work_dir}/gated"), f"{work_dir}/ck-results"
    build = S.kd_with_id_stream if with_id or cell_table else S.kd_tumbling_stream
    kd = build(gated, start, since)
    if cell_table:
        return S.to_cell_table(kd, cell_table, checkpoint, trigger=trigger)
    if kafka_servers:
        return stream_to_kafka(kafka_records(kd, "line"), kafka_servers, result_topic, checkpoint, trigger)
    return S.write_batches(kd, f"{work_dir}/results", checkpoint, trigger)


def start_kd_pipeline(spark: SparkSession, records: DataFrame, work_dir: str, trigger: dict | None = None,
                      **output: object) -> KDPipeline:
    """Start the gated flagship over ``records``.

    Results go into ``<work_dir>/results`` (one partition per micro-batch), or
    as lines to ``result_topic`` of ``kafka_servers``, or as cells into the
    folder ``cell_table``. ``with_id`` adds each result's row id. ``trigger``
    applies to both queries; the default processes what is available and stops.

    Where the results' checkpoint is lost, ``start`` and ``since`` resume them
    from stored results in a new working folder: K and D begin with the values
    in ``start`` (symbol, k, d), and windows that start before ``since`` are left out.
    """
    trigger = trigger or {"availableNow": True}
    late = f"{work_dir}/late"
    gate = start_gate(records, f"{work_dir}/gated", late, f"{work_dir}/log", f"{work_dir}/ck-gate", trigger)
    if trigger.get("availableNow"):
        gate.awaitTermination()
    return KDPipeline(gate, _start_results(spark, work_dir, trigger, **output), late)


def end_kd_pipeline(spark: SparkSession, work_dir: str, **output: object) -> None:
    """Write the results of all windows still open, after the input of a stopped pipeline has ended.

    ``output`` is as for :func:`start_kd_pipeline`.
    """
    end_input(spark, f"{work_dir}/gated", f"{work_dir}/late", f"{work_dir}/log")
    _start_results(spark, work_dir, {"availableNow": True}, **output).awaitTermination()
