"""Every job against its SQL statement, on the small and the odd tables."""

import os

import pytest

from tests.compare import diff, duck
from tickspark.plans import jobs, tables
from tickspark.plans.oracles import oracle_queries

ORACLES = oracle_queries()


def test_kd_count_lines(spark, odd_dir):
    tables_dir = odd_dir
    from tickspark.plans.oracles import KD_COUNT_JOB_KD_SQL
    got = jobs.kd_count_job(spark, tables_dir)
    rows, mismatches, a, b = diff(got.drop("line"), duck(tables_dir), KD_COUNT_JOB_KD_SQL)
    assert mismatches == 0, (a, b)
    for r in got.limit(20).collect():
        assert r.line == f"{r.first_date},{r.symbol},{r.first_time},{r.k!r},{r.d!r}"


def test_flagship_lines(spark, odd_dir):
    tables_dir = odd_dir
    got = jobs.kd_tumbling_job(spark, tables_dir)
    rows, mismatches, a, b = diff(got.select("symbol", "window_end", "trade_date", "k", "d"),
                                  duck(tables_dir), ORACLES["checkpoint_resume"])
    assert mismatches == 0, (a, b)
    for r in got.limit(20).collect():
        assert r.line == f"{r.trade_date},{r.symbol},{r.window_end_time},{r.k!r},{r.d!r}"
    ids = jobs.kd_with_id_job(spark, tables_dir).limit(20).collect()
    for r in ids:
        assert r.line.startswith(r.row_id + ",") and r.row_id.endswith(r.symbol[::-1])
    labelled = jobs.kd_consumer_job(spark, tables_dir).limit(5).collect()
    assert all(r.value.startswith("KD Index: ") for r in labelled)
