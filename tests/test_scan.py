"""The distributed ordered scans against a plain sequential computation."""

import random

import pytest

from tickspark.functions.scan import SeqBounds, rank_within, running_max_before, seq_bounds


def _rows(seed: int, n: int = 400):
    """Made-up (seq, symbol, value) rows."""
    rng = random.Random(seed)
    rows = []
    seqs = rng.sample(range(10_000), n)
    for seq in seqs:
        # One hot symbol holds most rows; values may be null.
        symbol = "HOT" if rng.random() < 0.6 else rng.choice(["A", "B", "C", " A"])
        value = None if rng.random() < 0.05 else rng.randint(0, 1000)
        rows.append((seq, symbol, value))
    # Repeated deliveries: identical copies of some rows.
    rows += rng.sample(rows, 40)
    rng.shuffle(rows)
    return rows


@pytest.mark.parametrize("seed,rows_per_bucket", [(1, 7), (2, 50), (3, 1_000_000)])
def test_running_max_before(spark, seed, rows_per_bucket):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq BIGINT, symbol STRING, v INT").repartition(5)
    got = {r.seq: r.best for r in
           running_max_before(df, "v", "best", seq_bounds(df), rows_per_bucket=rows_per_bucket)
           .collect()}
    expected, best = {}, None
    for seq, _, v in sorted(set(rows)):
        expected[seq] = best
        if v is not None:
            best = v if best is None else max(best, v)
    assert got == expected


@pytest.mark.parametrize("seed,rows_per_bucket", [(4, 5), (5, 64)])
def test_rank_within(spark, seed, rows_per_bucket):
    rows = _rows(seed)
    df = spark.createDataFrame(rows, "seq BIGINT, symbol STRING, v INT").repartition(3)
    got = {r.seq: r.n for r in
           rank_within(df, ["symbol"], "n", seq_bounds(df), rows_per_bucket=rows_per_bucket)
           .collect()}
    expected, counts = {}, {}
    for seq, symbol, _ in sorted(set(rows)):
        counts[symbol] = counts.get(symbol, 0) + 1
        expected[seq] = counts[symbol]
    assert got == expected


def test_bucket_count_is_capped():
    bounds = SeqBounds(0, 10**18, 10**13)
    assert bounds.n_buckets() <= (1 << 20)
    assert bounds.bucket_width() * bounds.n_buckets() > bounds.hi - bounds.lo
