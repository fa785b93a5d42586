"""Compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb
import pandas as pd
from pyspark.sql import DataFrame

TABLES = ("quote_feed", "depth_feed", "kd_cells", "word_counts", "text_lines")


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{tables_dir}/{name}.parquet')")
    return con


def _cell(value, places: int):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return "NaN"
        return round(value, places)
    if isinstance(value, pd.Timestamp):
        if value.tzinfo is not None:
            value = value.tz_convert("UTC").tz_localize(None)
        return value.isoformat()
    if hasattr(value, "isoformat"):
        if getattr(value, "tzinfo", None) is not None:
            value = pd.Timestamp(value).tz_convert("UTC").tz_localize(None)
        return pd.Timestamp(value).isoformat()
    if isinstance(value, bool):
        return value
    if isinstance(value, int):
        return int(value)
    try:
        import numpy as np
        if isinstance(value, np.generic):
            return _cell(value.item(), places)
    except ImportError:
        pass
    return value


def rows_of(frame: pd.DataFrame, columns: list[str], places: int) -> Counter:
    """Rows as a multiset of normalised tuples."""
    out = Counter()
    for rec in frame[columns].itertuples(index=False, name=None):
        out[tuple(None if v is pd.NaT else _cell(v, places) for v in rec)] += 1
    return out


def spark_rows(df: DataFrame, places: int = 6) -> tuple[list[str], Counter]:
    rows = df.collect()
    columns = df.columns
    frame = pd.DataFrame([tuple(r) for r in rows], columns=columns, dtype=object)
    return columns, rows_of(frame, columns, places)


def duck_rows(con, sql: str, columns: list[str], places: int = 6) -> Counter:
    rel = con.sql(sql)
    names = rel.columns
    data = rel.fetchall()
    frame = pd.DataFrame(data, columns=names, dtype=object)
    return rows_of(frame, columns, places)


def diff(df: DataFrame, con, sql: str, places: int = 6) -> tuple[int, int, list, list]:
    """(rows, mismatches, sample only in Spark, sample only in DuckDB)."""
    columns, got = spark_rows(df, places)
    want = duck_rows(con, sql, columns, places)
    only_got = list((got - want).elements())
    only_want = list((want - got).elements())
    return sum(got.values()), len(only_got) + len(only_want), only_got[:3], only_want[:3]
