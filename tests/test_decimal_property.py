"""Decimal fields against a direct statement of the rule."""

import math
import re

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickspark.functions.text import decimal_or_null

RULE = re.compile(r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?")


def reference(text: str):
    if text == "NaN":
        return math.nan
    return float(text) if RULE.fullmatch(text) else None


# Made-up price fields: digits, signs, points, exponents, NaN/Infinity pieces, spaces.
fields = st.lists(st.text(alphabet="0123456789+-.eE NaIfity", max_size=10), min_size=1,
                  max_size=30)


@settings(max_examples=5, deadline=None)
@given(fields)
def test_decimal_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    for row in df.select("i", decimal_or_null(F.col("v")).alias("x")).collect():
        want = reference(values[row.i])
        if want is None or row.x is None:
            assert row.x is want, values[row.i]
        elif math.isnan(want):
            assert math.isnan(row.x)
        else:
            assert row.x == want, values[row.i]


def test_examples(spark):
    values = ["10.00", "-1.00", "5.", ".5", "1e3", "NaN", "nan", "Infinity", " 1", "1.5d",
              "0x1F", ""]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    got = [r.x for r in df.select(decimal_or_null(F.col("v")).alias("x")).collect()]
    assert got[:5] == [10.0, -1.0, 5.0, 0.5, 1000.0]
    assert math.isnan(got[5])
    assert got[6:] == [None] * 6
