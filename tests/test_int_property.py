"""32-bit integer lines against a direct statement of the rule."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickspark.functions.text import parse_int32


def reference(text: str):
    body = text[1:] if text[:1] in "+-" else text
    if not body or not all(ch.isdecimal() and ord(ch) < 0x10000 for ch in body):
        return None
    value = int(text[0] + "".join(str(int(ch)) for ch in body) if text[:1] in "+-"
                else "".join(str(int(ch)) for ch in body))
    return value if -2**31 <= value < 2**31 else None


# Made-up lines: ASCII, Arabic-Indic and Devanagari digits, signs, spaces and junk.
lines = st.lists(st.text(alphabet="0123456789+- x.e٣٤०९", max_size=12), min_size=1, max_size=30)


@settings(max_examples=5, deadline=None)
@given(lines)
def test_parse_int32_matches_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    for row in df.select("i", parse_int32(F.col("v")).alias("n")).collect():
        assert row.n == reference(values[row.i]), values[row.i]


def test_range_edges(spark):
    values = ["2147483647", "2147483648", "-2147483648", "-2147483649", "+0", "٢١٤٧٤٨٣٦٤٧"]
    df = spark.createDataFrame([(v,) for v in values], "v STRING")
    assert [r.n for r in df.select(parse_int32(F.col("v")).alias("n")).collect()] == [
        2147483647, None, -2147483648, None, 0, 2147483647]
