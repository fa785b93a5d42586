"""The split rule against a plain implementation of Java's String.split."""

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickspark.functions.text import split_pieces


def java_split(text: str, sep: str) -> list[str]:
    if text == "":
        return [""]
    pieces = text.split(sep)
    while pieces and pieces[-1] == "":
        pieces.pop()
    return pieces


texts = st.lists(st.text(alphabet="ab,/n \t", max_size=12), min_size=1, max_size=25)


@settings(max_examples=5, deadline=None)
@given(texts)
def test_split_matches_java_rule(spark, values):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, v STRING")
    got = df.select("i", split_pieces(F.col("v"), ",").alias("c"),
                    split_pieces(F.col("v"), "/n").alias("s"),
                    split_pieces(F.col("v"), " ").alias("b")).collect()
    for row in got:
        text = values[row.i]
        assert row.c == java_split(text, ",")
        assert row.s == java_split(text, "/n")
        assert row.b == java_split(text, " ")
