"""Time formatting against Python's UTC calendar, whatever the session zone."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tickspark.functions.time import (parse_compact_utc, utc_date_text, utc_minute_bucket,
                                      utc_time_text)

# Made-up instants from 1950 to 2100, whole seconds.
seconds = st.lists(st.integers(min_value=-631152000, max_value=4102444800), min_size=1,
                   max_size=30)


@settings(max_examples=5, deadline=None)
@given(seconds)
def test_formatting_matches_utc_calendar(spark, values):
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "i INT, s BIGINT")
        ts = F.timestamp_seconds("s")
        rows = df.select("i", utc_date_text(ts).alias("d"), utc_time_text(ts).alias("t"),
                         utc_minute_bucket(ts).alias("b"),
                         F.unix_seconds(parse_compact_utc(F.concat(utc_date_text(ts),
                                                                   utc_time_text(ts))))
                         .alias("back")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    for row in rows:
        when = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(
            seconds=values[row.i])
        assert row.d == when.strftime("%Y%m%d")
        assert row.t == when.strftime("%H%M%S")
        assert row.b == when.strftime("%Y-%m-%d--%H%M")
        assert row.back == values[row.i]
