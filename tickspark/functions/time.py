"""Time column expressions that never depend on the session time zone.

Quote times are wall-clock times read as UTC. Parsing appends an explicit
``Z`` offset and formatting works on epoch seconds, so results are the same
whatever ``spark.sql.session.timeZone`` is.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

COMPACT_FORMAT = "yyyyMMddHHmmss"


def parse_compact_utc(col: Column) -> Column:
    """``yyyyMMddHHmmss`` as a UTC timestamp; null unless it is exactly 14
    ASCII digits naming a real date-time."""
    return F.when(
        col.rlike("^[0-9]{14}$"),
        F.try_to_timestamp(F.concat(col, F.lit("Z")), F.lit(COMPACT_FORMAT + "X")),
    )


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of ``ts``."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / 86400).cast("int"))


def utc_date_text(ts: Column) -> Column:
    """The UTC calendar date of ``ts`` as ``yyyyMMdd``."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def utc_time_text(ts: Column) -> Column:
    """The UTC wall-clock time of ``ts`` as ``HHmmss``."""
    sod = F.pmod(F.unix_seconds(ts), F.lit(86400))
    return F.format_string(
        "%02d%02d%02d",
        (sod / 3600).cast("int"),
        ((sod % 3600) / 60).cast("int"),
        (sod % 60).cast("int"),
    )


def utc_minute_bucket(ts: Column) -> Column:
    """The UTC minute of ``ts`` as ``yyyy-MM-dd--HHmm``."""
    minute_of_day = (F.pmod(F.unix_seconds(ts), F.lit(86400)) / 60).cast("int")
    days = F.floor(F.unix_seconds(ts) / 86400).cast("int")
    return F.concat(
        F.date_format(F.date_from_unix_date(days), "yyyy-MM-dd"),
        F.lit("--"),
        F.format_string("%02d%02d", (minute_of_day / 60).cast("int"), minute_of_day % 60),
    )

