"""Nothing is lost or repeated, however records are delivered and tables are stored."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.builders import QUOTE_SCHEMA, quote_line
from tickspark.functions.text import is_decimal, parse_int32
from tickspark.sources.kafka import kafka_options
from tickspark.sources.tables import stream_table
from tickspark.streaming import jobs as S


@pytest.mark.parametrize("build", [S.clean_tick_stream, S.quote_relay_stream])
def test_equal_offsets_and_lagging_partitions(spark, scratch, build):
    """Offsets repeat across partitions, one partition is an hour behind, and copies come later."""
    src, out = os.path.join(scratch, "src"), os.path.join(scratch, "out")
    at = dt.datetime(2018, 1, 4, 11, 0)
    rows = [[(offset, at - dt.timedelta(hours=partition == 3), partition, quote_line(f"{'09' if partition == 3 else '10'}30{offset:02d}", 10.0))
             for partition in partitions] for offset, partitions in enumerate([(0, 1, 2), (0, 1), (0, 1, 2, 3), (3,)])]
    for batch in [rows[0], rows[1], rows[2] + rows[0], rows[3] + rows[2]]:
        spark.createDataFrame(batch, QUOTE_SCHEMA).coalesce(1).write.mode("append").parquet(src)
        S.write_batches(build(S.quote_file_stream(spark, src, None)), out, os.path.join(scratch, "ck")).awaitTermination()
    assert spark.read.parquet(out).count() == sum(map(len, rows))


@pytest.mark.parametrize("files", [1, 5])
def test_tables_of_one_or_several_files_as_streams(spark, scratch, files):
    folder = os.path.join(scratch, "tables")
    target = os.path.join(folder, "numbers.parquet")
    spark.range(100).repartition(files).write.parquet(target if files > 1 else target + "-parts")
    if files == 1:
        [part] = [name for name in os.listdir(target + "-parts") if name.startswith("part-")]
        os.link(os.path.join(target + "-parts", part), target)
    rows = stream_table(spark, folder, "numbers", "id BIGINT", max_bytes_per_trigger=1)
    out = os.path.join(scratch, "out")
    S.write_batches(rows, out, os.path.join(scratch, "ck")).awaitTermination()
    found = spark.read.parquet(out)
    assert found.count() == 100 and found.select("batch_id").distinct().count() == files


def test_numbers_end_where_the_text_ends(spark):
    texts = ["12", "12\r", "12\n", "1.5", "1.5\r", "1.5\n"]
    rows = spark.createDataFrame([(text,) for text in texts], "value string")
    assert [row[0] for row in rows.select(is_decimal(F.col("value"))).collect()] == [True, False, False, True, False, False]
    assert [row[0] for row in rows.select(parse_int32(F.col("value"))).collect()] == [12, None, None, None, None, None]


def test_every_partition_has_a_start_offset():
    options = kafka_options("broker:9092", "quotes", "specific", {1: 7}, n_partitions=3)
    assert options["startingOffsets"] == '{"quotes": {"0": -2, "1": 7, "2": -2}}'
    assert int(options["maxOffsetsPerTrigger"]) > 0
