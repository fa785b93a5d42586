"""Joins whose keys may hold most of the rows."""

from pyspark.sql import functions as F

from tickspark.llm.linking import with_columns_of


def test_frequent_and_rare_keys_join_alike(spark):
    rows = spark.range(6000).select(F.when(F.col("id") < 3000, 0).otherwise(F.col("id")).alias("key"), F.col("id").alias("row"))
    table = rows.where("key % 2 = 0").groupBy("key").agg(F.count("*").alias("n")).withColumn("twice", F.col("key") * 2)
    found = with_columns_of(rows, table, "key", "n")
    assert found.columns == ["key", "row", "twice"]
    expected = [(0, row, 0) for row in range(3000)] + [(row, row, 2 * row) for row in range(3000, 6000, 2)]
    assert sorted(map(tuple, found.collect())) == expected


def test_no_keys(spark):
    rows = spark.range(3).withColumnRenamed("id", "key")
    assert with_columns_of(rows, rows.where("false").withColumn("n", F.lit(1)), "key", "n").count() == 0
