"""Tables that a job of several steps writes to the folder the cluster shares."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame, SparkSession

from tickspark.session import new_work_path


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Let writes inside this block delete their shuffle files when they are done.

    Otherwise these stay on the executors' disks until the driver happens to
    collect garbage, and a job of many steps holds those of all its steps.
    """
    key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(key, "false")
    spark.conf.set(key, "true")
    try:
        yield
    finally:
        spark.conf.set(key, before)


#: Where each table lies that this run has written.
_written: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def saved(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and return it as read back.

    Later steps then neither repeat the work nor depend on any executor that
    did it: the files outlive a lost machine.
    """
    path = new_work_path(df.sparkSession, name)
    with brief_shuffles(df.sparkSession):
        df.write.parquet(path)
    table = df.sparkSession.read.schema(df.schema).parquet(path)
    _written[table] = path
    return table


def discard(*tables: DataFrame) -> None:
    """Delete tables that :func:`saved` returned, once all that reads them is written itself."""
    for table in tables:
        path = table.sparkSession._jvm.org.apache.hadoop.fs.Path(_written.pop(table))
        path.getFileSystem(table.sparkSession._jsparkSession.sessionState().newHadoopConf()).delete(path, True)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Table ``name`` of a folder that holds ``<name>.parquet`` files or folders."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
