"""Session helpers: a configured local session and the shared work folder."""

from __future__ import annotations

import os
import shutil
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, app: str = "tickspark", **conf: str) -> SparkSession:
    """Build a local session tuned for the quote jobs.

    Shuffle partitions follow the core count, AQE coalesces small partitions,
    the session zone is UTC and the web UI stays off.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
    )
    for key, value in conf.items():
        builder = builder.config(key.replace("__", "."), value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def shared_dir(spark: SparkSession) -> str:
    """The folder the cluster shares for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. Only a local session without that
    setting gets a fresh folder of its own, which is then recorded in the
    session; on a cluster the setting is required.
    """
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if configured:
        return configured.rstrip("/")
    if not _is_local(spark):
        raise RuntimeError(
            f"set {CHECKPOINT_CONF} to a folder every executor can reach"
        )
    path = tempfile.mkdtemp(prefix="tickspark-")
    spark.conf.set(CHECKPOINT_CONF, path)
    spark.sparkContext.setCheckpointDir(os.path.join(path, "rdd"))
    return path


def new_work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unused path under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


_SHIPPED: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Make this package importable by the session's Python workers.

    The package folder is zipped once per application and added with
    ``addPyFile``; sessions launched with the package already on the workers'
    path (``--py-files`` or an installed wheel) do not need it.
    """
    app = spark.sparkContext.applicationId
    if app in _SHIPPED:
        return
    package_dir = os.path.dirname(os.path.abspath(__file__))
    staging = tempfile.mkdtemp(prefix="tickspark-py-")
    archive = shutil.make_archive(os.path.join(staging, "tickspark"), "zip",
                                  root_dir=os.path.dirname(package_dir),
                                  base_dir=os.path.basename(package_dir))
    spark.sparkContext.addPyFile(archive)
    _SHIPPED.add(app)


@contextmanager
def state_partitions(spark: SparkSession, count: int | None = None) -> Iterator[int]:
    """Start streams inside this block with ``count`` state partitions (one
    per core by default).

    A stream fixes its number of state partitions when its checkpoint is
    created, from ``spark.sql.shuffle.partitions``; batch jobs may want far
    more shuffle partitions than a stream wants state stores. The session
    setting is restored on exit.
    """
    count = count or spark.sparkContext.defaultParallelism
    key = "spark.sql.shuffle.partitions"
    before = spark.conf.get(key)
    spark.conf.set(key, str(count))
    try:
        yield count
    finally:
        spark.conf.set(key, before)
