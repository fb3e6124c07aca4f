"""Session defaults and the shared folder that jobs write their state to.

Operators always use the caller's session. ``build_session`` is for command-line
use; jobs that keep checkpoints, sinks or models need a folder every executor
can reach, which they take from ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from itertools import count

from pyspark.sql import DataFrame, SparkSession

# Connector for real Kafka topics; it must be on the classpath (for example with
# --packages) because it cannot be resolved without network access.
KAFKA_PACKAGE = "org.apache.spark:spark-sql-kafka-0-10_2.13:4.1.2"


def build_session(app_name: str = "relayscore", master: str | None = None, **conf: str) -> SparkSession:
    """Create or return a session with the settings the jobs are tuned for."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    defaults = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
        "spark.ui.enabled": "false",
    }
    defaults.update(conf)
    for key, value in defaults.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder for checkpoints and written tables.

    It is read from ``spark.checkpoint.dir``. When that is unset on a local
    master, a private folder is created and registered; on a cluster an unset
    directory is an error, since a machine-local folder would lose state when an
    executor is lost.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder that every executor can reach")
    root = tempfile.mkdtemp(prefix="relayscore-")
    sc.setCheckpointDir(root)
    return sc.getCheckpointDir() or root


def run_folder(spark: SparkSession, label: str) -> str:
    """A new, unique folder under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/relayscore/{label}-{uuid.uuid4().hex[:12]}"


def newest_version(spark: SparkSession, path: str, before: str | None = None) -> DataFrame | None:
    """The finished table under ``path`` whose folder name sorts last, or last ``before`` a name; None without any."""
    finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*/_SUCCESS")
    found = finished.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(finished) or []
    folders = [f.getPath().getParent() for f in found]
    versions = [(f.getName(), f.toString()) for f in folders if before is None or f.getName() < before]
    return spark.read.parquet(max(versions)[1]) if versions else None


def finished(spark: SparkSession, path: str) -> bool:
    """Whether a table at ``path`` was written to its end."""
    mark = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return mark.getFileSystem(spark._jsc.hadoopConfiguration()).exists(mark)


def remove_own(spark: SparkSession, path: str) -> None:
    """Remove a folder that the caller wrote itself in this run."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(path)
    folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)


@contextmanager
def scratch(spark: SparkSession, label: str) -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Within the block, write tables to the shared folder and read them back; they are removed behind it.

    What an operator returns must be written elsewhere before the block ends.
    """
    folder, numbers = run_folder(spark, label), count()

    def keep(df: DataFrame) -> DataFrame:
        path = f"{folder}/{next(numbers)}"
        df.write.parquet(path)
        return spark.read.schema(df.schema).parquet(path)

    try:
        yield keep
    finally:
        remove_own(spark, folder)
