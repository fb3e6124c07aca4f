"""Tables that a stream keeps up to date, bucket by bucket.

A table's rows are dealt out to buckets by their key. A micro-batch rewrites only the
buckets that its keys fall into, as a new version; the other buckets stay where
they are. A version counts once it is finished, so readers never see half of one,
and versions that no bucket is read from any more can be removed at any time.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from relayscore.streaming.sinks import for_each_batch

BUCKETS = 64


def _newest_buckets(spark: SparkSession, path: str) -> dict[int, str]:
    """The folder of each bucket's newest finished version."""
    folder = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/*")
    files = folder.getFileSystem(spark._jsc.hadoopConfiguration())
    paths = lambda pattern: [s.getPath() for s in files.globStatus(spark._jvm.org.apache.hadoop.fs.Path(f"{path}/{pattern}")) or []]
    finished = {p.getParent().getName() for p in paths("*/_SUCCESS")}
    newest = {}
    for p in sorted(paths("*/bucket=*"), key=lambda p: p.getParent().getName()):
        if p.getParent().getName() in finished:
            newest[int(p.getName().partition("=")[2])] = p.toString()
    return newest


def read_kept(spark: SparkSession, path: str, buckets: Sequence[int] | None = None) -> DataFrame | None:
    """The table's rows, or those of some ``buckets``; None while there are none."""
    wanted = [p for b, p in _newest_buckets(spark, path).items() if buckets is None or b in buckets]
    return spark.read.parquet(*wanted) if wanted else None


def keep_by_key(
    stream: DataFrame,
    path: str,
    checkpoint: str,
    key: Sequence[str],
    merge: Callable[[DataFrame], DataFrame],
    buckets: int = BUCKETS,
    trigger: str | None = None,
) -> StreamingQuery:
    """Keep ``merge(all rows so far)`` under ``path``, for keys with new rows only.

    ``merge`` gets the kept rows and the new ones of whole keys, with the stream's
    columns, and returns these columns and any others. A batch that is replayed after
    a crash is merged again, so rows that repeat must not change the result. The
    number of ``buckets`` can't change later.
    """
    columns = stream.columns
    numbered = lambda df: df.withColumn("bucket", F.pmod(F.xxhash64(*key), F.lit(buckets)).cast("int"))

    def write(rows: DataFrame, epoch_id: int) -> None:
        numbered(merge(rows)).write.partitionBy("bucket").parquet(f"{path}/{epoch_id:012d}-{uuid.uuid4().hex[:8]}")

    def save(batch: DataFrame, epoch_id: int) -> None:
        if not _newest_buckets(batch.sparkSession, path):
            # With no kept rows to look up, the batch, often a whole backlog, is read just once.
            write(batch, epoch_id)
            return
        arrived = batch.persist()
        touched = [r["bucket"] for r in numbered(arrived).select("bucket").distinct().collect()]
        if touched:
            kept = read_kept(batch.sparkSession, path, touched)
            write(arrived if kept is None else kept.select(*columns).union(arrived), epoch_id)
        arrived.unpersist()

    return for_each_batch(stream, save, checkpoint, trigger)
