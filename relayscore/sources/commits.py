"""Consumer-group read positions.

Commits are rows of ``group_id, topic, partition, offset, committed_at,
metadata``. A group's position in a partition is its latest commit, whatever
order the rows are stored in; on equal commit times the larger offset wins.
Every reduction here is a grouped ``max`` of a struct, which Spark combines on
the map side, so a group holding a third of all commits costs no more than the
others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from relayscore.schema import COMMIT_SCHEMA, DEFAULT_TOPIC
from relayscore.sources.topics import end_offsets, offset_range


def read_commits(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Commit rows from several Parquet locations; missing locations are skipped."""
    frames = []
    for path in paths:
        try:
            frames.append(spark.read.schema(COMMIT_SCHEMA).parquet(path))
        except Exception as error:
            if "PATH_NOT_FOUND" not in str(error):
                raise
    if not frames:
        return spark.createDataFrame([], COMMIT_SCHEMA)
    out = frames[0]
    for frame in frames[1:]:
        out = out.unionByName(frame)
    return out


def latest_positions(commits: DataFrame) -> DataFrame:
    """One row per (group_id, topic, partition): the offset and time of the latest commit."""
    latest = commits.groupBy("group_id", "topic", "partition").agg(
        F.max(F.struct("committed_at", "offset")).alias("_latest")
    )
    return latest.select(
        "group_id", "topic", "partition", F.col("_latest.offset").alias("offset"), F.col("_latest.committed_at").alias("committed_at")
    )


def group_positions(commits: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """The group's position per partition of one topic (at most one row per partition)."""
    mine = commits.where((F.col("group_id") == group_id) & (F.col("topic") == topic))
    return latest_positions(mine).select("partition", F.col("offset").alias("position"))


def unread_messages(log: DataFrame, commits: DataFrame, group_id: str, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """Messages at or after the group's position; partitions without one start at offset 0.

    The group has at most one position per topic partition, a bound fixed by
    the topic, so the positions are read first and become per-partition offset
    bounds that the scan of the log pushes down: only unread row groups are read.
    """
    positions = {r["partition"]: r["position"] for r in group_positions(commits, group_id, topic).collect()}
    return offset_range(log, starting=positions)


def consumer_lag(log: DataFrame, commits: DataFrame, topic: str = DEFAULT_TOPIC) -> DataFrame:
    """For every committing group and every partition of the log: position, end and lag.

    The partitions' end offsets are a scalar subquery (one entry per topic
    partition), exploded against the distinct groups instead of a cross join.
    """
    ends = end_offsets(log)
    partitions = ends.select(F.collect_list(F.struct("partition", "earliest", "latest")).alias("p")).scalar()
    groups = commits.select("group_id").distinct()
    pairs = groups.select("group_id", F.explode(partitions).alias("_p")).select(
        "group_id", F.col("_p.partition").alias("partition"), F.col("_p.earliest").alias("earliest"), F.col("_p.latest").alias("end_offset")
    )
    positions = latest_positions(commits.where(F.col("topic") == topic)).select(
        "group_id", "partition", F.col("offset").alias("committed")
    )
    out = pairs.join(positions, ["group_id", "partition"], "left")
    lag = F.col("end_offset") - F.coalesce(F.col("committed"), F.col("earliest"))
    return out.select("group_id", "partition", "committed", "end_offset", lag.alias("lag"))


def commit_positions(read: DataFrame, group_id: str, path: str, topic: str = DEFAULT_TOPIC, metadata: str | None = None) -> None:
    """Append one commit per partition of ``read``: one past its last offset."""
    positions = read.groupBy("partition").agg((F.max("offset") + 1).alias("offset"))
    commits = positions.select(
        F.lit(group_id).alias("group_id"),
        F.lit(topic).alias("topic"),
        F.col("partition").cast("int"),
        F.col("offset").cast("bigint"),
        F.current_timestamp().alias("committed_at"),
        F.lit(metadata).cast("string").alias("metadata"),
    )
    commits.write.mode("append").parquet(path)
