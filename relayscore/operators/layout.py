"""How rows are spread over tasks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Session setting: the number of tasks that the named queries deal each table out to.
PARTITIONS = "spark.relayscore.partitions"


def dealt(df: DataFrame, partitions: int | None = None) -> DataFrame:
    """The rows dealt out to ``partitions`` tasks, or as they are stored when None.

    A table in one small file is read by one task, although parsing JSON or CSV
    costs CPU per row. Large tables come in many files and need no such shuffle.
    """
    return df.repartition(partitions) if partitions else df


def session_partitions(spark: SparkSession) -> int | None:
    """The setting ``spark.relayscore.partitions``, or None where it is unset."""
    value = spark.conf.get(PARTITIONS, None)
    return int(value) if value else None
