"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def connected_components(edges: DataFrame, keep: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """(id, component) for each end of ``edges`` (a, b); the component is its smallest id.

    Every step takes the smallest component among a vertex and its neighbours and
    then the component of that vertex, which doubles the reach with each step.
    ``keep`` writes a table and reads it back; the labels pass through it after
    each step, so that lineage stays short. Without edges the result is empty.
    """
    both = keep(edges.union(edges.select("b", "a")).distinct().toDF("id", "other"))
    labels = keep(both.groupBy("id").agg(F.least("id", F.min("other")).alias("component")))
    while True:
        near = (
            both.join(labels.toDF("other", "theirs"), "other").groupBy("id").agg(F.min("theirs").alias("theirs"))
            .join(labels, "id").select("id", F.least("theirs", "component").alias("next"), "component")
        )
        ahead = labels.toDF("next", "beyond")
        moved = keep(
            near.join(ahead, "next").select(
                "id", F.least("next", "beyond").alias("component"), (F.least("next", "beyond") < F.col("component")).alias("moved")
            )
        )
        labels = moved.select("id", "component")
        if moved.where("moved").isEmpty():
            return labels
