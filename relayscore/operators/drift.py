"""Compare the records that a model was fitted on with those that arrive now."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def value_counts(training: DataFrame, arriving: DataFrame, features: Sequence[str]) -> DataFrame:
    """How often each value of each feature occurs on either side: feature, value, n_train, n_topic.

    NaN counts as null. Each feature has a row for null, also where no side has one.
    """
    spark = training.sparkSession

    def values(df: DataFrame, train: int, topic: int) -> DataFrame:
        pairs = F.array(*[F.struct(F.lit(f).alias("feature"), F.nanvl(F.col(f).cast("double"), F.lit(None)).alias("value")) for f in features])
        return df.select(F.explode(pairs).alias("p")).select("p.*", F.lit(train).alias("train"), F.lit(topic).alias("topic"))

    always = spark.createDataFrame([(f, None, 0, 0) for f in features], "feature string, value double, train int, topic int")
    every = always.union(values(training, 1, 0)).union(values(arriving, 0, 1))
    return every.groupBy("feature", "value").agg(F.sum("train").alias("n_train"), F.sum("topic").alias("n_topic"))


def feature_drift(counts: DataFrame) -> DataFrame:
    """Per feature of ``value_counts``: counts, missing values, distance and the share outside the training range.

    ``distance`` is the largest difference between the two cumulative
    distributions (Kolmogorov-Smirnov). Running totals are taken within narrow
    blocks of values and then over the blocks, of which there are some ten
    thousand at most, so that no task holds all values of a feature.
    """
    known = counts.where("value IS NOT NULL")
    sides = counts.groupBy("feature").agg(
        *[F.coalesce(F.sum(F.when(F.col("value").isNotNull(), F.col(n))), F.lit(0)).alias(n) for n in ("n_train", "n_topic")],
        *[F.sum(F.when(F.col("value").isNull(), F.col(f"n_{side}"))).alias(f"missing_{side}") for side in ("train", "topic")],
        F.min(F.when(F.col("n_train") > 0, F.col("value"))).alias("low"),
        F.max(F.when(F.col("n_train") > 0, F.col("value"))).alias("high"),
    )
    # Infinite values get the outermost blocks; the logarithm of any other value is below 710.
    block = (F.signum("value") * F.floor(100 * F.least(F.log1p(F.abs("value")), F.lit(1000.0)))).cast("int")
    blocked = known.select("feature", "value", block.alias("block"), F.col("n_train").alias("a"), F.col("n_topic").alias("b"))
    earlier = Window.partitionBy("feature").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    bases = blocked.groupBy("feature", "block").agg(F.sum("a").alias("a"), F.sum("b").alias("b")).select(
        "feature", "block", *[F.coalesce(F.sum(c).over(earlier), F.lit(0)).alias(f"{c}_before") for c in "ab"]
    )
    within = Window.partitionBy("feature", "block").orderBy("value")
    running = blocked.select("feature", "block", "value", "b", *[F.sum(c).over(within).alias(f"{c}_within") for c in "ab"])
    share_a, share_b = (F.try_divide(F.col(f"{c}_before") + F.col(f"{c}_within"), F.col(n)) for c, n in (("a", "n_train"), ("b", "n_topic")))
    outside = F.sum(F.when((F.col("value") < F.col("low")) | (F.col("value") > F.col("high")), F.col("b")).otherwise(0))
    found = running.join(bases, ["feature", "block"]).join(sides, "feature").groupBy("feature").agg(
        F.max(F.abs(share_a - share_b)).alias("distance"), outside.alias("outside")
    )
    return sides.join(found, "feature", "left").select(
        "feature", "n_train", "n_topic", "missing_train", "missing_topic", "distance",
        F.when(F.col("n_train") > 0, F.try_divide("outside", "n_topic")).alias("outside"),
    )
