"""Count different payloads and vehicle models per hour, day and overall without reading old messages again.

Each hour is summed up by two HyperLogLog sketches of a few kilobytes. Days and the
whole topic come from the hours' sketches alone.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from relayscore.functions.json import json_documents
from relayscore.functions.payloads import decode_utf8, plain_name

# The estimate's standard error is 0.8%.
SKETCH_BITS = 14


def _start(timestamp: Column, seconds: int) -> Column:
    return F.timestamp_seconds(F.floor(F.unix_seconds(timestamp) / seconds) * seconds)


def hourly_sketches(log: DataFrame) -> DataFrame:
    """(hour, payloads, models): a sketch each of the values and of the pairs of make and model; null for none."""
    hour = _start(F.col("timestamp"), 3600).alias("hour")
    # Sketches pass over empty values, but not over their digests.
    payloads = log.groupBy(hour).agg(F.hll_sketch_agg(F.sha2("value", 256), SKETCH_BITS).alias("payloads"))
    spelled = json_documents(log, decode_utf8("value"), keep=("timestamp",)).select(hour, "Make", "Model").dropna().distinct()
    pair = F.to_json(F.array(plain_name("Make"), F.col("Model")))
    models = spelled.select("hour", pair.alias("pair")).groupBy("hour").agg(F.hll_sketch_agg("pair", SKETCH_BITS).alias("models"))
    return payloads.join(models, "hour", "left")


def distinct_by_period(sketches: DataFrame) -> DataFrame:
    """(period, period_start, n_payloads, n_models) per hour and day and for the whole, from ``hourly_sketches``."""
    count = lambda c: F.coalesce(F.hll_sketch_estimate(F.hll_union_agg(c)), F.lit(0)).cast("double").alias(f"n_{c}")
    parts = []
    for period, start in {"hour": F.col("hour"), "day": _start(F.col("hour"), 86_400), "all": F.lit(None).cast("timestamp")}.items():
        grouped = sketches.groupBy(start.alias("period_start")).agg(count("payloads"), count("models"))
        parts.append(grouped.select(F.lit(period).alias("period"), "period_start", "n_payloads", "n_models"))
    return parts[0].union(parts[1]).union(parts[2])
