"""Transforms of record frames; each applies unchanged to a batch or a stream."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.functions.json import parse_frame
from relayscore.functions.payloads import decode_utf8
from relayscore.schema import RECORD_SCHEMA

DEFAULT_PREDICATE = "Quantity > 50"


def parsed_records(log: DataFrame, schema: T.StructType = RECORD_SCHEMA, keep: Iterable[str] = ()) -> DataFrame:
    """One record per message by the record rule; the payload is decoded leniently."""
    return parse_frame(log, decode_utf8("value"), schema, keep=list(keep))


def struct_flatten(df: DataFrame, column: str) -> DataFrame:
    """The struct's fields as the only columns; a null struct gives a row of nulls."""
    return df.select(f"{column}.*")


def label_derive(df: DataFrame, source: str = "Quantity", label: str = "label") -> DataFrame:
    """Append ``label``: the source as a 32-bit integer, fractions cut toward zero,
    and null instead of an error for text that is not a number or is out of range."""
    kind = df.schema[source].dataType
    value = F.col(source)
    if isinstance(kind, T.StringType):
        value = F.trim(value).try_cast("decimal(38,10)")
    return df.withColumn(label, value.try_cast("int"))


def filter_predicate(df: DataFrame, predicate: str | Column = DEFAULT_PREDICATE) -> DataFrame:
    """Rows for which the predicate is true; false and unknown are dropped."""
    return df.where(predicate)


def row_count(df: DataFrame) -> DataFrame:
    """One row, ``n``: every row counted, repeats and all-null rows included."""
    return df.agg(F.count(F.lit(1)).alias("n"))


def _conform(df: DataFrame, schema: T.StructType) -> DataFrame:
    cols = [F.col(f"`{c}`").cast(f.dataType).alias(f.name) for c, f in zip(df.columns, schema.fields, strict=True)]
    return df.select(*cols)


def union_accumulate(spark: SparkSession, frames: Iterable[DataFrame], schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """UNION ALL by position, starting from an empty table of ``schema``."""
    out = spark.createDataFrame([], schema)
    for frame in frames:
        out = out.union(_conform(frame, schema))
    return out


def table_replay(df: DataFrame, passes: int = 3, pass_column: str | None = None) -> DataFrame:
    """Every row ``passes`` times; the pass number (from 1) is kept only if named."""
    if passes < 1:
        raise ValueError("passes must be at least 1")
    replayed = df.withColumn("_pass", F.explode(F.sequence(F.lit(1), F.lit(passes))))
    if pass_column:
        return replayed.withColumnRenamed("_pass", pass_column)
    return replayed.drop("_pass")


def missing_records(sent: DataFrame, received: DataFrame) -> DataFrame:
    """Records that ``received`` holds fewer times than ``sent``, with both counts (``n_csv`` and ``n_topic``).

    All columns of ``sent`` must be equal, null equal to null. Both sides are
    counted in one aggregation, so a frequent record is summed before it moves.
    """
    columns = sent.columns
    one, none = F.lit(1).cast("long"), F.lit(0).cast("long")
    both = sent.select(*columns, one.alias("c"), none.alias("t")).union(received.select(*columns, none, one))
    return both.groupBy(*columns).agg(F.sum("c").alias("n_csv"), F.sum("t").alias("n_topic")).where("n_csv > n_topic")
