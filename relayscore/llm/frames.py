"""Helpers shared by the corpus operators: words, written tables and rows in Python tasks."""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from relayscore.session import run_folder

# Words are runs of anything but the six ASCII white-space characters.
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = {c: c + 32 for c in range(ord("A"), ord("Z") + 1)}

# Odd, so that it has an inverse among the 64-bit numbers.
BASE = 0x9E3779B97F4A7C15

# Rows that are Python objects at a time; Arrow batches may hold many more.
SLICE_ROWS = 512

Rows = Iterator[list[tuple]]


def slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The same rows in batches of up to ``SLICE_ROWS``."""
    for batch in batches:
        for start in range(0, len(batch), SLICE_ROWS):
            yield batch.slice(start, SLICE_ROWS)


def map_rows(df: DataFrame, run: Callable[[Rows], Rows], schema: str) -> DataFrame:
    """Turn each partition's rows, a list of up to ``SLICE_ROWS`` tuples at a time, into rows of ``schema``."""
    target = to_arrow_schema(StructType.fromDDL(schema))

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows in run(list(zip(*(c.to_pylist() for c in b.columns))) for b in slices(batches)):
            if rows:
                columns = [pa.array(c, type=f.type) for c, f in zip(zip(*rows), target)]
                yield pa.RecordBatch.from_arrays(columns, schema=target)

    return df.mapInArrow(convert, schema)


def change_text(df: DataFrame, change: Callable, by: str) -> DataFrame:
    """``df`` with text replaced by ``change(text, value of by)`` and without the column ``by``.

    The other columns pass through as they are.
    """
    kept = [c for c in df.columns if c != by]

    def convert(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in slices(batches):
            texts = [change(t, x) for t, x in zip(b["text"].to_pylist(), b[by].to_pylist())]
            changed = pa.array(texts, type=b.schema.field("text").type)
            yield pa.RecordBatch.from_arrays([changed if c == "text" else b[c] for c in kept], names=kept)

    return df.mapInArrow(convert, StructType([df.schema[c] for c in kept]))


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.array([xxhash.xxh3_64_intdigest(w) for w in words], dtype=np.uint64)


def mixed(x: np.ndarray) -> np.ndarray:
    """64-bit numbers with the influence of every bit spread over all bits."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """The hash of each run of ``size`` words, from sums that are taken once."""
    n = len(hashes) - size + 1
    if n < 1:
        return np.zeros(0, dtype=np.uint64)
    powers = np.full(len(hashes), BASE, dtype=np.uint64)
    inverse = np.full(n, pow(BASE, -1, 2**64), dtype=np.uint64)
    powers[0] = inverse[0] = 1
    sums = np.concatenate([np.zeros(1, dtype=np.uint64), np.cumsum(hashes * np.cumprod(powers, dtype=np.uint64), dtype=np.uint64)])
    return mixed((sums[size:] - sums[:n]) * np.cumprod(inverse, dtype=np.uint64))


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    It cuts the lineage, so a lost executor costs a reread instead of the work
    behind the table. The files stay until the checkpoint folder is cleaned.
    """
    spark = df.sparkSession
    path = run_folder(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def tasks(spark: SparkSession) -> int:
    """The session's number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))
