"""Totals of registrations by make.

Rows are summed per spelling first, so only distinct spellings are normalised
and a make that holds a large share of the rows never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from relayscore.functions.json import json_documents
from relayscore.functions.payloads import decode_utf8, plain_name


def per_make(rows: DataFrame, *keys: str) -> DataFrame:
    """Number of records and sum of Quantity per ``keys`` and make, whatever its spelling."""
    spelled = rows.groupBy(*keys, "Make").agg(F.count("*").alias("n"), F.sum("Quantity").alias("q"))
    named = spelled.select(*keys, plain_name("Make").alias("make"), "n", "q")
    return named.groupBy(*keys, "make").agg(F.sum("n").alias("n_records"), F.sum("q").alias("quantity"))


def market_share(registrations: DataFrame) -> DataFrame:
    """Each make's quantity per year, its share of the year in percent, its rank and its growth over the year before.

    Null years and makes form groups of their own. A share is null in a year
    without registrations, a growth without a positive quantity in the year before.
    """
    totals = per_make(registrations, "Year").withColumn("quantity", F.coalesce("quantity", F.lit(0)))
    year, make = Window.partitionBy("Year"), Window.partitionBy("make").orderBy("Year")
    before = F.when(F.lag("Year").over(make) == F.col("Year") - 1, F.lag("quantity").over(make))
    return totals.select(
        "Year",
        "make",
        "quantity",
        F.try_divide(100.0 * F.col("quantity"), F.sum("quantity").over(year)).alias("share"),
        F.rank().over(year.orderBy(F.desc("quantity"))).alias("rank"),
        F.try_divide(100.0 * (F.col("quantity") - before), before).alias("growth"),
    )


def monthly_totals(log: DataFrame, receipts: DataFrame) -> DataFrame:
    """Records and quantity per year, month and make, each source row counted once.

    ``receipts`` tell which source a message carries and in which pass. Of each
    source the message of the highest pass counts, then the one with the smallest
    partition and offset; messages without a receipt all count.
    """
    place = ["partition", "offset"]
    sent = log.select(*place).join(receipts, place)
    newest = F.struct("pass", -F.col("partition"), -F.col("offset"))
    counted = sent.groupBy("source_id").agg(F.max_by(F.struct(*place), newest).alias("m")).select("m.*")
    messages = log.join(counted, place, "left_semi").union(log.join(receipts, place, "left_anti"))
    return per_make(json_documents(messages, decode_utf8("value")), "Year", "Month")
