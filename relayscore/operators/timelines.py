"""What happened on a topic over time: figures, commits, passes and retries.

Times are compared within blocks of a fixed length and then between blocks, so that
no task needs all messages of a topic partition.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RECORD_KEY = ["Year", "Month", "Make", "Model"]
COMMIT_KEY = ["group_id", "topic", "partition"]
OFFSET_BLOCK = 100_000


def newest_figures(records: DataFrame) -> DataFrame:
    """The newest record of each key: by timestamp, partition, offset and place in the message."""
    rest = [c for c in records.columns if c not in RECORD_KEY]
    newest = F.max_by(F.struct(*rest), F.struct("timestamp", "partition", "offset", "item"))
    return records.groupBy(*RECORD_KEY).agg(newest.alias("r")).select(*RECORD_KEY, "r.*")


def figure_history(records: DataFrame) -> DataFrame:
    """All records that count, with ``changed`` and ``valid_to``.

    Of a key's records with one timestamp only the last counts. ``changed`` is true
    unless Quantity and Pct are those of the record before; ``valid_to`` is the
    timestamp of the next record that changed them. Records are dealt out by key once,
    which serves the aggregate as well as both windows.
    """
    rest = [c for c in records.columns if c not in (*RECORD_KEY, "timestamp")]
    last = F.max_by(F.struct(*rest), F.struct("partition", "offset", "item"))
    by_key = records.repartition(*RECORD_KEY)
    single = by_key.groupBy(*RECORD_KEY, "timestamp").agg(last.alias("r")).select(*RECORD_KEY, "timestamp", "r.*")
    in_time = Window.partitionBy(*RECORD_KEY).orderBy("timestamp")
    same = F.lag("Quantity").over(in_time).eqNullSafe(F.col("Quantity")) & F.lag("Pct").over(in_time).eqNullSafe(F.col("Pct"))
    marked = single.withColumn("changed", (F.row_number().over(in_time) == 1) | ~same)
    later = Window.partitionBy(*RECORD_KEY).orderBy(F.desc("timestamp")).rowsBetween(Window.unboundedPreceding, -1)
    return marked.withColumn("valid_to", F.last(F.when(F.col("changed"), F.col("timestamp")), ignorenulls=True).over(later))


def rewinds(commits: DataFrame) -> DataFrame:
    """One row per commit of a smaller offset than the one before it, and when its group had caught up.

    Commits of one group and partition are taken by time, then by offset; repeated
    rows count once. They pass through in this order, and only rewinds that are
    still open are held in memory.
    """

    def follow(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        key, last, waiting, number = None, None, [], 0
        for frame in frames:
            found = []
            for *here, at, offset in frame.itertuples(index=False, name=None):
                if here != key:
                    found += [(*key, *rest, None) for _, _, *rest in waiting] if key else []
                    key, last, waiting = here, None, []
                while waiting and waiting[0][0] <= offset:
                    found.append((*key, *heapq.heappop(waiting)[2:], at))
                if last is not None and offset < last:
                    number += 1
                    heapq.heappush(waiting, (last, number, at, last, offset))
                last = offset
            yield pd.DataFrame(found, columns=names)
        if key:
            yield pd.DataFrame([(*key, *rest, None) for _, _, *rest in waiting], columns=names)

    names = [*COMMIT_KEY, "committed_at", "from_offset", "to_offset", "caught_up_at"]
    columns = [*COMMIT_KEY, "committed_at", "offset"]
    in_order = commits.select(*columns).distinct().repartition(*COMMIT_KEY).sortWithinPartitions(*columns)
    schema = (
        "group_id string, topic string, partition int, committed_at timestamp, from_offset bigint, to_offset bigint, caught_up_at timestamp"
    )
    return in_order.mapInPandas(follow, schema).withColumn("kind", F.when(F.col("to_offset") == 0, "reset").otherwise("rewind"))


def lag_history(commits: DataFrame, log: DataFrame, block_seconds: int = 600) -> DataFrame:
    """How far each commit lay behind the end that its topic partition had at that time.

    The end is the smallest offset of a message that is younger than the commit, or
    the end of the log. It is looked up among the messages of the commit's own block
    of time and among the smallest offsets of all later blocks.
    """
    place = ["topic", "partition"]
    block = F.floor(F.unix_seconds("at") / block_seconds)
    positions = commits.select("group_id", *place, "committed_at", "offset").distinct()
    asked = positions.select(*place, F.col("committed_at").alias("at")).distinct().withColumn("block", block)
    asked = asked.select(*place, "block", "at", F.lit(None).cast("bigint").alias("offset"))
    messages = log.select(*place, F.col("timestamp").alias("at"), "offset").withColumn("block", block).select(*asked.columns)

    before = Window.partitionBy(*place).orderBy(F.desc("block")).rowsBetween(Window.unboundedPreceding, -1)
    smallest = messages.union(asked).groupBy(*place, "block").agg(F.min("offset").alias("smallest"))
    later = smallest.select(*place, "block", F.min("smallest").over(before).alias("later"))

    # A commit comes before the messages of its own time, which aren't younger.
    younger = Window.partitionBy(*place, "block").orderBy(F.desc("at"), F.asc_nulls_first("offset")).rowsBetween(Window.unboundedPreceding, -1)
    near = messages.join(asked.select(*place, "block").distinct(), [*place, "block"], "left_semi").union(asked)
    own = near.withColumn("own", F.min("offset").over(younger)).where("offset is null").drop("offset")
    ends = own.join(later, [*place, "block"]).select(*place, F.col("at").alias("committed_at"), F.least("own", "later").alias("younger"))
    log_end = log.groupBy(*place).agg((F.max("offset") + 1).alias("log_end"))
    end = F.coalesce("younger", "log_end", F.lit(0)).cast("bigint")
    return (
        positions.join(ends, [*place, "committed_at"]).join(log_end, place, "left")
        .select("group_id", *place, "committed_at", "offset", end.alias("end_offset"), (end - F.col("offset")).alias("lag"))
    )


def _with_pass(spans: DataFrame, place: list[str], pause: int) -> DataFrame:
    """``spans`` of time with ``pass_start``: where the last one began that follows a pause of ``pause`` microseconds or comes first."""
    in_time = Window.partitionBy(*place).orderBy("started_at")
    waited = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_time))
    begins = spans.withColumn("begins", F.when(F.coalesce(waited >= pause, F.lit(True)), F.col("started_at")))
    return begins.withColumn("pass_start", F.last("begins", ignorenulls=True).over(in_time)).drop("begins")


def producer_passes(log: DataFrame, pause_seconds: int = 20, block_seconds: int = 3600) -> DataFrame:
    """The passes of a topic partition, told apart by pauses, and how many of their messages only repeat earlier ones.

    Time is cut into slots as long as a pause. Messages in one slot are less than a
    pause apart, so a slot lies in one pass and is a single row before any message
    moves. Slots are put together within blocks of time first, then between them.
    Messages with equal non-empty values are counted per pass before they are
    compared, so a value that fills much of the topic is a few rows.
    """
    pause = pause_seconds * 1_000_000
    slot = lambda at: F.floor(F.unix_micros(at) / pause)
    ended, n_messages = F.max("ended_at").alias("ended_at"), F.sum("n_messages").alias("n_messages")
    slots = log.where("timestamp is not null").groupBy("partition", slot("timestamp").alias("slot")).agg(
        F.min("timestamp").alias("started_at"), F.max("timestamp").alias("ended_at"), F.count("*").alias("n_messages")
    )
    place = ["partition", "block"]
    blocks = _with_pass(slots.withColumn("block", F.floor(F.unix_seconds("started_at") / block_seconds)), place, pause)
    parts = _with_pass(blocks.groupBy(*place, F.col("pass_start").alias("started_at")).agg(ended, n_messages), ["partition"], pause)
    passes = parts.groupBy("partition", F.col("pass_start").alias("started_at")).agg(ended, n_messages)

    slots_of_part = F.sequence(slot("started_at"), slot("ended_at"))
    pass_of_slot = parts.select("partition", F.explode(slots_of_part).alias("slot"), F.col("pass_start").alias("started_at"))
    digest = F.unhex(F.sha2("value", 256))
    values = log.where(F.length("value") > 0).select("partition", "timestamp", slot("timestamp").alias("slot"), digest.alias("value"))
    counted = values.join(pass_of_slot, ["partition", "slot"]).groupBy("value", "partition", "started_at").agg(
        F.count("*").alias("n"), F.min("timestamp").alias("first_at")
    )
    first = F.min("first_at").over(Window.partitionBy("value"))
    repeated = counted.withColumn("first_at", first).where("first_at < started_at")
    repeated = repeated.groupBy("partition", "started_at").agg(F.sum("n").alias("n_repeated"))
    return passes.join(repeated, ["partition", "started_at"], "left").fillna(0, ["n_repeated"])


def mark_outdated(messages: DataFrame, seen: DataFrame | None, delay_seconds: int) -> DataFrame:
    """``messages`` with ``outdated``: more than the delay behind the latest timestamp at smaller offsets.

    ``seen`` has earlier messages' partition and timestamp.
    """
    block = F.floor(F.col("offset") / OFFSET_BLOCK)
    blocked = messages.withColumn("block", block)
    highest = blocked.groupBy("partition", "block").agg(F.max("timestamp").alias("highest"))
    if seen is not None:
        highest = highest.union(seen.groupBy("partition").agg(F.max("timestamp").alias("highest")).select("partition", F.lit(-1).cast("long"), "highest"))
    before = Window.partitionBy("partition").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    earlier = highest.select("partition", "block", F.max("highest").over(before).alias("earlier"))
    within = Window.partitionBy("partition", "block").orderBy("offset").rowsBetween(Window.unboundedPreceding, -1)
    latest = F.greatest("earlier", F.max("timestamp").over(within))
    behind = F.unix_micros(latest) - F.unix_micros("timestamp") > delay_seconds * 1_000_000
    return blocked.join(earlier, ["partition", "block"]).withColumn("outdated", F.coalesce(behind, F.lit(False))).drop("block", "earlier")


def retries(sends: DataFrame, within_seconds: int) -> DataFrame:
    """(partition, offset) of the sends that repeat one at a smaller offset and at most ``within_seconds`` away.

    ``sends`` has partition, offset, timestamp and the digests ``key`` and ``value``.
    Sends near the edge of a block of time are looked at in both blocks.
    """
    near = within_seconds * 1_000_000
    at, length = F.unix_micros("timestamp"), max(30 * near, 1)
    blocks = F.sequence(F.floor((at - near) / length), F.floor((at + near) / length))
    placed = sends.withColumn("at", at).withColumn("block", F.explode(blocks))
    around = Window.partitionBy("partition", "key", "value", "block").orderBy("at").rangeBetween(-near, near)
    return (
        placed.withColumn("first", F.min("offset").over(around))
        .where((F.col("first") < F.col("offset")) & (F.col("block") == F.floor(F.col("at") / length)))
        .select("partition", "offset")
    )
