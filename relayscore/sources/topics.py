"""Message topics.

A topic is either a Kafka topic or a folder of Parquet files that hold Kafka's
message envelope (``key, value, topic, partition, offset, timestamp,
timestampType``). Everything downstream needs only that envelope, so both kinds
read and write through the same functions. Kafka needs the connector on the
classpath (``relayscore.session.KAFKA_PACKAGE``); folders work everywhere and
are what file-drop ingestion and the tests use.

A new stream starts behind the newest message unless ``starting`` says otherwise.
A difference to keep in mind: the file sink is exactly-once while the Kafka sink is
at-least-once. A folder topic takes one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from relayscore.operators.layout import dealt
from relayscore.schema import DEFAULT_TOPIC, ENVELOPE_COLUMNS, ENVELOPE_SCHEMA
from relayscore.session import newest_version, remove_own, scratch

# monotonically_increasing_id() keeps the row's index within its task in the low 33 bits.
_ROW_BITS = 33
# The folder inside a folder topic that keeps the next offsets; Spark's readers skip names with an underscore.
NOTES = "_next_offsets"


@dataclass(frozen=True)
class Topic:
    """Where a topic lives: Kafka servers, or a folder of envelope Parquet files.

    ``partitions`` is the topic's number of partitions; for Kafka it may stay open.
    """

    name: str = DEFAULT_TOPIC
    path: str | None = None
    files: str | None = None
    servers: str | None = None
    partitions: int | None = 3
    options: Mapping[str, str] = field(default_factory=dict)

    @classmethod
    def kafka(cls, servers: str, name: str = DEFAULT_TOPIC, partitions: int | None = None, **options: str) -> Topic:
        """A Kafka topic; with its number of ``partitions``, bounded reads fetch only the offsets they want."""
        return cls(name=name, servers=servers, partitions=partitions, options=options)

    @classmethod
    def folder(cls, path: str, name: str = DEFAULT_TOPIC, files: str | None = None, partitions: int = 3) -> Topic:
        """A Parquet folder; ``files`` is a name pattern for topics that share a folder, each in files or folders of its own."""
        return cls(name=name, path=path, files=files, partitions=partitions)

    @property
    def is_kafka(self) -> bool:
        return self.servers is not None

    @property
    def location(self) -> str:
        """What Spark's readers read of a folder topic."""
        return named_in(self.path, self.files) if self.files else self.path


def named_in(folder: str, name: str) -> str:
    """The tables called ``name`` in ``folder``, each a single file or a folder of files.

    Streams don't take the plain path of a single file, but they take a pattern, hence the braces.
    """
    return f"{folder}/{{{name}}}"


def _kafka_options(topic: Topic) -> dict[str, str]:
    return {"kafka.bootstrap.servers": topic.servers, "subscribe": topic.name, **topic.options}


def kafka_offsets(topic: Topic, offsets: Mapping[int, int] | None, otherwise: str) -> str:
    """Kafka's text for a start or an end; ``otherwise`` is "earliest" or "latest".

    Kafka wants every partition named, so single offsets are used only when the
    topic states how many it has.
    """
    if not offsets or topic.partitions is None:
        return otherwise
    open_end = {"earliest": -2, "latest": -1}[otherwise]
    return json.dumps({topic.name: {str(p): int(offsets.get(p, open_end)) for p in range(topic.partitions)}})


def read_topic(
    spark: SparkSession,
    topic: Topic,
    starting: Mapping[int, int] | None = None,
    ending: Mapping[int, int] | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """The topic as a bounded table, from the earliest offsets to the ends seen at start.

    ``starting`` (inclusive) and ``ending`` (exclusive) map partitions to offsets;
    partitions not named keep the earliest and the end. Kafka splits its
    partitions into one task per core. ``partitions`` deals out a folder's
    messages to so many tasks, for topics in fewer files than there are cores.
    """
    if topic.is_kafka:
        reader = spark.read.format("kafka").options(**_kafka_options(topic))
        reader = reader.option("startingOffsets", kafka_offsets(topic, starting, "earliest"))
        reader = reader.option("endingOffsets", kafka_offsets(topic, ending, "latest"))
        reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
        return offset_range(reader.load().select(*ENVELOPE_COLUMNS), starting, ending)
    df = spark.read.schema(ENVELOPE_SCHEMA).parquet(topic.location).select(*ENVELOPE_COLUMNS)
    return dealt(offset_range(df, starting, ending), partitions)


def offset_range(df: DataFrame, starting: Mapping[int, int] | None = None, ending: Mapping[int, int] | None = None) -> DataFrame:
    """Messages with start <= offset < end in their partition.

    The bounds become plain comparisons on ``partition`` and ``offset``, which
    the Parquet scan pushes down to skip row groups outside the range.
    """
    if starting:
        df = df.where(_bounded(starting, lambda o: F.col("offset") >= F.lit(int(o))))
    if ending:
        df = df.where(_bounded(ending, lambda o: F.col("offset") < F.lit(int(o))))
    return df


def _bounded(offsets: Mapping[int, int], test) -> Column:
    named = [int(p) for p in offsets]
    cond = ~F.col("partition").isin(named)
    for p, o in offsets.items():
        cond = cond | ((F.col("partition") == F.lit(int(p))) & test(o))
    return cond


def stream_topic(
    spark: SparkSession,
    topic: Topic,
    starting: str = "latest",
    max_per_trigger: int | None = None,
    position: str | None = None,
    partitions: int | None = None,
) -> DataFrame:
    """Subscribe to the topic as a stream of envelopes.

    ``starting`` is "earliest" or "latest" (only messages that arrive after the
    subscription). ``max_per_trigger`` bounds a micro-batch: offsets for Kafka,
    files for a folder.

    A restarted job must not take the newest message of that moment for its
    start. Kafka's checkpoint sees to that; for a folder, name a ``position``
    folder beside the checkpoint, where the first start is saved and found again.

    Kafka splits topic partitions into one task per core. ``partitions`` deals
    out each micro-batch of a folder to so many tasks, for topics that arrive in
    fewer files than there are cores.
    """
    if topic.is_kafka:
        reader = spark.readStream.format("kafka").options(**_kafka_options(topic)).option("startingOffsets", starting)
        reader = reader.option("minPartitions", str(spark.sparkContext.defaultParallelism))
        if max_per_trigger:
            reader = reader.option("maxOffsetsPerTrigger", str(max_per_trigger))
        return reader.load().select(*ENVELOPE_COLUMNS)
    reader = spark.readStream.schema(ENVELOPE_SCHEMA)
    if max_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_per_trigger))
    df = reader.parquet(topic.location).select(*ENVELOPE_COLUMNS)
    if starting == "latest":
        df = offset_range(df, starting=_first_start(spark, topic, position))
    return dealt(df, partitions)


def _first_start(spark: SparkSession, topic: Topic, position: str | None) -> dict[int, int]:
    """The topic's end offsets when the subscription first started, one per partition."""
    schema = "partition int, latest bigint"
    if position and _readable(lambda: spark.read.schema(schema).parquet(position)):
        return {r["partition"]: r["latest"] for r in spark.read.schema(schema).parquet(position).collect()}
    ends = {}
    if _folder_has_data(spark, topic):
        ends = {r["partition"]: r["latest"] for r in end_offsets(read_topic(spark, topic)).collect()}
    if position:
        spark.createDataFrame(list(ends.items()), schema).coalesce(1).write.parquet(position)
    return ends


def end_offsets(log: DataFrame) -> DataFrame:
    """Per partition: the smallest offset, one past the largest, and the message count."""
    return log.groupBy("partition").agg(
        F.min("offset").alias("earliest"),
        (F.max("offset") + 1).alias("latest"),
        F.count(F.lit(1)).alias("n_messages"),
    )


def _readable(table: Callable[[], DataFrame]) -> bool:
    try:
        table().limit(1).count()
    except Exception as error:
        if "PATH_NOT_FOUND" in str(error) or "UNABLE_TO_INFER_SCHEMA" in str(error):
            return False
        raise
    return True


def _folder_has_data(spark: SparkSession, topic: Topic) -> bool:
    return _readable(lambda: read_topic(spark, topic))


def has_messages(spark: SparkSession, topic: Topic) -> bool:
    """Whether the topic can be read; a folder that nothing was published to can't."""
    return topic.is_kafka or _folder_has_data(spark, topic)


def with_offsets(messages: DataFrame, topic: Topic, start: DataFrame | None = None) -> DataFrame:
    """Give messages a partition and gap-free offsets that continue ``start``.

    ``messages`` is a stored table with ``_row``, the number that each row got
    when it was stored. The table is read twice, to count and to write, and a
    number that was computed anew could differ between the two.
    Keyless messages go to partition (task mod n), so a task's rows are one run
    of offsets and need no shuffle; keyed messages go to hash(key) mod n.
    Only per-task row counts are aggregated, and the table of offset bases that
    is joined back has at most (tasks x partitions) rows.
    """
    n = topic.partitions
    rows = messages.withColumn("_task", F.shiftright(F.col("_row"), _ROW_BITS))
    rows = rows.withColumn(
        "partition",
        F.when(F.col("key").isNull(), F.pmod(F.col("_task"), F.lit(n))).otherwise(F.pmod(F.hash("key"), F.lit(n))).cast("int"),
    )
    index = F.col("_row").bitwiseAND(F.lit((1 << _ROW_BITS) - 1))
    if not messages.where(F.col("key").isNotNull()).isEmpty():
        # Keys send a task's rows to several partitions, so they are numbered in each.
        index = F.row_number().over(Window.partitionBy("partition", "_task").orderBy("_row")) - 1
    rows = rows.withColumn("_index", index)
    counts = rows.groupBy("partition", "_task").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy("partition").orderBy("_task").rowsBetween(Window.unboundedPreceding, -1)
    bases = counts.withColumn("_base", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if start is not None:
        bases = bases.join(start.select("partition", F.col("latest").alias("_start")), "partition", "left")
        bases = bases.withColumn("_base", F.col("_base") + F.coalesce(F.col("_start"), F.lit(0)))
    out = rows.join(bases.select("partition", "_task", "_base"), ["partition", "_task"])
    return out.withColumn("offset", (F.col("_base") + F.col("_index")).cast("bigint"))


def publish(messages: DataFrame, topic: Topic) -> None:
    """Append messages (``value`` bytes and an optional ``key``) to the topic."""
    if "key" not in messages.columns:
        messages = messages.withColumn("key", F.lit(None).cast("binary"))
    messages = messages.select(F.col("key").cast("binary"), F.col("value").cast("binary"))
    if topic.is_kafka:
        options = {k: v for k, v in _kafka_options(topic).items() if k != "subscribe"}
        messages.write.format("kafka").options(**options).option("topic", topic.name).save()
        return
    spark = messages.sparkSession
    start = next_offsets(spark, topic) if _folder_has_data(spark, topic) else None
    with scratch(spark, "publish") as keep:
        stored = keep(messages.withColumn("_row", F.monotonically_increasing_id()))
        envelope = with_offsets(stored, topic, start).select(
            "key",
            "value",
            F.lit(topic.name).alias("topic"),
            "partition",
            "offset",
            F.current_timestamp().alias("timestamp"),
            F.lit(0).alias("timestampType"),
        )
        envelope.write.mode("append").parquet(topic.path)
    _note_offsets(next_offsets(spark, topic), topic)


def next_offsets(spark: SparkSession, topic: Topic) -> DataFrame:
    """(partition, latest) of a folder topic: the offset that its next message gets.

    Every publish notes them beside the messages. The note is a lower bound: a
    publish that was cut short, or files that something else dropped into the
    folder, may lie beyond it. So the offsets from the note on are looked up, and
    the Parquet statistics keep that scan away from the messages before it.
    """
    notes = newest_version(spark, f"{topic.path}/{NOTES}/{topic.name}")
    if notes is None:
        return end_offsets(read_topic(spark, topic)).select("partition", "latest")
    noted = {r["partition"]: r["latest"] for r in notes.collect()}
    later = end_offsets(read_topic(spark, topic, starting=noted)).select("partition", "latest")
    return notes.union(later).groupBy("partition").agg(F.max("latest").alias("latest"))


# The last note that this process wrote for each topic.
_own_notes: dict[str, str] = {}


def _note_offsets(offsets: DataFrame, topic: Topic) -> None:
    """Note the next offsets, one row per topic partition, under a name that sorts behind the earlier notes.

    The note that this process wrote before is removed, so a stream that appends for
    months leaves one note to look for.
    """
    rows = offsets.collect()
    version = f"{sum(r['latest'] for r in rows):020d}-{uuid.uuid4().hex[:8]}"
    stored = offsets.sparkSession.createDataFrame(rows, "partition int, latest bigint").coalesce(1)
    notes = f"{topic.path}/{NOTES}/{topic.name}"
    stored.write.parquet(f"{notes}/{version}")
    if notes in _own_notes:
        remove_own(offsets.sparkSession, f"{notes}/{_own_notes[notes]}")
    _own_notes[notes] = version


def json_messages(df: DataFrame, value: Column, key: Column | None = None) -> DataFrame:
    """Frame the ``value`` text (and optional key text) as UTF-8 message bytes."""
    key_col = F.encode(key, "UTF-8") if key is not None else F.lit(None).cast("binary")
    return df.select(key_col.alias("key"), F.encode(value, "UTF-8").alias("value"))
