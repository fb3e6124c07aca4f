"""Stream sinks and how queries run.

Every query keeps its read position in a checkpoint. Bounded runs use
``trigger(availableNow=True)``: they read what is there, commit and stop by
themselves, and the next run on the same checkpoint continues from there.

File sinks are exactly-once. Sinks written through ``foreachBatch`` (topic
write-back) are at-least-once: a batch replayed after a crash may be written
again, while a clean stop and restart writes nothing twice.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from relayscore.functions.json import frame_to_json
from relayscore.sources.topics import Topic, json_messages, publish


def _trigger(writer: DataStreamWriter, trigger: str | None) -> DataStreamWriter:
    """``None`` reads what is available and stops; otherwise a processing-time interval."""
    if trigger is None:
        return writer.trigger(availableNow=True)
    return writer.trigger(processingTime=trigger)


def append_to_folder(
    stream: DataFrame, path: str, checkpoint: str, fmt: str = "parquet", trigger: str | None = None, name: str | None = None
) -> StreamingQuery:
    """Append each micro-batch's new rows to a folder of files; exactly-once."""
    writer = stream.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    return _trigger(writer, trigger).start(path)


def for_each_batch(
    stream: DataFrame, handle: Callable[[DataFrame, int], None], checkpoint: str, trigger: str | None = None, output_mode: str = "append"
) -> StreamingQuery:
    """Run ``handle(batch, epoch_id)`` on every micro-batch."""
    writer = stream.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint).foreachBatch(handle)
    return _trigger(writer, trigger).start()


def console_append(
    stream: DataFrame, record: str, checkpoint: str, rows: int = 20, truncate: bool = True, trigger: str | None = None
) -> StreamingQuery:
    """Keep every row of each micro-batch in ``record`` and show the first ``rows`` of them on the console.

    The executors write their own rows, to a folder per batch; only the preview
    is read back to the driver. A batch that is replayed after a crash finds its
    finished folder and isn't written again, so every row is kept once.
    """

    def emit(batch: DataFrame, epoch_id: int) -> None:
        path = f"{record}/batch={epoch_id}"
        spark = batch.sparkSession
        finished = spark._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
        if not finished.getFileSystem(spark._jsc.hadoopConfiguration()).exists(finished):
            batch.write.mode("append").parquet(path)
        print(f"Batch: {epoch_id}")
        spark.read.schema(batch.schema).parquet(path).show(rows, truncate)

    return for_each_batch(stream, emit, checkpoint, trigger)


def write_back(stream: DataFrame, topic: Topic, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Publish every row as one keyless JSON message of its columns to ``topic``.

    Kafka gets Spark's Kafka sink (at-least-once). A folder topic is appended to
    per micro-batch with offsets continuing the topic; a clean stop and restart
    adds nothing twice.
    """
    messages = json_messages(stream, frame_to_json(stream))
    if topic.is_kafka:
        writer = (
            messages.writeStream.format("kafka")
            .option("kafka.bootstrap.servers", topic.servers)
            .option("topic", topic.name)
            .option("checkpointLocation", checkpoint)
        )
        return _trigger(writer, trigger).start()

    def send(batch: DataFrame, epoch_id: int) -> None:
        batch = batch.persist()
        publish(batch, topic)
        batch.unpersist()

    return for_each_batch(messages, send, checkpoint, trigger)


def running_count(stream: DataFrame, name: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the number of rows delivered so far as the in-memory table ``name`` (one row, ``n``).

    A streaming aggregate holds the count in the state store under the
    checkpoint, so it continues across restarts; the memory sink in complete
    mode holds only the current total, one row.
    """
    from pyspark.sql import functions as F

    counts = stream.groupBy().agg(F.count(F.lit(1)).alias("n"))
    writer = counts.writeStream.format("memory").queryName(name).outputMode("complete").option("checkpointLocation", checkpoint)
    return _trigger(writer, trigger).start()


def replace_table(aggregate: DataFrame, path: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the current result of a streaming aggregate as a table under ``path``.

    The state behind the aggregate is in the checkpoint, so a restart continues
    it. Every micro-batch that brings messages writes the whole result as a new
    version in a folder of its own: readers never see half a table, and a batch
    that is replayed after a crash writes the same rows again beside it. Read it
    with ``relayscore.session.newest_version``.
    """

    def save(batch: DataFrame, epoch_id: int) -> None:
        batch.write.parquet(f"{path}/{epoch_id:012d}-{uuid.uuid4().hex[:8]}")

    return for_each_batch(aggregate, save, checkpoint, trigger, output_mode="complete")


def run_to_end(query: StreamingQuery) -> StreamingQuery:
    """Wait for a bounded query to stop by itself; re-raise its failure."""
    query.awaitTermination()
    error = query.exception()
    if error is not None:
        raise error
    return query


def run_until_stopped(query: StreamingQuery) -> None:
    """Block until the query ends; an interrupt stops it cleanly."""
    try:
        query.awaitTermination()
    except KeyboardInterrupt:
        query.stop()
