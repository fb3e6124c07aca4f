"""End-to-end jobs: publish, collect, train and score.

Each job takes its inputs as frames or locations and its outputs as locations,
so the same code runs on a laptop folder or a cluster's shared storage.
Streaming jobs return the started query; pass ``trigger=None`` for a bounded
run that stops by itself, or an interval such as "10 seconds" to keep running.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Sequence

from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from relayscore.functions.json import frame_to_json, json_documents, parse_frame
from relayscore.functions.payloads import decode_utf8, format_message
from relayscore.operators import expected, linkage, models, quality, timelines
from relayscore.operators.records import DEFAULT_PREDICATE, filter_predicate, label_derive, parsed_records, table_replay
from relayscore.schema import DEFAULT_GROUP_ID, RECORD_FIELDS, RECORD_SCHEMA
from relayscore.session import finished, newest_version, scratch
from relayscore.sources import commits as commit_log
from relayscore.sources.csv_files import csv_json_values, csv_records
from relayscore.sources.topics import Topic, end_offsets, has_messages, json_messages, publish, read_topic, stream_topic
from relayscore.streaming import kept, sinks

SCORED_COLUMNS = (*RECORD_FIELDS, "label", "prediction")

# Schema of a scored message written back to a topic.
SCORED_SCHEMA = T.StructType(
    [*RECORD_SCHEMA.fields, T.StructField("label", T.IntegerType(), True), T.StructField("prediction", T.DoubleType(), True)]
)


def score_filtered(model: PipelineModel, log: DataFrame, predicate: str = DEFAULT_PREDICATE) -> DataFrame:
    """Parse, label, filter and score messages; a batch log or a stream alike."""
    records = label_derive(parsed_records(log))
    return models.score(model, filter_predicate(records, predicate)).select(*SCORED_COLUMNS)


def train_stream_model(training: DataFrame, inputs: Sequence[str] = models.STREAM_FEATURES, invalid: str = "skip") -> PipelineModel:
    """The stream scorer's model, fitted on typed records before any stream starts."""
    return models.fit_classifier(training, inputs, "Quantity", invalid=invalid)


def train_score_filtered_stream(
    spark: SparkSession,
    training: DataFrame,
    topic: Topic,
    sink: str,
    checkpoint: str,
    predicate: str = DEFAULT_PREDICATE,
    model: PipelineModel | None = None,
    trigger: str | None = None,
    starting: str = "earliest",
) -> StreamingQuery:
    """Fit on the table, then append the scores of the filtered topic stream to ``sink``."""
    model = model or train_stream_model(training)
    scored = score_filtered(model, stream_topic(spark, topic, starting, position=f"{checkpoint}-start"), predicate)
    return sinks.append_to_folder(scored, sink, checkpoint, trigger=trigger)


def parse_topic_stream(spark: SparkSession, topic: Topic, sink: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Append every message of the topic as a typed record to ``sink``."""
    return sinks.append_to_folder(parsed_records(stream_topic(spark, topic, "earliest")), sink, checkpoint, trigger=trigger)


def train_save_score_table(
    spark: SparkSession, table: DataFrame, model_path: str, export_path: str, overwrite: bool = False
) -> tuple[PipelineModel, DataFrame]:
    """Fit the table model, save it, score the same rows and export every scored row.

    Returns the model and the exported rows with ``n_scored``, their count.
    """
    model = models.fit_classifier(table, models.TABLE_FEATURES, "Quantity")
    models.save_model(model, model_path, overwrite)
    scored = models.score(model, label_derive(table)).select(*SCORED_COLUMNS)
    scored.write.parquet(export_path)
    exported = spark.read.parquet(export_path)
    n_scored = exported.select(F.count(F.lit(1))).scalar()
    return model, exported.withColumn("n_scored", n_scored)


def publish_csv(lines: DataFrame, topic: Topic, passes: int = 1, encoding: str = "ISO-8859-1") -> None:
    """Publish every CSV data line as a keyless JSON message, ``passes`` times."""
    values = table_replay(csv_json_values(lines, encoding).select("json"), passes)
    publish(json_messages(values, F.col("json")), topic)


def publish_table(table: DataFrame, topic: Topic) -> None:
    """Publish every row as one keyless JSON message of its columns."""
    publish(json_messages(table, frame_to_json(table)), topic)


def replay_periodically(spark: SparkSession, table: DataFrame, topic: Topic, checkpoint: str, interval: str = "20 seconds") -> StreamingQuery:
    """Publish the whole table once per trigger, like a producer that resends a file in passes.

    A rate source emits one row per micro-batch; each batch publishes one full
    pass, so n triggers give n copies of every row. The checkpoint keeps the
    pass count across restarts. Spark measures the interval from the start of
    one trigger to the next, not from the end of a pass.
    """
    ticks = spark.readStream.format("rate-micro-batch").option("rowsPerBatch", 1).load()

    def send(batch: DataFrame, epoch_id: int) -> None:
        publish_table(table, topic)

    return sinks.for_each_batch(ticks, send, checkpoint, trigger=interval)


def topic_records(spark: SparkSession, topic: Topic, schema: T.StructType, strict_floats: bool = False) -> DataFrame:
    """Read the topic from its first offset and parse every value against ``schema``."""
    return parse_frame(read_topic(spark, topic), decode_utf8("value"), schema, strict_floats=strict_floats)


def collect_topic(spark: SparkSession, topic: Topic, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land every message, from the earliest offset, as records in an append-only table."""
    stream = stream_topic(spark, topic, "earliest")
    records = json_documents(stream, decode_utf8("value")).select(*RECORD_FIELDS)
    return sinks.append_to_folder(records, table, checkpoint, trigger=trigger)


def follow_topic(spark: SparkSession, topic: Topic, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Land every message that arrives after the first start as a record with its partition and offset.

    The first start is saved beside the checkpoint, so messages that arrive while
    the job is stopped are landed by the next run.
    """
    stream = stream_topic(spark, topic, "latest", position=f"{checkpoint}-start")
    return sinks.append_to_folder(parsed_records(stream, keep=("partition", "offset")), table, checkpoint, trigger=trigger)


def collect_topic_for_group(
    spark: SparkSession,
    topic: Topic,
    commit_sources: Sequence[str],
    commit_path: str,
    table: str,
    group_id: str = DEFAULT_GROUP_ID,
) -> DataFrame:
    """Land the records the group has not read yet, then advance its position.

    Positions come from every commit source plus ``commit_path``, where the new
    commits are appended. Records are written before the commit, so a crash in
    between repeats rows rather than losing them.
    """
    commits = commit_log.read_commits(spark, [*commit_sources, commit_path])
    positions = {r["partition"]: r["position"] for r in commit_log.group_positions(commits, group_id, topic.name).collect()}
    # Both reads begin at the positions. The ends are fixed first: messages that arrive during the run belong to the next one.
    ends = {r["partition"]: r["latest"] for r in end_offsets(read_topic(spark, topic, starting=positions)).collect()}
    if ends or not finished(spark, table):
        unread = read_topic(spark, topic, starting=positions, ending={p: ends.get(p, o) for p, o in (positions | ends).items()})
        records = json_documents(unread.where(F.col("partition").isin([*ends])), decode_utf8("value")).select(*RECORD_FIELDS)
        records.write.mode("append").parquet(table)
        # The last messages are known from the ends, so the topic isn't read again for the commit.
        last = spark.createDataFrame([(p, end - 1) for p, end in ends.items()], "partition int, offset bigint")
        commit_log.commit_positions(last, group_id, commit_path, topic.name)
    return spark.read.parquet(table)


def hourly_totals(stream: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep messages, records and registered vehicles per UTC hour of the messages' timestamps in ``table``.

    There is no watermark: a message counts in its own hour however late it is
    read, and the state has one row per hour. Messages without records (null,
    empty or ``[]``) count as messages, which is why the two are counted apart.
    """
    none = F.lit(0).cast("long")
    messages = stream.select("timestamp", F.lit(1).cast("long").alias("m"), none.alias("r"), F.lit(None).cast("int").alias("Quantity"))
    records = json_documents(stream, decode_utf8("value"), keep=("timestamp",)).select("timestamp", none, F.lit(1).cast("long"), "Quantity")
    totals = messages.union(records).groupBy(F.window("timestamp", "1 hour")).agg(
        F.sum("m").alias("n_messages"), F.sum("r").alias("n_records"), F.sum("Quantity").alias("quantity")
    )
    return sinks.replace_table(totals.select(F.col("window.start").alias("hour_start"), "n_messages", "n_records", "quantity"), table, checkpoint, trigger)


def _keyed_records(stream: DataFrame) -> DataFrame:
    """Records with their place on the topic; those that lack a part of the key are left out."""
    records = json_documents(stream, decode_utf8("value"), keep=("timestamp", "partition", "offset"))
    return records.dropna(subset=timelines.RECORD_KEY)


def upsert_records(stream: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the newest Quantity and Pct of each year, month, make and model in ``table``.

    The newest record is that of the latest message timestamp, then of the
    largest partition, offset and place in the message, so the order in which
    messages are read doesn't matter. Read it with ``kept.read_kept``.
    """
    return kept.keep_by_key(_keyed_records(stream), table, checkpoint, timelines.RECORD_KEY, timelines.newest_figures, trigger=trigger)


def keep_figure_history(stream: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep all figures of each year, month, make and model in ``table``, with the time in which each was the newest.

    A message that is read late takes its place in time. Rows with ``changed`` are
    the spans; the others repeat the figures before them and are kept because a late
    message may come in between.
    """
    return kept.keep_by_key(_keyed_records(stream), table, checkpoint, timelines.RECORD_KEY, timelines.figure_history, trigger=trigger)


def keep_rewinds(commits: DataFrame, table: str, checkpoint: str, trigger: str | None = None) -> StreamingQuery:
    """Keep the commits of each group and partition in ``table``, and with a ``kind`` the places where it went backwards.

    Commits may arrive in any order and however late.
    """

    def merge(rows: DataFrame) -> DataFrame:
        every = rows.where("offset is not null").distinct()
        return every.unionByName(timelines.rewinds(every), allowMissingColumns=True)

    columns = [*timelines.COMMIT_KEY, "committed_at", "offset"]
    return kept.keep_by_key(commits.select(*columns), table, checkpoint, timelines.COMMIT_KEY, merge, trigger=trigger)


def drop_retried_sends(
    stream: DataFrame, output: str, checkpoint: str, within_seconds: int = 10, delay_seconds: int = 3 * 86_400, trigger: str | None = None
) -> StreamingQuery:
    """Pass on each message unless it repeats one that was sent at most ``within_seconds`` before or after it.

    The other message has the same partition, key and value and a smaller offset.
    Messages that are more than ``delay_seconds`` behind the latest one before them
    are passed on as they are. So only digests of younger messages need to be
    remembered; they lie beside the checkpoint, a version for each micro-batch. Each
    partition's messages must arrive by offset. A batch that is replayed after a
    crash finds its finished output and isn't written again.
    """
    memory = f"{checkpoint}-sends"

    def save(batch: DataFrame, epoch_id: int) -> None:
        spark, version = batch.sparkSession, f"{epoch_id:012d}"
        seen = newest_version(spark, memory, before=version)
        with scratch(spark, "sends") as keep:
            columns = ["partition", "offset", "timestamp", F.sha2("key", 256).alias("key"), F.sha2("value", 256).alias("value")]
            sends = keep(timelines.mark_outdated(batch.select(*columns), seen, delay_seconds)).where("not outdated").drop("outdated")
            if seen is not None:
                sends = sends.unionByName(seen)
            again = keep(timelines.retries(sends, within_seconds))
            if not finished(spark, f"{output}/{version}"):
                batch.join(again, ["partition", "offset"], "left_anti").select(*batch.columns).write.mode("append").parquet(f"{output}/{version}")
            if not finished(spark, f"{memory}/{version}"):
                latest = sends.groupBy("partition").agg(F.max("timestamp").alias("latest"))
                age = F.unix_seconds("latest") - F.unix_seconds("timestamp")
                young = sends.join(latest, "partition").where(age <= delay_seconds + within_seconds + 1)
                young.select(*sends.columns).write.mode("append").parquet(f"{memory}/{version}")

    return sinks.for_each_batch(stream, save, checkpoint, trigger)


def land_table(table: DataFrame, path: str) -> DataFrame:
    """Write ``table`` as the newest version under ``path``; readers keep the last one until it is finished."""
    version = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    table.write.parquet(f"{path}/{version}")
    return newest_version(table.sparkSession, path)


def score_expected_quantity(
    stream: DataFrame, training: DataFrame, model_path: str, output: str, checkpoint: str, trigger: str | None = None
) -> StreamingQuery:
    """Append every message's record with the quantity to expect of its year, month and make.

    The model at ``model_path`` is used; without one it is fitted on ``training`` and
    saved there before the stream starts, so a restart scores with the same model.
    """
    spark = training.sparkSession
    weights = newest_version(spark, model_path)
    if weights is None:
        weights = land_table(expected.fit_weights(training).coalesce(1), model_path)
    scored = expected.with_expected(parsed_records(stream, keep=("partition", "offset")), weights)
    return sinks.append_to_folder(scored.select("partition", "offset", *RECORD_FIELDS, "expected"), output, checkpoint, trigger=trigger)


def refit_expected_quantity(registrations: DataFrame, records: DataFrame, model_path: str, year: int = 2025) -> DataFrame:
    """Refit the count model at ``model_path`` with ``records`` too, and keep the better one there.

    Both are fitted on years before ``year`` and compared on the registrations of that
    year; see ``expected.compare_models`` for the rows returned. Without a saved model,
    one is fitted on the registrations alone and saved first. Versions of the model lie
    side by side, so a job that is reading one isn't disturbed.
    """
    earlier = F.col("Year") < year
    saved = newest_version(registrations.sparkSession, model_path)
    if saved is None:
        saved = land_table(expected.fit_weights(registrations.where(earlier)).coalesce(1), model_path)
    known = registrations.select(*RECORD_FIELDS)
    refitted = expected.fit_weights(known.union(records.select(*RECORD_FIELDS)).where(earlier))
    test = expected.training_rows(known.where(F.col("Year") == year))
    report = expected.compare_models({"saved": saved, "refitted": refitted}, test)
    if report.where("kept").first()["model"] == "refitted":
        land_table(refitted.coalesce(1), model_path)
    return report


def repair_quarantined(quarantine: DataFrame, topic: Topic, path: str) -> DataFrame:
    """Publish what can be read of quarantined messages without loss; the others stay in quarantine.

    ``topic`` gets one JSON message per record. Its key names the message that the
    record came from, so another run, also after a crash, publishes only what isn't
    there yet. The messages without a repair are the newest version under
    ``{path}/quarantine``. Returns the repaired records, from ``{path}/records``.
    """
    spark = quarantine.sparkSession
    with scratch(spark, "repairs") as keep:
        read = keep(quality.repair_messages(quarantine))
        found = read.select("partition", "offset", F.posexplode("records").alias("item", "record"))
        records = land_table(found.select("partition", "offset", "item", "record.*"), f"{path}/records")
        land_table(read.where("records is null").drop("records"), f"{path}/quarantine")
    source = F.concat_ws("-", "partition", "offset", "item")
    messages = json_messages(records, frame_to_json(records.select(*RECORD_FIELDS)), source).dropDuplicates(["key"])
    if has_messages(spark, topic):
        messages = messages.join(read_topic(spark, topic).select("key"), "key", "left_anti")
    if not messages.isEmpty():
        publish(messages, topic)
    return records


def trace_sent_records(sent: DataFrame, received: DataFrame, output: str, limit: float = 0.001) -> DataFrame:
    """Tell for each sent record whether it was received, changed or lost; see ``linkage.trace_records``."""
    with scratch(sent.sparkSession, "trace") as keep:
        linkage.trace_records(sent, received, keep, limit).write.parquet(output)
    return sent.sparkSession.read.parquet(output)


def evaluate_held_out_year(spark: SparkSession, table: DataFrame, output: str, year: int = 2025) -> DataFrame:
    """Fit on the years before ``year`` and score the others, without the label among the features.

    Every scored row carries ``mean_error``, the mean distance of predictions
    from Quantity, and ``guess_error``, the same when the median of the training
    rows is the prediction. Rows with a null or NaN among Year, Month, Quantity
    and Pct take no part. Scored rows are written to ``output`` once.
    """
    complete = table.dropna(subset=["Year", "Month", "Quantity", "Pct"])
    training = complete.where(F.col("Year") < year)
    model = models.fit_classifier(training, ("Year", "Month", "Pct"), "Quantity")
    models.score(model, complete.where(F.col("Year") >= year)).select(*RECORD_FIELDS, "prediction").write.parquet(output)
    scored = spark.read.parquet(output)
    middle = training.agg(F.median("Quantity")).first()[0]
    errors = [F.avg(F.abs(guess - F.col("Quantity"))) for guess in (F.col("prediction"), F.lit(middle))]
    mean_error, guess_error = (scored.select(e).scalar() for e in errors)
    return scored.withColumn("mean_error", mean_error).withColumn("guess_error", guess_error)


def export_result(spark: SparkSession, result: DataFrame, path: str, fmt: str = "parquet", preview: int = 0) -> DataFrame:
    """Write every row of ``result``, untruncated, to a new folder and return it read back.

    The executors write their own rows; nothing is gathered on the driver. A
    positive ``preview`` also shows that many rows, cells unshortened.
    """
    result.write.format(fmt).save(path)
    written = spark.read.format(fmt).schema(result.schema).load(path) if fmt != "parquet" else spark.read.parquet(path)
    if preview > 0:
        written.show(preview, truncate=False)
    return written


def print_topic(spark: SparkSession, topic: Topic, output: str, strict: bool = True, preview: int = 20) -> DataFrame:
    """Print every non-null message from the earliest offset as the console clients do.

    Every line (the clients' prefix and the decoded payload) is written to
    ``output`` by the executors, in offset order within each topic partition,
    and the first ``preview`` lines are shown on the console; no line passes
    through the driver otherwise. With ``strict`` the job fails on a payload
    that is not valid UTF-8, before anything is written.
    """
    log = read_topic(spark, topic).where(F.col("value").isNotNull())
    lines = log.select("partition", "offset", format_message("value", strict=strict).alias("line"))
    # A range sort on (partition, offset) splits a large topic partition over many tasks.
    lines.orderBy("partition", "offset").write.parquet(output)
    printed = spark.read.parquet(output)
    printed.show(preview, truncate=False)
    return printed


def score_csv_with_saved_model(spark: SparkSession, lines: DataFrame, model_path: str, output: str) -> DataFrame:
    """Score CSV records with the model saved at ``model_path`` and write every scored row."""
    model = models.load_model(model_path)
    rows = csv_records(lines).where(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Quantity").isNotNull())
    models.score(model, rows).select(*RECORD_FIELDS, "prediction").write.parquet(output)
    return spark.read.parquet(output)
