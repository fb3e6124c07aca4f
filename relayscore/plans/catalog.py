"""Named queries over a folder of tables.

Each function takes a session and the folder that holds the tables
(``car_topic_log``, ``registrations``, ``registration_csv_lines``,
``consumer_commits``, ``events``, one Parquet file each) and returns a frame.
Queries that write (topics, sinks, models, checkpoints) do so in a new folder
under the session's checkpoint directory and return what they wrote, read back.
Tables are read as they are stored; the setting ``spark.relayscore.partitions``
deals each out to so many tasks, for tables in fewer files than there are cores.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.functions import json as jsonf
from relayscore.functions import payloads
from relayscore.operators import drift, forecast, models, quality, records, sketches, timelines, totals
from relayscore.operators.layout import dealt, session_partitions
from relayscore.plans import jobs
from relayscore.schema import DEFAULT_GROUP_ID, DEFAULT_TOPIC, ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA
from relayscore.session import newest_version, run_folder
from relayscore.sources import commits as commit_log
from relayscore.sources import csv_files, topics
from relayscore.streaming import kept, sinks

TOPIC_LOG = "car_topic_log"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return dealt(spark.read.parquet(f"{folder}/{name}.parquet"), session_partitions(spark))


def topic_log(folder: str) -> topics.Topic:
    """The message log stored in ``folder`` as a topic that streams can subscribe to."""
    return topics.Topic.folder(folder, DEFAULT_TOPIC, files=f"{TOPIC_LOG}.parquet")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return topics.read_topic(spark, topic_log(folder), partitions=session_partitions(spark))


def _stream(spark: SparkSession, folder: str) -> DataFrame:
    """The message log as a stream from its first message."""
    return topics.stream_topic(spark, topic_log(folder), "earliest", partitions=session_partitions(spark))


def _no_null_features(df: DataFrame, features=models.TABLE_FEATURES) -> DataFrame:
    cond = F.lit(True)
    for f in features:
        cond = cond & F.col(f).isNotNull() & ~F.isnan(F.col(f).cast("double"))
    return df.where(cond)


# ---- payloads and JSON -------------------------------------------------------


def json_parse(spark: SparkSession, folder: str) -> DataFrame:
    """Each message's payload as one record, keyed by partition and offset."""
    return records.parsed_records(_log(spark, folder), keep=("partition", "offset"))


def json_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Zero or more records per message: one per array element, none for empty payloads."""
    log = _log(spark, folder)
    return jsonf.json_documents(log, payloads.decode_utf8("value"), keep=("partition", "offset"))


def json_parse_flag_corrupt(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records with a flag for text or values that do not fit the record schema."""
    return quality.flag_corrupt(_log(spark, folder))


def row_to_json(spark: SparkSession, folder: str) -> DataFrame:
    """Each registration as one JSON object, nulls written out."""
    regs = table(spark, folder, "registrations")
    return regs.select(jsonf.frame_to_json(regs).alias("payload"))


def payload_encode(spark: SparkSession, folder: str) -> DataFrame:
    """Each make as UTF-8 payload bytes."""
    regs = table(spark, folder, "registrations")
    return regs.select("Make", payloads.encode_utf8("Make").alias("payload"))


def payload_decode(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload as text, invalid bytes replaced."""
    return _log(spark, folder).select("partition", "offset", payloads.decode_utf8("value").alias("text"))


def payload_decode_strict(spark: SparkSession, folder: str) -> DataFrame:
    """Each payload as text; the query fails on the first payload that is not valid UTF-8."""
    return _log(spark, folder).select("partition", "offset", payloads.decode_utf8_strict("value").alias("text"))


def message_format(spark: SparkSession, folder: str) -> DataFrame:
    """Each message as the clients print it: prefix and decoded payload."""
    return _log(spark, folder).select("partition", "offset", payloads.format_message("value").alias("line"))


def print_topic_messages(spark: SparkSession, folder: str, strict: bool = True) -> DataFrame:
    """Every non-null message from the earliest offset as a printed line, in offset order per partition."""
    return jobs.print_topic(spark, topic_log(folder), f"{run_folder(spark, 'print_topic')}/lines", strict)


def struct_flatten(spark: SparkSession, folder: str) -> DataFrame:
    """The parsed struct's fields promoted to columns, every other column dropped."""
    log = _log(spark, folder)
    parsed = records.parsed_records(log, keep=log.columns)
    data = F.when(F.col("value").isNull(), F.lit(None).cast(RECORD_SCHEMA)).otherwise(F.struct(*RECORD_FIELDS))
    return records.struct_flatten(parsed.select(*log.columns, data.alias("data")), "data")


def invalid_utf8_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Messages whose payload is not valid UTF-8."""
    return quality.invalid_utf8_messages(_log(spark, folder))


def quarantine_bad_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Write good messages as typed rows and bad ones with a reason; return the quarantine."""
    out = run_folder(spark, "quarantine_bad_messages")
    _, quarantine = quality.write_split_messages(_log(spark, folder), f"{out}/messages")
    return quality.read_quarantine(spark, quarantine)


def repair_quarantined_messages(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the quarantined records that can be read without loss; a second run publishes nothing."""
    out = run_folder(spark, "repair_quarantined")
    topic = topics.Topic.folder(f"{out}/topic", "registrations_repaired")
    quarantine = quarantine_bad_messages(spark, folder)
    for _ in range(2):
        repaired = jobs.repair_quarantined(quarantine, topic, f"{out}/repairs")
    return repaired


def payload_schema_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Day by day, the payloads' keys and kinds of value, and which of them are new."""
    return quality.payload_schema_by_day(_log(spark, folder))


def mistyped_field_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Per record field: values present and values lost to a wrong type."""
    return quality.mistyped_field_audit(_log(spark, folder))


def schema_drift_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Top-level keys outside the record schema and how many messages carry each."""
    return quality.schema_drift_keys(_log(spark, folder))


def replayed_payload_report(spark: SparkSession, folder: str) -> DataFrame:
    """Repeated payloads with their copy counts, partitions and retried sends."""
    return quality.replayed_payloads(_log(spark, folder))


def make_spelling_variants(spark: SparkSession, folder: str) -> DataFrame:
    """Makes that arrive on the topic spelled in more than one way."""
    return quality.spelling_variants(records.parsed_records(_log(spark, folder)), "Make")


def monthly_make_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations on the topic per year, month and make, replays and resends counted once."""
    return totals.monthly_totals(_log(spark, folder), table(spark, folder, "send_receipts"))


def make_market_share(spark: SparkSession, folder: str) -> DataFrame:
    """Each make's yearly registrations, market share, rank and growth."""
    return totals.market_share(table(spark, folder, "registrations"))


def forecast_make_registrations(spark: SparkSession, folder: str) -> DataFrame:
    """Each make's registrations to expect in the next twelve months, and when its level changed most."""
    return forecast.forecast_makes(table(spark, folder, "registrations"))


def _as_sent(rows: DataFrame) -> DataFrame:
    """CSV records as the producer sends them: the text NA is a null."""
    return rows.withColumns({c: F.nullif(F.col(c), F.lit("NA")) for c in ("Make", "Model")})


def reconcile_csv_with_topic(spark: SparkSession, folder: str) -> DataFrame:
    """CSV records that the topic lacks or holds fewer times than the files."""
    sent = _as_sent(csv_scan_typed(spark, folder, "ISO-8859-1"))
    return records.missing_records(sent, json_documents(spark, folder).select(*RECORD_FIELDS))


def audit_sent_files(spark: SparkSession, folder: str, limit: float = 0.001) -> DataFrame:
    """For every line of the files that were sent: is its record on the topic, there with other values, or missing?"""
    lines = table(spark, folder, "sent_csv_lines")
    sent = _as_sent(csv_files.csv_records(lines, encoding="ISO-8859-1", keep_position=True))
    # Integers may have been written with a fraction of 0, as in 2017.0.
    wide = T.StructType([T.StructField(f.name, T.DoubleType() if f.dataType == T.IntegerType() else f.dataType) for f in RECORD_SCHEMA])
    received = jsonf.json_documents(_log(spark, folder), payloads.decode_utf8("value"), wide, keep=("partition", "offset"))
    whole = {f.name: F.when(F.col(f.name) == F.floor(f.name), F.col(f.name).try_cast("int")) for f in RECORD_SCHEMA if f.dataType == T.IntegerType()}
    return jobs.trace_sent_records(sent, received.withColumns(whole), f"{run_folder(spark, 'audit_sent')}/lines", limit)


def training_stream_drift(spark: SparkSession, folder: str) -> DataFrame:
    """How far each model feature on the topic has moved from the CSV records that the model is fitted on."""
    counts = drift.value_counts(_training_records(spark, folder), json_parse(spark, folder), models.STREAM_FEATURES)
    path = run_folder(spark, "training_stream_drift")
    counts.write.parquet(path)
    return drift.feature_drift(spark.read.parquet(path))


# ---- CSV ---------------------------------------------------------------------


def _lines(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "registration_csv_lines")


def csv_scan_typed(spark: SparkSession, folder: str, encoding: str = "UTF-8") -> DataFrame:
    """The CSV data lines bound to the record schema by position."""
    return csv_files.csv_records(_lines(spark, folder), RECORD_SCHEMA, encoding)


def csv_scan_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """The CSV files read as Latin-1 with names from a header and types from the values."""
    return csv_files.csv_inferred(_lines(spark, folder))


def csv_header_validate(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's header checked against the record's field names."""
    return quality.csv_header_report(_lines(spark, folder))


def csv_encoding_detect(spark: SparkSession, folder: str) -> DataFrame:
    """Each file's bytes: plain ASCII, valid UTF-8, or Latin-1."""
    return quality.csv_encoding_report(_lines(spark, folder))


def csv_to_parquet_landing(spark: SparkSession, folder: str) -> DataFrame:
    """Land the CSV records as a typed Parquet table; another run replaces them."""
    return jobs.land_table(csv_scan_typed(spark, folder), f"{run_folder(spark, 'csv_landing')}/registrations")


def csv_bad_lines_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Write clean CSV lines as typed rows and bad lines to a quarantine; return the quarantine."""
    out = run_folder(spark, "csv_quarantine")
    _, quarantine = quality.write_split_csv_lines(_lines(spark, folder), f"{out}/lines")
    return quality.read_csv_quarantine(spark, quarantine)


# ---- record transforms -------------------------------------------------------


def label_derive(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with the integer label derived from Quantity."""
    return records.label_derive(table(spark, folder, "registrations"))


def filter_predicate(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with Quantity above 50."""
    return records.filter_predicate(table(spark, folder, "registrations"))


def row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The number of registrations."""
    return records.row_count(table(spark, folder, "registrations"))


def union_accumulate(spark: SparkSession, folder: str) -> DataFrame:
    """An empty record table, the registrations and the parsed messages, unioned by position."""
    parsed = records.parsed_records(_log(spark, folder))
    return records.union_accumulate(spark, [table(spark, folder, "registrations"), parsed])


def table_replay(spark: SparkSession, folder: str, passes: int = 3) -> DataFrame:
    """Every registration once per pass."""
    return records.table_replay(table(spark, folder, "registrations"), passes)


def result_export(spark: SparkSession, folder: str) -> DataFrame:
    """Write every parsed record, untruncated, to a folder and read it back."""
    return jobs.export_result(spark, records.parsed_records(_log(spark, folder)), run_folder(spark, "result_export"))


# ---- topics ------------------------------------------------------------------


def topic_backlog_scan(spark: SparkSession, folder: str) -> DataFrame:
    """The whole topic, from the earliest message to the ends seen at the start."""
    return _log(spark, folder)


def topic_offset_range_scan(spark: SparkSession, folder: str, starting=None, ending=None) -> DataFrame:
    """Messages between per-partition start (inclusive) and end (exclusive) offsets."""
    return topics.read_topic(spark, topic_log(folder), starting, ending, session_partitions(spark))


def topic_end_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Per partition: earliest offset, next offset and message count."""
    return topics.end_offsets(_log(spark, folder))


def topic_publish(spark: SparkSession, folder: str) -> DataFrame:
    """Publish every registration as a keyless JSON message; return the topic's key and value."""
    topic = topics.Topic.folder(run_folder(spark, "topic_publish"), "registrations")
    jobs.publish_table(table(spark, folder, "registrations"), topic)
    return topics.read_topic(spark, topic).select("key", "value")


def publish_csv_to_topic(spark: SparkSession, folder: str, passes: int = 1) -> DataFrame:
    """Publish every CSV data line as a JSON message with inferred types; return key and value."""
    topic = topics.Topic.folder(run_folder(spark, "publish_csv"), "registrations_csv")
    jobs.publish_csv(_lines(spark, folder), topic, passes)
    return topics.read_topic(spark, topic).select("key", "value")


def events_topic_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Send the events table through publish, read and parse with its own schema."""
    events = table(spark, folder, "events")
    topic = topics.Topic.folder(run_folder(spark, "events_topic"), "events")
    jobs.publish_table(events, topic)
    return jobs.topic_records(spark, topic, events.schema, strict_floats=False)


# ---- consumer positions ------------------------------------------------------


def _commits(spark: SparkSession, folder: str) -> DataFrame:
    return table(spark, folder, "consumer_commits")


def latest_committed_offsets(spark: SparkSession, folder: str) -> DataFrame:
    """Each group's position in every partition it committed."""
    return commit_log.latest_positions(_commits(spark, folder))


def resume_from_committed_offsets(spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP_ID) -> DataFrame:
    """The messages the group has not read yet."""
    return commit_log.unread_messages(_log(spark, folder), _commits(spark, folder), group_id)


def consumer_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Per group and partition: committed position, end offset and lag."""
    return commit_log.consumer_lag(_log(spark, folder), _commits(spark, folder))


def group_lag_history(spark: SparkSession, folder: str) -> DataFrame:
    """How far behind each consumer group was at every commit."""
    return timelines.lag_history(_commits(spark, folder), _log(spark, folder))


def find_offset_rewinds(spark: SparkSession, folder: str) -> DataFrame:
    """Where a group's position went backwards, and when it had caught up; kept by a stream of its commits."""
    out = run_folder(spark, "rewinds")
    stream = spark.readStream.schema(_commits(spark, folder).schema).parquet(topics.named_in(folder, "consumer_commits.parquet"))
    for _ in range(2):
        sinks.run_to_end(jobs.keep_rewinds(stream, f"{out}/table", f"{out}/checkpoint"))
    found = kept.read_kept(spark, f"{out}/table").where("kind is not null")
    return found.select(*timelines.COMMIT_KEY, "committed_at", "from_offset", "to_offset", "kind", "caught_up_at")


def collect_topic_for_group(spark: SparkSession, folder: str, group_id: str = DEFAULT_GROUP_ID) -> DataFrame:
    """Land the group's unread records and advance its position; a second run lands nothing."""
    out = run_folder(spark, "collect_for_group")
    commit_sources = [f"{folder}/consumer_commits.parquet"]
    landed = jobs.collect_topic_for_group(spark, topic_log(folder), commit_sources, f"{out}/commits", f"{out}/table", group_id)
    jobs.collect_topic_for_group(spark, topic_log(folder), commit_sources, f"{out}/commits", f"{out}/table", group_id)
    return landed


# ---- streams -----------------------------------------------------------------


def topic_stream_source(spark: SparkSession, folder: str) -> DataFrame:
    """Every envelope delivered by a stream subscribed from the first offset."""
    out = run_folder(spark, "topic_stream_source")
    stream = _stream(spark, folder)
    sinks.run_to_end(sinks.append_to_folder(stream, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def parse_topic_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Every message as a typed record, appended by a stream."""
    out = run_folder(spark, "parse_topic_stream")
    sinks.run_to_end(jobs.parse_topic_stream(spark, topic_log(folder), f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def stream_sink_append(spark: SparkSession, folder: str) -> DataFrame:
    """Parsed records shown per micro-batch in append mode; returns every emitted row."""
    out = run_folder(spark, "stream_sink_append")
    stream = records.parsed_records(_stream(spark, folder))
    sinks.run_until_stopped(sinks.console_append(stream, f"{out}/emitted", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/emitted").select(*RECORD_FIELDS)


def stream_row_count(spark: SparkSession, folder: str) -> DataFrame:
    """The running number of messages a stream has delivered."""
    out = run_folder(spark, "stream_row_count")
    name = "message_count_" + out.rsplit("-", 1)[-1]
    stream = _stream(spark, folder)
    sinks.run_to_end(sinks.running_count(stream, name, f"{out}/checkpoint"))
    return spark.table(name)


def _filtered_records(spark: SparkSession, folder: str) -> DataFrame:
    return records.filter_predicate(records.parsed_records(_stream(spark, folder)))


def filtered_stream_to_table_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Records with Quantity above 50 streamed into a file table; a restart adds nothing twice."""
    out = run_folder(spark, "filtered_stream")
    for _ in range(2):
        sinks.run_to_end(sinks.append_to_folder(_filtered_records(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def stream_write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Records with Quantity above 50 written back to a second topic, read back and parsed."""
    out = run_folder(spark, "stream_write_back")
    target = topics.Topic.folder(f"{out}/topic", "registrations_over_50")
    sinks.run_to_end(sinks.write_back(_filtered_records(spark, folder), target, f"{out}/checkpoint"))
    return jobs.topic_records(spark, target, RECORD_SCHEMA, strict_floats=False)


def collect_topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """Every message landed as records in an append-only table; a restart adds nothing twice."""
    out = run_folder(spark, "collect_topic")
    for _ in range(2):
        sinks.run_to_end(jobs.collect_topic(spark, topic_log(folder), f"{out}/table", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/table")


def hourly_topic_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Messages, records and registered vehicles per hour, kept by a stream."""
    out = run_folder(spark, "hourly_totals")
    sinks.run_to_end(jobs.hourly_totals(_stream(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return newest_version(spark, f"{out}/table")


def upsert_topic_to_table(spark: SparkSession, folder: str) -> DataFrame:
    """The newest figures of each year, month, make and model, kept by a stream; a restart changes nothing."""
    out = run_folder(spark, "upsert_topic")
    for _ in range(2):
        sinks.run_to_end(jobs.upsert_records(_stream(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    return kept.read_kept(spark, f"{out}/table").select(*RECORD_FIELDS, F.col("timestamp").alias("updated_at"))


def registration_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every figure reported for a year, month, make and model, with the time in which it was the newest."""
    out = run_folder(spark, "registration_history")
    for _ in range(2):
        sinks.run_to_end(jobs.keep_figure_history(_stream(spark, folder), f"{out}/table", f"{out}/checkpoint"))
    spans = kept.read_kept(spark, f"{out}/table").where("changed")
    return spans.select(*RECORD_FIELDS, F.col("timestamp").alias("valid_from"), "valid_to")


def drop_retried_sends(spark: SparkSession, folder: str) -> DataFrame:
    """The topic without the copies that arise when a producer retries a send; replays of whole files stay."""
    out = run_folder(spark, "drop_retries")
    for _ in range(2):
        sinks.run_to_end(jobs.drop_retried_sends(_stream(spark, folder), f"{out}/messages", f"{out}/checkpoint"))
    return spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{out}/messages/*")


def producer_passes(spark: SparkSession, folder: str) -> DataFrame:
    """The producer's passes over its files, told apart by pauses, and how much of each repeats earlier messages."""
    return timelines.producer_passes(_log(spark, folder))


def distinct_models_by_period(spark: SparkSession, folder: str) -> DataFrame:
    """How many different payloads and vehicle models the topic carried per hour, per day and overall."""
    hours = jobs.export_result(spark, sketches.hourly_sketches(_log(spark, folder)), f"{run_folder(spark, 'sketches')}/hours")
    return sketches.distinct_by_period(hours)


# ---- models ------------------------------------------------------------------


def _registrations_model(spark: SparkSession, folder: str):
    regs = table(spark, folder, "registrations")
    return regs, models.fit_classifier(regs, models.TABLE_FEATURES, "Quantity")


def feature_assemble(spark: SparkSession, folder: str, invalid: str = "skip") -> DataFrame:
    """Registrations with Year, Month, Quantity and Pct packed into one array of doubles."""
    regs = table(spark, folder, "registrations")
    return models.features_array(regs, models.STREAM_FEATURES, "features", invalid)


def logreg_fit(spark: SparkSession, folder: str) -> DataFrame:
    """Intercept and coefficients per class of the registrations model."""
    _, model = _registrations_model(spark, folder)
    return models.coefficient_table(spark, model)


def staged_model_fit(spark: SparkSession, folder: str) -> DataFrame:
    """The one-piece model applied to the raw registration columns."""
    regs, model = _registrations_model(spark, folder)
    return models.score(model, _no_null_features(regs)).select(*RECORD_FIELDS, "prediction")


def batch_score(spark: SparkSession, folder: str) -> DataFrame:
    """Registrations with the label, the predicted class and its probability."""
    regs, model = _registrations_model(spark, folder)
    scored = models.score(model, records.label_derive(_no_null_features(regs)))
    return scored.select(*RECORD_FIELDS, "label", "prediction", models.predicted_probability().alias("probability"))


def scored_output_arrays(spark: SparkSession, folder: str) -> DataFrame:
    """Scores with features, margins and probabilities as arrays of doubles."""
    regs, model = _registrations_model(spark, folder)
    rows = records.label_derive(_no_null_features(regs))
    return models.scored_arrays(model, rows, [*RECORD_FIELDS, "label"])


def model_save(spark: SparkSession, folder: str, overwrite: bool = False) -> DataFrame:
    """Save the registrations model and score with the copy loaded back."""
    regs, model = _registrations_model(spark, folder)
    path = f"{run_folder(spark, 'model_save')}/model"
    models.save_model(model, path, overwrite)
    return models.score(models.load_model(path), _no_null_features(regs)).select(*RECORD_FIELDS, "prediction")


def model_load(spark: SparkSession, folder: str, path: str | None = None) -> DataFrame:
    """Score registrations with a saved model; nothing is fitted when ``path`` holds one."""
    regs = table(spark, folder, "registrations")
    if path is None:
        path = f"{run_folder(spark, 'model_load')}/model"
        models.save_model(models.fit_classifier(regs, models.TABLE_FEATURES, "Quantity"), path)
    return models.score(models.load_model(path), _no_null_features(regs)).select(*RECORD_FIELDS, "prediction")


def train_save_score_table(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, save and score the registrations; every row carries the scored-row count."""
    out = run_folder(spark, "train_save_score")
    regs = table(spark, folder, "registrations")
    _, exported = jobs.train_save_score_table(spark, regs, f"{out}/model", f"{out}/scored")
    return exported


def score_csv_with_saved_model(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the CSV records with a saved registrations model and write every scored row."""
    out = run_folder(spark, "score_csv")
    if model_path is None:
        model_path = f"{out}/model"
        _, model = _registrations_model(spark, folder)
        models.save_model(model, model_path)
    return jobs.score_csv_with_saved_model(spark, _lines(spark, folder), model_path, f"{out}/scored")


def evaluate_held_out_year(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """The classifier without its label among the features, tested on the years it wasn't fitted on."""
    return jobs.evaluate_held_out_year(spark, table(spark, folder, "registrations"), run_folder(spark, "held_out_year"), year)


def score_stream_expected_quantity(spark: SparkSession, folder: str) -> DataFrame:
    """Every topic record with the quantity to expect, from a count model of the registrations."""
    out = run_folder(spark, "expected_quantity")
    for _ in range(2):
        query = jobs.score_expected_quantity(
            _stream(spark, folder), table(spark, folder, "registrations"), f"{out}/model", f"{out}/scored", f"{out}/checkpoint"
        )
        sinks.run_to_end(query)
    return spark.read.parquet(f"{out}/scored")


def refit_saved_model(spark: SparkSession, folder: str, year: int = 2025) -> DataFrame:
    """Refit the saved count model with the topic's records; it is replaced only by one that predicts ``year`` better."""
    path = f"{run_folder(spark, 'refit')}/model"
    return jobs.refit_expected_quantity(table(spark, folder, "registrations"), json_documents(spark, folder), path, year)


def stream_score(spark: SparkSession, folder: str) -> DataFrame:
    """The registrations model applied to every complete record of the topic stream."""
    out = run_folder(spark, "stream_score")
    _, model = _registrations_model(spark, folder)
    stream = records.parsed_records(_stream(spark, folder))
    complete = stream.where(F.col("Year").isNotNull() & F.col("Month").isNotNull() & F.col("Quantity").isNotNull())
    scored = models.score(model, complete).select(*RECORD_FIELDS, "prediction")
    sinks.run_to_end(sinks.append_to_folder(scored, f"{out}/sink", f"{out}/checkpoint"))
    return spark.read.parquet(f"{out}/sink")


def _training_records(spark: SparkSession, folder: str) -> DataFrame:
    return csv_files.csv_records(_lines(spark, folder))


def train_score_filtered_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Fit on the CSV records, then score every topic message with Quantity above 50."""
    out = run_folder(spark, "train_score_stream")
    query = jobs.train_score_filtered_stream(spark, _training_records(spark, folder), topic_log(folder), f"{out}/sink", f"{out}/checkpoint")
    sinks.run_to_end(query)
    return spark.read.parquet(f"{out}/sink")


def train_or_load_score_stream(spark: SparkSession, folder: str, model_path: str | None = None) -> DataFrame:
    """Score the filtered stream with the model at ``model_path``, fitting and saving one if none is there."""
    out = run_folder(spark, "train_or_load")
    model_path = model_path or f"{out}/model"
    model = models.fit_or_load(_training_records(spark, folder), model_path, models.STREAM_FEATURES)
    query = jobs.train_score_filtered_stream(spark, None, topic_log(folder), f"{out}/sink", f"{out}/checkpoint", model=model)
    sinks.run_to_end(query)
    return spark.read.parquet(f"{out}/sink")


def score_stream_to_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship scoring into a durable folder with a checkpoint; a restart adds nothing twice."""
    out = run_folder(spark, "score_to_folder")
    for _ in range(2):
        model = models.fit_or_load(_training_records(spark, folder), f"{out}/model", models.STREAM_FEATURES)
        query = jobs.train_score_filtered_stream(spark, None, topic_log(folder), f"{out}/sink", f"{out}/checkpoint", model=model)
        sinks.run_to_end(query)
    return spark.read.parquet(f"{out}/sink")


def score_stream_write_back(spark: SparkSession, folder: str) -> DataFrame:
    """Flagship scores written as JSON messages to a second topic, read back and parsed."""
    out = run_folder(spark, "score_write_back")
    model = jobs.train_stream_model(_training_records(spark, folder))
    scored = jobs.score_filtered(model, _stream(spark, folder))
    target = topics.Topic.folder(f"{out}/topic", "registrations_scored")
    sinks.run_to_end(sinks.write_back(scored, target, f"{out}/checkpoint"))
    return jobs.topic_records(spark, target, jobs.SCORED_SCHEMA, strict_floats=False)


def score_topic_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """The flagship's model, filter and columns over the whole backlog in one bounded run."""
    out = run_folder(spark, "score_backlog")
    model = jobs.train_stream_model(_training_records(spark, folder))
    jobs.score_filtered(model, _log(spark, folder)).write.parquet(out)
    return spark.read.parquet(out)
