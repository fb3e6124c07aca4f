"""Streams: batch equals stream, restarts neither lose nor repeat rows, write-back and offsets."""

import os
from collections import Counter

import pyarrow.parquet as pq
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.operators import models
from relayscore.operators.records import filter_predicate, parsed_records
from relayscore.plans import catalog, jobs
from relayscore.schema import ENVELOPE_COLUMNS, RECORD_FIELDS
from relayscore.sources import commits as commit_log
from relayscore.sources.topics import Topic, end_offsets, publish, read_topic, stream_topic
from relayscore.streaming import sinks
from tests import reference as ref


def _split_log(spark, folder, topic_path, parts):
    """Write the log into a topic folder as ``parts`` files, returned in order."""
    log = catalog._log(spark, folder)
    bucketed = log.withColumn("_part", F.pmod(F.col("offset"), F.lit(parts)))
    return [bucketed.where(F.col("_part") == i).drop("_part") for i in range(parts)]


def test_parse_stream_equals_batch_over_several_batches(spark, sf001, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    for part in _split_log(spark, sf001, topic.path, 3):
        part.coalesce(1).write.mode("append").parquet(topic.path)
    stream = parsed_records(stream_topic(spark, topic, "earliest", max_per_trigger=1))
    query = sinks.run_to_end(sinks.append_to_folder(stream, f"{scratch}/sink", f"{scratch}/ck"))
    assert len(query.recentProgress) >= 3
    got = Counter(ref.norm(tuple(r)) for r in spark.read.parquet(f"{scratch}/sink").collect())
    want = Counter(ref.norm(tuple(r)[2:]) for r in catalog.json_parse(spark, sf001).collect())
    assert got == want


def test_collect_topic_restarts_without_loss_or_repeats(spark, sf0001, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    first, second = _split_log(spark, sf0001, topic.path, 2)
    table, ck = f"{scratch}/table", f"{scratch}/ck"
    first.write.mode("append").parquet(topic.path)
    sinks.run_to_end(jobs.collect_topic(spark, topic, table, ck))
    n1 = spark.read.parquet(table).count()
    sinks.run_to_end(jobs.collect_topic(spark, topic, table, ck))
    assert spark.read.parquet(table).count() == n1
    second.write.mode("append").parquet(topic.path)
    sinks.run_to_end(jobs.collect_topic(spark, topic, table, ck))
    got = Counter(ref.norm(tuple(r)) for r in spark.read.parquet(table).collect())
    want = Counter()
    for r in pq.read_table(f"{sf0001}/car_topic_log.parquet", columns=["value"]).to_pylist():
        for _, rec in ref.documents(r["value"]):
            want[ref.norm(rec)] += 1
    assert got == want


def test_filtered_sink_holds_one_then_one_then_two_rows(spark, scratch):
    # Made-up messages for the test.
    schema = T.StructType([T.StructField("x", T.IntegerType())])
    topic = Topic.folder(f"{scratch}/topic")

    def add(values):
        rows = [(None, v.encode(), "t", 0, i, None, 0) for i, v in enumerate(values)]
        spark.createDataFrame(rows, T.StructType([f for f in _envelope().fields])).write.mode("append").parquet(topic.path)

    def run():
        stream = filter_predicate(parsed_records(stream_topic(spark, topic, "earliest"), schema), "x > 1")
        sinks.run_to_end(sinks.append_to_folder(stream, f"{scratch}/sink", f"{scratch}/ck"))
        return spark.read.parquet(f"{scratch}/sink").count()

    add(['{"x":1}', '{"x":2}', "junk"])
    assert run() == 1
    assert run() == 1
    add(['{"x":3}'])
    assert run() == 2


def _envelope():
    from relayscore.schema import ENVELOPE_SCHEMA

    return ENVELOPE_SCHEMA


def test_write_back_to_folder_topic_offsets_and_restart(spark, sf0001, scratch):
    target = Topic.folder(f"{scratch}/out", "over_50")
    stream = filter_predicate(parsed_records(stream_topic(spark, catalog.topic_log(sf0001), "earliest")))
    sinks.run_to_end(sinks.write_back(stream, target, f"{scratch}/ck"))
    sinks.run_to_end(sinks.write_back(filter_predicate(parsed_records(stream_topic(spark, catalog.topic_log(sf0001), "earliest"))), target, f"{scratch}/ck"))
    out = read_topic(spark, target)
    assert out.columns == list(ENVELOPE_COLUMNS)
    back = jobs.topic_records(spark, target, catalog.RECORD_SCHEMA)
    want = filter_predicate(parsed_records(catalog._log(spark, sf0001)))
    assert Counter(ref.norm(tuple(r)) for r in back.collect()) == Counter(ref.norm(tuple(r)) for r in want.collect())
    for r in end_offsets(out).collect():
        assert r["earliest"] == 0 and r["latest"] == r["n_messages"]
    assert out.select("partition", "offset").distinct().count() == out.count()


def test_publish_twice_continues_offsets(spark, sf0001, scratch):
    topic = Topic.folder(f"{scratch}/topic", partitions=2)
    regs = catalog.table(spark, sf0001, "registrations").repartition(4)
    jobs.publish_table(regs, topic)
    jobs.publish_table(regs, topic)
    out = read_topic(spark, topic)
    assert out.count() == 2 * regs.count()
    for r in end_offsets(out).collect():
        assert r["earliest"] == 0 and r["latest"] == r["n_messages"]
    assert out.where(F.col("key").isNotNull()).count() == 0


def test_latest_start_sees_only_new_messages(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    spark.createDataFrame([(None, b'{"Year":1}', "t", 0, 0, None, 0)], _envelope()).write.mode("append").parquet(topic.path)
    stream = stream_topic(spark, topic, starting="latest")
    spark.createDataFrame([(None, b'{"Year":2}', "t", 0, 1, None, 0)], _envelope()).write.mode("append").parquet(topic.path)
    sinks.run_to_end(sinks.append_to_folder(parsed_records(stream), f"{scratch}/sink", f"{scratch}/ck"))
    assert [r["Year"] for r in spark.read.parquet(f"{scratch}/sink").collect()] == [2]


def test_running_count_covers_all_messages(spark, sf0001, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    first, second = _split_log(spark, sf0001, topic.path, 2)
    first.write.mode("append").parquet(topic.path)
    sinks.run_to_end(sinks.running_count(stream_topic(spark, topic, "earliest"), "count_first", f"{scratch}/ck"))
    n1 = spark.table("count_first").first()["n"]
    second.write.mode("append").parquet(topic.path)
    sinks.run_to_end(sinks.running_count(stream_topic(spark, topic, "earliest"), "count_second", f"{scratch}/ck"))
    n2 = spark.table("count_second").first()["n"]
    assert n1 == first.count() and n2 == n1 + second.count()


def test_collect_for_group_advances_position(spark, sf001, scratch):
    group = "registrations-lander"
    commits_src = [f"{sf001}/consumer_commits.parquet"]
    topic = catalog.topic_log(sf001)
    landed = jobs.collect_topic_for_group(spark, topic, commits_src, f"{scratch}/commits", f"{scratch}/table", group).count()
    unread = commit_log.unread_messages(catalog._log(spark, sf001), catalog._commits(spark, sf001), group)
    want = sum(len(ref.documents(r["value"])) for r in unread.select("value").collect())
    assert landed == want
    again = jobs.collect_topic_for_group(spark, topic, commits_src, f"{scratch}/commits", f"{scratch}/table", group).count()
    assert again == landed
    ends = {r["partition"]: r["latest"] for r in end_offsets(catalog._log(spark, sf001)).collect()}
    positions = commit_log.group_positions(commit_log.read_commits(spark, [*commits_src, f"{scratch}/commits"]), group)
    for r in positions.collect():
        assert r["position"] == ends[r["partition"]]


def test_collect_for_group_reads_the_topic_once_for_ends_and_once_for_records(spark, scratch, monkeypatch):
    topic, table, committed = Topic.folder(f"{scratch}/topic"), f"{scratch}/table", []

    def append(*messages):
        rows = [(None, v, topic.name, p, o, None, 0) for p, o, v in messages]
        spark.createDataFrame(rows, _envelope()).coalesce(1).write.mode("append").parquet(topic.path)

    def collect():
        return sorted(r["Year"] or 0 for r in jobs.collect_topic_for_group(spark, topic, [], f"{scratch}/commits", table, "g").collect())

    def ends_before_more_arrive(log):
        ends = spark.createDataFrame(end_offsets(log).collect(), "partition int, earliest bigint, latest bigint, n_messages bigint")
        append(*arriving)
        arriving.clear()
        return ends

    def commit(read, *rest):
        committed.append(read._jdf.queryExecution().executedPlan().toString())
        commit_positions(read, *rest)

    commit_positions = commit_log.commit_positions
    monkeypatch.setattr(commit_log, "commit_positions", commit)
    monkeypatch.setattr(jobs, "end_offsets", ends_before_more_arrive)
    # Made-up messages; some arrive during the first run, also in a partition that had none.
    arriving = [(0, 3, b'{"Year":4}'), (1, 0, b'{"Year":5}')]
    append((0, 0, b'{"Year":1}'), (0, 1, b'[{"Year":2},{"Year":2}]'), (0, 2, None))
    assert collect() == [1, 2, 2]
    assert collect() == [1, 2, 2, 4, 5]
    files = sorted(os.listdir(table))
    assert collect() == [1, 2, 2, 4, 5] and sorted(os.listdir(table)) == files
    assert len(committed) == 2 and not any("FileScan" in plan for plan in committed)


def test_collect_for_group_from_a_topic_without_new_messages(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    spark.createDataFrame([], _envelope()).write.parquet(topic.path)
    for _ in range(2):
        landed = jobs.collect_topic_for_group(spark, topic, [], f"{scratch}/commits", f"{scratch}/table", "g")
        assert landed.count() == 0 and landed.columns == list(RECORD_FIELDS)


def test_stream_score_equals_batch_scoring(spark, sf0001, scratch):
    regs = catalog.table(spark, sf0001, "registrations")
    model = models.fit_classifier(regs, models.TABLE_FEATURES, "Quantity", maxIter=10)
    stream = parsed_records(stream_topic(spark, catalog.topic_log(sf0001), "earliest", max_per_trigger=1))
    sinks.run_to_end(sinks.append_to_folder(models.score(model, stream).select(*RECORD_FIELDS, "prediction"), f"{scratch}/s", f"{scratch}/ck"))
    batch = models.score(model, parsed_records(catalog._log(spark, sf0001))).select(*RECORD_FIELDS, "prediction")
    assert Counter(ref.norm(tuple(r)) for r in spark.read.parquet(f"{scratch}/s").collect()) == Counter(ref.norm(tuple(r)) for r in batch.collect())


def test_checkpoint_folder_comes_from_session(spark):
    from relayscore.session import checkpoint_root, run_folder

    root = checkpoint_root(spark)
    assert run_folder(spark, "x").startswith(root) and os.path.basename(run_folder(spark, "x")) != os.path.basename(run_folder(spark, "x"))


def test_periodic_replay_adds_one_pass_per_trigger(spark, scratch):
    import time

    # Made-up rows for the test.
    table = spark.createDataFrame([(2020, 1, "A", "B", 5, 1.5), (2020, 1, "A", "B", 5, 1.5), (2021, 2, None, "C", 60, None)],
                                  "Year int, Month int, Make string, Model string, Quantity int, Pct float")
    topic = Topic.folder(f"{scratch}/topic")
    query = jobs.replay_periodically(spark, table, topic, f"{scratch}/ck", interval="1 second")
    deadline = time.time() + 120
    while time.time() < deadline:
        progress = query.lastProgress
        if progress and progress["batchId"] >= 1 and read_topic(spark, topic).count() >= 6:
            break
        time.sleep(0.5)
    query.stop()
    passes = read_topic(spark, topic).count() // table.count()
    assert passes >= 2
    back = Counter(ref.norm(tuple(r)) for r in jobs.topic_records(spark, topic, catalog.RECORD_SCHEMA).collect())
    assert back == Counter({k: v * passes for k, v in Counter(ref.norm(tuple(r)) for r in table.collect()).items()})


def test_console_append_keeps_every_emitted_row(spark, sf0001):
    got = Counter(ref.norm(tuple(r)) for r in catalog.stream_sink_append(spark, sf0001).collect())
    want = Counter(ref.norm(tuple(r)[2:]) for r in catalog.json_parse(spark, sf0001).collect())
    assert got == want


def test_stream_row_count_counts_every_message(spark, sf0001):
    assert catalog.stream_row_count(spark, sf0001).collect()[0]["n"] == catalog._log(spark, sf0001).count()


def test_offset_range_with_explicit_bounds(spark, sf0001):
    starting, ending = {0: 100, 2: 5000}, {1: 50}
    got = {(r["partition"], r["offset"]) for r in catalog.topic_offset_range_scan(spark, sf0001, starting, ending).collect()}
    rows = pq.read_table(f"{sf0001}/car_topic_log.parquet", columns=["partition", "offset"]).to_pylist()
    want = {
        (r["partition"], r["offset"])
        for r in rows
        if r["offset"] >= starting.get(r["partition"], 0) and r["offset"] < ending.get(r["partition"], 1 << 62)
    }
    assert got == want and any(p == 2 for p, _ in {(r["partition"], 0) for r in rows}) and not any(p == 2 for p, _ in got)
