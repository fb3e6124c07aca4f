"""Publishing, following and reading lose nothing, whatever the plan behind the input. All rows are made up."""

import json
import unicodedata
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from relayscore.functions.json import json_documents, parse_record
from relayscore.operators import totals
from relayscore.operators.layout import dealt
from relayscore.plans import catalog, jobs
from relayscore.schema import CSV_LINE_SCHEMA
from relayscore.sources.topics import Topic, kafka_offsets, next_offsets, publish, read_topic, stream_topic
from relayscore.streaming import sinks


def _gapless(topic_rows):
    by_partition = defaultdict(list)
    for r in topic_rows:
        by_partition[r["partition"]].append(r["offset"])
    return all(sorted(o) == list(range(len(o))) for o in by_partition.values())


def test_publishing_a_grouped_table_keeps_every_row(spark, scratch):
    wide = spark.range(200_000).groupBy((F.col("id") * 7).alias("k")).agg(F.max("id").alias("v"), F.first(F.repeat(F.lit("x"), 200)).alias("pad"))
    topic = Topic.folder(f"{scratch}/topic")
    jobs.publish_table(wide, topic)
    stored = read_topic(spark, topic)
    assert stored.count() == 200_000
    assert stored.select("partition", "offset").distinct().count() == 200_000
    assert all(r["n"] == r["top"] + 1 for r in stored.groupBy("partition").agg(F.count("*").alias("n"), F.max("offset").alias("top")).collect())


def test_keyed_and_keyless_messages_get_offsets_of_their_own(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    rows = spark.range(300).select(F.when(F.col("id") % 3 == 0, F.col("id").cast("string")).cast("binary").alias("key"), F.lit(b"{}").alias("value"))
    publish(rows.repartition(4), topic)
    publish(rows, topic)
    stored = read_topic(spark, topic).collect()
    assert len(stored) == 600 and _gapless(stored)


def test_new_subscription_sees_only_later_messages_and_none_are_lost_while_stopped(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")

    def send(year):
        publish(spark.createDataFrame([(json.dumps({"Year": year}).encode(),)], "value binary"), topic)

    def run():
        sinks.run_to_end(jobs.follow_topic(spark, topic, f"{scratch}/table", f"{scratch}/checkpoint"))
        return sorted(r["Year"] for r in spark.read.parquet(f"{scratch}/table").collect())

    send(1)
    run()
    send(2)
    assert run() == [2]
    send(3)
    send(4)
    assert run() == [2, 3, 4] == run()


def test_streams_start_at_the_newest_message_by_default(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    publish(spark.createDataFrame([(b"{}",)], "value binary"), topic)
    sinks.run_to_end(sinks.append_to_folder(stream_topic(spark, topic), f"{scratch}/sink", f"{scratch}/checkpoint"))
    assert spark.read.schema("value binary").parquet(f"{scratch}/sink").count() == 0


def test_console_sink_keeps_every_row_once(spark, sf0001, scratch, capsys):
    stream = stream_topic(spark, catalog.topic_log(sf0001), "earliest")
    sinks.run_until_stopped(sinks.console_append(stream, f"{scratch}/kept", f"{scratch}/checkpoint", rows=3))
    assert spark.read.parquet(f"{scratch}/kept").count() == catalog.topic_backlog_scan(spark, sf0001).count()
    assert "Batch: 0" in capsys.readouterr().out


def _lines(spark, *lines):
    return spark.createDataFrame([("f.csv", n, line) for n, line in enumerate(lines, 1)], CSV_LINE_SCHEMA)


def test_single_quoted_text_is_no_record(spark):
    df = spark.createDataFrame([("{'Year':2020}",), ('{"Year":2020}',)], "t string")
    assert [r["y"] for r in df.select(parse_record("t")["Year"].alias("y")).collect()] == [None, 2020]


def test_elements_of_mixed_arrays(spark):
    df = spark.createDataFrame([('["{\\"Year\\":1}", {"Year":2}, 5, null]',)], "t string")
    assert [r["Year"] for r in json_documents(df, "t").orderBy("item").collect()] == [None, 2, None, None]


def test_market_share_ignores_spelling(spark):
    e = "Citroën"
    rows = [(2019, "Citroën", 10), (2020, e, 20), (2020, " CITROËN ", 10), (2020, "b", 10), (2020, None, 10), (None, "b", 1), (2021, "b", None)]
    got = {(r["Year"], r["make"]): tuple(r)[2:] for r in totals.market_share(spark.createDataFrame(rows, "Year int, Make string, Quantity int")).collect()}
    name = unicodedata.normalize("NFC", "citroën")
    assert got == {
        (2019, name): (10, 100.0, 1, None),
        (2020, name): (30, 60.0, 1, 200.0),
        (2020, "b"): (10, 20.0, 2, None),
        (2020, None): (10, 20.0, 2, None),
        (None, "b"): (1, 100.0, 1, None),
        (2021, "b"): (0, None, 1, -100.0),
    }


def test_monthly_totals_count_each_source_once(spark):
    def value(make, quantity):
        return json.dumps({"Year": 2020, "Month": 1, "Make": make, "Quantity": quantity}).encode()

    log = spark.createDataFrame([(0, 0, value("a", 1)), (0, 1, value("a", 1)), (1, 0, value("A ", 1)), (1, 1, value("a", 5)), (1, 2, None)], "partition int, offset long, value binary")
    receipts = spark.createDataFrame([(7, 1, 0, 0), (7, 1, 0, 0), (7, 2, 0, 1), (8, 1, 1, 0)], "source_id long, pass int, partition int, offset long")
    assert Counter(map(tuple, totals.monthly_totals(log, receipts).collect())) == Counter([(2020, 1, "a", 3, 7)])


def test_next_offsets_continue_from_the_note_and_survive_its_loss(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    rows = spark.range(100).select(F.lit(b"{}").alias("value"))
    publish(rows, topic)
    noted = {r["partition"]: r["latest"] for r in next_offsets(spark, topic).collect()}
    assert sum(noted.values()) == 100
    # A publish that wrote its messages but no note: the next one must find them.
    late = read_topic(spark, topic).withColumn("offset", F.col("offset") + sum(noted.values()))
    late.where(F.col("partition") == min(noted)).write.mode("append").parquet(topic.path)
    after = {r["partition"]: r["latest"] for r in next_offsets(spark, topic).collect()}
    assert after[min(noted)] == sum(noted.values()) + noted[min(noted)]
    publish(rows, topic)
    stored = read_topic(spark, topic)
    assert stored.select("partition", "offset").distinct().count() == stored.count()


def test_a_process_leaves_one_note_of_offsets(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    for n in range(1, 4):
        publish(spark.createDataFrame([(b"x",)] * n, "value binary"), topic)
        assert len(list(Path(scratch).glob("topic/*/*/*/_SUCCESS"))) == 1
    assert read_topic(spark, topic).select("partition", "offset").distinct().count() == 6


def test_later_publishes_skip_earlier_messages(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    publish(spark.range(50).select(F.lit(b"{}").alias("value")), topic)
    plan = next_offsets(spark, topic)._jdf.queryExecution().toString()
    assert "GreaterThanOrEqual(offset" in plan


def test_building_a_query_runs_no_job(spark, sf0001):
    spark.sparkContext.setJobGroup("building", "no job may start")
    grouped = catalog.topic_end_offsets(spark, sf0001)
    dealt(grouped.join(catalog.json_parse(spark, sf0001), "partition"), 4)
    assert not spark.sparkContext.statusTracker().getJobIdsForGroup("building")


def test_saved_positions_reach_kafka_when_its_partitions_are_known():
    known, unknown = Topic.kafka("broker:1", "t", partitions=3), Topic.kafka("broker:1", "t")
    assert json.loads(kafka_offsets(known, {1: 7}, "earliest")) == {"t": {"0": -2, "1": 7, "2": -2}}
    assert json.loads(kafka_offsets(known, {0: 4}, "latest")) == {"t": {"0": 4, "1": -1, "2": -1}}
    assert kafka_offsets(unknown, {1: 7}, "earliest") == "earliest" and kafka_offsets(known, None, "latest") == "latest"
