"""Tables kept by streams, reconciliation, drift and the held-out year. All rows are made up or counted anew in Python."""

import datetime as dt
import json
from collections import Counter

from pyspark.sql import functions as F

from relayscore.operators import drift, records
from relayscore.plans import catalog, jobs
from relayscore.schema import ENVELOPE_SCHEMA, RECORD_SCHEMA
from relayscore.session import newest_version
from relayscore.sources.topics import Topic, stream_topic
from relayscore.streaming import sinks
from relayscore.streaming.kept import read_kept
from tests import reference as ref

HOUR = dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc)


def _append(spark, topic, *messages):
    """Messages (offset, minutes after ``HOUR``, value) as one file."""
    rows = [(None, v, "t", 0, o, HOUR + dt.timedelta(minutes=m), 0) for o, m, v in messages]
    spark.createDataFrame(rows, ENVELOPE_SCHEMA).coalesce(1).write.mode("append").parquet(topic.path)


def _record(quantity, **other):
    return json.dumps({"Year": 2020, "Month": 1, "Make": "a", "Model": "m", "Quantity": quantity} | other).encode()


def test_hourly_totals_count_late_messages_and_survive_restarts(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")

    def run():
        stream = stream_topic(spark, topic, "earliest")
        sinks.run_to_end(jobs.hourly_totals(stream, f"{scratch}/table", f"{scratch}/checkpoint"))
        found = newest_version(spark, f"{scratch}/table").withColumn("hour_start", F.unix_seconds("hour_start")).collect()
        return {(r["hour_start"] - int(HOUR.timestamp())) // 3600: tuple(r)[1:] for r in found}

    _append(spark, topic, (0, 0, _record(5)), (1, 59, b"[" + _record(1) + b"," + _record(None) + b"]"), (2, 60, None), (3, 61, b"[]"))
    assert run() == {0: (2, 3, 6), 1: (2, 0, None)} == run()
    _append(spark, topic, (4, 30, _record(7)), (5, 300, b"junk"))
    assert run() == {0: (3, 4, 13), 1: (2, 0, None), 5: (1, 1, None)}


def test_upsert_keeps_the_newest_record_whatever_the_order(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")

    def run():
        stream = stream_topic(spark, topic, "earliest")
        sinks.run_to_end(jobs.upsert_records(stream, f"{scratch}/table", f"{scratch}/checkpoint"))
        return {r["Model"]: r["Quantity"] for r in read_kept(spark, f"{scratch}/table").collect()}

    _append(spark, topic, (0, 5, _record(1)), (1, 5, b"[" + _record(2) + b"," + _record(3) + b"]"), (2, 0, _record(9, Make=None)))
    assert run() == {"m": 3} == run()
    _append(spark, topic, (3, 4, _record(4)), (4, 6, _record(8, Model="n")))
    assert run() == {"m": 3, "n": 8}
    _append(spark, topic, (5, 7, _record(None)))
    assert run() == {"m": None, "n": 8}


def test_upsert_equals_newest_records_of_the_whole_log(spark, sf0001):
    newest = {}
    for m in catalog.topic_backlog_scan(spark, sf0001).select("partition", "offset", "timestamp", "value").collect():
        for item, rec in ref.documents(m["value"]):
            if None not in rec[:4]:
                newest[rec[:4]] = max(newest.get(rec[:4], ((),)), ((m["timestamp"], m["partition"], m["offset"], item), rec), key=lambda x: x[0])
    got = {tuple(r)[:4]: (ref.norm(tuple(r)[:6]), r["updated_at"]) for r in catalog.upsert_topic_to_table(spark, sf0001).collect()}
    assert got == {k: (ref.norm(rec), place[0]) for k, (place, rec) in newest.items()}


def test_missing_records_compare_nulls_and_counts(spark):
    a, b, c = (2020, 1, "a", None, 5, 1.5), (2020, 1, None, None, None, None), (2021, 1, "a", "m", 5, None)
    sent = spark.createDataFrame([a, a, b, c], RECORD_SCHEMA)
    received = spark.createDataFrame([a, b, b, (1, 1, "x", "y", 1, 1.0)], RECORD_SCHEMA)
    assert Counter(map(tuple, records.missing_records(sent, received).collect())) == Counter([(*a, 2, 1), (*c, 1, 0)])


def _drift(spark, train, topic):
    sides = (spark.createDataFrame([(v,) for v in values], "x double") for values in (train, topic))
    return tuple(drift.feature_drift(drift.value_counts(*sides, ["x"])).first())[1:]


def test_drift_equals_distance_of_cumulative_shares(spark):
    nan = float("nan")
    train, topic = [1.0, 2.0, 2.0, -3.5, 1000.0, 1001.0, None, nan], [0.0, 2.0, 999.5, 1000.5, 5000.0, -3.6, 7.0, None]
    a, b = ([v for v in values if v is not None and v == v] for values in (train, topic))
    distance = max(abs(sum(x <= v for x in a) / len(a) - sum(x <= v for x in b) / len(b)) for v in a + b)
    got = _drift(spark, train, topic)
    assert got[:4] == (6, 7, 2, 1) and abs(got[4] - distance) < 1e-12 and abs(got[5] - 2 / 7) < 1e-12
    assert _drift(spark, [1.0, 2.0], [2.0, 1.0, 1.0, 2.0]) == (2, 4, 0, 0, 0.0, 0.0)
    assert _drift(spark, [], [1.0]) == (0, 1, 0, 0, None, None)
    assert _drift(spark, [], []) == (0, 0, 0, 0, None, None)
    endless = float("inf")
    assert _drift(spark, [1.0, 2.0], [endless, -endless, 1.0, 2.0]) == (2, 4, 0, 0, 0.25, 0.5)


def test_held_out_year_beats_the_median(spark, scratch):
    rows = [(2020 + i % 6, 1 + i % 12, "a", "m", i % 4, float(i % 4)) for i in range(600)] + [(2025, None, "a", "m", 1, 1.0), (2025, 1, "a", "m", 1, float("nan"))]
    scored = jobs.evaluate_held_out_year(spark, spark.createDataFrame(rows, RECORD_SCHEMA), f"{scratch}/scored").collect()
    assert Counter(tuple(r)[:6] for r in scored) == Counter(r for r in rows[:600] if r[0] == 2025)
    errors = [abs(r["prediction"] - r["Quantity"]) for r in scored]
    assert {r["mean_error"] for r in scored} == {sum(errors) / len(errors)}
    assert scored[0]["mean_error"] < scored[0]["guess_error"]
