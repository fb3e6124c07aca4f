"""What happened on a topic over time, against plain restatements in Python. Small topics and commits are made up."""

import datetime as dt
import json
import math
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from relayscore.operators import expected, sketches, timelines
from relayscore.plans import catalog, jobs
from relayscore.schema import ENVELOPE_SCHEMA, RECORD_SCHEMA
from relayscore.sources.topics import Topic, stream_topic
from relayscore.streaming import sinks
from relayscore.streaming.kept import keep_by_key, read_kept
from tests import reference as ref

START = dt.datetime(2026, 2, 1, 10, tzinfo=dt.timezone.utc)
COMMITS = "group_id string, topic string, partition int, offset bigint, committed_at timestamp, metadata string"


def _at(seconds):
    return START + dt.timedelta(seconds=seconds)


def _log(spark, messages):
    """Messages (partition, offset, seconds after ``START``, value)."""
    return spark.createDataFrame([(None, v, "t", p, o, _at(s), 0) for p, o, s, v in messages], ENVELOPE_SCHEMA)


@pytest.fixture()
def messages():
    """Two partitions with bursts, pauses, late and repeated messages."""
    rng, rows = random.Random(4), []
    for partition in (0, 1):
        now = 0
        for offset in range(300):
            now += rng.choice([0, 0, 1, 5, 9, 10, 11, 19, 20, 21, 900])
            late = rng.choice([0] * 9 + [30, 4_000, 300_000])
            rows.append((partition, offset, now - late, rng.choice([None, b"", b"a", b"b", str(offset).encode()])))
    return rows


def test_lag_at_every_commit(spark, messages):
    rng = random.Random(6)
    times = [s for *_, s, _ in messages]
    commits = [(g, "t", p, rng.randrange(310), _at(rng.choice(times) + rng.choice([-1, 0, 0, 1, 700])), None) for g in "ab" for p in (0, 1, 2) for _ in range(60)]
    commits.append(("a", "t", 0, 5, _at(-10**7), "x"))
    got = timelines.lag_history(spark.createDataFrame(commits + commits[:9], COMMITS), _log(spark, messages)).collect()

    def end(partition, at):
        here = [(o, _at(s)) for p, o, s, _ in messages if p == partition]
        return min([o for o, t in here if t > at], default=max([o + 1 for o, _ in here], default=0))

    want = {(g, t, p, at, o, end(p, at), end(p, at) - o) for g, t, p, o, at, _ in commits}
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert Counter((r[0], r[1], r[2], utc(r[3]), *r[4:]) for r in got) == Counter(want)


def test_passes_between_pauses(spark, messages):
    got = timelines.producer_passes(_log(spark, messages)).collect()
    first, want = {}, {}
    for *_, s, v in messages:
        if v:
            first[v] = min(s, first.get(v, s))
    for partition in (0, 1):
        here, passes = sorted((s, v or b"") for p, _, s, v in messages if p == partition), []
        for s, v in here:
            if not passes or s - passes[-1][-1][0] >= 20:
                passes.append([])
            passes[-1].append((s, v))
        for p in passes:
            repeated = sum(bool(v) and first[v] < p[0][0] for _, v in p)
            want[partition, _at(p[0][0])] = (_at(p[-1][0]), len(p), repeated)
    utc = lambda t: t.astimezone(dt.timezone.utc)
    assert {(r["partition"], utc(r["started_at"])): (utc(r["ended_at"]), *r[3:]) for r in got} == want
    assert len(got) == len(want) > 20


def test_passes_over_hours_and_messages_without_a_place(spark):
    end = 19 * 399
    steady = [(0, i, 19 * i, b"a" if i % 2 else str(i).encode()) for i in range(400)]
    others = [(0, 400, end + 20, b"a"), (0, 401, end + 20, b"new"), (None, 0, 0, b"a"), (None, 1, 5, b"a")]
    untimed = spark.createDataFrame([(None, b"new", "t", 0, 402, None, 0)], ENVELOPE_SCHEMA)
    got = timelines.producer_passes(_log(spark, steady + others).union(untimed))
    seconds = lambda t: int((t.astimezone(dt.timezone.utc) - START).total_seconds())
    found = {(r["partition"], seconds(r["started_at"])): (seconds(r["ended_at"]), *r[3:]) for r in got.collect()}
    assert found == {(0, 0): (end, 400, 0), (0, end + 20): (end + 20, 2, 1), (None, 0): (5, 2, 0)}


def test_passes_are_found_without_moving_every_timestamp(spark, messages):
    plan = timelines.producer_passes(_log(spark, messages))._jdf.queryExecution().executedPlan().toString()
    assert "MergingSessions" not in plan and plan.count("sha2(") == 1


def _stream_in_parts(spark, scratch, rows, start, read, parts):
    """Feed ``rows`` to a stream in ``parts`` and compare what ``read`` finds with a single run."""
    found = []
    for n in (1, parts):
        folder = f"{scratch}/{n}"
        size = -(-len(rows.collect()) // n)
        ordered = rows.collect()
        for i in range(n):
            spark.createDataFrame(ordered[i * size : (i + 1) * size], rows.schema).coalesce(1).write.mode("append").parquet(f"{folder}/in")
            for _ in range(1 + (i == n - 1)):
                sinks.run_to_end(start(spark.readStream.schema(rows.schema).parquet(f"{folder}/in"), f"{folder}/out", f"{folder}/checkpoint"))
        found.append(Counter(map(tuple, read(f"{folder}/out").collect())))
    assert found[0] == found[1]
    return found[0]


def test_rewinds_whatever_the_order_of_commits(spark, scratch):
    rng = random.Random(2)
    commits = []
    for group in "abc":
        offset = 0
        for i in range(80):
            offset = rng.choice([offset + 5] * 6 + [0, max(0, offset - 12), offset])
            commits.append((group, "t", i % 2, offset, _at(60 * i), rng.choice([None, "x"])))
    want = Counter()
    for key in {(g, t, p) for g, t, p, *_ in commits}:
        here = sorted({(at, o) for g, t, p, o, at, _ in commits if (g, t, p) == key})
        for i in range(1, len(here)):
            before, (at, o) = here[i - 1][1], here[i]
            if o < before:
                caught = next((t for t, later in here[i + 1 :] if later >= before), None)
                want[(*key, at, before, o, "rewind" if o else "reset", caught)] += 1
    shuffled = commits + commits[:20]
    rng.shuffle(shuffled)
    names = [*timelines.COMMIT_KEY, "committed_at", "from_offset", "to_offset", "kind", "caught_up_at"]
    read = lambda path: read_kept(spark, path).where("kind is not null").select(*names)
    got = _stream_in_parts(spark, scratch, spark.createDataFrame(shuffled, COMMITS), jobs.keep_rewinds, read, 3)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert Counter({(*r[:3], utc(r[3]), *r[4:7], utc(r[7])): n for r, n in got.items()}) == want and len(want) > 20


def test_retries_are_dropped_and_replays_stay(spark, scratch, messages):
    delay, within = 3_600, 10
    want, latest = set(), {}
    fresh = defaultdict(list)
    for p, o, s, v in sorted(messages, key=lambda m: m[:2]):
        outdated = latest.get(p, s) - s > delay
        latest[p] = max(s, latest.get(p, s))
        if outdated or not any(abs(s - t) <= within for t in fresh[p, v]):
            want.add((p, o))
        if not outdated:
            fresh[p, v].append(s)
    assert len(messages) - len(want) > 20
    start = lambda stream, path, checkpoint: jobs.drop_retried_sends(stream, path, checkpoint, within, delay)
    read = lambda path: spark.read.schema(ENVELOPE_SCHEMA).parquet(f"{path}/*")
    ordered = sorted(messages, key=lambda m: m[1])
    got = _stream_in_parts(spark, scratch, _log(spark, ordered), start, read, 4)
    assert Counter((r[3], r[4]) for r in got.elements()) == Counter(want)


def test_figures_with_the_time_in_which_they_were_the_newest(spark, scratch):
    rng = random.Random(8)
    record = lambda: {"Year": 2020, "Month": rng.choice([1, 2, None]), "Make": "a", "Model": "m", "Quantity": rng.choice([1, 2, None]), "Pct": 1.5}
    rows = [(o % 2, o // 2, rng.randrange(40), json.dumps([record() for _ in range(rng.randint(1, 2))]).encode()) for o in range(60)]
    by_key = defaultdict(dict)
    for p, o, s, v in rows:
        for item, r in enumerate(json.loads(v)):
            if r["Month"]:
                by_key[r["Month"]][s] = max(by_key[r["Month"]].get(s, ((),)), ((p, o, item), r["Quantity"]))
    want = set()
    for month, reported in by_key.items():
        spans = []
        for s in sorted(reported):
            if not spans or spans[-1][1] != reported[s][1]:
                spans.append((s, reported[s][1]))
        for (s, q), (end, _) in zip(spans, [*spans[1:], (None, None)]):
            want.add((month, q, _at(s), None if end is None else _at(end)))
    read = lambda path: read_kept(spark, path).where("changed").select("Month", "Quantity", "timestamp", "valid_to")
    got = _stream_in_parts(spark, scratch, _log(spark, rows), jobs.keep_figure_history, read, 4)
    utc = lambda t: t and t.astimezone(dt.timezone.utc)
    assert {(m, q, utc(a), utc(b)) for m, q, a, b in got} == want and sum(got.values()) == len(want)
    newest = _stream_in_parts(spark, f"{scratch}/newest", _log(spark, rows), jobs.upsert_records, lambda p: read_kept(spark, p).select("Month", "Quantity"), 4)
    assert set(newest) == {(m, q) for m, q, _, end in want if end is None}


def test_a_backlog_is_read_once_and_dealt_out_once(spark, scratch):
    topic, plans = Topic.folder(f"{scratch}/topic"), []

    def merge(rows):
        history = timelines.figure_history(rows)
        plans.append(history._jdf.queryExecution().executedPlan().toString())
        return history

    def after(*messages):
        _log(spark, messages).write.mode("append").parquet(topic.path)
        stream = jobs._keyed_records(stream_topic(spark, topic, "earliest"))
        sinks.run_to_end(keep_by_key(stream, f"{scratch}/table", f"{scratch}/checkpoint", timelines.RECORD_KEY, merge))
        found = read_kept(spark, f"{scratch}/table")
        return found and sorted((r["Quantity"] or 0, r["offset"]) for r in found.where("changed").collect())

    record = lambda quantity: json.dumps({"Year": 2020, "Month": 1, "Make": "a", "Model": "m", "Quantity": quantity}).encode()
    # Messages without records leave no rows, and the next batch is still the first to be kept.
    assert after((0, 0, 0, None), (0, 1, 0, b"[]"), (0, 2, 0, b'{"Year":2020}')) is None
    assert after((0, 3, 5, record(4)), (0, 4, 5, record(None)), (0, 5, 9, record(None)), (0, 6, 12, record(4))) == [(0, 4), (4, 6)]
    for plan in plans:
        assert plan.count("Exchange hashpartitioning") == 1 and "InMemoryTableScan" not in plan
    assert after((0, 7, 7, record(3))) == [(0, 4), (0, 5), (3, 7), (4, 6)]


def test_distinct_counts_lie_near_the_exact_ones(spark, sf0001):
    exact = defaultdict(lambda: (set(), set()))
    for r in catalog.topic_backlog_scan(spark, sf0001).select("timestamp", "value").collect():
        at = r["timestamp"].astimezone(dt.timezone.utc)
        for period in (("hour", at.strftime("%Y%m%d%H")), ("day", at.strftime("%Y%m%d")), ("all", None)):
            exact[period][0].update([bytes(r["value"])] if r["value"] is not None else [])
            for _, record in ref.documents(r["value"]):
                if record[2] is not None and record[3] is not None:
                    exact[period][1].add((catalog_name(record[2]), record[3]))
    got = catalog.distinct_models_by_period(spark, sf0001).withColumn(
        "start", F.when(F.col("period") == "hour", F.date_format("period_start", "yyyyMMddHH")).otherwise(F.date_format("period_start", "yyyyMMdd"))
    ).collect()
    assert len(got) == len(exact)
    for r in got:
        payloads, models = exact[r["period"], r["start"]]
        assert abs(r["n_payloads"] - len(payloads)) <= 0.05 * len(payloads) and abs(r["n_models"] - len(models)) <= 0.05 * len(models)
    none = sketches.distinct_by_period(sketches.hourly_sketches(_log(spark, [(0, 0, 0, None), (0, 1, 1, None)]))).collect()
    assert [tuple(r)[2:] for r in none] == [(0.0, 0.0)] * 3
    assert sketches.distinct_by_period(sketches.hourly_sketches(_log(spark, [(0, 0, 0, b"")]))).first()["n_payloads"] == 1


def catalog_name(name):
    import unicodedata

    return " ".join(unicodedata.normalize("NFC", name).lower().split())


def test_expected_counts_add_up_by_make_and_month(spark, odd):
    regs = spark.read.parquet(f"{odd}/registrations.parquet")
    extra = [(2020, m, "Nil", "x", 0, 1.0) for m in (1, 2)] + [(2020, 5, " NÍL ", "x", 3, 1.0)]
    training = regs.union(spark.createDataFrame(extra, RECORD_SCHEMA))
    weights = expected.fit_weights(training)
    rows = expected.with_expected(expected.training_rows(training), weights).collect()
    sums = defaultdict(lambda: [0.0, 0])
    for r in rows:
        for key in (catalog_name(r["Make"]), r["Month"]):
            sums[key][0] += r["expected"]
            sums[key][1] += r["Quantity"]
    assert len(sums) > 20 and sums["nil"] == [0.0, 0]
    assert all(math.isclose(a, b, rel_tol=1e-6) for a, b in sums.values())
    asked = [(None, 1, "Nil", "", 1, None), (2020, 13, "Nil", "", 1, None), (2020, 1, None, "", 1, None), (2020, 1, "nobody", "", 1, None)]
    got = expected.with_expected(spark.createDataFrame([*asked, extra[0]], RECORD_SCHEMA), weights).collect()
    assert sorted((r["expected"] for r in got), key=str) == [0.0, None, None, None, None]
    one = expected.fit_weights(spark.createDataFrame([(2020, 1, "a", "", 4, None), (2020, 1, "A ", "", 8, None)], RECORD_SCHEMA))
    assert expected.with_expected(spark.createDataFrame([(2020, 1, "a", "", 0, None)], RECORD_SCHEMA), one).first()["expected"] == pytest.approx(6)
    assert expected.fit_weights(training.limit(0)).count() == 0


def test_landing_again_replaces_the_table(spark, scratch):
    for n in (3, 2):
        assert jobs.land_table(spark.range(n), f"{scratch}/landed").count() == n


def test_stream_of_expected_quantities_keeps_its_model(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    record = json.dumps({"Year": 2020, "Month": 1, "Make": "a", "Model": "m", "Quantity": 99}).encode()
    for offset, quantity in ((0, 4), (1, 8)):
        _log(spark, [(0, offset, 0, record)]).write.mode("append").parquet(topic.path)
        training = spark.createDataFrame([(2020, 1, "a", "", quantity, None)], RECORD_SCHEMA)
        stream = stream_topic(spark, topic, "earliest")
        sinks.run_to_end(jobs.score_expected_quantity(stream, training, *(f"{scratch}/{x}" for x in ("model", "scored", "checkpoint"))))
    scored = spark.read.parquet(f"{scratch}/scored").collect()
    assert sorted((r["offset"], round(r["expected"], 6)) for r in scored) == [(0, 4.0), (1, 4.0)]
