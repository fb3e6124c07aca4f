"""Repairs, formats by day, traced records and refits, each against a plain restatement. Payloads are made up for the tests."""

import datetime as dt
import json
import math
import re
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from relayscore.functions.json import json_documents
from relayscore.functions.payloads import decode_utf8
from relayscore.operators import expected, quality
from relayscore.plans import catalog, jobs
from relayscore.schema import ENVELOPE_SCHEMA, RECORD_FIELDS, RECORD_SCHEMA
from relayscore.session import newest_version
from relayscore.sources.topics import Topic, read_topic
from tests import reference as ref

NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][-+]?[0-9]+)?")
DAY = dt.datetime(2026, 2, 1, 23, 59, 59, tzinfo=dt.timezone.utc)

ODD_PAYLOADS = [
    None,
    b"",
    b"null",
    b"[]",
    b"[3]",
    b"[null]",
    b'{"Year":2017.0,"Month":"2","Make":"a","Quantity":"1e2","Pct":"0.5"}',
    b'{"Year":2017.5,"Make":"a"}',
    b'{"Year":"2017 ","Make":"a"}',
    b'{"Year":3000000000.0}',
    b'{"Year":true}',
    b'{"Year":NaN}',
    b'{"Pct":"NaN","Year":1}',
    b'{"Pct":NaN,"Year":"1"}',
    b'{"Pct":[1],"Year":1}',
    b'{"Make":"\xe9","Year":"5","x":"\\"}"}',
    b'[{"Year":"1","Make":{"a":"b"}},{"Pct":NaN,"Year":2.0},{}] tail "',
    b'[{"Year":1},{"Year":"one"}]',
    b'[{"Year":1},"{\\"Year\\":2}"]',
    b'[{"Pct":NaN,"Make":"m"},{"Pct":"NaN"},"{\\"Year\\":2}",null,4]',
    b'{"Year":1,"Year":"2","Year":null,"k":[],"k":{},"a\\u0062":-0,"t":false,"s":"true"} tail',
    b'{"Year":1',
    b"junk",
]


def _messages(spark, payloads):
    rows = [(None, v, "t", i % 3, i, DAY + dt.timedelta(days=i % 4, seconds=i % 2), 0) for i, v in enumerate(payloads)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def _number(v):
    if isinstance(v, str):
        return float(v) if NUMBER.fullmatch(v) else None
    return None if isinstance(v, bool) or not isinstance(v, (int, float)) else v


def _repaired(value):
    """The records of a quarantined payload, or None."""
    try:
        text = value.decode()
    except UnicodeDecodeError:
        text = value.decode("latin-1")
    ok, found = ref.first_json(text)
    elements = found if isinstance(found, list) else [found]
    if not ok or not elements or not all(isinstance(e, dict) for e in elements):
        return None
    out = []
    for e in elements:
        record = dict(zip(RECORD_FIELDS, ref.record_from_object(e)))
        for name in ("Year", "Month", "Quantity"):
            n = _number(e.get(name))
            record[name] = int(n) if n is not None and math.isfinite(n) and n == int(n) and -(2**31) <= n < 2**31 else None
        record["Pct"] = ref._float_value(_number(e.get("Pct")))
        if any(e.get(name) is not None and record[name] is None for name in RECORD_FIELDS):
            return None
        out.append(tuple(record.values()))
    return out


@pytest.mark.parametrize("given", ["odd payloads", "small tables"])
def test_repaired_messages_equal_restatement(spark, sf0001, given):
    log = _messages(spark, ODD_PAYLOADS) if given == "odd payloads" else catalog.topic_backlog_scan(spark, sf0001)
    bad = quality.tag_messages(log).where("reason is not null").select("partition", "offset", "reason", "value")
    rows = quality.repair_messages(bad).collect()
    assert len(rows) > 10 and any(r["records"] for r in rows)
    for r in rows:
        want = _repaired(bytes(r["value"])) if r["value"] else None
        got = r["records"] and [ref.norm(x) for x in r["records"]]
        assert got == (want and [ref.norm(x) for x in want]), r["value"]


def test_repairs_are_published_once(spark, scratch):
    topic = Topic.folder(f"{scratch}/topic")
    good, bad = b'{"Year":"2020","Make":"a"}', b"junk"

    def run(*payloads):
        quarantine = _messages(spark, payloads).select("partition", "offset", F.lit("r").alias("reason"), "value")
        repaired = jobs.repair_quarantined(quarantine, topic, f"{scratch}/repairs").count()
        left = newest_version(spark, f"{scratch}/repairs/quarantine")
        assert left.columns == quarantine.columns
        return repaired, left.count()

    assert run(bad) == (0, 1)
    assert run(good, bad, b"[" + good + b"," + good + b"]") == (3, 1) == run(good, bad, b"[" + good + b"," + good + b"]")
    assert read_topic(spark, topic).count() == 3
    assert run(good, bad, bad, good) == (2, 2)
    sent = [json.loads(bytes(r["value"])) for r in read_topic(spark, topic).collect()]
    assert sent == [dict.fromkeys(RECORD_FIELDS) | {"Year": 2020, "Make": "a"}] * 4


class Pairs(list):
    """A JSON object with repeated keys."""


def _kind(v):
    if v is None:
        return "null"
    names = {bool: "boolean", int: "integer", float: "decimal", str: "string", Pairs: "object", list: "array"}
    return names[type(v)]


@pytest.mark.parametrize("given", ["odd payloads", "small tables"])
def test_formats_by_day_equal_restatement(spark, sf0001, given):
    log = _messages(spark, ODD_PAYLOADS) if given == "odd payloads" else catalog.topic_backlog_scan(spark, sf0001)
    counts, first = Counter(), {}
    for m in log.withColumn("day", F.date_format("timestamp", "yyyy-MM-dd")).collect():
        try:
            found, _ = json.JSONDecoder(object_pairs_hook=Pairs).raw_decode((ref.decode(m["value"]) or "").lstrip(" \t\n\r"))
        except ValueError:
            continue
        if isinstance(found, Pairs):
            for pair in {(k, _kind(v)) for k, v in found}:
                counts[m["day"], *pair] += 1
                first[pair] = min(first.get(pair, m["day"]), m["day"])
    got = {(str(r["day"]), r["key_name"], r["kind"]): (r["n_messages"], r["is_new"]) for r in quality.payload_schema_by_day(log).collect()}
    assert got == {k: (n, first[k[1:]] == k[0]) for k, n in counts.items()}


def test_mixed_arrays_keep_bare_nan_apart_from_strings(spark):
    log = _messages(spark, [ODD_PAYLOADS[19]])
    got = [ref.norm(tuple(r)[1:]) for r in json_documents(log, decode_utf8("value")).orderBy("item").collect()]
    assert got == [(None, None, "m", None, None, "NaN"), *[(None,) * 6] * 4]


def _traced(sent, received, limit):
    """Every sent record compared with every received one. ``received`` maps places to records."""
    places = defaultdict(list)
    for place, record in received.items():
        places[record].append(place)
    shares = [Counter(r[i] for r in places) for i in range(6)]
    open_places = {r: min(p) for r, p in places.items() if r not in set(sent.values())}
    for key, record in sent.items():
        if record in places:
            yield key, ("sent", None, min(places[record]))
            continue
        chances = []
        for other, place in open_places.items():
            same = [shares[i][v] / len(places) for i, v in enumerate(record) if v is not None and v == other[i]]
            chances.append((math.prod(same) * len(places), place))
        best = min(chances, default=(math.inf,))[0]
        if best <= limit:
            yield key, ("changed", pytest.approx(best), min(p for c, p in chances if c <= best * (1 + 1e-9)))
        else:
            yield key, ("missing", None, (None,) * 3)


def _fields():
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in RECORD_SCHEMA)


def test_refit_replaces_the_model_only_if_it_is_better(spark, scratch):
    def rows(*quantities, year=2024):
        return spark.createDataFrame([(year, 1, "a", "m", q, None) for q in quantities], RECORD_SCHEMA)

    def weight():
        return expected.with_expected(rows(0), newest_version(spark, path)).first()["expected"]

    path, registrations = f"{scratch}/model", rows(4, 4).union(rows(10, year=2025))
    worse = jobs.refit_expected_quantity(registrations, rows(1, 1), path).collect()
    assert [tuple(r) for r in worse] == [("saved", 2, 1, pytest.approx(6), True), ("refitted", 4, 1, pytest.approx(7.5), False)]
    assert weight() == pytest.approx(4)
    better = jobs.refit_expected_quantity(registrations, rows(8, 8).union(rows(10, year=2025)), path).collect()
    assert [tuple(r) for r in better] == [("saved", 2, 1, pytest.approx(6), False), ("refitted", 4, 1, pytest.approx(4), True)]
    assert weight() == pytest.approx(6)
    none = jobs.refit_expected_quantity(registrations.where("Year < 2025"), rows(9), path).collect()
    assert [tuple(r) for r in none] == [("saved", 4, 0, None, True), ("refitted", 3, 0, None, False)]
