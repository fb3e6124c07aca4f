"""Message payloads and JSON records, checked row by row against the plain-Python rules."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

from relayscore.plans import catalog
from tests import reference as ref


def _log_rows(folder):
    return pq.read_table(f"{folder}/car_topic_log.parquet", columns=["partition", "offset", "value"]).to_pylist()


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


def test_json_parse_follows_record_rule(spark, folder):
    got = {(r["partition"], r["offset"]): ref.norm(r[2:]) for r in catalog.json_parse(spark, folder).collect()}
    rows = _log_rows(folder)
    assert len(got) == len(rows)
    for r in rows:
        assert got[(r["partition"], r["offset"])] == ref.norm(ref.parse_message(r["value"])), r["value"]


def test_json_documents_follows_documents_rule(spark, folder):
    got = Counter((r["partition"], r["offset"], r["item"], ref.norm(r[3:])) for r in catalog.json_documents(spark, folder).collect())
    want = Counter()
    for r in _log_rows(folder):
        for item, rec in ref.documents(r["value"]):
            want[(r["partition"], r["offset"], item, ref.norm(rec))] += 1
    assert sum(got.values()) == sum(want.values())
    assert got == want


def test_corrupt_flag(spark, folder):
    got = {(r["partition"], r["offset"]): r["corrupt"] for r in catalog.json_parse_flag_corrupt(spark, folder).collect()}
    for r in _log_rows(folder):
        assert got[(r["partition"], r["offset"])] == ref.is_corrupt(r["value"]), r["value"]


def test_payload_decode_and_validity(spark, folder):
    got = {(r["partition"], r["offset"]): r["text"] for r in catalog.payload_decode(spark, folder).collect()}
    bad = {(r["partition"], r["offset"]): r["n_bytes"] for r in catalog.invalid_utf8_messages(spark, folder).collect()}
    want_bad = {}
    for r in _log_rows(folder):
        key = (r["partition"], r["offset"])
        assert got[key] == ref.decode(r["value"])
        if r["value"] is not None:
            try:
                bytes(r["value"]).decode("utf-8")
            except UnicodeDecodeError:
                want_bad[key] = len(r["value"])
    assert bad == want_bad


def test_message_format_prefix(spark, sf0001):
    rows = catalog.message_format(spark, sf0001).collect()
    raw = {(r["partition"], r["offset"]): r["value"] for r in _log_rows(sf0001)}
    for r in rows:
        value = raw[(r["partition"], r["offset"])]
        assert r["line"] == (None if value is None else "Alınan mesaj: " + ref.decode(value))


def test_strict_decode_fails_on_invalid_utf8(spark, sf001):
    with pytest.raises(Exception, match="UTF8|UTF-8"):
        catalog.payload_decode_strict(spark, sf001).collect()
    with pytest.raises(Exception, match="UTF8|UTF-8"):
        catalog.print_topic_messages(spark, sf001).collect()


def test_lenient_print_keeps_every_non_null_message(spark, sf001):
    rows = catalog.print_topic_messages(spark, sf001, strict=False).collect()
    assert len(rows) == sum(1 for r in _log_rows(sf001) if r["value"] is not None)


def test_mistyped_field_audit(spark, folder):
    got = {r["field"]: (r["n_present"], r["n_lost"]) for r in catalog.mistyped_field_audit(spark, folder).collect()}
    want = {f: [0, 0] for f in ref.FIELDS}
    for r in _log_rows(folder):
        text = ref.decode(r["value"])
        if not text:
            continue
        ok, obj = ref.first_json(text)
        if not ok or not isinstance(obj, dict):
            continue
        rec = ref.record_from_object(obj)
        for i, f in enumerate(ref.FIELDS):
            if obj.get(f) is not None:
                want[f][0] += 1
                if rec[i] is None:
                    want[f][1] += 1
    assert got == {f: tuple(v) for f, v in want.items()}


def test_schema_drift_keys(spark, folder):
    got = {r["key_name"]: r["n_messages"] for r in catalog.schema_drift_keys(spark, folder).collect()}
    want = Counter()
    for r in _log_rows(folder):
        text = ref.decode(r["value"])
        if not text:
            continue
        ok, obj = ref.first_json(text)
        if ok and isinstance(obj, dict):
            for k in set(obj) - set(ref.FIELDS):
                want[k] += 1
    assert got == dict(want)


def test_quarantine_reasons(spark, folder):
    got = {(r["partition"], r["offset"]): r["reason"] for r in catalog.quarantine_bad_messages(spark, folder).collect()}
    want = {}
    for r in _log_rows(folder):
        v = r["value"]
        key = (r["partition"], r["offset"])
        if v is None:
            want[key] = "null"
        elif len(v) == 0:
            want[key] = "empty"
        else:
            try:
                text = bytes(v).decode("utf-8")
            except UnicodeDecodeError:
                want[key] = "invalid_utf8"
                continue
            ok, obj = ref.first_json(text)
            if not ok or not isinstance(obj, dict):
                want[key] = "malformed"
            elif ref.is_corrupt(v):
                want[key] = "mistyped"
    assert got == want


def test_struct_flatten_keeps_every_message(spark, sf0001):
    df = catalog.struct_flatten(spark, sf0001)
    assert df.columns == list(ref.FIELDS)
    assert df.count() == len(_log_rows(sf0001))


def test_row_to_json_round_trips_through_record_rule(spark, folder):
    import json

    payloads = [r["payload"] for r in catalog.row_to_json(spark, folder).collect()]
    regs = pq.read_table(f"{folder}/registrations.parquet").to_pylist()
    for p in payloads:
        assert list(json.loads(p)) == list(ref.FIELDS)
    got = Counter(ref.norm(ref.parse_message(p.encode())) for p in payloads)
    want = Counter(ref.norm(tuple(r[f] for f in ref.FIELDS)) for r in regs)
    assert got == want


def test_payload_encode_is_utf8_of_make(spark, sf001):
    for r in catalog.payload_encode(spark, sf001).collect():
        assert (None if r["Make"] is None else r["Make"].encode("utf-8")) == (None if r["payload"] is None else bytes(r["payload"]))


def test_replayed_payload_report(spark, sf001):
    rows = pq.read_table(f"{sf001}/car_topic_log.parquet", columns=["partition", "offset", "value"]).to_pylist()
    by_pos = {(r["partition"], r["offset"]): r["value"] for r in rows}
    want = {}
    for r in rows:
        v = r["value"]
        if v is None:
            continue
        entry = want.setdefault(bytes(v), [0, set(), 0])
        entry[0] += 1
        entry[1].add(r["partition"])
        prev = by_pos.get((r["partition"], r["offset"] - 1))
        if prev is not None and bytes(prev) == bytes(v):
            entry[2] += 1
    want = {k: (n, len(p), retried) for k, (n, p, retried) in want.items() if n > 1}
    got = {bytes(r["payload"]): (r["n_messages"], r["n_partitions"], r["n_retried"]) for r in catalog.replayed_payload_report(spark, sf001).collect()}
    assert got == want


def test_make_spelling_variants(spark, sf001):
    import unicodedata

    groups = {}
    for r in _log_rows(sf001):
        make = ref.parse_message(r["value"])[2]
        if isinstance(make, str):
            key = unicodedata.normalize("NFC", make).casefold().strip()
            g = groups.setdefault(key, [set(), 0])
            g[0].add(make)
            g[1] += 1
    want = {k: (sorted(s), n) for k, (s, n) in groups.items() if len(s) > 1}
    got = {r["name_key"]: (r["spellings"], r["n_records"]) for r in catalog.make_spelling_variants(spark, sf001).collect()}
    assert got == want


def test_clean_records_are_the_good_messages(spark, sf001, scratch):
    from relayscore.operators import quality

    good, bad = quality.write_split_messages(catalog._log(spark, sf001), f"{scratch}/messages")
    records = {(r["partition"], r["offset"]): ref.norm(tuple(r)[2:]) for r in quality.read_clean_records(spark, good).collect()}
    quarantined = {(r["partition"], r["offset"]) for r in quality.read_quarantine(spark, bad).collect()}
    rows = _log_rows(sf001)
    assert len(records) + len(quarantined) == len(rows)
    for r in rows:
        key = (r["partition"], r["offset"])
        if key in records:
            assert records[key] == ref.norm(ref.parse_message(r["value"]))
