"""Edge cases on small made-up rows: payloads, JSON records, documents and CSV lines."""

import math

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from relayscore.functions import json as jsonf
from relayscore.functions import payloads
from relayscore.operators import quality
from relayscore.schema import CSV_LINE_SCHEMA, ENVELOPE_SCHEMA, RECORD_SCHEMA
from tests import reference as ref

# Made-up payloads covering each kind of message the rules distinguish.
PAYLOADS = [
    b'{"Year":2020,"Month":3,"Make":"Acme","Model":"Roadster","Quantity":51,"Pct":12.5}',
    b'{"Year":2017.0,"Month":1,"Make":"A","Quantity":7.0}',
    b'{"Year":"2017","Month":6,"Quantity":"47","Pct":"0.27"}',
    b'{"Pct":"NaN"}',
    b'{"Pct":NaN,"Year":2020}',
    b'{"Pct":1e40}',
    b'{"Quantity":3000000000}',
    b'{"Make":3,"Model":{"a":1}}',
    b'{"year":5,"Quantity":6}',
    b'{"Year":1}{"Year":2}',
    b'{"Year":1,"Make":',
    b'[{"Year":1},{"Year":2}]',
    b'[1,"a",null,{"Year":3}]',
    b"[]",
    b"null",
    b"junk",
    b"   ",
    b"",
    None,
    b'{"Make":"Citro\xebn"}',
    b'{"Make":"a\\u00e9\\/b","x":1}',
    b'{"Year":true}',
    b"{}",
    b'[{"Pct":NaN,"Year":2017.0},{"Pct":"NaN","Year":5}]',
    b'  [{"Make":"x"}] trailing',
]


@pytest.fixture(scope="module")
def log(spark):
    rows = [(None, v, "t", 0, i, None, 0) for i, v in enumerate(PAYLOADS)]
    return spark.createDataFrame(rows, ENVELOPE_SCHEMA)


def test_record_rule_on_made_up_payloads(spark, log):
    got = {r["offset"]: ref.norm(tuple(r)[1:]) for r in log.select("offset", *jsonf.record_columns(jsonf.parse_record(payloads.decode_utf8("value")))).collect()}
    for i, v in enumerate(PAYLOADS):
        assert got[i] == ref.norm(ref.parse_message(v)), v


def test_string_nan_is_not_a_float_but_bare_nan_is(spark, log):
    rows = {r["offset"]: r["Pct"] for r in log.select("offset", jsonf.parse_record(payloads.decode_utf8("value"))["Pct"].alias("Pct")).collect()}
    assert rows[3] is None
    assert math.isnan(rows[4])
    assert rows[5] == float("inf")


def test_corrupt_flag_on_made_up_payloads(spark, log):
    got = {r["partition"] * 0 + r["offset"]: r["corrupt"] for r in quality.flag_corrupt(log).collect()}
    for i, v in enumerate(PAYLOADS):
        assert got[i] == ref.is_corrupt(v), v
    assert got[PAYLOADS.index(b"   ")] is True
    assert got[PAYLOADS.index(b"")] is False


def test_documents_on_made_up_payloads(spark, log):
    got = sorted((r["offset"], r["item"], ref.norm(tuple(r)[3:])) for r in jsonf.json_documents(log, payloads.decode_utf8("value"), keep=("partition", "offset")).collect())
    want = sorted((i, item, ref.norm(rec)) for i, v in enumerate(PAYLOADS) for item, rec in ref.documents(v))
    assert got == want


def test_reasons_on_made_up_payloads(spark, log):
    reasons = {r["offset"]: r["reason"] for r in quality.tag_messages(log).collect()}
    assert reasons[PAYLOADS.index(None)] == "null"
    assert reasons[PAYLOADS.index(b"")] == "empty"
    assert reasons[PAYLOADS.index(b'{"Make":"Citro\xebn"}')] == "invalid_utf8"
    assert reasons[PAYLOADS.index(b"junk")] == "malformed"
    assert reasons[PAYLOADS.index(b'{"Pct":"NaN"}')] == "mistyped"
    assert reasons[PAYLOADS.index(b'{"year":5,"Quantity":6}')] is None


def test_drift_keys_and_decoding(spark, log):
    keys = {r["key_name"]: r["n_messages"] for r in quality.schema_drift_keys(log).collect()}
    assert keys == {"year": 1, "x": 1}
    text = {r["offset"]: r["t"] for r in log.select("offset", payloads.decode_utf8("value").alias("t")).collect()}
    assert text[PAYLOADS.index(b'{"Make":"Citro\xebn"}')] == '{"Make":"Citro�n"}'


# Made-up CSV file: a quoted header, padded, quoted, short, long, NA, CR-ended and blank lines.
CSV_LINES = [
    b'"Year","Month","Make","Model","Quantity","Pct"',
    b'2017,1,Acme,"Road, ster",5,1.5',
    b" 3, pad ,x,y,2,1",
    b"4",
    b"5,e,f,g,6,1,extra",
    b'6,"a,b",,"",7,',
    b"NA,NA,NA,NA,NA,NA",
    b'2017.0,1,A,"say ""hi""",Total,12.7',
    b"2018,2,Citro\xebn,B,9,0.5\r",
    b"",
    b"\r",
    b"2019,3,C,D,-4,-1.5",
]


@pytest.fixture(scope="module")
def lines(spark):
    return spark.createDataFrame([("f.csv", i + 1, v) for i, v in enumerate(CSV_LINES)], CSV_LINE_SCHEMA)


def test_csv_bad_lines_on_made_up_lines(spark, lines, scratch):
    _, bad = quality.write_split_csv_lines(lines, f"{scratch}/lines")
    got = {r["line_no"]: r["text"] for r in quality.read_csv_quarantine(spark, bad).collect()}
    want = {}
    for i, v in enumerate(CSV_LINES[1:], start=2):
        t = ref.line_text(v, "utf-8")
        if t and ref.csv_line_is_bad(t):
            want[i] = t
    assert got == want
    assert 12 in got and 9 not in got


def test_csv_header_report_on_made_up_lines(spark, lines):
    row = quality.csv_header_report(lines).first()
    assert (row["n_fields"], row["matches"]) == (6, True)


records = st.tuples(
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.integers(-(2**31), 2**31 - 1)),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.text(max_size=12)),
    st.one_of(st.none(), st.integers(0, 10**6)),
    st.one_of(st.none(), st.floats(width=32, allow_nan=False, allow_infinity=False)),
)


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(records, min_size=1, max_size=30))
def test_parsing_inverts_serialising(spark, rows):
    df = spark.createDataFrame(rows, RECORD_SCHEMA)
    back = df.select(jsonf.parse_record(jsonf.frame_to_json(df)).alias("r")).select("r.*")
    assert sorted(map(repr, (ref.norm(tuple(r)) for r in back.collect()))) == sorted(map(repr, (ref.norm(r) for r in rows)))
    assert back.schema == T.StructType(RECORD_SCHEMA.fields)
    assert df.select(F.count(F.lit(1))).first()[0] == len(rows)


def test_command_line_lists_and_runs_queries(spark, data_root, scratch, capsys):
    from relayscore.__main__ import main, named_queries

    names = named_queries()
    assert "table" not in names and "json_parse" in names and "train_score_filtered_stream" in names
    assert main(["--list"]) == 0
    assert "topic_end_offsets:" in capsys.readouterr().out
    assert main(["topic_end_offsets", f"{data_root}/sf0.001", f"{scratch}/out"]) == 0
    assert spark.read.parquet(f"{scratch}/out").count() == 3


def test_column_helpers_agree_with_frame_reports(spark, log):
    text = payloads.decode_utf8("value")
    rows = log.select("offset", jsonf.is_malformed(text).alias("m"), jsonf.is_corrupt(text).alias("c")).collect()
    for r in rows:
        v = PAYLOADS[r["offset"]]
        t = ref.decode(v)
        ok, obj = ref.first_json(t) if t else (True, {})
        assert bool(r["m"]) == bool(t and not (ok and isinstance(obj, dict))), v
        assert r["c"] == ref.is_corrupt(v), v


def test_export_keeps_long_text_whole(spark, scratch):
    from relayscore.plans import jobs

    # Made-up rows: long text with spaces and non-ASCII letters must come back unchanged.
    long_text = ("Ünïcödé  spaced  " * 2000).strip()
    df = spark.createDataFrame([(1, long_text), (2, " padded "), (2, " padded ")], "k int, t string")
    for fmt in ("parquet", "json"):
        back = jobs.export_result(spark, df, f"{scratch}/{fmt}", fmt, preview=2)
        assert sorted((r["k"], r["t"]) for r in back.collect()) == sorted((r["k"], r["t"]) for r in df.collect())
