"""CSV lines: typed scan, bad-line quarantine, headers, encodings and inferred publishing."""

import json
import re
from collections import Counter, defaultdict

import pyarrow.parquet as pq
import pytest

from relayscore.plans import catalog
from tests import reference as ref


def _lines(folder):
    return pq.read_table(f"{folder}/registration_csv_lines.parquet").to_pylist()


def _data_lines(folder, encoding):
    for r in _lines(folder):
        if r["line_no"] == 1:
            continue
        text = ref.line_text(r["line"], encoding)
        if text:
            yield r, text


@pytest.fixture(params=["sf0.01", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.mark.parametrize("encoding", ["UTF-8", "ISO-8859-1"])
def test_csv_scan_typed(spark, folder, encoding):
    got = Counter(ref.norm(tuple(r)) for r in catalog.csv_scan_typed(spark, folder, encoding).collect())
    want = Counter(ref.norm(ref.csv_record(text)) for _, text in _data_lines(folder, encoding.lower().replace("iso-8859-1", "latin-1")))
    assert got == want


def test_csv_to_parquet_landing_equals_scan(spark, folder):
    landed = catalog.csv_to_parquet_landing(spark, folder)
    assert [f.simpleString() for f in landed.schema.fields] == [
        "Year:int", "Month:int", "Make:string", "Model:string", "Quantity:int", "Pct:float"]
    assert Counter(ref.norm(tuple(r)) for r in landed.collect()) == Counter(
        ref.norm(tuple(r)) for r in catalog.csv_scan_typed(spark, folder).collect())


def test_csv_bad_lines(spark, folder):
    got = {(r["file_name"], r["line_no"]): r["text"] for r in catalog.csv_bad_lines_quarantine(spark, folder).collect()}
    want = {(r["file_name"], r["line_no"]): text for r, text in _data_lines(folder, "utf-8") if ref.csv_line_is_bad(text)}
    assert got == want


def test_csv_header_validate(spark, folder):
    got = {r["file_name"]: (r["header"], r["n_fields"], r["matches"]) for r in catalog.csv_header_validate(spark, folder).collect()}
    want = {}
    for r in _lines(folder):
        if r["line_no"] == 1:
            header = ref.line_text(r["line"], "latin-1")
            names = [re.sub(r'^"(.*)"$', r"\1", p) for p in header.split(",")]
            want[r["file_name"]] = (header, len(names), names == list(ref.FIELDS))
    assert got == want


def test_csv_encoding_detect(spark, folder):
    got = {r["file_name"]: tuple(r[1:]) for r in catalog.csv_encoding_detect(spark, folder).collect()}
    files = defaultdict(list)
    for r in _lines(folder):
        files[r["file_name"]].append(bytes(r["line"]))
    want = {}
    for name, lines in files.items():
        non_ascii = any(b >= 0x80 for line in lines for b in line)
        valid = True
        for line in lines:
            try:
                line.decode("utf-8")
            except UnicodeDecodeError:
                valid = False
        want[name] = (len(lines), non_ascii, valid, "UTF-8" if valid else "ISO-8859-1")
    assert got == want


def _infer(values):
    present = [v for v in values if v is not None and v != "" and v != "NA"]
    if all(re.fullmatch(r"[-+]?[0-9]+", v.strip()) for v in present):
        return "int"
    if all(re.fullmatch(r"[-+]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][-+]?[0-9]+)?", v.strip()) for v in present):
        return "double"
    return "string"


def test_publish_csv_to_topic_members_and_types(spark, sf001):
    files = defaultdict(list)
    for r in _lines(sf001):
        files[r["file_name"]].append(r)
    want = Counter()
    for rows in files.values():
        rows.sort(key=lambda r: r["line_no"])
        names = [re.sub(r'^"(.*)"$', r"\1", p) for p in ref.line_text(rows[0]["line"], "latin-1").split(",")]
        data = [ref.csv_fields(t) for t in (ref.line_text(r["line"], "latin-1") for r in rows[1:]) if t]
        kinds = [_infer([(d + [None] * len(names))[i] for d in data]) for i in range(len(names))]
        for d in data:
            d = (d + [None] * len(names))[: len(names)]
            obj = {}
            for n, k, v in zip(names, kinds, d, strict=True):
                if v is None or v == "" or v == "NA":
                    obj[n] = None
                elif k == "int":
                    obj[n] = int(v.strip())
                elif k == "double":
                    obj[n] = float(v.strip())
                else:
                    obj[n] = v
            want[json.dumps(obj)] += 1
    got = Counter()
    for r in catalog.publish_csv_to_topic(spark, sf001).collect():
        assert r["key"] is None
        obj = json.loads(bytes(r["value"]).decode("utf-8"))
        got[json.dumps(obj)] += 1
    assert got == want


def test_clean_csv_rows_are_the_good_lines(spark, sf001, scratch):
    from relayscore.operators import quality

    good, _ = quality.write_split_csv_lines(catalog._lines(spark, sf001), f"{scratch}/lines")
    got = Counter(ref.norm(tuple(r)) for r in quality.read_csv_clean(spark, good).collect())
    want = Counter(ref.norm(ref.csv_record(text)) for _, text in _data_lines(sf001, "utf-8") if not ref.csv_line_is_bad(text))
    assert got == want


def test_csv_scan_inferred_names_types_and_rows(spark, sf001):
    df = catalog.csv_scan_inferred(spark, sf001)
    lines = _lines(sf001)
    first = min(r["file_name"] for r in lines)
    header = next(r for r in lines if r["file_name"] == first and r["line_no"] == 1)
    names = [re.sub(r'^"(.*)"$', r"\1", p) for p in ref.line_text(header["line"], "latin-1").split(",")]
    assert df.columns[:2] == ["file_name", "line_no"] and df.columns[2:] == names
    data = list(_data_lines(sf001, "latin-1"))
    assert df.count() == len(data)
    kinds = dict(df.dtypes)
    for i, name in enumerate(names):
        values = [(ref.csv_fields(t) + [None] * len(names))[i] for _, t in data]
        kind = _infer(values)
        if kind == "int":
            assert kinds[name] in ("int", "bigint")
        elif kind == "double":
            assert kinds[name] == "double"
        else:
            assert kinds[name] == "string"
