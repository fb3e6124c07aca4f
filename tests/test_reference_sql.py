"""Queries compared with their reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math
import os
from collections import Counter

import duckdb
import pytest

from relayscore.plans import catalog
from relayscore.plans.reference_sql import reference_sql

TABLES = ("car_topic_log", "registrations", "registration_csv_lines", "consumer_commits", "events")


def _value(v):
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_value(x) for x in v)
    return v


def _duck(folder, sql):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_value(x) for x in r) for r in cur.fetchall()]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_query_equals_reference_sql(spark, data_root, name, scale):
    folder = os.path.join(data_root, scale)
    names, want = _duck(folder, reference_sql()[name])
    df = getattr(catalog, name)(spark, folder)
    assert df.columns == names
    got = [tuple(_value(x) for x in r) for r in df.collect()]
    assert Counter(got) == Counter(want)
