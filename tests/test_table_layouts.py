"""A table gives the same rows whether it is stored as one file or as a folder of several."""

import shutil
from datetime import datetime, timedelta
from pathlib import Path

import pytest

from relayscore.plans import catalog
from relayscore.schema import COMMIT_SCHEMA, ENVELOPE_SCHEMA, RECORD_SCHEMA

START = datetime(2024, 5, 1, 10)


def message(i):
    # Made-up payloads: whole records, one with a fraction in an integer field, and one that is cut off.
    if i % 10 == 9:
        return b'{"Year":2020,"Month":'
    month = "3.0" if i % 10 == 8 else 3
    return f'{{"Year":{2015 + i % 4},"Month":{month},"Make":"Acme","Model":"M{i % 2}","Quantity":{40 + i},"Pct":0.5}}'.encode()


@pytest.fixture(scope="module")
def layouts(spark, tmp_path_factory):
    """Two folders with the same tables: in one file each, and in three files each."""
    log = [(None, message(i // 2), "registrations", i % 2, i // 2, START + timedelta(minutes=7 * i), 0) for i in range(60)]
    commits = [("readers", "registrations", 0, o, START + timedelta(minutes=i), None) for i, o in enumerate([5, 9, 3, 6, 12])]
    registrations = [(2015 + i % 5, 1 + i % 3, ("Acme", "Bolt")[i % 2], "M", 5 + i % 7, 0.5) for i in range(40)]
    single, several = (tmp_path_factory.mktemp(name) for name in ("single", "several"))
    for name, rows, schema in (
        ("car_topic_log", log, ENVELOPE_SCHEMA), ("consumer_commits", commits, COMMIT_SCHEMA), ("registrations", registrations, RECORD_SCHEMA)
    ):
        table = spark.createDataFrame(rows, schema)
        table.repartition(3).write.parquet(f"{several}/{name}.parquet")
        table.coalesce(1).write.parquet(f"{single}/parts/{name}")
        shutil.copy(next(Path(single, "parts", name).glob("part-*.parquet")), f"{single}/{name}.parquet")
    return str(single), str(several)


QUERIES = [
    "collect_topic_to_table",
    "drop_retried_sends",
    "filtered_stream_to_table_restart",
    "find_offset_rewinds",
    "hourly_topic_totals",
    "parse_topic_stream",
    "quarantine_bad_messages",
    "registration_history",
    "repair_quarantined_messages",
    "score_stream_expected_quantity",
    "stream_sink_append",
    "stream_write_back",
    "topic_stream_source",
]


def as_text(row):
    """The row's values; fits sum in varying order, so the last digits of fractions don't count."""
    return [f"{v:.9g}" if isinstance(v, float) else str(v) for v in row]


@pytest.mark.parametrize("name", QUERIES)
def test_one_file_or_several(spark, layouts, name):
    one, several = (sorted(map(as_text, getattr(catalog, name)(spark, folder).collect())) for folder in layouts)
    assert several
    assert several == one
