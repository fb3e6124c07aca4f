"""Every row that the scoring queries return, over a small made-up folder of tables.

Quantity takes three values that its own feature tells apart, so the right prediction
of each row is its label, whatever the order in which the model saw the rows.
"""

import datetime as dt
import json
from collections import Counter
from pathlib import Path

import pytest

from relayscore.operators import models
from relayscore.plans import catalog
from relayscore.schema import ENVELOPE_SCHEMA, RECORD_SCHEMA
from tests import reference as ref

QUANTITIES = (0, 51, 60)
RECORDS = [(2015 + i % 7, 1 + i % 12, "Aé", f"m{i % 5}", QUANTITIES[i % 3], 0.5 * (i % 9)) for i in range(90)]
RECORDS += RECORDS[:7] + [(2020, None, "b", "m", 60, 1.0), (2020, 1, None, None, 51, 2.5), (2021, 2, "b", "m", None, 1.5), (2021, 2, "b", "m", 60, None)]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """The records as a table, as CSV lines and as messages, with a few more messages that hold none."""
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame(RECORDS, RECORD_SCHEMA).coalesce(1).write.parquet(f"{path}/registrations.parquet")
    plain = lambda v: "" if v is None else str(v)
    lines = ["Year,Month,Make,Model,Quantity,Pct", *(",".join(map(plain, r)) for r in RECORDS)]
    rows = [("a.csv", i, line.encode()) for i, line in enumerate(lines, 1)]
    spark.createDataFrame(rows, "file_name string, line_no int, line binary").coalesce(1).write.parquet(f"{path}/registration_csv_lines.parquet")
    values = [json.dumps(dict(zip(ref.FIELDS, r)), ensure_ascii=False).encode() for r in RECORDS] + [None, b"", b"junk", b'{"Quantity":"60"}']
    at = dt.datetime(2026, 2, 1, tzinfo=dt.timezone.utc)
    log = spark.createDataFrame([(None, v, "t", i % 2, i // 2, at, 0) for i, v in enumerate(values)], ENVELOPE_SCHEMA)
    # One file of this very name, as streams subscribe to it.
    log.coalesce(1).write.parquet(f"{path}/log")
    next(Path(path, "log").glob("part-*")).rename(f"{path}/car_topic_log.parquet")
    return path


def _scored(rows, features):
    """Rows without a missing feature, each with its label as the prediction."""
    at = [ref.FIELDS.index(f) for f in features]
    return Counter((*ref.norm(r), r[4], float(r[4])) for r in rows if all(r[i] is not None for i in at))


@pytest.mark.parametrize("query", [
    catalog.train_score_filtered_stream, catalog.train_or_load_score_stream, catalog.score_stream_to_folder,
    catalog.score_stream_write_back, catalog.score_topic_backlog,
])
def test_every_message_above_the_bound_is_scored_once(spark, folder, query):
    got = Counter((*ref.norm(tuple(r)[:6]), r["label"], r["prediction"]) for r in query(spark, folder).collect())
    want = _scored([r for r in RECORDS if r[4] is not None and r[4] > 50], models.STREAM_FEATURES)
    assert got == want and sum(want.values()) > 60


def test_every_row_of_the_table_is_scored_once_and_counted(spark, folder):
    rows = catalog.train_save_score_table(spark, folder).collect()
    want = _scored(RECORDS, models.TABLE_FEATURES)
    assert Counter((*ref.norm(tuple(r)[:6]), r["label"], r["prediction"]) for r in rows) == want
    assert {r["n_scored"] for r in rows} == {len(rows)}


def test_new_csv_files_are_scored_with_the_saved_model(spark, folder, scratch):
    table = spark.read.parquet(f"{folder}/registrations.parquet")
    models.save_model(models.fit_classifier(table, models.TABLE_FEATURES, "Quantity"), f"{scratch}/model")
    for query in (catalog.score_csv_with_saved_model, lambda *a, model_path: catalog.model_load(*a, path=model_path)):
        got = Counter((*ref.norm(tuple(r)[:6]), r["prediction"]) for r in query(spark, folder, model_path=f"{scratch}/model").collect())
        assert got == Counter({(*r[:6], r[7]): n for r, n in _scored(RECORDS, models.TABLE_FEATURES).items()})


def test_union_keeps_every_record_of_both_sides(spark, folder):
    got = Counter(ref.norm(tuple(r)) for r in catalog.union_accumulate(spark, folder).collect())
    assert got == Counter(map(ref.norm, RECORDS * 2 + [(None,) * 6] * 4))
