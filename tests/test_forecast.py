"""Forecasts against a least-squares fit of every possible change, one after the other."""

import datetime as dt
import random

import numpy as np

from relayscore.operators.forecast import forecast_makes
from relayscore.schema import RECORD_SCHEMA


def _plain(totals):
    """(start of the new level, shift, twelve forecasts) of one series."""
    y, n = np.array(totals, dtype=float), len(totals)
    months = np.eye(12)[np.arange(n) % 12]
    best = None
    for start in range(12, n - 11):
        x = np.column_stack([months, np.arange(n) >= start])
        w = np.linalg.lstsq(x, y, rcond=None)[0]
        error = ((y - x @ w) ** 2).sum()
        if best is None or error < best[0] - 1e-9 * (y**2).sum():
            best = (error, start, w[12], w[:12] + w[12])
    return best[1:]


def test_forecasts_equal_plain_least_squares(spark):
    rng = random.Random(3)
    series = {f"make {k}": [max(0, 50 + 9 * (i % 12) + (60 * k - 80) * (i >= 20 + 9 * k) + rng.randrange(20)) for i in range(60)] for k in range(4)}
    series["nothing"] = [0] * 60
    rows = []
    for make, totals in series.items():
        for i, q in enumerate(totals):
            spellings = [make.upper(), f" {make} "]
            rows += [(2020 + i // 12, i % 12 + 1, spellings[0], "a", q // 3, None), (2020 + i // 12, i % 12 + 1, spellings[1], "b", q - q // 3, None)]
    odd = [(2020, 13, "x", "", 5, None), (1999, 1, "x", "", 5, None), (2020, 1, None, "", 5, None), (2020, 1, "x", "", None, None)]
    got = forecast_makes(spark.createDataFrame(rows + odd, RECORD_SCHEMA), (2020, 2024)).collect()
    assert len(got) == 12 * len(series)
    for make, totals in series.items():
        start, shift, months = _plain(totals)
        here = sorted((r for r in got if r["make"] == make), key=lambda r: r["month"])
        assert [r["month"] for r in here] == [dt.date(2025, m, 1) for m in range(1, 13)]
        assert {r["changed_at"] for r in here} == {dt.date(2020 + start // 12, start % 12 + 1, 1)}
        assert all(abs(r["forecast"] - m) <= 0.0051 and abs(r["shift"] - shift) <= 0.0051 for r, m in zip(here, months))
    assert forecast_makes(spark.createDataFrame([], RECORD_SCHEMA)).count() == 0
