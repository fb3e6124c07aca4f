"""Forecast each make's monthly registrations from its seasonal pattern and its latest level.

A month's total is a level plus an effect of the calendar month, and the level
changes once. For every possible month of the change, least squares reduce to a
product of the series with a fixed vector, so all makes of a batch are fitted by one
product of matrices. A series has as many values as there are months, however many
rows it sums up.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from relayscore.operators.totals import per_make

YEARS = (2009, 2025)
LEAST_MONTHS = 12


def forecast_makes(registrations: DataFrame, years: tuple[int, int] = YEARS) -> DataFrame:
    """(make, month, forecast, changed_at, shift) for the twelve months behind ``years``.

    Months without rows count as 0, and each level lasts at least twelve months. Of
    changes that fit equally well the earliest counts. Rows outside ``years``, without
    a month from 1 to 12, a make or a quantity take no part.
    """
    first, last = years
    n = 12 * (last - first + 1)

    # Defined here so that it travels to the Python workers by value.
    def fit(series: pd.Series) -> pd.DataFrame:
        y = np.stack(series.to_list()).astype(np.float64)
        starts = np.arange(LEAST_MONTHS, n - LEAST_MONTHS + 1)
        steps = (np.arange(n) >= starts[:, None]).astype(np.float64)
        seasonal = lambda x: x.reshape(len(x), -1, 12).mean(axis=1)
        plain = lambda x: x - np.tile(seasonal(x), n // 12)
        across, length = plain(y) @ plain(steps).T, (plain(steps) ** 2).sum(axis=1)
        errors = (plain(y) ** 2).sum(axis=1, keepdims=True) - across**2 / length
        good = errors - errors.min(axis=1, keepdims=True) <= 1e-9 * (y**2).sum(axis=1, keepdims=True)
        best = good.argmax(axis=1)
        shift = across[np.arange(len(y)), best] / length[best]
        months = seasonal(y) + shift[:, None] * (1 - seasonal(steps)[best])
        return pd.DataFrame({"start": starts[best], "shift": shift, "months": list(months)})

    usable = registrations.where(F.col("Year").between(first, last) & F.col("Month").between(1, 12)).dropna(subset=["Make", "Quantity"])
    place = (12 * (F.col("Year") - first) + F.col("Month") - 1).cast("int")
    totals = per_make(usable, "Year", "Month").groupBy("make").agg(
        F.map_from_entries(F.collect_list(F.struct(place, F.col("quantity").cast("double")))).alias("totals")
    )
    series = F.transform(F.sequence(F.lit(0), F.lit(n - 1)), lambda i: F.coalesce(F.try_element_at("totals", i), F.lit(0.0)))
    fitted = F.pandas_udf(fit, "start int, shift double, months array<double>")(series)
    day = lambda months: F.add_months(F.make_date(F.lit(first), F.lit(1), F.lit(1)), months)
    found = totals.select("make", fitted.alias("f")).select("make", "f.*")
    return found.select("make", "start", "shift", F.posexplode("months").alias("i", "forecast")).select(
        "make", day(F.col("i") + n).alias("month"), F.round("forecast", 2).alias("forecast"),
        day(F.col("start")).alias("changed_at"), F.round("shift", 2).alias("shift"),
    )
