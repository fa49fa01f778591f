"""Forecasts cumulative totals two weeks ahead, and measures past forecasts.

New cases are smoothed so that a single wrong or missing day has no weight.
Their growth over the past week carries on, but fades from day to day.
"""

from __future__ import annotations

import datetime as dt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

AHEAD = 14
PAST_ORIGINS = 26
RECENT = 20  # days that a forecast looks back on
FADING = 0.95  # how much of the growth is left a day later
STEEPEST = 0.2  # growth a day, as a logarithm


def filled(totals: np.ndarray) -> np.ndarray:
    """A series in which each missing total repeats the last known one; 0 before the first."""
    last = np.maximum.accumulate(np.where(np.isnan(totals), -1, np.arange(len(totals))))
    return np.where(last >= 0, totals[last], 0.0)


def expected(recent: np.ndarray, ahead: int = AHEAD) -> np.ndarray:
    """The totals of the next `ahead` days after each row of RECENT known ones; they never fall."""
    days = np.arange(1, ahead + 1)
    middle = np.median(sliding_window_view(np.diff(recent), 3, axis=-1), axis=-1)
    daily = np.maximum(sliding_window_view(middle, 3, axis=-1).mean(axis=-1), 0)  # each is that of two days before
    growth = np.clip(np.log((daily[:, -1:] + 0.5) / (daily[:, -8:-7] + 0.5)) / 7, -STEEPEST, STEEPEST)
    today = daily[:, -1:] * np.exp(2 * growth)
    level = np.median(recent[:, -3:] + today * np.array([2, 1, 0]), axis=-1, keepdims=True)
    fading = FADING * (1 - FADING**days) / (1 - FADING)
    return level + np.cumsum(today * np.exp(growth * fading), axis=-1)


def country_forecasts(daily: DataFrame, latest: dt.date) -> DataFrame:
    """(country, outcome, origin, date, forecast): expected totals on each of the 14 days after an origin.

    Origins are the latest date and every 14th day of the year before. A
    forecast uses only totals up to its origin; it is null if there are none.
    `daily` has one row per country, outcome and date.
    """
    start = latest - dt.timedelta(days=AHEAD * PAST_ORIGINS)
    origins = [start + dt.timedelta(days=AHEAD * i) for i in range(PAST_ORIGINS + 1)]

    origin_column = pa.array([o for o in origins for _ in range(AHEAD)])
    date_column = pa.array([o + dt.timedelta(days=h) for o in origins for h in range(1, AHEAD + 1)])

    def forecast(table: pa.Table) -> pa.Table:
        day = table["date"].cast(pa.int32()).to_numpy()
        first = min(day.min(), (start - dt.date(1970, 1, 1)).days) - RECENT
        totals = np.full((latest - dt.date(1970, 1, 1)).days - first + 1, np.nan)
        totals[day - first] = pc.cast(table["total_cases"], pa.float64()).to_numpy(zero_copy_only=False)
        ends = len(totals) - AHEAD * np.arange(PAST_ORIGINS, -1, -1)
        found = expected(filled(totals)[ends[:, None] + np.arange(-RECENT, 0)])
        found[np.cumsum(~np.isnan(totals))[ends - 1] == 0] = np.nan
        values = found.ravel()
        return pa.table({
            "country": pa.repeat(table["country"][0], len(values)), "outcome": pa.repeat(table["outcome"][0], len(values)),
            "origin": origin_column,
            "date": date_column,
            "forecast": pa.array(values, mask=np.isnan(values))})

    return daily.groupBy("country", "outcome").applyInArrow(forecast, "country string, outcome string, origin date, date date, forecast double")


def forecast_errors(forecasts: DataFrame, daily: DataFrame) -> DataFrame:
    """(country, outcome, mean_absolute_error, days): how far past forecasts were from the totals known now."""
    error = F.abs(F.col("forecast") - F.col("total_cases"))
    return (forecasts.join(daily, ["country", "outcome", "date"]).groupBy("country", "outcome")
            .agg(F.avg(error).alias("mean_absolute_error"), F.count(error).alias("days")))
