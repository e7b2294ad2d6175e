"""New claims to expect in each province over the next year."""

from __future__ import annotations

from datetime import date
from itertools import product

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from returnflow.functions.columns import norm

YEAR = 12
# Pace of the level, pace of the trend, what remains of the trend a month later, weight of the season.
SETTINGS = np.array(list(product((0.2, 0.1, 0.05, 0.4), (0.1, 0.0, 0.03), (0.9, 0.8, 0.95), (0.0, 0.5, 1.0))))
BEST = 10


def seasons(counts: np.ndarray) -> np.ndarray:
    """Each of twelve successive months against the year around it; ones until two years are known."""
    if len(counts) < 2 * YEAR:
        return np.ones(YEAR)
    around = np.convolve(counts, np.array([0.5, *[1.0] * (YEAR - 1), 0.5]) / YEAR, "valid")
    middle = counts[YEAR // 2 : YEAR // 2 + len(around)]
    ratios = np.where(around > 0, middle / np.where(around > 0, around, 1), 1)
    at = np.arange(YEAR // 2, YEAR // 2 + len(around)) % YEAR
    shape = np.bincount(at, ratios, YEAR) / np.bincount(at, minlength=YEAR)
    return shape / shape.mean()


def project(counts: np.ndarray, months: int) -> np.ndarray:
    """Forecasts of the next ``months``, one row per setting: smoothed level, damped trend and season."""
    pace, turn, damping, weight = SETTINGS.T
    shape = np.maximum(1 + weight[:, None] * (seasons(counts) - 1), 0.05)
    level, trend = counts[0] / shape[:, 0], np.zeros(len(SETTINGS))
    for place in range(1, len(counts)):
        expected = level + damping * trend
        surprise = counts[place] / shape[:, place % YEAR] - expected
        level, trend = expected + pace * surprise, damping * trend + pace * turn * surprise
    ahead = np.arange(1, months + 1)
    growth = np.cumsum(damping[:, None] ** ahead, axis=1) * trend[:, None]
    return np.maximum((level[:, None] + growth) * shape[:, (len(counts) - 1 + ahead) % YEAR], 0)


def next_year(counts: np.ndarray) -> np.ndarray:
    """Mean forecast of the settings that would have served best over the last year."""
    missed = np.zeros(len(SETTINGS))
    for known in range(max(len(counts) - YEAR, 1), len(counts), 3):
        missed += np.abs(project(counts[:known], len(counts) - known) - counts[known:]).sum(axis=1)
    return project(counts, YEAR)[np.argsort(missed, kind="stable")[:BEST]].mean(axis=0)


def monthly_inflow(claims: DataFrame) -> DataFrame:
    """``province``, ``month``, ``claims``: claims started there in that month.  ``claims`` holds one row per claim."""
    return claims.where("province is not null and claim_start_date is not null").groupBy(
        norm(F.col("province")).alias("province"), F.trunc("claim_start_date", "month").alias("month")
    ).agg(F.count("*").alias("claims"))


def inflow_forecast(inflow: DataFrame, last_month: date) -> DataFrame:
    """Expected new claims per province in each of the twelve months after ``last_month``.

    Learns from ``monthly_inflow`` up to that month; a province's task sees one
    number a month, however many claims there are.
    """
    last = pd.Period(last_month, "M")

    def forecast(rows: pd.DataFrame) -> pd.DataFrame:
        at = pd.PeriodIndex(pd.to_datetime(rows["month"]), freq="M")
        counts = pd.Series(rows["claims"].to_numpy(float), at).reindex(pd.period_range(at.min(), last), fill_value=0.0)
        coming = pd.period_range(last + 1, periods=YEAR)
        return pd.DataFrame({"province": rows["province"].iloc[0], "month": coming.to_timestamp().date, "forecast": next_year(counts.to_numpy())})

    return inflow.where(F.col("month") <= F.lit(last.to_timestamp().date())).groupBy("province").applyInPandas(
        forecast, "province string, month date, forecast double"
    )


def forecast_errors(inflow: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Claims missed by the forecast, and by repeating the same month of the year before, per province and in all.

    Only months up to the latest with claims anywhere count; ``province`` is NULL in the total.
    """
    latest = inflow.agg(F.max("month").alias("latest"))
    started = inflow.select("province", "month", F.col("claims").alias("started"))
    before = inflow.select("province", F.add_months("month", YEAR).alias("month"), F.col("claims").alias("year_before"))
    known = forecasts.join(latest, F.col("month") <= F.col("latest")).join(started, ["province", "month"], "left").join(before, ["province", "month"], "left")
    actual = F.coalesce("started", F.lit(0))
    return known.rollup("province").agg(
        F.count("*").alias("months"),
        F.sum(F.abs(F.col("forecast") - actual)).alias("forecast_error"),
        F.sum(F.abs(F.coalesce("year_before", F.lit(0)) - actual)).cast("double").alias("last_year_error"),
    )
