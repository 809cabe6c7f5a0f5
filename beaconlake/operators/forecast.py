"""Forecast each client's daily event volume one week ahead.

The forecast blends two models. The *baseline* is the client's mean for the same weekday over the
last four weeks, which is unbiased but noisy. The *pooled* model scales the platform-wide trend and
weekly seasonality by the client's recent share of volume, which is stable but ignores
client-specific seasonality. The weights are fitted by backtesting on the week before the forecast.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    datediff,
    inline,
    lit,
    pmod,
    struct,
    to_date,
    try_divide,
    when,
)

WEEK = 7
BASELINE_WEEKS = 4
TREND_WEEKS = 8

# A one-week backtest is noisy, so shrink the fitted weight towards the unbiased baseline.
_SHRINKAGE = 0.7


def daily_volumes(log: DataFrame) -> DataFrame:
    """Return the event ``volume`` per ``client_id`` and ingest ``day``."""
    return (
        log.dropna(subset=["client_id", "created_at"])
        .groupBy("client_id", to_date("created_at").alias("day"))
        .agg(count("*").alias("volume"))
    )


def forecast_week(volumes: DataFrame, start: date) -> DataFrame:
    """Forecast the week from ``start`` for every client seen before it, using only earlier days."""
    delta = col("pooled") - col("baseline")
    residual = col("actual") - col("baseline")
    backtest = _predictions(volumes, start - timedelta(days=WEEK))
    ols_weight = backtest.agg(
        try_divide(F.sum(delta * residual), F.sum(delta * delta))
    ).first()[0]
    weight = _SHRINKAGE * (
        1.0 if ols_weight is None else min(max(ols_weight, 0.0), 1.0)
    )
    forecast = F.round(col("baseline") + weight * delta, 6)
    return _predictions(volumes, start).withColumn("forecast", forecast).drop("pooled")


def _predictions(volumes: DataFrame, start: date) -> DataFrame:
    """Return ``actual``, ``baseline`` and ``pooled`` per client for the 7 days from ``start``."""
    offset = datediff("day", lit(start))
    fitted_volumes = _fit_platform_trend(volumes, start)
    is_recent = offset.between(-BASELINE_WEEKS * WEEK, -1)

    def sum_volume(condition):
        return F.sum(when(condition, col("volume")).otherwise(0))

    recent_fitted_total = fitted_volumes[-(BASELINE_WEEKS + 1) * WEEK : -WEEK].sum()
    ratios = (
        fitted_volumes[-WEEK:] / recent_fitted_total
        if recent_fitted_total
        else np.zeros(WEEK)
    )
    daily_structs = [
        struct(
            lit(start + timedelta(days=horizon)).alias("day"),
            sum_volume(offset == horizon).alias("actual"),
            (
                sum_volume(is_recent & (pmod(offset, WEEK) == horizon)) / BASELINE_WEEKS
            ).alias("baseline"),
            (sum_volume(is_recent) * float(ratios[horizon])).alias("pooled"),
        )
        for horizon in range(WEEK)
    ]
    return (
        volumes.groupBy("client_id")
        .agg(bool_or(offset < 0).alias("known"), array(*daily_structs).alias("days"))
        .filter("known")
        .select("client_id", inline("days"))
    )


def _fit_platform_trend(volumes: DataFrame, start: date) -> np.ndarray:
    """Fit a linear trend with multiplicative weekly seasonality to the platform-wide volume.

    Returns the expected daily volumes for the past ``TREND_WEEKS`` weeks and the next week.
    """
    lookback_days = TREND_WEEKS * WEEK
    index = (datediff("day", lit(start)) + lookback_days).alias("index")
    totals = (
        volumes.groupBy(index)
        .sum("volume")
        .filter(col("index").between(0, lookback_days - 1))
    )
    observed = np.zeros(lookback_days)
    for day, volume in totals.collect():
        observed[day] = volume
    if not observed.any():
        return np.zeros(lookback_days + WEEK)

    # Skip weeks that began before the first traffic, since they would be mistaken for growth.
    first_week = min(-(-np.flatnonzero(observed)[0] // WEEK), TREND_WEEKS - 1)
    weeks = observed.reshape(TREND_WEEKS, WEEK)[first_week:]
    trend = np.polyfit(
        range(first_week, TREND_WEEKS), weeks.sum(axis=1), min(len(weeks) - 1, 1)
    )
    weekly_totals = np.polyval(trend, range(TREND_WEEKS + 1)).clip(min=0)
    return np.outer(weekly_totals, weeks.sum(axis=0) / max(weeks.sum(), 1)).ravel()
