"""Top-down forecasting of daily arrivals per port.

Most ports have too few arrivals to model individually. Weekly and yearly seasonality is therefore estimated
across all ports, and the national forecast is allocated by each port's share.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least, lit, median, posexplode, try_divide

from landfall.cleaning.arrivals import read_cleaned_arrivals
from landfall.reports.ports import port_days
from landfall.runtime.scratch import materialize

# 52 weeks, so that a day is compared with the same weekday of the previous year.
_YEAR_LAG_DAYS = 364
# Smoothing prior: at this many expected arrivals, the yearly seasonal factor is shrunk halfway toward 1.
_SEASONALITY_PRIOR = 100


@dataclass(frozen=True)
class ForecastSettings:
    """Settings for weighting the history. Days of any age are used, except for feed outages.

    A day's weight halves every ``level_half_life`` days for the national level, and every ``share_half_life`` days
    for a port's share. If set, ``surge_factor`` caps a port's daily arrivals at that multiple of its median.
    A day is treated as a feed outage when the national total is below ``silent_share`` of a typical day, since a
    few misdated records can still fall on such a day.
    """

    level_half_life: float = 28
    share_half_life: float = 180
    surge_factor: float | None = 4
    silent_share: float = 0.05


def forecast_national_arrivals(
    lags: np.ndarray,
    totals: np.ndarray,
    horizon: int,
    settings: ForecastSettings = ForecastSettings(),
) -> np.ndarray:
    """Forecast daily totals as level * weekday factor * yearly seasonal factor.

    ``lags`` gives the number of days between each total and the first forecast day. Days with no total or with a
    feed outage are treated as missing rather than zero.
    """
    if not len(totals):
        return np.zeros(horizon)
    observed = totals >= settings.silent_share * np.average(totals, weights=totals)
    lags, totals, future = lags[observed], totals[observed], -np.arange(horizon)
    counts = np.bincount(lags % 7, minlength=7)
    weekly = np.where(
        counts > 0,
        np.bincount(lags % 7, totals, 7) / np.maximum(counts, 1) / totals.mean(),
        1,
    )
    weights = 0.5 ** ((lags - lags.min()) / settings.level_half_life)
    forecast = (
        np.average(totals / weekly[lags % 7], weights=weights) * weekly[future % 7]
    )

    by_lag = dict(zip(lags, totals))
    prev, prev_actual = (
        np.array([by_lag.get(lag + _YEAR_LAG_DAYS, np.nan) for lag in arr])
        for arr in (lags, future)
    )
    has_prev = ~np.isnan(prev)
    if weights[has_prev].sum() < weights.sum() / 2:
        return forecast
    prev_expected = (
        np.average((prev / weekly[lags % 7])[has_prev], weights=weights[has_prev])
        * weekly[future % 7]
    )
    return forecast * np.nan_to_num(
        (prev_actual + _SEASONALITY_PRIOR) / (prev_expected + _SEASONALITY_PRIOR), nan=1
    )


def forecast_arrivals_by_port(
    arrivals: DataFrame,
    first_day: int,
    horizon: int = 28,
    settings: ForecastSettings = ForecastSettings(),
) -> DataFrame:
    """Forecast ``horizon`` days starting at day number ``first_day``, using only earlier days.

    Returns ``i94port, arrdate, arrivals, forecast`` for each port with history; ``arrivals`` is the actual count.
    """
    if not 0 < horizon <= _YEAR_LAG_DAYS:
        raise ValueError(f"The horizon must be from 1 to {_YEAR_LAG_DAYS} days")
    daily = materialize(port_days(arrivals))
    port_median = median("arrivals").over(Window.partitionBy("i94port"))
    history = daily.filter(col("arrdate") < first_day).select(
        "i94port",
        (first_day - col("arrdate").cast("bigint")).alias("age"),
        least("arrivals", port_median * lit(settings.surge_factor)).alias("visitors"),
    )
    lags, totals = (
        column.to_numpy()
        for column in history.groupBy("age").sum("visitors").toArrow().columns
    )
    national = lit(forecast_national_arrivals(lags, totals, horizon, settings).tolist())

    weight = col("visitors") * F.pow(0.5, col("age") / settings.share_half_life)
    share = try_divide("weight", history.agg(F.sum(weight)).scalar())
    forecasts = (
        history.groupBy("i94port")
        .agg(F.sum(weight).alias("weight"))
        .select(
            "i94port",
            share.alias("share"),
            posexplode(national).alias("ahead", "total"),
        )
        .select(
            "i94port",
            (col("ahead") + first_day).alias("arrdate"),
            expr("share * total").alias("forecast"),
        )
    )
    with_actuals = forecasts.join(
        daily.filter(col("arrdate") >= first_day), ["i94port", "arrdate"], "left"
    )
    return with_actuals.select("i94port", "arrdate", "arrivals", "forecast").fillna(0)


def forecast_port_arrivals(
    spark: SparkSession, source_dir: str, first_day: int = 20792
) -> DataFrame:
    """Return a four-week forecast per port alongside actual arrivals, starting on 2016-12-04 by default."""
    return forecast_arrivals_by_port(
        read_cleaned_arrivals(spark, source_dir), first_day
    )
