"""Forecast each tract's December trip count from its January to November history.

Monthly counts for small tracts are mostly noise, while seasonality is shared by all tracts. The
seasonal level is therefore forecast first, then each tract's history is rescaled to that level and
exponentially smoothed. The decay factor and the blend weight of the last month are both tuned by
backtesting on the most recent months.
"""

import calendar
from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbcount.plans.batch.trips import TripRules
from curbcount.sources.workspace import checkpoint

DECEMBER = 12
BACKTEST_MONTHS = (9, 10, 11)

# Weight of each month relative to the next. Small values favour recent months; 1.0 is uniform.
DECAY_FACTORS = [0.1, 0.25, 0.4, 0.55, 0.7, 0.85, 1.0]

# Candidate blend weights for the naive last-month forecast, which hedges against recent level shifts
# (Bates and Granger, The Combination of Forecasts, 1969).
LAST_MONTH_WEIGHTS = [0.0, 0.25, 0.5, 0.75]

# A tract's weight in the seasonal level saturates near this trip count, so busy tracts can't dominate.
_FULL_WEIGHT_TRIPS = 100


def _get_trips_column_name(month: int) -> str:
    return f"trips_{month}"


def _estimate_seasonal_levels(series: DataFrame) -> list[float]:
    """Estimate a positive seasonal level for each month before December."""
    history_cols = [_get_trips_column_name(month) for month in range(1, DECEMBER)]
    weight_expr = (
        f"{_FULL_WEIGHT_TRIPS} / ({_FULL_WEIGHT_TRIPS} + {' + '.join(history_cols)})"
    )
    levels = series.selectExpr(
        *(f"sum({col_name} * {weight_expr})" for col_name in history_cols)
    ).first()
    return [(level or 0.0) + 1 for level in levels]


def _forecast_next_level(levels: Sequence[float], year: int) -> float:
    """Forecast next month's level, damping the latest daily-rate growth by its autocorrelation."""
    days = [calendar.monthrange(year, month)[1] for month in range(1, len(levels) + 2)]
    growth = np.diff(np.log(np.array(levels) / days[:-1]))
    autocorrelation = np.clip(growth[1:] @ growth[:-1] / (growth @ growth or 1.0), 0, 1)
    return float(
        levels[-1] * days[-1] / days[-2] * np.exp(autocorrelation * growth[-1])
    )


def _append_forecast_level(levels: Sequence[float], year: int) -> list[float]:
    return [*levels, _forecast_next_level(levels, year)]


def _compute_smoothed_mean(levels: Sequence[float], target_month: int) -> Column:
    """Return the ``decay``-weighted mean of ln(1 + trips), scaling past months to the target's level."""
    weights, terms = [], []
    for month in range(1, target_month):
        scale = levels[target_month - 1] / levels[month - 1]
        weights.append(f"pow(decay, {target_month - month})")
        terms.append(
            f"{weights[-1]} * log1p({_get_trips_column_name(month)} * {scale!r}D)"
        )
    return F.expr(f"({' + '.join(terms)}) / ({' + '.join(weights)})")


def _compute_blended_forecast(levels: Sequence[float], target_month: int) -> Column:
    """Blend the smoothed mean with the last month (weighted by ``share``) on the log scale."""
    last_month_weight = F.col("share")
    return (
        _compute_smoothed_mean(levels, target_month) * (1 - last_month_weight)
        + F.log1p(_get_trips_column_name(target_month - 1)) * last_month_weight
    )


def _tune_hyperparameters(
    series: DataFrame, levels: Sequence[float], year: int
) -> dict[str, Column]:
    """Grid-search ``decay`` and ``share`` to minimise the one-step-ahead squared backtest error."""
    residuals = (
        _compute_blended_forecast(
            _append_forecast_level(levels[: month - 1], year), month
        )
        - F.log1p(_get_trips_column_name(month))
        for month in BACKTEST_MONTHS
    )
    trials = series.withColumn("decay", F.explode(F.lit(DECAY_FACTORS)))
    trials = trials.withColumn("share", F.explode(F.lit(LAST_MONTH_WEIGHTS)))
    errors = (
        trials.groupBy("decay", "share")
        .agg(F.sum(sum(residual**2 for residual in residuals)))
        .collect()
    )
    decay, last_month_weight, _ = min(
        sorted(errors), key=lambda trial: trial[2], default=(1.0, 0.0, None)
    )
    return {"decay": F.lit(decay), "share": F.lit(last_month_weight)}


def forecast_december(monthly_grid: DataFrame, year: int = TripRules.year) -> DataFrame:
    """Forecast each tract in the ``monthly_grid`` output, with November and December actuals."""
    months = list(range(1, DECEMBER + 1))
    pivoted = monthly_grid.groupBy("tract_id").pivot("month", months).sum("trip_count")
    series = checkpoint(pivoted.toDF("tract_id", *map(_get_trips_column_name, months)))
    levels = _estimate_seasonal_levels(series)
    november_trips = F.col(_get_trips_column_name(DECEMBER - 1))
    forecast = F.expm1(
        _compute_blended_forecast(_append_forecast_level(levels, year), DECEMBER)
    )
    return series.withColumns(_tune_hyperparameters(series, levels, year)).select(
        "tract_id",
        november_trips.alias("november_trips"),
        F.col(_get_trips_column_name(DECEMBER)).alias("december_trips"),
        forecast.alias("forecast_trips"),
    )
