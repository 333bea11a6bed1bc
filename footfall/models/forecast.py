"""Hourly page view forecasts per content type, for capacity planning."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    explode,
    floor,
    hour,
    isnotnull,
    lit,
    median,
    nullif,
    sequence,
    weekday,
    when,
)

from footfall.analytics.timeline import timed
from footfall.functions.times import from_local_seconds
from footfall.settings import CONTENT_TYPES
from footfall.workspace import materialize

_HOUR = timedelta(hours=1)
_EPOCH = datetime(1970, 1, 1)
_SATURDAY = 5


@dataclass(frozen=True)
class Forecast:
    """Result of :func:`forecast_hourly_views`.

    Attributes:
        hours: ``cms_type``, ``hour_start``, ``actual_pv`` (0 where there is no data yet) and ``forecast_pv``.
        error: Mean absolute error (MAE) of the forecast against ``actual_pv``.
        flat_error: MAE of a constant baseline that predicts each type's recent mean hourly views.
    """

    hours: DataFrame
    error: float
    flat_error: float


def forecast_hourly_views(
    detail: DataFrame, cutoff: datetime, hours: int = 168, baseline_days: int = 21
) -> Forecast:
    """Forecast ``hours`` hours from ``cutoff`` (local time, on the hour) using all complete days before it.

    Each hourly forecast is the content type's daily total for weekdays or weekends, multiplied by that hour's share
    of daily site traffic. Both are medians, which makes the forecast robust to past spikes and outages. Requests
    are aggregated once; all later steps operate on one row per type and hour.

    Args:
        baseline_days: Number of recent days averaged for the constant baseline. Does not limit the training data.
    """
    if (cutoff - _EPOCH) % _HOUR:
        raise ValueError("the cutoff must be a whole hour")
    midnight = cutoff.replace(hour=0)
    baseline_start = midnight - timedelta(days=baseline_days)
    grid = _build_hourly_grid(detail, baseline_start, cutoff + hours * _HOUR)
    historical_pv = when(col("hour") < _to_epoch_hour(midnight), col("actual_pv"))
    recent_pv = when(col("hour") >= _to_epoch_hour(baseline_start), historical_pv)

    def sum_views_by(*keys: str) -> Column:
        return F.sum(historical_pv).over(Window.partitionBy(*keys))

    def median_by(column: str, *keys: str) -> Column:
        return median(column).over(Window.partitionBy(*keys))

    # Ignore days with no requests: they predate the logs or fall in an outage, so they do not reflect demand.
    with_totals = grid.withColumn(
        "site_total", nullif(sum_views_by("date"), lit(0))
    ).withColumns(
        {
            "type_total": when(
                isnotnull("site_total"), sum_views_by("date", "cms_type")
            ),
            "hour_share": sum_views_by("date", "hour") / col("site_total"),
        }
    )
    median_total = coalesce(
        median_by("type_total", "cms_type", "is_weekend"),
        median_by("type_total", "cms_type"),
    )
    predicted = with_totals.withColumns(
        {
            "flat_pv": avg(recent_pv).over(Window.partitionBy("cms_type")),
            "forecast_pv": coalesce(
                median_total * median_by("hour_share", "hour_of_day"), lit(0.0)
            ),
        }
    )
    forecast = materialize(
        predicted.filter(col("hour") >= _to_epoch_hour(cutoff)), "forecast"
    )
    errors = forecast.agg(
        *(
            avg(F.abs(col(name) - col("actual_pv")))
            for name in ("forecast_pv", "flat_pv")
        )
    )
    return Forecast(
        forecast.select("cms_type", "hour_start", "actual_pv", "forecast_pv"),
        *errors.first()
    )


def _build_hourly_grid(detail: DataFrame, start: datetime, end: datetime) -> DataFrame:
    """Return zero-filled ``actual_pv`` and calendar columns for each content type and hour.

    Covers every hour from ``start`` up to ``end``, plus all hours of earlier days that have views.
    """
    views = (
        timed(
            detail.filter(
                (col("log_time") < str(end)) & col("cms_type").isin(*CONTENT_TYPES)
            )
        )
        .groupBy(floor(col("seconds") / 3600).alias("hour"), "cms_type")
        .agg(count("*").alias("actual_pv"))
    )
    views = materialize(views, "hours")
    midnight = col("hour") - col("hour") % 24
    active_day_hours = views.select(
        explode(sequence(midnight, midnight + 23)).alias("hour")
    )
    hour_range = detail.sparkSession.range(
        _to_epoch_hour(start), _to_epoch_hour(end), numPartitions=1
    )
    all_hours = (
        active_day_hours.filter(col("hour") < _to_epoch_hour(start))
        .distinct()
        .union(hour_range)
    )
    hour_start = from_local_seconds(col("hour") * 3600)
    return (
        all_hours.withColumn("cms_type", explode(lit(list(CONTENT_TYPES))))
        .join(views, ["hour", "cms_type"], "left")
        .fillna({"actual_pv": 0})
        .withColumns(
            {
                "hour_start": hour_start.cast("string"),
                "date": hour_start.cast("date"),
                "hour_of_day": hour(hour_start),
                "is_weekend": weekday(hour_start.cast("date")) >= _SATURDAY,
            }
        )
    )


def _to_epoch_hour(local_time: datetime) -> int:
    return (local_time - _EPOCH) // _HOUR
