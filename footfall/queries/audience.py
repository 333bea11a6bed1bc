"""Queries for visitor analytics, content navigation paths and the models trained on them."""

import logging
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.analytics import journeys, visitors
from footfall.models.forecast import forecast_hourly_views
from footfall.models.recommendations import Recommender
from footfall.models.robots import score_robots, exclude_robots
from footfall.models.segments import segment_visitors
from footfall.operators.reports import TOP_N, top_content
from footfall.queries import inputs
from footfall.sources.dataset import read_table
from footfall.workspace import materialize

log = logging.getLogger(__name__)


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's sessions with their duration, hits, distinct item count and bytes."""
    return visitors.sessions(inputs.detail(spark, data_dir))


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return day-by-day retention for each daily cohort of new visitors."""
    return visitors.retention(inputs.detail(spark, data_dir))


def rolling_weekly_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exact counts of daily, new and rolling seven-day unique visitors."""
    return visitors.rolling_visitors(inputs.detail(spark, data_dir))


def learning_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return daily visitor counts for the funnel from course page to video to coding exercise."""
    return visitors.learning_funnel(inputs.detail(spark, data_dir))


def content_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the count and share of visitor transitions from each item to the next."""
    return journeys.transitions(inputs.detail(spark, data_dir))


def top_video_co_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the other items that viewers of each day's top videos visited on the same day."""
    return journeys.co_visits(inputs.detail(spark, data_dir))


def content_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each item's PageRank in the visitor transition graph."""
    return journeys.importance(inputs.detail(spark, data_dir))


def content_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group items into lesson tracks: connected components linked by frequent visitor transitions."""
    return journeys.tracks(inputs.detail(spark, data_dir))


def robot_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each visitor's robot score from a model trained on manual labels, and log the holdout AUC."""
    scores = score_robots(
        inputs.detail(spark, data_dir), read_table(spark, data_dir, "visitor_labels")
    )
    log.info("area under the ROC curve on held-out addresses: %s", scores.test_auc)
    return scores.visitors


def top_videos_without_robots(
    spark: SparkSession, data_dir: str, n: int = TOP_N
) -> DataFrame:
    """Return each day's most visited videos, excluding both labelled and predicted robots."""
    detail = inputs.detail(spark, data_dir)
    scores = score_robots(detail, read_table(spark, data_dir, "visitor_labels"))
    return top_content(exclude_robots(detail, scores.visitors), "video", n=n)


def visitor_segments(
    spark: SparkSession, data_dir: str, segments: int = 4
) -> DataFrame:
    """Return each visitor's content type distribution and the resulting segment."""
    return segment_visitors(inputs.detail(spark, data_dir), segments)


def content_recommendations(
    spark: SparkSession, data_dir: str, cutoff_day: str = "20240304", n: int = 5
) -> DataFrame:
    """Recommend unseen items per visitor, training on days before the cutoff and logging the hit rate on the rest."""
    detail = inputs.detail(spark, data_dir)
    is_training_day = col("log_day") < cutoff_day
    model = Recommender.fit(detail.filter(is_training_day))
    recommendations = materialize(model.recommend(n), "recommendations")
    log.info("%s", model.hit_rates(recommendations, detail.filter(~is_training_day), n))
    return recommendations


def hourly_traffic_forecast(
    spark: SparkSession, data_dir: str, cutoff: str = "2024-03-04 00:00:00"
) -> DataFrame:
    """Forecast hourly page views per content type for the week after the cutoff, and log the forecast error."""
    forecast = forecast_hourly_views(
        inputs.detail(spark, data_dir), datetime.fromisoformat(cutoff)
    )
    log.info(
        "mean absolute error %.2f, against %.2f for the flat mean",
        forecast.error,
        forecast.flat_error,
    )
    return forecast.hours
