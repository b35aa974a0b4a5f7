"""Prediction and clustering plans. These have no reference SQL; tests measure model quality."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wingbeat.models import delays, recommendations, segments, tastes
from wingbeat.sources.tables import load, load_music


def flight_late_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each 2008 flight's probability of arriving 15+ minutes late, training on 2007."""
    return delays.score_late_arrivals(load(spark, data_dir, "flights"))


def monthly_delay_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast 2008 monthly delays per carrier from 2007 data and compare with actuals."""
    return delays.forecast_monthly_delays(load(spark, data_dir, "flights"))


def song_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten unplayed songs per listener and flag hits on the held-out song."""
    return recommendations.evaluate_recommendations(load(spark, data_dir, "plays"))


def artist_genre_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a genre for each untagged or held-out artist based on its listeners."""
    return tastes.evaluate_genre_prediction(*load_music(spark, data_dir))


def artist_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect artist communities from shared listeners, to cross-check tag-based genres."""
    plays, tracks, _ = load_music(spark, data_dir)
    return tastes.detect_artist_communities(plays, tracks)


def listener_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster listeners into eight segments by genre distribution."""
    return segments.segment_listeners(*load_music(spark, data_dir))
