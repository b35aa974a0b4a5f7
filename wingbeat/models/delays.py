"""Predict one year's flight delays from the previous year's data."""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wingbeat.functions.flights import MINUTES_PER_DAY, minute_of_day
from wingbeat.operators.legs import filter_completed
from wingbeat.operators.monthly import (
    REPORT_YEAR,
    filter_operated_flights,
    drop_null_rows,
)
from wingbeat.operators.quantiles import compute_histogram_quantiles
from wingbeat.operators.skew import lookup_join
from wingbeat.workspace import checkpoint_df, checkpoint_with_metrics

LATE_MINUTES = 15

_CATEGORICAL_FEATURES = ["carrier", "origin", "dest", "flight_month", "dep_hour"]
_SERVICE_KEYS = ["carrier", "flight_num", "origin", "dest"]
_N_HASHED_FEATURES = 1 << 14
# Minimum number of departures for a service's median departure time to be reliable.
_MIN_DEPARTURES = 5
# Departure slip is bucketed at this width, and clamped to this many buckets in each direction.
_SLIP_BUCKET_MINUTES = 4
_SLIP_BUCKETS = 30


def score_late_arrivals(
    flights: DataFrame, train_year: int = REPORT_YEAR - 1, score_year: int = REPORT_YEAR
) -> DataFrame:
    """Return ``is_late`` and its probability ``p_late`` per completed flight in ``score_year``.

    A logistic regression on carrier, airports, month and hour gives the prior odds. These are then
    updated with the flight's slip: its departure time minus the service's median in ``train_year``.
    A new service has no median departure time and keeps the prior odds.
    """
    labelled = drop_null_rows(filter_completed(flights), "arr_delay").withColumns(
        {
            "is_late": F.expr(f"arr_delay >= {LATE_MINUTES}"),
            "dep_minute": minute_of_day("dep_time"),
            "dep_hour": F.floor(minute_of_day("dep_time") / 60),
        }
    )
    training = labelled.filter(f"flight_year = {train_year:d}")
    medians, metrics = checkpoint_with_metrics(
        _get_median_departures(training), n="count(*)"
    )

    unscored = _with_departure_slip(
        labelled.filter(f"flight_year = {score_year:d}"), medians, metrics["n"]
    )
    # Small enough to broadcast: at most one row per slip bucket.
    log_ratios = F.broadcast(
        _compute_slip_log_likelihood_ratios(
            _with_departure_slip(training, medians, metrics["n"])
        )
    )
    log_odds = "prior_log_odds + coalesce(slip_log_ratio, 0)"
    return (
        _with_prior_log_odds(unscored, training)
        .join(log_ratios, "slip", "left")
        .selectExpr("record_id", "is_late", f"1 / (1 + exp(-({log_odds}))) AS p_late")
    )


def _get_median_departures(training: DataFrame) -> DataFrame:
    """Return the median departure minute, as ``usual``, of each service with enough departures."""
    histogram = (
        drop_null_rows(training, *_SERVICE_KEYS, "dep_minute")
        .groupBy(*_SERVICE_KEYS, "dep_minute")
        .agg(F.expr("count(*) AS n"))
    )
    medians = compute_histogram_quantiles(histogram, _SERVICE_KEYS, "dep_minute", [50])
    return medians.filter(f"n >= {_MIN_DEPARTURES}").selectExpr(
        *_SERVICE_KEYS, "p50 AS usual"
    )


def _with_departure_slip(
    flights: DataFrame, medians: DataFrame, n_services: int
) -> DataFrame:
    """Add ``slip``, the bucketed offset from the median departure time, or null without a median.

    The offset wraps around midnight, so it is at most half a day in either direction.
    """
    half_day = MINUTES_PER_DAY // 2
    offset_minutes = (
        f"pmod(dep_minute - usual + {half_day}, {MINUTES_PER_DAY}) - {half_day}"
    )
    bucket = f"floor(({offset_minutes}) / {_SLIP_BUCKET_MINUTES})"
    slip = f"greatest(least({bucket}, {_SLIP_BUCKETS}), -{_SLIP_BUCKETS})"
    projected = flights.select(
        "record_id", "is_late", "flight_num", "dep_minute", *_CATEGORICAL_FEATURES
    )
    return lookup_join(
        projected, medians, _SERVICE_KEYS, "left", n_services
    ).selectExpr("*", f"IF(dep_minute IS NULL OR usual IS NULL, NULL, {slip}) AS slip")


def _compute_slip_log_likelihood_ratios(training: DataFrame) -> DataFrame:
    """Compute each slip bucket's log-likelihood ratio of late to on-time flights."""
    counts = (
        drop_null_rows(training, "slip")
        .groupBy("slip")
        .agg(
            F.expr("count_if(is_late) + 1 AS late"),
            F.expr("count_if(NOT is_late) + 1 AS punctual"),
        )
    )
    ratio = "(late / sum(late) OVER ()) / (punctual / sum(punctual) OVER ())"
    return counts.selectExpr("slip", f"ln({ratio}) AS slip_log_ratio")


def _with_prior_log_odds(flights: DataFrame, training: DataFrame) -> DataFrame:
    """Add ``prior_log_odds`` from a logistic regression fitted on ``training``.

    Flights with the same features and label form one weighted row, so volume does not slow the fit.
    """
    weighted_rows, metrics = checkpoint_with_metrics(
        training.groupBy(
            *_CATEGORICAL_FEATURES, F.expr("double(is_late) AS label")
        ).count(),
        n_late="coalesce(sum(label * count), 0)",
        n_punctual="coalesce(sum((1 - label) * count), 0)",
    )
    if not (metrics["n_late"] and metrics["n_punctual"]):
        odds = (metrics["n_late"] + 1) / (metrics["n_punctual"] + 1)
        return flights.withColumn("prior_log_odds", F.log(F.lit(odds)))
    hasher = FeatureHasher(
        inputCols=_CATEGORICAL_FEATURES,
        categoricalCols=_CATEGORICAL_FEATURES,
        outputCol="features",
        numFeatures=_N_HASHED_FEATURES,
    )
    regression = LogisticRegression(
        weightCol="count", regParam=0.01, maxIter=30, tol=1e-4
    )
    scored = regression.fit(hasher.transform(weighted_rows)).transform(
        hasher.transform(flights)
    )
    return scored.withColumn("prior_log_odds", vector_to_array("rawPrediction")[1])


def forecast_monthly_delays(
    flights: DataFrame,
    train_year: int = REPORT_YEAR - 1,
    forecast_year: int = REPORT_YEAR,
    prior_flights: int = 50,
) -> DataFrame:
    """Return each carrier's actual and forecast mean delay per month of ``forecast_year``.

    The forecast is the overall mean plus carrier and month effects, all fitted on ``train_year``.
    Each effect is shrunk toward zero by a pseudo-count of ``prior_flights``, so a carrier with no
    training data has an effect of 0.
    """
    in_training = f"flight_year = {train_year:d}"
    in_forecast = f"flight_year = {forecast_year:d}"
    monthly = checkpoint_df(
        drop_null_rows(filter_operated_flights(flights), "arr_delay")
        .filter(f"{in_training} OR {in_forecast}")
        .groupBy("carrier", "flight_month")
        .agg(
            F.expr(f"count_if({in_training}) AS n"),
            F.expr(f"sum(IF({in_training}, arr_delay, 0)) AS minutes"),
            F.expr(f"count_if({in_forecast}) AS n_flights"),
            F.expr(f"avg(arr_delay) FILTER (WHERE {in_forecast}) AS actual_delay"),
        )
    )
    overall_mean = monthly.selectExpr(
        "coalesce(try_divide(sum(minutes), sum(n)), 0)"
    ).scalar()
    forecast = monthly.withColumn("forecast_delay", overall_mean)
    for factor in ("carrier", "flight_month"):
        window = f"OVER (PARTITION BY {factor})"
        residual = f"sum(minutes - n * forecast_delay) {window}"
        effect = (
            f"coalesce(try_divide({residual}, sum(n) {window} + {prior_flights:d}), 0)"
        )
        forecast = forecast.withColumn(
            "forecast_delay", F.expr(f"forecast_delay + {effect}")
        )
    return forecast.filter("n_flights > 0").drop("n", "minutes")
