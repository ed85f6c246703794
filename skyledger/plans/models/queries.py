"""Jobs that train and score models against a data lake. Models are saved to new paths in the cluster's shared directory."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.inputs import (
    read_weather_buckets,
    read_filings,
    read_fixes,
    read_legs,
    read_matched_tracks,
    read_weather_reports,
)
from skyledger.plans.models import demand, flight_outcomes, regimes
from skyledger.plans.tracks.matching import with_time_to_landing
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.outputs import write_parquet
from skyledger.sources.tables import read_table

# Flights before this date form the training set; the rest form the test set.
SPLIT = date(2024, 1, 1)


def _read_legs_and_reports(
    spark: SparkSession, lake: str
) -> tuple[DataFrame, DataFrame]:
    legs = read_legs(spark, lake, "sched_dep", "actual_dep", "dep_delay", "taxi_out")
    return legs, read_weather_reports(spark, lake, *flight_outcomes.WEATHER_FIELDS)


def predict_departure_delay(
    spark: SparkSession, lake: str, split: date = SPLIT
) -> DataFrame:
    """Return the predicted probability of a late departure and the actual outcome for each test-set leg."""
    result = flight_outcomes.predict_delay_probability(
        *_read_legs_and_reports(spark, lake),
        split,
        make_scratch_path(spark, "delay-model")
    )
    return result.table.selectExpr(
        "record_id", "label = 1 AS late", "prediction AS probability"
    )


def predict_cancellation(
    spark: SparkSession, lake: str, split: date = SPLIT
) -> DataFrame:
    """Return the predicted probability of cancellation and the actual outcome for each test-set leg."""
    model_path = make_scratch_path(spark, "cancellation-model")
    result = flight_outcomes.predict_cancellation_probability(
        *_read_legs_and_reports(spark, lake), split, model_path
    )
    return result.table.selectExpr(
        "record_id", "label = 1 AS cancelled", "prediction AS probability"
    )


def predict_taxi_out(spark: SparkSession, lake: str, split: date = SPLIT) -> DataFrame:
    """Return the predicted and actual taxi-out minutes for each test-set leg."""
    result = flight_outcomes.predict_taxi_minutes(
        *_read_legs_and_reports(spark, lake),
        split,
        make_scratch_path(spark, "taxi-model")
    )
    return result.table.selectExpr(
        "record_id", "int(label) AS taxi_out", "prediction AS predicted_minutes"
    )


def predict_time_to_landing(
    spark: SparkSession, lake: str, split: date = SPLIT
) -> DataFrame:
    """Return the predicted and actual minutes to landing for each airborne fix of the test-set legs."""
    fixes = read_fixes(spark, lake, "flight", "origin", "alt", "vspeed")
    airports = read_table(spark, lake, "airports")
    labeled_fixes = with_time_to_landing(fixes, read_matched_tracks(spark, lake, fixes))
    result = flight_outcomes.predict_landing_minutes(
        labeled_fixes, airports, split, make_scratch_path(spark, "landing-model")
    )
    return result.table.withColumnsRenamed(
        {"label": "minutes_left", "prediction": "predicted_minutes"}
    )


def forecast_route_passengers(
    spark: SparkSession, lake: str, last_year: int = 2024, last_month: int = 9
) -> DataFrame:
    """Forecast each active route's passengers for the three months after the training cutoff."""
    return demand.forecast_passengers(
        read_filings(spark, lake), last_year, last_month, horizon=3
    )


def weather_regimes(spark: SparkSession, lake: str, count: int = 6) -> DataFrame:
    """Assign a weather regime to each station's 15-minute buckets, and write the mean measurements per regime."""
    clustered_buckets = regimes.with_regimes(
        read_weather_buckets(spark, lake, *regimes.MEASUREMENT_COLUMNS), count
    )
    write_parquet(
        regimes.regime_means(clustered_buckets),
        make_scratch_path(spark, "regime-means"),
    )
    return clustered_buckets.selectExpr("station", "valid AS bucket", "regime")
