"""Readers for cleaned versions of the lake's feeds, used as inputs to most analyses."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.operators.columns import nullify_missing_tokens
from skyledger.plans.flights.legs import LEG_TIMES, build_flight_legs, with_utc_times
from skyledger.plans.segments.cleaning import clean_filings
from skyledger.plans.tracks.fixes import extract_position_fixes
from skyledger.plans.tracks.matching import with_matching_leg
from skyledger.plans.tracks.paths import get_track_identities
from skyledger.plans.weather.reports import bucket_observations, deduplicate_reports
from skyledger.sources.tables import read_table


def read_filings(spark: SparkSession, lake: str) -> DataFrame:
    """Read valid, typed and deduplicated segment rows."""
    return clean_filings(read_table(spark, lake, "segments"))


def read_legs(spark: SparkSession, lake: str, *time_cols: str) -> DataFrame:
    """Read one row per leg, with the requested `LEG_TIMES` columns."""
    return build_flight_legs(read_table(spark, lake, "flights"), *time_cols)


def read_weather_reports(spark: SparkSession, lake: str, *fields: str) -> DataFrame:
    """Read one weather report per station and timestamp, with the requested measurement fields."""
    return deduplicate_reports(read_table(spark, lake, "weather"), *fields)


def read_weather_buckets(spark: SparkSession, lake: str, *fields: str) -> DataFrame:
    """Read time-bucketed weather with the CSV feed's null handling, so a station named `NA` is treated as null."""
    weather = read_table(spark, lake, "weather").select(
        "report_id", "station", "valid", *fields
    )
    return bucket_observations(nullify_missing_tokens(weather))


def read_fixes(spark: SparkSession, lake: str, *fields: str) -> DataFrame:
    """Read one position fix with coordinates per track and timestamp, plus the requested extra fields."""
    return extract_position_fixes(read_table(spark, lake, "positions"), *fields)


def read_utc_legs(spark: SparkSession, lake: str) -> DataFrame:
    """Read one row per leg, with all local and UTC time columns."""
    return with_utc_times(
        read_legs(spark, lake, *LEG_TIMES), read_table(spark, lake, "airports")
    )


def read_matched_tracks(spark: SparkSession, lake: str, fixes: DataFrame) -> DataFrame:
    """Match each track in `fixes` to a leg in the lake. `fixes` must have `flight` and `origin` columns."""
    return with_matching_leg(get_track_identities(fixes), read_utc_legs(spark, lake))
