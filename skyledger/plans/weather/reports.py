"""Prepare the weather feed as individual reports or as one row per station and time bucket."""

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from skyledger.defaults import BUCKET_SECONDS
from skyledger.functions.base import named_columns
from skyledger.functions.text import cleaned
from skyledger.functions.times import bucket, epoch_seconds, parse_time
from skyledger.operators.columns import (
    normalize_columns,
    other_columns,
    require_columns,
    with_columns_no_pushdown,
    nullify_non_finite,
)
from skyledger.operators.dedupe import first_non_null, keep_first
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.files import validate_job_paths
from skyledger.runtime.measures import observe_metric
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.csv_files import infer_types, cast_columns
from skyledger.sources.csv_records import Multiline
from skyledger.sources.outputs import write_and_reload_parquet
from skyledger.sources.tables import is_parquet, read_ordered

BUCKET_KEY = ("valid", "station")
IS_USABLE = "station IS NOT NULL AND valid IS NOT NULL"


def payload_columns(weather: DataFrame) -> list[str]:
    """Return the measurement columns: all columns except `station`, `valid` and `report_id`."""
    return other_columns(weather, *BUCKET_KEY, "report_id")


def read_weather(
    spark: SparkSession,
    path: str,
    payload_types: Mapping[str, str] | None = None,
    time_formats: Sequence[str] = (),
    multiline: Multiline = None,
) -> DataFrame:
    """Read a Parquet or CSV feed, with `report_id` as its ordering column. CSV payload types are inferred unless given.

    Timestamps matching one of the `time_formats` (Spark datetime patterns) are converted to ISO format.
    """
    return read_weather_feed(
        spark, path, payload_types, time_formats, multiline
    ).reports


class WeatherFeed(NamedTuple):
    """The `reports` with lowercase column names, and `written_names`, which maps those to the feed's original names."""

    reports: DataFrame
    written_names: dict[str, str]


def read_weather_feed(
    spark: SparkSession,
    path: str,
    payload_types: Mapping[str, str] | None,
    time_formats: Sequence[str],
    multiline: Multiline,
) -> WeatherFeed:
    """Like `read_weather`, but also return the original column names for jobs that use them in their output."""
    raw_df = read_ordered(spark, path, "report_id", multiline=multiline)
    weather = normalize_columns(raw_df, {})
    require_columns(weather, BUCKET_KEY, "the weather")
    if time_formats:
        weather = with_columns_no_pushdown(
            weather, valid=parse_time("valid", *time_formats).cast("string")
        )
    if not is_parquet(path):
        weather = cast_columns(
            weather, payload_types or infer_types(weather, payload_columns(weather))
        )
    return WeatherFeed(weather, dict(zip(weather.columns, raw_df.columns)))


def _parsed(weather: DataFrame) -> DataFrame:
    require_columns(weather, [*BUCKET_KEY, "report_id"], "the weather")
    return with_columns_no_pushdown(
        nullify_non_finite(weather),
        station=cleaned("station"),
        valid=parse_time("valid"),
    )


def filter_usable_reports(weather: DataFrame) -> DataFrame:
    """Clean `station`, parse `valid` as a local timestamp and keep the rows where both are non-null."""
    return _parsed(weather).filter(IS_USABLE)


def deduplicate_reports(weather: DataFrame, *fields: str) -> DataFrame:
    """Keep the first report per station and timestamp, with the given payload fields and epoch seconds as `at`."""
    reports = keep_first(
        filter_usable_reports(weather.select("report_id", *BUCKET_KEY, *fields)),
        BUCKET_KEY,
        ["report_id"],
    )
    return reports.withColumn("at", epoch_seconds("valid"))


def _aggregate_by_bucket(
    df: DataFrame, bucket_seconds: int, extra_aggs: Mapping[str, Column | str]
) -> DataFrame:
    agg_exprs = [
        *named_columns(**extra_aggs),
        *(first_non_null(name, "report_id") for name in payload_columns(df)),
    ]
    bucketed = df.withColumn("valid", bucket("valid", bucket_seconds))
    aggregated = (
        bucketed.groupBy(*BUCKET_KEY).agg(*agg_exprs)
        if agg_exprs
        else bucketed.select(*BUCKET_KEY).distinct()
    )
    return aggregated.selectExpr("station", "* EXCEPT (station)")


def bucket_observations(
    weather: DataFrame, bucket_seconds: int = BUCKET_SECONDS, **extra_aggs: Column | str
) -> DataFrame:
    """Aggregate to one row per station and time bucket, with optional extra aggregates. The bucket replaces `valid`.

    Each measurement takes its first non-null value in feed order, so a row may combine several reports and a
    correction only fills nulls.
    """
    return _aggregate_by_bucket(
        filter_usable_reports(weather), bucket_seconds, extra_aggs
    )


def materialize_bucket_lookup(
    weather: DataFrame,
    bucket_seconds: int,
    materialize: Callable[[DataFrame], DataFrame] = checkpointed,
) -> tuple[DataFrame, dict[str, int]]:
    """Materialize the result of `bucket_observations` and return it with counts of buckets and dropped reports."""
    aggregated = _aggregate_by_bucket(
        _parsed(weather), bucket_seconds, {"_reports": "count(*)"}
    )
    aggregated, get_counts = observe_metric(
        aggregated,
        f"array(count_if({IS_USABLE}), coalesce(sum(IF({IS_USABLE}, 0, _reports)), 0))",
    )
    buckets = materialize(aggregated.filter(IS_USABLE).drop("_reports"))
    return buckets, dict(zip(("weather_buckets", "weather_rows_dropped"), get_counts()))


def run_bucketing(
    spark: SparkSession,
    feed_path: str,
    output_path: str,
    payload_types: Mapping[str, str] | None = None,
    bucket_seconds: int = BUCKET_SECONDS,
    *,
    time_layouts: Sequence[str] = (),
    multiline: Multiline = None,
) -> JobResult:
    """Overwrite `output_path` with the bucketed feed and count the rows dropped for a missing station or timestamp."""
    validate_job_paths(spark, [feed_path], output_path)
    weather = read_weather(spark, feed_path, payload_types, time_layouts, multiline)
    aggregated = _aggregate_by_bucket(
        _parsed(weather), bucket_seconds, {"reports": "count(*)"}
    )
    aggregated, get_dropped_count = observe_metric(
        aggregated, f"coalesce(sum(IF({IS_USABLE}, 0, reports)), 0)"
    )
    output_df, bucket_count = write_and_reload_parquet(
        aggregated.filter(IS_USABLE).withColumnRenamed("valid", "bucket"), output_path
    )
    return finished(
        "Weather buckets", output_df, buckets=bucket_count, dropped=get_dropped_count()
    )
