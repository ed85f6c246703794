"""Validate, deduplicate and cast raw filings into the typed table used by the traffic statistics."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, struct

from skyledger.functions.base import named_columns
from skyledger.functions.text import aircraft_code, cleaned, whole_number
from skyledger.operators.columns import other_columns, with_columns_no_pushdown
from skyledger.plans.results import JobResult, finished
from skyledger.runtime.measures import observe_metric
from skyledger.sources.outputs import write_and_reload_parquet, write_parquet

ROUTE_MONTH_KEY = ("carrier", "origin", "dest", "flight_year", "month_num")
METRIC_COLUMNS = (
    "departures_scheduled",
    "departures_performed",
    "seats",
    "passengers",
    "distance",
)

_REJECT_REASON = """CASE
    WHEN key.carrier IS NULL THEN 'no carrier'
    WHEN key.origin IS NULL THEN 'no origin'
    WHEN key.dest IS NULL THEN 'no dest'
    WHEN coalesce(key.flight_year, 0) NOT BETWEEN 1900 AND 2100 THEN 'bad year'
    WHEN coalesce(key.month_num, 0) NOT BETWEEN 1 AND 12 THEN 'bad month'
END"""


def _with_validation_columns(segments: DataFrame) -> DataFrame:
    """Add the typed route-month `key` struct and the rejection `reason`, which is null for valid rows."""
    key_columns = named_columns(
        carrier=cleaned("unique_carrier"),
        origin=cleaned("origin"),
        dest=cleaned("dest"),
        flight_year=whole_number("flight_year"),
        month_num=whole_number("month_num"),
    )
    return with_columns_no_pushdown(segments, key=struct(*key_columns)).withColumn(
        "reason", expr(_REJECT_REASON)
    )


def _deduplicate_valid_filings(segments: DataFrame) -> DataFrame:
    deduplicated = (
        segments.groupBy(struct(*other_columns(segments, "segment_id")).alias("filing"))
        .agg(*named_columns(segment_id="min(segment_id)", copies="count(*)"))
        .select("segment_id", "filing.*", "copies")
    )
    typed_cols = named_columns(
        aircraft_code=aircraft_code("aircraft_type"),
        service_class=cleaned("service_class"),
        **{name: whole_number(name).cast("long") for name in METRIC_COLUMNS},
    )
    return (
        _with_validation_columns(deduplicated)
        .filter("reason IS NULL")
        .select("segment_id", "key.*", *typed_cols, "copies")
    )


def clean_filings(segments: DataFrame) -> DataFrame:
    """Return typed rows with a valid carrier, route and month, keeping the lowest `segment_id` among duplicates."""
    return _deduplicate_valid_filings(segments).drop("copies")


def get_invalid_filings(segments: DataFrame) -> DataFrame:
    """Return the raw rows that `clean_filings` rejects, each with its `reason`."""
    return _with_validation_columns(segments).filter("reason IS NOT NULL").drop("key")


def run_cleaning(segments: DataFrame, output_dir: str) -> JobResult:
    """Write the `segments` and `quarantine` tables under `output_dir`.

    The `kept`, `repeated` and `invalid` metrics sum to the input row count.
    """
    filings, get_duplicate_count = observe_metric(
        _deduplicate_valid_filings(segments), "coalesce(sum(copies - 1), 0)"
    )
    table, valid_count = write_and_reload_parquet(
        filings.drop("copies"), f"{output_dir}/segments"
    )
    invalid_count = write_parquet(
        get_invalid_filings(segments), f"{output_dir}/quarantine"
    )
    return finished(
        "Segment cleaning",
        table,
        kept=valid_count,
        repeated=get_duplicate_count(),
        invalid=invalid_count,
    )
