"""Enrich flights with an aircraft type.

On-time records do not include the aircraft type. Each flight is assigned the first aircraft listed in the traffic
filings for its route and month, so the result is a likely type and may differ from the one actually flown.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from skyledger.defaults import HOME_CARRIER, HUBS
from skyledger.functions.base import named_columns
from skyledger.functions.text import whole_number
from skyledger.functions.times import year_and_month
from skyledger.operators.columns import (
    normalize_columns,
    ensure_columns,
    require_columns,
)
from skyledger.operators.dedupe import keep_first
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.plans.flights.extracts import read_flight_inputs
from skyledger.plans.results import JobResult, finished
from skyledger.plans.segments.aircraft import read_aircraft_list, recover_aircraft_code
from skyledger.plans.segments.files import FILE_ORDER, SEGMENT_ALIASES
from skyledger.plans.segments.merge import (
    SEGMENT_ORDER,
    MergeOptions,
    filter_endpoints,
    hub_summary,
    run_merge,
)
from skyledger.runtime.files import validate_job_paths
from skyledger.runtime.measures import observe_metric
from skyledger.runtime.scratch import make_scratch_path
from skyledger.sources.archive import restore_line_files
from skyledger.sources.csv_files import stored_as_csv
from skyledger.sources.csv_records import Multiline
from skyledger.sources.lines import Files, index_paths_by_id
from skyledger.sources.tables import (
    read_ordered,
    read_table,
    get_single_parquet_path,
    table_path,
)

AIRCRAFT_JOIN_KEY = ("origin", "dest", "flight_year", "month_num")


def with_aircraft_columns(summary: DataFrame) -> DataFrame:
    """Add `aircraft_type` and `description` as null columns if they are missing from the summary."""
    return ensure_columns(
        summary, dict.fromkeys(("aircraft_type", "description"), expr("string(NULL)"))
    )


def build_aircraft_lookup(
    summary: DataFrame,
    aircraft: DataFrame | None = None,
    order_by: Sequence[str] = SEGMENT_ORDER,
) -> DataFrame:
    """Return `aircraft_type` and `description` from the first summary row per route and month, even if they are null.

    If `aircraft` is provided, missing types are looked up by description.
    """
    return computed_for_lookup(_select_first_aircraft(summary, aircraft, order_by))


def build_aircraft_lookup_with_count(
    summary: DataFrame, aircraft: DataFrame, order_by: Sequence[str]
) -> tuple[DataFrame, int]:
    """Return the `build_aircraft_lookup` result and the summary's row count, computed in a single pass."""
    first_rows, get_row_count = observe_metric(
        _select_first_aircraft(summary, aircraft, order_by, listed="count(*)"),
        "coalesce(sum(listed), 0)",
    )
    return computed_for_lookup(first_rows.drop("listed")), get_row_count()


def _select_first_aircraft(
    summary: DataFrame,
    aircraft: DataFrame | None,
    order_by: Sequence[str],
    **agg_exprs: str,
) -> DataFrame:
    require_columns(summary, AIRCRAFT_JOIN_KEY, "the summary")
    period_cols = named_columns(
        flight_year=whole_number("flight_year"), month_num=whole_number("month_num")
    )
    typed_summary = with_aircraft_columns(summary).select(
        "origin", "dest", *period_cols, "aircraft_type", "description", *order_by
    )
    first_rows = keep_first(
        typed_summary, AIRCRAFT_JOIN_KEY, order_by, **agg_exprs
    ).drop(*order_by)
    return (
        first_rows if aircraft is None else recover_aircraft_code(first_rows, aircraft)
    )


def build_home_aircraft_lookup(segments: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Build the aircraft lookup from the home carrier's hub summary."""
    return build_aircraft_lookup(hub_summary(segments, aircraft), aircraft)


def assign_aircraft(
    records: DataFrame, aircraft_lookup: DataFrame, hubs: Sequence[str] | None = None
) -> DataFrame:
    """Add year, month, aircraft type and description to normalized flight records, regardless of carrier.

    If `hubs` is provided, keep only hub-to-hub flights. Airport codes are matched exactly, so a whitespace-padded code
    does not match a hub.
    """
    if hubs is not None:
        records = filter_endpoints(records, hubs, strip=False)
    return lookup(
        records.withColumns(year_and_month("fl_date")),
        aircraft_lookup,
        AIRCRAFT_JOIN_KEY,
    )


def run_enrichment(
    spark: SparkSession,
    flights: Files,
    summary: str,
    output: str,
    aircraft_list: str | None = None,
    hubs: Sequence[str] | None = None,
    *,
    time_formats: Sequence[str] = (),
    multiline: Multiline = None,
    ordered: bool = False,
    keep_headers: bool = False,
) -> JobResult:
    """Enrich flights with aircraft from a summary written by the merge job, and overwrite `output` with the CSV result.

    `time_formats` lists additional Spark datetime patterns for parsing dates. `multiline` applies to the extracts, as
    in `run_merge`. `ordered` sorts by file and row number, or by `record_id` for a table input. `keep_headers` uses
    uppercase column names, matching the extracts and filings, and omits the file and row number columns.
    """
    validate_job_paths(
        spark, [*index_paths_by_id(flights).values(), summary, aircraft_list], output
    )
    aircraft = read_aircraft_list(spark, aircraft_list) if aircraft_list else None
    summary_df = normalize_columns(
        read_ordered(spark, summary, "summary_order", (), multiline=True),
        SEGMENT_ALIASES,
    )
    aircraft_lookup = build_aircraft_lookup(summary_df, aircraft, ["summary_order"])
    enriched = assign_aircraft(
        read_flight_inputs(spark, flights, time_formats, multiline),
        aircraft_lookup,
        hubs,
    )
    if ordered:
        order_by = ("record_id",) if get_single_parquet_path(flights) else FILE_ORDER
        require_columns(enriched, order_by, "the flights to be ordered")
        enriched = enriched.orderBy(*order_by)
    if keep_headers:
        enriched = enriched.drop(*FILE_ORDER)
        enriched = enriched.toDF(
            *(SEGMENT_ALIASES.get(name, [name.upper()])[0] for name in enriched.columns)
        )
    table, row_count = stored_as_csv(enriched, output)
    return finished("Flight enrichment", table, rows_written=row_count)


def enrich_archived_extracts(
    spark: SparkSession, lake: str, output: str, **output_options: bool
) -> JobResult:
    """Enrich the hub-to-hub flights in a lake's archived extracts, using a temporary summary that retains aircraft codes.

    The archive stores one record per line. `output_options` forwards `ordered` and `keep_headers` to `run_enrichment`.
    """
    aircraft_path = table_path(lake, "aircraft_types")
    summary_path = make_scratch_path(spark, "full-summary")
    run_merge(
        spark,
        [table_path(lake, "segments")],
        summary_path,
        MergeOptions(HOME_CARRIER, HUBS),
        aircraft_path,
    )
    files = restore_line_files(read_table(spark, lake, "flight_lines"))
    return run_enrichment(
        spark,
        files,
        summary_path,
        output,
        aircraft_path,
        HUBS,
        multiline=False,
        **output_options,
    )
