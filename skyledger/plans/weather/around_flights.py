"""Join weather to flight legs by timestamp rather than by time bucket. All times are local to the airport."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from skyledger.functions.base import named_columns
from skyledger.functions.times import epoch_seconds
from skyledger.operators.columns import other_columns
from skyledger.operators.lookup import lookup
from skyledger.operators.timelines import latest_events, nearest_events, trailing_totals
from skyledger.plans.weather.attach import ENDPOINTS

# Reports older than this are considered stale.
MAX_REPORT_AGE_SECONDS = 90 * 60
NEAREST_TOLERANCE_SECONDS = 60 * 60
LOOKBACK_SECONDS = 3 * 60 * 60

CATEGORY_FIELDS = ("visibility_mi", "ceiling_ft")
LOOKBACK_FIELDS = (
    "visibility_mi",
    "ceiling_ft",
    "temp_f",
    "wind_kt",
    "gust_kt",
    "wx_codes",
)

# Flight categories, most restrictive first, based on visibility in miles and ceiling in feet.
_FLIGHT_CATEGORY_SQL = """CASE
    WHEN visibility_mi < 1 OR ceiling_ft < 500 THEN 'LIFR'
    WHEN visibility_mi < 3 OR ceiling_ft < 1000 THEN 'IFR'
    WHEN visibility_mi <= 5 OR ceiling_ft <= 3000 THEN 'MVFR'
    WHEN visibility_mi IS NOT NULL THEN 'VFR'
    ELSE 'UNKNOWN'
END"""


def _report_fields(reports: DataFrame) -> list[str]:
    return other_columns(reports, "station", "valid", "at")


def with_latest_report(
    df: DataFrame, reports: DataFrame, airport_col: str, time_col: str
) -> DataFrame:
    """As-of join the airport's latest report at or before `time_col`, adding its fields and `age_seconds`.

    The added columns are null if there is no report or it is stale.
    """
    with_epoch = df.withColumn("_at", epoch_seconds(time_col))
    lookup_keys = with_epoch.selectExpr(f"{airport_col} AS station", "_at AS at")
    latest_reports = latest_events(
        lookup_keys, reports, ["station"], MAX_REPORT_AGE_SECONDS
    )
    joined = lookup(with_epoch, latest_reports, {"station": airport_col, "at": "_at"})
    # The as-of join uses whole seconds, so recheck the age at full precision: a fraction can make a report stale.
    is_fresh = f"{time_col} - event.valid <= INTERVAL {MAX_REPORT_AGE_SECONDS} SECONDS"
    with_fresh_report = joined.withColumn("event", expr(f"IF({is_fresh}, event, NULL)"))
    fields = (f"event.{name}" for name in _report_fields(reports))
    return with_fresh_report.selectExpr(
        *df.columns, "int(_at - event.at) AS age_seconds", *fields
    )


def with_origin_weather(
    legs: DataFrame, reports: DataFrame, time_col: str = "sched_dep"
) -> DataFrame:
    """Add the origin's latest report as of `time_col` and its flight `category`.

    Defaults to the scheduled departure, so cancelled legs also get weather.
    """
    return with_latest_report(legs, reports, "origin", time_col).withColumn(
        "category", expr(_FLIGHT_CATEGORY_SQL)
    )


def find_nearest_reports(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Return one row per leg with the reports nearest in time to its actual departure and actual arrival."""
    enriched = legs.withColumns(
        {f"{end}_at": epoch_seconds(f"actual_{end}") for end in ENDPOINTS}
    )
    lookup_keys = enriched.selectExpr(
        "stack(2, origin, dep_at, dest, arr_at) AS (station, at)"
    )
    nearest_reports = nearest_events(
        lookup_keys, reports.drop("valid"), ["station"], NEAREST_TOLERANCE_SECONDS
    )
    select_exprs = ["record_id"]
    for end, airport_col in ENDPOINTS.items():
        enriched = lookup(
            enriched,
            nearest_reports.withColumnRenamed("event", end),
            {"station": airport_col, "at": f"{end}_at"},
        )
        report_id, *measurements = (
            f"{end}.{name} AS {end}_{name}" for name in _report_fields(reports)
        )
        select_exprs += [
            report_id,
            f"int({end}.at - {end}_at) AS {end}_offset_seconds",
            *measurements,
        ]
    return enriched.selectExpr(*select_exprs)


def with_pre_departure_weather(legs: DataFrame, reports: DataFrame) -> DataFrame:
    """Add aggregates of the origin's reports over the three hours up to the scheduled departure."""
    # Departures fall on whole minutes, so reports can be pre-aggregated per minute before applying the sliding window.
    per_minute = reports.groupBy("station", expr("ceil(at / 60) * 60 AS at")).agg(
        *named_columns(
            reports="count(*)",
            thunder="count_if(contains(wx_codes, 'TS'))",
            visibility="min(visibility_mi)",
            ceiling="min(ceiling_ft)",
            degrees="sum(temp_f)",
            readings="count(temp_f)",
            wind="max(greatest(wind_kt, gust_kt))",
        )
    )
    aggregations = {
        "reports": F.sum("reports"),
        "thunder_reports": F.sum("thunder"),
        "min_visibility_mi": F.min("visibility"),
        "min_ceiling_ft": F.min("ceiling"),
        "_degrees": F.sum("degrees"),
        "_readings": F.sum("readings"),
        "peak_wind_kt": F.max("wind"),
    }
    with_epoch = legs.withColumn("_at", epoch_seconds("sched_dep"))
    lookup_keys = with_epoch.selectExpr("origin AS station", "_at AS at")
    window_stats = trailing_totals(
        lookup_keys, per_minute, ["station"], LOOKBACK_SECONDS, aggregations
    )
    return lookup(
        with_epoch, window_stats, {"station": "origin", "at": "_at"}
    ).selectExpr(
        *legs.columns,
        "coalesce(reports, 0) AS reports",
        "coalesce(thunder_reports, 0) AS thunder_reports",
        "min_visibility_mi",
        "min_ceiling_ft",
        "try_divide(_degrees, _readings) AS mean_temp_f",
        "peak_wind_kt",
    )
