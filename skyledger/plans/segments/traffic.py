"""Route and market statistics computed from cleaned segment filings."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, try_divide

from skyledger.defaults import HOME_CARRIER
from skyledger.functions.base import named_columns
from skyledger.functions.times import year_and_month
from skyledger.operators.subtotals import with_subtotals
from skyledger.plans.segments.cleaning import ROUTE_MONTH_KEY


def compute_aircraft_ambiguity(filings: DataFrame) -> DataFrame:
    """Compute the departure share of the first-listed and the most used aircraft type per route and month."""
    totals_by_aircraft = filings.groupBy(*ROUTE_MONTH_KEY, "aircraft_code").agg(
        *named_columns(
            flown="coalesce(sum(departures_performed), 0)", first_id="min(segment_id)"
        )
    )
    return totals_by_aircraft.groupBy(*ROUTE_MONTH_KEY).agg(
        *named_columns(
            departures="sum(flown)",
            aircraft_codes="count(*)",
            first_code="min_by(aircraft_code, first_id)",
            top_code="min_by(aircraft_code, struct(-flown, aircraft_code))",
            first_share="try_divide(min_by(flown, first_id), sum(flown))",
            top_share="try_divide(max(flown), sum(flown))",
        )
    )


def reconcile_departures(legs: DataFrame, filings: DataFrame) -> DataFrame:
    """Reconcile operated legs in the on-time records against filed departures per route and month."""
    operated_counts = (
        legs.withColumns(year_and_month("fl_date"))
        .groupBy(*ROUTE_MONTH_KEY)
        .agg(*named_columns(legs_operated="count_if(status != 'cancelled')"))
    )
    filed_counts = filings.groupBy(*ROUTE_MONTH_KEY).agg(
        *named_columns(departures_filed="coalesce(sum(departures_performed), 0)")
    )
    return operated_counts.join(filed_counts, list(ROUTE_MONTH_KEY), "full").selectExpr(
        "*",
        "legs_operated - departures_filed AS difference",
        """CASE WHEN departures_filed IS NULL THEN 'flights_only' WHEN legs_operated IS NULL THEN 'segments_only'
                WHEN legs_operated = departures_filed THEN 'equal' ELSE 'differs' END AS verdict""",
    )


def compute_load_factors(filings: DataFrame) -> DataFrame:
    """Compute scheduled-service seat miles, passenger miles and load factor by carrier, year and route, with subtotals."""
    scheduled_filings = filings.filter(
        "service_class = 'F' AND seats > 0 AND passengers IS NOT NULL AND distance IS NOT NULL"
    )
    route_totals = scheduled_filings.groupBy(
        "carrier", "flight_year", "origin", "dest"
    ).agg(
        *named_columns(
            seats="sum(seats)",
            passengers="sum(passengers)",
            seat_miles="sum(seats * distance)",
            passenger_miles="sum(passengers * distance)",
        )
    )
    grouping_levels = {
        "route": ["carrier", "flight_year", "origin", "dest"],
        "year": ["carrier", "flight_year"],
        "carrier": ["carrier"],
    }
    return with_subtotals(route_totals, grouping_levels).withColumn(
        "load_factor", try_divide("passenger_miles", "seat_miles")
    )


def compare_years(
    filings: DataFrame, base_year: int, comparison_year: int
) -> DataFrame:
    """Compare each carrier's operated routes across two years: status, passenger growth and aircraft added or dropped."""
    base_col = f"passengers_{base_year}"
    comparison_col = f"passengers_{comparison_year}"
    operated_filings = filings.filter(
        f"flight_year IN ({base_year}, {comparison_year}) AND departures_performed > 0"
    )
    totals_by_aircraft = operated_filings.groupBy(
        "carrier", "origin", "dest", "aircraft_code"
    ).agg(
        *named_columns(
            was=f"bool_or(flight_year = {base_year})",
            still=f"bool_or(flight_year = {comparison_year})",
            earlier=f"coalesce(sum(passengers) FILTER (WHERE flight_year = {base_year}), 0)",
            later=f"coalesce(sum(passengers) FILTER (WHERE flight_year = {comparison_year}), 0)",
        )
    )
    return totals_by_aircraft.groupBy("carrier", "origin", "dest").agg(
        *named_columns(
            trend="CASE WHEN NOT bool_or(was) THEN 'opened' WHEN NOT bool_or(still) THEN 'closed' ELSE 'continued' END",
            **{base_col: "sum(earlier)", comparison_col: "sum(later)"},
            growth="try_divide(sum(later) - sum(earlier), sum(earlier))",
            codes_added="sort_array(collect_list(aircraft_code) FILTER (WHERE NOT was))",
            codes_dropped="sort_array(collect_list(aircraft_code) FILTER (WHERE NOT still))",
        )
    )


def compute_market_shares(
    filings: DataFrame, home_carrier: str = HOME_CARRIER
) -> DataFrame:
    """Compute the leading carrier, the home carrier's share and the Herfindahl index per airport pair and year."""
    airport_pair_cols = named_columns(
        airport_a="least(origin, dest)", airport_b="greatest(origin, dest)"
    )
    passengers_by_carrier = (
        filings.filter("passengers > 0 AND origin != dest")
        .groupBy(*airport_pair_cols, "flight_year", "carrier")
        .agg(*named_columns(carried="sum(passengers)"))
        .withColumn("home", col("carrier") == home_carrier)
    )
    return passengers_by_carrier.groupBy("airport_a", "airport_b", "flight_year").agg(
        *named_columns(
            passengers="sum(carried)",
            carriers="count(*)",
            leader="min_by(carrier, struct(-carried, carrier))",
            leader_share="max(carried) / sum(carried)",
            home_share="sum(IF(home, carried, 0)) / sum(carried)",
            concentration="sum(pow(carried, 2)) / pow(sum(carried), 2)",
        )
    )
