"""Forecast passengers per route as the route's recent level times a network-wide seasonal factor."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, expr, median

from skyledger.functions.base import named_columns
from skyledger.operators.lookup import lookup
from skyledger.runtime.scratch import checkpointed

# A route is forecast only if it carried passengers in each of the last ACTIVE_MONTHS months of history.
ACTIVE_MONTHS = 3
LEVEL_MONTHS = 5
# A route needs at least a year of history to contribute to the seasonal factors.
SEASON_MIN_MONTHS = 12


def forecast_passengers(
    filings: DataFrame, last_year: int, last_month: int, horizon: int
) -> DataFrame:
    """Return the `forecast` for each active route and month in the horizon, with the `actual` value where available.

    Data after `last_year` and `last_month` is excluded from training. Medians are used throughout, because traffic on
    a single route shifts abruptly whenever a carrier enters or leaves.
    """
    cutoff_month = last_year * 12 + last_month - 1
    by_route_month = filings.groupBy(
        "origin", "dest", "month_num", expr("flight_year * 12 + month_num - 1 AS month")
    )
    monthly_totals = checkpointed(
        by_route_month.agg(*named_columns(passengers="sum(passengers)"))
    )
    history = monthly_totals.filter(f"month <= {cutoff_month} AND passengers > 0")
    seasonal_factors = _compute_seasonal_factors(history)
    levels = (
        lookup(
            history.filter(f"month > {cutoff_month - LEVEL_MONTHS}"),
            seasonal_factors,
            ["month_num"],
        )
        .withColumn("adjusted", expr("passengers / coalesce(season, 1)"))
        .groupBy("origin", "dest")
        .agg(
            *named_columns(
                level="median(adjusted)",
                active=f"count_if(month > {cutoff_month - ACTIVE_MONTHS})",
            )
        )
        .filter(f"active = {ACTIVE_MONTHS}")
    )
    forecast_months = levels.withColumn(
        "month",
        expr(f"explode(sequence({cutoff_month + 1}, {cutoff_month + horizon}))"),
    )
    with_actuals = forecast_months.join(
        monthly_totals.drop("month_num"), ["origin", "dest", "month"], "left"
    )
    return lookup(
        with_actuals.withColumn("month_num", expr("month % 12 + 1")),
        seasonal_factors,
        ["month_num"],
    ).selectExpr(
        "origin",
        "dest",
        "month_num",
        "passengers AS actual",
        "level * coalesce(season, 1) AS forecast",
    )


def _compute_seasonal_factors(history: DataFrame) -> DataFrame:
    """For each calendar month, compute the median ratio of a route's passengers to that route's monthly median."""
    route_window = Window.partitionBy("origin", "dest")
    ratios = history.withColumns(
        {
            "ratio": col("passengers") / median("passengers").over(route_window),
            "months": count("*").over(route_window),
        }
    )
    eligible_ratios = ratios.filter(f"months >= {SEASON_MIN_MONTHS}")
    # Rounded and clipped ratios have low cardinality, so the exact median needs only a small histogram.
    return eligible_ratios.groupBy("month_num").agg(
        *named_columns(season="median(greatest(0.1D, least(round(ratio, 3), 10D)))")
    )
