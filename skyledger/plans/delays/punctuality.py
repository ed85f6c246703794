"""On-time performance and delay statistics by route and airport."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, expr, try_divide, unix_date

from skyledger.defaults import LATE_MINUTES
from skyledger.functions.base import named_columns
from skyledger.functions.times import year_and_month
from skyledger.operators.dedupe import top_n_per_key
from skyledger.plans.segments.cleaning import ROUTE_MONTH_KEY

# Cancelled legs may still have recorded times, so their departure delay is set to null.
DEPARTURE_DELAY = "IF(status = 'cancelled', NULL, dep_delay)"

# The relative rank error of percentile_approx is at most 1 / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 1000


def compute_on_time_performance(legs: DataFrame) -> DataFrame:
    """Compute cancellations, diversions and exact arrival delay statistics per carrier, route and month.

    Delay has at most 1,440 distinct values, so percentiles come from a histogram to avoid collecting each route's legs.
    """
    histogram = (
        legs.withColumns(
            {
                **year_and_month("fl_date"),
                "delay": expr("IF(status = 'flown', arr_delay, NULL)"),
            }
        )
        .groupBy(*ROUTE_MONTH_KEY, "delay")
        .agg(
            *named_columns(
                legs="count(*)",
                cancellations="count_if(status = 'cancelled')",
                diversions="count_if(status = 'diverted')",
                arrivals="count(delay)",
            )
        )
    )
    cumulative_window = Window.partitionBy(*ROUTE_MONTH_KEY).orderBy("delay")
    full_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    arrivals_sum = F.sum("arrivals")
    cumulative_counts = histogram.withColumns(
        {
            "so_far": arrivals_sum.over(cumulative_window),
            "total": arrivals_sum.over(full_window),
        }
    )
    return cumulative_counts.groupBy(*ROUTE_MONTH_KEY).agg(
        *named_columns(
            **{
                name: f"sum({name})"
                for name in ("legs", "cancellations", "diversions", "arrivals")
            },
            on_time_share=f"try_divide(sum(IF(delay < {LATE_MINUTES}, arrivals, 0)), sum(arrivals))",
            mean_arr_delay="try_divide(sum(delay * arrivals), sum(arrivals))",
            **{
                f"p{percentile}_arr_delay": f"min(IF(so_far * 100 >= total * {percentile}, delay, NULL))"
                for percentile in (50, 90)
            },
        )
    )


def compute_rolling_weekly_delay(legs: DataFrame) -> DataFrame:
    """Compute mean departure delay per origin and day, plus the trailing 7-day mean delay and cancellation rate."""
    daily_totals = legs.groupBy("origin", "fl_date").agg(
        *named_columns(
            legs="count(*)",
            cancelled="count_if(status = 'cancelled')",
            minutes=f"sum({DEPARTURE_DELAY})",
            departures=f"count({DEPARTURE_DELAY})",
        )
    )
    window = (
        Window.partitionBy("origin").orderBy(unix_date("fl_date")).rangeBetween(-6, 0)
    )
    rolling_sums = {
        name: F.sum(name).over(window)
        for name in ("legs", "cancelled", "minutes", "departures")
    }
    return daily_totals.select(
        "origin",
        "fl_date",
        "legs",
        *named_columns(
            mean_dep_delay="try_divide(minutes, departures)",
            week_legs=rolling_sums["legs"],
            week_cancelled_share=rolling_sums["cancelled"] / rolling_sums["legs"],
            week_mean_dep_delay=try_divide(
                rolling_sums["minutes"], rolling_sums["departures"]
            ),
        ),
    )


def rank_longest_delays(legs: DataFrame, top_n: int) -> DataFrame:
    """Return the `top_n` most delayed departures per origin and month, with their rank in `place`."""
    delayed_legs = legs.filter(f"{DEPARTURE_DELAY} >= {LATE_MINUTES}").withColumns(
        year_and_month("fl_date")
    )
    return top_n_per_key(
        delayed_legs,
        ["origin", "flight_year", "month_num"],
        [desc("dep_delay"), "record_id"],
        top_n,
        "place",
    )


def estimate_delay_quantiles(legs: DataFrame) -> DataFrame:
    """Compute approximate departure delay percentiles per origin, by month and for the whole period."""
    quantiles = (
        f"percentile_approx(dep_delay, array(0.5, 0.9, 0.99), {QUANTILE_ACCURACY})"
    )
    return (
        legs.filter(f"{DEPARTURE_DELAY} IS NOT NULL")
        .withColumn(
            "period", expr("explode(array(date_format(fl_date, 'yyyy-MM'), 'all'))")
        )
        .groupBy("origin", "period")
        .agg(*named_columns(legs="count(*)", found=quantiles))
        .selectExpr(
            "origin",
            "period",
            "legs",
            "found[0] AS p50",
            "found[1] AS p90",
            "found[2] AS p99",
        )
    )
