"""Entry points that run the network analyses against a data lake."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.inputs import read_filings, read_legs, read_utc_legs
from skyledger.plans.network import reach, rotations
from skyledger.runtime.scratch import make_scratch_path


def airport_rank(spark: SparkSession, lake: str) -> DataFrame:
    """Score airports by PageRank in the passenger network."""
    return reach.rank_airports(read_filings(spark, lake))


def fewest_legs_from_hubs(spark: SparkSession, lake: str) -> DataFrame:
    """Return the minimum number of legs from each hub to every reachable airport, per year."""
    return reach.compute_min_legs(read_filings(spark, lake))


def carrier_networks(spark: SparkSession, lake: str) -> DataFrame:
    """Return the connected components of each carrier's route graph."""
    return reach.find_carrier_networks(read_filings(spark, lake))


def earliest_arrivals(spark: SparkSession, lake: str) -> DataFrame:
    """Return the earliest possible arrival from each hub at every reachable airport per day, using actual times."""
    return reach.compute_earliest_arrivals(
        read_legs(spark, lake, "actual_dep", "actual_arr")
    )


def schedule_rotations(spark: SparkSession, lake: str) -> DataFrame:
    """Chain each carrier's scheduled legs into the fewest aircraft rotations, and write the required fleet sizes."""
    return rotations.run_rotations(
        read_utc_legs(spark, lake), make_scratch_path(spark, "rotations")
    ).table
