"""Entry points for running the track analyses against a data lake."""

from pyspark.sql import DataFrame, SparkSession

from skyledger.plans.flights.enrich import assign_aircraft, build_home_aircraft_lookup
from skyledger.plans.flights.extracts import normalize_records
from skyledger.plans.inputs import read_fixes, read_matched_tracks, read_weather_reports
from skyledger.plans.tracks import airspace, corridors, matching, paths
from skyledger.runtime.scratch import checkpointed
from skyledger.sources.tables import read_table, read_tables


def track_summaries(spark: SparkSession, lake: str) -> DataFrame:
    """Return one row per track with its flight identifiers, time range and distance flown."""
    return paths.summarise_tracks(
        read_fixes(spark, lake, *paths.IDENTITY_COLUMNS, "alt", "speed")
    )


def track_jumps(spark: SparkSession, lake: str) -> DataFrame:
    """Return outlier fixes that are implausibly far from both adjacent fixes in their track."""
    return paths.find_position_jumps(read_fixes(spark, lake))


def track_phases(spark: SparkSession, lake: str) -> DataFrame:
    """Return the ground, climb, level and descent phases of each track."""
    return paths.segment_flight_phases(read_fixes(spark, lake, "alt", "vspeed"))


def resample_tracks(spark: SparkSession, lake: str) -> DataFrame:
    """Resample every track to a regular five-minute grid."""
    return paths.resample(read_fixes(spark, lake, "alt"))


def aircraft_turnarounds(spark: SparkSession, lake: str) -> DataFrame:
    """Return each aircraft's ground time between tracks and whether it departed from its previous destination."""
    tracks = checkpointed(
        paths.get_track_identities(
            read_fixes(spark, lake, "registration", "origin", "dest")
        )
    )
    return paths.with_turnarounds(tracks).drop("first_ts", "last_ts", "origin", "dest")


def airspace_density(spark: SparkSession, lake: str) -> DataFrame:
    """Aggregate airborne traffic by grid cell, altitude band and UTC hour."""
    return airspace.aggregate_traffic_density(read_fixes(spark, lake, "alt", "speed"))


def nearby_traffic(spark: SparkSession, lake: str) -> DataFrame:
    """Find aircraft that were within 30 seconds, 2,000 feet and 40 nautical miles of each other."""
    return airspace.find_close_encounters(read_fixes(spark, lake, "alt"))


def nearest_airport(spark: SparkSession, lake: str) -> DataFrame:
    """Return the nearest airport and the remaining distance to the destination for each fix."""
    return airspace.compute_airport_distances(
        read_fixes(spark, lake, "dest"), read_table(spark, lake, "airports")
    )


def destination_weather_en_route(spark: SparkSession, lake: str) -> DataFrame:
    """Return the latest destination weather report as of each airborne fix."""
    fields = ("wind_kt", "visibility_mi", "ceiling_ft")
    fixes = read_fixes(spark, lake, "alt", "dest")
    airports = read_table(spark, lake, "airports")
    with_weather = airspace.with_destination_weather(
        fixes, airports, read_weather_reports(spark, lake, *fields)
    )
    return with_weather.select(
        "position_id", "dest", "dest_local_ts", "report_id", *fields
    )


def match_tracks_to_flights(spark: SparkSession, lake: str) -> DataFrame:
    """Match each track to its on-time performance record."""
    matched = read_matched_tracks(
        spark, lake, read_fixes(spark, lake, "flight", "origin", "dest")
    )
    return matched.selectExpr(
        "track_id",
        "flight",
        "first_ts",
        "candidates",
        "leg.record_id",
        "leg.dep_utc",
        "dest = leg.dest AS same_dest",
    )


def eta_accuracy(spark: SparkSession, lake: str) -> DataFrame:
    """Measure the error of the tracking service's ETAs against the recorded landing times."""
    fixes = read_fixes(spark, lake, "flight", "origin", "eta")
    return matching.compute_eta_errors(fixes, read_matched_tracks(spark, lake, fixes))


def assigned_vs_tracked_aircraft(spark: SparkSession, lake: str) -> DataFrame:
    """Compare the aircraft types assigned by enrichment with the models in the tracking data."""
    flights, segments, aircraft = read_tables(
        spark, lake, "flights", "segments", "aircraft_types"
    )
    matched = read_matched_tracks(
        spark, lake, read_fixes(spark, lake, "flight", "origin", "aircraft_model")
    )
    enriched = assign_aircraft(
        normalize_records(flights), build_home_aircraft_lookup(segments, aircraft)
    )
    return matching.compare_assigned_and_tracked_aircraft(matched, enriched)


def knock_on_delay_chains(spark: SparkSession, lake: str) -> DataFrame:
    """Trace each late departure back to the same aircraft's flight where the delay originated."""
    fixes = read_fixes(spark, lake, "flight", "registration", "origin", "dest")
    return matching.build_delay_chains(read_matched_tracks(spark, lake, fixes))


def _load_tracks_with_corridors(spark: SparkSession, lake: str) -> DataFrame:
    fixes = read_fixes(spark, lake, "origin", "dest", "alt")
    airports = read_table(spark, lake, "airports")
    return corridors.with_corridors(corridors.compute_track_features(fixes, airports))


def route_corridors(spark: SparkSession, lake: str) -> DataFrame:
    """Assign each track to one of its route's corridors (commonly flown paths)."""
    return _load_tracks_with_corridors(spark, lake).drop("minutes", "top_alt")


def unusual_tracks(spark: SparkSession, lake: str) -> DataFrame:
    """Score how far each track's path, altitude and duration deviate from the norm for its route."""
    return corridors.score_tracks(_load_tracks_with_corridors(spark, lake))
