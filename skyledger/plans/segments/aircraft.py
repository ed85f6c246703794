"""Lookups against the aircraft list, from code to description and from description to code."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from skyledger.functions.base import named_columns, quoted
from skyledger.functions.text import (
    AIRCRAFT_CODE_WIDTH,
    aircraft_code,
    description_key,
    fill_blank,
    zero_pad,
)
from skyledger.operators.columns import other_columns
from skyledger.operators.dedupe import keep_last
from skyledger.operators.lookup import broadcast_if_small, lookup
from skyledger.sources.tables import read_ordered


def read_aircraft_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the aircraft list as `line_no`, `code` and `description`.

    `code` and `description` are matched by name, falling back to the first and second columns respectively.
    """
    raw_df = read_ordered(spark, path, "line_no", multiline=True)
    columns_by_name = {
        name.lower(): quoted(name) for name in other_columns(raw_df, "line_no")
    }
    first_col, second_col, *_ = [*columns_by_name.values(), "CAST(NULL AS string)"]
    code_col = columns_by_name.get("code", first_col)
    description_col = columns_by_name.get("description", second_col)
    return raw_df.selectExpr(
        "line_no", f"{code_col} AS code", f"{description_col} AS description"
    )


def build_description_lookup(aircraft: DataFrame) -> DataFrame:
    """Return the last listed `description` for each `aircraft_code`, ignoring codes that contain no digit."""
    valid_df = aircraft.filter("code RLIKE '[0-9]'").withColumn(
        "aircraft_code", aircraft_code("code")
    )
    return broadcast_if_small(
        keep_last(valid_df, ["aircraft_code"], ["line_no"]).select(
            "aircraft_code", "description"
        )
    )


def build_code_lookup(aircraft: DataFrame) -> DataFrame:
    """Return the last listed code, as `recovered_code`, for each non-blank `description_key`."""
    code = zero_pad("code", AIRCRAFT_CODE_WIDTH)
    keyed = aircraft.select(
        "line_no",
        *named_columns(
            description_key=description_key("description"), recovered_code=code
        ),
    )
    deduplicated = keep_last(
        keyed.filter("description_key != ''"), ["description_key"], ["line_no"]
    )
    return broadcast_if_small(deduplicated.drop("line_no"))


def decode_aircraft(segments: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Look up `description` from `aircraft_type`, which is left unchanged. Unknown codes get a null description."""
    join_keys = {"aircraft_code": aircraft_code("aircraft_type")}
    return lookup(
        segments.drop("description"), build_description_lookup(aircraft), join_keys
    )


def with_recovered_code(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Add `recovered_code`: the last listed code for the row's `description`, or null if there is no match."""
    return lookup(
        df,
        build_code_lookup(aircraft),
        {"description_key": description_key("description")},
    )


def recover_aircraft_code(df: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Fill a blank `aircraft_type` with the last listed code for the row's `description`."""
    recovered = with_recovered_code(df, aircraft)
    return recovered.withColumn(
        "aircraft_type", fill_blank("aircraft_type", "recovered_code")
    ).drop("recovered_code")


def audit_code_round_trip(segments: DataFrame, aircraft: DataFrame) -> DataFrame:
    """Report the outcome of mapping each code in the segments to its description and back."""
    code_usage = (
        segments.groupBy("aircraft_type")
        .count()
        .groupBy(aircraft_code("aircraft_type").alias("aircraft_code"))
        .agg(
            *named_columns(segment_rows="sum(count)", spellings="count(aircraft_type)")
        )
    )
    decoded = lookup(
        code_usage,
        build_description_lookup(aircraft).withColumn("listed", lit(True)),
        ["aircraft_code"],
    )
    outcome = """CASE WHEN listed IS NULL THEN 'unknown' WHEN recovered_code IS NULL THEN 'lost'
                      WHEN recovered_code = aircraft_code THEN 'same' ELSE 'changed' END"""
    return (
        with_recovered_code(decoded, aircraft)
        .withColumn("outcome", expr(outcome))
        .drop("listed")
    )
