"""Column expressions for dates, times of day and time buckets.

All timestamps are `timestamp_ntz` and all arithmetic uses intervals, so results are independent of the session time
zone, even within a daylight-saving gap.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    expr,
    floor,
    from_csv,
    lit,
    lpad,
    month,
    pmod,
    regexp_extract,
    regexp_replace,
    replace,
    rint,
    substring_index,
    timestamp_seconds,
    unix_micros,
    when,
    year,
)

from skyledger.defaults import BUCKET_SECONDS
from skyledger.functions.base import ColumnOrName, evaluate_once, column, reusable
from skyledger.functions.text import stripped, zero_pad

MINUTES_PER_DAY = 1440
SECONDS_PER_DAY = 86400

# Lower bound on the difference between two times of day; anything more negative is treated as crossing midnight.
EARLIEST_GAP_MINUTES = -180

# Supported formats for a date with an optional time of day.
_YEAR = r"(?!0000)\d{4}"
_ISO = rf"^{_YEAR}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?$"
_YEAR_FIRST = rf"^{_YEAR}/\d\d?/\d\d?(?: \d\d?:\d\d)?$"
_MONTH_FIRST = rf"^(\d\d?)/(\d\d?)/({_YEAR})((?: \d\d?:\d\d)?)$"
_TWELVE_HOUR = rf"^(\d\d?)/(\d\d?)/({_YEAR})( (?:0?[1-9]|1[0-2]):\d\d:\d\d) [AP]M$"
_COMPACT = rf"^({_YEAR})(\d\d)(\d\d)$"
# Unix epoch seconds, optionally followed by millisecond or nanosecond digits.
_EPOCH_SECONDS = r"^(\d{9,10})(?:\d{3}|\d{9})?$"
_ISO_INSTANT = rf"^{_YEAR}-\d\d-\d\d[T ]\d\d:\d\d:\d\d(?:\.\d+)?"

# Matches the first hour and minute, falling back to the first run of digits, which is interpreted as minutes.
_CLOCK = r"(?s)\d{1,2}:?\d{2}|\d+(?!.*\d:?\d{2})"


def _epoch() -> Column:
    return expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'")


def seconds_interval(count: ColumnOrName | int) -> Column:
    """Return an interval of `count` seconds."""
    return expr("INTERVAL '1' SECOND") * column(count)


def minutes(count: ColumnOrName | int) -> Column:
    """Return an interval of `count` minutes."""
    return expr("INTERVAL '1' MINUTE") * column(count)


@reusable
def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the exact number of seconds from `start` to `end` as a decimal."""
    return (column(end) - column(start)).cast("decimal(18,6)")


@reusable
def whole_seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of seconds from `start` to `end`, rounded down."""
    return floor(seconds_between(start, end)).cast("long")


@reusable
def epoch_seconds(time: ColumnOrName) -> Column:
    """Return seconds since the Unix epoch, rounded down, with no time zone conversion."""
    return whole_seconds_between(_epoch(), time)


@reusable
def epoch_minutes(time: ColumnOrName) -> Column:
    """Return minutes since the Unix epoch, rounded down, with no time zone conversion."""
    return floor(epoch_seconds(time) / 60)


@reusable
def from_epoch_seconds(count: ColumnOrName) -> Column:
    """Convert epoch seconds to a timestamp; the inverse of `epoch_seconds`."""
    return _epoch() + seconds_interval(count)


def as_instant(utc_time: ColumnOrName) -> Column:
    """Convert a UTC `timestamp_ntz` to a time-zone-aware timestamp, as required for watermarks."""
    return timestamp_seconds(seconds_between(_epoch(), utc_time))


@reusable
def midnight(time: ColumnOrName) -> Column:
    """Truncate a date or timestamp to the start of its day."""
    return column(time).cast("date").cast("timestamp_ntz")


@reusable
def parse_time(text: ColumnOrName, *layouts: str) -> Column:
    """Parse a timestamp from ISO, `2023/1/2 7:30`, `1/2/2023 7:30:00 PM` or `20230102` text, dropping fractional seconds.

    `layouts` lists additional Spark datetime patterns to try. Other formats and invalid dates or times give null.
    """
    text = stripped(text)
    iso = (
        when(text.rlike(_ISO), substring_index(text, ".", 1))
        .when(text.rlike(_YEAR_FIRST), replace(text, lit("/"), lit("-")))
        .when(
            text.rlike(_MONTH_FIRST), regexp_replace(text, _MONTH_FIRST, "$3-$1-$2$4")
        )
        .when(text.rlike(_COMPACT), regexp_replace(text, _COMPACT, "$1-$2-$3"))
    )
    unadjusted_ts = regexp_replace(text, _TWELVE_HOUR, "$3-$1-$2$4").try_cast(
        "timestamp_ntz"
    )
    half_day_offset = text.endswith("PM").cast("int") - text.contains(" 12:").cast(
        "int"
    )
    is_twelve_hour = text.endswith("M") & text.rlike(_TWELVE_HOUR)
    parsed_ts = when(
        is_twelve_hour, unadjusted_ts + minutes(half_day_offset * 720)
    ).otherwise(iso.try_cast("timestamp_ntz"))
    # Only the CSV parser accepts a pattern, ignores the session time zone and does not raise on invalid input.
    fallbacks = (
        from_csv(text, "time timestamp_ntz", {"timestampNTZFormat": fmt, "sep": "\t"})[
            "time"
        ]
        for fmt in layouts
    )
    return coalesce(parsed_ts, *fallbacks)


@reusable
def parse_flight_time(text: ColumnOrName, *layouts: str) -> Column:
    """Parse with `parse_time`, falling back to epoch seconds, milliseconds or nanoseconds, inferred from the length."""
    unix_seconds = regexp_extract(stripped(text), _EPOCH_SECONDS, 1).try_cast("long")
    return coalesce(parse_time(text, *layouts), from_epoch_seconds(unix_seconds))


@reusable
def flight_date(text: ColumnOrName, *layouts: str) -> Column:
    """Return the date part of `parse_flight_time`."""
    return parse_flight_time(text, *layouts).cast("date")


@reusable
def parse_utc(text: ColumnOrName) -> Column:
    """Parse an ISO timestamp with an optional `Z` or offset suffix to UTC. Other text gives null."""
    text = column(text)
    offset_adjusted_ts = _epoch() + expr("INTERVAL '0.000001' SECOND") * unix_micros(
        text.try_cast("timestamp")
    )
    return when(text.rlike(_ISO_INSTANT + "Z?$"), text.try_cast("timestamp_ntz")).when(
        text.rlike(_ISO_INSTANT + r"[+-]\d\d:\d\d$"), offset_adjusted_ts
    )


@reusable
def padded_clock(text: ColumnOrName) -> Column:
    """Zero-pad the first run of digits to `HHMM` without validation: `726.0` gives `0726`, but `7:30` gives `0007`."""
    return evaluate_once(
        regexp_extract(text, "[0-9]+", 0),
        lambda digits: when(digits != "", zero_pad(digits, 4)),
    )


@reusable
def clock_minutes(text: ColumnOrName) -> Column:
    """Parse a time such as `726.0`, `7:26` or `45` to minutes since midnight. `2400` gives 0; out of range gives null."""

    def to_minute_of_day(hhmm: Column) -> Column:
        hour = (hhmm / 100).cast("int")
        minute = hhmm % 100
        return when(
            (hhmm <= 2400) & (minute < 60), (hour * 60 + minute) % MINUTES_PER_DAY
        )

    return evaluate_once(
        replace(regexp_extract(text, _CLOCK, 0), lit(":")).try_cast("int"),
        to_minute_of_day,
    )


@reusable
def clock_gap(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the difference between two minute-of-day values, wrapping around midnight where that is more plausible."""
    return (
        pmod(column(end) - column(start) - EARLIEST_GAP_MINUTES, MINUTES_PER_DAY)
        + EARLIEST_GAP_MINUTES
    )


@reusable
def clock_text(time: ColumnOrName) -> Column:
    """Format the time of day as `HHMM`."""
    return lpad((F.hour(time) * 100 + F.minute(time)).cast("string"), 4, "0")


@reusable
def on_day(day: ColumnOrName, minute_of_day: ColumnOrName) -> Column:
    """Build a timestamp from a date and a minute of the day, ignoring any time component of `day`."""
    return midnight(day) + minutes(minute_of_day)


def combine_date_and_time(day: ColumnOrName, time: ColumnOrName) -> Column:
    """Combine the date of `day` with the time of day of `time`."""
    return midnight(day) + (column(time) - midnight(time))


@reusable
def bucket(time: ColumnOrName, width_seconds: int = BUCKET_SECONDS) -> Column:
    """Round a timestamp to the nearest multiple of `width_seconds` since midnight, which may be the next midnight.

    Fractional seconds are ignored and ties round half to even: 00:07:30 gives 00:00 and 00:22:30 gives 00:30.
    """
    if width_seconds < 1:
        raise ValueError(
            f"The bucket width must be at least one second, not {width_seconds}"
        )
    day_start = midnight(time)
    bucket_index = rint((column(time) - day_start).cast("long") / width_seconds).cast(
        "long"
    )
    return day_start + seconds_interval(bucket_index * width_seconds)


def year_and_month(day: ColumnOrName) -> dict[str, Column]:
    """Return the year and month columns that identify a traffic reporting period."""
    return {"flight_year": year(day), "month_num": month(day)}
