"""Tests for column-level parsing and normalization functions, using synthetic valid and malformed values."""

import itertools
import re
from datetime import datetime, timedelta

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_and, col, lit

from skyledger.functions import text, times
from skyledger.functions.documents import parse_csv_fields, parse_strict_json
from skyledger.functions.geo import distance_nm


@pytest.fixture(params=["true", "false"], ids=["ansi", "lenient"])
def check(request, table, configure):
    """Return a helper asserting that a column function maps inputs to expected values, with ANSI mode on and off."""
    configure({"spark.sql.ansi.enabled": request.param})

    def assert_outputs(function, cases, data_type="string"):
        input_df = table(
            f"value {data_type}", [(value,) for value in cases]
        ).repartition(1)
        assert dict(input_df.select("value", function("value")).collect()) == cases

    return assert_outputs


def test_codes_are_trimmed_and_uppercased(check):
    check(
        text.cleaned,
        {
            "dfw": "DFW",
            "\t ord\xa0": "ORD",
            "a b": "A B",
            " \u3000": None,
            "": None,
            None: None,
        },
    )


def test_aircraft_codes_are_zero_padded_without_truncation(check):
    check(
        text.aircraft_code,
        {
            "7": "007",
            "A-61": "061",
            "614.0": "6140",
            "1234": "1234",
            "abc": "000",
            None: "000",
        },
    )


def test_description_key_normalizes_case_and_whitespace(check):
    check(
        text.description_key,
        {"airbus  a321": "AIRBUS A321", "\xa0a\t\nb ": "A B", " ": "", None: ""},
    )


def test_parses_whole_numbers(check):
    check(
        text.whole_number,
        {"2023": 2023, "2023.00": 2023, " 01 ": 1, "999999999": 999999999},
    )
    check(
        text.whole_number,
        dict.fromkeys(["x", "-1", "1.5", "1.", "1e3", "1,204", "1234567890", "", None]),
    )


def test_blanks_are_filled(check):
    check(
        lambda value: text.fill_blank(value, lit("x")),
        {" a ": " a ", "\t": "x", "": "x", None: "x"},
    )


def test_clock_times_are_zero_padded_without_validation(check):
    cases = {
        "726.0": "0726",
        "5": "0005",
        "2400": "2400",
        "7:30": "0007",
        "12345": "12345",
        "abc": None,
        None: None,
    }
    check(times.padded_clock, cases)


def test_parses_clock_times_to_minutes_since_midnight(check):
    check(
        times.clock_minutes,
        dict.fromkeys(["0730", "730", "7:30", "0730.0", "07:30:59", "7:30 PM"], 450),
    )
    check(
        times.clock_minutes,
        {"5": 5, "45.0": 45, "7:5": 7, "12345": 754, "2400": 0, "0000": 0},
    )
    check(times.clock_minutes, dict.fromkeys(["2401", "0760", "75", "abc", "", None]))


def test_clock_minutes_matches_reference_on_generated_strings(check):
    def reference_minutes(value):
        matches = re.findall(r"\d\d?:?\d\d", value) + re.findall(r"\d+", value)
        hour, minute = (
            divmod(int(matches[0].replace(":", "")), 100) if matches else (99, 99)
        )
        return (
            (hour * 60 + minute) % 1440
            if minute < 60 and (hour, minute) <= (24, 0)
            else None
        )

    time_strings = [
        "".join(characters) for characters in itertools.product("027:.", repeat=5)
    ]
    check(
        times.clock_minutes, {value: reference_minutes(value) for value in time_strings}
    )


def test_parses_all_supported_date_formats(check):
    date_strings = [
        "2023-01-02",
        "2023/1/2",
        " 1/2/2023 ",
        "1/2/2023 12:00:00 AM",
        "20230102",
        "2023/01/02 0:00",
    ]
    epoch_strings = ["1672617600", "1672617600999", "1672617600999999999"]
    check(
        times.parse_flight_time,
        dict.fromkeys(date_strings + epoch_strings, datetime(2023, 1, 2)),
    )
    check(times.parse_time, dict.fromkeys(epoch_strings))


def test_parses_time_of_day(check):
    cases = {
        "1/2/2023 12:30:05 PM": datetime(2023, 1, 2, 12, 30, 5),
        "1/2/2023 1:30:05 PM": datetime(2023, 1, 2, 13, 30, 5),
        "2023-01-02T07:30:59.999": datetime(2023, 1, 2, 7, 30, 59),
        # This time falls in the DST gap of the session time zone.
        "2023/3/12 2:30": datetime(2023, 3, 12, 2, 30),
    }
    check(times.parse_time, cases)


def test_invalid_dates_parse_to_null(check):
    invalid_dates = [
        "2023/2/30",
        "2023-01-02 24:00",
        "1/2/2023 0:30:00 AM",
        "0000-01-01",
        "1/2/23",
        "2023",
        "junk",
        None,
    ]
    check(times.parse_flight_time, dict.fromkeys(invalid_dates))


def test_parses_custom_time_formats(check):
    cases = {
        "1/2/23": datetime(2023, 1, 2),
        "2023/3/12 2:30:15": datetime(2023, 3, 12, 2, 30, 15),
        "junk": None,
    }
    check(
        lambda value: times.parse_flight_time(value, "M/d/yy", "yyyy/M/d H:mm:ss"),
        cases,
    )


def test_parses_timestamps_to_utc(check):
    equivalent_timestamps = [
        "2023-03-12T02:30:00Z",
        "2023-03-12T04:30:00+02:00",
        "2023-03-12 02:30:00",
    ]
    check(
        times.parse_utc,
        {
            **dict.fromkeys(equivalent_timestamps, datetime(2023, 3, 12, 2, 30)),
            "2023": None,
            "soon": None,
        },
    )


def test_buckets_round_ties_to_even(check):
    midnight = datetime(2023, 12, 31)
    minute_to_bucket = {
        472: 465,
        473: 480,
        7.5: 0,
        7.515: 0,
        7.52: 15,
        22.5: 30,
        37.5: 30,
        1432.5: 1440,
    }
    cases = {
        midnight + timedelta(minutes=minute): midnight + timedelta(minutes=bucket)
        for minute, bucket in minute_to_bucket.items()
    }
    check(times.bucket, {**cases, None: None}, "timestamp_ntz")


def test_bucketing_rounds_to_nearest_and_is_idempotent(spark):
    timestamps_df = spark.range(-86400, 86400).select(
        times.from_epoch_seconds("id").alias("time")
    )
    bucketed_df = timestamps_df.withColumn("bucket", times.bucket("time"))
    max_shift_seconds = F.max(F.abs(times.seconds_between("time", "bucket")))
    assert tuple(
        bucketed_df.agg(
            max_shift_seconds, bool_and(times.bucket("bucket") == col("bucket"))
        ).first()
    ) == (450, True)


def test_clock_gap_wraps_around_midnight(check):
    check(
        lambda end: times.clock_gap(lit(1430), end),
        {10: 20, 1425: -5, 1250: -180, 1249: 1259, None: None},
        "int",
    )


def test_strict_json_returns_null_for_malformed_documents(check):
    malformed = [
        '{"a":1',
        '{"a":1}}',
        '{"a":1} x',
        '{"a":1},{"a":1}',
        "{'a':1}",
        '[{"a":1}]',
        "",
        None,
    ]
    check(
        lambda value: parse_strict_json(value, "struct<a:int>")["a"],
        {' {"a":1,"b":[]}\n': 1, **dict.fromkeys(malformed)},
    )


def test_parses_csv_fields(check):
    cases = {
        " a,007,NA": [" a", "007", None],
        '"x, ""y""","NA",\\n': ['x, "y"', None, "\\n"],
        '"a"': ["a", None, None],
    }
    check(lambda line: parse_csv_fields(line, 3), cases)


def test_computes_great_circle_distance(table):
    points_df = table(
        "a double, b double, c double, d double",
        [(0, 179.5, 0, -179.5), (8, 1, -8, -179), (0, 0, None, 0)],
    )
    distances = [row[0] for row in points_df.select(distance_nm(*"abcd")).collect()]
    assert distances == [
        pytest.approx(60.04, abs=0.01),
        pytest.approx(10807.28, abs=0.01),
        None,
    ]
