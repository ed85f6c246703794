"""End-to-end tests of the core jobs, from CSV input to CSV output, on a small synthetic dataset."""

import csv
import json
from datetime import date, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from skyledger.cli import main
from skyledger.operators.columns import MissingColumnsError
from skyledger.plans.flights.enrich import run_enrichment
from skyledger.plans.flights.extracts import FLIGHT_SCHEMA
from skyledger.plans.segments.merge import MergeOptions, run_merge
from skyledger.plans.weather.attach import run_weather_enrichment
from skyledger.plans.weather.hub_chain import run_hub_pipeline
from skyledger.plans.weather.reports import run_bucketing
from tests.comparison import collect_sorted_rows, read_output_lines


@pytest.fixture
def files(write_file, tmp_path):
    return SimpleNamespace(
        aircraft=write_file(
            "aircraft.csv",
            "Code,Description",
            "614,Boeing 737-800",
            "698,Airbus A319",
            "7,Test Prop",
            "699,Airbus A321",
            "721,airbus  a321",
            "698,Airbus A319-100",
        ),
        segments=[
            write_file(
                "z_first.csv",
                "UNIQUE_CARRIER,ORIGIN,DEST,YEAR,MONTH,AIRCRAFT_TYPE",
                "AA,DFW,LAX,2023,1,699",
                "AA,DFW,LAX,2023,1,614",
                "aa,JFK,MIA,2023,1,7",
                "DL,JFK,LAX,2023,1,614",
                "AA,DFW,SEA,2023,1,614",
                "AA,ORD,PHX,2023,1,999",
            ),
            write_file(
                "a_second.csv",
                "YEAR,MONTH,ORIGIN,DEST,Carrier,AIRCRAFT_TYPE,SEATS",
                "2023,1,DFW,LAX,AA,698,128",
                "2024,1,LAX,JFK,AA,698,128",
            ),
        ],
        flights=write_file(
            "flights.csv",
            "FL_DATE,MKT_UNIQUE_CARRIER,OP_CARRIER_FL_NUM,ORIGIN,DEST,CRS_DEP_TIME,DEP_",
            "TIME,WHEELS_OFF,CRS_ARR_TIME,ARR_TIME,WHEELS_ON,CANCELLED,DIVERTED "
            "2023/1/1,AA,1,DFW,LAX,730,726.0,741.0,900,853.0,845.0,0.0,0.0",
            "2023/1/1,AA,2,JFK,MIA,2150,2153.0,2210.0,55,45.0,38.0,0.0,0.0",
            "2023/1/1,AA,3,ORD,PHX,1200,,,1500,,,1.0,0.0",
            "2023/1/1,AA,4,DFW,SEA,2355,2400.0,12.0,220,215.0,208.0,0.0,0.0",
        ),
        weather=write_file(
            "weather.csv",
            "station,valid,temp,wind",
            "dfw,2023-01-01 07:35,,8",
            "DFW,2023-01-01 07:25,41,12",
            "LAX,2023-01-01 08:53,55,4",
            "JFK,2023-01-01 21:51,38,15",
            "MIA,2023-01-01 00:45,70,6",
            "MIA,2023-01-02 00:45,72,9",
            "DFW,2022-12-31 23:53,35,3",
            "ORD,not a time,20,20",
        ),
        output=str(tmp_path / "output"),
    )


def read_output_columns(output_dir, *columns):
    part_files = sorted(Path(output_dir).glob("part-*"))
    records = (
        record
        for part in part_files
        for record in csv.DictReader(part.read_text().splitlines(keepends=True))
    )
    return [tuple(record[column] for column in columns) for record in records]


def test_sequential_jobs_match_hub_pipeline(command, files, tmp_path):
    summary_dir, enriched_dir, with_weather_dir = (
        tmp_path / name for name in ("summary", "enriched", "attached")
    )
    original_bytes = Path(files.flights).read_bytes()

    options = {
        "carrier": "AA",
        "dedupe_on": "YEAR,MONTH,ORIGIN,DEST,UNIQUE_CARRIER",
        "aircraft_list": files.aircraft,
    }
    command(
        "merge-segments",
        "--minimal",
        "--airports",
        inputs=files.segments,
        output=summary_dir,
        **options,
    )
    assert read_output_lines(summary_dir) == [
        "unique_carrier,origin,dest,flight_year,month_num,description",
        "AA,DFW,LAX,2023,1,Airbus A321",
        "aa,JFK,MIA,2023,1,Test Prop",
        "AA,ORD,PHX,2023,1,",
        "AA,LAX,JFK,2024,1,Airbus A319-100",
    ]

    inputs = {"flights": files.flights, "aircraft_list": files.aircraft}
    assert command(
        "enrich-flights", summary=summary_dir, output=enriched_dir, **inputs
    ) == {"rows_written": 4}
    assert read_output_columns(
        enriched_dir,
        "op_carrier_fl_num",
        "dep_time",
        "arr_time",
        "aircraft_type",
        "description",
    ) == [
        ("1", "0726", "0853", "721", "Airbus A321"),
        ("2", "2153", "0045", "007", "Test Prop"),
        ("3", "", "", "", ""),
        ("4", "2400", "0215", "", ""),
    ]
    assert Path(files.flights).read_bytes() == original_bytes

    metrics = command(
        "attach-weather",
        flights=enriched_dir,
        weather=files.weather,
        output=with_weather_dir,
    )
    assert metrics == {
        "weather_buckets": 6,
        "weather_rows_dropped": 1,
        "rows_written": 4,
    }
    assert read_output_columns(
        with_weather_dir,
        "dep_round",
        "arr_round",
        "dep_temp",
        "arr_temp",
        "dep_wind",
        "arr_wind",
    ) == [
        ("2023-01-01 07:30:00", "2023-01-01 09:00:00", "41", "55", "8", "4"),
        ("2023-01-01 22:00:00", "2023-01-01 00:45:00", "", "70", "", "6"),
        ("", "", "", "", "", ""),
        ("2023-01-01 00:00:00", "2023-01-01 02:15:00", "35", "", "3", ""),
    ]

    for _ in range(2):
        metrics = command(
            "hub-chain",
            segments=files.segments,
            weather=files.weather,
            output=files.output,
            **inputs,
        )
        assert metrics == {
            "summary_rows": 4,
            "weather_buckets": 6,
            "weather_rows_dropped": 1,
            "hub_flights": 3,
        }
        assert (
            read_output_lines(files.output) == read_output_lines(with_weather_dir)[:-1]
        )


def test_default_merge_keeps_all_rows_and_unions_columns(spark, files):
    run_merge(spark, files.segments, files.output)
    lines = read_output_lines(files.output)
    assert (
        lines[0]
        == "file_id,row_no,unique_carrier,origin,dest,flight_year,month_num,aircraft_type,seats"
    )
    assert (len(lines), lines[1], lines[-1]) == (
        9,
        "1,1,AA,DFW,LAX,2023,1,699,",
        "2,2,AA,LAX,JFK,2024,1,698,128",
    )


@pytest.mark.parametrize(
    ("options", "rows"),
    [(MergeOptions(carrier="dl"), 1), (MergeOptions(airports=["jfk", "LAX"]), 2)],
)
def test_merge_filters_are_independent(spark, files, options, rows):
    assert run_merge(spark, files.segments, files.output, options).figures == {
        "rows_written": rows
    }


def test_failed_merge_preserves_existing_output(spark, files, write_file):
    existing_output = write_file("output/part-0.csv", "old")
    no_month_path = write_file(
        "no_month.csv", "CARRIER,ORIGIN,DEST,YEAR", "AA,DFW,LAX,2023"
    )
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run_merge(spark, [*files.segments, "absent.csv"], files.output)
    with pytest.raises(FileNotFoundError, match="absent.csv"):
        run_merge(spark, files.segments, files.output, aircraft_list="absent.csv")
    with pytest.raises(MissingColumnsError, match="month_num"):
        run_merge(
            spark,
            [*files.segments, no_month_path],
            files.output,
            MergeOptions(minimal=True),
        )
    with pytest.raises(MissingColumnsError, match="tail_number"):
        run_merge(
            spark, files.segments, files.output, MergeOptions(dedupe_on=["TAIL_NUMBER"])
        )
    with pytest.raises(ValueError, match="would replace the input"):
        run_merge(spark, [existing_output], files.output)
    assert read_output_lines(files.output) == ["old"]


def test_enrichment_requires_summary_but_not_aircraft_columns(spark, files, write_file):
    with pytest.raises(FileNotFoundError):
        run_enrichment(spark, [files.flights], "absent.csv", files.output)
    keys_only_path = write_file("bare.csv", "ORIGIN,DEST,YEAR,MONTH", "DFW,LAX,2023,1")
    codes_only_path = write_file("codes.csv", "Code", "614")
    result = run_enrichment(
        spark,
        [files.flights],
        keys_only_path,
        files.output,
        codes_only_path,
        hubs=["dfw", "lax"],
    )
    assert collect_sorted_rows(
        result.table, "op_carrier_fl_num", "aircraft_type", "description"
    ) == [(1, None, None)]


def test_enrichment_uses_first_summary_row_and_preserves_its_aircraft_code(
    spark, files, write_file
):
    summary_path = write_file(
        "summary.csv",
        "ORIGIN,DEST,YEAR,MONTH,AIRCRAFT_TYPE,DESCRIPTION",
        "DFW,LAX,2023.0,01,T-9,Test Prop",
        "DFW,LAX,2023,1,614,Boeing 737-800",
        "JFK,MIA,2023,1, ,test  PROP",
    )
    aircraft_path = write_file("unnamed.csv", "id,name", "7,Test Prop")
    enriched_df = run_enrichment(
        spark, [files.flights], summary_path, files.output, aircraft_path
    ).table
    assert collect_sorted_rows(enriched_df, "op_carrier_fl_num", "aircraft_type") == [
        (1, "T-9"),
        (2, "007"),
        (3, None),
        (4, None),
    ]


def test_weather_enrichment_preserves_extra_columns_and_falls_back_to_first_of_month(
    spark, files, write_file
):
    flights_path = write_file(
        "own.csv",
        "FL_DATE,ORIGIN,DEST,DEP_TIME,YEAR,MONTH,gate.no",
        "??, dfw,LAX,740,2023,3,007",
    )
    weather_path = write_file(
        "hourly.csv", "Station,Valid,sky.cover", "DFW,2023/3/1 8:20,OVC"
    )
    run_weather_enrichment(
        spark, flights_path, weather_path, files.output, bucket_seconds=3600
    )
    columns = (
        "origin",
        "gate.no",
        "dep_round",
        "arr_round",
        "dep_sky.cover",
        "arr_sky.cover",
    )
    assert read_output_columns(files.output, *columns) == [
        ("DFW", "007", "2023-03-01 08:00:00", "", "OVC", "")
    ]


def test_weather_enrichment_accepts_custom_time_formats_and_preserves_order_headers_and_newlines(
    command, files, write_file
):
    numbers = [str(number * 37 % 101) for number in range(101)]
    rows = (f'01.03.2023,DFW,LAX,740,2023,3,{number},"a\nb"' for number in numbers)
    inputs = {
        "flights": write_file(
            "own.csv", "Fl_Date,ORIGIN,DEST,DEP_TIME,YEAR,MONTH,No.,Note", *rows
        ),
        "weather": write_file(
            "zoned.csv",
            "station,valid,code",
            "DFW,2023-03-01T07:45:00Z,12D",
            "DFW,noon,1",
        ),
        "output": files.output,
    }
    assert (
        command("attach-weather", "--multiline", **inputs)["weather_rows_dropped"] == 2
    )
    format_args = ["--time-layout=yyyy-MM-dd'T'HH:mm:ss'Z'", "--time-layout=dd.MM.yyyy"]
    metrics = command(
        "attach-weather",
        "--multiline",
        "--ordered",
        "--keep-headers",
        *format_args,
        **inputs,
    )
    assert metrics == {
        "weather_buckets": 1,
        "weather_rows_dropped": 1,
        "rows_written": 101,
    }
    assert read_output_lines(files.output)[0].startswith(
        "Fl_Date,ORIGIN,DEST,DEP_TIME,YEAR,MONTH,No.,Note,FL_DATE_TS,"
    )
    actual = read_output_columns(files.output, "No.", "Note", "FL_DATE_TS", "DEP_code")
    assert actual == [
        (number, "a\nb", "2023-03-01 00:00:00", "12D") for number in numbers
    ]


def test_keep_headers_uppercases_added_names_and_preserves_source_case_in_every_part_file(
    spark, files, write_file, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "2000",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    numbers = [f"{number * 37 % 401:04}" for number in range(401)]
    flights_path = write_file(
        "own.csv",
        "no,Origin,dest,FL_DATE,ARR_TIME",
        *(f"{n}, dfw,LAX,2023/3/1,740" for n in numbers),
    )
    weather_path = write_file(
        "feed.csv", "TempF,Station,valid,sky.Cover", "41.5,LAX,2023-03-01 07:45,OVC"
    )
    run_weather_enrichment(
        spark, flights_path, weather_path, files.output, ordered=True, keep_headers=True
    )
    header, *_ = lines = read_output_lines(files.output)
    assert header.split(",") == [
        *(
            "no",
            "Origin",
            "dest",
            "FL_DATE",
            "ARR_TIME",
            "FL_DATE_TS",
            "YEAR",
            "MONTH",
            "DEP_ROUND",
            "ARR_ROUND",
        ),
        *("DEP_TempF", "ARR_TempF", "DEP_sky.Cover", "ARR_sky.Cover"),
    ]
    row = "DFW,LAX,2023/3/1,740,2023-03-01 00:00:00,2023,3,,2023-03-01 07:45:00,,41.5,,OVC"
    assert lines.count(header) > 1 and [line for line in lines if line != header] == [
        f"{n},{row}" for n in numbers
    ]


def test_merge_rejects_quoted_newline_unless_multiline(
    spark, command, files, write_file
):
    header = "CARRIER,NOTE,ORIGIN,DEST,YEAR,MONTH"
    record = 'AA,"a\nb",JFK,LAX,2023,1'
    multiline_path = write_file(
        "noted.csv", header, record, "DL,c,JFK,LAX,2023,1", end="\r\n"
    )
    with pytest.raises(ValueError, match="Line 2 of file 1 ends inside quotes"):
        run_merge(spark, [multiline_path], files.output)
    command(
        "merge-segments",
        "--multiline",
        "--keep-headers",
        inputs=multiline_path,
        carrier="AA",
        output=files.output,
    )
    assert read_output_lines(files.output) == [header, *record.split("\n")]


def test_enrichment_with_malformed_header_rejects_quoted_newline_unless_multiline(
    spark, files, write_file
):
    multiline_path = write_file(
        "noted.csv", Path(files.flights).read_text().replace(",AA,", ',"A\n\n""A""",')
    )
    summary_path = write_file(
        "summary.csv",
        "ORIGIN,DEST,YEAR,MONTH,DESCRIPTION",
        'JFK,MIA,2023,1,"Test\nProp"',
    )
    with pytest.raises(ValueError, match="ends inside quotes"):
        run_enrichment(spark, [multiline_path], summary_path, files.output)
    enriched_df = run_enrichment(
        spark, [multiline_path], summary_path, files.output, multiline=True
    ).table
    assert collect_sorted_rows(
        enriched_df, "row_no", "op_carrier_fl_num", "mkt_unique_carrier", "description"
    ) == [
        (number, number, 'A\n\n"A"', "Test\nProp" if number == 2 else None)
        for number in (1, 2, 3, 4)
    ]


def test_merge_and_enrichment_optionally_preserve_headers_and_order(
    command, files, tmp_path
):
    command(
        "merge-segments",
        "--keep-headers",
        inputs=files.segments,
        output=tmp_path / "summary",
    )
    assert (
        read_output_lines(tmp_path / "summary")[0]
        == "UNIQUE_CARRIER,ORIGIN,DEST,YEAR,MONTH,AIRCRAFT_TYPE,SEATS"
    )
    inputs = {"flights": [files.flights] * 2, "summary": tmp_path / "summary"}
    command(
        "enrich-flights", "--keep-headers", "--ordered", **inputs, output=files.output
    )
    assert read_output_lines(files.output)[0].startswith("FL_DATE,")
    assert read_output_columns(files.output, "OP_CARRIER_FL_NUM", "YEAR") == [
        (number, "2023") for number in "12341234"
    ]


def test_weather_enrichment_rejects_missing_station_column_and_name_collisions(
    spark, files, write_file
):
    flights_path = write_file("own.csv", "FL_DATE,ORIGIN,DEST,DEP_TIME")
    with pytest.raises(MissingColumnsError, match="station"):
        run_weather_enrichment(
            spark, flights_path, write_file("nowhere.csv", "valid,temp"), files.output
        )
    with pytest.raises(ValueError, match="dep_time"):
        run_weather_enrichment(
            spark,
            flights_path,
            write_file("clash.csv", "station,valid,time"),
            files.output,
        )
    assert not Path(files.output).exists()


def test_hub_pipeline_accepts_custom_carrier_and_validates_inputs_before_writing(
    spark, files, write_file
):
    inputs = (files.segments, files.aircraft, [files.flights])
    metrics = run_hub_pipeline(
        spark, *inputs, files.weather, files.output, "DL", ["JFK", "LAX", "DFW"], 86400
    ).figures
    assert metrics == {
        "summary_rows": 1,
        "weather_buckets": 3,
        "weather_rows_dropped": 0,
        "hub_flights": 1,
    }
    before = read_output_lines(files.output)
    with pytest.raises(MissingColumnsError, match="valid"):
        run_hub_pipeline(
            spark, *inputs, write_file("timeless.csv", "station,temp"), files.output
        )
    assert read_output_lines(files.output) == before


def test_hub_pipeline_accepts_typed_parquet_inputs(spark, table, files, tmp_path):
    def write_parquet(name, schema, row):
        table(schema, [row]).write.parquet(str(tmp_path / name))
        return str(tmp_path / name)

    segment_schema = "carrier string, origin string, dest string, year int, month int, aircraft_type int"
    segments_path = write_parquet(
        "s.parquet", segment_schema, ("AA", "DFW", "LAX", 2023, 1, 7)
    )
    numeric_time_schema = FLIGHT_SCHEMA.replace("_time string", "_time double")
    flights_path = write_parquet(
        "f.parquet",
        numeric_time_schema,
        (date(2023, 1, 1), "AA", 1, "DFW", "LAX", 730.0, 726.0),
    )
    report = ("DFW", datetime(2023, 1, 1, 7, 31), 41)
    weather_path = write_parquet(
        "w.parquet", "station string, valid timestamp_ntz, temp int", report
    )
    result = run_hub_pipeline(
        spark,
        [segments_path],
        files.aircraft,
        [flights_path],
        weather_path,
        files.output,
    )
    assert collect_sorted_rows(
        result.table, "dep_time", "aircraft_type", "dep_temp"
    ) == [("0726", "007", 41)]


def test_bucketing_counts_dropped_rows(spark, files):
    assert run_bucketing(spark, files.weather, files.output).figures == {
        "buckets": 6,
        "dropped": 1,
    }


def test_json_conversion_keeps_all_keys_and_quarantines_malformed_files(
    command, files, write_file, tmp_path
):
    write_file(
        "json/1.json",
        json.dumps([{"z": 1, "a.b": {"x": [1, 2]}}, {"Z": "NA", "z": None}], indent=2),
    )
    write_file(
        "json/2.json", json.dumps([{"late": "one\ntwo", "z": 12345678901234567890}])
    )
    write_file("json/cut.json", '[{"z": 1}, {"z"')
    write_file("json/empty.json")
    assert command("convert-json", source=tmp_path / "json", output=files.output) == {
        "rows_written": 3,
        "malformed": 2,
    }
    assert read_output_lines(files.output)[0] == "z,a.b,z_3,late"
    assert sorted(read_output_columns(files.output, "z", "a.b", "z_3", "late")) == [
        ("", "", "NA", ""),
        ("1", '{"x":[1,2]}', "", ""),
        ("12345678901234567890", "", "", "one\ntwo"),
    ]
    rejected = sorted(
        Path(file).name
        for file, in read_output_columns(f"{files.output}-rejects", "file")
    )
    assert rejected == ["cut.json", "empty.json"]


def test_json_conversion_without_valid_input_preserves_existing_output(
    command, files, write_file
):
    write_file("output/part-0.csv", "old")
    with pytest.raises(SystemExit):
        command(
            "convert-json",
            source=write_file("lines.json", '{"a": 1}', '{"a": 2}'),
            output=files.output,
        )
    assert read_output_lines(files.output) == ["old"]


def test_cli_runs_listed_job(command, lake, files, capsys):
    main(["list"])
    assert "positions_on_routes" in capsys.readouterr().out
    metrics = command(
        "run", "positions_on_routes", lake=lake, format="json", output=files.output
    )
    assert metrics["rows_written"] == len(read_output_lines(files.output)) > 0


def test_cli_reports_missing_input_without_traceback(command, files, capsys):
    with pytest.raises(SystemExit) as exc_info:
        command(
            "attach-weather",
            flights="absent.csv",
            weather=files.weather,
            output=files.output,
        )
    assert (
        exc_info.value.code == 1
        and "No such input: absent.csv" in capsys.readouterr().err
    )
