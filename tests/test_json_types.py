"""Tests for JSON schema inference and the rejection of malformed files. All test files are synthetic."""

import json
from datetime import datetime
from pathlib import Path

import pytest

from skyledger.catalog import QUERIES
from skyledger.plans.positions.sql import CONVERT_POSITION_FILES
from skyledger.sources.json_arrays import split_json_arrays
from skyledger.sources.json_types import read_json_table, serialize_nested_columns
from tests.comparison import (
    assert_same_rows,
    collect_sorted_rows,
    run_sql,
    read_output_lines,
)

EARLY = datetime(2023, 3, 12, 2, 30)
LATE = datetime(2024, 1, 1, 13, 59, 57)

# JSON key -> (raw JSON values in two records, expected inferred type, expected column values).
FIELD_CASES = {
    "whole": ("12", str(2**63 - 1), "bigint", 12, 2**63 - 1),
    "quoted": ('"12"', '"007"', "string", "12", "007"),
    "point": ("1", "2.0", "double", 1.0, 2.0),
    "exponent": ("1e2", "-3", "double", 100.0, -3.0),
    "huge": (str(2**63), "0", "double", float(2**63), 0.0),
    "flag": ("true", "null", "boolean", True, None),
    "mixed": ("false", "1", "string", "false", "1"),
    "half nested": ("[1]", '"[1]"', "string", "[1]", "[1]"),
    "a.b": (
        '{"z": 1, "z": 2, "Z": {}, "a": [null]}',
        "[]",
        "nested",
        '{"Z":{},"a":[null],"z":2}',
        "[]",
    ),
    "sparse": ("null", "{}", "nested", None, "{}"),
    "void": ("null", "null", "empty", None, None),
    "timestamp": (
        '"2024-01-01T13:59:57Z"',
        '"2023-03-12T02:30:00Z"',
        "timestamp",
        LATE,
        EARLY,
    ),
    "eta": ('"2024-01-01T13:59:57Z"', "null", "string", "2024-01-01T13:59:57Z", None),
}
JSON_OBJECTS = [
    *(
        "{"
        + ", ".join(f'"{key}": {case[n]}' for key, case in FIELD_CASES.items())
        + "}"
        for n in (0, 1)
    ),
    "{}",
]
SPARK_TYPES = {"nested": "variant", "empty": "string", "timestamp": "timestamp_ntz"}


def test_load_json_infers_narrowest_type_for_each_key(
    spark, command, write_file, tmp_path
):
    write_file("in/1.json", f"[{JSON_OBJECTS[0]}]")
    write_file("in/2.json", f"[{JSON_OBJECTS[1]}, {JSON_OBJECTS[2]}]")
    write_file("in/3.json", '[{"whole": "no", "unseen": 1}, 5]')
    metrics = command("load-json", source=tmp_path / "in", output=tmp_path / "out")
    assert metrics == {"rows_written": 3, "fields": len(FIELD_CASES), "malformed": 1}

    records_df = spark.read.parquet(str(tmp_path / "out/records"))
    assert records_df.dtypes[2:] == [
        (key, SPARK_TYPES.get(case[2], case[2])) for key, case in FIELD_CASES.items()
    ]
    columns = list(zip(*collect_sorted_rows(serialize_nested_columns(records_df))))[2:]
    assert columns == [(*case[3:], None) for case in FIELD_CASES.values()]

    profile = {
        field: stats
        for field, *stats in collect_sorted_rows(
            spark.read.parquet(str(tmp_path / "out/profile"))
        )
    }
    assert {field: stats[0] for field, stats in profile.items()} == {
        key: case[2] for key, case in FIELD_CASES.items()
    }
    assert profile["exponent"] == ["double", 2, 0, 1, -3.0, 100.0, None, None]
    assert profile["mixed"] == ["string", 2, 0, 1, None, None, None, None]
    assert profile["void"] == ["empty", 0, 2, 1, None, None, None, None]
    assert profile["timestamp"] == ["timestamp", 2, 0, 1, None, None, EARLY, LATE]
    assert '3.json,"malformed, or not made of objects"' in "".join(
        read_output_lines(tmp_path / "out/rejects")
    )


def test_json_lines_handles_duplicate_keys_name_collisions_and_invalid_timestamp(
    spark, write_file
):
    first_line = '{"n": 1, "n": "again", "N": true, "": 2, "source_file": 3, "at": "2024-01-01T13:59:57Z"}'
    path = write_file(
        "lines.json", first_line, '{"timestamp": "2023-02-29T00:00:00Z"}', "{cut"
    )
    records_df, profile_df, rejected_df = read_json_table(
        spark, path, lines=True, time_keys=["at", "timestamp"]
    )
    assert records_df.dtypes[2:] == [
        *(
            ("n", "bigint"),
            ("timestamp", "string"),
            ("n_3", "boolean"),
            ("unnamed", "bigint"),
        ),
        *(("source_file_5", "bigint"), ("at", "timestamp_ntz")),
    ]
    assert (
        set(collect_sorted_rows(profile_df, "filled", "nulls", "absent")) == {(1, 0, 1)}
        and rejected_df.count() == 1
    )


def test_empty_array_yields_no_records_or_fields(spark, write_file):
    records_df, profile_df, rejected_df = read_json_table(
        spark, write_file("none.json", "[]")
    )
    assert records_df.collect() == profile_df.collect() == rejected_df.collect() == []


def test_archive_scan_infers_known_position_types(spark, lake):
    scanned_df = QUERIES["scan_json_records"](spark, lake)
    projection = "file_id AS source_file, record_no AS source_record, ts AS timestamp, alt::BIGINT AS alt"
    expected = run_sql(
        f"SELECT {projection}, eta, lat, receiver FROM ({CONVERT_POSITION_FILES})", lake
    )
    assert_same_rows(scanned_df.select(*expected.column_names), expected)


LARGE_VALID_JSON = json.dumps([{"n": n, "note": "a, b"} for n in range(2000)])
LARGE_MALFORMED_CASES = {
    "wrapped": (f'{{"data": {LARGE_VALID_JSON}}}', "not an array"),
    "one quote": (LARGE_VALID_JSON.replace('"n": 3,', 'n": 3,'), "unbalanced quotes"),
    "two quotes": (
        LARGE_VALID_JSON.replace('"n": 3,', 'n": 3,').replace(
            '"n": 1990,', 'n": 1990,'
        ),
        "unbalanced quotes",
    ),
    "one brace": (
        LARGE_VALID_JSON.replace('}, {"n": 3,', ', {"n": 3,'),
        "unbalanced brackets",
    ),
    "cut": (LARGE_VALID_JSON[:-1], "unbalanced brackets"),
    "followed": (f'[{{}}] {{"data": {LARGE_VALID_JSON}}}\n', "text after the array"),
    "empty": ("", "empty, or without any record of a readable length"),
}


@pytest.fixture
def in_many_splits(configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "30000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )


def test_rejects_large_malformed_files_without_reassembling_them(
    spark, write_file, tmp_path, in_many_splits
):
    for name, (content, _) in {
        **LARGE_MALFORMED_CASES,
        "sound": (LARGE_VALID_JSON, None),
    }.items():
        write_file(name, content, end="")
    chunks_df, rejected_df = split_json_arrays(spark, str(tmp_path), block_bytes=500)
    reasons = {
        Path(file).name.replace("%20", " "): reason
        for file, reason in collect_sorted_rows(rejected_df)
    }
    assert reasons == {
        name: reason for name, (_, reason) in LARGE_MALFORMED_CASES.items()
    }
    texts = [text for _, _, text in collect_sorted_rows(chunks_df)]
    assert max(map(len, texts)) < 600 and [
        record for text in texts for record in json.loads(text)
    ] == json.loads(LARGE_VALID_JSON)


def test_rejects_files_exceeding_max_record_bytes(
    spark, write_file, tmp_path, in_many_splits
):
    contents = {
        "nested": f"[{LARGE_VALID_JSON}]",
        "numbers": str(list(range(9000))),
        "essay": f'[{{}}, {{"a": "{"x" * 9000}"}}]',
    }
    for name, content in contents.items():
        write_file(name, content)
    chunks_df, rejected_df = split_json_arrays(
        spark, str(tmp_path), block_bytes=500, max_record_bytes=3000
    )
    assert chunks_df.isEmpty() and [
        Path(file).name for file, _ in collect_sorted_rows(rejected_df)
    ] == sorted(contents)
