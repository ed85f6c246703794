"""Tests for multiline CSV parsing against Python's csv reader, using synthetic valid and malformed files."""

import csv
import io
import random

import pytest

from skyledger.sources.csv_files import read_csv, read_csv_with_row_position, write_csv
from skyledger.sources.csv_records import read_records
from tests.comparison import get_executed_plan, collect_sorted_rows
from tests.test_sources import EDGE_CASE_STRINGS, MANY_PARTITIONS_CONF


def reference_csv_records(text):
    """The first line, number and text of each record, or None if the text ends inside quotes."""
    lines = io.StringIO(text + "\nlast", newline="\n").readlines()
    records = []
    lines_read = 0
    reader = csv.reader(lines)
    for fields in reader:
        if fields:
            record = (
                "".join(lines[lines_read : reader.line_num])
                .removesuffix("\n")
                .removesuffix("\r")
            )
            records.append((lines_read + 1, len(records) + 1, record))
        lines_read = reader.line_num
    return records[:-1] if records[-1][2] == "last" else None


@pytest.mark.parametrize("block_lines", [1, 7, 10_000])
def test_record_boundaries_match_csv_reader_on_random_input(
    spark, write_file, configure, block_lines
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "1500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(block_lines)
    tokens = ['"', '"', ',"', ",", "a", "ü", " ", "\n", "\n", "\r\n"]
    random_texts = (
        "".join(rng.choices(tokens, k=length)) for length in [*range(40), *[3000] * 8]
    )
    texts = [text for text in random_texts if reference_csv_records(text) is not None]
    paths = [write_file(f"{i}.csv", text, end="") for i, text in enumerate(texts)]
    expected = [
        (file_id, *record)
        for file_id, text in enumerate(texts, 1)
        for record in reference_csv_records(text)
    ]
    assert (
        collect_sorted_rows(read_records(spark, paths, True, block_lines)) == expected
        and len(expected) > 500
    )


def test_large_file_is_split_across_partitions_even_within_a_field(
    spark, write_file, configure
):
    configure(MANY_PARTITIONS_CONF)
    long_field = "\n".join(f'line {i}, ""quoted""' for i in range(500))
    records_df = read_records(
        spark,
        [write_file("long.csv", "id,note", f'1,"{long_field}"', "2,short")],
        True,
        block_lines=50,
    )
    assert collect_sorted_rows(records_df) == [
        (1, 1, 1, "id,note"),
        (1, 2, 2, f'1,"{long_field}"'),
        (1, 502, 3, "2,short"),
    ]
    assert "SinglePartition" not in get_executed_plan(records_df)


def test_unclosed_quote_raises_unless_multiline_is_false(spark, write_file):
    path = write_file("open.csv", "id,note", "1,fine", '2,"never', "3,closed")
    with pytest.raises(ValueError, match="Line 3 of file 1 ends inside quotes"):
        read_records(spark, [path])
    with pytest.raises(
        ValueError, match="File 1 ends inside quotes, in the record from line 3"
    ):
        read_records(spark, [path], multiline=True, block_lines=2)
    assert read_records(spark, [path], multiline=False).count() == 4


def test_part_files_round_trip_with_values_and_order_preserved(
    spark, table, tmp_path, configure
):
    configure(MANY_PARTITIONS_CONF)
    rows = [
        (EDGE_CASE_STRINGS[n % 9], f"{n:03}", EDGE_CASE_STRINGS[n // 9 % 9])
        for n in range(200)
    ]
    write_csv(
        table("`a.b` string, n string, line string", rows).orderBy("n"), str(tmp_path)
    )
    actual_df = read_csv_with_row_position(spark, str(tmp_path), "place", missing=())
    assert collect_sorted_rows(actual_df, "place.row_no", "`a.b`", "n", "line") == [
        (n, *row) for n, row in enumerate(rows, 1)
    ]
    assert max(collect_sorted_rows(actual_df, "place.file_id")) > (1,)


def test_headers_must_match_unless_column_names_are_given(spark, write_file, tmp_path):
    write_file("a.csv", "id,note", '1,"x\ny",surplus', "2")
    write_file("b.csv", "note,id", "NA,3")
    with pytest.raises(ValueError, match="different headers"):
        read_csv(spark, str(tmp_path), multiline=True)
    positional_df = read_csv(spark, str(tmp_path), names=["p", "q"], multiline=True)
    assert collect_sorted_rows(positional_df) == [
        (None, "3"),
        ("1", "x\ny"),
        ("2", None),
    ]
