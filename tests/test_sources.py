"""Tests for file I/O, scratch space and stored tables. Malformed inputs and failures are synthetic."""

import json
import random
from datetime import date, datetime
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql import functions as F

from skyledger.plans.segments.files import read_segment_files
from skyledger.runtime import scratch
from skyledger.runtime.files import working_folder
from skyledger.sources import archive, csv_files, json_arrays, json_files
from skyledger.sources.lines import read_lines
from skyledger.sources.stored import InsertOnlyTable, MergeTable, VersionedTable
from skyledger.sources.tables import read_ordered, read_table
from tests.comparison import get_executed_plan, collect_sorted_rows, read_output_lines

EDGE_CASE_STRINGS = [
    "",
    " padded ",
    "NA",
    'a,"b"',
    "back\\slash\\",
    "one\ntwo\r\nthree\r",
    "über ✈ 北",
    "#",
    None,
]
MANY_PARTITIONS_CONF = {
    "spark.sql.files.maxPartitionBytes": "1000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.mark.parametrize("store", [csv_files.stored_as_csv, json_files.stored_as_json])
def test_round_trip_preserves_values_and_types(table, tmp_path, store):
    dst_gap_ts = datetime(2023, 3, 12, 2, 30, 0, 250)
    rows = [
        (row_id, text, 1e-7 / 3, date(2023, 1, 2), dst_gap_ts)
        for row_id, text in enumerate(EDGE_CASE_STRINGS)
    ]
    df = table(
        "id bigint, `a.b` string, number double, day date, time timestamp_ntz", rows
    )
    stored_df, count = store(df, str(tmp_path / "out"))
    assert (collect_sorted_rows(stored_df), count, stored_df.dtypes) == (
        rows,
        len(rows),
        df.dtypes,
    )


def test_write_csv_emits_header_empty_nulls_and_nested_values_as_json(spark, tmp_path):
    df = spark.sql(
        "SELECT string(NULL) a, TIMESTAMP_NTZ '2023-01-01 07:30' b, named_struct('x', array(1, 2)) c"
    )
    csv_files.write_csv(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        "a,b,c",
        ',2023-01-01 07:30:00,"{""x"":[1,2]}"',
    ]


def test_write_json_keeps_null_fields_and_does_not_escape_unicode(table, tmp_path):
    df = table(
        "note string, alt int, ts timestamp_ntz", [("北 ✈", None, datetime(2024, 1, 1))]
    )
    json_files.write_json(df, str(tmp_path / "out"))
    assert read_output_lines(tmp_path / "out") == [
        '{"note":"北 ✈","alt":null,"ts":"2024-01-01T00:00:00Z"}'
    ]


def test_external_csv_is_read_as_strings_with_na_tokens_as_null(spark, write_file):
    path = write_file(
        "in.csv", "code,name", "007,N/A", '"<NA>","a ""b"", c"', end="\r\n"
    )
    assert collect_sorted_rows(csv_files.read_csv(spark, path)) == [
        (None, 'a "b", c'),
        ("007", None),
    ]


@pytest.mark.parametrize("beside", ["_SUCCESS", "_other"])
def test_quoted_newline_requires_multiline_option(spark, write_file, tmp_path, beside):
    write_file(
        "in/a.csv", "id,note,size", '1,"a ""b"",\nc",5', '2,6" pipe,"x"', end="\r\n"
    )
    write_file(f"in/{beside}")
    with pytest.raises(ValueError, match="a.csv ends inside quotes"):
        csv_files.read_csv(spark, str(tmp_path / "in"))
    rows = collect_sorted_rows(
        csv_files.read_csv(spark, str(tmp_path / "in"), multiline=True)
    )
    assert rows == [("1", 'a "b",\nc', "5"), ("2", '6" pipe', "x")]
    assert collect_sorted_rows(
        csv_files.read_csv(spark, write_file("inches.csv", "id,note", '2,6" pipe'))
    ) == [("2", '6" pipe')]


def test_round_trip_without_success_markers(table, tmp_path, configure, spark):
    spark.conf.set("mapreduce.fileoutputcommitter.marksuccessfuljobs", "true")
    configure({"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"})
    stored_df, _ = csv_files.stored_as_csv(
        table("n int, note string", [(1, "a\nb")]), str(tmp_path / "out")
    )
    assert (
        collect_sorted_rows(stored_df) == [(1, "a\nb")]
        and not (tmp_path / "out/_SUCCESS").exists()
    )


def test_type_inference_is_lossless(spark, write_file):
    lines = [
        "code,id,huge,mixed,amount,blank",
        "12D,9007199254740993,1,0.5,1e3,",
        f"3f,-1,{10**19},{2**53 + 1},-.5,",
    ]
    raw_df = csv_files.read_csv(spark, write_file("in.csv", *lines))
    types = csv_files.infer_types(raw_df, raw_df.columns)
    assert list(types.values()) == [
        "string",
        "bigint",
        "string",
        "string",
        "double",
        "string",
    ]
    assert collect_sorted_rows(csv_files.cast_columns(raw_df, types))[0] == (
        "12D",
        2**53 + 1,
        "1",
        "0.5",
        1000.0,
        None,
    )


def test_readers_order_files_by_name_and_part_files_numerically(
    spark, write_file, tmp_path
):
    names = [
        "2023-01-01-first.csv",
        "2023-01-02.csv",
        "a b.csv",
        "a!.csv",
        "part-99999-x.csv",
        "part-100000-x.csv",
    ]
    for name in names:
        write_file(name, "name", name)
    assert [
        row.name
        for row in read_ordered(spark, str(tmp_path), "place")
        .orderBy("place")
        .collect()
    ] == names
    assert collect_sorted_rows(
        read_lines(spark, [str(tmp_path)]).filter("line_no = 2"), "file_id", "line"
    ) == [*enumerate(names, 1)]


def test_read_table_does_not_shuffle(spark, lake):
    assert "Exchange" not in get_executed_plan(
        read_table(spark, lake.replace("sf0.01", "sf0.1"), "position_files")
    )


def test_py4j_call_count_does_not_grow_with_file_count(spark, write_file, tmp_path):
    client = spark.sparkContext._gateway._gateway_client
    call_counts = []
    for num_files in (4, 2000):
        for i in range(num_files):
            lines = ("SEATS,YEAR", f"{i},1") if i % 2 else ("year,seats", f"1,{i}")
            write_file(f"{num_files}/{i:04}.csv", *lines)
        with mock.patch.object(
            client, "send_command", wraps=client.send_command
        ) as send_spy:
            files = read_segment_files(spark, [str(tmp_path / str(num_files))])
        call_counts.append(
            sum(call.args[0].startswith("c\n") for call in send_spy.call_args_list)
        )
        assert collect_sorted_rows(files.rows, "file_id", "seats") == [
            (i + 1, str(i)) for i in range(num_files)
        ]
    assert len(files.layouts) == 2 and call_counts[1] <= call_counts[0]


def test_large_json_array_is_read_in_chunks_and_validated_per_file(
    spark, write_file, tmp_path, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    rng = random.Random(1)
    notes = (
        "".join(rng.choices(['"', "\\", "},{", "]", "[", "ü", " "], k=9))
        for _ in range(150)
    )
    records = [
        {"n": n, "note": note, "inner": [{"a": {}}, {"b": [n]}]}
        for n, note in enumerate(notes)
    ]
    payload = json.dumps(records, ensure_ascii=False)
    valid = {
        "plain": payload,
        "indented": json.dumps(records, indent=1),
        "marked": "\ufeff" + payload,
    }
    malformed = {
        "cut": payload[:-1],
        "comma": payload[:-1] + ",]",
        "brace": payload + "}",
        "twice": f"{payload},{payload}",
    }
    malformed |= {
        "gap": payload.replace(', {"n": 70', ',, {"n": 70'),
        "number": payload.replace('{"n": 70', '7, {"n": 70'),
    }
    for name, content in (valid | malformed | {"none": "[]"}).items():
        write_file(name, content, end="")

    result = json_files.read_json_records(spark, str(tmp_path), block_bytes=60)
    actual_df = result.records.selectExpr(
        "substring_index(source_file, '/', -1)", "source_record", "record.note"
    )
    assert collect_sorted_rows(actual_df) == [
        (name, row["n"] + 1, row["note"]) for name in sorted(valid) for row in records
    ]
    assert [
        Path(file).name for (file,) in collect_sorted_rows(result.rejected, "file")
    ] == sorted(malformed)
    chunks_df = json_arrays.split_json_arrays(
        spark, str(tmp_path / "plain"), block_bytes=300
    ).parts
    assert chunks_df.selectExpr("max(length(text))").first()[0] < 500


def test_source_order_is_preserved_across_splits(spark, write_file, configure):
    configure(MANY_PARTITIONS_CONF)
    numbers = [str(number) for number in range(2000)]
    ordered_df = read_ordered(spark, write_file("in.csv", "n", *numbers), "place")
    assert [
        row["n"] for row in ordered_df.repartition(3).orderBy("place").collect()
    ] == numbers


def test_lines_are_numbered_across_splits(spark, write_file, configure):
    configure(MANY_PARTITIONS_CONF)
    lines = ["" if number % 7 == 0 else f"line {number}" for number in range(900)]
    path = write_file("a folder/100% ü.csv", *lines)
    expected = [
        (line_no, sum(map(bool, lines[:line_no])), line)
        for line_no, line in enumerate(lines, start=1)
        if line
    ]
    assert collect_sorted_rows(read_lines(spark, [path, path])) == [
        (file_id, *row) for file_id in (1, 2) for row in expected
    ]


def test_directory_path_expands_to_files_sorted_by_name(spark, write_file, tmp_path):
    first_path, *_ = (
        write_file(name, name)
        for name in ("z.csv", "years/2024.csv", "years/2023.csv", "years/_note")
    )
    lines_df = read_lines(spark, [first_path, str(tmp_path / "years")])
    assert collect_sorted_rows(lines_df, "file_id", "line") == [
        (1, "z.csv"),
        (2, "years/2023.csv"),
        (3, "years/2024.csv"),
    ]


def test_read_csv_rejects_partially_written_output(spark, write_file, tmp_path):
    write_file("out/part-0.csv", "a", "1")
    write_file("out/_temporary/part-1.csv", "a", "2")
    with pytest.raises(OSError, match="still being written"):
        csv_files.read_csv(spark, str(tmp_path / "out"))


def test_large_archived_file_is_restored_as_multiple_part_files(
    spark, table, configure
):
    configure(MANY_PARTITIONS_CONF)
    rows = [
        (-3, 1, "alone"),
        *((8, line_no, f"line {line_no}") for line_no in range(1, 500)),
    ]
    files = archive.restore_line_files(
        table("file_id bigint, line_no bigint, line string", rows[::-1])
    )
    assert len(list(Path(files[8].removeprefix("file:")).glob("part-*"))) > 1
    assert (
        collect_sorted_rows(read_lines(spark, files), "file_id", "line_no", "line")
        == rows
    )


def test_restore_whole_files_preserves_file_ids(spark, table):
    contents_df = table(
        "file_id bigint, content string",
        [(7 * n, json.dumps([{"id": 7 * n}])) for n in range(30)],
    )
    files = archive.restore_whole_files(contents_df)
    records_df = files.with_file_id(
        json_files.read_json_records(spark, files.folder).records, "source_file"
    )
    assert collect_sorted_rows(
        records_df.selectExpr("file_id", "int(record['id'])")
    ) == [(7 * n, 7 * n) for n in range(30)]


def test_write_csv_overwrites_only_previous_outputs(spark, write_file, tmp_path):
    unrelated_file = write_file("documents/notes.txt", "keep me")
    for path in (unrelated_file, str(tmp_path / "documents")):
        with pytest.raises(FileExistsError):
            csv_files.write_csv(spark.range(1), path)
    assert Path(unrelated_file).read_text() == "keep me\n"
    for num_rows in (3, 1):
        csv_files.write_csv(
            spark.range(num_rows, numPartitions=1), str(tmp_path / "out")
        )
    assert read_output_lines(tmp_path / "out") == ["id", "0"]


def make_cluster_session(checkpoint_dir):
    session = mock.Mock()
    session.conf.get.return_value = checkpoint_dir
    session.sparkContext.master = "yarn"
    session.sparkContext.getCheckpointDir.return_value = None
    return session


def test_cluster_requires_shared_checkpoint_dir():
    assert scratch.make_scratch_path(
        make_cluster_session("hdfs:///shared/"), "x"
    ).startswith("hdfs:///shared/x-")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        scratch.get_checkpoint_dir(make_cluster_session(None))


def test_working_folder_removes_only_the_directory_it_created(spark, tmp_path):
    (tmp_path / "work").mkdir()
    with working_folder(spark, str(tmp_path), "work") as work_dir:
        assert Path(work_dir).is_dir()
    assert list(tmp_path.iterdir()) == [tmp_path / "work"]


def test_insert_only_table_skips_existing_keys(spark, table, tmp_path):
    schema = "key int, value string, part int"
    target_table = InsertOnlyTable(spark, str(tmp_path), schema, ("part",))
    batches = {
        "007": [(1, "first", 1), (None, "first", None)],
        "7": [(1, "late", 1), (None, "late", None), (2, "new", 1)],
    }
    for batch_id in ("007", "7", "7", "007"):
        target_table.insert_new(batch_id, table(schema, batches[batch_id]), ["key"])
    assert collect_sorted_rows(target_table.read(), "key", "value") == [
        (None, "first"),
        (1, "first"),
        (2, "new"),
    ]


def test_versioned_table_appends_until_partition_reaches_compaction_threshold(
    spark, table, tmp_path
):
    def get_max_per_key(versions_df):
        return versions_df.groupBy("key", "part").agg(F.max("value").alias("value"))

    schema = "key int, value int, part int"
    target_table = VersionedTable(
        spark, str(tmp_path), schema, ("part",), get_max_per_key, compact_after=3
    )
    row_counts = []
    target_table.add("other", table(schema, [(2, 0, None)]))
    for value in (1, 3, 3, 2):
        target_table.add(f"value-{value}", table(schema, [(1, value, 7)]))
        row_counts.append(target_table.read(["7"]).count())
    assert row_counts == [1, 2, 1, 2] and collect_sorted_rows(
        target_table.read_current(), "key", "value"
    ) == [(1, 3), (2, 0)]


class TestMergeTable:
    SCHEMA = "amount bigint, part int"

    @staticmethod
    def add_up(df):
        return df.groupBy("part").agg(F.sum("amount").alias("amount"))

    @pytest.fixture
    def stored(self, spark, table, tmp_path):
        target_table = MergeTable(spark, str(tmp_path), self.SCHEMA, ("part",))
        target_table.load("start", table(self.SCHEMA, [(10, 1), (20, 2)]))
        return target_table

    def test_merge_is_idempotent_and_rewrites_only_affected_partitions(
        self, stored, table, tmp_path
    ):
        unaffected_files = set((tmp_path / "part=2").iterdir())
        for _ in range(2):
            assert stored.merge("more", table(self.SCHEMA, [(1, 1)]), self.add_up) == [
                "1"
            ]
        assert collect_sorted_rows(stored.read()) == [(11, 1), (20, 2)]
        assert set((tmp_path / "part=2").iterdir()) == unaffected_files

    def test_merge_recovers_from_failure_between_partitions(self, stored, table):
        original_replace = MergeTable.replace_partitions

        def fail_after_first_partition(self, df):
            original_replace(self, df.filter("part = 1"))
            raise ConnectionError

        changes_df = table(self.SCHEMA, [(1, 1), (2, 2)])
        with mock.patch.object(
            MergeTable, "replace_partitions", fail_after_first_partition
        ), pytest.raises(ConnectionError):
            stored.merge("stopped", changes_df, self.add_up)
        stored.merge("next", table(self.SCHEMA, [(100, 2)]), self.add_up)
        stored.merge("stopped", changes_df, self.add_up)
        assert collect_sorted_rows(stored.read()) == [(11, 1), (122, 2)]
