"""Tests that compare the operators with brute-force implementations on random data with a skewed key."""

import itertools
import math
import random
import statistics

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, equal_null, expr, floor

from skyledger.operators import columns, dedupe, graphs, sequences, timelines
from skyledger.operators.lookup import broadcast_if_small, computed_for_lookup, lookup
from skyledger.operators.ranges import count_in_range
from skyledger.operators.spatial import close_pairs, with_nearest_place
from skyledger.operators.subtotals import with_subtotals
from tests.comparison import get_executed_plan, collect_sorted_rows

SERIES_SCHEMA = "key string, at bigint, value double"


@pytest.fixture
def chance():
    return random.Random(7)


@pytest.fixture
def events(chance):
    """Return events unique on (key, at), within about three weeks of the Unix epoch, with bursts and empty days."""
    event_keys = {
        (
            chance.choice("hhhhab"),
            chance.choice([-21, -1, 0, 1, 7, 8]) * 86400
            + 600 * chance.randint(-30, 30),
        )
        for _ in range(400)
    }
    return [
        (key, at, float(chance.randint(0, 6)))
        for key, at in sorted(event_keys | {("lonely", 5)})
    ]


@pytest.fixture
def moments(events, chance):
    probes = [
        (key, at + chance.choice([-3600, -300, 0, 300, 3600, 3601]))
        for key, at, _ in events
    ]
    return [*probes, *probes[:20], ("unknown", 0)]


def group_by_key(events):
    return [
        list(rows) for _, rows in itertools.groupby(events, key=lambda event: event[0])
    ]


def day():
    return floor(col("at") / 86400)


def test_normalized_column_names_use_preferred_alias_and_are_unique():
    aliases = {"year": ("YR", "YEAR"), "carrier": ("BEST", "CARRIER")}
    names = columns.normalize_column_names(
        ["Year", "yr", "Carrier", "x", "X", "", "id"], aliases, reserved=["id"]
    )
    assert names == ["year_1", "year", "carrier", "x", "x_5", "unnamed", "id_7"]


@pytest.mark.parametrize("partitions", [1, 16])
def test_deduplication_keeps_whole_rows_regardless_of_partitioning(table, partitions):
    rows = [
        ("a", 3, "x"),
        ("a", 1, None),
        ("a", 2, "y"),
        (None, 5, "p"),
        (None, 4, "q"),
    ]
    df = table("`k.1` string, id int, value string", rows).repartition(partitions)
    assert collect_sorted_rows(
        dedupe.keep_first(df, ["k.1"], ["id"], n="count(*)")
    ) == [(None, 4, "q", 2), ("a", 1, None, 3)]
    assert collect_sorted_rows(dedupe.keep_last(df, ["k.1"], ["id"])) == [
        (None, 5, "p"),
        ("a", 3, "x"),
    ]
    assert collect_sorted_rows(
        df.groupBy("`k.1`").agg(dedupe.first_non_null("value", "id"))
    ) == [(None, "q"), ("a", "y")]


def test_top_n_per_key_applies_limit_before_shuffle(spark):
    top_df = dedupe.top_n_per_key(
        spark.range(100).withColumn("key", expr("id > 5")), ["key"], ["id"], 2, "place"
    )
    assert collect_sorted_rows(top_df, "id", "place") == [
        (0, 1),
        (1, 2),
        (6, 1),
        (7, 2),
    ]
    assert "Partial" in get_executed_plan(top_df).split("Exchange")[-1]


def test_lookup_against_aggregate_allows_skew_join_optimization(spark, configure):
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    skewed_df = spark.range(60000).selectExpr(
        "IF(id % 3 = 0, 0, id % 1000) AS key", "md5(string(id)) AS payload"
    )
    counts_df = spark.range(2000).groupBy(expr("id % 1000 AS key")).count()
    assert "skew=true" in get_executed_plan(
        lookup(skewed_df, counts_df, ["key"])
        .groupBy("key", "count")
        .agg(F.max("payload"))
    )


@pytest.mark.parametrize(
    ("prepare", "limit"),
    [
        (broadcast_if_small, "_MAX_BROADCAST_FILE_BYTES"),
        (computed_for_lookup, "_MAX_BROADCAST_ROW_BYTES"),
    ],
)
def test_broadcasts_lookup_table_only_within_size_limit(
    spark, configure, monkeypatch, tmp_path, prepare, limit
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    spark.range(100).write.parquet(str(tmp_path / "a list"))
    lookup_df = spark.read.parquet(str(tmp_path / "a list"))
    assert "BroadcastHashJoin" in get_executed_plan(
        lookup(spark.range(9), prepare(lookup_df), ["id"])
    )
    monkeypatch.setattr(f"skyledger.operators.lookup.{limit}", 100)
    assert "BroadcastHashJoin" not in get_executed_plan(
        lookup(spark.range(9), prepare(lookup_df), ["id"])
    )


def test_running_aggregates_span_block_boundaries(table, events):
    aggregates = {"sums": {"total": col("value")}, "maxima": {"top": col("value")}}
    blocks = [day(), floor(day() / 7)]
    running_df = sequences.with_running_aggregates(
        table(SERIES_SCHEMA, events),
        ["key"],
        ["at"],
        blocks,
        **aggregates,
        own_row=False,
    )
    expected = []
    for rows in group_by_key(events):
        for index, row in enumerate(rows):
            preceding = [value for _, _, value in rows[:index]]
            expected.append(
                (
                    *row,
                    *((sum(preceding), max(preceding)) if preceding else (None, None)),
                )
            )
    assert collect_sorted_rows(running_df) == expected


def test_adjacent_rows_span_block_boundaries(table, events):
    adjacent_df = sequences.with_adjacent_rows(
        table(SERIES_SCHEMA, events), ["key"], "at", day(), ["at"]
    )
    expected = []
    for rows in group_by_key(events):
        times = [None, *(at for _, at, _ in rows), None]
        expected += [
            (rows[0][0], at, prev_at, next_at)
            for prev_at, at, next_at in zip(times, times[1:], times[2:])
        ]
    assert (
        collect_sorted_rows(adjacent_df, "key", "at", "previous.at", "next.at")
        == expected
    )


def test_run_numbers_span_block_boundaries(table, events):
    is_positive = col("value") > 0
    numbered_df = sequences.with_run_numbers(
        table(SERIES_SCHEMA, events),
        ["key"],
        "at",
        day(),
        is_positive,
        equal_null,
        "run",
    )
    expected = [
        (*row, run_number)
        for rows in group_by_key(events)
        for run_number, (_, run) in enumerate(
            itertools.groupby(rows, key=lambda row: row[2] > 0), start=1
        )
        for row in run
    ]
    assert collect_sorted_rows(numbered_df) == expected


@pytest.mark.parametrize(
    ("search", "ahead"),
    [(timelines.latest_events, 0), (timelines.nearest_events, 3600)],
)
def test_as_of_join_matches_events_within_tolerance(
    table, events, moments, search, ahead
):
    probes_df = table("key string, at bigint", [*moments, (None, 0), ("h", None)])
    expected = []
    for key, at in sorted(set(moments)):
        candidates = [
            (abs(time - at), time)
            for event_key, time, _ in events
            if event_key == key and -3600 <= time - at <= ahead
        ]
        expected += [(key, at, min(candidates)[1])] if candidates else []
    assert (
        collect_sorted_rows(
            search(probes_df, table(SERIES_SCHEMA, events), ["key"], 3600),
            "key",
            "at",
            "event.at",
        )
        == expected
    )


def test_trailing_totals(table, events, moments):
    probes_df = table("key string, at bigint", moments)
    totals_df = timelines.trailing_totals(
        probes_df,
        table(SERIES_SCHEMA, events),
        ["key"],
        3600,
        {"events": F.count("value")},
    )
    assert collect_sorted_rows(totals_df) == [
        (
            key,
            at,
            sum(
                event_key == key and at - 3600 < time <= at
                for event_key, time, _ in events
            ),
        )
        for key, at in sorted(set(moments))
    ]


def test_neighbour_medians(table, events):
    expected = []
    for key, at, value in events:
        neighbours = [
            reading
            for event_key, time, reading in events
            if event_key == key and 0 < abs(time - at) <= 1800
        ]
        expected.append(
            (
                key,
                at,
                value,
                len(neighbours),
                statistics.median(neighbours) if neighbours else None,
            )
        )
    assert (
        collect_sorted_rows(
            timelines.with_neighbour_median(
                table(SERIES_SCHEMA, events), ["key"], "value", 1800
            )
        )
        == expected
    )


def test_counts_events_in_overlapping_spans(table, events, moments, chance):
    spans = sorted(
        {(key, at, at + chance.choice([0, 600, 10**6])) for key, at in moments}
    )
    counts_df = timelines.count_events_in_spans(
        table("key string, first bigint, last bigint", spans),
        table(SERIES_SCHEMA, events * 2),
        ["key"],
        col("first"),
        col("last"),
        {"high": col("value") > 3},
    )
    assert collect_sorted_rows(counts_df) == [
        (
            key,
            start,
            end,
            2
            * sum(
                event_key == key and start <= at <= end and value > 3
                for event_key, at, value in events
            ),
        )
        for key, start, end in spans
    ]


@pytest.mark.parametrize("width", [1, 16, 37])
def test_range_counts(table, chance, width):
    def generate_rows(count):
        return [
            (
                chance.choice("hhk"),
                chance.randint(-60, 60),
                chance.choice([None, 1, 2, 3]),
            )
            for _ in range(count)
        ]

    points = generate_rows(500)
    ranges = generate_rows(150)
    ranges_df = table("key string, start bigint, threshold bigint", ranges)
    counts_df = count_in_range(
        ranges_df, table("key string, x bigint, y bigint", points), ["key"], width
    )
    expected = set()
    for key, start, threshold in ranges:
        values_in_range = [
            y
            for point_key, x, y in points
            if point_key == key and start <= x < start + width
        ]
        num_meeting_threshold = sum(
            None not in (y, threshold) and y >= threshold for y in values_in_range
        )
        expected.add(
            (key, start, threshold, len(values_in_range), num_meeting_threshold)
        )
    assert set(collect_sorted_rows(counts_df)) == expected


def test_close_pairs(table, chance):
    points = [
        (point_id, chance.randint(-30, 30), chance.randint(-30, 30))
        for point_id in range(200)
    ]
    pairs_df = close_pairs(table("id int, x int, y int", points), {"x": 2, "y": 3})
    assert collect_sorted_rows(pairs_df, "id", "other.id") == [
        (a, b)
        for a, ax, ay in points
        for b, bx, by in points
        if abs(ax - bx) <= 2 and abs(ay - by) <= 3
    ]


def test_nearest_place_matches_brute_force_worldwide(table, chance):
    def to_unit_vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return (
            math.cos(lat) * math.cos(lon),
            math.cos(lat) * math.sin(lon),
            math.sin(lat),
        )

    def random_lat_lon():
        return chance.uniform(-90, 90), chance.uniform(-180, 180)

    places = [(f"P{index}", *random_lat_lon()) for index in range(40)]
    places.append(("A-twin", *places[0][1:]))
    points = sorted(
        [
            (90.0, 0.0),
            (-90.0, 180.0),
            (0.0, -180.0),
            places[0][1:],
            *(random_lat_lon() for _ in range(300)),
        ]
    )
    point_schema = "lat double, lon double"
    nearest_df = with_nearest_place(
        table(point_schema, points), table(f"code string, {point_schema}", places)
    )
    assert collect_sorted_rows(nearest_df, "lat", "lon", "nearest.code") == [
        (
            *point,
            min(
                (math.dist(to_unit_vector(*point), to_unit_vector(lat, lon)), code)
                for code, lat, lon in places
            )[1],
        )
        for point in points
    ]


def test_nearest_place_breaks_ties_by_code(table):
    equator_places_df = table(
        "code string, lat double, lon double",
        [(f"P{lon:03}", 0.0, lon) for lon in range(1, 180)],
    )
    poles_df = table("lat double, lon double", [(90.0, 170.0), (-90.0, -20.0)])
    assert collect_sorted_rows(
        with_nearest_place(poles_df, equator_places_df), "nearest.code"
    ) == [("P001",), ("P001",)]


@pytest.mark.parametrize(
    "way_out", [[], [(3, 1, 2)]], ids=["a dead end", "no dead end"]
)
def test_page_rank_handles_node_without_incoming_edges(table, way_out):
    edges = [(0, 1, 5), (0, 2, 1), (1, 2, 2), (2, 1, 1), (2, 3, 4), *way_out]
    adjacency = np.zeros((4, 4))
    for source, target, weight in edges:
        adjacency[source, target] = weight
    adjacency[adjacency.sum(axis=1) == 0] = 1
    scores = np.full(4, 0.25)
    for _ in range(6):
        scores = 0.15 / 4 + 0.85 * scores @ (
            adjacency / adjacency.sum(axis=1, keepdims=True)
        )
    actual = collect_sorted_rows(
        graphs.page_rank(table("source int, target int, weight bigint", edges), 0.85, 6)
    )
    assert actual == [
        (node, pytest.approx(scores[node]), out_degree)
        for node, out_degree in enumerate([2, 1, 2, len(way_out)])
    ]


def test_long_chain_forms_single_connected_component(table):
    edges = [("chain", node, node + 1) for node in range(100)] + [
        ("pairs", 0, 1),
        ("pairs", 3, 2),
        ("pairs", 7, 7),
    ]
    membership_df = graphs.connected_components(
        table("key string, source int, target int", edges), ["key"]
    )
    components_df = (
        membership_df.groupBy("key", "component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(components_df) == [
        ("chain", 0, 101),
        ("pairs", 0, 2),
        ("pairs", 2, 2),
    ]


def test_subtotals_of_empty_input_return_zero_grand_total(table):
    assert collect_sorted_rows(
        with_subtotals(table("key string, amount int", []), {"key": ["key"]})
    ) == [("total", None, 0)]
