"""Build a small data lake of edge-case values that still conform to the table schemas.

Starts from the smallest test lake and injects synthetic edge cases: invalid dates, unusual whitespace, malformed JSON,
NaN, skewed keys that cover a third of a table, spatial hotspots, and sparse IDs.
"""

import json
import random
from collections.abc import Sequence
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

NAN, INF = float("nan"), float("inf")
BASE_TIME = datetime(2024, 1, 1)

EDGE_CASE_CODES = [
    "",
    " ",
    "NA",
    "null",
    "dfw",
    "\tORD\u00a0",
    "\u3000lax",
    "ñor",
    'a,"b"',
    "two\r\nlines",
    "back\\slash",
    None,
]
EDGE_CASE_TIMESTAMPS = [
    *(
        "2023-12-31 23:52:30",
        "2024-01-01T00:07:30.9",
        "2024-01-01 00:22:30",
        "2024/1/1 0:05",
        "20240101",
    ),
    *(
        "12/31/2023 12:00:00 AM",
        "12/31/2023 12:30:00 PM",
        "1/1/2024 11:59:59 PM",
        "1/1/2024 13:00:00 PM",
    ),
    *(
        "2024-03-10 02:30",
        "2023-11-05 01:30",
        "1969-12-31 23:59:59",
        "2023-02-29",
        "2024-01-01 24:00",
        "0000-01-01",
    ),
    *(
        "1704067200",
        "999999999000",
        "1704067200123456789",
        "17040672001",
        "2024-1-1",
        "2024",
        "\u2003 2024-01-01\n",
    ),
    *("", "NaN", None),
]
EDGE_CASE_CLOCK_TIMES = [
    "2400",
    "2401",
    "0",
    "5",
    "75",
    "7:5",
    "7:30 PM",
    "12345",
    "0230",
    "0130",
    "9 at 10:15",
    "1.#IND",
    "",
    None,
]
EDGE_CASE_NUMBERS = [
    "01",
    "2023.0",
    "2024.",
    "13",
    "0",
    "-1",
    "1e3",
    " 7 ",
    "1234567890",
    "99999.00",
    "NA",
    "",
    None,
]
EDGE_CASE_AIRCRAFT_CODES = [
    "7",
    "007",
    "A-61",
    "614.0",
    "1234",
    "unk",
    "NA",
    " ",
    "",
    None,
]
EDGE_CASE_MEASUREMENTS = [NAN, INF, -INF, -0.0, 0.5, 180.0, None]

SAMPLE_RECORD = {
    "track_id": "made-up",
    "timestamp": "2024-01-01T00:00:00Z",
    "flight": "",
    "lat": 1e-7,
    "origin": " NA ",
}
SAMPLE_RECORDS = [
    SAMPLE_RECORD,
    {**SAMPLE_RECORD, "alt": 1},
    {},
    {"track_id": "ünï ✈", "timestamp": "2024-01-01T00:00:00.25Z"},
]
VALID_RESPONSE_BODY = json.dumps({"data": SAMPLE_RECORDS})
EDGE_CASE_RESPONSE_BODIES = [
    VALID_RESPONSE_BODY,
    VALID_RESPONSE_BODY + "}",
    VALID_RESPONSE_BODY + " x",
    VALID_RESPONSE_BODY[:-1],
    VALID_RESPONSE_BODY + VALID_RESPONSE_BODY,
    f" {VALID_RESPONSE_BODY}\n",
    VALID_RESPONSE_BODY.replace('"', "'"),
    f"[{VALID_RESPONSE_BODY}]",
]
EDGE_CASE_RESPONSE_BODIES += [
    '{"data": {}}',
    '{"data": [1, null, {"track_id": "t", "lat": "north"}]}',
    "null",
    "",
    None,
]
RECORDS_WITH_EXTRA_FIELDS = [
    {**SAMPLE_RECORD, "note": note, "receiver": {"sites": [1, 2], "kind": 'a "b"'}}
    for note in EDGE_CASE_CODES
]
EDGE_CASE_FILE_CONTENTS = [
    json.dumps(RECORDS_WITH_EXTRA_FIELDS, indent=2),
    json.dumps(SAMPLE_RECORDS) + "]",
    json.dumps([SAMPLE_RECORD, None]),
    "[1]",
    "{}",
    "[]",
    "",
]


class _FixtureTable:
    def __init__(self, source: Path, name: str, rng: random.Random):
        table = pq.read_table(source / f"{name}.parquet")
        self.name = name
        self.schema = table.schema
        self.rows = table.to_pylist()
        self._chance = rng

    def some(self, fraction: float) -> list[dict]:
        return self._chance.sample(self.rows, round(len(self.rows) * fraction))

    def spoil(self, columns: str, values: Sequence, fraction: float = 0.04) -> None:
        for column in columns.split():
            for index, row in enumerate(self.some(fraction)):
                row[column] = values[index % len(values)]

    def spread_ids(self) -> None:
        """Reassign IDs with random gaps so they range from negative to very large, preserving their order."""
        id_column = self.schema.names[0]
        current_id = -100_000
        for row in sorted(self.rows, key=lambda row: row[id_column]):
            current_id += self._chance.choices(
                [1, 2**14, 2**30, 2**46], [90, 6, 3, 1]
            )[0]
            row[id_column] = current_id

    def add_file(self, file_id: int, *lines: str) -> None:
        self.rows += [
            {"file_id": file_id, "line_no": 3 * index, "line": line}
            for index, line in enumerate(lines)
        ]

    def write(self, target: Path) -> None:
        self._chance.shuffle(self.rows)
        pq.write_table(
            pa.Table.from_pylist(self.rows, self.schema),
            target / f"{self.name}.parquet",
        )


def _corrupt_flights(
    flights: _FixtureTable, lines: _FixtureTable, rng: random.Random
) -> None:
    for row in flights.some(1 / 3):
        row.update(origin="DFW", mkt_unique_carrier="AA")
    for row in flights.some(0.1):
        row.update(
            origin="DFW",
            fl_date="2023-12-31",
            crs_dep_time="2355",
            dep_time=rng.choice(["2355", "0001"]),
        )
    for row in flights.some(0.03):
        row.update(
            fl_date=rng.choice(["2024-03-10", "2023-11-05"]),
            crs_dep_time=rng.choice(["130", "230"]),
        )
    flights.spoil("fl_date", EDGE_CASE_TIMESTAMPS, 0.08)
    flights.spoil("mkt_unique_carrier origin dest", EDGE_CASE_CODES)
    flights.spoil(
        "crs_dep_time dep_time wheels_off crs_arr_time arr_time wheels_on",
        EDGE_CASE_CLOCK_TIMES,
    )
    flights.spoil("op_carrier_fl_num", [None, 0, -1])
    flights.spoil("cancelled diverted", [NAN, 1.0, 2.0, None])

    record = "2024/1/1,AA,7,DFW,LAX,730,726.0,741.0,900,853.0,845.0,0.0,0.0"
    lines.add_file(
        101,
        "",
        record,
        " ",
        "",
        ",,",
        '"1/1/2024","A,A","7.0","d""fw"," LAX ","NA"',
        "# 1,2",
    )
    lines.add_file(
        102, "FL_DATE,DEP_", "", record, "FL_DATE,DEP_", f"TIME,DIVERTED {record}"
    )
    lines.add_file(103, "FL_DATE,DEP_", f"TIME,DIVERTED\t{record}")
    lines.add_file(104, "FL_DATE,DIVERTED 2024-01-01,AA", f"{record},surplus")
    lines.add_file(105, "FL_DATE,DEP_")


def _corrupt_segments(
    segments: _FixtureTable, lines: _FixtureTable, aircraft: _FixtureTable
) -> None:
    for row in segments.some(1 / 3):
        row.update(segments.rows[0], segment_id=row["segment_id"])
    airport_chain = ["MIA", *(f"C{hop:02}" for hop in range(12))]
    for row, origin, dest in zip(segments.some(0.1), airport_chain, airport_chain[1:]):
        row.update(
            unique_carrier="ZZ",
            origin=origin,
            dest=dest,
            flight_year="2023",
            passengers="5",
        )
    segments.spoil("unique_carrier origin dest service_class", EDGE_CASE_CODES, 0.02)
    segments.spoil(
        "flight_year month_num departures_performed seats passengers distance",
        EDGE_CASE_NUMBERS,
        0.02,
    )
    segments.spoil("aircraft_type", EDGE_CASE_AIRCRAFT_CODES, 0.1)
    aircraft.spoil("code", [*EDGE_CASE_AIRCRAFT_CODES, "0"], 0.1)
    aircraft.spoil("description", [*EDGE_CASE_CODES, "Big  jet", "BIG\tJET"], 0.3)

    colliding_header = (
        "year,Flight_Year,ORIGIN,origin,DEST,a.b,,CARRIER,month,Description,row_no"
    )
    lines.add_file(101, colliding_header, "", "1,2,DFW,4,LAX,6,7,aa,9,x")
    lines.add_file(102, "", "AA,DFW")
    ragged_lines = ['AA,"DFW",LAX', " ", 'AA,ORD,PHX,"NA",01,,surplus']
    lines.add_file(103, "CARRIER,ORIGIN,DEST,YEAR,MONTH,AIRCRAFT_GROUP", *ragged_lines)
    lines.add_file(104, "SEATS")


def _corrupt_weather(weather: _FixtureTable, rng: random.Random) -> None:
    for row in weather.some(1 / 3):
        observed_at = BASE_TIME + timedelta(seconds=30 * rng.randint(-500, 500))
        row.update(
            station="DFW",
            valid=str(observed_at),
            visibility_mi=rng.choice([1.0, 2.0, 2.5, 3.0]),
        )
    weather.spoil("station", EDGE_CASE_CODES)
    weather.spoil("valid", EDGE_CASE_TIMESTAMPS, 0.06)
    weather.spoil(
        "temp_f dew_f wind_kt gust_kt visibility_mi ceiling_ft precip_in",
        EDGE_CASE_MEASUREMENTS,
    )
    weather.spoil("wx_codes", [*EDGE_CASE_CODES, "ts", "VCTS"])
    malformed_metar = "AUTO\xa0A29921 A3001 VV002\tBKN010CB OVC020X FEW030 RMK"
    weather.spoil(
        "metar", [*EDGE_CASE_CODES, "RMK AUTO", malformed_metar, "xAUTO A2992"]
    )


def _corrupt_positions(
    positions: _FixtureTable, airports: _FixtureTable, rng: random.Random
) -> None:
    for row in positions.some(1 / 3):
        ts = BASE_TIME + timedelta(
            minutes=5 * rng.randint(-600, 600),
            microseconds=rng.choice([0, 0, 1, 500_000]),
        )
        row.update(track_id="stuck", registration="N1", ts=ts)
    hotspots = [
        (0.0, 0.0),
        (0.0, 0.0),
        (0.3, 0.1),
        (10.0, 179.9),
        (10.2, -179.85),
        (89.9, 5.0),
        (89.8, -170.0),
    ]
    for row in positions.some(0.15):
        lat, lon = rng.choice(hotspots)
        ts = BASE_TIME + timedelta(seconds=rng.choice([-30.5, -30, 0, 0, 0, 30]))
        alt = rng.choice([10000, 12000])
        row.update(
            track_id=f"crowd-{rng.randrange(300)}", ts=ts, lat=lat, lon=lon, alt=alt
        )
    positions.spoil(
        "track_id flight registration aircraft_model operating_as painted_as origin dest",
        EDGE_CASE_CODES,
        0.02,
    )
    positions.spoil("lat lon", [NAN, INF, 90.0, -180.0, 200.0, None], 0.02)
    positions.spoil("alt speed vspeed", [None, 0, -300, 300], 0.02)
    positions.spoil("ts eta", [None, datetime(2023, 3, 12, 2, 30)], 0.01)
    airports.spoil(
        "time_zone", ["Mars/Olympus", "", "Asia/Kolkata", "Europe/London", None], 0.2
    )
    airports.spoil("lat lon", [NAN, 200.0, 0.0, None], 0.1)


def _corrupt_collection_tables(
    runs: _FixtureTable,
    routes: _FixtureTable,
    responses: _FixtureTable,
    files: _FixtureTable,
) -> None:
    run_overrides = [
        {"step_seconds": -5},
        {"batch_size": 0},
        {"batch_size": 1, "step_seconds": None, "dedupe": None},
        {
            "batch_size": 1000,
            "step_seconds": 1,
            "start_ts": runs.rows[0]["start_ts"] + timedelta(microseconds=1),
        },
    ]
    runs.rows += [
        {**runs.rows[0], "run_id": 100 + index, **overrides}
        for index, overrides in enumerate(run_overrides)
    ]
    routes.spoil("route", ["DFW", "DFW-", "A-B-C", " dfw - lax", ""], 0.1)
    for row in responses.some(0.2):
        row.update(
            {
                key: responses.rows[0][key]
                for key in ("run_id", "batch_no", "snapshot_epoch")
            }
        )
    responses.spoil("body", EDGE_CASE_RESPONSE_BODIES, 0.5)
    responses.spoil("status", [429, None], 0.1)
    files.rows += [
        {"file_id": 100 + index, "content": content}
        for index, content in enumerate(EDGE_CASE_FILE_CONTENTS)
    ]


def build_edge_case_lake(source: Path, target: Path, seed: int = 0) -> None:
    rng = random.Random(seed)
    all_tables = []

    def load_tables(names: str) -> list[_FixtureTable]:
        loaded = [_FixtureTable(source, name, rng) for name in names.split()]
        all_tables.extend(loaded)
        return loaded

    _corrupt_flights(*load_tables("flights flight_lines"), rng)
    _corrupt_segments(*load_tables("segments segment_lines aircraft_types"))
    _corrupt_weather(*load_tables("weather"), rng)
    _corrupt_positions(*load_tables("positions airports"), rng)
    _corrupt_collection_tables(
        *load_tables("collection_runs routes responses position_files")
    )
    for table in all_tables:
        if table.name in (
            "flights",
            "segments",
            "weather",
            "positions",
            "routes",
            "responses",
        ):
            table.spread_ids()
        table.write(target)
