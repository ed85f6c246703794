"""Fuzz tests that compare the text readers and writers with the Python standard library on edge-case input."""

import csv
import io
import json
import random
import re
from datetime import datetime

import pytest

from skyledger.functions.documents import parse_csv_fields
from skyledger.functions.text import MISSING_TOKENS, cleaned
from skyledger.functions.times import parse_time
from skyledger.plans.collection.answers import answer_records, is_finished
from skyledger.sources.csv_files import stored_as_csv
from skyledger.sources.json_files import parse_json_array, stored_as_json
from tests.comparison import collect_sorted_rows

NUM_CASES = 3000
DOCUMENT = {
    "data": [{"track_id": 'a"\\', "lat": -1.5e-3, "alt": 10}, {"x": [True, None, {}]}],
    "more": "é",
}


@pytest.fixture
def chance():
    return random.Random(11)


def random_string(rng, alphabet):
    return "".join(rng.choices(alphabet, k=rng.randint(0, 5)))


def corrupt_text(rng, text, alphabet):
    for _ in range(rng.randint(0, 2)):
        index = rng.randint(0, len(text))
        text = (
            text[:index]
            + rng.choice(["", *alphabet])
            + text[index + rng.randint(0, 1) :]
        )
    return text


def try_parse_json(text):
    try:
        return json.loads(text)
    except ValueError:
        return None


def find_mismatches(table, texts, expression, reference_fn, column_name="text"):
    df = table(
        f"{column_name} string, status int", [(text, 200) for text in texts]
    ).repartition(1)
    return [
        (text, actual)
        for text, actual in df.select(column_name, expression).collect()
        if actual != reference_fn(text)
    ]


@pytest.mark.parametrize("store", [stored_as_csv, stored_as_json])
def test_round_trip_preserves_arbitrary_text(table, tmp_path, chance, store):
    alphabet = 'a ,"\\\n\r\t#\0\ufeff\u2028✈'
    rows = [
        (random_string(chance, alphabet), row_id, random_string(chance, alphabet))
        for row_id in range(NUM_CASES)
    ]
    stored_df, _ = store(
        table("first string, id int, last string", rows), str(tmp_path / "out")
    )
    assert set(rows) ^ set(collect_sorted_rows(stored_df)) == set()


def test_parses_well_formed_csv_lines(table, chance):
    def generate_line():
        buffer = io.StringIO()
        writer = csv.writer(
            buffer,
            lineterminator="",
            quoting=chance.choice([csv.QUOTE_ALL, csv.QUOTE_MINIMAL]),
        )
        writer.writerow(random_string(chance, 'NA ,"\\\t#\0é') for _ in range(3))
        return buffer.getvalue()

    def parse_with_stdlib(text):
        return [
            None if field in MISSING_TOKENS else field
            for field in next(csv.reader([text]))
        ]

    assert (
        find_mismatches(
            table,
            [generate_line() for _ in range(NUM_CASES)],
            parse_csv_fields("text", 3),
            parse_with_stdlib,
        )
        == []
    )


def test_trims_and_uppercases_codes(table, chance):
    codes = [
        random_string(chance, "aßé \t\xa0\x85\u2003\u3000\u200b北")
        for _ in range(NUM_CASES)
    ]
    assert (
        find_mismatches(
            table, codes, cleaned("text"), lambda text: text.strip().upper() or None
        )
        == []
    )


def test_handles_corrupted_api_responses(table, chance):
    def count_records(text):
        document = try_parse_json(text)
        return (
            len(document["data"])
            if isinstance(document, dict) and isinstance(document.get("data"), list)
            else None
        )

    bodies = [
        corrupt_text(chance, json.dumps(DOCUMENT), '{}[],:"\\0e \n')
        for _ in range(NUM_CASES)
    ]
    parsed_df = table(
        "body string, status int", [(body, 200) for body in bodies]
    ).select("body", answer_records())
    assert [
        body
        for body, records in parsed_df.collect()
        if (None if records is None else len(records)) != count_records(body)
    ] == []
    assert (
        find_mismatches(
            table,
            bodies,
            is_finished(),
            lambda text: isinstance(try_parse_json(text), dict),
            "body",
        )
        == []
    )


def test_handles_corrupted_json_files(table, chance):
    def is_array_of_objects(text):
        document = try_parse_json(text)
        return isinstance(document, list) and all(
            isinstance(record, dict) for record in document
        )

    contents = [
        corrupt_text(chance, json.dumps(DOCUMENT["data"]), '{}[],:"\\0e \n')
        for _ in range(NUM_CASES)
    ]
    assert (
        find_mismatches(
            table, contents, parse_json_array("text").isNotNull(), is_array_of_objects
        )
        == []
    )


def test_handles_corrupted_timestamps(table, chance):
    formats = {
        r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
        r"\d{4}-\d\d-\d\d \d\d:\d\d": "%Y-%m-%d %H:%M",
        r"\d{4}-\d\d-\d\d \d\d:\d\d:[0-5]\d(\.\d+)?": "%Y-%m-%d %H:%M:%S",
        r"\d{4}/\d\d?/\d\d?": "%Y/%m/%d",
        r"\d{4}/\d\d?/\d\d? \d\d?:\d\d": "%Y/%m/%d %H:%M",
        r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d": "%m/%d/%Y %H:%M",
        r"\d\d?/\d\d?/\d{4} \d\d?:\d\d:[0-5]\d [AP]M": "%m/%d/%Y %I:%M:%S %p",
        r"\d{8}": "%Y%m%d",
    }

    def parse_with_stdlib(text):
        fmt = next(
            (
                fmt
                for pattern, fmt in formats.items()
                if re.fullmatch(pattern, text.strip())
            ),
            "no layout",
        )
        try:
            return datetime.strptime(text.strip().split(".")[0], fmt)
        except ValueError:
            return None

    def generate_text():
        timestamp = datetime(
            2024,
            chance.randint(1, 12),
            chance.randint(1, 29),
            chance.randrange(24),
            30,
            59,
        )
        return corrupt_text(
            chance,
            timestamp.strftime(chance.choice(list(formats.values()))),
            "01369 :/-.",
        )

    assert (
        find_mismatches(
            table,
            [generate_text() for _ in range(NUM_CASES)],
            parse_time("text"),
            parse_with_stdlib,
        )
        == []
    )
