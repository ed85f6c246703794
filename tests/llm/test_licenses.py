"""Test license scanning against a brute-force comparison of every block with every template."""

import random
import re
from fractions import Fraction

import pytest

from skyledger.llm import queries
from skyledger.llm.licenses import Template, find_matching_blocks, scan_licenses
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_mixed_rows, generate_text

LICENSE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}


def tokenize_words(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower().decode()
    )


def expected_license_matches(doc_id, text):
    words = tokenize_words(text)
    matches = [
        (start, label)
        for phrase, label in LICENSE_PHRASES.items()
        for start in range(len(words))
        if words[start : start + len(phrase.split())] == phrase.split()
    ]
    starts = [start for start, _ in matches]
    labels = sorted({label for _, label in matches})
    return (
        doc_id,
        len(words),
        len(matches),
        min(starts, default=None),
        max(starts, default=None),
        labels,
    )


def test_prefilters_drop_no_matching_blocks(documents):
    rng = random.Random(1)
    templates = [
        Template(
            f"t{n}",
            generate_text(rng.randint(1, 9), n, vocabulary=14),
            rng.choice([0.5, 0.7, 0.8, 1]),
        )
        for n in range(12)
    ]
    rows = [(n, generate_text(n, 100 + n, vocabulary=25)) for n in range(60)]
    expected = []
    for doc_id, text in rows:
        for template_index, template in enumerate(templates):
            words = tokenize_words(text)
            tokens = set(template.words)
            stride = len(template.words)
            for start in range(0, len(words), stride):
                containment = Fraction(
                    len(tokens.intersection(words[start : start + 2 * stride])),
                    len(tokens),
                )
                if containment >= Fraction(str(template.threshold)):
                    expected.append((doc_id, template_index, start, float(containment)))
    result_df = find_matching_blocks(documents(rows), templates)
    assert (
        len(expected) > 500
        and collect_sorted_rows(
            result_df, "document.doc_id", "template", "first", "containment"
        )
        == expected
    )


def test_license_names_match_consecutive_words_at_any_offset(documents):
    texts = [
        "MIT License",
        "the mit\nlicense; MIT_LICENSE (Apache-License) GNU General  Public License",
        "license mit, submit license, mit licenses, MİT license, mit\xa0license, general license public",
        *(f"{'x ' * offset}general public license" for offset in range(7)),
        f"{generate_text(20_000, 1)} apache license {generate_text(5, 2)}",
    ]
    rows = [
        *enumerate(texts, 500),
        (500, "MIT License"),
        (500, "apache license"),
        (None, "mit license"),
    ]
    rows += generate_mixed_rows(9)
    result_df = scan_licenses(documents(rows))
    assert collect_sorted_rows(result_df, *result_df.columns[:6]) == sort_rows(
        expected_license_matches(*row) for row in rows
    )


def test_only_non_alphanumeric_ascii_characters_delimit_words(documents):
    rows = [
        (code, f"{chr(code)}MIT{chr(code) * 2}License{chr(code)}")
        for code in [*range(256), 0x2003, 0x1F600]
    ]
    result_df = scan_licenses(documents(rows))
    assert collect_sorted_rows(result_df, *result_df.columns[:6]) == [
        expected_license_matches(*row) for row in rows
    ]


def test_matches_reworded_notice_but_not_scattered_words(documents):
    notice = "Permission is hereby given, free of charge, to every person obtaining a copy of this software"
    rows = [
        (1, f"{generate_text(33, 1)} {notice}"),
        (2, f" {generate_text(20, 2)} ".join(notice.split())),
        (3, None),
    ]
    assert collect_sorted_rows(
        scan_licenses(documents(rows)), "doc_id", "labels", "verbatim_labels", "score"
    ) == [
        (1, ["mit"], [], 13 / 15),
        (2, [], [], 0),
        (3, [], [], 0),
    ]


def test_short_notice_requires_exact_phrase_and_is_not_counted_as_name_match(documents):
    notices = [f"{'x ' * offset}All Rights\nReserved." for offset in range(7)]
    non_notices = [
        "We reserved all the mining rights",
        "all mining rights reserved",
        "rights reserved all",
    ]
    result_df = scan_licenses(documents(list(enumerate(notices + non_notices))))
    assert collect_sorted_rows(result_df, "doc_id", "labels", "score") == [
        (n, ["all-rights-reserved"], 1) if n < len(notices) else (n, [], 0)
        for n in range(len(notices + non_notices))
    ]
    assert collect_sorted_rows(
        result_df.select("n_places", "first_word", "verbatim_labels").distinct()
    ) == [(0, None, [])]


def test_handles_empty_inputs_and_rejects_blank_template(documents):
    assert scan_licenses(documents([])).collect() == []
    assert collect_sorted_rows(
        scan_licenses(documents([(1, "mit license")]), []), "n_words", "labels"
    ) == [(2, [])]
    with pytest.raises(ValueError, match="needs words"):
        Template("blank", "...")


def test_query_matches_reference(spark, lake):
    expected = [
        expected_license_matches(*row)
        for row in collect_sorted_rows(
            read_table(spark, lake, "documents"), "doc_id", "text"
        )
    ]
    actual = collect_sorted_rows(queries.license_report(spark, lake))
    assert [row[:6] for row in actual] == [
        (*row[:5], ",".join(row[5])) for row in expected
    ]
    assert all(
        set(expected_row[5]) <= set(row[6].split(","))
        for expected_row, row in zip(expected, actual)
    )
    assert {"mit", "cc-by-nc", "all-rights-reserved"} <= {row[6] for row in actual}
