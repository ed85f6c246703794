"""Tests for word tokenization against extracting each word with regexp_extract_all."""

import random

from pyspark.sql.functions import lit, lower, regexp_extract_all

from skyledger.llm.steps import WORD, tokenize_words
from tests.comparison import collect_sorted_rows

# Letters, digits, marks and whitespace from several scripts, including code points outside the Basic Multilingual Plane.
CHARACTERS = "abzAZ09_   \t\n .,-'éÉßİΣя́‍東京のカกั😀𝐀𠀀"


def test_tokenizes_known_examples(table):
    texts = [None, "", "  ", " Déjà  VU, 2024年の春! ", "snake_case-name"]
    words_df = table("n int, text string", list(enumerate(texts))).select(
        "n", tokenize_words("text").alias("words")
    )
    assert [words for _, words in collect_sorted_rows(words_df)] == [
        [],
        [],
        [],
        ["déjà", "vu", "2024", "年", "の", "春"],
        ["snake_case", "name"],
    ]


def test_matches_regex_extraction_on_random_and_long_texts(table):
    rng = random.Random(0)
    texts = ["".join(rng.choices(CHARACTERS, k=n % 40)) for n in range(2000)] + [
        "aé " * 200_000
    ]
    expected = regexp_extract_all(lower("text"), lit(WORD), 0)
    assert (
        table("text string", [(text,) for text in texts])
        .filter(~tokenize_words("text").eqNullSafe(expected))
        .isEmpty()
    )


def test_matches_regex_extraction_around_every_latin_character(table):
    texts = [
        (f"{char}a{char}b, {char}{char} c.{char}東{char}",)
        for char in map(chr, range(0x250))
    ]
    expected = regexp_extract_all(lower("text"), lit(WORD), 0)
    assert (
        table("text string", texts)
        .filter(~tokenize_words("text").eqNullSafe(expected))
        .isEmpty()
    )
