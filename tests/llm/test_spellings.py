"""Tests for spelling variant grouping against a brute-force enumeration of single-character edits."""

import itertools
import random
from collections import Counter

import pytest

from skyledger.llm.spellings import group_spellings, word_occurrences
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, generate_words


def expected_spelling_groups(counts, min_length=5, min_count=3):
    counts = {
        word: n
        for word, n in counts.items()
        if len(word) >= min_length and n >= min_count
    }
    letters = ["", *set("".join(counts))]
    neighbors = {}
    parents = {}
    for word, n in counts.items():
        edits = itertools.product(range(len(word) + 1), (0, 1), letters)
        neighbors[word] = {
            word[:pos] + letter + word[pos + num_deleted :]
            for pos, num_deleted, letter in edits
        } - {word} & counts.keys()
        most_frequent = min(
            neighbors[word], key=lambda other: (-counts[other], other), default=word
        )
        parents[word] = most_frequent if counts[most_frequent] >= 2 * n else None

    def find_root(word):
        return word if parents[word] is None else find_root(parents[word])

    return [
        (
            w,
            parents[w],
            find_root(w),
            counts[w],
            len(neighbors[w]),
            counts.get(parents[w]),
        )
        for w in sorted(counts)
    ]


@pytest.mark.parametrize("pairs_per_word", [0, 2, 1000])
def test_groups_match_brute_force_at_any_bucket_split_depth(table, pairs_per_word):
    rng = random.Random(1)
    similar_words = [
        "".join(rng.choices("aé😀", k=rng.randint(0, 7))) for _ in range(4000)
    ]
    words = [
        *similar_words,
        *generate_words(3000, seed=1),
        *(f"over{word}" for word in generate_words(2000, seed=2)),
    ]
    groups_df = group_spellings(
        table("word string", [(None,), *zip(words)]),
        0,
        2,
        pairs_per_word=pairs_per_word,
    )
    assert collect_sorted_rows(groups_df) == expected_spelling_groups(
        Counter(words), min_length=0, min_count=2
    )


def test_handles_chains_ties_edge_case_rows_and_long_words(documents):
    long_word = "ab" * 2000
    counts = {
        "Letters": 24,
        "letter": 12,
        "leter": 6,
        "lever": 3,
        "lover": 6,
        "ÉCOLE": 6,
        "école": 3,
        "rarer": 2,
    }
    counts |= {long_word: 6, long_word[1:]: 3, "tiny": 9}
    rows = [
        (n, "-1 ".join([word] * count))
        for n, (word, count) in enumerate(counts.items())
    ]
    assert collect_sorted_rows(
        group_spellings(
            word_occurrences(documents([*rows, *EDGE_CASE_ROWS, (None, "twice")]))
        )
    ) == [
        (long_word, None, long_word, 6, 1, None),
        (long_word[1:], long_word, long_word, 3, 1, 6),
        ("leter", "letter", "letters", 6, 2, 12),
        ("letter", "letters", "letters", 12, 2, 24),
        ("letters", None, "letters", 24, 1, None),
        ("lever", "leter", "letters", 3, 2, 6),
        ("lover", None, "lover", 6, 1, None),
        ("twice", None, "twice", 3, 0, None),
        ("École", None, "École", 6, 1, None),
        ("école", "École", "École", 3, 1, 6),
    ]


def test_handles_empty_input(documents):
    assert group_spellings(word_occurrences(documents([]))).collect() == []
