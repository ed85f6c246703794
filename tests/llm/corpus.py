"""Synthetic texts and helpers for the corpus tests."""

import random

DOCUMENT_SCHEMA = "doc_id bigint, text string"

EDGE_CASE_TEXTS = [
    "",
    " \t\n\r\v\f ",
    "x",
    "It's  the DOG's\n\n\nbone, isn't it?  \n\n",
    "Starts at once. Ends in spaces   ",
    "nul\0byte \x1c\x1f \x85 \xa0 \u2003 \u3000end\u2028 \ufeff",
    "ΟΔΥΣΣΕΥΣ İstanbul \u212a ﬁ e\u0301 \u0301 straße",
    "日本語のテキスト、한국어 😀👨\u200d👩\u200d👧 مرحبا",
    "a<|endoftext|>b <|startoftext|> <|ENDOFTEXT|> <|endoftext",
    "1234567 3.14, e.g., a.b.c ...,,, 'll 'S </w>",
    "a" * 3000 + " " + "ab" * 2000,
]

# Covers null and empty texts, a duplicate row, a duplicate ID with different texts, and null, negative and max IDs.
EDGE_CASE_ROWS = [
    (1000, None),
    (1001, ""),
    (1002, "the same row twice over"),
    (1002, "the same row twice over"),
    (1003, "one text under this id"),
    (1003, "quite another wording here"),
    (None, "a text that has no id"),
    (None, None),
    (-5, "below zero"),
    (2**63 - 1, "the largest id there is"),
]


def generate_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    """Generate pronounceable words with a Zipf-like frequency distribution."""
    syllables = [
        consonant + vowel for consonant in "bdfgklmnprstvz" for vowel in "aeiou"
    ]
    word_ids = random.Random(seed).choices(
        range(vocabulary), [1 / (5 + n) for n in range(vocabulary)], k=count
    )
    return [
        syllables[n % 70] + syllables[n // 70 % 70] + syllables[n * 11 % 70] * (n % 3)
        for n in word_ids
    ]


def generate_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(generate_words(count, seed, vocabulary))


def generate_mixed_rows(long_text_words: int = 30_000) -> list[tuple]:
    """Generate rows of typical, edge-case and very long texts, followed by `EDGE_CASE_ROWS`."""
    texts = [
        *(generate_text(40, seed) for seed in range(10)),
        *EDGE_CASE_TEXTS,
        generate_text(long_text_words, seed=99),
    ]
    return [*enumerate(texts), *EDGE_CASE_ROWS]


def sort_rows(rows) -> list[tuple]:
    """Sort rows with nulls first, matching the order of `collect_sorted_rows`."""
    return sorted(
        map(tuple, rows), key=lambda row: [(value is not None, value) for value in row]
    )


def find_connected_components(nodes, has_edge) -> dict:
    """Map each node to its connected component by brute-force pairwise comparison."""
    nodes = list(nodes)
    components = {node: frozenset([node]) for node in nodes}
    for index, left in enumerate(nodes):
        for right in nodes[:index]:
            if right not in components[left] and has_edge(left, right):
                merged = components[left] | components[right]
                components.update(dict.fromkeys(merged, merged))
    return components
