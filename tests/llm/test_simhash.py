"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random

import pytest
import xxhash

from skyledger.llm import queries
from skyledger.llm.simhash import (
    find_near_duplicate_edges,
    drop_near_duplicates,
    near_duplicate_groups,
)
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    find_connected_components,
    sort_rows,
    generate_mixed_rows,
    generate_text,
)


def simhash(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [
        f"{xxhash.xxh64_intdigest(b' '.join(shingle), 42):064b}" for shingle in shingles
    ]
    return sum(
        1 << 63 - position
        for position, bits in enumerate(zip(*hashes))
        if 2 * bits.count("1") > len(hashes)
    )


def signed(bits):
    return int.from_bytes(bits.to_bytes(8), signed=True)


def expected_groups(rows):
    fingerprints = [(doc_id, simhash(text)) for doc_id, text in rows]
    groups = find_connected_components(
        {bits for _, bits in fingerprints}, lambda a, b: (a ^ b).bit_count() <= 2
    )
    for doc_id, bits in fingerprints:
        yield doc_id, bits, min(
            (i for i, other in fingerprints if other in groups[bits] and i is not None),
            default=None,
        )


def make_near_duplicates():
    return [(100 + n, f"{generate_text(600, seed=7)} ending {n}") for n in range(40)]


def test_groups_match_brute_force(documents):
    rows = [*generate_mixed_rows(), *make_near_duplicates()]
    expected = sort_rows(
        (doc_id, signed(bits), group) for doc_id, bits, group in expected_groups(rows)
    )
    assert collect_sorted_rows(near_duplicate_groups(documents(rows))) == expected
    assert len({bits for _, bits, group in expected if group == 100}) > 3


@pytest.mark.parametrize(
    "distance, crowded", [(0, 24), (1, 3), (2, 1), (2, 6), (2, 1000), (3, 20)]
)
def test_edges_preserve_connected_components_for_any_bucket_size_threshold(
    table, distance, crowded
):
    rng, fingerprints = random.Random(distance), set()
    for size in (2, 3, 5, 30, 120) * 2:
        cluster = [rng.getrandbits(64)]
        for _ in range(size):
            flipped_bits = rng.sample(range(64), rng.randint(1, 4))
            cluster.append(rng.choice(cluster) ^ sum(1 << bit for bit in flipped_bits))
        fingerprints.update(map(signed, cluster))

    def is_within_distance(first, second):
        return ((first ^ second) % 2**64).bit_count() <= distance

    edges = set(
        collect_sorted_rows(
            find_near_duplicate_edges(
                table("fingerprint long", [(value,) for value in fingerprints]),
                distance,
                crowded,
            )
        )
    )
    assert all(is_within_distance(*edge) for edge in edges)
    assert find_connected_components(
        fingerprints, lambda a, b: (a, b) in edges or (b, a) in edges
    ) == find_connected_components(fingerprints, is_within_distance)


def test_deduplication_keeps_one_unmodified_row_per_group(documents):
    rows = [*generate_mixed_rows(100), *make_near_duplicates()]
    docs_df = documents(rows)
    deduped_df = drop_near_duplicates(docs_df)
    id_shared_by_two_groups = (1003,)
    assert collect_sorted_rows(deduped_df, "doc_id") == sort_rows(
        [*{(group,) for _, _, group in expected_groups(rows)}, id_shared_by_two_groups]
    )
    assert deduped_df.columns == docs_df.columns and set(
        collect_sorted_rows(deduped_df)
    ) <= set(collect_sorted_rows(docs_df))


def test_handles_empty_input(documents):
    assert (
        near_duplicate_groups(documents([])).collect()
        == drop_near_duplicates(documents([])).collect()
        == []
    )


def test_simhash_groups_query_matches_brute_force(spark, lake):
    expected = expected_groups(
        collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text")
    )
    assert collect_sorted_rows(queries.simhash_groups(spark, lake)) == [
        (i, f"{bits:016x}", group) for i, bits, group in expected
    ]
