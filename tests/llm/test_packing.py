"""Tests for document splitting and sequence packing against the reference tokenizer and known optimal packings."""

import random
import struct
import zlib
from collections import defaultdict

import pytest
from hypothesis import given, settings, strategies
from tokenizers import Tokenizer

from skyledger.llm import queries
from skyledger.llm.bin_search import best_fit_decreasing, improve_packing, pack
from skyledger.llm.packing import assemble_sequences, tokenize_and_split, pack_pieces
from skyledger.llm.vocabularies import tokenizer_file
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_mixed_rows


def expected_pieces(rows, capacity):
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        for piece, start in enumerate(range(0, len(ids), capacity)):
            piece_ids = ids[start : start + capacity]
            yield doc_id, piece, start, len(piece_ids), struct.pack(
                f"<{len(piece_ids)}I", *piece_ids
            )


def get_sequence_lengths(packed_df):
    """Return the length of each sequence, asserting that its pieces are contiguous."""
    lengths = defaultdict(int)
    for sequence_id, offset, length in collect_sorted_rows(
        packed_df, "sequence_id", "offset", "length"
    ):
        assert offset == lengths[sequence_id]
        lengths[sequence_id] += length
    return list(lengths.values())


@settings(database=None, deadline=None)
@given(strategies.lists(strategies.integers(1, 40), max_size=60))
def test_pack_preserves_items_and_is_no_worse_than_best_fit(sizes):
    baseline_bins = best_fit_decreasing(sizes, 40)
    bins = pack(sizes, 40)
    baseline_loads, loads = (
        [sum(sizes[item] for item in items) for items in packing]
        for packing in (baseline_bins, bins)
    )
    assert sorted(item for items in bins for item in items) == list(range(len(sizes)))
    assert all(0 < load <= 40 for load in loads) and len(loads) <= len(baseline_loads)
    assert sum(load**2 for load in loads) >= sum(load**2 for load in baseline_loads)


@pytest.mark.parametrize(
    "start",
    [[[6], [4]], [[6, 3], [4, 4], [3]], [[5, 4], [3, 3, 3], [2]]],
    ids=["move", "one for one", "two for one"],
)
def test_each_exchange_type_eliminates_a_bin(start):
    sizes = [size for items in start for size in items]
    item_ids = iter(range(10))
    assert (
        len(
            improve_packing(
                [[next(item_ids) for _ in items] for items in start], sizes, 10
            )
        )
        == len(start) - 1
    )


def test_pack_is_near_optimal_on_triplet_instances():
    rng, sizes = random.Random(1), []
    for _ in range(300):
        first = rng.randint(380, 480)
        second = rng.randint(251, 269)
        sizes += [first, second, 1000 - first - second]
    assert len(best_fit_decreasing(sizes, 1000)) > 335 and len(pack(sizes, 1000)) <= 312


def test_multi_task_packing_and_assembly_preserve_pieces(documents):
    rows = [*generate_mixed_rows(3000), *[(7, "one row, many times")] * 200]
    pieces_df = tokenize_and_split(
        documents(rows), tokenizer_file(queries.WORD_TOKENIZER), 64, end_id=1
    )
    packed_df = pack_pieces(pieces_df, 64, pieces_per_task=50)
    expected = sort_rows(expected_pieces(rows, 64))
    assert (
        collect_sorted_rows(packed_df, *pieces_df.columns) == expected
        and max(get_sequence_lengths(packed_df)) == 64
    )
    unpacked = [
        (doc_id, bytes(row.ids[4 * start : 4 * stop]))
        for row in assemble_sequences(packed_df).collect()
        for doc_id, start, stop in zip(row.doc_ids, row.offsets, [*row.offsets[1:], 64])
    ]
    assert sort_rows(unpacked) == sort_rows((row[0], row[-1]) for row in expected)


def test_handles_empty_input_and_rejects_invalid_piece_lengths(documents, table):
    assert queries.sequence_layout(documents([])).collect() == []
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(
            table(
                "doc_id long, piece int, length long",
                [(1, 0, 9), (2, 0, None), (3, 0, 8)],
            ),
            8,
        )


def test_packed_sequences_query_uses_minimum_number_of_sequences(spark, lake):
    expected = list(
        expected_pieces(
            collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text"),
            4096,
        )
    )
    packed_df = queries.packed_sequences(spark, lake)
    assert collect_sorted_rows(packed_df, *packed_df.columns[:5]) == [
        (*row[:-1], zlib.crc32(row[-1])) for row in expected
    ]
    lengths = get_sequence_lengths(packed_df)
    assert max(lengths) == 4096 and len(lengths) == -(-sum(lengths) // 4096)
