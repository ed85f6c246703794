"""Tests for exact top-k vector search against brute-force inner products."""

import random

import pytest

from skyledger.llm import queries, sql
from skyledger.llm.top_k import quantize_vectors, top_k
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql

VECTORS_SCHEMA = "vec_id long, weights array<long>"


@pytest.mark.parametrize("reach", [1, 100, 10**8])
def test_handles_sparse_ragged_vectors_with_ties_and_duplicates_across_blocks(
    table, reach
):
    rng = random.Random(reach)
    rows = [
        (
            vec_id,
            [
                rng.choice([0, 0, rng.randint(-reach, reach)])
                for _ in range(rng.randrange(9))
            ],
        )
        for vec_id in range(-20, 180)
    ]
    rows += rows[:10] * 3
    expected = []
    for query_id, query in dict(rows[::3]).items():
        scores = sorted(
            (-sum(a * b for a, b in zip(query, candidate)), i)
            for i, candidate in rows
            if i != query_id
        )
        expected += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:7], 1)
        ]
    invalid_rows = [(None, [1]), (999, None)]
    result_df = top_k(
        table(VECTORS_SCHEMA, rows[::3] + invalid_rows),
        table(f"{VECTORS_SCHEMA}, score string", rows + invalid_rows),
        7,
        40,
        45,
    )
    assert collect_sorted_rows(result_df) == sorted(expected)


def test_handles_fewer_than_k_candidates_empty_input_and_score_overflow(table):
    vectors_df = table(VECTORS_SCHEMA, [(1, [2**62, None]), (2, [8, 1]), (3, [-1, 5])])
    empty_df = table(VECTORS_SCHEMA, [])
    assert collect_sorted_rows(
        top_k(vectors_df.filter("vec_id = 1"), vectors_df, 20)
    ) == [(1, 1, 2, 2**63 - 1), (1, 2, 3, -(2**62))]
    assert (
        top_k(vectors_df, empty_df, 5).collect()
        == top_k(empty_df, vectors_df, 5).collect()
        == []
    )


def test_quantization_rounds_down_and_drops_invalid_vectors(table):
    invalid_vectors = [
        None,
        [None],
        [float("nan")],
        [float("inf")],
        [0.0, float("-inf")],
    ]
    vectors_df = table(
        "vec_id long, embedding array<float>",
        list(enumerate([[0.5, -0.001, 0.015], [], *invalid_vectors])),
    )
    assert collect_sorted_rows(quantize_vectors(vectors_df, 64)) == [
        (0, [32, -1, 0]),
        (1, []),
    ]


def test_nearest_vectors_query_matches_reference_sql(spark, lake):
    assert_same_rows(
        queries.nearest_vectors(spark, lake), run_sql(sql.NEAREST_VECTORS, lake)
    )
