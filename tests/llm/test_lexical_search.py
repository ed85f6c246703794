"""Test BM25 search against a brute-force reference that scores every item-document pair."""

import math
import re
from collections import Counter

import pytest

from skyledger.llm import queries, sql
from skyledger.llm.lexical_search import BM25Scorer, ranked_search
from tests.comparison import assert_same_rows, collect_sorted_rows, run_sql
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    sort_rows,
    generate_mixed_rows,
    generate_text,
)

ITEMS_SCHEMA = "item_id long, text string"


def tokenize_terms(text):
    return re.findall(
        r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+",
        (text or "").encode().lower().decode(),
    )


def reference_bm25_ranking(items, rows, k, k1, b):
    docs = [
        (doc_id, counts)
        for doc_id, text in rows
        if (counts := Counter(tokenize_terms(text)))
    ]
    doc_freq = Counter(term for _, counts in docs for term in counts)
    total_terms = sum(counts.total() for _, counts in docs)

    def score(text, tf):
        length_norm = 100 - b + b * tf.total() * len(docs) // total_terms
        idfs = (
            (term, int(1000 * math.log((2 * len(docs) + 2) / (2 * doc_freq[term] + 1))))
            for term in tokenize_terms(text)
        )
        return sum(
            idf * (10**9 * tf[term] // (1000 * tf[term] + k1 * length_norm))
            for term, idf in idfs
            if term in tf
        )

    for item_id, text in set(items):
        scores = sorted(
            (-score(text, counts), doc_id is None, doc_id) for doc_id, counts in docs
        )
        yield from (
            (item_id, rank, doc_id, -neg_score)
            for rank, (neg_score, _, doc_id) in enumerate(scores[:k], 1)
            if neg_score
        )


@pytest.mark.parametrize(
    "k, scoring, shape",
    [
        (10, BM25Scorer(), {"bundle_items": 7, "block_documents": 40}),
        (3, BM25Scorer(12, 40), {"owners": 1}),
    ],
)
def test_rankings_match_brute_force(documents, table, k, scoring, shape):
    rows = [
        *generate_mixed_rows(),
        *((n, generate_text(n % 50, n, 300)) for n in range(100, 300)),
    ]
    rows += [(n, "tied TIED") for n in range(90)]
    items = [
        *((n, generate_text(n, -n, 300)) for n in range(25)),
        *enumerate(EDGE_CASE_TEXTS, 30),
        (50, None),
        (51, "unheard"),
    ]
    items += [
        (52, "tied"),
        (52, "tied"),
        (52, "the same, the SAME id"),
        (None, "no id"),
    ]
    result_df = ranked_search(
        table(ITEMS_SCHEMA, items), documents(rows), k, scoring, **shape
    )
    assert collect_sorted_rows(result_df) == sort_rows(
        reference_bm25_ranking(items, rows, k, scoring.k1, scoring.b)
    )


@pytest.mark.parametrize("items, rows", [([], [(1, "a")]), ([(1, "a")], [])])
def test_empty_input_returns_no_rows(documents, table, items, rows):
    assert ranked_search(table(ITEMS_SCHEMA, items), documents(rows)).collect() == []


def test_query_matches_reference_sql(spark, lake):
    assert_same_rows(
        queries.best_matching_documents(spark, lake),
        run_sql(sql.BEST_MATCHING_DOCUMENTS, lake),
    )
