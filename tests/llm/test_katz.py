"""Test the Katz backoff language model against an in-memory reference implementation."""

import functools
import math
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import expr

from skyledger.llm import queries
from skyledger.llm.katz import KatzModel, good_turing_discounts
from skyledger.llm.ngram_tables import distinct
from skyledger.llm.parcels import compress_tuples, decompress_tuples
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_mixed_rows, generate_text

START, END, UNKNOWN = "start", "end", "unknown"


class ReferenceKatzModel:
    def __init__(self, texts, order):
        self.order = order
        self.following = defaultdict(Counter)
        for ngram in (
            ngram for text in texts for ngram in self.grams(self.tokens(text))
        ):
            for start in range(order):
                self.following[ngram[start:-1]][ngram[-1]] += 1
        self.words = self.following[()]
        self.discounts = []
        for length in range(order):
            context_counts = (
                counts
                for context, counts in self.following.items()
                if len(context) == length
            )
            count_of_counts = Counter(
                count for counts in context_counts for count in counts.values()
            )
            self.discounts.append(
                good_turing_discounts([count_of_counts[count] for count in range(7)])
            )
        self.seen, self.weight = functools.cache(self.seen), functools.cache(
            self.weight
        )

    @staticmethod
    def tokens(text):
        return [*(text or "").encode().lower().split(), END]

    def grams(self, tokens):
        padded = [START] * (self.order - 1) + tokens
        return [
            tuple(padded[start : start + self.order]) for start in range(len(tokens))
        ]

    def seen(self, context):
        counts = self.following.get(context, Counter())
        discounted = {
            word: count - self.discounts[len(context)][min(count, 6)]
            for word, count in counts.items()
        }
        total = counts.total() + (sum(discounted.values()) == counts.total())
        return {word: count / total for word, count in discounted.items()}

    def weight(self, context):
        seen_probs = self.seen(context)
        lower_order_mass = (
            sum(self.probability(context[1:], word) for word in seen_probs)
            if context
            else 0
        )
        return (1 - sum(seen_probs.values())) / (1 - lower_order_mass)

    def probability(self, context, word):
        if word in self.seen(context):
            return self.seen(context)[word]
        return self.weight(context) * (
            self.probability(context[1:], word) if context else 1
        )

    def scores(self, rows):
        base_total = self.words.total() + 0.1 * (len(self.words) + 1)
        for doc_id, text in rows:
            tokens = [
                token if token in self.words else UNKNOWN for token in self.tokens(text)
            ]
            base_score = sum(
                math.log10((self.words[token] + 0.1) / base_total) for token in tokens
            )
            score = sum(
                math.log10(self.probability(ngram[:-1], ngram[-1]))
                for ngram in self.grams(tokens)
            )
            yield doc_id, len(tokens), len(tokens) - tokens.count(
                UNKNOWN
            ), base_score, score


def assert_scores(result_df, expected):
    rows = collect_sorted_rows(
        result_df, "doc_id", "n_tokens", "n_known", "base_score", "score"
    )
    assert rows == [
        (*row[:3], *(pytest.approx(score, rel=1e-9) for score in row[3:]))
        for row in sort_rows(expected)
    ]


def test_discounts_match_good_turing_formula_and_fall_back_on_degenerate_counts():
    count_of_counts = [0, 1000, 300, 150, 90, 60, 45]
    discounts = good_turing_discounts(count_of_counts)
    assert (
        1 - discounts[1]
        == pytest.approx((2 * 300 / 1000 - 0.27) / (1 - 0.27), abs=1e-7)
        and discounts[6] == 0
    )
    assert np.dot(discounts, count_of_counts) == pytest.approx(1000)
    assert good_turing_discounts([0, 0, 4, 0, 0, 0, 0]) == [
        0,
        0.5,
        0.5,
        0.5,
        0.5,
        0.5,
        0,
    ]


@pytest.mark.parametrize("order, fan_out", [(1, 1024), (2, 2), (3, 1024), (4, 1024)])
def test_sharded_scores_match_reference_across_orders_and_fan_outs(
    documents, tmp_path, order, fan_out
):
    rows = [
        *generate_mixed_rows(3000),
        *((n, generate_text(n % 50, n, vocabulary=300)) for n in range(100, 400)),
    ]
    rows += [(2, "so it is")] * 9
    train_filter = expr("doc_id % 4 != 1")
    model = KatzModel.fit(
        documents(rows),
        str(tmp_path),
        order,
        train_filter,
        tokens_per_shard=1200,
        fan_out=fan_out,
    )
    train_texts = [
        text
        for doc_id, text in rows
        if doc_id is not None and (doc_id < 0 or doc_id % 4 != 1)
    ]
    assert model.parameters.shards > 4
    assert_scores(model.score(), ReferenceKatzModel(train_texts, order).scores(rows))


def test_loaded_model_probabilities_sum_to_one(spark, documents, tmp_path):
    """The training texts are short, so texts of up to eleven words cover nearly all the probability mass."""
    train_texts = [*[""] * 400, *["a"] * 30, *["a a"] * 3, "a a a"]
    KatzModel.fit(documents(list(enumerate(train_texts))), str(tmp_path), order=3)
    texts = [
        " ".join("a" if bit == "1" else "new" for bit in f"{n:b}"[1:])
        for n in range(1, 2**12)
    ]
    scores_df = KatzModel.load(spark, str(tmp_path)).score(
        documents(list(enumerate(texts)))
    )
    assert scores_df.selectExpr("sum(pow(10, score))").first()[0] == pytest.approx(
        1, abs=1e-8
    )


def test_model_tables_match_hand_computed_values(documents, tmp_path):
    """Token IDs are start=0, `a`=2, end=3. A 0.5 discount gives unigram probabilities of 5/10 (`a`) and 3/10 (end)."""
    model = KatzModel.fit(documents([(1, "a A"), (2, "a")]), str(tmp_path))
    assert collect_sorted_rows(model.ngrams(2)) == [
        ([0, 2], 2),
        ([2, 2], 1),
        ([2, 3], 2),
    ]
    assert collect_sorted_rows(model.contexts(2)) == [
        ([0], 2, pytest.approx(0.25 / 0.5)),
        ([2], 3, pytest.approx(1 / 3 / 0.2)),
    ]


def test_handles_empty_training_and_scoring_input(documents, tmp_path):
    model = KatzModel.fit(documents([]), str(tmp_path))
    assert model.score().collect() == []
    assert collect_sorted_rows(model.score(documents([(1, "a b"), (2, None)]))) == [
        (1, 3, 0, 0.0, 0.0),
        (2, 1, 0, 0.0, 0.0),
    ]


def test_compression_and_distinct_handle_extreme_integers():
    for tuples in ([[0, 0, 0], [-(2**63), 0, 2**63 - 1], [5, 300, 2]], [[], []]):
        tuples = np.array(tuples, np.int64)
        assert np.array_equal(
            decompress_tuples(pa.scalar(compress_tuples(tuples))), tuples
        )
    ngrams = np.random.default_rng(1).choice([0, 7, 2**40], (4, 200))
    unique, inverse = distinct(ngrams)
    assert np.array_equal(unique, np.unique(ngrams, axis=1)) and np.array_equal(
        unique[:, inverse], ngrams
    )


def test_query_beats_unigram_baseline_on_held_out_texts(spark, lake):
    rows = collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text")
    reference = ReferenceKatzModel(
        [text for doc_id, text in rows if zlib.crc32(str(doc_id).encode()) % 10],
        queries.NGRAM_ORDER,
    )
    result_df = queries.language_model_scores(spark, lake).cache()
    assert_scores(result_df, reference.scores(rows))
    assert set(collect_sorted_rows(result_df, "train_tokens")) == {
        (reference.words.total(),)
    }
    assert (
        result_df.filter("held_out")
        .selectExpr("avg(int(score > base_score))")
        .first()[0]
        > 0.9
    )
