"""Tests for deobfuscation and toxicity scoring. The insults, obfuscations and labels are synthetic test data."""

import itertools
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest

from skyledger.llm import queries
from skyledger.llm.batches import SegmentedTexts
from skyledger.llm.deobfuscation import (
    CharacterModel,
    build_lattice,
    viterbi,
    word_cuts,
)
from skyledger.llm.toxicity import ToxicityModel
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_ROWS,
    sort_rows,
    generate_mixed_rows,
    generate_text,
)

LABELS_SCHEMA = "doc_id long, toxic int"
INSULTS = ["idiot", "stupid", "loser", "moron"]
OBFUSCATED_TEXTS = {
    "you 1d10t!": "you idiot!",
    "so $tup1d, truly": "so stupid, truly",
    "the l o s e r left": "the loser left",
    "m.o.r.o.n": "moron",
    "M-0-R-0-N": "MoRoN",
    "stuuuupid looooser": "stupid loser",
    "iddiot": "idiot",
    "m*ron": "moron",
    "1 d 1 0 t": "idiot",
    "you !diot": "you idiot",
    "|oser": "loser",
    "s t u p ! d": "stupid",
    "| o s e r": "loser",
    "the  l  o  s  e  r  left": "the  loser  left",
    "m   o   r   o   n!": "moron!",
    "s t u p i d  l o s e r !": "stupid  loser !",
}


@pytest.fixture(scope="module")
def model(spark):
    toxic_texts = [
        f"{generate_text(30, n)} {INSULTS[n % 4]} {generate_text(5, -n)}"
        for n in range(60)
    ]
    toxic_texts += [
        f"{generate_text(30, 100 + n)} grux{generate_text(1, n)}" for n in range(30)
    ]
    docs_df = spark.createDataFrame(
        [
            *enumerate(
                [*toxic_texts, *(generate_text(40, n) for n in range(200, 700))]
            ),
            *EDGE_CASE_ROWS,
        ],
        DOCUMENT_SCHEMA,
    )
    labels = [
        *((n, int(n < 90)) for n in range(590)),
        (3, 0),
        (None, 1),
        (1000, None),
        (1001, 0),
        (1002, 0),
        (5555, 1),
    ]
    return ToxicityModel.fit(
        docs_df, spark.createDataFrame(labels, LABELS_SCHEMA), max_examples=550
    )


def test_restores_obfuscated_text_and_preserves_plain_text(model, documents):
    plain_texts = [
        generate_text(300, 5),
        "Dial 555-0100 in 2024 (or not)!",
        "",
        " \n",
        "日本語 é 😀",
    ]
    plain_texts += [
        template.format(word)
        for word in generate_text(30, 7).split()
        for template in ("{}!", "({})", "|{}|", "*{}*")
    ]
    texts = [*OBFUSCATED_TEXTS, *plain_texts]
    assert model.characters.restore(pa.array(texts)).to_pylist() == [
        *OBFUSCATED_TEXTS.values(),
        *plain_texts,
    ]
    restored_df = model.characters.with_restored_text(
        documents([(1, "l0$3r"), (2, None)])
    )
    assert collect_sorted_rows(restored_df, "doc_id", "restored_text") == [
        (1, "loser"),
        (2, ""),
    ]


@pytest.mark.parametrize("segment", ["1d!0t", "a*b c", "heelll0", "x.y.1", "(4b)"])
def test_viterbi_finds_minimum_cost_path(segment):
    costs = np.random.default_rng(1).uniform(0, 9, 28**4).astype(np.float32)

    def compute_path_cost(path):
        words = "".join(
            c if c.isalpha() else " " for candidate, _ in path for c in candidate
        ).split()
        symbols = (
            [0, 0, 0, *(ord(letter) - 96 for letter in word), 0] for word in words
        )
        ngram_indices = (
            np.ravel_multi_index(row[i : i + 4], [28] * 4)
            for row in symbols
            for i in range(len(row) - 3)
        )
        return sum(cost for _, cost in path) + sum(
            float(costs[index]) for index in ngram_indices
        )

    best_path = min(itertools.product(*build_lattice(segment)), key=compute_path_cost)
    assert viterbi(build_lattice(segment), memoryview(costs)) == "".join(
        candidate for candidate, _ in best_path
    )


def test_fast_path_matches_full_lattice_decoding(spark, lake):
    docs_df = read_table(spark, lake, "documents")
    rng = random.Random(4)
    noise = [
        "".join(rng.choices("eeeEttthnööÖñдд語µ 1!(,.-_*", k=1 + n % 9))
        for n in range(20_000)
    ]
    texts = pa.array(
        [
            *docs_df.select("text").toArrow()["text"].to_pylist(),
            *noise,
            "enööö unaññññ éééelle",
        ]
    )
    char_model = CharacterModel.fit(docs_df)
    segments = SegmentedTexts(texts, word_cuts)
    restored = char_model.restore(texts)
    assert (
        restored == segments.joined(char_model.decode(segments.distinct))
        and restored[-1] != texts[-1]
    )


def test_scores_match_noisy_or_of_restored_words(model, documents):
    texts = [
        *OBFUSCATED_TEXTS,
        "Idiot, idiot and gruxish LOSER",
        "grux",
        *(generate_text(50, n) for n in range(9)),
    ]
    expected = []
    for text in model.characters.restore(pa.array(texts)).to_pylist():
        words = set(re.findall("[a-z0-9]+", text.lower()))
        features = words | {
            f"{word[:length]}*"
            for word in words
            for length in range(4, min(len(word), 10))
        }
        expected.append(
            1
            - (1 - model.leak)
            * math.prod(1 - model.chances.get(feature, 0) for feature in features)
        )
    scores = collect_sorted_rows(
        model.score(documents(list(enumerate(texts)))), "doc_id", "score"
    )
    assert [score for _, score in scores] == pytest.approx(expected)


def test_fit_retains_all_predictive_features(documents, table):
    insults = [
        "x" + "".join(letters)
        for letters in itertools.permutations("bcdfghjklmnpqrs", 3)
    ]
    rows = [
        (n, " ".join(insults) if n < 12 else generate_text(3000, n)) for n in range(60)
    ]
    model = ToxicityModel.fit(
        documents(rows), table(LABELS_SCHEMA, [(n, int(n < 12)) for n in range(60)])
    )
    assert model.chances.keys() == set(insults)


def test_detects_obfuscated_insults_unseen_variants_and_insults_at_end_of_long_text(
    model, documents
):
    texts = [*OBFUSCATED_TEXTS, "Gruxwhatever", f"{generate_text(30_000, 1)} 1d10t"]
    scored_rows = model.score(documents(list(enumerate(texts)))).collect()
    assert [row.text for row in scored_rows if row.score < 0.5] == []
    assert {feature for row in scored_rows for feature in row.cues} == {
        *INSULTS,
        "grux*",
    }


def test_clean_and_edge_case_rows_score_low(model, documents):
    rows = [*generate_mixed_rows(), (77, "an idiom, a stupor, a moronic looseness")]
    scored_df = model.score(documents(rows))
    assert collect_sorted_rows(scored_df, "doc_id", "text") == sort_rows(rows)
    assert all(0 < score < 0.1 for (score,) in collect_sorted_rows(scored_df, "score"))


@pytest.mark.parametrize(
    "rows, labels",
    [([], [(1, 1)]), (EDGE_CASE_ROWS, []), (EDGE_CASE_ROWS, [(1002, 0)])],
)
def test_scores_are_low_without_toxic_training_examples(documents, table, rows, labels):
    scored_rows = (
        ToxicityModel.fit(documents(rows), table(LABELS_SCHEMA, labels))
        .score(documents(rows))
        .collect()
    )
    assert len(scored_rows) == len(rows) and all(row.score < 0.1 for row in scored_rows)


def test_toxicity_query_has_high_precision_and_recall_on_held_out_labels(spark, lake):
    lake = lake.replace("sf0.01", "sf0.1")
    held_out_df = (
        queries.toxicity_scores(spark, lake)
        .filter("held_out")
        .join(read_table(spark, lake, "labels"), "doc_id")
    )
    true_positives = "sum(predicted * toxic)"
    precision, recall = held_out_df.selectExpr(
        f"{true_positives} / sum(predicted)", f"{true_positives} / sum(toxic)"
    ).first()
    assert precision > 0.9 and recall > 0.9
