"""Tests for winnowing fingerprints against a reference implementation and the match detection guarantee."""

import functools
import re

import pytest
import xxhash
from pyspark.sql.functions import lit

from skyledger.llm.winnowing import (
    format_fingerprint,
    jaccard_similarity,
    shared_positions,
    window_minima,
    winnow,
    with_winnowing_fingerprint,
)
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import EDGE_CASE_ROWS, sort_rows, generate_text


def reference_winnowing(text, k, window):
    def update_hash(acc, word):
        return (acc << 1 | acc >> 63) % 2**64 ^ xxhash.xxh64_intdigest(word, 42)

    words = re.findall(r"\w+", (text or "").lower())
    if not words:
        return [], []
    kgram_hashes = (
        functools.reduce(update_hash, words[start : start + k], 0)
        for start in range(max(len(words) - k, 0) + 1)
    )
    hashes = [
        int.from_bytes(kgram_hash.to_bytes(8), signed=True)
        for kgram_hash in kgram_hashes
    ]
    windows = (
        range(len(hashes))[start : start + window]
        for start in range(max(len(hashes) - window, 0) + 1)
    )
    positions = sorted(
        {min(reversed(indices), key=hashes.__getitem__) for indices in windows}
    )
    return [hashes[position] for position in positions], positions


@pytest.mark.parametrize("k, window", [(5, 4), (1, 1), (3, 20)])
def test_fingerprints_match_reference_implementation(documents, k, window):
    texts = [
        *(generate_text(count, count) for count in range(60)),
        "la " * 40,
        "To be, OR not! " * 9,
        "?!",
        generate_text(30_000, 1),
    ]
    rows = [*enumerate(texts), *EDGE_CASE_ROWS]
    result = collect_sorted_rows(
        with_winnowing_fingerprint(documents(rows), k, window),
        "doc_id",
        "fingerprint.*",
    )
    assert result == sort_rows(
        (doc_id, *reference_winnowing(text, k, window)) for doc_id, text in rows
    )


def test_window_minima_match_published_example(spark):
    hashes = lit([77, 74, 42, 17, 98, 50, 17, 98, 8, 88, 67, 39, 77, 74, 42, 17, 98])
    assert tuple(spark.range(1).select(window_minima(hashes, 4)).first()[0]) == (
        [17, 17, 8, 39, 17],
        [3, 6, 8, 11, 15],
    )


def test_detects_shared_eight_word_passages_at_correct_offsets(table):
    shared_passages = {n: generate_text(8, 1000 + n) for n in range(200)}
    rows = [
        (
            n,
            f"{generate_text(n % 13, n)} {passage} {generate_text(9, 7)}",
            f"{generate_text(20, 300 + n)} {passage}",
        )
        for n, passage in shared_passages.items()
    ]
    fingerprints_df = table("n int, one string, other string", rows).withColumns(
        {c: winnow(c) for c in ("one", "other")}
    )
    for n, matches in fingerprints_df.select(
        "n", shared_positions("one", "other")
    ).collect():
        assert matches and all(
            second - first == 20 - n % 13 for first, second in matches
        )


def test_jaccard_similarity_and_fingerprint_formatting(table):
    rows = [
        (1, None, "..."),
        (2, "One, two.", "one two"),
        (3, "one", None),
        (4, generate_text(99, 1), generate_text(99, 2)),
    ]
    rows.append(
        (
            5,
            "今日は天気がとても良いので散歩に行きます",
            "明日も天気がとても良いので散歩に行きます",
        )
    )
    fingerprints_df = table("n int, one string, other string", rows).withColumns(
        {c: winnow(c) for c in ("one", "other")}
    )
    result = collect_sorted_rows(
        fingerprints_df.select(
            "n", jaccard_similarity("one", "other"), format_fingerprint("one")
        )
    )
    assert [similarity for _, similarity, _ in result[:4]] == [
        1,
        1,
        0,
        0,
    ] and 0.4 < result[4][1] <= 1
    assert (
        result[0][2] == ""
        and result[2][2] == f"0:{xxhash.xxh64_intdigest('one', 42):X}"
    )


def test_cjk_text_is_tokenized_separately_from_preceding_digit_or_latin_letter(table):
    suffix = "年の春から東京と大阪を結ぶ新しい夜行列車が毎日運行されることになりました"
    texts_df = table(
        "one string, other string",
        [(f"2024{suffix}", f"2025{suffix}"), (f"x{suffix}", f"y{suffix}")],
    )
    assert min(
        collect_sorted_rows(
            texts_df.select(jaccard_similarity(winnow("one"), winnow("other")))
        )
    ) > (0.7,)
