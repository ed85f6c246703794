"""Tests for piece merging, encoding and decoding against the sentencepiece library run on full texts."""

import hashlib
import random

import pytest
from sentencepiece import SentencePieceProcessor

from skyledger.llm import queries
from skyledger.llm.sentence_pieces import PieceCodec, merge_pieces
from skyledger.llm.vocabularies import tokenizer_file
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_mixed_rows


@pytest.fixture(scope="module")
def library():
    return SentencePieceProcessor(model_file=tokenizer_file(queries.PIECE_MODEL))


def test_merge_pieces_prefers_lowest_cost_then_leftmost_pair():
    costs = {"aa": 2.0, "ab": 1.0, "bc": 0.0, "abc": 5.0, "aaaa": 3.0}
    assert merge_pieces("aaaaa", costs) == ["aaaa", "a"]
    assert merge_pieces("aabcab", costs) == ["aa", "bc", "ab"]
    assert merge_pieces("xabc", costs) == ["x", "abc"] and merge_pieces("", costs) == []


@pytest.mark.parametrize("checked", [True, False])
def test_ids_and_decoded_text_match_sentencepiece(documents, library, checked):
    rng = random.Random(2)
    fragments = [*"  \n\tthe▁-=.0é語😀�", "<s>", "</s>", "<unk>", "<0x41>", " " * 19]
    rows = [
        *generate_mixed_rows(),
        *((n, "".join(rng.choices(fragments, k=n % 30))) for n in range(2000, 2600)),
    ]
    encoded_df = PieceCodec(tokenizer_file(queries.PIECE_MODEL), checked).encode(
        documents(rows), decoded=True
    )
    reference_rows = [(doc_id, library.encode(text or "")) for doc_id, text in rows]
    expected = sort_rows(
        (doc_id, ids, library.decode(ids), "extra") for doc_id, ids in reference_rows
    )
    assert (
        collect_sorted_rows(encoded_df, "doc_id", "ids", "decoded_text", "word")
        == expected
    )


def test_decoding_arbitrary_ids_matches_sentencepiece(table, documents, library):
    rng = random.Random(3)
    codec = PieceCodec(tokenizer_file(queries.PIECE_MODEL))
    sample_ids = [
        0,
        1,
        2,
        *library.encode("  a 😀  the 語\n"),
        *rng.sample(range(3, 259), 20),
    ]
    rows = [(n, rng.choices(sample_ids, k=n % 9)) for n in range(2000)]
    decoded_df = codec.decode(
        table("n int, ids array<int>", [*rows, (2000, None), (2001, [None, -1, 10**6])])
    )
    expected = [
        (n, library.decode(ids)) for n, ids in [*rows, (2000, []), (2001, [0, 0, 0])]
    ]
    assert collect_sorted_rows(decoded_df, "n", "decoded_text") == expected
    assert codec.decode(codec.encode(documents([]))).collect() == []


def test_round_trip_query_digests_match_sentencepiece(spark, lake, library):
    def compute_digests(text):
        ids = library.encode(text)
        payloads = (",".join(map(str, ids)), library.decode(ids))
        return len(ids), *(
            hashlib.sha256(payload.encode()).hexdigest() for payload in payloads
        )

    rows = collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text")
    assert collect_sorted_rows(queries.sentence_piece_round_trip(spark, lake)) == [
        (n, *compute_digests(text)) for n, text in rows
    ]
