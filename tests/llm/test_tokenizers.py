"""Tests for token counts and byte-level BPE against the tokenizers and tiktoken libraries."""

import base64
import hashlib
import random
from pathlib import Path

import pytest
import tiktoken
from tokenizers import Tokenizer, pre_tokenizers

from skyledger.llm import queries
from skyledger.llm.byte_bpe import SPLIT_PATTERN, ByteCodec
from skyledger.llm.token_counts import count_merges, with_token_counts
from skyledger.llm.vocabularies import tokenizer_file
from skyledger.sources.tables import read_table
from tests.comparison import collect_sorted_rows
from tests.llm.corpus import sort_rows, generate_mixed_rows

TEXT_FRAGMENTS = [*" \n\t\r.,'", "  ", "\n\n", *"asZé7\xa0\u2003\u3000\x85\u0301語😀Σ"]


def random_rows():
    rng = random.Random(1)
    texts = (
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12))) for _ in range(3000)
    )
    multi_script_text = " ".join(
        chr(code) + "a" for code in range(1, 0x20000, 7) if not 0xD800 <= code < 0xE000
    )
    return [*generate_mixed_rows(), *enumerate([*texts, multi_script_text], 2000)]


@pytest.fixture(scope="module")
def codec():
    return ByteCodec(tokenizer_file(queries.BYTE_RANKS))


def build_tiktoken_encoding(name):
    lines = map(bytes.split, Path(tokenizer_file(name)).read_bytes().splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.mark.parametrize("name", [queries.WORD_TOKENIZER, "byte_bpe_50k.json"])
def test_token_counts_match_reference_tokenizer(documents, name):
    rows = random_rows()
    tokenizer = Tokenizer.from_file(tokenizer_file(name))
    expected = [
        (doc_id, len(tokenizer.encode(text or "", add_special_tokens=False)))
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        with_token_counts(documents(rows), tokenizer_file(name)), "doc_id", "n_tokens"
    ) == sort_rows(expected)


def test_count_merges_prefers_lowest_rank_then_leftmost_pair():
    assert (
        count_merges(list("abc"), {("b", "c"): 0, ("a", "b"): 1, ("ab", "c"): 2}) == 1
    )
    assert count_merges(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 2
    assert count_merges(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 1
    assert count_merges([], {}) == 0


def test_rejects_context_dependent_tokenizer(documents, tmp_path):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "spaced.json"))
    with pytest.raises(ValueError, match="on its own"):
        with_token_counts(documents([]), str(tmp_path / "spaced.json"))


@pytest.mark.parametrize("name", [queries.BYTE_RANKS, "byte_bpe_multi_50k.tiktoken"])
def test_ids_match_tiktoken_and_round_trip(documents, name):
    rows = random_rows()
    codec = ByteCodec(tokenizer_file(name))
    encoding = build_tiktoken_encoding(name)
    expected = [
        (doc_id, encoding.encode_ordinary(text or ""), text or "")
        for doc_id, text in rows
    ]
    assert collect_sorted_rows(
        codec.decode(codec.encode(documents(rows))), "doc_id", "ids", "decoded_text"
    ) == sort_rows(expected)


def test_offsets_match_reference_tokenizer_including_split_characters(documents, codec):
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokenizer.encode_special_tokens = True
    for row in codec.encode(documents(generate_mixed_rows())).collect():
        assert (
            list(zip(row.starts, row.ends)) == tokenizer.encode(row.text or "").offsets
        )


def test_truncated_utf8_and_unknown_ids_decode_to_replacement_character(table, codec):
    emoji_ids = build_tiktoken_encoding(queries.BYTE_RANKS).encode_ordinary("a😀")
    encoded_df = table(
        "n int, ids array<bigint>",
        [(1, emoji_ids), (2, emoji_ids[:-1]), (3, [None, -1, 10**6]), (4, None)],
    )
    decoded = collect_sorted_rows(codec.decode(encoded_df), "n", "decoded_text")
    assert decoded == [(1, "a😀"), (2, "a\ufffd"), (3, "\ufffd" * 3), (4, "")]


def test_handles_empty_input(documents, codec):
    assert (
        with_token_counts(
            documents([]), tokenizer_file(queries.WORD_TOKENIZER)
        ).collect()
        == []
    )
    assert codec.decode(codec.encode(documents([]))).collect() == []


def test_queries_match_reference_tokenizers(spark, lake):
    rows = collect_sorted_rows(read_table(spark, lake, "documents"), "doc_id", "text")
    tokenizer = Tokenizer.from_file(tokenizer_file(queries.WORD_TOKENIZER))
    encoding = build_tiktoken_encoding(queries.BYTE_RANKS)
    expected_counts, expected_digests = [], []
    for doc_id, text in rows:
        count, ids = len(tokenizer.encode(text)), encoding.encode_ordinary(text)
        expected_counts.append((doc_id, len(text.encode()), count, count > 2048))
        hashes = (
            hashlib.sha256(content.encode()).hexdigest()
            for content in (" ".join(map(str, ids)), text)
        )
        expected_digests.append((doc_id, len(ids), *hashes, len(text)))
    assert collect_sorted_rows(queries.token_counts(spark, lake)) == expected_counts
    assert (
        collect_sorted_rows(queries.byte_bpe_round_trip(spark, lake))
        == expected_digests
    )
