"""Byte-level BPE: encode text to token ids with character offsets, and decode ids back to text."""

import base64
import functools
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr
from tokenizers import Regex, Tokenizer, models, pre_tokenizers

from skyledger.llm.batches import (
    flatten_bytes,
    from_bytes,
    prefix_sums,
    with_text_columns,
)
from skyledger.llm.vocabularies import encode_texts, serialize_wordwise_tokenizer
from skyledger.runtime.shipping import ship_library

# Standard pre-tokenization regex for the 50k vocabularies: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def _build_byte_to_unicode() -> dict[int, int]:
    """Map each byte to a code point: itself if it is visible, otherwise the next unused one from 256."""
    invisible_bytes = [
        byte for byte in range(256) if byte == 32 or not chr(byte).isprintable()
    ]
    return {byte: byte for byte in range(256)} | {
        byte: 256 + index for index, byte in enumerate(invisible_bytes)
    }


_BYTE_TO_UNICODE = _build_byte_to_unicode()
_UNICODE_TO_BYTE = {code_point: byte for byte, code_point in _BYTE_TO_UNICODE.items()}


class ByteCodec:
    """A `tokenizers` BPE model built from a rank file with one base64 token and its id per line.

    Each match of the split pattern is encoded independently, and there are no special tokens. All methods are narrow,
    row-wise transformations, so duplicate rows are preserved and nothing is shuffled. Null or empty text produces no
    ids, and an empty DataFrame stays empty.
    """

    def __init__(self, ranks_path: str, pattern: str = SPLIT_PATTERN):
        lines = map(bytes.split, Path(ranks_path).read_bytes().splitlines())
        ranks = {
            _token_to_unicode(base64.b64decode(token)): int(rank)
            for token, rank in filter(None, lines)
        }
        merges = [
            (token[:split_at], token[split_at:])
            for token in sorted(ranks, key=ranks.get)
            for split_at in range(1, len(token))
            if token[:split_at] in ranks and token[split_at:] in ranks
        ]
        tokenizer = Tokenizer(models.BPE(ranks, merges, ignore_merges=True))
        splitter = pre_tokenizers.Split(Regex(pattern), "removed", invert=True)
        byte_level = pre_tokenizers.ByteLevel(add_prefix_space=False, use_regex=False)
        tokenizer.pre_tokenizer = pre_tokenizers.Sequence([splitter, byte_level])
        self._definition = serialize_wordwise_tokenizer(tokenizer)

    def encode(
        self, docs: DataFrame, offsets: bool = True, decoded: bool = False
    ) -> DataFrame:
        """Add an `ids` column, and optionally character offsets and decoded bytes.

        With `offsets`, token i spans the code points from `starts[i]` (inclusive) to `ends[i]` (exclusive). Tokens that
        split a character each span the whole character. With `decoded`, `decoded_bytes` holds the decoded ids, so the
        encoding can be validated without a second Python UDF pass.
        """
        definition = self._definition

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            data, byte_offsets = flatten_bytes(encode_texts(definition, texts))
            ids = pa.ListArray.from_arrays(byte_offsets // 4, data.view("<i4"))
            columns = [ids]
            if offsets:
                columns += _character_offsets(
                    texts, ids, _build_token_bytes_table(definition)
                )
            if decoded:
                columns.append(_decode(ids, _build_token_bytes_table(definition)))
            return columns

        optional_fields = (
            ", starts array<int>, ends array<int>" * offsets
            + ", decoded_bytes binary" * decoded
        )
        return with_text_columns(docs, "ids array<int>" + optional_fields, encode_batch)

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the `ids` column into `decoded_bytes` and `decoded_text`.

        Bytes are concatenated before UTF-8 decoding, so a character split across tokens is restored. An incomplete
        character, such as at the edge of a truncated sequence, decodes to U+FFFD, as does a null or unknown id.
        A null list is treated as empty.
        """
        ship_library(encoded_df.sparkSession)
        definition = self._definition

        @arrow_udf("binary")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for ids in batches:
                yield _decode(ids, _build_token_bytes_table(definition))

        bytes_df = encoded_df.withColumn("decoded_bytes", decode("ids"))
        return bytes_df.withColumn(
            "decoded_text", expr("make_valid_utf8(string(decoded_bytes))")
        )


def _token_to_unicode(token: bytes) -> str:
    return token.decode("latin-1").translate(_BYTE_TO_UNICODE)


@functools.lru_cache(maxsize=1)
def _build_token_bytes_table(definition: str) -> pa.Array:
    """Build a lookup table from token id to raw bytes, with one extra entry at the end for unknown ids."""
    vocabulary = Tokenizer.from_str(definition).get_vocab()
    token_bytes = ["\N{REPLACEMENT CHARACTER}".encode()] * (
        max(vocabulary.values()) + 2
    )
    for token, token_id in vocabulary.items():
        token_bytes[token_id] = token.translate(_UNICODE_TO_BYTE).encode("latin-1")
    return pa.array(token_bytes, pa.binary())


def _decode(ids: pa.Array, token_bytes: pa.Array) -> pa.Array:
    unknown_id = len(token_bytes) - 1
    flat_ids = ids.flatten().fill_null(-1).to_numpy()
    data, offsets = flatten_bytes(
        token_bytes.take(
            np.where((flat_ids < 0) | (flat_ids > unknown_id), unknown_id, flat_ids)
        )
    )
    row_offsets = prefix_sums(pc.list_value_length(ids).fill_null(0).to_numpy())
    return from_bytes(data, offsets[row_offsets], pa.binary())


def _character_offsets(
    texts: pa.Array, ids: pa.ListArray, token_bytes: pa.Array
) -> list[pa.Array]:
    data, text_offsets = flatten_bytes(texts)
    token_offsets = prefix_sums(
        pc.binary_length(token_bytes).to_numpy()[ids.values.to_numpy()]
    )
    if token_offsets[-1] != len(data):
        raise ValueError(
            "Offsets need a split pattern and a vocabulary that cover every byte"
        )
    char_counts = prefix_sums(data & 0xC0 != 0x80)
    row_starts = np.repeat(
        char_counts[text_offsets[:-1]], np.diff(ids.offsets.to_numpy())
    )
    starts = char_counts[token_offsets[:-1] + 1] - 1
    ends = char_counts[token_offsets[1:]]
    return [
        pa.ListArray.from_arrays(ids.offsets, (positions - row_starts).astype(np.int32))
        for positions in (starts, ends)
    ]
