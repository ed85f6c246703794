"""Tokenizer files, and encoding whole texts with them one distinct word at a time."""

import functools
import os
import struct
from pathlib import Path

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from skyledger.llm.batches import BoundedCache, SegmentedTexts

_SPACE, _MAYBE_SPACE, _LETTER, _STOP, _OTHER = range(5)
_BYTE_CLASS = np.full(256, _OTHER, np.uint8)
# Control characters, and the bytes with which the white space beyond ASCII begins in UTF-8.
_BYTE_CLASS[[*range(32), 0xC2, 0xE1, 0xE2, 0xE3]] = _MAYBE_SPACE
_BYTE_CLASS[list(b" \t\n")] = _SPACE
_BYTE_CLASS[ord("a") : ord("z") + 1] = _LETTER
_BYTE_CLASS[list(b".,")] = _STOP

_PROBE_TEXT = (
    "It's one of the tests, e.g. of  two spaces.\n\nIn 1 234 lines...\tÉté, 日本 end. "
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """The path of a vocabulary file in `folder`, which defaults to the environment variable TOKENIZER_DIR."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"], name))


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Places that no token spans: before the space that leads a word, and before a stop or comma after a letter."""
    kinds = _BYTE_CLASS[data]
    cuts = np.zeros(len(data), bool)
    cuts[:-1] = (kinds[:-1] == _SPACE) & (kinds[1:] > _MAYBE_SPACE)
    cuts[offsets[offsets > 0] - 1] = False
    cuts[1:] |= (kinds[:-1] == _LETTER) & (kinds[1:] == _STOP)
    return cuts


def serialize_wordwise_tokenizer(tokenizer: Tokenizer) -> str:
    """The tokenizer as JSON, without truncation or padding. One whose tokens span `word_cuts` is refused."""
    tokenizer.no_truncation()
    tokenizer.no_padding()
    probe = _PROBE_TEXT + " ".join(
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    )
    segments = SegmentedTexts(pa.array([probe]), word_cuts)
    by_word = segments.joined(
        pa.array(_packed_ids(tokenizer, segments.distinct.to_pylist()))
    )
    if by_word.to_pylist() != _packed_ids(tokenizer, [probe]):
        raise ValueError("The tokenizer does not treat each word on its own")
    return tokenizer.to_str()


def encode_texts(definition: str, texts: pa.Array) -> pa.Array:
    """Each text's ids as little-endian 32-bit integers, as the tokenizer gives them without adding special tokens."""
    segments = SegmentedTexts(texts, word_cuts)
    return segments.joined(_get_cached_word_encoder(definition)(segments.distinct))


@functools.lru_cache(maxsize=1)
def _get_cached_word_encoder(definition: str) -> BoundedCache:
    # A task has one core.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return BoundedCache(
        functools.partial(_packed_ids, Tokenizer.from_str(definition)), pa.binary()
    )


def _packed_ids(tokenizer: Tokenizer, words: list[str]) -> list[bytes]:
    encoded = (
        encoding.ids
        for encoding in tokenizer.encode_batch_fast(words, add_special_tokens=False)
    )
    return [struct.pack(f"<{len(ids)}I", *ids) for ids in encoded]
