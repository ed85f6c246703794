"""Count BPE tokens without materializing token ids."""

import functools
import json
import re
from heapq import heapify, heappop, heappush

import pyarrow as pa
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from skyledger.llm.batches import BoundedCache, SegmentedTexts, with_text_columns
from skyledger.llm.vocabularies import word_cuts, serialize_wordwise_tokenizer

_UNSUPPORTED_MODEL_OPTIONS = (
    "dropout",
    "unk_token",
    "continuing_subword_prefix",
    "byte_fallback",
    "ignore_merges",
)
_UNSUPPORTED_TOKEN_OPTIONS = ("single_word", "lstrip", "rstrip", "normalized")


def with_token_counts(docs: DataFrame, tokenizer_path: str) -> DataFrame:
    """Add `n_tokens`, the token count of the full text under the BPE tokenizer in a `tokenizers` JSON file.

    No special tokens, truncation or padding are applied, and a special token within the text counts as one. Null and
    empty texts have 0 tokens. This is a narrow, row-wise transformation with no shuffle, and duplicate rows are
    preserved. Empty input gives empty output.
    """
    definition = serialize_wordwise_tokenizer(Tokenizer.from_file(tokenizer_path))
    _require_plain_bpe(json.loads(definition))

    def count_batch(texts: pa.Array) -> list[pa.Array]:
        segments = SegmentedTexts(texts, word_cuts)
        return [
            pa.array(
                segments.summed(
                    _get_cached_token_counter(definition)(segments.distinct).to_numpy()
                )
            )
        ]

    return with_text_columns(docs, "n_tokens long", count_batch)


def count_merges(symbols: list[str], ranks: dict[tuple[str, str], int]) -> int:
    """Count the BPE merges within a word, always merging the lowest-ranked adjacent pair, leftmost on a tie.

    Symbols are stored in a linked list and candidate pairs in a heap, so a word of n symbols takes O(n log n). A heap
    entry is stale once its position holds a different pair, which is detected by comparing ranks.
    """
    end = len(symbols)
    pair_ranks = enumerate(map(ranks.get, zip(symbols, symbols[1:])))
    heap = [(rank, pos) for pos, rank in pair_ranks if rank is not None]
    heapify(heap)
    # Append a sentinel that never merges. It follows the last symbol and, as index -1, precedes the first.
    symbols = [*symbols, None]
    next_index = list(range(1, end + 2))
    prev_index = list(range(-1, end))
    n_merges = 0
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if ranks.get((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        next_pos = next_index[left] = next_index[right]
        prev_index[next_pos] = left
        n_merges += 1
        if (rank := ranks.get((symbols[prev_index[left]], merged))) is not None:
            heappush(heap, (rank, prev_index[left]))
        if (rank := ranks.get((merged, symbols[next_pos]))) is not None:
            heappush(heap, (rank, left))
    return n_merges


class _TokenCounter:
    """Counts tokens using the tokenizer's special tokens, normalizer and pre-tokenizer, followed by `count_merges`."""

    def __init__(self, definition: str):
        config = json.loads(definition)
        tokenizer = Tokenizer.from_str(definition)
        model = config["model"]
        self._ranks = {
            (left, right): rank for rank, (left, right) in enumerate(model["merges"])
        }
        self._word_end = model["end_of_word_suffix"] or ""
        self._known = frozenset(
            token for token in model["vocab"] if len(token) <= 1 + len(self._word_end)
        )
        self._normalize = (
            tokenizer.normalizer.normalize_str if tokenizer.normalizer else str
        )
        self._split = tokenizer.pre_tokenizer.pre_tokenize_str
        special_tokens = sorted(
            (token["content"] for token in config["added_tokens"]),
            key=len,
            reverse=True,
        )
        self._specials = re.compile("|".join(map(re.escape, special_tokens)) or "(?!)")

    def __call__(self, text: str) -> int:
        text_parts = self._specials.split(text)
        n_tokens = len(text_parts) - 1
        for part in text_parts:
            for word, _ in self._split(self._normalize(part)):
                symbols = [*word[:-1], word[-1] + self._word_end]
                if not self._known.issuperset(symbols):
                    symbols = [symbol for symbol in symbols if symbol in self._known]
                n_tokens += len(symbols) - count_merges(symbols, self._ranks)
        return n_tokens


@functools.lru_cache(maxsize=1)
def _get_cached_token_counter(definition: str) -> BoundedCache:
    counter = _TokenCounter(definition)
    return BoundedCache(
        lambda words: list(map(counter, words)), pa.int64(), capacity=1_300_000
    )


def _require_plain_bpe(config: dict) -> None:
    if config["model"]["type"] != "BPE" or not config["pre_tokenizer"]:
        raise ValueError(
            "Tokens can be counted only for a BPE tokenizer that splits text into words"
        )
    unsupported = [
        option for option in _UNSUPPORTED_MODEL_OPTIONS if config["model"].get(option)
    ]
    unsupported += [
        option
        for option in _UNSUPPORTED_TOKEN_OPTIONS
        if any(t[option] for t in config["added_tokens"])
    ]
    if unsupported:
        raise ValueError(
            f"Tokens cannot be counted for a tokenizer with {', '.join(unsupported)}"
        )
