"""Normalize leetspeak, spaced-out letters and elongated words with a noisy-channel model.

Each observed character has several candidate readings, each with a channel cost. The candidates form a lattice, and
Viterbi decoding finds the most likely reading under a character n-gram model trained on the corpus itself.
"""

import functools
import re
from collections.abc import Iterator
from string import digits

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from skyledger.llm.batches import (
    BoundedCache,
    SegmentedTexts,
    flatten_bytes,
    prefix_sums,
    slice_by_bytes,
    with_text_columns,
)
from skyledger.llm.steps import sanitized_text
from skyledger.runtime.shipping import ship_library

# Candidate letters for each digit or symbol. An asterisk masks a vowel.
HOMOGLYPHS = {
    "0": "o",
    "1": "il",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "il",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
}
SEPARATORS = " .-_*"
# Homoglyphs that also appear next to words as ordinary punctuation.
_PUNCTUATION = "!(*+|"

# Channel costs in nats, in order: a homoglyph, a separator between single letters, a separator between longer word
# parts, a letter repeated three or more times, a doubled letter, and a homoglyph kept literally inside a word.
_HOMOGLYPH_COST = 2.0
_SEPARATOR_COST = 0.5
_WORD_SPLIT_COST = 8.0
_ELONGATION_COST = 3.0
_DOUBLING_COST = 8.0
_LITERAL_COST = 5.0
# Punctuation at a word boundary is usually literal, so substituting a letter there costs more.
_EDGE_COST = 6.0

# The model's alphabet is the word boundary, a to z, and one symbol for all other letters.
_EDGE = 0
_OTHER_LETTER = 27
_SYMBOLS = 28
_ORDER = 4
_NUM_CONTEXTS = _SYMBOLS ** (_ORDER - 1)
# Indexed by a character's UTF-8 lead byte. Most characters starting with C2 or E2 are punctuation.
_BYTE_TO_SYMBOL = np.zeros(256, np.int32)
_BYTE_TO_SYMBOL[0xC3:] = _OTHER_LETTER
_BYTE_TO_SYMBOL[0xE2] = _EDGE
_BYTE_TO_SYMBOL[ord("a") : ord("z") + 1] = _BYTE_TO_SYMBOL[ord("A") : ord("Z") + 1] = (
    range(1, 27)
)
_IS_WORD_BYTE = _BYTE_TO_SYMBOL > 0
_IS_WORD_BYTE[list(map(ord, [*digits, *HOMOGLYPHS]))] = True
_IS_UNAMBIGUOUS_WORD_BYTE = _IS_WORD_BYTE.copy()
_IS_UNAMBIGUOUS_WORD_BYTE[list(_PUNCTUATION.encode())] = False

_HOMOGLYPH_PATTERN = f"[{re.escape(''.join(HOMOGLYPHS))}]"
_DECODABLE_CHAR_PATTERN = rf"(?:[\pL\pN]|{_HOMOGLYPH_PATTERN})"
# Apart from repeated letters, a lattice branches only at a homoglyph or at a separator inside the segment.
_AMBIGUOUS_PATTERN = rf"(?s)\pL.*{_HOMOGLYPH_PATTERN}|{_HOMOGLYPH_PATTERN}.*\pL|{_DECODABLE_CHAR_PATTERN}.*[{re.escape(SEPARATORS)}].*{_DECODABLE_CHAR_PATTERN}"
_RUNS = re.compile(r"([^\W\d_]| )\1*|.", re.DOTALL | re.IGNORECASE)


class CharacterModel:
    """A within-word character 4-gram model, stored as a fixed-size 2.5 MB table of costs in nats."""

    def __init__(self, counts: np.ndarray):
        self._table = (
            (-np.log(_witten_bell(counts.reshape([_SYMBOLS] * _ORDER))))
            .astype(np.float32)
            .tobytes()
        )

    @classmethod
    def fit(cls, docs: DataFrame) -> "CharacterModel":
        """Fit the model on the character n-grams of all texts. An empty corpus gives a uniform distribution."""
        ship_library(docs.sparkSession)
        partial_counts = docs.select(sanitized_text().alias("text")).mapInArrow(
            _count_char_ngrams, "cell int, count long"
        )
        totals = partial_counts.groupBy("cell").sum("count").toArrow()
        counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS)
        counts[totals[0].to_numpy()] = totals[1].to_numpy()
        return cls(counts)

    def with_restored_text(self, docs: DataFrame) -> DataFrame:
        """Add `restored_text`. Text the decoder does not change is kept verbatim; null becomes an empty string."""
        return with_text_columns(
            docs, "restored_text string", lambda texts: [self.restore(texts)]
        )

    def restore(self, texts: pa.Array) -> pa.Array:
        """Return each text's most likely reading, on an executor. Only words that cannot be improved skip decoding."""
        segments = SegmentedTexts(texts, word_cuts)
        words = segments.distinct
        needs_decoding = pc.or_(
            pc.match_substring_regex(words, _AMBIGUOUS_PATTERN),
            self._may_shorten(words),
        )
        return segments.joined(
            pc.replace_with_mask(
                words, needs_decoding, self.decode(words.filter(needs_decoding))
            )
        )

    def decode(self, segments: pa.Array) -> pa.Array:
        """Return the lowest-cost path through each segment's lattice."""
        return _get_cached_decoder(self._table)(segments)

    def _may_shorten(self, words: pa.Array) -> pa.Array:
        """Flag words with a tripled letter in any script, or a doubled letter that may be cheaper to collapse.

        Collapsing saves at most the cost of the second letter plus that of the symbols whose context includes it.
        """
        ngram_indices, word_offsets = _char_ngram_indices(words)
        lowercased = pc.binary_join_element_wise(pc.utf8_lower(words), "", " ")
        code_points = np.frombuffer(
            flatten_bytes(lowercased)[0].tobytes().decode().encode("utf-32-le"),
            np.int32,
        )
        is_repeat = np.diff(code_points, prepend=-1) == 0
        symbol_costs = max_savings = np.frombuffer(self._table, np.float32)[
            ngram_indices
        ] * (ngram_indices > 0)
        for _ in range(_ORDER - 1):
            max_savings = symbol_costs + np.roll(max_savings, -1) * (
                ngram_indices % _SYMBOLS != _EDGE
            )
        # The tolerance allows for float32 rounding error.
        is_candidate = is_repeat & (
            np.roll(is_repeat, 1) | (max_savings > _DOUBLING_COST - 1e-3)
        )
        return pa.array(np.diff(prefix_sums(is_candidate)[word_offsets]) > 0)


def build_lattice(segment: str) -> list[list[tuple[str, float]]]:
    """Return the (reading, cost) candidates for each symbol or letter run in a word or spaced-out letter sequence."""
    decodable_indices = [
        index
        for index, char in enumerate(segment)
        if char.isalnum() or char in HOMOGLYPHS
    ]
    word_indices = [
        index for index in decodable_indices if segment[index] not in _PUNCTUATION
    ]
    if not any(map(str.isalpha, segment)):
        return [[(segment, 0.0)]]
    # As punctuation, "!" does not precede a word, and "|" does so only when it also follows the word.
    prefix = segment[: word_indices[0]]
    suffix = segment[word_indices[-1] :]
    if prefix.endswith("!") or (prefix.endswith("|") and "|" not in suffix):
        word_indices.insert(0, word_indices[0] - 1)
    lattice = []
    min_gap = min(map(len, re.findall(" +", segment.strip())), default=1)
    for run in _RUNS.finditer(segment):
        observed, index = run[0], run.start()
        in_word = word_indices[0] <= index <= word_indices[-1]
        if observed.isalpha():
            collapse_cost = _DOUBLING_COST if len(observed) == 2 else _ELONGATION_COST
            lattice.append(
                [
                    (observed, 0.0),
                    *(
                        (observed[:length], collapse_cost)
                        for length in (1, 2)
                        if length < len(observed)
                    ),
                ]
            )
            continue
        letters = HOMOGLYPHS.get(observed, "")
        candidates = [(observed, _LITERAL_COST if in_word and letters else 0.0)]
        candidates += [
            (letter, _HOMOGLYPH_COST if in_word else _EDGE_COST) for letter in letters
        ]
        if (
            decodable_indices[0] < index < decodable_indices[-1]
            and observed[0] in SEPARATORS
        ):
            outer_chars = (
                segment[max(index - 2, 0) : index - 1]
                + segment[run.end() + 1 : run.end() + 2]
            )
            # In spaced-out text, a wider gap usually marks a word boundary.
            is_word_split = len(observed) > min_gap or any(
                map(str.isalnum, outer_chars)
            )
            candidates.append(
                ("", _WORD_SPLIT_COST if is_word_split else _SEPARATOR_COST)
            )
        lattice.append(candidates)
    return lattice


def viterbi(lattice: list[list[tuple[str, float]]], costs: memoryview) -> str:
    """Return the lowest-cost path. A state is the word's last three symbols; ties go to the earlier candidate."""
    states = {0: (0.0, None)}
    for candidates in [*lattice, [(" ", 0.0)]]:
        next_states = {}
        for reading, channel_cost in candidates:
            symbols = _symbols(reading)
            for context, (cost, path) in states.items():
                cost += channel_cost
                for symbol in symbols:
                    if ngram_index := context * _SYMBOLS + symbol:
                        cost += costs[ngram_index]
                    context = ngram_index % _NUM_CONTEXTS if symbol else 0
                if context not in next_states or cost < next_states[context][0]:
                    next_states[context] = (cost, (path, reading))
        states = next_states
    path, backtrace = states[0][1][0], []
    while path:
        path, reading = path
        backtrace.append(reading)
    return "".join(reversed(backtrace))


@functools.lru_cache(maxsize=4096)
def _symbols(reading: str) -> list[int]:
    return [int(_BYTE_TO_SYMBOL[char.encode()[0]]) for char in reading]


@functools.lru_cache(maxsize=1)
def _get_cached_decoder(table: bytes) -> BoundedCache:
    costs = memoryview(table).cast("f")
    return BoundedCache(
        lambda words: [viterbi(build_lattice(word), costs) for word in words],
        pa.string(),
        capacity=300_000,
    )


def word_cuts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Mark a split point before each whitespace byte, except for spaces between two isolated characters."""
    char_starts = np.flatnonzero(data & 0xC0 != 0x80)
    lead_bytes = data[char_starts]
    text_starts = np.searchsorted(char_starts, offsets)

    def find_isolated(in_word: np.ndarray) -> np.ndarray:
        continues_word = np.concatenate([[False], in_word[:-1] & in_word[1:], [False]])[
            : len(char_starts) + 1
        ]
        continues_word[text_starts] = False
        return in_word & ~continues_word[:-1] & ~continues_word[1:]

    # A letter still counts as isolated if the adjacent characters could be punctuation.
    is_isolated = np.pad(
        find_isolated(_IS_WORD_BYTE[lead_bytes])
        | find_isolated(_IS_UNAMBIGUOUS_WORD_BYTE[lead_bytes]),
        1,
    )
    is_delimiter = lead_bytes <= ord(" ")
    is_space = lead_bytes == ord(" ")
    starts, stops = (
        np.flatnonzero(np.diff(is_space, prepend=False, append=False)).reshape(-1, 2).T
    )
    is_delimiter[is_space] = np.repeat(
        ~(is_isolated[starts] & is_isolated[1:][stops]), stops - starts
    )
    split_mask = np.zeros(len(data), bool)
    split_mask[char_starts[is_delimiter]] = True
    return split_mask


def _char_ngram_indices(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the n-gram table index of every character and end of text, and the n + 1 text offsets."""
    data, offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    is_lead_byte = data & 0xC0 != 0x80
    symbols = _BYTE_TO_SYMBOL[data[is_lead_byte]]
    ngram_indices = symbols
    is_letter = symbols[:-1] != _EDGE
    for _ in range(_ORDER - 1):
        ngram_indices = np.concatenate(
            [symbols[:1], ngram_indices[:-1] * is_letter * _SYMBOLS + symbols[1:]]
        )
    return ngram_indices, offsets - np.searchsorted(
        np.flatnonzero(~is_lead_byte), offsets
    )


def _count_char_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(_NUM_CONTEXTS * _SYMBOLS, np.int64)
    for batch in batches:
        for row_slice in slice_by_bytes(batch["text"]):
            counts += np.bincount(
                _char_ngram_indices(batch["text"][row_slice])[0], minlength=len(counts)
            )
    # Skip index 0, which represents the gap between two words.
    seen_indices = np.flatnonzero(counts[1:]) + 1
    yield pa.record_batch(
        {"cell": seen_indices.astype(np.int32), "count": counts[seen_indices]}
    )


def _witten_bell(counts: np.ndarray) -> np.ndarray:
    """Return probabilities of the last axis given the others, recursively interpolated with the next lower order."""
    lower_order_probs = (
        _witten_bell(counts.sum(axis=0)) if counts.ndim > 1 else 1 / _SYMBOLS
    )
    num_types = np.count_nonzero(counts, axis=-1, keepdims=True).clip(min=1)
    return (counts + num_types * lower_order_probs) / (
        counts.sum(axis=-1, keepdims=True) + num_types
    )
