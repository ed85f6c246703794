"""SentencePiece BPE encoding, using a priority queue of symbol pairs, and decoding.

The `sentencepiece` library loads the model file and applies its normalization rules. Merging and decoding are
implemented here, and the library's encoder is used only to validate the merges.
"""

import functools
import re
import struct
from collections.abc import Iterator, Mapping
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor

from skyledger.llm.batches import (
    BoundedCache,
    SegmentedTexts,
    flatten_bytes,
    from_bytes,
    prefix_sums,
    with_text_columns,
)
from skyledger.runtime.shipping import ship_library

# Represents a space within a piece.
SPACE_MARKER = "\N{LOWER ONE EIGHTH BLOCK}"
# A private-use character that never merges. It separates words so the library can encode many in one call.
_SENTINEL = "\U0010fffd"
_INVALID_BYTE_PATTERN = re.compile("[\udc80-\udcff]")


class PieceCodec:
    """Encoder and decoder for a SentencePiece BPE model with byte fallback.

    If `checked` is set, each batch's uncached words are also encoded by the library, and any mismatch fails the job.
    This also rejects models whose encoding involves more than merging.

    All methods are narrow, row-wise transformations with no shuffle. Duplicate rows and other columns are preserved,
    and empty input gives empty output. Texts are never truncated. A null or empty text has no token ids.
    """

    def __init__(self, model_path: str, checked: bool = True):
        self._model = Path(model_path).read_bytes()
        self._checked = checked
        processor = SentencePieceProcessor(model_proto=self._model)
        if not processor.is_byte(processor.piece_to_id("<0x00>")):
            raise ValueError(f"{model_path} has no byte pieces to fall back on")

    def encode(self, docs: DataFrame, decoded: bool = False) -> DataFrame:
        """Add token `ids`, without BOS or EOS. If `decoded` is set, also add `decoded_text` in the same UDF call."""
        model, checked = self._model, self._checked

        def encode_batch(texts: pa.Array) -> list[pa.Array]:
            vocabulary = _load_vocabulary(model, checked)
            ids = vocabulary.encode(texts)
            return [ids, vocabulary.decode(ids)] if decoded else [ids]

        return with_text_columns(
            docs, "ids array<int>" + ", decoded_text string" * decoded, encode_batch
        )

    def decode(self, encoded_df: DataFrame) -> DataFrame:
        """Decode the `ids` column into a new `decoded_text` column.

        Control tokens are skipped, and the leading space added during encoding is stripped. Each invalid UTF-8 byte
        is replaced with U+FFFD. Null and out-of-vocabulary ids decode as the unknown piece, and a null list is
        treated as empty.
        """
        ship_library(encoded_df.sparkSession)
        model, checked = self._model, self._checked

        @arrow_udf("string")
        def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            yield from map(_load_vocabulary(model, checked).decode, batches)

        return encoded_df.withColumn("decoded_text", decode("ids"))


def merge_pieces(text: str, costs: Mapping[str, float]) -> list[str]:
    """Merge characters into BPE pieces, always taking the lowest-cost adjacent pair, leftmost on a tie.

    A piece's cost is its negated score. A heap entry is stale once the symbols at its position no longer form its piece.
    """
    pairs = enumerate(map(str.__add__, text, text[1:]))
    heap = [(costs[piece], pos, piece) for pos, piece in pairs if piece in costs]
    heapify(heap)
    symbols, end = list(text), len(text)
    prev_index = list(range(-1, end))
    while heap:
        _, left, piece = heappop(heap)
        right = left + len(symbols[left])
        next_pos = left + len(piece)
        if not left < right < next_pos or right + len(symbols[right]) != next_pos:
            continue
        symbols[left], symbols[right], prev_index[next_pos] = piece, "", left
        if left and (candidate := symbols[prev_index[left]] + piece) in costs:
            heappush(heap, (costs[candidate], prev_index[left], candidate))
        if next_pos < end and (candidate := piece + symbols[next_pos]) in costs:
            heappush(heap, (costs[candidate], left, candidate))
    return list(filter(None, symbols))


class _Vocabulary:
    """Executor-side model state. Pieces and texts use plain spaces (one byte) instead of the marker (three bytes)."""

    def __init__(self, model: bytes, checked: bool):
        processor = self._library = SentencePieceProcessor(model_proto=model)
        self._checked = checked
        all_ids = range(processor.get_piece_size())
        special_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
        normal_ids = (
            piece_id
            for piece_id in all_ids
            if not any(check(piece_id) for check in special_checks)
        )
        self._ids = {
            processor.id_to_piece(piece_id).replace(SPACE_MARKER, " "): piece_id
            for piece_id in normal_ids
        }
        self._costs = {
            piece: -processor.get_score(piece_id)
            for piece, piece_id in self._ids.items()
        }
        self._byte_ids = [
            processor.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)
        ]
        self._encoded = BoundedCache(self._encode_words, pa.binary())

        # Two bytes that are never adjacent in any piece cannot be merged, so it is safe to split a text between them.
        self._joinable = np.tile(np.arange(256) & 0xC0 == 0x80, (256, 1))
        byte_pairs = {
            pair for data in map(str.encode, self._ids) for pair in zip(data, data[1:])
        }
        self._joinable[*zip(*byte_pairs)] = True

        raw_bytes = {
            piece_id: bytes([byte]) for byte, piece_id in enumerate(self._byte_ids)
        }
        initial_forms = [
            raw_bytes.get(piece_id) or processor.decode([piece_id]).encode()
            for piece_id in all_ids
        ]
        inner_forms = dict(enumerate(initial_forms)) | {
            piece_id: piece.encode() for piece, piece_id in self._ids.items()
        }
        self._surfaces = pa.array([*inner_forms.values(), *initial_forms], pa.binary())
        self._is_control = np.array(list(map(processor.is_control, all_ids)))

    def encode(self, texts: pa.Array) -> pa.ListArray:
        normalized = [
            self._library.normalize(text).replace(SPACE_MARKER, " ")
            for text in texts.to_pylist()
        ]
        segments = SegmentedTexts(pa.array(normalized, pa.string()), self._cuts)
        data, offsets = flatten_bytes(segments.joined(self._encoded(segments.distinct)))
        return pa.ListArray.from_arrays(offsets // 4, data.view("<i4"))

    def decode(self, id_lists: pa.Array) -> pa.Array:
        vocab_size = len(self._is_control)
        ids = id_lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids < 0) | (ids >= vocab_size), self._library.unk_id(), ids)
        non_control = ~self._is_control[ids]
        row_offsets = prefix_sums(non_control)[
            prefix_sums(pc.list_value_length(id_lists).fill_null(0).to_numpy())
        ]
        ids = ids[non_control]
        ids[row_offsets[:-1][np.diff(row_offsets) > 0]] += vocab_size
        data, byte_offsets = flatten_bytes(self._surfaces.take(ids))
        decoded_bytes = from_bytes(data, byte_offsets[row_offsets], pa.binary())
        try:
            return decoded_bytes.cast(pa.string())
        except pa.ArrowInvalid:
            escaped = (
                text.decode(errors="surrogateescape")
                for text in decoded_bytes.to_pylist()
            )
            return pa.array(
                [
                    _INVALID_BYTE_PATTERN.sub("\N{REPLACEMENT CHARACTER}", text)
                    for text in escaped
                ]
            )

    def _cuts(self, data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return ~self._joinable[np.roll(data, 1), data]

    def _encode_words(self, words: list[str]) -> list[bytes]:
        encoded = list(map(self._packed_ids, words))
        if self._checked:
            expected = np.array(
                self._library.encode(_SENTINEL.join(["", *words, ""])), "<i4"
            ).tobytes()
            if not expected.endswith(
                self._packed_ids(_SENTINEL).join([b"", *encoded, b""])
            ):
                raise ValueError(
                    "Merging by score does not give the ids of the sentencepiece library"
                )
        return encoded

    def _packed_ids(self, word: str) -> bytes:
        ids = []
        for piece in merge_pieces(word, self._costs):
            if piece in self._ids:
                ids.append(self._ids[piece])
            else:
                ids.extend(self._byte_ids[byte] for byte in piece.encode())
        return struct.pack(f"<{len(ids)}i", *ids)


@functools.lru_cache(maxsize=1)
def _load_vocabulary(model: bytes, checked: bool) -> _Vocabulary:
    return _Vocabulary(model, checked)
