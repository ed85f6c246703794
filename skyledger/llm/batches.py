"""Working on Arrow batches of text inside tasks, a few megabytes at a time."""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from pyspark.sql.types import StructType

from skyledger.llm.steps import sanitized_text
from skyledger.runtime.shipping import ship_library

SLICE_BYTES = 2 << 20


def with_text_columns(
    docs: DataFrame, columns: str, compute: Callable[[pa.Array], list[pa.Array]]
) -> DataFrame:
    """Add the `columns` (DDL) that `compute` makes of a slice of texts. Only the text crosses into Python."""
    ship_library(docs.sparkSession)
    schema = StructType.fromDDL(columns)

    @arrow_udf(schema)
    def computed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for rows in slice_by_bytes(texts):
                yield pa.StructArray.from_arrays(compute(texts[rows]), schema.names)

    result = computed(sanitized_text())
    return docs.withColumns({name: result[name] for name in schema.names})


def slice_by_bytes(texts: pa.Array, size: int = SLICE_BYTES) -> Iterator[slice]:
    """Runs of rows with about `size` bytes of text. No text is divided."""
    weights = pc.binary_length(texts).to_numpy() + 1
    edges = np.flatnonzero(
        np.diff(prefix_sums(weights)[:-1] // size, prepend=-1, append=-1)
    )
    return itertools.starmap(slice, itertools.pairwise(edges.tolist()))


def prefix_sums(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... n values."""
    totals = np.zeros(len(values) + 1, np.int64)
    np.cumsum(values, out=totals[1:])
    return totals


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of strings or binaries laid end to end, and the n + 1 offsets that divide them."""
    values = values.cast(pa.binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(values) + 1, 4 * values.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType) -> pa.Array:
    """The reverse of `flat_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(kind, len(offsets) - 1, buffers)


def split_lowercase_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The runs between ASCII white space of all texts, with A-Z lower-cased, and the n + 1 offsets of the texts."""
    parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
    words = parts.flatten()
    filled = pc.binary_length(words).to_numpy() > 0
    return words.filter(filled), prefix_sums(filled)[parts.offsets.to_numpy()]


class SegmentedTexts:
    """Texts cut into short segments, so that work is done once per `distinct` segment and then spread over the texts.

    `cuts` maps the texts' `flat_bytes` to a mask of the bytes that begin a segment.
    """

    def __init__(
        self, texts: pa.Array, cuts: Callable[[np.ndarray, np.ndarray], np.ndarray]
    ):
        data, offsets = flatten_bytes(texts)
        begins = np.append(cuts(data, offsets), True)
        begins[offsets] = True
        edges = np.flatnonzero(begins)
        encoded = from_bytes(data, edges, pa.string()).dictionary_encode()
        self.distinct: pa.Array = encoded.dictionary
        self.codes: np.ndarray = encoded.indices.to_numpy()
        self.bounds: np.ndarray = np.searchsorted(edges, offsets)

    def summed(self, numbers: np.ndarray) -> np.ndarray:
        """Each text's total of one number per distinct segment."""
        return np.diff(prefix_sums(numbers[self.codes])[self.bounds])

    def joined(self, values: pa.Array) -> pa.Array:
        """Each text's concatenation of one string or binary per distinct segment."""
        data, offsets = flatten_bytes(values.take(self.codes))
        return from_bytes(data, offsets[self.bounds], values.type)


class BoundedCache:
    """Remembers a function of short strings in bounded memory.

    When it is full it forgets its newest entries. Common words turn up early, so those are mostly the rare ones.
    """

    _LONGEST_KEY = 40
    _BATCH = 4096

    def __init__(
        self,
        compute: Callable[[list[str]], list],
        kind: pa.DataType,
        capacity: int = 650_000,
    ):
        self._compute = compute
        self._kind = kind
        self._capacity = capacity
        self._known: dict[str, object] = {}

    def __call__(self, strings: pa.Array) -> pa.Array:
        keys = strings.to_numpy(zero_copy_only=False).tolist()
        values = list(map(self._known.get, keys))
        missing = [place for place, value in enumerate(values) if value is None]
        for places in itertools.batched(missing, self._BATCH):
            if len(self._known) >= self._capacity:
                for _ in range(len(self._known) // 4):
                    self._known.popitem()
            new = [keys[place] for place in places]
            for place, key, value in zip(places, new, self._compute(new)):
                values[place] = value
                if len(key) <= self._LONGEST_KEY:
                    self._known[key] = value
        return pa.array(values, self._kind)
