"""Document fingerprints by winnowing (Schleimer, Wilkerson and Aiken, 2003), as built-in expressions.

Every run of `k` words gets a rolling hash, and every `window` consecutive hashes keep their smallest, the rightmost on
a tie. Two texts that share `window + k - 1` consecutive words are certain to share a kept hash, and its positions show
where. Words are lower-cased, so case, punctuation and spacing do not matter.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_distinct,
    array_intersect,
    array_position,
    array_union,
    coalesce,
    concat,
    concat_ws,
    element_at,
    flatten,
    get,
    greatest,
    least,
    lit,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
    zip_with,
)

from skyledger.functions.base import ColumnOrName, evaluate_once, column
from skyledger.llm.steps import tokenize_words

GRAM_WORDS = 5
WINDOW = 4
# Appending to an array copies it, so the hash is rolled in short runs.
_RUN_LENGTH = 16


def with_winnowing_fingerprint(
    docs: DataFrame, k: int = GRAM_WORDS, window: int = WINDOW
) -> DataFrame:
    """Add the `winnowed` text as `fingerprint`, row by row: repeated rows stay, and an empty table stays empty."""
    return docs.withColumn("fingerprint", winnow("text", k, window))


def winnow(text: ColumnOrName, k: int = GRAM_WORDS, window: int = WINDOW) -> Column:
    """A whole text's fingerprint: the kept `hashes`, and the ascending word `positions` at which their grams start.

    Fewer than `k` words are one gram, and fewer than `window` grams one window. A text without words, or null, has an
    empty fingerprint. The cost is linear in the length.
    """
    if k < 1 or window < 1:
        raise ValueError("Grams and windows need a size of at least 1")
    grams = evaluate_once(
        transform(tokenize_words(text), lambda word: xxhash64(word)),
        lambda hashes: rolling_hashes(hashes, k),
    )
    return evaluate_once(grams, lambda hashes: window_minima(hashes, window))


def rolling_hashes(hashes: Column, k: int) -> Column:
    """The cyclic polynomial hash of every `k` consecutive 64-bit values: rotate, drop the oldest, take in the next."""
    last = greatest(size(hashes) - k, lit(0))

    def roll(run: Column, place: Column) -> Column:
        kept = _rotate_left(element_at(run, -1), 1).bitwiseXOR(
            _rotate_left(hashes[place], k)
        )
        return array_append(run, kept.bitwiseXOR(hashes[place + k]))

    def run_from(start: Column) -> Column:
        zero = lit(0).cast("long")
        first = aggregate(
            F.slice(hashes, start + 1, k),
            zero,
            lambda gram, word: _rotate_left(gram, 1).bitwiseXOR(word),
        )
        leaving = F.slice(
            sequence(start, start + _RUN_LENGTH),
            1,
            least(lit(_RUN_LENGTH - 1), last - start),
        )
        return aggregate(leaving, array(first), roll)

    runs = transform(sequence(lit(0), last, lit(_RUN_LENGTH)), run_from)
    return when(size(hashes) > 0, flatten(runs)).otherwise(hashes)


def window_minima(hashes: Column, window: int) -> Column:
    """The `hashes` that are the rightmost minimum of some window, each once, and their `positions`.

    A window's hashes are read in place, because slicing out an array for every word costs more than all other steps.
    """

    def lowest(start: Column) -> Column:
        later = [get(hashes, start + offset) for offset in range(1, window)]
        return least(hashes[start], *later) if later else hashes[start]

    def rightmost(minimum: Column, start: Column) -> Column:
        backwards = (start + offset for offset in reversed(range(1, window)))
        return coalesce(
            *(when(get(hashes, place) == minimum, place) for place in backwards), start
        )

    def kept(positions: Column) -> Column:
        values = transform(positions, lambda position: hashes[position])
        return struct(values.alias("hashes"), positions.alias("positions"))

    starts = F.slice(
        sequence(lit(0), greatest(size(hashes) - window, lit(0))), 1, size(hashes)
    )
    return evaluate_once(
        array_distinct(transform(transform(starts, lowest), rightmost)), kept
    )


def jaccard_similarity(first: ColumnOrName, second: ColumnOrName) -> Column:
    """The Jaccard similarity of two fingerprints' hashes. Two empty fingerprints are alike: 1."""
    own = column(first)["hashes"]
    other = column(second)["hashes"]
    shared = size(array_intersect(own, other))
    either = size(array_union(own, other))
    return coalesce(try_divide(shared, either), lit(1.0))


def shared_positions(first: ColumnOrName, second: ColumnOrName) -> Column:
    """For each hash that two fingerprints share, the words at which it starts earliest in the `first` and `second`."""

    def position(fingerprint: ColumnOrName, value: Column) -> Column:
        return column(fingerprint)["positions"][
            array_position(column(fingerprint)["hashes"], value) - 1
        ]

    def both(value: Column) -> Column:
        return struct(
            position(first, value).alias("first"),
            position(second, value).alias("second"),
        )

    return transform(
        array_intersect(column(first)["hashes"], column(second)["hashes"]), both
    )


def format_fingerprint(fingerprint: ColumnOrName) -> Column:
    """A fingerprint as `position:hash` entries between spaces, with hashes in hexadecimal."""
    positions = column(fingerprint)["positions"]
    hashes = column(fingerprint)["hashes"]
    entries = zip_with(
        positions, hashes, lambda place, value: concat(place, lit(":"), F.hex(value))
    )
    return concat_ws(" ", entries)


def _rotate_left(value: Column, bits: int) -> Column:
    return shiftleft(value, bits).bitwiseOR(shiftrightunsigned(value, 64 - bits))
