"""SimHash line fingerprints and their pigeonhole blocks, implemented as built-in Spark expressions.

Each SimHash bit is a weighted majority vote over the feature hashes. Weighting all words equally on every bit separates
lines poorly: changing a tenth of the words flips a seventh of the bits, spread evenly, and blocks short enough to
survive that also collide for unrelated lines. Each block therefore uses its own weights, concentrated on a few
features, so an edit changes some blocks and leaves the others intact.

Features are sorted onto a hash ring, which is divided into one range per block. The first feature in a range is the
block's seed, and the block is computed from the seed and the features that follow it. The features sampled for a block
thus depend only on the line's feature set, not on their positions in the line.
"""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from skyledger.functions.base import named_columns
from skyledger.operators.columns import other_columns, with_columns_no_pushdown

BITS = 64
_BLOCK_BITS = 32
# Words of up to three bytes occur in most lines of a language, so they are hashed as a bigram with the next word.
_FEATURE = "IF(octet_length(word) > 3, xxhash64(word), xxhash64(word, next_word))"
_FEATURES = f"array_distinct(zip_with(words, slice(words, 2, size(words)), (word, next_word) -> {_FEATURE}))"
# In short lines, each block samples only this fraction of the features, so a single edit cannot affect every block.
_FEATURE_SAMPLE_RATE = 0.6
_MIN_SAMPLED_FEATURES = 3


@dataclass(frozen=True)
class LineSketch:
    """Line fingerprint configuration. More `blocks` or fewer `votes` increase recall at a higher cost.

    A fingerprint consists of `blocks` 32-bit blocks, so two fingerprints with a Hamming distance below `blocks` share
    at least one block. `votes` holds the weights of a block's features, in hash ring order.
    """

    blocks: int = 8
    votes: tuple[int, ...] = (4, 4, 3, 2, 1, 1)

    def __post_init__(self):
        if min(self.blocks, len(self.votes), *self.votes) < 1:
            raise ValueError(f"A fingerprint needs blocks and positive votes: {self}")

    def with_buckets(self, lines: DataFrame) -> DataFrame:
        """Replace `words`, which must be non-empty, with `buckets`: each block's bits XORed with its seed."""
        block_ids = range(self.blocks)
        range_starts = [
            f"{2**BITS * block // self.blocks - 2 ** (BITS - 1)}L"
            for block in block_ids
        ]
        with_ring = lines.selectExpr(
            "* EXCEPT (words)", f"sort_array({_FEATURES}) AS ring"
        ).selectExpr(
            "*",
            f"sort_array(ring || array({', '.join(range_starts)})) AS marked",
            f"greatest({_MIN_SAMPLED_FEATURES}, int(size(ring) * {_FEATURE_SAMPLE_RATE}D)) AS voters",
        )
        seeds = ", ".join(
            f"int(array_position(marked, {range_starts[block]})) - {block + 1}"
            for block in block_ids
        )
        with_seeds = with_columns_no_pushdown(with_ring, seeds=expr(f"array({seeds})"))
        # Unroll the blocks, because Spark generates code for plain expressions but interprets lambda functions.
        buckets = ", ".join(self._bucket(f"seeds[{block}]") for block in block_ids)
        return with_seeds.select(
            *other_columns(lines, "words"),
            *named_columns(buckets=f"array_distinct(array({buckets}))"),
        )

    def _bucket(self, seed_index: str) -> str:
        """Build the SQL for the bucket key of the block whose seed is at `seed_index` in `ring`."""
        # If there are fewer sampled features than weights, wrap around and reuse the first features.
        hashes = [
            f"ring[({seed_index} + {i} % voters) % size(ring)]"
            for i in range(len(self.votes))
        ]
        return f"{hashes[0]} ^ ({_weighted_vote_sql(hashes, self.votes, sum(self.votes) // 2 + 1)} & {2**_BLOCK_BITS - 1}L)"


def _weighted_vote_sql(
    hashes: Sequence[str], weights: Sequence[int], threshold: int
) -> str:
    """Build SQL for a bitwise weighted vote: a bit is set if the hashes that set it weigh at least `threshold`."""
    with_first = hashes[0]
    if weights[0] < threshold:
        with_first += (
            f" & {_weighted_vote_sql(hashes[1:], weights[1:], threshold - weights[0])}"
        )
    if sum(weights[1:]) < threshold:
        return f"({with_first})"
    return (
        f"(({with_first}) | {_weighted_vote_sql(hashes[1:], weights[1:], threshold)})"
    )
