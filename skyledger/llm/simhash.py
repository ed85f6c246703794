"""Near-duplicate document detection using SimHash and an inverted index of fingerprint bytes.

Two fingerprints within Hamming distance d match in at least 8 - d bytes. Fingerprints are indexed by position and byte
value, shared postings are counted per pair, and pairs that reach that minimum are verified by exact Hamming distance.

A single posting list would hold 1/256 of the corpus, so the index is partitioned into buckets by anchor bytes. The
anchors are all combinations of 4 - d of the four 16-bit blocks, and every near-duplicate pair matches on at least one.
All fingerprints in a bucket share the anchor bytes, so only the remaining positions need to be indexed.
"""

import itertools

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import array, col, expr, inline, lit, struct
from xxhash import xxh64_intdigest

from skyledger.functions.base import named_columns, quoted
from skyledger.llm.batches import (
    flatten_bytes,
    split_lowercase_words,
    prefix_sums,
    with_text_columns,
)
from skyledger.llm.components import find_connected_components, with_component
from skyledger.llm.steps import document_key, settled
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.lookup import lookup

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
# Maximum distinct fingerprints per bucket for pairwise comparison. `_edges_by_probing` handles larger buckets.
LARGE_BUCKET_THRESHOLD = 24
_SEED = 42


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a SimHash `fingerprint`: the bits set in more than half of the XXH64 hashes of the text's shingles.

    Words are split on ASCII whitespace, with A-Z lowercased. Every occurrence of a shingle counts. A text with fewer
    than `shingle_words` words is a single shingle. A null text or one with no words has fingerprint 0.
    """
    return with_text_columns(
        docs,
        "fingerprint long",
        lambda texts: [_compute_fingerprints(texts, shingle_words)],
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`. Texts without words are treated like
    any other. Duplicate rows are preserved. `component_id` is null only if every id in the component is null. Empty
    input gives empty output.
    """
    members, representatives = _cluster_documents(docs, shingle_words, max_distance)
    joined_df = lookup(members, representatives, ["component"])
    return joined_df.selectExpr(
        "document.doc_id AS doc_id", "fingerprint", "leader.doc_id AS component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row with the smallest id from each `near_duplicate_groups` group, preserving all columns."""
    _, representatives = _cluster_documents(docs, shingle_words, max_distance)
    keyed_df = docs.select(
        *named_columns(leader=document_key(), row=struct(*map(quoted, docs.columns)))
    )
    deduped_df = top_n_per_key(keyed_df, ["leader"], ["leader"], 1, "copy")
    return deduped_df.join(representatives, "leader", "left_semi").select("row.*")


def find_near_duplicate_edges(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    bucket_threshold: int = LARGE_BUCKET_THRESHOLD,
) -> DataFrame:
    """Return (`source`, `target`) edges that yield the same connected components as all near-duplicate pairs would."""
    if not 0 <= max_distance <= 3:
        raise ValueError(f"The distance must be from 0 to 3 bits, not {max_distance}")
    buckets = (
        fingerprints.select("fingerprint")
        .distinct()
        .select("fingerprint", inline(_bucket_keys(max_distance)))
    )
    bucket_sizes = (
        buckets.groupBy("cell", "anchor")
        .agg(*named_columns(members="count(*)"))
        .filter("members > 1")
    )
    buckets = settled(lookup(buckets, bucket_sizes, ["cell", "anchor"], "inner"))
    pairwise_edges = _edges_by_pairwise_comparison(
        buckets.filter(col("members") <= bucket_threshold), max_distance
    )
    large_bucket_members = (
        buckets.filter(col("members") > bucket_threshold)
        .select("fingerprint")
        .distinct()
    )
    return pairwise_edges.unionByName(
        _edges_by_probing(large_bucket_members, max_distance)
    )


def _cluster_documents(
    docs: DataFrame, shingle_words: int, max_distance: int
) -> tuple[DataFrame, DataFrame]:
    """Return the members (`document`, `fingerprint`, `component`) and each component's representative (`leader`)."""
    keyed_df = docs.select(document_key().alias("document"), "text")
    fingerprints = settled(with_fingerprints(keyed_df, shingle_words).drop("text"))
    members = with_component(
        fingerprints,
        find_connected_components(
            find_near_duplicate_edges(fingerprints, max_distance)
        ),
        "fingerprint",
    )
    return members, settled(
        members.groupBy("component").agg(*named_columns(leader="min(document)"))
    )


def _bucket_keys(max_distance: int) -> Column:
    """Build a fingerprint's bucket keys, each a bit mask (`anchor`) and the masked fingerprint (`cell`)."""
    block_combinations = itertools.combinations(range(4), 4 - max_distance)
    anchors = [
        lit(_to_signed_int64(sum(0xFFFF << 16 * block for block in blocks))).cast(
            "long"
        )
        for blocks in block_combinations
    ]
    return array(
        *(
            struct(
                *named_columns(cell=col("fingerprint").bitwiseAND(mask), anchor=mask)
            )
            for mask in anchors
        )
    )


def _edges_by_pairwise_comparison(buckets: DataFrame, max_distance: int) -> DataFrame:
    postings = (
        buckets.selectExpr(
            "cell", "anchor", "fingerprint", "explode(sequence(0, 7)) AS position"
        )
        .filter("shiftright(anchor, 8 * position) & 255 = 0")
        .withColumn("byte", expr("shiftright(fingerprint, 8 * position) & 255"))
    )
    sources, targets = (
        postings.withColumnRenamed("fingerprint", endpoint)
        for endpoint in ("source", "target")
    )
    byte_matches = sources.join(targets, ["cell", "anchor", "position", "byte"]).filter(
        "source < target"
    )
    match_counts = byte_matches.groupBy("source", "target", "anchor").agg(
        *named_columns(shared="bit_count(anchor) DIV 8 + count(*)")
    )
    candidates = match_counts.filter(col("shared") >= 8 - max_distance)
    return candidates.filter(f"bit_count(source ^ target) <= {max_distance}").select(
        "source", "target"
    )


def _edges_by_probing(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Build edges for large buckets at a fixed cost per fingerprint, preserving connectivity.

    Any two near-duplicate fingerprints have a midpoint in Hamming space. Each fingerprint probes all values within half
    the distance (rounded up) and links to the smallest fingerprint within half the distance (rounded down) of each.
    """
    target_radius = max_distance // 2
    probe_radius = (max_distance + 1) // 2
    bit_combinations = (
        bits
        for count in range(probe_radius + 1)
        for bits in itertools.combinations(range(64), count)
    )
    flip_masks = ", ".join(
        f"{_to_signed_int64(sum(1 << bit for bit in bits))}L"
        for bits in bit_combinations
    )
    probes = fingerprints.selectExpr(
        "fingerprint AS source", f"explode(array({flip_masks})) AS flip"
    )
    min_fingerprint = expr(f"min(IF(bit_count(flip) <= {target_radius}, source, NULL))")
    edges = probes.select(
        "source",
        min_fingerprint.over(Window.partitionBy(expr("source ^ flip"))).alias("target"),
    )
    return edges.filter("source != target")


def _to_signed_int64(bits: int) -> int:
    return bits - (bits >> 63 << 64)


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, row_offsets = split_lowercase_words(texts)
    # Append a space to every word, so each shingle is a contiguous slice ending one byte before the next word's offset.
    data, word_starts = flatten_bytes(
        pc.binary_join_element_wise(words.cast(pa.binary()), b"", b" ")
    )
    word_counts = np.diff(row_offsets)
    shingle_widths = np.minimum(word_counts, shingle_words)
    shingle_counts = np.where(word_counts > 0, word_counts - shingle_widths + 1, 0)
    shingle_offsets = prefix_sums(shingle_counts)
    start_indices = np.arange(shingle_offsets[-1]) + np.repeat(
        row_offsets[:-1] - shingle_offsets[:-1], shingle_counts
    )
    spans = zip(
        word_starts[start_indices].tolist(),
        (
            word_starts[start_indices + np.repeat(shingle_widths, shingle_counts)] - 1
        ).tolist(),
    )
    content = data.tobytes()
    hashes = np.array(
        [xxh64_intdigest(content[start:stop], _SEED) for start, stop in spans], "<u8"
    )

    has_words = shingle_counts > 0
    majority_bits = np.zeros((len(texts), 64), bool)
    for position, hash_bytes in enumerate(
        np.ascontiguousarray(hashes.view(np.uint8).reshape(-1, 8).T)
    ):
        for bit in range(8):
            bit_counts = np.add.reduceat(
                hash_bytes >> bit & 1, shingle_offsets[:-1][has_words], dtype=np.int32
            )
            majority_bits[has_words, 8 * position + bit] = (
                bit_counts > shingle_counts[has_words] // 2
            )
    return pa.array(
        np.packbits(majority_bits, axis=1, bitorder="little").view("<i8").ravel()
    )
