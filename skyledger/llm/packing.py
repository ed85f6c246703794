"""Pack documents into fixed-length training sequences, splitting only those that exceed the sequence length."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    expr,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)
from tokenizers import Tokenizer

from skyledger.llm.batches import flatten_bytes, from_bytes, prefix_sums, slice_by_bytes
from skyledger.llm.bin_search import pack
from skyledger.llm.steps import checkpoint_with_metric, sanitized_text
from skyledger.llm.vocabularies import encode_texts, serialize_wordwise_tokenizer
from skyledger.runtime.shipping import ship_library


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each document, append `end_id`, and split it into pieces of at most `capacity` tokens.

    Returns one row per piece: `doc_id`, `piece` (0-based), `start` (token offset in the document), `length` and `ids`
    (little-endian 32-bit integers). A null or empty text gives one piece containing only `end_id`. Every row is treated
    as a separate document, even if its id is null or duplicated. Empty input returns no rows.
    """
    ship_library(docs.sparkSession)
    serialized_tokenizer = serialize_wordwise_tokenizer(
        Tokenizer.from_file(tokenizer_path)
    )
    eos_bytes = end_id.to_bytes(4, "little")

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows in slice_by_bytes(batch["text"]):
                ids = pc.binary_join_element_wise(
                    encode_texts(serialized_tokenizer, batch["text"][rows]),
                    eos_bytes,
                    b"",
                )
                yield _pieces(batch["doc_id"][rows], ids, capacity)

    texts = docs.select(col("doc_id").cast("long"), sanitized_text().alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def pack_pieces(
    pieces: DataFrame, capacity: int, pieces_per_task: int = 20_000
) -> DataFrame:
    """Bin-pack pieces into sequences of `capacity` tokens, adding `sequence_id` and `offset` (contiguous from 0).

    Each full piece is its own sequence. The rest are hash-partitioned by row id into groups of about `pieces_per_task`,
    so no source, length or duplicate row can cause skew. `bin_search.pack` then packs each group into as few sequences
    as it can find. Partitioning wastes about half a sequence per group. Ties in length are broken by `doc_id` and
    `piece`. All other columns pass through; drop `ids` first if only the layout is needed. Raises `ValueError` if a
    `length` is not between 1 and `capacity`. Empty input returns no rows.
    """
    ship_library(pieces.sparkSession)
    indexed = pieces.drop("sequence_id", "offset").withColumns(
        {"sequence_id": monotonically_increasing_id(), "offset": lit(0).cast("long")}
    )
    counts_sql = f"array(count_if(length < {capacity}), count_if((length BETWEEN 1 AND {capacity}) IS NOT TRUE))"
    indexed, (partial_count, invalid_count) = checkpoint_with_metric(
        indexed, counts_sql
    )
    if invalid_count:
        raise ValueError(f"{invalid_count} pieces have no length from 1 to {capacity}")

    def pack_group(group: pa.Table) -> pa.Table:
        group = group.sort_by([("doc_id", "ascending"), ("piece", "ascending")])
        bins = pack(group["length"].to_numpy().tolist(), capacity)
        group = group.take(np.concatenate(bins))
        counts = np.array([len(items) for items in bins])
        bin_starts = np.repeat(prefix_sums(counts)[:-1], counts)
        offsets = prefix_sums(group["length"].to_numpy())[:-1]
        # Use the row id of a sequence's first piece as its id, since row ids are globally unique.
        assignments = {
            "sequence_id": group["sequence_id"].take(bin_starts),
            "offset": offsets - offsets[bin_starts],
        }
        return pa.table(
            {name: assignments.get(name, group[name]) for name in group.column_names}
        )

    group_key = pmod(xxhash64("sequence_id"), lit(partial_count // pieces_per_task + 1))
    packed = (
        indexed.filter(col("length") < capacity)
        .groupBy(group_key)
        .applyInArrow(pack_group, indexed.schema)
    )
    return indexed.filter(col("length") == capacity).unionByName(packed)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into a row per sequence: `sequence_id`, `doc_ids`, `offsets` and `ids`."""
    grouped = packed.groupBy("sequence_id").agg(
        expr("array_sort(collect_list(struct(offset, doc_id, ids))) AS parts")
    )
    concat_ids_sql = (
        "unhex(array_join(transform(parts.ids, ids -> hex(ids)), '')) AS ids"
    )
    return grouped.selectExpr(
        "sequence_id",
        "parts.doc_id AS doc_ids",
        "parts.offset AS offsets",
        concat_ids_sql,
    )


def _pieces(doc_ids: pa.Array, token_ids: pa.Array, capacity: int) -> pa.RecordBatch:
    data, doc_offsets = flatten_bytes(token_ids)
    piece_counts = -(-np.diff(doc_offsets) // (4 * capacity))
    doc_index = np.repeat(np.arange(len(piece_counts)), piece_counts)
    piece_index = np.arange(len(doc_index)) - prefix_sums(piece_counts)[doc_index]
    piece_offsets = np.append(
        doc_offsets[doc_index] + 4 * capacity * piece_index, len(data)
    )
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_index),
            "piece": piece_index.astype(np.int32),
            "start": capacity * piece_index,
            "length": np.diff(piece_offsets) // 4,
            "ids": from_bytes(data, piece_offsets, pa.binary()),
        }
    )
