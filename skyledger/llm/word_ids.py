"""Encode a corpus as word ids, assigned by descending frequency, without collecting the vocabulary on one node.

Documents are grouped into chunks of a few megabytes. Only a chunk's distinct words are joined with the vocabulary, so
even the most frequent word contributes just one row per chunk.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    expr,
    lit,
    monotonically_increasing_id,
)

from skyledger.functions.base import named_columns
from skyledger.llm.batches import split_lowercase_words, prefix_sums, slice_by_bytes
from skyledger.llm.parcels import compress_tuples, decompress_tuples
from skyledger.llm.steps import (
    settled,
    checkpoint_with_metric,
    sanitized_text,
    materialize_to_parquet,
)
from skyledger.runtime.files import working_folder
from skyledger.runtime.scratch import get_checkpoint_dir
from skyledger.runtime.shipping import ship_library

START, UNKNOWN, FIRST_WORD = 0, 1, 2
# End-of-text token. It cannot collide with a word because words never contain whitespace.
END = "\n"
CHUNK_BYTES = 12 << 20

_DOCUMENT_SCHEMA = (
    "doc_ids array<long>, lengths array<long>, training array<boolean>, tokens binary"
)
_DOCUMENT_COLUMNS = ["doc_ids", "lengths", "training", "tokens"]
_PARTITION_SHIFT = 33


@dataclass(frozen=True)
class Corpus:
    """An encoded corpus of `count` chunks, numbered from 0 in the `chunk` column.

    Each row holds the ids, lengths and training flags of a chunk's documents, and their concatenated `tokens`.
    """

    chunks: DataFrame
    count: int


def index_corpus(
    docs: DataFrame, vocabulary_path: str, training: Column | None = None
) -> Corpus:
    """Encode texts using a vocabulary table (`word`, `count`, `id`). Out-of-vocabulary words map to `UNKNOWN`.

    If `training` is given, the vocabulary is first built from the documents matching that condition and written out.
    """
    spark = docs.sparkSession
    ship_library(spark)
    is_training = lit(False) if training is None else coalesce(training, lit(False))
    texts = docs.select(
        *named_columns(
            doc_id="bigint(doc_id)", text=sanitized_text(), training=is_training
        )
    )
    chunks = texts.mapInArrow(
        _iter_chunks, f"{_DOCUMENT_SCHEMA}, words array<string>, counts array<long>"
    )
    with working_folder(spark, get_checkpoint_dir(spark), "chunks") as temp_dir:
        materialized = materialize_to_parquet(
            chunks.withColumn("chunk", monotonically_increasing_id()),
            f"{temp_dir}/rows",
        )
        chunks = _make_ids_contiguous(materialized, "chunk")
        if training is not None:
            materialize_to_parquet(_build_vocabulary(chunks), vocabulary_path)
        words = chunks.selectExpr("chunk", "posexplode(words) AS (code, word)")
        word_ids = words.join(spark.read.parquet(vocabulary_path), "word").selectExpr(
            "chunk AS asker", "code", "id"
        )
        cogrouped = (
            chunks.select("chunk", *_DOCUMENT_COLUMNS)
            .groupBy("chunk")
            .cogroup(word_ids.groupBy("asker"))
        )
        return Corpus(
            *checkpoint_with_metric(
                cogrouped.applyInArrow(
                    _map_to_vocabulary_ids, f"chunk long, {_DOCUMENT_SCHEMA}"
                ),
                "count(*)",
            )
        )


def get_document_values(chunk: pa.Table, col_name: str) -> np.ndarray:
    return chunk[col_name][0].values.to_numpy(zero_copy_only=False)


def ngram_windows(chunk: pa.Table, order: int) -> np.ndarray:
    """Return a matrix with one column per token: the preceding `order - 1` ids, padded with `START`, then its own id."""
    tokens = decompress_tuples(chunk["tokens"][0])[0]
    doc_starts = prefix_sums(get_document_values(chunk, "lengths"))[:-1]
    ngrams = np.empty((order, len(tokens)), np.int64)
    ngrams[-1] = tokens
    for position in reversed(range(order - 1)):
        ngrams[position, 1:] = ngrams[position + 1, :-1]
        ngrams[position, doc_starts] = START
    return ngrams


def _iter_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for rows in slice_by_bytes(batch["text"], CHUNK_BYTES):
            yield _build_chunk(batch[rows])


def _build_chunk(docs: pa.RecordBatch) -> pa.RecordBatch:
    words, offsets = split_lowercase_words(docs["text"])
    encoded = words.dictionary_encode()
    distinct_words = pa.concat_arrays([encoded.dictionary, pa.array([END], words.type)])
    codes = np.insert(encoded.indices.to_numpy(), offsets[1:], len(distinct_words) - 1)
    lengths = np.diff(offsets) + 1
    training_mask = np.repeat(docs["training"].to_numpy(zero_copy_only=False), lengths)
    counts = np.bincount(codes[training_mask], minlength=len(distinct_words))
    list_columns = {
        "doc_ids": docs["doc_id"],
        "lengths": lengths,
        "training": docs["training"],
    }
    list_columns |= {"words": distinct_words, "counts": counts}
    row = {
        name: pa.ListArray.from_arrays([0, len(values)], values)
        for name, values in list_columns.items()
    }
    return pa.record_batch(row | {"tokens": [compress_tuples(codes[None])]}).select(
        [*_DOCUMENT_COLUMNS, "words", "counts"]
    )


def _build_vocabulary(chunks: DataFrame) -> DataFrame:
    partial_counts = chunks.selectExpr(
        "inline(arrays_zip(words, counts)) AS (word, count)"
    ).filter("count > 0")
    word_counts = partial_counts.groupBy("word").agg(*named_columns(count="sum(count)"))
    ranked = word_counts.orderBy(desc("count"), "word").withColumn(
        "id", monotonically_increasing_id()
    )
    return _make_ids_contiguous(settled(ranked), "id").withColumn(
        "id", col("id") + FIRST_WORD
    )


def _make_ids_contiguous(df: DataFrame, id_col: str) -> DataFrame:
    """Remove the gaps in a materialized `monotonically_increasing_id` column. Collects one count per partition."""
    partition_expr = f"int(shiftright({id_col}, {_PARTITION_SHIFT}))"
    partition_sizes = dict(df.groupBy(expr(partition_expr)).count().collect())
    offsets = prefix_sums(
        np.array(
            [
                partition_sizes.get(index, 0)
                for index in range(max(partition_sizes, default=0) + 1)
            ]
        )
    )
    offset_expr = (
        f"array({', '.join(f'{offset}L' for offset in offsets)})[{partition_expr}]"
    )
    return df.withColumn(
        id_col, expr(f"{offset_expr} + {id_col} % {2**_PARTITION_SHIFT}")
    )


def _map_to_vocabulary_ids(chunk: pa.Table, known: pa.Table) -> pa.Table:
    codes = decompress_tuples(chunk["tokens"][0])
    id_by_code = np.full(codes.max() + 1, UNKNOWN)
    id_by_code[known["code"].to_numpy()] = known["id"].to_numpy()
    return chunk.drop_columns("tokens").append_column(
        "tokens", [[compress_tuples(id_by_code[codes])]]
    )
