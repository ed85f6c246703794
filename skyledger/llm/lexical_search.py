"""Exact top-k search with integer BM25, pipelined over term partitions (Moffat et al., 2007).

Each query term is assigned to one term partition (`owner`). A batch (`bundle`) of queries (`item`) passes through the
partitions in order, one cogroup each, along with each query's accumulators: the documents matched so far and their
partial scores. Each stage adds the score contributions of its terms. Rare terms are processed first to keep the
accumulators sparse, and the final stage, which holds the most frequent terms, selects the top k instead of emitting
accumulators.

A term can occur in nearly every document, so documents are hash-partitioned into blocks that run the pipeline
independently. Each group therefore covers one bundle, one block and one term partition, regardless of corpus size.
"""

import functools
from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import asc_nulls_last, desc, monotonically_increasing_id
from pyspark.sql.pandas.types import from_arrow_schema

from skyledger.functions.base import named_columns
from skyledger.llm.batches import (
    flatten_bytes,
    from_bytes,
    split_lowercase_words,
    prefix_sums,
    slice_by_bytes,
)
from skyledger.llm.steps import settled, sanitized_text, materialize_to_parquet
from skyledger.operators.dedupe import top_n_per_key
from skyledger.operators.lookup import computed_for_lookup, lookup
from skyledger.runtime.files import working_folder
from skyledger.runtime.scratch import get_checkpoint_dir
from skyledger.runtime.shipping import ship_library

# Terms are runs of ASCII letters, digits and non-ASCII characters.
_TERM_BYTES = np.array(
    [byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)],
    np.uint8,
)
# Id of the empty sentinel term, added to every text that has terms, with tf equal to the text's term count. Its
# postings list the documents and their lengths.
_ANY_TERM = -1
# Approximate ratio of document frequencies between consecutive term partitions.
_IDF_STEP = 8
_GROUP = ("bundle", "block")
_ACCUMULATOR_SCHEMA = pa.schema(
    {
        **dict.fromkeys((*_GROUP, "item"), pa.int64()),
        **dict.fromkeys(("terms", "repeats"), pa.list_(pa.int64())),
        "places": pa.list_(pa.int32()),
        "sums": pa.list_(pa.int64()),
    }
)


@dataclass(frozen=True)
class BM25Scorer:
    """BM25 in 64-bit integers, so scores do not depend on summation order. `k1` is in tenths and `b` in percent.

    N is the number of documents with terms and L is their total term count. A term with document frequency df has
    weight floor(1000 ln((2N+2)/(2df+1))). With tf occurrences in a document of n terms, it contributes that weight
    times (10^9 tf) div (1000 tf + k1 m), where m = 100 - b + (b n N) div L. The contribution is multiplied by the
    term's frequency in the query.
    """

    k1: int = 8
    b: int = 75

    def contribution(self, num_docs: int, total_terms: int) -> str:
        """Return the SQL expression that scores a posting from its `weight`, `tf` and `n` columns."""
        length_norm = (
            f"(100 - {self.b} + ({self.b} * n * {num_docs}L) DIV {total_terms}L)"
        )
        return (
            f"weight * ((1000000000L * tf) DIV (1000 * tf + {self.k1} * {length_norm}))"
        )


def ranked_search(
    queries: DataFrame,
    docs: DataFrame,
    k: int = 10,
    scorer: BM25Scorer = BM25Scorer(),
    *,
    owners: int = 3,
    bundle_items: int = 256,
    block_documents: int = 4096,
) -> DataFrame:
    """Return the top `k` documents per query (`item_id`, `text`) as `item_id`, 1-based `rank`, `doc_id` and `score`.

    Only positive scores are returned, and ties are broken by ascending `doc_id`, nulls last. Texts are read in full,
    with A-Z lowercased. Null and empty texts have no terms and never match, and an empty input on either side produces
    no rows. Every row of `docs` counts as a document, including duplicates. Queries are deduplicated on id and text,
    so different texts with the same id are ranked separately. Other columns are ignored.

    The keyword-only arguments tune partitioning and never change the result.
    """
    if min(k, owners, bundle_items, block_documents) < 1:
        raise ValueError(
            "k, the owners and the sizes of bundles and blocks must be at least 1"
        )
    spark = docs.sparkSession
    ship_library(spark)
    distinct_queries = queries.select(
        "item_id", sanitized_text().alias("text")
    ).distinct()
    queries = settled(
        distinct_queries.withColumn("item", monotonically_increasing_id())
    )
    bundle_expr = f"pmod(xxhash64(item), {queries.count() // bundle_items + 1})"
    query_terms = _term_counts(
        queries.select("item", *named_columns(bundle=bundle_expr), "text")
    )
    term_id_expr = (
        f"IF(term = '', {_ANY_TERM}, monotonically_increasing_id()) AS term_id"
    )
    vocabulary = computed_for_lookup(
        query_terms.select("term").distinct().selectExpr("term", term_id_expr)
    )
    query_terms = settled(query_terms.join(vocabulary, "term").drop("term"))

    keyed_docs = docs.select(
        *named_columns(
            document="monotonically_increasing_id()",
            doc_id="bigint(doc_id)",
            text=sanitized_text(),
        )
    )
    with working_folder(spark, get_checkpoint_dir(spark), "postings") as work_dir:
        postings = materialize_to_parquet(
            _term_counts(keyed_docs).join(vocabulary, "term").drop("term"),
            f"{work_dir}/asked",
        )
        term_stats = settled(
            postings.groupBy("term_id").agg(
                *named_columns(df="count(*)", uses="sum(tf)")
            )
        )
        num_docs, total_terms = term_stats.where(f"term_id = {_ANY_TERM}").select(
            "df", "uses"
        ).first() or (1, 1)
        num_blocks = (num_docs - 1) // block_documents + 1
        routes = computed_for_lookup(
            _build_term_routes(query_terms, term_stats, num_docs, owners)
        )
        posting_cols = named_columns(
            block=f"pmod(xxhash64(document), {num_blocks})",
            contribution=scorer.contribution(num_docs, total_terms),
        )

        def group_postings(partition_id: int) -> GroupedData:
            routed = postings.join(
                routes.where(f"owner = {partition_id} OR term_id = {_ANY_TERM}"),
                "term_id",
            )
            return routed.select(
                *named_columns(bundle="bundle"),
                *posting_cols,
                "term_id",
                "document",
                "doc_id",
            ).groupBy(*_GROUP)

        accumulators = _init_accumulators(query_terms, num_blocks)
        for partition_id in range(owners - 1):
            cogrouped = accumulators.groupBy(*_GROUP).cogroup(
                group_postings(partition_id)
            )
            accumulators = cogrouped.applyInArrow(
                _advance_accumulators, from_arrow_schema(_ACCUMULATOR_SCHEMA)
            )
        final_cogrouped = accumulators.groupBy(*_GROUP).cogroup(
            group_postings(owners - 1)
        )
        block_top_k = settled(
            final_cogrouped.applyInArrow(
                _make_top_k_selector(k), "item long, doc_id long, score long"
            )
        )
    ranked = top_n_per_key(
        block_top_k, ["item"], [desc("score"), asc_nulls_last("doc_id")], k, "rank"
    )
    return ranked.join(queries.drop("text"), "item").select(
        "item_id", "rank", "doc_id", "score"
    )


def _term_counts(df: DataFrame) -> DataFrame:
    """Explode `text` into one row per distinct `term`, with its `tf`, the text's term count `n` and other columns."""
    schema = (
        df.drop("text").schema.add("term", "string").add("tf", "long").add("n", "long")
    )
    return df.mapInArrow(_count_terms, schema)


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows in (
        batch[row_slice]
        for batch in batches
        for row_slice in slice_by_bytes(batch["text"])
    ):
        data, offsets = flatten_bytes(rows["text"])
        words, row_offsets = split_lowercase_words(
            from_bytes(_TERM_BYTES[data], offsets, pa.string())
        )
        encoded = words.dictionary_encode()
        lengths = np.diff(row_offsets)
        keys = rows.drop_columns("text")
        pairs, tf = np.unique(
            np.repeat(np.arange(len(lengths)), lengths) << 32
            | encoded.indices.to_numpy(),
            return_counts=True,
        )
        non_empty_rows = np.flatnonzero(lengths)
        term_counts = (pairs >> 32, encoded.dictionary.take(pairs.astype(np.int32)), tf)
        column_names = [*keys.column_names, "term", "tf", "n"]
        for row_indices, terms, counts in (
            term_counts,
            (
                non_empty_rows,
                pa.repeat("", len(non_empty_rows)),
                lengths[non_empty_rows],
            ),
        ):
            yield pa.record_batch(
                [*keys.take(row_indices).columns, terms, counts, lengths[row_indices]],
                column_names,
            )


def _build_term_routes(
    query_terms: DataFrame, term_stats: DataFrame, num_docs: int, owners: int
) -> DataFrame:
    """Return each term's IDF `weight` and partition (`owner`), with one row per `bundle` that contains the term."""
    weight_expr = f"floor(1000 * ln({2 * num_docs + 2}D / (2 * df + 1)))"
    partition_expr = (
        f"greatest({owners - 1} - floor(log({_IDF_STEP}, {num_docs} / df)), 0)"
    )
    weighted_terms = term_stats.select(
        "term_id", *named_columns(weight=weight_expr, owner=partition_expr)
    )
    return lookup(
        query_terms.select("term_id", "bundle").distinct(),
        weighted_terms,
        ["term_id"],
        "inner",
    )


def _init_accumulators(query_terms: DataFrame, num_blocks: int) -> DataFrame:
    """Create an empty accumulator row per query and block, with the query's `terms` and their counts (`repeats`)."""
    by_query = query_terms.where(f"term_id != {_ANY_TERM}").groupBy("bundle", "item")
    return by_query.agg(
        *named_columns(own="collect_list(struct(term_id, tf))")
    ).selectExpr(
        *(
            "bundle",
            f"explode(sequence(0L, {num_blocks - 1}L)) AS block",
            "item",
            "own.term_id AS terms",
        ),
        *(
            "own.tf AS repeats",
            "CAST(array() AS array<int>) AS places",
            "CAST(array() AS array<long>) AS sums",
        ),
    )


class _PostingsShard:
    """Postings for one term partition and block. `places` index the block's documents by `doc_id`, nulls last."""

    def __init__(self, postings: pa.Table):
        term_ids = postings["term_id"].to_numpy()
        doc_keys = postings["document"].to_numpy()
        block_docs = postings.filter(term_ids == _ANY_TERM).sort_by(
            [("doc_id", "ascending"), ("document", "ascending")]
        )
        self.doc_ids = block_docs["doc_id"]
        block_doc_keys = block_docs["document"].to_numpy()
        term_order = np.argsort(term_ids, kind="stable")
        key_order = np.argsort(block_doc_keys)
        self._terms = term_ids[term_order]
        self._contributions = postings["contribution"].to_numpy()[term_order]
        self._places = key_order[np.searchsorted(block_doc_keys[key_order], doc_keys)][
            term_order
        ]

    def accumulated(self, bundle: pa.Table) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Add this shard's contributions and yield each query's positive-scoring document indices and scores."""
        for row in zip(
            bundle["terms"], bundle["repeats"], bundle["places"], bundle["sums"]
        ):
            term_ids, query_tfs, doc_indices, partial_scores = (
                cell.values.to_numpy() for cell in row
            )
            scores = np.zeros(len(self.doc_ids), np.int64)
            scores[doc_indices] = partial_scores
            starts, stops = (
                np.searchsorted(self._terms, term_ids, side)
                for side in ("left", "right")
            )
            for start, stop, query_tf in np.column_stack([starts, stops, query_tfs])[
                starts < stops
            ]:
                scores[self._places[start:stop]] += (
                    query_tf * self._contributions[start:stop]
                )
            doc_indices = np.flatnonzero(scores)
            yield doc_indices.astype(np.int32), scores[doc_indices]


def _advance_accumulators(bundle: pa.Table, postings: pa.Table) -> pa.Table:
    doc_indices, scores = zip(*_PostingsShard(postings).accumulated(bundle))
    to_list_array = functools.partial(
        pa.ListArray.from_arrays,
        prefix_sums(list(map(len, doc_indices))).astype(np.int32),
    )
    passthrough = bundle.drop_columns(["places", "sums"])
    columns = [
        *passthrough.columns,
        to_list_array(np.concatenate(doc_indices)),
        to_list_array(np.concatenate(scores)),
    ]
    return pa.table(columns, schema=_ACCUMULATOR_SCHEMA)


def _make_top_k_selector(k: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    def select_top_k(bundle: pa.Table, postings: pa.Table) -> pa.Table:
        shard, results = _PostingsShard(postings), []
        for query_key, (doc_indices, scores) in zip(
            bundle["item"].to_pylist(), shard.accumulated(bundle)
        ):
            top_k = np.argsort(-scores, kind="stable")[:k]
            results.append(
                (np.full(len(top_k), query_key), doc_indices[top_k], scores[top_k])
            )
        query_key, doc_indices, scores = map(np.concatenate, zip(*results))
        return pa.table(
            {
                "item": query_key,
                "doc_id": shard.doc_ids.take(doc_indices),
                "score": scores,
            }
        )

    return select_top_k
