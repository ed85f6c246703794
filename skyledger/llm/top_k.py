"""Exact nearest-neighbor search by integer inner product, using term-at-a-time scoring."""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    desc,
    expr,
    floor,
    forall,
    lit,
    pmod,
    transform,
    xxhash64,
)

from skyledger.functions.base import named_columns
from skyledger.llm.batches import prefix_sums
from skyledger.llm.steps import checkpoint_with_metric
from skyledger.operators.dedupe import top_n_per_key
from skyledger.runtime.shipping import ship_library

_QUERIES_PER_PASS = 32
_MAX_SCORE = 2**63 - 1

Postings = dict[int, tuple[np.ndarray, np.ndarray]]


def quantize_vectors(
    vectors: DataFrame, scale: int, column: str = "embedding"
) -> DataFrame:
    """Return `vec_id` and integer `weights`, floor(scale * x), dropping vectors with null or non-finite components."""
    is_valid = forall(column, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    weights = transform(column, lambda x: floor(x.cast("double") * scale))
    return vectors.filter(is_valid).select("vec_id", weights.alias("weights"))


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    query_block_size: int = 2048,
    candidate_block_size: int = 16_384,
) -> DataFrame:
    """Return up to `k` candidates with the highest inner product per query: `query_id`, `rank`, `vec_id` and `score`.

    Both inputs need `vec_id` and `weights`, and are hash-partitioned into blocks of roughly the given sizes. Each task
    scores one query block against one candidate block and selects a local top k. These are then merged per query.

    Ties are broken by smaller id, and a query never matches its own id. Rows with a null id or vector are dropped. Null
    and missing components are treated as 0. A duplicate candidate occupies one rank per row. A repeated query id gets
    one result set per distinct vector. Scores saturate at the 64-bit limit. If either input is empty, the output is
    empty.
    """
    ship_library(queries.sparkSession)
    queries, n_query_blocks = _assign_blocks(queries, query_block_size, "query_block")
    candidates, n_candidate_blocks = _assign_blocks(
        candidates, candidate_block_size, "candidate_block"
    )
    tile_keys = ["query_block", "candidate_block"]
    tiled_queries = queries.withColumn(
        "candidate_block", expr(f"explode(sequence(0L, {n_candidate_blocks - 1}))")
    )
    tiled_candidates = candidates.withColumn(
        "query_block", expr(f"explode(sequence(0L, {n_query_blocks - 1}))")
    )

    def search(query_table: pa.Table, candidate_table: pa.Table) -> pa.Table:
        return _search_tile(query_table, candidate_table.sort_by("vec_id"), k)

    schema = "query_id long, query_digest long, vec_id long, copies long, score long"
    local_top_k = (
        tiled_queries.groupBy(*tile_keys)
        .cogroup(tiled_candidates.groupBy(*tile_keys))
        .applyInArrow(search, schema)
    )
    exploded_df = local_top_k.withColumn(
        "copy", expr(f"explode(sequence(1, least(copies, {k})))")
    )
    ranked_df = top_n_per_key(
        exploded_df, ["query_id", "query_digest"], [desc("score"), "vec_id"], k, "rank"
    )
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _assign_blocks(
    vectors: DataFrame, block_size: int, block_col: str
) -> tuple[DataFrame, int]:
    non_null_df = vectors.selectExpr(
        "bigint(vec_id) AS vec_id", "CAST(weights AS array<bigint>) AS weights"
    ).dropna()
    deduped_df, n_rows = checkpoint_with_metric(
        non_null_df.groupBy("vec_id", "weights").agg(*named_columns(copies="count(*)")),
        "count(*)",
    )
    n_blocks = n_rows // block_size + 1
    digest = xxhash64("vec_id", "weights")
    return (
        deduped_df.withColumns(
            {"digest": digest, block_col: pmod(digest, lit(n_blocks))}
        ),
        n_blocks,
    )


def _search_tile(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the top `k` candidates for each query. Candidates must be sorted by id."""
    results = [np.empty((3, 0), np.int64)]
    index = _build_postings(candidates["weights"])
    candidate_ids = candidates["vec_id"].to_numpy()
    max_weights = {
        term: _max_abs_weight(weights) for term, (_, weights) in index.items()
    }
    for offset in range(0, len(queries) if len(candidates) else 0, _QUERIES_PER_PASS):
        batch = queries.slice(offset, _QUERIES_PER_PASS)
        scores = _accumulate_scores(
            _build_postings(batch["weights"]),
            index,
            max_weights,
            (len(candidates), len(batch)),
        )
        for query_idx, (query_id, query_scores) in enumerate(
            zip(batch["vec_id"].to_numpy(), scores), offset
        ):
            top_indices = _select_top_k(query_scores, candidate_ids != query_id, k)
            results.append(
                np.stack(
                    [
                        np.full(len(top_indices), query_idx),
                        top_indices,
                        query_scores[top_indices],
                    ]
                )
            )
    query_idx, candidate_idx, score = np.concatenate(results, axis=1)
    return pa.table(
        {
            "query_id": queries["vec_id"].take(query_idx),
            "query_digest": queries["digest"].take(query_idx),
            "vec_id": candidates["vec_id"].take(candidate_idx),
            "copies": candidates["copies"].take(candidate_idx),
            "score": score,
        }
    )


def _build_postings(vectors: pa.ChunkedArray) -> Postings:
    """Build an inverted index from each term (vector dimension) to its nonzero rows and their weights."""
    lengths = pc.list_value_length(vectors).to_numpy()
    weights = pc.list_flatten(vectors).fill_null(0).to_numpy()
    nonzero_indices = np.flatnonzero(weights)
    rows = np.repeat(np.arange(len(lengths)), lengths)[nonzero_indices]
    terms = nonzero_indices - prefix_sums(lengths)[rows]
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    posting_lists = zip(
        np.split(rows[order], starts[1:]),
        np.split(weights[nonzero_indices[order]], starts[1:]),
    )
    return dict(zip(unique_terms.tolist(), posting_lists))


def _accumulate_scores(
    query_postings: Postings,
    index: Postings,
    max_weights: dict[int, int],
    shape: tuple[int, int],
) -> np.ndarray:
    """Compute a dense score row per query by scatter-adding each term's postings, scaled by the query's weight."""
    terms = query_postings.keys() & index.keys()
    score_bound = sum(
        _max_abs_weight(query_postings[term][1]) * max_weights[term] for term in terms
    )
    # Use the narrowest dtype in which no sum can overflow.
    dtype = np.min_scalar_type(-score_bound - 1)
    scores = np.zeros(shape, dtype)
    for term in terms:
        rows, weights = index[term]
        query_weights = np.zeros(shape[1], dtype)
        query_weights[query_postings[term][0]] = query_postings[term][1].astype(dtype)
        scores[rows] += weights.astype(dtype)[:, None] * query_weights
    if dtype == object:
        scores = scores.clip(-_MAX_SCORE, _MAX_SCORE).astype(np.int64)
    return np.ascontiguousarray(scores.T)


def _max_abs_weight(weights: np.ndarray) -> int:
    return max(int(weights.max()), -int(weights.min()))


def _select_top_k(scores: np.ndarray, eligible_mask: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the `k` highest eligible scores using a partial sort. Ties go to the lower index."""
    eligible_scores = scores[eligible_mask]
    if len(eligible_scores) <= k:
        return np.flatnonzero(eligible_mask)
    threshold = np.partition(eligible_scores, -k)[-k]
    top_indices = np.flatnonzero(eligible_mask & (scores >= threshold))
    is_tied = scores[top_indices] == threshold
    return np.concatenate([top_indices[~is_tied], top_indices[is_tied]])[:k]
