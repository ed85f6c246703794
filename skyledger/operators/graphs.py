"""Graph algorithms built on iterative joins. Checkpoints truncate lineage and limit recomputation after executor loss."""

import itertools
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit

from skyledger.functions.base import named_columns
from skyledger.operators.columns import union_by_name
from skyledger.operators.dedupe import keep_first
from skyledger.operators.lookup import lookup
from skyledger.runtime.scratch import checkpointed, checkpointed_with

_RANK_STEPS_PER_CHECKPOINT = 5


def page_rank(edges: DataFrame, damping: float, iterations: int) -> DataFrame:
    """Compute PageRank over distinct (`source`, `target`, `weight`) edges, returning `node`, `score` and `out_links`.

    Scores always sum to 1. A dangling node distributes its score across all nodes. To keep each iteration to a single
    join, a virtual node receives everything the dangling nodes receive and has an edge to every node.
    """
    edges = checkpointed(edges)
    endpoints = edges.selectExpr(
        "stack(2, source, weight, target, NULL) AS (node, weight)"
    )
    nodes = endpoints.groupBy("node").agg(
        *named_columns(out_links="count(weight)", out_weight="sum(weight)")
    )
    nodes, node_count = checkpointed_with(nodes, "count(*)")
    uniform_prob = f"try_divide(1D, {node_count})"

    # The virtual node has a null id. Wrapping ids in a struct makes null work as a regular join key.
    target_keys = "explode(transform(IF(out_links = 0, array(node, NULL), array(node)), node -> struct(node))) AS key"
    edge_transitions = lookup(edges, nodes, {"node": "source"}).selectExpr(
        "source", "target AS node", "weight / out_weight AS share", "0D AS restart"
    )
    virtual_transitions = nodes.selectExpr(
        "node", f"{uniform_prob} AS share", f"{uniform_prob} AS restart"
    )
    transitions = lookup(
        union_by_name([edge_transitions, virtual_transitions]), nodes, ["node"]
    )
    transitions = checkpointed(
        transitions.selectExpr(
            "struct(source AS node) AS giver", target_keys, "share", "restart"
        )
    )

    scores = transitions.groupBy("key").agg(*named_columns(score="sum(restart)"))
    # Without dangling nodes the virtual node has no score, but its edges still carry each node's restart probability.
    updated_score = F.sum(
        col("restart") * (1 - damping) + expr("coalesce(score, 0) * share") * damping
    ).alias("score")
    for iteration in range(1, iterations + 1):
        scores = (
            transitions.join(scores.toDF("giver", "score"), "giver", "left")
            .groupBy("key")
            .agg(updated_score)
        )
        if iteration % _RANK_STEPS_PER_CHECKPOINT == 0:
            scores = checkpointed(scores)
    return nodes.join(scores.select("key.node", "score"), "node").select(
        "node", "score", "out_links"
    )


def relax_until_converged(
    initial: DataFrame,
    keys: Sequence[str],
    cost_cols: Sequence[str],
    expand: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Return the lowest-cost row per key that is reachable from `initial` by applying `expand` any number of times.

    Each iteration expands only the rows that improved in the previous one. The loop ends when no row improves.
    """
    labels = initial.withColumn("_improved", lit(True))
    while True:
        best, improved_count = checkpointed_with(
            keep_first(labels, keys, [*cost_cols, "_improved"]), "count_if(_improved)"
        )
        if not improved_count:
            return best.drop("_improved")
        candidates = expand(best.filter("_improved").drop("_improved")).withColumn(
            "_improved", lit(True)
        )
        labels = best.withColumn("_improved", lit(False)).unionByName(candidates)


def connected_components(edges: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Label each `node` of each key's undirected (`source`, `target`) graph with a representative of its `component`.

    Uses randomised contraction (Bögeholz, Brand and Todor, 2020): each iteration rehashes the nodes and merges every
    node into the minimum of itself and its neighbours. The graph shrinks by a constant fraction per iteration, even if
    it is one long chain.
    """

    def symmetrize(pairs: DataFrame) -> tuple[DataFrame, int]:
        bidirectional = pairs.selectExpr(
            *keys, "stack(2, source, target, target, source) AS (source, target)"
        )
        return checkpointed_with(
            bidirectional.filter("source != target").distinct(), "count(*)"
        )

    edges, edge_count = symmetrize(edges)
    components = edges.selectExpr(
        *keys, "source AS node", "source AS component"
    ).distinct()
    join_keys = {key: key for key in keys}
    for seed in itertools.count():
        if not edge_count:
            return components
        source_rank, target_rank = (
            f"named_struct('rank', xxhash64({endpoint}, {seed}), 'node', {endpoint})"
            for endpoint in ("source", "target")
        )
        representative = expr(
            f"min(least({source_rank}, {target_rank})).node AS merged"
        )
        merges = checkpointed(
            edges.groupBy(*keys, expr("source AS old")).agg(representative)
        )
        for endpoint in ("source", "target"):
            edges = (
                lookup(edges, merges, {**join_keys, "old": endpoint})
                .drop(endpoint)
                .withColumnRenamed("merged", endpoint)
            )
        edges, edge_count = symmetrize(edges)
        joined = lookup(components, merges, {**join_keys, "old": "component"})
        components = joined.selectExpr(
            *keys, "node", "coalesce(merged, component) AS component"
        )


def compute_chain_positions(links: DataFrame) -> DataFrame:
    """Given each `node` and its nullable `previous` node, return the `head` of its chain and its distance in `steps`.

    The input must be acyclic. Pointer jumping doubles the distance covered in each iteration, so a chain of a million
    nodes takes twenty iterations, and no chain has to fit in a single task.
    """
    initial_cols = named_columns(
        head="coalesce(previous, node)",
        steps="bigint(previous IS NOT NULL)",
        placed="previous IS NULL",
    )
    positions = links.select("node", *initial_cols)
    while True:
        positions, unresolved_count = checkpointed_with(
            positions, "count_if(NOT placed)"
        )
        if not unresolved_count:
            return positions.drop("placed")
        pointers = positions.selectExpr(
            "node", "struct(head, steps, placed) AS further"
        )
        joined = lookup(
            positions.filter("NOT placed"), pointers, {"node": "head"}, "inner"
        )
        updated = joined.selectExpr(
            "node", "further.head", "steps + further.steps AS steps", "further.placed"
        )
        positions = positions.filter("placed").union(updated)
