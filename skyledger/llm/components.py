"""Connected components over 64-bit node ids, using only built-in Spark functions."""

import itertools

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from skyledger.functions.base import named_columns
from skyledger.llm.steps import settled, materialize_to_parquet
from skyledger.operators.lookup import lookup
from skyledger.runtime.files import working_folder
from skyledger.runtime.measures import observe_metric
from skyledger.runtime.scratch import get_checkpoint_dir


def find_connected_components(
    edges: DataFrame, rows_per_task: int = 250_000
) -> DataFrame:
    """Return each `node` that a (`source`, `target`) edge connects to another, with a representative as `component`.

    Each iteration merges every node into the minimum of itself and its neighbours under a reseeded hash order, which
    shrinks any graph, even a long chain, by a constant fraction. The remaining edges and current component assignments
    are stored as one table in the checkpoint directory, and the partition count scales with its size. Minima are
    aggregated map-side before the shuffle, and adaptive query execution splits skewed joins on high-degree nodes.
    """
    spark = edges.sparkSession
    edges = edges.filter("source != target")
    symmetric_edges = edges.selectExpr(
        "stack(2, source, target, target, source) AS (source, target)"
    )
    graph = symmetric_edges.selectExpr(
        "stack(2, true, source, target, false, source, source) AS (is_link, source, target)"
    )
    graph = graph.distinct()
    with working_folder(spark, get_checkpoint_dir(spark), "components") as work_dir:
        for iteration in itertools.count():
            graph, get_counts = observe_metric(
                graph, "array(count(*), count_if(is_link))"
            )
            graph, (num_rows, num_edges) = (
                materialize_to_parquet(graph, f"{work_dir}/{iteration}"),
                get_counts(),
            )
            num_partitions = num_rows // rows_per_task + 1
            if not num_edges:
                return settled(
                    graph.selectExpr("source AS node", "target AS component")
                )
            graph = (
                _contract_edges(graph.coalesce(num_partitions), iteration)
                .distinct()
                .coalesce(num_partitions)
            )


def with_component(df: DataFrame, components: DataFrame, node_col: str) -> DataFrame:
    """Set `component` to the component of the node in `node_col`. An isolated node is its own component."""
    joined = lookup(
        df, components.selectExpr("node", "component AS _linked"), {"node": node_col}
    )
    return joined.withColumn("component", coalesce("_linked", node_col)).drop("_linked")


def _contract_edges(graph: DataFrame, seed: int) -> DataFrame:
    source_hash, target_hash = (
        f"xxhash64({seed}, {endpoint})" for endpoint in ("source", "target")
    )
    min_node = f"min_by(IF({source_hash} < {target_hash}, source, target), least({source_hash}, {target_hash}))"
    merges = (
        graph.filter("is_link")
        .groupBy(col("source").alias("old"))
        .agg(*named_columns(new=min_node))
    )
    graph = lookup(graph, merges, {"old": "source"}).selectExpr(
        "is_link", "IF(is_link, new, source) AS source", "target"
    )
    graph = lookup(graph, merges, {"old": "target"}).selectExpr(
        "is_link", "source", "coalesce(new, target) AS target"
    )
    return graph.filter("source != target OR NOT is_link")
