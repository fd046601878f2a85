"""Connected components and reachability, with iterations logarithmic in the path length.

Every iteration is checkpointed, which truncates the lineage and means a lost executor costs at
most one iteration.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    isnotnull,
    least,
    lit,
    posexplode,
    when,
)

from hazelake.operators.joins import null_safe_join
from hazelake.sources.scratch import IterationCheckpoint


def with_connected_components(
    nodes: DataFrame,
    node_col: str,
    edges: DataFrame,
    output_col: str,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Add `output_col`, the smallest `node_col` id in each node's connected component.

    `edges` has the columns `a` and `b`, and each value of the `scope` columns is a separate
    graph. Edges are rewired until every component is a star around its smallest id, using the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and
    Beyond" (2014). No step collects a node's adjacency list or increases the edge count.
    """
    endpoints = [greatest("a", "b").alias("_high"), least("a", "b").alias("_low")]
    checkpoint = IterationCheckpoint()
    current_edges = checkpoint.materialize(
        edges.filter("a != b").select(*scope, *endpoints).distinct()
    )
    while not _is_star_forest(current_edges, scope):
        current_edges = checkpoint.materialize(
            _small_star(_large_star(current_edges, scope), scope)
        )
    roots = current_edges.withColumnRenamed("_high", node_col)
    labelled = null_safe_join(nodes, roots, [*scope, node_col], "left")
    return labelled.withColumn(output_col, coalesce("_low", node_col)).drop("_low")


def find_reachable_nodes(nodes: DataFrame) -> DataFrame:
    """Return the `node` ids reachable from the nodes marked `reached`, including those nodes.

    Each node has at most one successor, `jump`, which is null or the id of another row. Paths
    may be of any length and may contain cycles. Uses pointer jumping: each iteration marks the
    successors of the reached nodes and doubles every jump, until no new node is marked.
    """
    state = nodes.select("node", "jump", "reached", col("reached").alias("fresh"))
    checkpoint = IterationCheckpoint()
    while not state.filter("fresh").isEmpty():
        state = checkpoint.materialize(_pointer_jumping_step(state))
    return state.filter("reached").select("node")


def _pointer_jumping_step(state: DataFrame) -> DataFrame:
    """Run one iteration. Nodes without a successor join on their own id to avoid null-key skew."""
    targets = state.filter("reached").select(
        col("jump").alias("node"), lit(True).alias("hit")
    )
    next_hops = state.select(col("node").alias("via"), col("jump").alias("further"))
    return (
        state.join(targets.distinct(), "node", "left")
        .withColumn("via", coalesce("jump", "node"))
        .join(next_hops, "via")
        .select(
            "node",
            col("further").alias("jump"),
            (col("reached") | isnotnull("hit")).alias("reached"),
            (~col("reached") & isnotnull("hit")).alias("fresh"),
        )
    )


def _find_min_neighbours(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    return edges.groupBy(*scope, "_high").agg(F.min("_low").alias("_smallest"))


def _large_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Attach the larger neighbours of every node to its smallest neighbour."""
    min_neighbours = _find_min_neighbours(edges, scope).withColumnRenamed(
        "_high", "_low"
    )
    rewired = null_safe_join(edges, min_neighbours, [*scope, "_low"], "left")
    return rewired.select(*scope, "_high", coalesce("_smallest", "_low").alias("_low"))


def _small_star(edges: DataFrame, scope: Sequence[str]) -> DataFrame:
    """Attach every node and its smaller neighbours to the smallest of them."""
    joined = null_safe_join(
        edges, _find_min_neighbours(edges, scope), [*scope, "_high"]
    )
    new_high = when(col("_low") == col("_smallest"), col("_high")).otherwise(
        col("_low")
    )
    return joined.select(
        *scope, new_high.alias("_high"), col("_smallest").alias("_low")
    ).distinct()


def _is_star_forest(edges: DataFrame, scope: Sequence[str]) -> bool:
    """Check for convergence: every node that points to a smaller one has no other edge."""
    endpoints = edges.select(
        *scope, posexplode(array("_low", "_high")).alias("points", "node")
    )
    degrees = endpoints.groupBy(*scope, "node").agg(
        F.max("points").alias("points"), count("*").alias("edges")
    )
    return degrees.filter("points = 1 AND edges > 1").isEmpty()
