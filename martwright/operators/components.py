"""Connected components using alternating large-star and small-star steps.

Implements the algorithm from Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
The edge count never grows, and a chain of n nodes converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martwright.operators.joins import lookup_join
from martwright.session import get_shuffle_partitions
from martwright.storage.scratch import release_spilled, spilled


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``(a, b)``, map each ``node`` to its ``root``, the minimum node in its component.

    Roots and nodes that have only self-loops are omitted from the result.
    """
    current_edges = spilled(
        edges.filter("a != b").selectExpr(
            "greatest(a, b) as node", "least(a, b) as root"
        )
    )
    while True:
        unconverged_nodes = spilled(_find_unconverged_nodes(current_edges))
        if not (max_degree := unconverged_nodes.agg(F.max("links")).first()[0]):
            return current_edges
        previous_edges = current_edges
        current_edges = spilled(
            _small_star(
                _large_star(current_edges, unconverged_nodes), current_edges, max_degree
            )
        )
        release_spilled(previous_edges, unconverged_nodes)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes with multiple roots, or both a root and children, with out-degree ``links`` and minimum root ``least``.

    Most nodes converge quickly, so the result is usually small enough to broadcast.
    """
    return (
        edges.selectExpr("stack(2, node, root, root, null) as (node, root)")
        .groupBy("node")
        .agg(
            F.expr("count(root) as links"),
            F.expr("count(*) as ends"),
            F.expr("min(root) as least"),
        )
        .filter("links > 0 and ends > 1")
    )


def _large_star(edges: DataFrame, unconverged_nodes: DataFrame) -> DataFrame:
    """Replace the smaller endpoint of each edge with that endpoint's minimum neighbour."""
    min_neighbours = unconverged_nodes.selectExpr("node as root", "least")
    return lookup_join(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(least, root) as root"
    )


def _small_star(edges: DataFrame, keys_like: DataFrame, max_degree: int) -> DataFrame:
    """Connect each node and all its smaller neighbours to the minimum among them.

    Uses a single shuffle unless a node has more edges than an average task would process.
    """
    if max_degree <= keys_like.count() / get_shuffle_partitions(edges.sparkSession):
        with_min_root = (
            edges.repartition("node")
            .distinct()
            .withColumn("least", F.expr("min(root) over (partition by node)"))
        )
    else:
        min_roots = edges.groupBy("node").agg(F.min("root").alias("least"))
        with_min_root = lookup_join(
            edges.distinct(), min_roots, ["node"], "inner", keys_like=keys_like
        )
    return with_min_root.selectExpr(
        "if(root = least, node, root) as node", "least as root"
    )
