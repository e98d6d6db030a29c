"""Connected components by iterative randomized contraction.

Each iteration merges nearby nodes and keeps only the edges between the merged nodes. The graph
shrinks by a constant factor per iteration, so even a chain of a billion nodes takes only a few
dozen iterations, each cheaper than the last. Based on Bögeholz, Brand and Todor,
"In-database connected component analysis" (2020).
"""

from pyspark.sql import DataFrame

from deskmart.operators.combine import aggregate
from deskmart.operators.skew import lookup_join
from deskmart.session import materialize

_EDGES_PER_TASK = 250_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a component to every node that `edges` (columns `a`, `b`) connects to another node.

    Returns a materialized DataFrame of `node` and `component`, the id of one of the component's nodes.
    """
    edges = materialize(_deduplicate_edges(edges))
    contractions = []
    while num_edges := edges.count():
        # Reduce partitions as the graph shrinks, so the many late iterations avoid the task overhead of the first.
        num_partitions = max(
            num_edges // _EDGES_PER_TASK,
            edges.sparkSession.sparkContext.defaultParallelism,
        )
        edges = edges.coalesce(num_partitions)
        leaders = _elect_leaders(edges, len(contractions), num_partitions)
        contractions.append((leaders, num_partitions))
        for end, other_end in (("a", "b"), ("b", "a")):
            edges = lookup_join(edges, leaders.toDF(end, "leader"), [end]).selectExpr(
                f"leader AS {end}", other_end
            )
        edges = materialize(_deduplicate_edges(edges).coalesce(num_partitions))

    labels = contractions.pop()[0] if contractions else edges.limit(0)
    for leaders, num_partitions in reversed(contractions):
        with_labels = lookup_join(
            leaders, labels.toDF("leader", "component"), ["leader"], "left"
        )
        labels = materialize(
            with_labels.selectExpr("node", "coalesce(component, leader)").coalesce(
                num_partitions
            )
        )
    return labels.toDF("node", "component")


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate undirected edges and drop self-loops."""
    return (
        edges.filter("a != b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _elect_leaders(edges: DataFrame, seed: int, num_partitions: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour or that neighbour's lowest-hash neighbour, whichever hashes lower.

    The second hop collapses a whole star in one iteration, which matters for high-degree nodes.
    """

    def hash_node(node: str) -> str:
        return f"xxhash64({seed}, {node})"

    symmetric_edges = edges.selectExpr("stack(2, a, b, b, a) AS (node, neighbour)")
    min_neighbour_expr = f"min(struct({hash_node('neighbour')}, neighbour)).neighbour"
    one_hop = materialize(
        aggregate(symmetric_edges, ["node"], near=min_neighbour_expr).coalesce(
            num_partitions
        )
    )
    two_hop = lookup_join(one_hop, one_hop.toDF("near", "far"), ["near"])
    leaders = two_hop.selectExpr(
        "node", f"if({hash_node('near')} <= {hash_node('far')}, near, far) AS leader"
    )
    return materialize(leaders.coalesce(num_partitions))
