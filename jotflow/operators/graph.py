"""Graph algorithms implemented as iterative joins.

Each iteration is materialized to keep query plans short and limit recomputation after executor loss.
"""

from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, least

from jotflow.operators.skew import join_lookup
from jotflow.session import materialize


def link_within_groups(memberships: DataFrame) -> DataFrame:
    """Convert (bucket, node) rows into edges (a, b) that connect the nodes in each bucket.

    Every node is linked to the smallest node in its bucket, producing one edge per node instead of one per pair.
    """
    hubs = (
        memberships.groupBy("bucket")
        .agg(F.min("node").alias("b"), F.max("node").alias("last"))
        .filter("b <> last")
    )
    linked = join_lookup(
        memberships, materialize(hubs.drop("last")), ["bucket"], spread_by="node"
    )
    return linked.filter("node <> b").selectExpr("node AS a", "b")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with the representative node of its ``component``, given edges (a, b) without self-loops.

    Each iteration contracts every node into the lowest-hash node among itself and its neighbours,
    then relabels the edges. The hash seed changes per iteration, so the graph shrinks by a constant
    fraction regardless of topology, and even a long chain converges in O(log n) iterations.
    See Bögeholz, Brand and Todor, "In-database connected component analysis" (2020).
    """
    mappings = []
    edges = materialize(_normalize_edges(edges))
    for seed in count():
        if edges.isEmpty():
            break
        symmetric_edges = edges.selectExpr(
            "inline(array(struct(a, b), struct(b AS a, a AS b)))"
        )
        # The first iteration orders by node value, so a star centred on its smallest node contracts in one step.
        ranks = {
            endpoint: f"xxhash64({seed}, {endpoint})" if seed else "0"
            for endpoint in ("a", "b")
        }
        min_endpoint = least(
            *(
                expr(f"struct({rank} AS rank, {endpoint} AS node)")
                for endpoint, rank in ranks.items()
            )
        )
        mapping = materialize(
            symmetric_edges.groupBy(col("a").alias("node")).agg(
                F.min(min_endpoint)["node"].alias("component")
            )
        )
        mappings.append(mapping)
        edges = materialize(
            _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", mapping, edges), "b", mapping, edges
                )
            )
        )
    if not mappings:
        return edges.selectExpr("a AS node", "b AS component")
    components = mappings.pop()
    for mapping in reversed(mappings):
        components = materialize(
            _relabel_nodes(mapping, "component", components, mapping)
        )
    return components


def nearest_sources(memberships: DataFrame, sources: DataFrame) -> DataFrame:
    """Find each reachable ``node``'s nearest ``source`` and distance in ``hops``. Ties go to the smallest source.

    Args:
        memberships: Rows of (bucket, node). Nodes that share a bucket are one hop apart. The breadth-first
            search traverses buckets to avoid generating all node pairs within a bucket.
        sources: Distinct node values to start the search from.
    """
    memberships = materialize(memberships)
    levels = [materialize(sources.selectExpr("node", "node AS source"))]
    while not levels[-1].isEmpty():
        frontier_memberships = join_lookup(
            memberships, levels[-1], ["node"], spread_by="bucket"
        )
        frontier_buckets = materialize(
            frontier_memberships.groupBy("bucket").agg(F.min("source").alias("source"))
        )
        candidates = join_lookup(
            memberships, frontier_buckets, ["bucket"], spread_by="node"
        )
        # A neighbour of the frontier is unvisited unless it is in the frontier or the previous level.
        visited = reduce(DataFrame.union, levels[-2:])
        nearest = candidates.groupBy("node").agg(F.min("source").alias("source"))
        levels.append(materialize(nearest.join(visited, "node", "left_anti")))
    levels_with_hops = (
        level.selectExpr("node", f"{hops} AS hops", "source")
        for hops, level in enumerate(levels)
    )
    return reduce(DataFrame.union, levels_with_hops)


def _normalize_edges(edges: DataFrame) -> DataFrame:
    return (
        edges.filter("a <> b")
        .selectExpr("least(a, b) AS a", "greatest(a, b) AS b")
        .distinct()
    )


def _relabel_nodes(
    pairs: DataFrame, column: str, mapping: DataFrame, like: DataFrame
) -> DataFrame:
    """Replace the nodes in one column of a two-column DataFrame with their representatives from ``mapping``."""
    (other_column,) = set(pairs.columns) - {column}
    labels = mapping.selectExpr(f"node AS {column}", "component AS merged")
    joined = join_lookup(
        pairs, labels, [column], "left", spread_by=other_column, like=like
    )
    return joined.selectExpr(other_column, f"coalesce(merged, {column}) AS {column}")
