"""Graph algorithms that finish in a logarithmic number of iterations, even on long paths."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, xxhash64

from specloom.operators.skew import HotKeys, skew_join
from specloom.workspace import materialize, truncate_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the undirected ``source, target`` edges with its ``component``.

    Each iteration relabels every node with the ID of its lowest-hash neighbour. Nodes with the same label
    are contracted, so the graph shrinks by a constant factor per iteration until no edges remain.
    """
    symmetric_edges = edges.select("source", "target").union(
        edges.select("target", "source")
    )
    graph = materialize(symmetric_edges.distinct())
    label_maps = []
    for iteration in count():
        n_edges = graph.count()
        if n_edges == 0:
            break
        label_map = truncate_lineage(_choose_node_labels(graph, iteration), iteration)
        label_maps.append((label_map, n_edges))
        graph = truncate_lineage(
            _contract(graph, label_map, HotKeys.of(graph, ["source"], n_edges)),
            iteration,
        )

    labels = graph.toDF("node", "component")
    for label_map, n_edges in reversed(label_maps):
        hot = HotKeys.of(label_map, ["target"], n_edges)
        joined = skew_join(
            label_map,
            labels.toDF("target", "component"),
            ["target"],
            spread_by=["node"],
            hot=hot,
        )
        labels = joined.selectExpr("node", "coalesce(component, target) AS component")
    return materialize(labels)


def _choose_node_labels(graph: DataFrame, iteration: int) -> DataFrame:
    """Map each node to its lowest-hash neighbour.

    A node may keep its own label only on odd iterations: that is needed to merge a pair, but only halves a star graph.
    """
    neighbour, node = (
        struct(xxhash64(endpoint, lit(iteration)), col(endpoint).alias("name"))
        for endpoint in ("target", "source")
    )
    min_by_hash = F.min(least(neighbour, node) if iteration % 2 else neighbour)
    return graph.groupBy(col("source").alias("node")).agg(
        min_by_hash["name"].alias("target")
    )


def _contract(graph: DataFrame, label_map: DataFrame, hot: HotKeys) -> DataFrame:
    # Edges are stored in both directions, so source and target have the same hot keys.
    for endpoint, opposite in (("source", "target"), ("target", "source")):
        graph = skew_join(
            graph,
            label_map.toDF(endpoint, f"new_{endpoint}"),
            [endpoint],
            spread_by=[opposite],
            hot=hot,
        )
    return (
        graph.selectExpr("new_source AS source", "new_target AS target")
        .filter("source != target")
        .distinct()
    )


def follow_pointers(pointers: DataFrame) -> DataFrame:
    """Resolve each distinct ``node`` to its terminal ``target`` and return ``node, target, hops, is_loop``.

    A target is terminal if it is not itself a node. Pointer jumping doubles the jump length in each iteration.
    Once an iteration resolves no new paths, all remaining paths lead into a cycle.
    """
    paths = materialize(
        pointers.selectExpr("node", "target", "1L AS hops", "true AS is_open")
    )
    n_pending = paths.count()
    for iteration in count():
        pending = paths.filter("is_open")
        successors = paths.toDF("target", "next_target", "next_hops", "next_is_open")
        hot = HotKeys.of(pending, ["target"], n_pending)
        extended = skew_join(
            pending, successors, ["target"], spread_by=["node"], hot=hot
        ).selectExpr(
            "node",
            "coalesce(next_target, target) AS target",
            "hops + coalesce(next_hops, 0) AS hops",
            "coalesce(next_is_open, false) AS is_open",
        )
        paths = truncate_lineage(
            extended.unionByName(paths.filter("NOT is_open")), iteration
        )
        n_pending, prev_n_pending = paths.filter("is_open").count(), n_pending
        if n_pending in (0, prev_n_pending):
            return paths.withColumnRenamed("is_open", "is_loop")
