"""Distributed connected components for graphs that do not fit on one machine."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, when

from cabgrid.functions.values import explode_structs, make_struct
from cabgrid.session import IterationCheckpointer, materialize


def _parents(edges: DataFrame) -> DataFrame:
    """Return each node's minimum neighbour as `parent`, if it is smaller than the node.

    `is_leaf` is true when the parent is the node's only neighbour.
    """
    node = col("node")
    root = col("root")
    min_neighbour = F.min("neighbour")
    symmetric = explode_structs(
        make_struct(node=node, neighbour=root), make_struct(node=root, neighbour=node)
    )
    return (
        edges.select(symmetric)
        .groupBy("node")
        .agg(
            min_neighbour.alias("parent"),
            (min_neighbour == F.max("neighbour")).alias("is_leaf"),
        )
        .filter("parent < node")
    )


def component_roots(edge_list: DataFrame) -> DataFrame:
    """Map each `node` in a two-column edge list to `root`, the minimum node in its component.

    Roots themselves have no row. In each iteration, a node's minimum neighbour becomes its parent
    and inherits its other edges to smaller nodes, while the node is relinked to its grandparent
    (pointer jumping). Paths shrink geometrically until every component is a star, and no task
    ever needs all of a node's edges.
    """
    endpoint_cols = edge_list.columns
    node = greatest(*endpoint_cols).alias("node")
    root = least(*endpoint_cols).alias("root")
    is_parent_edge = col("root") == col("parent")
    edges = edge_list.select(node, root).filter("node != root")
    checkpointer = IterationCheckpointer()
    while True:
        edges = checkpointer.save(edges)
        parent_info = materialize(_parents(edges))
        parents = parent_info.select("node", "parent")
        if parent_info.filter("NOT is_leaf").isEmpty():
            return parents.toDF("node", "root")
        edges = (
            edges.join(parents, "node")
            .join(parents.toDF("root", "grandparent"), "root", "left")
            .select(
                when(is_parent_edge, col("node")).otherwise(col("root")).alias("node"),
                coalesce(when(is_parent_edge, col("grandparent")), "parent").alias(
                    "root"
                ),
            )
            .distinct()
        )


def merge_components(roots: DataFrame, new_edges: DataFrame) -> DataFrame:
    """Update a `component_roots` result with `new_edges` between its roots or new nodes.

    Only the new edges are processed iteratively; the other nodes are relabelled in a single join.
    """
    merged = component_roots(new_edges)
    joined = roots.join(merged.toDF("root", "new_root"), "root", "left")
    relabelled = joined.select("node", coalesce("new_root", "root").alias("root"))
    return materialize(relabelled.union(merged))
