"""Connected components using alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tilevitals.llm.workspace import Workspace


def connected_components(edge_list: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each non-root `node` in a two-column edge list to its `root`, the smallest node in its component.

    The number of iterations is logarithmic in component size. Neighbours are only aggregated to their minimum
    or joined with it, so the adjacency list of a high-degree node is never collected in a single task.
    """
    src_col, dst_col = edge_list.columns
    edges = edge_list.select(
        F.greatest(src_col, dst_col).alias("node"),
        F.least(src_col, dst_col).alias("root"),
    )
    edges = edges.where(F.col("node") != F.col("root"))
    while not _is_star_forest(edges):
        edges = workspace.store(
            _small_star(workspace.store(_large_star(edges, workspace)), workspace)
        )
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that every node with an edge to a smaller node has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("root", "node")).alias("points", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), F.count("*").alias("n")
    )
    return degrees.where("points = 1 AND n > 1").count() == 0


def _find_min_neighbours(edges: DataFrame, workspace: Workspace) -> DataFrame:
    return workspace.store(edges.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = _find_min_neighbours(edges, workspace).withColumnRenamed(
        "node", "root"
    )
    return edges.join(min_neighbours, "root", "left").select(
        "node", F.coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    min_neighbours = _find_min_neighbours(edges, workspace)
    rewired_edges = (
        edges.join(min_neighbours, "node")
        .where(F.col("root") != F.col("lowest"))
        .select("root", "lowest")
    )
    return min_neighbours.union(rewired_edges).toDF("node", "root").distinct()
