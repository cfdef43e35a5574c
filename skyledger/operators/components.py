"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, greatest, least, when

from skyledger.operators.keyed import join_skewed
from skyledger.scratch import materialize, workspace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` with the minimum node id of its `component`, omitting the minimum node itself.

    `input_edges` has two columns of node ids. The number of iterations is logarithmic in the length
    of the longest path, and no iteration increases the number of edges.
    """
    src_column, dst_column = input_edges.columns
    edges = input_edges.select(
        greatest(src_column, dst_column).alias("high"),
        least(src_column, dst_column).alias("low"),
    )
    with workspace(input_edges.sparkSession) as checkpoint:
        edges = checkpoint(edges.filter("high != low").distinct())
        while not _is_star_forest(edges):
            edges = checkpoint(_small_star(checkpoint(_large_star(edges))))
        return materialize(edges.toDF("node", "component"))


def _find_min_neighbours(edges: DataFrame, node_alias: str) -> DataFrame:
    return edges.groupBy(col("high").alias(node_alias)).agg(
        F.min("low").alias("lowest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    joined = join_skewed(edges, _find_min_neighbours(edges, "low"), ["low"], "left")
    return joined.select("high", coalesce("lowest", "low").alias("low")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node and its smaller neighbours to the smallest of them."""
    joined = join_skewed(edges, _find_min_neighbours(edges, "high"), ["high"])
    reconnected_node = when(col("low") == col("lowest"), col("high")).otherwise(
        col("low")
    )
    return joined.select(
        reconnected_node.alias("high"), col("lowest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a smaller neighbour has degree 1."""
    endpoints = edges.unpivot([], ["high", "low"], "end", "node")
    smaller_neighbour_count = count_if(col("end") == "high").alias("downward")
    degrees = endpoints.groupBy("node").agg(
        count("*").alias("links"), smaller_neighbour_count
    )
    return degrees.filter("downward > 0 AND links > 1").isEmpty()
