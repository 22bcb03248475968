"""Connected components, both distributed over an edge DataFrame and in memory within a task."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, count, posexplode, when

from lapsewatch.llm.documents import store
from lapsewatch.operators.skew import skew_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Compute the connected components of edges from a ``high`` node to a smaller ``low`` node.

    Each component is returned as a star: every node except the smallest appears once as ``high``,
    with the smallest node as ``low``. This alternates the large-star and small-star steps of
    Kiveris et al. (2014), which never increase the edge count and in practice converge in a
    logarithmic number of iterations.
    """
    edges = store(edges.distinct())
    while not _is_star_forest(edges):
        edges = store(_small_star(store(_large_star(edges))))
    return edges


def merge_labels(labels: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Union the components of connected nodes, labelling each by its smallest node."""
    labels = labels.copy()
    while len(left):
        left, right = labels[left], labels[right]
        left, right = left[left != right], right[left != right]
        np.minimum.at(labels, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(labels, compressed := labels[labels]):
            labels = compressed
    return labels


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return store(edges.groupBy("high").agg(F.min("low").alias("least")))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its ``low`` endpoint."""
    min_neighbours_df = _min_neighbours(edges).withColumnRenamed("high", "low")
    return skew_join(edges, min_neighbours_df, ["low"]).select(
        "high", coalesce("least", "low").alias("low")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to its minimum neighbour."""
    new_high = when(col("low") > col("least"), col("low")).otherwise(col("high"))
    joined_df = skew_join(edges, _min_neighbours(edges), ["high"])
    return joined_df.select(
        new_high.alias("high"), col("least").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints_df = edges.select(
        posexplode(array("low", "high")).alias("is_high", "node")
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.max("is_high").alias("is_high"), count("*").alias("links")
    )
    return nodes_df.filter("is_high = 1 and links > 1").count() == 0
