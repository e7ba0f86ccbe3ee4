"""Connected components via the alternating large-star/small-star method (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from shelfscore.llm.lookups import skew_aware_join
from shelfscore.session import checkpointed


def connected_components(raw_edges: DataFrame) -> DataFrame:
    """Map each ``node`` to its component ``root``, given edges between ``node`` and ``other``.

    The root is the smallest node in the component and has no row of its own. The number of
    iterations grows logarithmically with size, and no neighbourhood is collected in a single task.
    """
    src = greatest("node", "other").alias("node")
    dst = least("node", "other").alias("other")
    edges = checkpointed(
        raw_edges.filter(col("node") != col("other")).select(src, dst).distinct()
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.unionByName(edges.toDF("other", "node"))
        large_star = _with_min_neighbour(symmetric_edges).filter(
            col("other") > col("node")
        )
        edges = checkpointed(
            large_star.select(col("other").alias("node"), col("least").alias("other"))
        )
        new_src = when(col("other") == col("least"), col("node")).otherwise(
            col("other")
        )
        small_star = _with_min_neighbour(edges).select(
            new_src.alias("node"), col("least").alias("other")
        )
        edges = checkpointed(small_star.distinct())
    return edges.withColumnRenamed("other", "root")


def merge_components(components: DataFrame, merges: DataFrame) -> DataFrame:
    """Merge ``components`` according to ``merges``, the connected components of their roots.

    One component may cover much of the graph, so roots are updated with a salted join.
    """
    sizes = components.groupBy("root").agg(count("*").alias("n"))
    root_mapping = merges.select(
        col("node").alias("root"), col("root").alias("new_root")
    )
    root_updates = checkpointed(root_mapping.join(sizes, "root"))
    joined = skew_aware_join(components, root_updates, "root", "left", spread_by="node")
    remapped = joined.select("node", coalesce("new_root", "root").alias("root"))
    return checkpointed(remapped.unionByName(merges))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add ``least``, the minimum of each node and its neighbours."""
    min_neighbour = F.min(least("node", "other")).alias("least")
    node_stats = checkpointed(
        edges.groupBy("node").agg(min_neighbour, count("*").alias("n"))
    )
    return skew_aware_join(edges, node_stats, "node", spread_by="other")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has degree 1."""
    endpoints = edges.select(posexplode(array("other", "node")).alias("points", "end"))
    degrees = endpoints.groupBy("end").agg(
        F.max("points").alias("points"), count("*").alias("n")
    )
    return not degrees.filter((col("points") == 1) & (col("n") > 1)).count()
