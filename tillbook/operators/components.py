"""Connected components, using the large-star/small-star algorithm of Kiveris et al. (SoCC 2014).

The number of iterations is logarithmic in the length of the longest path, the edge count never
grows, and no node's full adjacency list is collected in one place.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillbook.operators.joins import lookup
from tillbook.scratch import materialize, measured, stage


def _get_min_parent(edges: DataFrame, key: str) -> DataFrame:
    return edges.groupBy(F.col("node").alias(key)).agg(F.min("parent").alias("lowest"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    return lookup(edges, _get_min_parent(edges, "parent"), ["parent"], "left").select(
        "node",
        F.coalesce("lowest", "parent").alias("parent"),
        F.col("lowest").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's minimum parent, and connect its other parents to that minimum."""
    is_non_min_parent = F.col("parent") != F.col("lowest")
    return lookup(edges, _get_min_parent(edges, "node"), ["node"]).select(
        F.when(is_non_min_parent, F.col("parent"))
        .otherwise(F.col("node"))
        .alias("node"),
        F.col("lowest").alias("parent"),
        (F.col("moved") | is_non_min_parent).alias("moved"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for the graph given by the two-column edge list ``edges``.

    ``root`` is the minimum node of the component. Roots themselves have no row.
    """
    endpoints = edges.columns
    parent_edges = materialize(
        edges.select(
            F.greatest(*endpoints).alias("node"), F.least(*endpoints).alias("parent")
        )
        .filter(F.col("node") != F.col("parent"))
        .distinct()
    )
    while True:
        updated_edges = _small_star(_large_star(parent_edges))
        parent_edges, metrics = measured(
            updated_edges.groupBy("node", "parent").agg(
                F.bool_or("moved").alias("moved")
            ),
            stage,
            moved=F.count_if("moved"),
        )
        if not metrics["moved"]:
            return parent_edges.select("node", F.col("parent").alias("root"))
