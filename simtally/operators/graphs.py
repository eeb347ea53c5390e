"""Iterative graph algorithms for grouping transitively linked values.

Both algorithms converge in a number of iterations logarithmic in the longest path. Each iteration
is checkpointed to shared storage, replacing the previous one, so query plans stay short and a lost
executor costs only one iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    struct,
    when,
)

from simtally.operators.joins import skew_aware_join, plan_salting
from simtally.sources.files import IntermediateTables


def find_tree_roots(edges: DataFrame) -> DataFrame:
    """Return each node's ``root`` and depth (``steps``) in a forest of ``(node, parent)`` edges.

    Uses pointer jumping: each iteration replaces a node's pointer with its ancestor's, doubling
    the distance covered. Roots have no parent edge and are omitted from the result.
    """
    checkpoints = IntermediateTables(edges.sparkSession, "roots")
    pointers = checkpoints.store(
        edges.toDF("node", "root").withColumns({"steps": lit(1), "settled": lit(False)})
    )
    while not pointers.filter(~col("settled")).isEmpty():
        ancestors = pointers.select(
            col("node").alias("root"),
            struct("root", "steps", "settled").alias("onward"),
        )
        updated = skew_aware_join(
            pointers.filter(~col("settled")), ancestors, "root", "left"
        ).select(
            "node",
            coalesce("onward.root", "root").alias("root"),
            (col("steps") + coalesce("onward.steps", lit(0))).alias("steps"),
            coalesce("onward.settled", lit(True)).alias("settled"),
        )
        pointers = checkpoints.supersede(
            pointers.filter("settled").unionByName(updated)
        )
    return pointers.drop("settled")


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` pairs, where ``root`` is the smallest node in the component.

    ``edges`` is a two-column table of undirected edges. Alternates the large-star and small-star
    steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014), until every
    component is a star. Roots are omitted from the result.
    """
    valid_edges = edges.toDF("one", "other").filter(col("one") != col("other"))
    node = col("node")
    root = col("root")
    min_node = col("least")
    checkpoints = IntermediateTables(edges.sparkSession, "components")
    # Orient every edge from the larger node to the smaller one.
    stars = checkpoints.store(
        valid_edges.select(greatest("one", "other"), least("one", "other"))
        .toDF("node", "root")
        .distinct()
    )
    while True:
        symmetric_edges = stars.union(stars.select(root, node))
        degrees = symmetric_edges.groupBy(node).agg(
            least(node, F.min(root)).alias("least"), count("*").alias("degree")
        )
        if degrees.filter((min_node < node) & (col("degree") > 1)).isEmpty():
            return stars

        salting_plan = plan_salting(["node"], symmetric_edges)
        # Large-star: connect each node's larger neighbours to the minimum of its neighbourhood.
        larger_neighbours = salting_plan.join(
            symmetric_edges.filter(root > node), degrees
        )
        large_star = larger_neighbours.select(
            root.alias("node"), min_node.alias("root")
        )
        # Small-star: connect each node and its smaller neighbours to the minimum among them.
        smaller_neighbours = salting_plan.join(
            large_star, large_star.groupBy(node).agg(F.min(root).alias("least"))
        )
        relinked_node = when(root == min_node, node).otherwise(root)
        stars = checkpoints.supersede(
            smaller_neighbours.select(
                relinked_node.alias("node"), min_node.alias("root")
            ).distinct()
        )
