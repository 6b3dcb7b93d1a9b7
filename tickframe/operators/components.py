"""Connected components of a graph given as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickframe.operators import Materializer


def _replace_with_parents(df: DataFrame, column: str, parents: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its parent, if it has one."""
    joined = df.join(parents.toDF(column, "_parent"), column, "left")
    return joined.withColumn(column, F.coalesce("_parent", column)).select(*df.columns)


def _find_roots(parents: DataFrame, materialize: Materializer) -> DataFrame:
    """Resolve each node of a forest to its root by pointer jumping, halving path lengths in each iteration."""
    parents = materialize(parents)
    while not parents.join(
        parents.select(F.col("node").alias("parent")), "parent", "left_semi"
    ).isEmpty():
        parents = materialize(_replace_with_parents(parents, "parent", parents))
    return parents


def connected_components(edges: DataFrame, materialize: Materializer) -> DataFrame:
    """Label each ``node`` in the two-column ``edges`` with its ``component``, identified by its smallest node.

    Each iteration merges every node into its smallest neighbour and contracts the graph, so the number of iterations
    is logarithmic in the length of the longest path.
    """
    edges = edges.toDF("a", "b")
    labels = (
        edges.select(F.explode(F.array("a", "b")).alias("node"))
        .distinct()
        .withColumn("component", F.col("node"))
    )
    while True:
        non_loop_edges = edges.filter(F.col("a") != F.col("b"))
        edges = materialize(
            non_loop_edges.select(
                F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
            ).distinct()
        )
        if edges.isEmpty():
            return labels
        roots = _find_roots(
            edges.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")),
            materialize,
        )
        labels = _replace_with_parents(labels, "component", roots)
        edges = _replace_with_parents(
            _replace_with_parents(edges, "a", roots), "b", roots
        )
