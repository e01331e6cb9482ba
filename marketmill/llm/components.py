"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014).

Each step uses partial aggregation and a join whose skewed partitions Spark can split, so a component may contain any
fraction of the nodes. The number of steps is logarithmic in the size of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr

from marketmill.llm.workspace import Workspace
from marketmill.operators.joins import prepare_for_skew_join


def _find_min_parents(edges: DataFrame, join_key: str) -> DataFrame:
    return prepare_for_skew_join(
        edges.groupBy(col("child").alias(join_key)).agg(
            F.min("parent").alias("smallest")
        ),
        join_key,
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's parent with that parent's smallest parent, if it has one."""
    joined = edges.join(_find_min_parents(edges, "parent"), "parent", "left")
    return joined.selectExpr("child", "coalesce(smallest, parent) AS parent")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its other parents to its smallest parent."""
    joined = edges.join(_find_min_parents(edges, "child"), "child")
    return joined.selectExpr(
        "if(parent = smallest, child, parent) AS child", "smallest AS parent"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    endpoints = edges.selectExpr(
        "stack(2, child, true, parent, false) AS (node, is_child)"
    )
    return (
        endpoints.groupBy("node")
        .agg(expr("any(is_child) AND count(*) > 1 AS inside"))
        .filter("inside")
        .count()
        == 0
    )


def find_connected_components(pairs: DataFrame, workspace: Workspace) -> DataFrame:
    """Given edges ``(one, other)``, map each node (``child``) to the smallest node in its component (``parent``).

    The smallest node of a component has no row of its own.
    """
    directed = pairs.filter("one != other").selectExpr(
        "greatest(one, other) AS child", "least(one, other) AS parent"
    )
    edges = workspace.store(directed.distinct())
    while not _is_star_forest(edges):
        edges = workspace.store(_small_star(_large_star(edges)))
    return edges


def relabel(df: DataFrame, node_col: str, components: DataFrame) -> DataFrame:
    """Replace each node in ``node_col`` with the smallest node in its component.

    ``components`` is the output of :func:`find_connected_components`.
    """
    joined = df.join(components.withColumnRenamed("child", node_col), node_col, "left")
    return joined.withColumn(node_col, coalesce("parent", node_col)).drop("parent")
