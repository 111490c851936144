"""Connected components using the large-star/small-star algorithm (Kiveris et al., 2014).

Each step is an aggregation and a salted join, so no task holds a node's full adjacency list,
whatever its degree. The edge count never grows, and a chain of n nodes converges in about log2(n)
iterations.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from coldlake.operators.joins import lookup_join
from coldlake.runtime import materialize, materialize_result


def connected_components(raw_edges_df: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, the smallest node reachable from it.

    The input is an edge list with two columns of the same type. Edges are undirected and may be
    duplicated; those with a null endpoint are ignored. A component's smallest node has no row.
    """
    endpoints_df = raw_edges_df.toDF("one", "other").filter("one != other")
    directed_df = endpoints_df.selectExpr(
        "greatest(one, other) AS node", "least(one, other) AS parent"
    )
    edges_df = materialize(directed_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = materialize_result(
            raw_edges_df.sparkSession, partial(_contract_stars, edges_df)
        )
    return edges_df.withColumnRenamed("parent", "component")


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node is either a root or a leaf with exactly one parent."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, parent, 0) AS (node, upward)")
    roles_df = endpoints_df.groupBy("node").agg(
        F.expr("sum(upward) + max(1 - upward) AS roles")
    )
    return not roles_df.filter("roles > 1").count()


def _contract_stars(edges_df: DataFrame) -> DataFrame:
    return _small_star(materialize(_large_star(edges_df)))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Reattach each node's children to its smallest parent."""
    grandparents_df = _min_parents(edges_df).withColumnRenamed("node", "parent")
    joined_df = lookup_join(edges_df, grandparents_df, ["parent"], "left")
    return joined_df.select(
        "node", F.coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Attach each node and its other parents to its smallest parent."""
    joined_df = lookup_join(edges_df, _min_parents(edges_df), ["node"], "inner")
    reparented_df = joined_df.selectExpr(
        "if(parent = least, node, parent) AS node", "least AS parent"
    )
    return reparented_df.distinct()


def _min_parents(edges_df: DataFrame) -> DataFrame:
    return materialize(edges_df.groupBy("node").agg(F.min("parent").alias("least")))
