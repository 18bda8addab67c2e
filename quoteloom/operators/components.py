"""Connected components by alternating large-star and small-star steps.

Based on Kiveris et al., "Connected Components in MapReduce and Beyond" (2014): the number of iterations
grows logarithmically with path length, and the number of edges never increases.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quoteloom.operators.joins import lookup_join
from quoteloom.session import materialize


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label each distinct `id` with its component's minimum id (`group_id`) and size (`group_size`).

    `edges` has the columns `id_a` and `id_b`. An isolated vertex forms a component of size one.
    """
    parents = least_connected(edges)
    members = vertices.join(parents, "id", "left").select(
        "id", F.coalesce("parent", "id").alias("group_id")
    )
    sizes = parents.groupBy(F.col("parent").alias("group_id")).agg(
        (F.count("*") + 1).alias("group_size")
    )
    members_with_size = lookup_join(members, sizes, ["group_id"])
    return members_with_size.select(
        "id", "group_id", F.coalesce("group_size", F.lit(1)).alias("group_size")
    )


def least_connected(undirected_edges: DataFrame) -> DataFrame:
    """Return each non-root `id` with its component's minimum id as `parent`. The result is materialized."""
    directed_edges = undirected_edges.select(
        F.greatest("id_a", "id_b").alias("id"), F.least("id_a", "id_b").alias("parent")
    )
    edges = materialize(directed_edges.where(F.col("id") != F.col("parent")).distinct())
    while not _is_star_forest(edges):
        edges = materialize(_small_star(materialize(_large_star(edges))))
    return edges


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex that has a parent has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("parent", "id")).alias("as_child", "id")
    )
    degrees = endpoints.groupBy("id").agg(
        F.max("as_child").alias("as_child"), F.count("*").alias("degree")
    )
    return degrees.where((F.col("as_child") == 1) & (F.col("degree") > 1)).isEmpty()


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("id").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to its parent's minimum parent, if there is one."""
    grandparents = _min_parents(edges).withColumnRenamed("id", "parent")
    joined = lookup_join(edges, grandparents, ["parent"])
    return joined.select("id", F.coalesce("least", "parent").alias("parent")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each vertex's minimum parent, and attach its other parents to that minimum."""
    joined = lookup_join(edges, _min_parents(edges), ["id"], "inner")
    child = F.when(F.col("parent") == F.col("least"), F.col("id")).otherwise(
        F.col("parent")
    )
    return joined.select(child.alias("id"), F.col("least").alias("parent")).distinct()
