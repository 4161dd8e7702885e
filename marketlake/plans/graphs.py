"""Graph traversals using iterative joins, with an iteration count logarithmic in path length."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from marketlake.plans.joins import lookup_join
from marketlake.plans.workspace import materialize


def follow_chains(edges: DataFrame) -> DataFrame:
    """Follow ``node -> target`` edges, one per node, until a target has no outgoing edge.

    Returns ``node``, its final ``target`` and the number of ``hops``; the last two are null if the
    path enters a cycle. Each iteration doubles the distance covered (pointer jumping).
    """
    paths = edges.select(
        "node",
        "target",
        F.lit(1).cast("bigint").alias("hops"),
        F.lit(False).alias("ended"),
    )
    n_unresolved = None
    while True:
        next_paths = paths.toDF("target", "next_target", "next_hops", "next_ended")
        extended_paths = paths.join(next_paths, "target", "left").select(
            "node",
            F.coalesce("next_target", "target").alias("target"),
            (F.col("hops") + F.coalesce("next_hops", F.lit(0))).alias("hops"),
            F.coalesce("next_ended", F.lit(True)).alias("ended"),
        )
        paths = materialize(extended_paths)
        prev_n_unresolved = n_unresolved
        n_unresolved = paths.filter("NOT ended").count()
        # Each iteration resolves at least one acyclic path, so no progress means only cycles remain.
        if n_unresolved in (0, prev_n_unresolved):
            break
    result_cols = [
        F.when(F.col("ended"), F.col(name)).alias(name) for name in ("target", "hops")
    ]
    return paths.select("node", *result_cols)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of a two-column edge list with the minimum node in its ``component``.

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). The edge count never increases, and the neighbours of a
    high-degree node are only aggregated to their minimum, never collected into a list.
    """
    src_col, dst_col = edges.columns
    edges = materialize(
        edges.select(
            F.greatest(src_col, dst_col).alias("high"),
            F.least(src_col, dst_col).alias("low"),
        )
        .filter("high != low")
        .distinct()
    )
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if edges.filter("moved").isEmpty():
            break
    leaves = edges.select(F.col("high").alias("node"), F.col("low").alias("component"))
    return leaves.union(edges.select("low", "low").distinct())


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum neighbour of its lower endpoint."""
    min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "least")
    return lookup_join(edges, min_neighbours, "low", "left").select(
        "high",
        F.coalesce("least", "low").alias("low"),
        F.col("least").isNotNull().alias("moved"),
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all its lower neighbours to its minimum neighbour."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    is_rewired = F.col("low") != F.col("least")
    return (
        lookup_join(edges, min_neighbours, "high")
        .groupBy(
            F.when(is_rewired, F.col("low")).otherwise(F.col("high")).alias("high"),
            F.col("least").alias("low"),
        )
        .agg(F.bool_or(F.col("moved") | is_rewired).alias("moved"))
    )
