"""Connected components using alternating large-star and small-star operations (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, when

from phreatic.frames import materialize_parquet
from phreatic.llm.keys import salted_join


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each node to the minimum node of its component, given ``node, parent`` edges with ``parent < node``.

    The minimum node itself gets no row. The number of iterations grows logarithmically with the size of the largest
    component, and each iteration is materialized to shared storage.
    """
    edges = materialize_parquet(edges.select("node", "parent").distinct())
    while (
        not _aggregate_nodes(edges)
        .filter("lowest IS NOT NULL AND members > 1")
        .isEmpty()
    ):
        edges = _small_star(_large_star(edges))
    return edges


def _aggregate_nodes(edges: DataFrame) -> DataFrame:
    """Return each node's minimum parent as ``lowest`` (null if it has none) and its degree as ``members``."""
    endpoints = edges.unionByName(
        edges.select(col("parent").alias("node")), allowMissingColumns=True
    )
    return endpoints.groupBy("node").agg(
        F.min("parent").alias("lowest"), count("*").alias("members")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to its minimum parent."""
    joined = salted_join(
        edges,
        _aggregate_nodes(edges).withColumnRenamed("node", "parent"),
        "parent",
        "node",
    )
    return materialize_parquet(
        joined.select("node", coalesce("lowest", "parent").alias("parent")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's other parents to its minimum parent."""
    joined = salted_join(edges, _aggregate_nodes(edges), "node", "parent")
    child = when(col("parent") == col("lowest"), col("node")).otherwise(col("parent"))
    return materialize_parquet(
        joined.select(child.alias("node"), col("lowest").alias("parent")).distinct()
    )
