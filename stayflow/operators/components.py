"""Connected components using alternating large-star and small-star operations.

The algorithm is from Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The number of
iterations grows with the logarithm of a component's size rather than with its diameter, and the edge list
never grows.
"""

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

from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.scratch import materialize, release_materialized


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``component``, identified by the smallest node in that component.

    ``edges`` must have two columns of the same orderable type and no self-loops.
    """
    endpoint_cols = edges.columns
    parent_edges = materialize(
        edges.select(
            greatest(*endpoint_cols).alias("node"),
            least(*endpoint_cols).alias("parent"),
        )
    )
    while not _is_star_forest(parent_edges):
        previous_edges = parent_edges
        parent_edges = materialize(_small_star(_large_star(parent_edges)))
        release_materialized(previous_edges)
    roots = parent_edges.select(col("parent").alias("node"), "parent").distinct()
    return union_by_name([parent_edges, roots]).withColumnRenamed("parent", "component")


def _min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reattach each node's children to that node's smallest parent."""
    joined_df = lookup_join(
        edges, _min_parents(edges).withColumnRenamed("node", "parent"), "parent"
    )
    return joined_df.select(
        "node", coalesce("least", "parent").alias("parent")
    ).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep only each node's smallest parent, and attach the node's other parents to it."""
    new_child = when(col("parent") == col("least"), col("node")).otherwise(
        col("parent")
    )
    joined_df = lookup_join(edges, _min_parents(edges), "node")
    return joined_df.select(
        new_child.alias("node"), col("least").alias("parent")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a parent appears in exactly one edge."""
    endpoints_df = edges.select(
        posexplode(array("node", "parent")).alias("side", "end")
    )
    degrees_df = endpoints_df.groupBy("end").agg(
        count("*").alias("uses"), F.min("side").alias("side")
    )
    return degrees_df.filter((col("side") == 0) & (col("uses") > 1)).isEmpty()
