"""Compute aggregates over the connected components of a graph."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce

from hemline.operators.components import connected_components
from hemline.operators.joins import lookup_join
from hemline.runtime import materialize


def with_group_summary(
    nodes: DataFrame, edges: DataFrame, summary: Mapping[str, Column]
) -> DataFrame:
    """Add to each node the ``summary`` aggregates of its connected component.

    ``nodes`` has a unique ``node`` column, and ``edges(source, target)`` connects nodes. A node
    without edges forms its own component.
    """
    labelled = nodes.join(connected_components(edges), "node", "left")
    membership = materialize(
        labelled.withColumn("component", coalesce("component", "node"))
    )
    aggregates = (expr.alias(name) for name, expr in summary.items())
    component_stats = membership.groupBy("component").agg(*aggregates)
    return lookup_join(membership, materialize(component_stats), ["component"]).drop(
        "component"
    )
