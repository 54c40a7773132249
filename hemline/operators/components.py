"""Connected components of a graph of any size and diameter, by randomised contraction.

See Bögeholz, Brand and Todor, "In-database connected component analysis" (ICDE 2020). Each
iteration relabels every node to the lowest-hash node it is known to be connected to, then drops
the resulting self-loops. Every iteration eliminates a constant fraction of the nodes, so a chain
of n nodes takes O(log n) iterations rather than n.
"""

import math
from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, greatest, least, struct

from hemline.operators.joins import lookup_join
from hemline.runtime import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK
) -> DataFrame:
    """Find the components of ``edges(source, target)``. Node IDs must be non-null strings or integers.

    Returns ``(node, component)`` for each node connected to another node. The component label is
    an arbitrary node in that component.
    """
    edges = _canonicalize_edges(edges)
    endpoint_columns = ("source", "target")
    node_type = edges.schema["source"].dataType.simpleString()
    mapping_schema = f"node {node_type}, name {node_type}, lot long"
    mappings = []
    while edge_count := edges.count():
        num_partitions = math.ceil(edge_count / edges_per_task)
        partitioned_edges = (
            edges.repartitionByRange(num_partitions, *endpoint_columns)
            if num_partitions > 1
            else edges.coalesce(1)
        )
        mapping = materialize(
            partitioned_edges.mapInPandas(
                _make_contraction_task(seed=len(mappings)), mapping_schema
            )
            .groupBy("node")
            .agg(F.min(struct("lot", "name"))["name"].alias("name"))
        )
        mappings.append(mapping)
        if num_partitions == 1:
            break
        edges = _canonicalize_edges(
            _relabel_nodes(_relabel_nodes(edges, "source", mapping), "target", mapping)
        )
    if not mappings:
        return edges.toDF("node", "component")
    components = mappings.pop()
    for previous_mapping in reversed(mappings):
        components = materialize(_relabel_nodes(previous_mapping, "name", components))
    return components.toDF("node", "component")


def _canonicalize_edges(edges: DataFrame) -> DataFrame:
    """Deduplicate edges regardless of direction and drop self-loops."""
    endpoint_columns = ("source", "target")
    ordered = edges.select(
        least(*endpoint_columns).alias("source"),
        greatest(*endpoint_columns).alias("target"),
    )
    return materialize(ordered.where("source <> target").distinct())


def _relabel_nodes(df: DataFrame, column: str, mapping: DataFrame) -> DataFrame:
    joined = lookup_join(df, mapping.toDF(column, "_new_name"), [column], "left")
    return joined.withColumn(column, coalesce("_new_name", column)).drop("_new_name")


def _make_contraction_task(
    seed: int,
) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Build the ``mapInPandas`` function that contracts one partition of the edges.

    Partitions are evenly sized, so a high-degree node's edges can span many of them. Priorities are
    hashes of the node IDs, so task retries are deterministic.
    """

    def contract_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        edge_batches = list(batches)
        if not edge_batches:
            return
        endpoints, nodes = pd.factorize(pd.concat(edge_batches).to_numpy().ravel())
        node_hashes = pd.util.hash_array(nodes, categorize=False)
        priorities = pd.util.hash_array(node_hashes + np.uint64(seed)).view(np.int64)
        order = np.argsort(priorities)
        nodes = nodes[order]
        priorities = priorities[order]
        endpoints = np.argsort(order)[endpoints].reshape(-1, 2)
        root = np.arange(len(nodes))
        while len(endpoints):
            np.minimum.at(root, endpoints.max(axis=1), endpoints.min(axis=1))
            while not np.array_equal(root, root[root]):
                root = root[root]
            endpoints = root[endpoints]
            endpoints = endpoints[endpoints[:, 0] != endpoints[:, 1]]
        yield pd.DataFrame(
            {"node": nodes, "name": nodes[root], "lot": priorities[root]}
        )

    return contract_partition
