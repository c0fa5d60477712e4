"""Connected components of a graph given as an edge list of IDs.

This follows the alternating star algorithm of Kiveris et al., "Connected Components in MapReduce
and Beyond" (2014), which needs about log(n) iterations even for a single long chain. The small-star
step is extended so that each task contracts all components within its own partition. Small and
nearly converged graphs therefore finish early.
"""

import math
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    pmod,
    shiftright,
)

from tarmac.operators.skew import salted_join
from tarmac.session import IterationCheckpoint
from tarmac.tasks import Batches

# Target number of edges per task. A task buffers at most about twice this many at a time.
LINKS_PER_TASK = 500_000


def assign_connected_components(
    nodes: DataFrame, id_column: str, edges: DataFrame
) -> DataFrame:
    """Assign each node a `group_id` (the smallest ID in its component) and a `group_size`.

    Args:
        nodes: One row per ID. An isolated node forms a component of size one.
        edges: Undirected pairs of IDs (`node`, `other`).
    """
    roots = find_component_roots(edges)
    sizes = roots.groupBy("root").agg((count("*") + 1).alias("group_size"))
    components = salted_join(roots, sizes, "root", spread_by="node").unionByName(
        sizes.withColumn("node", col("root"))
    )
    return nodes.join(components, col(id_column) == col("node"), "left").select(
        id_column,
        coalesce("root", id_column).alias("group_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
    )


def find_component_roots(edges: DataFrame) -> DataFrame:
    """Return (`node`, `root`) for each non-root node. The root is a component's smallest ID."""
    node = col("node")
    other = col("other")
    smallest = col("smallest")
    directed_edges = edges.filter(node != other).select(
        greatest(node, other).cast("long").alias("node"),
        least(node, other).cast("long").alias("other"),
    )
    # Reducing locally leaves each node few smaller neighbours per task, avoiding shuffle skew.
    checkpoint = IterationCheckpoint(_reduce_edges_per_partition(directed_edges))
    directed_edges = checkpoint.rows
    while True:
        # The edge count never grows. Connected IDs are often close, so co-locate blocks of 1024.
        num_tasks = max(math.ceil(checkpoint.rows.count() / LINKS_PER_TASK), 1)
        partitioned = directed_edges.repartitionById(
            num_tasks, pmod(F.hash(shiftright(node, 10)), num_tasks)
        )
        directed_edges = checkpoint.advance(
            _reduce_edges_per_partition(partitioned.sortWithinPartitions("node"))
        )
        reversed_edges = directed_edges.select(other.alias("node"), node.alias("other"))
        neighbour_bounds = (
            directed_edges.unionByName(reversed_edges)
            .groupBy("node")
            .agg(F.min(other).alias("smallest"), F.max(other).alias("largest"))
        )
        # Converged when all components are stars: a node with a smaller neighbour has no others.
        if neighbour_bounds.filter(
            (smallest < node) & (smallest != col("largest"))
        ).isEmpty():
            return directed_edges.select("node", other.alias("root")).distinct()
        directed_edges = salted_join(
            reversed_edges, neighbour_bounds, "node", spread_by="other"
        ).select(other.alias("node"), least(node, smallest).alias("other"))


def compute_spanning_edges(chunks: Iterable[np.ndarray]) -> Batches:
    """Reduce edges while preserving connectivity, linking each ID to its smallest locally known root.

    Args:
        chunks: The edges of one partition, as arrays of shape (2, n).
    """
    buffer, edge_count = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        edge_count += chunk.shape[1]
        if edge_count >= 2 * LINKS_PER_TASK:
            buffer = [_link_to_local_roots(buffer)]
            edge_count = buffer[0].shape[1]
            if edge_count >= LINKS_PER_TASK:
                yield pa.record_batch(list(buffer.pop()), ["node", "other"])
                edge_count = 0
    if edge_count:
        yield pa.record_batch(list(_link_to_local_roots(buffer)), ["node", "other"])


def _reduce_edges_per_partition(edges: DataFrame) -> DataFrame:
    def to_arrays(batches: Batches) -> Iterator[np.ndarray]:
        return (
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        )

    return edges.mapInArrow(
        lambda batches: compute_spanning_edges(to_arrays(batches)), edges.schema
    )


def _link_to_local_roots(chunks: list[np.ndarray]) -> np.ndarray:
    ids, endpoints = np.unique(np.concatenate(chunks, axis=1), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(ids))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(parent, grandparent := parent[parent]):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    is_non_root = ids != ids[parent]
    return np.stack([ids[is_non_root], ids[parent[is_non_root]]])
