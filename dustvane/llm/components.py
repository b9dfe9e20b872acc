"""Connected components for graphs of any size, by contracting a bounded partition per task."""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dustvane.llm.arrays import mix64
from dustvane.llm.frames import count_chunks, salted_join, checkpoint_step

EDGES_PER_TASK = 2**20


def connected_components(
    edges: DataFrame, task_links: int = EDGES_PER_TASK, level: int = 0
) -> DataFrame:
    """Return each ``node`` in the edge list with its component's representative node as ``label``.

    ``edges`` is a materialized DataFrame with integer columns ``node`` and ``other``. It is hashed
    into partitions of about ``task_links`` edges, each contracted to its local components. Nodes
    shared between partitions connect their labels, giving a smaller graph to solve recursively.
    """
    num_partitions = count_chunks(edges.count(), task_links)

    def contract_partition(partition: pa.Table) -> pa.Table:
        nodes, labels = label_nodes(
            partition["node"].to_numpy(), partition["other"].to_numpy(), level
        )
        return pa.table({"node": nodes, "label": labels})

    edge_hash = F.xxhash64("node", "other", F.lit(level))
    partitioned_edges = edges.withColumn(
        "part", F.pmod(edge_hash, F.lit(num_partitions))
    )
    local_labels = checkpoint_step(
        partitioned_edges.groupBy("part").applyInArrow(
            contract_partition, "node long, label long"
        )
    )
    if num_partitions == 1:
        return local_labels

    min_labels = checkpoint_step(
        local_labels.groupBy("node").agg(F.min("label").alias("other"))
    )
    conflicts = local_labels.join(min_labels, "node").where("label != other")
    contracted_edges = checkpoint_step(
        conflicts.select(F.col("label").alias("node"), "other").distinct()
    )
    merged_labels = connected_components(contracted_edges, task_links, level + 1)
    labelled_df = salted_join(
        min_labels, merged_labels.withColumnRenamed("node", "other"), ["other"], "left"
    )
    return checkpoint_step(
        labelled_df.select("node", F.coalesce("label", "other").alias("label"))
    )


def label_nodes(
    left: np.ndarray, right: np.ndarray, seed: int
) -> tuple[np.ndarray, np.ndarray]:
    """Label each node with the lowest-ranked node in its component, ranking by a seeded hash.

    All partitions use the same ranking, so their labels tend to agree regardless of graph shape.
    """
    endpoints = np.concatenate([left, right])
    ranks = mix64(endpoints.view(np.uint64) + np.uint64(seed))
    _, first_indices, inverse_indices = np.unique(
        ranks, return_index=True, return_inverse=True
    )
    nodes, (left, right) = endpoints[first_indices], np.split(inverse_indices, 2)
    parents = np.arange(len(nodes))
    while len(left):
        np.minimum.at(parents, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := parents[parents], parents):
            parents = grandparents
        roots_differ = parents[left] != parents[right]
        left = parents[left[roots_differ]]
        right = parents[right[roots_differ]]
    return nodes, nodes[parents]
